"""Lowercase word lists used by the labelers."""

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = frozenset("""
    alice andrea andreas anna antonio barbara carlos carmen charles claire daniel david elena elizabeth emily emma
    francisco hans isabel jacques james jane javier jean jennifer jessica john josé joseph juan julia karen klaus
    laura linda luis manuel maria maría marie mary matthew michael michel monika nathalie nicolas olivia pablo
    patricia paul peter petra philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula
    william wolfgang
    """.split())
SURNAMES = frozenset("""
    anderson becker bernard brown davis dubois dupont durand fernández fischer garcia garcía gonzález hoffmann
    jackson johnson jones lefebvre leroy lópez martin martínez meyer miller moore moreau müller pérez rodríguez
    sánchez schmidt schneider schulz smith taylor thompson wagner weber williams wilson
    """.split())
# Capitalised words that name a thing or a place, not a person.
NON_PERSON_WORDS = frozenset("""
    avenue bank city college commons company corporation county department foundation general group hotel inc
    institute international licence license ltd national new project public road school software states street
    the united university
    """.split())
STREET_TYPES = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road st street".split()
)
EMAIL_TLDS = frozenset("com de edu es eu fr gov info io net org uk".split())
# Placeholder values used instead of real secrets in documentation.
PLACEHOLDERS = (
    "changeme",
    "example",
    "password",
    "placeholder",
    "redacted",
    "xxxx",
    "your",
)
# Access key prefixes of common services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# Card number (IIN) prefixes of the major card networks.
CARD_PREFIXES = ("34", "35", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
IBAN_COUNTRIES = frozenset(
    "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()
)
