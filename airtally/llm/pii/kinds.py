"""PII kind definitions: candidate patterns, validators, gazetteer lookups and context cues."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable
from dataclasses import dataclass

from airtally.llm.pii.gazetteers import (
    CARD_PREFIXES,
    GIVEN_NAMES,
    IBAN_COUNTRIES,
    NON_PERSON_WORDS,
    KEY_PREFIXES,
    EMAIL_TLDS,
    PLACEHOLDERS,
    STREET_TYPES,
    SURNAMES,
)

Vote = bool | None


def _abstain(_: str) -> Vote:
    return None


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one format of one kind of PII.

    ``pattern`` finds candidates. ``trigger`` is a cheap RE2 prefilter that matches every text containing
    a candidate. ``well_formed`` (format validation) and ``listed`` (gazetteer lookup) vote on the matched
    text, and ``cues`` are keywords that tend to precede it. A well-formed match of a ``base`` kind is
    always PII, regardless of the votes.
    """

    name: str
    trigger: str
    pattern: str
    cues: str
    well_formed: Callable[[str], Vote] = _abstain
    listed: Callable[[str], Vote] = _abstain
    base: bool = False


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_loopback
    except ValueError:
        return False


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_social_security_number(value: str) -> bool:
    area, group, serial = value.split("-")
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


def _looks_random(value: str) -> bool:
    return len(set(value)) >= 6 and 0 < len(_extract_digits(value)) < len(value)


def _vote_on_secret(value: str) -> Vote:
    return (
        False
        if any(word in value.lower() for word in PLACEHOLDERS)
        else value.startswith(KEY_PREFIXES) or None
    )


def _vote_on_card(value: str) -> Vote:
    return (
        value.startswith(CARD_PREFIXES) and len(_extract_digits(value)) in (15, 16)
    ) or None


def _vote_on_email_tld(value: str) -> Vote:
    return re.split(r"\W+", value.lower())[-1] in EMAIL_TLDS or None


def _vote_on_name(value: str) -> Vote:
    words = value.lower().split()
    return (
        False
        if NON_PERSON_WORDS.intersection(words)
        else words[0] in GIVEN_NAMES or words[-1] in SURNAMES or None
    )


def _vote_against_repeated_words(value: str) -> Vote:
    return None if len(set(value.split())) == len(value.split()) else False


_EMAIL_CUES = "e-?mail|mail|mailto|contact|write|reach|courriel|correo"
_CARD_CUES = "card|visa|mastercard|amex|credit|karte|carte|tarjeta"
_IP_CUES = "ip|ipv6|host|client|server|address|login"
_PHONE_CUES = "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono"
_US_PHONE_PATTERN = (
    r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
)
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,30}"
_TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra"
_SECRET_NAMES = "password|passwd|pwd|secret|token|key"
_API_KEY_PATTERN = f"(?:{'|'.join(KEY_PREFIXES)})[A-Za-z0-9_-]{{16,}}"
_AT = r" ?[\[(](?:at|AT)[\])] ?"
_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| dot )"

# The lookbehinds in the first two patterns do not affect the matches; they avoid rescanning long runs.
PII_KINDS = (
    PiiKind(
        "email",
        trigger="@[A-Za-z0-9-]",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        cues=_EMAIL_CUES,
        well_formed=lambda _: True,
        listed=_vote_on_email_tld,
        base=True,
    ),
    PiiKind(
        "ip",
        trigger=r"[0-9](\.[0-9]+){3}",
        pattern=r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        cues=_IP_CUES,
        well_formed=_is_ipv4,
        base=True,
    ),
    PiiKind(
        "card",
        trigger="[0-9]([ -]?[0-9]){11}",
        pattern="[0-9](?:[ -]?[0-9]){11,}",
        cues=_CARD_CUES,
        well_formed=_is_card,
        listed=_vote_on_card,
        base=True,
    ),
    PiiKind(
        "phone",
        trigger=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        well_formed=lambda value: 9 <= len(_extract_digits(value)) <= 15,
        base=True,
    ),
    PiiKind(
        "email",
        trigger=f"{_AT}| dot ",
        pattern=rf"\b[\w.+-]{{1,64}}(?:{_AT}[\w-]+(?:(?:{_DOT}|\.)[\w-]+)+| at [\w-]+(?:{_DOT}[\w-]+)+)",
        cues=_EMAIL_CUES,
        well_formed=lambda value: " at " not in value or None,
        listed=_vote_on_email_tld,
    ),
    PiiKind(
        "ip",
        trigger="[0-9A-Fa-f](:[0-9A-Fa-f]{0,4}){3}",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![\w:])",
        cues=_IP_CUES,
        well_formed=_is_ipv6,
    ),
    # Match a card or phone number adjacent to another number, which the base patterns merge into one match.
    PiiKind(
        "card",
        trigger="[0-9]([ -]?[0-9]){16}",
        pattern=r"\b[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        cues=_CARD_CUES,
        well_formed=_is_card,
        listed=_vote_on_card,
    ),
    PiiKind(
        "phone",
        trigger="[0-9]{2}[ ./-][0-9]{2}",
        pattern=rf"(?<![0-9])(?:{_US_PHONE_PATTERN}|0[1-9](?:[ ./]?[0-9]){{7,10}})\b",
        cues=_PHONE_CUES,
        well_formed=lambda value: bool(
            re.fullmatch(r"\+1.*|(\(...\) ?|...[.-])...[.-]....", value)
        )
        or None,
    ),
    PiiKind(
        "ssn",
        trigger="[0-9]{3}-[0-9]{2}-[0-9]{4}",
        pattern=r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        cues="ssn|social security",
        well_formed=_is_social_security_number,
    ),
    PiiKind(
        "iban",
        trigger="[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        cues="iban|account|konto|compte|cuenta",
        well_formed=_is_iban,
        listed=lambda value: value[:2] in IBAN_COUNTRIES or None,
    ),
    PiiKind(
        "secret",
        trigger=rf"(?i:{_SECRET_NAMES})[\"']? ?[=:]|{_API_KEY_PATTERN}",
        pattern=rf"(?i:{_SECRET_NAMES})[\"']? ?[=:] ?[\"']?\K[\w+/=-]{{8,}}|\b{_API_KEY_PATTERN}",
        cues=_SECRET_NAMES,
        well_formed=lambda value: _looks_random(value)
        or value.startswith(KEY_PREFIXES),
        listed=_vote_on_secret,
    ),
    PiiKind(
        "birth_date",
        trigger="[0-9][./-][0-9]{1,2}[./-][0-9]",
        pattern=r"\b(?:[0-9]{1,2}[./][0-9]{1,2}[./](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9])\b",
        cues="born|birth|birthday|dob|geboren|née?|nacid[oa]",
    ),
    PiiKind(
        "address",
        trigger=r"[0-9] \p{Lu}\p{Ll}+ \p{Lu}",
        pattern=rf"\b[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}\b",
        cues="address|lives?|living|ship|adresse|wohnt|dirección",
        listed=lambda value: bool(STREET_TYPES.intersection(value.lower().split()[2:]))
        or None,
        well_formed=_vote_against_repeated_words,
    ),
    PiiKind(
        "name",
        trigger=rf"\p{{Lu}}\p{{Ll}}+ \p{{Lu}}\p{{Ll}}|(?:{_TITLES})\. \p{{Lu}}",
        pattern=rf"\b(?:(?:{_TITLES})\.? \K{_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN})?"
        rf"|{_CAPITALISED_WORD_PATTERN} (?!(?:{_TITLES})\b){_CAPITALISED_WORD_PATTERN}\b(?! {_CAPITALISED_WORD_PATTERN}))\b",
        cues=f"{_TITLES}|name|named|dear|signed|regards|sincerely|nom|nombre",
        well_formed=_vote_against_repeated_words,
        listed=_vote_on_name,
    ),
)
