"""Column expressions that extract identifiers from manually entered text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for finding a customer number in advertiser text: strip characters, then extract a token.
# Anchors use \z because Java's $ would also match before a trailing line break.
ID_STRIP_PATTERN = r"^[^0-9a-zA-Z]|[^0-9a-zA-Z]\z"
ID_TOKEN_PATTERN = r"[^ _-]+\z"
NAME_STRIP_PATTERN = r"^[^0-9a-zA-Z]|[^0-9a-zA-Z]&"
NAME_TOKEN_PATTERN = r"[^ _-]+&"

# Matching only at the start of a token gives the same result and keeps the search linear in time.
_TOKEN_START_PATTERN = r"(?<![^ _-])"

# The two non-ASCII letters that uppercase to an ASCII letter: dotless i and long s.
_NON_ASCII_LOWERCASE = {"I": "ı", "S": "ſ"}


def last_piece(text: str) -> Column:
    """Extract the last token delimited by spaces, underscores or hyphens: ``(Acme_123)`` gives ``123``."""
    return _extract_token(text, ID_STRIP_PATTERN, ID_TOKEN_PATTERN)


def ampersand_piece(text: str) -> Column:
    """Extract the first token containing ``&``, through its last ``&``: ``Acme-123&`` gives ``123&``."""
    return _extract_token(text, NAME_STRIP_PATTERN, NAME_TOKEN_PATTERN)


def _extract_token(text: str, strip_pattern: str, token_pattern: str) -> Column:
    return F.regexp_substr(
        F.regexp_replace(text, strip_pattern, ""),
        F.lit(_TOKEN_START_PATTERN + token_pattern),
    )


def contains_ignore_case(text: str, tag: str) -> Column:
    """Check case-insensitively for ``tag``, which must be uppercase ASCII, without copying the text."""
    case_variants = (
        letter + letter.lower() + _NON_ASCII_LOWERCASE.get(letter, "") for letter in tag
    )
    return F.col(text).rlike(
        "".join(f"[{re.escape(chars)}]" for chars in case_variants)
    )


def normalize_name(text: str) -> Column:
    """Keep only the ASCII letters of a name and lowercase them."""
    return F.lower(F.regexp_replace(text, "[^A-Za-z]+", ""))


def parse_digits(text: str) -> Column:
    """Parse 1 to 38 ASCII digits as a decimal. Any other input, including signs or spaces, yields null."""
    return F.when(
        F.col(text).rlike(r"^[0-9]{1,38}\z"), F.col(text).try_cast("decimal(38,0)")
    )


def truncate_to_width(column: str, width: int, fail_if_longer: bool = False) -> Column:
    """Cast to string and truncate to ``width`` characters; with ``fail_if_longer``, raise instead of truncating."""
    text = F.col(column).cast("string")
    if fail_if_longer:
        error_message = F.concat(
            F.lit(f"{column} is longer than {width} characters: "), text
        )
        return F.when(F.length(text) > width, F.raise_error(error_message)).otherwise(
            text
        )
    return F.substring(text, 1, width)
