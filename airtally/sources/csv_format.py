"""CSV dialect for files exchanged with external parties.

Quotes inside a field are escaped by doubling, and backslashes are literal. Null is written as an
empty field and an empty string as two quotes. Whitespace and line breaks in values are preserved.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.sources.schemas import Schema

_CSV_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}
# Parsers treat U+FEFF at the start of a file as a byte order mark unless it is quoted.
_NEEDS_QUOTES_PATTERN = r'[",\n\r\x{FEFF}]'


def format_csv_record(schema: Schema, enclose_text: bool = False) -> Column:
    """Format a row as a CSV record, quoting strings where required, or always if ``enclose_text`` is set.

    Spark's CSV writer supports neither mode: it leaves U+FEFF unquoted, and ``quoteAll`` also quotes nulls.
    """

    def format_field(name: str, dtype: str) -> str:
        if dtype != "string":
            return f"CAST(`{name}` AS string)"
        quoted = f"""concat('"', replace(`{name}`, '"', '""'), '"')"""
        needs_quotes = f"`{name}` = '' OR `{name}` RLIKE r'{_NEEDS_QUOTES_PATTERN}'"
        return quoted if enclose_text else f"if({needs_quotes}, {quoted}, `{name}`)"

    fields = ", ".join(
        f"coalesce({format_field(name, dtype)}, '')" for name, dtype in schema.items()
    )
    return F.expr(f"concat_ws(',', {fields})")


def write_options() -> dict[str, str]:
    """Return the Spark CSV writer options for this dialect."""
    return {
        **_CSV_DIALECT,
        "nullValue": "",
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def read_options() -> dict[str, str]:
    """Return the Spark CSV reader options that round-trip written values."""
    return {
        **_CSV_DIALECT,
        "multiLine": "true",
        "charToEscapeQuoteEscaping": '"',
        "emptyValue": "",
        # Spark reads empty fields and fields equal to nullValue as null. A random sentinel that
        # matches no field prevents a quoted empty string from being read as null.
        "nullValue": uuid.uuid4().hex,
    }
