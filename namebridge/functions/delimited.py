"""Column expressions that parse pipe-delimited text into records and fields.

A field that starts with a double quote extends to its closing quote, or to the end of the text, and may contain
pipes, line breaks and doubled quotes. All other quotes and all backslashes are literal. The patterns use
possessive quantifiers, so they run in linear time and constant stack space on any input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values that upstream sources use for a missing name.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^|\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:\|{_FIELD})*+"


def strip_byte_order_mark(text: Column | str) -> Column:
    return F.regexp_replace(text, r"\A\ufeff", "")


def split_records(text: Column | str) -> Column:
    """Split text into records at unquoted line breaks, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def has_unclosed_quote(line: Column | str) -> Column:
    """Check whether a record's first line ends inside a quoted field, indicating a multiline record."""
    return F.contains(line, F.lit('"')) & F.rlike(
        line, F.lit(rf'\A(?:{_FIELD}[|\r])*+"{_QUOTED_TEXT}\z')
    )


def split_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit("|"), record), F.lit(rf"\|({_FIELD})"), 1
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is kept verbatim."""
    quoted_pattern = rf'\A"({_QUOTED_TEXT})"?'
    unescaped = F.replace(
        F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(unescaped, F.regexp_replace(field, quoted_pattern, "")),
    ).otherwise(field)


def parse_key(text: Column | str) -> Column:
    """Parse a 64-bit integer with an optional sign and surrounding spaces. Invalid input returns null."""
    return F.regexp_extract(text, r"\A *+([+-]?[0-9]++) *+\z", 1).try_cast("bigint")


def parse_name(text: Column, null_markers: tuple[str, ...] = NULL_MARKERS) -> Column:
    """Return the name unchanged, or null if it is one of ``null_markers``."""
    return F.when(~text.isin(*null_markers), text)
