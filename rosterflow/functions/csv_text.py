"""Parse raw CSV lines that use ``"`` as the quote character, with embedded quotes backslash-escaped or doubled.

``from_csv`` silently repairs malformed quoting, but those lines must be quarantined instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE, BACKSLASH = '"', "\\"

_QUOTED_FIELD = {QUOTE: r'"(?:[^"]++|"")*+"', BACKSLASH: r'"(?:[^"\\]++|\\.)*+"'}
_ESCAPED_CHARACTER = {QUOTE: '"(")', BACKSLASH: r'\\(["\\])'}


def is_blank_line(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces."""
    return F.trim(line) == ""


def is_complete_record(line: Column, escape: str) -> Column:
    """Return whether every quoted field ends with a closing quote on the same line."""
    field_pattern = f'{_get_quoted_field_pattern(escape)}|(?!")[^,]*+'
    return ~line.contains(QUOTE) | line.rlike(
        rf"(?s)\A(?:{field_pattern})(?:,(?:{field_pattern}))*+\r?\z"
    )


def count_quotes(line: Column, escape: str) -> Column:
    """Count quotes that are not backslash-escaped. A well-formed file has an even total."""
    cleaned = (
        line
        if escape == QUOTE
        else F.regexp_replace(line, _ESCAPED_CHARACTER[escape], "")
    )
    return F.when(
        line.contains(QUOTE),
        F.octet_length(cleaned) - F.octet_length(F.replace(cleaned, F.lit(QUOTE))),
    )


def parse_csv_fields(line: Column, escape: str = BACKSLASH) -> Column:
    """Split a line into unquoted field values, or return null if any field has malformed quoting."""
    field_pattern = f'{_get_quoted_field_pattern(escape)}|[^",]*+'

    def unquote(raw: Column) -> Column:
        inner = F.substr(raw, F.lit(2), F.length(raw) - 2)
        return F.when(
            raw.startswith(QUOTE),
            F.regexp_replace(inner, _ESCAPED_CHARACTER[escape], "$1"),
        ).otherwise(raw)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"(?s)({field_pattern}),"), 1
    )
    is_well_formed = line.rlike(
        rf"(?s)\A(?:{field_pattern})(?:,(?:{field_pattern}))*+\z"
    )
    return F.when(~line.contains(QUOTE), F.split(line, ",")).when(
        is_well_formed, F.transform(raw_fields, unquote)
    )


def _get_quoted_field_pattern(escape: str) -> str:
    if escape not in _QUOTED_FIELD:
        raise ValueError(f"the escape must be a quote or a backslash, not {escape!r}")
    return _QUOTED_FIELD[escape]
