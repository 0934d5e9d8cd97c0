"""Column expressions for parsing CSV lines into fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_csv, octet_length, regexp_extract, when

# Matches one raw field: any quoted segments (the last may be unterminated), followed by text up to the next comma.
_FIELD_PATTERN = r'(?:"[^"]*+"?)*+[^,]*+'

# The CSV parser fails the entire task if a line has more fields than this.
_MAX_FIELDS = 20480

_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "maxColumns": str(_MAX_FIELDS),
}


def has_min_fields(line: Column, min_fields: int) -> Column:
    """Check whether a line has at least `min_fields` fields, including empty ones."""
    return line.rlike(rf"\A(?>{_FIELD_PATTERN},){{{min_fields - 1}}}")


def split_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Parse a line's leading fields into a struct of unquoted, untrimmed strings. Empty or missing fields are null.

    Two edge cases are sanitized first: lines long enough that extra fields could exceed the parser's column limit, and
    lines truncated right after an opening quote, which the parser would treat as a literal character.
    """
    leading_fields_pattern = rf'\A(?>{_FIELD_PATTERN},){{0,{len(field_names) - 1}}}+(?:(?!"\z){_FIELD_PATTERN})?'
    needs_sanitizing = (octet_length(line) >= _MAX_FIELDS) | line.endswith('"')
    sanitized_line = when(
        needs_sanitizing, regexp_extract(line, leading_fields_pattern, 0)
    ).otherwise(line)
    return from_csv(
        sanitized_line,
        ", ".join(f"{name} string" for name in field_names),
        _CSV_OPTIONS,
    )
