"""Parse flight CSV lines and classify them as short, header or data lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    struct,
    substring_index,
    transform,
    when,
)

from onblocks.functions.csv_fields import has_min_fields, split_fields
from onblocks.functions.values import PARSERS_BY_TYPE
from onblocks.layout import (
    FIELD_TYPES,
    FIELDS,
    HEADER_MARKER,
    LAST_REQUIRED_FIELD,
    REQUIRED_FIELD_COUNT,
)

SHORT, HEADER, DATA = "short", "header", "data"


def is_short_line(line_col: str = "raw_line") -> Column:
    """Check whether a line is blank or has too few fields. Works on unparsed lines."""
    return ~has_min_fields(col(line_col), REQUIRED_FIELD_COUNT)


def is_data_line(line_col: str = "raw_line") -> Column:
    """Check whether a line is neither short nor a header. Works on unparsed lines."""
    return ~is_short_line(line_col) & ~substring_index(line_col, ",", 1).isin(
        HEADER_MARKER, f'"{HEADER_MARKER}"'
    )


def is_line_kind(kind: str) -> Column:
    """Check whether a parsed line is of the given kind: SHORT, HEADER or DATA."""
    return col("line_kind") == kind


def parse_lines(df: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Add line_kind and the 55 fields as strings, using '' for empty or missing ones. Malformed lines never raise."""
    # Complete lines have a trailing comma. Declaring the empty field after it avoids the parser's slow recovery path.
    fields = split_fields(col(line_col), [*FIELDS, "after_last_comma"])
    # Use a generator so each line is parsed once. A projection would be inlined into every filter on a parsed field.
    parsed = df.select("*", inline(array(fields))).selectExpr(
        *[f"`{name}`" for name in df.columns],
        *[f"coalesce({name}, '') AS {name}" for name in FIELDS],
    )
    # The parser cannot tell empty from missing fields, so count fields only when the last required one is empty.
    is_short = (col(LAST_REQUIRED_FIELD) == "") & is_short_line(line_col)
    line_kind = (
        when(is_short, SHORT)
        .when(col(FIELDS[0]) == HEADER_MARKER, HEADER)
        .otherwise(DATA)
    )
    return parsed.withColumn("line_kind", line_kind)


def data_lines(df: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Parse lines, dropping headers and short lines."""
    return parse_lines(df, line_col).where(is_line_kind(DATA)).drop("line_kind")


def prepare_lines_for_load(lines: DataFrame) -> DataFrame:
    """Parse lines, drop headers and set `short_line` on short lines so that the target table quarantines them."""
    short_line = when(is_line_kind(SHORT), struct("line_id", "file_name", "raw_line"))
    return (
        parse_lines(lines)
        .where(~is_line_kind(HEADER))
        .withColumn("short_line", short_line)
    )


def cast_fields(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `extra_cols` followed by all fields cast to their schema types. Empty or invalid values become null."""
    fields = {
        name: PARSERS_BY_TYPE[data_type](col(name)).cast(data_type)
        for name, data_type in FIELD_TYPES.items()
    }
    # Whole-stage codegen would put all 55 casts into one method, too large for the JVM to compile. A higher-order
    # function disables it for this projection, so Spark generates many small methods instead.
    fields["flight_date"] = transform(array("flight_date"), PARSERS_BY_TYPE["date"])[0]
    return parsed.select(
        *extra_cols, *[value.alias(name) for name, value in fields.items()]
    )


def prefilter_by_year(
    df: DataFrame, year: int | str, line_col: str = "raw_line"
) -> DataFrame:
    """Drop lines whose first field cannot match `year`, at a fraction of the cost of parsing them."""
    if not str(year).isdigit():
        return df
    return df.where(substring_index(line_col, ",", 1).contains(str(year)))
