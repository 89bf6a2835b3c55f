"""Functions for cleaning and formatting column values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    greatest,
    lit,
    lpad,
    size,
    when,
)

# Missing-value markers that spreadsheet and DataFrame tools write to CSV files.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
# Metadata values indicating that a participant declined to answer.
UNDISCLOSED_MARKERS = ("Undisclosed", "")


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def exactly(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def has_value(column: Column | str) -> Column:
    """Return true if a value is present, false for a null marker, and null for null."""
    return ~array_contains(expr(f"array{NULL_MARKERS}"), as_column(column))


def blanks_to_null(rows: DataFrame) -> DataFrame:
    """Replace null markers with null in every string column."""
    return rows.replace(list(NULL_MARKERS), None)


def undisclosed_to_null(rows: DataFrame) -> DataFrame:
    """Replace undisclosed and empty values with null in every string column."""
    return rows.replace(list(UNDISCLOSED_MARKERS), None)


def zero_pad(column: Column | str, width: int) -> Column:
    """Left-pad with zeros to at least ``width`` characters; unlike ``lpad``, never truncate."""
    text = as_column(column).cast("string")
    return lpad(text, greatest(F.length(text), lit(width)), lit("0"))


def parse_plain_decimal(column: Column | str) -> Column:
    """Parse an unsigned decimal such as ``3`` or ``3.25``; return null for any other format."""
    column = as_column(column)
    return when(column.rlike(r"^[0-9]+(\.[0-9]+)?\z"), column.try_cast("double"))


def finite_or_null(column: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    column = as_column(column).cast("double")
    return when(F.abs(column) < float("inf"), column)


def finite_sum(values: str, length: int) -> Column:
    """Sum an array in double precision if it has exactly ``length`` finite floats, else null."""
    # Unroll the sum, because a lambda would disable code generation for the expression.
    sum_expr = " + ".join(f"double(get({values}, {i}))" for i in range(length))
    return when(size(values) == length, finite_or_null(expr(sum_expr)))


def format_percent(count_col: str, total_col: str) -> Column:
    """Format the ratio of two count columns like ``3.12%``; return null if the total is 0.

    Uses integer arithmetic so that round-half-even applies only to exact ties.
    """
    quotient = f"({count_col} * 10000 DIV {total_col})"
    remainder = f"({count_col} * 10000 % {total_col})"
    basis_points = f"({quotient} + int(2 * {remainder} + {quotient} % 2 > {total_col}))"
    formatted = (
        f"format_string('%d.%02d%%', {basis_points} DIV 100, {basis_points} % 100)"
    )
    return expr(f"CASE WHEN {total_col} > 0 THEN {formatted} END")
