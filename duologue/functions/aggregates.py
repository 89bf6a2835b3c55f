"""Aggregate functions with well-defined edge cases. All support map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    when,
)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def unique_value_or_null(column: Column | str) -> Column:
    """Return a group's only distinct non-null value, or null if there are none or several."""
    return when(F.min(column) == F.max(column), F.min(column))


def value_where(value: str, condition: str) -> Column:
    """Return ``value`` from the group's single row matching ``condition``, or null if none does."""
    return expr(f"any_value(IF({condition}, {value}, NULL), true)")


def ordered_list(column: str, *order_by: str) -> Column:
    """Collect a group's values into a list sorted by ``order_by``, regardless of input order."""
    return sort_array(collect_list(struct(*order_by, column)))[column]


def discrete_percentile(column: str, fraction: float) -> Column:
    """Return the integer at rank ``ceil(fraction * n)`` of n values in ascending order.

    Spark keeps one count per distinct value, so duplicates do not grow the aggregation state.
    """
    return expr(f"bigint(percentile_disc({fraction}) WITHIN GROUP (ORDER BY {column}))")


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    correlation = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return expr(
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN {correlation} END"
    )
