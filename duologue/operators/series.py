"""Bitmask encoding and deduplication for indexed rows of recordings, such as lines or frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, when

from duologue.common.tasks import repartition_by_size
from duologue.functions.keys import is_valid_key

WORD_BITS = 64


def build_row_bitmasks(df: DataFrame, index_col: str, is_valid: Column) -> DataFrame:
    """Build ``present`` and ``good`` row bitmasks per valid ``file_id`` and 64-bit ``word``.

    Duplicate rows set the same bit, so they are deduplicated without shuffling every row.
    """
    bit = expr(f"shiftleft(1L, pmod({index_col}, {WORD_BITS}))")
    return (
        df.filter(is_valid_key("file_id"))
        .groupBy("file_id", expr(f"floor({index_col} / {WORD_BITS}) AS word"))
        .agg(
            bit_or(bit).alias("present"),
            bit_or(when(is_valid, bit).otherwise(0)).alias("good"),
        )
    )


def deduplicate_rows(df: DataFrame, index_col: str, weight: int = 1) -> DataFrame:
    """Deduplicate in partitions of bounded size, counting each row as ``weight`` narrow rows."""
    return repartition_by_size(df, df.count() * weight, "file_id", index_col).distinct()
