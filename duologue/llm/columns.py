"""Text column expressions and helpers for passing a caller's columns through an operator."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_count,
    struct,
    transform,
    translate,
)
from pyspark.sql.types import StructType

from duologue.common.tasks import slice_batches
from duologue.common.workspace import ship_package
from duologue.functions.cells import exactly

# Arrow batches can reach 64 MB by default, and each task holds several copies off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"
_SLICE_BYTES = 600 << 10


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+")).cast("bigint")


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda x: body(x))[0]


def pack(names: Iterable[str]) -> Column:
    """Pack columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct(*map(exactly, names)).alias("row")


def unpack(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the packed columns, then ``result_cols``, which replace any with the same name."""
    packed_cols = _exclude_columns(df.schema["row"].dataType.names, result_cols)
    return df.select(
        *(F.col("row")[name].alias(name) for name in packed_cols), *result_cols
    )


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the package to executors and set a small Arrow batch size unless one is configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_column(
    df: DataFrame,
    column: Column,
    function: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    keep: Sequence[str],
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to slices of ``column``, returning the ``keep`` columns and the results.

    Each slice is at most ``slice_bytes`` or a single row, which bounds the function's memory use.
    """
    prepare_tasks(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    passthrough_cols = _exclude_columns(keep, result_schema.names)
    input_cols = [*map(exactly, passthrough_cols), column]
    input_df = df.select(*(col.alias(f"_{i}") for i, col in enumerate(input_cols)))
    output_schema = StructType([*input_df.schema.fields[:-1], *result_schema.fields])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            *passthrough, values = batch.columns
            yield pa.RecordBatch.from_arrays(
                [*passthrough, *function(values)], output_schema.names
            )

    return input_df.mapInArrow(map_batches, output_schema).toDF(
        *passthrough_cols, *result_schema.names
    )


def _exclude_columns(names: Iterable[str], excluded: Sequence[str]) -> list[str]:
    return [name for name in names if name.lower() not in excluded]
