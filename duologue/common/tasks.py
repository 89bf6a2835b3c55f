"""Utilities for running small Python functions over Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from math import ceil
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duologue.common.staging import Staging
from duologue.common.workspace import is_local, qualify_path, ship_package

Record = dict[str, Any]

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

ROWS_SETTING = "spark.duologue.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

_BATCH_ROWS = 4096
_BATCH_BYTES = 16 << 20
_SLICE_BYTES = 2 << 20


def get_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, but at least one per core."""
    configured = int(
        spark.conf.get(PARTITIONS_SETTING, "1" if is_local(spark) else "200")
    )
    return max(configured, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed number of partitions.

    A row that references a file is tiny but expensive to process, so adaptive query execution
    (AQE) would otherwise coalesce such rows into a few partitions.
    """
    return df.repartition(get_partition_count(df.sparkSession), *keys)


def repartition_by_size(
    df: DataFrame, size: int, *keys: Column | str, min_tasks: int = 0
) -> DataFrame:
    """Repartition for a workload of ``size`` narrow rows. No-op if it fits in one task.

    Tasks sort and hash uncompressed rows. AQE sizes partitions by compressed bytes and the
    configured partition count, so its tasks would grow with the input.

    Data with enough partitions by these keys is not reshuffled if ``min_tasks`` is their count.
    """
    spark = df.sparkSession
    num_tasks = ceil(
        size / int(spark.conf.get(ROWS_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )
    if num_tasks <= 1:
        return df
    min_partitions = min_tasks or spark.sparkContext.defaultParallelism
    return df.repartition(max(num_tasks, min_partitions), *keys)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches down to ``max_bytes`` or one row, since Python objects use far more memory."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            half = batch.num_rows // 2
            yield from slice_batches(
                [batch.slice(0, half), batch.slice(half)], max_bytes
            )
        elif batch.num_rows:
            yield batch


def record_batches(
    records: Iterable[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer records into Arrow batches of bounded size."""
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += _estimate_bytes(record.values())
        if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema=schema)


def map_partitions(
    df: DataFrame, function: Callable[[Iterator[Record]], Iterable[Record]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``function``; missing output fields become null."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches)
        )
        yield from record_batches(function(records), arrow_schema)

    return df.mapInArrow(map_batches, spark_schema)


def flat_map_rows(
    df: DataFrame, function: Callable[[Record], Iterable[Record]], schema: str
) -> DataFrame:
    """Map each row to zero or more rows."""
    return map_partitions(
        df, lambda records: chain.from_iterable(map(function, records)), schema
    )


def write_rows(
    df: DataFrame,
    target: str,
    function: Callable[[Any, Staging], Iterable[Record]],
    schema: str,
    group_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Call ``function`` on each row to write files under ``target``, and return its result records.

    With ``group_by``, it receives an iterator over each group's rows instead, so no group is
    held in memory. The result is lazy: materialize it, or every action writes the files again.
    """
    root = qualify_path(df.sparkSession, target)
    if group_by:
        df = spread(df, *group_by).sortWithinPartitions(*group_by, *order_by)

    def write_partition(records: Iterator[Record]) -> Iterator[Record]:
        items = records
        if group_by:
            items = (group for _, group in groupby(records, itemgetter(*group_by)))
        with Staging(root) as staging:
            for item in items:
                yield from function(item, staging)

    return map_partitions(df, write_partition, schema)


def _estimate_bytes(values: Iterable[Any]) -> int:
    """Estimate the size of result values in bytes."""
    total = 0
    for value in values:
        if isinstance(value, (bytes, str)):
            total += len(value)
        elif isinstance(value, np.ndarray):
            total += value.nbytes
        elif isinstance(value, (list, tuple)):
            total += _estimate_bytes(value)
    return total
