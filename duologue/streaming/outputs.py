"""Streaming sinks that maintain a table. All tolerate restarts and replayed batches.

Each function starts a query. Without a trigger ``interval`` such as ``"1 minute"``, the query
processes all available data and stops, which suits a scheduled job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from duologue.common.tasks import PARTITIONS_SETTING, get_partition_count
from duologue.common.workspace import qualify_path
from duologue.sinks.keyed_table import KeyedTable


def append_rows(
    df: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append each row exactly once to a Parquet directory."""
    writer = df.writeStream.format("parquet").option(
        "path", qualify_path(df.sparkSession, output)
    )
    return _start(df.sparkSession, writer, checkpoint, interval)


def upsert_aggregates(
    aggregates_df: DataFrame,
    keys: Sequence[str],
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the aggregates updated by each micro-batch into a keyed table."""

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        KeyedTable(updates_df.sparkSession, output, keys).upsert(updates_df)

    writer = aggregates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return _start(aggregates_df.sparkSession, writer, checkpoint, interval)


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, as batches can replay."""
    writer = df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
    return _start(df.sparkSession, writer, checkpoint, interval)


def _start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", qualify_path(spark, checkpoint)
    ).trigger(**trigger)
    if spark.conf.get(PARTITIONS_SETTING, None) is not None:
        return writer.start()
    # A query snapshots the session config at startup and never coalesces its state partitions.
    spark.conf.set(PARTITIONS_SETTING, get_partition_count(spark))
    try:
        return writer.start()
    finally:
        spark.conf.unset(PARTITIONS_SETTING)
