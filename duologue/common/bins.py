"""Distributed, order-preserving bin packing for arbitrarily large groups of rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from duologue.common.tasks import Record, map_partitions
from duologue.common.workspace import materialize_as_table


def assign_bins(
    rows: DataFrame,
    group: str,
    order_by: Sequence[str],
    size: str,
    limit: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with each row's zero-based bin index within its group, in ``order_by`` order.

    A bin's total size is at most ``limit`` unless it holds a single row, and no two adjacent bins
    fit into one. Each task packs one range partition. Per-partition summaries are then used to
    merge each partition's first bin into the preceding bin if their combined size fits.
    """
    partitioned_df = rows.repartitionByRange(group, *order_by).sortWithinPartitions(
        group, *order_by
    )
    partitioned_df = partitioned_df.withColumn("_block", spark_partition_id())
    pack_partition = partial(_assign_local_bins, group=group, size=size, limit=limit)
    schema = (
        f"{partitioned_df.schema.toNullable().toDDL()}, _bin bigint, _filled bigint"
    )
    binned_df = materialize_as_table(
        map_partitions(partitioned_df, pack_partition, schema)
    )

    summaries = binned_df.groupBy(group, "_block").agg(
        expr("max(IF(_bin = 0, _filled, 0)) AS first_filled"),
        expr("max(struct(_bin AS bin, _filled AS filled)) AS last"),
    )
    bin_offsets = map_partitions(
        summaries.repartition(group).sortWithinPartitions(group, "_block"),
        partial(_merge_range_bins, group=group, limit=limit),
        f"{binned_df.select(group, '_block').schema.toDDL()}, _first_bin bigint",
    )
    joined_df = binned_df.join(bin_offsets, [group, "_block"])
    return joined_df.select(*rows.columns, expr("_first_bin + _bin").alias(output_col))


def _assign_local_bins(
    rows: Iterator[Record], group: str, size: str, limit: int
) -> Iterator[Record]:
    for _, group_rows in groupby(rows, itemgetter(group)):
        bin_index, bin_size = -1, limit + 1
        for row in group_rows:
            if bin_size + row[size] > limit:
                bin_index, bin_size = bin_index + 1, 0
            bin_size += row[size]
            yield row | {"_bin": bin_index, "_filled": bin_size}


def _merge_range_bins(
    summaries: Iterator[Record], group: str, limit: int
) -> Iterator[Record]:
    for _, group_summaries in groupby(summaries, itemgetter(group)):
        bin_index, bin_size = -1, limit + 1
        for summary in group_summaries:
            if bin_size + summary["first_filled"] > limit:
                bin_index, bin_size = bin_index + 1, 0
            yield summary | {"_first_bin": bin_index}
            last_bin = summary["last"]
            bin_index = bin_index + last_bin["bin"]
            bin_size = last_bin["filled"] + (0 if last_bin["bin"] else bin_size)
