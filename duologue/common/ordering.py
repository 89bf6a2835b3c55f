"""Ranking and running aggregates over groups of any size.

A plain window sends a whole group to one task. These operators split each group into blocks and
carry state across block boundaries with one summary row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from duologue.common.tasks import repartition_by_size
from duologue.common.workspace import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a zero-based ``rank_col`` if given."""
    # Up to this threshold, Spark limits each group on the map side, before the shuffle.
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit <= int(threshold):
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        top_rows = df.withColumn("_rank", rank).filter(f"_rank <= {limit}")
        row_index = expr("_rank - 1")
    else:
        top_rows = add_row_numbers(df, keys, order, "_rank").filter(f"_rank < {limit}")
        row_index = expr("int(_rank)")
    return (top_rows.withColumn(rank_col, row_index) if rank_col else top_rows).drop(
        "_rank"
    )


def sort_into_blocks(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort into even range partitions, adding a ``_block`` id and a ``_serial`` within each block.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_block": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns))


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: SortOrder, rank_col: str
) -> DataFrame:
    """Number each group's rows from 0 with one distributed sort. Keys must not be null."""
    if not keys:
        single_group = df.withColumn("_all", lit(0))
        return add_row_numbers(single_group, ["_all"], order, rank_col).drop("_all")
    blocks = sort_into_blocks(df, [*keys, *order])
    block_stats = blocks.groupBy(*keys, "_block").agg(
        expr("count(*) AS _rows"), expr("max(_serial) AS _last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_block"))
    offsets = block_stats.select(
        *keys, "_block", (running_count - expr("_last + 1")).alias("_offset")
    )
    return (
        blocks.join(offsets, [*keys, "_block"])
        .withColumn(rank_col, expr("_serial + _offset"))
        .drop("_block", "_serial", "_offset")
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order: SortOrder,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    min_tasks: int = 0,
) -> DataFrame:
    """Add running sums (initially 0) and maxima (initially null) over each group's preceding rows.

    ``block_col`` must be non-decreasing in ``order``. A task sees one block of a group, or one
    summary row per block, and the task count scales with the row count. ``df`` is read twice, so it
    should be cheap to compute or materialized. If it already has ``min_tasks`` partitions by
    ``keys`` and ``block_col`` and needs no more, only the block summaries are shuffled.
    """
    sums, maxima = sums or {}, maxima or {}
    aggs = {name: (F.sum, value) for name, value in sums.items()}
    aggs |= {name: (F.max, value) for name, value in maxima.items()}
    frame = (Window.unboundedPreceding, -1)
    preceding_blocks = Window.partitionBy(*keys).orderBy(block_col).rowsBetween(*frame)
    preceding_rows = (
        Window.partitionBy(*keys, block_col).orderBy(*order).rowsBetween(*frame)
    )

    block_aggs = (agg(value).alias(name) for name, (agg, value) in aggs.items())
    block_prefixes = materialize(
        df.groupBy(*keys, block_col)
        .agg(expr("count(*) AS _rows"), *block_aggs)
        .withColumns(
            {name: agg(name).over(preceding_blocks) for name, (agg, _) in aggs.items()}
        )
    )
    num_rows = block_prefixes.selectExpr("zeroifnull(sum(_rows))").first()[0]
    df, block_prefixes = (
        repartition_by_size(side, num_rows, *keys, block_col, min_tasks=min_tasks)
        for side in (df, block_prefixes)
    )

    local_aggs = {
        f"_{name}": agg(value).over(preceding_rows)
        for name, (agg, value) in aggs.items()
    }
    combined = {name: zeroifnull(name) + zeroifnull(f"_{name}") for name in sums}
    combined |= {name: greatest(name, f"_{name}") for name in maxima}
    # Apply the window first so the sort-merge join can reuse its sort.
    joined = df.withColumns(local_aggs).join(
        block_prefixes.drop("_rows").hint("merge"), [*keys, block_col]
    )
    return joined.withColumns(combined).drop(*local_aggs)
