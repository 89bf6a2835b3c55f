"""Process batches of tar shards with checkpointing, so that a restarted job can resume.

Batches are grouped into waves. Each wave is large enough to saturate the cluster and covers a
contiguous path range, so a scan can prune the other shards. After each wave, its findings are
written before its batches are checkpointed. Later runs skip a batch unless its shards or the job's
settings have changed, or a transfer failed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    every,
    expr,
    lit,
    regexp_extract,
    xxhash64,
)

from duologue.common.ordering import add_running_aggregates, sort_into_blocks
from duologue.common.workspace import materialize, qualify_path
from duologue.sinks.keyed_table import KeyedTable
from duologue.sources import stores, transport

WAVE_BYTES = 4 << 40

# One row per batch: its latest attempt ID, and a fingerprint of its shards if that attempt completed.
_STATE_SCHEMA = "corpus string, attempt string, contents bigint"


class WaveResult(NamedTuple):
    """Materialized ``results``, plus report ``findings`` with ``corpus`` and ``can_retry`` columns."""

    results: DataFrame
    findings: DataFrame


def batch_folder(shard_path_col: str) -> Column:
    """Return a shard's batch folder with its trailing slash; jobs store this as ``corpus``."""
    return regexp_extract(shard_path_col, "(?s)^.*/", 0)


def run_waves(
    tars: DataFrame,
    state_dir: str,
    process_wave: Callable[[DataFrame, DataFrame], WaveResult],
    wave_bytes: int = WAVE_BYTES,
    settings: object = None,
) -> WaveResult:
    """Process the pending batches; return this run's results and the findings for all batches.

    The findings include batches from earlier runs. ``process_wave`` receives the shards in a wave's
    path range and the pending batches in that wave.
    """
    spark = tars.sparkSession
    state = KeyedTable(spark, state_dir, ["corpus"])
    findings_dir = f"{qualify_path(spark, state_dir)}/findings"
    tars = tars.withColumn("corpus", batch_folder("path"))
    shard_hash = xxhash64("path", "size_bytes", "published_at", lit(settings))
    is_reachable = stores.status(tars).isin(200, *transport.MISSING_STATUSES)
    batches = tars.groupBy("corpus").agg(
        bit_xor(shard_hash).alias("contents"),
        every(is_reachable.eqNullSafe(True)).alias("is_reachable"),
        expr("zeroifnull(sum(size_bytes)) AS bytes"),
        expr("min(path) AS first_path"),
        expr("max(path) AS last_path"),
    )
    checkpoints = state.read(_STATE_SCHEMA).selectExpr("corpus", "contents AS finished")
    # Don't treat an outage as a change, or a completed batch could be overwritten with partial data.
    is_pending = "finished IS NULL OR finished != contents AND is_reachable"
    pending = batches.join(checkpoints, "corpus", "left").filter(is_pending)
    pending = _assign_waves(materialize(pending), wave_bytes)
    path_ranges = (
        pending.groupBy("wave").agg(F.min("first_path"), F.max("last_path")).collect()
    )

    results = []
    for wave_idx, first_path, last_path in sorted(path_ranges) or [(0, "", "")]:
        corpora = pending.filter(col("wave") == wave_idx)
        attempt_id = lit(uuid.uuid4().hex)
        wave_result = process_wave(
            tars.filter(col("path").between(first_path, last_path)), corpora
        )
        findings = wave_result.findings.withColumn("attempt", attempt_id)
        findings.write.parquet(findings_dir, mode="append")
        all_findings = spark.read.schema(findings.schema).parquet(findings_dir)
        retryable = all_findings.filter(
            col("can_retry") & (col("attempt") == attempt_id)
        )
        batch_status = corpora.join(
            retryable["corpus", "can_retry"].distinct(), "corpus", "left"
        )
        fingerprint = expr("IF(can_retry, NULL, contents) AS contents")
        state.upsert(
            batch_status.select("corpus", attempt_id.alias("attempt"), fingerprint)
        )
        results.append(wave_result.results)

    latest_findings = materialize(
        all_findings.join(state.read(), ["corpus", "attempt"], "left_semi")
    )
    return WaveResult(reduce(DataFrame.union, results), latest_findings)


def _assign_waves(batches: DataFrame, wave_bytes: int) -> DataFrame:
    """Assign each batch a ``wave`` from the cumulative size of preceding batches in path order."""
    if batches.selectExpr("zeroifnull(sum(bytes))").first()[0] <= wave_bytes:
        return batches.withColumn("wave", lit(0))
    ordered = sort_into_blocks(batches, ["first_path"]).withColumn("all", lit(0))
    running_totals = add_running_aggregates(
        ordered, ["all"], "_block", ["_serial"], sums={"before": col("bytes")}
    )
    return materialize(
        running_totals.selectExpr(*batches.columns, f"before DIV {wave_bytes} AS wave")
    )
