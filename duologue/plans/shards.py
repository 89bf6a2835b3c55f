"""Download and extract tar shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, explode, expr, lit

from duologue.common.joins import apply_bloom_filter
from duologue.common.workspace import materialize, materialize_as_table
from duologue.functions import layout
from duologue.functions.aggregates import ordered_list
from duologue.operators import downloads, shards
from duologue.sinks.exports import write_reports
from duologue.sources import stores


def ingest_shards(
    requested: DataFrame,
    source: stores.Source,
    target: str,
    report_dir: str,
    existing: DataFrame | None = None,
    extract: bool = True,
) -> DataFrame:
    """Extract the ``requested`` shards not yet in the target and return each shard's ``status``.

    The status is ``skipped``, ``missing``, ``error`` or ``extracted``, or ``copied`` if ``extract``
    is false and the tars are copied as is. Shards are read directly from the source and each folder
    is published atomically, even on an object store, so a restart skips exactly the completed
    shards. ``existing`` is an optional precomputed listing of the target.
    """
    if existing is None:
        existing = stores.list_file_tree(requested.sparkSession, target)
    if extract:
        transfer_fn = shards.extract_shards
        success_status = "extracted"
        completed = shards.occupied_shards(existing)
    else:
        transfer_fn = downloads.copy_shards
        success_status = "copied"
        completed = existing.selectExpr("path AS shard_path")
    plan = materialize(
        requested.join(completed.withColumn("is_done", lit(True)), "shard_path", "left")
    )

    pending = plan.filter("is_done IS NULL").selectExpr("shard_path AS path")
    tars = shards.select_shard_archives(pending, source)
    transfers = transfer_fn(tars, target).withColumn(
        "members", expr("bigint(size(member_names))")
    )

    status_expr = f"""CASE WHEN is_done THEN 'skipped' WHEN members IS NULL THEN 'missing'
                      WHEN problem IS NOT NULL THEN 'error' ELSE '{success_status}' END"""
    outcomes = materialize(
        plan.join(materialize(transfers.drop("member_names")), "shard_path", "left")
        .withColumn("status", expr(status_expr))
        .fillna(0, ["members", "member_bytes"])
        .drop("is_done")
    )
    failed = outcomes.filter("status IN ('missing', 'error')")
    write_reports(
        report_dir, failed_shards=failed.select("shard_path", "status", "problem")
    )
    return outcomes


def repair_shards(
    entries: DataFrame,
    source: stores.Source,
    target: str,
    report_dir: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Repair partially extracted shards, writing only the members that are missing or differ.

    Returns one row per partial shard with its status (``missing``, ``error`` or ``restored``), the
    ``added``, ``replaced`` and ``kept`` member counts, ``written_bytes``, and the number of
    ``pending_recordings`` that still lack a file. Files that match no member name are never
    deleted. ``existing`` is an optional precomputed store DataFrame for the target.
    """
    if existing is None:
        existing = stores.list_file_tree(entries.sparkSession, target)
    entries = materialize(entries.select("shard_path", "folder", "file_id"))
    partial_shards = shards.incomplete_shards(entries, existing).filter(
        "state = 'partial'"
    )
    partial_shards = materialize(partial_shards.select("shard_path"))
    scanned = materialize_as_table(
        shards.scan_checksums(
            shards.select_shard_archives(partial_shards.toDF("path"), source)
        )
    )
    bundle_files = _list_bundle_files(
        entries.join(partial_shards, "shard_path", "left_semi"), existing
    )
    members = materialize(
        _assign_member_actions(scanned.filter("NOT is_shard"), existing, bundle_files)
    )

    changes = members.filter("action != 'kept'")
    # Write missing or empty bundle files last, so a folder never looks complete before it is.
    member_names = ordered_list("member", "is_awaited").alias("names")
    repair_plan = materialize(
        changes.groupBy(col("shard_path").alias("path")).agg(member_names)
    )
    writes = materialize(
        shards.restore_members(
            shards.select_shard_archives(repair_plan, source), target
        )
    )
    status_expr = """CASE WHEN is_shard IS NULL OR is_missing THEN 'missing'
                     WHEN problem IS NOT NULL THEN 'error'
                     WHEN names IS NOT NULL AND write IS NULL THEN 'missing' ELSE 'restored' END"""
    outcomes = materialize(
        partial_shards.join(scanned.filter("is_shard"), "shard_path", "left")
        .join(repair_plan.withColumnRenamed("path", "shard_path"), "shard_path", "left")
        .join(
            writes.selectExpr("shard_path", "struct(problem) AS write"),
            "shard_path",
            "left",
        )
        .withColumn("problem", coalesce("problem", "write.problem"))
        .selectExpr("shard_path", f"{status_expr} AS status", "problem")
    )
    write_reports(report_dir, failed_shards=outcomes.filter("status != 'restored'"))

    restored = members.join(
        outcomes.filter("status = 'restored'"), "shard_path", "left_semi"
    )
    action_counts = restored.groupBy("shard_path").agg(
        *(
            expr(f"count_if(action = '{action}') AS {action}")
            for action in ("added", "replaced", "kept")
        ),
        expr("sum(IF(action = 'kept', 0, member_bytes)) AS written_bytes"),
    )
    written = restored.filter("action != 'kept'").select("path", "member_bytes")
    pending = (
        bundle_files.join(written, "path", "left")
        .filter("coalesce(member_bytes, size_bytes, 0) <= 0")
        .groupBy("shard_path")
        .agg(expr("count(DISTINCT file_id) AS pending_recordings"))
    )
    summary = outcomes.join(action_counts, "shard_path", "left").join(
        pending, "shard_path", "left"
    )
    return summary.drop("problem").fillna(0)


def read_samples(tars: DataFrame, report_dir: str, values: bool = False) -> DataFrame:
    """Decode shards into one row per recording without extracting them; report invalid shards.

    If ``values`` is true, the rows include the media data, so they are not materialized and the
    report is built from a separate scan of the tar headers.
    """
    samples = shards.scan_samples(tars, values=values)
    if values:
        scanned = shards.index_shards(tars)
    else:
        scanned = samples = materialize_as_table(samples)
    write_reports(report_dir, unsound_shards=shards.unsound_shards(scanned))
    return samples.filter("NOT is_shard").drop(
        "is_shard", "is_missing", "problem", "can_retry"
    )


def _list_bundle_files(entries: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``path`` of each entry's four files, with ``size_bytes`` for those that exist."""
    paths = (
        concat(layout.bundle_path(), lit(f".{ext}")) for ext in layout.BUNDLE_EXTENSIONS
    )
    expected = entries.select(
        "shard_path", "file_id", explode(array(*paths)).alias("path")
    )
    return materialize(
        expected.join(existing.select("path", "size_bytes"), "path", "left")
    )


def _assign_member_actions(
    members: DataFrame, existing: DataFrame, bundle_files: DataFrame
) -> DataFrame:
    """Add each member's ``action``, and flag missing or empty bundle files as ``is_awaited``."""
    members = members.selectExpr(
        "shard_path",
        "member",
        "member_bytes",
        "target_path AS path",
        "sha256 AS wanted",
    )
    checksums = stores.compute_checksums(
        apply_bloom_filter(existing, members, ["path"])
    )
    missing_flags = bundle_files.selectExpr(
        "path", "coalesce(size_bytes, 0) <= 0 AS is_awaited"
    )
    action_expr = "IF(is_there, IF(sha256 = wanted, 'kept', 'replaced'), 'added')"
    return (
        members.join(checksums.withColumn("is_there", lit(True)), "path", "left")
        .join(missing_flags, "path", "left")
        .withColumn("action", expr(action_expr))
        .drop("wanted", "sha256", "is_there")
    )
