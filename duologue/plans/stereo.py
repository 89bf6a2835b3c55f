"""Build a stereo corpus from bundles, from tar shards, or end to end from the metadata.

A corpus consists of ``wavs/<interaction_key>.wav``, ``vad/<interaction_key>.json`` and
``channel_map.csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit

from duologue.common.joins import apply_bloom_filter
from duologue.common.staging import Staging
from duologue.common.tasks import spread
from duologue.common.workspace import materialize, materialize_as_table, qualify_path
from duologue.functions import layout
from duologue.operators import catalog, shards, stereo, takes
from duologue.operators.interactions import INTERACTION_KEYS
from duologue.plans import cohort, ingest
from duologue.plans.waves import WAVE_BYTES, WaveResult, batch_folder, run_waves
from duologue.sinks.exports import write_reports
from duologue.sinks.files import write_files
from duologue.sources import stores
from duologue.sources.archives import DeferredMembers
from duologue.sources.metadata import Metadata, read_requests


def preprocess_pairs(
    store: DataFrame,
    target: str,
    report_dir: str,
    channel_order: str = "stem",
    any_depth: bool = False,
) -> DataFrame:
    """Write a stereo corpus from a directory tree of bundles and return one outcome per pair.

    ``problem`` is null for pairs that were written successfully. A rerun overwrites the same files.
    """
    store = store.withColumn("corpus", lit(""))
    take_counts = materialize(takes.count_takes(store, ["corpus"], channel_order))
    pairs = take_counts.filter("takes = 2")
    sidecars = takes.read_sidecars(takes.filter_candidate_sidecars(store, pairs))
    outcomes = materialize(
        stereo.write_pairs(pairs, store, sidecars, target, any_depth)
    )
    stereo.write_channel_maps(
        outcomes, store.sparkSession.sql("SELECT '' AS corpus"), target
    )
    report_pairs(take_counts, outcomes, report_dir)
    return outcomes


def merge_voice_activity(store: DataFrame, target: str, report_dir: str) -> DataFrame:
    """Write only the ``vad`` files, and return each written pair's ``segments`` per channel."""
    pairs = materialize(
        takes.with_segments(takes.find_pairs(store), takes.read_sidecars(store))
    )
    valid_pairs = pairs.filter("NOT has_bad_sidecar")
    path = expr("concat('vad/', interaction_key, '.json') AS path")
    write_files(valid_pairs.select(path, takes.vad_json().alias("content")), target)
    write_reports(
        report_dir,
        bad_sidecars=pairs.filter("has_bad_sidecar").select("interaction_key"),
    )
    return takes.channels(
        valid_pairs,
        "interaction_key",
        file_id="take_{own}.file_id",
        segments="transform(segments_{own}, s -> array(s.start_s, s.end_s))",
    )


def shards_to_stereo(
    tars: DataFrame,
    target: str,
    state_dir: str,
    report_dir: str,
    wave_bytes: int = WAVE_BYTES,
) -> DataFrame:
    """Write one stereo corpus per batch directly from its shards; return this run's outcomes.

    Shards are not extracted. Batches are processed in waves of about ``wave_bytes``, and a restart
    skips those marked complete in ``state_dir``. The reports also cover batches from earlier runs.
    If a server does not support range requests, each shard is downloaded once and its audio files
    are staged in the target until the wave ends.
    """
    outcomes, findings = run_waves(
        tars, state_dir, lambda *args: _mix_batches(*args, target), wave_bytes
    )
    invalid = shards.unsound_shards(findings.filter("shard_path IS NOT NULL"))
    report_pairs(
        findings, findings.filter("takes = 2"), report_dir, unsound_shards=invalid
    )
    return outcomes


def cohort_to_stereo(
    metadata: Metadata, source: stores.Source, folder: str
) -> DataFrame:
    """Aggregate metadata, select the cohort, fetch its sessions and mix the pairs under ``folder``.

    Each stage reads the previous stage's output, so any stage can be rerun independently.
    """
    spark = metadata.filelist.sparkSession
    table_path, sessions_path, bundle_dir, report_dir = (
        f"{folder}/{name}"
        for name in ("interactions", "sessions.json", "bundles", "reports")
    )
    cohort.export_interactions(metadata, table_path)
    required_cols = [
        *INTERACTION_KEYS,
        "relationship_detail",
        "in_cohort",
        "has_all_scores",
    ]
    interactions = materialize(
        cohort.read_cohort(spark, table_path).select(required_cols)
    )
    cohort.write_report(interactions, f"{folder}/cohort_report.json")
    cohort.write_session_list(interactions, sessions_path)

    entries = materialize(
        catalog.filter_by_scope(catalog.entries(metadata.filelist), "naturalistic")
    )
    # The session list has no split information, so request each session in every split it is in.
    sessions = read_requests(spark, sessions_path, "session")
    sessions = sessions.withColumn("session_key", explode("key_list"))
    fetch_requests = (
        spread(sessions.drop("key_list", *catalog.SCOPE_KEYS), "session_key")
        .join(
            entries.select(*catalog.SCOPE_KEYS, "session_key").distinct(),
            "session_key",
            "left",
        )
        .withColumn("key_list", array("session_key"))
    )
    ingest.ingest_sessions(fetch_requests, entries, source, bundle_dir, report_dir)
    return preprocess_pairs(
        stores.list_file_tree(spark, bundle_dir), f"{folder}/stereo", report_dir
    )


def count_pairs(outcomes: DataFrame) -> DataFrame:
    """Return a single row with the number of pairs ``found`` and ``written``."""
    return outcomes.selectExpr(
        "count(*) AS found", "count_if(problem IS NULL) AS written"
    )


def report_pairs(
    found: DataFrame, outcomes: DataFrame, report_dir: str, **extra_reports: DataFrame
) -> None:
    """Report interactions without exactly two takes, failed pairs and pair counts."""
    write_reports(
        report_dir,
        skipped_interactions=found.filter("takes != 2").select(
            *stereo.PAIR_KEYS, "takes"
        ),
        failed_pairs=outcomes.filter("problem IS NOT NULL").select(
            *stereo.PAIR_KEYS, "problem"
        ),
        pair_counts=count_pairs(outcomes),
        **extra_reports,
    )


def _build_report_rows(
    index: DataFrame, found: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Build the report input: one row per pair, skipped interaction and invalid shard."""
    pairs = outcomes.selectExpr(
        *stereo.PAIR_KEYS, "2L AS takes", "problem", "can_retry"
    )
    skipped = found.filter("takes != 2").select(*stereo.PAIR_KEYS, "takes")
    invalid = shards.unsound_shards(index).withColumn(
        "corpus", batch_folder("shard_path")
    )
    return pairs.unionByName(skipped, True).unionByName(invalid, True)


def _mix_batches(tars: DataFrame, corpora: DataFrame, target: str) -> WaveResult:
    tars = apply_bloom_filter(tars, corpora, ["corpus"])

    def load_members(
        extension: str, deferred: DeferredMembers = DeferredMembers()
    ) -> DataFrame:
        members = shards.member_store(tars, [extension], deferred)
        return members.withColumn("corpus", batch_folder("shard_path"))

    with Staging(qualify_path(tars.sparkSession, target)) as staging:
        # The first pass lists the members and parses the sidecars. Audio is staged only if the
        # server lacks range requests, where rereading it would download all preceding bytes again.
        listing = load_members(
            "json",
            DeferredMembers((".wav",), f"{staging.location}/{staging.reserve()}"),
        )
        index = takes.parse_sidecars(listing).join(corpora, "corpus", "left_semi")
        index = materialize_as_table(index)
        sidecars = index.filter(layout.has_extension("path", "json"))
        audio = load_members("wav") if stores.is_packed(tars) else index
        take_counts = materialize(takes.count_takes(index, ["corpus"]))
        outcomes = stereo.write_pairs(
            take_counts.filter("takes = 2"), audio, sidecars, target
        )
    for channel in (0, 1):
        source_shards = index.selectExpr(
            f"path AS path_{channel}", f"shard_path AS shard_{channel}"
        )
        outcomes = outcomes.join(source_shards, f"path_{channel}")
    outcomes = materialize(outcomes)
    stereo.write_channel_maps(outcomes, corpora, target)
    return WaveResult(outcomes, _build_report_rows(index, take_counts, outcomes))
