"""Run a job from the command line, directly or under ``spark-submit``.

A catalog is a CSV file or a table created by load-catalog. A source or input is a directory, an
HTTP URL (if the job needs no file listing), or a packed store whose name ends in .parquet.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from duologue.common.workspace import materialize, qualify_path, scratch_scope
from duologue.functions import layout, registry
from duologue.operators import catalog, cohorts, manifest, sampling, shards, takes
from duologue.operators.interactions import INTERACTION_KEYS
from duologue.plans import (
    cleaning,
    cohort,
    decoding,
    frames,
    imports,
    ingest,
    repacking,
    stereo,
)
from duologue.plans.catalog import load_catalog, merge_release, open_catalog
from duologue.plans.refresh import refresh_bundles
from duologue.plans.selection import select_entries
from duologue.plans.shards import ingest_shards, repair_shards
from duologue.queries.lookup import all_queries
from duologue.session import get_session, local_session
from duologue.sinks.exports import write_reports
from duologue.sources import metadata, stores, tables, web
from duologue.sources.ranges import MetadataError
from duologue.sources.text_files import strip_compression_extension
from duologue.streaming import arrivals, progress

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], int | None]

_STREAMING_JOBS = {
    "pair-arrivals": ("local_files", arrivals.match_arriving_takes),
    "recording-progress": ("remote_objects", progress.track_recordings),
    "rollout": ("remote_objects", progress.track_rollout),
    "speaker-totals": ("vad_segments", progress.track_speakers),
}

_OPTIONS = {
    "catalog": {"required": True, "help": "catalog file or table"},
    "metadata": {"required": True, "help": "folder with the four metadata CSV files"},
    "data": {"required": True, "help": "folder of corpus tables"},
    "source": {"required": True, "help": "where objects or shards are fetched from"},
    "input": {"required": True},
    "output": {"required": True},
    "target": {"required": True, "help": "root of the tree of bundles"},
    "reports": {
        "required": True,
        "help": "folder for the lists of what was rejected or failed",
    },
    "state": {
        "required": True,
        "help": "folder in which the job remembers its progress",
    },
    "label": {"default": catalog.DEFAULT_LABEL},
    "split": {"default": catalog.DEFAULT_SPLIT},
    "keys": {
        "required": True,
        "nargs": "+",
        "help": "keys, or one JSON file that lists them",
    },
    "limit": {"type": int, "help": "take only the first so many keys that match"},
    "files-per-session": {
        "type": int,
        "help": "take only the first so many files of a session",
    },
    "no-video": {"action": "store_true"},
    "groups": {
        "nargs": "*",
        "choices": list(registry.FEATURE_GROUP_MASKS),
        "help": "default: all",
    },
    "dry-run": {
        "action": "store_true",
        "help": "only report the paths that would be fetched",
    },
    "unit": {"choices": sampling.SAMPLING_UNITS, "default": "recordings"},
    "size": {"type": int, "default": 10},
    "seed": {"type": int, "default": sampling.DEFAULT_SEED},
    "all-vendors": {
        "action": "store_true",
        "help": "do not keep to the preferred vendors",
    },
    "batches": {
        "type": int,
        "nargs": "+",
        "help": "default: all of the label and split",
    },
    "archives": {"type": int, "nargs": "+", "help": "default: all of each batch"},
    "listed-in": {
        "help": "catalog that names the shards, if they are at an HTTP address"
    },
    "keep-tars": {
        "action": "store_true",
        "help": "copy the shards instead of unpacking them",
    },
    "where": {
        "default": cohorts.DEFAULT_COHORT,
        "help": "SQL condition for the cohort",
    },
    "all-sessions": {
        "action": "store_true",
        "help": "list every session, not only the cohort's",
    },
    "channel-order": {"choices": list(takes.CHANNEL_ORDERS), "default": "stem"},
    "any-depth": {
        "action": "store_true",
        "help": "also read 24-bit, 32-bit and float WAV files",
    },
    "interval": {
        "help": 'keep running, such as every "1 minute"; default: catch up and end'
    },
    "job": {"required": True, "choices": list(_STREAMING_JOBS)},
    "name": {"required": True, "choices": sorted(all_queries()), "metavar": "QUERY"},
    "files": {
        "required": True,
        "nargs": "+",
        "help": "CSV files, also compressed, or folders",
    },
    "shard-bytes": {
        "type": int,
        "default": repacking.SHARD_BYTES,
        "help": "limit of a new shard",
    },
    "batch-paths": {"nargs": "+", "help": "such as improvised/dev/0000; default: all"},
    "headers-file": {
        "help": 'lines such as "Authorization: Bearer <token>" for an HTTP source'
    },
    "save": {
        "help": "new folder for the result as Parquet; default: show its first rows"
    },
}
_SOURCE_OPTIONS = ("source", "headers-file")
_FETCH_OPTIONS = ("catalog", *_SOURCE_OPTIONS, "target", "reports")
_SCOPE_OPTIONS = ("label", "split")
_SAMPLING_OPTIONS = ("unit", "size", "seed", "all-vendors", "files-per-session")
_REPACK_OPTIONS = ("listed-in", "batch-paths", "shard-bytes")
_MODALITY_OPTIONS = ("no-video", "groups", "dry-run")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the command, and return the exit status."""
    parser = argparse.ArgumentParser("duologue", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="tune Spark for this one machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    options = parser.parse_args(argv)
    spark = local_session() if options.local else get_session()
    try:
        _configure_auth_headers(spark, options)
        with scratch_scope():
            return options.command(spark, options) or 0
    except (MetadataError, stores.ListingNotSupportedError, FileNotFoundError) as error:
        return _fail(str(error))


def _register_command(name: str, *option_names: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, option_names
        return command

    return register


@_register_command("load-catalog", "input", "output", "reports")
def _load_catalog(spark: SparkSession, options: Options) -> None:
    """Validate a catalog file and write its valid rows to a table."""
    _show_counts(
        load_catalog(spark, options.input, options.output, options.reports), "status"
    )


@_register_command("merge-release", "input", "catalog", "reports")
def _merge_release(spark: SparkSession, options: Options) -> None:
    """Upsert a Parquet table of catalog updates into the stored catalog."""
    reader = spark.read.schema(tables.SCHEMAS["filelist_updates"])
    updates = reader.parquet(qualify_path(spark, options.input))
    _show_counts(merge_release(updates, options.catalog, options.reports), "change")


@_register_command("import-csv", "files", "output")
def _import_csv(spark: SparkSession, options: Options) -> int | None:
    """Import arbitrary CSV files as Parquet tables named after the source files."""
    sources = {
        Path(strip_compression_extension(file)).stem: file for file in options.files
    }
    if len(sources) < len(options.files):
        return _fail("Two of the files have the same name")
    for source, table in imports.import_csv_files(
        spark, sources, options.output
    ).items():
        print(f"{source}: {table.count()} records")


@_register_command("interaction-table", "metadata", "output")
def _export_interaction_table(spark: SparkSession, options: Options) -> None:
    """Export one enriched row per interaction as CSV."""
    metadata_tables = metadata.read_metadata_csv(spark, options.metadata)
    cohort.export_interactions(metadata_tables, options.output).orderBy(
        INTERACTION_KEYS
    ).show(5)


@_register_command("cohort", "input", "output", "where", "all-sessions")
def _write_cohort_report(spark: SparkSession, options: Options) -> None:
    """From an exported interaction table, write cohort_report.json and sessions.json."""
    flagged_df = cohort.read_cohort(spark, options.input, options.where)
    cohort.write_report(flagged_df, f"{options.output}/cohort_report.json").show()
    cohort.write_session_list(
        flagged_df, f"{options.output}/sessions.json", options.all_sessions
    )


@_register_command("ingest-recordings", "keys", *_FETCH_OPTIONS, *_MODALITY_OPTIONS)
def _ingest_recordings(spark: SparkSession, options: Options) -> int:
    """Fetch recordings by file id."""
    return _fetch_entries(spark, options, _select_entries(spark, options, "file"))


@_register_command(
    "ingest-pairs",
    "keys",
    *_FETCH_OPTIONS,
    *_SCOPE_OPTIONS,
    "limit",
    *_MODALITY_OPTIONS,
)
def _ingest_pairs(spark: SparkSession, options: Options) -> int:
    """Fetch both speakers' recordings by interaction key."""
    return _fetch_entries(
        spark, options, _select_entries(spark, options, "interaction")
    )


@_register_command(
    "ingest-sessions",
    "keys",
    *_FETCH_OPTIONS,
    *_SCOPE_OPTIONS,
    "limit",
    "files-per-session",
    *_MODALITY_OPTIONS,
)
def _ingest_sessions(spark: SparkSession, options: Options) -> int:
    """Fetch recordings by session key. For speech only, add --no-video --groups metadata."""
    return _fetch_entries(spark, options, _select_entries(spark, options, "session"))


@_register_command(
    "ingest-sample",
    *_FETCH_OPTIONS,
    *_SCOPE_OPTIONS,
    *_SAMPLING_OPTIONS,
    *_MODALITY_OPTIONS,
)
def _ingest_sample(spark: SparkSession, options: Options) -> int:
    """Fetch a reproducible sample of recordings, pairs or sessions."""
    vendors = None if options.all_vendors else catalog.PREFERRED_VENDORS
    entries = open_catalog(spark, options.catalog)
    candidates = catalog.filter_by_scope(entries, options.label, options.split, vendors)
    sample_args = options.unit, options.size, options.seed, options.files_per_session
    return _fetch_entries(
        spark, options, materialize(sampling.sample_entries(candidates, *sample_args))
    )


@_register_command("refresh-bundles", "catalog", *_SOURCE_OPTIONS, "target", "state")
def _refresh_bundles(spark: SparkSession, options: Options) -> None:
    """Rebuild the bundles that have newly published objects."""
    entries = open_catalog(spark, options.catalog)
    store = stores.open_store(spark, options.source, manifest.object_manifest(entries))
    _show_counts(
        refresh_bundles(entries, store, options.target, options.state), "action"
    )


@_register_command(
    "ingest-shards",
    *_FETCH_OPTIONS,
    *_SCOPE_OPTIONS,
    "batches",
    "archives",
    "keep-tars",
)
def _ingest_shards(spark: SparkSession, options: Options) -> int:
    """Extract the shards of the selected batches; exit with status 1 if any shard fails."""
    return _unpack_shards(spark, options, _select_shards(spark, options))


@_register_command("ingest-all-shards", *_FETCH_OPTIONS, "keep-tars")
def _ingest_all_shards(spark: SparkSession, options: Options) -> int:
    """Extract every shard in the corpus; exit with status 1 if any shard fails."""
    return _unpack_shards(
        spark, options, shards.catalog_shards(open_catalog(spark, options.catalog))
    )


@_register_command("repair-shards", *_FETCH_OPTIONS)
def _repair_shards(spark: SparkSession, options: Options) -> int:
    """Repair partially extracted shards; exit with status 1 if any shard fails."""
    entries = open_catalog(spark, options.catalog)
    source = stores.open_source(spark, options.source)
    outcomes = repair_shards(entries, source, options.target, options.reports)
    _show_counts(outcomes, "status")
    return 0 if outcomes.filter("status != 'restored'").isEmpty() else 1


@_register_command(
    "decode-shards",
    "catalog",
    *_SOURCE_OPTIONS,
    "output",
    "reports",
    *_SCOPE_OPTIONS,
    "batches",
    "archives",
)
def _decode_shards(spark: SparkSession, options: Options) -> int:
    """Decode shard audio, tensors and JSON to Parquet; exit with status 1 if any shard fails."""
    selected_shards = _select_shards(spark, options)
    source = stores.open_source(spark, options.source)
    failures = decoding.decode_shards(
        selected_shards, source, options.output, options.reports
    )
    return (
        0
        if failures.filter("member IS NULL").isEmpty()
        else _fail("Some shards were not read")
    )


@_register_command(
    "repack-shards", *_SOURCE_OPTIONS, "output", "state", "reports", *_REPACK_OPTIONS
)
def _repack_shards(spark: SparkSession, options: Options) -> int:
    """Repack batches so no interaction spans shards; exit with status 1 if any shard fails."""
    if qualify_path(spark, options.output) == qualify_path(spark, options.source):
        return _fail("The new shards would replace the source")
    tar_files = _list_shards(
        spark, options.source, options.listed_in, options.batch_paths
    )
    locations = options.output, options.state, options.reports
    members, findings = repacking.repack_shards(
        tar_files, *locations, options.shard_bytes
    )
    print(f"{members.count()} members written")
    return (
        0
        if shards.unsound_shards(findings).isEmpty()
        else _fail("Some shards were not read")
    )


@_register_command("align-frames", "input", "output", "reports")
def _align_frames(spark: SparkSession, options: Options) -> None:
    """Decode the recording pairs in a bundle directory into one table of 30 Hz frames."""
    store = stores.open_store(spark, options.input)
    _show_counts(frames.align_pairs(store, options.output, options.reports), "channel")


@_register_command(
    "preprocess", "input", "output", "reports", "channel-order", "any-depth"
)
def _preprocess(spark: SparkSession, options: Options) -> int:
    """Mix the recording pairs in a bundle directory into a stereo corpus."""
    store = stores.open_store(spark, options.input)
    audio_args = options.channel_order, options.any_depth
    return _report_pair_outcomes(
        stereo.preprocess_pairs(store, options.output, options.reports, *audio_args)
    )


@_register_command("remove-bleed", "input", "output", "reports")
def _remove_bleed(spark: SparkSession, options: Options) -> int:
    """Remove microphone bleed from the pairs in a bundle directory and write them as stereo."""
    store = stores.open_store(spark, options.input)
    return _report_pair_outcomes(
        cleaning.remove_bleed(store, options.output, options.reports)[0]
    )


@_register_command(
    "shards-to-stereo",
    "input",
    "output",
    "state",
    "reports",
    "listed-in",
    "headers-file",
)
def _shards_to_stereo(spark: SparkSession, options: Options) -> None:
    """Build a stereo corpus for each batch of shards without extracting them."""
    tar_files = _list_shards(spark, options.input, options.listed_in)
    outcomes = stereo.shards_to_stereo(
        tar_files, options.output, options.state, options.reports
    )
    stereo.count_pairs(outcomes).show()


@_register_command("cohort-to-stereo", "metadata", *_SOURCE_OPTIONS, "output")
def _cohort_to_stereo(spark: SparkSession, options: Options) -> int:
    """Run all four stages to build the cohort's stereo corpus from the metadata files."""
    metadata_tables = metadata.read_metadata_csv(
        spark, options.metadata, typed_catalog=True
    )
    source = stores.open_source(spark, options.source)
    return _report_pair_outcomes(
        stereo.cohort_to_stereo(metadata_tables, source, options.output)
    )


@_register_command("stream-shards", "input", "target", "output", "state", "interval")
def _stream_shards(spark: SparkSession, options: Options) -> None:
    """Watch a directory, extracting and logging each new tar file once."""
    tar_files = stores.stream_file_tree(spark, options.input, "*.tar")
    locations = options.target, options.output, options.state
    arrivals.ingest_arriving_shards(
        tar_files, *locations, options.interval
    ).awaitTermination()


@_register_command("stream", "job", "data", "output", "state", "interval")
def _stream(spark: SparkSession, options: Options) -> None:
    """Stream new rows from a corpus table and incrementally update an output table."""
    table, job = _STREAMING_JOBS[options.job]
    stream_df = tables.stream_table(spark, qualify_path(spark, options.data), table)
    job(stream_df, options.output, options.state, options.interval).awaitTermination()


@_register_command("query", "name", "data", "save")
def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query against a directory of corpus tables."""
    result = all_queries()[options.name](spark, qualify_path(spark, options.data))
    if options.save:
        result.write.parquet(qualify_path(spark, options.save))
    else:
        result.show()


def _configure_auth_headers(spark: SparkSession, options: Options) -> None:
    """Load HTTP auth headers from a file, since process arguments are visible to other users."""
    option_values = vars(options)
    if option_values.get("headers_file"):
        text = Path(options.headers_file).read_text(encoding="utf-8")
        lines = (line.partition(":") for line in text.splitlines())
        headers = {name.strip(): value.strip() for name, colon, value in lines if colon}
        web.set_auth_headers(
            spark, option_values.get("source") or option_values["input"], headers
        )


def _list_shards(
    spark: SparkSession,
    location: str,
    catalog_path: str | None,
    batches: Sequence[str] | None = None,
) -> DataFrame:
    shard_filter = layout.has_extension("path", "tar")
    if batches:
        shard_filter &= layout.directory("path").isin(
            [batch.strip("/") for batch in batches]
        )
    expected_paths = None
    if catalog_path:
        expected_paths = (
            open_catalog(spark, catalog_path)
            .selectExpr("shard_path AS path")
            .filter(shard_filter)
        )
    return stores.open_store(spark, location, expected_paths).filter(shard_filter)


def _select_entries(spark: SparkSession, options: Options, key_type: str) -> DataFrame:
    """Return the catalog entries selected by the key, scope and limit options."""
    option_values = vars(options)
    fields = {
        name: option_values.get(name) for name in (*_SCOPE_OPTIONS, "files_per_session")
    }
    fields["max_groups"] = option_values.get("limit")
    if options.keys[0].endswith(".json"):
        requests_df = metadata.read_requests(spark, options.keys[0], key_type, **fields)
    else:
        requests_df = metadata.make_request(
            spark, key_type, key_list=options.keys, **fields
        )
    return select_entries(
        requests_df, open_catalog(spark, options.catalog), key_type, options.reports
    )


def _select_shards(spark: SparkSession, options: Options) -> DataFrame:
    scope = {"label": options.label, "split": options.split}
    filters = {"batch_list": options.batches, "archive_list": options.archives}
    requests_df = metadata.make_request(spark, "batch", **scope, **filters)
    return shards.requested_shards(requests_df, open_catalog(spark, options.catalog))


def _fetch_entries(spark: SparkSession, options: Options, entries: DataFrame) -> int:
    if entries.isEmpty():
        return _fail("No recording matches")
    selection_mask = registry.build_selection_mask(not options.no_video, options.groups)
    if options.dry_run:
        write_reports(
            options.reports, manifest=manifest.object_manifest(entries, selection_mask)
        )
        return 0
    source = stores.open_source(spark, options.source)
    outcomes = ingest.ingest_entries(
        entries, source, options.target, options.reports, selection_mask
    )
    _show_counts(outcomes, "status")
    if outcomes.filter("failed > 0").isEmpty():
        return 0
    return _fail("Some objects did not arrive; run the command again")


def _unpack_shards(
    spark: SparkSession, options: Options, selected_shards: DataFrame
) -> int:
    source = stores.open_source(spark, options.source)
    outcomes = ingest_shards(
        selected_shards,
        source,
        options.target,
        options.reports,
        extract=not options.keep_tars,
    )
    summary = shards.summarize_run(outcomes)
    write_reports(options.reports, run_summary=summary.orderBy("scope"))
    _show_counts(outcomes, "status")
    return 0 if summary.filter("scope = 'all'").first().success else 1


def _report_pair_outcomes(outcomes: DataFrame) -> int:
    num_found, num_written = stereo.count_pairs(outcomes).first()
    print(f"{num_written} of {num_found} pairs written")
    return 0 if num_found else _fail("No pair of audio files was found")


def _show_counts(df: DataFrame, column: str) -> None:
    df.groupBy(column).count().orderBy(column).show()


def _fail(message: str) -> int:
    print(message, file=sys.stderr)
    return 1
