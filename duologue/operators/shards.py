"""Select, scan and extract tar shards.

A shard is valid if it can be read in full and no member can escape its extraction folder. Members
of invalid shards are excluded from all results. Each shard is read in one sequential pass, so the
source need not support range requests. Rows are emitted and files are published only after the
end-of-archive marker has been read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, explode, expr, lit, split, when

from duologue.codecs import DecodeError
from duologue.codecs.tar import (
    TarMember,
    group_samples,
    deduplicate_members,
    iter_members,
)
from duologue.common.filesystem import MANIFEST, STARTED
from duologue.common.joins import apply_bloom_filter, with_join_hint
from duologue.common.staging import StagedFolder, Staging, UnsafePathError
from duologue.common.tasks import Record, flat_map_rows, write_rows
from duologue.common.workspace import get_checkpoint_dir
from duologue.functions import layout
from duologue.functions.aggregates import total
from duologue.operators import media
from duologue.operators.catalog import SCOPE_KEYS
from duologue.operators.requests import filter_by_kind
from duologue.sources import stores, transport
from duologue.sources.archives import DeferredMembers, scan_member_bodies

BATCH_KEYS = [*SCOPE_KEYS, "batch_idx"]
SHARD_KEYS = [*BATCH_KEYS, "archive_idx"]

# Set this to false for mounted object stores that rename a folder by moving one file at a time.
RENAME_FOLDERS_CONF = "spark.duologue.renameFolders"

TRANSFER_SCHEMA = f"shard_path string, member_names array<string>, member_bytes bigint, {transport.PROBLEM_SCHEMA}"

_MEMBER_SCHEMA = "member string, member_bytes bigint"

_ShardReader = Callable[[transport.Body, Staging], Iterable[Record]]
_ShardWriter = Callable[[Record, Staging], list[TarMember]]


def catalog_shards(entries: DataFrame) -> DataFrame:
    """Return the shards referenced by the catalog entries, with their recording counts."""
    return entries.groupBy("shard_path", *SHARD_KEYS).agg(
        expr("count(*) AS recordings")
    )


def requested_shards(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Expand batch requests into distinct shards.

    Explicit lists are not validated against the catalog. A null list selects all batches in the
    scope, or all archives in the batch.
    """
    catalog_keys = entries.select(SHARD_KEYS).distinct()
    batch_requests = (
        filter_by_kind(requests, "batch")
        .select(*SCOPE_KEYS, "batch_list", "archive_list")
        .distinct()
    )
    batches = _explode_list_or_all(
        batch_requests, "batch_list", catalog_keys.select(BATCH_KEYS).distinct()
    ).distinct()
    shards = _explode_list_or_all(batches, "archive_list", catalog_keys).distinct()
    return shards.select(
        layout.folder_to_shard_path(layout.folder_path()).alias("shard_path"),
        *SHARD_KEYS,
    )


def select_shard_archives(requested: DataFrame, source: stores.Source) -> DataFrame:
    """Return a store of the shards matching ``requested`` on ``path``.

    ``requested`` must be materialized. Its columns are included in the result.
    """
    if isinstance(source, str):
        return stores.with_uri(requested, source)
    return apply_bloom_filter(source, requested, ["path"]).join(
        with_join_hint(requested), "path"
    )


def occupied_shards(files: DataFrame) -> DataFrame:
    """Return the ``shard_path`` of each folder with files at any depth and no pending manifest."""
    name = layout.file_name("path")
    pending_delta = when(name == STARTED, 1).when(name == MANIFEST, -1).otherwise(0)
    by_directory = files.groupBy(split(layout.directory("path"), "/").alias("steps"))
    folders = "transform(steps, (step, n) -> array_join(slice(steps, 1, n + 1), '/'))"
    return (
        by_directory.agg(F.sum(pending_delta).alias("awaited"))
        .selectExpr("*", f"posexplode({folders}) AS (depth, folder)")
        .groupBy(layout.folder_to_shard_path("folder").alias("shard_path"))
        .agg(expr("any(awaited > 0 AND depth + 1 = size(steps)) AS is_uncommitted"))
        .filter("NOT is_uncommitted")
        .select("shard_path")
    )


def incomplete_shards(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Return the shards in which any of a recording's four files is missing or empty."""
    bundle_status = (
        files.filter(layout.has_extension("path", *layout.BUNDLE_EXTENSIONS))
        .filter("size_bytes > 0")
        .groupBy(layout.strip_extension("path").alias("bundle"))
        .agg(expr(f"count(*) = {len(layout.BUNDLE_EXTENSIONS)} AS is_whole"))
    )
    return (
        entries.select("shard_path", layout.bundle_path())
        .join(bundle_status, "bundle", "left")
        .groupBy("shard_path")
        .agg(
            expr("count(*) AS recordings"),
            expr("count_if(is_whole) AS present_recordings"),
        )
        .filter("present_recordings < recordings")
        .join(
            occupied_shards(files).selectExpr("*", "'partial' AS state"),
            "shard_path",
            "left",
        )
        .fillna({"state": "absent"})
        .select("shard_path", "state", "recordings", "present_recordings")
    )


def pending_shards(
    entries: DataFrame, files: DataFrame, shards: DataFrame
) -> DataFrame:
    """Return ``incomplete_shards`` with each shard's listed size."""
    sizes = shards.selectExpr("path AS shard_path", "size_bytes")
    return incomplete_shards(entries, files).join(sizes, "shard_path", "left")


def shard_sizes(entries: DataFrame, source: stores.Source) -> DataFrame:
    """Return the download size of each shard and of its batch, in GiB."""
    shards = catalog_shards(entries)
    if isinstance(source, str):
        source = stores.probe_paths(shards.selectExpr("shard_path AS path"), source)
    sizes = source.selectExpr(
        "path AS shard_path", f"size_bytes / {1024**3} AS size_gb"
    )
    shards_with_size = shards.join(sizes, "shard_path", "left")
    batch_sizes = shards_with_size.groupBy(BATCH_KEYS).agg(
        expr("sum(size_gb) AS batch_gb")
    )
    return shards_with_size.join(batch_sizes, BATCH_KEYS).select(
        *shards_with_size.columns, "batch_gb"
    )


def index_shards(shards: DataFrame) -> DataFrame:
    """List each member's ``shard_path``, ``member`` and ``member_bytes`` using only tar headers.

    Like all shard scans, this also emits one status row per shard, flagged by ``is_shard``. Its
    ``problem`` explains why the shard is invalid, or is null for a valid shard.
    """
    return _scan(shards, partial(_read_members, endings=()), _MEMBER_SCHEMA)


def scan_checksums(shards: DataFrame) -> DataFrame:
    """Scan shards for the ``target_path`` and ``sha256`` each member will have once extracted."""
    members = _scan(shards, _read_checksums, f"{_MEMBER_SCHEMA}, sha256 string")
    return members.withColumn("target_path", _unpacked_path())


def member_checksums(shards: DataFrame) -> DataFrame:
    """Return the member rows of ``scan_checksums``, without the shard status rows."""
    members = scan_checksums(shards).filter("NOT is_shard")
    return members.select(
        "shard_path", "member", "target_path", "member_bytes", "sha256"
    )


def member_store(
    shards: DataFrame,
    content_extensions: Sequence[str],
    later: DeferredMembers = DeferredMembers(),
) -> DataFrame:
    """Scan shard members, adding the ``path`` each would have after extraction.

    ``content`` is loaded only for ``content_extensions``. If a shard is addressed by URI, each
    member gets a ``uri`` for its byte range, so dropping ``content`` gives a URI-addressed store.
    If the server does not support range requests, the ``uri`` of a member deferred by ``later``
    points to a copy instead.
    """
    read = partial(
        _read_members,
        endings=tuple(f".{ext}" for ext in content_extensions),
        later=later,
    )
    members = _scan(shards, read, f"{_MEMBER_SCHEMA}, content binary, uri string")
    return members.withColumn("path", _unpacked_path())


def scan_samples(
    shards: DataFrame,
    extensions: Sequence[str] = layout.BUNDLE_EXTENSIONS,
    values: bool = False,
) -> DataFrame:
    """Scan shards into one row per sample, decoding the members with the given extensions.

    Members belong to the same sample if their paths match up to the first dot in the file name,
    even if they are not adjacent. Samples are assembled in the task that reads the shard, so
    decoded ``values`` are never shuffled.
    """
    read = partial(_read_samples, extensions=tuple(extensions), values=values)
    return _scan(
        shards,
        read,
        f"sample_key string, extensions array<string>, {media.DECODED_SCHEMA}",
    )


def unsound_shards(scan: DataFrame) -> DataFrame:
    """Return the shards that a scan skipped, with the error for each."""
    return scan.filter("problem IS NOT NULL").select(
        "shard_path", "problem", "can_retry"
    )


def extract_shards(shards: DataFrame, target: str, complete: bool = False) -> DataFrame:
    """Atomically extract each valid shard into its folder under ``target``.

    A non-empty folder is left unchanged unless ``complete`` is set, in which case missing or
    differing members are written to it. If the target cannot rename folders, each folder is
    committed with a manifest. The result is lazy, so it also works for streaming queries.
    ``problem`` is null on success.
    """
    rows = stores.select_bodies(
        shards, "path", layout.shard_to_folder_path("path").alias("folder")
    )
    rename = shards.sparkSession.conf.get(RENAME_FOLDERS_CONF, "true").lower() == "true"
    unpack = partial(_unpack, complete=complete, rename=rename)
    return write_rows(rows, target, partial(transfer, store=unpack), TRANSFER_SCHEMA)


def restore_members(shards: DataFrame, target: str) -> DataFrame:
    """Like ``extract_shards``, but write only the members in each row's ``names``, in order."""
    rows = stores.select_bodies(
        shards, "path", "names", layout.shard_to_folder_path("path").alias("folder")
    )
    return write_rows(rows, target, partial(transfer, store=_restore), TRANSFER_SCHEMA)


def transfer(row: Record, staging: Staging, store: _ShardWriter) -> Iterator[Record]:
    """Write a shard and yield its ``TRANSFER_SCHEMA`` row.

    Runs inside a Spark task. Yields nothing if the shard is missing.
    """
    members, error_fields = [], {}
    try:
        members = store(row, staging)
    except transport.ObjectMissing:
        return
    except (transport.TransferFailed, DecodeError, UnsafePathError) as error:
        error_fields = transport.describe_problem(error)
    yield error_fields | {
        "shard_path": row["path"],
        "member_names": [member.name for member in members],
        "member_bytes": sum(member.size for member in members),
    }


def summarize_run(outcomes: DataFrame) -> DataFrame:
    """Aggregate shard ingestion outcomes per batch, per label and split, and overall."""
    batches = outcomes.groupBy(BATCH_KEYS).agg(
        expr("count(*) AS shards"),
        expr("count_if(status IN ('extracted', 'copied')) AS extracted"),
        expr("count_if(status = 'skipped') AS skipped"),
        expr("count_if(status IN ('missing', 'error')) AS failed"),
        expr("sum(members) AS members"),
    )
    count_columns = ("shards", "extracted", "skipped", "failed", "members")
    totals = [total(name).alias(name) for name in count_columns]
    return (
        batches.select(layout.batch_path().alias("scope"), *count_columns)
        .union(batches.groupBy(concat_ws("/", *SCOPE_KEYS)).agg(*totals))
        .union(batches.agg(lit("all"), *totals))
        .withColumn("success", expr("failed = 0"))
    )


def _explode_list_or_all(
    df: DataFrame, list_column: str, catalog_keys: DataFrame
) -> DataFrame:
    """Explode a list into the last column of ``catalog_keys``, using all known values if null."""
    *parent_keys, value_column = catalog_keys.columns
    explicit = df.withColumn(value_column, explode(list_column)).filter(
        f"{value_column} >= 0"
    )
    from_catalog = df.filter(f"{list_column} IS NULL").join(catalog_keys, parent_keys)
    return explicit.unionByName(from_catalog).drop(list_column)


def _unpacked_path() -> Column:
    return concat(layout.shard_to_folder_path("shard_path"), lit("/"), "member")


def _scan(shards: DataFrame, read: _ShardReader, fields: str) -> DataFrame:
    schema = f"shard_path string, is_shard boolean, is_missing boolean, {transport.PROBLEM_SCHEMA}"
    scan = partial(
        _scan_shard, read=read, scratch=get_checkpoint_dir(shards.sparkSession)
    )
    return flat_map_rows(
        stores.select_bodies(shards, "path"), scan, f"{schema}, {fields}"
    )


def _scan_shard(row: Record, read: _ShardReader, scratch: str) -> Iterator[Record]:
    """Yield the shard's status row, followed by the records from ``read``.

    ``read`` must traverse the entire shard before returning, but may decode lazily afterwards.
    """
    results, error_fields = [], {}
    with Staging(scratch) as staging:
        try:
            results = read(row["body"], staging)
        except (transport.FetchError, DecodeError) as error:
            error_fields = transport.describe_problem(error)
            error_fields["is_missing"] = isinstance(error, transport.ObjectMissing)
        yield {"shard_path": row["path"], "is_shard": True, **error_fields}
        for result in results:
            yield {"shard_path": row["path"], "is_shard": False, **result}


def _read_members(
    shard: transport.Body,
    aside: Staging,
    endings: tuple[str, ...],
    later: DeferredMembers = DeferredMembers(),
) -> Iterator[Record]:
    def get_member_uri(member: TarMember, body: transport.Body) -> str:
        is_deferred = member.name.endswith(later.endings)
        return (
            body
            if is_deferred
            else transport.slice_body(shard, member.offset, member.size)
        )

    def to_record(member: TarMember, body: transport.Body) -> Record:
        return {
            "member": member.name,
            "member_bytes": member.size,
            "uri": get_member_uri(member, body) if isinstance(shard, str) else None,
            "content": (
                transport.read_body(body) if member.name.endswith(endings) else None
            ),
        }

    bodies = scan_member_bodies(
        shard, lambda name: name.endswith(endings), aside, later
    )
    return map(to_record, bodies, bodies.values())


def _read_checksums(shard: transport.Body, _: Staging) -> Iterable[Record]:
    checksums = {}
    with transport.open_body(shard) as stream:
        for name, offset, size in iter_members(stream):
            digest = hashlib.sha256()
            for block in transport.read_blocks(stream, offset, size):
                digest.update(block)
            checksums[name] = {
                "member": name,
                "member_bytes": size,
                "sha256": digest.hexdigest(),
            }
    return checksums.values()


def _read_samples(
    shard: transport.Body, aside: Staging, extensions: tuple[str, ...], values: bool
) -> Iterator[Record]:
    def decode_sample(key: str, bodies: dict[str, transport.Body]) -> Record:
        sample = {"sample_key": key, "extensions": sorted(bodies)}
        for extension in bodies.keys() & extensions:
            sample |= media.decode_body(extension, bodies[extension], values) or {}
        return sample

    # Without values, only a video's size is needed, and the tar header provides it.
    suffixes = tuple(
        f".{extension}" for extension in extensions if values or extension != "mp4"
    )
    samples = group_samples(
        scan_member_bodies(shard, lambda name: name.endswith(suffixes), aside)
    )
    return map(decode_sample, samples, samples.values())


@contextmanager
def _stage_members(
    shard: transport.Body, staging: Staging, names: Container[str] | None = None
) -> Iterator[tuple[StagedFolder, list[TarMember]]]:
    """Extract the members in ``names`` (default: all) of a valid shard to a private staging folder.

    Yields the folder and the shard's full member list.
    """
    all_members = []

    def iter_files() -> Iterator[tuple[str, Iterator[bytes]]]:
        with transport.open_body(shard) as stream:
            for member in iter_members(stream):
                all_members.append(member)
                if names is None or member.name in names:
                    yield member.name, transport.read_blocks(
                        stream, member.offset, member.size
                    )

    with staging.stage_folder(iter_files()) as folder:
        yield folder, deduplicate_members(all_members)


def _unpack(
    row: Record, staging: Staging, complete: bool, rename: bool
) -> list[TarMember]:
    with _stage_members(row["body"], staging) as (staged, members):
        if not staging.publish_folder(staged, row["folder"], rename) and complete:
            staging.publish_into(
                staged, row["folder"], staging.differing(staged, row["folder"])
            )
    return members


def _restore(row: Record, staging: Staging) -> list[TarMember]:
    with _stage_members(row["body"], staging, set(row["names"])) as (staged, members):
        if not {member.name for member in members}.issuperset(row["names"]):
            raise transport.TransferFailed(
                "the shard has changed since it was compared"
            )
        staging.publish_into(staged, row["folder"], row["names"])
    return members
