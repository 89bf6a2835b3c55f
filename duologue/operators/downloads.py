"""Copy tar shards unchanged using resumable multipart downloads.

Large shards are split into byte ranges that tasks fetch independently. Each completed part is
stored under the target at a path that identifies the shard and its version, so the part files act
as checkpoints. After an executor loss, a failed transfer or an interrupted job, only missing parts
are fetched. A run deletes its own parts once their tar is published; parts from earlier runs remain.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duologue.codecs.tar import TarMember, index_members
from duologue.common.filesystem import STAGING_PREFIX
from duologue.common.staging import Staging, validate_relative_path
from duologue.common.tasks import Record, flat_map_rows, spread, write_rows
from duologue.common.workspace import materialize
from duologue.operators.shards import TRANSFER_SCHEMA, transfer
from duologue.sources import stores, transport

PART_BYTES = 128 << 20
PARTS_FOLDER = f"{STAGING_PREFIX}parts"

_COPY_RESULT_SCHEMA = f"{TRANSFER_SCHEMA}, parts int, fetched_parts int"
_PART_SCHEMA = "path string, body string, version string, folder string, part int"


def copy_shards(
    shards: DataFrame, target: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Atomically copy each valid shard to its ``path`` under ``target``.

    Returns the same rows as ``extract_shards``, plus each shard's total ``parts`` and the number
    downloaded in this run, ``fetched_parts``. A shard is copied as a single part if it is small or
    packed, or if its server does not support range requests or report object versions.
    """
    bodies = stores.select_bodies(shards, "path")
    if stores.is_packed(shards):
        return materialize(write_rows(bodies, target, _copy_whole, _COPY_RESULT_SCHEMA))
    plan = materialize(
        flat_map_rows(bodies, partial(_plan_parts, part_bytes=part_bytes), _PART_SCHEMA)
    )
    single_part_results = write_rows(
        plan.filter("part IS NULL"), target, _copy_whole, _COPY_RESULT_SCHEMA
    )

    run = uuid.uuid4().hex
    fetch_schema = f"{_PART_SCHEMA}, stored string, is_new boolean, problem string"
    planned_parts = spread(plan.filter("part IS NOT NULL"), "path", "part")
    parts = materialize(
        write_rows(planned_parts, target, partial(_fetch_part, run=run), fetch_schema)
    )
    multipart_results = write_rows(
        parts, target, _merge_parts, _COPY_RESULT_SCHEMA, ["path"], ["part"]
    )
    results = materialize(single_part_results.union(multipart_results))

    finished_shards = results.filter("NOT can_retry <=> true").select(
        col("shard_path").alias("path")
    )
    cleanup_folders = spread(
        parts.join(finished_shards, "path", "left_semi").select("folder").distinct(),
        "folder",
    )
    cleanup = write_rows(
        cleanup_folders, target, partial(_remove_own_parts, run=run), "folder string"
    )
    cleanup.write.format("noop").mode("append").save()
    return results


def _plan_parts(shard: Record, part_bytes: int) -> Iterator[Record]:
    """Yield one row per part, or the unchanged shard row for a single-part copy."""
    try:
        size, version, supports_ranges = transport.stat_object(shard["body"])
    except transport.FetchError:
        size = version = supports_ranges = None
    if not (supports_ranges and version and size and size > part_bytes):
        yield shard
        return
    fingerprint = hashlib.sha256(
        repr((shard["body"], size, version, part_bytes)).encode()
    )
    shard |= {
        "version": version,
        "folder": f"{PARTS_FOLDER}/{fingerprint.hexdigest()[:32]}",
    }
    for part_number, offset in enumerate(range(0, size, part_bytes)):
        body = transport.slice_body(
            shard["body"], offset, min(part_bytes, size - offset)
        )
        yield shard | {"part": part_number, "body": body}


def _fetch_part(part: Record, staging: Staging, run: str) -> Iterator[Record]:
    selector = fs.FileSelector(f"{staging.root}/{part['folder']}", True, recursive=True)
    for file in staging.filesystem.get_file_info(selector):
        if file.is_file and file.base_name == str(part["part"]):
            yield part | {
                "stored": posixpath.relpath(file.path, staging.root),
                "is_new": False,
            }
            return
    part_path = f"{part['folder']}/{run}/{part['part']}"
    try:
        with staging.create(part_path) as output:
            output.writelines(_read_blocks([part["body"]]))
        if (
            transport.stat_object(transport.strip_byte_range(part["body"])).version
            != part["version"]
        ):
            raise transport.TransferFailed("the shard changed during the transfer")
    except transport.FetchError as error:
        staging.discard()
        yield part | {"problem": f"part {part['part']}: {error}"}
    else:
        staging.publish()
        yield part | {"stored": part_path, "is_new": True}


def _merge_parts(parts: Iterator[Record], staging: Staging) -> Iterator[Record]:
    parts = list(parts)

    def write_shard(row: Record, staging: Staging) -> list[TarMember]:
        if error := next(filter(None, (part["problem"] for part in parts)), None):
            raise transport.TransferFailed(error)
        return _assemble_shard(
            row["path"], [f"{staging.location}/{p['stored']}" for p in parts], staging
        )

    counts = {
        "parts": len(parts),
        "fetched_parts": sum(bool(part["is_new"]) for part in parts),
    }
    return (result | counts for result in transfer(parts[0], staging, write_shard))


def _copy_whole(shard: Record, staging: Staging) -> Iterator[Record]:
    results = transfer(
        shard,
        staging,
        lambda row, _: _assemble_shard(row["path"], [row["body"]], staging),
    )
    return (
        row | {"parts": 1, "fetched_parts": int(not row.get("can_retry"))}
        for row in results
    )


def _assemble_shard(
    path: str, bodies: Iterable[transport.Body], staging: Staging
) -> list[TarMember]:
    """Concatenate ``bodies`` and publish the result at ``path`` if it is a valid tar archive."""
    validate_relative_path(path)
    with staging.stage_folder([("copy", _read_blocks(bodies))]) as staged:
        with transport.open_body(f"{staging.location}/{staged.path}/copy") as stream:
            members = index_members(stream)
        staging.adopt(f"{staged.path}/copy", path)
        staging.publish()
    return members


def _read_blocks(bodies: Iterable[transport.Body]) -> Iterator[bytes]:
    for body in bodies:
        with transport.open_body(body) as stream:
            yield from transport.read_blocks(stream)


def _remove_own_parts(row: Record, staging: Staging, run: str) -> Iterator[Record]:
    run_dir = f"{staging.root}/{row['folder']}/{run}"
    if staging.filesystem.get_file_info(run_dir).type == fs.FileType.Directory:
        staging.filesystem.delete_dir(run_dir)
    yield row
