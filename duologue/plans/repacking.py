"""Repack tar shards so that all recordings of an interaction are in the same shard.

In the published dataset, the two sides of a conversation are usually in different shards of a
batch, so a streaming loader cannot read them together. This job reads each shard once,
sequentially, and stages its members in the target. Only member metadata is shuffled to plan the new
shards; the task that writes a shard reads the member contents from the staging files.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, count, takewhile
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duologue.codecs import DecodeError, tar
from duologue.common.bins import assign_bins
from duologue.common.joins import apply_bloom_filter
from duologue.common.ordering import top_n_per_group
from duologue.common.staging import (
    Staging,
    UnsafePathError,
    validate_relative_path,
    create_unique,
)
from duologue.common.tasks import Record, map_partitions, spread, write_rows
from duologue.common.workspace import materialize, materialize_as_table, qualify_path
from duologue.functions import layout
from duologue.functions.keys import KEY_PATTERNS, extract_interaction_key
from duologue.operators.shards import unsound_shards
from duologue.plans.waves import WAVE_BYTES, WaveResult, run_waves
from duologue.sinks.exports import write_reports
from duologue.sources import stores, transport

SHARD_BYTES = 1 << 30

_BUNDLE_FILE = re.compile(
    rf"{KEY_PATTERNS['file']}[^.]*\.(?:{'|'.join(layout.BUNDLE_EXTENSIONS)})"
)
_STAGED_SCHEMA = (
    "corpus string, shard_path string, name string, member_bytes bigint, sha256 string, "
    f"body string, {transport.PROBLEM_SCHEMA}"
)
_WRITTEN_SCHEMA = (
    "corpus string, member string, interaction_key string, source_shard string, "
    "archive_idx bigint, member_pos int, member_bytes bigint, sha256 string"
)


def repack_shards(
    tars: DataFrame,
    target: str,
    state_dir: str,
    report_dir: str,
    shard_bytes: int = SHARD_BYTES,
    wave_bytes: int = WAVE_BYTES,
) -> WaveResult:
    """Rewrite each batch as ``<batch>/0000.tar`` and so on; ``results`` lists the written members.

    Each output shard contains whole interactions, with each recording's files adjacent. Its members
    total at most ``shard_bytes`` unless it contains a single interaction. Files are deduplicated
    per batch, keeping the copy from the first shard. ``findings`` is also written to the
    ``unsound_shards`` and ``members_left_out`` reports. The target needs space to stage one wave.
    """
    target = qualify_path(tars.sparkSession, target)
    process_wave = partial(_repack_batches, target=target, shard_bytes=shard_bytes)
    written, findings = run_waves(
        tars, state_dir, process_wave, wave_bytes, settings=shard_bytes
    )
    excluded = findings.filter("reason IS NOT NULL").select(
        "shard_path", "name", "reason"
    )
    write_reports(
        report_dir, unsound_shards=unsound_shards(findings), members_left_out=excluded
    )
    batch_path = layout.directory("corpus").alias("batch_path")
    return WaveResult(written.select(batch_path, *written.columns[1:]), findings)


def _repack_batches(
    tars: DataFrame, corpora: DataFrame, target: str, shard_bytes: int
) -> WaveResult:
    tars = stores.select_bodies(
        apply_bloom_filter(tars, corpora, ["corpus"]), "corpus", "path"
    )
    with Staging(target) as staging:
        stage_files = partial(
            _stage_bundle_files, prefix=f"{target}/{staging.reserve()}"
        )
        scanned = materialize_as_table(
            map_partitions(tars, stage_files, _STAGED_SCHEMA)
        )
        scanned = scanned.join(corpora, "corpus", "left_semi")
        files = scanned.filter("body IS NOT NULL").withColumn(
            "member", layout.file_name("name")
        )
        deduped = top_n_per_group(files, ["corpus", "member"], ["shard_path", "name"])
        deduped = materialize_as_table(
            deduped.withColumn("interaction_key", extract_interaction_key("member"))
        )

        group_keys = ["corpus", "interaction_key"]
        sizes = deduped.groupBy(group_keys).agg(expr("sum(member_bytes) AS bytes"))
        bins = assign_bins(
            sizes, "corpus", group_keys[1:], "bytes", shard_bytes, "archive_idx"
        )
        assigned = deduped.join(bins, group_keys).withColumnRenamed(
            "shard_path", "source_shard"
        )
        # A recording's file names are identical up to their only dot, so they sort together.
        shard_keys = ["corpus", "archive_idx"]
        sort_keys = ["interaction_key", "member"]
        written = materialize(
            write_rows(
                assigned, target, _write_shard, _WRITTEN_SCHEMA, shard_keys, sort_keys
            )
        )

    shard_counts = written.groupBy("corpus").agg(expr("max(archive_idx) + 1 AS shards"))
    batches = spread(
        corpora.select("corpus").join(shard_counts, "corpus", "left"), "corpus"
    )
    materialize(write_rows(batches, target, _delete_stale_shards, "corpus string"))

    reason_expr = """CASE WHEN body IS NOT NULL THEN 'repeated in the batch'
                     WHEN name IS NOT NULL THEN 'no file of a recording' END AS reason"""
    excluded = scanned.join(deduped, ["shard_path", "name"], "left_anti")
    return WaveResult(
        written,
        excluded.selectExpr("* EXCEPT (member_bytes, sha256, body)", reason_expr),
    )


def _stage_bundle_files(shards: Iterator[Record], prefix: str) -> Iterator[Record]:
    """Append a task's bundle files to one staging file; yield each shard's members or its error."""
    with create_unique(prefix) as (staging_path, output):
        for shard in shards:
            try:
                validate_relative_path(_shard_path(shard["corpus"], 0))
                members = _copy_members(shard["body"], staging_path, output)
            except (transport.FetchError, DecodeError, UnsafePathError) as error:
                members = [transport.describe_problem(error)]
            for member in members:
                yield member | {"corpus": shard["corpus"], "shard_path": shard["path"]}


def _copy_members(
    shard_body: transport.Body, staging_path: str, output: BinaryIO
) -> list[Record]:
    members = {}
    with transport.open_body(shard_body) as stream:
        for name, offset, size in tar.iter_members(stream):
            members[name] = {"name": name, "member_bytes": size}
            if _BUNDLE_FILE.fullmatch(name.rpartition("/")[2]):
                body, digest = (
                    transport.slice_body(staging_path, output.tell(), size),
                    hashlib.sha256(),
                )
                for block in transport.read_blocks(stream, offset, size):
                    digest.update(block)
                    output.write(block)
                members[name] |= {"body": body, "sha256": digest.hexdigest()}
    return list(members.values())


def _write_shard(members: Iterator[Record], staging: Staging) -> Iterator[Record]:
    first = next(members)
    with staging.create(_shard_path(first["corpus"], first["archive_idx"])) as output:
        for position, member in enumerate(chain([first], members)):
            name, size = member["member"], member["member_bytes"]
            with transport.open_body(member["body"]) as stream:
                blocks = transport.read_blocks(stream, 0, size)
                output.writelines(tar.encode_member(name, size, blocks))
            yield member | {"member_pos": position}
        output.write(tar.END_MARKER)
    staging.publish()


def _delete_stale_shards(batch: Record, staging: Staging) -> Iterator[Record]:
    """Delete any extra shards that an earlier run wrote for the batch, highest index first."""
    stale_paths = (
        _shard_path(batch["corpus"], archive_idx)
        for archive_idx in count(batch["shards"] or 0)
    )
    try:
        staging.withdraw(*reversed(list(takewhile(staging.has_file, stale_paths))))
    except UnsafePathError:
        return
    yield batch


def _shard_path(corpus: str, archive_idx: int) -> str:
    return f"{corpus}{archive_idx:04d}.tar"
