"""Fetch each recording's objects and write them as a bundle of up to four files.

``<folder>/<file_id>.wav`` and ``.mp4`` are copied unchanged. ``.json`` contains the id, metadata
and annotations, and ``.npz`` contains the tensors. Objects that are missing or fail to transfer are
skipped, but an existing file is never overwritten by one left incomplete by a failed transfer. If
an object cannot be decoded, its recording fails and none of that recording's files are modified.

A *selection* has one row per recording: ``label``, ``split``, ``file_id``, ``folder`` and
``wanted``, the bitmask of requested objects.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, concat_ws, expr, lit

from duologue.codecs import DecodeError, arrays, documents
from duologue.common.joins import fits_broadcast, apply_bloom_filter
from duologue.common.staging import Staging, UnsafePathError
from duologue.common.tasks import Record, spread, write_rows
from duologue.common.workspace import materialize
from duologue.functions import registry
from duologue.operators.manifest import (
    RECORDING_KEYS,
    object_path,
    registry_objects,
    served_objects,
)
from duologue.sources import stores, transport

_IS_REQUESTED = "bit_get(wanted, ordinal) = 1"
# Maps a source object's extension to the extension of the bundle file it is written to.
_OUTPUT_EXTENSIONS = {"npy": "npz", "jsonl": "json"}

_OUTCOME_SCHEMA = (
    "file_id string, folder string, status string, problem string, wanted int, served int, "
    "missing int, failed int, extensions array<string>, "
    "json_keys array<string>, tensors int, wav_sha256 string, mp4_sha256 string, "
    "vad_lines int, transcript_lines int"
)
_MEMBER_SCHEMA = (
    "file_id string, bundle_key string, json_type string, items int, value_json string"
)
_TENSOR_SCHEMA = (
    "file_id string, feature_key string, key_pos int, dtype string, shape array<int>, "
    "data_sha256 string"
)


def select(
    entries: DataFrame, object_mask: int = registry.ALL_OBJECTS_MASK
) -> DataFrame:
    """Build a selection that requests the same objects for every entry."""
    return entries.selectExpr(*RECORDING_KEYS, "folder", f"{object_mask}L AS wanted")


def write_bundles(
    selection: DataFrame, source: stores.Source, target: str, require_all: bool = False
) -> DataFrame:
    """Eagerly write the selected bundles and return one status row per recording.

    ``status`` is ``ok`` or ``error``. Columns that describe files are null on error and cover only
    the objects fetched in this run. ``problem`` lists any existing files that were retained.
    With ``require_all``, failing to fetch any requested object is also an error.
    """
    return _write(
        selection,
        source,
        target,
        _describe_outcome,
        _OUTCOME_SCHEMA,
        require_all=require_all,
    )


def write_documents(entries: DataFrame, store: DataFrame, target: str) -> DataFrame:
    """Write only the JSON file for each entry with any object; return one row per JSON member."""
    available_recordings = served_objects(store).select(RECORDING_KEYS).distinct()
    object_mask = registry.build_object_mask("metadata", "annotations")
    selection = select(
        entries.join(available_recordings, RECORDING_KEYS, "left_semi"), object_mask
    )
    return _write(selection, store, target, _describe_members, _MEMBER_SCHEMA)


def write_tensor_archives(
    entries: DataFrame, source: stores.Source, target: str
) -> DataFrame:
    """Write only the NPZ file for each entry with tensors; return one row per tensor."""
    selection = select(entries, registry.build_object_mask(*registry.TENSOR_GROUPS))
    return _write(
        selection, source, target, _describe_tensors, _TENSOR_SCHEMA, with_json=False
    )


def get_requested_bodies(selection: DataFrame, source: stores.Source) -> DataFrame:
    """Return the requested objects partitioned by ``recording``, with a null row if it has none.

    For a base location, URIs are derived after the only shuffle. For a packed store, object
    contents are filtered at scan time and shuffled once.
    """
    if isinstance(source, str):
        recordings = spread(selection.select("*", _recording_key()), "recording")
        objects = recordings.select("*", registry.explode_objects()).filter(
            _IS_REQUESTED
        )
        objects = stores.with_uri(objects.select("*", object_path()), source)
        return objects.selectExpr(
            "recording",
            "file_id",
            "folder",
            "wanted",
            "ordinal",
            "200 AS answer",
            "uri AS body",
        )

    recordings = materialize(
        selection.select(_recording_key(), "file_id", "folder", "wanted")
    )
    objects = spread(filter_at_scan(source, recordings), "recording").hint("merge")
    return spread(recordings, "recording").join(objects, "recording", "left")


def filter_at_scan(store: DataFrame, recordings: DataFrame) -> DataFrame:
    """Prefilter a packed store to the objects requested by the materialized ``recordings``.

    A selection that is too large to broadcast is applied as a Bloom filter, so the result may
    include a few false positives.
    """
    masks = recordings.select("recording", "wanted")
    combined_mask = masks.selectExpr("zeroifnull(bit_or(wanted))").first()[0]
    # Most files in other groups are filtered out by extension before their paths are parsed.
    groups = [
        group
        for group in registry.OBJECT_GROUPS
        if combined_mask & registry.build_object_mask(group)
    ]
    status_code = stores.status(store).alias("answer")
    objects = registry_objects(store, *groups).select(
        _recording_key(), "ordinal", status_code, stores.body(store)
    )
    if fits_broadcast(masks):
        objects = objects.join(broadcast(masks), "recording")
    else:
        objects = apply_bloom_filter(objects, masks, ["recording"])
        objects = objects.withColumn("wanted", lit(combined_mask).cast("bigint"))
    return objects.filter(_IS_REQUESTED).drop("wanted")


def _recording_key() -> Column:
    return concat_ws("/", *RECORDING_KEYS).alias("recording")


class _BundleBuilder:
    """Collects one recording's objects and stages its bundle files."""

    def __init__(self, recording: Record, staging: Staging):
        self.file_id = recording["file_id"]
        self.folder = recording["folder"]
        self.wanted, self.served = recording["wanted"], 0
        self.transfer_problems: list[str] = []
        self.incomplete: set[str] = set()
        self.kept: list[str] = []
        self.error: str | None = None
        self.members = {
            "id": documents.JsonDocument(self.file_id, json.dumps(self.file_id))
        }
        self.tensors: dict[str, np.ndarray] = {}
        self.digests: dict[str, str] = {}
        self._staging = staging

    def fetch(
        self, ordinal: int, body: transport.Body, status_code: int | None
    ) -> None:
        kind = registry.REGISTRY[ordinal]
        try:
            with transport.open_body(body, status_code) as stream:
                if self.error is None:
                    self._add(kind, stream)
        except transport.ObjectMissing:
            return
        except transport.TransferFailed as error:
            self.transfer_problems.append(f"{kind.key}: {error}")
            self.incomplete.add(_OUTPUT_EXTENSIONS.get(kind.extension, kind.extension))
            return
        except (DecodeError, UnsafePathError) as error:
            self.error = f"{kind.key}: {error}"
        self.served += 1

    def finish(self, with_json: bool = True, require_all: bool = False) -> None:
        """Publish the staged files with the JSON file last, or discard them all on error."""
        if require_all and self.served < self.wanted.bit_count():
            self.error = self.error or "not all objects arrived"
        try:
            existing = (
                ext
                for ext in self.incomplete
                if self._staging.has_file(self._path(ext))
            )
            self.kept = sorted(existing)
            if self.error is None and self.tensors and "npz" not in self.kept:
                self._staging.write(self._path("npz"), arrays.encode_npz(self.tensors))
            if self.error is None and with_json and "json" not in self.kept:
                self._staging.write(
                    self._path("json"), documents.encode_object(self.members)
                )
        except UnsafePathError as error:
            self.error = str(error)
        if self.error is None:
            self._staging.publish()
        else:
            self._staging.discard()

    def _add(self, kind: registry.ObjectKind, stream: BinaryIO) -> None:
        if kind.extension == "npy":
            self.tensors[kind.key] = arrays.downcast_tensor(
                arrays.decode_npy(stream.read())
            )
        elif kind.extension == "jsonl":
            self.members[kind.key] = documents.decode_json_lines(stream.read())
        elif kind.extension == "json":
            self.members[kind.key] = documents.decode_json(stream.read())
        else:
            digest = hashlib.sha256()
            with self._staging.create(self._path(kind.extension)) as output:
                for block in transport.read_blocks(stream):
                    digest.update(block)
                    output.write(block)
            self.digests[kind.extension] = digest.hexdigest()

    def _path(self, extension: str) -> str:
        return f"{self.folder}/{self.file_id}.{extension}"


_DescribeFunction = Callable[[_BundleBuilder], Iterator[Record]]


def _write(
    selection: DataFrame,
    source: stores.Source,
    target: str,
    describe: _DescribeFunction,
    schema: str,
    **finishing: bool,
) -> DataFrame:
    # Sort media last to avoid copying it for a recording that has already failed.
    is_media = expr(
        f"bit_get({registry.build_object_mask(*registry.MEDIA_GROUPS)}L, ordinal)"
    )
    objects = get_requested_bodies(selection, source).withColumn("is_media", is_media)
    build = partial(_build_bundle, describe=describe, **finishing)
    return materialize(
        write_rows(
            objects, target, build, schema, ["recording"], ["is_media", "ordinal"]
        )
    )


def _build_bundle(
    objects: Iterator[Record],
    staging: Staging,
    describe: _DescribeFunction,
    **finishing: bool,
) -> Iterator[Record]:
    first_row = next(objects)
    bundle = _BundleBuilder(first_row, staging)
    for row in chain([first_row], objects):
        if row["ordinal"] is not None and bundle.wanted >> row["ordinal"] & 1:
            bundle.fetch(row["ordinal"], row["body"], row["answer"])
    bundle.finish(**finishing)
    return describe(bundle)


def _describe_outcome(bundle: _BundleBuilder) -> Iterator[Record]:
    num_requested = bundle.wanted.bit_count()
    num_fetched = bundle.served
    num_failed = len(bundle.transfer_problems)
    messages = [
        *bundle.transfer_problems,
        *(f"kept the earlier {ext} file" for ext in bundle.kept),
    ]
    outcome = {
        "file_id": bundle.file_id,
        "folder": bundle.folder,
        "status": "error" if bundle.error else "ok",
        "problem": "; ".join(filter(None, [bundle.error, *messages])) or None,
        "wanted": num_requested,
        "served": num_fetched,
        "missing": num_requested - num_fetched - num_failed,
        "failed": num_failed,
    }
    if not bundle.error:
        outcome["extensions"] = sorted(
            ["json", *bundle.digests, *(["npz"] if bundle.tensors else [])]
        )
        outcome["json_keys"] = sorted(bundle.members)
        outcome["tensors"] = len(bundle.tensors)
        outcome |= {
            f"{extension}_sha256": digest
            for extension, digest in bundle.digests.items()
        }
        for feature in ("vad", "transcript"):
            if lines := bundle.members.get(f"metadata:{feature}"):
                outcome[f"{feature}_lines"] = len(lines.value)
    yield outcome


def _describe_members(bundle: _BundleBuilder) -> Iterator[Record]:
    if bundle.error:
        return
    for key, member in bundle.members.items():
        yield {
            "file_id": bundle.file_id,
            "bundle_key": key,
            "json_type": member.json_type,
            "items": None if member.json_type == "scalar" else len(member.value),
            "value_json": member.text,
        }


def _describe_tensors(bundle: _BundleBuilder) -> Iterator[Record]:
    if bundle.error:
        return
    for position, (key, tensor) in enumerate(sorted(bundle.tensors.items())):
        yield {
            "file_id": bundle.file_id,
            "feature_key": key,
            "key_pos": position,
            "dtype": arrays.type_name(tensor.dtype),
            "shape": tensor.shape,
            "data_sha256": hashlib.sha256(tensor.tobytes()).hexdigest(),
        }
