"""Writers for formats that require specific output file names."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duologue.common.staging import Staging, create_unique
from duologue.common.tasks import Record, map_partitions, spread, write_rows
from duologue.common.workspace import materialize, qualify_path
from duologue.sources import transport


def write_files(files: DataFrame, target: str) -> DataFrame:
    """Write each row's ``content`` to its ``path`` under ``target`` and return paths and sizes."""
    rows = spread(files.select("path", col("content").cast("binary")), "path")
    return materialize(
        write_rows(rows, target, _write_file, "path string, size_bytes bigint")
    )


def write_sorted_files(
    rows: DataFrame,
    paths: DataFrame,
    sort_cols: Sequence[str],
    encode: Callable[[Record], bytes],
    target: str,
    opening: bytes = b"",
    closing: bytes = b"",
) -> None:
    """Write one sorted file per entry in ``paths``, containing the rows that match its ``path``.

    Sorting and encoding are distributed across all tasks, regardless of a file's row count. A
    single task per file then concatenates the encoded parts and writes the result under ``target``.
    """
    root = qualify_path(rows.sparkSession, target)
    sorted_rows = rows.repartitionByRange("path", *sort_cols).sortWithinPartitions(
        "path", *sort_cols
    )
    with Staging(root) as staging:
        write_parts = partial(
            _write_parts, prefix=f"{root}/{staging.reserve()}", encode=encode
        )
        parts = map_partitions(
            sorted_rows, write_parts, "path string, block int, part string"
        )
        parts = parts.unionByName(paths.select("path"), allowMissingColumns=True)
        concat_parts = partial(_concat_parts, opening=opening, closing=closing)
        written_files = write_rows(
            parts, root, concat_parts, "path string", ["path"], ["block"]
        )
        written_files.write.format("noop").mode("append").save()


def _write_file(row: Record, staging: Staging) -> Iterator[Record]:
    staging.write(row["path"], row["content"])
    staging.publish()
    yield {"path": row["path"], "size_bytes": len(row["content"])}


def _write_parts(
    rows: Iterator[Record], prefix: str, encode: Callable[[Record], bytes]
) -> Iterator[Record]:
    for path, group in groupby(rows, itemgetter("path")):
        with create_unique(prefix) as (part_uri, stream):
            stream.writelines(map(encode, group))
        yield {"path": path, "block": TaskContext.get().partitionId(), "part": part_uri}


def _concat_parts(
    parts: Iterator[Record], staging: Staging, opening: bytes, closing: bytes
) -> Iterator[Record]:
    first_part = next(parts)
    with staging.create(first_part["path"]) as output:
        output.write(opening)
        for part_uri in filter(
            None, (row["part"] for row in chain([first_part], parts))
        ):
            with transport.open_body(part_uri) as stream:
                output.writelines(transport.read_blocks(stream))
        output.write(closing)
    staging.publish()
    yield first_part
