"""CSV and JSON exports for manual inspection and non-Spark tools."""

from __future__ import annotations

import csv
import io
import posixpath
import re
from collections.abc import Iterable
from operator import itemgetter

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_extract, to_json, when

from duologue.common.staging import Staging
from duologue.common.workspace import qualify_path
from duologue.sinks.files import write_sorted_files

_PART = re.compile(r"part-([0-9]+)\b.*")
_EXPORTED_PART = re.compile(r"part-[0-9]+\.csv")


def encode_csv_line(cells: Iterable[object]) -> bytes:
    """Encode one CSV record as UTF-8 with an LF line terminator."""
    line = io.StringIO()
    csv.writer(line, lineterminator="\n").writerow(cells)
    return line.getvalue().encode()


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as ``part-NNNNN.csv`` files, each with a header, preserving any sort order.

    A rerun replaces the part files only after all new ones are written, and truncates stale parts
    to just the header. Unlike Spark's overwrite mode, this preserves other files in the directory.
    """
    folder = qualify_path(df.sparkSession, folder)
    with Staging(folder) as staging:
        staging_dir = staging.reserve()
        df.write.csv(
            f"{folder}/{staging_dir}",
            header=True,
            escape='"',
            lineSep="\n",
            compression="none",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        parts = {
            f"part-{n:05d}.csv": part
            for n, part in enumerate(_list_part_files(staging, staging_dir))
        }
        for name, part in parts.items():
            staging.adopt(f"{staging_dir}/{part}", name)
        for name in _list_part_files(staging):
            if name not in parts and _EXPORTED_PART.fullmatch(name):
                staging.write(name, encode_csv_line(df.columns))
        staging.publish()


def write_reports(folder: str, **reports: DataFrame) -> None:
    """Export each report as CSV to a subdirectory named after it."""
    for name, df in reports.items():
        write_csv(df, f"{folder}/{name}")


def write_json_items(
    df: DataFrame,
    item: Column,
    index_col: str,
    location: str,
    opening: str,
    closing: str,
) -> None:
    """Write any number of items to a single JSON file, between ``opening`` and ``closing``.

    ``item`` is a single-entry array or map, and ``index_col`` names the 0-based row index column.
    """
    folder, name = posixpath.split(qualify_path(df.sparkSession, location))
    item_json = regexp_extract(to_json(item), r"(?s)^.(.*).\z", 1)
    line = concat(when(col(index_col) == 0, "  ").otherwise(", "), item_json, lit("\n"))
    path = lit(name).alias("path")
    write_sorted_files(
        df.select(path, index_col, line.cast("binary").alias("line")),
        df.sparkSession.range(1, numPartitions=1).select(path),
        [index_col],
        itemgetter("line"),
        folder,
        f"{opening}\n".encode(),
        f"{closing}\n".encode(),
    )


def _list_part_files(staging: Staging, *path_segments: str) -> list[str]:
    """List part file names in a directory under the staging root, in partition order."""
    file_infos = staging.filesystem.get_file_info(
        fs.FileSelector("/".join((staging.root, *path_segments)))
    )
    matches = filter(None, (_PART.fullmatch(info.base_name) for info in file_infos))
    return [name for _, name in sorted((int(match[1]), match[0]) for match in matches)]
