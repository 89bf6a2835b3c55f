"""Helpers for reading and writing corpus table directories without Spark."""

from __future__ import annotations

import shutil
from functools import cache, cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from duologue.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ARROW_TYPES |= {
    f"array<{name}>": pa.list_(dtype) for name, dtype in _ARROW_TYPES.items()
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a corpus table's schema, filling omitted columns with null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns)
    )


def make_dataframe(spark, table_name: str, rows: list[dict]):
    """Build a DataFrame with a corpus table's schema, filling omitted columns with null."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def append_parquet_file(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(
    folder: Path, tables: dict[str, list[dict]], base: Path | None = None
) -> None:
    """Write every corpus table with the given rows, plus its rows from ``base`` if provided."""
    for table_name in SCHEMAS:
        append_parquet_file(folder, table_name, tables.get(table_name, []))
        if base:
            shutil.copyfile(
                base / f"{table_name}.parquet",
                folder / f"{table_name}.parquet" / "base.parquet",
            )


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    """Write files under ``root`` and return its path as a string."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def read_tree(root: Path) -> dict[str, bytes]:
    """Return the contents of all files under ``root``, keyed by relative path."""
    files = (path for path in root.rglob("*") if path.is_file())
    return {path.relative_to(root).as_posix(): path.read_bytes() for path in files}


class Corpus:
    """A directory of Parquet corpus tables, read with PyArrow or queried with DuckDB."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self.rows = cache(
            lambda table_name: pq.read_table(
                folder / f"{table_name}.parquet"
            ).to_pylist()
        )

    def sql(self, statement: str) -> list[dict]:
        """Run DuckDB SQL over views named after the tables."""
        return pa.table(self._database.sql(statement)).to_pylist()

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect()
        for table_name in SCHEMAS:
            path = Path(self.folder, f"{table_name}.parquet")
            source_path = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name} AS FROM '{source_path}'")
        return connection
