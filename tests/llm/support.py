"""Test data and helpers for the text operators. All texts are synthetic."""

from __future__ import annotations

import os
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

LONG_TEXT = " ".join(f"the word{n % 977} is here{n % 991}." for n in range(16_000))

# Nulls in either column, empty and very long texts, ties, duplicate rows and a duplicate id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "The same text."),
    (4, "The same text."),
    (5, "THE SAME TEXT."),
    (5, "Another text with that id"),
    (None, "the same text."),
    (None, "A text without an id"),
    (None, None),
    (-6, "Ärger İ \0 😀 中文 \u2028 end"),
    (2**63 - 1, LONG_TEXT),
]

# Names that operators use for their own columns, and some that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "size",
    "digest",
    "root",
    "node",
    "copies",
    "score",
    "n_tokens",
    "kept",
    "n_dropped",
    "text_hash",
    "fingerprint",
    "_salt",
    "_likely",
    "_rank",
    "_0",
    "a.b",
    "c`d",
)


def table_folder(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_table_rows(name: str = "documents", scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{table_folder(scale)}/{name}.parquet").to_pylist()


def run_sql(statement: str, folder: str) -> list[dict]:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return pa.table(connection.sql(statement)).to_pylist()


def make_df(spark, rows, schema: str = "doc_id bigint, text string"):
    """Create a DataFrame with three partitions from tuples."""
    names = [column.split()[0] for column in schema.split(", ")]
    table = pa.table({name: [row[n] for row in rows] for n, name in enumerate(names)})
    return spark.createDataFrame(table, schema).repartition(3)


def with_conflicting_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def generate_text(seed: int, n_words: int = 200) -> str:
    rng = random.Random(seed)
    stop_words = ["the", "a", "is", "of", "and"]
    return " ".join(
        rng.choice(stop_words) if rng.random() < 0.35 else f"w{rng.randrange(5000)}"
        for _ in range(n_words)
    )
