"""Line-level deduplication across documents, using only DataFrame operations.

Texts are split on line feeds; a null or empty text counts as one empty line. A line's dedup key is
the line with ASCII whitespace trimmed and A-Z lowercased. A key that meets the length and document
count thresholds is kept only in its owner: the largest ``doc_id`` containing it in the first batch
where it appeared. Rows that share an id count as one document, and null ids sort lowest.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    expr,
    isnull,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from duologue.common.joins import join_skewed_groups
from duologue.common.staging import write_file_atomic
from duologue.common.tasks import get_partition_count
from duologue.common.workspace import (
    materialize_as_table,
    qualify_path,
    new_scratch_path,
)
from duologue.llm.columns import evaluate_once, lower_ascii, pack, unpack
from duologue.sources.transport import ObjectMissing, read_body

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_WHITE_SPACE = " \t\n\v\f\r"
_RUN_SCHEMA = "line_hash binary, documents bigint, owner bigint"


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 3,
) -> DataFrame:
    """Return all rows with deduplicated ``text``, the original ``n_lines`` and ``n_dropped``.

    The corpus is loaded into a new index in batches of descending ids, so a repeated line is kept
    in the largest ``doc_id`` that contains it, regardless of the number of batches.
    """
    spark = docs.sparkSession
    lines = materialize_as_table(hash_lines(docs, min_chars))
    index = LineIndex(spark, new_scratch_path(spark, "lines"), min_documents)
    for batch_id, batch_filter in enumerate(_descending_id_ranges(docs, batches)):
        index.add(lines.filter(batch_filter), name=str(batch_id))
    return strip_lines(docs, lines, index.repeated())


def hash_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return the 128-bit ``line_hash`` and ``position`` of lines whose key meets ``min_chars``."""
    lines = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        posexplode(split("text", "\n")).alias("position", "line"),
    )
    trimmed = btrim("line", lit(_WHITE_SPACE))
    line_hash = unhex(md5(lower_ascii(trimmed)))
    eligible_lines = lines.filter(length(trimmed) >= min_chars)
    return eligible_lines.withColumn("line_hash", line_hash).drop("line")


def strip_lines(docs: DataFrame, lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """Remove each ``repeated`` line from every document except its owner.

    ``lines`` holds the hashed lines of ``docs``. Texts with no lines to remove are not shuffled.
    """
    line_counts = lines.groupBy("line_hash").agg(expr("count(*) AS sightings"))
    owners = line_counts.join(repeated, "line_hash")
    dropped_positions = (
        join_skewed_groups(
            lines, owners, ["line_hash"], "sightings", "doc_id", sparse=True
        )
        .filter("sightings IS NOT NULL AND NOT doc_id <=> owner")
        .groupBy("doc_id", "text_hash")
        .agg(expr("collect_set(position) AS dropped"), expr("count(*) AS hits"))
        .selectExpr(
            "doc_id", "text_hash", "dropped", "hits DIV size(dropped) AS repeats"
        )
    )
    rows = docs.select(
        pack(docs.columns), "doc_id", xxhash64("text").alias("text_hash")
    )
    rows = join_skewed_groups(
        rows,
        dropped_positions,
        ["doc_id", "text_hash"],
        "repeats",
        "doc_id",
        sparse=True,
    )
    text = coalesce("row.text", lit(""))
    cleaned_text = when(isnull("dropped"), col("row.text")).otherwise(
        _remove_dropped_lines(text)
    )
    with_counts = rows.select(
        col("row").withField("text", cleaned_text).alias("row"),
        size(split(text, "\n")).cast("bigint").alias("n_lines"),
        zeroifnull(array_size("dropped")).cast("bigint").alias("n_dropped"),
    )
    return unpack(with_counts, "n_lines", "n_dropped")


class LineIndex:
    """An incremental index of line hashes, stored as LSM-style sorted runs under one location.

    Each run is a Parquet dataset, bucketed and sorted by hash, with each hash's owner and document
    count. All runs share the same bucketing, so neither batch joins nor compaction shuffle a run.
    The manifest of active runs is committed last, so an interrupted job can safely retry its
    batch. Compacted runs remain on disk for existing readers. Only a single writer is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        min_documents: int = MIN_DOCUMENTS,
        buckets: int | None = None,
        runs_per_level: int = 2,
    ):
        self._spark = spark
        self._location = qualify_path(spark, location)
        self._runs_per_level = max(runs_per_level, 2)
        try:
            self._manifest = json.loads(read_body(f"{self._location}/manifest.json"))
        except ObjectMissing:
            settings = {
                "min_documents": min_documents,
                "buckets": buckets or get_partition_count(spark),
            }
            self._manifest = {**settings, "batches": [], "levels": {}}
        if self._manifest["min_documents"] != min_documents:
            raise ValueError(
                f"The index at {location} was built with another min_documents"
            )
        self._is_repeated = col("documents") >= min_documents

    @property
    def levels(self) -> dict[str, int]:
        """The compaction level of each active run."""
        return self._manifest["levels"]

    def add(self, lines: DataFrame, name: str) -> None:
        """Index the hashed lines of a batch of new documents; a no-op if ``name`` is already added.

        Anti-joins exclude lines that already meet the repeat threshold in an existing run. The
        rest are written as a level 0 run, and each full level is compacted into the next.
        """
        batches, levels = self._manifest["batches"], dict(self.levels)
        if name in batches:
            return
        new_entries = (
            lines.groupBy("line_hash")
            .agg(
                expr("count(DISTINCT struct(doc_id)) AS documents"),
                expr("bigint(max(doc_id)) AS owner"),
            )
            .repartition(self._manifest["buckets"], "line_hash")
        )
        for run in levels:
            known_duplicates = self._read_run(run).filter(self._is_repeated)
            new_entries = new_entries.join(
                known_duplicates.hint("merge"), "line_hash", "left_anti"
            )
        levels[self._write_run(new_entries)] = 0
        for level in count():
            level_runs = [run for run in levels if levels[run] == level]
            if len(level_runs) < self._runs_per_level:
                break
            levels = {run: levels[run] for run in levels if run not in level_runs}
            levels[self._write_run(self._merge(level_runs))] = level + 1
        manifest = {**self._manifest, "batches": [*batches, name], "levels": levels}
        write_file_atomic(
            f"{self._location}/manifest.json", json.dumps(manifest).encode()
        )
        self._manifest = manifest

    def repeated(self) -> DataFrame:
        """Return each ``line_hash`` in at least ``min_documents`` documents, with its ``owner``."""
        return (
            self._merge(list(self.levels))
            .filter(self._is_repeated)
            .select("line_hash", "owner")
        )

    def _merge(self, runs: Sequence[str]) -> DataFrame:
        """Merge ``runs`` (listed oldest first), starting from the newest and smallest."""
        if not runs:
            return self._spark.createDataFrame([], _RUN_SCHEMA).limit(0)
        return reduce(_merge_runs, map(self._read_run, reversed(runs)))

    def _write_run(self, entries: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(self._manifest["buckets"], "line_hash").sortBy(
            "line_hash"
        )
        with self._external_table() as table:
            writer.saveAsTable(table, "parquet", path=f"{self._location}/{run}")
        return run

    def _read_run(self, run: str) -> DataFrame:
        bucket_spec = "CLUSTERED BY (line_hash) SORTED BY (line_hash)"
        with self._external_table() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet OPTIONS (path = :path) "
                f"{bucket_spec} INTO {self._manifest['buckets']} BUCKETS",
                {"path": f"{self._location}/{run}"},
            )
            return self._spark.table(table)

    @contextmanager
    def _external_table(self) -> Iterator[str]:
        """Yield a temporary table name, since bucketing can only be declared in the catalog.

        The table is dropped on exit, but its data files are preserved.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _merge_runs(newer: DataFrame, older: DataFrame) -> DataFrame:
    # Avoid union + groupBy: Spark 4.1 assumes a union of bucketed scans is partitioned by bucket
    # and skips the shuffle, but does not co-locate the matching buckets.
    older = older.toDF("line_hash", "earlier", "first_owner").hint("merge")
    return newer.join(older, "line_hash", "full").selectExpr(
        "line_hash",
        "zeroifnull(earlier) + zeroifnull(documents) AS documents",
        "if(earlier IS NULL, owner, first_owner) AS owner",
    )


def _descending_id_ranges(docs: DataFrame, n_ranges: int) -> list[Column]:
    """Return predicates that split the ids into roughly equal-sized ranges, largest ids first."""
    probabilities = [n / n_ranges for n in range(1, n_ranges)]
    quantiles = (
        docs.approxQuantile("doc_id", probabilities, 0.01) if probabilities else []
    )
    doc_id = col("doc_id")
    remaining = lit(True)
    ranges = []
    for bound in sorted(
        {min(int(bound), 2**63 - 1) for bound in quantiles}, reverse=True
    ):
        ranges.append(remaining & (doc_id >= bound))
        remaining = (doc_id < bound) | doc_id.isNull()
    return [*ranges, remaining]


def _remove_dropped_lines(text: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(positions, lambda position: lines[position]), "\n")

    return evaluate_once(split(text, "\n"), join_remaining_lines)
