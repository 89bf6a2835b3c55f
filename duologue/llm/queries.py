"""Queries that run the text operators on Parquet tables, with equivalent SQL for DuckDB."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2, when

from duologue.common.workspace import materialize_as_table, new_scratch_path
from duologue.llm import (
    alignment,
    exact_dedup,
    language,
    line_dedup,
    mixing,
    packing,
    pieces,
    simhash,
    spot_signatures,
    warc,
)
from duologue.llm.columns import text_or_empty, word_count
from duologue.llm.token_counts import count_tokens

MIX_OPTIONS = {"weights": (5, 2, 1), "total_share": 1.5, "max_copies": 2}

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

REPEATED_LINES_SQL = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}
    ) AS key FROM lines
), owners AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, coalesce(doc_id != owner, false) AS dropped FROM keyed LEFT JOIN owners USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

EXACT_DUPLICATES_SQL = f"""
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS})) AS text_sha256 FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, text_sha256
FROM hashed WINDOW copies AS (PARTITION BY text_sha256)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest, max(page_id) OVER (PARTITION BY html) AS last_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 AND page_id != last_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM payloads
"""


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the 20% holdout split excluded from training. Null ids are always held out."""
    return expr("coalesce(crc32(binary(string(doc_id))) % 5 = 0, true)")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return pieces.encode_pieces(read_table(spark, data_dir), verify=True)


def boilerplate_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    cleaned = line_dedup.drop_repeated_lines(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    return count_tokens(read_table(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document to keep in each group."""
    docs = read_table(spark, data_dir).withColumn(
        "text_sha256", exact_dedup.text_digest()
    )
    keep_cols = ["doc_id", "text_sha256"]
    marked = exact_dedup.mark_exact_duplicates(
        docs, keep_cols, digest_column="text_sha256"
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back the record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, new_scratch_path(spark, "archives"))
    return warc.read_archives(archives, payloads=False).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted source mix."""
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = materialize_as_table(
        read_table(spark, data_dir).select("doc_id", "source", size)
    )
    return mixing.plan_mix(doc_sizes, size=col("size"), **MIX_OPTIONS).selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    clustered = simhash.cluster_fingerprints(
        simhash.fingerprint_texts(read_table(spark, data_dir))
    )
    return clustered.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def spot_signature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by the spot signatures of their prose."""
    return spot_signatures.cluster_documents(read_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained without the holdout split."""
    docs = read_table(spark, data_dir).withColumn("held_out", held_out())
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model, keep=["doc_id", "held_out"])


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in packed 2,048-token sequences, with a checksum."""
    chunks = packing.tokenize_into_pieces(read_table(spark, data_dir))
    checksummed = chunks.withColumn("ids_crc32", crc32("tokens")).drop("tokens")
    return packing.assign_sequences(checksummed, order=["doc_id", "piece", "ids_crc32"])


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and score its token pairs by corpus frequency."""
    docs = read_table(spark, data_dir)
    tokenizers = alignment.TokenizerPair.read()
    counts = alignment.count_pairs(docs, tokenizers)

    def hash_groups(groups: Column) -> Column:
        return when(groups != "", sha2(groups, 256)).otherwise("")

    aligned = alignment.align_documents(
        docs, tokenizers, counts, as_text=True, condense=hash_groups
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")
