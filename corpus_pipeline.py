"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the table directory. All
stages except the last preserve the document schema.

In every stage, texts are processed without truncation, empty input produces empty output, and
extra columns may have any name.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from duologue.common.workspace import (
    materialize_as_table,
    new_scratch_path,
    scratch_scope,
)
from duologue.llm import exact_dedup, language, mixing, pieces, simhash
from duologue.llm.queries import MIX_OPTIONS, held_out, read_table
from duologue.session import get_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled rows and drop documents without a confident match.

    Texts that are null, empty or contain no letters are dropped. If no row is labelled, only those
    are dropped. A null id, language or source is allowed. Duplicates are all kept or all dropped.
    """
    return language.filter_by_language(
        docs, language.train_language_model(docs.filter(~held_out()))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest id.

    Null text is treated as empty, and null ids sort lowest. Identical rows are reduced to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each SimHash connected component.

    Texts with no words, including nulls, form one component. A row with a null id is kept only if
    its component has no non-null id. Identical rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of the word count.

    Null is treated as its own source. A text with no words gets only the base number of copies
    given to every document in its source. Duplicate rows are sampled identically.
    """
    return mixing.mix_sources(docs, **MIX_OPTIONS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids and verify that they decode to the original text.

    Null or empty text yields no tokens. Every row is returned with its id, language and source.
    """
    return pieces.encode_pieces(docs, keep=["doc_id", "lang", "source"], verify=True)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    Intermediate results are deleted when the run ends.
    """
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir)
    output_path = new_scratch_path(spark, "tokens")
    with scratch_scope():
        for _, stage in intermediate_stages:
            docs = materialize_as_table(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def main() -> None:
    """Run the pipeline from the command line, directly or under ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="From raw documents to a tokenized training mix."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    options = parser.parse_args()
    run(get_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
