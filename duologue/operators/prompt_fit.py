"""Detect transcripts that match another prompt in their session better than the assigned one."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    ln,
    lower,
    octet_length,
    pandas_udf,
    regexp_extract_all,
    when,
)

from duologue.common.joins import tiled_join
from duologue.common.workspace import materialize, materialize_as_table
from duologue.functions.keys import (
    extract_interaction_key,
    is_valid_key,
    extract_key_field,
    extract_session_key,
)

# Scores within this tolerance of the maximum are treated as ties.
TIE_TOLERANCE = 1e-9


def audit_prompts(
    transcripts: DataFrame, prompts: DataFrame, entries: DataFrame
) -> DataFrame:
    """Score each transcribed interaction against its assigned prompt and the others in its session.

    Scores are cosine similarities of word sets, weighted by IDF over the prompts. Ties go to the
    assigned prompt, then the lowest prompt hash. A row is ``suspect`` if another prompt ranks first.
    """
    prompts = prompts.where("prompt_hash IS NOT NULL").withColumnRenamed(
        "prompt_hash", "prompt"
    )
    distinct_prompts = prompts.select("prompt").distinct()
    prompt_words = materialize_as_table(
        prompts.select("prompt", _words("prompt_text")).distinct()
    )
    idf = ln(lit(distinct_prompts.count()) / count("*"))
    squared_weights = prompt_words.groupBy("word").agg(F.pow(idf, 2).alias("square"))

    lines = transcripts.where(is_valid_key("file_id"))
    lines = lines.select(
        extract_interaction_key("file_id").alias("interaction_key"), "text"
    )
    transcript_words = lines.select("interaction_key", _words("text")).distinct()
    transcript_words = materialize_as_table(
        transcript_words.join(squared_weights, "word")
    )

    interactions = (
        lines.select("interaction_key").distinct().withColumns(_session_and_prompt())
    )
    # Candidates with no weighted word in common score 0 and cannot rank first, so they are skipped.
    candidates = entries.selectExpr(
        "session_key", "interaction_id AS prompt"
    ).distinct()
    postings = candidates.join(interactions, "session_key", "left_semi").join(
        prompt_words, "prompt"
    )
    weighted_words = transcript_words.where("square > 0").withColumns(
        _session_and_prompt()
    )
    candidate_matches = tiled_join(
        weighted_words, materialize_as_table(postings), ["session_key", "word"]
    )
    assigned_matches = weighted_words.withColumn("prompt", col("own_prompt")).join(
        prompt_words, ["prompt", "word"]
    )
    assigned_defaults = interactions.withColumns(
        {"prompt": col("own_prompt"), "square": lit(0.0)}
    )
    shared_words = (
        candidate_matches.where("prompt != own_prompt")
        .unionByName(assigned_matches)
        .unionByName(assigned_defaults, True)
    )

    pair_keys = ["interaction_key", "prompt"]
    scores = materialize(
        _sum_squares(shared_words, [*pair_keys, "own_prompt"], "shared")
        .join(
            _sum_squares(transcript_words, pair_keys[:1], "said"),
            "interaction_key",
            "left",
        )
        .join(
            _sum_squares(
                prompt_words.join(squared_weights, "word"), pair_keys[1:], "asked"
            ),
            "prompt",
            "left",
        )
        .selectExpr(
            *pair_keys,
            "prompt != own_prompt AS suspect",
            "zeroifnull(try_divide(shared, sqrt(said * asked))) AS score",
        )
    )
    max_scores = scores.groupBy("interaction_key").agg(
        expr("max(score) AS highest"),
        expr("max(IF(suspect, NULL, score)) AS own_score"),
    )
    return (
        scores.join(max_scores, "interaction_key")
        .where(expr("highest - score") <= TIE_TOLERANCE)
        .groupBy("interaction_key", "own_score")
        .agg(expr("min(struct(suspect, prompt, score)) AS best"))
        .selectExpr(
            "interaction_key",
            "own_score",
            "best.prompt AS best_prompt",
            "best.score AS best_score",
            "best.suspect",
        )
    )


def _session_and_prompt() -> dict[str, Column]:
    return {
        "session_key": extract_session_key("interaction_key"),
        "own_prompt": extract_key_field(
            "interaction_key", "interaction_id", "interaction"
        ),
    }


def _words(text: str) -> Column:
    """Tokenize into distinct ``word`` rows: lowercase NFC runs of letters, marks and digits."""

    @pandas_udf("string")
    def normalize_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    lowercased = lower(coalesce(text, lit("")))
    # ASCII text is already in NFC, so it stays in the JVM instead of being sent to the UDF.
    is_ascii = octet_length(lowercased) == length(lowercased)
    normalized_non_ascii = normalize_nfc(when(is_ascii, "").otherwise(lowercased))
    normalized = when(is_ascii, lowercased).otherwise(normalized_non_ascii)
    words = regexp_extract_all(normalized, lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    return explode(array_distinct(words)).alias("word")


def _sum_squares(words: DataFrame, keys: list[str], name: str) -> DataFrame:
    return words.groupBy(keys).agg(F.sum("square").alias(name))
