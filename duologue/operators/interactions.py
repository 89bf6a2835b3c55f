"""Build one row per interaction, enriched with session, prompt and participant metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, regexp_replace, regexp_substr

from duologue.functions.aggregates import unique_value_or_null
from duologue.functions.cells import blanks_to_null, exactly
from duologue.functions.keys import KEY_FIELDS, is_valid_key, with_id_fields
from duologue.sources.csv_files import UNNAMED_PREFIX, deduplicate_column_names
from duologue.sources.metadata import Metadata
from duologue.sources.ranges import MetadataError

INTERACTION_KEYS = list(KEY_FIELDS["interaction"])
LIST_SEPARATOR = "|"


def clean_metadata(metadata: Metadata) -> Metadata:
    """Convert blank values to null and normalize join keys to the format used in file ids."""
    cleaned = Metadata(*map(blanks_to_null, metadata))
    return cleaned._replace(relationships=strip_vendor_prefix(cleaned.relationships))


def strip_vendor_prefix(relationships: DataFrame) -> DataFrame:
    """Strip the ``V`` vendor prefix, which only the relationships file uses (in most rows)."""
    return relationships.withColumn("vendor_id", regexp_replace("vendor_id", "^V", ""))


def group_interactions(filelist: DataFrame) -> DataFrame:
    """Collect each interaction's distinct participants and labels from all rows with a valid id."""
    return (
        with_id_fields(
            filelist.select("file_id", "label").filter(is_valid_key("file_id"))
        )
        .groupBy(INTERACTION_KEYS)
        .agg(
            expr("sort_array(collect_set(participant_id)) AS people"),
            expr("sort_array(collect_set(label)) AS labels"),
        )
        .selectExpr(
            *INTERACTION_KEYS,
            f"array_join(people, '{LIST_SEPARATOR}') AS participant_ids",
            "get(people, 0) AS participant_1_id",
            "get(people, 1) AS participant_2_id",
            f"array_join(labels, '{LIST_SEPARATOR}') AS label",
        )
    )


def build_interaction_table(metadata: Metadata) -> DataFrame:
    """Join all metadata columns to the interactions. Duplicate metadata keys cause row fan-out.

    Two files must not add the same column, except unnamed columns, which get a deduplicating suffix.
    The session and participant tables grow with the corpus, so no broadcast is forced: Spark
    broadcasts a side if it is small, and otherwise splits partitions skewed by a hot prompt or
    participant key.
    """
    filelist, relationships, prompts, participants = clean_metadata(metadata)
    table = _enrich(
        group_interactions(filelist), relationships, ["vendor_id", "session_id"]
    )
    prompts = prompts.withColumnRenamed("prompt_hash", "interaction_id")
    table = _enrich(table, prompts, ["interaction_id"])
    for prefix in ("participant_1", "participant_2"):
        aliases = {name: f"{prefix}_{name}" for name in participants.columns}
        aliases |= {"vendor_id": "vendor_id", "participant_id": f"{prefix}_id"}
        table = _enrich(
            table, participants.toDF(*aliases.values()), ["vendor_id", f"{prefix}_id"]
        )
    return table


def prompt_usage(entries: DataFrame, prompts: DataFrame) -> DataFrame:
    """Return usage counts for each prompt and the stance it assigns to each side.

    A stance code such as ``ANCP`` sets agency and communion to negative, moderate or positive,
    encoded as -1, 0 and 1. Both are null unless the prompt's rows agree on one stance.
    """
    usage = entries.groupBy(col("interaction_id").alias("prompt_id")).agg(
        expr("count(DISTINCT session_key) AS interactions"),
        expr("count(DISTINCT person_key) AS persons"),
        expr("count(DISTINCT vendor_id) AS vendors"),
    )
    stance_pattern = lit(r"^A[NMP]C[NMP]\z")
    stances = prompts.groupBy(col("prompt_hash").alias("prompt_id")).agg(
        *(
            unique_value_or_null(regexp_substr(f"ipc_{side}", stance_pattern)).alias(
                side
            )
            for side in "ab"
        )
    )
    level_exprs = [
        f"instr('NMP', substr({side}, {position}, 1)) - 2 AS {axis}_{side}"
        for side in "ab"
        for axis, position in (("agency", 2), ("communion", 4))
    ]
    return usage.join(
        stances.selectExpr("prompt_id", *level_exprs), "prompt_id", "left"
    )


def _enrich(table: DataFrame, lookup: DataFrame, join_keys: list[str]) -> DataFrame:
    new_columns = [name for name in lookup.columns if name not in join_keys]
    if conflicts := [
        n
        for n in new_columns
        if n in table.columns and not n.startswith(UNNAMED_PREFIX)
    ]:
        raise MetadataError(
            f"More than one metadata file has the columns {', '.join(conflicts)}"
        )
    names = deduplicate_column_names([*table.columns, *new_columns])
    renamed = (
        exactly(old).alias(new)
        for old, new in zip(new_columns, names[len(table.columns) :])
    )
    return table.join(lookup.select(*join_keys, *renamed), join_keys, "left").select(
        *map(exactly, names)
    )
