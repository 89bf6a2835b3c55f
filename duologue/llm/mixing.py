"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source's sampling rate is its target divided by its size. The integer part of the rate is each
document's guaranteed number of copies. The fractional part is covered by a fixed-size sample from
each of the source's size classes (strata), which preserves its length distribution and keeps the
total close to the target. Within a stratum, inclusion probability is proportional to size:
documents are ranked by random odds divided by inclusion odds, and the lowest get one extra copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    asc_nulls_last,
    col,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from duologue.common.joins import join_skewed_groups
from duologue.common.ordering import add_row_numbers
from duologue.common.workspace import materialize_as_table
from duologue.llm.columns import pack, unpack, text_or_empty, word_count

Weights = Mapping[str | None, float] | Sequence[float]

_CLASSES_PER_DOUBLING = 3
_STRATUM_KEYS = ["source", "size_class"]

# Expected document size when sampling with probability proportional to size.
_SIZE_WEIGHTED_MEAN_SQL = (
    "try_divide(sum(cast(size AS decimal(18, 0)) * size), sum(size))"
)

_PARETO_RANK_SQL = """
    CASE WHEN quota * size >= stratum_size THEN 0D
    ELSE (draw / (1 - draw)) / (quota * size / (stratum_size - quota * size)) END
"""

# In descending size order, round each class's quota to whole documents and carry the error forward,
# so short documents compensate for the rounding error of the few long ones.
_QUOTAS_SQL = """
    aggregate(
        classes,
        (0D AS owed, cast(array() AS array<double>) AS quotas),
        (state, c) -> transform(
            array(greatest(0, least(c.documents, round((state.owed + c.due) / c.drawn_size)))),
            quota -> (
                state.owed + c.due - least(c.stratum_size, quota * c.drawn_size) AS owed,
                array_append(state.quotas, quota) AS quotas
            )
        )[0]
    ).quotas
"""


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns the ``keep`` columns, ``size``, the source's ``source_size`` and ``target``, and
    ``copies``.

    ``weights`` either maps each ``source`` to a weight (0 if missing) or is a list assigned
    round-robin to the sources in code point order, nulls last. The budget, ``total_share`` of the
    total size, is allocated by weight. Each target is capped at ``max_copies`` times its source's
    size, and the excess is redistributed. ``size`` is an integer column, by default the word count.

    A null source is treated like any other. Null or negative sizes count as 0, and those rows get
    only the guaranteed copies. The random draw depends only on ``seed``, id and size, so reruns are
    deterministic and rows with the same id and size get the same draw. Only totals are collected
    to the driver, so this scales to many sources.
    """
    size = (
        word_count(text_or_empty())
        if size is None
        else greatest(size.cast("bigint"), lit(0))
    )
    rows = docs.select(pack(keep), "doc_id", "source", size.alias("size")).selectExpr(
        "*",
        f"if(size > 0, floor(log2(size) * {_CLASSES_PER_DOUBLING}), -1) AS size_class",
        f"(shiftrightunsigned(xxhash64({seed}L, doc_id, size), 12) + 0.5D) / pow(2, 52) AS draw",
    )
    doc_sizes = materialize_as_table(rows.select(*_STRATUM_KEYS, "size", "draw"))
    strata = materialize_as_table(
        doc_sizes.groupBy(*_STRATUM_KEYS).agg(
            expr("count(*) AS documents"),
            expr("sum(size) AS stratum_size"),
            expr(f"coalesce({_SIZE_WEIGHTED_MEAN_SQL}, 1D) AS drawn_size"),
        )
    )
    sources = strata.groupBy("source").agg(
        expr("sum(stratum_size) AS source_size"),
        expr(
            "collect_list((size_class, documents, stratum_size, drawn_size)) AS classes"
        ),
    )
    sources = _allocate_targets(
        _assign_weights(sources, weights), total_share, max_copies
    )
    strata = _find_rank_cutoffs(
        doc_sizes, materialize_as_table(_assign_quotas(sources))
    )
    extra_copy_sql = (
        f"CASE WHEN quota = 0 THEN 0 WHEN {_PARETO_RANK_SQL} <= cut THEN 1 ELSE 0 END"
    )
    plan = join_skewed_groups(rows, strata, _STRATUM_KEYS, "documents", "draw")
    plan = plan.withColumn("copies", expr(f"int(certain + {extra_copy_sql})"))
    return unpack(plan, "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, weights: Weights, **options: object) -> DataFrame:
    """Resample ``docs``, emitting the number of copies that ``plan_mix`` assigns to each row."""
    size = options.pop("size", word_count(text_or_empty()))
    packed_docs = docs.select(
        pack(docs.columns), "doc_id", "source", size.alias("size")
    )
    plan = plan_mix(packed_docs, weights, size=col("size"), keep=["row"], **options)
    return unpack(plan.select("row", explode(array_repeat(lit(0), "copies"))))


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = [
            (name, float(weight))
            for name, weight in weights.items()
            if name is not None
        ]
        weight_map = create_map(*(lit(item) for pair in pairs for item in pair))
        weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
            zeroifnull(weight_map.cast("map<string, double>")[col("source")])
        )
    else:
        sources = add_row_numbers(sources, [], [asc_nulls_last("source")], "place")
        weight = lit(list(map(float, weights)))[expr(f"int(place % {len(weights)})")]
    return materialize_as_table(sources.withColumn("weight", weight))


def _allocate_targets(
    sources: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Add ``target`` by water-filling: scale up the weights until no more sources hit their cap."""
    cap = col("source_size") * max_copies
    weight = col("weight")
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= cap
        n_capped, total_size, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(28, 14)"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = (total_share * total_size - capped_size) / float(uncapped_weight)
        prev_n_capped = n_capped


def _assign_quotas(sources: DataFrame) -> DataFrame:
    """Return one row per stratum with guaranteed copies (``certain``) and a sample ``quota``."""
    rate_sql = "zeroifnull(try_divide(target, source_size))"
    with_rates = sources.selectExpr(
        "*", f"floor({rate_sql}) AS certain", f"{rate_sql} % 1 AS remainder"
    )
    classes = transform(
        sort_array("classes", asc=False),
        lambda c: c.withField("due", c["stratum_size"] * col("remainder")),
    )
    class_quotas = arrays_zip("classes", "quota")
    return (
        with_rates.withColumn("classes", classes)
        .withColumn("quota", expr(_QUOTAS_SQL))
        .select("source", "source_size", "target", "certain", inline(class_quotas))
        .select("*", "classes.size_class", "classes.documents", "classes.stratum_size")
        .withColumn("quota", expr("if(stratum_size > 0, quota, 0)"))
        .drop("classes")
    )


def _find_rank_cutoffs(doc_sizes: DataFrame, strata: DataFrame) -> DataFrame:
    """Add ``cut``, the Pareto rank of the last sampled document in each stratum."""
    strata = strata.withColumn("stratum", xxhash64(isnull("source"), *_STRATUM_KEYS))
    quotas = strata.select(
        *_STRATUM_KEYS, "stratum", "documents", "stratum_size", "quota"
    )
    ranked = (
        join_skewed_groups(doc_sizes, quotas, _STRATUM_KEYS, "documents", "draw")
        .filter("quota > 0")
        .selectExpr("stratum", "quota", f"{_PARETO_RANK_SQL} AS cut")
    )
    cutoffs = add_row_numbers(ranked, ["stratum"], ["cut"], "place").filter(
        "place = quota - 1"
    )
    return strata.join(cutoffs.select("stratum", "cut"), "stratum", "left")
