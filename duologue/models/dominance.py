"""Conversational dominance ratings for each person, adjusted for their conversation partners.

The ratings s minimize the sum over dyads of (s[a] - s[b] - ln(talk[a] / talk[b])) ** 2 plus the sum
of all s ** 2. They therefore solve (L + I) s = b, where L is the Laplacian of the meeting graph and
b is the sum of each person's log ratios. The system is solved by conjugate gradients, with each
matrix-vector product computed as a join. A block Jacobi preconditioner solves each range of people
locally, so the distributed iterations only have to resolve edges between blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from duologue.common.ordering import sort_into_blocks
from duologue.common.workspace import materialize, materialize_as_table, ship_package
from duologue.functions.keys import extract_person_key
from duologue.operators import speech

_LOCAL_TOLERANCE = 1e-14


def fit_talk_dominance(
    vad: DataFrame, tolerance: float = 1e-9, max_steps: int = 500
) -> DataFrame:
    """Return each person's number of ``dyads`` and their ``dominance``, defined as exp(rating).

    Every rating is within ``tolerance`` of the exact solution.
    """
    meetings = materialize(
        speech.dyad_members(speech.speech_blocks(vad))
        .groupBy(
            extract_person_key("file_id").alias("person_key"),
            extract_person_key("partner_id").alias("partner"),
        )
        .agg(
            expr("count(*) AS dyads"),
            expr("sum(ln(speech_ms / partner_speech_ms)) AS lead"),
        )
        .filter("person_key != partner")
    )
    people = meetings.groupBy("person_key").agg(
        expr("sum(dyads) AS dyads"), expr("sum(lead) AS residual")
    )
    state = sort_into_blocks(people, ["person_key"]).selectExpr(
        "person_key", "dyads", "_block", "residual", "0D AS rating", "0D AS direction"
    )
    ratings = _solve(state, meetings.drop("lead"), tolerance, max_steps)
    return ratings.selectExpr("person_key", "dyads", "exp(rating) AS dominance")


def _solve(
    state: DataFrame, meetings: DataFrame, tolerance: float, max_steps: int
) -> DataFrame:
    ship_package(state.sparkSession)
    blocks = state.select("person_key", "_block")
    partners = blocks.toDF("partner", "_block")
    block_edges = materialize(
        meetings.join(blocks, "person_key").join(partners, partners.columns)
    )
    columns = state.columns
    output_schema = f"{state.schema.toNullable().toDDL()}, guess double"
    prev_rho = None
    for _ in range(max_steps):
        groups = state.groupBy("_block").cogroup(block_edges.groupBy("_block"))
        state = materialize(groups.applyInArrow(_solve_block, output_schema))
        rho = _aggregate(state, "sum(residual * guess)")
        if not rho:
            return state
        beta = rho / prev_rho if prev_rho else 0.0
        prev_rho = rho
        state = state.withColumn("direction", col("guess") + beta * col("direction"))
        state = materialize_as_table(_with_matvec_product(state, meetings))
        step_size = rho / _aggregate(state, "sum(direction * product)")
        state = state.withColumns(
            {
                "rating": col("rating") + step_size * col("direction"),
                "residual": col("residual") - step_size * col("product"),
            }
        ).select(columns)
        # The rows of the inverse of L + I are positive and sum to 1, so this bounds the error.
        if _aggregate(state, "max(abs(residual))") <= tolerance:
            return state
    raise RuntimeError(f"The ratings did not converge in {max_steps} steps")


def _with_matvec_product(state: DataFrame, meetings: DataFrame) -> DataFrame:
    """Add ``product``, the matrix-vector product of (L + I) and ``direction``."""
    neighbour_sums = (
        meetings.join(state.selectExpr("person_key AS partner", "direction"), "partner")
        .groupBy("person_key")
        .agg(expr("sum(dyads * direction) AS pull"))
    )
    product = expr("(dyads + 1) * direction - pull")
    return state.join(neighbour_sums, "person_key").withColumn("product", product)


def _aggregate(state: DataFrame, expression: str) -> float | None:
    return state.selectExpr(expression).first()[0]


def _solve_block(people: pa.Table, meetings: pa.Table) -> pa.Table:
    """Add ``guess``, the preconditioned residual, by solving with only intra-block edges."""
    keys = people["person_key"].combine_chunks()
    rows, cols = (
        pc.index_in(meetings[endpoint], keys).to_numpy()
        for endpoint in ("person_key", "partner")
    )
    weights = meetings["dyads"].to_numpy()
    diagonal = people["dyads"].to_numpy() + 1.0
    residual = people["residual"].to_numpy()
    tolerance = _LOCAL_TOLERANCE * np.abs(residual).max()
    solution = np.zeros(len(keys))
    direction = np.zeros(len(keys))
    prev_rho = 1.0
    while np.abs(residual).max() > tolerance:
        rho = (residual**2 / diagonal).sum()
        direction = residual / diagonal + rho / prev_rho * direction
        product = diagonal * direction - np.bincount(
            rows, weights * direction[cols], len(keys)
        )
        step_size = rho / (direction * product).sum()
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_rho = rho
    return people.append_column("guess", pa.array(solution))
