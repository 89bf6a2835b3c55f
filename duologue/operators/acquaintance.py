"""Participant interaction graph. Each connected component must stay within one data split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from duologue.common.graphs import connected_components
from duologue.common.workspace import materialize

# Interactions with more participants than this are never expanded into pairs.
_LARGE_INTERACTION_THRESHOLD = 16


def participant_components(entries: DataFrame) -> DataFrame:
    """Return each participant's partner count and connected component.

    A component is identified by its minimum ``person_key``.
    """
    memberships = materialize(
        entries.select("interaction_key", "person_key").distinct()
    )
    interactions = memberships.groupBy("interaction_key").agg(
        expr("count(*) AS room_size"), expr("min(person_key) AS host")
    )
    memberships = materialize(memberships.join(interactions, "interaction_key"))
    # Linking every participant to one member connects an interaction without enumerating all pairs.
    edges = (
        memberships.filter("person_key != host")
        .selectExpr("person_key AS a", "host AS b")
        .distinct()
    )
    component_roots = connected_components(edges).withColumnRenamed(
        "node", "person_key"
    )
    participants = materialize(
        _count_partners(memberships)
        .join(component_roots, "person_key", "left")
        .withColumn("root", coalesce("root", "person_key"))
    )
    components = participants.groupBy("root").agg(
        expr("min(person_key) AS component"), expr("count(*) AS component_size")
    )
    return participants.join(components, "root").drop("root")


def _count_partners(memberships: DataFrame) -> DataFrame:
    """Count each participant's partners in large interactions, plus those only in small ones."""
    group_members = materialize(
        memberships.filter(f"room_size > {_LARGE_INTERACTION_THRESHOLD}")
        .groupBy("person_key")
        .agg(
            expr("sort_array(collect_list(interaction_key)) AS crowds"),
            expr("max(struct(room_size, interaction_key)) AS largest"),
        )
        .withColumn("circle", expr("unhex(sha2(array_join(crowds, ' '), 256))"))
    )
    small_interactions = memberships.filter(
        f"room_size <= {_LARGE_INTERACTION_THRESHOLD}"
    ).select("interaction_key", "person_key")
    large_interactions = group_members.select("person_key", "crowds")
    small_partner_counts = (
        small_interactions.join(
            small_interactions.toDF("interaction_key", "partner"), "interaction_key"
        )
        .filter("person_key != partner")
        .join(large_interactions, "person_key", "left")
        .join(large_interactions.toDF("partner", "partner_crowds"), "partner", "left")
        .filter("arrays_overlap(crowds, partner_crowds) IS NOT TRUE")
        .groupBy("person_key")
        .agg(expr("count(DISTINCT partner) AS elsewhere"))
    )
    large_member_counts = group_members.join(
        _count_in_large_interactions(group_members), "circle"
    )
    return (
        memberships.select("person_key")
        .distinct()
        .join(large_member_counts, "person_key", "left")
        .join(small_partner_counts, "person_key", "left")
        .selectExpr(
            "person_key", "zeroifnull(reached - 1) + zeroifnull(elsewhere) AS partners"
        )
    )


def _count_in_large_interactions(group_members: DataFrame) -> DataFrame:
    """Count the distinct participants (``reached``) across each group's large interactions.

    A group (``circle``) contains the participants with exactly the same set of large interactions.
    Its largest interaction is counted by size alone. Only groups that appear in its other
    interactions, but not in the largest, are enumerated.
    """
    group_sizes = group_members.groupBy("circle", "crowds", "largest").agg(
        expr("count(*) AS people")
    )
    group_interactions = group_sizes.selectExpr(
        "*", "largest.interaction_key AS main", "explode(crowds) AS crowd"
    )
    partner_groups = group_interactions.selectExpr(
        "crowd", "circle AS guest", "people AS guests"
    )
    additional_counts = (
        group_interactions.filter("crowd != main")
        .join(partner_groups, "crowd")
        .join(
            partner_groups.selectExpr("crowd AS main", "guest"),
            ["main", "guest"],
            "left_anti",
        )
        .select("circle", "guest", "guests")
        .distinct()
        .groupBy("circle")
        .agg(expr("sum(guests) AS others"))
    )
    return group_sizes.join(additional_counts, "circle", "left").selectExpr(
        "circle", "largest.room_size + zeroifnull(others) AS reached"
    )
