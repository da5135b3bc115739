"""Map a second supplier's households to warehouse households by shared identities.

A gateway links to many households in both graphs, so generating all pairs would be quadratic.
Identities are therefore split into regular and hot keys. Regular identities produce a bounded number
of pairs, which are counted directly. Households with the same set of hot identities form a group
(the `*_circle` columns). The overlap between two groups applies to all their members and is computed
once. The two counts add up to the exact result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from doorstep.functions.measures import set_fingerprint
from doorstep.models.bridge import IDENTITY_KEY
from doorstep.operators.frames import union_all
from doorstep.operators.sizing import broadcast_if_small
from doorstep.operators.skew import skew_join
from doorstep.reports.identity import get_second_graph_links
from doorstep.storage.scratch import materialize, materialize_large

OURS, THEIRS = "household_id", "second_hh_id"
HOUSEHOLD_GROUP_COLUMNS = {OURS: "our_circle", THEIRS: "their_circle"}

# An identity is hot if its household pairs would outnumber its links by this many.
HOT_IDENTITY_THRESHOLD = 100_000


def build_crosswalk(
    bridge: DataFrame,
    second_graph: DataFrame,
    hot_threshold: int = HOT_IDENTITY_THRESHOLD,
) -> DataFrame:
    """Return each second-graph household's best match, its candidate count, and whether the match is mutual."""
    links = _get_shared_identity_links(bridge, second_graph, hot_threshold)
    links_by_side = {
        side: links.filter(col(side).isNotNull()).select(
            *IDENTITY_KEY, side, "is_crowded"
        )
        for side in HOUSEHOLD_GROUP_COLUMNS
    }
    members = {
        side: df.filter("is_crowded")
        .groupBy(side)
        .agg(set_fingerprint(*IDENTITY_KEY).alias(HOUSEHOLD_GROUP_COLUMNS[side]))
        for side, df in links_by_side.items()
    }
    group_pairs = _build_group_pairs(links_by_side, members)
    pairs = _build_household_pairs(links_by_side, members, group_pairs)
    forward = _select_best_matches(THEIRS, OURS, pairs, members[THEIRS], group_pairs)
    backward = _select_best_matches(OURS, THEIRS, pairs, members[OURS], group_pairs)
    mutual = backward.selectExpr(THEIRS, OURS, "true AS is_mutual")
    return forward.join(mutual, [THEIRS, OURS], "left").fillna({"is_mutual": False})


def _get_shared_identity_links(
    bridge: DataFrame, second_graph: DataFrame, hot_threshold: int
) -> DataFrame:
    """Return links for identities present in both graphs, with one household ID column populated per row."""
    our_links = bridge.filter("identity IS NOT NULL").select(*IDENTITY_KEY, OURS)
    links = materialize_large(
        union_all([our_links, get_second_graph_links(second_graph).distinct()])
    )
    identity_flags = (
        links.groupBy(*IDENTITY_KEY)
        .agg(count(OURS).alias("ours"), count(THEIRS).alias("theirs"))
        .filter("ours > 0 AND theirs > 0")
        .selectExpr(
            *IDENTITY_KEY,
            f"(ours - 1D) * (theirs - 1D) >= {hot_threshold} AS is_crowded",
        )
    )
    return materialize(
        skew_join(links, identity_flags, IDENTITY_KEY, spread_by=[OURS, THEIRS])
    )


def _build_group_pairs(
    links_by_side: dict[str, DataFrame], members: dict[str, DataFrame]
) -> DataFrame:
    """Pair groups that share hot identities across the graphs, with each group's size and minimum household ID."""

    def aggregate_group_identities(side: str) -> DataFrame:
        links = skew_join(
            links_by_side[side].filter("is_crowded"),
            members[side],
            [side],
            spread_by=["identity"],
        )
        aggregates = count("*").alias(f"{side}_count"), F.min(side).alias(
            f"{side}_least"
        )
        return links.groupBy(HOUSEHOLD_GROUP_COLUMNS[side], *IDENTITY_KEY).agg(
            *aggregates
        )

    our_groups = materialize_large(aggregate_group_identities(OURS))
    their_groups = aggregate_group_identities(THEIRS)
    matches = skew_join(
        our_groups,
        their_groups,
        IDENTITY_KEY,
        spread_by=[HOUSEHOLD_GROUP_COLUMNS[OURS]],
    ).drop(*IDENTITY_KEY)
    return materialize(
        matches.groupBy(*matches.columns).agg(count("*").alias("overlap"))
    )


def _build_household_pairs(
    links_by_side: dict[str, DataFrame],
    members: dict[str, DataFrame],
    group_pairs: DataFrame,
) -> DataFrame:
    """Pair households that share a regular identity and count all their shared identities, including hot ones.

    `candidates` is 0 for a pair already counted through its groups.
    """
    our_links, their_links = (
        links_by_side[side].filter("NOT is_crowded").drop("is_crowded")
        for side in (OURS, THEIRS)
    )
    pairs = materialize_large(
        skew_join(our_links, their_links, IDENTITY_KEY, spread_by=[OURS])
        .groupBy(OURS, THEIRS)
        .agg(count("*").alias("direct"))
        .join(members[OURS], OURS, "left")
        .join(members[THEIRS], THEIRS, "left")
    )
    pair_totals = skew_join(
        pairs,
        group_pairs,
        list(HOUSEHOLD_GROUP_COLUMNS.values()),
        "left",
        spread_by=[OURS, THEIRS],
    ).selectExpr(
        OURS,
        THEIRS,
        "direct + ifnull(overlap, 0) AS shared",
        "bigint(overlap IS NULL) AS candidates",
    )
    return materialize(pair_totals)


def _select_best_matches(
    side: str,
    other_side: str,
    pairs: DataFrame,
    members: DataFrame,
    group_pairs: DataFrame,
) -> DataFrame:
    """Match each household in `side` to the household in `other_side` with the most shared identities.

    A group is represented by its minimum household ID, which also appears in `pairs` if it shares regular identities.
    """
    group_matches = group_pairs.groupBy(HOUSEHOLD_GROUP_COLUMNS[side]).agg(
        expr(f"min(struct(-overlap AS rank, {other_side}_least AS match)) AS best"),
        F.sum(f"{other_side}_count").alias("candidates"),
    )
    direct_matches = pairs.selectExpr(
        side, f"struct(-shared AS rank, {other_side} AS match) AS best", "candidates"
    )
    return (
        union_all(
            [
                direct_matches,
                members.join(
                    broadcast_if_small(group_matches), HOUSEHOLD_GROUP_COLUMNS[side]
                ),
            ]
        )
        .groupBy(side)
        .agg(
            F.min("best").alias("best"),
            F.sum("candidates").alias("candidate_households"),
        )
        .selectExpr(
            side,
            f"best.match AS {other_side}",
            "-best.rank AS shared_identities",
            "candidate_households",
        )
    )
