"""Centrality of members that meet in groups, by a random walk between them.

From a member the walk picks one of its groups and then one of that group's members,
each equally likely.  Now and then it jumps to any member instead.  The score is a
member's share of visits in the long run.  Links between members are never written out:
a step goes from members to groups and back, so a group of a million members costs a
million rows.

The scores solve a linear system whose eigenvalues lie between ``1 - follow`` and 1, as
the walk is reversible.  Chebyshev's iteration uses these bounds and needs about a third
of the steps that following the walk itself would take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.graph import settle


def _step(members: DataFrame, pairs: DataFrame, sizes: DataFrame, value: str) -> DataFrame:
    """(member, moved): where one step of the walk takes ``value`` of all members."""
    given = members.select("member", (F.col(value) / F.col("groups")).alias("x"))
    held = pairs.join(given, "member").groupBy("group").agg(F.sum("x").alias("x"))
    shared = held.join(sizes, "group").select("group", (F.col("x") / F.col("size")).alias("x"))
    return pairs.join(shared, "group").groupBy("member").agg(F.sum("x").alias("moved"))


def walk_scores(pairs: DataFrame, member: str, group: str, follow: float = 0.85, tolerance: float = 1e-5,
                most_steps: int = 100) -> DataFrame:
    """One row per member: member, groups (their number) and score; scores add up to 1.

    Repeated pairs count once and pairs with a NULL are left out.  ``follow`` is the
    probability of a walk's step, else it jumps.  Steps end when no score changes by more
    than its ``tolerance``th part.
    """
    pairs = settle(pairs.select(F.col(member).alias("member"), F.col(group).alias("group"))
                   .where("member is not null and group is not null").distinct(), "influence")
    sizes = settle(pairs.groupBy("group").agg(F.count(F.lit(1)).alias("size")), "influence")
    n = pairs.select("member").distinct().count()
    middle, spread = 1 - follow / 2, follow / 2
    jump = (1 - follow) / max(n, 1)
    # The first guess is zero, so all of the jumps' share is still left to place.
    now = settle(pairs.groupBy("member").agg(F.count(F.lit(1)).alias("groups")).select(
        "member", "groups", F.lit(0.0).alias("score"), F.lit(jump).alias("left"), F.lit(jump / middle).alias("change")),
        "influence")
    ratio = spread / middle
    for _ in range(most_steps):
        following = 1 / (2 * middle / spread - ratio)
        left = F.col("left") - F.col("change") + follow * F.col("moved")
        now = settle(now.join(_step(now, pairs, sizes, "change"), "member").select(
            "member", "groups", (F.col("score") + F.col("change")).alias("score"), left.alias("left"),
            (following * ratio * F.col("change") + 2 * following / spread * left).alias("change")), "influence")
        ratio = following
        if (now.agg(F.max(F.abs(F.col("change") / F.col("score")))).first()[0] or 0.0) <= tolerance:
            break
    total = now.agg(F.sum("score")).first()[0] or 1.0
    return now.select(F.col("member").alias(member), "groups", (F.col("score") / total).alias("score"))
