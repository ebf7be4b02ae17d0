"""Connected components of a graph given as an edge list.

Components are found by alternating large-star and small-star steps: every
node's larger neighbours, then its smaller ones, are linked to the smallest
node known in its neighbourhood.  The edge list ends as stars around each
component's smallest node after a number of rounds that grows with the
logarithm of the longest chain.  Each half step is one hash aggregate and one
join, written to the shared work folder so that no lineage builds up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import run_folder


def settle(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: cuts lineage and
    survives lost executors."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One half step over edges (u > v): returns edges (u > v), without repeats."""
    if larger:
        near = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        near = edges
    hubs = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("hub"))
    joined = near.join(hubs, "u")
    if larger:
        out = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("hub").alias("v"))
    else:
        out = joined.select(F.col("v").alias("u"), F.col("hub").alias("v")).unionByName(
            hubs.select("u", F.col("hub").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def link_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that an edge names; component is the smallest
    node reachable.  Self links, repeated edges and edges with a NULL end add nothing."""
    now = settle(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "components")

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before = mark(now)
    while before[0]:
        now = settle(_star(_star(now, True), False), "components")
        after = mark(now)
        if after == before:
            break
        before = after
    roots = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return roots.unionByName(roots.select(F.col("component").alias("node"), "component").distinct())


def connected_components(edges: DataFrame, member: str = "member", group: str = "group") -> DataFrame:
    """(member, component) for members linked through shared groups.

    component is the smallest member id of its component.  Each group links its
    members to the smallest of them, so a large group adds one edge per member.
    """
    e = settle(edges.select(F.col(member).alias("m"), F.col(group).alias("g")).distinct(), "components")
    hubs = e.groupBy("g").agg(F.min("m").alias("hub"))
    links = e.join(hubs, "g").select("m", "hub")
    found = link_components(links, "m", "hub")
    members = e.select("m").distinct()
    return (members.join(found, members.m == found.node, "left")
                   .select(F.col("m").alias(member), F.coalesce("component", "m").alias("component")))
