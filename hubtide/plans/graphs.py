"""Graph analyses over the actor-repository activity graph and fork
links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubtide.operators.graph import bipartite_components, bipartite_pagerank, chain_roots


def activity_edges(events: DataFrame) -> DataFrame:
    """Distinct (actor, repo) pairs that share at least one event."""
    return (events.where(F.col("actor.id").isNotNull() & F.col("repo.id").isNotNull())
            .select(F.col("actor.id").cast("bigint").alias("actor"),
                    F.col("repo.id").cast("bigint").alias("repo")).distinct())


def repo_actor_components(events: DataFrame) -> DataFrame:
    """Each actor and repository node with its component (smallest
    repository id in it) and the component's node count."""
    actor_lab, repo_lab = bipartite_components(activity_edges(events))
    nodes = (actor_lab.select(F.lit("actor").alias("node_type"), F.col("node").alias("node_id"),
                              F.col("label").alias("component"))
             .unionByName(repo_lab.select(F.lit("repo").alias("node_type"),
                                          F.col("node").alias("node_id"),
                                          F.col("label").alias("component"))))
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(sizes, "component").select("node_type", "node_id", "component",
                                                 "component_size")


def repo_rank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank score and actor degree of every repository."""
    _, repo_scores = bipartite_pagerank(activity_edges(events), damping)
    return repo_scores.select(F.col("node").alias("repo_id"), "rank",
                              F.col("degree").cast("bigint").alias("degree"))


FORKEE = T.StructType([T.StructField("forkee", T.StructType(
    [T.StructField("id", T.LongType())]))])


def fork_lineage(events: DataFrame) -> DataFrame:
    """Each forked repository with its parent, the root of its fork chain
    and the chain length; members of a fork cycle get NULL root and depth."""
    forks = events.where(F.col("type") == "ForkEvent").select(
        F.from_json("payload", FORKEE)["forkee"]["id"].alias("child"),
        F.col("repo.id").cast("bigint").alias("parent"), "created_at")
    forks = forks.where(F.col("child").isNotNull() & F.col("parent").isNotNull())
    links = forks.groupBy("child").agg(F.min(F.struct(
        F.col("created_at").isNull().alias("n"), "created_at", "parent")).alias("b"))
    links = links.select("child", F.col("b.parent").alias("parent"))
    out = chain_roots(links)
    return out.select(F.col("child").alias("fork_id"), F.col("parent").alias("parent_id"),
                      F.col("root").alias("root_id"), "depth")
