"""Iterative graph algorithms expressed as joins and aggregates.

Each iteration is an ordinary shuffle join plus a grouped aggregate, so a
hub node (one account linked to many repositories) is handled by map-side
partial aggregation and adaptive skew-join splitting instead of one task.
Lineage is cut every few iterations with ``checkpoint()`` into the
session's shared checkpoint folder, so a lost executor re-reads the last
checkpoint instead of replaying every iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubtide.session import conf_override, partitions_for
from hubtide.session import ensure_rdd_checkpoint_dir as _ensure_checkpoint_dir


def bipartite_components(edges: DataFrame, max_rounds: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Connected components of a bipartite actor/repository graph.

    ``edges`` has columns ``actor`` and ``repo``.  Every repository starts
    with its own id as label; each round, an actor takes the smallest label
    of its repositories and a repository the smallest label of its actors
    (or keeps its own if smaller).  It also hands that label to the repository
    its old label names, and then takes over the label of the one its new label
    names.  Labels so travel twice as far with every round, and long chains take few
    rounds.  When no label changes, every node holds the smallest repository
    id of its component.  Returns (actor labels,
    repository labels) with columns (node, label).  Raises if the labels do
    not settle within ``max_rounds`` (they always do for a finite graph).
    """
    spark = edges.sparkSession
    _ensure_checkpoint_dir(spark)
    e = edges.select("actor", "repo").distinct().checkpoint()
    parts = partitions_for(spark, e.count())
    with conf_override(spark, "spark.sql.shuffle.partitions", str(parts)):
        return _components_rounds(e, max_rounds)


def _components_rounds(e: DataFrame, max_rounds: int):
    repo_lab = e.select(F.col("repo").alias("node")).distinct() \
        .withColumn("label", F.col("node"))
    for _ in range(max_rounds):
        actor_lab = (e.join(repo_lab.withColumnRenamed("node", "repo"), "repo")
                     .groupBy(F.col("actor").alias("node")).agg(F.min("label").alias("label")))
        pulled = (e.join(actor_lab.withColumnRenamed("node", "actor"), "actor")
                  .groupBy(F.col("repo").alias("node")).agg(F.min("label").alias("pulled")))
        offers = (repo_lab.join(pulled, "node").select(F.explode(F.array("node", "label")).alias("node"), "pulled")
                  .groupBy("node").agg(F.min("pulled").alias("pulled")))
        hooked = (repo_lab.join(offers, "node", "left")
                  .select("node", F.least("label", F.coalesce("pulled", "label")).alias("label"))).cache()
        ahead = hooked.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new_repo = hooked.join(ahead, "label").select("node", F.col("next").alias("label")).checkpoint()
        hooked.unpersist()
        changed = (new_repo.join(repo_lab.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        repo_lab = new_repo
        if changed == 0:
            actor_lab = (e.join(repo_lab.withColumnRenamed("node", "repo"), "repo")
                         .groupBy(F.col("actor").alias("node"))
                         .agg(F.min("label").alias("label")))
            return actor_lab, repo_lab
    raise RuntimeError("component labels did not settle")


def bipartite_pagerank(edges: DataFrame, damping: float = 0.85, rel_tol: float = 5e-5,
                       max_sweeps: int = 10_000, checkpoint_every: int = 6) -> tuple[DataFrame, DataFrame]:
    """PageRank over a bipartite graph whose edges link both ways.

    ``edges`` has columns ``actor`` and ``repo`` (one unweighted edge each
    way per distinct pair; every node has an edge).  Teleport is uniform
    over all nodes and scores sum to 1.  Sweeps update repositories from
    actors, then actors from the new repository scores (Gauss-Seidel on the
    two sides), which converges twice as fast per sweep as updating both
    from the old vector; the fixed point is the same.  Iterates until the
    L1 change bounds every node's relative error below ``rel_tol``.
    Returns (actor scores, repository scores) as (node, rank, degree).
    """
    spark = edges.sparkSession
    _ensure_checkpoint_dir(spark)
    e = edges.select("actor", "repo").distinct().checkpoint()
    parts = partitions_for(spark, e.count())
    with conf_override(spark, "spark.sql.shuffle.partitions", str(parts)):
        return _pagerank_sweeps(e, damping, rel_tol, max_sweeps, checkpoint_every, parts)


def _pagerank_sweeps(e: DataFrame, damping: float, rel_tol: float, max_sweeps: int,
                     checkpoint_every: int, parts: int):
    a_deg = e.groupBy("actor").agg(F.count(F.lit(1)).alias("a_deg"))
    r_deg = e.groupBy("repo").agg(F.count(F.lit(1)).alias("r_deg"))
    # Each edge carries the share of its endpoint's score it passes on.
    w = (e.join(a_deg.hint("merge"), "actor").join(r_deg.hint("merge"), "repo")
         .select("actor", "repo", (1.0 / F.col("a_deg")).alias("w_a"),
                 (1.0 / F.col("r_deg")).alias("w_r")))
    # Two copies of the edges, hash-partitioned like the score vectors the
    # aggregates produce and sorted, so each sweep shuffles only the messages.
    # Merge joins keep the vectors on the executors: a broadcast would send
    # one through the driver with every half sweep.
    w_by_actor = w.repartition(parts, "actor").sortWithinPartitions("actor").checkpoint()
    w_by_repo = w.repartition(parts, "repo").sortWithinPartitions("repo").checkpoint()
    counts = w_by_actor.agg(F.countDistinct("actor").alias("a"),
                            F.countDistinct("repo").alias("r")).first()
    n = counts["a"] + counts["r"]
    base = (1.0 - damping) / n
    # Start near the answer: without teleport the walk on an undirected
    # graph settles at degree / (2 * edges), so begin from the teleport
    # share plus the damped degree share (the stopping rule below is based
    # on observed change, so the start only affects speed).
    n_edges = w_by_actor.count()
    a_rank = (a_deg.select(F.col("actor"), (F.lit(base) + F.lit(damping) * F.col("a_deg")
                                              / F.lit(2.0 * n_edges)).alias("rank"))
              .repartition(parts, "actor").checkpoint())

    def to_repos(a):
        return (w_by_actor.join(a.hint("merge"), "actor").groupBy("repo")
                .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("w_a") * F.col("rank")))
                     .alias("rank")))

    def to_actors(r):
        return (w_by_repo.join(r.hint("merge"), "repo").groupBy("actor")
                .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("w_r") * F.col("rank")))
                     .alias("rank")))

    # Sweeps run lazily in blocks between checkpoints.  With contraction
    # q = damping^2 per sweep (L1), after a block of k sweeps the remaining
    # error is at most q^k / (1 - q^k) times the block's total change, and
    # every score is at least (1 - damping) / n.
    q = damping * damping
    k = checkpoint_every
    factor = q ** k / (1 - q ** k)
    target = rel_tol * base
    for _ in range(max(1, max_sweeps // k)):
        start_a = a_rank
        for _ in range(k):
            r_rank = to_repos(a_rank)
            a_rank = to_actors(r_rank)
        r_rank, a_rank = r_rank.checkpoint(), a_rank.checkpoint()
        delta = (a_rank.join(start_a.withColumnRenamed("rank", "old").hint("merge"), "actor")
                 .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
        if delta is not None and delta * factor < target:
            actors_out = a_rank.join(a_deg.hint("merge"), "actor").select(
                F.col("actor").alias("node"), "rank", F.col("a_deg").alias("degree"))
            repos_out = r_rank.join(r_deg.hint("merge"), "repo").select(
                F.col("repo").alias("node"), "rank", F.col("r_deg").alias("degree"))
            return actors_out, repos_out
    raise RuntimeError("PageRank did not converge")


def chain_roots(links: DataFrame) -> DataFrame:
    """Follow ``child -> parent`` links to the root of each chain.

    ``links`` has one row per child (columns ``child``, ``parent``).  Uses
    pointer doubling: each round a node jumps to its pointer's pointer and
    adds its distance, so chains of length L settle in about log2(L)
    rounds.  A node whose chain runs into a cycle never reaches a root; once
    its distance exceeds the number of links it is marked with root and
    depth NULL.  Returns (child, parent, root, depth).
    """
    spark = links.sparkSession
    _ensure_checkpoint_dir(spark)
    n = links.count()
    with conf_override(spark, "spark.sql.shuffle.partitions", str(partitions_for(spark, n))):
        return _jump_rounds(links, n)


def _jump_rounds(links: DataFrame, n: int) -> DataFrame:
    state = links.select("child", "parent", F.col("parent").alias("ptr"),
                         F.lit(1).cast("bigint").alias("dist")).checkpoint()
    i = 0
    while True:
        hop = state.select(F.col("child").alias("ptr"), F.col("ptr").alias("next_ptr"),
                           F.col("dist").alias("next_dist"))
        stepped = state.join(hop, "ptr", "left").select(
            "child", "parent",
            F.coalesce("next_ptr", "ptr").alias("ptr"),
            (F.col("dist") + F.coalesce("next_dist", F.lit(0))).alias("dist"),
            F.col("next_ptr").isNotNull().alias("moved"))
        stepped = stepped.checkpoint() if i % 4 == 0 else stepped.cache()
        active = stepped.where(F.col("moved") & (F.col("dist") <= n)).limit(1).count()
        state = stepped.drop("moved")
        i += 1
        if active == 0:
            break
    is_fork = links.select(F.col("child").alias("ptr"), F.lit(True).alias("ptr_is_child"))
    out = state.join(is_fork, "ptr", "left")
    stuck = F.coalesce(F.col("ptr_is_child"), F.lit(False))
    return out.select("child", "parent",
                      F.when(~stuck, F.col("ptr")).alias("root"),
                      F.when(~stuck, F.col("dist")).cast("int").alias("depth"))
