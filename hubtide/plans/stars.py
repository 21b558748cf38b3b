"""Repositories related by the actors who starred them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubtide.operators.topk import top_k_with_ties
from hubtide.session import materialize


def related_repos(events: DataFrame, most: int = 10, many_stars: int = 1000) -> DataFrame:
    """The ``most`` repositories most similar to each one by shared stargazers.

    Similarity is the share of actors who starred both among those who starred
    either; equal ones are ordered by shared stars, then by id.

    Pairs are counted from the actors with up to ``many_stars`` stars.  An actor
    with more would pair up a large part of all repositories with each other.
    Repositories starred by the same such actors share equally many of them
    with any third one, so only the smallest few of each such set, which are its most
    similar, are paired up through them.
    """
    stars = materialize(events.where((F.col("type") == "WatchEvent") & F.col("repo.id").isNotNull() & F.col("actor.id").isNotNull())
                        .select(F.col("repo.id").cast("bigint").alias("repo_id"), F.col("actor.id").alias("actor_id")).distinct())
    keen = materialize(stars.groupBy("actor_id").count().where(F.col("count") > many_stars).select("actor_id"))
    keen_stars = stars.join(keen, "actor_id", "left_semi")
    repos = materialize(stars.groupBy("repo_id").agg(F.count("*").alias("stars"))
                        .join(keen_stars.groupBy("repo_id").agg(F.sort_array(F.collect_list("actor_id")).alias("keen")), "repo_id", "left"))

    usual = stars.join(keen, "actor_id", "left_anti")
    other = repos.select(F.col("repo_id").alias("related_repo_id"), F.col("stars").alias("other_stars"), F.col("keen").alias("other_keen"))
    pairs = (usual.join(usual.withColumnRenamed("repo_id", "related_repo_id"), "actor_id").where("repo_id != related_repo_id")
             .groupBy("repo_id", "related_repo_id").agg(F.count("*").alias("shared_stars"))
             .join(repos, "repo_id").join(other, "related_repo_id")
             .withColumn("shared_stars", F.col("shared_stars") + F.coalesce(F.size(F.array_intersect("keen", "other_keen")), F.lit(0))))

    # One more than asked for, since a repository may be among the smallest of its own set.
    smallest = top_k_with_ties(repos.where("keen is not null").withColumn("score", F.struct(-F.col("stars"), -F.col("repo_id"))),
                               ["keen"], "score", most + 1, ["repo_id"])
    through_keen = (keen_stars.join(smallest.select(F.col("repo_id").alias("related_repo_id"), F.explode("keen").alias("actor_id")), "actor_id")
                    .where("repo_id != related_repo_id").groupBy("repo_id", "related_repo_id").agg(F.count("*").alias("shared_stars"))
                    .join(repos, "repo_id").join(other, "related_repo_id"))

    columns = ["repo_id", "related_repo_id", "stars", "other_stars"]
    found = (pairs.select(*columns, "shared_stars").union(through_keen.select(*columns, "shared_stars"))
             .groupBy(*columns).agg(F.max("shared_stars").alias("shared_stars"))
             .withColumn("similarity", F.col("shared_stars") / (F.col("stars") + F.col("other_stars") - F.col("shared_stars"))))
    order = Window.partitionBy("repo_id").orderBy(F.desc("similarity"), F.desc("shared_stars"), "related_repo_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "repo_id", "rank", "related_repo_id", "shared_stars", "similarity")


def _together(stars: DataFrame, repos: int, span: int) -> DataFrame:
    """(actor_id, repo_id) of stars that are in lockstep with another one of ``stars``.

    Each choice of ``repos`` repositories that an actor starred is a point whose
    coordinates are the times.  Two points of one choice that lie at most ``span`` apart in
    every coordinate are a lockstep.  Points that share a grid cell of that width always do, so only
    those alone in their cell look for others, in the cells around.
    """
    one = stars.select("actor_id", F.col("repo_id").alias("_repo"), F.col("at").alias("_at"))
    points = stars.select("actor_id", F.array("repo_id").alias("repos"), F.array("at").alias("times"))
    for _ in range(repos - 1):
        points = (points.join(one, "actor_id").where(F.col("_repo") > F.element_at("repos", -1))
                  .select("actor_id", F.array_append("repos", F.col("_repo")).alias("repos"), F.array_append("times", F.col("_at")).alias("times")))
    width = max(span, 1)
    points = materialize(points.withColumn("cell", F.transform("times", lambda t: F.floor(t / F.lit(width).cast("decimal(20,0)")).cast("long"))))
    alone = (points.groupBy("repos", "cell").agg(F.count("*").alias("n"), F.min("actor_id").alias("actor_id"), F.min("times").alias("times"))
             .where("n = 1").drop("n"))
    around = alone.select("actor_id", "repos", "times", "cell")
    for k in range(repos):
        around = (around.withColumn("_step", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
                  .withColumn("cell", F.expr(f"transform(cell, (c, i) -> if(i = {k}, c + _step, c))")).drop("_step"))
    other = points.select(F.col("actor_id").alias("_actor"), "repos", "cell", F.col("times").alias("_times"))
    close = F.forall(F.zip_with("times", "_times", lambda a, b: F.abs(a - b)), lambda d: d <= span)
    met = (around.join(other, ["repos", "cell"]).where((F.col("actor_id") != F.col("_actor")) & close)
           .select("actor_id", "repos").distinct())
    single = alone.select("actor_id", "repos").join(met, ["actor_id", "repos"], "left_anti")
    return points.join(single, ["actor_id", "repos"], "left_anti").select("actor_id", F.explode("repos").alias("repo_id"))


def lockstep_stars(events: DataFrame, repos: int = 2, days: int = 3, many_stars: int = 200) -> DataFrame:
    """Per repository, the stars of actors who star the same repositories at about the same time.

    An actor stars a repository when first seen to.  Two actors are in
    lockstep if they starred at least ``repos`` repositories each within ``days``
    days of the other.  Returns repo_id, stars, lockstep_stars (actors who
    starred it in that way along with one they are in lockstep with) and their share.

    A launch may bring a repository a large part of all stars within hours, so actors are not
    paired up with each other; see :func:`_together`.  Its work grows with the
    choices of ``repos`` among an actor's stars.  The few actors with more than
    ``many_stars`` are compared with everybody near them instead.
    """
    span = days * 86_400_000_000
    stars = materialize(events.where((F.col("type") == "WatchEvent") & F.col("repo.id").isNotNull() & F.col("actor.id").isNotNull()
                                     & F.col("created_at").isNotNull())
                        .groupBy(F.col("actor.id").alias("actor_id"), F.col("repo.id").cast("bigint").alias("repo_id"))
                        .agg(F.unix_micros(F.min("created_at")).alias("at")))
    given = stars.groupBy("actor_id").count()
    keen = materialize(stars.join(given.where(F.col("count") > many_stars), "actor_id", "left_semi"))
    usual = stars.join(given.where(F.col("count").between(repos, many_stars)), "actor_id", "left_semi")

    # Stars within the span lie in the same or a neighbouring stretch of time of that length.
    stretch = F.floor(F.col("at") / F.lit(max(span, 1)).cast("decimal(20,0)"))
    near = keen.select(F.col("actor_id").alias("keen_id"), "repo_id", F.col("at").alias("keen_at"),
                       F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"))
    met = (stars.withColumn("stretch", stretch).join(near, ["repo_id", "stretch"])
           .where((F.col("actor_id") != F.col("keen_id")) & (F.abs(F.col("at") - F.col("keen_at")) <= span)))
    met = materialize(met.select("actor_id", "keen_id", "repo_id"))
    partners = met.groupBy("actor_id", "keen_id").count().where(F.col("count") >= repos)
    with_keen = met.join(partners, ["actor_id", "keen_id"], "left_semi")
    found = (_together(usual, repos, span).union(with_keen.select("actor_id", "repo_id")).union(with_keen.select("keen_id", "repo_id"))
             .distinct().groupBy("repo_id").agg(F.count("*").alias("lockstep_stars")))
    count = F.coalesce("lockstep_stars", F.lit(0)).cast("long")
    return (stars.groupBy("repo_id").agg(F.count("*").alias("stars")).join(found, "repo_id", "left")
            .select("repo_id", "stars", count.alias("lockstep_stars"), (count / F.col("stars")).alias("lockstep_share")))
