"""Learned models over actor activity: bot scoring, behaviour clusters and
a daily volume forecast.

Features are computed with DataFrame aggregates (one row per actor);
training uses Spark ML estimators, so both scale with the number of
actors and events.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubtide.functions.columns import count_commits, payload_map
from hubtide.functions.time import utc_date, utc_hour
from hubtide.plans.reports import first_seen_rows
from hubtide.session import ensure_rdd_checkpoint_dir

#: Event types whose shares describe an actor's behaviour.
PROFILE_TYPES = ["PushEvent", "PullRequestEvent", "IssuesEvent", "IssueCommentEvent",
                 "WatchEvent", "CreateEvent", "DeleteEvent", "ForkEvent",
                 "PullRequestReviewEvent", "ReleaseEvent"]


def actor_features(events: DataFrame) -> DataFrame:
    """Per actor id: activity volume, type mix, timing regularity and
    login shape, from its events only."""
    base = events.where(F.col("actor.id").isNotNull()).select(
        F.col("actor.id").alias("actor_id"), F.col("actor.login").alias("login"),
        "id", "type", "created_at", F.col("repo.id").alias("repo_id"),
        count_commits(payload_map("payload")).alias("commits"))
    login = F.lower(F.regexp_replace(F.col("login"), r"^\s+|\s+$", ""))
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.countDistinct("repo_id").alias("repos"),
            F.countDistinct(utc_date("created_at")).alias("days"),
            F.countDistinct(utc_hour("created_at")).alias("hours"),
            F.countDistinct("type").alias("types"),
            F.sum("commits").alias("commits"),
            F.max(F.struct("created_at", login.alias("l")))["l"].alias("login")]
    aggs += [F.avg((F.col("type") == t).cast("double")).alias(f"share_{t}") for t in PROFILE_TYPES]
    per = base.groupBy("actor_id").agg(*aggs)
    login_c = F.coalesce(F.col("login"), F.lit(""))
    return per.select(
        "actor_id",
        F.log1p("rows").alias("log_rows"), F.log1p("repos").alias("log_repos"),
        F.log1p("days").alias("log_days"), (F.col("hours") / 24.0).alias("hour_cover"),
        F.log1p("commits").alias("log_commits"),
        F.log1p("types").alias("log_types"),
        (F.log1p("types") / F.log1p("rows")).alias("type_spread"),
        (F.col("rows") / F.greatest(F.col("days"), F.lit(1))).alias("rows_per_day"),
        login_c.endswith("[bot]").cast("double").alias("login_bot_suffix"),
        login_c.contains("bot").cast("double").alias("login_has_bot"),
        *[F.coalesce(F.col(f"share_{t}"), F.lit(0.0)).alias(f"share_{t}") for t in PROFILE_TYPES])


FEATURES = (["log_rows", "log_repos", "log_days", "hour_cover", "log_commits", "rows_per_day",
             "log_types", "type_spread",
             "login_bot_suffix", "login_has_bot"]
            + [f"share_{t}" for t in PROFILE_TYPES])


def latest_labels(labels: DataFrame) -> DataFrame:
    """One label per actor: the latest ``is_bot`` (ties: true wins)."""
    return labels.groupBy("actor_id").agg(
        F.max(F.struct("labeled_at", "is_bot"))["is_bot"].cast("double").alias("label"))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=0.1, elasticNetParam=0.0)])


def bot_scores(events: DataFrame, labels: DataFrame, folds: int = 5,
               seed: int = 7) -> DataFrame:
    """Bot probability for every actor in ``events``.

    Labelled actors are scored out of fold: actors are split into
    ``folds`` groups by a hash of their id and each group is scored by a
    model trained on the other groups.  Unlabelled actors are scored by a
    model trained on all labels.  Columns: actor_id, bot_score,
    predicted_bot, label (NULL when unlabelled).
    """
    feats = actor_features(events)
    lab = latest_labels(labels)
    data = feats.join(lab, "actor_id", "left").withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(seed), "actor_id"), F.lit(folds)))
    ensure_rdd_checkpoint_dir(events.sparkSession)
    data = data.checkpoint()
    labelled = data.where(F.col("label").isNotNull())
    prob = vector_to_array(F.col("probability"))[1]
    parts = []
    for f in range(folds):
        train = labelled.where(F.col("fold") != f)
        test = labelled.where(F.col("fold") == f)
        model = _pipeline().fit(train)
        parts.append(model.transform(test).select("actor_id", prob.alias("bot_score"), "label"))
    full = _pipeline().fit(labelled)
    parts.append(full.transform(data.where(F.col("label").isNull()))
                 .select("actor_id", prob.alias("bot_score"), "label"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("actor_id", "bot_score", (F.col("bot_score") >= 0.5).alias("predicted_bot"),
                      "label")


def bot_classifier(events: DataFrame, labels: DataFrame) -> DataFrame:
    """actor_id, bot_score and predicted_bot for every actor."""
    return bot_scores(events, labels).select("actor_id", "bot_score", "predicted_bot")


def out_of_fold_auc(scores: DataFrame) -> float:
    """Area under the ROC curve of out-of-fold scores against labels."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="bot_score", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scores.where(F.col("label").isNotNull()))


# --- behaviour clusters ---------------------------------------------------------------

CLUSTER_FEATURES = ["f_events", "f_push", "f_pr", "f_night", "f_repos", "f_commits"]


def cluster_features(events: DataFrame) -> DataFrame:
    """Standardised behaviour profile per actor (ids once, at their
    earliest time)."""
    seen = first_seen_rows(events)
    per = seen.groupBy("actor_id").agg(
        F.log1p(F.count(F.lit(1))).alias("f_events"),
        F.avg(F.col("type").eqNullSafe("PushEvent").cast("double")).alias("f_push"),
        F.avg(F.col("type").eqNullSafe("PullRequestEvent").cast("double")).alias("f_pr"),
        F.avg((utc_hour("created_at") <= 5).cast("double")).alias("f_night"),
        F.log1p(F.countDistinct("repo_id")).alias("f_repos"),
        F.log1p(F.sum("commits")).alias("f_commits"))
    stats = per.agg(*[F.avg(c).alias(f"m_{c}") for c in CLUSTER_FEATURES],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in CLUSTER_FEATURES]).first()
    cols = []
    for c in CLUSTER_FEATURES:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        cols.append((F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    return per.select("actor_id", *cols)


def _assign(df: DataFrame, centres: list[list[float]]) -> DataFrame:
    d2 = [sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(CLUSTER_FEATURES, centre))
          for centre in centres]
    best = F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(i).alias("i"))
                                 for i, d in enumerate(d2)]))
    return df.withColumn("_best", best).select(
        "actor_id", *CLUSTER_FEATURES, F.col("_best.i").alias("cluster"),
        F.sqrt(F.col("_best.d")).alias("distance"))


def actor_activity_clusters(events: DataFrame, k: int = 6, seed: int = 11,
                            max_rounds: int = 1000) -> DataFrame:
    """k-means clusters of actor behaviour profiles.

    Centres start from Spark ML's k-means (k-means|| initialisation and
    Lloyd iterations); further Lloyd rounds then run until no assignment
    changes, so the result is a fixed point: every centre is its members'
    mean and every actor sits at its nearest centre.
    """
    from pyspark.ml.clustering import KMeans
    ensure_rdd_checkpoint_dir(events.sparkSession)
    feats = cluster_features(events).checkpoint()
    vec = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=300, tol=0.0).fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = _assign(feats, centres).checkpoint()
    for _ in range(max_rounds):
        means = (assigned.groupBy("cluster")
                 .agg(*[F.avg(c).alias(c) for c in CLUSTER_FEATURES]).collect())
        by_id = {r["cluster"]: [r[c] for c in CLUSTER_FEATURES] for r in means}
        new_centres = [by_id.get(i, centres[i]) for i in range(len(centres))]
        reassigned = _assign(feats, new_centres).checkpoint()
        moved = (reassigned.join(assigned.select("actor_id", F.col("cluster").alias("old")),
                                 "actor_id").where(F.col("cluster") != F.col("old"))
                 .limit(1).count())
        assigned, centres = reassigned, new_centres
        if moved == 0:
            break
    else:
        raise RuntimeError(f"clusters still change after {max_rounds} rounds")
    return assigned.select("actor_id", F.col("cluster").cast("int"), "distance")


# --- forecast ------------------------------------------------------------------------------

def daily_distinct_events(events: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    """Distinct event ids per UTC day over the event table and, when
    given, the activity table (ids present in both count once)."""
    ids = events.where(F.col("id").isNotNull() & F.col("created_at").isNotNull()) \
        .select(utc_date("created_at").alias("day"), "id")
    if activity is not None:
        ids = ids.unionByName(
            activity.where(F.col("id").isNotNull() & F.col("created_at").isNotNull())
            .select(utc_date("created_at").alias("day"), "id"))
    return ids.distinct().groupBy("day").agg(F.count(F.lit(1)).alias("events"))


def daily_volume_forecast(events: DataFrame, activity: DataFrame | None = None,
                          horizon: int = 7) -> DataFrame:
    """Forecast of distinct daily events for the ``horizon`` days after the
    history, from a linear trend plus weekday effects fitted by least
    squares; ``lower`` and ``upper`` span about 95% of residuals."""
    from pyspark.ml.regression import LinearRegression
    daily = daily_distinct_events(events, activity)
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    wd = [(F.dayofweek("day") == i).cast("double").alias(f"wd{i}") for i in range(2, 8)]
    t = F.datediff("day", F.lit(lo)).cast("double").alias("t")

    def design(df):
        return VectorAssembler(inputCols=["t"] + [f"wd{i}" for i in range(2, 8)],
                               outputCol="features").transform(df.select("day", "events", t, *wd))
    train = design(daily.withColumn("events", F.col("events").cast("double")))
    model = LinearRegression(featuresCol="features", labelCol="events", regParam=0.0).fit(train)
    resid_sd = math.sqrt(max(model.summary.meanSquaredError, 0.0))
    spark = events.sparkSession
    future = spark.createDataFrame(
        [(hi + dt.timedelta(days=i), 0.0) for i in range(1, horizon + 1)], "day date, events double")
    pred = model.transform(design(future))
    return pred.select("day", F.col("prediction").alias("forecast"),
                       (F.col("prediction") - 1.96 * resid_sd).alias("lower"),
                       (F.col("prediction") + 1.96 * resid_sd).alias("upper"))
