"""Names of actors and repositories as they were at any time.

Ids stay, names change.  The events show which name an id had when; from them
come the history of names and, with it, the names that flat activity rows
had when they happened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubtide.sources.tables import read_table


def name_history(events: DataFrame, entity: Column, name: Column) -> DataFrame:
    """Versions of each entity's name: (entity_id, version, name, valid_from, valid_to).

    A version begins at the first name and at every change, and ends where the
    next begins (NULL for the last).  Rows without id, name or ``created_at`` don't
    count; of several names at one instant the smallest does.  A repository may
    hold a large share of all events, so unchanged names are first thinned out
    within each day and only the few rows left meet in one window.
    """
    seen = (events.select(entity.cast("bigint").alias("entity_id"), F.col("created_at").alias("at"), name.alias("name"))
            .where("entity_id is not null and at is not null and name is not null")
            .groupBy("entity_id", "at").agg(F.min("name").alias("name")))

    def changes(rows: DataFrame, *within: Column | str) -> DataFrame:
        before = F.lag("name").over(Window.partitionBy("entity_id", *within).orderBy("at"))
        return rows.withColumn("before", before).where("before is null or before != name").drop("before")

    order = Window.partitionBy("entity_id").orderBy("at")
    return changes(changes(seen, F.floor(F.unix_seconds("at") / 86400))).select(
        "entity_id", F.row_number().over(order).alias("version"), "name", F.col("at").alias("valid_from"), F.lead("at").over(order).alias("valid_to"))


def repo_names(events: DataFrame) -> DataFrame:
    """History of full repository names; names without an owner don't count."""
    return name_history(events.where(F.col("repo.name").contains("/")), F.col("repo.id"), F.col("repo.name"))


def actor_names(events: DataFrame) -> DataFrame:
    """History of actor logins."""
    return name_history(events, F.col("actor.id"), F.col("actor.login"))


def version_at(rows: DataFrame, entity: str, history: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Join the version valid at each row's ``created_at``; earlier rows get the first one.

    ``columns`` maps history columns to the names they get.  A row without id,
    time or known entity gets NULLs; no row is lost or doubled.
    """
    versions = history.select(F.col("entity_id").alias("_entity"), F.when(F.col("version") > 1, F.col("valid_from")).alias("_from"),
                              F.col("valid_to").alias("_to"), *[F.col(c).alias(new) for c, new in columns.items()])
    valid = ((F.col(entity) == F.col("_entity")) & F.col("created_at").isNotNull()
             & (F.isnull("_from") | (F.col("created_at") >= F.col("_from"))) & (F.isnull("_to") | (F.col("created_at") < F.col("_to"))))
    return rows.join(versions, valid, "left").drop("_entity", "_from", "_to")


def activity_full_names(activity: DataFrame, events: DataFrame) -> DataFrame:
    """Give activity rows back the full repository name and owner they were stored without.

    The name is the one the repository had at the row's time, or its first known
    one for earlier rows; NULL if the events never name it.
    """
    rows = activity.select("id", "created_at", "repo_id", "repo_name")
    named = version_at(rows, "repo_id", repo_names(events), {"name": "full_name"})
    return named.withColumn("owner", F.substring_index("full_name", "/", 1))


def write_star_schema(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """Write ``dim_actor``, ``dim_repo`` and ``fact_event`` below the folder ``out``.

    The dimensions are name histories.  Every event is one fact
    with its actor's and repository's ids and the versions that held at its time.
    Returns all versions with the number of facts that point to each.
    """
    root = out.rstrip("/")
    actor_names(events).write.parquet(f"{root}/dim_actor.parquet")
    repo_names(events).write.parquet(f"{root}/dim_repo.parquet")
    actors, repos = read_table(spark, root, "dim_actor"), read_table(spark, root, "dim_repo")
    facts = events.select("id", "type", "created_at", "public", F.col("actor.id").alias("actor_id"), F.col("repo.id").cast("bigint").alias("repo_id"))
    facts = version_at(version_at(facts, "actor_id", actors, {"version": "actor_version"}), "repo_id", repos, {"version": "repo_version"})
    facts.write.parquet(f"{root}/fact_event.parquet")
    facts = read_table(spark, root, "fact_event")

    def counted(dimension: str, history: DataFrame) -> DataFrame:
        used = (facts.groupBy(F.col(f"{dimension}_id").alias("entity_id"), F.col(f"{dimension}_version").alias("version"))
                .agg(F.count("*").alias("events")))
        return history.join(used, ["entity_id", "version"], "left").select(
            F.lit(dimension).alias("dimension"), "entity_id", "version", "name", "valid_from", "valid_to",
            F.coalesce("events", F.lit(0)).cast("long").alias("events"))
    return counted("actor", actors).union(counted("repo", repos))
