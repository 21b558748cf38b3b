"""Analyses over the event table (one row per delivered event line, with
``lake_file``; payload as JSON text).

Every report is a DataFrame plan: filters come first so they reach the
Parquet scan, repeated deliveries are removed with aggregate-based
deduplication (map-side partial aggregation), and per-group rankings use
the salted top-k so no hot group is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubtide.functions.columns import (count_commits, payload_map,
                                       payload_value, repo_name, repo_owner)
from hubtide.functions.lake import source_day_of
from hubtide.functions.time import (event_day, event_weekday, utc_date,
                                    utc_hour, utc_hour_start, utc_week_start)
from hubtide.operators.dedup import first_delivery
from hubtide.operators.flatten import drop_nested, events_from_table, flatten_events
from hubtide.operators.sample import stratified_sample
from hubtide.operators.sessions import assign_sessions
from hubtide.operators.topk import top_k_with_ties
from hubtide.session import materialize

EVENT_ROW = ["type", "created_at", "actor", "repo", "payload", "public", "org"]


# --- derived columns --------------------------------------------------------

def with_id(events: DataFrame, expr, name: str) -> DataFrame:
    """One row per input row: its id and one derived value."""
    return events.select("id", expr.alias(name))


def user_name_rows(events: DataFrame) -> DataFrame:
    return with_id(events, F.col("actor.login"), "user_name")


def repo_id_rows(events: DataFrame) -> DataFrame:
    return with_id(events, F.col("repo.id").cast("bigint"), "repo_id")


def repo_name_rows(events: DataFrame) -> DataFrame:
    return with_id(events, repo_name(), "repo_name")


def org_exists_rows(events: DataFrame) -> DataFrame:
    return with_id(events, F.col("org").isNotNull(), "org_exists")


def payload_value_rows(events: DataFrame, key: str) -> DataFrame:
    return with_id(events, payload_value(key, payload_map("payload")), "value")


def count_commits_rows(events: DataFrame) -> DataFrame:
    return with_id(events, count_commits(payload_map("payload")), "count_commits")


def event_day_rows(events: DataFrame) -> DataFrame:
    return with_id(events, event_day("created_at"), "day")


def event_weekday_rows(events: DataFrame) -> DataFrame:
    return with_id(events, event_weekday("created_at"), "weekday")


def drop_nested_rows(events: DataFrame) -> DataFrame:
    return drop_nested(events).select("id", "type", "public", "created_at", "lake_file")


def flatten_rows(events: DataFrame) -> DataFrame:
    return flatten_events(events_from_table(events))


# --- deliveries ---------------------------------------------------------------

def unique_events(events: DataFrame) -> DataFrame:
    """One delivery per non-NULL id: earliest lake file (day, then hour as
    an integer), then the smallest row."""
    return first_delivery(events, EVENT_ROW)


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per distinct id with the kept copy and the number of copies."""
    flat = events.select("id", "type", "created_at",
                         F.col("actor.login").alias("user_name"),
                         F.col("repo.id").cast("bigint").alias("repo_id"), "lake_file")
    kept = first_delivery(flat, ["type", "created_at", "user_name", "repo_id"],
                          copies=True)
    return kept.select("id", "type", "created_at", "user_name", "repo_id",
                       "lake_file", F.col("copies").cast("bigint"))


def first_seen_rows(events: DataFrame) -> DataFrame:
    """One row per non-NULL id with actor and time, at its earliest
    created_at (rows without id, time or actor id left out)."""
    base = events.where(F.col("id").isNotNull() & F.col("created_at").isNotNull()
                        & F.col("actor.id").isNotNull())
    best = base.groupBy("id").agg(F.min(F.struct(
        "created_at", F.col("actor.id").alias("actor_id"), "type",
        F.col("repo.id").alias("repo_id"),
        count_commits(payload_map("payload")).alias("commits"))).alias("b"))
    return best.select("id", "b.*")


# --- volumes and mixes ----------------------------------------------------------

def hourly_volume(events: DataFrame) -> DataFrame:
    """Rows and distinct ids per UTC hour and type."""
    return (events.where(F.col("created_at").isNotNull())
            .groupBy(utc_hour_start("created_at").alias("hour"), "type")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("id").alias("events")))


def type_mix_daily(events: DataFrame) -> DataFrame:
    """Each type's share of the day's distinct ids."""
    base = (events.where(F.col("id").isNotNull() & F.col("created_at").isNotNull())
            .select(utc_date("created_at").alias("day"), "type", "id"))
    per_type = base.groupBy("day", "type").agg(F.countDistinct("id").alias("events"))
    per_day = base.groupBy("day").agg(F.countDistinct("id").alias("day_events"))
    return (per_type.join(per_day, "day")
            .select("day", "type", "events",
                    (F.col("events") / F.col("day_events")).alias("share")))


def weekday_hour_matrix(events: DataFrame) -> DataFrame:
    """Distinct ids per UTC weekday and hour of day."""
    return (events.where(F.col("id").isNotNull() & F.col("created_at").isNotNull())
            .groupBy(event_weekday("created_at").alias("weekday"),
                     utc_hour("created_at").alias("hour"))
            .agg(F.countDistinct("id").alias("events")))


def org_repo_rollup(events: DataFrame) -> DataFrame:
    """Distinct ids per (organisation, repository), per organisation and in
    total, told apart by ``level``."""
    base = events.where(F.col("id").isNotNull()).select(
        F.when(F.col("org").isNotNull(), F.col("org.login")).alias("org_login"),
        F.col("repo.id").cast("bigint").alias("repo_id"), "id")
    rolled = base.rollup("org_login", "repo_id").agg(
        F.countDistinct("id").alias("events"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "repo").when(F.col("_g") == 1, "org")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "org_login", "repo_id", "events")


def bot_activity_share(events: DataFrame) -> DataFrame:
    """Daily share of distinct ids made by logins ending in ``[bot]``."""
    login = F.lower(F.regexp_replace(F.col("actor.login"), r"^\s+|\s+$", ""))
    base = events.where(F.col("id").isNotNull() & F.col("created_at").isNotNull()) \
        .select(utc_date("created_at").alias("day"), "id",
                F.coalesce(login.endswith("[bot]"), F.lit(False)).alias("bot"))
    out = base.groupBy("day").agg(
        F.countDistinct("id").alias("events"),
        F.countDistinct(F.when(F.col("bot"), F.col("id"))).alias("bot_events"))
    return out.select("day", "events", "bot_events",
                      (F.col("bot_events") / F.col("events")).alias("bot_share"))


def payload_key_inventory(events: DataFrame) -> DataFrame:
    """Per type, which top-level payload keys occur and in what share of
    the type's distinct ids."""
    uniq = materialize(unique_events(events).select(
        "id", "type", F.json_object_keys("payload").alias("keys")))
    per_type = uniq.groupBy("type").agg(F.count(F.lit(1)).alias("type_events"))
    keys = uniq.select("id", "type", F.explode(F.array_distinct("keys")).alias("key"))
    per_key = keys.groupBy("type", "key").agg(F.count(F.lit(1)).alias("events"))
    joined = per_key.join(per_type, per_key.type.eqNullSafe(per_type.type)) \
        .drop(per_type.type)
    return joined.select("type", "key", "events",
                         (F.col("events") / F.col("type_events")).alias("share"))


def repo_first_last_seen(events: DataFrame) -> DataFrame:
    """Per repository: first and last event time, distinct ids and actors,
    and delivered rows."""
    return (events.where(F.col("repo.id").isNotNull())
            .groupBy(F.col("repo.id").cast("bigint").alias("repo_id"))
            .agg(F.min("created_at").alias("first_seen"),
                 F.max("created_at").alias("last_seen"),
                 F.countDistinct("id").alias("events"),
                 F.countDistinct("actor.id").alias("actors"),
                 F.count(F.lit(1)).alias("rows")))


def repo_name_collisions(events: DataFrame) -> DataFrame:
    """Short names carried by two or more repository ids."""
    base = (events.where(F.col("repo.id").isNotNull() & F.col("repo.name").isNotNull())
            .select(F.col("repo.id").alias("rid"), repo_name().alias("repo_name"),
                    repo_owner().alias("owner"))
            .where(F.col("repo_name").isNotNull()))
    out = base.groupBy("repo_name").agg(
        F.countDistinct("rid").alias("repo_ids"),
        F.countDistinct("owner").alias("owners"),
        F.count(F.lit(1)).alias("rows"))
    return out.where(F.col("repo_ids") >= 2)


def _renames(events: DataFrame, key, value, key_name: str) -> DataFrame:
    base = (events.where(key.isNotNull() & value.isNotNull()
                         & F.col("created_at").isNotNull())
            .select(key.alias("k"), value.alias("v"), "created_at"))
    per_value = base.groupBy("k", "v").agg(F.min("created_at").alias("first"),
                                           F.max("created_at").alias("last"))
    per_key = per_value.groupBy("k").agg(
        F.array_sort(F.collect_list(F.struct("first", "v"))).alias("ordered"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
    return per_key.where(F.size("ordered") >= 2).select(
        F.col("k").cast("bigint").alias(key_name), "ordered", "first_seen", "last_seen")


def actor_renames(events: DataFrame) -> DataFrame:
    """Actors with two or more logins, in order of first use."""
    r = _renames(events, F.col("actor.id"), F.col("actor.login"), "actor_id")
    return r.select("actor_id", F.size("ordered").alias("n_logins"),
                    F.transform("ordered", lambda s: s["v"]).alias("logins"),
                    "first_seen", "last_seen")


def repo_renames(events: DataFrame) -> DataFrame:
    """Repositories with two or more full names, in order of first use."""
    r = _renames(events, F.col("repo.id"), F.col("repo.name"), "repo_id")
    return r.select("repo_id", F.size("ordered").alias("n_names"),
                    F.transform("ordered", lambda s: s["v"]).alias("names"),
                    F.element_at("ordered", -1)["first"].alias("renamed_at"))


# --- rankings ---------------------------------------------------------------------

def top_starred_repos_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """Each UTC day's k most-starred repositories, ties included."""
    w = events.where((F.col("type") == "WatchEvent") & F.col("created_at").isNotNull()
                     & F.col("repo.id").isNotNull() & F.col("actor.id").isNotNull())
    per = w.groupBy(utc_date("created_at").alias("day"),
                    F.col("repo.id").cast("bigint").alias("repo_id")).agg(
        F.countDistinct("actor.id").alias("stars"),
        F.max(F.struct("created_at", F.col("repo.name").alias("n")))["n"].alias("repo_name"))
    top = top_k_with_ties(per, ["day"], "stars", k, salt_of=["repo_id"])
    return top.select("day", "repo_id", "repo_name", "stars", F.col("rank").cast("int"))


def unique_pushes(events: DataFrame) -> DataFrame:
    """Push events, one delivery per id, with their commit count."""
    pushes = unique_events(events.where(F.col("type") == "PushEvent"))
    return pushes.withColumn("count_commits", count_commits(payload_map("payload")))


def top_pushers(events: DataFrame, k: int = 20) -> DataFrame:
    """The k actors with the most pushed commits, ties included."""
    per = (unique_pushes(events).where(F.col("actor.id").isNotNull())
           .groupBy(F.col("actor.id").alias("actor_id"))
           .agg(F.sum("count_commits").cast("bigint").alias("commits"),
                F.count(F.lit(1)).alias("pushes"),
                F.max(F.struct("created_at", F.col("actor.login").alias("l")))["l"]
                .alias("login")))
    top = top_k_with_ties(per, [], "commits", k, salt_of=["actor_id"])
    return top.select("actor_id", "login", "commits", "pushes", F.col("rank").cast("int"))


def actor_top_repos(events: DataFrame, k: int = 3) -> DataFrame:
    """Each actor's k repositories with the most distinct ids, ties
    included."""
    per = (events.where(F.col("id").isNotNull() & F.col("actor.id").isNotNull()
                        & F.col("repo.id").isNotNull())
           .groupBy(F.col("actor.id").alias("actor_id"),
                    F.col("repo.id").cast("bigint").alias("repo_id"))
           .agg(F.countDistinct("id").alias("events")))
    top = top_k_with_ties(per, ["actor_id"], "events", k, salt_of=["repo_id"])
    return top.select("actor_id", "repo_id", "events", F.col("rank").cast("int"))


# --- push payloads -----------------------------------------------------------------

COMMITS = T.StructType([T.StructField("commits", T.ArrayType(T.StructType([
    T.StructField("sha", T.StringType()),
    T.StructField("author", T.StructType([T.StructField("email", T.StringType()),
                                          T.StructField("name", T.StringType())])),
    T.StructField("message", T.StringType()),
    T.StructField("distinct", T.BooleanType())])))])


def push_commits(events: DataFrame) -> DataFrame:
    """One row per commit listed in a push payload (one delivery per push)."""
    pushes = unique_events(events.where(F.col("type") == "PushEvent")).select(
        F.col("id").alias("event_id"), F.col("repo.id").cast("bigint").alias("repo_id"),
        F.from_json("payload", COMMITS)["commits"].alias("commits"))
    exploded = pushes.select("event_id", "repo_id",
                             F.posexplode("commits").alias("position", "c"))
    return exploded.select(
        "event_id", "repo_id", F.col("position").cast("int"),
        F.col("c.sha").alias("sha"), F.col("c.author.email").alias("author_email"),
        F.col("c.author.name").alias("author_name"), F.col("c.message").alias("message"),
        F.col("c.distinct").alias("distinct"))


def commit_author_domains(events: DataFrame) -> DataFrame:
    """Listed commits per author e-mail domain."""
    commits = push_commits(events).where(F.col("author_email").contains("@"))
    email = F.lower(F.regexp_replace("author_email", r"^\s+|\s+$", ""))
    domain = F.lower(F.regexp_replace(F.substring_index("author_email", "@", -1),
                                      r"^\s+|\s+$", ""))
    return (commits.groupBy(domain.alias("domain"))
            .agg(F.count(F.lit(1)).alias("commits"),
                 F.countDistinct(email).alias("authors"),
                 F.countDistinct("repo_id").alias("repos")))


PUSH_BUCKETS = ["0", "1", "2-5", "6-20", "21-100", ">100"]


def push_size_histogram(events: DataFrame) -> DataFrame:
    """Pushes per commit-count bucket and their share of all pushes."""
    n = F.col("count_commits")
    bucket = (F.when(n == 0, "0").when(n == 1, "1").when(n <= 5, "2-5")
              .when(n <= 20, "6-20").when(n <= 100, "21-100").otherwise(">100"))
    per = unique_pushes(events).groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("pushes"))
    total = F.sum("pushes").over(Window.partitionBy())
    return per.select("bucket", "pushes", (F.col("pushes") / total).alias("share"))


# --- pull requests and issues -------------------------------------------------------

def _time_to_close(events: DataFrame, event_type: str, number_path: str,
                   with_merge: bool) -> DataFrame:
    fields = [T.StructField("action", T.StringType()),
              T.StructField("number", T.LongType()),
              T.StructField("issue", T.StructType([T.StructField("number", T.LongType())])),
              T.StructField("pull_request", T.StructType(
                  [T.StructField("merged", T.BooleanType())]))]
    p = F.from_json("payload", T.StructType(fields))
    rows = events.where(F.col("type") == event_type).select(
        "id", "lake_file", F.col("repo.id").cast("bigint").alias("repo_id"), "created_at", p.alias("p"))
    rows = rows.select("id", "lake_file", "repo_id", "created_at",
                       F.col(f"p.{number_path}").alias("number"),
                       F.col("p.action").alias("action"),
                       F.coalesce(F.col("p.pull_request.merged"), F.lit(False)).alias("merged"))
    rows = rows.where(F.col("repo_id").isNotNull() & F.col("created_at").isNotNull()
                      & F.col("number").isNotNull())
    # A bad copy must not displace a good one, and rows without an id are no copies.
    base = first_delivery(rows, ["created_at", "repo_id", "number", "action", "merged"]) \
        .unionByName(rows.where(F.col("id").isNull()))
    opened = (base.where(F.col("action") == "opened").groupBy("repo_id", "number")
              .agg(F.min("created_at").alias("opened_at")))
    closes = base.where(F.col("action") == "closed").select(
        "repo_id", "number", F.col("created_at").alias("closed_ts"), "merged")
    first_close = (opened.join(closes, ["repo_id", "number"])
                   .where(F.col("closed_ts") >= F.col("opened_at"))
                   .groupBy("repo_id", "number")
                   .agg(F.min(F.struct("closed_ts", "merged")).alias("c")))
    out = opened.join(first_close, ["repo_id", "number"], "left")
    cols = ["repo_id", "number", "opened_at", F.col("c.closed_ts").alias("closed_at"),
            (F.unix_seconds("c.closed_ts") - F.unix_seconds("opened_at")).cast("bigint")
            .alias("seconds_to_close")]
    if with_merge:
        cols.append(F.col("c.merged").alias("merged"))
    return out.select(*cols)


def pr_time_to_close(events: DataFrame) -> DataFrame:
    """Per pull request opened in the span: its first close at or after
    opening and whether that close merged it."""
    return _time_to_close(events, "PullRequestEvent", "number", True)


def issue_time_to_close(events: DataFrame) -> DataFrame:
    """Per issue opened in the span: its first close at or after opening."""
    return _time_to_close(events, "IssuesEvent", "issue.number", False)


def first_response_time(events: DataFrame) -> DataFrame:
    """Per issue and pull request opened in the span: the first comment or
    review by somebody other than the opener, and the seconds until it.

    Issues and pull requests share one numbering per repository.  Each answer
    meets only the one row of its item's opening.
    """
    number = T.StructType([T.StructField("number", T.LongType())])
    p = F.from_json("payload", T.StructType([
        T.StructField("action", T.StringType()), T.StructField("number", T.LongType()),
        T.StructField("issue", number), T.StructField("pull_request", number)]))
    numbers = {"IssuesEvent": "issue.number", "IssueCommentEvent": "issue.number",
               "PullRequestEvent": "number", "PullRequestReviewEvent": "pull_request.number"}
    item = F.coalesce(*[F.when(F.col("type") == kind, F.col(f"p.{path}")) for kind, path in numbers.items()])
    rows = (events.where(F.col("type").isin(*numbers))
            .select("type", F.col("repo.id").cast("bigint").alias("repo_id"), F.col("actor.id").alias("actor_id"), "created_at", p.alias("p"))
            .select("type", "repo_id", "actor_id", "created_at", item.alias("number"), F.col("p.action").alias("action"))
            .where("repo_id is not null and actor_id is not null and created_at is not null and number is not null"))
    opening = F.col("type").isin("IssuesEvent", "PullRequestEvent")
    opened = (rows.where(opening & (F.col("action") == "opened")).groupBy("repo_id", "number")
              .agg(F.min(F.struct("created_at", "actor_id", "type")).alias("o"))
              .select("repo_id", "number", F.when(F.col("o.type") == "IssuesEvent", "issue").otherwise("pull_request").alias("kind"),
                      F.col("o.created_at").alias("opened_at"), F.col("o.actor_id").alias("opener_id")))
    answers = (rows.where(~opening).join(opened, ["repo_id", "number"])
               .where((F.col("created_at") >= F.col("opened_at")) & (F.col("actor_id") != F.col("opener_id")))
               .groupBy("repo_id", "number").agg(F.min(F.struct("created_at", "actor_id")).alias("a")))
    return opened.join(answers, ["repo_id", "number"], "left").select(
        "repo_id", "number", "kind", "opened_at", "opener_id", F.col("a.created_at").alias("responded_at"), F.col("a.actor_id").alias("responder_id"),
        (F.unix_seconds("a.created_at") - F.unix_seconds("opened_at")).alias("seconds_to_response"))


# --- actors over time ---------------------------------------------------------------

def rolling_active_users_7d(events: DataFrame) -> DataFrame:
    """Distinct actors per day and over the trailing seven days, for every
    day from the first to the last event date."""
    seen = materialize(first_seen_rows(events).select(
        utc_date("created_at").alias("day"), "actor_id").distinct())
    daily = seen.groupBy("day").agg(F.count(F.lit(1)).alias("daily_actors"))
    spread = seen.select(F.explode(F.sequence(F.col("day"), F.date_add("day", 6)))
                         .alias("day"), "actor_id").distinct()
    rolling = spread.groupBy("day").agg(F.count(F.lit(1)).alias("active_7d"))
    bounds = seen.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return (days.join(daily, "day", "left").join(rolling, "day", "left")
            .select("day", F.coalesce("daily_actors", F.lit(0)).cast("bigint")
                    .alias("daily_actors"),
                    F.coalesce("active_7d", F.lit(0)).cast("bigint").alias("active_7d")))


def new_actors_daily(events: DataFrame) -> DataFrame:
    """Actors first seen on each day and the running total."""
    first = first_seen_rows(events).groupBy("actor_id").agg(
        F.min(utc_date("created_at")).alias("day"))
    per_day = first.groupBy("day").agg(F.count(F.lit(1)).alias("new_actors"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("day", "new_actors",
                          F.sum("new_actors").over(running).cast("bigint")
                          .alias("total_actors"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Weekly cohorts (Monday weeks) and the share of each cohort active in
    each later week."""
    seen = first_seen_rows(events).select("actor_id",
                                          utc_week_start("created_at").alias("week"))
    active = materialize(seen.distinct())
    seen = active
    cohort = seen.groupBy("actor_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    # One scalar: the last week with data bounds every cohort's offsets.
    last_week = active.agg(F.max("week")).first()[0]
    if last_week is None:
        last_week = "1970-01-05"
    grid = sizes.select(
        "cohort_week", "cohort_size",
        F.explode(F.sequence(F.lit(0), (F.datediff(F.lit(str(last_week)).cast("date"),
                                                   "cohort_week") / 7)
                             .cast("int"))).alias("week_offset"))
    hits = (active.join(cohort, "actor_id")
            .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int")
                    .alias("week_offset"), "actor_id")
            .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active")))
    out = grid.join(hits, ["cohort_week", "week_offset"], "left")
    active_n = F.coalesce(F.col("active"), F.lit(0)).cast("bigint")
    return out.select("cohort_week", F.col("week_offset").cast("int"), "cohort_size",
                      active_n.alias("active"),
                      (active_n / F.col("cohort_size")).alias("retention"))


def actor_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per actor, sessions split by gaps above ``gap_seconds``."""
    seen = first_seen_rows(events)
    sess = assign_sessions(seen, "actor_id", "created_at", gap_seconds, tiebreak="id")
    return (sess.groupBy("actor_id", "session_no")
            .agg(F.min("created_at").alias("session_start"),
                 F.max("created_at").alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.countDistinct("type").alias("types")))


def repo_star_running_total(events: DataFrame) -> DataFrame:
    """New stars per repository and day, and the cumulative count."""
    stars = (events.where((F.col("type") == "WatchEvent") & F.col("repo.id").isNotNull()
                          & F.col("actor.id").isNotNull() & F.col("created_at").isNotNull())
             .groupBy(F.col("repo.id").cast("bigint").alias("repo_id"), F.col("actor.id"))
             .agg(F.min("created_at").alias("starred_at")))
    per_day = stars.groupBy("repo_id", utc_date("starred_at").alias("day")).agg(
        F.count(F.lit(1)).alias("new_stars"))
    running = Window.partitionBy("repo_id").orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("repo_id", "day", "new_stars",
                          F.sum("new_stars").over(running).cast("bigint").alias("total_stars"))


def lake_hours(events: DataFrame) -> tuple[str, str]:
    """First and last hour of the lake the events were delivered in: from
    00:00 of the first lake day named by ``lake_file`` to 23:00 of the last
    (one small aggregate)."""
    span = events.agg(F.min(source_day_of(F.col("lake_file"))).alias("lo"),
                      F.max(source_day_of(F.col("lake_file"))).alias("hi")).first()
    if span["lo"] is None:
        raise ValueError("no lake files named by the events")
    return f"{span['lo'].isoformat()} 00:00:00", f"{span['hi'].isoformat()} 23:00:00"


def hourly_counts(spark: SparkSession, events: DataFrame, first_hour: str,
                  last_hour: str) -> DataFrame:
    """Distinct ids per UTC hour for every hour of an inclusive range
    (hours without events give 0)."""
    counts = (events.where(F.col("id").isNotNull() & F.col("created_at").isNotNull())
              .groupBy(utc_hour_start("created_at").alias("hour"))
              .agg(F.countDistinct("id").alias("events")))
    hours = spark.sql(
        f"SELECT explode(transform(sequence(unix_seconds(timestamp'{first_hour} UTC'), "
        f"unix_seconds(timestamp'{last_hour} UTC'), 3600L), s -> timestamp_seconds(s))) AS hour")
    return (hours.join(counts, "hour", "left")
            .select("hour", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")))


def hourly_change(spark: SparkSession, events: DataFrame, first_hour: str,
                  last_hour: str) -> DataFrame:
    """Distinct ids per hour with the previous hour's and the same hour of
    the previous day's counts."""
    counts = hourly_counts(spark, events, first_hour, last_hour)
    w = Window.orderBy("hour")
    return counts.select(
        "hour", "events", F.lag("events", 1).over(w).alias("prev_hour"),
        F.lag("events", 24).over(w).alias("prev_day"),
        (F.col("events") - F.lag("events", 1).over(w)).alias("delta_hour"))


def volume_anomalies(spark: SparkSession, events: DataFrame, first_hour: str,
                     last_hour: str, threshold: float = 3.0) -> DataFrame:
    """Hours whose count is more than ``threshold`` population standard
    deviations from the mean of the previous 24 hours."""
    counts = hourly_counts(spark, events, first_hour, last_hour)
    w = Window.orderBy("hour")
    prev24 = w.rowsBetween(-24, -1)
    stats = counts.select(
        "hour", "events", F.row_number().over(w).alias("n"),
        F.avg("events").over(prev24).alias("mean_24h"),
        F.stddev_pop("events").over(prev24).alias("std_24h"))
    z = (F.col("events") - F.col("mean_24h")) / F.col("std_24h")
    return (stats.where((F.col("n") > 24) & (F.col("std_24h") > 0))
            .select("hour", "events", "mean_24h", "std_24h", z.alias("z"))
            .where(F.abs("z") > threshold))


# --- approximate and sampled ---------------------------------------------------------

def approx_distinct_actors_daily(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct actors per UTC day."""
    return (events.where(F.col("actor.id").isNotNull() & F.col("created_at").isNotNull())
            .groupBy(utc_date("created_at").alias("day"))
            .agg(F.approx_count_distinct("actor.id", rsd).alias("actors")))


def approx_top_repos(events: DataFrame, support: float = 0.01,
                     error: float = 0.005) -> DataFrame:
    """Repositories holding at least ``support`` of all rows, and none below
    ``support - error``.

    A first pass sketches the frequent repositories: every task keeps a summary
    of fixed size, and summaries merge into one of the same size, however many
    repositories there are.  A second pass counts only the candidates, exactly.
    """
    rows = events.select(F.col("repo.id").cast("bigint").alias("repo_id")).where("repo_id is not null")
    # At most 1 / (support - error) repositories can be frequent; a sketch of n counters errs by at most 4 / n of the rows.
    candidates, counters = int(2 / (support - error)), int(16 / error)
    found = rows.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(repo_id, {candidates}, {counters})").alias("top")).first()
    frequent = [c["item"] for c in found["top"] or []]
    counts = rows.where(F.col("repo_id").isin(frequent)).groupBy("repo_id").agg(F.count("*").alias("events"))
    return counts.where(F.col("events") >= found["n"] * (support - error / 2))


def approx_push_size_quantiles(events: DataFrame,
                               qs=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Approximate quantiles of commits per push (relative rank error
    1/10,000)."""
    pushes = unique_pushes(events)
    agg = pushes.agg(F.percentile_approx("count_commits", list(qs), 10000).alias("v"))
    return agg.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"))


def stratified_event_sample(events: DataFrame, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """Exactly ceil(fraction * n) distinct ids from each type's n ids."""
    uniq = unique_events(events).select("id", "type", "created_at")
    return stratified_sample(uniq, "type", "id", fraction, seed).select(
        "id", "type", "created_at")



# --- contributor structure -------------------------------------------------------------

def repo_contributor_concurrency(events: DataFrame) -> DataFrame:
    """Per repository: the most distinct actors active in any one UTC hour,
    the earliest hour reaching it, and how many hours had activity.  Bursts
    of many actors in one hour point at coordinated or automated pushes."""
    per_hour = (events.where(F.col("repo.id").isNotNull() & F.col("actor.id").isNotNull()
                             & F.col("created_at").isNotNull())
                .groupBy(F.col("repo.id").cast("bigint").alias("repo_id"),
                         utc_hour_start("created_at").alias("hour"))
                .agg(F.countDistinct("actor.id").alias("actors")))
    best = per_hour.groupBy("repo_id").agg(
        F.min(F.struct((-F.col("actors")).alias("neg"), "hour")).alias("b"),
        F.count(F.lit(1)).alias("active_hours"))
    return best.select("repo_id", (-F.col("b.neg")).alias("peak_actors"),
                       F.col("b.hour").alias("peak_hour"), "active_hours")


def org_bus_factor(events: DataFrame) -> DataFrame:
    """Per organisation with pushed commits: total commits, contributing
    actors, and the bus factor, the fewest actors whose commits make up at
    least half of the organisation's total (largest contributors first)."""
    pushes = unique_pushes(events).where(F.col("org.id").isNotNull()
                                         & F.col("actor.id").isNotNull())
    per_actor = pushes.groupBy(F.col("org.id").alias("org_id"),
                               F.col("actor.id").alias("actor_id")).agg(
        F.sum("count_commits").alias("commits"),
        F.max(F.struct("created_at", F.col("org.login").alias("l"))).alias("latest"))
    # Actors with equal commits count together: an organisation has few different numbers, but maybe many actors.
    equal = per_actor.groupBy("org_id", "commits").agg(F.count(F.lit(1)).alias("actors"), F.max("latest").alias("latest"))
    larger = Window.partitionBy("org_id").orderBy(F.col("commits").desc()).rowsBetween(Window.unboundedPreceding, -1)
    summed = equal.select(
        "org_id", "commits", "actors", "latest",
        F.coalesce(F.sum("actors").over(larger), F.lit(0)).alias("before"),
        F.coalesce(F.sum(F.col("commits") * F.col("actors")).over(larger), F.lit(0)).alias("running"),
        F.sum(F.col("commits") * F.col("actors")).over(Window.partitionBy("org_id")).alias("total"))
    missing = F.col("total") - 2 * F.col("running")
    half = (missing > 0) & (missing <= 2 * F.col("commits") * F.col("actors"))
    out = summed.groupBy("org_id").agg(
        F.max("latest")["l"].alias("org_login"),
        F.first("total").alias("commits"),
        F.sum("actors").alias("contributors"),
        F.min(F.when(half, F.col("before") + F.ceil(missing / (2 * F.col("commits"))))).alias("bus_factor"))
    return out.where(F.col("commits") > 0).select(
        "org_id", "org_login", F.col("commits").cast("bigint"), "contributors",
        F.col("bus_factor").cast("int"))


def pr_merge_rate(events: DataFrame) -> DataFrame:
    """Per repository: pull requests opened in the span, how many were
    closed afterwards, how many of those merged, the merge rate among
    closed ones and the mean whole seconds from opening to first close."""
    prs = pr_time_to_close(events)
    closed = F.col("closed_at").isNotNull()
    out = prs.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("opened"),
        F.count_if(closed).alias("closed"),
        F.count_if(closed & F.col("merged")).alias("merged"),
        F.avg("seconds_to_close").alias("mean_seconds_to_close"))
    return out.select("repo_id", "opened", "closed", "merged",
                      F.when(F.col("closed") > 0, F.col("merged") / F.col("closed"))
                      .alias("merge_rate"), "mean_seconds_to_close")


__all__ = [n for n in dir() if not n.startswith("_")]
