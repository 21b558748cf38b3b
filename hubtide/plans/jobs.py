"""The load jobs: daily load, range backfill, reload, upsert, raw landing,
quarantine and reconciliation.

Every job reads the lake with the fixed schema, flattens in one projection
and writes through :mod:`hubtide.plans.warehouse`.  ``fmt`` is the storage
format of the activity table and ``options`` are passed through to that format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubtide.functions.lake import is_hourly_file, source_day_of
from hubtide.operators.dedup import first_delivery
from hubtide.operators.flatten import to_activity
from hubtide.plans.warehouse import (append_activity, cluster_by_time,
                                     replace_source_days)
from hubtide.schema import ACTIVITY_COLUMNS, FLAT_COLUMNS
from hubtide.session import materialize, path_exists
from hubtide.sources.lake import (check_hours, day_folder, day_range, existing_paths, hour_file,
                                  non_blank, parse_lines, scan_day, scan_days, scan_hours, scan_lines)
from hubtide.sources.tables import read_activity


def day_activity(spark: SparkSession, lake: str, day) -> DataFrame:
    """Activity rows of one lake day folder, as a daily load appends them.

    Every non-blank line gives a row (corrupt lines give NULL fields);
    repeats stay.  A missing folder raises ``PATH_NOT_FOUND``.
    """
    return to_activity(scan_day(spark, lake, day), source_day=str(day))


def load_day(spark: SparkSession, lake: str, day, table: str,
             fmt: str = "parquet", **options) -> DataFrame:
    """The daily job: scan one day's folder, flatten, cluster by event date
    and append to the activity table.  Returns the rows it appended
    (recomputed lazily from the lake)."""
    rows = day_activity(spark, lake, day)
    append_activity(cluster_by_time(rows), table, fmt, **options)
    return rows


def load_hours(spark: SparkSession, lake: str, day, table: str, start: int = 0, end: int = 23,
               listing: DataFrame | None = None, fmt: str = "parquet", **options) -> None:
    """Append the hourly files ``start`` to ``end`` of one lake day, to
    complete a day that was loaded only in part.

    Hours are those of the file names, not of ``created_at``.  Nothing is
    deduplicated.  Raises, with nothing written, for a reversed or
    out-of-range hour range and when an hour's file is missing: from ``listing``
    (the object inventory) if given, else from the lake itself.
    """
    check_hours(start, end)
    names = [hour_file("", day, hour).lstrip("/") for hour in range(int(start), int(end) + 1)]
    if listing is None:
        present = {n for n in names if path_exists(spark, f"{lake.rstrip('/')}/{n}")}
    else:
        present = {r[0] for r in listing.where(F.col("object_name").isin(names)).select("object_name").distinct().collect()}
    missing = [n for n in names if n not in present]
    if missing:
        raise FileNotFoundError(f"the lake lacks {', '.join(missing)}")
    rows = to_activity(scan_hours(spark, lake, day, start, end), source_day=str(day))
    append_activity(cluster_by_time(rows), table, fmt, **options)


def backfill_range(spark: SparkSession, lake: str, first, last,
                   table: str, fmt: str = "parquet", **options) -> list:
    """Load an inclusive range of lake days in one scan, replacing whatever
    earlier loads left for those source days.  Days without a folder are
    skipped; a reversed range is an error.  Returns the days loaded."""
    loaded = [d for d in day_range(first, last)
              if existing_paths(spark, [day_folder(lake, d)])]
    if not loaded:
        return []
    events = scan_days(spark, lake, loaded, with_file=True)
    replace_source_days(spark, table, to_activity(events), loaded, fmt, **options)
    return loaded


def reload_day(spark: SparkSession, lake: str, day, table: str,
               fmt: str = "parquet", **options) -> None:
    """Idempotently replace one source day with a fresh load of its folder.

    Rows of other source days are untouched, also those whose event_date
    equals the day.  A missing folder or an unreadable file fails before the
    table is touched.
    """
    rows = day_activity(spark, lake, day)
    replace_source_days(spark, table, rows, [str(day)], fmt, **options)


def reuploaded_files(listing: DataFrame, uploads: DataFrame) -> DataFrame:
    """Hourly files whose current version is not their first upload.

    ``listing`` is the lake's object inventory (object_name, generation,
    updated_at), ``uploads`` the log of all uploads (object_name, generation).
    Returns lake_file, source_day and reuploaded_at.
    """
    first = uploads.groupBy("object_name").agg(F.min("generation").alias("first"))
    return (listing.where(is_hourly_file("object_name")).join(first, "object_name")
            .where(F.col("generation") > F.col("first"))
            .select(F.col("object_name").alias("lake_file"), source_day_of("object_name").alias("source_day"),
                    F.col("updated_at").alias("reuploaded_at")))


def repair_reuploaded_days(spark: SparkSession, lake: str, listing: DataFrame, uploads: DataFrame,
                           table: str, fmt: str = "parquet", **options) -> list:
    """Reload every lake day that holds a re-uploaded file, all or none.

    The days are replaced whole by what their folders hold now; rows of other
    source days stay, whatever their event date.  A day that cannot be read
    fails the job and leaves the table as it was.  Returns the days.
    """
    files = reuploaded_files(listing, uploads)
    days = sorted(r[0] for r in files.select("source_day").distinct().collect())
    if days:
        lines = scan_lines(spark, [day_folder(lake, day) for day in days])
        replace_source_days(spark, table, to_activity(parse_lines(lines, ["source_day"])), days, fmt, **options)
    return days


def catch_up_days(spark: SparkSession, lake: str, listing: DataFrame, first, last,
                  table: str, fmt: str = "parquet", **options) -> DataFrame:
    """Load the lake days of a range that the activity table lacks or holds in part.

    A day is due when the table has another number of rows for it than the lake.
    Due days are loaded whole, all or none, once ``listing`` names their 24 hourly
    files; until then they are left as they are.  Returns a row for each day:
    source_day, hours (files listed), lake_rows, stored_rows and state
    (``loaded``, ``incomplete`` or ``current``).
    """
    from hubtide.plans.quality import audit_hours
    arrived = audit_hours(spark, lake, listing, first, last).groupBy("source_day").agg(
        F.count_if("present").alias("hours"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("lake_rows"))
    stored = read_activity(spark, table, fmt, **options).groupBy("source_day").agg(F.count("*").alias("stored_rows"))
    state = (F.when(F.col("lake_rows") == F.col("stored_rows"), "current")
             .when(F.col("hours") < 24, "incomplete").otherwise("loaded"))
    report = materialize(arrived.join(stored, "source_day", "left").fillna(0, "stored_rows").withColumn("state", state))
    days = sorted(r[0] for r in report.where("state = 'loaded'").select("source_day").collect())
    if days:
        replace_source_days(spark, table, to_activity(scan_days(spark, lake, days)), days, fmt, **options)
    return report


def erase_actors(spark: SparkSession, table: str, actors: DataFrame, logins: DataFrame,
                 events: DataFrame, fmt: str = "parquet", **options) -> list:
    """Erase people from the activity table under every login they have used.

    ``actors`` has a column ``actor_id``.  ``logins`` pairs actor_id with a
    login, old ones included (:func:`actor_logins`).  Rows go when their
    user_name is such a login, or their id is that of one of ``events`` by such an
    actor.  Only source days that hold such rows are rewritten, so no stored file
    of the table keeps one.  An unknown actor changes nothing.  Returns the days.
    """
    wanted = actors.select("actor_id").where("actor_id is not null").distinct()
    names = logins.join(wanted, "actor_id", "left_semi").where("login is not null").select(F.col("login").alias("user_name")).distinct()
    ids = (events.select(F.col("actor.id").alias("actor_id"), "id").join(wanted, "actor_id", "left_semi")
           .where("id is not null").select("id").distinct())
    names, ids = materialize(names), materialize(ids)
    stored = read_activity(spark, table, fmt, **options)
    hit = stored.join(names, "user_name", "left_semi").select("source_day").union(stored.join(ids, "id", "left_semi").select("source_day"))
    days = sorted(r[0] for r in hit.distinct().collect())
    kept = stored.where(F.col("source_day").isin(days)).join(names, "user_name", "left_anti").join(ids, "id", "left_anti")
    replace_source_days(spark, table, kept, days, fmt, **options)
    return days


def actor_logins(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Every (actor_id, login) pair that events or bot labels have recorded."""
    return (events.select(F.col("actor.id").alias("actor_id"), F.col("actor.login").alias("login"))
            .union(labels.select("actor_id", "login")).where("actor_id is not null and login is not null").distinct())


def dedup_source(rows: DataFrame) -> DataFrame:
    """Source rows for a merge: one row per non-NULL id (earliest lake file
    by day then hour, then the smallest full row, NULL last); rows with a
    NULL id are kept as they are."""
    row_cols = [c for c in ACTIVITY_COLUMNS if c != "id"]
    keyed = first_delivery(rows, row_cols).select(*ACTIVITY_COLUMNS)
    return keyed.unionByName(rows.where(F.col("id").isNull()).select(*ACTIVITY_COLUMNS))


def upsert_activity(spark: SparkSession, table: str, source: DataFrame,
                    fmt: str = "parquet", **options) -> None:
    """Merge rows into the activity table by event id.

    ``source`` holds activity columns plus ``lake_file``.  Target rows whose
    id appears in the source are removed, every source row is inserted, and
    all other rows stay (repeats included).  Only source days touched by the
    merge are rewritten, each replaced whole; merging twice changes nothing.
    """
    src = dedup_source(source)
    target = read_activity(spark, table, fmt, **options)
    ids = src.where(F.col("id").isNotNull()).select("id").distinct()
    matched_days = target.join(ids, "id", "left_semi").select("source_day")
    days = [r.source_day for r in
            matched_days.union(src.select("source_day")).distinct().collect()]
    # The anti-join keeps rows whose id is NULL (NULL never matches).
    kept = (target.where(F.col("source_day").isin(days))
            .join(ids, "id", "left_anti"))
    replace_source_days(spark, table, kept.unionByName(src), days, fmt, **options)


def dedup_activity(spark: SparkSession, table: str) -> None:
    """Rewrite the table with one row per distinct full row, keeping its
    partition layout; running it again changes nothing."""
    from hubtide.plans.warehouse import rewrite_table
    rewrite_table(spark, table, read_activity(spark, table).distinct())


def land_raw(spark: SparkSession, lake: str, out: str, files=None) -> None:
    """Copy raw lake lines, unparsed and byte for byte, into gzip text files
    partitioned by ``source_day`` and ``source_hour``.

    ``files`` lists the files or folders to land (every day folder when
    None).  Every
    line is kept, blank and broken ones included; nothing is deduplicated.
    """
    paths = files or [f"{lake.rstrip('/')}/data/*"]
    lines = scan_lines(spark, paths)
    (lines.select("line", "source_day", "source_hour")
     .write.mode("errorifexists").option("compression", "gzip")
     .option("lineSep", "\n")
     .partitionBy("source_day", "source_hour").text(out))


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    """Read lines landed by :func:`land_raw`."""
    df = spark.read.option("lineSep", "\n").text(out)
    return df.select(F.col("source_day").cast("date").alias("source_day"),
                     F.col("source_hour").cast("int").alias("source_hour"),
                     F.col("value").alias("line"))


def quarantine_bad_lines(spark: SparkSession, lake: str, days, table: str,
                         quarantine: str) -> None:
    """Load lake days, sending corrupt lines to a quarantine table with
    their reason and appending good rows to the activity table.

    ``reason`` is ``not_json`` (not one JSON object), ``bad_time``
    (created_at not an ISO-8601 instant) or ``bad_value`` (another declared
    field of the wrong type).  Blank lines go nowhere.  The parse runs once.
    """
    folders = existing_paths(spark, (f"{lake.rstrip('/')}/data/{d.isoformat()}"
                                     for d in day_range(*days)))
    parsed = parse_lines(scan_lines(spark, folders),
                         ["lake_file", "source_day", "source_hour"])
    parsed = materialize(parsed)
    (parsed.where("corrupt").select("lake_file", "line", "reason")
     .write.mode("append").parquet(quarantine))
    append_activity(to_activity(parsed.where(~F.col("corrupt"))), table)


def history_reconciliation(spark: SparkSession, activity: DataFrame,
                           lake: str, day) -> DataFrame:
    """Ids whose stored rows for a source day differ from a fresh load.

    Both sides are compared as sets of distinct nine-column rows per
    non-NULL id.  ``status`` is ``missing`` (only the lake has the id),
    ``extra`` (only the table) or ``changed``; the row counts include
    repeats.
    """
    hist = (activity.where(F.col("source_day") == F.lit(str(day)).cast("date"))
            .where(F.col("id").isNotNull()).select(*FLAT_COLUMNS))
    lake_rows = (day_activity(spark, lake, day).where(F.col("id").isNotNull())
                 .select(*FLAT_COLUMNS))
    tagged = (hist.select(*FLAT_COLUMNS, F.lit(1).alias("h"), F.lit(0).alias("l"))
              .unionByName(lake_rows.select(*FLAT_COLUMNS, F.lit(0).alias("h"),
                                            F.lit(1).alias("l"))))
    per_row = tagged.groupBy(*FLAT_COLUMNS).agg(
        F.sum("h").alias("h_rows"), F.sum("l").alias("l_rows"))
    per_id = per_row.groupBy("id").agg(
        F.sum("h_rows").alias("history_rows"), F.sum("l_rows").alias("lake_rows"),
        F.max(((F.col("h_rows") == 0) | (F.col("l_rows") == 0)).cast("int"))
        .alias("differs"))
    status = (F.when(F.col("history_rows") == 0, "missing")
              .when(F.col("lake_rows") == 0, "extra").otherwise("changed"))
    return per_id.where(F.col("differs") == 1).select(
        "id", status.alias("status"),
        F.col("history_rows").cast("bigint").alias("history_rows"),
        F.col("lake_rows").cast("bigint").alias("lake_rows"))


def schema_drift_report(lines: DataFrame) -> DataFrame:
    """Top-level keys of JSON-object lines that the event schema does not
    declare: lines holding each key, distinct files and the earliest file
    (by day, then hour as an integer)."""
    from hubtide.schema import DECLARED_KEYS
    objs = (lines.where(non_blank(F.col("line")))
            .select("lake_file", "source_day", "source_hour",
                    F.json_object_keys("line").alias("keys"))
            .where(F.col("keys").isNotNull()))
    keys = objs.select("lake_file", "source_day", "source_hour",
                       F.explode(F.array_distinct("keys")).alias("key"))
    keys = keys.where(~F.col("key").isin(*DECLARED_KEYS))
    return keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("lake_file").alias("files"),
        F.min(F.struct("source_day", "source_hour", "lake_file"))
        .getField("lake_file").alias("first_file"))


__all__ = ["day_activity", "load_day", "load_hours", "backfill_range", "reload_day",
           "reuploaded_files", "repair_reuploaded_days", "actor_logins", "catch_up_days", "erase_actors",
           "upsert_activity", "dedup_activity", "land_raw", "read_landed",
           "quarantine_bad_lines", "history_reconciliation",
           "schema_drift_report", "dedup_source", "read_activity"]


class DailyRunResult:
    """Outputs of :func:`daily_run`: the activity table after the load and
    the side reports (completeness audit, mart totals, freshness row)."""

    def __init__(self, activity: DataFrame, audit: DataFrame, marts: DataFrame,
                 freshness: DataFrame):
        self.activity = activity
        self.audit = audit
        self.marts = marts
        self.freshness = freshness


def daily_run(spark: SparkSession, lake: str, day, as_of, table: str,
              listing: DataFrame | None, reports: str, warn_after: int = 3600,
              error_after: int = 86400) -> DailyRunResult:
    """The scheduled end-to-end run for one day.

    Steps, in order, each only after the previous one succeeded: audit the
    day's 24 hourly files against ``listing`` (the object inventory; None
    takes it from the lake's file metadata), written to ``reports/audit``, reload the day
    idempotently, rebuild the summary marts under ``reports/marts`` and
    compute the freshness row (``reports/freshness``).  Missing hours are
    reported by the audit, not treated as a failure.
    """
    from hubtide.plans.marts import refresh_marts
    from hubtide.plans.quality import audit_hours, source_freshness
    root = reports.rstrip("/")
    audit = audit_hours(spark, lake, listing, day, day)
    audit.write.mode("overwrite").parquet(f"{root}/audit")
    reload_day(spark, lake, day, table)
    activity = read_activity(spark, table)
    marts = refresh_marts(spark, activity, f"{root}/marts")
    marts.write.mode("overwrite").parquet(f"{root}/mart_totals")
    fresh = source_freshness(activity, as_of, warn_after, error_after)
    fresh.write.mode("overwrite").parquet(f"{root}/freshness")
    return DailyRunResult(activity, spark.read.parquet(f"{root}/audit"),
                          spark.read.parquet(f"{root}/mart_totals"),
                          spark.read.parquet(f"{root}/freshness"))
