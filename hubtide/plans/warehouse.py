"""Writing the partitioned activity table.

The table is a folder partitioned by ``source_day`` then ``event_date``, by
default of Parquet files; ``fmt`` names any other file format of Spark, and
further keywords are its options.  Plain appends use the DataFrame writer.
Replacing source days (reloads, backfills, upserts, erasures) stages the new
rows in the shared checkpoint folder, sets a copy of the days' old rows aside,
and overwrites only partitions of those days.  Files have no transaction over
several partitions: should an overwrite fail half-way, the old rows are put
back, and a writer lock file keeps writers to one.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubtide.schema import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA, PARTITION_COLUMNS
from hubtide.session import (_fs, conf_override, materialize, path_exists, remove_own_path,
                             scratch_path)
from hubtide.sources.tables import read_activity

#: Formats whose tables are folders of files, which need the writer lock.
FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")

_DATA_COLUMNS = ", ".join(c for c in ACTIVITY_COLUMNS if c not in PARTITION_COLUMNS)


def lock_path(table: str) -> str:
    """The lock file of a table: beside its folder, so a rewrite leaves it alone."""
    parent, _, name = table.rstrip("/").rpartition("/")
    return f"{parent}/_{name}.writer.lock"


@contextlib.contextmanager
def writer_lock(spark: SparkSession, table: str):
    """Hold the table's single-writer lock for the duration of a write.

    The lock file names the application that holds it and since when.  A
    crashed writer leaves it behind; the next writer's error then tells which
    file to delete once that application is known to be gone.  Yields a function
    that adds a text to the file, for that error to show.  Tables written
    by a stream are refused: readers only see the files in the stream's log.
    """
    if path_exists(spark, f"{table.rstrip('/')}/_spark_metadata"):
        raise ValueError(f"{table} is written by a stream; readers would not see rows of a batch job")
    fs, hpath = _fs(spark, lock_path(table))
    if not fs.createNewFile(hpath):
        stream = fs.open(hpath)
        holder = stream.readLine()
        stream.close()
        raise RuntimeError(f"{table} is locked by {holder}; if that writer is gone, delete {lock_path(table)}")
    holder = f"{spark.sparkContext.applicationId} since {dt.datetime.now(dt.timezone.utc).isoformat()}"

    def note(text: str) -> None:
        out = fs.create(hpath, True)
        out.writeBytes(holder + text)
        out.close()
    note("")
    try:
        yield note
    finally:
        fs.delete(hpath, False)


def _ordered(df: DataFrame) -> DataFrame:
    return df.select(*ACTIVITY_COLUMNS)


def append_activity(df: DataFrame, table: str, fmt: str = "parquet",
                    **options) -> None:
    """Append activity rows to the table without deduplication.

    Existing rows are untouched; loading the same rows twice doubles them.
    ``fmt`` and ``options`` are passed through to the writer; only tables of
    files need the writer lock.
    """
    with writer_lock(spark=df.sparkSession, table=table) if fmt in FILE_FORMATS else contextlib.nullcontext():
        (_ordered(df).write.mode("append").format(fmt).options(**options)
         .partitionBy(*PARTITION_COLUMNS).save(table))


def write_partitioned(df: DataFrame, path: str) -> None:
    """Write activity rows to a new folder partitioned by source day and
    event date; rows without created_at go to the NULL event_date
    partition.  Fails if the folder already holds data."""
    (_ordered(df).write.mode("errorifexists")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def cluster_by_time(df: DataFrame) -> DataFrame:
    """Gather each event date's rows into few tasks before a write.

    Uses a rebalance on ``event_date``: rows of one date go to the same
    shuffle partition, while adaptive execution splits a date that is too
    large instead of sending it to a single task.  Rows are unchanged.
    """
    return df.hint("rebalance", "event_date")


def _register(spark: SparkSession, table: str, fmt: str, options: dict) -> str:
    name = f"hubtide_activity_{uuid.uuid4().hex}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                     for f in ACTIVITY_SCHEMA.fields)
    listed = ", ".join(f"'{k}' '{v}'" for k, v in options.items())
    spark.sql(f"CREATE TABLE {name} ({cols}) USING {fmt} "
              + (f"OPTIONS ({listed}) " if listed else "") +
              f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) "
              f"LOCATION '{table}'")
    return name


def replace_source_days(spark: SparkSession, table: str, rows: DataFrame,
                        days, fmt: str = "parquet", **options) -> None:
    """Make ``rows`` the full content of the given source days, or change nothing.

    Every partition of those source days is replaced; a day listed in
    ``days`` with no rows ends up empty; all other source days are left as
    they are.  ``rows`` are computed before the table is touched (staged in the
    shared checkpoint folder, which also cuts their lineage), and so is a copy of
    the days' old rows.  If the overwrite then fails, on whichever day, the old
    rows are put back and the error is raised.  A writer that dies in between
    leaves its lock file, which names the folder with the old rows.
    """
    days = sorted({dt.date.fromisoformat(str(d)) for d in days})
    if not days:
        return
    new, old = scratch_path(spark, "stage"), scratch_path(spark, "replaced")
    _ordered(rows).write.partitionBy(*PARTITION_COLUMNS).parquet(new)
    with writer_lock(spark, table) as note:
        stored = read_activity(spark, table, fmt, **options) if _partitions(spark, table, days) else read_activity(spark, new).limit(0)
        stored.where(F.col("source_day").isin(days)).write.partitionBy(*PARTITION_COLUMNS).parquet(old)
        note(f", replacing {days[0]} to {days[-1]}, whose old rows are in {old}")
        name = _register(spark, table, fmt, options)
        try:
            _put_days(spark, name, table, new, days)
        except Exception as failure:
            try:
                _put_days(spark, name, table, old, days)
            except Exception:
                raise RuntimeError(f"{days[0]} to {days[-1]} are incomplete; their old rows are kept in {old}") from failure
            raise
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
    remove_own_path(spark, new)
    remove_own_path(spark, old)


def _partitions(spark: SparkSession, base: str, days) -> set[tuple[str, str]]:
    """(source_day, event_date folder value) pairs present under ``base``
    for the given days (file-system listing on the driver)."""
    found = set()
    for day in days:
        fs, pattern = _fs(spark, f"{base.rstrip('/')}/source_day={day.isoformat()}/event_date=*")
        for status in fs.globStatus(pattern) or []:
            if status.isDirectory():
                found.add((day.isoformat(), status.getPath().getName().split("=", 1)[1]))
    return found


def _put_days(spark: SparkSession, name: str, table: str, source: str, days) -> None:
    """Overwrite the days' partitions of table ``name`` with the rows staged in ``source``.

    One day takes a static-partition overwrite, which also clears the event
    dates that the new rows no longer fill.  Several days take one
    dynamic-partition overwrite; their stale partitions are cleared after it,
    a stale NULL event date by overwriting its whole day once more.
    """
    view = f"hubtide_stage_{uuid.uuid4().hex}"
    read_activity(spark, source).createOrReplaceTempView(view)
    columns = _DATA_COLUMNS

    def put_day(day) -> None:
        spark.sql(f"INSERT OVERWRITE {name} PARTITION (source_day = DATE'{day}', event_date) "
                  f"SELECT {columns}, event_date FROM {view} WHERE source_day = DATE'{day}'")
    try:
        if len(days) == 1:
            with conf_override(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
                put_day(days[0])
            return
        stale = _partitions(spark, table, days) - _partitions(spark, source, days)
        with conf_override(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            spark.sql(f"INSERT OVERWRITE {name} PARTITION (source_day, event_date) "
                      f"SELECT {columns}, source_day, event_date FROM {view}")
        whole = {day for day, date in stale if date == "__HIVE_DEFAULT_PARTITION__"}
        with conf_override(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
            for day, date in sorted(stale):
                if day not in whole:
                    spark.sql(f"INSERT OVERWRITE {name} PARTITION (source_day = DATE'{day}', event_date = DATE'{date}') "
                              f"SELECT {columns} FROM {view} WHERE false")
            for day in sorted(whole):
                put_day(day)
    finally:
        spark.catalog.dropTempView(view)


def stored_files(spark: SparkSession, table: str, fmt: str = "parquet", **options) -> DataFrame:
    """Rows, files and bytes of every partition of the table."""
    rows = spark.read.schema(ACTIVITY_SCHEMA).format(fmt).options(**options).load(table)
    files = rows.groupBy(*PARTITION_COLUMNS, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).count()
    return files.groupBy(*PARTITION_COLUMNS).agg(F.sum("count").alias("n_rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"))


def compact_files(spark: SparkSession, table: str, target: int = 128 << 20, fmt: str = "parquet", **options) -> DataFrame:
    """Merge the small files of each partition into files of about ``target`` bytes.

    Only partitions with more files than they need are rewritten, so a second
    run rewrites nothing.  Their rows are stored in the shared folder first; if
    the overwrite fails it is tried once more from there, and an error names the
    folder.  Returns event_date, source_day, n_rows, files_before and files_after.
    """
    before = materialize(stored_files(spark, table, fmt, **options).withColumn("pieces", F.greatest(F.lit(1), F.ceil(F.col("bytes") / target))))
    same = F.expr("source_day <=> _source_day and event_date <=> _event_date")
    crowded = before.where("files > pieces").select(*[F.col(c).alias(f"_{c}") for c in PARTITION_COLUMNS], "pieces")
    if not crowded.isEmpty():
        stage, view = scratch_path(spark, "compact"), f"hubtide_stage_{uuid.uuid4().hex}"
        with writer_lock(spark, table) as note:
            rows = read_activity(spark, table, fmt, **options).join(crowded, same)
            rows.withColumn("piece", F.pmod(F.xxhash64(*ACTIVITY_COLUMNS), "pieces")).select(*ACTIVITY_COLUMNS, "piece").write.parquet(stage)
            note(f", merging files of partitions whose rows are in {stage}")
            spark.read.parquet(stage).repartition(*PARTITION_COLUMNS, "piece").createOrReplaceTempView(view)
            name = _register(spark, table, fmt, options)
            merge = f"INSERT OVERWRITE {name} PARTITION (source_day, event_date) SELECT {_DATA_COLUMNS}, source_day, event_date FROM {view}"
            try:
                with conf_override(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
                    try:
                        spark.sql(merge)
                    except Exception:
                        spark.sql(merge)
            except Exception as failure:
                raise RuntimeError(f"merging files failed; the rows of the partitions are kept in {stage}") from failure
            finally:
                spark.catalog.dropTempView(view)
                spark.sql(f"DROP TABLE IF EXISTS {name}")
        remove_own_path(spark, stage)
    after = stored_files(spark, table, fmt, **options).select(*[F.col(c).alias(f"_{c}") for c in PARTITION_COLUMNS], "n_rows", F.col("files").alias("files_after"))
    return before.drop("n_rows").join(after, same).select("event_date", "source_day", "n_rows", F.col("files").alias("files_before"), "files_after")


def rewrite_table(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace the whole table with ``rows``, keeping its partition layout.

    ``rows`` may be derived from the table itself: they are staged first,
    then written over the table.
    """
    stage = scratch_path(spark, "stage")
    _ordered(rows).write.partitionBy(*PARTITION_COLUMNS).parquet(stage)
    try:
        with writer_lock(spark, table):
            (read_activity(spark, stage).write.mode("overwrite")
             .partitionBy(*PARTITION_COLUMNS).parquet(table))
    except Exception as exc:
        raise RuntimeError(f"rewriting {table} failed; staged rows kept at {stage}") from exc
    # Only a completed rewrite may drop the staged copy.
    remove_own_path(spark, stage)


def copy_table(src: DataFrame, table: str, fmt: str = "parquet", **options) -> None:
    """Write activity rows as a new table (used to start from a snapshot)."""
    (_ordered(src.withColumn("count_commits", F.col("count_commits").cast("bigint")))
     .write.mode("errorifexists").format(fmt).options(**options).partitionBy(*PARTITION_COLUMNS).save(table))
