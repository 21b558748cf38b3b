"""Laws of the activity-table writes, on small tables built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hubtide.plans import jobs, warehouse
from hubtide.schema import ACTIVITY_SCHEMA
from hubtide.sources.tables import read_activity
from tests.conftest import write_hour

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _row(id_, ts, source_day, user="u", repo=1):
    created = None if ts is None else dt.datetime.fromisoformat(ts)
    event_date = None if created is None else created.date()
    return (id_, "PushEvent", True, created, user, repo, "r", False, 1, event_date, source_day)


def _table(spark, path, rows):
    warehouse.copy_table(spark.createDataFrame(rows, ACTIVITY_SCHEMA), path)
    return path


def _rows(spark, path):
    return sorted(tuple(r) for r in read_activity(spark, path).fillna("~").collect())


def _line(id_, ts):
    return ('{"id":"%s","type":"PushEvent","actor":{"id":1,"login":"u"},"repo":{"id":1,'
            '"name":"o/r"},"payload":{"size":1},"public":true,"created_at":"%s"}' % (id_, ts))


@pytest.fixture
def history(spark, workdir):
    rows = [_row("a", "2024-01-01 10:00:00", D1), _row("b", "2023-12-31 23:00:00", D1),
            _row("c", None, D1), _row("d", "2024-01-01 05:00:00", D2),
            _row("d", "2024-01-01 05:00:00", D2)]
    return _table(spark, f"{workdir}/activity", rows)


def test_append_twice_doubles(spark, history):
    batch = read_activity(spark, history).where(F.col("source_day") == D2)
    before = read_activity(spark, history).count()
    warehouse.append_activity(batch, history)
    warehouse.append_activity(batch, history)
    assert read_activity(spark, history).count() == before + 2 * batch.count()


def test_reload_replaces_day_and_is_idempotent(spark, history, workdir):
    lake = f"{workdir}/lake"
    write_hour(lake, "2024-01-01", 3, [_line("x", "2024-01-01T03:00:00Z"),
                                       _line("y", "2024-01-02T01:00:00Z")])
    jobs.reload_day(spark, lake, "2024-01-01", history)
    first = _rows(spark, history)
    jobs.reload_day(spark, lake, "2024-01-01", history)
    assert _rows(spark, history) == first
    day1 = [r for r in first if r[10] == D1]
    assert sorted(r[0] for r in day1) == ["x", "y"]
    # the stale 2023-12-31 and NULL event_date partitions of that day are gone,
    # while the other source day (including its event_date = D1 rows) stays
    assert [r[0] for r in first if r[10] == D2] == ["d", "d"]


def test_reload_missing_folder_leaves_table(spark, history, workdir):
    before = _rows(spark, history)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.reload_day(spark, f"{workdir}/lake", "2024-01-09", history)
    assert _rows(spark, history) == before


def test_backfill_skips_missing_days_and_reruns_identically(spark, history, workdir):
    lake = f"{workdir}/lake"
    write_hour(lake, "2024-01-02", 0, [_line("n", "2024-01-02T00:10:00Z")])
    loaded = jobs.backfill_range(spark, lake, "2024-01-01", "2024-01-03", history)
    assert loaded == [D2]
    once = _rows(spark, history)
    jobs.backfill_range(spark, lake, "2024-01-01", "2024-01-03", history)
    assert _rows(spark, history) == once
    assert sorted(r[0] for r in once if r[10] == D2) == ["n"]
    assert sorted(r[0] for r in once if r[10] == D1) == ["a", "b", "c"]
    with pytest.raises(ValueError):
        jobs.backfill_range(spark, lake, "2024-01-03", "2024-01-01", history)


def test_upsert_replaces_by_id_and_is_idempotent(spark, history):
    src = spark.createDataFrame([_row("a", "2024-01-01 11:00:00", D1, user="new"),
                                 _row("e", "2024-01-02 08:00:00", D2)], ACTIVITY_SCHEMA) \
        .withColumn("lake_file", F.lit("data/2024-01-01/2024-01-01-1.json.gz"))
    jobs.upsert_activity(spark, history, src)
    once = _rows(spark, history)
    jobs.upsert_activity(spark, history, src)
    assert _rows(spark, history) == once
    by_id = {}
    for r in once:
        by_id.setdefault(r[0], []).append(r)
    assert [r[4] for r in by_id["a"]] == ["new"]
    assert len(by_id["d"]) == 2 and len(by_id["e"]) == 1 and len(by_id["c"]) == 1


def test_dedup_activity(spark, history):
    jobs.dedup_activity(spark, history)
    once = _rows(spark, history)
    assert [r[0] for r in once].count("d") == 1 and len(once) == 4
    jobs.dedup_activity(spark, history)
    assert _rows(spark, history) == once


def test_partitioned_write_prunes_event_date(spark, workdir):
    rows = spark.createDataFrame([_row("a", "2024-01-01 10:00:00", D1),
                                  _row("b", None, D1)], ACTIVITY_SCHEMA)
    path = f"{workdir}/written"
    warehouse.write_partitioned(rows, path)
    back = read_activity(spark, path)
    assert back.where(F.col("event_date").isNull()).count() == 1
    plan = back.where(F.col("event_date") == D1)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_cluster_by_time_keeps_rows(spark, history):
    df = read_activity(spark, history)
    out = warehouse.cluster_by_time(df)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert "RebalancePartitions" in out._jdf.queryExecution().optimizedPlan().toString()


def test_replacing_several_days_clears_stale_partitions(spark, history, workdir):
    third = dt.date(2024, 1, 3)
    warehouse.append_activity(spark.createDataFrame(
        [_row("z", "2024-01-03 01:00:00", third)], ACTIVITY_SCHEMA), history)
    new = spark.createDataFrame([_row("n1", "2024-01-01 09:00:00", D1),
                                 _row("n2", "2024-01-01 10:00:00", D1)], ACTIVITY_SCHEMA)
    warehouse.replace_source_days(spark, history, new, [D1, D2])
    rows = _rows(spark, history)
    assert sorted(r[0] for r in rows if r[10] == D1) == ["n1", "n2"]   # old, stale and NULL dates gone
    assert [r for r in rows if r[10] == D2] == []                      # a listed day with no rows is emptied
    assert [r[0] for r in rows if r[10] == third] == ["z"]             # other days untouched
    again = _rows(spark, history)
    warehouse.replace_source_days(spark, history, new, [D1, D2])
    assert _rows(spark, history) == again


def test_lock_survives_a_rewrite_and_covers_appends(spark, history):
    rows = spark.createDataFrame([_row("a", "2024-01-01 10:00:00", D1)], ACTIVITY_SCHEMA)
    with warehouse.writer_lock(spark, history):
        rows.write.mode("overwrite").partitionBy("source_day", "event_date").parquet(history)
        with pytest.raises(RuntimeError, match="is locked by"):
            warehouse.append_activity(rows, history)
    warehouse.append_activity(rows, history)
    assert len(_rows(spark, history)) == 2


def test_failed_reload_leaves_the_day(spark, history, workdir):
    path = write_hour(f"{workdir}/lake", "2024-01-01", 0, ['{"id":"%d"}' % i for i in range(5000)])
    with open(path, "rb") as f:
        data = f.read()
    with open(path, "wb") as f:
        f.write(data[:len(data) // 2])  # deliberately cut off, as a broken upload would be
    before = _rows(spark, history)
    with pytest.raises(Exception):
        jobs.reload_day(spark, f"{workdir}/lake", "2024-01-01", history)
    assert _rows(spark, history) == before
