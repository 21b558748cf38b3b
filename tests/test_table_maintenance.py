"""Repairs, erasures and partial loads of the activity table, on small tables built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hubtide.plans import jobs, warehouse
from hubtide.schema import ACTIVITY_SCHEMA
from hubtide.sources.tables import read_activity
from tests.conftest import write_hour
from tests.test_warehouse import D1, D2, _line, _row

D3 = dt.date(2024, 1, 3)
OBJECTS = "object_name string, generation long, updated_at timestamp"
UPLOADS = "object_name string, generation long, size_bytes long, source_bytes long"
NOW = dt.datetime(2024, 1, 5)


def _name(day, hour):
    return f"data/{day}/{day}-{hour}.json.gz"


def _rows(spark, path, fmt="parquet"):
    return sorted((tuple(r) for r in read_activity(spark, path, fmt).collect()), key=str)


@pytest.fixture(params=["parquet", "orc"])
def table(spark, workdir, request):
    rows = [_row("a", "2024-01-01 10:00:00", D1), _row("b", "2023-12-31 23:00:00", D1), _row(None, None, D1),
            _row("d", "2024-01-01 05:00:00", D2), _row("d", "2024-01-01 05:00:00", D2), _row("e", "2024-01-01 05:00:00", D3, user="Old")]
    path = f"{workdir}/activity"
    warehouse.copy_table(spark.createDataFrame(rows, ACTIVITY_SCHEMA), path, request.param)
    return path, request.param


@pytest.fixture
def lake(workdir):
    write_hour(f"{workdir}/lake", "2024-01-01", 0, [_line("x", "2024-01-01T00:10:00Z")])
    write_hour(f"{workdir}/lake", "2024-01-02", 7, [_line("y", "2024-01-02T07:10:00Z"), "", "cut of"])
    return f"{workdir}/lake"


@pytest.mark.parametrize("step", [1, 2, 3])
def test_failure_on_any_step_leaves_the_old_table(spark, table, monkeypatch, step):
    path, fmt = table
    before, run, calls = _rows(spark, path, fmt), spark.sql, []

    def failing(text, *args, **kwargs):
        if text.startswith("INSERT"):
            calls.append(text)
            if len(calls) == step:
                if "source_day, event_date" in text:  # some of the days are written, then the job dies
                    run(text + " WHERE source_day = DATE'2024-01-01'")
                raise OSError("disk full")
        return run(text, *args, **kwargs)
    monkeypatch.setattr(spark, "sql", failing)
    new = spark.createDataFrame([_row("n", "2024-01-03 09:00:00", D1), _row("n", "2024-01-02 09:00:00", D2)], ACTIVITY_SCHEMA)
    with pytest.raises(OSError, match="disk full"):
        warehouse.replace_source_days(spark, path, new, [D1, D2], fmt)
    monkeypatch.undo()
    assert _rows(spark, path, fmt) == before
    warehouse.replace_source_days(spark, path, new, [D1, D2], fmt)
    assert [r[0] for r in _rows(spark, path, fmt)] == ["e", "n", "n"]


def test_repair_reloads_days_with_reuploaded_files(spark, table, lake):
    path, fmt = table
    listing = spark.createDataFrame([(_name("2024-01-01", 0), 5, NOW), (_name("2024-01-02", 7), 9, NOW), ("data/2024-01-03/x.tmp", 3, NOW)], OBJECTS)
    uploads = spark.createDataFrame([(_name("2024-01-01", 0), 5, 1, 1), (_name("2024-01-02", 7), 2, 1, 1), (_name("2024-01-02", 7), 9, 1, 1),
                                     ("data/2024-01-03/x.tmp", 1, 1, 1)], UPLOADS)
    others = [r for r in _rows(spark, path, fmt) if r[10] != D2]
    for _ in range(2):
        assert jobs.repair_reuploaded_days(spark, lake, listing, uploads, path, fmt) == [D2]
        rows = _rows(spark, path, fmt)
        assert [r for r in rows if r[10] != D2] == others
        assert sorted(str(r[0]) for r in rows if r[10] == D2) == ["None", "y"]


def test_repair_of_an_unreadable_day_changes_nothing(spark, table, lake):
    path, fmt = table
    names = [_name("2024-01-02", 7), _name("2024-01-03", 1)]  # the second day has no folder
    listing = spark.createDataFrame([(n, 9, NOW) for n in names], OBJECTS)
    uploads = spark.createDataFrame([(n, 1, 1, 1) for n in names], UPLOADS)
    before = _rows(spark, path, fmt)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.repair_reuploaded_days(spark, lake, listing, uploads, path, fmt)
    assert _rows(spark, path, fmt) == before


def test_erased_actors_leave_no_row_in_any_file(spark, table):
    path, fmt = table
    event = "id string, actor struct<id:long,login:string>"
    events = spark.createDataFrame([("q", (1, "New")), ("a", (1, None)), ("d", (2, "other")), (None, (1, "New"))], event)
    labels = spark.createDataFrame([(1, "Old"), (1, None), (2, "u ")], "actor_id long, login string")
    actors = spark.createDataFrame([(1,), (77,), (None,)], "actor_id long")
    assert jobs.erase_actors(spark, path, actors, jobs.actor_logins(events, labels), events, fmt) == [D1, D3]
    assert [r[0] for r in _rows(spark, path, fmt)] == ["b", "d", "d", None]
    files = spark.read.format(fmt).option("recursiveFileLookup", "true").load(path)
    assert files.where("id in ('a', 'e')").count() == 0
    assert jobs.erase_actors(spark, path, actors, jobs.actor_logins(events, labels), events, fmt) == []
    assert jobs.erase_actors(spark, path, actors.limit(0), jobs.actor_logins(events, labels), events, fmt) == []


def test_load_hours_appends_or_refuses(spark, table, lake):
    path, fmt = table
    before = _rows(spark, path, fmt)
    for hours, error in (((9, 2), ValueError), ((0, 24), ValueError), ((0, 1), FileNotFoundError)):
        with pytest.raises(error):
            jobs.load_hours(spark, lake, "2024-01-01", path, *hours, fmt=fmt)
    listing = spark.createDataFrame([(_name("2024-01-01", 1), 1, NOW)], OBJECTS)
    with pytest.raises(FileNotFoundError, match="2024-01-01-0"):
        jobs.load_hours(spark, lake, "2024-01-01", path, 0, 0, listing, fmt)
    assert _rows(spark, path, fmt) == before
    jobs.load_hours(spark, lake, "2024-01-02", path, 7, 7, fmt=fmt)
    assert len(_rows(spark, path, fmt)) == len(before) + 2


def test_catch_up_loads_complete_due_days_only(spark, table, workdir):
    path, fmt = table
    for hour in range(24):
        write_hour(f"{workdir}/lake", "2024-01-02", hour, [_line(f"h{hour}", "2024-01-02T07:10:00Z")])
    write_hour(f"{workdir}/lake", "2024-01-01", 0, [_line("x", "2024-01-01T00:10:00Z")])
    listing = spark.createDataFrame([(_name("2024-01-02", h), 1, NOW) for h in range(24)] + [(_name("2024-01-01", 0), 1, NOW)], OBJECTS)

    def states():
        report = jobs.catch_up_days(spark, f"{workdir}/lake", listing, "2024-01-01", "2024-01-02", path, fmt)
        return {r.source_day: (r.hours, r.lake_rows, r.stored_rows, r.state) for r in report.collect()}
    assert states() == {D1: (1, 1, 3, "incomplete"), D2: (24, 24, 2, "loaded")}
    assert states() == {D1: (1, 1, 3, "incomplete"), D2: (24, 24, 24, "current")}
    with pytest.raises(ValueError):
        jobs.catch_up_days(spark, f"{workdir}/lake", listing, "2024-01-02", "2024-01-01", path, fmt)


def test_merged_files_keep_every_row(spark, table):
    path, fmt = table
    extra = read_activity(spark, path, fmt).where(F.col("source_day") == D1)
    for _ in range(3):
        warehouse.append_activity(extra.repartition(2), path, fmt)
    before = _rows(spark, path, fmt)
    small = {(r.source_day, r.event_date): r for r in warehouse.compact_files(spark, path, fmt=fmt).collect()}
    assert _rows(spark, path, fmt) == before and all(r.files_after == 1 for r in small.values())
    assert small[D1, None].files_before > 1 and small[D1, None].n_rows == 4 and small[D3, D1].files_before == 1
    files = {r[0] for r in spark.read.format(fmt).load(path).select("_metadata.file_path").collect()}
    again = warehouse.compact_files(spark, path, fmt=fmt).collect()
    assert all(r.files_before == r.files_after == 1 for r in again)
    assert files == {r[0] for r in spark.read.format(fmt).load(path).select("_metadata.file_path").collect()}
