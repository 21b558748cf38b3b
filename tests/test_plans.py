"""Physical-plan properties the jobs rely on."""

from hubtide.operators.flatten import events_from_table, flatten_events
from hubtide.plans import jobs, warehouse
from tests.conftest import write_hour


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_has_no_python_and_stays_narrow(spark, data_root):
    ev = spark.read.parquet(f"{data_root}/sf0.001/hub_events.parquet")
    plan = _plan(flatten_events(events_from_table(ev)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan
    assert "lake_file" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_daily_load_shuffles_once(spark, workdir):
    line = ('{"id":"1","type":"PushEvent","payload":{"size":1},'
            '"created_at":"2024-01-01T00:00:00Z"}')
    write_hour(workdir, "2024-01-01", 0, [line])
    rows = warehouse.cluster_by_time(jobs.day_activity(spark, workdir, "2024-01-01"))
    plan = _plan(rows)
    assert plan.count("Exchange") == 1
    assert "BatchEvalPython" not in plan


def test_report_filters_reach_the_scan(spark, data_root):
    from hubtide.plans.reports import top_starred_repos_daily
    ev = spark.read.parquet(f"{data_root}/sf0.001/hub_events.parquet")
    plan = _plan(top_starred_repos_daily(ev))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,WatchEvent)" in plan


def test_lake_listing_reads_no_file_contents(spark, workdir):
    from hubtide.sources.lake import list_lake
    write_hour(workdir, "2024-01-01", 3, ['{"id":"1"}'])
    listing = list_lake(spark, workdir)
    plan = _plan(listing)
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "content" not in read_schema
    assert [r.object_name for r in listing.collect()] == ["data/2024-01-01/2024-01-01-3.json.gz"]
