"""Derived-column rules against plain-Python statements of the same rules,
on generated inputs (hypothesis), evaluated in one Spark job per test."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hubtide.functions import columns, time

NAMES = st.one_of(st.none(), st.text(alphabet="ab/ .Zé", max_size=8))
SIZES = st.one_of(
    st.none(),
    st.integers(min_value=-10**12, max_value=10**12).map(str),
    st.sampled_from(["2.7", "abc", "", " 3", "+4", "-0", "1e3", "007", "99999999999999999999"]),
)


def repo_name_model(name):
    if name is None or "/" not in name:
        return None
    return name.split("/")[1]


def count_commits_model(size):
    if size is None or not re.fullmatch(r"[+-]?[0-9]+", size):
        return 0
    n = int(size)
    if n > 2**63 - 1 or n < -2**63:
        return 0
    return n if n >= 1 else 0


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(NAMES, SIZES), min_size=50, max_size=200))
def test_repo_name_and_count_commits(spark, rows):
    df = spark.createDataFrame(rows, "name string, size string").select(
        "name", "size",
        columns.repo_name(F.struct(F.col("name").alias("name"))).alias("repo_name"),
        columns.count_commits(F.create_map(F.lit("size"), F.col("size"))).alias("cc"))
    for r in df.collect():
        assert r.repo_name == repo_name_model(r.name)
        assert r.cc == count_commits_model(r.size)


TIMES = st.one_of(
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 1, 1)).map(
        lambda d: d.replace(microsecond=0).isoformat() + "Z"),
    st.sampled_from(["yesterday", "", "2024-03-05 25:61:00", "1709856000",
                     "2024-03-19T01:47:08-08:00", "2024-02-30T00:00:00Z",
                     "2024-03-01T10:00:00", "2024-03-01T10:00:00.123456Z"]),
)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TIMES, min_size=30, max_size=100))
def test_strict_instants_and_utc_days(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select("t", time.parse_instant("t").alias("ts"))
    out = out.select("t", "ts", time.event_day("ts").alias("day"),
                     time.utc_hour("ts").alias("hour"))
    for r in out.collect():
        try:
            want = dt.datetime.fromisoformat(r.t.replace("Z", "+00:00"))
            ok = re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})", r.t)
            want = want.astimezone(dt.timezone.utc).replace(tzinfo=None) if ok else None
        except ValueError:
            want = None
        assert r.ts == want
        if want is not None:
            assert r.day == want.date().isoformat() and r.hour == want.hour
