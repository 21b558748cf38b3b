"""Scanning and flattening of hand-written event lines.

The lines below are made up for the test: ordinary events plus every kind
of damage the scanner must tolerate (bad times, wrong types, truncated
lines, non-JSON text, a byte-order mark, blank lines).
"""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from hubtide.operators.flatten import to_activity
from hubtide.sources import lake as lk
from tests.conftest import write_hour

LINES = [
    '{"id":"1","type":"PushEvent","actor":{"id":7,"login":"ada"},"repo":{"id":10,"name":"acme/web"},"payload":{"size":3,"commits":[{"sha":"a1"}]},"public":true,"created_at":"2024-01-01T00:00:00Z","org":{"id":5,"login":"acme"}}',
    '{"id":"2","type":"WatchEvent","actor":{"login":"bo"},"repo":{"id":11,"name":"bo/web"},"payload":{"action":"started"},"public":true,"created_at":"2024-01-01T23:59:59Z"}',
    '{"id":"3","type":"PushEvent","repo":{"id":12,"name":"solo"},"payload":{"size":0},"created_at":"2024-01-01T01:00:00Z","org":null}',
    '{"id":"4","type":"PushEvent","repo":{"id":13,"name":"a/b/c"},"payload":{"size":-2},"created_at":"2024-01-01T02:00:00Z","org":{}}',
    '{"id":"5","type":"PushEvent","repo":{"id":14,"name":"a/"},"payload":{"size":"4"},"created_at":"2024-01-01T20:00:00-08:00"}',
    '{"id":"6","type":"PushEvent","repo":{"id":3000000000,"name":"a/big"},"payload":{"size":"abc"},"created_at":"2024-01-01T03:00:00Z"}',
    '{"id":7,"type":"ReleaseEvent","payload":{"size":2},"created_at":"2024-01-01T04:00:00Z","extra":1}',
    '{"id":"8","type":"PushEvent","payload":{"size":2.7},"created_at":"not a time"}',
    '{"id":"2","type":"WatchEvent","actor":{"login":"bo"},"repo":{"id":11,"name":"bo/web"},"payload":{"action":"started"},"public":true,"created_at":"2024-01-01T23:59:59Z"}',
    '{"id":"10","type":',
    "not json",
    "",
    "   \t",
    "﻿{\"id\":\"x\"}",
    "[]",
    '{"id":"12","created_at":""}',
]

# id, created_at, user_name, repo_id, repo_name, org_exists, count_commits, corrupt
EXPECTED = [
    ("1", dt.datetime(2024, 1, 1, 0, 0, 0), "ada", 10, "web", True, 3, False),
    ("2", dt.datetime(2024, 1, 1, 23, 59, 59), "bo", 11, "web", False, 0, False),
    ("3", dt.datetime(2024, 1, 1, 1, 0, 0), None, 12, None, False, 0, False),
    ("4", dt.datetime(2024, 1, 1, 2, 0, 0), None, 13, "b", True, 0, False),
    ("5", dt.datetime(2024, 1, 2, 4, 0, 0), None, 14, "", False, 4, False),
    ("6", dt.datetime(2024, 1, 1, 3, 0, 0), None, 3000000000, "big", False, 0, False),
    ("7", dt.datetime(2024, 1, 1, 4, 0, 0), None, None, None, False, 2, False),
    ("8", None, None, None, None, False, 0, True),
    ("2", dt.datetime(2024, 1, 1, 23, 59, 59), "bo", 11, "web", False, 0, False),
    (None, None, None, None, None, False, 0, True),
    (None, None, None, None, None, False, 0, True),
    (None, None, None, None, None, False, 0, True),
    (None, None, None, None, None, False, 0, True),
    ("12", None, None, None, None, False, 0, True),
]


@pytest.fixture
def lake(workdir):
    write_hour(workdir, "2024-01-01", 0, LINES)
    write_hour(workdir, "2024-01-01", 10, [LINES[0]])
    write_hour(workdir, "2024-01-01", 2, [LINES[1]])
    return workdir


def _key(r):
    return tuple((v is None, str(v)) for v in r)


def test_permissive_scan_and_flatten(spark, lake):
    events = lk.scan_hours(spark, lake, "2024-01-01", 0, 0)
    rows = to_activity(events.drop("corrupt"), source_day="2024-01-01").collect()
    corrupt = [r.corrupt for r in events.collect()]
    got = sorted(((r.id, r.created_at, r.user_name, r.repo_id, r.repo_name, r.org_exists,
                   r.count_commits, c) for r, c in zip(rows, corrupt)), key=_key)
    assert got == sorted(EXPECTED, key=_key)


def test_reasons(spark, lake):
    lines = lk.scan_lines(spark, f"{lake}/data/2024-01-01/2024-01-01-0.json.gz")
    reasons = sorted(r.reason for r in lk.parse_lines(lines).where("corrupt").collect())
    assert reasons == ["bad_time", "bad_time", "not_json", "not_json", "not_json", "not_json"]


def test_corrupt_flag_does_not_depend_on_columns(spark, lake):
    df = lk.scan_permissive(spark, f"{lake}/data/2024-01-01/2024-01-01-0.json.gz")
    assert df.select("corrupt").where("corrupt").count() == 6
    assert df.select("id", "corrupt").where("corrupt").count() == 6


def test_payload_text_and_ids(spark, lake):
    df = lk.scan_events(spark, f"{lake}/data/2024-01-01/2024-01-01-0.json.gz")
    first = df.where("id = '1'").first()
    assert first.payload["size"] == "3"
    assert first.payload["commits"] == '[{"sha":"a1"}]'
    assert df.where("id = '7'").count() == 1            # number read as text
    assert df.where("id = '4'").first().org is not None  # {} is a present struct


def test_hours_compare_as_integers(spark, lake):
    ids = [r.lake_file for r in lk.scan_hours(spark, lake, "2024-01-01", 2, 10, with_file=True)
           .select("lake_file").distinct().collect()]
    assert sorted(ids) == ["data/2024-01-01/2024-01-01-10.json.gz",
                           "data/2024-01-01/2024-01-01-2.json.gz"]


@pytest.mark.parametrize("start,end", [(10, 2), (-1, 3), (3, 24)])
def test_bad_hour_ranges_rejected(spark, lake, start, end):
    with pytest.raises(ValueError):
        lk.scan_hours(spark, lake, "2024-01-01", start, end)


def test_missing_day_folder_fails(spark, lake):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        lk.scan_day(spark, lake, "2024-01-05")


def test_reversed_day_range_rejected():
    with pytest.raises(ValueError):
        lk.day_range("2024-01-03", "2024-01-01")


@pytest.mark.parametrize("line", ['{"id":"x"} garbage', '{"id":"a"}{"id":"b"}', '{"id":"a"},{"id":"b"}', "{'id':'q'}", '{"id":NaN}'])
def test_line_must_be_one_json_object(spark, workdir, line):
    # The broken line is made up for the test.
    path = write_hour(f"{workdir}/lake", "2024-01-01", 0, [line, '{"id":"good"}'])
    rows = lk.scan_permissive(spark, path).select("id", "corrupt").collect()
    assert sorted(map(tuple, rows), key=str) == [("good", False), (None, True)]
