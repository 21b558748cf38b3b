"""The command line runs the daily jobs against a small lake built here."""

from hubtide.__main__ import main
from hubtide.sources.tables import read_activity
from tests.conftest import write_hour

LINE = ('{"id":"%s","type":"PushEvent","actor":{"id":1,"login":"u"},"repo":{"id":1,'
        '"name":"o/r"},"payload":{"size":2},"public":true,"created_at":"2024-01-01T0%d:00:00Z"}')


def test_cli_load_reload_and_audit(spark, workdir):
    lake = f"{workdir}/lake"
    write_hour(lake, "2024-01-01", 1, [LINE % ("a", 1), LINE % ("b", 1)])
    write_hour(lake, "2024-01-01", 2, [LINE % ("c", 2)])
    table = f"{workdir}/activity"
    assert main(["load-day", "--lake", lake, "--table", table, "--day", "2024-01-01"]) == 0
    assert main(["reload-day", "--lake", lake, "--table", table, "--day", "2024-01-01"]) == 0
    assert read_activity(spark, table).count() == 3
    out = f"{workdir}/audit"
    assert main(["audit", "--lake", lake, "--first", "2024-01-01", "--last", "2024-01-01",
                 "--out", out]) == 0
    audit = {r.source_hour: (r.present, r.n_rows) for r in spark.read.parquet(out).collect()}
    assert audit[1] == (True, 2) and audit[2] == (True, 1) and audit[3] == (False, None)
