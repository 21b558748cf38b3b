"""Every report with DuckDB SQL returns exactly what DuckDB returns on
the same tables: the regular tables and the small table set with NULLs,
repeated rows and repeated keys."""

import pytest

from hubtide import compare
from hubtide.plans import from_tables
from hubtide.plans import sql as refsql

NAMES = refsql.names()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    root = f"{data_root}/{request.param}" if request.param != "odd" else \
        f"{data_root.rstrip('/')}/odd"
    return root, compare.duckdb_connection(root)


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sql(spark, tables, name):
    root, con = tables
    df = getattr(from_tables, name)(spark, root)
    only_spark, only_sql, s_cols, d_cols = compare.diff(df, con, refsql.load(name))
    assert s_cols == d_cols
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
