"""Deduplication building blocks.

``first_by_order`` keeps, per key, the row that is smallest under an
ordering, using ``min`` over a struct.  That is an ordinary aggregate with a
map-side partial step, so an id delivered many times (or a hot key) is
reduced inside each input partition before anything is shuffled, and no
group is ever sorted or collected in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubtide.functions.lake import source_day_of, source_hour_of


def nulls_last(cols: Sequence[str]) -> list[Column]:
    """Sort-key fields that order each column ascending with NULL last."""
    out = []
    for c in cols:
        out.append(F.col(c).isNull().alias(f"_n_{c}"))
        out.append(F.col(c).alias(f"_v_{c}"))
    return out


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    ``order`` is a list of sort-key expressions compared left to right;
    all of ``df``'s columns are returned, plus ``extra`` aggregates.
    """
    payload_cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*payload_cols).alias("_row"))
    aggs = [F.min(packed).alias("_best")]
    for name, agg in (extra or {}).items():
        aggs.append(agg.alias(name))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in payload_cols],
                      *list((extra or {}).keys()))


def file_order_keys(file_col: str = "lake_file") -> list[Column]:
    """Sort keys for 'earliest lake file by day then hour as integers'."""
    return [source_day_of(F.col(file_col)), source_hour_of(F.col(file_col)),
            F.col(file_col)]


def first_delivery(df: DataFrame, row_cols: Sequence[str], key: str = "id",
                   file_col: str = "lake_file", copies: bool = False) -> DataFrame:
    """One delivery per non-NULL ``key``: the copy from the earliest lake
    file (day, then hour as an integer); among copies in that file the one
    with the smallest ``row_cols`` tuple, NULL last.  With ``copies`` the
    number of input rows per key is added."""
    order = file_order_keys(file_col) + [
        c for pair in zip([F.col(c).isNull() for c in row_cols],
                          [F.col(c) for c in row_cols]) for c in pair]
    extra = {"copies": F.count(F.lit(1))} if copies else None
    return first_by_order(df.where(F.col(key).isNotNull()), [key], order, extra)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct full row (NULLs equal to NULLs)."""
    return df.distinct()
