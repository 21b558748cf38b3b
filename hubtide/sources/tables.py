"""Readers for stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubtide.schema import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_activity(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read the partitioned activity table with its declared types.

    ``fmt`` is the storage format of its files and ``options`` that format's
    read options.
    The schema is given, so partition values are read as dates and the NULL
    ``event_date`` partition comes back as NULL; columns are returned in the
    table's documented order.
    """
    return (spark.read.schema(ACTIVITY_SCHEMA).format(fmt).options(**options).load(path)
            .select(*ACTIVITY_COLUMNS))
