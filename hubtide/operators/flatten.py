"""Turning nested events into flat activity rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubtide.functions.columns import (count_commits, org_exists, payload_map,
                                       repo_id, repo_name, user_name)
from hubtide.functions.time import utc_date
from hubtide.schema import ACTIVITY_COLUMNS, FLAT_COLUMNS

NESTED = ["actor", "repo", "payload", "org"]


def drop_nested(df: DataFrame) -> DataFrame:
    """Remove the nested actor, repo, payload and org columns."""
    return df.drop(*NESTED)


def flat_columns():
    """The nine activity columns as expressions over a nested event."""
    return [F.col("id"), F.col("type"), F.col("public"), F.col("created_at"),
            user_name().alias("user_name"), repo_id().alias("repo_id"),
            repo_name().alias("repo_name"), org_exists().alias("org_exists"),
            count_commits().alias("count_commits")]


def flatten_events(df: DataFrame, keep=()) -> DataFrame:
    """Nested events to the nine flat activity columns, in one projection.

    Drops no rows and works on batch and streaming frames alike.  Columns
    named in ``keep`` are carried through after the flat ones.
    """
    return df.select(*flat_columns(), *keep)


def to_activity(df: DataFrame, source_day=None, keep=()) -> DataFrame:
    """Flat activity rows with ``event_date`` (UTC date of created_at) and
    ``source_day`` (the lake day; a column already in ``df`` when None).
    Columns named in ``keep`` follow the activity columns."""
    day = F.col("source_day") if source_day is None else F.lit(source_day).cast("date")
    return df.select(*flat_columns(),
                     utc_date("created_at").alias("event_date"),
                     day.alias("source_day"), *keep).select(*ACTIVITY_COLUMNS, *keep)


def events_from_table(df: DataFrame) -> DataFrame:
    """Stored events (payload as JSON text) in the parsed event shape, with
    the payload as a string-to-text map."""
    return df.withColumn("payload", payload_map("payload"))


__all__ = ["drop_nested", "flatten_events", "to_activity", "events_from_table",
           "FLAT_COLUMNS"]
