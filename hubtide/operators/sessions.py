"""Gap-based sessions per key, without sorting a whole key in one task.

A session starts at a key's first event and wherever the gap to the
previous event exceeds ``gap_seconds``.  Rows are cut into fixed time
chunks; gaps are found inside each (key, chunk) with a window, and the
boundary between consecutive chunks of a key is decided from per-chunk
first/last times (one small row per chunk).  Session numbers are then a
prefix sum of session starts over chunks plus a running count inside the
chunk, so even a key holding a large share of all rows is processed by
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubtide.session import materialize


def assign_sessions(df: DataFrame, key: str, ts: str, gap_seconds: int,
                    tiebreak: str, chunk_seconds: int = 3600) -> DataFrame:
    """Add ``session_no`` (1-based, in time order per key)."""
    secs = F.unix_micros(F.col(ts))
    chunked = df.withColumn("_chunk", F.floor(F.unix_seconds(F.col(ts)) / chunk_seconds))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(ts, tiebreak)
    gap_us = gap_seconds * 1_000_000
    prev = F.lag(secs).over(in_chunk)
    running = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    inner = F.when(prev.isNotNull() & (secs - prev > gap_us), 1).otherwise(0)
    # Both branches below (per-chunk summary and per-row numbering) read
    # the windowed rows, so they are computed once.
    flagged = materialize(chunked.withColumn("_inner_start", inner)
                          .withColumn("_inner_so_far", F.sum(inner).over(running)))
    summary = flagged.groupBy(key, "_chunk").agg(
        F.min(secs).alias("_first"), F.max(secs).alias("_last"),
        F.sum("_inner_start").alias("_inner"))
    over_chunks = Window.partitionBy(key).orderBy("_chunk")
    prev_last = F.lag("_last").over(over_chunks)
    summary = summary.withColumn(
        "_opens", F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap_us), 1)
        .otherwise(0))
    summary = summary.withColumn(
        "_before", F.coalesce(F.sum(F.col("_opens") + F.col("_inner")).over(
            over_chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = flagged.join(summary.select(key, "_chunk", "_opens", "_before"),
                       [key, "_chunk"])
    return joined.withColumn(
        "session_no",
        (F.col("_before") + F.col("_opens") + F.col("_inner_so_far")).cast("int")
    ).drop("_chunk", "_inner_start", "_inner_so_far", "_opens", "_before")
