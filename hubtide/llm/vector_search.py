"""Exact search for the vectors with the highest inner products.

A uniform threshold in three phases.  Each vector's components form a few
groups, and each part of the table has, for each query and group, a list of
partial scores.  First the parts send the heads of their lists, resolved to
full scores: the k-th best over all parts is a safe cutoff.  Then only entries
at or above an equal share of the cutoff in some list can belong to a better
score; these are collected and resolved exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubtide.session import scratch_path

_LISTS = 2


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vector) with components floor(``scale`` * x), x as a double.

    Leaves out vectors that are NULL, empty or hold NULL or non-finite components.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.filter((F.size("embedding") > 0) & finite).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def _packed(table: DataFrame, rows: int) -> DataFrame:
    """``table`` in blocks of up to ``rows`` vectors, stored in the shared folder: block, ids, vectors (64-bit numbers)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            whole = pa.Table.from_batches(waiting).combine_chunks()
            waiting.clear()
            ids, values = (np.asarray(c, np.int64).tobytes() for c in (whole[0], whole[1].combine_chunks().flatten()))
            return pa.RecordBatch.from_arrays([pa.array([ids], pa.binary()), pa.array([values], pa.binary())], ["ids", "vectors"])

        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                if waiting and sum(w.num_rows for w in waiting) + part.num_rows > rows:
                    yield block()
                waiting.append(part)
        if waiting:
            yield block()

    path = scratch_path(table.sparkSession, "vectors")
    (table.select("vec_id", "vector").mapInArrow(pack, "ids binary, vectors binary")
     .select(F.monotonically_increasing_id().alias("block"), "ids", "vectors").write.parquet(path))
    return table.sparkSession.read.parquet(path)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products as integers; doubles are exact, and faster, below 2**53."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2**53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def _heads(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each row, one more for the query itself."""
    most = min(k + 1, scores.shape[1])
    return np.argpartition(scores, scores.shape[1] - most, axis=1)[:, -most:]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        keep = np.flatnonzero(scores >= edge)
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((ids[keep], -scores[keep]))][:k]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, block: int = 1024, rows: int = 4096) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    Both tables have vec_id and vector, integers (see :func:`quantised`).
    Components that a shorter vector lacks count as zero.  Returns query_id, rank (from 1), vec_id and score,
    ties to smaller vec_id; fewer than ``k`` rows where there are fewer other
    vectors.  Rows that share the query's id are left out.  A repeated query gets one set of rows.

    Both tables are stored in blocks, and the executors compare each block of ``block``
    queries with each of ``rows`` vectors; neither passes through Spark's driver.
    """
    vectors, queries = (t.select("vec_id", "vector") for t in (vectors, queries))
    sizes = vectors.union(queries).agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if sizes[0] != sizes[1]:
        filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(sizes[1]) - F.size("vector")))
        vectors, queries = (t.withColumn("vector", filled) for t in (vectors, queries))
    asked = _packed(queries.dropDuplicates(["vec_id"]), block)
    others = _packed(vectors, rows).select(F.col("ids").alias("other_ids"), F.col("vectors").alias("others"))
    least = np.iinfo(np.int64).min

    def lists(batch: pa.RecordBatch) -> Iterator[tuple]:
        """Block, query ids, other ids, a matrix of partial scores for each group of components, and what else the row has."""
        for number, ids, values, other_ids, other_values, *more in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            ids, other_ids = np.frombuffer(ids, np.int64), np.frombuffer(other_ids, np.int64)
            values, other_values = (np.frombuffer(v, np.int64).reshape(len(i), -1) for v, i in ((values, ids), (other_values, other_ids)))
            groups = np.array_split(np.arange(values.shape[1]), _LISTS)
            yield number, ids, other_ids, [_products(values[:, g], other_values[:, g]) for g in groups], *more

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, ids, other_ids, partial in lists(batch):
                top = np.sort(np.concatenate([_heads(p, k) for p in partial], axis=1), axis=1)
                score = sum(np.take_along_axis(p, top, axis=1) for p in partial)
                again = np.zeros(top.shape, bool)
                again[:, 1:] = top[:, 1:] == top[:, :-1]
                score[again | (other_ids[top] == ids[:, None])] = least
                score = np.concatenate([score, np.full((len(ids), k), least)], axis=1)
                best = np.sort(score, axis=1)[:, -k:]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number)), pa.array(np.arange(len(ids))), pa.array(list(best))],
                                                 ["block", "place", "scores"])

    best = Window.partitionBy("block", "place").orderBy(F.desc("score"))
    cutoffs = (asked.crossJoin(others).mapInArrow(heads, "block long, place long, scores array<long>")
               .select("block", "place", F.explode("scores").alias("score"))
               .withColumn("n", F.row_number().over(best)).where(F.col("n") == k)
               .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "score")))["score"].alias("cutoffs")))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids, other_ids, partial, cutoff in lists(batch):
                cutoff = np.array(cutoff)
                share = np.where(cutoff == least, least, -(-cutoff // _LISTS))[:, None]
                query, vector = np.nonzero(np.logical_or.reduce([p >= share for p in partial]))
                score = sum(p[query, vector] for p in partial)
                good = (score >= cutoff[query]) & (other_ids[vector] != ids[query])
                query, vector, score = query[good], vector[good], score[good]
                starts = np.searchsorted(query, np.arange(len(ids) + 1))
                kept = [s + _best(score[s:e], other_ids[vector[s:e]], k) for s, e in zip(starts[:-1], starts[1:], strict=True) if e > s]
                kept = np.concatenate(kept) if kept else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ids[query[kept]]), pa.array(other_ids[vector[kept]]), pa.array(score[kept])],
                                                 ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    compared = asked.join(cutoffs, "block").crossJoin(others).select("block", "ids", "vectors", "other_ids", "others", "cutoffs")
    return (compared.mapInArrow(entries, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
