"""Exact-size, reproducible stratified sampling.

Each stratum of ``n`` ids gets exactly ``ceil(fraction * n)`` ids.  Every
id gets a seeded 64-bit hash; the sample is the ids with the smallest
hashes in their stratum, which is a uniform random choice for a good hash.
Finding the cut-off hash never sorts a stratum in one task: hashes are
first counted in 65,536 buckets per stratum, a prefix sum over buckets
finds the bucket holding the cut-off, and only that bucket is ranked
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_SHIFT = 47  # 63-bit non-negative hash >> 47 gives 65,536 buckets


def stratified_sample(df: DataFrame, stratum: str, id_col: str,
                      fraction: float, seed: int) -> DataFrame:
    """Rows of ``df`` (one per id) forming the stratified sample."""
    h = F.xxhash64(F.lit(seed), F.col(id_col)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    hashed = df.withColumn("_h", h).withColumn("_b", F.shiftright("_h", _BUCKET_SHIFT))
    per_bucket = hashed.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(stratum).orderBy("_b")
    per_bucket = (per_bucket
                  .withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                  .withColumn("_total", F.sum("_n").over(Window.partitionBy(stratum))))
    per_bucket = per_bucket.withColumn("_want", F.ceil(F.col("_total") * F.lit(fraction)))
    cut = (per_bucket.where((F.col("_cum") >= F.col("_want")) & (F.col("_cum") - F.col("_n") < F.col("_want")))
           .select(stratum, F.col("_b").alias("_cut_b"),
                   (F.col("_want") - (F.col("_cum") - F.col("_n"))).alias("_take")))
    joined = hashed.join(cut, hashed[stratum].eqNullSafe(cut[stratum]), "inner") \
        .drop(cut[stratum])
    below = joined.where(F.col("_b") < F.col("_cut_b"))
    edge = joined.where(F.col("_b") == F.col("_cut_b"))
    edge = (edge.withColumn("_r", F.row_number().over(
        Window.partitionBy(stratum).orderBy("_h", id_col)))
            .where(F.col("_r") <= F.col("_take")).drop("_r"))
    return below.unionByName(edge).drop("_h", "_b", "_cut_b", "_take")
