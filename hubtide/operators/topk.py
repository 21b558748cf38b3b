"""Top-k with ties per group, safe for hot groups.

``rank`` is 1 plus the number of rows of the group with a strictly greater
score, and rows with rank at most ``k`` are kept.  A direct window over a
group sorts the whole group in one task, which fails when one group (a bot
account, a popular repository, or the single global group) holds a large
share of the data.  So the rank is computed in two steps:

1. rows are spread over ``buckets`` salt buckets inside each group and
   ranked there; only rows with bucket rank <= k survive;
2. the survivors (at most about ``k * buckets`` per group, plus ties) are
   ranked again per group.

A row in the true top k has fewer than k greater rows in total, hence in
its bucket, so it survives step 1, and so do all rows greater than it;
its step-2 rank is therefore exact.  A row outside the top k either fails
step 1 or still sees k greater survivors in step 2.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, groups: Sequence[str], score: str, k: int,
                    salt_of: Sequence[str], buckets: int = 64,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by descending ``score`` within ``groups`` is <= k.

    ``salt_of`` names the columns hashed to spread a group over buckets
    (the row's own identity, e.g. the repository id).
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_of]), F.lit(buckets))
    local = Window.partitionBy(*groups, "_salt").orderBy(F.col(score).desc())
    survivors = (df.withColumn("_salt", salt)
                 .withColumn("_local", F.rank().over(local))
                 .where(F.col("_local") <= k).drop("_salt", "_local"))
    final = (Window.partitionBy(*groups) if groups else Window.partitionBy()) \
        .orderBy(F.col(score).desc())
    return (survivors.withColumn(rank_col, F.rank().over(final))
            .where(F.col(rank_col) <= k))


def desc_score(*cols: Column) -> Column:
    """A struct usable as a descending score made of several columns."""
    return F.struct(*cols)
