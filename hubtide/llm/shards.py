"""Uniform shuffle of a table into shards of exact size.

How many rows of input partition p go to shard s is drawn first, from the
distribution that a uniform shuffle gives these counts (a multivariate
hypergeometric one).  Each partition then permutes its own rows and deals them
out by its row of that matrix, and each shard permutes what it got.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubtide.session import scratch_path


def _uniform(seed: int, *parts: str) -> str:
    return f"((shiftrightunsigned(xxhash64({seed}L, {', '.join(parts)}), 11) + 0.5D) / 9007199254740992D)"


def _hypergeometric(total: str, marked: str, drawn: str, uniform: str) -> str:
    """SQL for the number of marked rows among ``drawn`` of ``total`` rows.

    Inverts the distribution from its mode outwards.  Probabilities relative
    to the mode follow from their ratios; beyond 12 standard deviations they
    are below the precision of a double.
    """
    ratio_up = "greatest(0D, (p.k - {k}) * (p.d - {k}) / (({k} + 1D) * (p.n - p.k - p.d + {k} + 1D)))"
    ratio_down = "greatest(0D, {k} * (p.n - p.k - p.d + {k}) / ((p.k - {k} + 1D) * (p.d - {k} + 1D)))"
    up, down = ratio_up.format(k="(p.mode + j - 1)"), ratio_down.format(k="(p.mode - j + 1)")
    steps = "sequence(1L, p.width)"
    mass = (f"aggregate({steps}, named_struct('u', 1D, 'd', 1D, 's', 1D), (a, j) -> transform(array(named_struct("
            f"'u', a.u * {up}, 'd', a.d * {down})), x -> named_struct('u', x.u, 'd', x.d, 's', a.s + x.u + x.d))[0], a -> a.s)")
    walk = (f"aggregate({steps}, named_struct('u', 1D, 'd', 1D, 'r', {uniform} * {mass} - 1D, 'k', p.mode), (a, j) -> "
            f"transform(array(named_struct('u', a.u * {up}, 'd', a.d * {down})), x -> named_struct('u', x.u, 'd', x.d, "
            "'r', a.r - x.u - x.d, 'k', if(a.r <= 0D, a.k, if(a.r <= x.u, p.mode + j, if(a.r <= x.u + x.d, p.mode - j, a.k)))))[0], a -> a.k)")
    setting = (f"transform(array(named_struct('n', {total}, 'k', {marked}, 'd', {drawn})), q -> named_struct('n', q.n, 'k', q.k, 'd', q.d, "
               "'mode', cast(floor((q.d + 1D) * (q.k + 1D) / (q.n + 2D)) as bigint), "
               "'width', cast(ceil(12D * sqrt(greatest(1D, q.d * (q.k / greatest(1D, q.n)) * (1D - q.k / greatest(1D, q.n)))) + 12D) as bigint)))")
    return f"transform({setting}, p -> {walk})[0]"


def communication_matrix(sizes: DataFrame, bins: Column, seed: int) -> DataFrame:
    """Draw how many rows of each input partition go to each bin.

    ``sizes`` is one row with ``parts``, an array of (pid, n), and ``bins`` an
    array of the bins' exact sizes, with the same sum.  Halving the partitions
    again and again, each half draws its share of every bin.  Returns (pid,
    dealt), where dealt holds a count for each bin.
    """
    nodes = sizes.select("parts", bins.alias("dealt"), F.lit(1).cast("long").alias("node"))
    halvings = max(0, (sizes.select(F.size("parts")).first()[0] - 1).bit_length())
    draw = _hypergeometric("a.rest", "x", "a.need", _uniform(seed, "node", "size(a.out)"))
    for level in range(halvings):
        halves = nodes.withColumn("half", F.expr("(size(parts) + 1) div 2")).withColumns({
            "low": F.expr("slice(parts, 1, half)"), "high": F.expr("slice(parts, half + 1, size(parts))")})
        taken = halves.withColumn("taken", F.expr(f"""aggregate(dealt,
            named_struct('rest', aggregate(dealt, 0L, (s, x) -> s + x),
                         'need', aggregate(low, 0L, (s, x) -> s + x.n), 'out', cast(array() as array<bigint>)),
            (a, x) -> transform(array({draw}), k -> named_struct(
                'rest', a.rest - x, 'need', a.need - k, 'out', concat(a.out, array(k))))[0],
            a -> a.out)"""))
        nodes = taken.selectExpr("""inline(filter(array(
            named_struct('parts', low, 'dealt', taken, 'node', node * 2),
            named_struct('parts', high, 'dealt', zip_with(dealt, taken, (x, y) -> x - y), 'node', node * 2 + 1)),
            h -> size(h.parts) > 0))""")
        if level == 6:
            nodes = nodes.repartition("node")
    return nodes.selectExpr("parts[0].pid as pid", "dealt")


def _staged(spark: SparkSession, table: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(spark, purpose)
    table.write.parquet(path)
    return spark.read.parquet(path)


def shuffle_into_shards(table: DataFrame, shards: int, seed: int = 0, block_rows: int = 2_000_000) -> DataFrame:
    """Put each row into a uniformly random place of shards 0 to ``shards`` - 1.

    Shard sizes differ by one row at most.  Adds ``shard`` and ``slot``, the
    row's place in its shard, gapless from 0; columns of these names are
    replaced.  A shard is dealt in blocks of at most ``block_rows`` rows, so
    one task never holds a whole large shard.  Repeated rows each keep their
    own place; with fewer rows than shards some shards stay empty.

    ``table`` is read twice and must have the same partitions both times, as
    tables in storage have.  A partition with more rows than before raises an
    error.
    """
    spark = table.sparkSession
    table = table.drop("shard", "slot")
    counts = _staged(spark, table.groupBy(F.spark_partition_id().alias("pid")).agg(F.count("*").alias("n")), "partition-sizes")
    rows = counts.agg(F.sum("n")).first()[0] or 0
    if not rows:
        return table.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).limit(0)
    blocks = -(-rows // (shards * block_rows))
    # Sizes: shard s gets one of the rows left over while s is below their number, and so do its blocks.
    shard_rows = f"({rows}L div {shards} + if(b div {blocks} < {rows}L % {shards}, 1L, 0L))"
    bin_sizes = f"transform(sequence(0, {shards * blocks - 1}), b -> {shard_rows} div {blocks} + if(b % {blocks} < {shard_rows} % {blocks}, 1L, 0L))"
    sizes = counts.agg(F.sort_array(F.collect_list(F.struct("pid", "n"))).alias("parts"))
    matrix = _staged(spark, communication_matrix(sizes, F.expr(bin_sizes), seed), "shard-matrix")

    running = "aggregate({x}, cast(array() as array<bigint>), (a, n) -> concat(a, array(coalesce(element_at(a, -1), 0L) + n)))"
    ends = (matrix.withColumn("ends", F.expr(running.format(x="dealt").replace("element_at(a, -1)", "try_element_at(a, -1)")))
            .selectExpr("pid as _pid", "ends", f"transform(sequence(1, {shards}), s -> ends[s * {blocks} - 1]) as shard_ends"))

    content = [c for c, kind in table.dtypes if "map<" not in kind and "variant" not in kind]
    # The row stays apart from the columns added on the way, whatever its own are called.
    content = [F.col("row")[c] for c in content]
    permuted = (table.select(F.struct(*table.columns).alias("row"))
                .withColumn("_order", F.xxhash64(F.lit(seed), *content)).sortWithinPartitions("_order", F.xxhash64(F.lit(seed + 1), *content))
                .withColumns({"_pid": F.spark_partition_id(),
                              "_place": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}))
    dealt = (permuted.join(ends, "_pid", "left")
             .withColumn("shard", F.expr("size(filter(shard_ends, e -> e <= _place))"))
             .withColumn("_bin", F.expr(f"""if(shard < {shards}, shard * {blocks}
                 + size(filter(slice(ends, shard * {blocks} + 1, {blocks}), e -> e <= _place)),
                 raise_error('a partition changed while it was dealt out'))""").cast("int")))
    within = Window.partitionBy("_bin").orderBy(F.xxhash64(F.lit(seed + 2), "_order", "_pid", "_place"), "_pid", "_place")
    shard_size = f"({rows}L div {shards} + if(shard < {rows}L % {shards}, 1L, 0L))"
    start = F.expr(f"(_bin % {blocks}) * ({shard_size} div {blocks}) + least(_bin % {blocks}, {shard_size} % {blocks})")
    return (dealt.withColumn("slot", start + F.row_number().over(within) - 1)
            .select("row.*", "shard", F.col("slot").cast("long").alias("slot")))
