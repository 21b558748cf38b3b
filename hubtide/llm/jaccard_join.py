"""Exact similarity join of documents on word shingles.

Jaccard distance is a metric, so distances to pivots bound distances between
documents.  Nearly all pairs of documents lie at distance 1, though, where
whole documents are useless as first pivots.  The first pivots are therefore
parts: a hash cuts every shingle set into more parts than a linked pair can
have differing shingles, and since the parts' differences add up, a linked
pair agrees in some part.  Documents that share a part form its region.  Inside, a
document becomes the pivot, and the triangle inequality tells which members
can still be linked past it; they join again without it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubtide.llm.text_blocks import blocks, mix, owners, shingles
from hubtide.session import DROP_SHUFFLES, conf_override, materialize, remove_own_path, scratch_path


def differing(smaller: int, percent: int) -> int:
    """Most shingles that only one of two linked sets has, if the smaller set has ``smaller``."""
    union = 100 * smaller // percent
    return (100 - percent) * union // 100


@cache
def _bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bands of set sizes: first size, largest size of a partner, differing shingles and parts."""
    first, rows = 1, []
    while first < 1 << 40:
        last = max(first, first * 7 // 5 - 1)
        most = differing(last, percent)
        parts = most + 1
        # So many parts that more than ``most`` of them hold shingles, bar rare cases.
        while parts < 4 * most + 4:
            empty = math.exp(-first / parts)
            if parts * (1 - empty) - 4 * math.sqrt(parts * empty * (1 - empty)) > most:
                break
            parts += 1 + parts // 50
        rows.append((first, 100 * last // percent, most, parts))
        first = last + 1
    return tuple(np.array(c, np.int64) for c in zip(*rows, strict=True))


def _by_text(batch: pa.RecordBatch, column: int, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, end row, shingles, bounds, set ids) of blocks of a batch; equal sets have equal ids."""
    for first, end, data, offsets in blocks(batch.column(column)):
        found, bounds = shingles(data, offsets, size)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found ^ np.uint64(0x5851F42D4C957F2D)))])
        count = np.diff(bounds).astype(np.uint64)
        yield first, end, found, bounds, mix(sums[bounds[1:]] - sums[bounds[:-1]] + mix(count)).astype(np.int64)


def document_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, digest, n_shingles, node) of every document; node identifies its shingle set in 64 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, _, bounds, node in _by_text(batch, 2, size):
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[first:end] for c in (0, 1)), pa.array(np.diff(bounds)), pa.array(node)],
                                                 ["doc_id", "digest", "n_shingles", "node"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text")
            .mapInArrow(run, "doc_id long, digest long, n_shingles long, node long"))


def region_members(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(region, node): the regions, one for each part, that every shingle set belongs to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, partner, most, parts = _bands(percent)
        for batch in batches:
            for _, _, found, bounds, node in _by_text(batch, 0, size):
                count = np.diff(bounds)
                text = owners(bounds)
                own = np.searchsorted(firsts, count, "right") - 1
                # A set joins the band of its size, and all below in which it may have a partner.
                for lower in range(len(firsts)):
                    band = np.maximum(own - lower, 0)
                    takes = (count > 0) & (own >= lower) & (count <= partner[band])
                    if not takes.any():
                        break
                    takes &= most[band] > 0
                    n = np.where(takes, parts[band], 0)
                    start = np.cumsum(n) - n
                    use = takes[text]
                    who, value = text[use], found[use]
                    cell = start[who] + (mix(value + np.uint64(77)) % n[who].astype(np.uint64)).astype(np.int64)
                    total = int(n.sum())
                    sums = np.zeros(total, np.uint64)
                    np.add.at(sums, cell, value)
                    filled = np.bincount(cell, minlength=total) > 0
                    holder = np.repeat(np.arange(len(n)), n)
                    scarce = np.bincount(holder[filled], minlength=len(n)) <= most[band]
                    keep = filled | scarce[holder]
                    place = np.arange(total) - start[holder]
                    region = mix(sums + mix((band[holder] << 40 | place).astype(np.uint64)))
                    yield pa.RecordBatch.from_arrays([pa.array(region[keep].astype(np.int64)), pa.array(node[holder[keep]])], ["region", "node"])

    return docs.select("text").mapInArrow(run, "region long, node long")


def shared_regions(members: DataFrame) -> DataFrame:
    """Distinct (region, node) rows of the regions that hold more than one node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in order.  The last one waits for its successor, so no region has to fit in memory.
        region, node, before = np.zeros(0, np.int64), np.zeros(0, np.int64), False
        for batch in batches:
            region, node = (np.concatenate([kept, batch.column(i).to_numpy()]) for i, kept in enumerate((region, node)))
            new = np.append(True, (region[1:] != region[:-1]) | (node[1:] != node[:-1]))
            region, node = region[new], node[new]
            same = region[1:] == region[:-1]
            shared = np.append(before, same)
            before = bool(shared[-1])
            shared[:-1] |= same
            keep = np.flatnonzero(shared[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(region[keep]), pa.array(node[keep])], ["region", "node"])
            region, node = region[-1:], node[-1:]
        if before:
            yield pa.RecordBatch.from_arrays([pa.array(region), pa.array(node)], ["region", "node"])

    return members.repartition("region").sortWithinPartitions("region", "node").mapInArrow(run, "region long, node long")


def _compared(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                sides = []
                for column in (2, 3):
                    pair, value = [], []
                    for first, _, data, offsets in blocks(batch.column(column)):
                        found, bounds = shingles(data, offsets, size)
                        pair.append(owners(bounds) + first)
                        value.append(found)
                    sides.append((np.concatenate(pair), np.concatenate(value)))
                pair, value = (np.concatenate(c) for c in zip(*sides, strict=True))
                key = np.sort(pair.astype(np.uint64) << np.uint64(52) | value)
                twice = key[1:][key[1:] == key[:-1]] >> np.uint64(52)
                common = np.bincount(twice.astype(np.int64), minlength=batch.num_rows)
                union = np.bincount(pair, minlength=batch.num_rows) - common
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(common), pa.array(union)], ["node", "pivot", "common", "total"])
    return run


def distinct_regions(regions: DataFrame) -> DataFrame:
    """One region of all that hold the same nodes: near copies share most of their parts."""
    nodes = F.struct(F.count("*"), F.min("node"), F.max("node"), F.expr("bit_xor(xxhash64(node))"))
    one = regions.groupBy("region").agg(nodes.alias("nodes")).groupBy("nodes").agg(F.min("region").alias("region"))
    return regions.join(one.select("region"), "region", "left_semi")


def _stored(table: DataFrame, purpose: str, folder: str | None = None) -> DataFrame:
    """Store a table, below ``folder`` if given, without leaving shuffle files behind."""
    path = f"{folder}/{purpose}" if folder else scratch_path(table.sparkSession, purpose)
    with conf_override(table.sparkSession, DROP_SHUFFLES, "true"):
        table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


#: Cells of a set's fine profile; the coarse one sums up 16 of them each.
_CELLS = 1024


def _profiled(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(node, n, profile, text): profile counts the set's shingles in 64 hash buckets, then in 1024 up to 255."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, found, bounds, node in _by_text(batch, 0, size):
                cell = owners(bounds) * _CELLS + (mix(found + np.uint64(5)) >> np.uint64(54)).astype(np.int64)
                fine = np.bincount(cell, minlength=_CELLS * len(node)).reshape(-1, _CELLS)
                coarse = fine.reshape(-1, 64, _CELLS // 64).sum(axis=2).astype(np.int32)
                profile = np.hstack([coarse.view(np.uint8), np.minimum(fine, 255).astype(np.uint8)])
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(np.diff(bounds)), pa.array([c.tobytes() for c in profile], pa.binary()),
                                                  batch.column(0)[first:end]], ["node", "n", "profile", "text"])
    return run


def _joining_pairs(root: np.ndarray, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that connect two groups when taken in order; ``root`` is updated in place."""
    kept = []
    while True:
        apart = root[one] != root[other]
        one, other = one[apart], other[apart]
        if not len(one):
            break
        kept.append((one[0], other[0]))
        root[root == root[other[0]]] = root[one[0]]
    pairs = np.array(kept, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _close_pairs(percent: int, joining: bool, rows: int = 128) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of one region, not yet connected, whose profiles allow a link.

    The differences of two profiles add up to no more than the sets' own, so
    no linked pair is lost.  Batches hold (region, node, root, profile) in
    order of the region; only close pairs leave the task.  With ``joining``,
    these are just enough pairs to connect all that the others would connect:
    fewer than there are members.
    """
    def settle(members: pa.Table) -> Iterator[pa.RecordBatch]:
        region, node = (members.column(c).to_numpy() for c in range(2))
        root = np.unique(members.column(2).to_numpy(), return_inverse=True)[1]
        profile = np.frombuffer(b"".join(members.column(3).to_pylist()), np.uint8).reshape(-1, 256 + _CELLS)
        coarse, fine = profile[:, :256].copy().view(np.int32), profile[:, 256:]
        total = coarse.sum(axis=1)
        ends = np.searchsorted(region, region, "right")
        for at in range(0, len(node), rows):
            mine = slice(at, min(at + rows, len(node)))
            others = slice(at + 1, int(ends[mine].max()))
            # Two sets link exactly if they differ in at most this many shingles.
            allowed = (total[mine, None] + total[None, others]) * (100 - percent) // (100 + percent)
            one, other = np.nonzero((region[mine, None] == region[None, others]) & (root[mine, None] != root[None, others])
                                    & (np.arange(mine.start, mine.stop)[:, None] < np.arange(others.start, others.stop))
                                    & (np.abs(total[mine, None] - total[None, others]) <= allowed))
            most = allowed[one, other]
            one, other = one + mine.start, other + others.start
            for k in range(0, len(one), 1 << 13):
                i, j, limit = (c[k:k + (1 << 13)] for c in (one, other, most))
                for counts in (coarse, fine):
                    near = np.abs(counts[i].astype(np.int32) - counts[j]).sum(axis=1) <= limit
                    i, j, limit = i[near], j[near], limit[near]
                if joining:
                    i, j = _joining_pairs(root, i, j)
                pair = np.stack([node[i], node[j]])
                yield pa.RecordBatch.from_arrays([pa.array(pair.max(axis=0)), pa.array(pair.min(axis=0))], ["node", "pivot"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            kept = table if kept is None else pa.concat_tables([kept, table])
            region = kept.column(0).to_numpy()
            whole = int(np.searchsorted(region, region[-1])) if len(region) else 0
            if whole:  # the last region may go on in the next batch
                yield from settle(kept.slice(0, whole))
                kept = kept.slice(whole)
        if kept is not None and kept.num_rows:
            yield from settle(kept)
    return run


def linked_sets(docs: DataFrame, size: int, percent: int, pivot_rounds: int = 2, folder: str | None = None) -> DataFrame:
    """(node, pivot) links that connect every two sets with 100 * common >= ``percent`` * union.

    Not every linked pair is listed: pairs that hang together through others
    are left out, so a group of n similar documents gives about n links.
    After ``pivot_rounds`` pivots a region's members mostly hang together;
    only pairs that do not are then compared by profile, and close ones by text.
    The tables that the links are read from lie in ``folder``, by default a new one.
    """
    folder = folder or scratch_path(docs.sparkSession, "links")
    regions = _stored(shared_regions(region_members(docs, size, percent)), "shared-regions", folder)
    regions = _stored(distinct_regions(regions), "regions", folder)
    needed = _stored(regions.select("node").distinct(), "region-nodes", folder)
    sets = _stored(docs.select("text").mapInArrow(_profiled(size), "node long, n long, profile binary, text string")
                   .join(needed, "node", "left_semi").groupBy("node")
                   .agg(F.first("profile").alias("profile"), F.first("text").alias("text")), "region-sets", folder)

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        other = sets.select(F.col("node").alias("pivot"), F.col("text").alias("pivot_text"))
        texts = (pairs.join(sets.select("node", "text"), "node").join(other, "pivot").select("node", "pivot", "text", "pivot_text"))
        with conf_override(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", "500"):  # rows hold two texts
            return _stored(texts.mapInArrow(_compared(size), "node long, pivot long, common long, total long"), f"distances-{name}", folder)

    far = (F.col("total") - F.col("common")) / F.col("total")
    linked = 100 * F.col("common") >= percent * F.col("total")
    links = None
    regions = regions.withColumn("beyond", F.lit(False))
    for k in range(pivot_rounds):
        # The next pivot comes from the members that the last one did not link.
        pivots = regions.groupBy("region").agg(F.min(F.struct(~F.col("beyond"), "node")).getField("node").alias("pivot"))
        pairs = regions.select("region", "node").join(pivots, "region").filter("node <> pivot")
        distances = compared(pairs.select("node", "pivot").distinct(), f"pivots-{k}")
        found = distances.filter(linked).select("node", "pivot")
        links = found if links is None else links.union(found)
        known = pairs.join(distances.select("node", "pivot", far.alias("distance"), (~linked).alias("beyond")), ["node", "pivot"])
        # A pair not linked through the pivot has a member beyond it; the other's distance differs by the radius at most.
        nearest = known.filter("beyond").groupBy("region").agg(F.min("distance").alias("nearest"))
        regions = _stored(known.join(nearest, "region")
                          .filter(F.col("distance") >= F.col("nearest") - (1 - percent / 100) - 1e-9)
                          .select("region", "node", "beyond"), f"regions-{k}", folder)
    regions = _stored(distinct_regions(regions.select("region", "node")), "regions-left", folder)
    for joining in (True, False):
        # First one pair for each two groups that may hang together, then all that these left apart.
        groups = regions.join(components(links), "node", "left").select("region", "node", F.coalesce("root", "node").alias("root"))
        apart = groups.groupBy("region").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("region")
        regions = _stored(groups.join(apart, "region"), f"region-groups-{joining}", folder)
        rest = (regions.join(sets.select("node", "profile"), "node").select("region", "node", "root", "profile")
                .repartition("region").sortWithinPartitions("region")
                .mapInArrow(_close_pairs(percent, joining), "node long, pivot long").distinct())
        links = links.union(compared(rest, f"rest-{joining}").filter(linked).select("node", "pivot"))
        regions = regions.drop("root")
    return links


def components(links: DataFrame) -> DataFrame:
    """(node, root) of all nodes in ``links`` (node, pivot): root is the smallest node within reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest.  Rounds grow with the
    logarithm of the longest chain.
    """
    edges = materialize(links.select(F.greatest("node", "pivot").alias("node"), F.least("node", "pivot").alias("root")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = (both.join(least, "node").filter("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        large = materialize(large)
        small = large.groupBy("node").agg(F.min("root").alias("least"))
        edges = materialize(large.join(small, "node").filter("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
                            .union(small.select("node", F.col("least").alias("root"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are linked, directly or through others.

    Words are runs without white space, A-Z lower-cased; a set holds the
    distinct ``size``-word shingles of the whole text, or its whole sequence if
    that is shorter.  Two documents link when 100 times their common shingles
    are at least ``percent`` times their union.  Returns doc_id, n_shingles,
    component_id, the smallest doc_id of the group, and digest, a hash that
    tells texts with the same id apart, for each row of ``docs``.
    NULL, empty and blank texts link with nothing, not even each other.
    Repeated rows stay; a NULL doc_id counts as no id, and its group takes the
    smallest other one.
    """
    sets = _stored(document_sets(docs, size), "sets")
    folder = scratch_path(docs.sparkSession, "links")
    with conf_override(docs.sparkSession, DROP_SHUFFLES, "true"):
        roots = components(linked_sets(docs, size, percent, folder=folder))
    remove_own_path(docs.sparkSession, folder)
    ids = sets.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    grouped = ids.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(first, "root").select("node", "component_id")
    return (sets.join(named, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "digest"))
