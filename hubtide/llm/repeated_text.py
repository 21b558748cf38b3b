"""Removing long passages that occur more than once in a corpus.

Every window of ``length`` bytes belongs to the anchor inside it: the short
string with the smallest hash.  Equal windows have equal anchors, so the runs
of windows around one anchor can be compared apart from all others.  Runs
that equal another one as a whole are settled by their hashes.  The others
form shards, whose suffix arrays put equal windows side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubtide.llm.text_blocks import blocks, prefix_hash, span_hash
from hubtide.session import scratch_path

#: Rows that agree in these hold the same text, and so get the same result.
_KEYS = ("coalesce(cast(doc_id as bigint), -1) as doc", "xxhash64(text) as digest")


def _induce(text: np.ndarray, large: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, up: bool) -> np.ndarray:
    """One linear pass of induced sorting: sorted seeds give the order of what precedes them.

    ``up`` sorts the suffixes larger than their successor from the smallest
    bucket on, else the smaller ones from the largest bucket down.  All
    entries of a bucket that are known together move in one step.
    """
    ends = np.cumsum(sizes)
    result = np.full(len(text), -1, np.int64)
    edge = ends - sizes if up else ends.copy()
    first = text[suffixes]
    bounds = np.searchsorted(first, np.arange(len(sizes) + 1))

    def push(known: np.ndarray) -> None:
        before = known[known > 0] - 1
        before = before[large[before] == up]
        if not len(before):
            return
        order = before[np.argsort(text[before], kind="stable")]
        bucket = text[order]
        count = np.bincount(bucket, minlength=len(sizes))
        rank = np.arange(len(order)) - (np.cumsum(count) - count)[bucket]
        if up:
            result[edge[bucket] + rank] = order
            edge[:] += count
        else:
            result[edge[bucket] - 1 - rank] = order
            edge[:] -= count

    for c in np.flatnonzero(sizes) if up else np.flatnonzero(sizes)[::-1]:
        done = ends[c] - sizes[c] if up else ends[c]
        while done != edge[c]:
            now = edge[c]
            known = result[done:now] if up else result[now:done][::-1]
            done = now
            push(known)
        seeds = suffixes[bounds[c]:bounds[c + 1]]
        push(seeds if up else seeds[::-1])
    return result[result >= 0]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes, sorted by their first ``depth`` symbols at least.

    ``text`` holds small integers and ends with its only 0.  Suffixes are
    larger or smaller than their successor; a smaller one behind a larger one
    is leftmost.  The leftmost ones are sorted first, by the ranks of the
    substrings between them, and all others are induced from their order.
    """
    n = len(text)
    sizes = np.bincount(text)
    step = np.append(np.sign(text[:-1].astype(np.int32) - text[1:].astype(np.int32)), -1)
    at = np.where(step != 0, np.arange(n), n)
    large = step[np.minimum.accumulate(at[::-1])[::-1]] > 0
    leftmost = np.flatnonzero(~large[1:] & large[:-1]) + 1
    if len(leftmost) > 1:
        seeds = leftmost[np.argsort(text[leftmost], kind="stable")]
        larger = _induce(text, large, seeds, sizes, True)
        order = _merge_small(text, large, larger, sizes)
        is_left = np.zeros(n, bool)
        is_left[leftmost] = True
        order = order[is_left[order]]
        # Substrings up to and with the next leftmost position get equal ranks when they are equal.
        following = np.append(leftmost[1:] + 1, n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_SYMBOLS[text] * _power(n), out=sums[1:])
        number = np.zeros(n, np.int64)
        number[leftmost] = np.arange(len(leftmost))
        own = number[order]
        value = span_hash(sums, leftmost[own], following[own]) + (following[own] - leftmost[own]).astype(np.uint64)
        rank = np.zeros(len(leftmost), np.int64)
        rank[own] = np.cumsum(np.append(0, value[1:] != value[:-1]))
        span = 1
        while span < depth and rank.max() + 1 < len(rank):
            second = np.append(rank[span:] + 1, np.zeros(min(span, len(rank)), np.int64))[:len(rank)]
            both = rank * (len(rank) + 1) + second
            _, rank = np.unique(both, return_inverse=True)
            span *= 2
        leftmost = leftmost[np.argsort(rank, kind="stable")]
    larger = _induce(text, large, leftmost, sizes, True)
    return _merge_small(text, large, larger, sizes, everything=True)


_SYMBOLS = np.random.default_rng(7).integers(1, 2**63, 258, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _power(n: int) -> np.ndarray:
    from hubtide.llm.text_blocks import _BASE, powers

    return powers(_BASE, n)


def _merge_small(text: np.ndarray, large: np.ndarray, larger: np.ndarray, sizes: np.ndarray, everything: bool = False) -> np.ndarray:
    """Induce the smaller suffixes from the sorted larger ones; with ``everything``, return both."""
    smaller = _induce(text, large, larger, sizes, False)
    end = np.array([len(text) - 1])  # the last symbol precedes nothing, so nothing induces it
    smaller = np.concatenate([end, smaller[smaller != len(text) - 1]])
    if not everything:
        return smaller
    both = np.concatenate([larger, smaller])  # within a bucket, larger suffixes come first
    return both[np.argsort(text[both], kind="stable")]


def repeated_starts(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each part, where strings of ``length`` bytes start that also start elsewhere in the parts."""
    sizes = np.array([len(p) for p in parts], np.int64)
    data = np.frombuffer(b"\0".join(parts) + b"\0\0", np.uint8)
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = data.astype(np.uint16) + np.uint16(2)
    text[begins + sizes] = 1
    text[-1] = 0
    order = suffix_array(text, length)
    left = np.zeros(len(text), np.int64)
    left[:-1] = np.repeat(begins + sizes, sizes + 1)
    left -= np.arange(len(text))
    order = order[left[order] >= length]
    sums = prefix_hash(data)
    # Common prefixes are taken in text order: each suffix with its predecessor in the array.
    previous = np.full(len(text), -1, np.int64)
    previous[order[1:]] = order[:-1]
    start = np.flatnonzero(previous >= 0)
    same = start[span_hash(sums, start, start + length) == span_hash(sums, previous[start], previous[start] + length)]
    found = np.unique(np.concatenate([same, previous[same]]))
    cuts = np.searchsorted(found, np.append(begins, len(text)))
    return [found[a:b] - s for a, b, s in zip(cuts[:-1], cuts[1:], begins, strict=True)]


def anchored_runs(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """Runs of neighbouring windows with the same anchor: (doc, digest, anchor, content, first, last)."""
    width = length - anchor + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column(2)):
                if len(data) < length:
                    continue
                sums = prefix_hash(data)
                at = np.arange(len(data) - anchor + 1)
                value = span_hash(sums, at, at + anchor)
                key = value >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
                padded = np.full(-(-len(key) // width) * width, 2**64 - 1, np.uint64)
                padded[:len(key)] = key
                table = padded.reshape(-1, width)
                low = np.minimum.accumulate(table, axis=1).ravel()
                high = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
                n = len(data) - length + 1
                place = (np.minimum(high[:n], low[width - 1:width - 1 + n]) & np.uint64(2**32 - 1)).astype(np.int64)
                text = np.repeat(np.arange(end - row), np.diff(offsets))[:n]
                valid = np.arange(n) + length <= offsets[text + 1]
                change = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (valid[1:] != valid[:-1])))
                last = np.append(change[1:], n) - 1
                change, last = change[valid[change]], last[valid[change]]
                content = span_hash(sums, change, last + length) + (place[change] - change).astype(np.uint64)
                owner = text[change]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[row:end].take(pa.array(owner)), batch.column(1)[row:end].take(pa.array(owner)),
                    pa.array(value[place[change]].astype(np.int64)), pa.array(content.astype(np.int64)),
                    pa.array((change - offsets[owner]).astype(np.int64)), pa.array((last - offsets[owner]).astype(np.int64))],
                    ["doc", "digest", "anchor", "content", "first", "last"])

    return docs.selectExpr(*_KEYS, "text").mapInArrow(
        run, "doc long, digest long, anchor long, content long, first long, last long")


def _stored(table: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def repeated_spans(docs: DataFrame, length: int = 400, anchor: int = 100, shard_bytes: int = 2 << 20) -> DataFrame:
    """(doc, digest, start, end) of bytes covered by strings of ``length`` bytes that occur again."""
    runs = _stored(anchored_runs(docs, length, anchor), "runs")
    contents = runs.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("doc", "digest", "first", "last")).alias("one"))
    anchors = contents.groupBy("anchor").agg(F.sum("n").alias("all"), F.count("*").alias("kinds")).filter("all > 1")
    shared = _stored(contents.join(anchors, "anchor"), "shared-runs")
    whole = (runs.join(shared.filter("n > 1").select("anchor", "content"), ["anchor", "content"])
             .select("doc", "digest", F.col("first").alias("start"), (F.col("last") + length).alias("end")))

    # One run stands for all that equal it; only runs that occur once still need an answer.
    wanted = (shared.filter("kinds > 1").select("anchor", "n", "one.*").groupBy("doc", "digest")
              .agg(F.collect_list(F.struct("anchor", "n", "first", "last")).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "digest", "anchor", "n", "first", "part"]
        for batch in batches:
            for row in range(batch.num_rows):
                doc, digest, text, found = (batch.column(i)[row].as_py() for i in range(4))
                data = text.encode()
                yield pa.RecordBatch.from_pylist([dict(zip(names, (doc, digest, r["anchor"], r["n"], r["first"], data[r["first"]:r["last"] + length]), strict=True))
                                                  for r in found], pa.schema([*((c, pa.int64()) for c in names[:5]), ("part", pa.binary())]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(rows: pa.Table) -> pa.RecordBatch:
            spans = []
            docs, digests, ns, firsts = (rows.column(c).to_pylist() for c in ("doc", "digest", "n", "first"))
            for doc, digest, n, first, starts in zip(docs, digests, ns, firsts, repeated_starts(rows.column("part").to_pylist(), length), strict=True):
                if n == 1 and len(starts):
                    cuts = np.flatnonzero(np.diff(starts) > length)
                    spans += [(doc, digest, first + int(a), first + int(b) + length)
                              for a, b in zip(starts[np.append(0, cuts + 1)], starts[np.append(cuts, len(starts) - 1)], strict=True)]
            columns = zip(*spans, strict=True) if spans else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "digest", "start", "end"])

        kept, size = [], 0
        for table in (pa.Table.from_batches([b.slice(at, 1024)]) for b in batches for at in range(0, b.num_rows, 1024)):
            anchors = table.column("anchor").to_numpy()
            if kept and size >= shard_bytes:
                same = int(np.searchsorted(anchors != kept[-1].column("anchor")[-1].as_py(), True))
                if same < len(anchors):  # a shard ends with an anchor's last run
                    yield settle(pa.concat_tables([*kept, table.slice(0, same)]))
                    kept, size, table = [], 0, table.slice(same)
            kept.append(table)
            size += table.nbytes
        if size:
            yield settle(pa.concat_tables(kept))

    parts = (docs.selectExpr(*_KEYS, "text").dropDuplicates(["doc", "digest"]).join(wanted, ["doc", "digest"])
             .select("doc", "digest", "text", "runs")
             .mapInArrow(cut, "doc long, digest long, anchor long, n long, first long, part binary"))
    partial = (parts.repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(compare, "doc long, digest long, start long, end long"))
    return whole.union(partial)


def remove_repeated_text(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that starts anywhere else too.

    Texts count as UTF-8 bytes; NULL is empty, and matches never cross
    documents.  Strings are judged on the input, so all copies go.  Returns
    doc_id, n_bytes, n_removed, n_spans (removed runs) and kept, the remaining
    bytes, for each row of ``docs``, repeated ones included.  A cut may fall
    inside a character.
    """
    spans = _stored(repeated_spans(docs, length).groupBy("doc", "digest")
                    .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")), "repeated-spans")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch, rows = whole.slice(at, 512), []
                for doc, text, found in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                    data, kept, upto, runs, removed = (text or "").encode(), [], 0, 0, 0
                    last = -1
                    for span in found or []:
                        start, end = max(span["start"], upto), span["end"]
                        if span["start"] > last:
                            runs += 1
                        if end > upto:
                            kept.append(data[upto:start])
                            removed += end - start
                            upto = end
                        last = max(last, end)
                    kept.append(data[upto:])
                    rows.append((doc, len(data), removed, runs, b"".join(kept)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 4 + [pa.binary()], strict=True)],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.selectExpr("cast(doc_id as bigint) as doc_id", "text", *_KEYS)
            .join(spans, ["doc", "digest"], "left").select("doc_id", "text", "spans")
            .mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
