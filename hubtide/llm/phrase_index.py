"""Positional inverted index of a corpus, and contamination by benchmark texts.

Each row of the index is a segment: the postings of some whole documents, as
large as a task handles at once.  Segments are searched where they lie, so
neither documents nor postings are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubtide.llm.text_blocks import ALNUM, blocks, owners, words
from hubtide.session import scratch_path

_INDEX = pa.schema([("doc_ids", pa.list_(pa.int64())), ("bounds", pa.binary()), ("terms", pa.binary()),
                    ("counts", pa.binary()), ("positions", pa.binary())])
_INDEX_SQL = "doc_ids array<long>, bounds binary, terms binary, counts binary, positions binary"


def build_index(docs: DataFrame) -> DataFrame:
    """Store the postings of all words of all whole texts and return the stored index.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased.  A segment holds its words' hashes, how often each occurs and
    all positions, grouped by word and ascending.  NULL texts have no words.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(1), 2 << 20):
                word, bounds = words(data, offsets, ALNUM)
                shift = np.uint64(max(1, int(len(word)).bit_length()))
                key = np.sort(word >> shift << shift | np.arange(len(word), dtype=np.uint64))
                term = key >> shift << shift
                starts = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]])) if len(key) else np.zeros(0, np.int64)
                positions = key & (np.uint64(1) << shift) - np.uint64(1)
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column(0)[first:end].to_pylist()], _INDEX[0].type),
                    *(pa.array([a.tobytes()], pa.binary()) for a in (
                        bounds.astype(np.int32), term[starts], np.diff(np.append(starts, len(key))).astype(np.int32), positions.astype(np.int32)))],
                    schema=_INDEX)

    path = scratch_path(docs.sparkSession, "postings")
    segments = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, _INDEX_SQL)
    # Few segments to a file: readers take a file's rows in one batch.
    segments.write.option("maxRecordsPerFile", 8).option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(_INDEX_SQL).parquet(path)


class _Windows:
    """Windows of consecutive words of test items, by length."""

    def __init__(self, item_ids: list[int], texts: list[str | None], size: int):
        self.items = np.array(item_ids, np.int64)
        self.groups: list[tuple[np.ndarray, np.ndarray]] = []
        by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for first, end, data, offsets in blocks(pa.array(texts, pa.string())):
            word, bounds = words(data, offsets, ALNUM)
            for k in range(first, end):
                own = word[bounds[k - first]:bounds[k - first + 1]]
                if len(own):
                    cut = np.lib.stride_tricks.sliding_window_view(own, min(size, len(own)))
                    by_length.setdefault(cut.shape[1], []).append((cut, np.full(len(cut), k)))
        for parts in by_length.values():
            self.groups.append((np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])))


def _search(windows: np.ndarray, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, shift: np.uint64,
            bounds: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(window, first position) of exact matches and (window, text) of near ones in one segment."""
    size = windows.shape[1]
    none = np.zeros(0, np.int64)
    term = windows >> shift << shift
    at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
    there = np.flatnonzero((terms[at] == term).all(axis=1))
    if not len(there):
        return none, none, none, none
    at = at[there]
    starts = np.cumsum(counts) - counts
    order = np.argsort(counts[at], axis=1, kind="stable")  # rarest term first
    rarest = at[np.arange(len(at)), order[:, 0]]
    n = counts[rarest]
    row = np.repeat(np.arange(len(at)), n)
    place = positions[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[rarest], n)].astype(np.int64)
    listed = np.empty(len(positions), np.int32)  # which list holds a position
    listed[positions] = np.repeat(np.arange(len(terms), dtype=np.int32), counts)
    text = np.searchsorted(bounds, place, "right") - 1
    start = place - order[row, 0]
    fits = (start >= bounds[text]) & (start + size <= bounds[text + 1])
    hit_row, hit_start = row[fits], start[fits]
    for k in range(1, size):
        column = order[hit_row, k]
        same = listed[hit_start + column] == at[hit_row, column]
        hit_row, hit_start = hit_row[same], hit_start[same]
    if not slop:
        return there[hit_row], hit_start, none, none
    keys = np.repeat(np.arange(len(terms), dtype=np.int64), counts) << 32 | positions
    low, high = np.maximum(place - size - slop + 1, bounds[text]), np.minimum(place + size + slop, bounds[text + 1])
    for k in range(1, size):
        wanted = at[row, order[row, k]].astype(np.int64) << 32
        following = keys[np.minimum(np.searchsorted(keys, wanted | low), len(keys) - 1)]
        close = (following >= wanted | low) & (following < wanted | high)
        row, low, high, text = row[close], low[close], high[close], text[close]
    return there[hit_row], hit_start, there[row], text


def find_passages(index: DataFrame, tests: DataFrame, size: int = 10, slop: int = 0, block_items: int = 50_000) -> DataFrame:
    """Which documents hold passages of the test items, one row for each document.

    ``tests`` has item_id and text.  A window is ``size`` consecutive words of
    an item; an item of fewer words, but not none, is one window.  Returns
    doc_id, n_words, n_hit (words inside an exact occurrence of any window),
    items (sorted ids of the items with such windows) and near_items: items
    with a window whose words all stand, in any order, less than ``size`` +
    ``slop`` words from its rarest one.  With ``slop`` 0 only exact matches are
    looked for, and near_items equals items.  Item ids that are NULL are left
    out.  Repeated documents each keep their row.

    Items are broadcast in blocks of ``block_items`` at most; every block
    looks at a segment in turn.  All of them run in one Python worker for each task.
    """
    def search(block, first: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tests = block.value
            for batch in batches:
                for row in range(batch.num_rows):
                    one = {name: batch.column(i)[row] for i, name in enumerate(batch.schema.names)}
                    bounds, terms, counts, positions = (np.frombuffer(one[c].as_py(), kind) for c, kind in (
                        ("bounds", np.int32), ("terms", np.uint64), ("counts", np.int32), ("positions", np.int32)))
                    shift = np.uint64(max(1, int(len(positions)).bit_length()))
                    hit = np.zeros(len(positions), bool) if first else np.unpackbits(np.frombuffer(one["hit"].as_py(), np.uint8), count=len(positions)).astype(bool)
                    found = {c: [] if first else [np.array(one[c].as_py(), np.int64).reshape(-1, 2)] for c in ("exact", "near")}
                    for windows, item in tests.groups if len(terms) else []:
                        at, start, close, text = _search(windows, terms, counts, positions, shift, bounds, slop)
                        change = np.bincount(start, minlength=len(hit) + 1) - np.bincount(start + windows.shape[1], minlength=len(hit) + 1)
                        hit |= np.cumsum(change)[:-1] > 0
                        exact = np.stack([np.searchsorted(bounds, start, "right") - 1, tests.items[item[at]]], axis=1)
                        found["exact"].append(np.unique(exact, axis=0))
                        found["near"].append(np.unique(np.stack([text, tests.items[item[close]]], axis=1), axis=0) if slop else found["exact"][-1])
                    flat = {c: np.concatenate(v).ravel() if v else np.zeros(0, np.int64) for c, v in found.items()}
                    yield pa.RecordBatch.from_arrays([
                        *(pa.array([one[c].as_py()], f.type) for c, f in zip(_INDEX.names, _INDEX, strict=True)),
                        pa.array([np.packbits(hit).tobytes()], pa.binary()), *(pa.array([flat[c]], pa.list_(pa.int64())) for c in ("exact", "near"))],
                        names=[*_INDEX.names, "hit", "exact", "near"])
        return run

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["bounds", "doc_ids", "hit", "exact", "near"]).to_pylist():
                bounds = np.frombuffer(row["bounds"], np.int32)
                hit = np.unpackbits(np.frombuffer(row["hit"], np.uint8), count=int(bounds[-1])).astype(bool)
                items = []
                for c in ("exact", "near"):
                    pairs = np.unique(np.array(row[c], np.int64).reshape(-1, 2), axis=0)
                    ends = np.searchsorted(pairs[:, 0], np.arange(len(bounds)))
                    items.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(pairs[:, 1])))
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(bounds).astype(np.int64)),
                    pa.array(np.bincount(owners(bounds)[hit], minlength=len(bounds) - 1).astype(np.int64)), *items],
                    names=["doc_id", "n_words", "n_hit", "items", "near_items"])

    spark, searches = index.sparkSession, []
    block: list = []
    rows = tests.select(F.col("item_id").cast("long"), "text").filter("item_id is not null").toLocalIterator()
    while block or not searches:
        block = list(islice(rows, block_items))
        if block or not searches:
            windows = spark.sparkContext.broadcast(_Windows([r[0] for r in block], [r[1] for r in block], size))
            searches.append(search(windows, not searches))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one in searches:
            batches = one(batches)
        return by_document(batches)

    return index.mapInArrow(run, "doc_id long, n_words long, n_hit long, items array<long>, near_items array<long>")
