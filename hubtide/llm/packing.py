"""Tokenizing documents and packing them into training sequences.

Packing solves the configuration linear program over the histogram of
lengths: which combinations of lengths fill a sequence, and how often each is
used.  A price for each length, changed by multiplicative weights, drives a
knapsack dynamic program that proposes combinations.  The solution is then
rounded to whole sequences.  The histogram has at most one entry for each
length, so this part costs the same for any number of documents.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache
from itertools import islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubtide.session import scratch_path

Pattern = tuple[list[int], int]


#: Byte-level vocabularies write bytes as these characters: printable ones as themselves, the others from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LEVEL = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class _WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers, tokenized when first met."""

    _MARKS = b"!\"#$%&()*+,-./:;=?@[]^_`{|}~"

    def __init__(self, path: str, most: int):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        rest = word.rstrip(self._MARKS)
        if rest != word and rest[-1:].isalnum():  # closing marks are tokens of their own
            ids = self[rest] + self[word[len(rest):]]
        else:
            text = word.decode()
            lower = text.lower()
            if text.isalpha() and lower.isalpha() and "\u03a3" not in text and is_normalized("NFC", text):
                found = self.model.tokenize(lower.encode().decode("latin-1").translate(_BYTE_LEVEL))
                ids = array("I", [t.id for t in found]).tobytes()
            else:
                ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) >= self.most:
            self.forget()
        self[word] = ids
        return ids

    def forget(self) -> None:
        """Keep the quarter that was met first, since common words come early."""
        early = list(islice(self.items(), self.most // 4))
        self.clear()
        self.update(early)

    def encode(self, text: str) -> bytes:
        data = text.encode()
        if b"<|" not in data:  # special tokens are told by their case
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))


@cache
def _word_ids(path: str, most: int = 200_000) -> _WordIds:
    """One tokenizer for all tasks of a Python worker."""
    return _WordIds(path, most)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int = 1, most: int = 4096) -> DataFrame:
    """Token ids of every document, in pieces of at most ``most`` tokens.

    ``tokenizer`` is the path, on every executor, of a file for the
    ``tokenizers`` library whose tokens never span white space and ignore
    case; words are tokenized once and then looked up.  Each document ends
    with ``end_id``; a NULL or empty text is that id alone.  Only longer
    documents are cut, into full pieces and a last one.  Returns doc_id, piece
    (from 0), start, length and ids (little-endian 32-bit numbers).
    """
    last = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer)
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
        try:
            for whole in batches:
                for at in range(0, whole.num_rows, 256):
                    batch = whole.slice(at, 256)
                    rows = []
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                        ids = words.encode(text or "") + last
                        for piece, start in enumerate(range(0, len(ids), 4 * most)):
                            part = ids[start:start + 4 * most]
                            rows.append((doc, piece, start // 4, len(part) // 4, part))
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
        finally:
            words.forget()  # the worker may go on with tasks of other stages

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary")


def _knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The worth of the best-priced filling of each room up to ``capacity``."""
    best = np.zeros(capacity + 1)
    upto = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        best[room] = max(best[room - 1], (best[room - lengths[:upto[room]]] + prices[:upto[room]]).max())
    return best


def solve_configurations(lengths: np.ndarray, asked: np.ndarray, capacity: int, phases: int = 100, gap: float = 0.002,
                         rate: float = 0.1) -> tuple[dict[tuple[int, ...], float], float]:
    """A fractional solution of the configuration linear program, and a lower bound for every solution.

    The program asks how often to use each combination of lengths so that all
    ``asked`` pieces are covered by the fewest sequences.  Each phase covers the whole
    demand once more, by combinations worth at most ``gap`` less than the best at the
    present prices; among these, lengths that lag behind go first.  Then multiplicative
    weights lower the prices of lengths covered too often and raise those of lengths
    that no best combination holds.  The solution is the mean
    over all phases.  By duality, the demand's worth over the worth of the best
    combination bounds the optimum from below; the work ends within ``gap`` of that.
    """
    price, covered, bound = lengths / capacity, np.zeros(len(lengths)), 0.0
    total: dict[tuple[int, ...], float] = {}
    for phase in range(1, phases + 1):
        best = _knapsack(lengths, price, capacity)
        bound = max(bound, float(asked @ price / best[capacity]))
        due = asked * float(phase)
        for k in range(len(lengths) - 1, -1, -1):
            while covered[k] < due[k] - 1e-6:
                items, room, spare = [k], capacity - int(lengths[k]), gap * best[capacity]
                while best[room] > 0:
                    fits = int(np.searchsorted(lengths, room, "right"))
                    loss = best[room] - best[room - lengths[:fits]] - price[:fits]
                    near = np.flatnonzero(loss <= spare)
                    if not len(near):  # as good as a smaller room
                        room = int(np.searchsorted(best, best[room]))
                        spare = max(spare, 1e-12)
                        continue
                    behind = near[covered[near] < due[near] - 1e-6]
                    item = int(behind[-1] if len(behind) else near[np.argmin(covered[near] / due[near])])
                    spare -= max(float(loss[item]), 0.0)
                    items.append(item)
                    room -= int(lengths[item])
                used, times = np.unique(items, return_counts=True)
                lacking = (due[used] - covered[used]) / times
                amount = float(lacking[lacking > 1e-6].min())
                covered[used] += amount * times
                total[tuple(items)] = total.get(tuple(items), 0.0) + amount
        if sum(total.values()) / phase <= (1 + gap) * bound:
            break
        missed = 1 - (price + best[capacity - lengths]) / best[capacity]
        price = price * np.exp(missed - rate * np.minimum(covered / due - 1, 1))
    return {items: amount / phase for items, amount in total.items()}, bound


def plan_patterns(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Combinations of lengths, with their multiplicities, that use up ``counts``.

    The configuration program's solution is rounded down, without the pieces that
    it asks for beyond the demand.  What is left, about one piece for each place in
    a combination, is put where it fits best.
    """
    lengths = np.array(sorted(k for k, n in counts.items() if n), np.int64)
    left = np.array([counts[k] for k in lengths.tolist()], np.int64)
    if not len(lengths):
        return []
    patterns: list[Pattern] = []
    solution, _ = solve_configurations(lengths, left, capacity)
    for items, amount in sorted(solution.items(), key=lambda s: (-int(lengths[list(s[0])].sum()), s[0])):
        turns = int(amount + 1e-6)
        while turns and (items := [i for k, i in enumerate(items) if left[i] > items[:k].count(i)]):
            used, each = np.unique(items, return_counts=True)
            times = min(turns, int((left[used] // each).min()))
            left[used] -= times * each
            turns -= times
            patterns.append((lengths[items].tolist(), times))
    return patterns + _best_fit(np.repeat(lengths, left).tolist(), capacity)


def _best_fit(lengths: list[int], capacity: int) -> list[Pattern]:
    """Put each piece, longest first, into the open sequence that it fills best."""
    rooms: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    is_open = np.zeros(capacity + 1, bool)
    for length in sorted(lengths, reverse=True):
        room = length + int(is_open[length:].argmax())
        items = rooms[room].pop() if is_open[room] else []
        is_open[room] = bool(rooms[room])
        items.append(length)
        rest = capacity - sum(items)
        rooms[rest].append(items)
        is_open[rest] = True
    return [(items, 1) for same in rooms for items in same]


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Put every piece into a sequence of at most ``capacity`` tokens, using few sequences.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``).  Adds
    ``sequence_id`` and ``offset``, the piece's place there, gapless from 0;
    columns of these names are replaced.  Repeated rows are packed each on
    their own.  The pieces are stored once below the shared checkpoint folder,
    so leave out columns that the result does not need.
    """
    spark = pieces.sparkSession
    path = scratch_path(spark, "pieces")
    pieces.drop("sequence_id", "offset").withColumn("_part", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    shares = stored.groupBy("length", "_part").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # A slot stands for one place in every sequence that uses a pattern: ranks first to first + times of its length.
    rows, sequence = [], 0
    for items, times in plan_patterns(histogram, capacity):
        offset = 0
        for length in items:
            rows.append((length, times, sequence, offset))
            offset += length
        sequence += times
    slots = np.array(rows, np.int64).reshape(-1, 4)
    slots = slots[np.argsort(slots[:, 0], kind="stable")]
    before = np.cumsum(slots[:, 1]) - slots[:, 1]
    lengths, first = np.unique(slots[:, 0], return_index=True)
    table = spark.sparkContext.broadcast((before, slots[:, 2:], lengths, before[first] if len(first) else before))

    def place(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        starts, target, known, base = table.value
        for length, rank in columns:
            rank = np.asarray(rank) + base[np.searchsorted(known, np.asarray(length))]
            slot = np.searchsorted(starts, rank, "right") - 1
            yield pa.StructArray.from_arrays([pa.array(target[slot, 0] + rank - starts[slot]), pa.array(target[slot, 1])], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_part")
    base = shares.withColumn("_before", F.sum("n").over(earlier) - F.col("n")).drop("n")
    local = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = stored.withColumn("_rank", F.row_number().over(local) - 1).join(base, ["length", "_part"])
    placed = F.arrow_udf(place, "struct<sequence_id: bigint, offset: bigint>")
    kept = [c for c in stored.columns if c != "_part"]
    return (ranked.withColumn("_place", placed(F.col("length").cast("long"), (F.col("_rank") + F.col("_before")).cast("long")))
            .select(*kept, "_place.sequence_id", "_place.offset"))
