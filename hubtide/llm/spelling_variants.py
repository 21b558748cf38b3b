"""Groups the spellings of a word that differ by single letters.

Two words are near when one inserted, deleted or replaced letter turns one
into the other.  Such words have letter counts at a squared distance of one or
two, so each block of words is compared by one matrix product of its letter
counts; only the pairs it leaves are compared letter by letter.

One edit leaves the first or the second half of a word alone.  Blocks
therefore hold words of two adjacent lengths that share a half, and a half that
very many words share is compared in several blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubtide.session import materialize

#: Latin letters with and without marks.
LETTERS = r"[A-Za-zÀ-ÿ]+"


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) of every run of Latin letters in ``text``, with A-Z lower-cased.

    Shorter and rarer words are left out.  NULL and empty texts have no words.
    """
    runs = F.regexp_extract_all(F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(LETTERS), 0)
    return (docs.select(F.explode(runs).alias("word")).filter(F.length("word") >= least_letters)
            .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count))


def _letter_counts(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """One row for each word, one column for each letter."""
    cells = np.searchsorted(letters, codes) + np.arange(len(codes))[:, None] * len(letters)
    return np.bincount(cells.ravel(), minlength=len(codes) * len(letters)).reshape(len(codes), -1).astype(np.float32)


def _one_edit(short: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which rows of two arrays of code points are one edit apart; ``other`` may be one letter longer."""
    length = short.shape[1]
    front = short == other[:, :length]
    if other.shape[1] == length:
        return (~front).sum(axis=1) == 1
    back = short == other[:, 1:]
    same_front = np.logical_and.accumulate(front, axis=1).sum(axis=1)
    same_back = np.logical_and.accumulate(back[:, ::-1], axis=1).sum(axis=1)
    return same_front + same_back >= length


def near_in_block(words: list[str], parts: np.ndarray, length: int, by_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of near words in one block.

    The block holds words of ``length`` letters and one more.  Pairs of two
    longer words belong to another block.  So do pairs within one part, if the
    block holds two parts, and those that share their first half, if the block
    goes ``by_end``.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    shorter = np.flatnonzero(sizes == length)
    found = [(shorter[:0], shorter[:0])]
    two_parts = parts.min() != parts.max()
    for other in (shorter, np.flatnonzero(sizes == length + 1)):
        if not len(shorter) or not len(other):
            continue
        a, b = (np.frombuffer("".join(words[i] for i in rows).encode("utf-32-le"), np.uint32).reshape(len(rows), -1) for rows in (shorter, other))
        letters = np.union1d(a, b)
        x, y = _letter_counts(a, letters), _letter_counts(b, letters)
        distance = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
        i, j = np.nonzero(distance <= 2)
        keep = parts[shorter[i]] != parts[other[j]] if two_parts else np.ones(len(i), bool)
        if other is shorter:
            keep &= i < j
        if by_end:
            keep &= (a[i, :length // 2] != b[j, :length // 2]).any(axis=1)
        i, j = i[keep], j[keep]
        near = _one_edit(a[i], b[j])
        found.append((shorter[i[near]], other[j[near]]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column(2).flatten()
        words, parts = members.field("word").to_pylist(), members.field("part").to_numpy()
        ends = np.cumsum(batch.column(2).value_lengths().to_numpy())
        pairs = [np.zeros((2, 0), np.int64)]
        for start, end, length, by_end in zip(np.append(0, ends), ends, batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            pairs.append(start + np.array(near_in_block(words[start:end], parts[start:end], length, by_end)))
        i, j = np.concatenate(pairs, axis=1)
        left, right = members.take(np.append(i, j)), members.take(np.append(j, i))
        yield pa.RecordBatch.from_arrays([side.field(k) for side in (left, right) for k in ("word", "n")], ["word", "n", "near", "near_n"])


def near_words(words: DataFrame, block: int = 1024) -> DataFrame:
    """All pairs of near words in a table of distinct (word, n), each pair both ways round.

    A block holds about ``2 * block`` words at most, however many share a half.
    """
    halves = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")).select(
        "word", "n", "length", F.posexplode(F.array(
            F.expr("left(word, length div 2)"), F.expr("right(word, length - length div 2)"))).alias("side", "half"))
    key = ["length", "side", "half"]
    common = (halves.groupBy(*key).agg(F.count("*").alias("members")).filter(F.col("members") > 2 * block)
              .withColumn("parts", F.ceil(F.col("members") / block).cast("int")).drop("members"))
    dealt = (halves.join(common, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    blocks = (dealt.groupBy(*key, F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
              .agg(F.collect_list(F.struct("word", "n", "part")).alias("members"))
              .filter(F.size("members") > 1).select("length", (F.col("side") == 1).alias("by_end"), "members"))
    return blocks.mapInArrow(_compare, "word string, n long, near string, near_n long")


def group_variants(words: DataFrame) -> DataFrame:
    """The usual form of every word in a table of distinct (word, n).

    A word's ``form`` is its most frequent near word (of equally frequent ones
    the first in code-point order) if that is at least twice as frequent, else
    NULL.  Following forms to the end gives its ``root``, the word itself if it
    has no form.  Also returns ``n_near``, the number of near words, and
    ``form_n``, the form's count.
    """
    words = materialize(words.select("word", "n"))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= 2 * F.col("n")
    formed = materialize(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n")))
    # Counts double with every step to a form, which bounds the steps; each join doubles the steps taken.
    steps = math.log2(formed.agg(F.max("n")).first()[0] or 1)
    ahead = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = materialize(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return formed.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
