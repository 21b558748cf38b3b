"""Scoring documents by the difference of two language models' losses.

A target model and a background model of the same kind share one vocabulary:
every word of the corpus.  Both tell how likely a word is after the one before
it.  Words that the target model predicts better than the background model
mark a document as similar to the target documents.

A corpus has nearly as many different pairs of neighbouring words as words, so
the pairs are never stored.  They meet in buckets, a share of them at a time:
a bucket counts its pairs, learns their probabilities and returns one sum for
each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubtide.llm.text_blocks import ALNUM, blocks, mix, owners, words
from hubtide.session import release_shuffles, remove_own_path, scratch_path

# Log-probabilities are whole multiples of 1 / _UNIT, so that sums do not depend on their order.
_UNIT = 1 << 24

#: Every task knows the totals of words that make up more than this share of the corpus; there are fewer than 2**21.
_COMMON = 2.0 ** -20
_BUCKET_WORDS = 1 << 17
_SHARES = 4


def _bigrams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, end row, bounds, previous words, words); 0 precedes a text's first word."""
    for first, end, data, offsets in blocks(column):
        word, bounds = words(data, offsets, ALNUM)
        previous = np.append(np.uint64(0), word[:-1])[:len(word)]
        begins = bounds[:-1]
        previous[begins[begins < bounds[1:]]] = 0
        yield first, end, bounds, previous, word


def _pair(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(previous * np.uint64(0x9E3779B97F4A7C15) + word)


def _labelled(docs: DataFrame, labels: DataFrame, targets: dict[str, str]) -> DataFrame:
    """(text, digest, member): bit 0 of member stands for all documents, bit k for the k-th target."""
    chosen = [F.when(F.coalesce(F.bool_or(F.expr(condition)), F.lit(False)), 1 << k).otherwise(0) for k, condition in enumerate(targets.values(), 1)]
    members = (labels.filter("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("_doc"))
               .agg(sum(chosen, F.lit(1)).cast("int").alias("member")).filter("member > 1"))
    return (docs.select("text", F.col("doc_id").cast("long").alias("_doc")).join(members, "_doc", "left")
            .select("text", F.xxhash64("text").alias("digest"), F.coalesce("member", F.lit(1)).alias("member")))


def count_words(labelled: DataFrame, models: int) -> DataFrame:
    """(word, n, f0, f1, ...): how often a word occurs, and how often another follows it in each model's documents."""
    columns = ["n", *[f"f{k}" for k in range(models)]]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            member = batch.column(1).to_numpy()
            for first, end, bounds, previous, word in _bigrams(batch.column(0)):
                found, number = np.unique(np.concatenate([word, previous]), return_inverse=True)
                own = member[first:end][owners(bounds)]
                n = [np.bincount(number[:len(word)], minlength=len(found))]
                n += [np.bincount(number[len(word):][own >> k & 1 == 1], minlength=len(found)) for k in range(models)]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *map(pa.array, n)], ["word", *columns])

    return (labelled.select("text", "member").mapInArrow(count, ", ".join(f"{c} long" for c in ["word", *columns]))
            .groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]))


class _Buckets:
    """Which bucket a pair belongs to: that of its rare word, the first if both are, or else its own."""

    def __init__(self, common: np.ndarray, number: int):
        self.common, self.number = common, number

    def rare(self, word: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return np.ones(len(word), bool)
        return self.common[np.minimum(np.searchsorted(self.common, word), len(self.common) - 1)] != word

    def of(self, key: np.ndarray) -> np.ndarray:
        return (mix(key ^ np.uint64(0x2545F4914F6CDD1D)) % np.uint64(self.number)).astype(np.int32)

    def of_pairs(self, previous: np.ndarray, word: np.ndarray) -> np.ndarray:
        return self.of(np.where(self.rare(previous), previous, np.where(self.rare(word), word, _pair(previous, word))))


def _rare_totals(labelled: DataFrame, totals: DataFrame, buckets: _Buckets) -> DataFrame:
    """Totals of rare words, with every bucket that has to know them."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = batch.column(0).to_numpy().view(np.uint64)
            rare = np.flatnonzero(buckets.rare(word))
            yield pa.RecordBatch.from_arrays([pa.array(buckets.of(word[rare])), pa.array(word[rare].view(np.int64))], ["bucket", "word"])

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, previous, word in _bigrams(batch.column(0)):
                both = np.flatnonzero(buckets.rare(previous) & buckets.rare(word))
                yield pa.RecordBatch.from_arrays([pa.array(buckets.of(previous[both])), pa.array(word[both].view(np.int64))], ["bucket", "word"])

    schema = "bucket int, word long"
    return totals.select("word").mapInArrow(own, schema).union(labelled.select("text").mapInArrow(second, schema)).distinct().join(totals, "word")


def _gathered(labelled: DataFrame, buckets: _Buckets, share: int, shares: int) -> DataFrame:
    """The pairs of every ``shares``-th bucket, as one row of lists for each bucket and block of texts."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digest, member = (batch.column(c).to_numpy() for c in (1, 2))
            for first, _, bounds, previous, word in _bigrams(batch.column(0)):
                bucket = buckets.of_pairs(previous, word)
                mine = np.flatnonzero(bucket % shares == share)
                text = owners(bounds)[mine]
                _, at, n = np.unique(mix(_pair(previous[mine], word[mine]) + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)),
                                     return_index=True, return_counts=True)
                order = np.lexsort((at, bucket[mine[at]]))
                text, at, n = text[at[order]] + first, mine[at[order]], n[order]
                starts = np.flatnonzero(np.append(True, np.diff(bucket[at]) != 0)[:len(at)])
                offsets = pa.array(np.append(starts, len(at)).astype(np.int32))
                lists = [previous[at].view(np.int64), word[at].view(np.int64), n.astype(np.int32), digest[text], member[text]]
                yield pa.RecordBatch.from_arrays([pa.array(bucket[at[starts]]), *[pa.ListArray.from_arrays(offsets, pa.array(x)) for x in lists]],
                                                 ["bucket", "previous", "word", "n", "digest", "member"])

    return labelled.mapInArrow(gather, "bucket int, previous array<long>, word array<long>, n array<int>, digest array<long>, member array<int>")


def _listed(rows: pa.Table) -> Iterator[list[np.ndarray]]:
    """previous, word, n, digest and member of a bucket's pairs, a batch at a time."""
    for batch in rows.to_batches():
        previous, word, *rest = (pc.list_flatten(batch.column(c)).to_numpy() for c in ("previous", "word", "n", "digest", "member"))
        yield [previous.view(np.uint64), word.view(np.uint64), *rest]


def _counted(rows: pa.Table, models: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of a bucket in order, their two words, and one row of counts for each model."""
    parts = []
    for previous, word, n, _, member in _listed(rows):
        pair, at, number = np.unique(_pair(previous, word), return_index=True, return_inverse=True)
        parts.append((pair, previous[at], word[at], np.stack([np.bincount(number, n * (member >> k & 1), len(pair)) for k in range(models)])))
    pair, previous, word, counts = (np.concatenate(c, axis=-1) for c in zip(*parts, strict=True))
    pair, at, number = np.unique(pair, return_index=True, return_inverse=True)
    return pair, previous[at], word[at], np.stack([np.bincount(number, c, len(pair)) for c in counts])


def count_bigrams(docs: DataFrame, labels: DataFrame, targets: dict[str, str]) -> DataFrame:
    """How often every pair of neighbouring words occurs.

    Returns pair, previous, word, n0 for all documents, and n1, n2, ... for
    those that each condition of ``targets`` on ``labels`` selects.
    """
    models = 1 + len(targets)
    names = ["pair", "previous", "word", *[f"n{k}" for k in range(models)]]

    def count(rows: pa.Table) -> pa.Table:
        *keys, counts = _counted(rows, models)
        return pa.table([*[pa.array(x.view(np.int64)) for x in keys], *[pa.array(c.astype(np.int64)) for c in counts]], names)

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = _Buckets(np.zeros(0, np.uint64), 1 + size // (4 * _BUCKET_WORDS))
    return _gathered(_labelled(docs, labels, targets), buckets, 0, 1).groupBy("bucket").applyInArrow(count, ", ".join(f"{c} long" for c in names))


def learn_models(counts: np.ndarray, followed: np.ndarray, share: np.ndarray, weight: float = 4.0) -> np.ndarray:
    """Log-probability of every pair's word after the one before it, in the background and in each target.

    ``counts`` has a row for each model, and so has ``followed``: how often any
    word comes after the pair's first.  ``share`` is the frequency of its second.
    The background leans on that frequency where it has seen little behind the
    previous word, and a target leans on the background in the same way: what
    they lean on counts as ``weight`` words.  The probabilities of all words
    after one add up to 1 in each model.  Returns whole multiples of 2**-24.
    """
    general = (counts[0] + weight * share) / (followed[0] + weight)
    # A target that has seen nothing behind a word predicts just what the background does.
    chances = [general, *[np.where(f == 0, general, (n + weight * general) / (f + weight)) for n, f in zip(counts[1:], followed[1:], strict=True)]]
    return np.rint(np.log(np.stack(chances)) * _UNIT)


def _merged(sums: list[np.ndarray]) -> np.ndarray:
    """One column for each text: its digest, then its sums."""
    rows = np.hstack(sums)
    text, number = np.unique(rows[0], return_inverse=True)
    return np.stack([text, *[np.bincount(number, x, len(text)).astype(np.int64) for x in rows[1:]]])


def _scorer(common: np.ndarray, total: int, models: int, kept: int = 1 << 20) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of log-probabilities for each text.

    ``common`` has a row for each column of :func:`count_words`.  Batches hold
    whole buckets in order: their pairs, and in ``known`` the same columns of
    their rare words.  A task adds up its buckets' sums while these are fewer
    than ``kept``.
    """
    names = ["digest", "copies", "n", *[f"s{k}" for k in range(models)]]

    def score(bucket: pa.Table) -> Iterator[np.ndarray]:
        rows = bucket.filter(pc.is_null(bucket.column("known")))
        if not rows.num_rows:
            return
        rare = pc.list_flatten(bucket.column("known")).to_numpy().reshape(-1, len(common)).T
        known = np.hstack([common, rare])
        known = known[:, np.argsort(known[0])]
        pair, previous, word, counts = _counted(rows, models)
        before, after = (np.searchsorted(known[0], x.view(np.int64)) for x in (previous, word))
        chances = learn_models(counts, known[2:, before], known[1, after] / total)
        for previous, word, n, digest, _ in _listed(rows):
            at = np.searchsorted(pair, _pair(previous, word))
            # Each copy of a text has one first word.
            yield _merged([np.stack([digest, n * (previous == 0), n, *(n * p[at].astype(np.int64) for p in chances)])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(names), 0), np.int64)]
        for bucket in _whole_buckets(batches):
            sums.extend(score(bucket))
            if sum(s.shape[1] for s in sums) > kept:
                sums = [_merged(sums)]
                if 2 * sums[0].shape[1] > kept:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in sums.pop()], names)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _merged(sums)], names)
    return run


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one bucket after the other, from batches in their order."""
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        bucket = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)]
        for at, to in zip(cuts, cuts[1:], strict=False):
            if to > at:
                if parts and parts[-1].column(0)[0] != batch.column(0)[at]:
                    yield pa.Table.from_batches(parts)
                    parts = []
                parts.append(batch.slice(at, to - at))
    if parts:
        yield pa.Table.from_batches(parts)


def score_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Per-token losses of every document under the background and each target model.

    ``targets`` maps a name to a condition on ``labels`` (which has doc_id);
    all documents with such a label define a target.  A loss is the
    cross-entropy of a document's words, each given the one before it.
    Returns doc_id, n_tokens, background_loss and, for each name, name_loss
    and name_gain: the background's loss less the target's.  Losses are NULL
    for documents without words.  Repeated rows stay.
    """
    spark, models = docs.sparkSession, 1 + len(targets)
    made = []

    def stored(table: DataFrame, purpose: str) -> DataFrame:
        made.append(scratch_path(spark, purpose))
        table.write.parquet(made[-1])
        release_shuffles(spark)
        return spark.read.parquet(made[-1])

    labelled = stored(_labelled(docs, labels, targets), "labelled-texts")
    totals = stored(count_words(labelled, models), "word-totals")
    total = totals.agg(F.sum("n")).first()[0] or 1
    common = totals.filter(F.greatest("n", "f0") > total * _COMMON).toArrow()
    common = np.stack([c.to_numpy() for c in common.columns])
    buckets = _Buckets(np.sort(common[0].view(np.uint64)), _SHARES * -(-total // (_SHARES * _BUCKET_WORDS)))
    rare = stored(_rare_totals(labelled, totals, buckets).select("bucket", F.array(*totals.columns).alias("known")), "rare-words")

    columns = ["copies", "n", *[f"s{k}" for k in range(models)]]
    used, made = made, []
    for share in range(_SHARES):
        # Few partitions, so that a text's sums come from few tasks.
        sums = (_gathered(labelled, buckets, share, _SHARES).unionByName(rare.filter(F.col("bucket") % _SHARES == share), allowMissingColumns=True)
                .repartition(2 * spark.sparkContext.defaultParallelism, "bucket").sortWithinPartitions("bucket")
                .mapInArrow(_scorer(common, total, models), ", ".join(f"{c} long" for c in ["digest", *columns])))
        stored(sums.groupBy("digest").agg(*[F.sum(c).alias(c) for c in columns]), "text-losses")
    for path in used:
        remove_own_path(spark, path)
    losses = spark.read.parquet(*made).groupBy("digest").agg(*[F.sum(c).alias(c) for c in columns])

    scored = (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest")).join(losses, "digest", "left")
              .withColumn("n_tokens", F.coalesce(F.col("n") / F.col("copies"), F.lit(0)).cast("long"))
              .select("doc_id", "n_tokens", *[(-F.col(f"s{k}") / F.col("copies") / _UNIT / F.nullif("n_tokens", F.lit(0))).alias(f"{name}_loss")
                                              for k, name in enumerate(["background", *targets])]))
    return scored.withColumns({f"{t}_gain": F.col("background_loss") - F.col(f"{t}_loss") for t in targets})
