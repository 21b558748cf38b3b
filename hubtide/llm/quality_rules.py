"""Keeps the texts that pass every quality rule, at the least cost.

Rules run as a cascade: a text that one rule rejects never meets the next.
Their costs and the texts that each rejects are first measured on a sample;
then always that rule goes next which rejects most of the texts still left for
each second it takes.  The order changes the time taken, not what is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"


class Text:
    """Measurements of a text, each taken when first asked for.

    Words are runs without ASCII white space.  NULL counts as empty.
    """

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def data(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.data.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines that equal an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in runs of five words that the text holds more than once."""
        starts = self.n_words - 4
        if starts < 2:
            return 0
        word = np.fromiter(map(hash, self.words), np.int64, self.n_words).view(np.uint64)
        run = np.zeros(starts, np.uint64)
        for k in range(5):
            run = run * np.uint64(0x9E3779B97F4A7C15) + word[k:starts + k]
        _, kind, count = np.unique(run, return_inverse=True, return_counts=True)
        edges = np.zeros(self.n_words + 1, np.int64)
        edges[:starts] += count[kind] > 1
        edges[5:] -= count[kind] > 1
        return int(np.count_nonzero(np.cumsum(edges)))

    @cached_property
    def n_lettered(self) -> int:
        """Words with a letter of any script."""
        return sum(any(map(str.isalpha, word)) for word in self.text.split())


#: Each rule names what is wrong with a text and tells whether it is.
RULES: dict[str, Callable[[Text], bool]] = {
    "few words": lambda t: t.n_words < 10,
    "repeated passages": lambda t: 100 * t.n_repeat_words > 20 * t.n_words,
    "repeated lines": lambda t: 10 * t.n_dup_lines > 3 * len(t.lines),
    "symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "word length": lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words,
    "few letters": lambda t: 10 * t.n_lettered < 6 * t.n_words,
}


def measure_rules(docs: DataFrame, rules: Mapping[str, Callable[[Text], bool]], sample_rows: int = 2000) -> pd.DataFrame:
    """Costs and rejections of all rules on about ``sample_rows`` random texts.

    One row for each set of rules that reject the same texts: a boolean for
    each rule, the number of texts ``n`` and the ``seconds`` of each rule.
    """
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                verdicts, seconds = [], []
                for broken in rules.values():
                    begun = time.perf_counter()
                    verdicts.append(bool(broken(Text(text))))
                    seconds.append(time.perf_counter() - begun)
                rows.append((verdicts, seconds))
            yield pd.DataFrame(rows, columns=["rejected", "seconds"])

    share = min(1.0, sample_rows / max(1, docs.count()))
    found = docs.select("text").sample(share, 0).mapInPandas(measured, "rejected array<boolean>, seconds array<double>")
    return found.groupBy("rejected").agg(F.count("*").alias("n"), F.array(
        *[F.sum(F.col("seconds")[k]) for k in range(len(rules))]).alias("seconds")).toPandas()


def cascade_order(names: Sequence[str], measured: pd.DataFrame) -> list[str]:
    """Names of the rules, that with most rejections for its cost among the texts left first.

    Rules that reject nothing of what is left go last, cheapest first.
    """
    if measured.empty:
        return list(names)
    rejected = np.array(measured["rejected"].tolist(), bool)
    cost = np.array(measured["seconds"].tolist()).sum(axis=0)
    left, order = measured["n"].to_numpy().copy(), []
    while len(order) < len(names):
        rest = [k for k in range(len(names)) if k not in order]
        order.append(max(rest, key=lambda k: (left[rejected[:, k]].sum() / cost[k], -cost[k])))
        left[rejected[:, order[-1]]] = 0
    return [names[k] for k in order]


def judge(docs: DataFrame, rules: Mapping[str, Callable[[Text], bool]] = RULES, measures: Sequence[str] = (),
          sample_rows: int = 2000, measured: pd.DataFrame | None = None) -> DataFrame:
    """Add ``broken_rule``, the first rule of the cascade that rejects ``text``, or NULL for a good text.

    Which of several broken rules comes first depends on the measured costs and
    may change from run to run.  ``measures`` names counts of :class:`Text` that
    every text needs whatever the verdict; they are added as bigints.  Columns of
    these names are replaced.  An empty table stays empty.  ``measured`` takes the
    result of an earlier :func:`measure_rules` in place of a new sample.
    """
    order = cascade_order(list(rules), measure_rules(docs, rules, sample_rows) if measured is None else measured)
    cascade = [(name, rules[name]) for name in order]

    @F.pandas_udf(", ".join(["broken_rule string", *(f"{m} long" for m in measures)]))
    def judged(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in map(Text, texts):
            broken = next((name for name, breaks in cascade if breaks(text)), None)
            rows.append((broken, *(getattr(text, m) for m in measures)))
        return pd.DataFrame(rows, columns=["broken_rule", *measures])

    kept = [c for c in docs.columns if c not in ("broken_rule", *measures)]
    return docs.select(F.struct(*kept).alias("doc"), judged("text").alias("verdict")).select("doc.*", "verdict.*")
