"""Language identification from text, declared language, address and host.

Each source of evidence gives a likelihood for every language, and Bayes' rule
combines them.  Texts are scored by letter trigrams.  The prior of a host
comes from the languages of its own documents, smoothed towards all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubtide.llm.text_blocks import LOWER, blocks
from hubtide.session import scratch_path

_CELLS = 1 << 16
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash cells of three bytes that hold a letter, other bytes as blanks, and the text of each."""
    plain = np.where(_LETTER[data], LOWER[data], 32).astype(np.uint32)
    code = plain[:-2] * np.uint32(65599) + plain[1:-1] * np.uint32(257) + plain[2:]
    text = np.searchsorted(offsets, np.arange(len(code)), "right") - 1
    use = (_LETTER[data][1:-1]) & (np.arange(len(code)) + 3 <= offsets[text + 1])
    return (code[use] * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64), text[use]


def _code(declared: Column) -> Column:
    """Language of a declaration such as ``en`` or ``EN-us``, in lower case; NULL if it names none."""
    return F.nullif(F.lower(F.trim(F.substring_index(F.translate(declared, "_", "-"), "-", 1))), F.lit(""))


def learn_languages(docs: DataFrame, declared: str = "lang", documents: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Trigram log-probabilities of every declared language, with a last row for any text.

    Learns from a bounded sample of each language, however rare it is: about
    ``documents`` of its rows, chosen by a hash of doc_id and text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for first, end, data, offsets in blocks(batch.column(0)):
                cell, text = _trigrams(data, offsets) if len(data) > 2 else (np.zeros(0, np.int64),) * 2
                for name in set(names[first:end]):
                    found = np.bincount(cell[names[first:end][text] == name], minlength=_CELLS)
                    totals[name] = totals.get(name, 0) + found
        for name, found in totals.items():
            cells = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(cells), pa.string()), pa.array(cells), pa.array(found[cells])], ["language", "cell", "n"])

    labelled = docs.select("doc_id", "text", _code(F.col(declared)).alias("language")).filter("text is not null and language is not null")
    shares = labelled.groupBy("language").agg(F.least(F.lit(1.0), documents / F.count("*")).alias("share"))
    sample = (labelled.join(F.broadcast(shares), "language")
              .filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) <= F.col("share") * (1 << 30)))
    rows = (sample.select("text", "language").mapInArrow(count, "language string, cell long, n long")
            .groupBy("language", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows.language.unique())
    counts = np.zeros((len(languages) + 1, _CELLS))
    for k, name in enumerate(languages):
        own = rows[rows.language == name]
        counts[k, own.cell] = own.n
    # Unseen trigrams get at most a tenth of what a language has, or a rare one would fit any text.
    counts += np.minimum(0.5, 0.1 * counts.sum(axis=1, keepdims=True) / _CELLS)
    # Text in no language: every cell alike, so it wins only where no language's trigrams occur.
    counts[-1] = 1
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _log_likelihoods(text: Column, model, evidence: float) -> Column:
    """Log-probability of a text for each row of the model; NULL without letters.

    The mean over its trigrams counts for all of them, but ``evidence`` at most.
    """
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = model.value
        for column in columns:
            found = []
            for first, end, data, offsets in blocks(column):
                cell, owner = _trigrams(data, offsets) if len(data) > 2 else (np.zeros(0, np.int64),) * 2
                n = np.bincount(owner, minlength=end - first)
                sums = np.stack([np.bincount(owner, row[cell], minlength=end - first) for row in table], axis=1)
                found += [list(s * min(1, evidence / k)) if k else None for s, k in zip(sums, n, strict=True)]
            yield pa.array(found, pa.list_(pa.float64()))

    # Spark repeats a deterministic function in every filter and column that uses its result.
    return F.arrow_udf(score, "array<double>").asNondeterministic()(text)


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], declared: str | None = "lang", suffix: str | None = None,
             host: str | None = "source", trust: float = 0.9, weight: float = 20.0, evidence: float = 40.0) -> DataFrame:
    """Add ``language``, its ``confidence`` and ``accepted`` to every document.

    ``declared`` names the column with the markup's language, ``suffix`` one
    with the language that the address hints at, ``host`` the one that groups
    documents; each may be missing, and NULL or unknown values say nothing.
    A hint is right with probability ``trust``.  ``weight`` documents of the
    whole table count in a host's prior.  A text counts as ``evidence``
    independent trigrams at most, since neighbouring ones repeat each other.

    A document is rejected (accepted is false, language NULL) if it has no
    letters, or if its letters fit no language better than chance; a known
    declared language counts in its favour as much as ``trust`` tells.  NULL
    and empty texts are rejected.  Without any known language every text with
    letters is accepted, in language NULL.  All other columns and rows are kept; columns
    with the names of the three new ones are replaced.
    """
    languages, table = model
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("language", "confidence", "accepted")]
    if not languages:
        lettered = F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False))
        return docs.select(*kept, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("confidence"), lettered.alias("accepted"))
    # The row stays apart from the columns added on the way, whatever its own are called.
    group = F.coalesce(F.col(host).cast("string"), F.lit("")) if host else F.lit("")
    hints = [(_code(F.col(c)) if c else F.lit(None).cast("string")).alias(name) for c, name in ((declared, "_declared"), (suffix, "_suffix"))]
    scored = docs.select(F.struct(*kept).alias("row"), group.alias("_host"), *hints,
                         _log_likelihoods(F.col("text"), spark.sparkContext.broadcast(table), evidence).alias("_fit"))
    names = F.array(*map(F.lit, languages))
    fits = F.slice("_fit", 1, len(languages))
    counts = (scored.filter("_fit is not null").select("_host", F.array_position(fits, F.array_max(fits)).alias("k"))
              .groupBy("_host", "k").agg(F.count("*").alias("n")))
    path = scratch_path(spark, "host-languages")
    counts.write.parquet(path)
    counts = spark.read.parquet(path)
    total = {r.k: r.n for r in counts.groupBy("k").agg(F.sum("n").alias("n")).collect()}
    everywhere = [(total.get(k + 1, 0) + 1) / (sum(total.values()) + len(languages)) for k in range(len(languages))]
    prior = counts.groupBy("_host").agg(F.array(*[
        F.log((F.sum(F.when(F.col("k") == k + 1, F.col("n")).otherwise(0)) + weight * p) / (F.sum("n") + weight))
        for k, p in enumerate(everywhere)]).alias("_prior"))
    path = scratch_path(spark, "host-priors")
    prior.write.parquet(path)

    def hint(column: str) -> list[Column]:
        known = F.col(column)
        other = (1 - trust) / max(1, len(languages) - 1)
        return [F.when(known == name, float(np.log(trust))).when(known.isin(languages), float(np.log(other))).otherwise(0.0) for name in languages]

    said = hint("_declared")
    score = F.array(*[F.get("_fit", F.lit(k)) + F.coalesce(F.get("_prior", F.lit(k)), F.lit(float(np.log(everywhere[k])))) + a + b
                      for k, (a, b) in enumerate(zip(said, hint("_suffix"), strict=True))])
    joined = (scored.join(spark.read.parquet(path), "_host", "left").withColumn("_score", score)
              .withColumn("_best", F.array_max("_score")))
    # Text in no language contradicts a declared one, just as text in another language does.
    contradicted = F.when(F.col("_declared").isin(languages), float(np.log((1 - trust) / max(1, len(languages) - 1)))).otherwise(0.0)
    best = F.array_max(F.array(*[F.get("_fit", F.lit(k)) + a for k, a in enumerate(said)]))
    accepted = F.coalesce(best > F.element_at("_fit", -1) + contradicted, F.lit(False))
    confidence = 1 / F.aggregate("_score", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("_best")))
    return (joined.withColumns({"_accepted": accepted, "_confidence": confidence, "_language": F.get(names, (F.array_position("_score", F.col("_best")) - 1).cast("int"))})
            .select("row.*",
                    F.when(F.col("_accepted"), F.col("_language")).alias("language"),
                    F.when(F.col("_accepted"), F.col("_confidence")).alias("confidence"), F.col("_accepted").alias("accepted")))
