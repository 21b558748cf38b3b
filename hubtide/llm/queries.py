"""Corpus preparation over a folder of Parquet tables.

Each function takes the session and the folder that holds ``documents``,
``pages``, ``embeddings``, ``benchmark`` and ``labels``, and covers the whole
table.  Texts never appear in the results, only ids, counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubtide.llm import (jaccard_join, language, lm_scoring, packing, phrase_index, quality_rules,
                         repeated_text, secret_scan, shards, url_templates, vector_search)
from hubtide.session import configure

#: Which hosts and paths to allow or block whatever their template's record.
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rule or by its path template."""
    return url_templates.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a uniform shuffle into 40 shards of equal row counts."""
    placed = shards.shuffle_into_shards(_table(spark, folder, "documents"), 40)
    return placed.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    docs = _table(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.learn_formats(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "format")
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every document's token ids in training sequences of 4096 tokens.

    ``tokenizers`` is the folder of tokenizer files, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    return pack_documents(_table(spark, folder, "documents"), tokenizers)


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``; see :func:`packed_sequences`."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.tokenize(docs, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much better models of clean and of toxic documents predict each document than a general one.

    ``keep`` is false for documents that the toxic model predicts better.
    """
    scored = lm_scoring.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"),
                                        {"clean": "quality = 1 and toxic = 0", "toxic": "toxic = 1"})
    return scored.withColumn("keep", F.coalesce(F.col("toxic_gain") <= 0, F.lit(True)))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.near_duplicate_groups(_table(spark, folder, "documents"), 3, 90).drop("digest")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = vector_search.quantised(_table(spark, folder, "embeddings"))
    return vector_search.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 400-byte strings that occur again."""
    return (repeated_text.remove_repeated_text(_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from its text, declared language and source."""
    docs = _table(spark, folder, "documents")
    return language.identify(docs, language.learn_languages(docs)).select("doc_id", "lang", "language", "confidence", "accepted")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item."""
    found = phrase_index.find_passages(phrase_index.build_index(_table(spark, folder, "documents")), _table(spark, folder, "benchmark"), slop=5)
    names = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass all quality rules, with the counts that the basic rules go by."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality_rules.judge(_table(spark, folder, "documents"), measures=counts)
    return judged.select("doc_id", *counts, F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words").alias("base_failed"),
                         F.isnull("broken_rule").alias("kept"))
