"""Preparing a corpus of documents for training, in five stages.

Each stage takes (spark, docs, folder) and works on all documents that the one
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubtide.llm import jaccard_join, language, phrase_index, queries, secret_scan
from hubtide.session import DROP_SHUFFLES, configure, scratch_path


def _prepare(spark: SparkSession) -> None:
    """Settings for all stages: each one's shuffle files go when its result is written, not during the next."""
    configure(spark).conf.set(DROP_SHUFFLES, "true")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in no language, and note the language found."""
    _prepare(spark)
    found = language.identify(docs, language.learn_languages(docs)).filter("accepted")
    return found.withColumn("lang", F.col("language")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    _prepare(spark)
    groups = jaccard_join.near_duplicate_groups(docs)
    first = groups.filter("doc_id <=> component_id").select(F.coalesce("doc_id", F.lit(-1)).alias("_doc"), F.col("digest").alias("_digest"))
    keyed = docs.withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "_digest": F.xxhash64("text")})
    return keyed.join(first, ["_doc", "_digest"], "left_semi").dropDuplicates(["_doc", "_digest"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    _prepare(spark)
    tests = spark.read.parquet(f"{folder}/benchmark.parquet")
    # A key of id and text is never NULL and tells apart documents that share an id.
    key = F.xxhash64("doc_id", "text")
    hit = (phrase_index.find_passages(phrase_index.build_index(docs.withColumn("doc_id", key)), tests)
           .filter("n_hit > 0").select(F.col("doc_id").alias("_key")).distinct())
    path = scratch_path(spark, "contaminated")
    hit.write.parquet(path)
    return docs.withColumn("_key", key).join(spark.read.parquet(path), "_key", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark; no document goes."""
    _prepare(spark)
    found = secret_scan.find_secrets(docs, secret_scan.learn_formats(docs))
    return secret_scan.redact(found).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    _prepare(spark)
    return queries.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one keeps."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
