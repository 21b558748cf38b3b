"""Dropping documents that hold benchmark passages; all texts are made up."""

import corpus_pipeline


def test_contaminated_documents_without_an_id_go(spark, workdir):
    item = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    rows = [(None, f"start {item} end"), (None, "clean text"), (1, item), (1, "same id but clean"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_benchmarks(spark, docs, workdir).collect()
    assert {tuple(r) for r in kept} == {(None, "clean text"), (1, "same id but clean"), (2, None)}
