"""Linked documents of very different sizes."""

from hubtide.llm import jaccard_join


def test_a_set_links_to_one_of_half_its_size(spark):
    rows = [(100 * k + n, " ".join(f"w{k}x{i}" for i in range(n))) for k in range(20) for n in (11, 22)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicate_groups(docs, 1, 50).collect()}
    assert got == {i: i // 100 * 100 + 11 for i, _ in rows}
