"""Empty tables, missing labels, clashing column names and very long texts."""

import time

import pytest

from hubtide.llm import language, secret_scan, shards, vector_search

DOC = "doc_id long, text string, lang string, source string"


def test_languages_without_rows_or_declarations(spark):
    docs = spark.createDataFrame([(1, "Some words here", None, "a"), (2, "12 !", "", "a"), (3, None, None, None)], DOC)
    model = language.learn_languages(docs)
    assert {r.doc_id: (r.language, r.accepted) for r in language.identify(docs, model).collect()} == {1: (None, True), 2: (None, False), 3: (None, False)}
    assert language.identify(docs.limit(0), language.learn_languages(docs.limit(0))).count() == 0


def test_a_very_short_text_does_not_outweigh_its_declaration(spark):
    docs = [(k, "the cat and the hat on the mat " * 3, "en", "a") for k in range(9)] + [(k, "der Hut und die Katze auf der Matte the " * 3, "de", "b") for k in range(10, 19)]
    docs = spark.createDataFrame([*docs, (50, "the", "de", "b"), (51, "the cat and the hat " * 9, "de", "b")], DOC)
    got = {r.doc_id: r.language for r in language.identify(docs, language.learn_languages(docs.filter("doc_id < 50"))).collect()}
    assert (got[50], got[51]) == ("de", "en")


def test_columns_named_like_helpers_survive(spark):
    names = ["_pid", "_order", "_place", "_bin", "_host", "_fit", "row", "ends"]
    rows = [(k, f"the text {k}", "en", "a", *(100 * k + j for j in range(len(names)))) for k in range(20)]
    docs = spark.createDataFrame(rows, ", ".join([DOC, *(f"{n} long" for n in names)]))
    for result in (shards.shuffle_into_shards(docs, 3), language.identify(docs, language.learn_languages(docs))):
        assert result.columns[:len(docs.columns)] == docs.columns
        assert sorted(tuple(r)[:len(rows[0])] for r in result.collect()) == rows


def test_shorter_vectors_are_filled_with_zeros(spark):
    vectors = spark.createDataFrame([(1, [1, 2, 3]), (2, [5]), (3, [0, 1])], "vec_id long, vector array<long>")
    got = vector_search.nearest(vectors, vectors).collect()
    assert sorted((r.query_id, r.vec_id, r.score) for r in got) == [(1, 2, 5), (1, 3, 2), (2, 1, 5), (2, 3, 0), (3, 1, 2), (3, 2, 0)]


def test_secrets_in_a_long_text_take_linear_time():
    ordinary = secret_scan.infer_automaton(["aaaaaaaaaaaa"])
    line = "checksum 0123456789abcdef0123456789abcdef of somethingordinary\n"  # a made-up hash

    def seconds(lines):
        begun = time.perf_counter()
        spans = secret_scan._spans(line * lines, ordinary, ordinary, 1e9)
        assert len(spans) == lines
        return time.perf_counter() - begun
    assert min(seconds(16_000) for _ in range(3)) < 8 * min(seconds(4_000) for _ in range(3))


@pytest.mark.parametrize("spans, free", [([], ["abcdefghijkl", "mnopqrstuvwx"]), ([(0, 0, 3)], ["mnopqrstuvwx"]), ([(0, 0, 20), (1, 1, 2)], []), ([(12, 0, 13)], ["abcdefghijkl", "mnopqrstuvwx"])])
def test_tokens_outside_spans(spans, free):
    assert [m[0] for m in secret_scan._free_tokens("abcdefghijkl mnopqrstuvwx", spans)] == free
