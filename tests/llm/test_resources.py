"""What the jobs leave on disk and how many Python workers a task needs."""

import os

from hubtide.llm import jaccard_join, language, phrase_index
from hubtide.session import shared_dir


def _plan(table) -> str:
    return table._jdf.queryExecution().optimizedPlan().toString()


def test_near_duplicates_delete_their_working_tables(spark):
    words = "the quick brown fox jumps over the lazy dog and runs home to its den before night falls".split()
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words) + " again"), (3, "something else")], "doc_id long, text string")
    before = set(os.listdir(shared_dir(spark)))
    groups = jaccard_join.near_duplicate_groups(docs, 1, 80)
    left = [f for f in set(os.listdir(shared_dir(spark))) - before if f.startswith("hubtide-")]
    assert len(left) == 1 and left[0].startswith("hubtide-sets-")
    assert {r.doc_id: r.component_id for r in groups.collect()} == {1: 1, 2: 1, 3: 3}


def test_texts_are_scored_once_for_their_language(spark):
    docs = spark.createDataFrame([(1, "where are you going tonight", "en", "a"), (2, "wohin gehst du heute abend", "de", "b")],
                                 "doc_id long, text string, lang string, source string")
    accepted = language.identify(docs, language.learn_languages(docs)).filter("accepted")
    assert _plan(accepted).count("ArrowEvalPython") == 1
    assert accepted.count() == 2


def test_all_blocks_of_items_are_searched_in_one_worker(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "five six")], "doc_id long, text string")
    items = spark.createDataFrame([(k, t) for k, t in enumerate(["two three", "five six", "seven"])], "item_id long, text string")
    found = phrase_index.find_passages(phrase_index.build_index(docs), items, block_items=1)
    assert _plan(found).count("MapInArrow") == 1
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found.collect()} == {1: (2, [0]), 2: (2, [1])}
