"""Near words and their usual forms against plain comparisons of all pairs."""

import re
from collections import Counter

import numpy as np
import pytest

from hubtide.llm import spelling_variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.fixture(scope="module")
def counts():
    """Made-up words that share beginnings and ends, with letters beyond ASCII."""
    rng = np.random.default_rng(3)
    words = {"".join(rng.choice(list("abé"), rng.integers(5, 9))) for _ in range(400)} | {"harbour", "harbor", "harbors", "harbuor", "aaaaa", "aaaaaa"}
    return {w: int(2 ** rng.integers(2, 12)) for w in sorted(words)}


@pytest.mark.parametrize("block", [7, 1024])
def test_near_words_are_all_pairs_one_edit_apart(spark, counts, block):
    got = spelling_variants.near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), block).collect()
    assert sorted((r.word, r.near) for r in got) == sorted((a, b) for a in counts for b in counts if near(a, b))
    assert all(counts[r.word] == r.n and counts[r.near] == r.near_n for r in got)


def test_forms_and_roots(spark, counts):
    table = spark.createDataFrame([(n, w, "x") for w, n in counts.items()], "n long, word string, root string")
    got = {r.word: r for r in spelling_variants.group_variants(table).collect()}
    form = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
        assert got[word].n_near == len(others)
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        assert (got[word].form, got[word].root, got[word].form_n) == (form[word], root, counts.get(form[word]))
    assert len(got) == len(counts) and any(form[f] for f in form.values() if f)


def test_counted_words(spark):
    texts = ["Ärger, ärger ÄRGER", "Lampe lampe-LAMPE lampe_x", None, "", "kurz kurz kurz", "\U0001F600 lampe" * 3000]
    docs = spark.createDataFrame([(t, 1) for t in texts * 2], "text string, n int")
    expected = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts * 2 for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    got = {r.word: r.n for r in spelling_variants.count_words(docs).collect()}
    assert got == {w: n for w, n in expected.items() if n >= 3 and len(w) >= 5}


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling_variants.group_variants(spelling_variants.count_words(docs)).count() == 0
    assert spelling_variants.group_variants(spelling_variants.count_words(docs.limit(0))).count() == 0
