"""Document scores against plain Python counts on small made-up texts."""

import math
from collections import Counter
from pathlib import Path

import pytest

from hubtide.llm import lm_scoring


def test_losses_are_cross_entropies_of_bigram_models(spark):
    texts = {0: "a b a b c", 1: "b c a", 2: "c c b a vile", 3: "vile a vile b", 4: "", 5: "rare"}
    bad = {2, 3}
    pairs = {i: list(zip(["", *t.split()], t.split(), strict=False)) for i, t in texts.items()}
    word = Counter(w for p in pairs.values() for _, w in p)
    general, target = (Counter(p for i in ids for p in pairs[i]) for ids in (texts, bad))

    def loss(doc, own):
        total = 0.0
        for v, w in pairs[doc]:
            seen = [sum(n for (a, _), n in c.items() if a == v) for c in (general, target)]
            p = (general[v, w] + 4 * word[w] / word.total()) / (seen[0] + 4)
            total -= math.log((target[v, w] + 4 * p) / (seen[1] + 4) if own else p)
        return pytest.approx(total / len(pairs[doc]), abs=1e-6) if pairs[doc] else None

    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in bad)) for i in texts], "doc_id long, toxic int")
    got = lm_scoring.score_documents(docs, labels, {"toxic": "toxic = 1"}).collect()
    assert {r.doc_id: (r.n_tokens, r.background_loss, r.toxic_loss) for r in got} == {i: (len(pairs[i]), loss(i, False), loss(i, True)) for i in texts}


def test_every_word_and_pair_counts(spark):
    texts = [" ".join(f"w{k}x{i}" for k in range(2000)) for i in range(50)]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1)], "doc_id long, toxic int")
    counts = lm_scoring.count_bigrams(docs, labels, {"toxic": "toxic = 1"})
    assert counts.select("word").distinct().count() == counts.count() == 100_000
    assert len(lm_scoring.score_documents(docs, labels, {"toxic": "toxic = 1"}).collect()) == 51


def test_pairs_are_not_left_on_disk(spark):
    def size():
        return sum(f.stat().st_size for f in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*") if f.is_file())

    docs = spark.createDataFrame([(i, " ".join(f"w{k}x{i}" for k in range(2000))) for i in range(50)], "doc_id long, text string")
    before = size()
    lm_scoring.score_documents(docs, spark.createDataFrame([(0, 1)], "doc_id long, toxic int"), {"toxic": "toxic = 1"})
    assert size() - before < 500_000  # 100,000 pairs take five bytes or more each
