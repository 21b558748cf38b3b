"""The configuration program's solutions and bounds, and token ids against the tokenizer itself."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from hubtide.llm import packing


@pytest.mark.parametrize(("counts", "capacity", "optimum"), [
    ({6: 10, 5: 10, 4: 10}, 10, 15),  # 6 + 4 and 5 + 5
    ({7: 9, 4: 9}, 10, 13.5),  # nothing goes with 7
    ({3: 10}, 10, 10 / 3),
    ({1300: 900, 1400: 1000, 2000: 301, 700: 50, 2100: 200}, 4096, None),
    ({k: 1 + k % 7 for k in range(1, 600, 3)}, 600, None),
])
def test_solution_covers_the_demand_near_its_bound(counts, capacity, optimum):
    lengths = np.array(sorted(counts))
    asked = np.array([counts[int(k)] for k in lengths])
    solution, bound = packing.solve_configurations(lengths, asked, capacity)
    covered = np.zeros(len(lengths))
    for items, amount in solution.items():
        assert lengths[list(items)].sum() <= capacity and amount > 0
        np.add.at(covered, list(items), amount)
    assert (covered >= asked - 1e-3).all()
    used = sum(solution.values())
    assert bound <= used + 1e-3 <= bound * 1.03
    if optimum:
        assert bound - 1e-6 <= optimum <= used + 1e-3

    placed, sequences = Counter(), 0
    for items, times in packing.plan_patterns(counts, capacity):
        placed.update({k: n * times for k, n in Counter(items).items()})
        sequences += times
        assert sum(items) <= capacity
    assert placed == counts
    assert bound - 1e-6 <= sequences <= bound * 1.02 + 1


def test_token_ids_are_the_tokenizers_own(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    texts = ["", None, "Plain words, twice: plain WORDS.", "café café ΣΣ 你好 \U0001f600 x_y <|end|> a b\tc\r\n\nd", "one two " * 90, " lead", "can't (stop)...", "İIı ﬁn 1,000.5%"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.tokenize(docs, path, most=50).orderBy("doc_id", "piece").collect()
    for doc, text in enumerate(texts):
        mine = [p for p in pieces if p.doc_id == doc]
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in mine]).tolist()
        assert ids == [*own.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in mine] == list(range(0, len(ids), 50))
        assert [p.length for p in mine] == [len(p.ids) // 4 for p in mine]
