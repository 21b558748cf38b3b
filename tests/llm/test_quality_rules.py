"""Quality measurements against plain loops, and the order of the rules."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from hubtide.llm import quality_rules
from hubtide.llm.quality_rules import Text

WORD = r"[^\x20\x09-\x0D]+"


def plain(text):
    words = re.findall(WORD, text)
    runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    repeated = {j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:k] for k, line in enumerate(lines)), len(repeated))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(1)
    made = [" ".join(rng.choice(["a", "b", "Éa ", "|", "x\n", "\U0001F600", "a\r\n"], n)) for n in (1, 4, 5, 6, 9, 30, 80)]
    return [*made, "one two three four five six seven eight nine ten eleven", "same line\n" * 9, " \n\t ", "", "word " * 20_000, made[5]]


def test_counts_of_every_text(spark, texts):
    rows = [(k, t, "mine") for k, t in enumerate([*texts, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, broken_rule string").repartition(3)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = {r.doc_id: r for r in quality_rules.judge(docs, measures=names).collect()}
    assert len(got) == len(rows)
    for k, text, _ in rows:
        assert tuple(got[k][n] for n in names) == plain(text or "")
        broken = {name for name, breaks in quality_rules.RULES.items() if breaks(Text(text))}
        assert got[k].broken_rule in (broken or {None})
    assert got[7].broken_rule is None


def test_most_rejections_for_the_cost_go_first():
    # Of 100 texts a rejects 50 in 10 s, b the same 50 and 5 more in 20 s, c 10 others in 1 s.
    sets = [([True, True, False], 50), ([False, True, False], 5), ([False, False, True], 10), ([False, False, False], 35)]
    measured = pd.DataFrame([(r, n, [0.1 * n, 0.2 * n, 0.01 * n]) for r, n in sets], columns=["rejected", "n", "seconds"])
    assert quality_rules.cascade_order("abc", measured) == ["c", "a", "b"]


def test_rejected_texts_skip_later_rules(spark):
    def fail(text):
        raise ValueError("asked")
    docs = spark.createDataFrame([("short",)], "text string")
    order = pd.DataFrame({"rejected": [[True, False]], "n": [1], "seconds": [[1.0, 1.0]]})
    rules = {"few words": quality_rules.RULES["few words"], "never": fail}
    assert quality_rules.judge(docs, rules, measured=order).first().broken_rule == "few words"


def test_empty_table(spark):
    assert quality_rules.judge(spark.createDataFrame([], "text string, n_words int"), measures=["n_words"]).count() == 0
