"""Credentials without a keyword; all of them are made up."""

import numpy as np

from hubtide.llm import secret_scan


def test_keys_without_digits_and_short_keys_are_found(spark):
    rng = np.random.default_rng(8)
    parts = ["inter", "nation", "al", "ment", "under", "stand", "ing", "con", "sider", "ation"]
    words = ["".join(rng.choice(parts, 4)) for _ in range(600)]
    words += [w.capitalize() for w in words[:200]]
    known = ["token=" + "".join(rng.choice(list("0123456789abcdef"), 40)) for _ in range(50)]
    texts = [" ".join(words[k::50]) + " " + known[k] for k in range(50)]
    formats = secret_scan.learn_formats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    keys = ["kQzWvXbRtYpLmNcD", "a7Kq9ZxW2mPv", "hTgBnRfVwSxQ", "Zk3vT9qLw8Xs2RbN"]
    plain = f"{words[0]} {words[1].upper()} {'=' * 40} {words[2].capitalize()}"
    docs = spark.createDataFrame([(i, f"{plain} {key} end") for i, key in enumerate(keys)], "doc_id long, text string")
    got = secret_scan.redact(secret_scan.find_secrets(docs, formats)).collect()
    assert [r.text for r in sorted(got)] == [f"{plain} [REDACTED] end"] * len(keys)
