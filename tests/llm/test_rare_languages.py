"""Languages that few documents of a corpus are written in; all texts are made up."""

import numpy as np

from hubtide.llm import language

RARE = {"ru": "Старый фонарь стоит у моря, и рыбаки идут домой.",
        "pl": "Stara latarnia stoi nad morzem, a rybacy wracają do domu przed świtem.",
        "fi": "Vanha majakka seisoo meren rannalla, ja kalastajat palaavat kotiin."}


def test_rare_languages_are_kept(spark):
    rng = np.random.default_rng(6)
    english = "the old lamp stands by a harbour and fishers walk home before dawn with their nets".split()
    rows = [(i, " ".join(rng.choice(english, 800)), "en") for i in range(400)]
    rows += [(1000 + i, text, code) for i, (code, text) in enumerate(RARE.items())]
    rows += [(2000, "qxzj vkwq zzxq jjqv xkcd wqpz vvxj qqzk", "en"), (2001, RARE["pl"], None), (2002, RARE["fi"], "FI-fi")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumnRenamed("lang", "said")
    learned = language.learn_languages(docs.filter("doc_id < 2000"), "said")
    assert learned[0] == ["en", "fi", "pl", "ru"]
    got = {r.doc_id: r.language for r in language.identify(docs, learned, "said", host=None).filter("doc_id >= 399").collect()}
    assert got == {399: "en", 1000: "ru", 1001: "pl", 1002: "fi", 2000: None, 2001: "pl", 2002: "fi"}
