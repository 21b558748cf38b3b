"""Templates judged by the text of their pages, which is made up."""

from hubtide.llm import url_templates


def test_templates_of_unreadable_pages_are_blocked_without_a_rule(spark):
    good = "<html><script>var a=1;;</script><p>The old lamp stands by the harbour, d&eacute;j&agrave; vu.</p></html>"
    bad = ["<p>WIN!! CASH$$ now### click%%% here***</p>", "<p>" + "pills " * 50 + "</p>"]
    rows = [(i, f"http://site.test/{'news' if i % 2 else 'deals'}/{i}", good if i % 2 else bad[i // 2 % 2]) for i in range(80)]
    pages = spark.createDataFrame([*rows, (80, "http://other.test/a", None)], "page_id long, url string, html string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_templates.judge_urls(pages, []).collect()}
    assert got == {i: (None, "allow" if i % 2 or i == 80 else "block") for i in range(81)}
