"""Judging web addresses by the path templates of their host.

Paths of a host form a tree of segments.  Variable segments (numbers, long
hexadecimal names, rare values) become wildcards, sibling branches whose
labelled addresses look alike are merged, and a template is rejected when its
share of good labelled addresses, smoothed towards its host, is low.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubtide.session import materialize

#: (verdict, host, path): a rule covers its host with all subdomains and every path that starts with its own.
Rule = tuple[str, str, str]


def host_of(url: Column) -> Column:
    """Host in lower case; empty for NULL and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """Path up to ``?`` or ``#``; empty for NULL and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that covers an address, as a struct (rule, verdict), else NULL."""
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        covers = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(covers, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def readable(html: Column) -> Column:
    """Whether a page's text reads like text; NULL for pages without words.

    At most half of its words may be odd, which are those with two symbols in
    a row or nothing but symbols, and a tenth of its words must differ.
    """
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&nbsp;", " ")
    text = F.regexp_replace(text, r"&(?!amp|lt|gt|quot)[A-Za-z]{2,8};", "e")  # mostly accented letters
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    odd = F.filter(words, lambda w: w.rlike(r"[!-/:-@\[-`{-~]{2}|^[^\p{L}\p{N}]+$"))
    return F.when(F.size(words) > 0, (2 * F.size(odd) <= F.size(words)) & (10 * F.size(F.array_distinct(words)) >= F.size(words)))


def path_shape(path: Column, depth: int) -> Column:
    """The first ``depth`` segments, with ids replaced by ``*``, and ``**`` for deeper ones."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    ids = r"^[0-9]+(\.|$)|[0-9]{3}|^[0-9a-fA-F-]{16}"
    shape = F.transform(F.slice(segments, 1, depth), lambda s: F.when(s.rlike(ids), F.lit("*")).otherwise(s))
    return F.when(F.size(segments) > depth, F.concat(shape, F.array(F.lit("**")))).otherwise(shape)


def template_purity(urls: DataFrame, depth: int = 3, rare_share: float = 0.02,
                    prior: float = 0.5, weight: float = 4.0) -> DataFrame:
    """Purity of every path template of every host.

    ``urls`` has host, shape (see :func:`path_shape`) and good, a boolean
    label or NULL.  Returns (host, shape, template, purity), one row for each
    host and shape.  A literal segment that holds less than ``rare_share`` of
    its parent's addresses becomes a wildcard, so a node keeps at most
    1 / ``rare_share`` literal branches.  Siblings, ordered by purity, join one
    branch while neighbours differ by less than two standard errors; those
    without any label join each other only.
    ``weight`` labelled addresses count for the host's own level, and for
    ``prior`` behind it.
    """
    tree = (urls.groupBy("host", "shape")
            .agg(F.count("*").alias("n"), F.count("good").alias("labelled"),
                 F.sum(F.when(F.col("good"), 1).otherwise(0)).alias("clean"))
            .withColumn("template", F.lit("")))
    tree = materialize(tree)
    for level in range(depth + 1):
        tree = tree.withColumn("segment", F.get("shape", F.lit(level)))
        node = ["host", "template"]
        branches = (tree.filter("segment is not null").groupBy(*node, "segment")
                    .agg(*[F.sum(c).alias(c) for c in ("n", "labelled", "clean")]))
        parents = branches.groupBy(*node).agg(F.sum("n").alias("all"))
        literal = (branches.join(parents, node)
                   .filter((F.col("n") >= rare_share * F.col("all")) & ~F.col("segment").isin("*", "**"))
                   .withColumn("known", F.col("labelled") > 0)
                   .withColumn("share", (F.col("clean") + weight * prior) / (F.col("labelled") + weight))
                   .withColumn("error", F.expr(f"0.25 / (labelled + {weight})")))
        ordered = Window.partitionBy(*node, "known").orderBy("share", "segment")
        apart = F.col("share") - F.lag("share").over(ordered) >= 2 * F.sqrt(F.col("error") + F.lag("error").over(ordered))
        alike = (literal.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
                 .withColumn("branch", F.sum("apart").over(ordered)))
        named = (alike.groupBy(*node, "known", "branch").agg(F.sort_array(F.collect_set("segment")).alias("names"))
                 .select(*node, F.explode("names").alias("segment"), F.array_join("names", "|").alias("name")))
        tree = materialize(tree.join(named, [*node, "segment"], "left")
                .withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(
                    F.concat("template", F.lit("/"), F.coalesce("name", F.when(F.col("segment") == "**", "**").otherwise("*")))))
                .drop("name"))
    templates = tree.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("clean").alias("clean"))
    own = (F.col("clean") + weight * prior) / (F.col("labelled") + weight)
    hosts = templates.groupBy("host").agg(((F.sum(own) + prior * weight) / (F.count("*") + weight)).alias("level"))
    purity = (templates.join(hosts, "host")
              .select("host", "template", ((F.col("clean") + weight * F.col("level")) / (F.col("labelled") + weight)).alias("purity")))
    return tree.select("host", "shape", "template").join(purity, ["host", "template"])


def judge_urls(pages: DataFrame, rules: Sequence[Rule], depth: int = 3, least_purity: float = 0.3) -> DataFrame:
    """Allow or block every page by rule, or else by the purity of its path template.

    ``pages`` needs page_id and url, and may have html; its other columns are
    left out.  The rules label the addresses they cover, and the text of the
    page labels all others (see :func:`readable`).  Those labels tell the
    purity of the templates.  Returns page_id, host, path, rule, verdict, template and
    purity, one row for each row of ``pages``, repeated ones included.  An
    address without ``://`` has an empty host and path and is judged by that
    host's template.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    quality = readable(F.col("html")) if "html" in pages.columns else F.lit(None).cast("boolean")
    parsed = (pages.select("page_id", host.alias("host"), path.alias("path"), quality.alias("readable"))
              .withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn("shape", path_shape(F.col("path"), depth)))
    labelled = parsed.select("host", "shape", F.coalesce(F.col("matched.verdict") == "allow", "readable").alias("good"))
    purity = template_purity(labelled, depth)
    by_template = F.when(F.col("purity") < least_purity, "block").otherwise("allow")
    return (parsed.join(purity, ["host", "shape"], "left")
            .select("page_id", "host", "path", F.col("matched.rule").alias("rule"),
                    F.coalesce("matched.verdict", by_template).alias("verdict"), "template", "purity"))
