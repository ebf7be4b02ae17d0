"""Allow or block URLs by host rules and, where no rule fits, by learned path templates.

A rule names a host and a path prefix.  It fits that host and its subdomains,
and the longest fitting rule decides.  Pages decided by a rule are the labelled
examples for the rest.  Per host, paths form a tree of templates:

1. A segment that looks generated (digits, long hexadecimal text) becomes the
   wildcard ``*``.
2. Sibling branches whose shares of blocked examples do not differ by a
   two-proportion test merge into one branch ``*alike``.
3. Rare branches without examples merge into one branch ``*rare`` where a parent
   has very many.  They stay apart from branches with examples, so the size of a
   host does not change a verdict.
4. A template is rejected when its smoothed share of blocked examples reaches
   ``purity``.  Smoothing adds ``PRIOR`` examples at the overall blocked share of
   all examples, capped below the limit, so a template needs evidence of its own.

Branches are as deep as the deepest rule and at least ``DEPTH`` segments; deeper segments
share the branch ``**``.  Pages of different rules part within that depth, so a blocked
section never shares a branch with its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.graph import settle

DEPTH = 3
PRIOR = 4.0
MANY = 50
GENERATED = r"^[0-9]+([._-][0-9]+)*(\.[a-z]{2,5})?$|^[0-9a-f-]{16,}$"


def url_host(url: str) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or NULL.  Rules map text
    such as ``example.net/en/`` to ``allow`` or ``block``."""
    out = None
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        value = F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))
        out = F.when(fits, value) if out is None else out.when(fits, value)
    return out if out is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def rule_depth(rules: dict[str, str]) -> int:
    """Path segments that branches need so that no two rules share one."""
    return max([DEPTH, *(len([s for s in rule.split("/")[1:] if s]) for rule in rules)])


def _branches(path: Column, depth: int) -> Column:
    """The first ``depth`` segments of a path, generated ones as ``*`` and deeper ones as one ``**``."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    named = F.transform(F.slice(parts, 1, depth),
                        lambda s: F.when(F.lower(s).rlike(GENERATED), F.lit("*")).otherwise(s))
    return F.when(F.size(parts) > depth, F.concat(named, F.array(F.lit("**")))).otherwise(named)


def _merge_level(nodes: DataFrame, level: int, depth: int) -> DataFrame:
    """Replace segment ``level`` by ``*alike`` where the branch does not differ from its labelled
    siblings, and by ``*rare`` where it is one of many and has no examples.
    nodes: host, raw, branches, blocked, allowed, pages."""
    segment = F.try_element_at("branches", F.lit(level))
    here = nodes.where(F.size("branches") >= level)
    above = F.slice("branches", 1, level - 1)
    siblings = here.groupBy("host", above.alias("above"), segment.alias("segment")).agg(
        F.sum("blocked").alias("b"), F.sum("allowed").alias("a"), F.sum("pages").alias("n"))
    parents = siblings.groupBy("host", "above").agg(
        F.sum("b").alias("all_b"), F.sum("a").alias("all_a"), F.sum("n").alias("all_n"),
        F.count(F.lit(1)).alias("width"))
    labelled, others = F.col("b") + F.col("a"), F.col("all_b") + F.col("all_a") - F.col("b") - F.col("a")
    pooled = F.col("all_b") / (F.col("all_b") + F.col("all_a"))
    gap = F.abs(F.col("b") / labelled - (F.col("all_b") - F.col("b")) / others)
    noise = F.sqrt(pooled * (1 - pooled) * (1 / labelled + 1 / others))
    alike = F.when((labelled > 0) & (others > 0), gap <= 1.96 * noise).otherwise(F.lit(False))
    rare = (labelled == 0) & (F.col("width") > MANY) & (F.col("n") * MANY < F.col("all_n"))
    generic = (siblings.join(parents, ["host", "above"]).where(rare | alike)
               .select("host", "above", "segment", F.when(alike, "*alike").otherwise("*rare").alias("generic")))
    marked = nodes.withColumn("above", above).withColumn(
        "segment", segment).join(
            generic, ["host", "above", "segment"], "left")
    changed = F.when(F.col("generic").isNotNull(), F.concat(above, F.array("generic"), F.slice(
        "branches", level + 1, depth + 1))).otherwise(F.col("branches"))
    return marked.select("host", "raw", changed.alias("branches"), "blocked", "allowed", "pages")


def judge_urls(pages: DataFrame, rules: dict[str, str], purity: float = 0.9, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """One row per page: id, host, path, rule, verdict, template and template_purity.

    The rule's verdict wins; without one, the page is blocked when its template's
    smoothed share of blocked examples is at least ``purity``.  A NULL URL, or one
    without ``://``, has an empty host and path and is judged like any other.
    """
    host, path, depth = url_host(url_col), url_path(url_col), rule_depth(rules)
    read = settle(pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
                  .withColumn("hit", fitting_rule(rules, F.col("host"), F.col("path")))
                  .withColumn("raw", _branches(F.col("path"), depth)), "url_templates")
    nodes = read.groupBy("host", "raw").agg(
        F.count_if(F.col("hit.verdict") == "block").alias("blocked"),
        F.count_if(F.col("hit.verdict") == "allow").alias("allowed"),
        F.count(F.lit(1)).alias("pages")).withColumn("branches", F.col("raw"))
    for level in range(1, depth + 1):
        nodes = settle(_merge_level(nodes, level, depth), "url_templates")
    total = nodes.agg(F.sum("blocked"), F.sum("allowed")).first()
    known = (total[0] or 0) + (total[1] or 0)
    prior = min((total[0] or 0) / known if known else 0.0, purity / 2)
    templates = nodes.groupBy("host", "branches").agg(F.sum("blocked").alias("b"), F.sum("allowed").alias("a"))
    share = (F.col("b") + PRIOR * prior) / (F.col("b") + F.col("a") + PRIOR)
    judged = (nodes.select("host", "raw", "branches")
              .join(templates.select("host", "branches", share.alias("purity")), ["host", "branches"])
              .select(F.col("host").alias("_host"), F.col("raw").alias("_raw"),
                      F.concat(F.lit("/"), F.array_join("branches", "/")).alias("template"), "purity"))
    return (read.join(judged, (F.col("host") == F.col("_host")) & (F.col("raw") == F.col("_raw")))
            .select(F.col("id").alias(id_col), "host", "path", F.col("hit.rule").alias("rule"),
                    F.coalesce("hit.verdict", F.when(F.col("purity") >= purity, "block").otherwise("allow"))
                    .alias("verdict"), "template", F.col("purity").alias("template_purity")))
