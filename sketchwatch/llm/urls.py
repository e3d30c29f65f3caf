"""URL filter by a tree of path templates for each host.

Paths become templates: segments that vary (those with digits, and those of a
branch with very many different ones) turn into wildcards. Sibling branches whose
labelled shares of blocked pages don't differ significantly are merged and share
their evidence. A template is rejected when its smoothed share of blocked pages is
too high. Labels come from rules on hosts and paths, which always take precedence
for the pages that they fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Judges a host with all its subdomains, for paths with this beginning."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))

#: Segments of a path that a template tells apart; what lies deeper is one wildcard.
DEPTH = 4
#: Different segments below one branch from which on they count as variable.
MANY = 50
#: Weight, in pages, of the parent's share in that of a branch.
PRIOR = 10.0
#: Least distance in standard errors at which siblings are told apart.
DIFFERENT = 1.96

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, _URL, i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def rule_of(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of name and verdict."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = (F.concat(F.lit("."), "host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def generalise(templates: DataFrame, depth: int = DEPTH, many: int = MANY) -> DataFrame:
    """Turn the segments of branches with over ``many`` different ones into wildcards.

    Works down the tree, one level at a time, on one row for each host and template.
    """
    for level in range(1, depth + 1):
        parent = F.slice("template", 1, level - 1)
        below = templates.where(F.size("template") >= level).groupBy(
            F.col("host").alias("of_host"), parent.alias("parent")).agg(
            F.approx_count_distinct(F.element_at("template", level)).alias("kinds")).where(F.col("kinds") > many)
        widened = F.transform("template", lambda s, i: F.when((i == level - 1) & F.col("kinds").isNotNull(), "*").otherwise(s))
        templates = templates.join(below, (F.col("host") == F.col("of_host")) & (parent == F.col("parent")), "left").select(
            "host", "segments", widened.alias("template"), "blocked", "labelled")
    return templates


def branch_purity(templates: DataFrame, prior: float = PRIOR, different: float = DIFFERENT) -> DataFrame:
    """Smoothed share of blocked pages for each host and template.

    A branch that doesn't differ from its siblings takes their common share.
    """
    total = templates.agg(F.sum("blocked"), F.sum("labelled")).first()
    base = (total[0] or 0) / total[1] if total[1] else 0.0
    branches = templates.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"))
    hosts = templates.groupBy(F.col("host").alias("of_host")).agg(F.sum("blocked").alias("all_blocked"),
                                                                  F.sum("labelled").alias("all_labelled"))
    both = branches.join(hosts, F.col("host") == F.col("of_host"))
    host_share = (F.col("all_blocked") + prior * base) / (F.col("all_labelled") + prior)
    others = F.col("all_labelled") - F.col("labelled")
    other_share = (F.col("all_blocked") - F.col("blocked")) / F.greatest(others, F.lit(1))
    own_share = F.col("blocked") / F.greatest("labelled", F.lit(1))
    pooled = F.col("all_blocked") / F.greatest("all_labelled", F.lit(1))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest("labelled", F.lit(1)) + 1 / F.greatest(others, F.lit(1))))
    apart = (F.col("labelled") > 0) & (others > 0) & (F.abs(own_share - other_share) > different * error)
    share = F.when(apart, (F.col("blocked") + prior * host_share) / (F.col("labelled") + prior)).otherwise(host_share)
    return both.select("host", "template", share.alias("blocked_share"), (~apart).alias("merged"))


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, reject_from: float = 0.5) -> DataFrame:
    """Verdict of every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``blocked_share``.

    Pages that a rule fits take its verdict and serve as labels for the others. Null
    and malformed URLs have empty host and path and are judged together; repeated rows
    are judged alike; other columns are ignored. Without labels everything is allowed.
    """
    host, path = host_and_path(F.col("url"))
    found = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    known = F.transform(F.slice(parts, 1, DEPTH), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    segments = F.when(F.size(parts) > DEPTH, F.concat(known, F.array(F.lit("**")))).otherwise(known)
    found = found.select("*", rule_of(rules).alias("fitting"), segments.alias("segments"))
    counts = found.groupBy("host", "segments").agg(
        F.count_if(F.col("fitting.verdict") == "block").alias("blocked"), F.count("fitting.verdict").alias("labelled"))
    templates = generalise(counts.withColumn("template", F.col("segments")))
    purity = branch_purity(templates)
    lookup = templates.select("host", "segments", "template").join(purity, ["host", "template"]).select(
        F.col("host").alias("of_host"), F.col("segments").alias("of_segments"), "template", "blocked_share")
    judged = found.join(lookup, (F.col("host") == F.col("of_host")) & (F.col("segments") == F.col("of_segments")), "left")
    method = F.when(F.col("blocked_share") >= reject_from, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fitting.name").alias("rule"),
                         F.coalesce(F.col("fitting.verdict"), method).alias("verdict"),
                         F.array_join("template", "/").alias("template"), "blocked_share")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"))
