"""Judge URLs by rules and, where none fits, by the template of their path.

The paths of each host form a tree.  Going down level by level, a segment whose
labelled pages are better or worse than its siblings' stays apart.  Of the others,
common ones are merged, and rare ones become a wildcard.  What is left of a
path is its template.  A template is blocked when too few of its labelled pages
are good, with the share smoothed by that of the host and of all pages.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved

# (host, path, verdict): a rule fits its host and all subdomains.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class TreeSettings:
    """How templates are made and judged.

    A segment of at least ``least_pages`` pages stays as it is when its share of good
    pages is more than ``alike`` standard errors from the siblings'.  Otherwise it is
    merged if at least ``least_share`` of its siblings' pages have it.
    ``prior_pages`` weighs the wider share in a template's own, and below
    ``least_good`` it is blocked.
    """

    least_pages: int = 20
    least_share: float = 0.02
    alike: float = 2.0
    prior_pages: float = 10.0
    least_good: float = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://`` or for null."""
    rest = F.when(url.contains("://"), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise(F.lit(""))
    rest = F.coalesce(F.regexp_extract(rest, r"(?s)^[^?#]*", 0), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.substr(rest, F.length(host) + 1)


def matched_rule(host: Column, path: Column, rules=RULES) -> Column:
    """A struct (length, rule, verdict) of the longest rule that fits, or null."""
    fits = [
        F.when(((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p)),
               F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for h, p, v in rules
    ]
    return F.array_max(F.array(*fits))


def path_templates(pages: DataFrame, settings: TreeSettings) -> DataFrame:
    """``pages(host, path, good, ...)`` with the ``template`` of each path.

    ``good`` is 1, 0 or, without a label, null.  In a template ``*`` stands for any
    segment and ``+`` for any of the merged ones.  A branch is followed down as long
    as its labelled pages further below are partly good and partly bad.
    """
    segments = F.filter(F.split(F.col("path"), "/"), lambda x: x != "")
    rows = saved(pages.withColumns({"_segments": segments, "template": F.lit("")}), "paths")
    ended, level = [], 0
    while True:
        ended.append(rows.where(F.size("_segments") <= level))
        rows = rows.where(F.size("_segments") > level).withColumn("_segment", F.get("_segments", F.lit(level)))
        counts = rows.groupBy("host", "template", "_segment").agg(
            F.count(F.lit(1)).alias("n"), F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0)).alias("n_good"))
        mixed = counts.groupBy("host", "template").agg(F.sum("n").alias("all_n"), F.sum("labelled").alias("all_labelled"), F.sum("n_good").alias("all_good"))
        mixed = mixed.where((F.col("all_n") >= settings.least_pages) & (F.col("all_good") > 0) & (F.col("all_good") < F.col("all_labelled")))
        share = (F.col("all_good") + 1) / (F.col("all_labelled") + 2)
        error = F.sqrt(share * (1 - share) / F.greatest("labelled", F.lit(1)))
        alike = (F.col("labelled") == 0) | (F.abs(F.col("n_good") / F.greatest("labelled", F.lit(1)) - share) <= settings.alike * error)
        common = F.col("n") >= settings.least_share * F.col("all_n")
        # a mixed branch without a segment of enough pages still has a row, with a null segment
        names = saved(mixed.join(counts.where(F.col("n") >= settings.least_pages), ["host", "template"], "left").select(
            "host", "template", "_segment", F.when(~alike, F.col("_segment")).when(common, "+").alias("_name")), "segments")
        if names.isEmpty():
            break
        rows = saved(rows.join(names, ["host", "template", "_segment"], "left").withColumn(
            "template", F.concat("template", F.lit("/"), F.coalesce("_name", F.lit("*")))).drop("_name", "_segment"), "paths")
        level += 1
    rest = F.repeat(F.lit("/*"), F.size("_segments") - level)
    ended.append(rows.withColumn("template", F.concat("template", rest)).drop("_segment"))
    return reduce(DataFrame.unionByName, ended).drop("_segments")


def judged_urls(pages: DataFrame, url_col: str = "url", good_col: str = "good", rules=RULES,
                settings: TreeSettings | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``template``, ``good_share`` and ``verdict``.

    The longest rule that fits decides; ``rule`` is null where none does, and
    then the template's ``good_share`` does.  Without any labels all is
    allowed.  A null URL, or one without ``://``, has an empty host and path.
    The URL and ``good_col`` columns are left out; columns of the new names are replaced.
    """
    settings = settings or TreeSettings()
    host, path = host_and_path(F.col(url_col))
    others = [c for c in pages.columns if c not in (url_col, good_col, "host", "path", "rule", "template", "good_share", "verdict")]
    rows = pages.select(F.struct(*others).alias("_row"), host.alias("host"), path.alias("path"), F.col(good_col).cast("int").alias("good"))
    rows = saved(path_templates(rows, settings), "templates")
    template = rows.groupBy("host", "template").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("n_good"))
    by_host = template.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("n_good").alias("host_good"))
    every = by_host.agg(((F.sum("host_good") + 1) / (F.sum("host_n") + 1)).alias("every"))
    weight = settings.prior_pages
    host_share = (F.col("host_good") + weight * F.col("every")) / (F.col("host_n") + weight)
    judged = template.join(by_host.join(F.broadcast(every)), "host").select(
        "host", "template", ((F.col("n_good") + weight * host_share) / (F.col("n") + weight)).alias("good_share"))
    found = matched_rule(F.col("host"), F.col("path"), rules)
    by_template = F.when(F.col("good_share") < settings.least_good, "block").otherwise("allow")
    return rows.join(judged, ["host", "template"]).select(
        "_row.*", "host", "path", found["rule"].alias("rule"), "template", "good_share", F.coalesce(found["verdict"], by_template).alias("verdict"))
