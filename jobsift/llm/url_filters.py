"""URL verdicts from editorial rules and, where none fits, from learned path templates.

Each host has a tree of path segments. A segment value seen often enough under
its parent stays as it is; all others, such as article numbers, become the wildcard
`*`. The tree grows level by level while any branch has enough pages to split. Every template has labelled pages (good or bad). Sibling branches whose share
of good pages doesn't differ significantly from that of their parent are merged with
it; the others stand alone. A template is blocked if its share of good pages, smoothed
towards its host's, is too low.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.sources.tables import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class TemplateSettings:
    support: int = 30  # times a segment value must occur under its parent to stay
    differs: float = 3.0  # standard errors that set a branch apart from its parent
    prior: float = 20.0  # pages that the host's share counts for
    least_good: float = 0.5


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without a url or a `://` in it."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*+", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*+", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule `host/path` that fits: its host or a subdomain, and a path that starts with its path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the last one tested comes first in the result
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def path_templates(pages: DataFrame, how: TemplateSettings) -> DataFrame:
    """Add `template` to rows with host and path: the host, then each segment or its wildcard."""
    columns = pages.columns
    pages = pages.withColumn("segments", F.split(F.regexp_replace("path", "^/", ""), "/")).withColumn("template", F.col("host"))
    pages, k = materialize(pages.sparkSession, pages, "url-templates"), 0
    while not pages.where(F.size("segments") > k).groupBy("template").count().where(F.col("count") >= how.support).isEmpty():
        pages = pages.withColumn("segment", F.coalesce(F.get("segments", F.lit(k)), F.lit("")))
        common = pages.where(F.size("segments") > k).groupBy("template", "segment").count().where(F.col("count") >= how.support).select("template", "segment", F.lit(True).alias("common"))
        pages = pages.join(common, ["template", "segment"], "left")
        step = F.when(F.size("segments") <= k, "").when(F.col("segment") == "", "/").otherwise(F.concat(F.lit("/"), F.when(F.col("common"), F.col("segment")).otherwise("*")))
        pages = pages.select(*columns, "segments", F.concat("template", step).alias("template"))
        pages, k = materialize(pages.sparkSession, pages, "url-templates"), k + 1
    # What is left is too rare to stay under any parent.
    rest = F.transform(F.slice("segments", k + 1, F.greatest(F.size("segments") - k, F.lit(0))), lambda s: F.when(s == "", "/").otherwise("/*"))
    return pages.select(*columns, F.concat("template", F.array_join(rest, "")).alias("template"))


def template_purity(pages: DataFrame, how: TemplateSettings) -> DataFrame:
    """(template, purity) from the labelled rows of `pages` (template, host, good: 1, 0 or null)."""
    def pool(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))

    own = pages.groupBy("host", "template").agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("good").alias("n"))
    own = own.withColumn("parent", F.regexp_replace("template", "/[^/]*$", ""))
    everywhere = pool(own).select(F.col("good").alias("all_good"), F.col("n").alias("all_n"))
    hosts = pool(own, "host").withColumnsRenamed({"good": "host_good", "n": "host_n"})
    parents = pool(own, "host", "parent").withColumnsRenamed({"good": "parent_good", "n": "parent_n"})
    rows = own.join(parents, ["host", "parent"]).join(hosts, "host").join(F.broadcast(everywhere))  # one row of totals

    def share(good: str, n: str, towards: Column) -> Column:
        return (F.col(good) + how.prior * towards) / (F.col(n) + how.prior)

    overall = F.coalesce(F.try_divide("all_good", "all_n"), F.lit(1.0))
    host = share("host_good", "host_n", overall)
    parent = share("parent_good", "parent_n", host)
    error = F.sqrt(parent * (1 - parent) / F.greatest("n", F.lit(1)))
    apart = F.abs(F.try_divide("good", "n") - parent) > how.differs * error
    return rows.select("template", F.when(apart, share("good", "n", host)).otherwise(parent).alias("purity"))


def judge_urls(pages: DataFrame, rules: dict[str, str], how: TemplateSettings = TemplateSettings()) -> DataFrame:
    """page_id, host, path, rule, verdict, template and purity, one row for each row of `pages`.

    `pages` has page_id, url and good (1, 0 or null where not labelled). `rules` maps `host/path` to allow
    or block; the longest fitting one decides, otherwise the template's purity. Without any labels all is
    allowed. A null url or one without `://` has an empty host and path, which form one template.
    """
    host, path = split_url(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), "good")
    rows = path_templates(rows, how)
    rows = rows.join(template_purity(rows, how), "template", "left").withColumn("rule", longest_rule(rules, F.col("host"), F.col("path")))
    learned = F.when(F.col("purity") < how.least_good, "block").otherwise("allow")
    stated = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule")) if rules else F.lit(None)
    return rows.select("page_id", "host", "path", "rule", F.coalesce(stated, learned).alias("verdict"), "template", "purity")
