"""Allow and block rules for urls, spread to pages that redirects and canonical links make equal.

A page that no rule names takes part in its aliases' decision: urls joined by redirects or canonical
links form a group, found as connected components.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.common import ascii_lower
from aerocast.llm.components import connected_components
from aerocast.session import cut_lineage

# (verdict, host, path): a rule holds for its host and all subdomains, below its path.
DEFAULT_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
LINK_TAG = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH_TAG = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_URL = r"(?is)\burl\s*=\s*['\"]?([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null without one.

    Of equally long rules, an allowing one goes first.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0] != "allow", r))
    fits = [F.when(((host == h) | F.endswith(host, F.lit(f".{h}"))) & F.startswith(path, F.lit(p)),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for v, h, p in ordered]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def resolve(page: Column, target: Column) -> Column:
    """The full url of a link ``target`` on the page of url ``page``, which may be relative to it."""
    site = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*([^?#]*/)", 1)
    path = F.when(F.startswith(target, F.lit("/")), target).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), target))
    parts = F.split(F.regexp_extract(path, r"(?s)^[^?#]*", 0), "/", -1)
    # "." stays in the folder and ".." leaves it; at the end of a path they name a folder themselves.
    parts = F.when(F.element_at(parts, -1).isin(".", ".."), F.concat(parts, F.array(F.lit("")))).otherwise(parts)
    walked = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(part == ".", done).when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(part))))
    whole = F.concat(site, F.array_join(walked, "/"), F.regexp_extract(path, r"(?s)^[^?#]*(.*)$", 1))
    return (F.when(F.regexp_like(target, F.lit("^[A-Za-z][A-Za-z0-9+.-]*:")), target)
            .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(page, "^[^:]*:", 0), target))
            .when(F.regexp_like(target, F.lit("^[?#]")), F.concat(F.regexp_extract(page, r"(?s)^[^?#]*", 0), target)).otherwise(whole))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Edges ``a``, ``b`` between a page's url and the urls of its canonical link and its redirect."""
    html, url = F.col(html_col), F.col(url_col)
    targets = F.array(F.regexp_extract(F.regexp_extract(html, LINK_TAG, 0), HREF, 1),
                      F.regexp_extract(F.regexp_extract(html, REFRESH_TAG, 0), REFRESH_URL, 1))
    linked = pages.filter(url.isNotNull() & F.regexp_like(html, F.lit("(?i)canonical|refresh"))).select(
        url.alias("a"), F.explode(targets).alias("b")).filter("b != ''")
    return linked.select("a", resolve(F.col("a"), F.replace("b", F.lit("&amp;"), F.lit("&"))).alias("b"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str, str]] = DEFAULT_RULES,
               url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) added.

    A page's own rule decides. Without one it is blocked if an alias is blocked and none is
    explicitly allowed; ``links`` (``a``, ``b``) names pairs of equal urls, which need not be in
    ``pages``. Null urls fit no rule, have no aliases and are allowed. Columns of ``pages`` with an
    added column's name are replaced.
    """
    def judged(url: Column) -> Column:
        return matching_rule(url_host(url), url_path(url), rules)

    groups = cut_lineage(connected_components(links), "url-groups")
    by_rule = judged(F.col("node"))["verdict"]
    decided = groups.groupBy("component").agg(F.bool_or(by_rule == "block").alias("blocked"), F.bool_or(by_rule == "allow").alias("allowed"))
    blocked = decided.filter("blocked AND NOT coalesce(allowed, false)").select("component")
    aliases = cut_lineage(groups.join(blocked, "component").select(F.col("node").alias("_url"), F.lit(True).alias("_blocked")), "blocked-urls")
    url = F.col(url_col)
    out = pages.withColumns({"host": url_host(url), "path": url_path(url), "_rule": judged(url), "_url": url}).join(aliases, "_url", "left")
    by_alias = F.when(F.col("_blocked"), "block").otherwise("allow")
    return out.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", by_alias)}).drop("_rule", "_url", "_blocked")


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's verdict under the default rules, with its host, path and deciding rule."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return judge_urls(pages.select("page_id", "url"), page_links(pages)).select("page_id", "host", "path", "rule", "verdict")
