"""Allow or block URLs by rules, and by a tree of path templates where no rule fits.

Paths of a host become templates: segments that vary are wildcards. The tree grows from the host down. At
every level, branches of one parent whose blocked shares are alike are merged and go on as one. A branch is split
further for as long as it holds both blocked and allowed pages, whatever its depth. A template is rejected when its
smoothed blocked share, learned from the pages that rules judge, is over a half.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandflow.llm.tables import written

#: A parent with more different children than this, most of them rare, has variable children.
FAN_OUT = 20
#: Pages' worth of the parent's share that a template's own share is smoothed with.
PRIOR = 5.0
#: Standard errors by which a branch must differ from its parent to be told apart from it.
DISTINCT = 2.0
#: Judged pages that a branch needs below it to be split; fewer can't tell its children apart.
LEAST_JUDGED = 5
WILD = "*"


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a URL; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"(?s)^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in ordered]
    name = F.coalesce(*[F.when(f, F.lit(r.host + r.path)) for f, r in zip(fits, ordered, strict=True)], F.lit(None).cast("string"))
    verdict = F.coalesce(*[F.when(f, F.lit(r.verdict)) for f, r in zip(fits, ordered, strict=True)], F.lit(None).cast("string"))
    return name, verdict


def _segments(path: Column) -> Column:
    """All segments of a path; numbers, hex strings and anything with several digits are wildcards from the start."""
    variable = r"^[0-9]+(\.|$)|[0-9].*[0-9]|^[0-9a-f-]{16,}$"
    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: F.when(s.rlike(variable), WILD).otherwise(s))


_COUNTS = ["pages", "labelled", "blocked", "labelled_below", "blocked_below"]


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in _COUNTS]


def _smoothed(share: Column) -> Column:
    return (F.col("blocked") + PRIOR * share) / (F.col("labelled") + PRIOR)


def _splits() -> Column:
    """Whether the pages that go on below a branch were judged both ways. If not, no child can differ from it."""
    return (F.col("labelled_below") >= LEAST_JUDGED) & (F.col("blocked_below") > 0) & (F.col("blocked_below") < F.col("labelled_below"))


def _with_counts_below(rows: DataFrame, depth: int) -> DataFrame:
    """Add the judged pages whose path has more than ``depth`` segments."""
    longer = F.size("segments") > depth
    return rows.withColumns({f"{c}_below": F.when(longer, F.col(c)).otherwise(0) for c in ("labelled", "blocked")})


def _merged_branches(children: DataFrame) -> DataFrame:
    """The branch that each child (node, name, share of the parent, counts) becomes part of.

    Children of a parent with many rare ones are one wildcard. The others are compared with their parent: those that
    differ by no more than chance are one branch, and those that do differ are merged with others of the same tenth of blocked share.
    """
    fan = children.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.sum("pages").alias("all_pages"))
    variable = (F.col("n") > FAN_OUT) & (F.col("all_pages") < 5 * F.col("n"))
    named = children.join(fan, "node").withColumn("part", F.when(variable, WILD).otherwise(F.col("name"))).drop("n", "all_pages")
    parts = named.groupBy("node", "part").agg(F.first("share").alias("share"), *_sums())
    n, share = F.col("labelled"), F.col("share")
    apart = F.abs(F.col("blocked") - n * share) > DISTINCT * F.sqrt(n * share * (1 - share))
    parts = parts.withColumn("kind", F.when(apart, F.floor(10 * _smoothed(share))).otherwise(-1))
    branches = parts.groupBy("node", "kind").agg(
        F.first("share").alias("share"), F.when(F.count(F.lit(1)) == 1, F.first("part")).otherwise(WILD).alias("label"), *_sums())
    branches = branches.select(
        "node", "kind", "label", F.xxhash64("node", "kind").alias("branch"), _smoothed(F.col("share")).alias("branch_share"), _splits().alias("splits"))
    return named.select("node", "name", "part").join(parts.select("node", "part", "kind"), ["node", "part"]).join(
        branches, ["node", "kind"]).select("node", "name", "label", "branch", "branch_share", "splits")


def _grow(paths: DataFrame) -> DataFrame:
    """The template and blocked share of every distinct path (host, segments, pages, labelled, blocked).

    One pass for each level reads only paths of branches that still split, so it ends by itself. A hot host is as small as its distinct paths.
    """
    network = paths.agg(((F.coalesce(F.sum("blocked"), F.lit(0)) + 1) / (F.coalesce(F.sum("labelled"), F.lit(0)) + 2)).alias("network"))
    hosts = _with_counts_below(paths, 0).groupBy("host").agg(*_sums()).join(F.broadcast(network)).select(
        "host", F.xxhash64("host").alias("node"), F.col("host").alias("template"), _smoothed(F.col("network")).alias("share"), _splits().alias("splits"))
    rows = written(paths.join(hosts, "host"), "url-tree-0")
    found, depth = [], 0
    while True:
        goes_on = F.col("splits") & (F.size("segments") > depth)
        found.append(rows.filter(~goes_on).select("host", "segments", "template", "share"))
        rows = rows.filter(goes_on).drop("splits").withColumn("name", F.get("segments", F.lit(depth)))
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, found)
        depth += 1
        children = _with_counts_below(rows, depth).groupBy("node", "name").agg(F.first("share").alias("share"), *_sums())
        branches = _merged_branches(written(children, f"url-children-{depth}"))
        rows = written(rows.join(branches, ["node", "name"]).select(
            "host", "segments", "pages", "labelled", "blocked", F.col("branch").alias("node"),
            F.concat("template", F.lit("/"), "label").alias("template"), F.col("branch_share").alias("share"), "splits"), f"url-tree-{depth}")


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per page (page_id, url): page_id, host, path, rule, verdict and template.

    A page that a rule fits gets that rule's verdict; any other is blocked if its
    template's smoothed blocked share is over a half, else allowed. Null
    and malformed URLs have an empty host and path and are judged like a host
    of their own. Repeated rows get equal verdicts; an empty table gives none.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    name, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = written(parts.select("*", name.alias("rule"), verdict.alias("ruled"), _segments(F.col("path")).alias("segments")), "urls")
    paths = judged.groupBy("host", "segments").agg(
        F.count(F.lit(1)).alias("pages"), F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    return judged.join(_grow(written(paths, "url-paths")), ["host", "segments"]).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("share") > 0.5, "block").otherwise("allow")).alias("verdict"),
        "template", "share",
    )
