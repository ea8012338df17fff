"""Web addresses allowed or blocked, by rules and by the path templates of each host.

Rules decide the addresses they fit.  All others are judged by what the rules say
of similar addresses: every host has a tree of path segments, in which

* a segment keeps its name if it is common among the pages of its parent; all
  others (numbers, titles, dates) are variable and share one wildcard branch,
* sibling branches whose shares of allowed pages don't differ significantly are
  merged, so that they pool their evidence,
* a template's purity is its share of allowed pages among the labelled ones,
  smoothed towards its parent's.  Templates of low purity are blocked.

The tree grows level by level.  A level's branches are counted by (parent,
segment), so a host with a large share of all pages is spread and pre-aggregated,
and a page finds its branch by a join with a narrow table of branches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onsetkit.llm.tables import read, small, stored

#: Segments of a path that are told apart; what lies deeper belongs to its template.
LEVELS = 3

#: A segment keeps its name if so many pages and this share of its parent's pages
#: have it.  The share also bounds the branches of a node.
NAMED_PAGES = 3
NAMED_SHARE = 0.01

#: Branches differ if their shares of allowed pages are so many standard errors apart.
DIFFERENT = 1.96

#: How many labelled pages the parent's purity counts as.
PRIOR_PAGES = 4.0

#: Templates below this purity are blocked.
LEAST_PURITY = 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Stands for all variable segments of a node; a segment itself is never empty.
WILDCARD = ""


@dataclass(frozen=True)
class Rule:
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError("a rule allows or blocks")


RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` with A-Z as a-z, and the path up to ``?`` or
    ``#``.  Both are empty for null and for text without ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(name, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _smoothed(allowed: Column, labelled: Column, prior: Column) -> Column:
    return (allowed + prior * PRIOR_PAGES) / (labelled + PRIOR_PAGES)


def _merged(branches: Column) -> Column:
    """Groups of similar branches.  In order of their shares of allowed pages, a
    branch joins the group before it unless they differ significantly.  A branch
    without labelled pages stays alone."""
    def fresh(b: Column) -> Column:
        return F.struct(F.array(b["segment"]).alias("segments"), b["pages"].alias("pages"),
                        b["labelled"].alias("labelled"), b["allowed"].alias("allowed"))

    def similar(g: Column, b: Column) -> Column:
        pooled = (g["allowed"] + b["allowed"]) / (g["labelled"] + b["labelled"])
        error = F.sqrt(pooled * (1 - pooled) * (1 / g["labelled"] + 1 / b["labelled"]))
        return F.abs(g["allowed"] / g["labelled"] - b["allowed"] / b["labelled"]) <= DIFFERENT * error + 1e-12

    def add(groups: Column, b: Column) -> Column:
        last = F.element_at(groups, -1)
        both = F.struct(F.concat(last["segments"], F.array(b["segment"])).alias("segments"),
                        *[(last[c] + b[c]).alias(c) for c in ("pages", "labelled", "allowed")])
        return (F.when(F.size(groups) == 0, F.array(fresh(b)))
                .when(similar(last, b), F.concat(F.slice(groups, 1, F.size(groups) - 1), F.array(both)))
                .otherwise(F.concat(groups, F.array(fresh(b)))))

    none = F.array().cast("array<struct<segments: array<string>, pages: bigint, labelled: bigint, allowed: bigint>>")
    labelled = F.array_sort(F.filter(branches, lambda b: b["labelled"] > 0))
    unlabelled = F.filter(branches, lambda b: b["labelled"] == 0)
    return F.concat(F.aggregate(labelled, none, add), F.transform(unlabelled, fresh))


def _branches(pages: DataFrame, level: int) -> DataFrame:
    """The branches below the nodes that ``pages`` are at: a key made from the node
    and the segment, and the number, size and purity of the node it leads to."""
    counted = (
        pages.where(F.size("segments") > level)
        .groupBy("node", "node_pages", "purity", F.get("segments", F.lit(level)).alias("segment"))
        .agg(F.count(F.lit(1)).alias("pages"), F.count("allowed").alias("labelled"), F.coalesce(F.sum("allowed"), F.lit(0)).alias("allowed"))
    )
    named = (F.col("pages") >= NAMED_PAGES) & (F.col("pages") >= F.col("node_pages") * NAMED_SHARE)
    branches = counted.groupBy("node", "purity", F.when(named, F.col("segment")).otherwise(WILDCARD).alias("segment")).agg(*[F.sum(c).alias(c) for c in ("pages", "labelled", "allowed")])
    share = (F.col("allowed") / F.greatest("labelled", F.lit(1))).alias("share")
    nodes = branches.groupBy("node", "purity").agg(F.collect_list(F.struct(share, "segment", "pages", "labelled", "allowed")).alias("branches"))
    groups = nodes.select("node", "purity", F.explode(_merged(F.col("branches"))).alias("g"))
    return groups.select(
        F.explode(F.transform("g.segments", lambda s: F.xxhash64("node", s))).alias("key"),
        F.xxhash64("node", F.array_min("g.segments"), F.lit("merged")).alias("child"),
        F.col("g.pages").alias("child_pages"), _smoothed(F.col("g.allowed"), F.col("g.labelled"), F.col("purity")).alias("child_purity"),
    )


def _descend(pages: DataFrame, level: int) -> DataFrame:
    """Move every page whose path goes on to the branch of its next segment."""
    table = small(stored(_branches(pages, level), f"url-branches-{level}"))
    named, other = (table.select(*[F.col(c).alias(f"{side}_{c}") for c in table.columns]) for side in ("named", "other"))
    segment = F.get("segments", F.lit(level))
    deeper = F.size("segments") > level
    found = (
        pages.join(named, F.when(deeper, F.xxhash64("node", segment)) == F.col("named_key"), "left")
        .join(other, F.when(deeper, F.xxhash64("node", F.lit(WILDCARD))) == F.col("other_key"), "left")
    )
    keeps = F.col("named_key").isNotNull()

    def new(name: str, old: str) -> Column:
        return F.when(keeps, F.col(f"named_{name}")).when(deeper, F.col(f"other_{name}")).otherwise(F.col(old)).alias(old)

    changed = {
        "node": new("child", "node"), "node_pages": new("child_pages", "node_pages"), "purity": new("child_purity", "purity"),
        "template": F.when(deeper, F.concat("template", F.lit("/"), F.when(keeps, segment).otherwise("*"))).otherwise(F.col("template")).alias("template"),
    }
    return found.select(*[changed.get(c, F.col(c)) for c in pages.columns])


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Allow or block every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (the longest that fits, or null), verdict,
    template (the path with ``*`` for variable segments, up to ``LEVELS`` segments)
    and purity.  The verdict is the rule's, else that of the template's purity.
    A host without labelled pages has the purity of all pages; without any labelled
    page all are allowed.  A null url has an empty host and path and is judged like
    any other.  Repeated rows each count and each get a verdict; page_id is only
    passed on; other columns are left out.  An empty table gives no rows."""
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumn("allowed", (F.col("rule.verdict") == "allow").cast("int"))
    hosts = stored(rows.groupBy("host").agg(F.count(F.lit(1)).alias("node_pages"), F.count("allowed").alias("labelled"),
                                            F.coalesce(F.sum("allowed"), F.lit(0)).alias("host_allowed")), "url-hosts")
    every = hosts.agg(F.coalesce(F.sum("host_allowed"), F.lit(0)).alias("allowed"), F.coalesce(F.sum("labelled"), F.lit(0)).alias("labelled")).first()
    prior = (every["allowed"] + PRIOR_PAGES) / (every["labelled"] + PRIOR_PAGES)
    roots = hosts.select(F.xxhash64("host").alias("node"), "node_pages", _smoothed(F.col("host_allowed"), F.col("labelled"), F.lit(prior)).alias("purity"))
    rows = (
        rows.withColumn("node", F.xxhash64("host")).join(small(stored(roots, "url-roots")), "node")
        .withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != "")).withColumn("template", F.lit(""))
    )
    for level in range(LEVELS):
        rows = _descend(rows, level)
    by_template = F.when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", F.col("rule.name").alias("rule"), F.coalesce("rule.verdict", by_template).alias("verdict"), "template", "purity")


def judge_urls_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on the address of every page."""
    return judge_urls(read(spark, data_dir, "pages"), RULES)
