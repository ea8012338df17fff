"""Sharding by a hierarchical weighted hash tree.

A row descends from the root to a region, a rack and a shard.  At each level
every child draws ``-ln(u) / weight`` from a hash of the row's key and the
child's name, and the lowest draw wins, so a child gets rows in proportion to
its weight (the sum of the shards below it).  A draw depends on nothing but the
key, the child and its weight: when a weight grows, the only rows that change
sides at that level are those the heavier child wins, and subtrees whose weights
stay the same keep their rows apart from those that leave for the heavier one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onsetkit.llm.tables import numbered, read, stored

SHARDS = 40
SHARDS_PER_RACK = 5
RACKS_PER_REGION = 2


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree.  Equal region and rack numbers put shards together."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int) -> list[Shard]:
    """Shards 0 to ``shards - 1``, filling racks and regions in order.  A shard
    that opens a new region takes rows only into itself."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    return [Shard(s // (SHARDS_PER_RACK * RACKS_PER_REGION), s // SHARDS_PER_RACK, s) for s in range(shards)]


def _draw(key: Column, level: str, children: Column) -> Column:
    """The child with the lowest weighted draw."""
    def score(child: Column) -> Column:
        bits = F.xxhash64(key, F.lit(level), child["id"]).bitwiseAND(F.lit((1 << 52) - 1))
        u = (bits + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.struct((-F.log(u) / child["weight"]).alias("draw"), child["id"].alias("id"))

    return F.array_min(F.transform(children, score))["id"]


def _children(weights: dict[int, float]) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("id"), F.lit(float(w)).alias("weight")) for i, w in sorted(weights.items())])


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number of a 64-bit ``key``.

    Weights must be positive and shard numbers unique; racks are numbered
    across regions."""
    if not tree or any(s.weight <= 0 for s in tree) or len({s.shard for s in tree}) < len(tree):
        raise ValueError("a tree needs shards with unique numbers and positive weights")
    if len({(s.region, s.rack) for s in tree}) > len({s.rack for s in tree}):
        raise ValueError("a rack lies in one region")
    regions: dict[int, float] = {}
    racks: dict[int, dict[int, float]] = {}
    leaves: dict[int, dict[int, float]] = {}
    for s in tree:
        regions[s.region] = regions.get(s.region, 0) + s.weight
        below = racks.setdefault(s.region, {})
        below[s.rack] = below.get(s.rack, 0) + s.weight
        leaves.setdefault(s.rack, {})[s.shard] = s.weight

    def below(nodes: dict[int, dict[int, float]]) -> Column:
        return F.create_map(*[x for i, w in sorted(nodes.items()) for x in (F.lit(i), _children(w))])

    region = _draw(key, "region", _children(regions))
    rack = _draw(key, "rack", F.element_at(below(racks), region))
    return _draw(key, "shard", F.element_at(below(leaves), rack))


def shard_documents(docs: DataFrame, tree: list[Shard], grown: list[Shard]) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into a shard of ``tree``.

    Returns doc_id, size (UTF-8 bytes of the text plus 16 for the row),
    text_crc32, law, shard, slot (gapless from 0 in each shard) and grown_shard
    (the shard in the tree ``grown``).  A null text counts as empty.  Rows with
    the same doc_id share a shard and get slots of their own; a row without a
    doc_id is placed by its text.  An empty table gives no rows."""
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(key, tree).alias("shard"), shard_of(key, grown).alias("grown_shard"),
    )
    rows = numbered(stored(placed, "shards"), ["shard"], ["doc_id", "text_crc32", "size"], "slot")
    return rows.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over 40 shards, and where each would go with one more."""
    return shard_documents(read(spark, data_dir, "documents"), even_tree(SHARDS), even_tree(SHARDS + 1))
