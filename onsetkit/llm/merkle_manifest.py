"""A Merkle manifest of a table: one digest for all rows, with a proof for each.

Every row is a leaf.  Leaves of a group (a source, say) stand in order; each run of
``FANOUT`` consecutive ones gets a parent, and so on until one node remains, the
group's subroot.  The subroots make a tree of their own, whose top is the root.

A level is one pass of windows over runs: ``lag`` and ``lead`` of fixed offsets, masked
by a row's slot and the length of its run, give each node its siblings, and the first
child of a run hashes them all to the parent.  Windows cover a run, not a group, so
a group with a third of all rows is spread over all tasks.  Each level is stored; it
is ``FANOUT`` times smaller than the one below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onsetkit.llm.tables import read, small, stored

FANOUT = 16

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_ROW_BITS = 33  # monotonically_increasing_id() counts the rows of a partition in these bits
_PATH = "array<struct<before: binary, after: binary>>"


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def leaf_of(*values: Column) -> Column:
    """The digest of a row's values: each as its length in UTF-8 bytes, a colon and
    its text, or ``-`` for null, so that no two rows run together to the same input."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.unhex(F.sha2(F.concat(*[field(v) for v in values]), 256))


def _in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (tree, ...) with ``place``: 0, 1, 2, ... within each tree by ``order``,
    and ``places``: how many rows the tree has.  ``rows`` must be stored.

    One range shuffle sorts all rows by tree and order.  A row's place is its number
    in its partition, less that of the tree's first row there, plus the tree's rows in
    the partitions before.  Equal rows stand in any order, which the stored table keeps."""
    sort = ["tree", *order]
    ranged = rows.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("id", F.monotonically_increasing_id())
    ranged = stored(ranged.withColumn("part", F.shiftright("id", _ROW_BITS)), "manifest-order")
    pieces = ranged.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = pieces.select("tree", "part", F.sum("n").over(tree).alias("places"), (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("start"))
    found = ranged.join(small(stored(starts, "manifest-pieces")), ["tree", "part"])
    return found.select(*rows.columns, (F.col("id") + F.col("start")).alias("place"), "places")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``run`` and the digests of the run's other nodes, ``before`` and ``after``."""
    slot = F.col("place") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("places") - F.col("place") + slot)
    run = Window.partitionBy("tree", "run").orderBy("place")
    none = F.lit(b"")
    before = [F.when(slot >= k, F.lag("digest", k).over(run)).otherwise(none) for k in range(FANOUT - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("digest", k).over(run)).otherwise(none) for k in range(1, FANOUT)]
    nodes = nodes.withColumn("run", F.floor(F.col("place") / FANOUT))
    return nodes.withColumns({"before": F.concat(*before), "after": F.concat(*after)})


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of all trees, leaves first.  A tree ends at the level where it has
    one node left: the first child of each run hashes the run to the next level."""
    levels = [leaves]
    while levels[-1].where(F.col("places") > 1).limit(1).count():
        first = _with_siblings(levels[-1].where(F.col("places") > 1)).where(F.col("place") % FANOUT == 0)
        levels.append(stored(first.select(
            "tree", F.col("run").alias("place"), F.ceil(F.col("places") / FANOUT).alias("places"),
            F.unhex(F.sha2(_hex(F.concat("digest", "after")), 256)).alias("digest"),
        ), "manifest-level"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree."""
    found = [level.where(F.col("places") == 1).select("tree", "digest") for level in levels]
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``path``, the siblings of each level up to the root.  ``tops``
    (tree, path, ...) has what lies above each tree, and columns that all its leaves
    get.  From the top down, the nodes of a run take over their parent's path."""
    nodes = None
    passed = [c for c in tops.columns if c not in ("tree", "path")]
    for level in reversed(levels):
        last = level.where(F.col("places") == 1).join(tops, "tree")
        if nodes is None:
            nodes = last
            continue
        parents = nodes.select("tree", F.col("place").alias("run"), F.col("path").alias("above"), *passed)
        inner = _with_siblings(level.where(F.col("places") > 1)).join(parents, ["tree", "run"])
        path = F.concat(F.array(F.struct("before", "after")), F.col("above")).alias("path")
        nodes = inner.select(*level.columns, path, *passed).unionByName(last)
    return nodes


def fold(leaf: Column, path: Column) -> Column:
    """The root, in hex, that follows from a leaf and its siblings."""
    return F.aggregate(path, _hex(leaf), lambda digest, level: F.sha2(F.concat(_hex(level["before"]), digest, _hex(level["after"])), 256))


def manifest(rows: DataFrame, order: list[str]) -> DataFrame:
    """Build the trees over ``rows``: group (string), digest (binary, as of
    :func:`leaf_of`) and any others but tree, part, id, run, place, places, before,
    after, above, path, subroot and root.

    Leaves of a group ascend by ``order`` and then by digest, nulls first; groups
    ascend bytewise, null first.  Returns the columns of ``rows`` with ``path`` (the
    siblings before and after a node at each level up to the root), ``subroot`` and
    ``root`` (binary).  A lone leaf is its group's subroot and a lone subroot the root.
    Repeated rows are leaves of their own.  An empty table gives no rows."""
    # The name of a tree is never null, and sorts as its group does.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit(""))
    levels = _levels(_in_order(stored(rows.withColumn("tree", tree), "manifest-leaves"), [*order, "digest"]))
    subroots = stored(_tops(levels).select(F.lit("root").alias("tree"), F.col("tree").alias("name"), "digest"), "manifest-subroots")
    top_levels = _levels(_in_order(subroots, ["name"]))
    root = _tops(top_levels).select("tree", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    tops = _with_paths(top_levels, root).select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    return _with_paths(levels, stored(tops, "manifest-tops")).select(*rows.columns, "path", "subroot", "root")


def document_manifest(docs: DataFrame) -> DataFrame:
    """The proof of every row of ``docs`` (doc_id, source, lang, n_chars, text), and
    whether it shows that the row was changed.

    Trees are by source and doc_id.  A fifth of the rows, by a checksum of doc_id, is
    tampered with after the manifest is made: A-Z of the text become a-z.  Returns
    doc_id, leaf, subroot, root, proof_sha256 (the digest of all siblings, level by
    level from the left), folded_root (what follows from the row as found and its
    siblings) and verified (whether that is the root).  Nulls in any column have a form of their own in
    the leaf; a null text can't be tampered with.  Other columns are left out."""
    def leaf(text: Column) -> Column:
        return leaf_of(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    text = F.col("text")
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = F.when(chosen, leaf(F.translate(text, UPPER, LOWER)))
    rows = docs.select("doc_id", F.col("source").alias("group"), leaf(text).alias("digest"), found.alias("found"))
    proved = manifest(rows, ["doc_id"])
    siblings = F.array_join(F.transform("path", lambda level: _hex(F.concat(level["before"], level["after"]))), "")
    out = proved.select(
        "doc_id", _hex(F.col("digest")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"), _hex(F.col("root")).alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"), fold(F.coalesce("found", "digest"), F.col("path")).alias("folded_root"),
    )
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against tampered copies."""
    return document_manifest(read(spark, data_dir, "documents"))
