"""Near-duplicate documents by b-bit MinHash.

A document is the set of its 5-word shingles.  Of each of 64 minima only the low
four bits are kept, packed into four 64-bit numbers; two documents' similarity is
estimated by counting equal packed values, corrected for values that are equal by
chance.  Before that, hashes of a few whole minima each put documents into band
buckets, which yield the candidates.  Candidates that the estimate doesn't rule
out are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onsetkit.llm.components import connected_components
from onsetkit.llm.tables import read, small, stored
from onsetkit.llm.words import grouped, hash_words, mix

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85

MINIMA, LOW_BITS = 64, 4
#: How likely two documents of just the wanted similarity may share no band.
MISSED = 1e-5
#: How far below the wanted similarity an estimate may lie: over five standard errors.
MARGIN = 0.25

_RANDOM = np.random.default_rng(11)
_MASKS = _RANDOM.integers(0, 1 << 64, MINIMA, dtype=np.uint64)
_FACTORS = _RANDOM.integers(0, 1 << 64, MINIMA, dtype=np.uint64) | np.uint64(1)
_PLACES = _RANDOM.integers(0, 1 << 64, 64, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  A text of fewer than five
    words has one shingle of them all, one without words has none."""
    factors = _PLACES[:SHINGLE_WORDS]
    for _, group in grouped(texts):
        words, first, _, _ = hash_words(group)
        rows = max(0, len(words) - SHINGLE_WORDS + 1)
        sums = np.zeros(rows, dtype=np.uint64)
        for j, factor in enumerate(factors):
            sums += words[j:j + rows] * factor
        sums = mix(sums)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(sums[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mix(np.sum(words[a:b] * factors[:b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, dtype=np.uint64)


def _minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(MINIMA, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 2048):
        np.minimum(least, ((shingles[i:i + 2048, None] ^ _MASKS) * _FACTORS).min(axis=0), out=least)
    return least


def rows_per_band(percent: int) -> int:
    """The most minima that a band can have for similar documents to meet in one."""
    fits = [r for r in range(1, MINIMA + 1) if (1 - (percent / 100) ** r) ** (MINIMA // r) <= MISSED]
    return max(fits, default=1)


def _signatures(rows: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sizes, keys, packed minima and bands of ``rows`` minima each."""
    shifts = np.arange(0, 64, LOW_BITS, dtype=np.uint64)
    band = np.arange(MINIMA // rows, dtype=np.uint64)
    for batch in batches:
        sizes, keys, packed, bands = [], [], [], []
        for shingles in shingle_sets(batch["text"].tolist()):
            sizes.append(len(shingles))
            keys.append((int(shingles.sum(dtype=np.uint64).view(np.int64)), int(mix(shingles + np.uint64(1)).sum(dtype=np.uint64).view(np.int64))))
            if not len(shingles):
                packed.append(None)
                bands.append(None)
                continue
            least = _minima(shingles)
            # The top bits of a minimum are near zero and the lowest come from few bits of the shingle.
            low = (least >> np.uint64(16)) & np.uint64((1 << LOW_BITS) - 1)
            packed.append(np.bitwise_or.reduce(low.reshape(-1, len(shifts)) << shifts, axis=1).view(np.int64))
            bands.append(mix((mix(least[:len(band) * rows]).reshape(-1, rows) * _PLACES[:rows]).sum(axis=1, dtype=np.uint64) + band).view(np.int64))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "key1": [k[0] for k in keys], "key2": [k[1] for k in keys],
                            "packed": packed, "bands": bands})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["doc_id"], "shingles": [s.view(np.int64) for s in shingle_sets(batch["text"].tolist())]})


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from two packed signatures, corrected for chance: values that
    differ otherwise are equal in one of 2**LOW_BITS cases."""
    ones = sum(1 << i for i in range(0, 63, LOW_BITS))

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for shift in (1, 2):  # gather the bits of each value in its lowest
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(F.lit(ones)))

    unequal = sum(differing(F.get(a, F.lit(i)), F.get(b, F.lit(i))) for i in range(MINIMA * LOW_BITS // 64))
    chance = 2.0 ** -LOW_BITS
    return ((1 - unequal / MINIMA) - chance) / (1 - chance)


def _likely(percent: int) -> Column:
    """Whether the sizes and signatures of a and b leave them a chance to be similar enough."""
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return sizes & (estimated_similarity(F.col("packed_a"), F.col("packed_b")) >= percent / 100 - MARGIN)


def _linked(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b, n_a, n_b) that are similar enough, on their full sets."""
    likely = stored(pairs, "candidates")
    ids = stored(likely.select(F.col("a").alias("doc_id")).distinct().union(likely.select("b").distinct()).distinct(), "candidate-ids")
    sets = stored(docs.select("doc_id", "text").join(small(ids), "doc_id", "left_semi").mapInPandas(_sets, "id long, shingles array<long>")
                  .dropDuplicates(["id"]), "candidate-sets")
    both = (likely.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("s_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("s_b")), "b")
            .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("s_a", "s_b")).alias("shared")))
    return both.where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")


def _sharing_rare_shingles(docs: DataFrame, apart: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b, n_a, n_b) of documents in ``apart`` (id, part, packed) with
    different parts that may be similar enough.

    With shingles in order of rarity, similar documents share one of the first
    100 - ``percent`` percent of either.  Copies of one text that differ in places of
    their own don't, so a large group of them yields few pairs."""
    shingles = stored(docs.select("doc_id", "text").join(small(apart.select(F.col("id").alias("doc_id"))), "doc_id", "left_semi")
                      .mapInPandas(_sets, "id long, shingles array<long>").dropDuplicates(["id"])
                      .select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")), "unconnected-shingles")
    shared = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") > 1)
    # Shingles of one document alone come first in its order; what is left of the prefix follows.
    held = F.size("common")
    prefix = F.floor(F.col("n") * (100 - percent) / 100) + 1
    left = prefix - (F.col("n") - held)
    first = (shingles.join(shared, "shingle").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("docs", "shingle"))).alias("common"))
             .where(left > 0).select("id", "n", held.alias("held"), (F.col("n") - prefix).alias("rest"), F.slice("common", F.lit(1), left.cast("int")).alias("first"))
             .select("id", "n", "held", "rest", F.element_at("first", -1).alias("last"), F.col("first")["shingle"].alias("first")))
    keys = stored(first.join(apart, "id").withColumn("shingle", F.explode("first")), "rare-shingles")
    split = keys.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where(F.col("low") != F.col("high"))
    keys = keys.join(split.select("shingle"), "shingle")
    one, two = (keys.select("shingle", F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("part", "n", "held", "rest", "last", "first", "packed")])
                for side in "ab")
    # Two documents share no more than what either has in common with any other ...
    enough = (100 + percent) * F.least("held_a", "held_b") >= percent * (F.col("n_a") + F.col("n_b"))
    # ... nor more than their first shingles do and all that follows those of the one whose first end sooner.
    both = F.array_intersect("first_a", "first_b")
    most = F.size(both) + F.when(F.col("last_a") <= F.col("last_b"), F.col("rest_a")).otherwise(F.col("rest_b"))
    once = (F.get(both, F.lit(0)) == F.col("shingle")) & ((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b")))
    return (one.join(two, "shingle").where((F.col("a") < F.col("b")) & (F.col("part_a") != F.col("part_b")) & enough & _likely(percent) & once)
            .select("a", "b", "n_a", "n_b"))


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Groups of near-duplicates among ``docs`` (doc_id, text).

    Documents are linked if the shingles they share are at least ``percent`` of
    all they have.  Returns for each input row doc_id, n_shingles, component_id
    (the smallest doc_id reachable over links, itself included) and kept (whether
    that is the row's own).  Texts that are null, empty or without words are
    linked with nothing.  Rows that share a doc_id are one document with the
    first text's links.  A row without a doc_id has no component and is kept.

    Documents with equal sets form a class and are represented by one.  In each
    band bucket the members are compared with its centre; after that, members of a
    bucket that aren't connected yet are compared if they share a rare shingle."""
    features = stored(docs.select("doc_id", "text").mapInPandas(
        partial(_signatures, rows_per_band(percent)), "doc_id long, n_shingles long, key1 long, key2 long, packed array<long>, bands array<long>"), "signatures")
    same = ["n_shingles", "key1", "key2"]
    some = features.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = stored(some.groupBy(*same).agg(F.min(F.struct("doc_id", "packed", "bands")).alias("x"))
                     .select(*same, F.col("x.doc_id").alias("id"), "x.packed", "x.bands"), "classes")
    members = classes.select("id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    met = stored(members.join(sizes, "bucket"), "buckets")
    # The least altered copy of a text shares the most buckets with others, so it links most of them.
    shared = met.groupBy("id").agg(F.sum("n").alias("shared"))
    centres = (met.join(shared, "id").groupBy("bucket").agg(F.max(F.struct("shared", (-F.col("id")).alias("id"))).alias("x"))
               .select("bucket", (-F.col("x.id")).alias("centre")))
    stars = (met.join(centres, "bucket").where(F.col("id") != F.col("centre"))
             .select(F.least("centre", "id").alias("a"), F.greatest("centre", "id").alias("b")).distinct())
    one, two = (classes.select(F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("packed").alias(f"packed_{side}")) for side in "ab")
    stars = stars.join(one, "a").join(two, "b").where(_likely(percent)).select("a", "b", "n_a", "n_b")
    links = stored(_linked(docs, stars, percent), "links")

    # What a bucket's centre doesn't connect may still be linked.
    joined = connected_components(links)
    placed = met.where(F.col("n") > 2).join(joined, "id", "left").select("bucket", "id", F.coalesce("component_id", "id").alias("part"))
    split = placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where(F.col("low") != F.col("high"))
    apart = stored(placed.join(split.select("bucket"), "bucket").select("id", "part").distinct().join(classes.select("id", "packed"), "id"), "unconnected")
    links = links.unionByName(_linked(docs, _sharing_rare_shingles(docs, apart, percent), percent))

    alike = some.join(classes.select(*same, "id"), same).select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    found = connected_components(links)
    linked = (alike.join(found, F.col("b") == F.col("id"), "left").select("a", F.coalesce("component_id", "b").alias("component_id"))
              .groupBy("a").agg(F.min("component_id").alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return features.join(linked, F.col("doc_id") == F.col("a"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their groups of near-duplicates."""
    return near_duplicates(read(spark, data_dir, "documents"))
