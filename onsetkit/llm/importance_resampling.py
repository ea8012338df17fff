"""Resampling a corpus towards a target distribution by importance.

Texts are bags of hashed word runs (one to three words).  Each hash bucket gains by how
much more common it is in the target than in the corpus; a document's weight is
the sum of its gains, looked up in one array.  Gumbel noise is added to the weights,
and the documents with the highest sums are drawn: that draws without replacement, in
proportion to the exponentials of the weights.

The highest are found by parallel sorting with regular sampling: each partition
sorts its rows and gives equally spaced ones as samples; equally spaced samples split
all rows into segments; rows are exchanged by segment and sorted within it; the
number of rows in earlier segments turns places within a segment into ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onsetkit.llm.tables import read, small, stored

BUCKETS = 10_000
LONGEST_RUN = 3

#: Gains and noise are whole thousandths, so that no sum depends on its order.
SCALE = 1000

#: Documents with fewer words aren't drawn.
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42

#: Sorted partitions give one sample for so many rows, or fewer samples where these
#: would be more than ``MOST_SAMPLES``, as they go to the driver (two numbers each).
SPACING = 1000
MOST_SAMPLES = 1_000_000
SEGMENT_ROWS = 100_000

#: Texts are cut into words in pieces of about so many bytes.
PIECE_BYTES = 1 << 20

#: Maps A-Z to a-z and every other ASCII character but a-z and 0-9 to a blank.
_WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def hashed_runs(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """A text piece by piece: the number of words, and the buckets of all runs that end there.

    The checksum of a run goes on from that of the run without its last word."""
    start, kept = 0, []
    while start < len(text):
        end = start + PIECE_BYTES
        while end < len(text) and _WORD_BYTES[text[end]] != 32:
            end += 1
        words = kept + text[start:end].translate(_WORD_BYTES).split()
        following = [b" " + w for w in words]
        sums = list(map(crc32, words))
        runs = sums[len(kept):]
        for longer in range(1, LONGEST_RUN):
            sums = list(map(crc32, following[longer:], sums))
            runs += sums[max(0, len(kept) - longer):]
        yield len(words) - len(kept), np.array(runs, dtype=np.int64) % BUCKETS
        start, kept = end, words[1 - LONGEST_RUN:]


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (value.as_py() or b"" for value in batch.column(0))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all ``texts`` (text) fall in each bucket.  Each task adds up
    its own, so that it sends on no more than one row a bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in _texts(batch):
                for _, runs in hashed_runs(text):
                    counts += np.bincount(runs, minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    found = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much the logarithm of each bucket's share is higher in the target, with
    one added to every count, in thousandths rounded down."""
    ratios = (target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios.tolist()], dtype=np.int64)


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features (runs) and weight (the sum of their gains) of each row."""
    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = np.zeros((3, len(texts)), dtype=np.int64)
        for i, text in enumerate(texts):
            for words, runs in hashed_runs(text.as_py() or b""):
                rows[:, i] += words, len(runs), gains[runs].sum()
        return pa.StructArray.from_arrays([pa.array(r) for r in rows], ["n_words", "n_features", "weight"])

    return docs.select("doc_id", weigh(F.col("text").cast("binary")).alias("w")).select("doc_id", "w.*")


def gumbel(doc_id: Column) -> Column:
    """Noise in thousandths, which depends on the seed and ``doc_id`` alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-SCALE * F.log(-F.log((drawn.cast("double") + 0.5) / float(1 << 32))))


def _keys(scores: pa.Array, ids: pa.Array) -> np.ndarray:
    """Byte strings that sort by descending score and then by id, null last."""
    last = np.iinfo(np.int64).max
    numbers = np.stack([~scores.to_numpy(zero_copy_only=False), ids.fill_null(last).to_numpy(zero_copy_only=False)], axis=1)
    return (numbers.astype(np.uint64) ^ np.uint64(1 << 63)).astype(">u8").view("S16").ravel()


def ranked(rows: DataFrame, highest: int, spacing: int = SPACING, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Add ``rank``: 1, 2, ... ``highest`` by descending score and then by doc_id, null for
    all further rows.  ``rows`` must be stored."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    total = rows.count()
    spacing = max(spacing, total // MOST_SAMPLES)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Partitions begin at different places, so that many short ones are sampled evenly too.
        following = TaskContext.get().partitionId() * 0x9E3779B1 % spacing
        for batch in batches:
            yield batch.take(pa.array(np.arange(following, len(batch), spacing)))
            following = following - len(batch) if following >= len(batch) else (following - len(batch)) % spacing

    runs = rows.select("score", "doc_id").sortWithinPartitions(*order)
    samples = runs.mapInArrow(sample, runs.schema).toArrow().combine_chunks()
    keys = np.sort(_keys(*[samples[c].combine_chunks() for c in ("score", "doc_id")]))
    segments = total // segment_rows + 1
    splitters = keys[np.arange(1, segments) * len(keys) // segments] if len(keys) else keys

    @F.arrow_udf("long")
    def segment(scores: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, _keys(scores, ids), side="right"), pa.int64())

    dealt = stored(rows.withColumn("segment", segment("score", "doc_id")), "resampling-segments")
    earlier = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("segment").agg(F.count(F.lit(1)).alias("n"))
    starts = stored(sizes.select("segment", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")), "resampling-starts")
    placed = dealt.join(small(starts), "segment")
    rank = F.col("start") + F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    first = placed.where(F.col("start") < highest).withColumn("rank", rank)
    first = first.withColumn("rank", F.when(F.col("rank") <= highest, F.col("rank")))
    return first.unionByName(placed.where(F.col("start") >= highest).withColumn("rank", F.lit(None).cast("long"))).select(*rows.columns, "rank")


def resample(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Draw ``DRAWN_PERCENT`` of the ``docs`` (doc_id, text) that have ``LEAST_WORDS`` words
    or more, by how much they read like ``target`` (text).

    Returns doc_id, n_features, weight, score (weight and noise) and rank (1 for the
    highest score; null if not drawn) of every row.  Words are runs of a-z, 0-9 and all
    characters beyond ASCII, with A-Z as a-z.  A null or empty text has no features and a weight of 0.  Of
    equal scores the smaller doc_id comes first, null last; repeated rows
    are drawn one by one.  Long texts are read in pieces.  An empty target gives weights by
    rarity alone; an empty table gives no rows.  Other columns are left out."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = weighed(docs, gains).withColumn("score", F.col("weight") + gumbel(F.col("doc_id")))
    scored = stored(scored.withColumn("eligible", F.col("n_words") >= LEAST_WORDS), "resampling-scores", "eligible")
    long_enough = scored.where("eligible")
    drawn = ranked(long_enough, long_enough.count() * DRAWN_PERCENT // 100)
    others = scored.where("not eligible").withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")


def resample_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that read most like the benchmark, drawn by importance."""
    return resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
