"""Packing documents into training batches by optimal length buckets.

Documents of one bucket are padded to the bucket's longest.  Bucket boundaries
come from dynamic programming over the histogram of all document lengths: of all
ways to cut it into a given number of buckets, the one with the least padding.
Inside a bucket, batches take as many documents as the token budget holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onsetkit.llm.tables import numbered, read, stored

BUCKETS = 16
TOKEN_BUDGET = 65_536

#: Lengths up to this have a histogram cell each; longer ones share cells whose width is
#: 1/512 to 1/256 of the length, so that the histogram stays small whatever the texts.
EXACT_LENGTHS = 512


def word_tokens(text: Column) -> Column:
    """Words between white space, and one end token."""
    words = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return (words + 1).cast("long")


def length_cell(length: Column) -> Column:
    """The histogram cell of a length: its leading nine bits, followed by zeros."""
    shift = F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double"))) - 8, F.lit(0)).cast("int")
    step = F.pow(F.lit(2.0), shift).cast("long")
    return F.when(length <= EXACT_LENGTHS, length).otherwise(length - length % step)


def optimal_boundaries(longest: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padding.

    ``longest`` and ``counts`` are the histogram in ascending order: the longest
    length of each cell and its documents.  Padding is the sum of (bound -
    length); the lengths' own sum is fixed, so the padded total is minimised."""
    n = len(longest)
    if not n:
        return []
    before = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    ends = longest.astype(np.float64)
    best = before[1:] * ends  # one bucket up to each cell
    cuts = []
    for _ in range(1, min(buckets, n)):
        # cost[j]: a last bucket of the cells i+1..j after the best of one bucket fewer up to i
        cost, cut = best.copy(), np.full(n, -1)
        for j in range(1, n):
            options = best[:j] + (before[j + 1] - before[1:j + 1]) * ends[j]
            i = int(np.argmin(options))
            if options[i] < cost[j]:
                cost[j], cut[j] = options[i], i
        best = cost
        cuts.append(cut)
    bounds, j = [], n - 1
    for cut in reversed(cuts):
        if j < 0 or cut[j] < 0:
            continue
        bounds.append(int(longest[j]))
        j = int(cut[j])
    return sorted({*bounds, int(longest[j])})


def pack(docs: DataFrame, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET,
         tokens: Column | None = None) -> DataFrame:
    """Deal every row of ``docs`` to a batch.

    ``tokens`` is the length of a row in tokens (at least 1); by default its
    words and one end token.  Returns doc_id, n_tokens, bucket (from 0),
    padded_length (the bucket's bound), batch (from 0 in each bucket), slot (from
    0 in each batch) and padding.  No batch exceeds ``token_budget`` padded
    tokens, except that a document longer than that has a batch to itself.  A
    null or empty text is its end token alone; repeated rows are packed
    separately; an empty table gives no rows.  Rows are dealt within a bucket by
    hash, so neighbours in the input don't fill a batch together."""
    if buckets < 1 or token_budget < 1:
        raise ValueError("buckets and token_budget must be positive")
    length = word_tokens(F.col("text")) if tokens is None else F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1))
    lengths = stored(docs.select("doc_id", length.cast("long").alias("n_tokens")), "lengths")
    histogram = (
        lengths.groupBy(length_cell(F.col("n_tokens")).alias("cell"))
        .agg(F.max("n_tokens").alias("longest"), F.count(F.lit(1)).alias("n")).orderBy("cell").collect()
    )
    bounds = optimal_boundaries(np.array([r.longest for r in histogram], dtype=np.int64),
                                np.array([r.n for r in histogram], dtype=np.int64), buckets) or [1]
    ends = F.array(*[F.lit(b).cast("long") for b in bounds])
    bucket = F.size(F.filter(ends, lambda b: b < F.col("n_tokens")))
    placed = lengths.withColumn("bucket", bucket).withColumn("padded_length", F.element_at(ends, F.col("bucket") + 1))
    per_batch = F.greatest(F.floor(F.lit(token_budget) / F.col("padded_length")), F.lit(1)).cast("long")
    return numbered(placed, ["bucket"], ["doc_id", "n_tokens"], "_at").select(
        "doc_id", "n_tokens", "bucket", "padded_length",
        F.floor(F.col("_at") / per_batch).cast("long").alias("batch"),
        (F.col("_at") % per_batch).alias("slot"),
        (F.col("padded_length") - F.col("n_tokens")).alias("padding"),
    )


def pack_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in batches of at most 65,536 padded tokens."""
    return pack(read(spark, data_dir, "documents"))
