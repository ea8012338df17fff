"""Benchmark decontamination by spaced-seed hashing.

A seed is a fixed mask over consecutive words: it hashes the selected words and
ignores the others, so it still matches where an ignored word was replaced.
Seeds of all documents are joined with those of the benchmark.  A hit lines a
document up with a benchmark item; the words around it are then compared one by
one, and the overlap counts if enough of them are equal in some window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onsetkit.llm.tables import read, small, stored

#: 1 selects a word, 0 ignores it.  Each mask selects five words.  In items of seven words
#: and more, and in windows of longer ones, one of them fits beside any words that
#: ``SIMILARITY`` lets be replaced.
MASKS = ("1101011", "1110011", "11111", "111011")
#: Items with fewer words have masks of their own.
MASKED_WORDS = 7
#: Words of the window in which an overlap is measured; a shorter item is measured whole.
WINDOW = 20
SIMILARITY = 0.8

#: Thai, Lao, Burmese, Khmer, Japanese and Chinese, which put no spaces between words.
UNSPACED = (r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}\x{31F0}-\x{31FF}"
            r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}")


def words(text: Column) -> Column:
    """Runs of letters, digits and marks in lower case; in scripts without spaces,
    each character with its marks."""
    pattern = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]+|[\p{{L}}\p{{M}}\p{{N}}]\p{{M}}*"
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), F.lit(0))


def short_masks(length: int, similarity: float) -> tuple[str, ...]:
    """Masks for an item of so few words: all of them, or all but one where one may be replaced."""
    if length - 1 < similarity * length:
        return ("1" * length,)
    return tuple("1" * i + "0" + "1" * (length - i - 1) for i in range(length))


def seeds(texts: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """A row for each start and mask in the array ``hashes``: its columns, at and seed.
    A mask has no seeds where it would reach beyond the array.

    The starts are exploded first and hashed above that, in compiled code.  What differs
    between masks is looked up, so that more masks don't make the code longer."""
    picked = [[i for i, m in enumerate(mask) if m == "1"] for mask in masks]

    def of_mask(values: list, kind: str) -> Column:
        return F.get(F.array(*[F.lit(v).cast(kind) for v in values]), F.col("mask"))

    places = [of_mask([p[j] if j < len(p) else None for p in picked], "int") for j in range(max(map(len, picked)))]
    seed = F.xxhash64(of_mask(list(masks), "string"), *[F.get("hashes", F.col("at") + place) for place in places])
    starts = F.sequence(F.lit(0), F.size("hashes") * len(masks) - 1)
    return (
        texts.where(F.size("hashes") > 0).withColumn("start", F.explode(starts))
        .withColumns({"at": F.floor(F.col("start") / len(masks)).cast("int"), "mask": F.col("start") % len(masks)})
        .where(F.col("at") + of_mask([len(m) for m in masks], "int") <= F.size("hashes"))
        .withColumn("seed", seed).drop("hashes", "start", "mask")
    )


def overlaps(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS, window: int = WINDOW,
             similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items found in documents.

    Takes docs (doc_id, text) and benchmark (item_id, text).  Returns a row for
    each pair of doc_id and item_id with an aligned window of ``window`` words
    (or the whole item if it is shorter) of which at least the share
    ``similarity`` is equal: doc_id, item_id, at (the document's word where the
    item would begin, negative if its start is cut off), equal_words (in the best
    window) and window_words.  An item with fewer words than a mask is found
    wherever all its words stand in a row, even if it has only one.  Case and punctuation don't count.  Null,
    empty and wordless texts have no overlaps; repeated rows give one pair."""
    hashed = lambda c: F.transform(words(F.col(c)), lambda w: F.xxhash64(w))
    items = stored(benchmark.select("item_id", hashed("text").alias("item")).where(F.size("item") > 0).distinct(), "benchmark")
    # Short items have masks of their own, so documents need seeds of these few lengths too.
    length = F.size("item")
    short = {r.n: short_masks(r.n, similarity) for r in items.where(length < MASKED_WORDS).select(length.alias("n")).distinct().orderBy("n").collect()}
    hashes = items.select("item_id", F.col("item").alias("hashes"))
    known = seeds(hashes.where(F.size("hashes") >= MASKED_WORDS), masks)
    for words_held, own in short.items():
        known = known.union(seeds(hashes.where(F.size("hashes") == words_held), own))
    every = tuple(dict.fromkeys([*masks, *[mask for own in short.values() for mask in own]]))
    known = stored(known.select("item_id", F.col("at").alias("item_at"), "seed").distinct(), "benchmark-seeds")
    row = F.xxhash64("doc_id", "text")
    hits = (
        seeds(docs.select("doc_id", row.alias("row"), hashed("text").alias("hashes")), every)
        .join(small(known), "seed")
        .groupBy("doc_id", "row", "item_id", (F.col("at") - F.col("item_at")).alias("at")).agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("doc_id").alias("_id"), F.col("row").alias("_row")).agg(F.collect_list(F.struct("item_id", "at")).alias("_hits"))
    )
    same = F.transform(F.col("item"), lambda w, i: F.when(
        (F.col("at") + i >= 0) & (F.get("doc", F.greatest(F.col("at") + i, F.lit(0))) == w), 1).otherwise(0))
    span = F.least(F.size("item"), F.lit(window))
    sums = F.transform(F.sequence(F.lit(0), F.size("item") - F.col("window_words")), lambda i: F.aggregate(
        F.slice("same", i + 1, F.col("window_words")), F.lit(0), lambda a, b: a + b))
    return (
        docs.select("doc_id", "text", row.alias("row"))
        .join(small(stored(hits, "seed-hits")), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("row") == F.col("_row")))
        .select("doc_id", hashed("text").alias("doc"), F.explode("_hits").alias("hit"))
        .select("doc_id", "doc", "hit.item_id", "hit.at")
        .join(small(items), "item_id")
        .select("doc_id", "item_id", "at", same.alias("same"), span.alias("window_words"), "item")
        .select("doc_id", "item_id", "at", F.array_max(sums).alias("equal_words"), "window_words")
        .where(F.col("equal_words") >= F.lit(similarity) * F.col("window_words"))
        .groupBy("doc_id", "item_id").agg(F.max(F.struct("equal_words", "window_words", "at")).alias("best"))
        .select("doc_id", "item_id", "best.at", "best.equal_words", "best.window_words")
    )


def contaminated_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All overlaps of documents with the benchmark."""
    return overlaps(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
