"""Removal of lines that many documents share, by levelled runs of line hashes.

Batches of documents arrive one after another, those with the largest doc_id
first.  What is known of the lines so far lies in runs: tables sorted by line
hash, with the number of documents that hold the line and the largest of their
doc_ids.  A batch anti-joins the runs, so that lines already known to be common
are not recorded again, and adds a run of its own.  When a level has ``FANOUT``
runs, they are merged into one run of the next level, so the runs stay few.
After the last batch the runs say which lines are common, and each document
loses its copies of them unless it is the one that keeps the line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onsetkit.llm.tables import read, scratch_path, small, stored

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4
FANOUT = 2

_BLANKS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASH = ["h1", "h2"]


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(_BLANKS))
    # lower() is much faster than translate() and does the same to plain ASCII.
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


class LineRuns:
    """Levelled sorted runs: h1, h2 (two 64-bit hashes of a line key), docs
    (documents that hold it) and keeper (the largest doc_id among them)."""

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS, fanout: int = FANOUT):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.levels: list[list[DataFrame]] = []

    def merged(self, runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.unionByName, runs).groupBy(*_HASH)
                .agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper")))

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Record a batch of lines (doc_id, h1, h2).  All its doc_ids must be
        below those of earlier batches, which makes settled lines final."""
        if runs := self.runs():
            for run in runs:
                settled = run.where(F.col("docs") >= self.min_docs).select(*_HASH)
                lines = lines.join(small(settled), _HASH, "left_anti")
        own = (lines.select("doc_id", *_HASH).distinct().groupBy(*_HASH)
               .agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper")))
        self._put(own, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        path = scratch_path(self.spark, f"line-run-{level}")
        run.sortWithinPartitions(*_HASH).write.parquet(path)
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(self.spark.read.schema(run.schema).parquet(path))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(self.merged(full), level + 1)

    def common(self) -> DataFrame:
        """Lines held by at least ``min_docs`` documents, with their keepers."""
        return self.merged(self.runs()).where(F.col("docs") >= self.min_docs).select(*_HASH, "keeper")


def _first_ids(ids: DataFrame, batches: int) -> list[int]:
    """Ascending doc_ids that cut the rows into about equal batches."""
    cuts = ids.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    return sorted({int(c) for c in cuts})


def drop_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                      batches: int = BATCHES) -> DataFrame:
    """``docs`` with a text free of common lines, and n_lines (before) and n_dropped.

    A line is common if its key (see ``line_key``) has at least ``min_chars``
    code points and is found in at least ``min_docs`` documents.  Only the
    document with the largest doc_id keeps it, with all its copies.  Rows that
    share a doc_id count as one document.  A row without a doc_id keeps its
    lines and doesn't count.  A null text becomes an empty one.  Other columns
    stay as they are; an empty table gives no rows."""
    keys = F.transform(split_lines(F.col("text")), lambda line, i: F.struct(i.alias("at"), line_key(line).alias("key")))
    long_keys = F.filter(keys, lambda x: F.char_length(x["key"]) >= min_chars)
    lines = stored(
        docs.where(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.explode(long_keys).alias("x"))
        .select("doc_id", "text_hash", F.col("x.at").alias("at"), F.xxhash64("x.key").alias("h1"),
                F.xxhash64(F.lit("line"), F.col("x.key")).alias("h2")), "lines")

    runs = LineRuns(docs.sparkSession, min_docs)
    cuts = _first_ids(lines.select(F.col("doc_id")), batches)
    for low, high in reversed(list(zip([None, *cuts], [*cuts, None], strict=True))):
        batch = lines if low is None else lines.where(F.col("doc_id") >= low)
        runs.add(batch if high is None else batch.where(F.col("doc_id") < high))

    drops = stored(
        lines.join(small(stored(runs.common(), "common-lines")), _HASH).where(F.col("doc_id") < F.col("keeper"))
        .groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("drop")), "dropped-lines")
    # Columns of the caller stay in a struct of their own, as they may have any name.
    found = docs.alias("d").join(drops.hint("shuffle_hash").alias("x"), (F.col("d.doc_id") == F.col("x.doc_id")) & (F.xxhash64("d.text") == F.col("x.text_hash")), "left")
    found = found.select(F.struct("d.*").alias("doc"), split_lines(F.col("d.text")).alias("lines"), F.col("x.drop").alias("drop"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "drop")
    kept = F.transform(left, lambda i: F.get("lines", i))
    text = F.when(F.col("drop").isNull(), F.coalesce(F.col("doc")["text"], F.lit(""))).otherwise(F.array_join(kept, "\n"))
    return found.select(
        *[(text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def drop_common_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without common lines: line counts and a digest of what is left."""
    out = drop_common_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
