"""From raw documents to training batches.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  Its result is
written as Parquet and read again as the documents of the next stage.  All stages
but the last return the columns of their input.  Each row is judged by its own text,
also if it has no doc_id or shares it with others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onsetkit.llm.decontamination import overlaps
from onsetkit.llm.language_id import UNDETERMINED, identify, learn
from onsetkit.llm.line_dedup import drop_common_lines
from onsetkit.llm.near_dedup import near_duplicates
from onsetkit.llm.packing import pack
from onsetkit.llm.tables import read, small, stored

#: Shingles that near-duplicates share at least, in percent.
SIMILARITY_PERCENT = 80


def _aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns ``used`` and all others in one, so that their
    names can't clash with those that an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("0"), *others).alias("others"))


def _back(docs: DataFrame, columns: list[str], *used: str) -> DataFrame:
    return docs.select(*[c if c in used else F.col("others").getField(c).alias(c) for c in columns])


def _without(docs: DataFrame, find: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """``docs`` without the rows that ``find`` returns.  It gets the texts with a
    number of their row as doc_id, as the documents' own may be missing or repeated."""
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), columns.alias("doc")), f"{name}-rows")
    found = find(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")))
    return rows.join(small(stored(found.select(F.col("doc_id").alias("row")).distinct(), name)), "row", "left_anti").select("doc.*")


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labels know.  Texts without a letter go,
    and those of which most words are in no language."""
    found = identify(_aside(docs, "doc_id", "text"), learn(docs.select("doc_id", "text", "lang")))
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_none") <= 0.5))
    return _back(kept, docs.columns, "doc_id", "text")


def without_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that many share; n_chars follows the new text.
    A document that has nothing else goes.  Rows are told apart by their place in the
    stored table, as in the stages after this."""
    used = ("text", "n_chars") if "n_chars" in docs.columns else ("text",)
    cut = drop_common_lines(_aside(docs, *used).withColumn("doc_id", F.monotonically_increasing_id()))
    kept = cut.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in used:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return _back(kept, docs.columns, *used)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(docs, lambda texts: near_duplicates(texts, SIMILARITY_PERCENT).where(~F.col("kept")), "near-duplicates")


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return _without(docs, lambda texts: overlaps(texts, read(spark, data_dir, "benchmark")), "contaminated")


def in_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The batch and place of each document."""
    return pack(docs)


STAGES = [
    ("language", known_languages),
    ("lines", without_common_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("batches", in_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
