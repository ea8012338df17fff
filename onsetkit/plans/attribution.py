"""Explain high risk scores.

A score cannot be taken apart without the model that produced it, so a linear
surrogate is fitted to the supplied scores of one run: per score point, each
vital's mean level and least-squares trend over the lookback before the point.
For each score at or above the threshold, a vital's contribution is the sum
over its features of coefficient x (value - mean of that feature); vitals are
ranked by contribution.  For the top vital, the bin whose mean moved furthest
in the contributing direction is reported as the time window.

Notes explain what the vitals leave over.  A word's effect is how much higher the
scores are, beyond the surrogate's, whose lookback has a note with the word, drawn
towards 0 if few scores show it.  A passage (a line of a note) contributes the mean effect of its words.

Readings meet score points in blocks of days, and a point's bins are made and summed
up in one task: the bins of all points are several times the readings, and are
neither shuffled nor stored.  Those of the explained points are made a second time.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onsetkit.functions import timecols as tc
from onsetkit.functions.codes import FEATURE_VITAL_ITEMS
from onsetkit.operators.bandjoin import band_join, lookback_join
from onsetkit.operators.broadcast import join_small
from onsetkit.plans import features as FE
from onsetkit.plans.training import usable_notes
from onsetkit.session import cut_lineage
from onsetkit.sources.tables import Tables

THRESHOLD = 0.5
LOOKBACK_HOURS = 12
TOP_VITALS = 3
TOP_PASSAGES = 3
#: As many scores as a word's effect is drawn towards 0 by.
PRIOR_SCORES = 10.0
POINT_KEYS = ["stay_id", "score_time"]


def score_points(scores: DataFrame, run: str = "full") -> DataFrame:
    """One row per scored (stay, time) of ``run``: the highest score there."""
    return (scores.where((F.col("run") == run) & F.col("score").isNotNull())
            .groupBy(*POINT_KEYS).agg(F.max("score").alias("score")))


def point_bins(chartevents: DataFrame, points: DataFrame, lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Per (point, vital, 15-minute bin) the mean reading in the point's lookback.  All bins
    of a point have its ``block`` and are in one task."""
    readings = FE.code_mapping(chartevents).select("stay_id", "charttime", "valuenum", "vital")
    pairs = lookback_join(points.select(*POINT_KEYS), readings, ["stay_id"], "score_time", "charttime",
                          lookback_hours * tc.MICROS_PER_HOUR, chartevents.count())
    pairs = pairs.withColumn("bin_start", tc.epoch_bin("charttime", FE.BIN_MINUTES))
    return pairs.groupBy("stay_id", "block", "score_time", "vital", "bin_start").agg(F.avg("valuenum").alias("mean_val"))


def point_features(bins: DataFrame, vitals=tuple(FEATURE_VITAL_ITEMS)) -> DataFrame:
    """Per point: each vital's mean level and trend (per hour) over its bins."""
    x = tc.hours_between("score_time", "bin_start")
    aggs = []
    for v in vitals:
        is_v = F.col("vital") == v
        aggs += [F.avg(F.when(is_v, F.col("mean_val"))).alias(f"{v}__level"),
                 F.regr_slope(F.when(is_v, F.col("mean_val")), F.when(is_v, x)).alias(f"{v}__trend")]
    return bins.groupBy("stay_id", "block", "score_time").agg(*aggs).drop("block")


def notes_before(points: DataFrame, notes: DataFrame, icustays: DataFrame) -> DataFrame:
    """``points`` with each note of the stay's admission written in the lookback."""
    written = usable_notes(notes).select("hadm_id", "note_id", F.col("charttime").alias("written_at"))
    placed = points.join(icustays.select("stay_id", "hadm_id"), "stay_id")
    pairs = band_join(placed, written, ["hadm_id"], "score_time", "written_at", -LOOKBACK_HOURS * tc.MICROS_PER_HOUR, 0,
                      bucket_micros=LOOKBACK_HOURS * tc.MICROS_PER_HOUR)
    return pairs.select(*points.columns, "note_id")


def top_passages(read: DataFrame, notes: DataFrame) -> DataFrame:
    """The lines of each note that raise scores most: note_id, line, passage and contribution.

    ``read`` (note_id, unexplained) has a row for each note and score that it
    precedes, with what the vitals don't explain of the score.  These are added up per
    note first, so that a note's words are counted once however many scores follow it."""
    mean = read.agg(F.avg("unexplained")).first()[0] or 0.0
    sums = read.groupBy("note_id").agg(F.sum(F.col("unexplained") - mean).alias("total"), F.count(F.lit(1)).alias("n"))
    text = cut_lineage(sums.join(notes.select("note_id", "text"), "note_id"))

    def words(c: str) -> F.Column:
        return F.explode(F.array_distinct(F.regexp_extract_all(F.lower(F.col(c)), F.lit(r"\p{L}+"), F.lit(0)))).alias("word")

    effects = text.select("total", "n", words("text")).groupBy("word").agg((F.sum("total") / (F.sum("n") + PRIOR_SCORES)).alias("effect"))
    lines = text.select("note_id", F.posexplode(F.split("text", "\n")).alias("line", "passage"))
    scored = (join_small(lines.select("note_id", "line", words("passage")), cut_lineage(effects), "word")
              .groupBy("note_id", "line").agg(F.avg("effect").alias("contribution")))
    place = F.row_number().over(Window.partitionBy("note_id").orderBy(F.desc("contribution"), "line"))
    best = scored.withColumn("place", place).where(F.col("place") <= TOP_PASSAGES).drop("place")
    return best.join(lines, ["note_id", "line"])


def risk_attribution(t: Tables, run: str = "full", threshold: float = THRESHOLD) -> DataFrame:
    points = score_points(t.risk_scores, run)
    feats = cut_lineage(point_features(point_bins(t.chartevents, points)).join(points, POINT_KEYS))
    names = [c for c in feats.columns if "__" in c]
    means = feats.agg(*[F.avg(c).alias(c) for c in names]).first()
    filled = feats.fillna({c: (means[c] if means[c] is not None else 0.0) for c in names})
    data = VectorAssembler(inputCols=names, outputCol="features").transform(filled)
    model = LinearRegression(featuresCol="features", labelCol="score", regParam=0.01).fit(data)
    unexplained = model.transform(data).select(*POINT_KEYS, "score", (F.col("score") - F.col("prediction")).alias("unexplained"))
    coef = dict(zip(names, model.coefficients.toArray().tolist()))

    high = filled.where(F.col("score") >= threshold)
    vital_rows = F.explode(F.array(*[
        F.struct(F.lit(v).alias("vital"),
                 sum((F.lit(coef[f"{v}__{k}"]) * (F.col(f"{v}__{k}") - F.lit(means[f"{v}__{k}"] or 0.0))
                      for k in ("level", "trend")), F.lit(0.0)).alias("contribution"),
                 F.col(f"{v}__trend").alias("trend"))
        for v in FEATURE_VITAL_ITEMS]))
    contrib = high.select(*POINT_KEYS, "score", vital_rows.alias("c")).select(*POINT_KEYS, "score", "c.*")
    rank = F.row_number().over(Window.partitionBy(*POINT_KEYS).orderBy(F.desc("contribution"), "vital"))
    top = contrib.withColumn("rank", rank).where(F.col("rank") <= TOP_VITALS)
    vitals_out = top.select(*POINT_KEYS, "score", F.lit("vital").alias("kind"), "rank", "vital",
                            F.lit(None).cast("timestamp_ntz").alias("bin_start"),
                            F.lit(None).cast("string").alias("note_id"), F.lit(None).cast("string").alias("passage"), "contribution")

    # the bin where the top vital moved furthest in its contributing direction
    level_sign = {v: (1.0 if coef[f"{v}__level"] >= 0 else -1.0) for v in FEATURE_VITAL_ITEMS}
    sign = F.create_map(*[x for v, s in level_sign.items() for x in (F.lit(v), F.lit(s))])
    first = cut_lineage(top.where(F.col("rank") == 1).select(*POINT_KEYS, "score", "vital"))
    b = point_bins(t.chartevents, first).join(first, [*POINT_KEYS, "vital"])
    dev = b.withColumn("_dev", (F.col("mean_val") - F.avg("mean_val").over(Window.partitionBy(*POINT_KEYS)))
                       * sign[F.col("vital")])
    best = dev.groupBy(*POINT_KEYS, "score", "vital").agg(F.max_by("bin_start", F.struct("_dev", "bin_start")).alias("bin_start"))
    windows_out = best.select(*POINT_KEYS, "score", F.lit("window").alias("kind"), F.lit(1).alias("rank"), "vital",
                              "bin_start", F.lit(None).cast("string").alias("note_id"), F.lit(None).cast("string").alias("passage"),
                              F.lit(None).cast("double").alias("contribution"))

    read = cut_lineage(notes_before(unexplained, t.notes, t.icustays))
    passages = read.where(F.col("score") >= threshold).join(top_passages(read, t.notes), "note_id")
    place = F.row_number().over(Window.partitionBy(*POINT_KEYS).orderBy(F.desc("contribution"), "note_id", "line"))
    notes_out = (passages.withColumn("rank", place).where(F.col("rank") <= TOP_PASSAGES)
                 .select(*POINT_KEYS, "score", F.lit("note").alias("kind"), "rank", F.lit(None).cast("string").alias("vital"),
                         F.lit(None).cast("timestamp_ntz").alias("bin_start"), "note_id", "passage", "contribution"))
    out = vitals_out.unionByName(windows_out).unionByName(notes_out)
    return out.select(F.lit(run).alias("run"), *POINT_KEYS, "score", "kind", F.col("rank").cast("int"),
                      "vital", "bin_start", "note_id", "passage", "contribution")


def risk_attribution_job(spark, data_dir):
    return risk_attribution(Tables(spark, data_dir))
