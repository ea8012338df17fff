"""The training set of a multimodal sequence model, ready to load.

One example per onset (label 1) and per negative anchor (label 0): the vital signs of
the 12 hours before the anchor as a standardised sequence with a mask, and the mean
vector of the notes written in that time.  Patients are split into train, validation
and test.  The scaling is fitted on the train part alone and stored with the sets, so
that later data can be scaled alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onsetkit.functions import timecols as tc
from onsetkit.functions.codes import GRID_VITAL_ITEMS, all_codes, map_codes
from onsetkit.operators.bandjoin import band_join
from onsetkit.operators.grid import grid_index
from onsetkit.plans import features as FE
from onsetkit.plans import training as TR
from onsetkit.plans.onset import onset_of
from onsetkit.session import cut_lineage, output_root
from onsetkit.sources.sink import read_written, write_table
from onsetkit.sources.tables import Tables

STEPS = TR.LOOKBACK_HOURS * 60 // FE.BIN_MINUTES
PLAUSIBLE_RANGE = (0, 300)
COLUMNS = ["stay_id", "subject_id", "anchor_time", "label", "split", "observed", "values", "note_vector"]


def split_of(subject_id: Column) -> Column:
    """A tenth of the patients each for test and validation, by the last digit of their id."""
    digit = F.pmod(subject_id, F.lit(10))
    return F.when(digit == 0, "test").when(digit == 1, "validation").otherwise("train")


def anchors(icustays: DataFrame, cohort: DataFrame, negatives: DataFrame) -> DataFrame:
    """The stays' examples: onsets and negative anchors, with patient, admission and split."""
    found = (FE.onset_anchors(cohort).withColumn("label", F.lit(1))
             .unionByName(negatives.select("stay_id", "anchor_time", F.col("label").cast("int"))))
    stays = icustays.select("stay_id", "subject_id", "hadm_id")
    return found.join(stays, "stay_id").withColumn("split", split_of(F.col("subject_id")))


def bin_means(chartevents: DataFrame, examples: DataFrame, bound=None) -> DataFrame:
    """Mean plausible value per example, vital and bin ``k`` of those with readings."""
    readings = (chartevents.where(F.col("itemid").isin(all_codes(GRID_VITAL_ITEMS)) & F.col("valuenum").between(*PLAUSIBLE_RANGE))
                .select("stay_id", "charttime", "valuenum", map_codes("itemid", GRID_VITAL_ITEMS).alias("vital")))
    window = FE.in_lookback(readings, examples.select("stay_id", "anchor_time", "label", "split"), TR.LOOKBACK_HOURS, bound, end_inclusive=False)
    k = grid_index("charttime", "anchor_time", TR.LOOKBACK_HOURS * 60, FE.BIN_MINUTES)
    return window.groupBy("stay_id", "label", "split", "vital", k.alias("k")).agg(F.avg("valuenum").alias("mean_val"))


def fitted_scaling(means: DataFrame) -> DataFrame:
    """Per vital the mean and the population standard deviation of all bin means of
    the train part: 0 and 1 if there are none, and 1 if they are all equal."""
    vitals = means.sparkSession.createDataFrame([(v,) for v in GRID_VITAL_ITEMS], "vital string")
    seen = means.where(F.col("split") == "train").groupBy("vital").agg(F.avg("mean_val").alias("m"), F.stddev_pop("mean_val").alias("s"))
    spread = F.when(F.col("s") > 0, F.col("s")).otherwise(1.0)
    return vitals.join(seen, "vital", "left").select("vital", F.coalesce("m", F.lit(0.0)).alias("mean"), spread.alias("std"))


def sequences(means: DataFrame, scaling: DataFrame) -> DataFrame:
    """``observed`` and ``values`` of each example that has a reading: all bins of the first vital, then the next's."""
    vitals = F.array(*[F.lit(v) for v in GRID_VITAL_ITEMS])
    place = ((F.array_position(vitals, F.col("vital")) - 1) * STEPS + F.col("k")).cast("int")
    scaled = means.join(F.broadcast(scaling), "vital").select("stay_id", "label", place.alias("place"), ((F.col("mean_val") - F.col("mean")) / F.col("std")).alias("x"))
    return scaled.groupBy("stay_id", "label").agg(F.map_from_entries(F.collect_list(F.struct("place", "x"))).alias("seen"))


def mean_note_vectors(examples: DataFrame, notes: DataFrame, embeddings: DataFrame, model: str = TR.NOTE_MODEL) -> DataFrame:
    """The mean vector of the notes of each example's admission charted in the 12 hours
    before its anchor.  Blank notes and vectors with a NaN don't count; a note counts once."""
    written = TR.usable_notes(notes).select("note_id", "hadm_id", "charttime")
    pairs = band_join(examples.select("stay_id", "label", "hadm_id", "anchor_time"), written, ["hadm_id"], "anchor_time", "charttime",
                      -TR.LOOKBACK_HOURS * tc.MICROS_PER_HOUR, 0, upper_inclusive=False)
    vectors = (embeddings.where((F.col("model") == model) & ~F.exists("embedding", lambda x: F.isnan(x)))
               .select("note_id", "embedding").distinct())
    elements = pairs.select("stay_id", "label", "note_id").distinct().join(vectors, "note_id").select("stay_id", "label", F.posexplode("embedding").alias("pos", "x"))
    means = elements.groupBy("stay_id", "label", "pos").agg(F.avg(F.col("x").cast("double")).alias("x"))
    listed = means.groupBy("stay_id", "label").agg(F.sort_array(F.collect_list(F.struct("pos", "x"))).alias("v"))
    return listed.select("stay_id", "label", F.col("v.x").alias("note_vector"))


def training_set(t: Tables, chartevents: DataFrame | None = None, root: str | None = None) -> DataFrame:
    """Write the examples, in a folder for each split, and the ``scaling`` under
    ``root``, and return the examples."""
    spark, root = t.spark, root or output_root(t.spark) + "/training_set"
    cohort = cut_lineage(onset_of(t))
    examples = cut_lineage(anchors(t.icustays, cohort, TR.negative_windows(t.icustays, cohort)))
    write_table(bin_means(t.chartevents if chartevents is None else chartevents, examples, bound=examples), "bin_means", root)
    means = read_written(spark, "bin_means", root)
    write_table(fitted_scaling(means).coalesce(1), "scaling", root)
    found = (examples.join(sequences(means, read_written(spark, "scaling", root)), ["stay_id", "label"], "left")
             .join(mean_note_vectors(examples, t.notes, t.note_embeddings), ["stay_id", "label"], "left"))
    places = F.sequence(F.lit(0), F.lit(len(GRID_VITAL_ITEMS) * STEPS - 1))
    seen = F.coalesce("seen", F.create_map().cast("map<int,double>"))
    out = found.withColumns({
        "observed": F.transform(places, lambda i: F.map_contains_key(seen, i)),
        "values": F.transform(places, lambda i: F.coalesce(F.element_at(seen, i), F.lit(0.0))),
    })
    write_table(out.select(*COLUMNS), "examples", root, partition_by=["split"])
    return read_written(spark, "examples", root).select(*COLUMNS)


def training_set_export_job(spark, data_dir):
    return training_set(Tables(spark, data_dir))
