import os
import tempfile
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onsetkit.plans import build as B
from onsetkit.plans.incremental import OnsetTable
from onsetkit.plans.onset import onset_cohort
from onsetkit.sources.tables import Tables
from tests.compare import spark_rows


def _same(a, b):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(spark_rows(a), key=key) == sorted(spark_rows(b.select(*a.columns)), key=key)


def _up_to(df, col, cuts, i):
    return reduce(DataFrame.unionByName, B.in_batches(df, col, cuts)[:i + 1])


def test_onset_table_equals_a_rebuild_after_every_batch(spark, sf001, tmp_path):
    t, table = Tables(spark, sf001), OnsetTable(spark, str(tmp_path), buckets=8)
    cuts = B.time_cuts(t.antibiotic, "starttime", 3)
    inputs = [(t.antibiotic, "starttime"), (t.microbiologyevents, "storetime"), (t.sofa, "endtime")]
    for i in (0, 1, 1, 2):  # a repeated batch changes nothing
        table.apply(i, *[B.in_batches(df, col, cuts)[i] for df, col in inputs])
        _same(onset_cohort(*[_up_to(df, col, cuts, i) for df, col in inputs]), table.onsets())
    detected = {r.stay_id: r.first_detected_at for r in table.table.read().collect()}
    assert detected and None not in detected.values()
    assert table.onsets().count() == len(detected)


def test_an_update_rewrites_only_the_buckets_it_touches(spark, sf0001, tmp_path):
    t, table = Tables(spark, sf0001), OnsetTable(spark, str(tmp_path), buckets=16)
    assert len(table.apply(0, t.antibiotic, t.microbiologyevents, t.sofa)) > 1
    stay = table.onsets().first()
    before = table.onsets().collect()
    assert len(table.apply(1, t.antibiotic.limit(0), t.microbiologyevents.limit(0), t.sofa.where(F.col("stay_id") == stay.stay_id).limit(1))) == 1
    assert sorted(map(str, before)) == sorted(map(str, table.onsets().collect()))


def test_resumable_build_keeps_inputs_apart(spark, sf001, sf0001):
    small = {r.table_name: r.row_count for r in B.resumable_feature_build_job(spark, sf0001).collect()}
    large = {r.table_name: r.row_count for r in B.resumable_feature_build_job(spark, sf001).collect()}
    assert small == {r.table_name: r.row_count
                     for r in B.sepsis_feature_build(spark, sf0001, tempfile.mkdtemp()).collect()}
    assert large == {r.table_name: r.row_count
                     for r in B.sepsis_feature_build(spark, sf001, tempfile.mkdtemp()).collect()}


def test_resumable_build_starts_afresh_on_changed_input(spark, sf0001, tmp_path):
    """The same folder first holds all prescriptions, then none."""
    t = Tables(spark, sf0001)
    for name in B.INPUT_TABLES:
        getattr(t, name).write.parquet(str(tmp_path / f"{name}.parquet"))

    def suspicions():
        return {r.table_name: r.row_count for r in B.resumable_feature_build_job(spark, str(tmp_path)).collect()}["suspicion_of_infection"]

    assert suspicions() == suspicions() == t.antibiotic.count() > 0
    t.antibiotic.limit(0).write.mode("overwrite").parquet(str(tmp_path / "antibiotic.parquet"))
    assert suspicions() == 0
