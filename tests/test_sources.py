import datetime as dt

import pytest

from onsetkit import schemas
from onsetkit.sources import ingest as IN
from onsetkit.sources.cohort_import import IMPORTED_COHORT_SQL, import_cohort
from onsetkit.sources.tables import Tables

DIRS = ["sf001", "odd", "sf0001"]


def test_cohort_import_forms(spark):
    # spreadsheet-style values made up for the test
    rows = [("30000000001", "2150-03-04 12:00:00"), (" 30000000001 ", "2150-03-04T11:00:00"),
            ("30000000002", "2150-03-04 12:00:00.000000 UTC"), ("30000000003.0", "2150-03-04 12:00:00"),
            ("3000000000x", "2150-03-04 12:00:00"), ("", "2150-03-04 12:00:00"),
            ("30000000004", "03/04/2150 12:00"), ("30000000005", "NaT"), ("30000000006", None),
            ("30000000007", ""), ("99999999999999999999", "2150-03-04 12:00:00")]
    good, bad = import_cohort(spark.createDataFrame(rows, schemas.COHORT_UPLOAD))
    assert {(r.stay_id, r.sofa_time) for r in good.collect()} == {
        (30000000001, dt.datetime(2150, 3, 4, 11)), (30000000002, dt.datetime(2150, 3, 4, 12))}
    reasons = {r.stay_id: r.reject_field for r in bad.collect()}
    assert reasons["30000000003.0"] == "stay_id" and reasons["30000000004"] == "sofa_time"
    assert reasons["99999999999999999999"] == "stay_id" and len(reasons) == 8


def test_antibiotic_names_normalise(spark):
    T = dt.datetime(2150, 1, 1)
    names = ["Piperacillin‑Tazobactam", "  piperacillin-tazobactam ", "PIPERACILLIN - TAZOBACTAM".replace(" - ", "-")]
    rows = [(1, 1, 1, n, r, T, T) for n, r in zip(names, ["iv", " IV", None])]
    rows.append((1, 1, 1, "x", "IV", T, T - dt.timedelta(hours=1)))
    ok, bad = IN.normalise_antibiotics(spark.createDataFrame(rows, schemas.ANTIBIOTIC))
    got = ok.collect()
    assert {r.antibiotic_norm for r in got} == {"piperacillin-tazobactam"}
    assert {r.route_norm for r in got} == {"IV", None}
    assert bad.count() == 1


def test_notes_fold(spark):
    # note texts made up for the test
    T = dt.datetime(2150, 1, 1)
    rows = [("1-RR-2", 1, 1, "RR", 2, T, T, "Chest film: clear."), ("1-RR-1", 1, 1, "RR", 1, T, T, "Chest film: clear."),
            ("1-RR-3", 1, 1, "RR", 3, T, T, " \n\t "), ("2-RR-1", 2, 2, "RR", 1, T, T, "Chest film: clear.")]
    ok, bad = IN.fold_notes(spark.createDataFrame(rows, schemas.NOTES))
    got = {(r.note_id, r.n_copies) for r in ok.collect()}
    assert got == {("1-RR-1", 2), ("2-RR-1", 1)} and bad.count() == 1


def test_quarantine_reasons_follow_rule_order(spark):
    T = dt.datetime(2150, 1, 1, 10)
    h = dt.timedelta(hours=1)
    stays = spark.createDataFrame([(7, 1, 1, "MICU", "MICU", T, T + 10 * h, 0.4)], schemas.ICUSTAYS)
    items = spark.createDataFrame([(220045, "HR", "HR", "chartevents", "Routine", "bpm", "Numeric", None, None)],
                                  schemas.D_ITEMS)
    ce = spark.createDataFrame([
        (1, 1, 7, None, T + h, None, 999, "x", None, None, None),        # unknown item (and no value)
        (1, 1, 8, None, T + h, None, 220045, "x", None, None, None),     # unknown stay
        (1, 1, 7, None, T - h, None, 220045, "80", 80.0, None, None),    # before the stay
        (1, 1, 7, None, T + h, None, 220045, "___", None, None, None),   # numeric item without a number
        (1, 1, 7, None, T + h, None, 220045, "80", 80.0, None, None),
        (1, 1, 7, None, T + h, None, 220045, "80", 80.0, None, None),    # exact repeat
    ], schemas.CHARTEVENTS)
    ok, bad = IN.validate_chartevents(ce, items, stays)
    assert ok.count() == 1
    assert sorted(r.reason for r in bad.collect()) == sorted(
        ["unknown_item", "unknown_stay", "outside_stay", "numeric_without_value"])
    sofa = spark.createDataFrame([
        (8, 0, T, T + h, 0, 0, 0, 0, 0, 0, 0),          # unknown stay
        (7, 1, T, T + 2 * h, 5, 0, 0, 0, 0, 0, 5),      # not one hour (and a component out of range)
        (7, 2, T, T + h, 5, 0, 0, 0, 0, 0, 5),          # component out of range
        (7, 3, T, T + h, 1, 0, 0, 0, 0, 0, None),       # total missing
        (7, 4, T, T + h, 1, None, 2, 0, 0, 0, 4),       # total disagrees
        (7, 5, T, T + h, 1, None, 2, 0, 0, 0, 3),       # accepted: NULL component counts as 0
    ], schemas.SOFA)
    ok, bad = IN.validate_sofa(sofa, stays)
    assert [r.hr for r in ok.collect()] == [5]
    assert {r.hr: r.reason for r in bad.collect()} == {
        0: "unknown_stay", 1: "not_one_hour", 2: "component_out_of_range", 3: "total_out_of_range",
        4: "total_mismatch"}


def test_readings_are_ingested_in_one_scan(spark, sf0001):
    t = Tables(spark, sf0001)
    rows = IN.ingested_chartevents(t)
    assert rows._jdf.queryExecution().executedPlan().toString().count("chartevents.parquet") == 1
    accepted, rejected = IN.validate_chartevents(t.chartevents, t.d_items, t.icustays)
    stored = IN.chartevents_ingest_job(spark, sf0001)
    assert stored.columns == t.chartevents.columns and sorted(map(str, stored.collect())) == sorted(map(str, accepted.collect()))
    assert rows.where("rejected").selectExpr("sum(n_copies)").first()[0] == rejected.count() > 0
