import datetime as dt

import pytest

from onsetkit import schemas
from onsetkit.functions import timecols as tc
from onsetkit.plans import training as TR
from onsetkit.plans.onset import onset_of
from onsetkit.sources.tables import Tables


def test_negative_windows_laws(spark, sf001):
    t = Tables(spark, sf001)
    cohort = onset_of(t)
    neg = TR.negative_windows(t.icustays, cohort)
    again = TR.negative_windows(t.icustays, cohort)
    rows = {r.stay_id: r for r in neg.collect()}
    assert rows == {r.stay_id: r for r in again.collect()}
    stays = {r.stay_id: r for r in t.icustays.collect()}
    onsets = {r.stay_id: r.sofa_time for r in cohort.collect()}
    for sid, r in rows.items():
        s = stays[sid]
        assert r.label == 0 and s.outtime is not None
        if r.kind == "no_onset":
            assert sid not in onsets
            assert s.intime + dt.timedelta(hours=12) <= r.anchor_time <= s.outtime
            assert r.anchor_time.second == 0 and r.anchor_time.microsecond == 0
        else:
            assert r.anchor_time == onsets[sid] - dt.timedelta(hours=24)
            assert r.anchor_time >= s.intime + dt.timedelta(hours=12)


def test_masked_sequences_shape(spark, sf001):
    t = Tables(spark, sf001)
    rows = TR.masked_sequences_job(spark, sf001).collect()
    assert rows
    for r in rows:
        assert len(r["values"]) == 49 and len(r.observed) == 49
        assert r.n_observed == sum(r.observed)
        assert all((v is not None) == o for v, o in zip(r["values"], r.observed))


def test_antibiotic_courses_hand_made(spark):
    T = lambda d, h=0: dt.datetime(2150, 1, d, h)
    rows = [(1, 1, 7, "Vanco", "IV", T(1), T(2)), (1, 1, 7, " vanco", "IV", T(2, 12), None),
            (1, 1, 7, "Cefe", "IV", T(3, 12), T(3, 13)), (1, 1, 7, "Cefe", "IV", T(5), T(4)),
            (1, 1, None, "x", "IV", T(1), T(2))]
    abx = spark.createDataFrame(rows, schemas.ANTIBIOTIC)
    got = [(r.course_no, r.course_start, r.course_end, r.n_rows, r.n_drugs)
           for r in TR.antibiotic_courses(abx).orderBy("course_no").collect()]
    assert got == [(1, T(1), T(3, 13), 3, 2), (2, T(5), T(5), 1, 1)]


def test_horizon_and_state_are_consistent(spark, sf001):
    h = {(r.stay_id, r.bin_start): r for r in TR.horizon_labels_job(spark, sf001).collect()}
    s = {(r.stay_id, r.bin_start): r for r in TR.intervention_state_job(spark, sf001).collect()}
    assert h.keys() == s.keys()
    for r in h.values():
        assert r.culture_1h <= r.culture_2h <= r.culture_4h
        assert r.antibiotic_1h <= r.antibiotic_2h <= r.antibiotic_4h
        assert r.onset_1h <= r.onset_2h <= r.onset_4h
    for r in s.values():
        assert r.culture_seen == (r.minutes_since_culture is not None)
        assert r.minutes_since_culture is None or r.minutes_since_culture >= 0


def test_first_interventions_hand_made(spark):
    T = lambda d, h=0: dt.datetime(2150, 1, d, h)
    stays = spark.createDataFrame([(7, 1, 1, "MICU", "MICU", T(2), T(5), 3.0), (8, 1, 1, "MICU", "MICU", T(6), None, None)],
                                  schemas.ICUSTAYS)
    micro = spark.createDataFrame([
        (1, 1, 1, 1, T(1), T(1, 5), 1, "BLOOD CULTURE", "t", None, None, None, None, T(1)),
        (2, 1, 1, 2, T(3), None, 1, " blood culture ", "t", None, None, None, None, T(3)),
        (3, 1, 1, 3, T(2), T(2, 3), 1, "URINE", "t", None, None, None, None, T(2)),
        (4, 1, 1, 4, T(9), T(9, 1), 1, "BLOOD CULTURE", "t", None, None, None, None, T(9)),
    ], schemas.MICROBIOLOGYEVENTS)
    abx = spark.createDataFrame([(1, 1, 7, "a", "IV", T(4), None), (1, 1, 8, "a", "IV", T(5), None)], schemas.ANTIBIOTIC)
    got = {r.stay_id: (r.first_blood_culture_time, r.first_antibiotic_time)
           for r in TR.first_interventions(stays, micro, abx).collect()}
    assert got == {7: (T(3), T(4)), 8: (T(9, 1), None)}


SQL_CASES = [
    ("first_interventions_job", "FIRST_INTERVENTIONS_SQL"),
    ("antibiotic_courses_job", "ANTIBIOTIC_COURSES_SQL"),
    ("horizon_labels_job", "HORIZON_LABELS_SQL"),
    ("intervention_state_job", "INTERVENTION_STATE_SQL"),
    ("masked_sequences_job", "MASKED_SEQUENCES_SQL"),
    ("note_windows_job", "NOTE_WINDOWS_SQL"),
    ("multimodal_bins_job", "MULTIMODAL_BINS_SQL"),
]


def test_antibiotic_courses_brute_force(spark):
    import random
    rng = random.Random(9)
    base = dt.datetime(2150, 1, 1)
    rows = []
    for i in range(250):
        stay = rng.choice([7, 7, 7, 8])
        start = base + dt.timedelta(hours=rng.randint(0, 24 * 40))
        stop = rng.choice([None, start - dt.timedelta(hours=1), start + dt.timedelta(hours=rng.randint(0, 60))])
        rows.append((1, 1, stay, rng.choice(["a", "B", " b"]), "IV", start, stop))
    got = sorted(tuple(r) for r in TR.antibiotic_courses(spark.createDataFrame(rows, schemas.ANTIBIOTIC)).collect())
    want = []
    for stay in (7, 8):
        items = sorted((s, s if (e is None or e < s) else e, n.strip().lower()) for _, _, st, n, _, s, e in rows if st == stay)
        courses, latest = [], None
        for s, e, n in items:
            if latest is None or s > latest + dt.timedelta(hours=24):
                courses.append([s, e, 0, set()])
                latest = e
            c = courses[-1]
            c[1] = max(c[1], e)
            c[2] += 1
            c[3].add(n)
            latest = max(latest, e)
        want += [(stay, i + 1, c[0], c[1], c[2], len(c[3])) for i, c in enumerate(courses)]
    assert got == sorted(want)


def test_note_windows_hand_made(spark):
    T = lambda h, m=0: dt.datetime(2150, 1, 10, h, m)
    stays = spark.createDataFrame([(7, 1, 70, "MICU", "MICU", T(0), T(23), 1.0)], schemas.ICUSTAYS)
    cohort = spark.createDataFrame([(1, 7, T(12))], "subject_id bigint, stay_id bigint, sofa_time timestamp_ntz")
    # note texts made up for the test
    notes = spark.createDataFrame([
        ("b", 1, 70, "RR", 1, T(11, 5), T(11, 5), "Film A."),
        ("a", 1, 70, "RR", 2, T(11, 5), T(11, 5), "Film B."),
        ("c", 1, 70, "RR", 3, T(11, 10), T(11, 10), "   "),
        ("d", 1, 71, "RR", 1, T(11, 5), T(11, 5), "Other admission."),
        ("e", 1, 70, "RR", 4, T(12, 1), T(12, 1), "After onset."),
    ], schemas.NOTES)
    emb = spark.createDataFrame([
        ("a", "enc-v2", [1.0, 3.0]), ("a", "enc-v2", [1.0, 3.0]), ("b", "enc-v2", [3.0, 5.0]),
        ("b", "enc-v1", [100.0, 100.0]), ("d", "enc-v2", [9.0, 9.0]),
    ], schemas.NOTE_EMBEDDINGS)
    rows = TR.note_windows(notes, emb, stays, cohort).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.bin_start, r.note_ids, r.n_notes) == (T(11), ["a", "b"], 2)
    assert r.mean_embedding == [2.0, 4.0]
    nan = spark.createDataFrame([("a", "enc-v2", [float("nan"), 1.0])], schemas.NOTE_EMBEDDINGS)
    assert TR.note_windows(notes, nan, stays, cohort).collect()[0].mean_embedding is None


def test_horizon_label_boundaries(spark):
    T = lambda h, m=0, s=0: dt.datetime(2150, 1, 10, h, m, s)
    bins = spark.createDataFrame([(7, T(9, 45), T(10)), (8, T(9, 45), T(10))],
                                 "stay_id bigint, bin_start timestamp_ntz, bin_end timestamp_ntz")
    cohort = spark.createDataFrame([(1, 7, T(11)), (2, 8, T(10))],
                                   "subject_id bigint, stay_id bigint, sofa_time timestamp_ntz")
    micro = spark.createDataFrame([
        (1, 1, 1, 1, T(0), T(11, 0, 1), 1, "URINE", "t", None, None, None, None, T(12)),
        (2, 2, 2, 2, T(0), T(10), 1, "URINE", "t", None, None, None, None, T(12)),
    ], schemas.MICROBIOLOGYEVENTS)
    abx = spark.createDataFrame([(1, 1, 7, "a", "IV", T(14), None), (1, 1, 9, "a", "IV", T(10, 30), None)],
                                schemas.ANTIBIOTIC)
    got = {r.stay_id: r for r in TR.horizon_labels(bins, cohort, micro, abx).collect()}
    a, b = got[7], got[8]
    assert (a.onset_1h, a.onset_2h, a.onset_4h) == (1, 1, 1)          # onset exactly at bin_end + 1 h
    assert (a.culture_1h, a.culture_2h, a.culture_4h) == (0, 1, 1)    # one second past the hour
    assert (a.antibiotic_1h, a.antibiotic_2h, a.antibiotic_4h) == (0, 0, 1)
    assert (b.onset_1h, b.culture_1h, b.antibiotic_4h) == (0, 0, 0)   # at bin_end itself: not after
