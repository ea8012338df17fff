import datetime as dt
import random

from pyspark.sql import functions as F

from onsetkit.functions import timecols as tc
from onsetkit.operators.bandjoin import band_join
from onsetkit.operators.earliest import first_per_group
from onsetkit.operators.numbering import sequence_number


def test_band_join_matches_brute_force(spark):
    rng = random.Random(3)
    bases = [dt.datetime(1969, 12, 30), dt.datetime(2150, 1, 1), dt.datetime(2262, 1, 1)]
    left, right = [], []
    for i in range(300):
        b = rng.choice(bases)
        left.append((rng.randint(1, 3), i, b + dt.timedelta(minutes=rng.randint(0, 6000))))
        right.append((rng.randint(1, 3), i, b + dt.timedelta(minutes=rng.randint(0, 6000))))
    right.append((1, 999, None))
    lo, hi = -48 * 60, 24 * 60
    L = spark.createDataFrame(left, "k bigint, li bigint, lt timestamp_ntz")
    R = spark.createDataFrame(right, "k bigint, ri bigint, rt timestamp_ntz")
    got = sorted((r.li, r.ri) for r in band_join(L, R, ["k"], "lt", "rt", lo * tc.MICROS_PER_MINUTE,
                                                 hi * tc.MICROS_PER_MINUTE).collect())
    want = sorted((li, ri) for k, li, lt in left for k2, ri, rt in right
                  if k == k2 and rt is not None and lt + dt.timedelta(minutes=lo) <= rt <= lt + dt.timedelta(minutes=hi))
    assert got == want


def test_sequence_number_with_hot_entity(spark):
    rng = random.Random(5)
    rows = [(1 if rng.random() < 0.6 else rng.randint(2, 6), dt.datetime(2150, 1, 1) + dt.timedelta(hours=rng.randint(0, 500)),
             rng.randint(0, 3)) for _ in range(400)]
    rows.append((None, dt.datetime(2150, 1, 1), 0))
    df = spark.createDataFrame(rows, "e bigint, t timestamp_ntz, x bigint")
    out = sequence_number(df, ["e"], [F.col("t"), F.col("x")], F.to_date("t"), "n").collect()
    by = {}
    for r in out:
        by.setdefault(r.e, []).append((r.n, r.t, r.x))
    for e, items in by.items():
        items.sort()
        assert [n for n, _, _ in items] == list(range(1, len(items) + 1))
        assert [(t, x) for _, t, x in items] == sorted((t, x) for _, t, x in items)


def test_first_per_group_nulls_and_ties(spark):
    rows = [(1, None, 5, "a"), (1, 2, 1, "b"), (1, 2, 0, "c"), (2, 3, None, "d"), (2, 3, 1, "e")]
    df = spark.createDataFrame(rows, "g bigint, a bigint, b bigint, v string")
    got = {r.g: r.v for r in first_per_group(df, ["g"], ["a", "b"], ["v"]).collect()}
    assert got == {1: "a", 2: "d"}
    got = {r.g: r.v for r in first_per_group(df, ["g"], [("a", True), ("b", True)], ["v"]).collect()}
    assert got == {1: "c", 2: "e"}


def test_exact_median_matches_python(spark):
    import statistics
    rng = random.Random(11)
    rows = [("hot", rng.uniform(-50, 400)) for _ in range(301)] + [("even", float(x)) for x in (1, 2, 3, 10)]
    rows += [("one", 7.5), ("nulls", None)]
    from onsetkit.operators.median import exact_median
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        vals = [v for gg, v in rows if gg == g and v is not None]
        if vals:
            want[g] = statistics.median(vals)
    assert set(got) == set(want)
    for g in want:
        assert abs(got[g] - want[g]) < 1e-9
