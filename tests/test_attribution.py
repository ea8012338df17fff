import datetime as dt
import random

from pyspark.sql import functions as F

from onsetkit import schemas
from onsetkit.plans import attribution as AT
from onsetkit.sources.tables import Tables


def test_point_bins_match_brute_force(spark):
    rng = random.Random(2)
    base = dt.datetime(2150, 1, 1)
    reads = [(1, 1, 1, None, base + dt.timedelta(minutes=rng.randint(0, 3000)), None, 220045, None,
              float(rng.randint(60, 120)), None, None) for _ in range(200)]
    points = [(1, base + dt.timedelta(hours=h), 0.5) for h in range(0, 50, 2)]
    ce = spark.createDataFrame(reads, schemas.CHARTEVENTS)
    pts = spark.createDataFrame(points, "stay_id bigint, score_time timestamp_ntz, score double")
    got = {(r.score_time, r.bin_start): r.mean_val for r in AT.point_bins(ce, pts).collect()}
    want = {}
    for _, st, _ in points:
        for r in reads:
            t = r[4]
            if st - dt.timedelta(hours=12) <= t <= st:
                b = t - dt.timedelta(minutes=t.minute % 15, seconds=t.second)
                want.setdefault((st, b), []).append(r[8])
    assert set(got) == set(want)
    for k, vals in want.items():
        assert abs(got[k] - sum(vals) / len(vals)) < 1e-9


def test_bins_are_summed_up_where_they_are_made(spark, sf001):
    """There are several times as many bins as readings, so they must not be shuffled."""
    t = Tables(spark, sf001)
    features = AT.point_features(AT.point_bins(t.chartevents, AT.score_points(t.risk_scores)))
    plan = features._jdf.queryExecution().executedPlan().toString()
    above, join, _ = plan.partition("Join")
    assert join and "Aggregate" in above and "Exchange" not in above


def test_attribution_laws(spark, sf001):
    t = Tables(spark, sf001)
    rows = AT.risk_attribution(t).collect()
    assert rows
    by_point = {}
    for r in rows:
        assert r.score >= 0.5
        by_point.setdefault((r.stay_id, r.score_time), []).append(r)
    notes = {r.note_id: r for r in t.notes.collect()}
    hadm = {r.stay_id: r.hadm_id for r in t.icustays.collect()}
    for (stay, when), rs in by_point.items():
        vit = sorted((r.rank, r.contribution) for r in rs if r.kind == "vital")
        assert [k for k, _ in vit] == list(range(1, len(vit) + 1)) and len(vit) <= 3
        assert all(a[1] >= b[1] for a, b in zip(vit, vit[1:]))
        for r in rs:
            if r.kind == "note":
                n = notes[r.note_id]
                assert r.contribution is not None and r.passage in n.text.split("\n")
                assert n.hadm_id == hadm[stay] and when - dt.timedelta(hours=12) <= n.charttime <= when
            if r.kind == "window":
                assert when - dt.timedelta(hours=12, minutes=15) <= r.bin_start <= when


def test_a_passage_that_comes_before_high_scores_ranks_first(spark):
    """Notes and scores made up for the test: one phrase precedes high scores."""
    rng = random.Random(6)
    common = ["stable overnight", "no new findings", "lines in place", "family updated", "plan unchanged"]
    notes, read = [], []
    for i in range(60):
        planted = i % 6 == 0
        lines = rng.sample(common, 3) + ["mottled skin and rigors"] * planted
        rng.shuffle(lines)
        notes.append((f"n{i}", "\n".join(lines)))
        read += [(f"n{i}", rng.gauss(0.3 if planted else 0.0, 0.05)) for _ in range(rng.randint(1, 5))]
    best = AT.top_passages(spark.createDataFrame(read, "note_id string, unexplained double"), spark.createDataFrame(notes, "note_id string, text string")).collect()
    texts = dict(notes)
    for note, text in texts.items():
        found = sorted([r for r in best if r.note_id == note], key=lambda r: -r.contribution)
        assert len(found) == 3 and all(text.split("\n")[r.line] == r.passage for r in found)
        assert (found[0].passage == "mottled skin and rigors") == ("mottled" in text)
