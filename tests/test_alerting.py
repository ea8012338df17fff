"""Alerting policies replayed score by score in plain Python."""

import datetime as dt
import random
import statistics

import pytest

from onsetkit import schemas
from onsetkit.plans import alerting as AL
from onsetkit.sources.tables import Tables


def replayed(rows):
    """(run, threshold, silence) -> the other columns."""
    points = {}
    for run, stay, time, score, label in rows:
        if score is not None:
            old = points.setdefault(run, {}).setdefault(stay, {}).get(time, (0.0, 0))
            points[run][stay][time] = (max(old[0], score), max(old[1], label))
    out = {}
    for run, stays in points.items():
        days = len({(stay, time.date()) for stay, scores in stays.items() for time in scores})
        for threshold in AL.THRESHOLDS:
            for silence in AL.SILENCE_HOURS:
                labels, outcomes, leads = [], 0, []
                for scores in stays.values():
                    alerts = []
                    for time in sorted(scores):
                        if scores[time][0] >= threshold and not (alerts and time - alerts[-1] < dt.timedelta(hours=silence)):
                            alerts.append(time)
                    labels += [scores[time][1] for time in alerts]
                    outcome = min((time for time in scores if scores[time][1] == 1), default=None)
                    outcomes += outcome is not None
                    if outcome and alerts and alerts[0] <= outcome:
                        leads.append((outcome - alerts[0]) / dt.timedelta(hours=1))
                out[run, threshold, silence] = (len(labels), len(labels) / days, sum(labels) / len(labels) if labels else None,
                                                outcomes, len(leads), statistics.median(leads) if leads else None)
    return out


def assert_replayed(found, rows):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}
    want = replayed(rows)
    assert got.keys() == want.keys()
    for policy, values in want.items():
        assert got[policy] == pytest.approx(values), policy


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_policies_match_a_replay(spark, request, which):
    d = request.getfixturevalue(which)
    assert_replayed(AL.alert_policy_simulation_job(spark, d), [tuple(r) for r in Tables(spark, d).risk_scores.collect()])


def test_policies_of_crowded_repeated_and_missing_scores(spark):
    rng, base = random.Random(4), dt.datetime(2150, 1, 1)
    rows = [(run, stay, base + dt.timedelta(minutes=rng.randrange(20_000)), rng.choice([None, *[i / 10 for i in range(10)]]), int(rng.random() < 0.02))
            for run in "ab" for stay in range(6) for _ in range(400)]
    rows += rows[:50] + [("calm", 1, base, 0.1, 0)]
    table = spark.createDataFrame(rows, schemas.RISK_SCORES)
    assert_replayed(AL.alert_policy_simulation(table.repartition(5)), rows)
    assert AL.alert_policy_simulation(table.limit(0)).count() == 0
