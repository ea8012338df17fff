"""The cohort rules in plain Python, row by row, to hold the Spark jobs against."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

HOUR = dt.timedelta(hours=1)


def _nulls_first(*values):
    return tuple((v is not None, v) for v in values)


def specimens(cultures) -> list[dict]:
    """One dict per specimen id with the largest value of each column."""
    groups = defaultdict(list)
    for row in cultures:
        groups[row.micro_specimen_id].append(row)
    found = []
    for specimen_id, rows in groups.items():
        top = {c: max((r[c] for r in rows if r[c] is not None), default=None)
               for c in ("subject_id", "hadm_id", "chartdate", "charttime", "spec_type_desc")}
        if top["chartdate"] is not None:
            top["chartdate"] = top["chartdate"].date()
        grown = [r for r in rows if r.org_name and r.org_itemid not in (None, 90856)]
        found.append({"micro_specimen_id": specimen_id, **top, "positive_culture": int(bool(grown))})
    return found


def numbered(prescriptions) -> list[tuple]:
    """(row, number), counted from 1 within each patient."""
    groups = defaultdict(list)
    for row in prescriptions:
        groups[row.subject_id].append(row)
    order = lambda r: _nulls_first(r.starttime, r.stoptime, r.antibiotic, r.hadm_id, r.stay_id, r.route)
    return [(row, i) for rows in groups.values() for i, row in enumerate(sorted(rows, key=order), 1)]


def _side(given: dt.datetime, culture: dict) -> set[str]:
    """Whether a culture counts as before or after an antibiotic given at a time, or both."""
    if culture["charttime"] is not None:
        hours = (given - culture["charttime"]) / HOUR
        return {"prior"} if 0 < hours <= 72 else {"next"} if -24 <= hours < 0 else set()
    if culture["chartdate"] is None:
        return set()
    days = (given.date() - culture["chartdate"]).days
    return {side for side, fits in (("prior", 0 <= days <= 3), ("next", -1 <= days <= 0)) if fits}


def matches(prescriptions, cultures: list[dict]) -> list[tuple]:
    """(row, number, earliest culture before, earliest culture after)."""
    of_patient = defaultdict(list)
    for culture in cultures:
        of_patient[culture["subject_id"]].append(culture)
    earliest = lambda c: (_nulls_first(c["chartdate"]), c["charttime"] is None, _nulls_first(c["charttime"]), c["micro_specimen_id"])
    found = []
    for row, number in numbered(prescriptions):
        near = of_patient[row.subject_id] if row.subject_id is not None and row.starttime is not None else []
        sides = [min((c for c in near if side in _side(row.starttime, c)), key=earliest, default=None) for side in ("prior", "next")]
        found.append((row, number, *sides))
    return found


def taken(culture: dict) -> dt.datetime:
    return culture["charttime"] or dt.datetime.combine(culture["chartdate"], dt.time())


def suspicions(prescriptions, cultures: list[dict]) -> list[tuple]:
    """The rows of the suspicion table."""
    rows = []
    for row, number, prior, following in matches(prescriptions, cultures):
        either = prior or following
        suspected = any(c and c["spec_type_desc"] is not None for c in (prior, following))
        rows.append((row.subject_id, row.stay_id, row.hadm_id, number, row.antibiotic, row.route, row.starttime, int(suspected),
                     (taken(prior) if prior else row.starttime) if suspected else None,
                     taken(either) if either else None, either and either["spec_type_desc"], either and either["positive_culture"]))
    return rows


def onset_pairs(suspicion, scores) -> list[tuple]:
    """(suspicion, score) of the same stay, the score of 2 or more ending from 48 h before to 24 h after."""
    of_stay = defaultdict(list)
    for score in scores:
        if score.sofa_24hours is not None and score.sofa_24hours >= 2 and score.endtime is not None:
            of_stay[score.stay_id].append(score)
    return [(s, score) for s in suspicion if s.stay_id is not None and s.suspected_infection_time is not None
            for score in of_stay[s.stay_id] if -48 <= (score.endtime - s.suspected_infection_time) / HOUR <= 24]


def onsets(suspicion, scores) -> dict:
    """Per stay, the first pair's times and score."""
    first = {}
    for s, score in onset_pairs(suspicion, scores):
        place = _nulls_first(s.suspected_infection_time, s.antibiotic_time, s.culture_time, score.endtime, s.ab_id, score.starttime, score.sofa_24hours)
        row = (s.subject_id, s.antibiotic_time, s.culture_time, s.suspected_infection_time, score.endtime, score.sofa_24hours)
        if s.stay_id not in first or place < first[s.stay_id][0]:
            first[s.stay_id] = (place, row)
    return {stay: row for stay, (_, row) in first.items()}


def vital_means(readings, mapping: dict, cell) -> dict:
    """Mean per (cell of the reading, vital); ``cell`` gives None for readings outside."""
    values = defaultdict(list)
    for r in readings:
        if r.valuenum is not None and (at := cell(r)) is not None:
            for vital, codes in mapping.items():
                if r.itemid in codes:
                    values[at, vital].append(r.valuenum)
    return {key: sum(v) / len(v) for key, v in values.items()}


def fused_signal(readings, onset: dict, sources: list, allowed: tuple, hours: int, minutes: int) -> list[tuple]:
    """The rows of the fused signal; ``sources`` lists the items of each source, best first."""
    step, epoch = dt.timedelta(minutes=minutes), dt.datetime(1970, 1, 1)
    bins = defaultdict(lambda: defaultdict(list))
    for r in readings:
        at = onset.get(r.stay_id)
        if at is None or r.valuenum is None or not allowed[0] <= r.valuenum <= allowed[1] or not dt.timedelta() <= at - r.charttime <= hours * HOUR:
            continue
        for i, items in enumerate(sources, 1):
            if r.itemid in items:
                bins[r.stay_id, epoch + (r.charttime - epoch) // step * step][i].append((r.charttime, r.valuenum))
    rows, before = [], {}
    for stay, start in sorted(bins):
        source, found = min(bins[stay, start].items())
        found.sort()
        values, (begun, first), (ended, last) = [v for _, v in found], found[0], found[-1]
        mean = sum(values) / len(values)
        spread = (sum((v - mean) ** 2 for v in values) / (len(values) - 1)) ** 0.5 if len(values) > 1 else None
        seconds = (ended - begun) // dt.timedelta(seconds=1)
        rows.append((stay, start, min(values), max(values), mean, spread, len(values), first, last, (last - first) / seconds if seconds else None,
                     (onset[stay] - ended) // dt.timedelta(minutes=1), source, before.get(stay), last - before[stay] if stay in before else None, 1))
        before[stay] = last
    return rows
