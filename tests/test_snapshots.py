"""Hourly snapshots of stays, against SQL and with records filed late."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from onsetkit.plans import snapshots as SN
from onsetkit.sources.tables import Tables


class FiledBy(Tables):
    """The tables as they were at one moment."""

    moment = dt.datetime(2150, 7, 1)

    def __getattr__(self, name):
        table = super().__getattr__(name)
        return table.where(F.col("storetime") <= self.moment) if "storetime" in table.columns else table


def test_records_filed_later_show_as_unfiled_only(spark, sf0001):
    now, then = (SN.point_in_time_snapshots(t(spark, sf0001)).where(F.col("as_of") <= FiledBy.moment).drop("n_unfiled") for t in (Tables, FiledBy))
    # An open stay ends with its last reading, which may be filed later.
    closed = Tables(spark, sf0001).icustays.where("outtime is not null").select("stay_id")
    now, then = (x.join(closed, "stay_id", "left_semi").collect() for x in (now, then))
    assert now and sorted(map(str, now)) == sorted(map(str, then))


def test_readings_are_shuffled_once(spark, sf0001):
    """A reading counts in twelve snapshots; those rows must stay where they are made."""
    plan = SN.known_vitals(Tables(spark, sf0001).chartevents)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
