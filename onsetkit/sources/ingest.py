"""Load raw tables into validated tables, setting rejected rows aside.

Each loader returns ``(accepted, quarantine)``; the quarantine holds the
rejected rows with ``reason``, the first rule they fail.  The ``*_job`` entry
points write both tables and return the validated one.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from onsetkit.functions import timecols as tc
from onsetkit.operators.broadcast import join_small
from onsetkit.sources.sink import as_table, read_written, write_table
from onsetkit.sources.tables import Tables

SOFA_COMPONENTS = ["respiration_24hours", "coagulation_24hours", "liver_24hours",
                   "cardiovascular_24hours", "cns_24hours", "renal_24hours"]


def _first_failing(rules):
    expr = None
    for reason, failed in rules:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def checked_chartevents(chartevents: DataFrame, d_items: DataFrame, icustays: DataFrame) -> DataFrame:
    """Readings with ``reason``: the first rule that they fail (unknown item, unknown
    stay, outside their stay, numeric item without a number), or NULL.  The item
    dictionary is small and fixed; the stay table is broadcast only behind a size check."""
    cols = chartevents.columns
    items = d_items.select(F.col("itemid").alias("_item"), F.col("param_type").alias("_ptype"))
    stays = icustays.select(F.col("stay_id").alias("_stay"), F.col("intime").alias("_in"),
                            F.col("outtime").alias("_out"))
    j = join_small(chartevents, items, chartevents["itemid"] == items["_item"], "left")
    j = join_small(j, stays, j["stay_id"] == stays["_stay"], "left")
    reason = _first_failing([
        ("unknown_item", F.col("_item").isNull()),
        ("unknown_stay", F.col("_stay").isNull()),
        ("outside_stay", (F.col("charttime") < F.col("_in"))
         | (F.col("_out").isNotNull() & (F.col("charttime") > F.col("_out")))),
        ("numeric_without_value", (F.col("_ptype") == "Numeric") & F.col("valuenum").isNull()),
    ])
    return j.withColumn("reason", reason).select(*cols, "reason")


def validate_chartevents(chartevents: DataFrame, d_items: DataFrame, icustays: DataFrame):
    """Accepted readings, with exact repeats collapsed, and rejected ones with their reason."""
    r = checked_chartevents(chartevents, d_items, icustays)
    return r.where(F.col("reason").isNull()).drop("reason").distinct(), r.where(F.col("reason").isNotNull())


def fold_microbiology(micro: DataFrame) -> DataFrame:
    """One row per delivery: rows equal in every column but ``microevent_id``
    collapse, keeping the smallest id (NULLs compare equal)."""
    others = [c for c in micro.columns if c != "microevent_id"]
    return micro.groupBy(*others).agg(F.min("microevent_id").alias("microevent_id")).select(*micro.columns)


@pandas_udf(T.StringType())
def nfkc(texts: pd.Series) -> pd.Series:
    """Unicode compatibility normalisation (NFKC), Arrow-batched."""
    return texts.map(lambda s: unicodedata.normalize("NFKC", s) if isinstance(s, str) else s)


def normalise_name(col, upper: bool = False):
    """NFKC, hyphens U+2010/U+2011 as '-', white-space runs as one space,
    trimmed, then lower- (or upper-) cased."""
    s = nfkc(col)
    s = F.regexp_replace(s, "[‐‑]", "-")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    s = F.trim(s)
    return F.upper(s) if upper else F.lower(s)


def with_normalised(rows: DataFrame, name: str, upper: bool = False) -> DataFrame:
    """Add ``<name>_norm``.  Each distinct name is normalised once."""
    names = rows.select(F.col(name).alias("_name")).where(F.col(name).isNotNull()).distinct()
    names = names.withColumn(f"{name}_norm", normalise_name(F.col("_name"), upper))
    return join_small(rows, names, F.col(name) == F.col("_name"), "left").drop("_name")


def normalise_antibiotics(abx: DataFrame):
    """Reject rows whose stop precedes their start; add normalised names."""
    bad = F.col("stoptime").isNotNull() & (F.col("stoptime") < F.col("starttime"))
    accepted = abx.where(~bad | F.col("stoptime").isNull() | F.col("starttime").isNull())
    accepted = with_normalised(with_normalised(accepted, "antibiotic"), "route", upper=True)
    quarantine = abx.where(bad).withColumn("reason", F.lit("stop_before_start"))
    return accepted, quarantine


def fold_notes(notes: DataFrame):
    """Reject blank notes; fold notes of one patient and type with identical
    text into one row (smallest note id, its other fields, and the copy count)."""
    blank = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"(?U)\s", "") == ""
    ok = notes.where(~blank)
    g = ok.groupBy("subject_id", "note_type", "text").agg(
        F.min(F.struct("note_id", "hadm_id", "note_seq", "charttime", "storetime")).alias("_f"),
        F.count(F.lit(1)).alias("n_copies"))
    accepted = g.select(F.col("_f.note_id").alias("note_id"), "subject_id", F.col("_f.hadm_id").alias("hadm_id"),
                        "note_type", F.col("_f.note_seq").alias("note_seq"),
                        F.col("_f.charttime").alias("charttime"), F.col("_f.storetime").alias("storetime"),
                        "text", "n_copies")
    return accepted, notes.where(blank).withColumn("reason", F.lit("blank_text"))


def validate_sofa(sofa: DataFrame, icustays: DataFrame):
    """Reject scores of unknown stays, intervals that are not one hour, out-of-range
    components or totals, and totals that disagree with their components."""
    stays = icustays.select(F.col("stay_id").alias("_stay"))
    j = join_small(sofa, stays, sofa["stay_id"] == stays["_stay"], "left")
    comp_bad = None
    for c in SOFA_COMPONENTS:
        b = F.col(c).isNotNull() & ~F.col(c).between(0, 4)
        comp_bad = b if comp_bad is None else comp_bad | b
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in SOFA_COMPONENTS[1:]),
                F.coalesce(F.col(SOFA_COMPONENTS[0]), F.lit(0)))
    reason = _first_failing([
        ("unknown_stay", F.col("_stay").isNull()),
        ("not_one_hour", ~F.coalesce(F.col("endtime") == tc.add_hours(F.col("starttime"), 1), F.lit(False))),
        ("component_out_of_range", comp_bad),
        ("total_out_of_range", F.col("sofa_24hours").isNull() | ~F.col("sofa_24hours").between(0, 24)),
        ("total_mismatch", F.col("sofa_24hours") != total),
    ])
    r = j.withColumn("reason", reason)
    cols = sofa.columns
    return r.where(F.col("reason").isNull()).select(*cols), r.where(F.col("reason").isNotNull()).select(*cols, "reason")


def _write_pair(spark, name, accepted, quarantine):
    write_table(quarantine, f"{name}_quarantine")
    write_table(accepted, name)
    return read_written(spark, name)


def ingested_chartevents(t: Tables) -> DataFrame:
    """All distinct readings with ``reason``, ``n_copies`` and whether they are ``rejected``.
    One pass over the readings so fills both the validated table and the quarantine."""
    checked = checked_chartevents(t.chartevents, t.d_items, t.icustays)
    return checked.groupBy(*checked.columns).agg(F.count(F.lit(1)).alias("n_copies")).withColumn("rejected", F.col("reason").isNotNull())


def chartevents_ingest_job(spark, data_dir):
    t = Tables(spark, data_dir)
    return as_table(ingested_chartevents(t), "chartevents_validated", "rejected").where(~F.col("rejected")).select(*t.chartevents.columns)


def microbiology_ingest_job(spark, data_dir):
    t = Tables(spark, data_dir)
    write_table(fold_microbiology(t.microbiologyevents), "microbiologyevents_validated")
    return read_written(spark, "microbiologyevents_validated")


def antibiotic_ingest_job(spark, data_dir):
    t = Tables(spark, data_dir)
    return _write_pair(spark, "antibiotic_validated", *normalise_antibiotics(t.antibiotic))


def notes_ingest_job(spark, data_dir):
    t = Tables(spark, data_dir)
    return _write_pair(spark, "notes_validated", *fold_notes(t.notes))


def sofa_ingest_job(spark, data_dir):
    t = Tables(spark, data_dir)
    return _write_pair(spark, "sofa_validated", *validate_sofa(t.sofa, t.icustays))


CHARTEVENTS_INGEST_SQL = """
SELECT DISTINCT c.* FROM chartevents c
JOIN d_items d ON c.itemid = d.itemid
JOIN icustays s ON c.stay_id = s.stay_id
WHERE c.charttime >= s.intime AND (s.outtime IS NULL OR c.charttime <= s.outtime)
  AND NOT (d.param_type = 'Numeric' AND c.valuenum IS NULL)
"""

MICROBIOLOGY_INGEST_SQL = """
SELECT MIN(microevent_id) AS microevent_id, subject_id, hadm_id, micro_specimen_id, chartdate, charttime,
       spec_itemid, spec_type_desc, test_name, org_itemid, org_name, ab_name, interpretation, storetime
FROM microbiologyevents
GROUP BY ALL
"""

SOFA_INGEST_SQL = """
SELECT f.* FROM sofa f JOIN icustays s ON f.stay_id = s.stay_id
WHERE f.endtime = f.starttime + INTERVAL 1 HOUR
  AND COALESCE(f.respiration_24hours BETWEEN 0 AND 4, TRUE) AND COALESCE(f.coagulation_24hours BETWEEN 0 AND 4, TRUE)
  AND COALESCE(f.liver_24hours BETWEEN 0 AND 4, TRUE) AND COALESCE(f.cardiovascular_24hours BETWEEN 0 AND 4, TRUE)
  AND COALESCE(f.cns_24hours BETWEEN 0 AND 4, TRUE) AND COALESCE(f.renal_24hours BETWEEN 0 AND 4, TRUE)
  AND f.sofa_24hours BETWEEN 0 AND 24
  AND f.sofa_24hours = COALESCE(f.respiration_24hours, 0) + COALESCE(f.coagulation_24hours, 0)
      + COALESCE(f.liver_24hours, 0) + COALESCE(f.cardiovascular_24hours, 0)
      + COALESCE(f.cns_24hours, 0) + COALESCE(f.renal_24hours, 0)
"""

NOTES_INGEST_SQL = r"""
SELECT note_id, subject_id, hadm_id, note_type, note_seq, charttime, storetime, text, n_copies
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY subject_id, note_type, text ORDER BY note_id) AS rn,
             COUNT(*) OVER (PARTITION BY subject_id, note_type, text) AS n_copies
      FROM notes WHERE regexp_replace(text, '[\s\x0B\x{85}\p{Z}]', '', 'g') <> '')
WHERE rn = 1
"""
