"""Declared schemas of the input tables.

Every column is nullable; the readers in :mod:`onsetkit.sources.tables` apply
these schemas so a job never depends on schema inference.  Times are
``TIMESTAMP_NTZ``: local clock, no zone.
"""

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ICUSTAYS = _struct(
    ("stay_id", _L), ("subject_id", _L), ("hadm_id", _L),
    ("first_careunit", _S), ("last_careunit", _S),
    ("intime", _TS), ("outtime", _TS), ("los", _D),
)

ANTIBIOTIC = _struct(
    ("subject_id", _L), ("hadm_id", _L), ("stay_id", _L),
    ("antibiotic", _S), ("route", _S), ("starttime", _TS), ("stoptime", _TS),
)

MICROBIOLOGYEVENTS = _struct(
    ("microevent_id", _L), ("subject_id", _L), ("hadm_id", _L), ("micro_specimen_id", _L),
    ("chartdate", _TS), ("charttime", _TS), ("spec_itemid", _L), ("spec_type_desc", _S),
    ("test_name", _S), ("org_itemid", _L), ("org_name", _S), ("ab_name", _S),
    ("interpretation", _S), ("storetime", _TS),
)

SOFA = _struct(
    ("stay_id", _L), ("hr", _L), ("starttime", _TS), ("endtime", _TS),
    ("respiration_24hours", _L), ("coagulation_24hours", _L), ("liver_24hours", _L),
    ("cardiovascular_24hours", _L), ("cns_24hours", _L), ("renal_24hours", _L),
    ("sofa_24hours", _L),
)

CHARTEVENTS = _struct(
    ("subject_id", _L), ("hadm_id", _L), ("stay_id", _L), ("caregiver_id", _L),
    ("charttime", _TS), ("storetime", _TS), ("itemid", _L), ("value", _S),
    ("valuenum", _D), ("valueuom", _S), ("warning", _L),
)

D_ITEMS = _struct(
    ("itemid", _L), ("label", _S), ("abbreviation", _S), ("linksto", _S), ("category", _S),
    ("unitname", _S), ("param_type", _S), ("lownormalvalue", _D), ("highnormalvalue", _D),
)

NOTES = _struct(
    ("note_id", _S), ("subject_id", _L), ("hadm_id", _L), ("note_type", _S), ("note_seq", _L),
    ("charttime", _TS), ("storetime", _TS), ("text", _S),
)

NOTE_EMBEDDINGS = T.StructType([
    T.StructField("note_id", _S, True),
    T.StructField("model", _S, True),
    T.StructField("embedding", T.ArrayType(T.FloatType(), True), True),
])

TEXT_ENCODER = T.StructType([
    T.StructField("name", _S, True),
    T.StructField("vector", T.ArrayType(T.FloatType(), True), True),
])

RISK_SCORES = _struct(
    ("run", _S), ("stay_id", _L), ("score_time", _TS), ("score", _D), ("label", _L),
)

COHORT_UPLOAD = _struct(("stay_id", _S), ("sofa_time", _S))

TABLES = {
    "icustays": ICUSTAYS,
    "antibiotic": ANTIBIOTIC,
    "microbiologyevents": MICROBIOLOGYEVENTS,
    "sofa": SOFA,
    "chartevents": CHARTEVENTS,
    "d_items": D_ITEMS,
    "notes": NOTES,
    "note_embeddings": NOTE_EMBEDDINGS,
    "text_encoder": TEXT_ENCODER,
    "risk_scores": RISK_SCORES,
    "cohort_upload": COHORT_UPLOAD,
}
