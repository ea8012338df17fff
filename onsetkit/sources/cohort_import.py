"""Import a cohort list exported from a spreadsheet.

Both columns arrive as text, as typed.  A row is valid when its stay id,
trimmed, is all ASCII digits and fits a bigint, and its onset time, trimmed, is
``YYYY-MM-DD HH:MM:SS`` or the ISO ``T`` form, optionally with fractional
seconds and an optional `` UTC`` suffix; the clock time is kept as written.
Invalid rows go to a quarantine with the first failing field.  One row per
stay remains, with its earliest valid time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onsetkit.sources.sink import read_written, write_table
from onsetkit.sources.tables import Tables

_STAY_RE = r"^[0-9]+$"
_TIME_RE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?( UTC)?$"


def _trim_blanks(col):
    return F.regexp_replace(col, r"^(?U)\s+|(?U)\s+$", "")


def parse_cohort(upload: DataFrame) -> DataFrame:
    """Add typed ``stay_id_parsed``, ``sofa_time_parsed`` and ``reject_field``
    (NULL for valid rows, else the first field that does not parse)."""
    sid = _trim_blanks(F.col("stay_id"))
    sid_ok = sid.rlike(_STAY_RE)
    sid_val = F.when(sid_ok, sid.try_cast("bigint"))
    ts = _trim_blanks(F.col("sofa_time"))
    m = ts.rlike(_TIME_RE)
    text = F.concat(F.regexp_extract(ts, _TIME_RE, 1), F.lit(" "), F.regexp_extract(ts, _TIME_RE, 2),
                    F.regexp_extract(ts, _TIME_RE, 3))
    ts_val = F.when(m, text.try_cast("timestamp_ntz"))
    reason = (F.when(sid_val.isNull(), F.lit("stay_id"))
              .when(ts_val.isNull(), F.lit("sofa_time")))
    return upload.select("stay_id", "sofa_time", sid_val.alias("stay_id_parsed"),
                         ts_val.alias("sofa_time_parsed"), reason.alias("reject_field"))


def import_cohort(upload: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (cohort, quarantine): one row per valid stay with its earliest
    valid onset time, and the invalid rows with the failing field."""
    parsed = parse_cohort(upload)
    good = (parsed.where(F.col("reject_field").isNull())
            .groupBy(F.col("stay_id_parsed").alias("stay_id"))
            .agg(F.min("sofa_time_parsed").alias("sofa_time")))
    bad = parsed.where(F.col("reject_field").isNotNull()).select("stay_id", "sofa_time", "reject_field")
    return good, bad


def cohort_csv_import_job(spark, data_dir):
    """Import the supplied cohort, writing the cohort and quarantine tables."""
    good, bad = import_cohort(Tables(spark, data_dir).cohort_upload)
    write_table(bad, "cohort_upload_quarantine")
    write_table(good, "imported_cohort")
    return read_written(spark, "imported_cohort")


def read_cohort_csv(spark, path: str) -> DataFrame:
    """Read a spreadsheet export with header ``stay_id,sofa_time`` as text."""
    return spark.read.csv(path, header=True, schema="stay_id string, sofa_time string")


IMPORTED_COHORT_SQL = r"""
WITH p AS (
  SELECT CASE WHEN regexp_matches(trim(stay_id), '^[0-9]+$') THEN TRY_CAST(trim(stay_id) AS BIGINT) END AS sid,
         CASE WHEN regexp_matches(trim(sofa_time),
                   '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?( UTC)?$')
              THEN TRY_CAST(regexp_replace(regexp_replace(trim(sofa_time), ' UTC$', ''), 'T', ' ') AS TIMESTAMP)
         END AS ts
  FROM cohort_upload
)
SELECT sid AS stay_id, MIN(ts) AS sofa_time FROM p WHERE sid IS NOT NULL AND ts IS NOT NULL GROUP BY sid
"""
