"""Training data: intervention times, negative anchors, labelled feature
windows, horizon labels, intervention state, masked sequences, note windows,
multimodal rows and antibiotic courses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onsetkit.functions import timecols as tc
from onsetkit.functions.codes import GRID_VITAL_ITEMS
from onsetkit.operators.asof import earliest_at_or_after, latest_at_or_before
from onsetkit.operators.bandjoin import band_join
from onsetkit.operators.bins import endpoint_slope, summary_columns, with_previous
from onsetkit.plans import features as FE
from onsetkit.plans.onset import onset_of
from onsetkit.session import cut_lineage
from onsetkit.sources.sink import read_written, write_table
from onsetkit.sources.tables import Tables

LOOKBACK_HOURS = 12
NEGATIVE_GAP_HOURS = 24
HORIZONS_HOURS = (1, 2, 4)
COURSE_GAP_HOURS = 24
NOTE_MODEL = "enc-v2"


def culture_times(micro: DataFrame) -> DataFrame:
    """(subject_id, culture_time, spec_type_desc): charttime, else chartdate midnight."""
    return micro.select("subject_id", F.coalesce("charttime", tc.midnight("chartdate")).alias("culture_time"),
                        "spec_type_desc")


def first_interventions(icustays: DataFrame, micro: DataFrame, abx: DataFrame) -> DataFrame:
    """Per ICU stay, the first blood culture of its patient and the first
    antibiotic of the stay within [intime, outtime] (open when outtime is NULL): the
    earliest one from intime on, if it lies in the stay."""
    stays = icustays.select("stay_id", "subject_id", "intime", "outtime")
    blood = culture_times(micro).where(F.upper(F.trim("spec_type_desc")) == "BLOOD CULTURE")
    found = earliest_at_or_after(stays, blood, "subject_id", "intime", "culture_time", "_culture")
    found = earliest_at_or_after(found, abx, "stay_id", "intime", "starttime", "_given")

    def in_stay(time: str) -> F.Column:
        return F.when(F.col("outtime").isNull() | (F.col(time) <= F.col("outtime")), F.col(time))

    return found.select("stay_id", "subject_id", "intime", in_stay("_culture").alias("first_blood_culture_time"),
                        in_stay("_given").alias("first_antibiotic_time"))


def negative_windows(icustays: DataFrame, cohort: DataFrame, lookback_hours: int = LOOKBACK_HOURS,
                     gap_hours: int = NEGATIVE_GAP_HOURS) -> DataFrame:
    """Label-0 anchors: a minute-aligned time in [intime + lookback, outtime]
    chosen from the stay id alone for stays without onset, and onset - gap for
    onset stays where that leaves a full lookback inside the stay."""
    stays = icustays.where(F.col("outtime").isNotNull()).select("stay_id", "intime", "outtime")
    onset = cohort.select("stay_id", F.col("sofa_time").alias("onset"))
    j = stays.join(onset, "stay_id", "left")
    earliest = tc.add_hours(F.col("intime"), lookback_hours)
    start = tc.add_micros(tc.floor_minute(earliest),
                          F.when(tc.floor_minute(earliest) < earliest, F.lit(tc.MICROS_PER_MINUTE)).otherwise(F.lit(0)))
    end = tc.floor_minute("outtime")
    span = tc.whole_units_between("MINUTE", start, end)
    pick = F.pmod(F.xxhash64(F.col("stay_id")), span + 1)
    no_onset = (j.where(F.col("onset").isNull() & (F.col("outtime") >= earliest) & (span >= 0))
                .select("stay_id", tc.add_micros(start, pick * F.lit(tc.MICROS_PER_MINUTE)).alias("anchor_time"),
                        F.lit("no_onset").alias("kind")))
    pre = tc.add_hours(F.col("onset"), -gap_hours)
    pre_onset = (j.where(F.col("onset").isNotNull() & (pre >= earliest))
                 .select("stay_id", pre.alias("anchor_time"), F.lit("pre_onset").alias("kind")))
    return no_onset.unionByName(pre_onset).withColumn("label", F.lit(0).cast("int"))


LABELLED_COLUMNS = [
    "stay_id", "vital", "bin_start", "anchor_time", "minutes_from_onset", "min_val", "max_val",
    "mean_val", "std_val", "count_val", "first_val", "last_val", "slope", "prev_last_val",
    "delta_last", "label",
]


def labelled_feature_windows(chartevents: DataFrame, cohort: DataFrame, negatives: DataFrame,
                             bound: DataFrame | list[DataFrame] | None = None) -> DataFrame:
    """Binned features before onsets (label 1) and before negative anchors
    (label 0), computed in one pass over the readings."""
    anchors = (FE.onset_anchors(cohort).withColumn("label", F.lit(1))
               .unionByName(negatives.select("stay_id", "anchor_time", F.col("label").cast("int"))))
    readings = FE.code_mapping(chartevents)
    w = FE.in_lookback(readings, anchors, LOOKBACK_HOURS, bound)
    w = w.withColumn("bin_start", tc.epoch_bin("charttime", FE.BIN_MINUTES))
    agg = w.groupBy("stay_id", "vital", "bin_start", "anchor_time", "label").agg(*summary_columns())
    out = (agg.withColumn("minutes_from_onset", tc.minutes_between_floored("anchor_time", "last_time"))
           .withColumn("slope", endpoint_slope()).withColumn("label", F.col("label").cast("int")))
    out = with_previous(out, ["stay_id", "vital", "anchor_time"], "bin_start")
    return out.select(*LABELLED_COLUMNS)


def feature_bins(chartevents: DataFrame, cohort: DataFrame, bound=None) -> DataFrame:
    """Distinct (stay_id, bin_start, bin_end) of the pre-onset features."""
    return (FE.vital_features(chartevents, cohort, bound=bound)
            .select("stay_id", "bin_start", "bin_end").distinct())


def horizon_labels(bins: DataFrame, cohort: DataFrame, micro: DataFrame, abx: DataFrame,
                   horizons=HORIZONS_HOURS) -> DataFrame:
    """For each bin and horizon h: whether onset, a culture of the patient, or an
    antibiotic of the stay falls in (bin_end, bin_end + h].  Events are matched
    with a band join, so only events within the longest horizon are paired."""
    hmax = max(horizons) * tc.MICROS_PER_HOUR
    subj = cohort.select("stay_id", "subject_id", F.col("sofa_time").alias("onset"))
    b = bins.join(subj, "stay_id")
    cult = culture_times(micro).select("subject_id", F.col("culture_time").alias("event_time"))
    ab = abx.where(F.col("stay_id").isNotNull()).select("stay_id", F.col("starttime").alias("event_time"))
    keys = ["stay_id", "bin_start", "bin_end"]

    def next_event(events, key, name):
        pairs = band_join(b.select(*keys, "subject_id"), events, [key], "bin_end", "event_time",
                          0, hmax, bucket_micros=hmax, lower_inclusive=False)
        return pairs.groupBy(*keys).agg(F.min("event_time").alias(name))

    j = (b.join(next_event(cult, "subject_id", "_c"), keys, "left")
         .join(next_event(ab, "stay_id", "_a"), keys, "left"))
    cols = []
    for kind, t in (("onset", "onset"), ("culture", "_c"), ("antibiotic", "_a")):
        for h in horizons:
            hit = ((F.col(t) > F.col("bin_end")) & (F.col(t) <= tc.add_hours(F.col("bin_end"), h)))
            cols.append(F.when(hit, 1).otherwise(0).cast("int").alias(f"{kind}_{h}h"))
    return j.select(*keys, *cols)


def intervention_state(points: DataFrame, subjects: DataFrame, micro: DataFrame, abx: DataFrame,
                       time_col: str = "bin_end") -> DataFrame:
    """As of ``time_col``: whether a culture of the patient and an antibiotic of
    the stay have happened (at or before), and whole minutes since the latest."""
    p = points.join(subjects, "stay_id")
    cult = culture_times(micro).select("subject_id", "culture_time")
    ab = abx.where(F.col("stay_id").isNotNull()).select("stay_id", "starttime")
    p = latest_at_or_before(p, cult, "subject_id", time_col, "culture_time", "_lc")
    p = latest_at_or_before(p, ab, "stay_id", time_col, "starttime", "_la")
    return p.select(
        *[c for c in points.columns],
        F.col("_lc").isNotNull().alias("culture_seen"),
        tc.whole_units_between("MINUTE", "_lc", time_col).alias("minutes_since_culture"),
        F.col("_la").isNotNull().alias("antibiotic_seen"),
        tc.whole_units_between("MINUTE", "_la", time_col).alias("minutes_since_antibiotic"))


def masked_sequences(chartevents: DataFrame, cohort: DataFrame, lookback_hours: int = LOOKBACK_HOURS,
                     bin_minutes: int = FE.BIN_MINUTES, bound=None) -> DataFrame:
    """Fixed-length per-bin mean arrays and observed masks per (stay, vital).
    Position k is the bin starting at b0 + k * bin, b0 the epoch floor of
    onset - lookback.  Each group holds at most one entry per position."""
    n = lookback_hours * 60 // bin_minutes + 1
    feats = FE.binned_features(FE.code_mapping(chartevents), FE.onset_anchors(cohort), lookback_hours,
                               bin_minutes, bound=bound, keep_anchor=True)
    b0 = tc.epoch_bin(tc.add_hours(F.col("anchor_time"), -lookback_hours), bin_minutes)
    k = (tc.whole_units_between("MINUTE", b0, F.col("bin_start")) / bin_minutes).cast("int")
    g = (feats.select("stay_id", "vital", k.alias("k"), "mean_val")
         .groupBy("stay_id", "vital").agg(F.map_from_entries(F.collect_list(F.struct("k", "mean_val"))).alias("m")))
    positions = F.sequence(F.lit(0), F.lit(n - 1))
    return g.select("stay_id", "vital",
                    F.transform(positions, lambda i: F.element_at(F.col("m"), i)).alias("values"),
                    F.transform(positions, lambda i: F.map_contains_key(F.col("m"), i)).alias("observed"),
                    F.size(F.col("m")).alias("n_observed"))


def usable_notes(notes: DataFrame) -> DataFrame:
    """Notes whose text is not blank."""
    return notes.where(F.regexp_replace(F.col("text"), r"(?U)\s", "") != "")


def note_windows(notes: DataFrame, embeddings: DataFrame, icustays: DataFrame, cohort: DataFrame,
                 lookback_hours: int = LOOKBACK_HOURS, bin_minutes: int = FE.BIN_MINUTES,
                 model: str = NOTE_MODEL) -> DataFrame:
    """Notes of each onset stay's admission per pre-onset bin, in time order,
    with the element-wise mean of their supplied vectors."""
    anchors = (FE.onset_anchors(cohort).join(icustays.select("stay_id", "hadm_id"), "stay_id"))
    n = usable_notes(notes).where(F.col("charttime").isNotNull()).select("note_id", "hadm_id", "charttime")
    w = (n.join(anchors, "hadm_id")
         .where((F.col("charttime") >= tc.add_hours(F.col("anchor_time"), -lookback_hours))
                & (F.col("charttime") <= F.col("anchor_time")))
         .withColumn("bin_start", tc.epoch_bin("charttime", bin_minutes)))
    listed = (w.groupBy("stay_id", "bin_start")
              .agg(F.sort_array(F.collect_list(F.struct("charttime", "note_id"))).alias("_n"))
              .select("stay_id", "bin_start", F.transform("_n", lambda s: s.getField("note_id")).alias("note_ids"),
                      F.size("_n").alias("n_notes")))
    vec = (embeddings.where(F.col("model") == model)
           .where(~F.exists("embedding", lambda x: F.isnan(x)))
           .select("note_id", "embedding").distinct())
    per_note = w.select("stay_id", "bin_start", "note_id").distinct().join(vec, "note_id")
    elems = (per_note.select("stay_id", "bin_start", F.posexplode("embedding").alias("pos", "x"))
             .groupBy("stay_id", "bin_start", "pos").agg(F.avg(F.col("x").cast("double")).alias("x")))
    mean = (elems.groupBy("stay_id", "bin_start")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "x"))).alias("_e"))
            .select("stay_id", "bin_start", F.transform("_e", lambda s: s.getField("x")).alias("mean_embedding")))
    return listed.join(mean, ["stay_id", "bin_start"], "left").select(
        "stay_id", "bin_start", "note_ids", F.col("n_notes").cast("int"), "mean_embedding")


def multimodal_bins(t: Tables, cohort: DataFrame, bound=None) -> DataFrame:
    """Pre-onset grid rows (the onset cell left out) with vital means, note
    counts and intervention state at each cell's end."""
    grid = FE.vital_grid(t.chartevents, cohort, bound=bound).where(F.col("minutes_from_onset") < 0)
    stays = t.icustays.select("stay_id", "hadm_id")
    cells = grid.select("stay_id", "charttime").join(stays, "stay_id")
    notes = usable_notes(t.notes).where(F.col("charttime").isNotNull()).select("hadm_id", F.col("charttime").alias("nt"))
    counts = (band_join(cells, notes, ["hadm_id"], "charttime", "nt", 0, FE.BIN_MINUTES * tc.MICROS_PER_MINUTE,
                        bucket_micros=tc.MICROS_PER_HOUR, upper_inclusive=False)
              .groupBy("stay_id", "charttime").agg(F.count(F.lit(1)).alias("n_notes")))
    ends = grid.select("stay_id", "charttime", tc.add_minutes(F.col("charttime"), FE.BIN_MINUTES).alias("cell_end"))
    subjects = cohort.select("stay_id", "subject_id")
    state = intervention_state(ends, subjects, t.microbiologyevents, t.antibiotic, "cell_end")
    out = (grid.join(counts, ["stay_id", "charttime"], "left")
           .join(state.select("stay_id", "charttime", "culture_seen", "antibiotic_seen"), ["stay_id", "charttime"], "left"))
    return out.select("stay_id", "charttime", "minutes_from_onset", *[f"{v}_mean" for v in GRID_VITAL_ITEMS],
                      F.coalesce(F.col("n_notes"), F.lit(0)).cast("int").alias("n_notes"),
                      "culture_seen", "antibiotic_seen")


def antibiotic_courses(abx: DataFrame, gap_hours: int = COURSE_GAP_HOURS) -> DataFrame:
    """Group each stay's antibiotic rows into courses: a row opens a new course
    when it starts more than ``gap_hours`` after the latest end so far.

    No window spans a whole stay: the latest end before a row is the larger of
    the running maximum over earlier days' daily maxima (one row per stay and
    day) and the maximum over earlier rows of its own day; course numbers are
    per-day counts of openings plus offsets from earlier days."""
    a = abx.where(F.col("stay_id").isNotNull()).select(
        "stay_id", "starttime", "antibiotic",
        F.when(F.col("stoptime").isNull() | (F.col("stoptime") < F.col("starttime")), F.col("starttime"))
        .otherwise(F.col("stoptime")).alias("end"),
        F.to_date("starttime").alias("_day"))
    days = a.groupBy("stay_id", "_day").agg(F.max("end").alias("_day_end"))
    before = Window.partitionBy("stay_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.max("_day_end").over(before))
    in_day = Window.partitionBy("stay_id", "_day").orderBy("starttime", "end")
    earlier_today = F.max("end").over(in_day.rowsBetween(Window.unboundedPreceding, -1))
    r = a.join(days.select("stay_id", "_day", "_before"), ["stay_id", "_day"])
    prev_end = F.greatest(F.col("_before"), earlier_today)
    r = r.withColumn("_open", F.when(prev_end.isNull() | (F.col("starttime") > tc.add_hours(prev_end, gap_hours)), 1)
                     .otherwise(0))
    r = r.withColumn("_opens_today", F.sum("_open").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    per_day = r.groupBy("stay_id", "_day").agg(F.sum("_open").alias("_n_open"))
    per_day = per_day.withColumn("_offset", F.coalesce(F.sum("_n_open").over(before), F.lit(0)))
    c = r.join(per_day.select("stay_id", "_day", "_offset"), ["stay_id", "_day"]).withColumn(
        "course_no", F.col("_offset") + F.col("_opens_today"))
    return (c.groupBy("stay_id", "course_no")
            .agg(F.min("starttime").alias("course_start"), F.max("end").alias("course_end"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.lower(F.trim("antibiotic"))).alias("n_drugs"))
            .select("stay_id", F.col("course_no").cast("int"), "course_start", "course_end", "n_rows", "n_drugs"))


# Entry points of (spark, data_dir) -------------------------------------------------

def first_interventions_job(spark, data_dir):
    t = Tables(spark, data_dir)
    return first_interventions(t.icustays, t.microbiologyevents, t.antibiotic)


def negative_windows_job(spark, data_dir):
    t = Tables(spark, data_dir)
    return negative_windows(t.icustays, onset_of(t))


def labelled_feature_windows_job(spark, data_dir):
    t = Tables(spark, data_dir)
    cohort = cut_lineage(onset_of(t))
    rows = labelled_feature_windows(t.chartevents, cohort, negative_windows(t.icustays, cohort),
                                    bound=[cohort, t.icustays])
    write_table(rows, "labelled_feature_windows")
    return read_written(spark, "labelled_feature_windows")


def horizon_labels_job(spark, data_dir):
    t = Tables(spark, data_dir)
    cohort = cut_lineage(onset_of(t))
    return horizon_labels(feature_bins(t.chartevents, cohort, bound=cohort), cohort,
                          t.microbiologyevents, t.antibiotic)


def intervention_state_job(spark, data_dir):
    t = Tables(spark, data_dir)
    cohort = cut_lineage(onset_of(t))
    return intervention_state(feature_bins(t.chartevents, cohort, bound=cohort),
                              cohort.select("stay_id", "subject_id"), t.microbiologyevents, t.antibiotic)


def masked_sequences_job(spark, data_dir):
    t = Tables(spark, data_dir)
    return masked_sequences(t.chartevents, onset_of(t), bound=t.antibiotic)


def note_windows_job(spark, data_dir):
    t = Tables(spark, data_dir)
    return note_windows(t.notes, t.note_embeddings, t.icustays, onset_of(t))


def multimodal_bins_job(spark, data_dir):
    t = Tables(spark, data_dir)
    cohort = cut_lineage(onset_of(t))
    write_table(multimodal_bins(t, cohort, bound=cohort), "multimodal_bins")
    return read_written(spark, "multimodal_bins")


def antibiotic_courses_job(spark, data_dir):
    return antibiotic_courses(Tables(spark, data_dir).antibiotic)


# Reference SQL (DuckDB) over the input tables and the stored cohort tables as views.

_CULTURES_SQL = "SELECT subject_id, COALESCE(charttime, CAST(CAST(chartdate AS DATE) AS TIMESTAMP)) AS t, spec_type_desc FROM microbiologyevents"

FIRST_INTERVENTIONS_SQL = f"""
SELECT s.stay_id, s.subject_id, s.intime,
  (SELECT MIN(c.t) FROM ({_CULTURES_SQL}) c WHERE c.subject_id = s.subject_id
     AND upper(trim(c.spec_type_desc)) = 'BLOOD CULTURE' AND c.t >= s.intime
     AND (s.outtime IS NULL OR c.t <= s.outtime)) AS first_blood_culture_time,
  (SELECT MIN(a.starttime) FROM antibiotic a WHERE a.stay_id = s.stay_id AND a.starttime >= s.intime
     AND (s.outtime IS NULL OR a.starttime <= s.outtime)) AS first_antibiotic_time
FROM icustays s
"""

ANTIBIOTIC_COURSES_SQL = """
WITH a AS (
  SELECT stay_id, starttime, lower(trim(antibiotic)) AS drug,
         CASE WHEN stoptime IS NULL OR stoptime < starttime THEN starttime ELSE stoptime END AS e
  FROM antibiotic WHERE stay_id IS NOT NULL
), m AS (
  SELECT *, MAX(e) OVER (PARTITION BY stay_id ORDER BY starttime, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM a
), c AS (
  SELECT *, SUM(CASE WHEN prev_end IS NULL OR starttime > prev_end + INTERVAL 24 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY stay_id ORDER BY starttime, e ROWS UNBOUNDED PRECEDING) AS course_no FROM m
)
SELECT stay_id, CAST(course_no AS INTEGER) AS course_no, MIN(starttime) AS course_start, MAX(e) AS course_end,
       COUNT(*) AS n_rows, COUNT(DISTINCT drug) AS n_drugs
FROM c GROUP BY stay_id, course_no
"""


_BLANK_FREE_SQL = r"regexp_replace(text, '[\s\x0B\x{85}\p{Z}]', '', 'g') <> ''"

_BINS_SQL = f"""
SELECT b.stay_id, b.bin_start, b.bin_end, o.subject_id, o.sofa_time
FROM (SELECT DISTINCT stay_id, bin_start, bin_end FROM ({FE.VITAL_FEATURES_SQL})) b
JOIN onset_cohort o USING (stay_id)
"""


def _horizon_cols_sql() -> str:
    cols = []
    for h in HORIZONS_HOURS:
        cols.append(f"CAST(sofa_time > bin_end AND sofa_time <= bin_end + INTERVAL {h} HOUR AS INTEGER) AS onset_{h}h")
    for h in HORIZONS_HOURS:
        cols.append(f"""CAST(EXISTS (SELECT 1 FROM ({_CULTURES_SQL}) c WHERE c.subject_id = b.subject_id
            AND c.t > b.bin_end AND c.t <= b.bin_end + INTERVAL {h} HOUR) AS INTEGER) AS culture_{h}h""")
    for h in HORIZONS_HOURS:
        cols.append(f"""CAST(EXISTS (SELECT 1 FROM antibiotic a WHERE a.stay_id = b.stay_id
            AND a.starttime > b.bin_end AND a.starttime <= b.bin_end + INTERVAL {h} HOUR) AS INTEGER) AS antibiotic_{h}h""")
    return ",\n       ".join(cols)


HORIZON_LABELS_SQL = f"""
SELECT stay_id, bin_start, bin_end, {_horizon_cols_sql()}
FROM ({_BINS_SQL}) b
"""


def _state_sql(points_sql: str, at: str) -> str:
    return f"""
SELECT *, lc IS NOT NULL AS culture_seen, date_sub('minute', lc, {at}) AS minutes_since_culture,
       la IS NOT NULL AS antibiotic_seen, date_sub('minute', la, {at}) AS minutes_since_antibiotic
FROM (SELECT p.*,
        (SELECT MAX(c.t) FROM ({_CULTURES_SQL}) c WHERE c.subject_id = p.subject_id AND c.t <= p.{at}) AS lc,
        (SELECT MAX(a.starttime) FROM antibiotic a WHERE a.stay_id = p.stay_id AND a.starttime <= p.{at}) AS la
      FROM ({points_sql}) p)
"""


INTERVENTION_STATE_SQL = f"""
SELECT stay_id, bin_start, bin_end, culture_seen, minutes_since_culture, antibiotic_seen, minutes_since_antibiotic
FROM ({_state_sql(_BINS_SQL, 'bin_end')})
"""

MASKED_SEQUENCES_SQL = f"""
WITH f AS (
  SELECT f.stay_id, f.vital, f.mean_val,
         CAST(date_sub('minute', time_bucket(INTERVAL '15 minutes', o.sofa_time - INTERVAL 12 HOUR,
                                             TIMESTAMP '1970-01-01'), f.bin_start) / 15 AS INTEGER) AS k
  FROM ({FE.VITAL_FEATURES_SQL}) f JOIN onset_cohort o USING (stay_id)
), g AS (SELECT DISTINCT stay_id, vital FROM f),
j AS (
  SELECT g.stay_id, g.vital, r.k, f.mean_val, f.k IS NOT NULL AS obs
  FROM g CROSS JOIN range(0, 49) AS r(k) LEFT JOIN f ON f.stay_id = g.stay_id AND f.vital = g.vital AND f.k = r.k
)
SELECT stay_id, vital, list(mean_val ORDER BY k) AS "values", list(obs ORDER BY k) AS observed,
       CAST(SUM(CAST(obs AS INTEGER)) AS INTEGER) AS n_observed
FROM j GROUP BY stay_id, vital
"""

NOTE_WINDOWS_SQL = f"""
WITH st AS (SELECT o.stay_id, o.sofa_time, i.hadm_id FROM onset_cohort o JOIN icustays i USING (stay_id)),
w AS (
  SELECT st.stay_id, n.note_id, n.charttime,
         time_bucket(INTERVAL '15 minutes', n.charttime, TIMESTAMP '1970-01-01') AS bin_start
  FROM st JOIN notes n ON n.hadm_id = st.hadm_id
  WHERE n.charttime IS NOT NULL AND {_BLANK_FREE_SQL}
    AND n.charttime >= st.sofa_time - INTERVAL 12 HOUR AND n.charttime <= st.sofa_time
),
v AS (SELECT DISTINCT note_id, embedding FROM note_embeddings
      WHERE model = 'enc-v2' AND NOT list_bool_or(list_transform(embedding, lambda x: isnan(x)))),
e AS (
  SELECT stay_id, bin_start, pos, AVG(CAST(x AS DOUBLE)) AS x
  FROM (SELECT w.stay_id, w.bin_start, unnest(v.embedding) AS x, unnest(range(len(v.embedding))) AS pos
        FROM (SELECT DISTINCT stay_id, bin_start, note_id FROM w) w JOIN v USING (note_id))
  GROUP BY ALL
),
m AS (SELECT stay_id, bin_start, list(x ORDER BY pos) AS mean_embedding FROM e GROUP BY ALL),
l AS (SELECT stay_id, bin_start, list(note_id ORDER BY charttime, note_id) AS note_ids,
             CAST(COUNT(*) AS INTEGER) AS n_notes FROM w GROUP BY ALL)
SELECT l.stay_id, l.bin_start, l.note_ids, l.n_notes, m.mean_embedding
FROM l LEFT JOIN m USING (stay_id, bin_start)
"""

MULTIMODAL_BINS_SQL = f"""
WITH g AS (SELECT * FROM vital_grid WHERE minutes_from_onset < 0),
p AS (
  SELECT g.*, o.subject_id, i.hadm_id, g.charttime + INTERVAL 15 MINUTE AS cell_end
  FROM g JOIN onset_cohort o USING (stay_id) JOIN icustays i USING (stay_id)
)
SELECT stay_id, charttime, minutes_from_onset, heart_rate_mean, map_mean, sbp_mean, dbp_mean, resp_rate_mean,
       spo2_mean, temperature_mean,
       CAST((SELECT COUNT(*) FROM notes n WHERE n.hadm_id = s.hadm_id AND n.charttime >= s.charttime
             AND n.charttime < s.cell_end AND {_BLANK_FREE_SQL}) AS INTEGER) AS n_notes,
       culture_seen, antibiotic_seen
FROM ({_state_sql('SELECT * FROM p', 'cell_end')}) s
"""
