"""Jobs over the attendance register: cleaning marks and the reports built on them.

A raw mark counts when its code is P, L, A, U or X and its session AM or PM
after normalising; of several marks for one pupil, date and session the
latest recorded one counts (ties: alphabetically first code).  Marks are
hash-partitioned by pupil once; picking the counted mark and every per-pupil
step after it reuse that partitioning, so the register is shuffled once.  Per
school reports then combine partial counts on each executor, which keeps the
very large online school from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vizframe.functions.calendar import iso_weekday, term_of, week_start
from vizframe.functions.keys import code_from_key, latest_then_first_key
from vizframe.functions.levels import canonical_phase
from vizframe.functions.measures import count_if, ratio
from vizframe.functions.register import (
    MARK_CODES, SESSIONS, UNAUTHORISED_CODE, is_absent_code, is_possible_code, is_present_code, normalise_code,
    normalise_session,
)
from vizframe.operators.ranking import top_k
from vizframe.operators.trend import fit_trend
from vizframe.sources.io import read_table, read_view, write_view
from vizframe.sources.workspace import new_run_dir

# Mark codes in alphabetical order: on equal recorded_at the first of these wins.
CODES_ALPHABETICAL = sorted(MARK_CODES)

# Share of possible sessions below which a pupil is persistently absent.
PERSISTENT_BELOW = 0.9

# About so many rows of the register go to one task, so that its memory does not grow with the register.
ROWS_A_TASK = 1_000_000


def normalised_marks(raw: DataFrame) -> DataFrame:
    return raw.select(
        "pupil_id", "school_id", "session_date", normalise_session("session").alias("session"),
        normalise_code("mark_code").alias("mark_code"), "recorded_at",
    )


def quarantine_reason(raw: DataFrame) -> Column:
    """'bad_code' or 'bad_session' for unusable raw rows, NULL for usable ones."""
    code, session = normalise_code("mark_code"), normalise_session("session")
    return (F.when(code.isNull() | ~code.isin(*MARK_CODES), F.lit("bad_code"))
            .when(session.isNull() | ~session.isin(*SESSIONS), F.lit("bad_session")))


def usable_marks(raw: DataFrame) -> DataFrame:
    marks = normalised_marks(raw)
    return marks.where(F.col("mark_code").isin(*MARK_CODES) & F.col("session").isin(*SESSIONS))


def by_pupil(marks: DataFrame, rows: int) -> DataFrame:
    """marks hash-partitioned by pupil_id; `rows` is how many there are at most.

    Spark chooses the number of partitions as long as the session's cores can
    share the rows.  Beyond that it would join partitions up to a size in
    compressed bytes, which here are several million rows, so `rows` decide.
    """
    spark, tasks = marks.sparkSession, -(-rows // ROWS_A_TASK)
    if tasks > min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return marks.repartition(tasks, "pupil_id")
    return marks.repartition("pupil_id")


def counted_marks(raw: DataFrame) -> DataFrame:
    """One counted mark per pupil, date and session: pupil_id, school_id, session_date, session, mark_code, recorded_at.

    The output stays hash-partitioned by pupil_id.
    """
    return pick_counted(by_pupil(usable_marks(raw), raw.count()))


def pick_counted(marks: DataFrame) -> DataFrame:
    """Of normalised, usable marks keep the latest per pupil, date and session (ties: first code)."""
    key = latest_then_first_key("recorded_at", "mark_code", CODES_ALPHABETICAL)
    picked = marks.groupBy("pupil_id", "session_date", "session").agg(
        F.max(key).alias("_key"),
        F.max("recorded_at").alias("recorded_at"),
        F.max_by("school_id", key).alias("school_id"),
    )
    return picked.select("pupil_id", "school_id", "session_date", "session",
                         code_from_key("_key", CODES_ALPHABETICAL).alias("mark_code"), "recorded_at")


def marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return counted_marks(read_table(spark, data_dir, "attendance_marks"))


def session_counts(code: str = "mark_code") -> list[Column]:
    """possible, present and unauthorised session counts of counted marks."""
    c = F.col(code)
    return [
        count_if(is_possible_code(c)).alias("possible"),
        count_if(is_present_code(c)).alias("present"),
        count_if(c == F.lit(UNAUTHORISED_CODE)).alias("unauthorised"),
    ]


def clean_register(raw: DataFrame) -> DataFrame:
    """Counted marks with present (P or L) and possible (not X) flags."""
    return counted_marks(raw).withColumn("present", is_present_code("mark_code")).withColumn(
        "possible", is_possible_code("mark_code"))


def quarantined_marks(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be used, unchanged, with the reason; repeated rows stay repeated."""
    return raw.withColumn("reason", quarantine_reason(raw)).where(F.col("reason").isNotNull())


def clean_attendance_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw register into one final mark per pupil and session; write it and the quarantine."""
    raw = read_table(spark, data_dir, "attendance_marks")
    run = new_run_dir(spark, "register_clean")
    write_view(quarantined_marks(raw), f"{run}/quarantine")
    cleaned = clean_register(raw)
    write_view(cleaned, f"{run}/marks")
    return read_view(spark, f"{run}/marks", cleaned.schema)


def quarantine_attendance_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw register rows that cannot be used, with the reason."""
    return quarantined_marks(read_table(spark, data_dir, "attendance_marks"))


def pupil_rates(counted: DataFrame) -> DataFrame:
    """pupil_id, possible, present, unauthorised, rate, persistent from counted marks."""
    per = counted.groupBy("pupil_id").agg(*session_counts())
    rate = ratio("present", "possible")
    return per.withColumn("rate", rate).withColumn("persistent", F.col("rate") < F.lit(PERSISTENT_BELOW))


def pupil_attendance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pupil's possible, present and unauthorised sessions, rate and persistent-absence flag."""
    return pupil_rates(marks(spark, data_dir))


def pupil_term_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pupil's attendance rate per term."""
    per = marks(spark, data_dir).groupBy("pupil_id", term_of("session_date").alias("term")).agg(
        *session_counts()[:2])
    return per.withColumn("rate", ratio("present", "possible"))


def school_rates(counted: DataFrame) -> DataFrame:
    """school_id, pupils, possible, present, unauthorised, rate, persistent_pupils.

    Per-pupil counts are taken first (no shuffle: marks are already
    partitioned by pupil), then merged per school with map-side combining.
    """
    per_pupil = counted.groupBy("school_id", "pupil_id").agg(*session_counts())
    per_school = per_pupil.groupBy("school_id").agg(
        F.count(F.lit(1)).alias("pupils"),
        F.sum("possible").cast("bigint").alias("possible"),
        F.sum("present").cast("bigint").alias("present"),
        F.sum("unauthorised").cast("bigint").alias("unauthorised"),
        count_if(ratio("present", "possible") < F.lit(PERSISTENT_BELOW)).alias("persistent_pupils"),
    )
    return per_school.select("school_id", "pupils", "possible", "present", "unauthorised",
                             ratio("present", "possible").alias("rate"), "persistent_pupils")


def school_attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each school's attendance, unauthorised absence and persistent absentees."""
    return school_rates(marks(spark, data_dir))


def top_schools_unauthorised_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten schools with the highest unauthorised absence rate among those with 1000+ possible sessions."""
    per = marks(spark, data_dir).groupBy("school_id").agg(*session_counts())
    rated = per.where(F.col("possible") >= 1000).withColumn(
        "unauthorised_rate", ratio("unauthorised", "possible"))
    best = top_k(rated, [F.col("unauthorised_rate").desc(), F.col("school_id").asc()], 10)
    return best.select("rank", "school_id", "possible", "unauthorised", "unauthorised_rate")


def weekly_rates(counted: DataFrame) -> DataFrame:
    per = counted.groupBy("school_id", week_start("session_date").alias("week_start")).agg(*session_counts()[:2])
    return per.withColumn("rate", ratio("present", "possible"))


def weekly_attendance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly attendance rate per school (weeks start on Monday)."""
    return weekly_rates(marks(spark, data_dir))


def attendance_calendar_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance rate per school day over the whole register, with its week and weekday, for a calendar heat map."""
    per = marks(spark, data_dir).groupBy("session_date").agg(*session_counts()[:2])
    return per.select("session_date", week_start("session_date").alias("week_start"),
                      iso_weekday("session_date").alias("weekday"), "possible", "present",
                      ratio("present", "possible").alias("rate"))


def weekday_session_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance rate per school, weekday (1 Monday .. 7 Sunday) and session, for a heat map."""
    per = marks(spark, data_dir).groupBy(
        "school_id", iso_weekday("session_date").alias("weekday"), "session").agg(*session_counts()[:2])
    return per.withColumn("rate", ratio("present", "possible"))


def weekly_attendance_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """School weeks whose attendance rate is more than 0.05 below the school's yearly rate."""
    weekly = weekly_rates(marks(spark, data_dir))
    # The yearly counts are the sums of the weekly ones: a window over the
    # weekly rows (one per school and week) avoids a second pass over the marks.
    school = Window.partitionBy("school_id")
    year_rate = ratio(F.sum("present").over(school), F.sum("possible").over(school))
    rated = weekly.select("school_id", "week_start", F.col("rate").alias("week_rate"), year_rate.alias("year_rate"))
    gap = F.col("year_rate") - F.col("week_rate")
    return rated.where(gap > F.lit(0.05)).select("school_id", "week_start", "week_rate", "year_rate",
                                                  gap.alias("gap"))


def late_marks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each school records marks: every raw row, delay in days from session to recording."""
    raw = read_table(spark, data_dir, "attendance_marks")
    delay = F.datediff(F.to_date("recorded_at"), F.col("session_date"))
    per = raw.groupBy("school_id").agg(
        F.count(F.lit(1)).alias("marks"),
        count_if(delay >= 1).alias("late"),
        F.max(delay).cast("int").alias("max_delay"),
    )
    return per.select("school_id", "marks", "late", ratio("late", "marks").alias("late_share"), "max_delay")


def longest_absence_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pupil's longest run of consecutive absent (A or U) possible sessions and where it starts.

    Gaps and islands: possible sessions are numbered per pupil; within the
    pupil's absent sessions, number minus absent rank is constant along a run.
    Present sessions fall in one group per pupil of length 0, so a pupil with
    no absence keeps a row without a join.  Every window and aggregate keys on
    pupil_id first and reuses the one shuffle of the counted marks.
    """
    possible = marks(spark, data_dir).where(is_possible_code("mark_code"))
    seq = F.row_number().over(Window.partitionBy("pupil_id").orderBy("session_date", "session"))
    numbered = possible.select("pupil_id", "session_date", "session",
                               is_absent_code("mark_code").alias("absent"), seq.alias("seq"))
    rank_in_kind = F.row_number().over(Window.partitionBy("pupil_id", "absent").orderBy("seq"))
    island = F.when(F.col("absent"), F.col("seq") - rank_in_kind)
    runs = numbered.withColumn("island", island).groupBy("pupil_id", "island").agg(
        count_if(F.col("absent")).cast("int").alias("length"),
        F.min("seq").alias("start_seq"),
        F.min_by("session_date", F.col("seq")).alias("start_date"),
        F.min_by("session", F.col("seq")).alias("start_session"),
    )
    best = runs.groupBy("pupil_id").agg(
        F.max(F.struct("length", (-F.col("start_seq")).alias("neg_start"), "start_date", "start_session")).alias("b"))
    found = F.col("b.length") > 0
    return best.select(
        "pupil_id",
        F.col("b.length").alias("longest"),
        F.when(found, F.col("b.start_date")).alias("start_date"),
        F.when(found, F.col("b.start_session")).alias("start_session"),
    )


def approx_distinct_pupils_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pupils with register marks per school (HyperLogLog++, about 1% error)."""
    raw = read_table(spark, data_dir, "attendance_marks")
    return raw.groupBy("school_id").agg(F.approx_count_distinct("pupil_id", 0.01).alias("pupils"))


def school_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """school_id with its area's fields, for schools whose area_code matches an area."""
    schools = read_table(spark, data_dir, "schools").select("school_id", "area_code")
    areas = read_table(spark, data_dir, "areas").select("area_code", "region", "median_income", "deprivation_decile")
    return schools.join(areas, "area_code")


def attendance_by_school_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance rate per school phase: phase, schools, possible, present, rate.

    Marks are reduced to one row per school first; the phase comes from the
    schools table (trimmed, lower case), and schools missing from it form the
    NULL phase.
    """
    per_school = marks(spark, data_dir).groupBy("school_id").agg(*session_counts()[:2])
    phases = read_table(spark, data_dir, "schools").select("school_id", canonical_phase("phase").alias("phase"))
    per_phase = per_school.join(phases, "school_id", "left").groupBy("phase").agg(
        F.count(F.lit(1)).alias("schools"),
        F.sum("possible").cast("bigint").alias("possible"),
        F.sum("present").cast("bigint").alias("present"),
    )
    return per_phase.select("phase", "schools", "possible", "present", ratio("present", "possible").alias("rate"))


def attendance_by_area_deprivation_and_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance rate per deprivation decile of the school's area and school phase, for a small-multiple bar chart.

    Marks are reduced to one row per school first.  Sessions of schools missing
    from the schools table have no phase, and those without a known area no
    decile; they form groups of their own.
    """
    per_school = marks(spark, data_dir).groupBy("school_id").agg(*session_counts()[:2])
    schools = read_table(spark, data_dir, "schools").select("school_id", "area_code",
                                                            canonical_phase("phase").alias("phase"))
    areas = read_table(spark, data_dir, "areas").select("area_code", "deprivation_decile")
    groups = per_school.join(schools, "school_id", "left").join(areas, "area_code", "left").groupBy(
        "deprivation_decile", "phase").agg(
        F.count("school_id").alias("schools"),
        F.sum("possible").cast("bigint").alias("possible"),
        F.sum("present").cast("bigint").alias("present"),
    )
    return groups.withColumn("rate", ratio("present", "possible"))


def area_attendance_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance rate per local area beside its median income and deprivation, for a coloured map.

    Marks are reduced to one row per school before the join, so the join only
    sees as many rows as there are schools.
    """
    per_school = marks(spark, data_dir).groupBy("school_id").agg(*session_counts()[:2])
    joined = per_school.join(school_areas(spark, data_dir), "school_id")
    per_area = joined.groupBy("area_code", "region", "median_income", "deprivation_decile").agg(
        F.count(F.lit(1)).alias("schools"),
        F.sum("possible").cast("bigint").alias("possible"),
        F.sum("present").cast("bigint").alias("present"),
    )
    return per_area.select("area_code", "region", "median_income", "deprivation_decile", "schools", "possible",
                           "present", ratio("present", "possible").alias("rate"))


def area_income_attendance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of school attendance rate on the median income of the school's area."""
    rates = school_rates(marks(spark, data_dir)).select("school_id", "rate")
    pts = rates.join(school_areas(spark, data_dir), "school_id")
    return fit_trend(pts, "median_income", "rate")


# Reference SQL (DuckDB) for the register jobs.

COUNTED_MARKS_SQL = """
SELECT pupil_id, school_id, session_date, session, mark_code, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY pupil_id, session_date, session
                               ORDER BY recorded_at DESC, mark_code ASC, school_id DESC) rn
  FROM (SELECT pupil_id, school_id, session_date, replace(upper(trim(session)), '.', '') AS session,
               upper(trim(mark_code)) AS mark_code, recorded_at FROM attendance_marks)
  WHERE mark_code IN ('P', 'L', 'A', 'U', 'X') AND session IN ('AM', 'PM'))
WHERE rn = 1
"""

_COUNTS = """CAST(count(*) FILTER (WHERE mark_code IN ('P','L','A','U')) AS BIGINT) AS possible,
  CAST(count(*) FILTER (WHERE mark_code IN ('P','L')) AS BIGINT) AS present"""
_UNAUTH = "CAST(count(*) FILTER (WHERE mark_code = 'U') AS BIGINT) AS unauthorised"
_RATE = "CASE WHEN possible > 0 THEN present / possible END"

CLEAN_ATTENDANCE_MARKS_SQL = f"""
SELECT *, mark_code IN ('P', 'L') AS present, mark_code <> 'X' AS possible FROM ({COUNTED_MARKS_SQL})
"""

QUARANTINE_ATTENDANCE_MARKS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN upper(trim(mark_code)) IS NULL OR upper(trim(mark_code)) NOT IN ('P','L','A','U','X')
                 THEN 'bad_code'
                 WHEN replace(upper(trim(session)), '.', '') NOT IN ('AM', 'PM') THEN 'bad_session' END AS reason
  FROM attendance_marks) WHERE reason IS NOT NULL
"""

PUPIL_ATTENDANCE_RATES_SQL = f"""
SELECT pupil_id, possible, present, unauthorised, {_RATE} AS rate, ({_RATE}) < 0.9 AS persistent FROM (
  SELECT pupil_id, {_COUNTS}, {_UNAUTH} FROM ({COUNTED_MARKS_SQL}) GROUP BY pupil_id)
"""

_TERM = ("CASE WHEN session_date < DATE '2025-01-01' THEN '2024-autumn' "
         "WHEN session_date < DATE '2025-05-01' THEN '2025-spring' ELSE '2025-summer' END")

PUPIL_TERM_ATTENDANCE_SQL = f"""
SELECT pupil_id, term, possible, present, {_RATE} AS rate FROM (
  SELECT pupil_id, {_TERM} AS term, {_COUNTS} FROM ({COUNTED_MARKS_SQL}) GROUP BY ALL)
"""

SCHOOL_ATTENDANCE_SUMMARY_SQL = f"""
WITH p AS (SELECT school_id, pupil_id, {_COUNTS}, {_UNAUTH} FROM ({COUNTED_MARKS_SQL}) GROUP BY ALL)
SELECT school_id, CAST(count(*) AS BIGINT) AS pupils, CAST(sum(possible) AS BIGINT) AS possible,
  CAST(sum(present) AS BIGINT) AS present, CAST(sum(unauthorised) AS BIGINT) AS unauthorised,
  CASE WHEN sum(possible) > 0 THEN sum(present) / sum(possible) END AS rate,
  CAST(count(*) FILTER (WHERE possible > 0 AND present / possible < 0.9) AS BIGINT) AS persistent_pupils
FROM p GROUP BY school_id
"""

TOP_SCHOOLS_UNAUTHORISED_ABSENCE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY unauthorised_rate DESC, school_id) AS INTEGER) AS rank,
       school_id, possible, unauthorised, unauthorised_rate FROM (
  SELECT school_id, possible, unauthorised, unauthorised / possible AS unauthorised_rate FROM (
    SELECT school_id, {_COUNTS}, {_UNAUTH} FROM ({COUNTED_MARKS_SQL}) GROUP BY school_id)
  WHERE possible >= 1000)
ORDER BY rank LIMIT 10
"""

WEEKLY_ATTENDANCE_SERIES_SQL = f"""
SELECT school_id, week_start, possible, present, {_RATE} AS rate FROM (
  SELECT school_id, CAST(date_trunc('week', session_date) AS DATE) AS week_start, {_COUNTS}
  FROM ({COUNTED_MARKS_SQL}) GROUP BY ALL)
"""

ATTENDANCE_CALENDAR_HEATMAP_SQL = f"""
SELECT session_date, CAST(date_trunc('week', session_date) AS DATE) AS week_start,
       CAST(isodow(session_date) AS INTEGER) AS weekday, possible, present, {_RATE} AS rate FROM (
  SELECT session_date, {_COUNTS} FROM ({COUNTED_MARKS_SQL}) GROUP BY session_date)
"""

WEEKDAY_SESSION_ATTENDANCE_SQL = f"""
SELECT school_id, weekday, session, possible, present, {_RATE} AS rate FROM (
  SELECT school_id, CAST(isodow(session_date) AS INTEGER) AS weekday, session, {_COUNTS}
  FROM ({COUNTED_MARKS_SQL}) GROUP BY ALL)
"""

WEEKLY_ATTENDANCE_DROPS_SQL = f"""
WITH w AS (SELECT school_id, week_start, {_RATE} AS week_rate FROM ({WEEKLY_ATTENDANCE_SERIES_SQL.replace(
    f'{_RATE} AS rate', 'possible, present')})),
y AS (SELECT school_id, {_RATE} AS year_rate FROM (
      SELECT school_id, {_COUNTS} FROM ({COUNTED_MARKS_SQL}) GROUP BY school_id))
SELECT school_id, week_start, week_rate, year_rate, year_rate - week_rate AS gap
FROM w JOIN y USING (school_id) WHERE year_rate - week_rate > 0.05
"""

LATE_MARKS_REPORT_SQL = """
SELECT school_id, CAST(count(*) AS BIGINT) AS marks,
  CAST(count(*) FILTER (WHERE CAST(recorded_at AS DATE) - session_date >= 1) AS BIGINT) AS late,
  count(*) FILTER (WHERE CAST(recorded_at AS DATE) - session_date >= 1) / count(*) AS late_share,
  CAST(max(CAST(recorded_at AS DATE) - session_date) AS INTEGER) AS max_delay
FROM attendance_marks GROUP BY school_id
"""

LONGEST_ABSENCE_STREAK_SQL = f"""
WITH p AS (SELECT pupil_id, session_date, session, mark_code,
                  row_number() OVER (PARTITION BY pupil_id ORDER BY session_date, session) seq
           FROM ({COUNTED_MARKS_SQL}) WHERE mark_code <> 'X'),
a AS (SELECT *, seq - row_number() OVER (PARTITION BY pupil_id ORDER BY seq) island
      FROM p WHERE mark_code IN ('A', 'U')),
r AS (SELECT pupil_id, island, count(*) len, min(seq) s, arg_min(session_date, seq) sd, arg_min(session, seq) ss
      FROM a GROUP BY ALL),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pupil_id ORDER BY len DESC, s) rn FROM r)
      WHERE rn = 1)
SELECT u.pupil_id, CAST(coalesce(b.len, 0) AS INTEGER) AS longest, b.sd AS start_date, b.ss AS start_session
FROM (SELECT DISTINCT pupil_id FROM p) u LEFT JOIN b USING (pupil_id)
"""

_SCHOOL_AREAS = """(SELECT s.school_id, a.area_code, a.region, a.median_income, a.deprivation_decile
  FROM schools s JOIN areas a ON s.area_code = a.area_code)"""

ATTENDANCE_BY_SCHOOL_PHASE_SQL = f"""
SELECT d.phase, CAST(count(*) AS BIGINT) AS schools, CAST(sum(possible) AS BIGINT) AS possible,
  CAST(sum(present) AS BIGINT) AS present, CASE WHEN sum(possible) > 0 THEN sum(present) / sum(possible) END AS rate
FROM (SELECT school_id, {_COUNTS} FROM ({COUNTED_MARKS_SQL}) GROUP BY school_id) m
LEFT JOIN (SELECT school_id, lower(trim(phase)) AS phase FROM schools) d USING (school_id)
GROUP BY d.phase
"""

ATTENDANCE_BY_AREA_DEPRIVATION_AND_PHASE_SQL = f"""
SELECT a.deprivation_decile, lower(trim(s.phase)) AS phase, CAST(count(DISTINCT m.school_id) AS BIGINT) AS schools,
  CAST(count(*) FILTER (WHERE mark_code <> 'X') AS BIGINT) AS possible,
  CAST(count(*) FILTER (WHERE mark_code IN ('P', 'L')) AS BIGINT) AS present,
  CASE WHEN count(*) FILTER (WHERE mark_code <> 'X') > 0
       THEN count(*) FILTER (WHERE mark_code IN ('P', 'L')) / count(*) FILTER (WHERE mark_code <> 'X') END AS rate
FROM ({COUNTED_MARKS_SQL}) m LEFT JOIN schools s ON m.school_id = s.school_id
LEFT JOIN areas a ON s.area_code = a.area_code
GROUP BY ALL
"""

AREA_ATTENDANCE_MAP_SQL = f"""
SELECT area_code, region, median_income, deprivation_decile, CAST(count(DISTINCT school_id) AS BIGINT) schools,
  CAST(sum(possible) AS BIGINT) possible, CAST(sum(present) AS BIGINT) present,
  CASE WHEN sum(possible) > 0 THEN sum(present) / sum(possible) END AS rate
FROM (SELECT school_id, {_COUNTS} FROM ({COUNTED_MARKS_SQL}) GROUP BY school_id) JOIN {_SCHOOL_AREAS} USING (school_id)
GROUP BY area_code, region, median_income, deprivation_decile
"""

AREA_INCOME_ATTENDANCE_TREND_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n,
  CASE WHEN count(*) > 1 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(*) > 1 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN count(*) > 1 AND var_pop(x) > 0 THEN (CASE WHEN var_pop(y) = 0 THEN 1.0 ELSE regr_r2(y, x) END) END AS r2
FROM (SELECT median_income x, {_RATE} y FROM (
        SELECT school_id, {_COUNTS} FROM ({COUNTED_MARKS_SQL}) GROUP BY school_id)
      JOIN {_SCHOOL_AREAS} USING (school_id))
WHERE x IS NOT NULL AND y IS NOT NULL
"""
