"""Jobs over the yearly pupil summaries: cleaning, points, encodings, trends and grids.

Repeated summaries are exact copies, so each job projects the columns it
needs (with summary_id) and drops repeated rows with a hash aggregate before
the statistics.  Global bounds are read as scalar subqueries, and every
grouped statistic merges partially on the executors, so the very large online
school, a tenth of all rows or more, is no bottleneck.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vizframe.functions.calendar import previous_academic_year
from vizframe.functions.levels import SECONDARY_YEAR_GROUPS, YEAR_GROUP_ORDER, canonical_year_group
from vizframe.functions.measures import clean_in_range, clean_measure, count_if, is_present
from vizframe.operators import compare, encode, trend
from vizframe.operators.cube import moments, trend_cube
from vizframe.operators.dedup import drop_copies, latest_version
from vizframe.operators.points import select_view as select_rows
from vizframe.operators.points import xy_points as project_points
from vizframe.plans import sql_parts as q
from vizframe.sources.io import kept_view, read_table, read_view, write_view
from vizframe.sources.store import TableStore
from vizframe.sources.workspace import new_run_dir

MEASURES = ["income", "attendance", "behaviour"]


def summaries(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Distinct summaries with the given columns (summary_id always included)."""
    raw = read_table(spark, data_dir, "pupil_summaries")
    cols = ["summary_id", *[c for c in columns if c != "summary_id"]]
    return drop_copies(raw, cols)


def clean_summaries(raw: DataFrame) -> DataFrame:
    """Cleaned summaries: one row per summary_id, bad measures NULL, canonical year group.

    income, attendance and behaviour become NULL when NULL, NaN or infinite;
    attendance also outside 0..100 and income also below 0.  submitted_at is dropped.
    """
    return clean_summary_values(drop_copies(raw.drop("submitted_at")))


def clean_summary_values(rows: DataFrame) -> DataFrame:
    """The cleaning projection of clean_summaries, row by row (no removal of repeats)."""
    return rows.select(
        "summary_id", "pupil_id", "school_id", "academic_year",
        canonical_year_group("year_group").alias("year_group"),
        clean_in_range("income", low=0.0).alias("income"),
        clean_in_range("attendance", low=0.0, high=100.0).alias("attendance"),
        clean_measure("behaviour").alias("behaviour"),
        "exclusions", "fsm_eligible",
    )


def load_pupil_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the summaries with their fixed schema (failing on a mismatch), clean them and write the table."""
    out = new_run_dir(spark, "pupil_summaries_clean")
    cleaned = clean_summaries(read_table(spark, data_dir, "pupil_summaries"))
    write_view(cleaned, out)
    return read_view(spark, out, cleaned.schema)


LOAD_PUPIL_SUMMARIES_SQL = f"""
SELECT summary_id, pupil_id, school_id, academic_year, {q.year_group('year_group')} AS year_group,
       CASE WHEN {q.present('income')} AND income >= 0 THEN income END AS income,
       CASE WHEN {q.present('attendance')} AND attendance BETWEEN 0 AND 100 THEN attendance END AS attendance,
       {q.clean('behaviour')} AS behaviour, exclusions, fsm_eligible
FROM {q.SUMMARIES}
"""


def xy_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance against income for every summary with both measures present."""
    return project_points(summaries(spark, data_dir, ["income", "attendance"]), "income", "attendance",
                          keep=["summary_id"])


XY_POINTS_SQL = f"""
SELECT summary_id, income, attendance FROM {q.SUMMARIES}
WHERE {q.present('income')} AND {q.present('attendance')}
"""


def select_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secondary-school summaries with attendance 80..100 and income 15000..60000, as an interactive view keeps."""
    rows = summaries(spark, data_dir, ["year_group", "income", "attendance"]).withColumn(
        "year_group", canonical_year_group("year_group"))
    kept = select_rows(rows, ranges={"attendance": (80.0, 100.0), "income": (15000.0, 60000.0)},
                       levels={"year_group": SECONDARY_YEAR_GROUPS})
    return kept.select("summary_id", "year_group", "income", "attendance")


SELECT_VIEW_SQL = f"""
SELECT summary_id, yg AS year_group, income, attendance FROM (
  SELECT *, {q.year_group('year_group')} AS yg FROM {q.SUMMARIES})
WHERE {q.present('attendance')} AND attendance BETWEEN 80 AND 100
  AND {q.present('income')} AND income BETWEEN 15000 AND 60000
  AND yg IN ('Year 7', 'Year 8', 'Year 9', 'Year 10', 'Year 11')
"""


def encode_colour_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour index of each summary's canonical year group in school order."""
    rows = summaries(spark, data_dir, ["year_group"]).withColumn("year_group", canonical_year_group("year_group"))
    return encode.encode_colour(rows, "year_group", discrete=True, order=YEAR_GROUP_ORDER)


ENCODE_COLOUR_LEVELS_SQL = f"""
SELECT summary_id, yg AS year_group, {q.year_group_index('yg')} AS colour_index
FROM (SELECT summary_id, {q.year_group('year_group')} AS yg FROM {q.SUMMARIES})
"""


def encode_colour_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous colour position of each summary from household income."""
    return encode.encode_colour(summaries(spark, data_dir, ["income"]), "income", discrete=False)


ENCODE_COLOUR_CONTINUOUS_SQL = f"""
WITH s AS (SELECT summary_id, income FROM {q.SUMMARIES}),
b AS (SELECT min(income) lo, max(income) hi FROM s WHERE {q.present('income')})
SELECT summary_id, income, {q.unit(q.clean('income'), 'lo', 'hi')} AS colour_pos FROM s, b
"""


def encode_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark radius of each summary from its behaviour score, area linear in the scaled value."""
    return encode.encode_size(summaries(spark, data_dir, ["behaviour"]), "behaviour")


ENCODE_SIZE_SQL = f"""
WITH s AS (SELECT summary_id, behaviour FROM {q.SUMMARIES}),
b AS (SELECT min(behaviour) lo, max(behaviour) hi FROM s WHERE {q.present('behaviour')})
SELECT summary_id, behaviour, sqrt(1 + 35 * {q.unit(q.clean('behaviour'), 'lo', 'hi')}) AS size FROM s, b
"""


def encode_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark shape of each summary from the rank of its exclusion count."""
    return encode.encode_shape(summaries(spark, data_dir, ["exclusions"]), "exclusions")


ENCODE_SHAPE_SQL = f"""
WITH s AS (SELECT summary_id, exclusions FROM {q.SUMMARIES}),
lv AS (SELECT exclusions v, CAST(row_number() OVER (ORDER BY exclusions) - 1 AS INTEGER) rk
       FROM (SELECT DISTINCT exclusions FROM s WHERE exclusions IS NOT NULL))
SELECT summary_id, exclusions, {q.shape_of_rank('rk')} AS shape FROM s LEFT JOIN lv ON s.exclusions = lv.v
"""


def multivariate_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mark per summary: behaviour against attendance, colour by free meals, size by income, shape by exclusions."""
    rows = summaries(spark, data_dir, ["behaviour", "attendance", "fsm_eligible", "income", "exclusions"])
    return encode.multivariate_view(rows, "behaviour", "attendance", colour="fsm_eligible", size="income",
                                    shape="exclusions", keep=["summary_id"])


MULTIVARIATE_VIEW_SQL = f"""
WITH s AS (SELECT * FROM {q.SUMMARIES} WHERE {q.present('behaviour')} AND {q.present('attendance')}),
b AS (SELECT min(income) lo, max(income) hi FROM s WHERE {q.present('income')}),
lv AS (SELECT exclusions v, CAST(row_number() OVER (ORDER BY exclusions) - 1 AS INTEGER) rk
       FROM (SELECT DISTINCT exclusions FROM s WHERE exclusions IS NOT NULL))
SELECT summary_id, behaviour, attendance,
       CAST(CASE WHEN fsm_eligible THEN 1 WHEN NOT fsm_eligible THEN 0 END AS INTEGER) AS colour_index,
       sqrt(1 + 35 * {q.unit(q.clean('income'), 'lo', 'hi')}) AS size,
       {q.shape_of_rank('rk')} AS shape
FROM s CROSS JOIN b LEFT JOIN lv ON s.exclusions = lv.v
"""


def fit_trend_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """One least-squares line of attendance on income over all summaries."""
    return trend.fit_trend(summaries(spark, data_dir, ["income", "attendance"]), "income", "attendance")


FIT_TREND_OVERALL_SQL = f"""
SELECT {q.fit('income', 'attendance')} FROM {q.SUMMARIES}
WHERE {q.present('income')} AND {q.present('attendance')}
"""


def canonical_summaries(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    rows = summaries(spark, data_dir, ["year_group", *columns])
    return rows.withColumn("year_group", canonical_year_group("year_group"))


def fit_trend_by_year_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """A least-squares line of attendance on income per canonical year group (NULL is a group)."""
    rows = canonical_summaries(spark, data_dir, ["income", "attendance"])
    return trend.fit_trend(rows, "income", "attendance", by=["year_group"])


FIT_TREND_BY_YEAR_GROUP_SQL = f"""
SELECT year_group, {q.fit('income', 'attendance')} FROM (
  SELECT {q.year_group('year_group')} AS year_group, income, attendance FROM {q.SUMMARIES}
  WHERE {q.present('income')} AND {q.present('attendance')})
GROUP BY year_group
"""


def fit_trend_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """A least-squares line of attendance on income per school, the very large one included."""
    rows = summaries(spark, data_dir, ["school_id", "income", "attendance"])
    return trend.fit_trend(rows, "income", "attendance", by=["school_id"])


FIT_TREND_BY_SCHOOL_SQL = f"""
SELECT school_id, {q.fit('income', 'attendance')} FROM {q.SUMMARIES}
WHERE {q.present('income')} AND {q.present('attendance')} GROUP BY school_id
"""


def trend_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point beside the overall attendance-on-income line: fitted value and residual."""
    rows = summaries(spark, data_dir, ["income", "attendance"])
    return trend.trend_values(rows, "income", "attendance", keep=["summary_id"])


TREND_VALUES_SQL = f"""
WITH p AS (SELECT summary_id, income, attendance FROM {q.SUMMARIES}
           WHERE {q.present('income')} AND {q.present('attendance')}),
f AS (SELECT {q.fit('income', 'attendance')} FROM p)
SELECT summary_id, income, attendance, intercept + slope * income AS fitted,
       attendance - (intercept + slope * income) AS residual FROM p, f
"""


def binned_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean attendance and income in ten equal-width income bins."""
    return trend.binned_trend(summaries(spark, data_dir, ["income", "attendance"]), "income", "attendance")


def _binned_sql(group: str = "") -> str:
    g = f"{group}, " if group else ""
    yg = f"{q.year_group('year_group')} AS year_group, " if group == "year_group" else ""
    return f"""
WITH p AS (SELECT {yg}income, attendance FROM {q.SUMMARIES}
           WHERE {q.present('income')} AND {q.present('attendance')}),
b AS (SELECT min(income) lo, max(income) hi FROM p)
SELECT {g}{q.bin_of('income', 'lo', 'hi')} AS x_bin, CAST(count(*) AS BIGINT) AS n,
       avg(income) AS x_mean, avg(attendance) AS y_mean
FROM p, b GROUP BY ALL
"""


BINNED_TREND_SQL = _binned_sql()


def binned_trend_by_year_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean attendance in ten income bins per year group, the bins shared by all groups."""
    rows = canonical_summaries(spark, data_dir, ["income", "attendance"])
    return trend.binned_trend(rows, "income", "attendance", by=["year_group"])


BINNED_TREND_BY_YEAR_GROUP_SQL = _binned_sql("year_group")


def compare_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance against behaviour per observed year group and exclusion count."""
    rows = canonical_summaries(spark, data_dir, ["behaviour", "attendance", "exclusions"])
    return compare.compare_groups(rows, "behaviour", "attendance", by=["year_group", "exclusions"])


COMPARE_GROUPS_SQL = f"""
SELECT year_group, exclusions, {q.group_stats('behaviour', 'attendance')} FROM (
  SELECT {q.year_group('year_group')} AS year_group, exclusions, behaviour, attendance FROM {q.SUMMARIES}
  WHERE {q.present('behaviour')} AND {q.present('attendance')})
GROUP BY year_group, exclusions
"""


def _grid_sql(groups: str, source: str) -> str:
    return f"""
WITH p AS ({source}),
b AS (SELECT min(behaviour) xlo, max(behaviour) xhi, min(attendance) ylo, max(attendance) yhi FROM p)
SELECT {groups}, {q.bin_of('behaviour', 'xlo', 'xhi')} AS x_bin, {q.bin_of('attendance', 'ylo', 'yhi')} AS y_bin,
       CAST(count(*) AS BIGINT) AS n
FROM p, b GROUP BY ALL
"""


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10 by 10 behaviour-attendance count grid per year group and exclusion count."""
    rows = canonical_summaries(spark, data_dir, ["behaviour", "attendance", "exclusions"])
    return compare.density_grid(rows, "behaviour", "attendance", bins=10, by=["year_group", "exclusions"])


DENSITY_GRID_SQL = _grid_sql("year_group, exclusions", f"""
  SELECT {q.year_group('year_group')} AS year_group, exclusions, behaviour, attendance FROM {q.SUMMARIES}
  WHERE {q.present('behaviour')} AND {q.present('attendance')}""")


def density_grid_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10 by 10 behaviour-attendance count grid per school."""
    rows = summaries(spark, data_dir, ["school_id", "behaviour", "attendance"])
    return compare.density_grid(rows, "behaviour", "attendance", bins=10, by=["school_id"])


DENSITY_GRID_BY_SCHOOL_SQL = _grid_sql("school_id", f"""
  SELECT school_id, behaviour, attendance FROM {q.SUMMARIES}
  WHERE {q.present('behaviour')} AND {q.present('attendance')}""")


def approx_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 25th, 50th, 75th and 90th income percentiles per academic year.

    A mergeable quantile sketch per year; each value's rank is within 1/10000
    of n of the exact rank.
    """
    rows = summaries(spark, data_dir, ["academic_year", "income"]).where(is_present("income"))
    probs = [0.10, 0.25, 0.50, 0.75, 0.90]
    agg = rows.groupBy("academic_year").agg(
        F.percentile_approx("income", probs, trend.QUANTILE_ACCURACY).alias("_q"))
    return agg.select("academic_year", *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(probs)])


def approx_binned_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median attendance in ten equal-width income bins (exact counts)."""
    return trend.binned_median(summaries(spark, data_dir, ["income", "attendance"]), "income", "attendance")


def latest_yearly_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """pupil_id, academic_year, attendance of the latest submitted summary per pupil and year.

    Rows are hash-partitioned by pupil_id before repeated rows are dropped, so
    dropping copies, picking the latest summary and any later per-pupil window
    all reuse that one shuffle.  A pupil has at most a few yearly summaries,
    so every window partition stays small.
    """
    raw = read_table(spark, data_dir, "pupil_summaries").select(
        "summary_id", "pupil_id", "academic_year", "attendance", "submitted_at")
    rows = raw.repartition("pupil_id").distinct()
    counted = latest_version(rows, ["pupil_id", "academic_year"],
                             [F.col("submitted_at").desc(), F.col("summary_id").desc()])
    return counted.select("pupil_id", "academic_year", "attendance")


def year_over_year_attendance_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pupil's attendance beside the same pupil's attendance in the academic year just before.

    Per pupil and year the latest submitted summary counts; years whose
    counted attendance is missing are left out.
    """
    present = latest_yearly_attendance(spark, data_dir).where(is_present("attendance"))
    w = Window.partitionBy("pupil_id").orderBy("academic_year")
    prior_year, prior = F.lag("academic_year").over(w), F.lag("attendance").over(w)
    out = present.select(
        "pupil_id", "academic_year", "attendance",
        F.when(prior_year == previous_academic_year("academic_year"), prior).alias("previous"))
    return out.withColumn("change", F.col("attendance") - F.col("previous"))


YEAR_OVER_YEAR_ATTENDANCE_CHANGE_SQL = f"""
WITH c AS (
  SELECT pupil_id, academic_year, attendance FROM (
    SELECT *, row_number() OVER (PARTITION BY pupil_id, academic_year
                                 ORDER BY submitted_at DESC, summary_id DESC) rn FROM {q.SUMMARIES})
  WHERE rn = 1 AND {q.present('attendance')}),
k AS (SELECT *, CAST(CAST(substr(academic_year, 1, 4) AS INTEGER) - 1 AS VARCHAR) || '/' ||
                lpad(CAST(CAST(substr(academic_year, 1, 4) AS INTEGER) % 100 AS VARCHAR), 2, '0') AS prev_year FROM c)
SELECT k.pupil_id, k.academic_year, k.attendance, p.attendance AS previous, k.attendance - p.attendance AS change
FROM k LEFT JOIN c p ON p.pupil_id = k.pupil_id AND p.academic_year = k.prev_year
"""


def cohort_attendance_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pupil's attendance across the academic years, one line per pupil for a spaghetti chart.

    pupil_id, academic_year, attendance, year_index (1 for the pupil's first
    year with a valid rate), years (how many such years) and change_from_first.
    Per pupil and year the latest submitted summary counts; a year whose
    counted attendance is missing or outside 0..100 is left out.
    """
    valid = latest_yearly_attendance(spark, data_dir).where(
        clean_in_range("attendance", low=0.0, high=100.0).isNotNull())
    ordered = Window.partitionBy("pupil_id").orderBy("academic_year")
    whole = Window.partitionBy("pupil_id")
    return valid.select(
        "pupil_id", "academic_year", "attendance",
        F.row_number().over(ordered).cast("int").alias("year_index"),
        F.count(F.lit(1)).over(whole).cast("int").alias("years"),
        (F.col("attendance") - F.first("attendance").over(ordered)).alias("change_from_first"))


COHORT_ATTENDANCE_TRAJECTORY_SQL = f"""
WITH c AS (
  SELECT pupil_id, academic_year, attendance FROM (
    SELECT *, row_number() OVER (PARTITION BY pupil_id, academic_year
                                 ORDER BY submitted_at DESC, summary_id DESC) rn FROM {q.SUMMARIES})
  WHERE rn = 1 AND {q.present('attendance')} AND attendance BETWEEN 0 AND 100)
SELECT pupil_id, academic_year, attendance,
  CAST(row_number() OVER (PARTITION BY pupil_id ORDER BY academic_year) AS INTEGER) AS year_index,
  CAST(count(*) OVER (PARTITION BY pupil_id) AS INTEGER) AS years,
  attendance - first_value(attendance) OVER (PARTITION BY pupil_id ORDER BY academic_year) AS change_from_first
FROM c
"""


def school_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """school_id and the region of its area (NULL when the area is missing or unknown); one row per school."""
    areas = read_table(spark, data_dir, "areas").select("area_code", "region")
    schools = read_table(spark, data_dir, "schools").select("school_id", "area_code")
    return schools.join(areas, "area_code", "left").select("school_id", "region")


def trend_by_region_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """A least-squares line of attendance on income per region of the school's area, one facet each.

    The school-to-region map has one row per school, so the planner
    broadcasts it from its measured size and the summaries are not shuffled
    for the join; the fit then merges partially per region on each executor.
    Summaries of schools with no known region form the NULL facet.
    """
    rows = summaries(spark, data_dir, ["school_id", "income", "attendance"])
    faceted = rows.join(school_regions(spark, data_dir), "school_id", "left")
    return trend.fit_trend(faceted, "income", "attendance", by=["region"])


TREND_BY_REGION_FACETS_SQL = f"""
SELECT region, {q.fit('income', 'attendance')} FROM (
  SELECT r.region, s.income, s.attendance FROM {q.SUMMARIES} s
  LEFT JOIN (SELECT sc.school_id, a.region FROM schools sc LEFT JOIN areas a ON sc.area_code = a.area_code) r
    USING (school_id)
  WHERE {q.present('income')} AND {q.present('attendance')})
GROUP BY region
"""


def behaviour_income_density_by_fsm(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10 by 10 count grid of behaviour against income per free-meal eligibility, bins shared by both groups."""
    rows = summaries(spark, data_dir, ["fsm_eligible", "income", "behaviour"])
    return compare.density_grid(rows, "income", "behaviour", bins=10, by=["fsm_eligible"])


BEHAVIOUR_INCOME_DENSITY_BY_FSM_SQL = f"""
WITH p AS (SELECT fsm_eligible, income, behaviour FROM {q.SUMMARIES}
           WHERE {q.present('income')} AND {q.present('behaviour')}),
b AS (SELECT min(income) xlo, max(income) xhi, min(behaviour) ylo, max(behaviour) yhi FROM p)
SELECT fsm_eligible, {q.bin_of('income', 'xlo', 'xhi')} AS x_bin, {q.bin_of('behaviour', 'ylo', 'yhi')} AS y_bin,
       CAST(count(*) AS BIGINT) AS n
FROM p, b GROUP BY ALL
"""


def summaries_quality_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school: raw and distinct rows, and counts of missing or suspect values among distinct rows."""
    raw = read_table(spark, data_dir, "pupil_summaries")
    cols = ["summary_id", "school_id", "income", "attendance", "behaviour", "exclusions", "year_group"]
    # One row per distinct summary with its number of copies; the raw count is their sum.
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    yg = canonical_year_group("year_group")
    return distinct.groupBy("school_id").agg(
        F.sum("copies").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("rows"),
        count_if(~is_present("income")).alias("missing_income"),
        count_if(~is_present("attendance")).alias("missing_attendance"),
        count_if(is_present("attendance") & (F.col("attendance") > 100)).alias("attendance_over_100"),
        count_if(~is_present("behaviour")).alias("missing_behaviour"),
        count_if(F.col("exclusions").isNull()).alias("missing_exclusions"),
        count_if(yg.isNull()).alias("unknown_year_group"),
    )


SUMMARIES_QUALITY_BY_SCHOOL_SQL = f"""
WITH r AS (SELECT school_id, count(*) raw_rows FROM pupil_summaries GROUP BY school_id)
SELECT d.school_id, CAST(r.raw_rows AS BIGINT) raw_rows, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE NOT {q.present('income')}) AS BIGINT) missing_income,
  CAST(count(*) FILTER (WHERE NOT {q.present('attendance')}) AS BIGINT) missing_attendance,
  CAST(count(*) FILTER (WHERE {q.present('attendance')} AND attendance > 100) AS BIGINT) attendance_over_100,
  CAST(count(*) FILTER (WHERE NOT {q.present('behaviour')}) AS BIGINT) missing_behaviour,
  CAST(count(*) FILTER (WHERE exclusions IS NULL) AS BIGINT) missing_exclusions,
  CAST(count(*) FILTER (WHERE {q.year_group('year_group')} IS NULL) AS BIGINT) unknown_year_group
FROM {q.SUMMARIES} d JOIN r USING (school_id) GROUP BY d.school_id, r.raw_rows
"""


def write_view_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 2024/25 income-attendance points with one directory per year group, and read them back."""
    rows = canonical_summaries(spark, data_dir, ["academic_year", "income", "attendance"])
    pts = project_points(rows.where(F.col("academic_year") == "2024/25"), "income", "attendance",
                         keep=["summary_id", "year_group"])
    store = TableStore(spark, new_run_dir(spark, "points_by_year_group"))
    store.publish({"points": pts}, by={"points": ["year_group"]})
    return store.read("points")


WRITE_VIEW_SQL = f"""
SELECT summary_id, {q.year_group('year_group')} AS year_group, income, attendance FROM {q.SUMMARIES}
WHERE academic_year = '2024/25' AND {q.present('income')} AND {q.present('attendance')}
"""


def trend_attendance_income_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance-on-income lines per canonical year group, written beside the points they fit.

    The lines table (year_group, n, slope, intercept, r2) is written first and
    read back, so the join of lines to points reads a table of one row per
    group, which Spark broadcasts from its file size.  The points, with their
    fitted values and residuals, are written with one directory per year group.
    """
    rows = canonical_summaries(spark, data_dir, ["income", "attendance"])
    pts = project_points(rows, "income", "attendance", keep=["summary_id", "year_group"])
    run = new_run_dir(spark, "trend_attendance_income_view")
    fitted = trend.fit_trend(pts, "income", "attendance", by=["year_group"])
    lines = read_view(spark, write_view(fitted, os.path.join(run, "lines")), fitted.schema)
    values = trend.values_along(pts, lines, "income", "attendance", ["year_group"], keep=["summary_id"])
    points_path = write_view(values, os.path.join(run, "points"), by=["year_group"])
    return read_view(spark, points_path, values.schema, by=["year_group"]).select(
        "summary_id", "year_group", "income", "attendance", "fitted", "residual")


TREND_ATTENDANCE_INCOME_VIEW_SQL = f"""
WITH p AS (SELECT summary_id, {q.year_group('year_group')} AS year_group, income, attendance FROM {q.SUMMARIES}
           WHERE {q.present('income')} AND {q.present('attendance')}),
f AS (SELECT year_group, {q.fit('income', 'attendance')} FROM p GROUP BY year_group)
SELECT p.summary_id, p.year_group, p.income, p.attendance,
       f.intercept + f.slope * p.income AS fitted,
       p.attendance - (f.intercept + f.slope * p.income) AS residual
FROM p LEFT JOIN f ON p.year_group IS NOT DISTINCT FROM f.year_group
"""


def colour_size_shape_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mark per 2024/25 summary: income against attendance, colour by year group, size by behaviour,
    shape by exclusions.

    Every scale is taken over the marks themselves (the year's summaries with
    both income and attendance present), so the view is self-consistent.
    """
    rows = canonical_summaries(spark, data_dir, ["academic_year", "income", "attendance", "behaviour", "exclusions"])
    return encode.multivariate_view(rows.where(F.col("academic_year") == "2024/25"), "income", "attendance",
                                    colour="year_group", size="behaviour", shape="exclusions",
                                    keep=["summary_id"], colour_discrete=True, colour_order=YEAR_GROUP_ORDER)


def colour_size_shape_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marks of colour_size_shape_marks, written with one directory per colour."""
    marks = colour_size_shape_marks(spark, data_dir)
    out = write_view(marks, new_run_dir(spark, "colour_size_shape_view"), by=["colour_index"])
    return read_view(spark, out, marks.schema, by=["colour_index"])


COLOUR_SIZE_SHAPE_VIEW_SQL = f"""
WITH s AS (SELECT summary_id, {q.year_group('year_group')} AS yg, income, attendance, behaviour, exclusions
           FROM {q.SUMMARIES}
           WHERE academic_year = '2024/25' AND {q.present('income')} AND {q.present('attendance')}),
b AS (SELECT min(behaviour) lo, max(behaviour) hi FROM s WHERE {q.present('behaviour')}),
lv AS (SELECT exclusions v, CAST(row_number() OVER (ORDER BY exclusions) - 1 AS INTEGER) rk
       FROM (SELECT DISTINCT exclusions FROM s WHERE exclusions IS NOT NULL))
SELECT summary_id, income, attendance, {q.year_group_index('yg')} AS colour_index,
       sqrt(1 + 35 * {q.unit(q.clean('behaviour'), 'lo', 'hi')}) AS size,
       {q.shape_of_rank('rk')} AS shape
FROM s CROSS JOIN b LEFT JOIN lv ON s.exclusions = lv.v
"""


CHART_FILTERS = ["academic_year", "school_id", "year_group", "fsm_eligible"]


def interactive_trend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attendance-on-income line for every choice of year, school, year group and free meals in a chart.

    The summaries are read once, for the finest groups; all sixteen sets of
    filters are merged from those.
    """
    rows = canonical_summaries(spark, data_dir, [*(c for c in CHART_FILTERS if c != "year_group"), "income", "attendance"])
    points = project_points(rows, "income", "attendance", keep=CHART_FILTERS)
    return trend_cube(kept_view(moments(points, "income", "attendance", CHART_FILTERS), "trend_moments"), CHART_FILTERS)


_FILTERS_SQL = "concat_ws(',', " + ", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in CHART_FILTERS) + ")"

INTERACTIVE_TREND_CUBE_SQL = f"""
WITH p AS (SELECT academic_year, school_id, {q.year_group('year_group')} AS year_group, fsm_eligible, income, attendance
           FROM {q.SUMMARIES} WHERE {q.present('income')} AND {q.present('attendance')})
SELECT {_FILTERS_SQL} AS filters, {", ".join(CHART_FILTERS)}, {q.fit('income', 'attendance')}
FROM p GROUP BY CUBE ({", ".join(CHART_FILTERS)}) HAVING count(*) > 0
"""


def school_attendance_against_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each school's mean attendance beside what the trend of its pupils' year groups gives for their incomes.

    gap is the difference; standard_error is that of a mean of so many points,
    for the limits of a funnel chart.
    """
    rows = canonical_summaries(spark, data_dir, ["school_id", "income", "attendance"])
    values = trend.trend_values(rows, "income", "attendance", by=["year_group"], keep=["school_id"])
    # Counts and sums of squares merge from schools to all, so the points are read once.
    schools = kept_view(values.where("fitted is not null").groupBy("school_id").agg(
        F.count(F.lit(1)).alias("points"), F.avg("attendance").alias("attendance_mean"),
        F.avg("fitted").alias("expected_mean"), F.avg("residual").alias("gap"),
        F.var_pop("residual").alias("spread")), "school_residuals")
    points = schools.select(F.sum("points")).scalar()
    # Residuals of least-squares lines add up to zero, so their overall mean needs no step of its own.
    squares = schools.select(F.sum(F.col("points") * (F.col("spread") + F.col("gap") * F.col("gap")))).scalar()
    deviation = F.when(points > 1, F.sqrt(F.try_divide(squares, points - 1)))
    return schools.select("school_id", "points", "attendance_mean", "expected_mean",
                          (F.col("attendance_mean") - F.col("expected_mean")).alias("gap"),
                          (deviation / F.sqrt("points")).alias("standard_error"))


SCHOOL_ATTENDANCE_AGAINST_EXPECTED_SQL = f"""
WITH v AS (SELECT s.school_id, t.attendance, t.fitted, t.residual FROM ({TREND_ATTENDANCE_INCOME_VIEW_SQL}) t
           JOIN (SELECT DISTINCT summary_id, school_id FROM pupil_summaries) s USING (summary_id)
           WHERE t.fitted IS NOT NULL),
d AS (SELECT CASE WHEN count(*) > 1 THEN stddev_samp(residual) END AS s FROM v)
SELECT school_id, CAST(count(*) AS BIGINT) AS points, avg(attendance) AS attendance_mean, avg(fitted) AS expected_mean,
       avg(attendance) - avg(fitted) AS gap, any_value(d.s) / sqrt(count(*)) AS standard_error
FROM v, d GROUP BY school_id
"""
