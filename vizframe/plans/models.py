"""Model jobs over the yearly summaries and the register: regression, robust and smooth trends, samples, clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vizframe.functions.levels import canonical_year_group
from vizframe.functions.measures import clean_measure, is_present
from vizframe.operators import models
from vizframe.operators.dedup import latest_version
from vizframe.plans import register
from vizframe.plans import sql_parts as q
from vizframe.plans.summaries import canonical_summaries, summaries
from vizframe.sources.io import write_view
from vizframe.sources.workspace import new_run_dir

# Points kept per year group for a scatter that stays legible.
SAMPLE_PER_GROUP = 500

# What a yearly summary measures of a pupil.
MEASURES = ["income", "attendance", "behaviour", "exclusions"]

# The school year whose summaries describe the register year.
CURRENT_YEAR = "2024/25"


def complete_summaries(spark: SparkSession, data_dir: str, columns: Sequence[str] = ()) -> DataFrame:
    """Summaries with all four measures present, and further columns."""
    rows = summaries(spark, data_dir, [*MEASURES, *columns])
    return rows.where(is_present("attendance") & is_present("income") & is_present("behaviour")
                      & F.col("exclusions").isNotNull())


def multi_regression_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model attendance = b0 + b1 income + b2 behaviour + b3 exclusions over all summaries."""
    return models.least_squares(complete_summaries(spark, data_dir), "attendance", ["income", "behaviour", "exclusions"])


def principal_axes_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete summary on the two axes along which its four measures vary most; writes their loadings for labels."""
    rows = complete_summaries(spark, data_dir, ["summary_id"])
    loadings = models.principal_axes(rows, MEASURES)
    labels = [(i, m, v) for i, axis in enumerate(loadings, 1) for m, v in axis.items()]
    write_view(spark.createDataFrame(labels, "axis int, measure string, loading double").coalesce(1),
               f"{new_run_dir(spark, 'principal_axes')}/loadings")
    return models.axis_positions(rows, loadings).select("summary_id", "axis_1", "axis_2")


def robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """An attendance-on-income line that resists outliers such as incomes a thousand times too large."""
    return models.robust_line(summaries(spark, data_dir, ["income", "attendance"]), "income", "attendance")


def smoothed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """A smooth curve of attendance against income per year group (binned Gaussian kernel regression)."""
    rows = canonical_summaries(spark, data_dir, ["income", "attendance"])
    return models.smoothed_curve(rows, "income", "attendance", by=["year_group"])


def sample_points_for_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible random sample of about 500 income-attendance points per year group, with weights."""
    rows = canonical_summaries(spark, data_dir, ["income", "attendance"])
    pts = rows.where(is_present("income") & is_present("attendance"))
    return models.sample_per_group(pts, ["year_group"], SAMPLE_PER_GROUP, key="summary_id").select(
        "summary_id", "year_group", "income", "attendance", "weight")


def latest_summary_per_pupil(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Each pupil's summary for their latest academic year (latest submitted; ties: greatest summary_id)."""
    rows = summaries(spark, data_dir, ["pupil_id", "academic_year", "submitted_at", *columns])
    return latest_version(rows, ["pupil_id"], [F.col("academic_year").desc(), F.col("submitted_at").desc(),
                                               F.col("summary_id").desc()])


def kmeans_pupil_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pupils grouped into four clusters by attendance, behaviour and income, for colouring a scatter."""
    latest = latest_summary_per_pupil(spark, data_dir, ["attendance", "behaviour", "income"])
    rows = latest.select("pupil_id", "academic_year", *[clean_measure(c).alias(c)
                                                        for c in ["attendance", "behaviour", "income"]])
    return models.kmeans_clusters(rows, ["attendance", "behaviour", "income"], k=4).select(
        "pupil_id", "academic_year", "attendance", "behaviour", "income", "cluster")


def persistent_absence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of a logistic model predicting persistent absence from income, behaviour, exclusions and year group.

    Labels come from the register (rate below 0.9); features from each
    pupil's 2024/25 summary.  A fifth of pupils, picked by a hash of
    pupil_id, is held out to measure the model.
    """
    rates = register.pupil_rates(register.marks(spark, data_dir)).where(F.col("rate").isNotNull()).select(
        "pupil_id", F.col("persistent").cast("int").alias("persistent"))
    rows = summaries(spark, data_dir, ["pupil_id", "academic_year", "submitted_at", "income", "behaviour",
                                       "exclusions", "year_group"]).where(F.col("academic_year") == CURRENT_YEAR)
    latest = latest_version(rows, ["pupil_id"], [F.col("submitted_at").desc(), F.col("summary_id").desc()])
    features = latest.select("pupil_id", clean_measure("income").alias("income"),
                             clean_measure("behaviour").alias("behaviour"),
                             F.col("exclusions").cast("double").alias("exclusions"),
                             F.coalesce(canonical_year_group("year_group"), F.lit("unknown")).alias("year_group"))
    data = features.join(rates, "pupil_id")
    scored = models.logistic_scores(data, "persistent", ["income", "behaviour", "exclusions"], ["year_group"],
                                    key="pupil_id")
    return scored.select("pupil_id", "split", "persistent", "probability", "prediction")


MULTI_REGRESSION_ATTENDANCE_SQL = f"""
WITH r AS (SELECT attendance y, income x1, behaviour x2, CAST(exclusions AS DOUBLE) x3 FROM {q.SUMMARIES}
           WHERE {q.present('attendance')} AND {q.present('income')} AND {q.present('behaviour')}
             AND exclusions IS NOT NULL),
m AS (SELECT count(*) n, avg(y) my, avg(x1) m1, avg(x2) m2, avg(x3) m3,
             covar_pop(x1, x1) a11, covar_pop(x1, x2) a12, covar_pop(x1, x3) a13, covar_pop(x2, x2) a22,
             covar_pop(x2, x3) a23, covar_pop(x3, x3) a33, covar_pop(x1, y) b1, covar_pop(x2, y) b2,
             covar_pop(x3, y) b3 FROM r),
d AS (SELECT *, a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13) + a13 * (a12 * a23 - a22 * a13) det,
             b1 * (a22 * a33 - a23 * a23) - a12 * (b2 * a33 - a23 * b3) + a13 * (b2 * a23 - a22 * b3) d1,
             a11 * (b2 * a33 - a23 * b3) - b1 * (a12 * a33 - a23 * a13) + a13 * (a12 * b3 - b2 * a13) d2,
             a11 * (a22 * b3 - b2 * a23) - a12 * (a12 * b3 - b2 * a13) + b1 * (a12 * a23 - a22 * a13) d3 FROM m),
s AS (SELECT n, CASE WHEN n > 3 AND a11 > 0 AND a22 > 0 AND a33 > 0 AND det / (a11 * a22 * a33) > 1e-9
                     THEN true ELSE false END ok, my, m1, m2, m3, d1 / det c1, d2 / det c2, d3 / det c3 FROM d)
SELECT 'intercept' AS term, CASE WHEN ok THEN my - c1 * m1 - c2 * m2 - c3 * m3 END AS coefficient,
       CAST(n AS BIGINT) AS n FROM s
UNION ALL SELECT 'income', CASE WHEN ok THEN c1 END, CAST(n AS BIGINT) FROM s
UNION ALL SELECT 'behaviour', CASE WHEN ok THEN c2 END, CAST(n AS BIGINT) FROM s
UNION ALL SELECT 'exclusions', CASE WHEN ok THEN c3 END, CAST(n AS BIGINT) FROM s
"""
