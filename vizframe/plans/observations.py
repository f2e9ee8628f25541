"""The plot-ready observations table (one row per pupil) and the jobs that read it.

Observations join five per-pupil tables on pupil_id: the current pupil
record, register attendance rate, 2024 household income, net behaviour points
and upheld exclusions.  Each side is first reduced to one row per pupil, so
every join is one-to-one on a key without skew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vizframe.operators.compare import compare_groups
from vizframe.operators.ranking import with_position
from vizframe.plans import records, register
from vizframe.sources.io import kept_view, read_table, read_view, write_view
from vizframe.sources.store import TableStore
from vizframe.sources.workspace import new_run_dir

MEASURE_COLUMNS = ["income", "attendance", "behaviour", "exclusions"]

# Tax year whose household income describes the 2024/25 school year.
INCOME_TAX_YEAR = 2024


def pupil_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.pupil_rates(register.marks(spark, data_dir))


def current_pupils(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.current_pupil_records(read_table(spark, data_dir, "pupils"))


# The raw tables that observations are built from.
SOURCES = ["pupils", "attendance_marks", "income_reports", "behaviour_events", "exclusions"]


def observations_from(raw: Mapping[str, DataFrame]) -> DataFrame:
    """id, income, attendance, behaviour, year_group, exclusions for every pupil in the raw pupil records."""
    pupils = records.current_pupil_records(raw["pupils"]).select("pupil_id", "year_group")
    rates = register.pupil_rates(register.counted_marks(raw["attendance_marks"])).select(
        "pupil_id", F.col("rate").alias("attendance"))
    income = (records.latest_income(raw["income_reports"])
              .where(F.col("tax_year") == INCOME_TAX_YEAR).select("pupil_id", F.col("amount").alias("income")))
    behaviour = records.behaviour_scores(raw["behaviour_events"]).select("pupil_id", "net_points")
    excl = records.exclusion_counts(records.current_exclusion_records(raw["exclusions"]))
    excl = excl.select("pupil_id", (F.col("suspensions") + F.col("permanents")).alias("upheld"))
    joined = (pupils.join(rates, "pupil_id", "left").join(income, "pupil_id", "left")
              .join(behaviour, "pupil_id", "left").join(excl, "pupil_id", "left"))
    return joined.select(
        F.col("pupil_id").alias("id"), "income", "attendance",
        F.coalesce(F.col("net_points"), F.lit(0)).cast("double").alias("behaviour"),
        "year_group", F.coalesce(F.col("upheld"), F.lit(0)).cast("bigint").alias("exclusions"))


def build_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations_from({name: read_table(spark, data_dir, name) for name in SOURCES})


def rebuild_observations(store: TableStore, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Build the stored table `observations` from the raw tables; it replaces the previous one as a whole."""
    store.publish({"observations": observations_from(raw)})
    return store.read("observations")


def build_pupil_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the observations table from the raw records and store it."""
    store = TableStore(spark, new_run_dir(spark, "observations"))
    return rebuild_observations(store, {name: read_table(spark, data_dir, name) for name in SOURCES})


def touched_pupils(raw: Mapping[str, DataFrame], batch: Mapping[str, DataFrame]) -> DataFrame:
    """pupil_id of everyone whose observation a batch may change.

    An exclusion can move to another pupil, so everyone that any version of a
    touched exclusion names counts.
    """
    named = [df.select("pupil_id") for df in batch.values()]
    if "exclusions" in batch:
        named.append(raw["exclusions"].join(batch["exclusions"].select("exclusion_id"), "exclusion_id", "left_semi")
                     .select("pupil_id"))
    every = named[0]
    for pupils in named[1:]:
        every = every.unionByName(pupils)
    return every.distinct()


def update_observations(store: TableStore, raw: Mapping[str, DataFrame], batch: Mapping[str, DataFrame]) -> DataFrame:
    """Apply newly arrived rows to the stored observations; returns what changed.

    raw holds all rows that have arrived, those of the batch included.  Only
    the pupils that the batch names are computed again; the stored table then
    equals a full rebuild.  The result, also stored as `observation_changes`,
    has a row per pupil that is new (change 'added') or has another value in
    any column ('changed').  Applying a batch again changes nothing.
    """
    touched = kept_view(touched_pupils(raw, batch), "touched_pupils")
    own = {name: raw[name].join(touched, "pupil_id", "left_semi") for name in SOURCES}
    # All versions of an exclusion are needed to tell which one is current.
    own["exclusions"] = raw["exclusions"].join(own["exclusions"].select("exclusion_id"), "exclusion_id", "left_semi")
    fresh = kept_view(observations_from(own).join(touched.withColumnRenamed("pupil_id", "id"), "id", "left_semi"),
                      "touched_observations")
    before = store.read("observations")
    values = [c for c in fresh.columns if c != "id"]
    old = before.select("id", F.struct(*values).alias("old"))
    compared = fresh.join(old, "id", "left")
    changes = compared.where(~F.struct(*values).eqNullSafe(F.col("old"))).select(
        "id", F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"), *values)
    untouched = before.join(fresh.select("id"), "id", "left_anti")
    store.publish({"observations": untouched.unionByName(fresh), "observation_changes": changes})
    return store.read("observation_changes")


def column_profile(obs: DataFrame, columns: list[str]) -> DataFrame:
    """column, present, missing, min, max, mean for each column, from one pass over the table."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__present"), F.count(F.lit(1)).alias(f"{c}__rows"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"), F.avg(v).alias(f"{c}__mean")]
    one = obs.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__present").alias("present"),
                 (F.col(f"{c}__rows") - F.col(f"{c}__present")).alias("missing"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"), F.col(f"{c}__mean").alias("mean"))
        for c in columns])
    return one.select(F.inline(rows))


def observation_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and missing counts, min, max and mean of each observation measure."""
    return column_profile(build_observations(spark, data_dir), MEASURE_COLUMNS)


def income_decile_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pupils, income range and mean attendance in each tenth of household income.

    Deciles follow exact positions in the order of (income, id); positions come
    from a range-partitioned distributed rank, never a single-task window.
    """
    obs = build_observations(spark, data_dir).where(
        F.col("income").isNotNull() & F.col("attendance").isNotNull()).select("id", "income", "attendance")
    ranked = with_position(obs, [F.col("income"), F.col("id")])
    # Positions run 1..n, so the largest is the row count; it is read from the
    # already numbered rows instead of building the observations a second time.
    n = ranked.select(F.max("position")).scalar()
    decile = (F.floor(F.lit(10) * (F.col("position") - 1) / n) + 1).cast("int")
    return ranked.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("pupils"), F.min("income").alias("min_income"),
        F.max("income").alias("max_income"), F.avg("attendance").alias("mean_attendance"))


def rated_pupils(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pupils with a rate and a current record: rate, persistent, sen_status, fsm_eligible, year_group, gender."""
    rates = pupil_rates(spark, data_dir).where(F.col("rate").isNotNull()).select("pupil_id", "rate", "persistent")
    attrs = current_pupils(spark, data_dir).select("pupil_id", "sen_status", "fsm_eligible", "year_group", "gender")
    return rates.join(attrs, "pupil_id")


def _rate_by(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    return rated_pupils(spark, data_dir).groupBy(group).agg(
        F.count(F.lit(1)).alias("pupils"), F.avg("rate").alias("mean_rate"),
        F.avg(F.col("persistent").cast("double")).alias("persistent_share"))


def attendance_by_sen_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pupils, mean attendance rate and persistent-absence share per special educational needs status."""
    return _rate_by(spark, data_dir, "sen_status")


def attendance_by_fsm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pupils, mean attendance rate and persistent-absence share by free-meal eligibility."""
    return _rate_by(spark, data_dir, "fsm_eligible")


def attendance_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pupils, mean attendance rate and persistent-absence share per recorded gender code (NULL is a group)."""
    return _rate_by(spark, data_dir, "gender")


def behaviour_balance_by_year_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Praise against incident events per pupil in each year group, for a diverging bar chart.

    The year group is that of the pupil's current record; every current pupil
    counts, those without behaviour events as zero.  Events are counted once
    however often they were resent, and each side is one row per pupil before
    the join.
    """
    pupils = current_pupils(spark, data_dir).select("pupil_id", "year_group")
    scores = records.behaviour_scores(read_table(spark, data_dir, "behaviour_events")).select(
        "pupil_id", "praise", "incidents")
    per = pupils.join(scores, "pupil_id", "left").groupBy("year_group").agg(
        F.count(F.lit(1)).alias("pupils"),
        F.coalesce(F.sum("praise"), F.lit(0)).cast("bigint").alias("praise"),
        F.coalesce(F.sum("incidents"), F.lit(0)).cast("bigint").alias("incidents"))
    return per.select("year_group", "pupils", "praise", "incidents",
                      (F.col("praise") / F.col("pupils")).alias("praise_per_pupil"),
                      (F.col("incidents") / F.col("pupils")).alias("incidents_per_pupil"),
                      ((F.col("praise") - F.col("incidents")) / F.col("pupils")).alias("balance"))


def persistent_absence_by_year_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of pupils persistently absent (below 90% attendance) per year group."""
    per = rated_pupils(spark, data_dir).groupBy("year_group").agg(
        F.count(F.lit(1)).alias("pupils"),
        F.sum(F.col("persistent").cast("long")).cast("bigint").alias("persistent"))
    return per.withColumn("share", F.col("persistent") / F.col("pupils"))


def attendance_behaviour_groups(obs: DataFrame) -> DataFrame:
    """Attendance against behaviour of observations, per year group and exclusion count."""
    rated = obs.where(F.col("attendance").isNotNull())
    return compare_groups(rated, "behaviour", "attendance", by=["year_group", "exclusions"])


def attendance_behaviour_group_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance against behaviour per year group and exclusion count from built observations; written by year group."""
    view = attendance_behaviour_groups(build_observations(spark, data_dir))
    out = write_view(view, new_run_dir(spark, "attendance_behaviour_groups"), by=["year_group"])
    return read_view(spark, out, view.schema, by=["year_group"])


# Reference SQL (DuckDB).

OBSERVATIONS_SQL = f"""
SELECT p.pupil_id AS id, i.amount AS income, r.rate AS attendance,
       CAST(coalesce(b.net_points, 0) AS DOUBLE) AS behaviour, p.year_group,
       CAST(coalesce(e.suspensions + e.permanents, 0) AS BIGINT) AS exclusions
FROM ({records.CURRENT_PUPILS_SQL}) p
LEFT JOIN ({register.PUPIL_ATTENDANCE_RATES_SQL}) r USING (pupil_id)
LEFT JOIN ({records.PUPIL_LATEST_INCOME_SQL}) i ON i.pupil_id = p.pupil_id AND i.tax_year = 2024
LEFT JOIN ({records.PUPIL_BEHAVIOUR_SCORES_SQL}) b ON b.pupil_id = p.pupil_id
LEFT JOIN ({records.PUPIL_EXCLUSION_COUNTS_SQL}) e ON e.pupil_id = p.pupil_id
"""

BUILD_PUPIL_OBSERVATIONS_SQL = OBSERVATIONS_SQL

OBSERVATION_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST(count({c}) AS BIGINT) present, CAST(count(*) - count({c}) AS BIGINT) missing, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, avg({c}) AS mean FROM ({OBSERVATIONS_SQL})"
    for c in MEASURE_COLUMNS)

INCOME_DECILE_ATTENDANCE_SQL = f"""
SELECT CAST(floor(10 * (k - 1) / n) + 1 AS INTEGER) AS decile, CAST(count(*) AS BIGINT) pupils,
       min(income) min_income, max(income) max_income, avg(attendance) mean_attendance
FROM (SELECT *, row_number() OVER (ORDER BY income, id) k, count(*) OVER () n FROM ({OBSERVATIONS_SQL})
      WHERE income IS NOT NULL AND attendance IS NOT NULL)
GROUP BY 1
"""

_RATED = f"""(SELECT r.pupil_id, r.rate, r.persistent, p.sen_status, p.fsm_eligible, p.year_group, p.gender
  FROM ({register.PUPIL_ATTENDANCE_RATES_SQL}) r JOIN ({records.CURRENT_PUPILS_SQL}) p USING (pupil_id)
  WHERE r.rate IS NOT NULL)"""

ATTENDANCE_BY_SEN_STATUS_SQL = f"""
SELECT sen_status, CAST(count(*) AS BIGINT) pupils, avg(rate) mean_rate, avg(CAST(persistent AS DOUBLE)) persistent_share
FROM {_RATED} GROUP BY sen_status
"""

ATTENDANCE_BY_FSM_SQL = f"""
SELECT fsm_eligible, CAST(count(*) AS BIGINT) pupils, avg(rate) mean_rate, avg(CAST(persistent AS DOUBLE)) persistent_share
FROM {_RATED} GROUP BY fsm_eligible
"""

ATTENDANCE_BY_GENDER_SQL = f"""
SELECT gender, CAST(count(*) AS BIGINT) pupils, avg(rate) mean_rate, avg(CAST(persistent AS DOUBLE)) persistent_share
FROM {_RATED} GROUP BY gender
"""

BEHAVIOUR_BALANCE_BY_YEAR_GROUP_SQL = f"""
SELECT year_group, CAST(pupils AS BIGINT) pupils, CAST(praise AS BIGINT) praise, CAST(incidents AS BIGINT) incidents,
       praise / pupils AS praise_per_pupil, incidents / pupils AS incidents_per_pupil,
       (praise - incidents) / pupils AS balance
FROM (SELECT p.year_group, count(*) AS pupils, coalesce(sum(b.praise), 0) AS praise,
             coalesce(sum(b.incidents), 0) AS incidents
      FROM ({records.CURRENT_PUPILS_SQL}) p LEFT JOIN ({records.PUPIL_BEHAVIOUR_SCORES_SQL}) b USING (pupil_id)
      GROUP BY p.year_group)
"""

PERSISTENT_ABSENCE_BY_YEAR_GROUP_SQL = f"""
SELECT year_group, CAST(count(*) AS BIGINT) pupils, CAST(count(*) FILTER (WHERE persistent) AS BIGINT) persistent,
       count(*) FILTER (WHERE persistent) / count(*) AS share
FROM {_RATED} GROUP BY year_group
"""

ATTENDANCE_BEHAVIOUR_GROUP_VIEW_SQL = f"""
SELECT year_group, exclusions, CAST(count(*) AS BIGINT) AS n, avg(behaviour) AS x_mean, avg(attendance) AS y_mean,
  CASE WHEN count(*) > 1 THEN stddev_samp(behaviour) END AS x_sd,
  CASE WHEN count(*) > 1 THEN stddev_samp(attendance) END AS y_sd,
  CASE WHEN count(*) > 1 AND var_samp(behaviour) > 0 AND var_samp(attendance) > 0
       THEN covar_samp(behaviour, attendance) / sqrt(var_samp(behaviour) * var_samp(attendance)) END AS r
FROM ({OBSERVATIONS_SQL}) WHERE attendance IS NOT NULL GROUP BY year_group, exclusions
"""
