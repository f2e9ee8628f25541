"""Jobs over record histories: pupils, exclusions, income reports, behaviour events and schools.

A record history has a few versions per entity (one pupil, one exclusion), so
merging versions uses a window per entity key: one shuffle by that key with
small groups whatever the table size.  Counts per school or category merge
partially on each executor before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vizframe.functions.levels import canonical_phase, canonical_year_group
from vizframe.functions.measures import count_if, is_present, ratio
from vizframe.operators.dedup import drop_copies, latest_version, upsert_latest
from vizframe.plans import sql_parts as q
from vizframe.sources.io import read_table
from vizframe.sources.store import TableStore
from vizframe.sources.workspace import new_run_dir

PUPIL_COLUMNS = ["pupil_id", "school_id", "year_group", "date_of_birth", "gender", "sen_status", "fsm_eligible",
                 "enrolled_on", "left_on", "updated_at"]

def pupil_version_order() -> list[Column]:
    """Newest version first; ties broken by greater school_id, then later enrolment, then the remaining fields."""
    return [F.col("updated_at").desc(), F.col("school_id").desc(), F.col("enrolled_on").desc(),
            F.col("year_group").asc_nulls_last(), F.col("date_of_birth").asc(),
            F.col("gender").asc_nulls_last(), F.col("sen_status").asc_nulls_last(),
            F.col("fsm_eligible").asc_nulls_last(), F.col("left_on").asc_nulls_last()]


def with_pupil_status(versions: DataFrame) -> DataFrame:
    """Pupil records with a canonical year group, and on_roll for those who have not left."""
    return versions.select(
        "pupil_id", "school_id", canonical_year_group("year_group").alias("year_group"), "date_of_birth", "gender",
        "sen_status", "fsm_eligible", "enrolled_on", "left_on", "updated_at",
        F.col("left_on").isNull().alias("on_roll"))


def current_pupil_records(versions: DataFrame) -> DataFrame:
    """One current record per pupil with canonical year group and on_roll.

    Versions are hash-partitioned by pupil_id first, so dropping repeated rows
    and picking the newest version share that one shuffle.
    """
    by_pupil = versions.select(*PUPIL_COLUMNS).repartition("pupil_id")
    return with_pupil_status(latest_version(drop_copies(by_pupil), ["pupil_id"], pupil_version_order()))


def upsert_pupils(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw pupil versions into a table of raw versions kept one per pupil."""
    return upsert_latest(current.select(*PUPIL_COLUMNS), drop_copies(batch, PUPIL_COLUMNS), ["pupil_id"],
                         pupil_version_order())


def update_current_pupils(store: TableStore, batch: DataFrame) -> DataFrame:
    """Merge a batch of record versions into the stored pupil records and return the current ones.

    The store keeps the newest version of each pupil as it arrived, in the
    table `pupils`, so batches can come in any order and more than once.
    """
    current = store.read("pupils") if "pupils" in store.version().tables else batch.limit(0)
    store.publish({"pupils": upsert_pupils(current, batch)})
    return with_pupil_status(store.read("pupils"))


def current_pupils(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pupil record versions into one current record per pupil and store the current table."""
    store = TableStore(spark, new_run_dir(spark, "current_pupils"))
    return update_current_pupils(store, read_table(spark, data_dir, "pupils"))


def pupil_school_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of school between consecutive versions of a pupil's record."""
    from pyspark.sql import Window

    versions = drop_copies(read_table(spark, data_dir, "pupils"), PUPIL_COLUMNS).select(
        "pupil_id", "school_id", "updated_at")
    w = Window.partitionBy("pupil_id").orderBy("updated_at", "school_id")
    moves = versions.withColumn("from_school", F.lag("school_id").over(w))
    return moves.where(F.col("from_school") != F.col("school_id")).select(
        "pupil_id", "from_school", F.col("school_id").alias("to_school"), F.col("updated_at").alias("moved_at"))


def normal_status(c: str = "status") -> Column:
    return F.lower(F.trim(F.col(c)))


def normal_kind(c: str = "kind") -> Column:
    """'permanent' when the trimmed, lower-cased kind starts with 'perm', else 'suspension'."""
    return F.when(F.lower(F.trim(F.col(c))).startswith("perm"), F.lit("permanent")).otherwise(F.lit("suspension"))


def exclusion_order() -> list[Column]:
    """Newest row first; ties broken by the first normalised status, then the remaining fields."""
    return [F.col("updated_at").desc(), F.col("status").asc(), F.col("kind").asc(),
            F.col("sessions").asc_nulls_last(), F.col("reason").asc_nulls_last()]


def current_exclusion_records(history: DataFrame) -> DataFrame:
    """One current record per exclusion: latest updated_at, ties by first normalised status."""
    normal = history.withColumn("status", normal_status()).withColumn("kind", normal_kind())
    return latest_version(normal, ["exclusion_id"], exclusion_order()).select(
        "exclusion_id", "pupil_id", "school_id", "start_date", "kind", "sessions", "reason", "status", "updated_at")


def upsert_exclusions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of exclusion rows into the current table, newer updated_at winning."""
    return upsert_latest(current, current_exclusion_records(batch), ["exclusion_id"], exclusion_order())


def update_current_exclusions(store: TableStore, batch: DataFrame) -> DataFrame:
    """Merge a batch of exclusion rows into the stored table `exclusions` and return it; a repeated batch changes nothing."""
    merged = (upsert_exclusions(store.read("exclusions"), batch) if "exclusions" in store.version().tables
              else current_exclusion_records(batch))
    store.publish({"exclusions": merged})
    return store.read("exclusions")


def current_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per exclusion with kind and status normalised, stored as the current table."""
    store = TableStore(spark, new_run_dir(spark, "current_exclusions"))
    return update_current_exclusions(store, read_table(spark, data_dir, "exclusions"))


def current_exclusions_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current exclusions of a folder of raw tables, for jobs that go on from them."""
    return current_exclusion_records(read_table(spark, data_dir, "exclusions"))


def upheld(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_exclusions_of(spark, data_dir).where(F.col("status") == "upheld")


def exclusions_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upheld exclusions, distinct pupils and sessions lost per reason and kind."""
    return upheld(spark, data_dir).groupBy("reason", "kind").agg(
        F.count(F.lit(1)).alias("exclusions"),
        F.countDistinct("pupil_id").alias("pupils"),
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions_lost"),
    )


def exclusion_counts(current: DataFrame) -> DataFrame:
    """pupil_id, suspensions, permanents, sessions_lost over upheld exclusions (all pupils with any exclusion)."""
    up = F.col("status") == "upheld"
    susp = up & (F.col("kind") == "suspension")
    return current.groupBy("pupil_id").agg(
        count_if(susp).alias("suspensions"),
        count_if(up & (F.col("kind") == "permanent")).alias("permanents"),
        F.coalesce(F.sum(F.when(susp, F.col("sessions"))), F.lit(0)).cast("bigint").alias("sessions_lost"),
    )


def pupil_exclusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pupil's upheld suspensions and permanent exclusions and the sessions lost."""
    return exclusion_counts(current_exclusions_of(spark, data_dir))


def exclusion_summary_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each school's exclusions by final status."""
    cur = current_exclusions_of(spark, data_dir)
    up = F.col("status") == "upheld"
    susp = up & (F.col("kind") == "suspension")
    return cur.groupBy("school_id").agg(
        count_if(susp).alias("upheld_suspensions"),
        count_if(up & (F.col("kind") == "permanent")).alias("upheld_permanents"),
        count_if(F.col("status") == "overturned").alias("overturned"),
        F.coalesce(F.sum(F.when(susp, F.col("sessions"))), F.lit(0)).cast("bigint").alias("sessions_lost"),
        F.countDistinct(F.when(up, F.col("pupil_id"))).alias("pupils_excluded"),
    )


def exclusions_by_deprivation_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upheld exclusions per hundred pupils in each deprivation decile of the school's area.

    Pupils are counted by the school of their current record, upheld
    exclusions by the school that excluded.  Both are reduced to one row per
    school before meeting the school-to-decile map, whose size is the number
    of schools.  Schools with no matching area, or an area with no decile,
    form the NULL decile.
    """
    pupils = current_pupil_records(read_table(spark, data_dir, "pupils")).groupBy("school_id").agg(
        F.count(F.lit(1)).alias("pupils"))
    upheld = current_exclusions_of(spark, data_dir).where(F.col("status") == "upheld").groupBy("school_id").agg(
        F.count(F.lit(1)).alias("upheld"))
    per_school = pupils.join(upheld, "school_id", "full").select(
        "school_id", F.coalesce("pupils", F.lit(0)).alias("pupils"), F.coalesce("upheld", F.lit(0)).alias("upheld"))
    areas = read_table(spark, data_dir, "areas").select("area_code", "deprivation_decile")
    deciles = read_table(spark, data_dir, "schools").select("school_id", "area_code").join(
        areas, "area_code", "left").select("school_id", "deprivation_decile")
    per_decile = per_school.join(deciles, "school_id", "left").groupBy("deprivation_decile").agg(
        F.sum("pupils").cast("bigint").alias("pupils"), F.sum("upheld").cast("bigint").alias("upheld_exclusions"))
    return per_decile.select("deprivation_decile", "pupils", "upheld_exclusions",
                             (F.lit(100.0) * ratio("upheld_exclusions", "pupils")).alias("per_hundred"))


def latest_income(reports: DataFrame) -> DataFrame:
    """Per pupil and tax year the latest usable report (finite amount above 0; ties: greater report_id)."""
    usable = reports.where(is_present("amount") & (F.col("amount") > 0))
    latest = latest_version(usable, ["pupil_id", "tax_year"],
                            [F.col("reported_at").desc(), F.col("report_id").desc()])
    return latest.select("pupil_id", "tax_year", "report_id", "amount",
                         F.replace(F.lower(F.trim("source")), F.lit(" "), F.lit("_")).alias("source"))


def pupil_latest_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pupil's latest usable household income report per tax year."""
    return latest_income(read_table(spark, data_dir, "income_reports"))


def behaviour_scores(events: DataFrame) -> DataFrame:
    """Per pupil: events, praise, incidents, positive, negative and net points over distinct events."""
    distinct = drop_copies(events, ["event_id", "pupil_id", "points"])
    p = F.col("points")
    return distinct.groupBy("pupil_id").agg(
        F.count(F.lit(1)).alias("events"),
        count_if(p > 0).alias("praise"),
        count_if(p < 0).alias("incidents"),
        F.coalesce(F.sum(F.when(p > 0, p)), F.lit(0)).cast("bigint").alias("positive_points"),
        F.coalesce(F.sum(F.when(p < 0, p)), F.lit(0)).cast("bigint").alias("negative_points"),
        F.coalesce(F.sum(p), F.lit(0)).cast("bigint").alias("net_points"),
    )


def pupil_behaviour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pupil's behaviour points, praise and incidents over the year."""
    return behaviour_scores(read_table(spark, data_dir, "behaviour_events"))


def behaviour_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour events, points and pupils per normalised category and month."""
    events = drop_copies(read_table(spark, data_dir, "behaviour_events"),
                         ["event_id", "pupil_id", "occurred_at", "category", "points"])
    return events.groupBy(F.lower(F.trim("category")).alias("category"),
                          F.trunc(F.to_date("occurred_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("points").cast("bigint").alias("points"),
        F.countDistinct("pupil_id").alias("pupils"),
    )


def school_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per school with its area's name, region and median income."""
    schools = read_table(spark, data_dir, "schools")
    areas = read_table(spark, data_dir, "areas").select("area_code", "area_name", "region", "median_income")
    joined = schools.join(areas, "area_code", "left")
    return joined.select("school_id", F.trim("school_name").alias("school_name"),
                         canonical_phase("phase").alias("phase"), "area_code", "area_name", "region",
                         "median_income", "capacity")


# Reference SQL (DuckDB).

CURRENT_PUPILS_SQL = f"""
SELECT pupil_id, school_id, {q.year_group('year_group')} AS year_group, date_of_birth, gender, sen_status,
       fsm_eligible, enrolled_on, left_on, updated_at, left_on IS NULL AS on_roll FROM (
  SELECT *, row_number() OVER (PARTITION BY pupil_id ORDER BY updated_at DESC, school_id DESC,
                               enrolled_on DESC, year_group, date_of_birth, gender, sen_status, fsm_eligible,
                               left_on) rn
  FROM (SELECT DISTINCT * FROM pupils)) WHERE rn = 1
"""

PUPIL_SCHOOL_MOVES_SQL = """
SELECT pupil_id, from_school, school_id AS to_school, updated_at AS moved_at FROM (
  SELECT *, lag(school_id) OVER (PARTITION BY pupil_id ORDER BY updated_at, school_id) from_school
  FROM (SELECT DISTINCT pupil_id, school_id, updated_at, year_group, date_of_birth, gender, sen_status,
               fsm_eligible, enrolled_on, left_on FROM pupils))
WHERE from_school <> school_id
"""

_CURRENT_EXCLUSIONS = """
SELECT exclusion_id, pupil_id, school_id, start_date, kind, sessions, reason, status, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY exclusion_id ORDER BY updated_at DESC, status, kind, sessions,
                               reason) rn
  FROM (SELECT * REPLACE (lower(trim(status)) AS status,
                          CASE WHEN starts_with(lower(trim(kind)), 'perm') THEN 'permanent'
                               ELSE 'suspension' END AS kind) FROM exclusions)) WHERE rn = 1
"""

CURRENT_EXCLUSIONS_SQL = _CURRENT_EXCLUSIONS

EXCLUSIONS_BY_REASON_SQL = f"""
SELECT reason, kind, CAST(count(*) AS BIGINT) exclusions, CAST(count(DISTINCT pupil_id) AS BIGINT) pupils,
       CAST(coalesce(sum(sessions), 0) AS BIGINT) sessions_lost
FROM ({_CURRENT_EXCLUSIONS}) WHERE status = 'upheld' GROUP BY reason, kind
"""

PUPIL_EXCLUSION_COUNTS_SQL = f"""
SELECT pupil_id,
  CAST(count(*) FILTER (WHERE status = 'upheld' AND kind = 'suspension') AS BIGINT) suspensions,
  CAST(count(*) FILTER (WHERE status = 'upheld' AND kind = 'permanent') AS BIGINT) permanents,
  CAST(coalesce(sum(sessions) FILTER (WHERE status = 'upheld' AND kind = 'suspension'), 0) AS BIGINT) sessions_lost
FROM ({_CURRENT_EXCLUSIONS}) GROUP BY pupil_id
"""

EXCLUSION_SUMMARY_BY_SCHOOL_SQL = f"""
SELECT school_id,
  CAST(count(*) FILTER (WHERE status = 'upheld' AND kind = 'suspension') AS BIGINT) upheld_suspensions,
  CAST(count(*) FILTER (WHERE status = 'upheld' AND kind = 'permanent') AS BIGINT) upheld_permanents,
  CAST(count(*) FILTER (WHERE status = 'overturned') AS BIGINT) overturned,
  CAST(coalesce(sum(sessions) FILTER (WHERE status = 'upheld' AND kind = 'suspension'), 0) AS BIGINT) sessions_lost,
  CAST(count(DISTINCT pupil_id) FILTER (WHERE status = 'upheld') AS BIGINT) pupils_excluded
FROM ({_CURRENT_EXCLUSIONS}) GROUP BY school_id
"""

EXCLUSIONS_BY_DEPRIVATION_DECILE_SQL = f"""
WITH p AS (SELECT school_id, count(*) AS pupils FROM ({CURRENT_PUPILS_SQL}) GROUP BY school_id),
e AS (SELECT school_id, count(*) AS upheld FROM ({_CURRENT_EXCLUSIONS}) WHERE status = 'upheld' GROUP BY school_id),
s AS (SELECT coalesce(p.school_id, e.school_id) AS school_id, coalesce(pupils, 0) AS pupils,
             coalesce(upheld, 0) AS upheld FROM p FULL JOIN e ON p.school_id = e.school_id),
d AS (SELECT sc.school_id, a.deprivation_decile FROM schools sc LEFT JOIN areas a ON sc.area_code = a.area_code)
SELECT d.deprivation_decile, CAST(sum(pupils) AS BIGINT) AS pupils, CAST(sum(upheld) AS BIGINT) AS upheld_exclusions,
       CASE WHEN sum(pupils) > 0 THEN 100.0 * sum(upheld) / sum(pupils) END AS per_hundred
FROM s LEFT JOIN d USING (school_id) GROUP BY d.deprivation_decile
"""

PUPIL_LATEST_INCOME_SQL = f"""
SELECT pupil_id, tax_year, report_id, amount, replace(lower(trim(source)), ' ', '_') AS source FROM (
  SELECT *, row_number() OVER (PARTITION BY pupil_id, tax_year ORDER BY reported_at DESC, report_id DESC) rn
  FROM income_reports WHERE {q.present('amount')} AND amount > 0) WHERE rn = 1
"""

PUPIL_BEHAVIOUR_SCORES_SQL = """
SELECT pupil_id, CAST(count(*) AS BIGINT) events,
  CAST(count(*) FILTER (WHERE points > 0) AS BIGINT) praise,
  CAST(count(*) FILTER (WHERE points < 0) AS BIGINT) incidents,
  CAST(coalesce(sum(points) FILTER (WHERE points > 0), 0) AS BIGINT) positive_points,
  CAST(coalesce(sum(points) FILTER (WHERE points < 0), 0) AS BIGINT) negative_points,
  CAST(coalesce(sum(points), 0) AS BIGINT) net_points
FROM (SELECT DISTINCT event_id, pupil_id, points FROM behaviour_events) GROUP BY pupil_id
"""

BEHAVIOUR_BY_CATEGORY_MONTH_SQL = """
SELECT lower(trim(category)) AS category, CAST(date_trunc('month', occurred_at) AS DATE) AS month,
  CAST(count(*) AS BIGINT) events, CAST(sum(points) AS BIGINT) points, CAST(count(DISTINCT pupil_id) AS BIGINT) pupils
FROM (SELECT DISTINCT event_id, pupil_id, occurred_at, category, points FROM behaviour_events) GROUP BY ALL
"""

SCHOOL_DIRECTORY_SQL = """
SELECT s.school_id, trim(s.school_name) school_name, lower(trim(s.phase)) phase, s.area_code, a.area_name,
       a.region, a.median_income, s.capacity
FROM schools s LEFT JOIN areas a ON s.area_code = a.area_code
"""
