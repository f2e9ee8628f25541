"""Jobs over schools' termly CSV returns: ingest, quarantine, upload history, gaps and reconciliation.

Per school and term the upload received last counts (ties: greater
upload_id).  Uploads are few next to lines, so the counted uploads are picked
from a one-row-per-upload table and the lines are filtered by a join on
upload_id that adaptive execution broadcasts once that table's measured size
is small.  Parsing is column expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vizframe.functions.calendar import TERMS, term_of
from vizframe.functions.measures import count_if
from vizframe.operators.dedup import latest_version
from vizframe.plans import register
from vizframe.sources import returns_csv as csv
from vizframe.sources.io import read_table, read_view, write_view
from vizframe.sources.workspace import new_run_dir

INGESTED_COLUMNS = ["school_id", "term", "upload_id", "line_no", "pupil_id", "year_group", "attendance",
                    "behaviour", "exclusions", "income"]


def uploads(lines: DataFrame) -> DataFrame:
    """One row per upload: upload_id, school_id, term, received_at, counted."""
    ups = lines.groupBy("upload_id", "school_id", "term").agg(F.max("received_at").alias("received_at"))
    latest = latest_version(ups, ["school_id", "term"], [F.col("received_at").desc(), F.col("upload_id").desc()])
    flag = latest.select("upload_id", F.lit(True).alias("counted"))
    return ups.join(flag, "upload_id", "left").select(
        "upload_id", "school_id", "term", "received_at", F.coalesce(F.col("counted"), F.lit(False)).alias("counted"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every data line (after the header, not skipped) with its typed fields and reject reason."""
    cleaned = csv.clean_line("line")
    data = lines.where(F.col("line_no") > 1).withColumn("_clean", cleaned).where(~csv.is_skipped(F.col("_clean")))
    parsed = data.select("upload_id", "school_id", "term", "line_no", "line",
                         csv.parse_line(F.col("_clean")).alias("_parsed"))
    return parsed.select("upload_id", "school_id", "term", "line_no", "line", "_parsed.*")


def counted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "return_lines")
    counted = uploads(lines).where("counted").select("upload_id")
    return parsed_lines(lines.join(counted, "upload_id", "left_semi"))


def ingested_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed per-pupil rows of the counted uploads; a pupil repeated within an upload keeps its last line."""
    valid = counted_lines(spark, data_dir).where(F.col("reason").isNull())
    last = latest_version(valid, ["upload_id", "pupil_id"], [F.col("line_no").desc()])
    return last.select(*INGESTED_COLUMNS)


def ingest_school_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the counted CSV returns into typed rows, quarantine rejected lines and write both.

    The table is written partitioned by term with a whole-folder overwrite,
    so rerunning after a stop gives the same table.
    """
    run = new_run_dir(spark, "school_returns")
    write_view(rejected_lines(spark, data_dir), f"{run}/quarantine")
    rows = ingested_returns(spark, data_dir)
    out = write_view(rows, f"{run}/returns", by=["term"])
    return read_view(spark, out, rows.schema, by=["term"])


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected data lines of counted uploads with the reason and the original line."""
    bad = counted_lines(spark, data_dir).where(F.col("reason").isNotNull())
    return bad.select("upload_id", "line_no", "school_id", "term", "reason", "line")


def quarantine_return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected data line of the counted uploads, with why it failed."""
    return rejected_lines(spark, data_dir)


def returns_upload_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload with whether it counts and how many data lines were accepted or rejected."""
    lines = read_table(spark, data_dir, "return_lines")
    per = parsed_lines(lines).groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("data_lines"), count_if(F.col("reason").isNull()).alias("accepted"))
    out = uploads(lines).join(per, "upload_id", "left")
    data_lines = F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint")
    accepted = F.coalesce(F.col("accepted"), F.lit(0)).cast("bigint")
    return out.select("upload_id", "school_id", "term", "received_at", "counted", data_lines.alias("data_lines"),
                      accepted.alias("accepted"), (data_lines - accepted).alias("rejected"))


def missing_school_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each school and term with no uploaded return (a header-only upload counts as uploaded)."""
    schools = read_table(spark, data_dir, "schools").select("school_id")
    expected = schools.select("school_id", F.explode(F.array(*[F.lit(t) for t in TERMS])).alias("term"))
    uploaded = read_table(spark, data_dir, "return_lines").select("school_id", "term").distinct()
    return expected.join(uploaded, ["school_id", "term"], "left_anti")


def reconcile_returns_with_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported attendance beside attendance computed from the register for the same pupil and term."""
    reported = ingested_returns(spark, data_dir).select("school_id", "term", "pupil_id",
                                                        F.col("attendance").alias("reported"))
    per = register.marks(spark, data_dir).groupBy("pupil_id", term_of("session_date").alias("term")).agg(
        *register.session_counts()[:2])
    computed = per.select("pupil_id", "term",
                          F.when(F.col("possible") > 0, F.lit(100.0) * F.col("present") / F.col("possible"))
                          .alias("computed"))
    out = reported.join(computed, ["pupil_id", "term"], "left")
    return out.select("school_id", "term", "pupil_id", "reported", "computed",
                      (F.col("reported") - F.col("computed")).alias("difference"))


# Reference SQL (DuckDB).

_UPLOADS = """
SELECT upload_id, school_id, term, received_at,
       row_number() OVER (PARTITION BY school_id, term ORDER BY received_at DESC, upload_id DESC) = 1 AS counted
FROM (SELECT upload_id, school_id, term, max(received_at) received_at FROM return_lines GROUP BY ALL)
"""

_NUM = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_INT = r"^[-+]?[0-9]+$"


def _field(i: int) -> str:
    raw = f"f[{i}]"
    return f"(CASE WHEN regexp_matches({raw}, '^\".*\"$') THEN replace({raw}[2:-2], '\"\"', '\"') ELSE {raw} END)"


def _num(i: int) -> str:
    return f"(CASE WHEN regexp_matches(trim({_field(i)}), '{_NUM}') THEN TRY_CAST(trim({_field(i)}) AS DOUBLE) END)"


def _int(i: int) -> str:
    return f"(CASE WHEN regexp_matches(trim({_field(i)}), '{_INT}') THEN TRY_CAST(trim({_field(i)}) AS BIGINT) END)"


_PARSED = f"""
SELECT *, CASE WHEN len(f) <> 6 THEN 'field_count' WHEN pid IS NULL THEN 'bad_pupil_id'
               WHEN NOT coalesce(att BETWEEN 0 AND 100 AND beh = floor(beh) AND exc >= 0
                                 AND (inc_text = '' OR inc >= 0), false) THEN 'bad_value' END AS reason
FROM (
  SELECT *, {_int(1)} pid, nullif(trim({_field(2)}), '') yg, {_num(3)} att, {_num(4)} beh, {_int(5)} exc,
         trim({_field(6)}) inc_text, {_num(6)} inc
  FROM (
    SELECT *, regexp_extract_all(',' || c, ',("(?:[^"]|"")*"|[^,]*)', 1) f FROM (
      SELECT *, regexp_replace(regexp_replace(line, '^\ufeff', ''), '[\r ]+$', '') c FROM return_lines
      WHERE line_no > 1)
    WHERE NOT regexp_matches(c, '^,*$')))
"""

_COUNTED_PARSED = f"""
SELECT p.* FROM ({_PARSED}) p JOIN ({_UPLOADS}) u ON p.upload_id = u.upload_id AND u.counted
"""

_INGESTED = f"""
SELECT school_id, term, upload_id, line_no, pid AS pupil_id, yg AS year_group, att AS attendance,
       CAST(beh AS BIGINT) AS behaviour, exc AS exclusions, inc AS income FROM (
  SELECT *, row_number() OVER (PARTITION BY upload_id, pid ORDER BY line_no DESC) rn
  FROM ({_COUNTED_PARSED}) WHERE reason IS NULL) WHERE rn = 1
"""

INGEST_SCHOOL_RETURNS_SQL = _INGESTED

QUARANTINE_RETURN_LINES_SQL = f"""
SELECT upload_id, line_no, school_id, term, reason, line FROM ({_COUNTED_PARSED}) WHERE reason IS NOT NULL
"""

RETURNS_UPLOAD_HISTORY_SQL = f"""
SELECT u.upload_id, u.school_id, u.term, u.received_at, u.counted,
       CAST(coalesce(p.data_lines, 0) AS BIGINT) data_lines, CAST(coalesce(p.accepted, 0) AS BIGINT) accepted,
       CAST(coalesce(p.data_lines, 0) - coalesce(p.accepted, 0) AS BIGINT) rejected
FROM ({_UPLOADS}) u LEFT JOIN (
  SELECT upload_id, count(*) data_lines, count(*) FILTER (WHERE reason IS NULL) accepted FROM ({_PARSED}) GROUP BY 1
) p USING (upload_id)
"""

MISSING_SCHOOL_RETURNS_SQL = """
SELECT s.school_id, t.term FROM schools s, (VALUES ('2024-autumn'), ('2025-spring'), ('2025-summer')) t(term)
WHERE NOT EXISTS (SELECT 1 FROM return_lines r WHERE r.school_id = s.school_id AND r.term = t.term)
"""

RECONCILE_RETURNS_WITH_REGISTERS_SQL = f"""
SELECT i.school_id, i.term, i.pupil_id, i.attendance AS reported, c.computed, i.attendance - c.computed AS difference
FROM ({_INGESTED}) i LEFT JOIN (
  SELECT pupil_id, term, CASE WHEN possible > 0 THEN 100.0 * present / possible END AS computed FROM (
    SELECT pupil_id, CASE WHEN session_date < DATE '2025-01-01' THEN '2024-autumn'
                          WHEN session_date < DATE '2025-05-01' THEN '2025-spring' ELSE '2025-summer' END term,
           count(*) FILTER (WHERE mark_code IN ('P','L','A','U')) possible,
           count(*) FILTER (WHERE mark_code IN ('P','L')) present
    FROM ({register.COUNTED_MARKS_SQL}) GROUP BY ALL)
) c ON c.pupil_id = i.pupil_id AND c.term = i.term
"""
