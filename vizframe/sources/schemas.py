"""Fixed schemas of the raw school tables as they arrive."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


AREAS = _schema(
    ("area_code", StringType()), ("area_name", StringType()), ("region", StringType()),
    ("median_income", DoubleType()), ("deprivation_decile", IntegerType()),
)
SCHOOLS = _schema(
    ("school_id", LongType()), ("school_name", StringType()), ("area_code", StringType()),
    ("phase", StringType()), ("capacity", IntegerType()), ("opened_on", DateType()), ("closed_on", DateType()),
)
PUPILS = _schema(
    ("pupil_id", LongType()), ("school_id", LongType()), ("year_group", StringType()),
    ("date_of_birth", DateType()), ("gender", StringType()), ("sen_status", StringType()),
    ("fsm_eligible", BooleanType()), ("enrolled_on", DateType()), ("left_on", DateType()),
    ("updated_at", TimestampNTZType()),
)
ATTENDANCE_MARKS = _schema(
    ("pupil_id", LongType()), ("school_id", LongType()), ("session_date", DateType()),
    ("session", StringType()), ("mark_code", StringType()), ("recorded_at", TimestampNTZType()),
)
BEHAVIOUR_EVENTS = _schema(
    ("event_id", LongType()), ("pupil_id", LongType()), ("school_id", LongType()),
    ("occurred_at", TimestampNTZType()), ("category", StringType()), ("points", IntegerType()),
    ("note", StringType()), ("recorded_at", TimestampNTZType()),
)
EXCLUSIONS = _schema(
    ("exclusion_id", LongType()), ("pupil_id", LongType()), ("school_id", LongType()),
    ("start_date", DateType()), ("kind", StringType()), ("sessions", IntegerType()),
    ("reason", StringType()), ("status", StringType()), ("updated_at", TimestampNTZType()),
)
INCOME_REPORTS = _schema(
    ("report_id", LongType()), ("pupil_id", LongType()), ("tax_year", IntegerType()),
    ("amount", DoubleType()), ("source", StringType()), ("reported_at", TimestampNTZType()),
)
PUPIL_SUMMARIES = _schema(
    ("summary_id", LongType()), ("pupil_id", LongType()), ("school_id", LongType()),
    ("academic_year", StringType()), ("year_group", StringType()), ("income", DoubleType()),
    ("attendance", DoubleType()), ("behaviour", DoubleType()), ("exclusions", LongType()),
    ("fsm_eligible", BooleanType()), ("submitted_at", TimestampNTZType()),
)
RETURN_LINES = _schema(
    ("upload_id", LongType()), ("school_id", LongType()), ("term", StringType()),
    ("received_at", TimestampNTZType()), ("line_no", IntegerType()), ("line", StringType()),
)

TABLES = {
    "areas": AREAS,
    "schools": SCHOOLS,
    "pupils": PUPILS,
    "attendance_marks": ATTENDANCE_MARKS,
    "behaviour_events": BEHAVIOUR_EVENTS,
    "exclusions": EXCLUSIONS,
    "income_reports": INCOME_REPORTS,
    "pupil_summaries": PUPIL_SUMMARIES,
    "return_lines": RETURN_LINES,
}
