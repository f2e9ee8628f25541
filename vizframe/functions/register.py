"""Register (attendance mark) codes and sessions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vizframe.functions.measures import as_col

# Register mark codes: P present, L late but present, A authorised absence,
# U unauthorised absence, X not required to attend.
MARK_CODES = ["P", "L", "A", "U", "X"]
PRESENT_CODES = ["P", "L"]
POSSIBLE_CODES = ["P", "L", "A", "U"]
ABSENT_CODES = ["A", "U"]
UNAUTHORISED_CODE = "U"

# Half-day sessions.
SESSIONS = ["AM", "PM"]


def normalise_code(c: str | Column = "mark_code") -> Column:
    """Mark code trimmed and upper-cased."""
    return F.upper(F.trim(as_col(c)))


def normalise_session(c: str | Column = "session") -> Column:
    """Session trimmed, upper-cased and without dots, so ' p.m.' gives 'PM'."""
    return F.replace(F.upper(F.trim(as_col(c))), F.lit("."), F.lit(""))


def is_present_code(code: str | Column) -> Column:
    return as_col(code).isin(*PRESENT_CODES)


def is_possible_code(code: str | Column) -> Column:
    return as_col(code).isin(*POSSIBLE_CODES)


def is_absent_code(code: str | Column) -> Column:
    return as_col(code).isin(*ABSENT_CODES)
