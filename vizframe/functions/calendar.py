"""School calendar: terms, weeks and academic years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from vizframe.functions.measures import as_col

# Terms of the 2024/25 school year and the first day of each.
TERMS = ["2024-autumn", "2025-spring", "2025-summer"]
SPRING_STARTS = dt.date(2025, 1, 1)
SUMMER_STARTS = dt.date(2025, 5, 1)


def term_of(date: str | Column) -> Column:
    """Term of a session date: autumn up to 2024-12-31, spring to 2025-04-30, then summer."""
    d = as_col(date)
    return (
        F.when(d < F.lit(SPRING_STARTS), F.lit(TERMS[0]))
        .when(d < F.lit(SUMMER_STARTS), F.lit(TERMS[1]))
        .when(d.isNotNull(), F.lit(TERMS[2]))
    )


def week_start(date: str | Column) -> Column:
    """The Monday on or before the date."""
    return F.trunc(as_col(date), "week")


def iso_weekday(date: str | Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(as_col(date)) + 1).cast("int")


def previous_academic_year(year: str | Column) -> Column:
    """'2024/25' gives '2023/24'; text not of that form gives NULL."""
    y = as_col(year)
    start = F.when(F.regexp_like(y, F.lit(r"^[0-9]{4}/[0-9]{2}$")), F.substring(y, 1, 4).cast("int"))
    prev = start - 1
    return F.concat(prev.cast("string"), F.lit("/"), F.lpad(F.pmod(start, F.lit(100)).cast("string"), 2, "0"))
