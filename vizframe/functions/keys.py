"""Order keys that let a plain max() pick "the latest row, ties broken by a code"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vizframe.functions.measures import as_col

_MICROS_PER_DAY = 86_400_000_000


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, read as wall-clock time.

    Built from the date and time fields so that no session time zone (and no
    daylight-saving gap) changes the ordering.
    """
    t = as_col(ts)
    seconds = F.date_part(F.lit("SECOND"), t)
    return (
        F.unix_date(F.to_date(t)).cast("long") * F.lit(_MICROS_PER_DAY)
        + F.hour(t).cast("long") * F.lit(3_600_000_000)
        + F.minute(t).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def latest_then_first_key(ts: str | Column, code: str | Column, codes: list[str]) -> Column:
    """A bigint that orders rows by ts, then by code in reverse order of `codes`.

    max() of it picks the row with the latest ts and, among those, the code
    that comes first in `codes`.  It is a fixed-width value, so Spark keeps the
    aggregation hash-based with map-side combining.  `codes` has at most 7 entries.
    """
    position = F.array_position(F.array(*[F.lit(c) for c in codes]), as_col(code))
    return wall_clock_micros(ts) * F.lit(8) + (F.lit(8) - position)


def code_from_key(key: str | Column, codes: list[str]) -> Column:
    """The code packed into a latest_then_first_key value."""
    position = F.lit(8) - F.pmod(as_col(key), F.lit(8))
    return F.try_element_at(F.array(*[F.lit(c) for c in codes]), position.cast("int"))
