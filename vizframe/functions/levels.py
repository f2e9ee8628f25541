"""Category levels: canonical year groups, the school order of year groups, mark shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vizframe.functions.measures import as_col

# Year groups in school order; a year group's colour index is its position here.
YEAR_GROUP_ORDER = [
    "Reception", "Year 1", "Year 2", "Year 3", "Year 4", "Year 5", "Year 6",
    "Year 7", "Year 8", "Year 9", "Year 10", "Year 11",
]

# Secondary school year groups.
SECONDARY_YEAR_GROUPS = ["Year 7", "Year 8", "Year 9", "Year 10", "Year 11"]

# Spellings of the reception year, compared after trimming and upper-casing.
RECEPTION_SPELLINGS = ["R", "REC", "YR", "RECEPTION"]

# Mark shapes by level index; levels past the last shape get OTHER_SHAPE.
SHAPES = ["circle", "triangle", "square", "diamond", "cross", "star"]
OTHER_SHAPE = "other"

# An optional Year / Yr / Y prefix, an optional space, then the year number.
_YEAR_NUMBER = r"^(YEAR|YR|Y)? ?([0-9]+)$"


def canonical_year_group(c: str | Column) -> Column:
    """Free-text year group to 'Reception' or 'Year 1'..'Year 11'; anything else is NULL.

    Surrounding spaces and letter case are ignored and the year number may have
    leading zeros, so ' yr 07 ' and 'Year 7' both give 'Year 7'.
    """
    s = F.upper(F.trim(as_col(c)))
    digits = F.regexp_extract(s, _YEAR_NUMBER, 2)
    number = F.when(F.regexp_like(s, F.lit(_YEAR_NUMBER)), digits.try_cast("int"))
    return (
        F.when(s.isin(*RECEPTION_SPELLINGS), F.lit("Reception"))
        .when(number.between(1, 11), F.concat(F.lit("Year "), number.cast("string")))
    )


def year_group_index(c: str | Column) -> Column:
    """Zero-based school-order index of a canonical year group (NULL when not canonical)."""
    pos = F.array_position(F.array(*[F.lit(v) for v in YEAR_GROUP_ORDER]), as_col(c))
    return F.when(pos > 0, (pos - 1).cast("int"))


def shape_for_index(index: str | Column, shapes: list[str] | None = None) -> Column:
    """Shape name for a zero-based level index; NULL index stays NULL."""
    shapes = SHAPES if shapes is None else list(shapes)
    i = as_col(index)
    named = F.try_element_at(F.array(*[F.lit(s) for s in shapes]), (i + 1).cast("int"))
    return F.when(i.isNull(), F.lit(None).cast("string")).when(i < len(shapes), named).otherwise(F.lit(OTHER_SHAPE))


def canonical_phase(c: str | Column) -> Column:
    """School phase as recorded, trimmed and in lower case: primary, secondary, all-through."""
    return F.lower(F.trim(as_col(c)))
