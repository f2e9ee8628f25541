"""Parsing schools' termly CSV returns, stored one line per row, with Spark expressions.

Layout of a return: line 1 is the header
pupil_id,year_group,attendance_pct,behaviour_points,exclusions,household_income
and every later line one pupil.  Lines lose a leading byte-order mark and
trailing CR and spaces; blank lines and lines of only commas are skipped.
Fields are split on commas outside double quotes; a quoted field loses its
quotes and doubled quotes inside become one.  A line with text behind a
closing quote does not split into fields.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed header of a return, in field order.
RETURN_FIELDS = ["pupil_id", "year_group", "attendance_pct", "behaviour_points", "exclusions", "household_income"]

# One field after its comma: a double-quoted run ("" inside stands for a quote), or anything up to the next comma.
# The quoted part never gives characters back, so fields of any length match without recursion.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf',({_QUOTED}[^,]*|[^,]*)'
_INTEGER = r"^[-+]?[0-9]+$"
_NUMBER = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def clean_line(line: str | Column = "line") -> Column:
    """Without a leading byte-order mark and trailing CR and spaces."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), "[\r ]+$", "")


def is_skipped(cleaned: Column) -> Column:
    """Blank lines and lines of only commas."""
    return F.regexp_like(cleaned, F.lit("^,*$"))


def split_fields(cleaned: Column) -> Column:
    """Array of raw field texts, commas inside double quotes kept.

    The line gets a leading comma so that every field, the first included, is
    matched with its comma and no match is empty.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), cleaned), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'^"(.*)"$', 1)
    return F.when(F.regexp_like(field, F.lit(r'^".*"$')), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _number(text: Column) -> Column:
    t = F.trim(text)
    return F.when(F.regexp_like(t, F.lit(_NUMBER)), t.try_cast("double"))


def _integer(text: Column) -> Column:
    t = F.trim(text)
    return F.when(F.regexp_like(t, F.lit(_INTEGER)), t.try_cast("bigint"))


def typed_fields(fields: Column) -> dict[str, Column]:
    """Typed values of the six unquoted fields; a value that breaks its rule is NULL, `values_ok` tells them apart.

    pupil_id: integer.  year_group: text, trimmed, empty is NULL.
    attendance: number from 0 to 100.  behaviour: whole number (-3.0 allowed).
    exclusions: integer of at least 0.  income: number of at least 0, or empty for NULL.
    """
    f = [F.try_element_at(fields, F.lit(i + 1)) for i in range(len(RETURN_FIELDS))]
    pupil = _integer(f[0])
    year = F.nullif(F.trim(f[1]), F.lit(""))
    attendance = _number(f[2])
    attendance_ok = attendance.between(0.0, 100.0)
    behaviour_num = _number(f[3])
    behaviour_ok = behaviour_num.isNotNull() & (behaviour_num == F.floor(behaviour_num))
    exclusions = _integer(f[4])
    exclusions_ok = exclusions >= 0
    income_text = F.trim(f[5])
    income = _number(f[5])
    income_ok = (income_text == "") | (income >= 0)
    values_ok = F.coalesce(attendance_ok & behaviour_ok & exclusions_ok & income_ok, F.lit(False))
    return {
        "pupil_id": pupil,
        "year_group": year,
        "attendance": F.when(attendance_ok, attendance),
        "behaviour": F.when(behaviour_ok, behaviour_num.cast("bigint")),
        "exclusions": F.when(exclusions_ok, exclusions),
        "income": F.when(income_text != "", income),
        "field_count": F.size(fields),
        "values_ok": values_ok,
    }


def reject_reason(field_count: Column, pupil_id: Column, values_ok: Column) -> Column:
    """NULL for a valid line, else 'field_count', 'bad_pupil_id' or 'bad_value', the first that applies."""
    return (F.when(field_count != len(RETURN_FIELDS), F.lit("field_count"))
            .when(pupil_id.isNull(), F.lit("bad_pupil_id"))
            .when(~values_ok, F.lit("bad_value")))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once per row.

    Catalyst copies an aliased expression into every place that uses it, and
    into filters pushed below the projection; passing the value through a
    one-element array to a lambda makes every use read the same result.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def parse_line(cleaned: Column) -> Column:
    """Struct of the typed fields, field_count, values_ok and reason of one cleaned data line.

    The line is split once and each field unquoted once, however many rules
    read them, so a filter on the reason does not parse the line again.
    """
    def typed(fields: Column) -> Column:
        t = typed_fields(fields)
        reason = reject_reason(t["field_count"], t["pupil_id"], t["values_ok"])
        return F.struct(*[v.alias(k) for k, v in t.items()], reason.alias("reason"))

    def quoted(raw: Column) -> Column:
        broken = F.exists(raw, lambda field: F.regexp_like(field, F.lit(f"^{_QUOTED}.")))
        return bind(F.when(~broken, F.transform(raw, unquote)).otherwise(F.array().cast("array<string>")), typed)

    return bind(split_fields(cleaned), quoted)
