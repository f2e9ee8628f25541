"""SQL text shared by the reference SQL of several jobs (DuckDB dialect)."""

from __future__ import annotations


def present(c: str) -> str:
    """A finite, non-null number."""
    return f"({c} IS NOT NULL AND isfinite({c}))"


def clean(c: str) -> str:
    return f"(CASE WHEN {present(c)} THEN {c} END)"


def year_group(c: str) -> str:
    """Canonical year group, as vizframe.functions.levels.canonical_year_group."""
    s = f"upper(trim({c}))"
    n = f"TRY_CAST(regexp_extract({s}, '[0-9]+$') AS INTEGER)"
    return (
        f"(CASE WHEN {s} IN ('R', 'REC', 'YR', 'RECEPTION') THEN 'Reception' "
        f"WHEN regexp_full_match({s}, '(YEAR|YR|Y)? ?[0-9]+') AND {n} BETWEEN 1 AND 11 "
        f"THEN 'Year ' || CAST({n} AS VARCHAR) END)"
    )


def year_group_index(c: str) -> str:
    return (f"(CASE WHEN {c} = 'Reception' THEN 0 WHEN {c} LIKE 'Year %' "
            f"THEN CAST(substr({c}, 6) AS INTEGER) END)")


def unit(v: str, lo: str, hi: str) -> str:
    return f"(CASE WHEN {v} IS NULL THEN NULL WHEN {hi} = {lo} THEN 0.5 ELSE ({v} - {lo}) / ({hi} - {lo}) END)"


def bin_of(v: str, lo: str, hi: str, bins: int = 10) -> str:
    return f"CAST(least(floor({float(bins)} * {unit(v, lo, hi)}), {bins - 1}) AS INTEGER)"


def fit(x: str, y: str) -> str:
    """count, slope, intercept, r2 with Spark's NULL rules (DuckDB gives NaN for constant x)."""
    return (
        f"CAST(count(*) AS BIGINT) AS n, "
        f"CASE WHEN count(*) > 1 AND var_pop({x}) > 0 THEN regr_slope({y}, {x}) END AS slope, "
        f"CASE WHEN count(*) > 1 AND var_pop({x}) > 0 THEN regr_intercept({y}, {x}) END AS intercept, "
        f"CASE WHEN count(*) > 1 AND var_pop({x}) > 0 THEN "
        f"(CASE WHEN var_pop({y}) = 0 THEN 1.0 ELSE regr_r2({y}, {x}) END) END AS r2"
    )


def group_stats(x: str, y: str) -> str:
    return (
        f"CAST(count(*) AS BIGINT) AS n, avg({x}) AS x_mean, avg({y}) AS y_mean, "
        f"CASE WHEN count(*) > 1 THEN stddev_samp({x}) END AS x_sd, "
        f"CASE WHEN count(*) > 1 THEN stddev_samp({y}) END AS y_sd, "
        f"CASE WHEN count(*) > 1 AND var_samp({x}) > 0 AND var_samp({y}) > 0 "
        f"THEN covar_samp({x}, {y}) / sqrt(var_samp({x}) * var_samp({y})) END AS r"
    )


SHAPES_ARRAY = "['circle', 'triangle', 'square', 'diamond', 'cross', 'star']"


def shape_of_rank(rank: str) -> str:
    return f"(CASE WHEN {rank} IS NULL THEN NULL WHEN {rank} < 6 THEN {SHAPES_ARRAY}[{rank} + 1] ELSE 'other' END)"


# Distinct pupil summaries (repeated rows are exact copies).
SUMMARIES = "(SELECT DISTINCT * FROM pupil_summaries)"
