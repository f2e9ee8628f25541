"""The tables behind the charts, published together in one lasting place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vizframe.functions.levels import YEAR_GROUP_ORDER
from vizframe.operators.points import xy_points
from vizframe.operators.trend import fit_trend, values_along
from vizframe.plans import observations, summaries
from vizframe.plans import sql_parts as q
from vizframe.sources.io import kept_view
from vizframe.sources.store import TableStore
from vizframe.sources.workspace import new_run_dir


def publish_charts(spark: SparkSession, data_dir: str, store: TableStore) -> None:
    """Rebuild trend_points, trend_lines, group_comparison and marks, and make all four current at once.

    Readers see the tables of one run or those of the next, never a mixture,
    and keep the earlier ones if a run fails.
    """
    rows = summaries.canonical_summaries(spark, data_dir, ["income", "attendance"])
    points = xy_points(rows, "income", "attendance", keep=["summary_id", "year_group"])
    # One line per year group, read back so that the points meet a table of known size.
    lines = kept_view(fit_trend(points, "income", "attendance", by=["year_group"]), "trend_lines")
    store.publish({
        "trend_points": values_along(points, lines, "income", "attendance", ["year_group"], keep=["summary_id"]),
        "trend_lines": lines,
        "group_comparison": observations.attendance_behaviour_groups(observations.build_observations(spark, data_dir)),
        "marks": summaries.colour_size_shape_marks(spark, data_dir),
    }, by={"trend_points": ["year_group"], "group_comparison": ["year_group"], "marks": ["colour_index"]})


def published_sizes(store: TableStore) -> DataFrame:
    """table_name, year_group and rows: how much each published chart table holds for each year group."""
    coloured = F.get(F.array(*[F.lit(y) for y in YEAR_GROUP_ORDER]), F.col("colour_index"))
    version = store.version()
    sizes = [store.read(name, version).groupBy((coloured if name == "marks" else F.col("year_group")).alias("year_group"))
             .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "year_group", "rows")
             for name in ("trend_points", "trend_lines", "group_comparison", "marks")]
    return reduce(DataFrame.unionByName, sizes)


def publish_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables of all charts and list their sizes."""
    store = TableStore(spark, new_run_dir(spark, "chart_tables"))
    publish_charts(spark, data_dir, store)
    return published_sizes(store)


def _sizes_sql(name: str, rows: str, year_group: str = "year_group") -> str:
    return f"SELECT '{name}' AS table_name, {year_group} AS year_group, CAST(count(*) AS BIGINT) AS rows FROM ({rows}) GROUP BY 2"


PUBLISH_CHART_TABLES_SQL = "\nUNION ALL\n".join([
    _sizes_sql("trend_points", summaries.TREND_ATTENDANCE_INCOME_VIEW_SQL),
    _sizes_sql("trend_lines", f"SELECT DISTINCT year_group FROM ({summaries.TREND_ATTENDANCE_INCOME_VIEW_SQL})"),
    _sizes_sql("group_comparison", observations.ATTENDANCE_BEHAVIOUR_GROUP_VIEW_SQL),
    _sizes_sql("marks", f"""SELECT {q.year_group('s.year_group')} AS year_group FROM ({summaries.COLOUR_SIZE_SHAPE_VIEW_SQL})
               JOIN {q.SUMMARIES} s USING (summary_id)"""),
])
