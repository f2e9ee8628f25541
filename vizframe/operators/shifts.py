"""Finding the moments at which a series moved to another level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vizframe.sources.io import kept_view

SHORTEST_RUN = 10
PENALTY = 4.0


def _running(values: Column) -> Column:
    """The sums of the first 0, 1, 2, ... values."""
    return F.aggregate(values, F.array(F.lit(0.0)), lambda sums, v: F.array_append(sums, F.element_at(sums, -1) + v))


def level_shifts(series: DataFrame, by: str, at: str, y: str, shortest: int = SHORTEST_RUN) -> DataFrame:
    """by, run (from 1), first and last (positions from 1), and level: the runs of constant level of each series.

    The cuts make the squared differences from each run's mean, plus a charge
    for every cut, smallest.  The charge follows the ordinary variation between
    neighbouring values, so noise alone gives no cut.  Running sums give the
    cost of any run at once, and the best cuts up to each value follow from
    those up to earlier ones.  A series is one row, so it should have hundreds
    or thousands of values; there can be any number of series.
    """
    values = F.transform(F.array_sort(F.collect_list(F.struct(at, y))), lambda v: v[y])
    gathered = series.groupBy(by).agg(values.alias("y"))
    n = F.size("y")
    steps = F.zip_with(F.slice("y", 1, n - 1), F.slice("y", 2, n), lambda a, b: (b - a) * (b - a))
    variance = F.aggregate(steps, F.lit(0.0), lambda total, v: total + v) / (2.0 * F.greatest(n - 1, F.lit(1)))
    summed = kept_view(gathered.select(
        by, n.alias("n"), (PENALTY * variance * F.log(n.cast("double"))).alias("charge"), _running(F.col("y")).alias("sums"),
        _running(F.transform("y", lambda v: v * v)).alias("squares")), "series_sums")

    def best(done: Column, end: Column) -> Column:
        """The best way to cut the first `end` values, given the best ways for fewer."""

        def with_last_run(start: Column) -> Column:
            before, own = F.get(done, start), F.get("sums", end) - F.get("sums", start)
            cost = (before["cost"] + F.get("squares", end) - F.get("squares", start) - own * own / (end - start)
                    + F.when(start > 0, F.col("charge")).otherwise(0.0))
            # Costs that differ by rounding only are equal; then fewer and earlier cuts win.
            return F.struct(F.round(cost, 9).alias("rounded"), (before["cuts"] + F.when(start > 0, 1).otherwise(0)).alias("cuts"),
                            start.alias("start"), cost.alias("cost"))

        starts = F.filter(F.sequence(F.lit(0), F.greatest(end - shortest, F.lit(0))), lambda s: (s == 0) | (s >= shortest))
        return F.array_min(F.transform(starts, with_last_run))

    nothing = F.array(F.struct(F.lit(0.0).alias("rounded"), F.lit(0).alias("cuts"), F.lit(0).alias("start"),
                               F.lit(0.0).alias("cost")))
    cut = kept_view(summed.select(by, "n", "sums", F.transform(F.aggregate(
        F.sequence(F.lit(1), F.col("n")), nothing, lambda done, end: F.array_append(done, best(done, end))),
        lambda b: b["start"]).alias("starts")), "series_cuts")
    # From the end back: each run starts where the best cut before its end is.
    ends = F.aggregate(F.sequence(F.lit(1), F.col("n")), F.array("n"), lambda found, _: F.when(
        F.get("starts", F.get(found, F.lit(0))) > 0,
        F.array_prepend(found, F.get("starts", F.get(found, F.lit(0))))).otherwise(found))
    runs = cut.select(by, "sums", "starts", F.posexplode(ends).alias("run", "last")).withColumn(
        "start", F.get("starts", F.col("last")))
    return runs.select(by, (F.col("run") + 1).alias("run"), (F.col("start") + 1).alias("first"), "last", (
        (F.get("sums", F.col("last")) - F.get("sums", F.col("start"))) / (F.col("last") - F.col("start"))).alias("level"))
