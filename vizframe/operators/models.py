"""Models over large tables: least squares, robust and smoothed trends, samples, clusters, classifiers.

Each model reduces the data with distributed aggregates or Spark ML
estimators; only fixed-size summaries (a k-by-k moment matrix, coefficients)
reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from vizframe.functions.measures import as_col, clean_measure, is_present
from vizframe.operators.points import xy_points
from vizframe.operators.trend import with_bins
from vizframe.sources.workspace import ensure_checkpoint_dir

# Relative tolerance below which the predictors' correlation matrix counts as singular.
SINGULAR_TOLERANCE = 1e-9


def training_rows(df: DataFrame) -> DataFrame:
    """Rows computed once and saved to the session's checkpoint folder.

    Fitting passes over its input several times (level and scale fits, then
    every optimiser iteration, then scoring); reading a checkpoint means the
    upstream joins and aggregates run once, and a lost executor's share is
    read back from the shared folder instead of recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def least_squares(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Ordinary least squares of y on xs with an intercept: term, coefficient, n.

    One pass gathers means and population covariances (numerically stable,
    merged partially per executor); the normal equations are then solved in
    centred form from that small k-by-k matrix.  When the solution is not
    unique (fewer points than terms, a constant or collinear predictor) every
    coefficient is NULL.  Rows with any NULL variable are left out.
    """
    xs = list(xs)
    k = len(xs)
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in [y, *xs]]).dropna()
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("m_y")]
    aggs += [F.avg(x).alias(f"m_{i}") for i, x in enumerate(xs)]
    aggs += [F.covar_pop(xs[i], xs[j]).alias(f"c_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.covar_pop(xs[i], y).alias(f"c_{i}_y") for i in range(k)]
    moments = rows.agg(*aggs).first()
    n = int(moments["n"])
    coefficients: list[float | None] = [None] * (k + 1)
    if n > k:
        cov = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                cov[i, j] = cov[j, i] = moments[f"c_{i}_{j}"]
        rhs = np.array([moments[f"c_{i}_y"] for i in range(k)])
        scale = np.sqrt(np.diag(cov))
        if np.all(scale > 0):
            corr = cov / np.outer(scale, scale)
            if np.linalg.matrix_rank(corr, tol=SINGULAR_TOLERANCE) == k:
                beta = np.linalg.solve(cov, rhs)
                intercept = moments["m_y"] - float(np.dot(beta, [moments[f"m_{i}"] for i in range(k)]))
                coefficients = [float(intercept), *[float(b) for b in beta]]
    schema = StructType([StructField("term", StringType()), StructField("coefficient", DoubleType()),
                         StructField("n", LongType())])
    terms = ["intercept", *xs]
    return df.sparkSession.createDataFrame([(t, c, n) for t, c in zip(terms, coefficients)], schema)


def robust_line(df: DataFrame, x: str, y: str, fence: float = 3.0, epsilon: float = 1.35) -> DataFrame:
    """A line of y on x that resists outliers: n, kept, slope, intercept, scale.

    Points with x outside the outer fences (quartile -/+ fence * IQR, from
    approximate quartiles) are set aside: one x a thousand times too large
    would turn the line, whatever the loss.  The rest are fitted with Huber
    loss, which lowers the weight of large residuals, so no point is left out
    for its y.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    pts = training_rows(xy_points(df, x, y))
    q = pts.select(F.percentile_approx(x, [0.25, 0.75], 10_000)).scalar()
    reach = F.lit(fence) * (q[1] - q[0])
    inside = F.col(x).between(q[0] - reach, q[1] + reach)
    kept = pts.where(inside)
    counts = pts.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(inside, 1)).alias("kept"))
    row = counts.first()
    slope = intercept = scale = None
    if row["kept"] >= 2:
        features = VectorAssembler(inputCols=[x], outputCol="_features").transform(kept)
        model = LinearRegression(featuresCol="_features", labelCol=y, loss="huber", epsilon=epsilon,
                                 regParam=0.0, maxIter=200).fit(features)
        slope, intercept, scale = float(model.coefficients[0]), float(model.intercept), float(model.scale)
    schema = "n bigint, kept bigint, slope double, intercept double, scale double"
    return df.sparkSession.createDataFrame([(row["n"], row["kept"], slope, intercept, scale)], schema)


def smoothed_curve(df: DataFrame, x: str, y: str, by: Sequence[str] = (), grid: int = 40,
                   bandwidth: float = 1.5) -> DataFrame:
    """A smooth curve of y against x per group: *by, x_bin, x, y_smooth, support.

    Binned kernel regression: points are reduced to sums in `grid` equal-width
    bins of x (bounds shared by all groups), and each bin's value is the
    Gaussian-weighted mean of y over nearby bins (bandwidth in bins).  Each bin
    is sent only to the bins within three bandwidths by an equi-join on the
    target bin, so the work is bins times window per group, however many
    points there are.  support is the kernel-weighted number of points.
    """
    pts = with_bins(xy_points(df, x, y, keep=by), [x], grid, ["x_bin"])
    bounds = pts.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    sums = pts.groupBy(*by, "x_bin").agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("sum_y"))
    reach = int(math.ceil(3 * bandwidth))
    offsets = F.array(*[F.lit(o) for o in range(-reach, reach + 1)])
    spread = sums.select(*by, "x_bin", "n", "sum_y", F.explode(offsets).alias("offset")).withColumn(
        "target", F.col("x_bin") + F.col("offset")).where(F.col("target").between(0, grid - 1))
    weight = F.exp(F.lit(-0.5) * F.pow(F.col("offset") / F.lit(bandwidth), 2))
    smooth = spread.groupBy(*by, F.col("target").alias("x_bin")).agg(
        F.sum(weight * F.col("sum_y")).alias("_wy"), F.sum(weight * F.col("n")).alias("support"))
    width = (hi - lo) / F.lit(float(grid))
    centre = lo + (F.col("x_bin") + F.lit(0.5)) * width
    return smooth.select(*by, F.col("x_bin").cast("int").alias("x_bin"), centre.alias("x"),
                         (F.col("_wy") / F.col("support")).alias("y_smooth"), "support")


def uniform_hash(key: str | Column, seed: int) -> Column:
    """A pseudo-random number in [0, 1) fixed by the key and seed, the same on every run and partitioning."""
    bits = F.xxhash64(as_col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def sample_per_group(df: DataFrame, by: Sequence[str], target: int, key: str, seed: int = 17) -> DataFrame:
    """About `target` rows per group (all rows of smaller groups), with each kept row's weight.

    A row is kept when the hash of its key falls below target / group size, so
    the sample is stratified, reproducible and survives task retries; group
    sizes come from one aggregate joined back by group.  weight is the number
    of rows each kept row stands for.
    """
    if not by:
        joined = df.withColumn("_size", df.select(F.count(F.lit(1))).scalar())
    else:
        sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_size"))
        renamed = sizes.select(*[F.col(b).alias(f"_g_{b}") for b in by], "_size")
        cond = None
        for b in by:
            c = df[b].eqNullSafe(renamed[f"_g_{b}"])
            cond = c if cond is None else cond & c
        joined = df.join(renamed, cond)
    fraction = F.least(F.lit(1.0), F.lit(float(target)) / F.col("_size"))
    kept = joined.where(uniform_hash(key, seed) < fraction)
    return kept.withColumn("weight", F.lit(1.0) / fraction).drop("_size", *[f"_g_{b}" for b in by])


def with_filled(df: DataFrame, features: Sequence[str], known: DataFrame) -> DataFrame:
    """Add _filled_<feature>: the feature, or its mean over `known` where it is missing (0 if missing everywhere)."""
    means = known.agg(*[F.avg(clean_measure(c)).alias(c) for c in features]).first()
    return df.withColumns({f"_filled_{c}": F.coalesce(clean_measure(c), F.lit(means[c] or 0.0)) for c in features})


def kmeans_clusters(df: DataFrame, features: Sequence[str], k: int = 4, seed: int = 11) -> DataFrame:
    """Add cluster (0..k-1) from k-means on the standardised features.

    Every row gets a cluster.  A missing feature counts as average, so the
    others decide; in the result it stays missing.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    saved = training_rows(df)
    rows = with_filled(saved, features, saved)
    filled = [f"_filled_{c}" for c in features]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=filled, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
        KMeans(featuresCol="_scaled", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ])
    model = pipeline.fit(rows)
    return model.transform(rows).withColumn("cluster", F.col("cluster").cast("int")).drop("_raw", "_scaled", *filled)


def logistic_scores(df: DataFrame, label: str, numeric: Sequence[str], categorical: Sequence[str] = (),
                    key: str = "id", test_share: float = 0.2, seed: int = 23) -> DataFrame:
    """Fit a logistic regression on a training share of rows and score every row.

    Rows go to the held-out test set by a hash of their key, so the split is
    reproducible.  Rows without a label are left out.  A missing numeric
    feature counts as the mean of the training rows, and a flag beside it lets
    the model learn what missing means.  Returns the input columns with split ('train' or 'test'),
    probability (of label 1) and prediction.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    saved = training_rows(df.dropna(subset=[label]).withColumn(
        "split", F.when(uniform_hash(key, seed) < test_share, F.lit("test")).otherwise(F.lit("train"))))
    flags = {f"_missing_{c}": (~is_present(c)).cast("double") for c in numeric}
    rows = with_filled(saved, numeric, saved.where(F.col("split") == "train")).withColumns(flags)
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"_{c}_idx", outputCol=f"_{c}_vec", handleInvalid="keep"))
        encoded.append(f"_{c}_vec")
    stages.append(VectorAssembler(inputCols=[f"_filled_{c}" for c in numeric], outputCol="_num"))
    stages.append(StandardScaler(inputCol="_num", outputCol="_num_scaled", withMean=True, withStd=True))
    stages.append(VectorAssembler(inputCols=["_num_scaled", *flags, *encoded], outputCol="_features"))
    stages.append(LogisticRegression(featuresCol="_features", labelCol=label, regParam=0.01, maxIter=100,
                                     probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred"))
    model = Pipeline(stages=stages).fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows)
    scored = scored.withColumn("probability", vector_to_array("_prob")[1]).withColumn(
        "prediction", F.col("_pred").cast("int"))
    helper = [c for c in scored.columns if c.startswith("_")]
    return scored.drop(*helper)


def principal_axes(df: DataFrame, measures: Sequence[str], axes: int = 2) -> list[dict[str, float]]:
    """Loadings of the measures on the axes along which the standardised rows vary most, greatest variance first.

    Each axis has length 1 and its largest loading is positive (ties: the first measure).  One pass gathers the
    covariances; a measure that never varies is related to no other.  Rows hold no missing values.
    """
    k = len(measures)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    found = df.agg(*[F.covar_pop(measures[i], measures[j]).alias(f"c_{i}_{j}") for i, j in pairs]).first()
    related = np.zeros((k, k))
    for i, j in pairs:
        spread = math.sqrt((found[f"c_{i}_{i}"] or 0.0) * (found[f"c_{j}_{j}"] or 0.0))
        related[i, j] = related[j, i] = found[f"c_{i}_{j}"] / spread if spread else 0.0
    _, vectors = np.linalg.eigh(related)
    chosen = []
    for axis in vectors.T[::-1][:axes]:
        size = np.abs(axis)
        largest = int(np.argmax(size > size.max() - SINGULAR_TOLERANCE))
        chosen.append({m: float(v) for m, v in zip(measures, axis * np.sign(axis[largest]))})
    return chosen


def axis_positions(df: DataFrame, loadings: Sequence[dict[str, float]]) -> DataFrame:
    """df with columns axis_1, axis_2, ...: the sum of loading times standardised measure on each axis."""
    measures = list(loadings[0])
    spread = df.agg(*[f(m).alias(f"{n}_{m}") for m in measures for n, f in (("mean", F.avg), ("dev", F.stddev_samp))]).first()

    def standard(m: str) -> Column:
        dev = spread[f"dev_{m}"]
        return (F.col(m) - F.lit(spread[f"mean_{m}"])) / F.lit(dev) if dev else F.lit(0.0)

    return df.withColumns({f"axis_{i}": sum((standard(m) * F.lit(v) for m, v in axis.items()), F.lit(0.0))
                           for i, axis in enumerate(loadings, 1)})
