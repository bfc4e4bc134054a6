"""Tree models on encoded features, with MLlib.

Training is distributed: MLlib bins each feature once, then grows trees by
aggregating split statistics per partition and merging them, so the fact rows
never leave the executors; only split decisions reach the driver. Features
are assembled into a vector column and cached for the duration of a fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows a leaf must hold, as the original jobs set it.
MIN_ROWS_PER_LEAF = 10

# Node statistics memory per pass (MB): more nodes are split per pass over
# the data, so deep trees and forests need fewer passes.
NODE_MEMORY_MB = 1024


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Add a vector column of ``features`` (all must be non-null)."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def _fit(estimator, train: DataFrame, features: Sequence[str], label: str):
    data = assemble(train.select(*features, F.col(label).cast("double").alias("label")), features)
    data = data.select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.setFeaturesCol("features").setLabelCol("label").fit(data)
    finally:
        data.unpersist()


def fit_tree(train: DataFrame, features: Sequence[str], label: str, max_depth: int = 30,
             max_bins: int = 256, min_rows: int = MIN_ROWS_PER_LEAF, seed: int = 42):
    """One regression tree: squared error, all features at every split, ``min_rows`` per leaf."""
    est = DecisionTreeRegressor(maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=min_rows,
                                impurity="variance", seed=seed, maxMemoryInMB=NODE_MEMORY_MB)
    return _fit(est, train, features, label)


def fit_forest(train: DataFrame, features: Sequence[str], label: str, trees: int = 50, max_depth: int = 8,
               max_bins: int = 64, min_rows: int = MIN_ROWS_PER_LEAF, seed: int = 42):
    """A regression forest: bootstrap samples, all features at each split, mean of the trees."""
    est = RandomForestRegressor(numTrees=trees, maxDepth=max_depth, maxBins=max_bins,
                                minInstancesPerNode=min_rows, featureSubsetStrategy="all",
                                bootstrap=True, subsamplingRate=1.0, impurity="variance", seed=seed,
                                maxMemoryInMB=NODE_MEMORY_MB)
    return _fit(est, train, features, label)


def fit_boosted(train: DataFrame, features: Sequence[str], label: str, trees: int = 30, max_depth: int = 5,
                step: float = 0.1, max_bins: int = 32, min_rows: int = MIN_ROWS_PER_LEAF, seed: int = 42):
    """Gradient-boosted regression trees with squared-error loss, repeatable for a seed."""
    est = GBTRegressor(lossType="squared", maxIter=trees, maxDepth=max_depth, stepSize=step, maxBins=max_bins,
                       minInstancesPerNode=min_rows, subsamplingRate=1.0, featureSubsetStrategy="all", seed=seed,
                       maxMemoryInMB=NODE_MEMORY_MB)
    return _fit(est, train, features, label)


def predict(model, df: DataFrame, features: Sequence[str], id_col: str, out: str = "demand") -> DataFrame:
    """One unrounded prediction per row: (id, ``out``)."""
    scored = model.transform(assemble(df.select(id_col, *features), features))
    return scored.select(F.col(id_col).alias("id"), F.col("prediction").cast("double").alias(out))


def importances(spark: SparkSession, model, features: Sequence[str]) -> DataFrame:
    """Feature importances as (feature, importance), in feature order.

    Importance is each feature's share of the weighted impurity reduction over
    all splits (averaged over trees for a forest); all zeros without a split.
    """
    values = model.featureImportances.toArray().tolist()
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, values)], schema)


def stump(df: DataFrame, x: str, y: str, min_rows: int = MIN_ROWS_PER_LEAF) -> DataFrame:
    """The exact least-squares one-split regression tree of ``y`` on ``x``.

    Rows are reduced to one row per distinct ``x`` (count, sum and sum of
    squares of ``y``); running sums over that small table give both sides of
    every candidate threshold (``x`` is a per-key statistic, so the table has
    at most one row per key value). The chosen split minimises the total squared
    error with at least ``min_rows`` rows per side, ties to the smaller
    threshold. Returns (leaf, lines, min_x, max_x, prediction) with leaves
    'low' and 'high', or one leaf 'all' when no split is admissible.
    """
    per_x = df.groupBy(F.col(x).cast("double").alias("x")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(y).cast("double")).alias("s"),
        F.sum(F.col(y).cast("double") * F.col(y).cast("double")).alias("ss"))
    # One row per distinct feature value: small, so one ordered window is fine.
    w = Window.orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(F.lit(1))
    cum = per_x.select(
        "x", "n", "s",
        F.sum("n").over(w).alias("nl"), F.sum("s").over(w).alias("sl"), F.sum("ss").over(w).alias("ssl"),
        F.sum("n").over(total).alias("nt"), F.sum("s").over(total).alias("st"), F.sum("ss").over(total).alias("sst"),
        F.max("x").over(total).alias("xmax"), F.min("x").over(total).alias("xmin"),
    )
    cand = cum.where((F.col("nl") >= min_rows) & (F.col("nt") - F.col("nl") >= min_rows) & (F.col("x") < F.col("xmax")))
    sse = (F.col("ssl") - F.col("sl") * F.col("sl") / F.col("nl")) + (
        (F.col("sst") - F.col("ssl")) - (F.col("st") - F.col("sl")) * (F.col("st") - F.col("sl")) / (F.col("nt") - F.col("nl")))
    best = cand.select("x", sse.alias("sse")).orderBy("sse", "x").first()
    if best is None:
        leaf = F.lit("all")
    else:
        leaf = F.when(F.col("x") <= F.lit(best["x"]), F.lit("low")).otherwise(F.lit("high"))
    return per_x.withColumn("leaf", leaf).groupBy("leaf").agg(
        F.sum("n").cast("long").alias("lines"), F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        (F.sum("s") / F.sum("n")).alias("prediction"))
