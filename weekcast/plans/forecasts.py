"""Forecast jobs: baselines and tree models on encoded keys, written as CSV folders.

Every job fits its statistics and model on training lines (distinct line ids
with a known demand), encodes requests with global fallbacks for null or
unseen keys, predicts one unrounded demand per request and writes
``id,demand`` as a CSV folder that replaces any earlier output.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.quantiles import QUANTILE_LEVELS
from weekcast.operators.encoding import (
    FIVE_QUANTILE_STATS,
    MEDIAN_STATS,
    QUARTILE_RANGE_STATS,
    QuantileTargetEncoder,
    feature_names,
)
from weekcast.operators.exact_tree import exact_tree_predictions
from weekcast.operators.importance import permutation_importances as shuffled_importances
from weekcast.operators.intervals import leaf_intervals
from weekcast.operators.jitter import jitter
from weekcast.operators.models import assemble, fit_boosted, fit_forest, fit_tree, importances, predict, stump
from weekcast.plans._sql import TRAINING_LINES
from weekcast.plans.encodings import DEFAULT_CAP, capped_requests, capped_training
from weekcast.schemas import HISTORY_SCHEMA, INTERVAL_SCHEMA, KEYS, REQUEST_SCHEMA, TARGET
from weekcast.session import job_dir
from weekcast.sources.csv import read_csv_table, read_forecast_csv, write_forecast_csv
from weekcast.sources.history import last_week_split, training_lines
from weekcast.sources.tables import read_history, read_requests

JITTER_SEED = 42
JITTER_WIDTH = 0.3

# The tree jobs refit often, so their trees are shallower and coarser than the library's default.
TREE_DEPTH = 8
TREE_BINS = 64


def _output(spark: SparkSession, name: str, output: str | None) -> str:
    return output or job_dir(spark, name, fresh=True)


def _write_and_read(spark: SparkSession, forecast: DataFrame, path: str) -> DataFrame:
    write_forecast_csv(forecast, path)
    return read_forecast_csv(spark, path)


def product_medians(training: DataFrame):
    """Median demand per product, the global median for a null or new product."""
    return QuantileTargetEncoder(("product_id",), TARGET, MEDIAN_STATS).fit(training)


def product_median_forecast(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Baseline: each request gets the median past demand of its product.

    The forecast is also written as a CSV folder ``id,demand``.
    """
    model = product_medians(training_lines(read_history(spark, data_dir)))
    requests = read_requests(spark, data_dir).select("request_id", "product_id")
    forecast = model.transform(requests).select("request_id", "product_id", "product_id_median")
    write_forecast_csv(forecast.select(F.col("request_id").alias("id"), F.col("product_id_median").alias("demand")),
                       _output(spark, "product_median_forecast", output))
    return forecast


PRODUCT_MEDIAN_FORECAST_SQL = (
    f"WITH {TRAINING_LINES}, stats AS (SELECT product_id, median(demand)::DOUBLE AS m FROM training "
    "WHERE product_id IS NOT NULL GROUP BY product_id), prior AS (SELECT median(demand)::DOUBLE AS m FROM training)\n"
    "SELECT r.request_id, r.product_id, coalesce(s.m, p.m) AS product_id_median FROM demand_requests r "
    "LEFT JOIN stats s ON r.product_id = s.product_id CROSS JOIN prior p"
)


def forecast_file_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the baseline forecast as a CSV folder and return the rows read back from it."""
    model = product_medians(training_lines(read_history(spark, data_dir)))
    requests = read_requests(spark, data_dir).select("request_id", "product_id")
    forecast = model.transform(requests).select(F.col("request_id").alias("id"),
                                                F.col("product_id_median").alias("demand"))
    return _write_and_read(spark, forecast, _output(spark, "forecast_file_export", output))


FORECAST_FILE_EXPORT_SQL = (
    "SELECT request_id AS id, product_id_median AS demand FROM (" + PRODUCT_MEDIAN_FORECAST_SQL + ")")


@contextmanager
def _kept(training: DataFrame) -> Iterator[DataFrame]:
    """The columns a model job needs, kept while it fits, so repeated deliveries are removed only once."""
    lines = training.select("line_id", *KEYS, TARGET).persist()
    try:
        yield lines
    finally:
        lines.unpersist()


def _encoded_training(training: DataFrame, stats: Sequence[str]):
    model = QuantileTargetEncoder(KEYS, TARGET, stats).fit(training)
    names = feature_names(KEYS, stats)
    train = model.transform(training.select("line_id", *KEYS, TARGET)).select("line_id", TARGET, *names)
    return model, train, names


def fit_tree_job(training: DataFrame, stats: Sequence[str] = QUARTILE_RANGE_STATS, **params):
    """Encoder and regression tree fitted on training lines."""
    with _kept(training) as lines:
        encoder, train, names = _encoded_training(lines, stats)
        return encoder, fit_tree(train, names, TARGET, **{"max_depth": TREE_DEPTH, "max_bins": TREE_BINS} | params), names


def fit_forest_job(training: DataFrame, seed: int = JITTER_SEED, **params):
    """Median encoder and forest fitted on jittered training features."""
    with _kept(training) as lines:
        encoder, train, names = _encoded_training(lines, MEDIAN_STATS)
        return encoder, fit_forest(_noisy(train, names, seed), names, TARGET, **params), names


def _noisy(train: DataFrame, names: Sequence[str], seed: int = JITTER_SEED) -> DataFrame:
    """The forest's training features."""
    return jitter(train, dict(zip(names, KEYS)), "line_id", seed, JITTER_WIDTH)


def fit_boosted_job(training: DataFrame, **params):
    """Encoder of five quantiles and boosted trees fitted on training lines."""
    with _kept(training) as lines:
        encoder, train, names = _encoded_training(lines, FIVE_QUANTILE_STATS)
        return encoder, fit_boosted(train, names, TARGET, **params), names


def _score(encoder, model, names, requests: DataFrame) -> DataFrame:
    features = encoder.transform(requests.select("request_id", *KEYS))
    return predict(model, features, names, "request_id")


def tree_forecast(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One regression tree on median, quartile and range features of each key."""
    encoder, model, names = fit_tree_job(training_lines(read_history(spark, data_dir)))
    scored = _score(encoder, model, names, read_requests(spark, data_dir))
    return _write_and_read(spark, scored, _output(spark, "tree_forecast", output))


def exact_tree_forecast(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The regression tree grown without bins or a depth limit: every threshold counts, with at least 10 lines per leaf."""
    with _kept(training_lines(read_history(spark, data_dir))) as lines:
        encoder, train, names = _encoded_training(lines, QUARTILE_RANGE_STATS)
        requests = encoder.transform(read_requests(spark, data_dir).select("request_id", *KEYS))
        scored = exact_tree_predictions(train, requests, names, TARGET, "request_id")
        return _write_and_read(spark, scored, _output(spark, "exact_tree_forecast", output))


def capped_tree_forecast(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP,
                         output: str | None = None) -> DataFrame:
    """The tree forecast on the first ``cap`` training lines and the first ``cap`` requests."""
    encoder, model, names = fit_tree_job(capped_training(read_history(spark, data_dir), cap))
    scored = _score(encoder, model, names, capped_requests(read_requests(spark, data_dir), cap))
    return _write_and_read(spark, scored, _output(spark, "capped_tree_forecast", output))


def quantile_tree_forecast(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One regression tree on the twenty-five quantile features."""
    encoder, model, names = fit_tree_job(training_lines(read_history(spark, data_dir)), FIVE_QUANTILE_STATS)
    scored = _score(encoder, model, names, read_requests(spark, data_dir))
    return _write_and_read(spark, scored, _output(spark, "quantile_tree_forecast", output))


def boosted_tree_forecast(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Gradient-boosted regression trees on the twenty-five quantile features."""
    encoder, model, names = fit_boosted_job(training_lines(read_history(spark, data_dir)))
    scored = _score(encoder, model, names, read_requests(spark, data_dir))
    return _write_and_read(spark, scored, _output(spark, "boosted_tree_forecast", output))


def forest_forecast(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """A 50-tree forest on jittered per-key medians; requests are scored without noise."""
    encoder, model, names = fit_forest_job(training_lines(read_history(spark, data_dir)))
    scored = _score(encoder, model, names, read_requests(spark, data_dir))
    return _write_and_read(spark, scored, _output(spark, "forest_forecast", output))


def depot_supply_plan(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The forest forecast added up to units per week, depot and product, per week and depot, and per week, as a table."""
    encoder, model, names = fit_forest_job(training_lines(read_history(spark, data_dir)))
    requests = read_requests(spark, data_dir)
    scored = model.transform(assemble(encoder.transform(requests.select("request_id", "week", *KEYS)), names))
    groups = ["week", "depot_id", "product_id"]
    totals = scored.groupingSets([groups, groups[:2], groups[:1]], *groups).agg(
        F.grouping_id().alias("_total"), F.count(F.lit(1)).alias("requests"), F.sum("prediction").alias("demand"))
    # The id tells totals from requests without a depot or product: it has a bit for each column summed over.
    level = F.when(F.col("_total") == 0, "product").when(F.col("_total") == 1, "depot").otherwise("week")
    path = _output(spark, "depot_supply_plan", output)
    totals.select(level.alias("level"), *groups, "requests", "demand").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def demand_intervals(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The forest forecast of every request with the range of demand in the leaves it rests on, also written as CSV."""
    with _kept(training_lines(read_history(spark, data_dir))) as lines:
        encoder, train, names = _encoded_training(lines, MEDIAN_STATS)
        noisy = _noisy(train, names)
        model = fit_forest(noisy, names, TARGET)
        requests = encoder.transform(read_requests(spark, data_dir).select("request_id", *KEYS))
        levels = {"p50" if name == "median" else name: level for name, level in QUANTILE_LEVELS.items()}
        found = leaf_intervals(model, noisy, requests, names, TARGET, "request_id", levels)
        path = _output(spark, "demand_intervals", output)
        found.select(*INTERVAL_SCHEMA.fieldNames()).write.mode("overwrite").option("header", True).csv(path)
    return read_csv_table(spark, path, INTERVAL_SCHEMA)


def permutation_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the forest's error on the last week grows when one key's feature is shuffled; fitted on earlier weeks."""
    fit, holdout, _ = last_week_split(read_history(spark, data_dir).where(F.col(TARGET).isNotNull()))
    encoder, model, names = fit_forest_job(training_lines(fit))
    lines = encoder.transform(training_lines(holdout).select("line_id", *KEYS, TARGET))
    return shuffled_importances(model, lines, names, TARGET, "line_id")


def csv_forest_forecast(spark: SparkSession, history_csv: str, requests_csv: str,
                        output: str | None = None) -> DataFrame:
    """The forest forecast from CSV files to a CSV folder ``id,demand``, returned with its median features."""
    requests = read_csv_table(spark, requests_csv, REQUEST_SCHEMA)
    encoder, model, names = fit_forest_job(training_lines(read_csv_table(spark, history_csv, HISTORY_SCHEMA)))
    features = encoder.transform(requests.select(F.col("request_id").alias("id"), *KEYS))
    forecast = model.transform(assemble(features, names)).select("id", *names, F.col("prediction").alias("demand"))
    write_forecast_csv(forecast, _output(spark, "csv_forest_forecast", output))
    return forecast


def tree_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each of the twenty features in the tree of the tree forecast."""
    _, model, names = fit_tree_job(training_lines(read_history(spark, data_dir)))
    return importances(spark, model, names)


def quantile_tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each of the twenty-five features in the tree of the quantile tree forecast."""
    _, model, names = fit_tree_job(training_lines(read_history(spark, data_dir)), FIVE_QUANTILE_STATS)
    return importances(spark, model, names)


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each of the five median features in the forest of the forest forecast."""
    _, model, names = fit_forest_job(training_lines(read_history(spark, data_dir)))
    return importances(spark, model, names)


def channel_median_stump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact one-split least-squares tree of demand on the channel median feature."""
    training = training_lines(read_history(spark, data_dir))
    encoder = QuantileTargetEncoder(("channel_id",), TARGET, MEDIAN_STATS).fit(training)
    encoded = encoder.transform(training.select("channel_id", TARGET))
    return stump(encoded, "channel_id_median", TARGET)


def _rmse(name: str, scored: DataFrame, pred: str, label: str = TARGET) -> DataFrame:
    err = F.col(pred) - F.col(label).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("lines"), F.sqrt(F.avg(err * err)).alias("rmse")).select(
        F.lit(name).alias("model"), "lines", "rmse")


def model_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE on the last week of the baselines, the tree and the forest fitted on earlier weeks."""
    # Copies share their week, so weeks are split first: that filter reaches the scan.
    fit, holdout, _ = last_week_split(read_history(spark, data_dir).where(F.col(TARGET).isNotNull()))
    fit, holdout = training_lines(fit), training_lines(holdout).select("line_id", *KEYS, TARGET)
    mean = fit.agg(F.avg(F.col(TARGET).cast("double"))).first()[0]
    rows = [_rmse("training_mean", holdout.withColumn("_p", F.lit(float(mean))), "_p")]
    prod = product_medians(fit).transform(holdout)
    rows.append(_rmse("product_median", prod, "product_id_median"))
    for name, job in (("tree", fit_tree_job), ("forest", fit_forest_job)):
        encoder, model, names = job(fit)
        scored = model.transform(assemble(encoder.transform(holdout).select(TARGET, *names), names))
        rows.append(_rmse(name, scored, "prediction"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _holdout_sql() -> str:
    return (
        f"WITH {TRAINING_LINES}, fit AS (SELECT * FROM training WHERE week < (SELECT max(week) FROM training)), "
        "holdout AS (SELECT * FROM training WHERE week = (SELECT max(week) FROM training)), "
        "stats AS (SELECT product_id, median(demand)::DOUBLE AS m FROM fit WHERE product_id IS NOT NULL "
        "GROUP BY product_id), prior AS (SELECT median(demand)::DOUBLE AS m, avg(demand)::DOUBLE AS mean FROM fit)\n"
        "SELECT 'training_mean' AS model, count(*) AS lines, sqrt(avg((p.mean - h.demand) ^ 2)) AS rmse "
        "FROM holdout h CROSS JOIN prior p\nUNION ALL\n"
        "SELECT 'product_median', count(*), sqrt(avg((coalesce(s.m, p.m) - h.demand) ^ 2)) FROM holdout h "
        "LEFT JOIN stats s ON h.product_id = s.product_id CROSS JOIN prior p"
    )


# Reference for the two exact rows of model_holdout_rmse (the learned rows are checked by laws).
HOLDOUT_BASELINE_RMSE_SQL = _holdout_sql()
