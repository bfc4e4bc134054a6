"""The weekly run: new raw extracts into the training data, a new fit, and a new forecast of every request."""

from __future__ import annotations

from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.encoding import QUARTILE_RANGE_STATS, QuantileTargetEncoderModel
from weekcast.operators.models import assemble
from weekcast.plans.extracts import ingest
from weekcast.plans.forecasts import fit_tree_job
from weekcast.schemas import EXTRACT_ROW_SCHEMA, KEYS, TARGET
from weekcast.session import job_dir
from weekcast.sources.csv import write_forecast_csv
from weekcast.sources.history import distinct_lines
from weekcast.sources.tables import read_history, read_requests


def extract_forecast_refresh(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Features and tree forecast of every request, trained on the history and all accepted extract lines.

    Below ``output`` lie the tables ``accepted``, ``quarantine`` and ``training``, the saved
    ``statistics`` and ``model`` that score the requests, and the CSV folder ``forecast``; a rerun
    replaces them. Extract lines have no line id: their file and line number tell them apart.
    """
    base = output or job_dir(spark, "extract_forecast_refresh", fresh=True)
    ingest(spark, data_dir, f"{base}/accepted", f"{base}/quarantine")
    accepted = spark.read.schema(EXTRACT_ROW_SCHEMA).parquet(f"{base}/accepted")
    distinct_lines(read_history(spark, data_dir)).unionByName(accepted, allowMissingColumns=True).write.mode(
        "overwrite").parquet(f"{base}/training")

    training = spark.read.parquet(f"{base}/training").where(F.col(TARGET).isNotNull())
    encoder, model, names = fit_tree_job(training)
    encoder.write_statistics(f"{base}/statistics")
    model.write().overwrite().save(f"{base}/model")

    encoder = QuantileTargetEncoderModel.load(spark, f"{base}/statistics", stats=QUARTILE_RANGE_STATS)
    model = DecisionTreeRegressionModel.load(f"{base}/model")
    features = encoder.transform(read_requests(spark, data_dir).select(F.col("request_id").alias("id"), *KEYS))
    forecast = model.transform(assemble(features, names)).select("id", *names, F.col("prediction").alias("demand"))
    write_forecast_csv(forecast, f"{base}/forecast")
    return forecast
