"""Streams of requests: scored with the baseline forecast, or encoded with the latest statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekcast.operators.encoding import FIVE_QUANTILE_STATS, QuantileTargetEncoderModel, feature_names
from weekcast.schemas import KEYS, REQUEST_SCHEMA
from weekcast.streaming.versions import latest_version


def read_request_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Requests landing as Parquet files in ``source``."""
    return (spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def run_scoring_stream(spark: SparkSession, model: QuantileTargetEncoderModel, source: str, output: str,
                       checkpoint: str, files_per_batch: int = 1, available_now: bool = True):
    """Append (request_id, product_id, product_id_median) for every arriving request.

    ``model`` holds statistics fitted once on the full history; each batch is
    a stream-static lookup. The Parquet file sink commits each batch in its
    log, so after a restart no request is scored twice and none is skipped.
    """
    scored = model.transform(read_request_stream(spark, source, files_per_batch).select(
        "request_id", "product_id")).select("request_id", "product_id", "product_id_median")
    writer = (scored.writeStream.outputMode("append").format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def encode_batch(spark: SparkSession, batch: DataFrame, statistics: str, output: str, batch_id: int) -> None:
    """Write a batch's features, by the latest statistics, to its own folder, replacing an earlier try."""
    model = QuantileTargetEncoderModel.load(spark, latest_version(spark, statistics), stats=FIVE_QUANTILE_STATS)
    model.transform(batch.select("request_id", *KEYS)).select(
        "request_id", *feature_names(KEYS, FIVE_QUANTILE_STATS)).write.mode("overwrite").parquet(
        f"{output}/batch_id={batch_id}")


def run_feature_stream(spark: SparkSession, statistics: str, source: str, output: str, checkpoint: str,
                       files_per_batch: int = 1, available_now: bool = True):
    """Append the twenty-five quantile features of every arriving request to the table at ``output``.

    Each batch takes the statistics last published in ``statistics`` (see ``run_summary_stream``) and
    writes its own folder ``batch_id=<n>``. A batch repeated after a stop replaces that folder, so no
    request is encoded twice or skipped.
    """
    def encode(batch: DataFrame, batch_id: int) -> None:
        encode_batch(spark, batch, statistics, output, batch_id)

    writer = read_request_stream(spark, source, files_per_batch).writeStream.foreachBatch(encode).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
