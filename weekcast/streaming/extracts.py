"""Stream of extract files: validate each whole file as it lands, append rows and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.schemas import EXTRACT_LINE_SCHEMA
from weekcast.sources.extracts import accepted_rows, classify_lines, file_summary, quarantined_lines
from weekcast.streaming.history import table_exists


def read_extract_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Extract lines landing in ``source``; each landed file must hold whole extract files."""
    return (spark.readStream.schema(EXTRACT_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def ingest_batch(spark: SparkSession, batch: DataFrame, accepted: str, quarantine: str, files: str,
                 batch_id: int) -> None:
    """Validate the extract files of one batch and append their outcome.

    Files already recorded in the ``files`` log by an earlier batch are
    skipped, so a file that lands twice yields its rows once. Accepted rows,
    quarantined lines and the per-file log go to the batch's own folders
    ``batch_id=<n>``, replaced when a batch is retried after a stop.
    """
    lines = batch.dropDuplicates(["file_name", "line_no"])
    if table_exists(spark, files):
        done = spark.read.schema("file_name string, batch_id long").parquet(files).where(F.col("batch_id") < batch_id).select("file_name")
        lines = lines.join(done, "file_name", "left_anti")
    classified = classify_lines(lines).persist()
    try:
        accepted_rows(classified).write.mode("overwrite").parquet(f"{accepted}/batch_id={batch_id}")
        quarantined_lines(classified).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        file_summary(classified).write.mode("overwrite").parquet(f"{files}/batch_id={batch_id}")
    finally:
        classified.unpersist()


def run_extract_stream(spark: SparkSession, source: str, accepted: str, quarantine: str, files: str,
                       checkpoint: str, files_per_batch: int = 1, available_now: bool = True):
    """Ingest extract files as they land into the delivery and quarantine tables."""
    stream = read_extract_stream(spark, source, files_per_batch)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, accepted, quarantine, files, batch_id)

    writer = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
