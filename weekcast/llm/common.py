"""What several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.session import job_dir
from weekcast.sources.tables import table_path

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder, so that later steps neither compute it again nor
    lose it with an executor. The files go when the session ends."""
    spark = df.sparkSession
    folder = job_dir(spark, f"llm/{name}", fresh=True)
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_key(row_id: Column, text: Column) -> Column:
    """Tells rows apart that share a null or repeated id; rows with equal ids and texts have equal keys."""
    return F.concat_ws(":", row_id.cast("string"), F.hex(F.xxhash64(text)))
