"""Token ids of a corpus in ORC files, in order of document id.

ORC stores ids in integer run-length encoding, splits files into stripes that tasks read in
parallel, and keeps row indexes and a Bloom filter on the document id, so a lookup of a few
documents skips most stripes. Each file also holds its place among the files and each document's
token offset within its file; readers turn these into positions in the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.llm.common import read_table
from weekcast.llm.tokens import shared_encoder, tokenizer_file
from weekcast.session import job_dir

STRIPE_BYTES = 64 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode ``docs`` and write them at ``path``, ascending by id, nulls first.

    A null text is only ``end_id``. Rows that repeat an id stay rows of their own, ordered by a hash
    of their texts. ``path`` must not exist yet. An empty table gives a folder without token files.
    """
    numbers = [T.StructField(name, T.LongType()) for name in ("part", "start", "n_tokens")]
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), *numbers,
                           T.StructField("ids", T.ArrayType(T.IntegerType(), False))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, total = shared_encoder(tokenizer_path, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            encoded = encoder.encode(batch.column(1))
            for at in range(0, batch.num_rows, 500):  # bounds what a batch of ids takes
                some, ids = batch.slice(at, 500), encoded[at:at + 500]
                ends = np.cumsum([0] + [len(one) // 4 for one in ids])
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    some.column(0), pa.array(np.full(len(ids), part)), pa.array(total + ends[:-1]),
                    pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                    names=schema.names)
                total += int(ends[-1])

    order = ["doc_id", F.xxhash64("text")]  # the same in every run, and rows without an id need not share a task
    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange(
        *order).sortWithinPartitions(*order)
    (ordered.mapInArrow(encode, schema).write.option("orc.bloom.filter.columns", "doc_id")
     .option("orc.create.index", "true").option("orc.stripe.size", STRIPE_BYTES)
     .option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and ids of each document.

    Filters on doc_id reach the files' indexes and Bloom filters.
    """
    rows = spark.read.orc(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).select(
        "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset"))
    # Two numbers for each file, so small enough to broadcast at any size of the corpus.
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")


def ids_crc32(ids: Column) -> Column:
    """Checksum of an array of ids as little-endian unsigned 32-bit integers."""
    @F.pandas_udf("long")
    def checksum(column: pd.Series) -> pd.Series:
        return column.map(lambda one: zlib.crc32(np.asarray(one).astype("<u4").tobytes())).astype("int64")

    return checksum(ids)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and read them back with positions and checksums."""
    path = job_dir(spark, "llm/token-files", fresh=True)
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32(F.col("ids")).alias("ids_crc32"))
