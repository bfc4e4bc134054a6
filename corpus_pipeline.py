"""From raw documents to packed training windows, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.cleaning import clean_documents
from weekcast.llm.common import read_table, written
from weekcast.llm.mixing import mixed_documents
from weekcast.llm.packing import pack_documents
from weekcast.llm.secrets import mask_secrets
from weekcast.llm.simhash import drop_near_duplicates
from weekcast.llm.tokens import tokenizer_file


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring n_chars up to date where a stage has changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines; documents that fail as a whole go."""
    return _with_length(clean_documents(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return _with_length(mask_secrets(docs))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training windows."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("quality rules", quality_rules), ("near duplicates", near_duplicates), ("secrets", secrets),
          ("source mix", mixing), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each one reads what the stage before it has written.

    The table ``documents`` holds doc_id, text, source and n_chars; other columns are carried along.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
