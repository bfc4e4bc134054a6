"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a share of the word budget by its weight, at most ``max_repeats`` times its own
size; what a capped source leaves is shared among the others. A source then gives whole epochs of
its documents first, and fills the rest of its target with the documents of smallest exponential
key. Keys are scaled by a quality weight (Efraimidis and Spirakis), so better text comes first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.llm.common import read_table, word_count, written

#: Sources up to which their table (a few numbers for each) is broadcast.
BROADCAST_SOURCES = 100_000


def letter_share(text: Column) -> Column:
    """Share of letters in a text, from 0.1 up: prose weighs more than markup, numbers and junk."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return F.greatest(F.coalesce(letters / F.nullif(F.length(text), F.lit(0)), F.lit(0.0)), F.lit(0.1))


def _draw_key(row_id: Column, quality: Column, seed: int) -> Column:
    """Exponential key with rate ``quality``: the same for the same id, seed and text."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id), 11) + 0.5) / float(2**53)
    return -F.log(uniform) / quality


def _with_targets(sources: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Add each source's target: weights repeat over the sources in code point order, null last.

    With sources ordered by cap / weight, the level that all uncapped sources share is the largest
    of (words left) / (weight left) over the prefixes of capped sources.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(order - 1, F.lit(len(weights))) + 1).cast("int"))
    capped = sources.withColumns({"weight": weight, "cap": F.col("source_size") * float(max_repeats)})
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = F.max("level").over(everything)
    return (capped.withColumn("level", left / F.sum("weight").over(onward))
            .withColumn("target", F.least("cap", level * F.col("weight"))).drop("level", "cap", "weight"))


def plan_mix(sized: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """One row per source: its size, target, whole epochs and the last key the fractional epoch takes.

    ``sized`` holds id, source, size, quality and key. A source's documents are summed in key order
    in about as many slices of the key range as a slice has documents, so no task needs a whole
    source.
    """
    sources = written(_with_targets(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"),
        F.avg("quality").alias("mean_quality")), weights, max_repeats), "mix-sources")
    ratio = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    sources = sources.withColumn("epochs", F.floor(ratio)).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    slices = F.ceil(F.sqrt("documents"))
    # 1 - exp(-key) is even over [0, 1) for documents of mean quality.
    share = 1 - F.exp(-F.col("key") * F.col("mean_quality"))
    keyed = with_source(sized, sources).withColumn("slice", F.least(F.floor(share * slices), slices - 1))
    sums = keyed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("source").alias("of_source"), F.col("slice").alias("of_slice"),
                          F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("offset"))
    in_order = Window.partitionBy("source", "slice").orderBy("key", "id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    summed = keyed.withColumn("before", F.coalesce(F.sum("size").over(in_order), F.lit(0))).join(
        offsets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
    middle = F.col("offset") + F.col("before") + F.col("size") / 2
    last = summed.where(middle < F.col("rest")).groupBy("source").agg(F.max("key").alias("last_key"))
    return written(sources.join(last.withColumnRenamed("source", "of_source"),
                                F.col("source").eqNullSafe(F.col("of_source")), "left").select(
        "source", "source_size", "target", "epochs", "last_key"), "mix-plan")


def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each row to its source's numbers."""
    sources = sources.withColumnRenamed("source", "named")
    if sources.count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    return rows.join(sources, F.col("source").eqNullSafe(F.col("named"))).drop("named")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: id, source, size, source_size, target, repeats, taken.

    Sizes are words. A null text has size 0; a null source is a source of its own, last in order.
    Rows with the same id share a key and are taken alike. An empty table gives an empty result.
    """
    sized = written(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        letter_share(F.col(text_col)).alias("quality")).withColumn(
        "key", _draw_key(F.col("id"), F.col("quality"), seed)), "mix-sizes")
    repeats = F.col("epochs") + F.coalesce(F.col("key") <= F.col("last_key"), F.lit(False)).cast("long")
    return with_source(sized, plan_mix(sized, weights, max_repeats)).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        repeats.alias("repeats"), (F.col("size") * repeats).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3, seed: int = 17,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each document's row as often as the mix takes it, columns unchanged."""
    quality = letter_share(F.col(text_col))
    keyed = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"),
                        _draw_key(F.col(id_col), quality, seed).alias("key"))
    sized = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                word_count(F.col(text_col)).alias("size"), quality.alias("quality")).withColumn(
        "key", _draw_key(F.col("id"), F.col("quality"), seed)), "mix-sizes")
    repeats = F.col("epochs") + F.coalesce(F.col("key") <= F.col("last_key"), F.lit(False)).cast("long")
    return with_source(keyed, plan_mix(sized, weights, max_repeats)).select(
        "row", F.explode(F.array_repeat(F.lit(0), repeats.cast("int"))).alias("copy")).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed with source weights 1, 2, 3, repeating."""
    return mix_sources(read_table(spark, data_dir, "documents"))
