"""Near-duplicate documents by SimHash.

Fingerprints within ``max_distance`` bits of each other are linked. To find the links, a fingerprint
is embedded as the bit counts of its 2-bit segments. Counts are kept in unary (0, 1, 2 as 00, 01,
11), so the bits in which two embeddings differ are their Manhattan distance, which never exceeds
the Hamming distance of the fingerprints. The embedding is cut into parts, enough that linked
fingerprints are at most one step apart in some part. Each part is a grid: fingerprints that share a
cell or lie in cells one step apart are compared, first by Manhattan distance, then exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.common import read_table, row_key, written
from weekcast.llm.components import connected_components

_PAIRS = 0x5555555555555555  # the lower bit of each 2-bit segment


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """64-bit SimHash over word shingles, as a signed integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    digest, size = xxhash.xxh64_intdigest, words_per_shingle
    shingles = map(b" ".join, zip(*[words[i:] for i in range(size)])) if len(words) >= size else [b" ".join(words)]
    hashes = np.fromiter((digest(shingle, 42) for shingle in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, words_per_shingle: int = 3) -> Column:
    """Column of ``fingerprint``."""
    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(one, words_per_shingle) for one in texts], dtype="int64")

    return of_texts(text)


def _embedding(print_: Column) -> Column:
    """Bit counts of the 2-bit segments, in unary."""
    low, high = print_.bitwiseAND(F.lit(_PAIRS)), F.shiftrightunsigned(print_, 1).bitwiseAND(F.lit(_PAIRS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints in column ``print`` that differ in at most ``max_distance`` bits."""
    parts = 1
    while 2 * parts <= max_distance:
        parts *= 2
    width = 64 // parts
    mask = F.lit((1 << width) - 1 if width < 64 else -1)
    embedded = prints.select("print", _embedding(F.col("print")).alias("counts"))
    cells = embedded.select("print", "counts", F.posexplode(F.array(*[
        F.shiftrightunsigned("counts", part * width).bitwiseAND(mask) for part in range(parts)])).alias("part", "cell"))

    # One step up in a segment: 00 becomes 01, 01 becomes 11; a full segment gives the cell itself again.
    steps = F.expr(f"""array_distinct(concat(array(cell), transform(sequence(0, {width - 2}, 2), s ->
        cell | shiftleft(if((shiftrightunsigned(cell, s) & 1L) = 0L, 1L, 2L), s))))""")
    visits = cells.select(F.col("print").alias("other"), F.col("counts").alias("other_counts"), "part",
                          F.col("cell").alias("home"), F.explode(steps).alias("cell"))
    near = (F.bit_count(F.col("counts").bitwiseXOR(F.col("other_counts"))) <= max_distance) & (
        F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_distance)
    once = (F.col("home") != F.col("cell")) | (F.col("print") < F.col("other"))
    return cells.join(visits, ["part", "cell"]).where(near & once).select(
        F.least("print", "other").alias("a"), F.greatest("print", "other").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, fingerprint, row_key, component and component_id, the smallest id that links reach from it.

    Texts without words, null included, share fingerprint 0. Ids that are null do not count for
    component_id unless a component has no other. ``component`` is a fingerprint of the component: it
    tells components apart whose ids are null or repeated. An empty table gives an empty result.
    """
    marked = written(docs.select(F.col(id_col).alias("id"), row_key(F.col(id_col), F.col(text_col)).alias("row_key"),
                                 fingerprints(F.col(text_col), words_per_shingle).alias("print")), "fingerprints")
    prints = marked.groupBy("print").agg(F.min("id").alias("first_id"))
    groups = connected_components(fingerprint_links(prints, max_distance)).withColumnRenamed("node", "print")
    members = prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    firsts = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = members.join(firsts, "component").select("print", "component", "component_id")
    return marked.join(found, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"),
                                              "row_key", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 3,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; columns unchanged.

    A document without an id stays only if its whole group has none.
    """
    groups = near_duplicate_groups(docs, words_per_shingle, max_distance, id_col, text_col)
    order = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), "row_key")
    kept = groups.groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.row_key").alias("kept_key"))
    rows = docs.select(F.struct("*").alias("row"), row_key(F.col(id_col), F.col(text_col)).alias("kept_key"))
    return rows.join(kept, "kept_key", "left_semi").dropDuplicates(["kept_key"]).select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint, as hexadecimal digits, and near-duplicate component of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
