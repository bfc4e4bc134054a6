"""Document fingerprints that add up: homomorphic hashes of the paragraphs of a text.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of its paragraphs' vectors,
each component modulo a power of two. So the order of paragraphs does not matter, and a paragraph is
added to or taken out of a fingerprint without reading the rest of the text. A paragraph's vector is
itself a sum: hashes of the paragraph and of its runs of five words each draw +1 or -1 for every
component. The angle between two fingerprints therefore tells how much text they share.

Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.llm.common import read_table

COMPONENTS = 64       # one for each bit of a hash
MODULUS = 1 << 24
RUN = 5               # words
_HALVES = (1 << 32) + 1     # the lowest bit of each half of a 64-bit integer
_BLANKS = r"[\x20\x09-\x0D]+"


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys``, which must tell the rows apart, and ``fingerprint``, an array of ``COMPONENTS`` sums.

    Lines are paragraphs; lines without a word do not count. A text without words, null included, has
    zeros only. If ``texts`` is already dealt out by one of the keys, nothing is shuffled.
    """
    lines = texts.select(*keys, F.explode_outer(F.split(text_col, "\n")).alias("_line")).select(
        *keys, F.btrim("_line", F.lit(" \t\x0b\x0c\r")).alias("_paragraph"))
    words = lines.select(*keys, "_paragraph", F.split("_paragraph", _BLANKS).alias("_words"))
    # Place -1 stands for the paragraph itself, the others for the runs that start there.
    places = F.when(F.col("_paragraph") != "", F.sequence(F.lit(-1), F.greatest(F.size("_words") - RUN, F.lit(0))))
    run = F.xxhash64(*[F.get("_words", F.col("_place") + place) for place in range(RUN)])
    hashed = words.select(*keys, "_paragraph", "_words", F.explode_outer(places).alias("_place")).select(
        *keys, "_place", F.when(F.col("_place") < 0, F.xxhash64("_paragraph")).when(F.col("_place") >= 0, run).otherwise(0).alias("_hash"))
    # Each sum counts two bits, one in either half.
    sums = hashed.groupBy(*keys).agg(F.count("_place").alias("_drawn"), *[
        F.sum(F.shiftrightunsigned("_hash", bit).bitwiseAND(F.lit(_HALVES))).alias(f"_bit{bit}") for bit in range(32)])
    ones = [part for bit in range(32) for part in (
        F.col(f"_bit{bit}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"_bit{bit}", 32))]
    return sums.select(*keys, F.array(*[F.pmod(2 * one - F.col("_drawn"), F.lit(MODULUS)) for one in ones]).alias("fingerprint"))


def added(fingerprint: Column, more: Column) -> Column:
    """Fingerprint of two texts' paragraphs together."""
    return F.zip_with(fingerprint, more, lambda a, b: F.pmod(a + b, F.lit(MODULUS)))


def removed(fingerprint: Column, less: Column) -> Column:
    """Fingerprint of a text without the paragraphs of another."""
    return F.zip_with(fingerprint, less, lambda a, b: F.pmod(a - b, F.lit(MODULUS)))


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: about the share of word runs that two texts have in common; 1 for equal fingerprints only."""
    def signed(x: Column) -> Column:
        return (x - F.when(x >= MODULUS // 2, MODULUS).otherwise(0)).cast("double")

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda i, j: signed(i) * signed(j)), F.lit(0.0), lambda total, one: total + one)

    cosine = F.try_divide(product(a, b), F.sqrt(product(a, a)) * F.sqrt(product(b, b)))
    return F.when(a == b, 1.0).otherwise(F.least(F.greatest(F.coalesce(cosine, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)))


def digits(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda one: F.lpad(F.hex(one), 6, "0")), ""))


def in_falling_order(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranges: int | None = None) -> DataFrame:
    """Rows (range, place, id, text, next_text, guest): every document beside the next lower id's, the first after the last.

    Ids are integers. Rows without one come last, in the order of a hash of their text, which also decides
    between equal ids. Ranges of ids are ordered apart from each other. Each range ends with a ``guest``,
    the document that opens the next range.
    """
    ranges = ranges or 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = [step / ranges for step in range(1, ranges)]
    falling = F.bitwise_not(F.col(id_col).cast("long"))
    cuts = docs.agg(F.percentile_approx(falling.cast("double"), levels, 100 * ranges)).first()[0] or []
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("hash"),
                       falling.cast("double").alias("number"), F.coalesce(falling, F.xxhash64(text)).alias("order"))
    found = Bucketizer(splits=[float("-inf"), *sorted({0.0, *cuts}), float("inf")], inputCol="number", outputCol="bucket",
                       handleInvalid="keep").transform(rows)
    # Rows without an id are dealt to ranges of their own by the upper bits of their hash.
    dealt = found.withColumn("range", F.when(F.col("id").isNull(), ranges + F.floor(
        (F.col("hash") / 2.0**63 + 1) / 2 * ranges)).otherwise(F.col("bucket")).cast("int")).drop("number", "bucket")
    # One row for each range.
    by_range = Window.orderBy("range")
    openers = dealt.groupBy("range").agg(F.min("order").alias("opens")).select(
        F.col("range").alias("opened"), "opens", F.coalesce(F.lag("range").over(by_range), F.max("range").over(
            by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("before"))
    stays = F.struct(F.lit(False).alias("guest"), F.col("range").alias("range"))
    visits = F.struct(F.lit(True).alias("guest"), F.col("before").alias("range"))
    copies = dealt.join(F.broadcast(openers), F.col("range") == F.col("opened")).select(
        "id", "text", "hash", "order", F.explode(F.when(F.col("order") == F.col("opens"), F.array(stays, visits)).otherwise(
            F.array(stays))).alias("at")).select("id", "text", "hash", "order", "at.guest", "at.range")
    inside = Window.partitionBy("range").orderBy("guest", "order", "hash")
    return copies.select("range", F.row_number().over(inside).alias("place"), "id", "text",
                         F.lead("text").over(inside).alias("next_text"), "guest")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and of the next document.

    The edited copy ends with the start of the next document in place of its own last third.
    """
    rows = in_falling_order(read_table(spark, data_dir, "documents"))
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring("next_text", F.lit(1), third))
    versions = rows.withColumn("edited", edited).select(
        "range", "place", "id", "guest", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.posexplode(F.when(F.col("guest"), F.array("text")).otherwise(F.array("text", "edited"))).alias("version", "text"))
    keys = ["range", "place", "version", "id", "guest", "n_chars", "edited_sha256"]
    # A document is followed by its edited copy, and that by the next document.
    after = Window.partitionBy("range").orderBy("place", "version")
    found = fingerprints(versions, keys).withColumns({
        "edited": F.lead("fingerprint", 1).over(after), "next": F.lead("fingerprint", 2).over(after)})
    return found.where("version = 0 and not guest").select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", digits(F.col("fingerprint")).alias("fingerprint"),
        digits(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"))
