"""Find secrets in texts, linking the parts of credentials that are written apart.

Patterns of two strengths are searched. Strong ones are secrets on their own. Weak ones are parts of
a credential (who: an account or key id; what: a bare key; where: an endpoint) and count only if
complementary parts stand within ``SCOPE`` characters of each other. Everything runs in Spark's own
expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.llm.common import read_table, row_key, written

SCOPE = 300
MASK = "[SECRET]"

#: kind: pattern, the group whose length counts, the least length. Matches that are too short are dropped,
#: but still use up their text.
STRONG = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WEAK = {
    "account": (r"""\b(?i:user|username|login|account|client_id|access_key_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", 0, 1),
    "secret_key": (r"(?<![A-Za-z0-9/+=])(?=[A-Za-z/+]*[0-9])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", 0, 1),
    "endpoint": (r"\b(?:https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>|]+", 0, 1),
}
KINDS = {**STRONG, **WEAK}
ORDER = {kind: place for place, kind in enumerate(KINDS)}

#: What each kind is a part of, and the parts of which a weak kind needs one nearby.
PART = {"assign": "what", "access": "who", "hex": "what", "account": "who", "secret_key": "what", "endpoint": "where"}
NEEDS = {"account": ["what"], "secret_key": ["who", "where"], "endpoint": ["what"]}


def _hits(text: Column, kind: str) -> Column:
    """For each match of a kind in order: characters since the match before, characters of the match, long enough."""
    pattern, group, least = KINDS[kind]
    regex = F.lit(pattern)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all(text, regex, 0), F.length)
    valid = F.transform(F.regexp_extract_all(text, regex, group), lambda value: F.length(value) >= least)
    hits = F.arrays_zip(F.slice(gaps, 1, F.size(sizes)).alias("gap"), sizes.alias("size"), valid.alias("valid"))
    return F.when(F.rlike(text, regex), hits)


def _near(parts: DataFrame) -> DataFrame:
    """The weak parts that have a complementary part in scope.

    The interval join works on cells of ``SCOPE`` characters. A cell keeps only the first and last
    start of each part, which decide whether a start in the next or previous cell is in scope, so
    rows stay in proportion to the parts.
    """
    cell = F.floor(F.col("start") / SCOPE)
    names = ["who", "what", "where"]
    part = reduce(lambda found, kind: found.when(F.col("kind") == kind, PART[kind]), PART, F).alias("part")
    cells = parts.select("key", "start", cell.alias("cell"), part).groupBy("key", "cell").agg(*[
        found(F.when(F.col("part") == name, F.col("start"))).alias(f"{end}_{name}")
        for name in names for end, found in (("first", F.min), ("last", F.max))])
    weak = parts.where(F.col("kind").isin(list(WEAK)))
    asking = weak.select("*", F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    in_scope = {name: (F.abs(F.col(f"first_{name}") - F.col("start")) <= SCOPE)
                | (F.abs(F.col(f"last_{name}") - F.col("start")) <= SCOPE) for name in names}
    linked = reduce(lambda found, kind: found.when(F.col("kind") == kind, reduce(
        Column.__or__, [F.coalesce(in_scope[name], F.lit(False)) for name in NEEDS[kind]])), NEEDS, F)
    return asking.join(cells, ["key", "cell"]).where(linked).select(*parts.columns).distinct()


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """All rows as (id, key), and the spans found as (key, kind, start, end) in code points, end exclusive.

    Rows equal in id and text share a key and its spans. A null text has no spans,
    and an empty table gives two empty results.
    """
    text = F.col(text_col)
    scanned = written(docs.select(F.col(id_col).alias("id"), row_key(F.col(id_col), text).alias("key"),
                                  *[_hits(text, kind).alias(kind) for kind in KINDS]), "secret-hits")
    found = scanned.where(F.coalesce(*KINDS).isNotNull()).dropDuplicates(["key"])
    hits = reduce(DataFrame.union, [found.where(F.col(kind).isNotNull()).select(
        "key", F.lit(kind).alias("kind"), F.posexplode(kind).alias("place", "hit")) for kind in KINDS])
    so_far = Window.partitionBy("key", "kind").orderBy("place")
    end = F.sum(F.col("hit.gap") + F.col("hit.size")).over(so_far)
    spans = written(hits.select("key", "kind", (end - F.col("hit.size")).alias("start"), end.alias("end"), "hit.valid")
                    .where("valid").drop("valid"), "secret-parts")
    return scanned.select("id", "key"), spans.where(F.col("kind").isin(list(STRONG))).union(_near(spans))


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with each secret replaced by ``MASK``; overlapping spans are replaced as one."""
    _, spans = secret_spans(docs, id_col, text_col)
    in_order = Window.partitionBy("key").orderBy("start", "end")
    fresh = F.col("start") > F.coalesce(F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    merged = (spans.withColumn("fresh", fresh.cast("int")).withColumn("run", F.sum("fresh").over(
        in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end")))
    cuts = merged.groupBy(F.col("key").alias("cut_key")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    rows = docs.select(F.struct("*").alias("row"), row_key(F.col(id_col), F.col(text_col)).alias("key")).join(
        cuts, F.col("key") == F.col("cut_key"), "left")
    text = F.col("row")[text_col]
    # The text before each cut, from the end of the cut before it, and the text after the last.
    before = F.transform(F.col("cuts"), lambda cut, place: F.concat(F.substring(
        text, F.when(place == 0, F.lit(0)).otherwise(F.col("cuts")[place - 1]["end"]).cast("int") + 1,
        (cut["start"] - F.when(place == 0, F.lit(0)).otherwise(F.col("cuts")[place - 1]["end"])).cast("int")), F.lit(MASK)))
    rest = F.substring(text, F.element_at("cuts", -1)["end"].cast("int") + 1, F.length(text))
    masked = F.when(F.col("cuts").isNull(), text).otherwise(F.concat(F.array_join(before, ""), rest))
    return rows.select(*[masked.alias(name) if name == text_col else F.col("row")[name].alias(name) for name in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    rows, spans = secret_spans(read_table(spark, data_dir, "documents"))
    place = reduce(lambda found, kind: found.when(F.col("kind") == kind, ORDER[kind]), ORDER, F)
    named = F.concat_ws(":", "kind", F.col("start").cast("string"), F.col("end").cast("string"))
    strong = F.col("kind").isin(list(STRONG))

    def joined(item: Column) -> Column:
        return F.array_join(F.transform(F.sort_array(F.collect_list(item)), lambda one: one["name"]), ",")

    item = F.struct("start", place.alias("place"), named.alias("name"))
    texts = spans.groupBy(F.col("key").alias("found_key")).agg(
        *[F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}") for kind in STRONG],
        joined(F.when(strong, item)).alias("base"), joined(item).alias("spans"))
    found = rows.join(texts, F.col("key") == F.col("found_key"), "left")
    return found.select(F.col("id").alias("doc_id"), *[F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in STRONG],
                        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
                        F.coalesce("spans", F.lit("")).alias("spans"))
