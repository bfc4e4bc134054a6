"""Parsing raw comma-separated delivery extracts.

Each input row is one text line of an extract file (file_name, line_no, text).
A file is accepted when its first line, after dropping a leading byte-order
mark and surrounding blanks and carriage returns, equals the expected header
(ignoring case); a file with a missing, reordered or unknown header cannot be
trusted, and every line of it is rejected. Data lines (line 2 on) of accepted
files that are blank are skipped; the others split at commas outside double
quotes into exactly eleven fields, each trimmed and stripped of one enclosing
pair of quotes, and every value must be well formed. All rules are Spark SQL
expressions, so parsing runs in generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.schemas import EXTRACT_FIELDS, EXTRACT_HEADER

# A field with the comma before it: runs outside quotes, and quoted runs that end at a quote or with
# the line. Possessive, so lines with thousands of quotes neither backtrack nor overflow the stack.
QUOTED_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
# Blanks and carriage returns, trimmed at either end of a field or line.
EDGE_CHARS = " \t\r"
WHOLE_NUMBER = r"\A[0-9]+\z"
DECIMAL = r"\A([0-9]+\.?[0-9]*|\.[0-9]+)\z"

ID_FIELDS = ("week", "depot_id", "channel_id", "route_id", "client_id", "product_id")
COUNT_FIELDS = ("sold_units", "returned_units", "demand")
AMOUNT_FIELDS = ("sold_amount", "returned_amount")

# Rejection reasons.
BAD_HEADER = "bad_header"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


def _strip(c):
    return F.btrim(c, F.lit(EDGE_CHARS))


def header_accepted(text) -> F.Column:
    """True when a first line is the expected header."""
    no_bom = F.regexp_replace(text, "^﻿", "")
    return F.lower(_strip(no_bom)) == F.lit(EXTRACT_HEADER)


def _field(fields, i: int):
    raw = _strip(F.try_element_at(fields, F.lit(i + 1)))
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    return F.when(quoted, F.substr(raw, F.lit(2), F.length(raw) - 2)).otherwise(raw)


def _whole(v, type_name: str, allow_empty: bool):
    parsed = F.when(v.rlike(WHOLE_NUMBER), v.try_cast(type_name))
    ok = parsed.isNotNull()
    if allow_empty:
        ok = ok | (v == F.lit(""))
    return parsed, ok


def _amount(v):
    parsed = F.when(v.rlike(DECIMAL), v.try_cast("double"))
    return parsed, parsed.isNotNull() | (v == F.lit(""))


def spread(lines: DataFrame) -> DataFrame:
    """Lines of a plain scan spread over every core when they arrive in fewer partitions.

    Parsing costs far more per line than reading, so an input that fits in
    fewer scan splits than the cluster has cores is dealt round-robin to all
    of them. Such an input is at most one split per core in size; a large
    input already arrives in many splits and is left as it is, with no
    shuffle.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def classify_lines(lines: DataFrame, broadcast_files: int = 1_000_000) -> DataFrame:
    """Every extract line with its outcome and typed fields.

    Adds ``status`` ('header', 'accepted', 'blank', 'bad_header',
    'field_count' or 'bad_value'), ``header_ok`` of its file, and the eleven
    typed fields (null unless accepted). The header of each file is found
    with one aggregate over first lines and joined back by file name. The
    verdict table has one row per file; it is broadcast when its counted size
    is at most ``broadcast_files`` rows, so the lines of a huge file are never
    shuffled into one task; beyond that the join is left to AQE, which splits
    skewed partitions.
    """
    headers = lines.where(F.col("line_no") == 1).groupBy("file_name").agg(
        F.bool_or(header_accepted(F.col("text"))).alias("header_ok"))
    if headers.count() <= broadcast_files:
        headers = F.broadcast(headers)
    df = lines.join(headers, "file_name", "left").withColumn("header_ok", F.coalesce("header_ok", F.lit(False)))
    # Lines without a double quote (nearly all) split on plain commas; only
    # quoted lines pay for the quote-aware pattern.
    fields = F.when(F.instr(F.col("text"), '"') > 0, F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(QUOTED_FIELD), 1)).otherwise(
        F.split(F.col("text"), ",", -1))
    df = df.withColumn("_fields", fields)
    df = df.withColumns({f"_f_{name}": _field(F.col("_fields"), i) for i, name in enumerate(EXTRACT_FIELDS)})
    values = {name: F.col(f"_f_{name}") for name in EXTRACT_FIELDS}
    typed = {}
    checks = []
    for name in EXTRACT_FIELDS:
        v = values[name]
        if name in ID_FIELDS:
            parsed, ok = _whole(v, "int" if name == "week" else "bigint", allow_empty=False)
        elif name in COUNT_FIELDS:
            parsed, ok = _whole(v, "bigint", allow_empty=True)
        else:
            parsed, ok = _amount(v)
        typed[f"_v_{name}"] = parsed
        checks.append(ok)
    all_ok = checks[0]
    for c in checks[1:]:
        all_ok = all_ok & c
    blank = _strip(F.col("text")) == F.lit("")
    status = (
        F.when(~F.col("header_ok"), F.lit(BAD_HEADER))
        .when(F.col("line_no") == 1, F.lit("header"))
        .when(blank, F.lit("blank"))
        .when(F.size("_fields") != len(EXTRACT_FIELDS), F.lit(FIELD_COUNT))
        .when(~all_ok, F.lit(BAD_VALUE))
        .otherwise(F.lit("accepted"))
    )
    df = df.withColumns(typed).withColumn("status", status)
    accepted = F.col("status") == "accepted"
    return df.select(
        "file_name", "line_no", "text", "header_ok", "status",
        *[F.when(accepted, F.col(f"_v_{n}")).alias(n) for n in EXTRACT_FIELDS],
    )


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Typed delivery rows of accepted lines."""
    return classified.where(F.col("status") == "accepted").select("file_name", "line_no", *EXTRACT_FIELDS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with their reason and their text as stored."""
    return classified.where(F.col("status").isin(BAD_HEADER, FIELD_COUNT, BAD_VALUE)).select(
        "file_name", "line_no", F.col("status").alias("reason"), "text")


def file_summary(classified: DataFrame) -> DataFrame:
    """Per file: lines, header accepted, and lines accepted, rejected and skipped blank."""
    s = F.col("status")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bool_or("header_ok").alias("header_ok"),
        F.count_if(s == "accepted").alias("accepted"),
        F.count_if(s.isin(BAD_HEADER, FIELD_COUNT, BAD_VALUE)).alias("rejected"),
        F.count_if(s == "blank").alias("blank"),
    )
