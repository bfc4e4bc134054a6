"""Encoding jobs: delivery lines and requests as per-key demand statistics.

Training lines (distinct line ids with a known demand) fit the statistics;
delivery lines are encoded with their own demand part of their groups, and
requests are encoded with global fallbacks for null or unseen keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.as_of import encode_as_of
from weekcast.operators.checks import fallback_counts
from weekcast.operators.encoding import (
    FIVE_QUANTILE_STATS,
    LEGACY_QUANTILE_FALLBACK,
    MEDIAN_STATS,
    QUARTILE_RANGE_STATS,
    QuantileTargetEncoder,
    QuantileTargetEncoderModel,
    feature_names,
    materialize,
)
from weekcast.operators.jitter import jitter
from weekcast.operators.leave_one_out import leave_one_out_medians
from weekcast.operators.nested import nested_estimates
from weekcast.operators.row_ids import first_rows
from weekcast.plans._sql import DISTINCT_LINES, STAT_SQL, SUFFIX, TRAINING_LINES, encode_sql
from weekcast.schemas import KEYS, TARGET
from weekcast.sources.history import distinct_lines, last_week_split, training_lines
from weekcast.sources.tables import read_history, read_requests

# Row cap of the bounded read the capped jobs use.
DEFAULT_CAP = 70_000


def fit_encoder(training: DataFrame, stats: Sequence[str],
                fallback: Mapping[str, str] | None = None) -> QuantileTargetEncoderModel:
    """Fit per-key statistics of demand on training lines."""
    return QuantileTargetEncoder(KEYS, TARGET, stats, fallback).fit(training)


def encode_lines(spark: SparkSession, data_dir: str, stats: Sequence[str]) -> DataFrame:
    """Every distinct line, with per-key statistics fitted on all training lines."""
    history = read_history(spark, data_dir)
    model = fit_encoder(training_lines(history), stats)
    lines = distinct_lines(history.select("line_id", *KEYS))
    return model.transform(lines).select("line_id", *feature_names(KEYS, stats))


def encode_requests(spark: SparkSession, data_dir: str, stats: Sequence[str],
                    fallback: Mapping[str, str] | None = None) -> DataFrame:
    """Every request, with per-key statistics and global fallbacks."""
    model = fit_encoder(training_lines(read_history(spark, data_dir)), stats, fallback)
    requests = read_requests(spark, data_dir).select("request_id", *KEYS)
    return model.transform(requests).select("request_id", *feature_names(KEYS, stats))


def median_encode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key median demand of every delivery line: the unjittered forest features."""
    return encode_lines(spark, data_dir, MEDIAN_STATS)


MEDIAN_ENCODE_HISTORY_SQL = encode_sql("SELECT * FROM (WITH " + DISTINCT_LINES + " SELECT * FROM lines)",
                                       "line_id", MEDIAN_STATS)


def leave_one_out_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key median demand of each training line over the other lines, so no line sees its own demand."""
    lines = materialize(training_lines(read_history(spark, data_dir)).select("line_id", *KEYS, TARGET))
    return leave_one_out_medians(lines, KEYS, TARGET).select("line_id", *feature_names(KEYS, MEDIAN_STATS))


def as_of_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five quantiles per key for each training line, over earlier weeks only: no line sees its own or later demand."""
    lines = materialize(training_lines(read_history(spark, data_dir)).select("line_id", "week", *KEYS, TARGET))
    return encode_as_of(lines, KEYS, TARGET, FIVE_QUANTILE_STATS).select("line_id", "week", *feature_names(KEYS, FIVE_QUANTILE_STATS))


def _as_of_sql() -> str:
    stats = ", ".join(f"{STAT_SQL[stat]}::DOUBLE AS {stat}" for stat in FIVE_QUANTILE_STATS)
    weeks = "(SELECT DISTINCT week AS as_of FROM training)"
    ctes = [TRAINING_LINES, f"general AS (SELECT as_of, {stats} FROM {weeks} JOIN training ON week < as_of GROUP BY as_of)"]
    ctes += [f"s_{key} AS (SELECT as_of, {key}, {stats} FROM {weeks} JOIN training ON week < as_of GROUP BY ALL)" for key in KEYS]
    values = ", ".join(f"coalesce(s_{key}.{stat}, general.{stat}) AS {key}_{SUFFIX[stat]}" for key in KEYS for stat in FIVE_QUANTILE_STATS)
    joins = "\n".join(f"LEFT JOIN s_{key} ON s_{key}.as_of = t.week AND s_{key}.{key} = t.{key}" for key in KEYS)
    return (f"WITH {', '.join(ctes)}\nSELECT t.line_id, t.week, {values}\nFROM training t "
            f"LEFT JOIN general ON general.as_of = t.week\n{joins}")


AS_OF_FEATURES_SQL = _as_of_sql()

# From the broadest evidence to the narrowest.
NESTED_KEYS = ("product_id", "channel_id", "depot_id", "route_id", "client_id")


def nested_fallback_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median demand of ever narrower key combinations for every request, each blended with the wider one."""
    requests = read_requests(spark, data_dir).select("request_id", *NESTED_KEYS)
    found = nested_estimates(training_lines(read_history(spark, data_dir)), requests, NESTED_KEYS, TARGET)
    return found.select("request_id", *[F.col(f"{key}_estimate").alias(f"{key.removesuffix('_id')}_estimate") for key in NESTED_KEYS],
                        "matched_keys")


def _nested_sql() -> str:
    ctes = [TRAINING_LINES, "level0 AS (SELECT r.*, (SELECT median(demand)::DOUBLE FROM training) AS estimate0, 0 AS matched0 "
            "FROM demand_requests r)"]
    for level, _ in enumerate(NESTED_KEYS, 1):
        keys = ", ".join(NESTED_KEYS[:level])
        match = " AND ".join(f"l.{key} = s.{key}" for key in NESTED_KEYS[:level])
        ctes.append(f"level{level} AS (SELECT l.*, CASE WHEN n > 0 THEN (n * m + 10 * estimate{level - 1}) / (n + 10) "
                    f"ELSE estimate{level - 1} END AS estimate{level}, matched{level - 1} + (n IS NOT NULL)::INT AS matched{level} "
                    f"FROM level{level - 1} l LEFT JOIN (SELECT {keys}, count(*) AS n, median(demand)::DOUBLE AS m FROM training "
                    f"GROUP BY {keys}) s ON {match})")
    names = ", ".join(f"estimate{level} AS {key.removesuffix('_id')}_estimate" for level, key in enumerate(NESTED_KEYS, 1))
    return f"WITH {', '.join(ctes)}\nSELECT request_id, {names}, matched5 AS matched_keys FROM level5"


NESTED_FALLBACK_FEATURES_SQL = _nested_sql()


def median_encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key median demand of every request, global median for null or unseen keys."""
    return encode_requests(spark, data_dir, MEDIAN_STATS)


MEDIAN_ENCODE_REQUESTS_SQL = encode_sql("SELECT * FROM demand_requests", "request_id", MEDIAN_STATS)


def quartile_range_encode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, quartiles and range per key for every delivery line: the tree's training features."""
    return encode_lines(spark, data_dir, QUARTILE_RANGE_STATS)


QUARTILE_RANGE_ENCODE_HISTORY_SQL = encode_sql(
    "SELECT * FROM (WITH " + DISTINCT_LINES + " SELECT * FROM lines)", "line_id", QUARTILE_RANGE_STATS)


def quartile_range_encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, quartiles and range per key for every request, per-statistic global fallbacks."""
    return encode_requests(spark, data_dir, QUARTILE_RANGE_STATS)


QUARTILE_RANGE_ENCODE_REQUESTS_SQL = encode_sql("SELECT * FROM demand_requests", "request_id",
                                                QUARTILE_RANGE_STATS)


def quantile_encode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five quantiles per key for every delivery line."""
    return encode_lines(spark, data_dir, FIVE_QUANTILE_STATS)


QUANTILE_ENCODE_HISTORY_SQL = encode_sql(
    "SELECT * FROM (WITH " + DISTINCT_LINES + " SELECT * FROM lines)", "line_id", FIVE_QUANTILE_STATS)


def quantile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five quantiles per key for every request; each statistic falls back to its own global value."""
    return encode_requests(spark, data_dir, FIVE_QUANTILE_STATS)


QUANTILE_FEATURES_SQL = encode_sql("SELECT * FROM demand_requests", "request_id", FIVE_QUANTILE_STATS)


def legacy_quantile_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-quantile request encoding with the legacy fallback.

    For a null or unseen key the median column takes the global median and the
    other four columns all take the global P5, as the original quantile script
    produced. Rows with every key seen equal ``quantile_features``.
    """
    return encode_requests(spark, data_dir, FIVE_QUANTILE_STATS, LEGACY_QUANTILE_FALLBACK)


LEGACY_QUANTILE_FALLBACK_SQL = encode_sql("SELECT * FROM demand_requests", "request_id", FIVE_QUANTILE_STATS,
                                          LEGACY_QUANTILE_FALLBACK)


def capped_training(history: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """The ``cap`` smallest distinct line ids, then lines with a known demand."""
    return first_rows(distinct_lines(history), "line_id", cap).where(F.col(TARGET).isNotNull())


def capped_requests(requests: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """The ``cap`` requests with the smallest request ids."""
    return first_rows(requests, "request_id", cap)


def capped_quantile_features(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Five-quantile encoding fitted on the first ``cap`` lines, applied to the first ``cap`` requests."""
    model = fit_encoder(capped_training(read_history(spark, data_dir), cap), FIVE_QUANTILE_STATS)
    requests = capped_requests(read_requests(spark, data_dir).select("request_id", *KEYS), cap)
    return model.transform(requests).select("request_id", *feature_names(KEYS, FIVE_QUANTILE_STATS))


_CAPPED_TRAINING = (
    "training AS (SELECT * FROM (SELECT * FROM demand_history "
    "QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY line_id) = 1 ORDER BY line_id LIMIT 70000) "
    "WHERE demand IS NOT NULL)"
)
CAPPED_QUANTILE_FEATURES_SQL = encode_sql(
    "SELECT * FROM demand_requests ORDER BY request_id LIMIT 70000", "request_id", FIVE_QUANTILE_STATS,
    training=_CAPPED_TRAINING)


def jittered_training_features(spark: SparkSession, data_dir: str, seed: int = 42,
                               width: float = 0.3) -> DataFrame:
    """Per-key median features of each labelled line times repeatable noise in [0.85, 1.15)."""
    training = training_lines(read_history(spark, data_dir))
    model = fit_encoder(training, MEDIAN_STATS)
    names = feature_names(KEYS, MEDIAN_STATS)
    encoded = model.transform(training.select("line_id", *KEYS)).select("line_id", *names)
    return jitter(encoded, dict(zip(names, KEYS)), "line_id", seed, width)


def _jitter_sql() -> str:
    base = encode_sql("SELECT * FROM training", "line_id", MEDIAN_STATS)
    factors = ", ".join(
        f"{k}_median * (1 + 0.3 * (('0x' || substr(md5(concat_ws('|', 42, line_id, '{k}')), 1, 8))::BIGINT"
        f" / 4294967296::DOUBLE - 0.5)) AS {k}_median" for k in KEYS)
    return f"SELECT line_id, {factors} FROM ({base})"


JITTERED_TRAINING_FEATURES_SQL = _jitter_sql()


def preview_features(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` requests by id with their twenty quartile and range features."""
    model = fit_encoder(training_lines(read_history(spark, data_dir)), QUARTILE_RANGE_STATS)
    head = first_rows(read_requests(spark, data_dir).select("request_id", *KEYS), "request_id", n)
    return model.transform(head).select("request_id", *feature_names(KEYS, QUARTILE_RANGE_STATS))


PREVIEW_FEATURES_SQL = encode_sql("SELECT * FROM demand_requests ORDER BY request_id LIMIT 10", "request_id",
                                  QUARTILE_RANGE_STATS)


def preview_training_quantiles(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` distinct lines by id with their twenty-five quantile features."""
    history = read_history(spark, data_dir)
    model = fit_encoder(training_lines(history), FIVE_QUANTILE_STATS)
    head = first_rows(distinct_lines(history.select("line_id", *KEYS)), "line_id", n)
    return model.transform(head).select("line_id", *feature_names(KEYS, FIVE_QUANTILE_STATS))


PREVIEW_TRAINING_QUANTILES_SQL = encode_sql(
    "SELECT * FROM (WITH " + DISTINCT_LINES + " SELECT * FROM lines) ORDER BY line_id LIMIT 10", "line_id",
    FIVE_QUANTILE_STATS)


def seen_keys_model(training: DataFrame) -> QuantileTargetEncoderModel:
    """A model that only knows which key values training lines carry."""
    return QuantileTargetEncoder(KEYS, TARGET, (), {}).fit(training)


def request_fallback_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, which keys fall back to global statistics and how many."""
    model = seen_keys_model(training_lines(read_history(spark, data_dir)))
    requests = read_requests(spark, data_dir).select("request_id", *KEYS)
    flagged = model.encode(requests, flags=True, fill=False)
    count = sum(F.col(f"{k}_fallback").cast("int") for k in KEYS)
    return flagged.select("request_id", *[f"{k}_fallback" for k in KEYS], count.cast("int").alias("fallback_keys"))


def _flags_sql(rows: str, id_col: str, training: str = TRAINING_LINES) -> str:
    ctes = [training, f"target_rows AS ({rows})"]
    ctes += [f"seen_{k} AS (SELECT DISTINCT {k} AS k FROM training WHERE {k} IS NOT NULL)" for k in KEYS]
    flags = [f"(seen_{k}.k IS NULL) AS {k}_fallback" for k in KEYS]
    joins = [f"LEFT JOIN seen_{k} ON r.{k} = seen_{k}.k" for k in KEYS]
    total = " + ".join(f"(seen_{k}.k IS NULL)::INT" for k in KEYS)
    return ("WITH " + ",\n".join(ctes) + f"\nSELECT r.{id_col}, " + ", ".join(flags)
            + f", ({total})::INT AS fallback_keys\nFROM target_rows r\n" + "\n".join(joins))


REQUEST_FALLBACK_FLAGS_SQL = _flags_sql("SELECT * FROM demand_requests", "request_id")


def unseen_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: requests, requests with a null key, with an unseen key, and their sum."""
    model = seen_keys_model(training_lines(read_history(spark, data_dir)))
    flagged = model.encode(read_requests(spark, data_dir).select("request_id", *KEYS), flags=True, fill=False)
    return fallback_counts(flagged, KEYS, "requests")


def _counts_sql(flags_sql: str, rows_name: str) -> str:
    out = []
    suffix = "lines" if rows_name.endswith("lines") else "requests"
    for k in KEYS:
        out.append(
            f"SELECT '{k}' AS key_name, count(*) AS {rows_name}, "
            f"count(*) FILTER (WHERE {k} IS NULL) AS null_{suffix}, "
            f"count(*) FILTER (WHERE {k} IS NOT NULL AND {k}_fallback) AS unseen_{suffix}, "
            f"count(*) FILTER (WHERE {k}_fallback) AS fallback_{suffix} FROM flagged"
        )
    return f"WITH flagged AS ({flags_sql})\n" + "\nUNION ALL\n".join(out)


UNSEEN_KEY_COUNTS_SQL = _counts_sql(
    _flags_sql("SELECT * FROM demand_requests", "request_id").replace(
        "SELECT r.request_id, ", "SELECT r.*, ", 1), "requests")


def holdout_unseen_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """On the last week held out, per key: lines, null keys, keys never seen in earlier weeks."""
    # Copies share their week, so weeks are split first: that filter reaches the scan.
    fit, holdout, _ = last_week_split(read_history(spark, data_dir).where(F.col(TARGET).isNotNull()))
    model = seen_keys_model(training_lines(fit))
    flagged = model.encode(training_lines(holdout).select("line_id", *KEYS), flags=True, fill=False)
    counts = fallback_counts(flagged, KEYS, "lines")
    return counts.withColumnRenamed("lines", "holdout_lines")


HOLDOUT_UNSEEN_KEY_COUNTS_SQL = _counts_sql(
    _flags_sql(
        "SELECT * FROM all_training WHERE week = (SELECT max(week) FROM all_training)", "line_id",
        training=TRAINING_LINES.replace("training AS", "all_training AS", 1)
        + ", training AS (SELECT * FROM all_training WHERE week < (SELECT max(week) FROM all_training))",
    ).replace("SELECT r.line_id, ", "SELECT r.*, ", 1),
    "holdout_lines",
)
