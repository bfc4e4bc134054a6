"""Quantile target encoding of categorical keys.

``QuantileTargetEncoder`` replaces each categorical key with statistics of the
target over the training rows carrying the same key value: exact quantiles
(median, P5, P25, P75, P95) and the range (max - min). A key that is null or
was never seen in training falls back, per column, to the same statistic over
all training rows; ``fallback`` can map a statistic to another one's global
value instead. Only the unseen key falls back; the others keep their values.

The encoder is an MLlib ``Estimator``: ``fit`` runs one aggregation over the
training rows (see ``weekcast.operators.stats``) and keeps the statistics
table; the fitted model's ``transform`` attaches the statistics with one left
lookup per key (broadcast for small key sets, a salted shuffle join for large
ones) and fills fallbacks with literal global values. Training rows are encoded
with their own target included in their groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.quantiles import FEATURE_SUFFIX
from weekcast.operators.lookup import left_lookup
from weekcast.operators.stats import GLOBAL_GROUP, SUMMARY_STATS, category_summary
from weekcast.schemas import KEYS, TARGET

# Statistic sets of the three encodings: per-key median; median, quartiles and
# range; median and four outer quantiles.
MEDIAN_STATS: tuple[str, ...] = ("median",)
QUARTILE_RANGE_STATS: tuple[str, ...] = ("median", "p25", "p75", "demand_range")
FIVE_QUANTILE_STATS: tuple[str, ...] = ("median", "p5", "p25", "p75", "p95")

# Fallback of the legacy quantile encoding: every non-median column of an
# unseen key takes the global P5.
LEGACY_QUANTILE_FALLBACK: dict[str, str] = {"median": "median", "p5": "p5", "p25": "p5", "p75": "p5", "p95": "p5"}


def feature_name(key: str, stat: str) -> str:
    """Feature column of one key and statistic, e.g. ``client_id_25pct``."""
    return f"{key}_{FEATURE_SUFFIX.get(stat, stat)}"


def feature_names(keys: Sequence[str], stats: Sequence[str]) -> list[str]:
    """Feature columns in key order, then statistic order."""
    return [feature_name(k, s) for k in keys for s in stats]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for reuse.

    With a checkpoint folder (``spark.checkpoint.dir``) the rows are written
    there and the lineage is cut, so losing an executor costs no refit;
    otherwise they are cached in memory and on disk.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


class QuantileTargetEncoder(Estimator):
    """Fit per-key target statistics; see the module docstring."""

    def __init__(self, keys: Sequence[str] = KEYS, target: str = TARGET,
                 stats: Sequence[str] = MEDIAN_STATS, fallback: Mapping[str, str] | None = None,
                 broadcast_rows: int = 1_000_000, hot_share: float = 0.001, salts: int | None = None):
        super().__init__()
        self.keys = tuple(keys)
        self.target = target
        self.stats = tuple(stats)
        self.fallback = dict(fallback or {s: s for s in self.stats})
        self.broadcast_rows = broadcast_rows
        self.hot_share = hot_share
        self.salts = salts

    def _fit(self, dataset: DataFrame) -> QuantileTargetEncoderModel:
        needed = [s for s in SUMMARY_STATS if s in set(self.stats) | set(self.fallback.values())]
        summary = category_summary(dataset.select(*self.keys, self.target), self.keys, self.target, needed)
        summary = materialize(summary)
        return QuantileTargetEncoderModel(summary, self.keys, self.stats, self.fallback,
                                          self.broadcast_rows, self.hot_share, self.salts)


class QuantileTargetEncoderModel(Model):
    """Per-key statistics and their global fallbacks, applied by left lookups."""

    def __init__(self, statistics: DataFrame, keys: Sequence[str], stats: Sequence[str],
                 fallback: Mapping[str, str], broadcast_rows: int = 1_000_000,
                 hot_share: float = 0.001, salts: int | None = None):
        super().__init__()
        self.statistics = statistics
        self.keys = tuple(keys)
        self.stats = tuple(stats)
        self.fallback = dict(fallback)
        self.broadcast_rows = broadcast_rows
        self.hot_share = hot_share
        self.salts = salts
        self._plan: dict | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str, keys: Sequence[str] = KEYS,
             stats: Sequence[str] = MEDIAN_STATS, fallback: Mapping[str, str] | None = None,
             **options) -> QuantileTargetEncoderModel:
        """A model over a statistics table written by ``write_statistics``."""
        return cls(spark.read.parquet(path), keys, stats, fallback or {s: s for s in stats}, **options)

    def write_statistics(self, path: str) -> None:
        """Write the statistics table, replacing an earlier one at ``path``."""
        self.statistics.write.mode("overwrite").parquet(path)

    def fallbacks(self) -> dict[str, float]:
        """Global statistic per fallback column, e.g. {'p25': 41.0}; fails with no training rows."""
        return self._lookup_plan()["fallbacks"]

    def _lookup_plan(self) -> dict:
        """Small facts about the statistics: global row, rows and hot values per key.

        All of it is bounded: one global row, one count per key and at most
        1/hot_share hot values per key.
        """
        if self._plan is not None:
            return self._plan
        stats = self.statistics
        glob = stats.where(F.col("key_name") == GLOBAL_GROUP).first()
        if glob is None or not glob["lines"]:
            raise ValueError("no training rows with a target: cannot fit statistics")
        total = int(glob["lines"])
        fallbacks = {}
        for s in set(self.fallback.values()):
            fallbacks[s] = None if glob[s] is None else float(glob[s])
        counts = {r["key_name"]: int(r["rows"]) for r in
                  stats.groupBy("key_name").agg(F.count(F.lit(1)).alias("rows")).collect()}
        threshold = max(1, int(total * self.hot_share))
        hot: dict[str, list] = {k: [] for k in self.keys}
        big = [k for k in self.keys if counts.get(k, 0) > self.broadcast_rows]
        if big:
            for r in (stats.where(F.col("key_name").isin(big) & (F.col("lines") >= threshold))
                      .select("key_name", "key_value").collect()):
                hot[r["key_name"]].append(r["key_value"])
        self._plan = {"fallbacks": fallbacks, "counts": counts, "hot": hot}
        return self._plan

    def key_table(self, key: str) -> DataFrame:
        """Statistics of one key, as (``_k``, ``_lines_KEY``, KEY_<stat>...)."""
        cols = [F.col("key_value").alias("_k"), F.col("lines").alias(f"_lines_{key}")]
        cols += [F.col(s).alias(feature_name(key, s)) for s in self.stats]
        return self.statistics.where(F.col("key_name") == key).select(*cols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encode(dataset)

    def encode(self, dataset: DataFrame, flags: bool = False, fill: bool = True, counts: bool = False) -> DataFrame:
        """Add the feature columns to ``dataset``.

        With ``fill`` (the default) a null or unseen key takes the global
        fallbacks. With ``flags`` a boolean ``KEY_fallback`` column per key
        tells which keys fell back. With ``counts`` a ``KEY_lines`` column per
        key holds the number of training rows behind its statistics.
        """
        plan = self._lookup_plan()
        salts = self.salts or max(8, int(dataset.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        out = dataset
        # Large key sets first: their joins shuffle the rows, which then carry no other key's features yet.
        for key in sorted(self.keys, key=lambda key: plan["counts"].get(key, 0) <= self.broadcast_rows):
            out = left_lookup(out, self.key_table(key), key, "_k", plan["counts"].get(key, 0),
                              plan["hot"].get(key, ()), self.broadcast_rows, salts)
        extra = {}
        for key in self.keys:
            missing = F.col(f"_lines_{key}").isNull()
            if flags:
                extra[f"{key}_fallback"] = missing
            if fill:
                for s in self.stats:
                    name = feature_name(key, s)
                    extra[name] = F.when(missing, F.lit(plan["fallbacks"][self.fallback[s]])).otherwise(
                        F.col(name))
        out = out.withColumns(extra) if extra else out
        flagged = [f"{key}_fallback" for key in self.keys] if flags else []
        flagged += [F.col(f"_lines_{key}").alias(f"{key}_lines") for key in self.keys] if counts else []
        return out.select(*dataset.columns, *feature_names(self.keys, self.stats), *flagged)
