"""Shared fragments of the reference SQL (DuckDB dialect) that tests compare jobs with.

Views are named after the input tables: ``demand_history``, ``demand_requests``
and ``extract_lines``.
"""

from __future__ import annotations

from weekcast.schemas import KEYS

# Each line id once (copies are identical), only lines with a known demand.
TRAINING_LINES = (
    "training AS (SELECT * FROM demand_history WHERE demand IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY line_id) = 1)"
)

# Each line id once, whatever its measures.
DISTINCT_LINES = (
    "lines AS (SELECT * FROM demand_history "
    "QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY line_id) = 1)"
)

# DuckDB aggregate per statistic name.
STAT_SQL = {
    "median": "quantile_cont(demand, 0.5)",
    "p5": "quantile_cont(demand, 0.05)",
    "p25": "quantile_cont(demand, 0.25)",
    "p75": "quantile_cont(demand, 0.75)",
    "p95": "quantile_cont(demand, 0.95)",
    "demand_range": "(max(demand) - min(demand))",
}

SUFFIX = {"median": "median", "p5": "5pct", "p25": "25pct", "p75": "75pct", "p95": "95pct",
          "demand_range": "range"}


def per_key_union(select_stats: str, source: str = "training") -> str:
    """UNION ALL over the five keys of ``SELECT key_name, key_value, <stats>``."""
    parts = [
        f"SELECT '{k}' AS key_name, {k} AS key_value, {select_stats} FROM {source} "
        f"WHERE {k} IS NOT NULL GROUP BY {k}"
        for k in KEYS
    ]
    return "\nUNION ALL\n".join(parts)


def encode_sql(rows: str, id_col: str, stats: tuple[str, ...], fallback: dict[str, str] | None = None,
               training: str = TRAINING_LINES) -> str:
    """Per-key statistics joined onto ``rows`` (a CTE body) with global fallbacks."""
    fallback = fallback or {s: s for s in stats}
    ctes = [training, f"target_rows AS ({rows})"]
    glob = ", ".join(f"{STAT_SQL[s]}::DOUBLE AS g_{s}" for s in sorted(set(fallback.values())))
    ctes.append(f"prior AS (SELECT {glob} FROM training)")
    for k in KEYS:
        cols = ", ".join(f"{STAT_SQL[s]}::DOUBLE AS {s}" for s in stats)
        ctes.append(f"s_{k} AS (SELECT {k} AS k, {cols} FROM training WHERE {k} IS NOT NULL GROUP BY {k})")
    selects = [f"r.{id_col}"]
    joins = []
    for k in KEYS:
        joins.append(f"LEFT JOIN s_{k} ON r.{k} = s_{k}.k")
        for s in stats:
            selects.append(f"coalesce(s_{k}.{s}, prior.g_{fallback[s]}) AS {k}_{SUFFIX[s]}")
    return ("WITH " + ",\n".join(ctes) + "\nSELECT " + ",\n  ".join(selects)
            + "\nFROM target_rows r CROSS JOIN prior\n" + "\n".join(joins))
