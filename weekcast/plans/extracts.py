"""Extract ingest: typed delivery rows, quarantined lines and a per-file report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekcast.schemas import EXTRACT_ROW_SCHEMA
from weekcast.session import job_dir
from weekcast.sources.extracts import accepted_rows, classify_lines, file_summary, quarantined_lines, spread
from weekcast.sources.tables import read_extract_lines


def ingest(spark: SparkSession, data_dir: str, accepted_path: str, quarantine_path: str) -> None:
    """Parse all extract lines once and write the accepted rows and the quarantine side by side.

    Both tables are replaced, so reprocessing files already loaded adds no
    second copy of their rows.
    """
    classified = classify_lines(spread(read_extract_lines(spark, data_dir))).persist()
    try:
        accepted_rows(classified).write.mode("overwrite").parquet(accepted_path)
        quarantined_lines(classified).write.mode("overwrite").parquet(quarantine_path)
    finally:
        classified.unpersist()


def _paths(spark: SparkSession, accepted: str | None, quarantine: str | None) -> tuple[str, str]:
    base = job_dir(spark, "extract_ingest", fresh=True)
    return accepted or f"{base}/accepted", quarantine or f"{base}/quarantine"


def extract_ingest(spark: SparkSession, data_dir: str, accepted: str | None = None,
                   quarantine: str | None = None) -> DataFrame:
    """Typed rows of every accepted extract line, read back from the written table."""
    a, q = _paths(spark, accepted, quarantine)
    ingest(spark, data_dir, a, q)
    return spark.read.schema(EXTRACT_ROW_SCHEMA).parquet(a)


def extract_quarantine(spark: SparkSession, data_dir: str, accepted: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Every rejected extract line with its reason, read back from the written quarantine table."""
    a, q = _paths(spark, accepted, quarantine)
    ingest(spark, data_dir, a, q)
    return spark.read.parquet(q)


def extract_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: lines, header accepted, accepted, rejected and blank line counts."""
    return file_summary(classify_lines(spread(read_extract_lines(spark, data_dir))))


# Reference statement of the extract rules in DuckDB. Fields are found by
# tokenising (quoted chunks or runs without commas and quotes, each ended by a
# comma) instead of splitting, an independent formulation of the same rule.
_EXTRACT_CLASSIFIED_SQL = r"""
WITH hdr AS (
  SELECT file_name,
         bool_or(lower(regexp_replace(regexp_replace(text, '^' || chr(65279), ''), '^[ \t\r]+|[ \t\r]+$', '', 'g'))
                 = 'week,depot_id,channel_id,route_id,client_id,product_id,sold_units,sold_amount,returned_units,returned_amount,demand') AS header_ok
  FROM extract_lines WHERE line_no = 1 GROUP BY file_name
), tokens AS (
  SELECT l.file_name, l.line_no, l.text, coalesce(h.header_ok, false) AS header_ok,
         regexp_extract_all(l.text || ',', '((?:"[^"]*"|[^,"])*),', 1) AS raw
  FROM extract_lines l LEFT JOIN hdr h ON l.file_name = h.file_name
), fields AS (
  SELECT *, list_transform(raw, lambda x: regexp_replace(regexp_replace(x, '^[ \t\r]+|[ \t\r]+$', '', 'g'), '^"(.*)"$', '\1')) AS g
  FROM tokens
), judged AS (
  SELECT *,
    CASE WHEN NOT header_ok THEN 'bad_header'
         WHEN line_no = 1 THEN 'header'
         WHEN regexp_replace(text, '[ \t\r]', '', 'g') = '' THEN 'blank'
         WHEN len(g) <> 11 THEN 'field_count'
         WHEN NOT (
           regexp_full_match(g[1], '[0-9]+') AND TRY_CAST(g[1] AS INTEGER) IS NOT NULL
           AND regexp_full_match(g[2], '[0-9]+') AND TRY_CAST(g[2] AS BIGINT) IS NOT NULL
           AND regexp_full_match(g[3], '[0-9]+') AND TRY_CAST(g[3] AS BIGINT) IS NOT NULL
           AND regexp_full_match(g[4], '[0-9]+') AND TRY_CAST(g[4] AS BIGINT) IS NOT NULL
           AND regexp_full_match(g[5], '[0-9]+') AND TRY_CAST(g[5] AS BIGINT) IS NOT NULL
           AND regexp_full_match(g[6], '[0-9]+') AND TRY_CAST(g[6] AS BIGINT) IS NOT NULL
           AND (g[7] = '' OR (regexp_full_match(g[7], '[0-9]+') AND TRY_CAST(g[7] AS BIGINT) IS NOT NULL))
           AND (g[8] = '' OR regexp_full_match(g[8], '[0-9]+\.?[0-9]*|\.[0-9]+'))
           AND (g[9] = '' OR (regexp_full_match(g[9], '[0-9]+') AND TRY_CAST(g[9] AS BIGINT) IS NOT NULL))
           AND (g[10] = '' OR regexp_full_match(g[10], '[0-9]+\.?[0-9]*|\.[0-9]+'))
           AND (g[11] = '' OR (regexp_full_match(g[11], '[0-9]+') AND TRY_CAST(g[11] AS BIGINT) IS NOT NULL))
         ) THEN 'bad_value'
         ELSE 'accepted' END AS status
  FROM fields
)
"""

EXTRACT_INGEST_SQL = _EXTRACT_CLASSIFIED_SQL + r"""
SELECT file_name, line_no, g[1]::INTEGER AS week, g[2]::BIGINT AS depot_id, g[3]::BIGINT AS channel_id,
       g[4]::BIGINT AS route_id, g[5]::BIGINT AS client_id, g[6]::BIGINT AS product_id,
       CASE WHEN g[7] = '' THEN NULL ELSE g[7]::BIGINT END AS sold_units,
       CASE WHEN g[8] = '' THEN NULL ELSE g[8]::DOUBLE END AS sold_amount,
       CASE WHEN g[9] = '' THEN NULL ELSE g[9]::BIGINT END AS returned_units,
       CASE WHEN g[10] = '' THEN NULL ELSE g[10]::DOUBLE END AS returned_amount,
       CASE WHEN g[11] = '' THEN NULL ELSE g[11]::BIGINT END AS demand
FROM judged WHERE status = 'accepted'
"""

EXTRACT_QUARANTINE_SQL = _EXTRACT_CLASSIFIED_SQL + r"""
SELECT file_name, line_no, status AS reason, text FROM judged
WHERE status IN ('bad_header', 'field_count', 'bad_value')
"""

EXTRACT_FILE_SUMMARY_SQL = _EXTRACT_CLASSIFIED_SQL + r"""
SELECT file_name, count(*) AS lines, bool_or(header_ok) AS header_ok,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status IN ('bad_header', 'field_count', 'bad_value')) AS rejected,
       count(*) FILTER (WHERE status = 'blank') AS blank
FROM judged GROUP BY file_name
"""
