"""Reference SQL (DuckDB dialect) for the mobility jobs."""

from __future__ import annotations

from aeolus.plans.layers_sql import (
    BRONZE_MOBILITY_CTE,
    MOBILITY_CHAIN,
    with_views,
)
from aeolus.schemas import MOBILITY_PCT, MOBILITY_REPORT_COLUMNS

_REPORT = ", ".join(MOBILITY_REPORT_COLUMNS)
_TIE_ORDER = MOBILITY_PCT + [c for c in MOBILITY_REPORT_COLUMNS
                             if c not in MOBILITY_PCT and c not in ("place_id", "date")]

BRONZE_MOBILITY_INGEST_SQL = with_views([BRONZE_MOBILITY_CTE], "SELECT * FROM bronze_mobility")

SILVER_MOBILITY_TRANSFORM_SQL = with_views(MOBILITY_CHAIN[:2], "SELECT * FROM silver_mobility")

GOLD_MOBILITY_PUBLISH_SQL = SILVER_MOBILITY_TRANSFORM_SQL

MOBILITY_NULL_PROFILE_SQL = with_views([BRONZE_MOBILITY_CTE], "SELECT " + ", ".join(
    f"CAST(count(*) - count({c}) AS BIGINT) AS {c}"
    for c in MOBILITY_REPORT_COLUMNS + ["source", "file_type", "ingestion_time"])
    + " FROM bronze_mobility")

MOBILITY_LATEST_REVISION_SQL = f"""
SELECT {_REPORT}, report_file, landed_at FROM (
  SELECT *, row_number() OVER (
      PARTITION BY place_id, date
      ORDER BY landed_at DESC, report_file DESC,
               {", ".join(f"{c} DESC NULLS LAST" for c in _TIE_ORDER)}) AS rn
  FROM mobility_reports) ranked
WHERE rn = 1"""

MOBILITY_EXACT_DUPLICATES_SQL = f"""
SELECT place_id, date, report_file, landed_at, copies, sub_region_1, sub_region_2
FROM (SELECT *, count(*) AS copies FROM mobility_reports
      GROUP BY {_REPORT}, report_file, landed_at HAVING count(*) > 1) d"""

MOBILITY_LATE_ARRIVALS_SQL = """
SELECT sub_region_1, count(*) AS rows, count(*) FILTER (WHERE delay > 14) AS late_rows,
       CAST(max(delay) AS INTEGER) AS max_delay_days, avg(delay) AS mean_delay_days
FROM (SELECT sub_region_1, CAST(landed_at AS DATE) - date AS delay
      FROM mobility_reports WHERE sub_region_1 IS NOT NULL) d
GROUP BY sub_region_1"""

MOBILITY_MISSING_DAYS_SQL = """
SELECT place_id, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS days_present,
       CAST(max(date) - min(date) + 1 - count(DISTINCT date) AS BIGINT) AS missing_days,
       count(*) AS rows
FROM mobility_reports GROUP BY place_id"""

MOBILITY_CSV_ROUNDTRIP_SQL = f"SELECT {_REPORT}, report_file FROM mobility_reports"

MOBILITY_GOLD_DAILY_LATEST_SQL = f"""
SELECT sub_region_1, date, {", ".join(f"avg({c}) AS {c}" for c in MOBILITY_PCT)},
       count(*) AS row_count
FROM ({MOBILITY_LATEST_REVISION_SQL}) latest
WHERE sub_region_1 IS NOT NULL AND sub_region_1 <> ''
GROUP BY sub_region_1, date"""
