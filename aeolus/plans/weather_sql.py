"""Reference SQL (DuckDB dialect) for weather, hourly, fetch and storage jobs."""

from __future__ import annotations

from aeolus.plans.layers_sql import (
    CELLS_CTE,
    GOLD_WEATHER_CTE,
    ISO_DATE_SQL,
    MOBILITY_CHAIN,
    ROUND4_SQL,
    SILVER_WEATHER_CTE,
    with_views,
)
from aeolus.plans.quality_sql import BRONZE_WEATHER_CTE
from aeolus.schemas import DAILY_MEASURES, MEASURE_RENAMES, MOBILITY_PCT, SILVER_WEATHER_COLUMNS

_ARRAYS = ["time"] + DAILY_MEASURES
_SILVER = ", ".join(SILVER_WEATHER_COLUMNS)
_GOLD_CHAIN = [SILVER_WEATHER_CTE, CELLS_CTE, GOLD_WEATHER_CTE]

BRONZE_WEATHER_INGEST_SQL = with_views([BRONZE_WEATHER_CTE], "SELECT * FROM bronze_weather")

SILVER_WEATHER_TRANSFORM_SQL = with_views([SILVER_WEATHER_CTE], "SELECT * FROM silver_weather")

GOLD_WEATHER_LABEL_SQL = with_views(_GOLD_CHAIN, "SELECT * FROM gold_weather")

_PADDED_LONGEST = ", ".join(f"coalesce(len(daily.{a}), 0)" for a in _ARRAYS)
EXPLODE_DAILY_SERIES_PADDED_SQL = f"""
SELECT {ISO_DATE_SQL.format('daily.time[i]')} AS date, latitude, longitude,
       TIMESTAMP '2000-01-01 00:00:00' AS ingestion_time,
       {", ".join(f"daily.{raw}[i] AS {silver}" for raw, silver in MEASURE_RENAMES.items())}
FROM (SELECT *, unnest(range(1, greatest({_PADDED_LONGEST}) + 1)) AS i
      FROM weather_docs WHERE daily IS NOT NULL) exploded"""

WEATHER_NULL_PROFILE_SQL = with_views([SILVER_WEATHER_CTE], "SELECT " + ", ".join(
    f"CAST(count(*) - count({c}) AS BIGINT) AS {c}" for c in SILVER_WEATHER_COLUMNS)
    + " FROM silver_weather")

_LABEL = f"""LEFT JOIN cells c ON {ROUND4_SQL.format('p.latitude')} = c.cell_lat
                  AND {ROUND4_SQL.format('p.longitude')} = c.cell_lon"""

ASSIGN_REGION_SQL = with_views([CELLS_CTE], f"""
SELECT p.latitude, p.longitude, coalesce(c.region, 'Unknown') AS region, c.sub_region,
       p.doc_count
FROM (SELECT latitude, longitude, count(*) AS doc_count FROM weather_docs
      GROUP BY latitude, longitude) p
{_LABEL}""")

UNMATCHED_REGION_DOCUMENTS_SQL = with_views([CELLS_CTE], f"""
SELECT p.path, p.region_key, p.latitude, p.longitude,
       coalesce(c.region, 'Unknown') AS matched_region
FROM (SELECT d.path, d.region_key, d.latitude, d.longitude
      FROM (SELECT path, latitude, longitude,
                   regexp_replace(string_split(path, '/')[-1], '\\.json$', '') AS region_key
            FROM weather_docs) d
      JOIN region_grid g ON d.region_key = replace(g.region, ' ', '_')
      WHERE NOT coalesce({ROUND4_SQL.format('d.latitude')} = g.latitude
                         AND {ROUND4_SQL.format('d.longitude')} = g.longitude, false)) p
{_LABEL}""")

_NULLS = " + ".join(f"CASE WHEN daily.{a} IS NULL THEN 1 ELSE 0 END" for a in _ARRAYS)
_SIZES = ", ".join(f"len(daily.{a})" for a in _ARRAYS)
WEATHER_DOCUMENT_SHAPE_AUDIT_SQL = f"""
SELECT path, CAST(time_length AS INTEGER) AS time_length,
       CAST(max_length AS INTEGER) AS max_length, CAST(null_arrays AS INTEGER) AS null_arrays,
       CASE WHEN daily IS NULL THEN false ELSE null_arrays > 0 AND coalesce(max_length, 0) > 0 END
         AS rows_lost
FROM (SELECT path, daily,
             CASE WHEN daily IS NOT NULL THEN len(daily.time) END AS time_length,
             CASE WHEN daily IS NOT NULL THEN greatest({_SIZES}) END AS max_length,
             CASE WHEN daily IS NOT NULL THEN least({_SIZES}) END AS min_length,
             CASE WHEN daily IS NULL THEN 6 ELSE {_NULLS} END AS null_arrays
      FROM weather_docs) a
WHERE daily IS NULL OR null_arrays > 0 OR max_length <> min_length"""

UNITS_DRIFT_REPORT_SQL = """
SELECT daily_units.time AS time_unit, daily_units.temperature_2m_max AS temperature_2m_max_unit,
       daily_units.temperature_2m_min AS temperature_2m_min_unit,
       daily_units.precipitation_sum AS precipitation_sum_unit,
       daily_units.snowfall_sum AS snowfall_sum_unit,
       daily_units.wind_speed_10m_max AS wind_speed_10m_max_unit, count(*) AS doc_count
FROM weather_docs GROUP BY ALL"""

_POSITIONED = f"""positioned AS (
  SELECT {ISO_DATE_SQL.format('daily.time[i]')} AS date, latitude, longitude,
         {", ".join(f"daily.{raw}[i] AS {silver}" for raw, silver in MEASURE_RENAMES.items())},
         path, file_modified_at, i AS pos
  FROM (SELECT *, unnest(range(1, greatest({", ".join(f"coalesce(len(daily.{a}), 0)" for a in _ARRAYS)}) + 1)) AS i
        FROM weather_docs
        WHERE daily IS NOT NULL AND {" AND ".join(f"daily.{a} IS NOT NULL" for a in _ARRAYS)}) e
)"""

SILVER_WEATHER_LATEST_SQL = with_views([_POSITIONED], """
SELECT latitude, longitude, date, temperature_max, temperature_min, precipitation_sum,
       snowfall_sum, wind_speed_max, path, file_modified_at
FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude, date
                                   ORDER BY file_modified_at DESC, path DESC, pos DESC) AS rn
      FROM positioned
      WHERE date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL) r
WHERE rn = 1""")

WEATHER_COVERAGE_GAPS_SQL = with_views([_POSITIONED], """
SELECT latitude, longitude, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS days_present,
       CAST(max(date) - min(date) + 1 - count(DISTINCT date) AS BIGINT) AS missing_days,
       count(DISTINCT path) AS documents
FROM positioned
WHERE date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY latitude, longitude""")


def preview_rows_sql(n: int = 100) -> str:
    """The first ``n`` gold rows in preview order, numbered from 1."""
    keys = ["latitude", "longitude", "date", "temperature_max", "temperature_min",
            "precipitation_sum", "snowfall_sum", "wind_speed_max", "region", "sub_region"]
    order = ", ".join(f"{k} ASC NULLS FIRST" for k in keys)
    return with_views(_GOLD_CHAIN, f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS row_number, *
FROM gold_weather ORDER BY {order} LIMIT {n}""")


LAYER_OVERWRITE_READBACK_SQL = SILVER_WEATHER_TRANSFORM_SQL

ADD_LABEL_COLUMNS_SQL = with_views([SILVER_WEATHER_CTE], f"""
SELECT {_SILVER}, CAST(NULL AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS sub_region
FROM silver_weather""")

WAREHOUSE_EXPORT_SQL = GOLD_WEATHER_LABEL_SQL

QUARANTINE_INVALID_WEATHER_ROWS_SQL = with_views([SILVER_WEATHER_CTE], """
SELECT * FROM (
  SELECT *, list_sort(list_filter([
      CASE WHEN date IS NULL THEN 'not_null:date' END,
      CASE WHEN latitude IS NULL THEN 'not_null:latitude' END,
      CASE WHEN longitude IS NULL THEN 'not_null:longitude' END,
      CASE WHEN isnan(temperature_max) OR temperature_max < -50 OR temperature_max > 60
           THEN 'between:temperature_max' END,
      CASE WHEN isnan(temperature_min) OR temperature_min < -50 OR temperature_min > 60
           THEN 'between:temperature_min' END,
      CASE WHEN isnan(precipitation_sum) OR precipitation_sum < 0 OR precipitation_sum > 1000
           THEN 'between:precipitation_sum' END,
      CASE WHEN isnan(wind_speed_max) OR wind_speed_max < 0 OR wind_speed_max > 200
           THEN 'between:wind_speed_max' END,
      CASE WHEN NOT coalesce(temperature_max IS NOT NULL AND temperature_min IS NOT NULL
                             AND NOT isnan(temperature_max) AND NOT isnan(temperature_min)
                             AND temperature_max >= temperature_min, false)
           THEN 'max_not_below_min' END], lambda x: x IS NOT NULL)) AS reasons
  FROM silver_weather) t
WHERE len(reasons) > 0""")

_HOURLY_VARS = ["temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m"]

HOURLY_RECORDS_SQL = f"""
SELECT doc_id, CAST(pos AS INTEGER) AS pos, hourly.time[pos + 1] AS time, latitude, longitude,
       timezone, {", ".join(f"hourly.{v}[pos + 1] AS {v}" for v in _HOURLY_VARS)}
FROM (SELECT *, unnest(range(0, len(hourly.time))) AS pos
      FROM hourly_docs WHERE hourly IS NOT NULL AND hourly.time IS NOT NULL) e"""

HOURLY_DAILY_ROLLUP_SQL = f"""
SELECT doc_id, substr(time, 1, 10) AS day, max(temperature_2m) AS temperature_max,
       min(temperature_2m) AS temperature_min, sum(precipitation) AS precipitation_sum,
       max(wind_speed_10m) AS wind_speed_max, count(*) AS hours
FROM ({HOURLY_RECORDS_SQL}) r GROUP BY doc_id, day"""

HOURLY_DOCUMENT_CLEAN_SQL = f"""
SELECT doc_id,
       struct_pack(city := 'Athens', latitude := latitude, longitude := longitude,
                   timezone := timezone, start_date := coalesce(start_date, 'unknown'),
                   end_date := coalesce(end_date, 'unknown'),
                   retrieved_at := '2024-01-01T00:00:00.000000Z') AS metadata,
       CASE WHEN hourly IS NULL OR hourly.time IS NULL THEN []
            ELSE list_transform(range(1, len(hourly.time) + 1), lambda i: struct_pack(
                   time := hourly.time[i],
                   {", ".join(f"{v} := hourly.{v}[i]" for v in _HOURLY_VARS)})) END AS data
FROM hourly_docs"""

PLAN_FETCH_REQUESTS_SQL = """
SELECT location_id, name,
       'https://archive.weather.example/v1/archive?latitude=' || CAST(latitude AS VARCHAR)
       || '&longitude=' || CAST(longitude AS VARCHAR)
       || '&start_date=' || strftime(start_date, '%Y-%m-%d')
       || '&end_date=' || strftime(end_date, '%Y-%m-%d')
       || '&daily=' || array_to_string(list_filter(list_transform(
              string_split(daily_variables, ','), lambda v: trim(v)), lambda v: v <> ''), ',')
       || '&timezone=auto' AS url
FROM places
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND end_date >= start_date"""

_USABLE = ("(status = 200 AND CASE WHEN NOT coalesce(json_valid(body), false) THEN false "
           "WHEN json_type(body) <> 'OBJECT' THEN false "
           "ELSE list_contains(json_keys(body), 'daily') END)")

LAND_WEATHER_RESPONSES_SQL = f"""
SELECT region_key, location_id, response_id, requested_at, body FROM (
  SELECT replace(p.name, ' ', '_') AS region_key, r.location_id, r.response_id,
         r.requested_at, r.body,
         row_number() OVER (PARTITION BY replace(p.name, ' ', '_')
                            ORDER BY r.requested_at DESC, r.response_id DESC) AS rn
  FROM api_responses r JOIN places p ON r.location_id = p.location_id
  WHERE {_USABLE.replace('status', 'r.status').replace('body', 'r.body')}) t
WHERE rn = 1"""

FETCH_STATUS_REPORT_SQL = f"""
SELECT location_id, count(*) AS calls, count(*) FILTER (WHERE ok) AS successes,
       count(*) - count(*) FILTER (WHERE ok) AS failures,
       arg_max(status, (requested_at, response_id)) AS last_status,
       max(requested_at) FILTER (WHERE ok) AS last_success_at
FROM (SELECT *, {_USABLE} AS ok FROM api_responses) r
GROUP BY location_id"""

DISCOVER_LANDING_FILES_SQL = """
SELECT path, CASE WHEN suffix(path, '.json') THEN 'json' WHEN suffix(path, '.csv') THEN 'csv'
                  ELSE 'other' END AS kind
FROM (SELECT path FROM weather_docs UNION SELECT DISTINCT report_file FROM mobility_reports) f"""

WEATHER_INCREMENTAL_INGEST_SQL = SILVER_WEATHER_TRANSFORM_SQL

MOBILITY_STREAM_INGEST_SQL = with_views(MOBILITY_CHAIN[:2], "SELECT * FROM silver_mobility")

STREAMING_DAILY_MOBILITY_MEANS_SQL = f"""
SELECT sub_region_1, date,
       {", ".join(f"avg({c}) FILTER (WHERE NOT late) AS {c}" for c in MOBILITY_PCT)},
       count(*) FILTER (WHERE NOT late) AS on_time_rows,
       count(*) FILTER (WHERE late) AS late_rows
FROM (SELECT *, CAST(landed_at AS DATE) - date > 14 AS late FROM mobility_reports
      WHERE sub_region_1 IS NOT NULL AND sub_region_1 <> '') m
GROUP BY sub_region_1, date HAVING count(*) FILTER (WHERE NOT late) > 0"""

LAYER_REFRESH_RUN_SQL = with_views(_GOLD_CHAIN + MOBILITY_CHAIN[:2], """
SELECT 'bronze_weather' AS table_name, count(*) AS row_count FROM weather_docs
UNION ALL SELECT 'bronze_mobility', count(*) FROM mobility_reports
UNION ALL SELECT 'silver_weather', count(*) FROM silver_weather
UNION ALL SELECT 'silver_mobility', count(*) FROM silver_mobility
UNION ALL SELECT 'gold_weather', count(*) FROM gold_weather
UNION ALL SELECT 'gold_mobility', count(*) FROM silver_mobility""")


_DOCUMENT_JSON_TYPE = (
    '{"latitude": "DOUBLE", "longitude": "DOUBLE", "generationtime_ms": "DOUBLE", '
    '"utc_offset_seconds": "BIGINT", "timezone": "VARCHAR", "timezone_abbreviation": "VARCHAR", '
    '"elevation": "DOUBLE", "daily_units": {'
    + ", ".join(f'"{f}": "VARCHAR"' for f in _ARRAYS)
    + '}, "daily": {"time": ["VARCHAR"], '
    + ", ".join(f'"{m}": ["DOUBLE"]' for m in DAILY_MEASURES) + "}}")

WEATHER_JSON_ROUNDTRIP_SQL = f"""
SELECT response_id, d.latitude, d.longitude, d.generationtime_ms, d.utc_offset_seconds,
       d.timezone, d.timezone_abbreviation, d.elevation, d.daily_units, d.daily,
       CASE WHEN NOT parsed THEN body END AS corrupt_record
FROM (SELECT response_id, body, parsed,
             CASE WHEN parsed THEN from_json(body, '{_DOCUMENT_JSON_TYPE}') END AS d
      FROM (SELECT response_id, body,
                   CASE WHEN NOT coalesce(json_valid(body), false) THEN false
                        ELSE json_type(body) = 'OBJECT' END AS parsed
            FROM api_responses WHERE status = 200) r) t"""

WEATHER_UNITS_NORMALIZED_SQL = f"""
SELECT {ISO_DATE_SQL.format('daily.time[i]')} AS date, latitude, longitude,
       TIMESTAMP '2000-01-01 00:00:00' AS ingestion_time,
       daily.temperature_2m_max[i] AS temperature_max, daily.temperature_2m_min[i] AS temperature_min,
       daily.precipitation_sum[i] AS precipitation_sum, daily.snowfall_sum[i] AS snowfall_sum,
       daily.wind_speed_10m_max[i] * factor AS wind_speed_max, factor <> 1.0 AS wind_converted
FROM (SELECT *, unnest(range(1, greatest({", ".join(f"coalesce(len(daily.{a}), 0)" for a in _ARRAYS)}) + 1)) AS i,
             CASE daily_units.wind_speed_10m_max WHEN 'm/s' THEN 3.6 ELSE 1.0 END AS factor
      FROM weather_docs
      WHERE daily IS NOT NULL AND {" AND ".join(f"daily.{a} IS NOT NULL" for a in _ARRAYS)}) e"""
