"""Reference SQL (DuckDB dialect) for the layer chain, as shared CTEs.

Each query's reference SQL is assembled from these views of the input
tables, registered under their own names. The SQL states what the Spark jobs
must return; tests run both and compare.
"""

from __future__ import annotations

from aeolus.schemas import DAILY_MEASURES, MEASURE_RENAMES, MOBILITY_PCT

_MEASURE_PICKS = ",\n         ".join(
    f"daily.{raw}[i] AS {silver}" for raw, silver in MEASURE_RENAMES.items())
_ARRAYS = ["time"] + DAILY_MEASURES
_LONGEST = ", ".join(f"coalesce(len(daily.{a}), 0)" for a in _ARRAYS)
_ALL_PRESENT = " AND ".join(f"daily.{a} IS NOT NULL" for a in _ARRAYS)
_PCT = ", ".join(MOBILITY_PCT)

#: ISO text to a date, null unless a valid calendar day.
ISO_DATE_SQL = ("CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                "THEN try_cast({0} AS DATE) END")

SILVER_WEATHER_CTE = f"""silver_weather AS (
  SELECT {ISO_DATE_SQL.format('daily.time[i]')} AS date,
         latitude, longitude, TIMESTAMP '2000-01-01 00:00:00' AS ingestion_time,
         {_MEASURE_PICKS}
  FROM (SELECT *, unnest(range(1, greatest({_LONGEST}) + 1)) AS i
        FROM weather_docs
        WHERE daily IS NOT NULL AND {_ALL_PRESENT}) exploded
)"""

#: Half-away-from-zero rounding of a coordinate's decimal value to 4 places.
ROUND4_SQL = "CAST(round(try_cast({0} AS DECIMAL(18, 8)), 4) AS DOUBLE)"

CELLS_CTE = """cells AS (
  SELECT latitude AS cell_lat, longitude AS cell_lon,
         arg_min(region, cell_id) AS region, arg_min(sub_region, cell_id) AS sub_region
  FROM region_grid GROUP BY latitude, longitude
)"""

GOLD_WEATHER_CTE = f"""gold_weather AS (
  SELECT s.*, coalesce(c.region, 'Unknown') AS region, c.sub_region AS sub_region
  FROM silver_weather s LEFT JOIN cells c
    ON {ROUND4_SQL.format('s.latitude')} = c.cell_lat
   AND {ROUND4_SQL.format('s.longitude')} = c.cell_lon
)"""

WEATHER_GOLD_DAILY_CTE = """weather_gold_daily AS (
  SELECT region, sub_region, date,
         avg(temperature_max) AS temperature_max, avg(temperature_min) AS temperature_min,
         avg(precipitation_sum) AS precipitation_sum, avg(snowfall_sum) AS snowfall_sum,
         avg(wind_speed_max) AS wind_speed_max,
         count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
                             THEN struct_pack(a := latitude, b := longitude) END) AS location_count,
         count(*) AS row_count
  FROM gold_weather WHERE date IS NOT NULL
  GROUP BY region, sub_region, date
)"""

BRONZE_MOBILITY_CTE = """bronze_mobility AS (
  SELECT country_region_code, country_region, sub_region_1, sub_region_2, metro_area,
         iso_3166_2_code, census_fips_code, place_id, date, {pct},
         'greece-mobility' AS source, 'csv' AS file_type,
         TIMESTAMP '2000-01-01 00:00:00' AS ingestion_time
  FROM mobility_reports
)""".format(pct=_PCT)

SILVER_MOBILITY_CTE = """silver_mobility AS (
  SELECT country_region_code, country_region, sub_region_1, place_id, date, {pct},
         source, file_type, ingestion_time
  FROM bronze_mobility WHERE sub_region_1 IS NOT NULL AND sub_region_1 <> ''
)""".format(pct=_PCT)

MOBILITY_GOLD_DAILY_CTE = """mobility_gold_daily AS (
  SELECT sub_region_1, date, {avgs}, count(*) AS row_count
  FROM silver_mobility GROUP BY sub_region_1, date
)""".format(avgs=", ".join(f"avg({c}) AS {c}" for c in MOBILITY_PCT))

COMBINED_CTE = """combined AS (
  SELECT w.region, w.sub_region, w.date, w.temperature_max, w.temperature_min,
         w.precipitation_sum, w.snowfall_sum, w.wind_speed_max, w.location_count,
         {m}
  FROM weather_gold_daily w JOIN mobility_gold_daily m
    ON w.sub_region = m.sub_region_1 AND w.date = m.date
)""".format(m=", ".join(f"m.{c}" for c in MOBILITY_PCT))

WEATHER_CHAIN = [SILVER_WEATHER_CTE, CELLS_CTE, GOLD_WEATHER_CTE, WEATHER_GOLD_DAILY_CTE]
MOBILITY_CHAIN = [BRONZE_MOBILITY_CTE, SILVER_MOBILITY_CTE, MOBILITY_GOLD_DAILY_CTE]
COMBINED_CHAIN = WEATHER_CHAIN + MOBILITY_CHAIN + [COMBINED_CTE]


def with_views(ctes: list[str], body: str) -> str:
    """``WITH`` the given CTEs, then ``body``."""
    return "WITH " + ",\n".join(ctes) + "\n" + body
