"""Reference SQL (DuckDB dialect) for the gold marts.

Each constant returns what the mart of the same name returns, computed
straight from the input tables through the shared layer views.
"""

from __future__ import annotations

from aeolus.plans.layers_sql import COMBINED_CHAIN, MOBILITY_CHAIN, WEATHER_CHAIN, with_views
from aeolus.schemas import MOBILITY_CATEGORIES, MOBILITY_PCT, SILVER_MEASURES, WORKPLACES

_PCT = ", ".join(MOBILITY_PCT)
_AVG_PCT = ", ".join(f"avg({c}) AS {c}" for c in MOBILITY_PCT)
_AVG_MEASURES = ", ".join(f"avg({m}) AS {m}" for m in SILVER_MEASURES)


def _corr(y: str, x: str) -> str:
    return (f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


def _num(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


def _period(grain: str, c: str = "date") -> str:
    return {"day": c, "week": f"CAST(date_trunc('week', {c}) AS DATE)",
            "month": f"CAST(date_trunc('month', {c}) AS DATE)"}[grain]


WEATHER_GOLD_DAILY_SQL = with_views(WEATHER_CHAIN, "SELECT * FROM weather_gold_daily")

MOBILITY_GOLD_DAILY_SQL = with_views(MOBILITY_CHAIN, "SELECT * FROM mobility_gold_daily")

WEATHER_MOBILITY_COMBINED_SQL = with_views(COMBINED_CHAIN, "SELECT * FROM combined")

REGIONAL_WEATHER_SUMMARY_SQL = with_views(WEATHER_CHAIN, """
SELECT region, count(*) AS days, min(date) AS first_date, max(date) AS last_date,
       avg(temperature_max) AS mean_temperature_max, avg(temperature_min) AS mean_temperature_min,
       max(temperature_max) AS max_temperature, min(temperature_min) AS min_temperature,
       sum(precipitation_sum) AS total_precipitation, sum(snowfall_sum) AS total_snowfall,
       max(wind_speed_max) AS peak_wind
FROM weather_gold_daily GROUP BY region""")


def weather_trend_sql(grain: str = "week") -> str:
    """Per region and period of ``grain``: measure means and days."""
    return with_views(WEATHER_CHAIN, f"""
SELECT '{grain}' AS grain, region, {_period(grain)} AS period_start, {_AVG_MEASURES},
       count(*) AS days
FROM weather_gold_daily GROUP BY region, period_start""")


_CATEGORY_ROWS = " UNION ALL ".join(
    f"SELECT region, temperature_max, '{cat}' AS category, {col} AS value FROM combined"
    for cat, col in zip(MOBILITY_CATEGORIES, MOBILITY_PCT))

TEMPERATURE_MOBILITY_CORRELATION_SQL = with_views(COMBINED_CHAIN, f"""
SELECT region, category,
       CAST(regr_count(y, x) AS BIGINT) AS pair_count, {_corr('y', 'x')} AS r
FROM (SELECT region, category, {_num('value')} AS y, {_num('temperature_max')} AS x
      FROM ({_CATEGORY_ROWS}) long_rows) pairs
GROUP BY region, category""")

PRECIPITATION_BY_REGION_SQL = with_views(WEATHER_CHAIN, """
SELECT region, total_precipitation,
       CASE WHEN total_precipitation IS NOT NULL
            THEN CAST(rank() OVER (ORDER BY total_precipitation DESC NULLS LAST) AS INTEGER)
       END AS rank
FROM (SELECT region, sum(precipitation_sum) AS total_precipitation
      FROM weather_gold_daily GROUP BY region) totals""")


def regional_heatmap_sql(measure: str = "temperature_max") -> str:
    """Per region: the mean of ``measure`` in each calendar month."""
    months = ", ".join(f"avg({measure}) FILTER (WHERE month(date) = {m}) AS m{m:02d}"
                       for m in range(1, 13))
    return with_views(WEATHER_CHAIN,
                      f"SELECT region, {months} FROM weather_gold_daily GROUP BY region")


def temperature_mobility_series_sql(grain: str = "week") -> str:
    """Per period of ``grain``: mean max temperature, mean changes, area-days."""
    return with_views(COMBINED_CHAIN, f"""
SELECT {_period(grain)} AS period_start, avg(temperature_max) AS temperature_max, {_AVG_PCT},
       count(*) AS area_days
FROM combined GROUP BY period_start""")


_DAYNUM = "(date - DATE '1970-01-01')"

ROLLING_WEATHER_7DAY_SQL = with_views(WEATHER_CHAIN, f"""
SELECT region, date,
       avg(temperature_max) OVER w AS temperature_max_7d,
       sum(precipitation_sum) OVER w AS precipitation_7d,
       CAST(count(*) OVER w AS INTEGER) AS days_in_window
FROM weather_gold_daily
WINDOW w AS (PARTITION BY region ORDER BY {_DAYNUM} RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)""")

ROLLING_MOBILITY_7DAY_SQL = with_views(MOBILITY_CHAIN, f"""
SELECT sub_region_1, date, {", ".join(f"avg({c}) OVER w AS {c}" for c in MOBILITY_PCT)},
       CAST(count(*) OVER w AS INTEGER) AS days_in_window
FROM mobility_gold_daily
WINDOW w AS (PARTITION BY sub_region_1 ORDER BY {_DAYNUM}
             RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)""")

TEMPERATURE_ANOMALY_BY_MONTH_SQL = with_views(WEATHER_CHAIN, """
SELECT region, date, temperature_max, month_mean, temperature_max - month_mean AS anomaly
FROM (SELECT region, date, temperature_max,
             avg(temperature_max) OVER (PARTITION BY region, month(date)) AS month_mean
      FROM weather_gold_daily) t""")


def heat_wave_runs_sql(threshold: float = 35.0, min_days: int = 3) -> str:
    """Runs of at least ``min_days`` consecutive days at or above ``threshold``."""
    return with_views(WEATHER_CHAIN, f"""
SELECT region, min(date) AS start_date, max(date) AS end_date,
       CAST(count(*) AS INTEGER) AS days, max(temperature_max) AS peak
FROM (SELECT region, date, temperature_max,
             {_DAYNUM} - row_number() OVER (PARTITION BY region ORDER BY date) AS island
      FROM weather_gold_daily
      WHERE temperature_max IS NOT NULL AND NOT isnan(temperature_max)
        AND temperature_max >= {threshold}) hot
GROUP BY region, island HAVING count(*) >= {min_days}""")


DRY_SPELL_RUNS_SQL = with_views(WEATHER_CHAIN, f"""
SELECT region, start_date, end_date, days FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY days DESC, start_date) AS rn
  FROM (SELECT region, min(date) AS start_date, max(date) AS end_date,
               CAST(count(*) AS INTEGER) AS days
        FROM (SELECT region, date,
                     {_DAYNUM} - row_number() OVER (PARTITION BY region ORDER BY date) AS island
              FROM weather_gold_daily WHERE precipitation_sum = 0) dry
        GROUP BY region, island) spells) ranked
WHERE rn = 1""")


def top_rainiest_days_sql(k: int = 10) -> str:
    """Per region: the ``k`` wettest days."""
    return with_views(WEATHER_CHAIN, f"""
SELECT region, rank, date, precipitation_sum FROM (
  SELECT region, date, precipitation_sum,
         CAST(row_number() OVER (PARTITION BY region ORDER BY precipitation_sum DESC, date)
              AS INTEGER) AS rank
  FROM weather_gold_daily
  WHERE precipitation_sum IS NOT NULL AND NOT isnan(precipitation_sum)) t
WHERE rank <= {k}""")


def rainy_day_mobility_effect_sql(wet_mm: float = 1.0) -> str:
    """Per region and wet/dry at ``wet_mm``: days and mean changes."""
    return with_views(COMBINED_CHAIN, f"""
SELECT region, precipitation_sum >= {wet_mm} AS wet, count(*) AS days, {_AVG_PCT}
FROM combined WHERE precipitation_sum IS NOT NULL AND NOT isnan(precipitation_sum)
GROUP BY region, wet""")


MOBILITY_WEEKDAY_PROFILE_SQL = with_views(MOBILITY_CHAIN[:2], f"""
SELECT sub_region_1, CAST(isodow(date) AS INTEGER) AS weekday, {_AVG_PCT}, count(*) AS rows
FROM silver_mobility GROUP BY sub_region_1, weekday""")

LAGGED_PRECIPITATION_MOBILITY_CORRELATION_SQL = with_views(COMBINED_CHAIN, f"""
SELECT region, CAST(lag AS INTEGER) AS lag, CAST(regr_count(y, x) AS BIGINT) AS pair_count,
       {_corr('y', 'x')} AS r
FROM (SELECT w.region, l.lag, {_num('w.precipitation_sum')} AS x, {_num('m.' + WORKPLACES)} AS y
      FROM weather_gold_daily w
      CROSS JOIN range(0, 8) l(lag)
      LEFT JOIN mobility_gold_daily m
        ON m.sub_region_1 = w.sub_region AND m.date = w.date + CAST(l.lag AS INTEGER)
      WHERE w.sub_region IS NOT NULL) pairs
GROUP BY region, lag""")

CROSS_REGION_TEMPERATURE_SPREAD_SQL = with_views(WEATHER_CHAIN, """
SELECT date, count(*) AS regions, max(temperature_max) - min(temperature_max) AS spread,
       first(region ORDER BY temperature_max DESC, region ASC) AS warmest_region
FROM weather_gold_daily
WHERE region <> 'Unknown' AND temperature_max IS NOT NULL AND NOT isnan(temperature_max)
GROUP BY date""")

MOBILITY_WEEKLY_CHANGE_SQL = with_views(MOBILITY_CHAIN, f"""
, weeks AS (SELECT sub_region_1, CAST(date_trunc('week', date) AS DATE) AS week_start,
                   avg({WORKPLACES}) AS week_mean
            FROM mobility_gold_daily GROUP BY sub_region_1, week_start)
SELECT a.sub_region_1, a.week_start, a.week_mean, a.week_mean - b.week_mean AS change
FROM weeks a LEFT JOIN weeks b
  ON a.sub_region_1 = b.sub_region_1 AND b.week_start = a.week_start - 7""".lstrip("\n"))

MOBILITY_ANOMALY_DAYS_SQL = with_views(MOBILITY_CHAIN, f"""
SELECT sub_region_1, date, value, z FROM (
  SELECT sub_region_1, date, value, (value - mu) / sd AS z, sd FROM (
    SELECT sub_region_1, date, {WORKPLACES} AS value,
           avg({WORKPLACES}) OVER (PARTITION BY sub_region_1) AS mu,
           stddev_pop({WORKPLACES}) OVER (PARTITION BY sub_region_1) AS sd
    FROM mobility_gold_daily WHERE {WORKPLACES} IS NOT NULL) s
  WHERE sd > 0) t
WHERE abs(z) > 3""")


def mobility_trend_sql(grain: str = "month") -> str:
    """Per area and period of ``grain``: mean changes and days."""
    return with_views(MOBILITY_CHAIN, f"""
SELECT '{grain}' AS grain, sub_region_1, {_period(grain)} AS period_start,
       {_AVG_PCT}, count(*) AS days
FROM mobility_gold_daily GROUP BY sub_region_1, period_start""")


MOBILITY_CATEGORY_LONG_SQL = with_views(MOBILITY_CHAIN[:2], " UNION ALL ".join(
    f"SELECT sub_region_1, place_id, date, '{cat}' AS category, {col} AS value "
    f"FROM silver_mobility WHERE {col} IS NOT NULL"
    for cat, col in zip(MOBILITY_CATEGORIES, MOBILITY_PCT)))

COMBINED_COVERAGE_SQL = with_views(COMBINED_CHAIN, """
, w AS (SELECT sub_region AS area, date FROM weather_gold_daily WHERE sub_region IS NOT NULL),
  m AS (SELECT sub_region_1 AS area, date FROM mobility_gold_daily),
  keys AS (SELECT area, date FROM w UNION SELECT area, date FROM m)
SELECT k.area, CAST(date_trunc('month', k.date) AS DATE) AS month,
       CAST(count(w.date) AS BIGINT) AS weather_days,
       CAST(count(m.date) AS BIGINT) AS mobility_days,
       CAST(count(w.date) FILTER (WHERE m.date IS NOT NULL) AS BIGINT) AS matched_days
FROM keys k
LEFT JOIN w ON w.area = k.area AND w.date = k.date
LEFT JOIN m ON m.area = k.area AND m.date = k.date
GROUP BY k.area, month""".lstrip("\n"))

REGION_MONTH_WEATHER_MOBILITY_SQL = with_views(COMBINED_CHAIN, f"""
SELECT region, CAST(date_trunc('month', date) AS DATE) AS month, {_AVG_MEASURES}, {_AVG_PCT},
       count(*) AS days
FROM combined GROUP BY region, month""")
