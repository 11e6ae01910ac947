"""Reference SQL (DuckDB dialect) for the quality suites and their summaries."""

from __future__ import annotations

from aeolus.operators.quality import Rule, Suite
from aeolus.plans.layers_sql import (
    BRONZE_MOBILITY_CTE,
    SILVER_MOBILITY_CTE,
    SILVER_WEATHER_CTE,
    with_views,
)
from aeolus.plans.quality import (
    BRONZE_MOBILITY_SUITE,
    BRONZE_WEATHER_SUITE,
    LAYER_OF_SUITE,
    SILVER_MOBILITY_SUITE,
    SILVER_WEATHER_SUITE,
    contract_suite,
)
from aeolus.schemas import LINEAGE_COLUMNS, SILVER_MOBILITY_COLUMNS, SILVER_WEATHER_COLUMNS

BRONZE_WEATHER_CTE = """bronze_weather AS (
  SELECT latitude, longitude, generationtime_ms, utc_offset_seconds, timezone,
         timezone_abbreviation, elevation, daily_units, daily,
         'open-meteo' AS source, 'json' AS file_type,
         TIMESTAMP '2000-01-01 00:00:00' AS ingestion_time
  FROM weather_docs
)"""

LAYER_VIEWS = [BRONZE_WEATHER_CTE, BRONZE_MOBILITY_CTE, SILVER_WEATHER_CTE, SILVER_MOBILITY_CTE]

#: Column names of each layer view, for the schema rules.
LAYER_COLUMNS = {
    "bronze_weather": ["latitude", "longitude", "generationtime_ms", "utc_offset_seconds",
                       "timezone", "timezone_abbreviation", "elevation", "daily_units",
                       "daily", *LINEAGE_COLUMNS],
    "bronze_mobility": ["country_region_code", "country_region", "sub_region_1",
                        "sub_region_2", "metro_area", "iso_3166_2_code", "census_fips_code",
                        "place_id", "date", "retail_and_recreation_percent_change_from_baseline",
                        "grocery_and_pharmacy_percent_change_from_baseline",
                        "parks_percent_change_from_baseline",
                        "transit_stations_percent_change_from_baseline",
                        "workplaces_percent_change_from_baseline",
                        "residential_percent_change_from_baseline", *LINEAGE_COLUMNS],
    "silver_weather": SILVER_WEATHER_COLUMNS,
    "silver_mobility": SILVER_MOBILITY_COLUMNS,
}


def _rule_sql(rule: Rule, view: str, columns: list[str]) -> tuple[str, str]:
    """(success, unexpected_count) SQL for one rule over ``view``."""
    n = f"(SELECT count(*) FROM {view})"
    if rule.kind == "table_exists":
        return "true", "NULL"
    if rule.kind == "row_count_between":
        return f"{n} BETWEEN {int(rule.low)} AND {int(rule.high)}", "NULL"
    if rule.kind == "min_row_count":
        return f"{n} >= {int(rule.low)}", "NULL"
    if rule.kind == "column_exists":
        return str(rule.column in columns).lower(), "NULL"
    if rule.kind == "column_absent":
        return str(rule.column not in columns).lower(), "NULL"
    if rule.kind == "exact_column_set":
        return str(set(rule.columns) == set(columns)).lower(), "NULL"
    if rule.kind == "max_not_below_min":
        a, b = rule.columns
        bad = (f"(SELECT count(*) FROM {view} WHERE NOT coalesce({a} IS NOT NULL AND "
               f"{b} IS NOT NULL AND NOT isnan({a}) AND NOT isnan({b}) AND {a} >= {b}, false))")
        return f"{bad} = 0", bad
    if rule.column not in columns:
        return "false", "NULL"
    c = rule.column
    if rule.kind == "not_null":
        bad = f"(SELECT count(*) FROM {view} WHERE {c} IS NULL)"
        return f"{bad} = 0", bad
    if rule.kind == "null_fraction_at_most":
        bad = f"(SELECT count(*) FROM {view} WHERE {c} IS NULL)"
        return f"coalesce({bad} / nullif({n}, 0) <= {rule.high}, true)", bad
    if rule.kind == "between":
        v = f"CAST({c} AS DOUBLE)"
        bad = (f"(SELECT count(*) FROM {view} WHERE {v} IS NOT NULL AND "
               f"(isnan({v}) OR {v} < {rule.low} OR {v} > {rule.high}))")
        return f"{bad} = 0", bad
    raise ValueError(rule.kind)


def suite_select(suite: Suite, view: str) -> str:
    """One SELECT per rule, unioned: the suite's results over ``view``."""
    columns = LAYER_COLUMNS[view]
    parts = []
    for rule in suite.rules:
        success, bad = _rule_sql(rule, view, columns)
        parts.append(
            f"SELECT '{suite.name}' AS suite, '{rule.kind}' AS rule, '{rule.label}' AS \"column\", "
            f"({success}) AS success, CAST((SELECT count(*) FROM {view}) AS BIGINT) "
            f"AS element_count, CAST({bad} AS BIGINT) AS unexpected_count")
    return "\nUNION ALL ".join(parts)


def _suite_sql(suite: Suite, view: str) -> str:
    return with_views(LAYER_VIEWS, suite_select(suite, view))


BRONZE_WEATHER_SUITE_SQL = _suite_sql(BRONZE_WEATHER_SUITE, "bronze_weather")
BRONZE_MOBILITY_SUITE_SQL = _suite_sql(BRONZE_MOBILITY_SUITE, "bronze_mobility")
SILVER_WEATHER_SUITE_SQL = _suite_sql(SILVER_WEATHER_SUITE, "silver_weather")
SILVER_MOBILITY_SUITE_SQL = _suite_sql(SILVER_MOBILITY_SUITE, "silver_mobility")

BRONZE_QUALITY_CHECKPOINT_SQL = with_views(LAYER_VIEWS, "\nUNION ALL ".join([
    suite_select(BRONZE_WEATHER_SUITE, "bronze_weather"),
    suite_select(BRONZE_MOBILITY_SUITE, "bronze_mobility")]))

SILVER_QUALITY_CHECKPOINT_SQL = with_views(LAYER_VIEWS, "\nUNION ALL ".join([
    suite_select(SILVER_WEATHER_SUITE, "silver_weather"),
    suite_select(SILVER_MOBILITY_SUITE, "silver_mobility")]))

_ALL_RESULTS = "\nUNION ALL ".join([
    suite_select(BRONZE_WEATHER_SUITE, "bronze_weather"),
    suite_select(BRONZE_MOBILITY_SUITE, "bronze_mobility"),
    suite_select(SILVER_WEATHER_SUITE, "silver_weather"),
    suite_select(SILVER_MOBILITY_SUITE, "silver_mobility")])

_LAYER_CASE = "CASE suite " + " ".join(
    f"WHEN '{s}' THEN '{layer}'" for s, layer in LAYER_OF_SUITE.items()) + " END"

QUALITY_SUMMARY_SQL = with_views(LAYER_VIEWS + [f"results AS ({_ALL_RESULTS})"], f"""
, by_suite AS (SELECT 'suite' AS level, suite AS name, count(*) FILTER (WHERE success) AS passed,
                      count(*) AS total FROM results GROUP BY suite),
  by_layer AS (SELECT 'layer' AS level, {_LAYER_CASE} AS name,
                      count(*) FILTER (WHERE success) AS passed, count(*) AS total
               FROM results GROUP BY name),
  overall AS (SELECT 'all' AS level, 'all' AS name,
                     count(*) FILTER (WHERE passed = total) AS passed, 2 AS total FROM by_layer),
  stacked AS (SELECT * FROM by_suite UNION ALL SELECT * FROM by_layer
              UNION ALL SELECT * FROM overall)
SELECT level, name, CAST(passed AS BIGINT) AS passed, CAST(total AS BIGINT) AS total,
       round(100.0 * passed / total, 1) AS pass_pct, passed = total AS all_passed
FROM stacked""".lstrip("\n"))

QUALITY_GATE_SQL = with_views(LAYER_VIEWS + [f"results AS ({_ALL_RESULTS})"], """
SELECT coalesce(bool_and(success), true) AS passed,
       CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS failed_rules,
       NOT coalesce(bool_and(success), true) AND false AS halted
FROM results""")

LAYER_CONTRACT_CHECKS_SQL = with_views(LAYER_VIEWS, "\nUNION ALL ".join(
    suite_select(contract_suite(layer), layer) for layer in LAYER_COLUMNS))

#: Two runs, each holding both checkpoints' rows under its run id.
QUALITY_RESULTS_HISTORY_SQL = with_views(LAYER_VIEWS + [f"results AS ({_ALL_RESULTS})"], """
SELECT run_id, results.* FROM results, (VALUES ('r1'), ('r2')) runs(run_id)""")
