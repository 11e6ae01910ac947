"""Schemas and column lists of the weather and mobility layers."""

from __future__ import annotations

from pyspark.sql import types as T

#: The five daily measures of a weather document, in document order.
DAILY_MEASURES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "snowfall_sum",
    "wind_speed_10m_max",
]

#: Silver names of the daily measures (document name -> silver name).
MEASURE_RENAMES = {
    "temperature_2m_max": "temperature_max",
    "temperature_2m_min": "temperature_min",
    "precipitation_sum": "precipitation_sum",
    "snowfall_sum": "snowfall_sum",
    "wind_speed_10m_max": "wind_speed_max",
}

SILVER_MEASURES = list(MEASURE_RENAMES.values())

DAILY_UNITS = T.StructType(
    [T.StructField("time", T.StringType())]
    + [T.StructField(m, T.StringType()) for m in DAILY_MEASURES]
)

DAILY_SERIES = T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(m, T.ArrayType(T.DoubleType())) for m in DAILY_MEASURES]
)

#: One daily weather document as the provider returns it.
WEATHER_DOCUMENT = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("generationtime_ms", T.DoubleType()),
    T.StructField("utc_offset_seconds", T.LongType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("timezone_abbreviation", T.StringType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("daily_units", DAILY_UNITS),
    T.StructField("daily", DAILY_SERIES),
])

WEATHER_DOCUMENT_COLUMNS = WEATHER_DOCUMENT.fieldNames()

LINEAGE_COLUMNS = ["source", "file_type", "ingestion_time"]

#: Lineage values stamped on each bronze table.
WEATHER_SOURCE, WEATHER_FILE_TYPE = "open-meteo", "json"
MOBILITY_SOURCE, MOBILITY_FILE_TYPE = "greece-mobility", "csv"

#: Typed daily weather rows, in stored order.
SILVER_WEATHER = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("temperature_max", T.DoubleType()),
    T.StructField("temperature_min", T.DoubleType()),
    T.StructField("precipitation_sum", T.DoubleType()),
    T.StructField("snowfall_sum", T.DoubleType()),
    T.StructField("wind_speed_max", T.DoubleType()),
])

SILVER_WEATHER_COLUMNS = SILVER_WEATHER.fieldNames()
GOLD_WEATHER_COLUMNS = SILVER_WEATHER_COLUMNS + ["region", "sub_region"]

PCT_SUFFIX = "_percent_change_from_baseline"

#: The six mobility categories, in report column order.
MOBILITY_CATEGORIES = [
    "retail_and_recreation",
    "grocery_and_pharmacy",
    "parks",
    "transit_stations",
    "workplaces",
    "residential",
]

MOBILITY_PCT = [c + PCT_SUFFIX for c in MOBILITY_CATEGORIES]
WORKPLACES, TRANSIT, PARKS, RESIDENTIAL = (
    "workplaces" + PCT_SUFFIX,
    "transit_stations" + PCT_SUFFIX,
    "parks" + PCT_SUFFIX,
    "residential" + PCT_SUFFIX,
)

#: The fifteen columns of a daily mobility report file.
MOBILITY_REPORT = T.StructType(
    [T.StructField(c, T.StringType()) for c in (
        "country_region_code", "country_region", "sub_region_1", "sub_region_2",
        "metro_area", "iso_3166_2_code", "census_fips_code", "place_id")]
    + [T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in MOBILITY_PCT]
)

MOBILITY_REPORT_COLUMNS = MOBILITY_REPORT.fieldNames()

#: Report rows landing more than this many days after their date are late.
LATE_AFTER_DAYS = 14

#: Columns that the silver mobility step drops.
MOBILITY_UNUSED = ["sub_region_2", "metro_area", "iso_3166_2_code", "census_fips_code"]

SILVER_MOBILITY_COLUMNS = (
    [c for c in MOBILITY_REPORT_COLUMNS if c not in MOBILITY_UNUSED] + LINEAGE_COLUMNS
)

HOURLY_VARIABLES = ["temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m"]

#: One check result: a rule applied to one column of one suite's table.
CHECK_RESULT = T.StructType([
    T.StructField("suite", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("element_count", T.LongType()),
    T.StructField("unexpected_count", T.LongType()),
])


def extended(schema: T.StructType, *fields: tuple[str, str]) -> T.StructType:
    """A copy of ``schema`` with extra ``(name, ddl type)`` fields appended."""
    out = T.StructType(list(schema.fields))
    for name, ddl in fields:
        out = out.add(name, ddl)
    return out
