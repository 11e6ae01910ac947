"""The layered frames of one workload folder, derived lazily from its tables.

Each property is a DataFrame built on the one before it (raw -> bronze ->
silver -> gold -> marts), so a query over a late layer is still one plan that
Catalyst can prune from the mart back to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.operators.lookup import assign_region
from aeolus.operators.reshape import add_lineage, silver_mobility_rows, silver_weather_rows
from aeolus.schemas import (
    MOBILITY_FILE_TYPE,
    MOBILITY_PCT,
    MOBILITY_REPORT,
    MOBILITY_REPORT_COLUMNS,
    MOBILITY_SOURCE,
    SILVER_MEASURES,
    WEATHER_DOCUMENT,
    WEATHER_DOCUMENT_COLUMNS,
    WEATHER_FILE_TYPE,
    WEATHER_SOURCE,
    extended,
)
from aeolus.session import table_root
from aeolus.sources.layers import LayerStore
from aeolus.sources.tables import read_table


def bronze_weather(docs: DataFrame, at: dt.datetime | str | None = None,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Landed weather documents, unchanged, with lineage columns.

    ``carry`` keeps extra landing columns (such as the file path) after the
    lineage columns, for jobs that need to know which document a row is from.
    """
    return add_lineage(docs.select(*WEATHER_DOCUMENT_COLUMNS, *carry), WEATHER_SOURCE,
                       WEATHER_FILE_TYPE, at)


def bronze_mobility(reports: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Mobility report rows, unchanged, with lineage columns."""
    return add_lineage(reports.select(*MOBILITY_REPORT_COLUMNS), MOBILITY_SOURCE,
                       MOBILITY_FILE_TYPE, at)


def gold_weather(silver: DataFrame, grid: DataFrame) -> DataFrame:
    """Silver weather rows labelled with region and sub-region."""
    return assign_region(silver, grid)


def weather_gold_daily(gold: DataFrame) -> DataFrame:
    """Per region and date: measure means, distinct locations, and rows.

    Means skip nulls; NaN is a value and turns a mean into NaN. Partial
    aggregation happens before the shuffle on (region, date), so a region
    holding most rows still sends one partial row per task and day.
    """
    located = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                     F.struct("latitude", "longitude"))
    return (gold.filter(F.col("date").isNotNull())
            .groupBy("region", "sub_region", "date")
            .agg(*[F.avg(m).alias(m) for m in SILVER_MEASURES],
                 F.count_distinct(located).alias("location_count"),
                 F.count(F.lit(1)).alias("row_count"))
            .select("region", "sub_region", "date", *SILVER_MEASURES,
                    "location_count", "row_count"))


def mobility_gold_daily(silver: DataFrame) -> DataFrame:
    """Per first-level area (exact text) and date: mean of each change, rows."""
    return (silver.groupBy("sub_region_1", "date")
            .agg(*[F.avg(c).alias(c) for c in MOBILITY_PCT],
                 F.count(F.lit(1)).alias("row_count")))


def weather_mobility_combined(weather_daily: DataFrame, mobility_daily: DataFrame) -> DataFrame:
    """Regional daily weather beside area daily mobility for the same day.

    Both sides are unique on their keys, so the inner join is one to one;
    weather rows without a sub-region never match. The join shuffles both
    aggregated sides on (area, date), never the raw rows.
    """
    w = weather_daily.filter(F.col("sub_region").isNotNull())
    m = mobility_daily.select(F.col("sub_region_1").alias("sub_region"), "date", *MOBILITY_PCT)
    return (w.join(m, ["sub_region", "date"], "inner")
            .select("region", "sub_region", "date", *SILVER_MEASURES, "location_count",
                    *MOBILITY_PCT))


class Workload:
    """Lazily derived layers of the tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, at: dt.datetime | str | None = None):
        self.spark = spark
        self.folder = folder
        self.at = at

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def store(self) -> LayerStore:
        return LayerStore(self.spark, f"{table_root(self.spark, self.folder)}/layers")

    @property
    def weather_docs(self) -> DataFrame:
        schema = extended(WEATHER_DOCUMENT, ("path", "string"), ("file_modified_at", "timestamp"))
        return read_table(self.spark, self.folder, "weather_docs", schema)

    @property
    def region_grid(self) -> DataFrame:
        return self.table("region_grid")

    @property
    def mobility_reports(self) -> DataFrame:
        schema = extended(MOBILITY_REPORT, ("report_file", "string"), ("landed_at", "timestamp"))
        return read_table(self.spark, self.folder, "mobility_reports", schema)

    @property
    def bronze_weather(self) -> DataFrame:
        return bronze_weather(self.weather_docs, self.at)

    @property
    def silver_weather(self) -> DataFrame:
        return silver_weather_rows(self.bronze_weather)

    @property
    def gold_weather(self) -> DataFrame:
        return gold_weather(self.silver_weather, self.region_grid)

    @property
    def weather_daily(self) -> DataFrame:
        return weather_gold_daily(self.gold_weather)

    @property
    def bronze_mobility(self) -> DataFrame:
        return bronze_mobility(self.mobility_reports, self.at)

    @property
    def silver_mobility(self) -> DataFrame:
        return silver_mobility_rows(self.bronze_mobility)

    @property
    def mobility_daily(self) -> DataFrame:
        return mobility_gold_daily(self.silver_mobility)

    @property
    def combined(self) -> DataFrame:
        return weather_mobility_combined(self.weather_daily, self.mobility_daily)
