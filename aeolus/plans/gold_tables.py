"""The stored gold tables that dashboards read, and the checks run on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.operators.lookup import UNKNOWN_REGION
from aeolus.plans.marts import summarize_regions
from aeolus.plans.weather import GOLD_NAMESPACE
from aeolus.plans.workload import Workload, weather_mobility_combined
from aeolus.session import table_root
from aeolus.sources.versions import VersionedTable

#: Key columns of each gold table.
GOLD_KEYS = {
    "weather_gold_daily": ["region", "date"],
    "mobility_gold_daily": ["sub_region_1", "date"],
    "weather_mobility_combined": ["sub_region", "date"],
    "regional_weather_summary": ["region"],
}

#: Label columns of each gold table, and the grid column that lists their values.
GOLD_LABELS = {
    "weather_gold_daily": {"region": "region", "sub_region": "sub_region"},
    "mobility_gold_daily": {"sub_region_1": "sub_region"},
    "weather_mobility_combined": {"sub_region": "sub_region"},
    "regional_weather_summary": {"region": "region"},
}


def store_gold_tables(w: Workload, namespace: str = GOLD_NAMESPACE) -> dict[str, DataFrame]:
    """Replace the four gold tables and return them as stored.

    The joined and summarised tables are built from the stored daily tables, so
    the raw inputs are aggregated once.
    """
    def store(name: str, df: DataFrame) -> DataFrame:
        root = f"{table_root(w.spark, w.folder)}/gold/{name}"
        return VersionedTable(w.spark, root, f"{namespace}.{name}").publish(df)

    weather = store("weather_gold_daily", w.weather_daily)
    mobility = store("mobility_gold_daily", w.mobility_daily)
    return {"weather_gold_daily": weather, "mobility_gold_daily": mobility,
            "weather_mobility_combined": store("weather_mobility_combined",
                                               weather_mobility_combined(weather, mobility)),
            "regional_weather_summary": store("regional_weather_summary", summarize_regions(weather))}


def gold_marts_refresh(spark: SparkSession, tables: str, namespace: str = GOLD_NAMESPACE) -> DataFrame:
    """Rebuild the stored gold tables; per table its rows, distinct keys and date span."""
    def report(name: str, stored: DataFrame) -> DataFrame:
        first, last = ("date", "date") if "date" in stored.columns else ("first_date", "last_date")
        keys = (stored.groupBy(*GOLD_KEYS[name])
                .agg(F.count(F.lit(1)).alias("n"), F.min(first).alias("first"), F.max(last).alias("last")))
        return keys.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                        F.count(F.lit(1)).alias("key_count"),
                        F.min("first").alias("first_date"), F.max("last").alias("last_date")).select(
            F.lit(name).alias("table_name"), "row_count", "key_count", "first_date", "last_date")

    stored = store_gold_tables(Workload(spark, tables), namespace)
    return reduce(DataFrame.unionByName, [report(*item) for item in stored.items()])


def check_gold_tables(spark: SparkSession, grid: DataFrame, namespace: str = GOLD_NAMESPACE) -> DataFrame:
    """Rules on the stored gold tables: present, not empty, keys unique, labels from the grid.

    A table that isn't in the catalog fails all its rules; the others are still checked.
    """
    found: list[tuple] = []
    for name, keys in GOLD_KEYS.items():
        stored = spark.table(f"{namespace}.{name}") if spark.catalog.tableExists(
            f"{namespace}.{name}") else None
        rows = None if stored is None else stored.count()

        def add(rule: str, column: str, success: bool, unexpected: int | None = None) -> None:
            found.append((f"gold_{name}", rule, column, success, rows, unexpected))

        add("table_exists", "*", stored is not None)
        add("min_row_count", "*", bool(rows))
        repeated = None if stored is None else _total(
            stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
        add("unique_key", ",".join(keys), repeated == 0, repeated)
        for column, label in GOLD_LABELS[name].items():
            strange = None if stored is None else _total(_outside(stored, column, grid, label))
            add("in_set", column, strange == 0, strange)
    return spark.createDataFrame(found, "suite string, rule string, column string, success boolean, "
                                        "element_count bigint, unexpected_count bigint")


def gold_quality_checkpoint(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh the stored gold tables, then check them as the catalog has them."""
    w = Workload(spark, tables)
    store_gold_tables(w)
    return check_gold_tables(spark, w.region_grid)


def _total(counted: DataFrame) -> int:
    return counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def _outside(stored: DataFrame, column: str, grid: DataFrame, label: str) -> DataFrame:
    """Rows per value of ``column`` that the grid doesn't list."""
    allowed = grid.select(F.col(label).alias("_value"))
    if label == "region":
        allowed = allowed.union(grid.sparkSession.createDataFrame([(UNKNOWN_REGION,)], "_value string"))
    values = stored.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value")).agg(
        F.count(F.lit(1)).alias("n"))
    return values.join(allowed, "_value", "left_anti")
