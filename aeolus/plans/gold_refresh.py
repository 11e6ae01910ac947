"""Keeping the combined gold table up to date without rebuilding it.

Each batch of newly landed rows is reduced to sums, counts and sets of locations per
region and day. These partial results are stored by batch, so a batch that is run again
replaces its own. Only the region-days that a batch touches are then put together anew,
from the partial results of all batches; all other rows are carried over as they are.
Rows and progress are published together.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.operators.reshape import conform_weather, drop_missing_text, explode_daily
from aeolus.plans.workload import Workload, bronze_weather, gold_weather
from aeolus.schemas import MOBILITY_PCT, SILVER_MEASURES, extended
from aeolus.session import table_root
from aeolus.sources.versions import VersionedTable, count_changes

log = logging.getLogger(__name__)

KEYS = ["sub_region", "date"]


def month(date: str = "date") -> Column:
    return F.date_format(date, "yyyy-MM")


def partial_sums(rows: DataFrame, keys: list[str], measures: list[str], landed: str,
                 *more: Column) -> DataFrame:
    """What can be added up over batches: per key, sums and counts of measures and the last landing."""
    return rows.groupBy(*keys).agg(
        *[F.sum(m).alias(f"sum_{m}") for m in measures], *[F.count(m).alias(f"n_{m}") for m in measures],
        F.max(landed).alias("landed"), *more).withColumn("month", month())


def weather_partials(docs: DataFrame, grid: DataFrame) -> DataFrame:
    """Partial results of weather documents per region with a sub-region, and day.

    A region's cell has room for ten thousand different locations, so sets stay small.
    """
    bronze = bronze_weather(docs, carry=("file_modified_at",))
    days = conform_weather(explode_daily(bronze, keep=["latitude", "longitude", "ingestion_time",
                                                       "file_modified_at"]), extra=["file_modified_at"])
    labelled = gold_weather(days, grid).where("sub_region is not null and date is not null")
    return partial_sums(labelled, ["region", *KEYS], SILVER_MEASURES, "file_modified_at",
                        F.collect_set(F.struct("latitude", "longitude")).alias("locations"))


def mobility_partials(reports: DataFrame) -> DataFrame:
    """Partial results of mobility reports per first-level area and day."""
    named = drop_missing_text(reports, ["sub_region_1"]).withColumnRenamed("sub_region_1", "sub_region")
    return partial_sums(named, KEYS, MOBILITY_PCT, "landed_at")


def added_up(partials: DataFrame, keys: list[str], measures: list[str], *more: Column) -> DataFrame:
    """Means and last landing of the partial results of several batches."""
    return partials.groupBy(*keys).agg(
        *[F.try_divide(F.sum(f"sum_{m}"), F.sum(f"n_{m}")).alias(m) for m in measures],
        F.max("landed").alias("landed"), *more)


def newly_landed(rows: DataFrame, landed: str, after: str | None, upto: dt.datetime | None) -> DataFrame:
    """Rows landed after the time ``after`` and up to ``upto``; the first batch takes those without a time."""
    if upto is not None:
        rows = rows.where((F.col(landed) <= F.lit(upto)) | F.col(landed).isNull())
    return rows if after is None else rows.where(F.col(landed) > F.lit(after).cast("timestamp"))


def refresh_combined(docs: DataFrame, reports: DataFrame, grid: DataFrame, root: str,
                     upto: dt.datetime | None = None, name: str | None = None) -> DataFrame:
    """Bring the combined gold table under ``root`` up to date with what has landed.

    ``docs`` and ``reports`` are the whole inputs; only rows landed since the last
    published batch, and not after ``upto``, are read. The table has the columns of
    ``weather_mobility_combined`` and ``data_as_of``, the last landing among the rows
    behind each row. After a stop at any point, calling this again gives the same table.
    ``name`` is a catalog name for the table.
    """
    spark = docs.sparkSession
    table = VersionedTable(spark, f"{root}/combined", name)
    notes = table.notes()
    batch = notes.get("batch", 0) + 1
    sides = {"weather": (docs, "file_modified_at"), "mobility": (reports, "landed_at")}
    progress, every, touched = {"batch": batch}, {}, []
    for side, (rows, landed) in sides.items():
        new = newly_landed(rows, landed, notes.get(side), upto)
        partials = weather_partials(new, grid) if side == "weather" else mobility_partials(new)
        path = f"{root}/{side}/batch={batch}"
        # no month survives from an earlier attempt at this batch
        partials.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(path)
        last = new.agg(F.date_format(F.max(landed), "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")).first()[0]
        progress[side] = last or notes.get(side)
        every[side] = (spark.read.schema(extended(partials.schema, ("batch", "integer")))
                       .parquet(f"{root}/{side}"))
        touched.append(every[side].where(F.col("batch") == batch).select(*KEYS, "month"))
    stored = table.latest()
    touched = reduce(DataFrame.union, touched).distinct().checkpoint()
    months = [row.month for row in touched.select("month").distinct().collect()]
    if not months and stored is not None:
        return stored

    def of_touched_days(side: str) -> DataFrame:
        return every[side].where(F.col("month").isin(months)).join(touched, KEYS, "left_semi")

    weather = added_up(of_touched_days("weather"), ["region", *KEYS],
                       SILVER_MEASURES, F.size(F.array_distinct(F.flatten(F.collect_list("locations"))))
                       .cast("long").alias("location_count"))
    mobility = added_up(of_touched_days("mobility"), KEYS, MOBILITY_PCT)
    renewed = weather.join(mobility.withColumnRenamed("landed", "published"), KEYS).select(
        "region", *KEYS, *SILVER_MEASURES, "location_count", *MOBILITY_PCT,
        F.greatest("landed", "published").alias("data_as_of"))
    if stored is not None:
        renewed = renewed.unionByName(stored.join(touched, KEYS, "left_anti"))
    return table.publish(renewed, progress)


def refresh_combined_gold(spark: SparkSession, tables: str, upto: dt.datetime | None = None) -> DataFrame:
    """Bring the combined gold table of an input folder up to date."""
    w = Workload(spark, tables)
    return refresh_combined(w.weather_docs, w.mobility_reports, w.region_grid,
                            f"{table_root(spark, tables)}/refreshed", upto)


def publish_and_compare(table: VersionedTable, rows: DataFrame, keys: list[str]) -> tuple[bool, int, int, int, int]:
    """Publish ``rows`` if they can be written: whether they were, the table's rows, and its changes.

    Changes are keys added, changed and removed, as a new reader finds them. A refresh
    that fails is logged; readers keep the version that they had.
    """
    before, published = table.latest(), True
    try:
        table.publish(rows)
    except PySparkException as error:
        log.warning("refresh of %s not published: %s", table.root, error)
        published = False
    after = table.latest()
    if after is None:
        return published, 0, 0, 0, 0
    changes = count_changes(before, after, keys)
    return published, changes["row_count"], changes["added"], changes["changed"], changes["removed"]
