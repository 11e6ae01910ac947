"""Weather layer jobs: bronze ingest, silver typing, gold labelling, audits.

Every public job takes ``(spark, tables)``, where ``tables`` is the folder
holding the input tables, and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.functions.columns import round_half_away
from aeolus.operators.lookup import UNKNOWN_REGION, assign_region, nearest_region
from aeolus.operators.reshape import (
    conform_weather,
    explode_daily,
    null_profile,
    preview,
    silver_weather_rows,
)
from aeolus.plans.workload import Workload, bronze_weather
from aeolus.schemas import DAILY_MEASURES, SILVER_MEASURES, SILVER_WEATHER_COLUMNS
from aeolus.operators.merge import merge_latest
from aeolus.session import table_root
from aeolus.sources.versions import VersionedTable

log = logging.getLogger(__name__)

GOLD_NAMESPACE = "gold"


def null_counts(columns: list[str]) -> dict:
    """Per-column null counts as aggregate expressions (NaN is not null)."""
    return {f"nulls_{c}": F.count_if(F.col(c).isNull()) for c in columns}


def bronze_weather_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Load every landed weather document into the bronze weather table.

    Documents are carried unchanged, copies included, with ``source``,
    ``file_type`` and one shared ``ingestion_time``. The table is replaced,
    read back, and its count compared with the rows observed while writing.
    """
    w = Workload(spark, tables)
    back, _ = w.store.replace("bronze_weather", w.bronze_weather)
    return back


def silver_weather_transform(spark: SparkSession, tables: str) -> DataFrame:
    """Explode bronze documents into typed daily rows and write silver weather.

    The per-column null profile is observed during the write and logged.
    """
    w = Workload(spark, tables)
    back, observed = w.store.replace("silver_weather", w.silver_weather,
                                     metrics=null_counts(SILVER_WEATHER_COLUMNS))
    log.info("silver weather null profile: %s",
             {k[6:]: v for k, v in observed.items() if k.startswith("nulls_")})
    return back


def gold_weather_label(spark: SparkSession, tables: str) -> DataFrame:
    """Label silver rows with region and sub-region; publish ``gold.weather``.

    Labels are derived in the same pass as the write (a broadcast lookup),
    never by updating a stored table. Results published earlier, of this or another
    input folder, stay readable; the name leads to the latest one.
    """
    stored = VersionedTable(spark, f"{table_root(spark, tables)}/gold/weather", f"{GOLD_NAMESPACE}.weather")
    return stored.publish(Workload(spark, tables).gold_weather)


def explode_daily_series_padded(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows where a null measure array counts as empty.

    A document keeps its rows even when one array is missing; only a null
    series, or all arrays null or empty, gives no rows.
    """
    w = Workload(spark, tables)
    return silver_weather_rows(w.bronze_weather, pad_missing=True)


def weather_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """One row: the number of nulls in each silver weather column."""
    return null_profile(Workload(spark, tables).silver_weather)


def assign_region_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct returned coordinate pair with its region and doc count.

    Documents are counted per pair first, so the lookup join sees one row
    per pair rather than one per document.
    """
    w = Workload(spark, tables)
    pairs = w.weather_docs.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("doc_count"))
    return assign_region(pairs, w.region_grid).select(
        "latitude", "longitude", "region", "sub_region", "doc_count")


def nearest_region_label(spark: SparkSession, tables: str, max_km: float = 300.0) -> DataFrame:
    """The nearest region of each returned coordinate pair that lies in no region's cell."""
    unknown = assign_region_pairs(spark, tables).where(
        (F.col("region") == UNKNOWN_REGION) & F.col("latitude").between(-90, 90)
        & F.col("longitude").between(-180, 180))
    return nearest_region(unknown.select("latitude", "longitude", "doc_count"), Workload(spark, tables).region_grid,
                          max_km).select("latitude", "longitude", "region", "sub_region", "distance_km", "doc_count")


def region_key_of_path(path: str = "path"):
    """The file name of a landed document without its ``.json`` suffix."""
    name = F.element_at(F.split(F.col(path), "/"), -1)
    return F.regexp_replace(name, r"\.json$", "")


def unmatched_region_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents named after a region whose coordinates miss that region's cell.

    The file name of the path is compared with each region's name (spaces
    as ``_``); a document whose rounded coordinates are not that cell's is
    reported, with the region those coordinates do match.
    """
    w = Workload(spark, tables)
    grid = w.region_grid
    named = grid.select(
        F.regexp_replace("region", " ", "_").alias("_key"),
        F.col("latitude").alias("_key_lat"), F.col("longitude").alias("_key_lon"))
    docs = w.weather_docs.select("path", "latitude", "longitude").withColumn(
        "region_key", region_key_of_path())
    hits = docs.join(named, docs["region_key"] == named["_key"], "inner")
    inside = ((round_half_away("latitude", 4) == F.col("_key_lat"))
              & (round_half_away("longitude", 4) == F.col("_key_lon")))
    missed = hits.filter(~F.coalesce(inside, F.lit(False)))
    labelled = assign_region(missed, grid, region="matched_region", sub_region="_sub")
    return labelled.select("path", "region_key", "latitude", "longitude", "matched_region")


def weather_document_shape_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Documents whose series is missing or ragged, with what silver loses.

    ``rows_lost`` marks documents that the silver step drops entirely (a
    null array nulls the zip) although some array holds values.
    """
    w = Workload(spark, tables)
    fields = ["time"] + DAILY_MEASURES
    arrays = [F.col("daily").getField(f) for f in fields]
    sizes = [F.when(a.isNotNull(), F.size(a)) for a in arrays]
    null_arrays = sum((F.when(a.isNull(), 1).otherwise(0) for a in arrays), F.lit(0))
    audited = w.weather_docs.select(
        "path",
        F.col("daily").isNull().alias("_daily_null"),
        F.when(F.col("daily.time").isNotNull(), F.size(F.col("daily.time"))).alias("time_length"),
        F.greatest(*sizes).alias("max_length"),
        F.least(*sizes).alias("_min_length"),
        F.when(F.col("daily").isNull(), F.lit(6)).otherwise(null_arrays).alias("null_arrays"),
    )
    ragged = (F.col("_daily_null") | (F.col("null_arrays") > 0)
              | (F.col("max_length") != F.col("_min_length")))
    lost = (F.col("null_arrays") > 0) & (F.coalesce(F.col("max_length"), F.lit(0)) > 0)
    return audited.filter(ragged).select(
        "path",
        F.when(~F.col("_daily_null"), F.col("time_length")).cast("int").alias("time_length"),
        F.when(~F.col("_daily_null"), F.col("max_length")).cast("int").alias("max_length"),
        F.col("null_arrays").cast("int").alias("null_arrays"),
        F.when(F.col("_daily_null"), F.lit(False)).otherwise(lost).alias("rows_lost"),
    )


def units_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Documents counted by their declared units.

    A missing units object is its own value, apart from an object whose six
    units are all null, though both show six nulls.
    """
    w = Workload(spark, tables)
    u = F.col("daily_units")
    names = {"time": "time_unit", **{m: f"{m}_unit" for m in DAILY_MEASURES}}
    return (w.weather_docs
            .select(u.isNull().alias("_missing"),
                    *[u.getField(f).alias(alias) for f, alias in names.items()])
            .groupBy("_missing", *names.values())
            .agg(F.count(F.lit(1)).alias("doc_count"))
            .drop("_missing"))


def silver_weather_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Daily weather keyed by location and day, from the latest landed document.

    Every dated, located daily row competes for its (latitude, longitude,
    date): the latest landing time wins, ties go to the greatest path, then
    the greatest array position. Rows are upserted into a table stored by
    month of the day, so a later batch of documents rewrites only the months
    it touches; the result does not depend on document order, so re-merging
    is idempotent.
    """
    w = Workload(spark, tables)
    stored = merge_latest(spark, f"{table_root(spark, tables)}/weather_latest",
                          positioned_daily_rows(w.weather_docs, w.at),
                          ["latitude", "longitude", "date"],
                          ["file_modified_at", "path", "pos"],
                          partition_by={"month": F.date_format("date", "yyyy-MM")})
    return stored.select("latitude", "longitude", "date", *SILVER_MEASURES, "path",
                         "file_modified_at")


def positioned_daily_rows(docs: DataFrame, at=None) -> DataFrame:
    """Dated, located silver rows with their document's path, landing time and position."""
    bronze = bronze_weather(docs, at, carry=("path", "file_modified_at"))
    rows = conform_weather(
        explode_daily(bronze, keep=["latitude", "longitude", "ingestion_time", "path",
                                    "file_modified_at"], position="pos"),
        extra=["path", "file_modified_at", "pos"])
    return (rows.filter(F.col("date").isNotNull() & F.col("latitude").isNotNull()
                        & F.col("longitude").isNotNull())
            .select("latitude", "longitude", "date", *SILVER_MEASURES, "path",
                    "file_modified_at", "pos"))


def weather_coverage_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Per returned location: covered span, days present, days missing, documents."""
    w = Workload(spark, tables)
    docs = bronze_weather(w.weather_docs, w.at, carry=("path",))
    rows = conform_weather(explode_daily(docs, keep=["latitude", "longitude",
                                                     "ingestion_time", "path"]),
                           extra=["path"])
    rows = rows.filter(F.col("date").isNotNull() & F.col("latitude").isNotNull()
                       & F.col("longitude").isNotNull())
    return (rows.groupBy("latitude", "longitude")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count_distinct("date").alias("days_present"),
                 F.count_distinct("path").alias("documents"))
            .select("latitude", "longitude", "first_date", "last_date", "days_present",
                    (F.datediff("last_date", "first_date") + 1 - F.col("days_present"))
                    .cast("bigint").alias("missing_days"),
                    "documents"))


def preview_rows(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """A repeatable preview: the first ``n`` gold weather rows in a fixed order.

    A global top-n (``orderBy().limit()``) runs as a per-task top-n followed
    by one merge of at most ``n`` rows per task, not a full sort.
    """
    w = Workload(spark, tables)
    keys = ["latitude", "longitude", "date", *SILVER_MEASURES, "region", "sub_region"]
    ranked = preview(w.gold_weather, n, [F.col(k).asc_nulls_first() for k in keys])
    return ranked.select("row_number", *SILVER_WEATHER_COLUMNS, "region", "sub_region")



#: Factors that turn a declared wind unit into km/h.
WIND_TO_KMH = {"km/h": 1.0, "m/s": 3.6}


def weather_units_normalized(spark: SparkSession, tables: str) -> DataFrame:
    """Silver weather rows with wind speeds in km/h whatever unit a document declares.

    Documents that declare ``m/s`` carry values in m/s; they are scaled by
    3.6 so that means across documents compare like with like. A missing or
    unknown unit leaves the value unchanged and ``wind_converted`` false.
    """
    w = Workload(spark, tables)
    bronze = bronze_weather(w.weather_docs, w.at).withColumn(
        "_wind_unit", F.col("daily_units.wind_speed_10m_max"))
    rows = conform_weather(explode_daily(bronze, keep=["latitude", "longitude",
                                                       "ingestion_time", "_wind_unit"]),
                           extra=["_wind_unit"])
    factor = F.coalesce(F.create_map(*[F.lit(x) for kv in WIND_TO_KMH.items() for x in kv])
                        [F.col("_wind_unit")], F.lit(1.0))
    return rows.select(*[c for c in SILVER_WEATHER_COLUMNS if c != "wind_speed_max"],
                       (F.col("wind_speed_max") * factor).alias("wind_speed_max"),
                       (factor != F.lit(1.0)).alias("wind_converted")
                       ).select(*SILVER_WEATHER_COLUMNS, "wind_converted")
