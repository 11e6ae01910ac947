"""Mobility jobs: bronze ingest, silver cleaning, gold publish, report audits."""

from __future__ import annotations

import logging
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeolus.operators.merge import latest_by_key, merge_latest
from aeolus.operators.repeats import split_repeated
from aeolus.operators.reshape import null_profile, silver_mobility_rows
from aeolus.plans.weather import GOLD_NAMESPACE, null_counts
from aeolus.plans.workload import Workload, bronze_mobility
from aeolus.functions.columns import utc_day
from aeolus.schemas import (
    LATE_AFTER_DAYS,
    MOBILITY_PCT,
    MOBILITY_REPORT,
    MOBILITY_REPORT_COLUMNS,
    extended,
)
from aeolus.session import scratch_path, ship_package, table_root
from aeolus.sources.files import read_csv, write_named_csv
from aeolus.sources.layers import read_layer
from aeolus.sources.tables import table_path
from aeolus.sources.versions import VersionedTable

log = logging.getLogger(__name__)

def bronze_mobility_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Load report rows into the bronze mobility table with lineage columns.

    Rows are carried unchanged, repeats and revisions included; the table is
    replaced, read back and its count compared with the rows written. When
    there are no report files the branch is skipped: nothing is written and
    the result is empty.
    """
    w = Workload(spark, tables)
    reports = read_layer(spark, table_path(tables, "mobility_reports"))
    if reports is None:
        log.warning("no mobility reports under %s; bronze mobility skipped", tables)
        empty = spark.createDataFrame([], extended(MOBILITY_REPORT, ("report_file", "string"),
                                                   ("landed_at", "timestamp")))
        return bronze_mobility(empty)
    back, _ = w.store.replace("bronze_mobility", bronze_mobility(reports, w.at))
    return back


def silver_mobility_transform(spark: SparkSession, tables: str) -> DataFrame:
    """Drop rows without a first-level area and the four unused columns.

    The bronze null profile is observed on the same pass as the silver write.
    """
    w = Workload(spark, tables)
    bronze = w.bronze_mobility
    profile = Observation("bronze_mobility_nulls")
    observed = bronze.observe(profile, *[e.alias(k) for k, e in null_counts(bronze.columns).items()])
    back, _ = w.store.replace("silver_mobility", silver_mobility_rows(observed))
    log.info("bronze mobility null profile: %s", profile.get)
    return back


def gold_mobility_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Publish silver mobility unchanged as ``gold.mobility`` and scan it."""
    stored = VersionedTable(spark, f"{table_root(spark, tables)}/gold/mobility", f"{GOLD_NAMESPACE}.mobility")
    return stored.publish(Workload(spark, tables).silver_mobility)


def mobility_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """One row: nulls per bronze mobility column (empty text is not null)."""
    return null_profile(Workload(spark, tables).bronze_mobility)


#: Revision order within a (place, day): landing time, then report file, then
#: the six values; the remaining report columns settle any tie left after that.
REVISION_ORDER = ["landed_at", "report_file", *MOBILITY_PCT,
                  *[c for c in MOBILITY_REPORT_COLUMNS if c not in MOBILITY_PCT
                    and c not in ("place_id", "date")]]


def latest_revisions(reports: DataFrame) -> DataFrame:
    """One row per place and day: its most recently published revision."""
    return latest_by_key(reports.select(*MOBILITY_REPORT_COLUMNS, "report_file", "landed_at"),
                         ["place_id", "date"], REVISION_ORDER)


def mobility_latest_revision(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert all report rows into a table keyed by place and day.

    The table is stored by month of the report day, so a later batch of
    reports rewrites only the months it touches.
    """
    w = Workload(spark, tables)
    updates = w.mobility_reports.select(*MOBILITY_REPORT_COLUMNS, "report_file", "landed_at")
    return merge_latest(spark, f"{table_root(spark, tables)}/mobility_latest", updates,
                        ["place_id", "date"], REVISION_ORDER,
                        partition_by={"month": F.date_format("date", "yyyy-MM")})


def exact_duplicates(rows: DataFrame) -> DataFrame:
    """Distinct full rows (nulls equal) that occur more than once, with their count.

    Most rows are unique, so only rows that may repeat are shuffled in full and
    grouped on every column.
    """
    repeated, _ = split_repeated(rows, rows.columns)
    return repeated.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")


def mobility_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Report rows occurring more than once, identical in all 17 columns."""
    reports = Workload(spark, tables).mobility_reports
    return exact_duplicates(reports).select("place_id", "date", "report_file", "landed_at",
                                            "copies", "sub_region_1", "sub_region_2")


def mobility_late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Per first-level area: rows, late rows, and the largest and mean delay in days."""
    reports = Workload(spark, tables).mobility_reports.filter(F.col("sub_region_1").isNotNull())
    delay = F.datediff(utc_day("landed_at"), F.col("date"))
    return (reports.withColumn("_delay", delay).groupBy("sub_region_1")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_delay") > LATE_AFTER_DAYS).alias("late_rows"),
                 F.max("_delay").cast("int").alias("max_delay_days"),
                 F.avg("_delay").alias("mean_delay_days")))


def mobility_missing_days(spark: SparkSession, tables: str) -> DataFrame:
    """Per place: report span, days present, days missing inside it, all rows."""
    reports = Workload(spark, tables).mobility_reports
    return (reports.groupBy("place_id")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count_distinct("date").alias("days_present"),
                 F.count(F.lit(1)).alias("rows"))
            .select("place_id", "first_date", "last_date", "days_present",
                    (F.datediff("last_date", "first_date") + 1 - F.col("days_present"))
                    .cast("bigint").alias("missing_days"), "rows"))


def normalize_name(name: str | None) -> str | None:
    """NFKC form, white-space runs as one space, trimmed, case-folded."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", name).split()).casefold()


@F.pandas_udf(T.StringType())
def _normalized(names: pd.Series) -> pd.Series:
    return names.map(normalize_name)


def mobility_area_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Area names spelled more than one way once case, blanks and forms are ignored.

    Rows are first counted per raw name, so the Arrow-batched normalisation
    runs once per distinct name, never per report row.
    """
    reports = Workload(spark, tables).mobility_reports.filter(F.col("sub_region_1").isNotNull())
    ship_package(spark)
    names = (reports.groupBy(F.col("sub_region_1").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("norm", _normalized("raw")))
    spellings = Window.partitionBy("norm")
    return (names.withColumn("_spellings", F.count(F.lit(1)).over(spellings))
            .filter(F.col("_spellings") >= 2).select("norm", "raw", "rows"))


def mobility_csv_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Write report rows as one CSV file per report, and read them back losslessly."""
    reports = Workload(spark, tables).mobility_reports.select(*MOBILITY_REPORT_COLUMNS,
                                                              "report_file")
    folder = scratch_path(spark, "mobility_csv")
    write_named_csv(reports, folder, "report_file")
    return landed_reports(spark, folder)


def landed_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all CSV reports in a landing folder, with each one's ``report_file``.

    Columns are bound by header name, so a file with a reordered header is rejected.
    Other files in the folder are left alone.
    """
    return read_csv(spark, folder, MOBILITY_REPORT, file_column="report_file", pathGlobFilter="*.csv")


def mobility_gold_daily_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Daily area means built from the latest revision of each place and day.

    Exact copies and superseded revisions count once, through the revision
    they were replaced by, unlike the publication-level daily means.
    """
    from aeolus.operators.reshape import drop_missing_text

    latest = latest_revisions(Workload(spark, tables).mobility_reports)
    return (drop_missing_text(latest, ["sub_region_1"]).groupBy("sub_region_1", "date")
            .agg(*[F.avg(c).alias(c) for c in MOBILITY_PCT],
                 F.count(F.lit(1)).alias("row_count")))


def mobility_revision_changes(spark: SparkSession, tables: str) -> DataFrame:
    """How final the first publication of each area and day was."""
    return revision_changes(Workload(spark, tables).mobility_reports)


def revision_changes(reports: DataFrame) -> DataFrame:
    """Per area and day: how far re-published revisions moved each change from its first value.

    One aggregation per place and day finds its first and its latest revision. The
    area is the latest revision's; places published once count in ``places`` only.
    """
    latest = F.struct(*REVISION_ORDER)
    first = F.struct((-F.unix_micros("landed_at")).alias("earliest"), *REVISION_ORDER[1:])
    place_days = reports.groupBy("place_id", "date").agg(
        F.max_by(F.struct("sub_region_1", *MOBILITY_PCT), latest).alias("latest"),
        F.max_by(F.struct(*MOBILITY_PCT), first).alias("first"),
        F.coalesce(F.min("landed_at") != F.max("landed_at"), F.lit(False)).alias("republished"))

    def moved(column: str):
        return F.avg(F.when(F.col("republished"), F.abs(F.col("latest")[column] - F.col("first")[column])))

    named = place_days.withColumn("sub_region_1", F.col("latest.sub_region_1"))
    return (named.filter("sub_region_1 != ''").groupBy("sub_region_1", "date")
            .agg(F.count(F.lit(1)).alias("places"), F.count_if("republished").alias("republished_places"),
                 *[moved(c).alias(c.replace("_percent_change_from_baseline", "_revision"))
                   for c in MOBILITY_PCT]))
