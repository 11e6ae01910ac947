"""The quality suites of the four layers and the jobs that run them.

Checkpoints validate a layer's two tables together, keep each run's results
in a history partitioned by run id, and can halt a pipeline on request.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeolus.functions.columns import utc_day
from aeolus.operators import quality as Q
from aeolus.operators.drift import drift_report, store_summaries
from aeolus.operators.reshape import conform_weather, explode_daily, silver_mobility_rows
from aeolus.plans.workload import Workload, bronze_weather
from aeolus.schemas import (
    CHECK_RESULT,
    MOBILITY_PCT,
    MOBILITY_UNUSED,
    PARKS,
    RESIDENTIAL,
    SILVER_MEASURES,
    SILVER_MOBILITY_COLUMNS,
    SILVER_WEATHER_COLUMNS,
    TRANSIT,
    WORKPLACES,
)
from aeolus.session import scratch_path, work_root

log = logging.getLogger(__name__)

BRONZE_WEATHER_SUITE = Q.Suite("bronze_weather", (
    Q.table_exists(),
    Q.row_count_between(1, 1_000_000),
    *[Q.column_exists(c) for c in ("latitude", "longitude", "daily", "source", "ingestion_time")],
    Q.not_null("latitude"), Q.not_null("longitude"),
    Q.between("latitude", -90, 90), Q.between("longitude", -180, 180),
))

BRONZE_MOBILITY_SUITE = Q.Suite("bronze_mobility", (
    Q.table_exists(),
    Q.row_count_between(1, 10_000_000),
    *[Q.column_exists(c) for c in ("date", "sub_region_1", WORKPLACES, TRANSIT, PARKS,
                                   "source", "ingestion_time")],
    Q.not_null("date"), Q.not_null("sub_region_1"),
    Q.between(WORKPLACES, -100, 500),
))

SILVER_WEATHER_SUITE = Q.Suite("silver_weather", (
    Q.table_exists(),
    Q.row_count_between(1, 5_000_000),
    *[Q.column_exists(c) for c in ("date", *SILVER_MEASURES, "latitude", "longitude")],
    Q.not_null("date"), Q.not_null("latitude"), Q.not_null("longitude"),
    Q.between("temperature_max", -50, 60), Q.between("temperature_min", -50, 60),
    Q.between("precipitation_sum", 0, 1000), Q.between("wind_speed_max", 0, 200),
    Q.max_not_below_min("temperature_max", "temperature_min"),
))

SILVER_MOBILITY_SUITE = Q.Suite("silver_mobility", (
    Q.table_exists(),
    Q.row_count_between(1, 10_000_000),
    *[Q.column_exists(c) for c in ("date", "sub_region_1", WORKPLACES, TRANSIT, PARKS,
                                   RESIDENTIAL)],
    Q.not_null("date"), Q.not_null("sub_region_1"),
    Q.between(WORKPLACES, -100, 500), Q.between(TRANSIT, -100, 500),
    Q.between(RESIDENTIAL, -100, 500), Q.between(PARKS, -100, 1000),
    Q.exact_column_set(SILVER_MOBILITY_COLUMNS),
    *[Q.column_absent(c) for c in MOBILITY_UNUSED],
))

LAYER_OF_SUITE = {"bronze_weather": "bronze", "bronze_mobility": "bronze",
                  "silver_weather": "silver", "silver_mobility": "silver"}

#: Columns each layer must carry under the shared layer contract.
CONTRACT_COLUMNS = {
    "bronze_weather": ["latitude", "longitude", "daily", "source", "file_type", "ingestion_time"],
    "bronze_mobility": ["date", "sub_region_1", WORKPLACES, TRANSIT, PARKS, "source",
                        "file_type", "ingestion_time"],
    "silver_weather": SILVER_WEATHER_COLUMNS,
    "silver_mobility": ["date", "sub_region_1", WORKPLACES, TRANSIT, PARKS, RESIDENTIAL,
                        "source", "ingestion_time"],
}

#: Shared value ranges, applied to whichever of these a layer carries.
CONTRACT_RANGES = {
    "temperature_max": (-50, 60), "temperature_min": (-50, 60),
    WORKPLACES: (-100, 500), TRANSIT: (-100, 500), PARKS: (-100, 500), RESIDENTIAL: (-100, 500),
    "latitude": (-90, 90), "longitude": (-180, 180),
}

NULL_FRACTION_LIMIT = 0.1


def contract_suite(layer: str) -> Q.Suite:
    """The shared layer contract for ``layer``: rows, columns, null share, ranges."""
    columns = CONTRACT_COLUMNS[layer]
    rules = [Q.min_row_count(1)]
    for c in columns:
        rules += [Q.column_exists(c), Q.null_fraction_at_most(c, NULL_FRACTION_LIMIT)]
    rules += [Q.between(c, *CONTRACT_RANGES[c]) for c in columns if c in CONTRACT_RANGES]
    return Q.Suite(f"contract_{layer}", tuple(rules))


class QualityGateFailed(RuntimeError):
    """A checkpoint found failing rules and was asked to stop the pipeline."""


def _layer_frames(w: Workload) -> dict[str, DataFrame]:
    return {"bronze_weather": w.bronze_weather, "bronze_mobility": w.bronze_mobility,
            "silver_weather": w.silver_weather, "silver_mobility": w.silver_mobility}


def check_stored_layer(w: Workload, suite: Q.Suite, build: bool = True) -> DataFrame:
    """Run a suite on the stored table that it is named after.

    A table that isn't stored yet is built first, or fails all rules if ``build`` is false.
    """
    stored = w.store.load(suite.name)
    if stored is None and build:
        stored, _ = w.store.replace(suite.name, _layer_frames(w)[suite.name])
    return Q.run_suite(stored, suite, w.spark)


def bronze_weather_suite(spark: SparkSession, tables: str) -> DataFrame:
    """The bronze weather suite on the bronze weather table, one row per rule."""
    return check_stored_layer(Workload(spark, tables), BRONZE_WEATHER_SUITE)


def bronze_mobility_suite(spark: SparkSession, tables: str) -> DataFrame:
    """The bronze mobility suite on the bronze mobility table, one row per rule."""
    return check_stored_layer(Workload(spark, tables), BRONZE_MOBILITY_SUITE)


def silver_weather_suite(spark: SparkSession, tables: str) -> DataFrame:
    """The silver weather suite on the silver weather table, one row per rule."""
    return check_stored_layer(Workload(spark, tables), SILVER_WEATHER_SUITE)


def silver_mobility_suite(spark: SparkSession, tables: str) -> DataFrame:
    """The silver mobility suite on the silver mobility table, one row per rule."""
    return check_stored_layer(Workload(spark, tables), SILVER_MOBILITY_SUITE)


def store_results(results: DataFrame, history_path: str, run_id: str) -> None:
    """Write a run's results into the history under ``run_id``.

    The history is partitioned by run id (and suite within a run) and
    written with dynamic partition overwrite: only the partitions of this
    run's suites are replaced, so rerunning a run id does not duplicate it,
    and every other run's rows stay untouched.
    """
    (results.withColumn("run_id", F.lit(run_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id", "suite").parquet(history_path))


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Every stored check result, with its run id first."""
    # a fixed schema, as a run id such as 007 would be taken for a number
    history = spark.read.schema(T.StructType([T.StructField("run_id", T.StringType()), *CHECK_RESULT])
                                ).parquet(history_path)
    return history.select("run_id", "suite", "rule", "column", "success",
                          "element_count", "unexpected_count")


def checkpoint(weather: DataFrame | None, mobility: DataFrame | None,
               weather_suite: Q.Suite, mobility_suite: Q.Suite, spark: SparkSession,
               history_path: str | None = None, run_id: str | None = None,
               stop_on_failure: bool = False) -> DataFrame:
    """Run a layer's two suites; record them; halt on failure when asked.

    Recorded results are read back from the history, so the checks are
    computed once even though they are both stored and returned.
    """
    results = Q.run_suite(weather, weather_suite, spark).unionByName(
        Q.run_suite(mobility, mobility_suite, spark))
    if history_path:
        run_id = run_id or uuid.uuid4().hex
        store_results(results, history_path, run_id)
        results = (read_history(spark, history_path)
                   .filter(F.col("run_id") == run_id)
                   .filter(F.col("suite").isin(weather_suite.name, mobility_suite.name))
                   .drop("run_id"))
    if stop_on_failure:
        failed = results.filter(~F.col("success")).limit(1).count()
        if failed:
            raise QualityGateFailed(f"{weather_suite.name}/{mobility_suite.name}: rules failed")
    return results


def _history_path(spark: SparkSession) -> str:
    return f"{work_root(spark)}/quality_history"


def bronze_quality_checkpoint(spark: SparkSession, tables: str, run_id: str | None = None,
                              stop_on_failure: bool = False) -> DataFrame:
    """Both bronze suites, every rule, appended to the result history."""
    w = Workload(spark, tables)
    return checkpoint(w.bronze_weather, w.bronze_mobility, BRONZE_WEATHER_SUITE,
                      BRONZE_MOBILITY_SUITE, spark, _history_path(spark),
                      run_id or f"bronze-{uuid.uuid4().hex[:8]}", stop_on_failure)


def silver_quality_checkpoint(spark: SparkSession, tables: str, run_id: str | None = None,
                              stop_on_failure: bool = False) -> DataFrame:
    """Both silver suites, every rule, appended to the result history."""
    w = Workload(spark, tables)
    return checkpoint(w.silver_weather, w.silver_mobility, SILVER_WEATHER_SUITE,
                      SILVER_MOBILITY_SUITE, spark, _history_path(spark),
                      run_id or f"silver-{uuid.uuid4().hex[:8]}", stop_on_failure)


def _all_results(w: Workload) -> DataFrame:
    frames = _layer_frames(w)
    suites = [BRONZE_WEATHER_SUITE, BRONZE_MOBILITY_SUITE, SILVER_WEATHER_SUITE,
              SILVER_MOBILITY_SUITE]
    out = None
    for suite in suites:
        r = Q.run_suite(frames[suite.name], suite)
        out = r if out is None else out.unionByName(r)
    return out


def quality_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Check results summarised by suite, by layer, and overall."""
    return Q.summarize_results(_all_results(Workload(spark, tables)), LAYER_OF_SUITE)


def quality_gate(spark: SparkSession, tables: str, stop_on_failure: bool = False) -> DataFrame:
    """One row: may the pipeline continue past the bronze and silver checks?"""
    return Q.gate(_all_results(Workload(spark, tables)), stop_on_failure)


def layer_contract_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Each layer against the shared contract: columns, rows, null share, ranges."""
    frames = _layer_frames(Workload(spark, tables))
    out = None
    for layer, df in frames.items():
        r = Q.run_suite(df, contract_suite(layer))
        out = r if out is None else out.unionByName(r)
    return out


def quality_results_history(spark: SparkSession, tables: str,
                            run_ids: tuple[str, ...] = ("r1", "r2")) -> DataFrame:
    """Append both checkpoints of each run to a fresh history and scan it."""
    from aeolus.session import scratch_path
    history = scratch_path(spark, "quality_history")
    w = Workload(spark, tables)
    for run_id in run_ids:
        checkpoint(w.bronze_weather, w.bronze_mobility, BRONZE_WEATHER_SUITE,
                   BRONZE_MOBILITY_SUITE, spark, history, run_id)
        checkpoint(w.silver_weather, w.silver_mobility, SILVER_WEATHER_SUITE,
                   SILVER_MOBILITY_SUITE, spark, history, run_id)
    return read_history(spark, history)


def layer_drift_report(spark: SparkSession, tables: str, limit: float = 0.2) -> DataFrame:
    """Silver measures of each landing month beside the month before, to notice shifts within valid ranges."""
    history = scratch_path(spark, "drift")
    work = Workload(spark, tables)
    docs = (bronze_weather(work.weather_docs, carry=("file_modified_at",))
            .withColumn("run_month", F.trunc(utc_day("file_modified_at"), "month")))
    days = explode_daily(docs, keep=["latitude", "longitude", "ingestion_time", "run_month"])
    reports = silver_mobility_rows(work.mobility_reports).withColumn("run_month", F.trunc(utc_day("landed_at"), "month"))
    store_summaries(conform_weather(days, extra=["run_month"]), SILVER_MEASURES, "silver_weather", history)
    store_summaries(reports, MOBILITY_PCT, "silver_mobility", history)
    return drift_report(spark, history, limit)
