"""The layer refresh: rebuild bronze, silver and gold with checks between layers.

Every step replaces its whole table, so a rerun (or a restart after a stop
part-way) leaves the same tables with the same rows and never appends twice.
A missing input skips its branch; any other failure fails the run; the
quality checkpoints halt the run before the next layer when asked to.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from aeolus.operators.reshape import silver_mobility_rows, silver_weather_rows
from aeolus.plans import quality as Q
from aeolus.plans.mobility import landed_reports
from aeolus.plans.weather import GOLD_NAMESPACE
from aeolus.plans.workload import bronze_mobility, bronze_weather, gold_weather
from aeolus.schemas import WEATHER_DOCUMENT
from aeolus.session import table_root
from aeolus.sources.files import read_json_documents
from aeolus.sources.layers import LayerStore, create_namespace, read_layer

log = logging.getLogger(__name__)


def refresh_layers(spark: SparkSession, weather_docs: DataFrame | None,
                   mobility_reports: DataFrame | None, grid: DataFrame | None, root: str,
                   run_id: str | None = None, stop_on_failure: bool = False,
                   namespace: str = GOLD_NAMESPACE) -> DataFrame:
    """Rebuild all layers under ``root``; one row per table written with its rows.

    Within a layer the weather and mobility tables do not depend on each
    other, so their writes are submitted as two concurrent Spark jobs and
    share the cluster; the quality checkpoint then waits for both. Without
    ``grid`` there is no gold weather table.
    """
    store = LayerStore(spark, f"{root}/layers")
    history = f"{root}/quality_history"
    run_id = run_id or uuid.uuid4().hex
    written: list[tuple[str, int]] = []

    def keep(name: str, df: DataFrame | None) -> tuple[DataFrame | None, int | None]:
        if df is None:
            log.info("%s: input missing, branch skipped", name)
            return None, None
        back, observed = store.replace(name, df)
        return back, observed["rows"]

    def layer(*tables: tuple[str, DataFrame | None]) -> list[DataFrame | None]:
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            results = list(pool.map(lambda t: keep(*t), tables))
        for (name, _), (_, rows) in zip(tables, results):
            if rows is not None:
                written.append((name, rows))
        return [back for back, _ in results]

    bw, bm = layer(
        ("bronze_weather", None if weather_docs is None else bronze_weather(weather_docs)),
        ("bronze_mobility", None if mobility_reports is None else bronze_mobility(mobility_reports)))
    Q.checkpoint(bw, bm, Q.BRONZE_WEATHER_SUITE, Q.BRONZE_MOBILITY_SUITE, spark, history,
                 run_id, stop_on_failure)

    sw, sm = layer(("silver_weather", None if bw is None else silver_weather_rows(bw)),
                   ("silver_mobility", None if bm is None else silver_mobility_rows(bm)))
    Q.checkpoint(sw, sm, Q.SILVER_WEATHER_SUITE, Q.SILVER_MOBILITY_SUITE, spark, history,
                 run_id, stop_on_failure)

    create_namespace(spark, namespace, f"{root}/catalog/{namespace}")
    gw, gm = layer(("gold_weather", None if sw is None or grid is None else gold_weather(sw, grid)),
                   ("gold_mobility", sm))
    for name, kept in (("gold_weather", gw), ("gold_mobility", gm)):
        if kept is not None:
            table = f"{namespace}.{name.split('_', 1)[1]}"
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.catalog.createTable(table, path=store.path(name), source="parquet")

    return spark.createDataFrame(written, "table_name string, row_count bigint")


def refresh_from_files(spark: SparkSession, documents: str | None, reports: str | None,
                       grid: DataFrame | None, root: str, **options) -> DataFrame:
    """Rebuild all layers from landed files: JSON weather documents and CSV mobility reports.

    Both folders are read with fixed schemas. A document that doesn't parse is a
    bronze row of nulls, which the bronze rules report; a folder that is None
    skips its branch.
    """
    docs = None
    if documents:
        docs = read_json_documents(spark, documents, WEATHER_DOCUMENT, recursiveFileLookup="true")
    rows = landed_reports(spark, reports) if reports else None
    return refresh_layers(spark, docs, rows, grid, root, **options)


def layer_refresh_run(spark: SparkSession, tables: str, stop_on_failure: bool = False) -> DataFrame:
    """Rebuild every layer from the input folder and report each table's rows."""
    def load(name: str) -> DataFrame | None:
        return read_layer(spark, f"{tables.rstrip('/')}/{name}.parquet")

    grid = load("region_grid")
    return refresh_layers(spark, load("weather_docs"), load("mobility_reports"), grid,
                          f"{table_root(spark, tables)}/refresh", stop_on_failure=stop_on_failure)
