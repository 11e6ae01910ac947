"""Loading a landing folder of weather documents and mobility reports, file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.functions.columns import is_json_object
from aeolus.operators.reshape import add_lineage
from aeolus.plans.mobility import landed_reports
from aeolus.plans.workload import bronze_weather
from aeolus.schemas import MOBILITY_FILE_TYPE, MOBILITY_SOURCE, WEATHER_DOCUMENT
from aeolus.sources.files import discover_files, read_whole_files
from aeolus.sources.layers import LayerStore


def load_landing_folder(spark: SparkSession, folder: str, store: LayerStore) -> DataFrame:
    """Replace both bronze tables by the folder's files; one row per file says what became of it.

    A ``.json`` file whose whole text is one JSON object is a weather document. Any
    other, also one with text after the object, is kept with its path and full text in
    the table ``bronze_weather_quarantine``. ``.csv`` files are mobility reports with a
    header line; all their rows are loaded. The bronze tables also say which file each row
    came from. Without files of a kind its table is empty, and other files are left alone.
    A missing folder fails the run, and so does a table that doesn't read back whole.
    """
    files = discover_files(spark, folder).where("kind != 'other'")
    texts = read_whole_files(spark, folder, "*.json").withColumn("loaded", is_json_object("text"))
    # each document is read and judged once
    staged, _ = store.replace("landed_documents", texts)
    # Spark gives no row for an empty file
    empty = files.where("kind = 'json'").join(staged, "path", "left_anti").select("path", F.lit("").alias("text"))
    store.replace("bronze_weather_quarantine", staged.where("not loaded").select("path", "text").union(empty))
    parsed = staged.where("loaded").select("path", F.from_json("text", WEATHER_DOCUMENT).alias("document"))
    documents, _ = store.replace("bronze_weather", bronze_weather(parsed.select("document.*", "path"), carry=("path",)))
    reports, _ = store.replace("bronze_mobility", add_lineage(landed_reports(spark, folder), MOBILITY_SOURCE,
                                                              MOBILITY_FILE_TYPE))
    rows = documents.select("path").union(reports.select("report_file")).groupBy(F.col("path").alias("file")).count()
    refused = (F.col("kind") == "json") & F.col("count").isNull()
    return files.join(rows, files["path"] == F.col("file"), "left").select(
        "path", "kind", F.when(refused, "quarantined").otherwise("loaded").alias("status"),
        F.coalesce("count", F.lit(0)).cast("long").alias("row_count"))
