"""Hourly weather documents: cleaned documents, flat records, daily roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.operators.reshape import hourly_document, hourly_records as explode_hourly
from aeolus.sources.tables import read_table

#: Retrieval stamp used when the caller passes none, so that rerunning the job
#: over the same documents reproduces the same output; pass ``at`` to record
#: the real retrieval time.
DEFAULT_RETRIEVED_AT = "2024-01-01 00:00:00"

_KEEP = ["doc_id", "latitude", "longitude", "timezone"]


def hourly_document_clean(spark: SparkSession, tables: str, city: str = "Athens",
                          at: str | None = DEFAULT_RETRIEVED_AT) -> DataFrame:
    """Each hourly document as metadata plus one record per hour, in order.

    ``at`` is read as a UTC time; None stamps the query's start time.
    """
    docs = read_table(spark, tables, "hourly_docs")
    when = None if at is None else F.lit(f"{at}+00:00").cast("timestamp")
    return hourly_document(docs, city=city, at=when)


def hourly_records(spark: SparkSession, tables: str) -> DataFrame:
    """One row per document and hour; values aligned on the time array."""
    docs = read_table(spark, tables, "hourly_docs")
    return explode_hourly(docs, keep=_KEEP).select(
        "doc_id", F.col("pos").cast("int"), "time", "latitude", "longitude", "timezone",
        "temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m")


def hourly_daily_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Per document and day (first ten characters of time): daily extremes and totals."""
    records = hourly_records(spark, tables)
    return (records.withColumn("day", F.substring("time", 1, 10))
            .groupBy("doc_id", "day")
            .agg(F.max("temperature_2m").alias("temperature_max"),
                 F.min("temperature_2m").alias("temperature_min"),
                 F.sum("precipitation").alias("precipitation_sum"),
                 F.max("wind_speed_10m").alias("wind_speed_max"),
                 F.count(F.lit(1)).alias("hours")))


def hourly_values(docs: DataFrame) -> DataFrame:
    """One row per document, hour and variable, whatever variables a document has.

    ``docs`` has a ``doc_id`` and the JSON text ``document``, whose object
    ``hourly`` holds the array ``time`` and one array per variable. Values past
    the end of ``time`` are dropped.
    """
    hourly = F.from_json("document", "hourly map<string, array<string>>")["hourly"]
    series = (docs.select("doc_id", hourly.alias("hourly"))
              .select("doc_id", F.col("hourly")["time"].alias("times"), F.explode("hourly").alias("variable", "texts"))
              .filter("variable != 'time'"))
    return (series.select("doc_id", "times", "variable",
                          F.posexplode(F.slice("texts", F.lit(1), F.array_size("times"))).alias("pos", "text"))
            .select("doc_id", "pos", F.get("times", F.col("pos")).alias("time"), "variable",
                    F.col("text").cast("double").alias("value")))
