"""Incremental ingest of landed weather documents and mobility report rows.

Each job is a Structured Streaming query from a landing folder to a file
sink. The checkpoint records which files each micro-batch consumed and the
sink's own log records which batches committed, so a stop at any point and a
restart from the checkpoint write every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aeolus.operators.reshape import silver_mobility_rows, silver_weather_rows
from aeolus.plans.workload import bronze_mobility, bronze_weather
from aeolus.streaming.runner import run_until


#: Most files that one micro-batch reads.
FILES_PER_BATCH = 10_000


def landing_stream(spark: SparkSession, folder: str, schema: T.StructType, fmt: str,
                   files_per_batch: int, **options) -> DataFrame:
    """The files of a landing folder as a stream."""
    return (spark.readStream.format(fmt).schema(schema)
            .option("maxFilesPerTrigger", files_per_batch).options(**options).load(folder))


def _run_to_sink(rows: DataFrame, sink: str, checkpoint: str,
                 stop_after_batches: int | None) -> None:
    def start(trigger):
        writer = (rows.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", checkpoint).option("path", sink))
        return trigger(writer).start()

    run_until(start, stop_after_batches)


def ingest_weather_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                          schema: T.StructType, fmt: str = "parquet", files_per_batch: int = FILES_PER_BATCH,
                          stop_after_batches: int | None = None, **options) -> DataFrame:
    """Stream landed weather documents into silver daily rows.

    ``ingestion_time`` is the time of the micro-batch that wrote the row.
    Returns the sink's committed rows.
    """
    docs = landing_stream(spark, landing, schema, fmt, files_per_batch, **options)
    _run_to_sink(silver_weather_rows(bronze_weather(docs)), sink, checkpoint, stop_after_batches)
    return spark.read.parquet(sink)


def ingest_mobility_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                           schema: T.StructType, fmt: str = "parquet", files_per_batch: int = FILES_PER_BATCH,
                           stop_after_batches: int | None = None, **options) -> DataFrame:
    """Stream mobility report rows through bronze stamping and silver cleaning."""
    reports = landing_stream(spark, landing, schema, fmt, files_per_batch, **options)
    _run_to_sink(silver_mobility_rows(bronze_mobility(reports)), sink, checkpoint,
                 stop_after_batches)
    return spark.read.parquet(sink)
