"""Streaming daily area mobility means with late rows set aside.

A row is late when the UTC day it landed is more than ``late_after_days``
after its date. Each micro-batch is summed on its own: its on-time sums and
counts per area and day, and its late rows, are stored under the batch's
number, replacing that batch's folder if it is run again. The final table adds
the stored sums up. So no state is held between batches, and an on-time row
counts whatever order the files arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeolus.functions.columns import utc_day
from aeolus.operators.reshape import drop_missing_text
from aeolus.schemas import LATE_AFTER_DAYS, MOBILITY_PCT
from aeolus.sources.layers import read_layer
from aeolus.streaming.ingest import FILES_PER_BATCH, landing_stream
from aeolus.streaming.runner import run_until

#: What a batch stores for each area and day.
BATCH_SUMS = T.StructType(
    [T.StructField("sub_region_1", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(f"sum_{c}", T.DoubleType()) for c in MOBILITY_PCT]
    + [T.StructField(f"n_{c}", T.LongType()) for c in MOBILITY_PCT]
    + [T.StructField("on_time_rows", T.LongType()), T.StructField("late_rows", T.LongType())])


def stream_daily_means(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       schema: T.StructType, fmt: str = "parquet",
                       files_per_batch: int = FILES_PER_BATCH,
                       late_after_days: int = LATE_AFTER_DAYS,
                       stop_after_batches: int | None = None, **options) -> DataFrame:
    """Run (or resume) the stream, then return the current daily means table.

    Late rows are stored whole under ``out``/late, sums under ``out``/sums.
    """
    rows = drop_missing_text(landing_stream(spark, landing, schema, fmt, files_per_batch, **options),
                             ["sub_region_1"])
    late = F.coalesce(F.datediff(utc_day("landed_at"), F.col("date")) > late_after_days, F.lit(False))

    def store(batch: DataFrame, batch_id: int) -> None:
        on_time = F.when(~late, True)
        sums = batch.groupBy("sub_region_1", "date").agg(
            *[F.sum(F.when(on_time, F.col(c))).alias(f"sum_{c}") for c in MOBILITY_PCT],
            *[F.count(F.when(on_time, F.col(c))).alias(f"n_{c}") for c in MOBILITY_PCT],
            F.count_if(~late).alias("on_time_rows"), F.count_if(late).alias("late_rows"))
        sums.write.mode("overwrite").parquet(f"{out}/sums/batch={batch_id}")
        batch.filter(late).write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")

    run_until(lambda trigger: trigger(rows.writeStream.foreachBatch(store).option(
        "checkpointLocation", checkpoint)).start(), stop_after_batches)
    return daily_means_table(spark, out)


def daily_means_table(spark: SparkSession, out: str) -> DataFrame:
    """Means of the on-time rows of all batches; groups with only late rows are left out."""
    sums = read_layer(spark, f"{out}/sums", schema=BATCH_SUMS)
    if sums is None:
        sums = spark.createDataFrame([], BATCH_SUMS)
    total = (sums.groupBy("sub_region_1", "date")
             .agg(*[F.sum(c).alias(c) for c in BATCH_SUMS.fieldNames()[2:]])
             .filter("on_time_rows > 0"))
    return total.select("sub_region_1", "date", *[F.try_divide(f"sum_{c}", f"n_{c}").alias(c)
                                                  for c in MOBILITY_PCT], "on_time_rows", "late_rows")
