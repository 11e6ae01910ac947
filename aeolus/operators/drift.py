"""Shifts in a column's values from one run to the next, from stored summaries.

Each run leaves the exact number of rows and nulls and a quantile sketch per
column. A later run is compared with that, so earlier rows aren't read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Size parameter of the sketches; ranks are off by about 0.4 %.
SKETCH_SIZE = 800
#: Quantiles by which two sketches are compared.
POINTS = 400

SUMMARY = ("column_name string, row_count bigint, nulls bigint, numbers bigint, sketch binary, "
           "table_name string, run_month date")


def store_summaries(rows: DataFrame, columns: list[str], table_name: str, history: str) -> None:
    """Add a summary of each of ``columns`` to ``history``, for every ``run_month`` in ``rows``.

    A month that is stored again replaces its earlier summary. Rows without a
    month are left out.
    """
    def summary(column: str) -> Column:
        value = F.when(~F.isnan(column), F.col(column))
        return F.struct(F.lit(column).alias("column_name"), F.count("*").alias("row_count"),
                        F.count_if(F.col(column).isNull()).alias("nulls"), F.count(value).alias("numbers"),
                        F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))

    (rows.where("run_month is not null").groupBy("run_month").agg(F.array(*map(summary, columns)).alias("summaries"))
     .select(F.lit(table_name).alias("table_name"), "run_month", F.inline("summaries"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("table_name", "run_month").parquet(history))


def distance(one: Column, other: Column) -> Column:
    """Greatest difference between the shares of two sets of quantiles at or below any number."""
    steps = F.sort_array(F.concat(F.transform(one, lambda x: F.struct(x.alias("at"), F.lit(1).alias("step"))),
                                  F.transform(other, lambda x: F.struct(x.alias("at"), F.lit(-1).alias("step")))))

    def climb(state: Column, step: Column) -> Column:
        # equal numbers count together, so the difference is taken when a new one begins
        most = F.when(step["at"] == state["at"], state["most"]).otherwise(
            F.greatest(state["most"], F.abs(state["ahead"])))
        return F.struct(step["at"].alias("at"), (state["ahead"] + step["step"]).alias("ahead"), most.alias("most"))

    start = F.struct(F.lit(float("-inf")).alias("at"), F.lit(0).alias("ahead"), F.lit(0).alias("most"))
    return F.aggregate(steps, start, climb, lambda s: s["most"] / POINTS)


def drift_report(spark: SparkSession, history: str, limit: float = 0.2) -> DataFrame:
    """Each stored month beside the latest earlier one of its table.

    ``distance`` is the greatest difference between the shares of numbers at or
    below any value, and null if either month has no numbers; ``drifted`` tells
    whether it exceeds ``limit``.
    """
    ranks = F.lit([(i + 0.5) / POINTS for i in range(POINTS)])
    in_order = Window.partitionBy("table_name", "column_name").orderBy("run_month")
    quantiles = F.when(F.col("numbers") > 0, F.kll_sketch_get_quantile_double("sketch", ranks))
    return (spark.read.schema(SUMMARY).parquet(history).withColumn("quantiles", quantiles)
            .withColumn("before", F.lag("quantiles").over(in_order))
            .withColumn("distance", distance(F.col("quantiles"), F.col("before")))
            .select("table_name", "column_name", "run_month", "row_count",
                    (F.col("nulls") / F.col("row_count")).alias("null_fraction"), "distance",
                    F.coalesce(F.col("distance") > limit, F.lit(False)).alias("drifted")))
