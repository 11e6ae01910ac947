"""Time-series operators over daily tables: periods, rolling windows, runs.

The daily tables they run on hold at most one row per key and calendar day,
so a window partitioned by key is bounded by the number of days, however
large the raw input; the raw rows were combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeolus.functions.columns import period_start

def day_number(date: str | Column = "date") -> Column:
    """Days since 1970-01-01, for calendar-day range frames."""
    return F.unix_date(F.col(date) if isinstance(date, str) else date)


def period_means(df: DataFrame, keys: list[str], measures: list[str], grain: str,
                 count_name: str = "days", date: str = "date") -> DataFrame:
    """Per key and period (day, Monday week or month): measure means and rows."""
    return (df.withColumn("period_start", period_start(date, grain))
            .groupBy(*keys, "period_start")
            .agg(*[F.avg(m).alias(m) for m in measures],
                 F.count(F.lit(1)).alias(count_name)))


def trailing_window(df: DataFrame, key: str, days: int, date: str = "date"):
    """Frame over the key's rows dated ``days - 1`` days before up to the row."""
    return (Window.partitionBy(key).orderBy(day_number(date))
            .rangeBetween(-(days - 1), 0))


def consecutive_runs(df: DataFrame, key: str, flag: Column, date: str = "date",
                     extra: dict[str, Column] | None = None) -> DataFrame:
    """Maximal runs of flagged rows of one key on consecutive calendar days.

    Gaps-and-islands: among flagged rows, day number minus the row's rank is
    constant along a run of consecutive days. A missing day or an unflagged
    day ends a run. Returns key, start_date, end_date, days and ``extra``
    aggregates per run.
    """
    flagged = df.filter(flag)
    order = Window.partitionBy(key).orderBy(date)
    islands = flagged.withColumn("_island", day_number(date) - F.row_number().over(order))
    aggs = [F.min(date).alias("start_date"), F.max(date).alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("days")]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    return islands.groupBy(key, "_island").agg(*aggs).drop("_island")
