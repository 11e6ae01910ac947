"""Row-shape operators: lineage stamps, series explode, typing and cleaning.

All of them are narrow transformations (Project, Filter, Generate), so a
chain of them runs inside one whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolus.functions.columns import iso_date
from aeolus.schemas import (
    DAILY_MEASURES,
    HOURLY_VARIABLES,
    MEASURE_RENAMES,
    MOBILITY_UNUSED,
    SILVER_WEATHER_COLUMNS,
)


def run_timestamp(at: dt.datetime | str | Column | None = None) -> Column:
    """The load time of a run: ``at`` when given, else the query's start time.

    ``current_timestamp()`` is folded to a single value per query, so every
    row written by one job carries the same time.
    """
    if at is None:
        return F.current_timestamp()
    if isinstance(at, Column):
        return at
    return F.lit(at).cast("timestamp")


def add_lineage(df: DataFrame, source: str, file_type: str,
                at: dt.datetime | str | None = None) -> DataFrame:
    """Append ``source``, ``file_type`` and ``ingestion_time``."""
    return df.withColumns({
        "source": F.lit(source),
        "file_type": F.lit(file_type),
        "ingestion_time": run_timestamp(at),
    })


def explode_daily(df: DataFrame, keep: list[str] | None = None, pad_missing: bool = False,
                  series: str = "daily", position: str | None = None) -> DataFrame:
    """One row per document and array position of the packed daily series.

    The six arrays are zipped by position up to the longest one; a shorter
    array yields null past its end. By default a null series or a null
    array loses the whole document (the zip is null). ``pad_missing`` treats
    a null array as empty instead, so the other arrays still produce rows.
    ``position`` names an extra column holding the 0-based array position.
    """
    keep = list(keep if keep is not None else ["latitude", "longitude", "ingestion_time"])
    fields = ["time"] + DAILY_MEASURES
    arrays = []
    for name in fields:
        arr = F.col(series).getField(name)
        if pad_missing:
            element = "string" if name == "time" else "double"
            arr = F.coalesce(arr, F.array().cast(f"array<{element}>"))
        arrays.append(arr.alias(name))
    zipped = F.arrays_zip(*arrays)
    pos_name = position or "_pos"
    exploded = df.select(*keep, F.posexplode(zipped).alias(pos_name, "_day"))
    cols = [F.col(k) for k in keep] + [F.col("_day").getField(n).alias(n) for n in fields]
    if position:
        cols.append(F.col(pos_name))
    return exploded.select(*cols)


def conform_weather(days: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Type exploded daily rows into the silver weather columns.

    ``time`` becomes ``date`` (null unless a valid ISO calendar day), the
    measures get their silver names as doubles, and everything else is
    dropped except the ``extra`` columns, which are appended.
    """
    projected = {
        "date": iso_date("time"),
        "latitude": F.col("latitude").try_cast("double"),
        "longitude": F.col("longitude").try_cast("double"),
        "ingestion_time": F.col("ingestion_time").try_cast("timestamp"),
    }
    for raw, silver in MEASURE_RENAMES.items():
        projected[silver] = F.col(raw).try_cast("double")
    return days.select(*[projected[c].alias(c) for c in SILVER_WEATHER_COLUMNS], *(extra or []))


def silver_weather_rows(bronze: DataFrame, pad_missing: bool = False) -> DataFrame:
    """Bronze weather documents to typed silver daily rows."""
    return conform_weather(explode_daily(bronze, pad_missing=pad_missing))


def drop_missing_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null or the empty string.

    An empty CSV field reads as missing; blanks and other text are kept.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != F.lit(""))
    return df.filter(cond)


def silver_mobility_rows(bronze: DataFrame) -> DataFrame:
    """Bronze mobility rows without a first-level area or the unused columns."""
    return drop_missing_text(bronze, ["sub_region_1"]).drop(*MOBILITY_UNUSED)


def hourly_variables(docs: DataFrame) -> list[str]:
    """The variables that the hourly documents carry: the usual ones first, then any others."""
    carried = [f for f in docs.schema["hourly"].dataType.fieldNames() if f != "time"]
    return sorted(carried, key=lambda v: HOURLY_VARIABLES.index(v) if v in HOURLY_VARIABLES
                  else len(HOURLY_VARIABLES))


def hourly_records(docs: DataFrame, keep: list[str] | None = None,
                   variables: list[str] | None = None) -> DataFrame:
    """One row per document and element of ``hourly.time``.

    The time array drives the rows: a variable takes its value at the same
    position, null when its array is null or too short, and values past the
    end of ``time`` are dropped.
    """
    keep = list(keep if keep is not None else ["doc_id"])
    variables = list(variables or hourly_variables(docs))
    exploded = docs.select(*keep, "hourly", F.posexplode(F.col("hourly.time")).alias("pos", "time"))
    return exploded.select(
        *keep, "pos", "time",
        *[F.get(F.col("hourly").getField(v), F.col("pos")).alias(v) for v in variables],
    )


def hourly_document(docs: DataFrame, city: str = "Athens",
                    at: dt.datetime | str | None = None,
                    variables: list[str] | None = None) -> DataFrame:
    """Each hourly document as ``metadata`` plus its ``data`` records in order.

    Missing start or end dates read ``'unknown'``; ``retrieved_at`` is the
    run time as UTC ISO text. A document without ``hourly`` keeps an empty
    ``data`` array.
    """
    variables = list(variables or hourly_variables(docs))
    when = run_timestamp(at)
    metadata = F.struct(
        F.lit(city).alias("city"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("timezone").cast("string").alias("timezone"),
        F.coalesce(F.col("start_date").cast("string"), F.lit("unknown")).alias("start_date"),
        F.coalesce(F.col("end_date").cast("string"), F.lit("unknown")).alias("end_date"),
        F.date_format(F.to_utc_timestamp(when, F.current_timezone()),
                      "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("retrieved_at"),
    )
    hourly = F.col("hourly")
    times = F.coalesce(hourly.getField("time"), F.array().cast("array<string>"))
    data = F.transform(times, lambda t, i: F.struct(
        t.alias("time"), *[F.get(hourly.getField(v), i).alias(v) for v in variables]))
    return docs.select("doc_id", metadata.alias("metadata"), data.alias("data"))


def null_profile(df: DataFrame) -> DataFrame:
    """One row: the number of nulls in each column, under that column's name.

    NaN is a value, not null. All counts come from one aggregate (one scan).
    """
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def preview(df: DataFrame, n: int, order_by: list[Column] | None = None) -> DataFrame:
    """Up to ``n`` rows; in ``order_by`` order, numbered from 1, when given.

    An ordered preview is a per-task top-n plus one merge of at most ``n``
    rows per task, never a full sort; numbering then runs over those rows.
    """
    from pyspark.sql import Window

    if not order_by:
        return df.limit(n)
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn("row_number", F.row_number().over(Window.orderBy(*order_by)))
