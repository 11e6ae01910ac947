"""The daily means stream: arrival order, late rows and early stops."""

from __future__ import annotations

import datetime as dt

from aeolus.schemas import MOBILITY_PCT
from aeolus.streaming.late_means import stream_daily_means

DAY = dt.date(2021, 1, 1)


def land(spark, folder, rows):
    """One file of made-up report rows: (area, day number, days until landed, value)."""
    data = [(area, DAY + dt.timedelta(day), dt.datetime(2021, 1, 1) + dt.timedelta(day + delay),
             *[value] * len(MOBILITY_PCT)) for area, day, delay, value in rows]
    schema = "sub_region_1 string, date date, landed_at timestamp, " + ", ".join(
        f"{c} double" for c in MOBILITY_PCT)
    df = spark.createDataFrame(data, schema)
    df.coalesce(1).write.mode("append").parquet(folder)
    return df.schema


def result(df):
    return {(r.sub_region_1, (r.date - DAY).days): (r[MOBILITY_PCT[0]], r.on_time_rows, r.late_rows)
            for r in df.collect()}


def test_on_time_rows_count_in_any_order_of_files(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    schema = land(spark, landing, [("a", 300, 2, 1.0)])
    first = stream_daily_means(spark, landing, out, ckpt, schema, stop_after_batches=5)
    assert result(first) == {("a", 300): (1.0, 1, 0)}
    land(spark, landing, [("a", 0, 2, 4.0), ("a", 300, 14, 3.0), ("a", 300, 15, 9.0), ("b", 0, 99, 1.0)])
    assert result(stream_daily_means(spark, landing, out, ckpt, schema)) == {
        ("a", 300): (2.0, 2, 1), ("a", 0): (4.0, 1, 0)}
    assert spark.read.parquet(f"{out}/late").count() == 2


def test_only_late_rows_give_an_empty_table(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    schema = land(spark, landing, [("a", 0, 20, 1.0)])
    assert result(stream_daily_means(spark, landing, out, ckpt, schema)) == {}
