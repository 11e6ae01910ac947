"""Versioned tables, the incremental gold refresh and the landing folder against plain answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aeolus.functions.columns import is_json_object
from aeolus.plans import marts, quality, weather
from aeolus.plans.gold_refresh import refresh_combined
from aeolus.plans.workload import Workload
from aeolus.sources.layers import LayerStore
from aeolus.sources.versions import VersionedTable, count_changes
from tests.conftest import tables


def test_readers_keep_their_version_and_failed_writes_change_nothing(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "versions_test.numbers")
    assert table.latest() is None and table.notes() == {}
    table.publish(spark.range(3), {"upto": 3})
    old = spark.table("versions_test.numbers")
    table.publish(spark.range(5))
    failing = spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("x"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(PySparkException):
        table.publish(failing)
    assert (old.count(), table.latest().count(), spark.table("versions_test.numbers").count()) == (3, 5, 5)
    table.publish(spark.range(4).withColumn("more", F.lit("x")), {"upto": 4})
    assert spark.table("versions_test.numbers").columns == ["id", "more"] and table.notes() == {"upto": 4}


def test_changes_are_counted_by_key(spark):
    nan = float("nan")
    before = spark.createDataFrame([(1, 1.0, "a"), (2, nan, None), (3, 5.0, "c"), (4, None, "d")], "k int, v double, t string")
    after = spark.createDataFrame([(1, 1.0 + 1e-10, "a"), (2, nan, None), (3, 5.1, "c"), (5, nan, "e"), (6, 0.0, "f")],
                                  "k int, v double, t string")
    assert count_changes(before, after, ["k"]) == {"row_count": 5, "added": 2, "changed": 1, "removed": 1}
    assert count_changes(None, after, ["k"])["added"] == 5


def plain(row) -> list:
    return ["NaN" if isinstance(v, float) and math.isnan(v) else pytest.approx(v) if isinstance(v, float) else v
            for v in row]


@pytest.mark.parametrize("times", [[dt.datetime(2021, 9, 1)], [dt.datetime(2021, m, 3) for m in (6, 6, 11)]])
def test_refreshing_in_batches_equals_building_anew(spark, tmp_path, times):
    w, root = Workload(spark, tables("odd")), str(tmp_path / "gold")
    inputs = (w.weather_docs, w.mobility_reports, w.region_grid, root)
    for upto in times:
        refresh_combined(*inputs, upto)
    # a batch that was cut short has left partial results, but no progress
    last = refresh_combined(*inputs).orderBy("sub_region", "date")
    expected = marts.weather_mobility_combined(spark, tables("odd")).orderBy("sub_region", "date").collect()
    got = last.collect()
    assert last.columns[:-1] == list(expected[0].asDict()) and len(got) == len(expected) > 0
    assert all(tuple(row)[:-1] == tuple(plain(want)) for row, want in zip(
        [tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in got], expected))
    landed = w.mobility_reports.groupBy(F.col("sub_region_1").alias("sub_region"), "date").agg(F.max("landed_at").alias("at"))
    assert last.join(landed, ["sub_region", "date"]).where("data_as_of < at").count() == 0
    assert refresh_combined(*inputs).count() == len(got)


def test_results_of_two_folders_stay_readable(spark):
    first = weather.gold_weather_label(spark, tables("odd"))
    rows = first.count()
    second = weather.gold_weather_label(spark, tables("sf0.001"))
    assert first.count() == rows and spark.table("gold.weather").count() == second.count()


def test_a_layer_that_is_not_stored_fails_its_rules(spark, tmp_path):
    w = Workload(spark, tables("odd"))
    w.store = LayerStore(spark, str(tmp_path / "none"))
    assert not quality.check_stored_layer(w, quality.BRONZE_WEATHER_SUITE, build=False).where("success").count()
    assert quality.check_stored_layer(w, quality.BRONZE_WEATHER_SUITE).where("rule = 'table_exists' and success").count()


def test_only_a_whole_object_counts_as_json(spark):
    texts = {'{"a": 1}': True, ' {"a": {"b": [1]}}\n': True, "{}": True, '{"a": 1} junk': False, '{"a": 1}] x': False,
             '{"a": 1}} x': False, '{"a": 1}, "y": 2': False, '{"a": 1}, {"b": 2}': False, '{"a": 1}{"b": 2}': False,
             "[1]": False, "1": False, "null": False, "": False, "{": False, "{'a': 1}": False, None: False}
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [row[0] for row in rows.select(is_json_object("text")).collect()] == list(texts.values())
