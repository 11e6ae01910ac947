"""The layer refresh: reruns replace, a halted run writes no later layer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aeolus.plans.quality import QualityGateFailed
from aeolus.plans.refresh import refresh_layers
from aeolus.sources.layers import read_layer
from tests.conftest import tables


@pytest.fixture(scope="module")
def inputs(spark):
    folder = tables("odd")
    read = spark.read.parquet
    return (read(f"{folder}/weather_docs.parquet"), read(f"{folder}/mobility_reports.parquet"),
            read(f"{folder}/region_grid.parquet"))


def test_rerun_leaves_the_same_tables(spark, inputs, tmp_path):
    docs, reports, grid = inputs
    root = str(tmp_path / "refresh")
    first = {r.table_name: r.row_count for r in
             refresh_layers(spark, docs, reports, grid, root, run_id="a").collect()}
    second = {r.table_name: r.row_count for r in
              refresh_layers(spark, docs, reports, grid, root, run_id="b").collect()}
    assert first == second
    assert first["bronze_weather"] == docs.count()
    assert read_layer(spark, f"{root}/layers/gold_weather").count() == first["gold_weather"]
    assert spark.table("gold.weather").count() == first["gold_weather"]


def test_missing_mobility_input_skips_its_branch(spark, inputs, tmp_path):
    docs, _, grid = inputs
    got = {r.table_name for r in
           refresh_layers(spark, docs, None, grid, str(tmp_path / "r")).collect()}
    assert got == {"bronze_weather", "silver_weather", "gold_weather"}


def test_halt_on_failed_bronze_rules_writes_no_silver(spark, inputs, tmp_path):
    docs, reports, grid = inputs
    root = str(tmp_path / "halt")
    # a null area breaks the bronze mobility rules in the odd tables
    assert reports.filter(F.col("sub_region_1").isNull()).count() > 0
    with pytest.raises(QualityGateFailed):
        refresh_layers(spark, docs, reports, grid, root, stop_on_failure=True)
    assert read_layer(spark, f"{root}/layers/bronze_mobility") is not None
    assert read_layer(spark, f"{root}/layers/silver_weather") is None
