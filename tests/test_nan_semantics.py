"""NaN is a value: it turns means and sums into NaN and ranks above every number."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from aeolus.plans import marts
from aeolus.plans.workload import weather_gold_daily

GOLD = ("date date, latitude double, longitude double, ingestion_time timestamp, "
        "temperature_max double, temperature_min double, precipitation_sum double, "
        "snowfall_sum double, wind_speed_max double, region string, sub_region string")

NAN = float("nan")


class DailyOnly:
    """Stands in for a workload whose daily weather table is given."""

    def __init__(self, daily):
        self.weather_daily = daily


def use_daily(monkeypatch, daily):
    monkeypatch.setattr("aeolus.plans.marts.Workload", lambda spark, tables: DailyOnly(daily))


@pytest.fixture
def gold(spark):
    # gold weather rows made up for the test
    d = dt.date(2020, 1, 1)
    rows = [
        (d, 1.0, 1.0, None, 10.0, 1.0, 0.0, 0.0, 5.0, "A", "Area A"),
        (d, 2.0, 2.0, None, NAN, 2.0, 1.0, None, 7.0, "A", "Area A"),
        (d, 2.0, 2.0, None, 20.0, None, None, None, None, "A", "Area A"),
        (d, None, 3.0, None, 5.0, 0.0, NAN, 0.0, 1.0, "B", "Area B"),
        (d, 3.0, 3.0, None, None, None, 2.0, 0.0, 1.0, "C", "Area C"),
    ]
    return spark.createDataFrame(rows, GOLD)


def test_daily_means_and_locations(spark, gold):
    got = {r.region: r for r in weather_gold_daily(gold).collect()}
    a = got["A"]
    assert math.isnan(a.temperature_max) and a.temperature_min == 1.5
    assert a.precipitation_sum == 0.5 and a.snowfall_sum == 0.0
    assert a.location_count == 2 and a.row_count == 3
    assert got["B"].location_count == 0 and math.isnan(got["B"].precipitation_sum)
    assert got["C"].temperature_max is None


def test_rank_puts_nan_first_and_null_unranked(spark, gold, monkeypatch):
    daily = weather_gold_daily(gold)
    extra = daily.limit(1).withColumn("region", F.lit("D")).withColumn(
        "precipitation_sum", F.lit(None).cast("double"))
    use_daily(monkeypatch, daily.unionByName(extra))
    got = {r.region: (r.total_precipitation, r.rank)
           for r in marts.precipitation_by_region(spark, "unused").collect()}
    assert math.isnan(got["B"][0]) and got["B"][1] == 1
    assert got["C"] == (2.0, 2) and got["A"] == (0.5, 3) and got["D"] == (None, None)


def test_max_ranks_nan_above_numbers(spark, gold, monkeypatch):
    daily = weather_gold_daily(gold)
    use_daily(monkeypatch, daily)
    got = {r.region: r for r in marts.regional_weather_summary(spark, "unused").collect()}
    assert math.isnan(got["A"].max_temperature) and got["A"].min_temperature == 1.5
    assert got["C"].max_temperature is None and got["C"].total_precipitation == 2.0


def test_dry_days_skip_null_and_nan(spark, monkeypatch):
    day = dt.date(2020, 1, 1)
    rows = [("R", "S", day + dt.timedelta(days=i), p) for i, p in
            enumerate([0.0, 0.0, None, 0.0, 0.0, 0.0, NAN, 0.0])]
    daily = spark.createDataFrame(rows, "region string, sub_region string, date date, "
                                        "precipitation_sum double")
    use_daily(monkeypatch, daily)
    (r,) = marts.dry_spell_runs(spark, "unused").collect()
    assert (r.start_date, r.days) == (day + dt.timedelta(days=3), 3)
