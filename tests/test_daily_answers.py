"""Daily mobility, its join with weather, and request URLs, against written-out answers."""

from __future__ import annotations

import datetime as dt
from aeolus.plans.workload import mobility_gold_daily, weather_mobility_combined
from aeolus.schemas import MOBILITY_PCT, SILVER_MEASURES

DAY = dt.date(2021, 1, 1)


def test_mobility_means_skip_nulls_and_join_weather_by_area_and_day(spark):
    # made-up rows: two for one area, one with a blank in its name
    values = ", ".join(f"{c} double" for c in MOBILITY_PCT)
    rows = [("Attica", DAY, 1.0, None, *[2.0] * 4), ("Attica", DAY, 4.0, None, *[4.0] * 4),
            ("Attica ", DAY, *[9.0] * 6)]
    daily = mobility_gold_daily(spark.createDataFrame(rows, f"sub_region_1 string, date date, {values}"))
    assert sorted(tuple(r) for r in daily.filter("row_count = 2").collect()) == [
        ("Attica", DAY, 2.5, None, 3.0, 3.0, 3.0, 3.0, 2)]
    measures = ", ".join(f"{m} double" for m in SILVER_MEASURES)
    weather = spark.createDataFrame(
        [("A", "Attica", DAY, *[7.0] * 5, 3), ("A", "Attica", DAY + dt.timedelta(1), *[8.0] * 5, 3),
         ("Unknown", None, DAY, *[1.0] * 5, 1)],
        f"region string, sub_region string, date date, {measures}, location_count long")
    assert [tuple(r) for r in weather_mobility_combined(weather, daily).collect()] == [
        ("A", "Attica", DAY, *[7.0] * 5, 3, 2.5, None, 3.0, 3.0, 3.0, 3.0)]
