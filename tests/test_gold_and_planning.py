"""Stored gold tables, backfill plans, revisions and forecasts against written-out answers."""

from __future__ import annotations

import datetime as dt

import pytest

from aeolus.plans import marts
from aeolus.plans.gold_tables import check_gold_tables, store_gold_tables
from aeolus.plans.hourly import hourly_values
from aeolus.plans.marts import forecast_workplaces
from aeolus.plans.mobility import revision_changes
from aeolus.plans.workload import Workload
from aeolus.schemas import MOBILITY_PCT, MOBILITY_REPORT_COLUMNS, WORKPLACES
from tests.conftest import tables

DAY = dt.date(2021, 3, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(n)


def test_stored_gold_tables_equal_the_marts_and_a_missing_one_fails_its_rules(spark):
    w = Workload(spark, tables("odd"))
    stored = store_gold_tables(w, "gold_check")
    for name in ("weather_mobility_combined", "regional_weather_summary"):
        built = getattr(marts, name)(spark, tables("odd"))
        assert stored[name].dtypes == built.dtypes
        assert stored[name].count() == built.count()
    spark.sql("DROP TABLE gold_check.mobility_gold_daily")
    found = {(r.suite, r.rule, r.column): r for r in
             check_gold_tables(spark, w.region_grid, "gold_check").collect()}
    assert len(found) == 17
    lost = [r for r in found.values() if r.suite == "gold_mobility_gold_daily"]
    assert len(lost) == 4
    assert all((r.success, r.element_count, r.unexpected_count) == (False, None, None) for r in lost)
    assert found["gold_weather_gold_daily", "unique_key", "region,date"].unexpected_count == 0
    assert found["gold_weather_gold_daily", "in_set", "region"].success


def test_revisions_are_measured_from_the_first_publication(spark):
    def report(place, area, landed, value):
        row = dict.fromkeys(MOBILITY_REPORT_COLUMNS) | dict.fromkeys(MOBILITY_PCT, value)
        return row | {"place_id": place, "sub_region_1": area, "date": DAY, "report_file": "r.csv",
                      "landed_at": dt.datetime(2021, 4, landed)}

    text = [c for c in MOBILITY_REPORT_COLUMNS if c not in MOBILITY_PCT and c != "date"]
    schema = ", ".join(f"{c} {'string' if c in text else 'date' if c == 'date' else 'double'}"
                       for c in MOBILITY_REPORT_COLUMNS) + ", report_file string, landed_at timestamp"
    rows = [report("a", "Old name", 1, 1.0), report("a", "Attica", 2, 9.0), report("a", "Attica", 3, 4.0),
            report("b", "Attica", 1, 5.0), report("b", "Attica", 1, 5.0),
            report("c", "Attica", 1, 2.0), report("c", "Attica", 2, 2.0), report("d", None, 1, 1.0)]
    names = [*MOBILITY_REPORT_COLUMNS, "report_file", "landed_at"]
    got = revision_changes(spark.createDataFrame([[r[n] for n in names] for r in rows], schema)).collect()
    assert [tuple(r) for r in got] == [("Attica", DAY, 3, 2, *[1.5] * 6)]


def test_hourly_values_keep_every_variable(spark):
    docs = spark.createDataFrame(
        [(1, '{"hourly": {"time": ["t0", "t1"], "snow": [1.5, null, 3], "wind": [2]}}'),
         (2, '{"hourly": {"snow": [1]}}'), (3, '{"hourly": {"time": [], "snow": [1]}}'), (4, "{}"), (5, None)],
        "doc_id long, document string")
    assert sorted((tuple(r) for r in hourly_values(docs).collect()), key=lambda r: (r[3], r[1])) == [
        (1, 0, "t0", "snow", 1.5), (1, 1, "t1", "snow", None), (1, 0, "t0", "wind", 2.0)]


def test_forecast_uses_only_days_up_to_the_cutoff(spark):
    def forecast(later: float):
        rows = [("Attica", day(n), float(n % 7) if n <= 27 else later) for n in range(56)]
        rows += [("New area", day(50), 1.0)]
        return forecast_workplaces(spark.createDataFrame(
            rows, f"sub_region_1 string, date date, {WORKPLACES} double")).orderBy("date").collect()

    got = forecast(100.0)
    assert len(got) == 28 and {r.sub_region_1 for r in got} == {"Attica"}
    assert [r.predicted for r in got[:7]] == pytest.approx([0, 1, 2, 3, 4, 5, 6])
    assert [r.predicted for r in got] == [r.predicted for r in forecast(-5.0)]
