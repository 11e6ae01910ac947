"""Physical plan shapes: narrow silver steps, broadcast lookups, pruned scans."""

from __future__ import annotations

from aeolus.plans import marts
from aeolus.plans.workload import Workload
from tests.conftest import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_steps_do_not_shuffle(spark):
    w = Workload(spark, tables("sf0.001"))
    assert "Exchange" not in plan(w.silver_weather)
    assert "Exchange" not in plan(w.silver_mobility)


def test_region_lookup_is_a_broadcast_join(spark):
    w = Workload(spark, tables("sf0.001"))
    text = plan(w.gold_weather)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_scan_reads_only_needed_columns(spark):
    w = Workload(spark, tables("sf0.001"))
    text = plan(marts.mobility_weekday_profile(spark, tables("sf0.001")))
    read = text[text.index("ReadSchema"):].split("\n")[0]
    assert "report_file" not in read and "landed_at" not in read
    daily = plan(w.weather_daily)
    read = daily[daily.index("ReadSchema"):].split("\n")[0]
    assert "daily_units" not in read and "generationtime_ms" not in read


def test_area_filter_is_pushed_to_the_scan(spark):
    w = Workload(spark, tables("sf0.001"))
    text = plan(w.silver_mobility)
    assert "PushedFilters: [IsNotNull(sub_region_1), Not(EqualTo(sub_region_1,))]" in text


def test_daily_aggregate_combines_before_the_shuffle(spark):
    text = plan(marts.mobility_gold_daily(spark, tables("sf0.001")))
    assert "partial_avg" in text


def test_duplicates_shuffle_hashes_not_rows(spark):
    from aeolus.plans import mobility

    text = plan(mobility.mobility_exact_duplicates(spark, tables("sf0.001")))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
