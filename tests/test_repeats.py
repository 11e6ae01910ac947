"""Splitting repeated rows from single ones, and what is shuffled for it."""

from __future__ import annotations

from pyspark.sql import functions as F

from aeolus.operators.merge import latest_by_key
from aeolus.operators.repeats import split_repeated
from aeolus.plans.mobility import exact_duplicates

ROWS = "id long, part string, value double"


def test_each_row_is_on_one_side_and_no_repeat_is_single(spark):
    rows = spark.createDataFrame([(None, "a", 1.0), (None, "a", 1.0), (1, None, float("nan")), (1, None, float("nan")),
                                  (2, "b", 0.0), (2, "b", -0.0), (3, "b", None), (4, "b", None)], ROWS)
    repeated, single = split_repeated(rows, rows.columns)
    assert {r.id for r in repeated.collect()} >= {None, 1, 2}
    assert repeated.count() + single.count() == 8 and {r.id for r in single.collect()} <= {3, 4}
    assert {(r.id, r.copies) for r in exact_duplicates(rows).collect()} == {(None, 2), (1, 2), (2, 2)}


def test_rows_that_occur_once_are_not_grouped(spark):
    # also when the repeated rows are too many for Spark to broadcast them by itself
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(20000).selectExpr("id % 19000 as id", "'p' as part", "cast(id as double) as value")
        repeated, single = split_repeated(rows, ["id"])
        assert 2000 <= repeated.count() < 2100
        latest = latest_by_key(rows, ["id"], ["value"])
        plan = latest._jdf.queryExecution().executedPlan().toString()
        assert "LeftAnti" in plan and "SortMergeJoin" not in plan
        assert "SortMergeJoin" not in exact_duplicates(rows)._jdf.queryExecution().executedPlan().toString()
        assert latest.agg(F.count("id"), F.sum("value")).first() == (19000, sum(range(1000, 20000)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
