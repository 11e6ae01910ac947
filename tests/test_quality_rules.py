"""Quality rules: bounds, nulls, NaN, missing columns, empty tables, the gate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aeolus.operators import quality as Q
from aeolus.plans.quality import (
    QualityGateFailed,
    SILVER_MOBILITY_SUITE,
    checkpoint,
    contract_suite,
    read_history,
    store_results,
)


def results(spark, df, *rules, name="t"):
    out = Q.run_suite(df, Q.Suite(name, tuple(rules)), spark).collect()
    return [(r.rule, r.column, r.success, r.element_count, r.unexpected_count) for r in out]


def test_between_is_inclusive_skips_null_and_fails_nan(spark):
    df = spark.createDataFrame([(0.0,), (1000.0,), (None,)], "x double")
    assert results(spark, df, Q.between("x", 0, 1000)) == [("between", "x", True, 3, 0)]
    nan = df.union(spark.createDataFrame([(float("nan"),)], "x double"))
    assert results(spark, nan, Q.between("x", 0, 1000)) == [("between", "x", False, 4, 1)]


def test_max_not_below_min(spark):
    df = spark.createDataFrame([(2.0, 2.0), (1.0, 2.0), (None, 1.0), (float("nan"), 1.0)],
                               "a double, b double")
    assert results(spark, df, Q.max_not_below_min("a", "b")) == [
        ("max_not_below_min", "a,b", False, 4, 3)]


def test_parks_and_workplaces_ceilings(spark):
    rows = [(800.0, 800.0)]
    df = spark.createDataFrame(rows, "parks_percent_change_from_baseline double, "
                                     "workplaces_percent_change_from_baseline double")
    got = {r[1]: r[2] for r in results(
        spark, df, Q.between("parks_percent_change_from_baseline", -100, 1000),
        Q.between("workplaces_percent_change_from_baseline", -100, 500))}
    assert got == {"parks_percent_change_from_baseline": True,
                   "workplaces_percent_change_from_baseline": False}


def test_null_fraction(spark):
    one = spark.createDataFrame([(None,)] + [(1,)] * 9, "x int")
    two = spark.createDataFrame([(None,)] * 2 + [(1,)] * 8, "x int")
    empty = spark.createDataFrame([], "x int")
    rule = Q.null_fraction_at_most("x", 0.1)
    assert results(spark, one, rule)[0][2:] == (True, 10, 1)
    assert results(spark, two, rule)[0][2:] == (False, 10, 2)
    assert results(spark, empty, rule)[0][2:] == (True, 0, 0)


def test_missing_column_fails_without_raising(spark):
    df = spark.createDataFrame([(1,)], "x int")
    got = results(spark, df, Q.not_null("y"), Q.between("y", 0, 1), Q.column_exists("y"),
                  Q.column_absent("y"), Q.max_not_below_min("x", "y"))
    assert [g[2] for g in got] == [False, False, False, True, False]


def test_empty_table_value_rules_pass_row_count_fails(spark):
    df = spark.createDataFrame([], "x double")
    got = results(spark, df, Q.row_count_between(1, 10), Q.not_null("x"), Q.between("x", 0, 1),
                  Q.min_row_count(1))
    assert [g[2] for g in got] == [False, True, True, False]


def test_missing_table_fails_every_rule(spark):
    got = results(spark, None, Q.table_exists(), Q.not_null("x"))
    assert [g[2] for g in got] == [False, False] and got[0][3] is None


def test_exact_column_set_any_order(spark):
    df = spark.createDataFrame([(1, 2)], "b int, a int")
    assert results(spark, df, Q.exact_column_set(["a", "b"]))[0][2] is True
    assert results(spark, df, Q.exact_column_set(["a"]))[0][2] is False


def test_suite_is_one_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(100).withColumn("x", F.col("id") * 1.0).write.parquet(path)
    df = spark.read.parquet(path)
    suite = Q.Suite("s", (Q.not_null("x"), Q.between("x", 0, 50), Q.null_fraction_at_most("id")))
    plan = Q.run_suite(df, suite)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_silver_mobility_suite_has_nineteen_rules():
    assert len(SILVER_MOBILITY_SUITE.rules) == 19


def test_contract_suite_shape():
    suite = contract_suite("silver_weather")
    kinds = [r.kind for r in suite.rules]
    assert kinds.count("column_exists") == 9 and kinds.count("null_fraction_at_most") == 9
    assert kinds.count("between") == 4 and kinds.count("min_row_count") == 1


def test_checkpoint_halts_only_on_request(spark, tmp_path):
    bad = spark.createDataFrame([(None,)], "sub_region_1 string")
    suite = Q.Suite("areas", (Q.not_null("sub_region_1"),))
    other = Q.Suite("other", (Q.table_exists(),))
    history = str(tmp_path / "history")
    rows = checkpoint(bad, bad, suite, other, spark, history, "r1").collect()
    assert len(rows) == 2
    with pytest.raises(QualityGateFailed):
        checkpoint(bad, bad, suite, other, spark, history, "r2", stop_on_failure=True)
    # results of both runs stay in the history; rerunning r1 does not duplicate it
    checkpoint(bad, bad, suite, other, spark, history, "r1")
    counts = {r.run_id: r["count"] for r in read_history(spark, history).groupBy("run_id").count()
              .collect()}
    assert counts == {"r1": 2, "r2": 2}


def test_gate_and_summary(spark):
    # check results made up for the test
    res = spark.createDataFrame(
        [("bronze_weather", "a", "*", True, 1, None), ("bronze_mobility", "b", "*", False, 1, 1),
         ("silver_weather", "c", "*", True, 1, None), ("silver_mobility", "d", "*", True, 1, 0)],
        "suite string, rule string, column string, success boolean, element_count bigint, "
        "unexpected_count bigint")
    g = Q.gate(res, stop_on_failure=True).first()
    assert (g.passed, g.failed_rules, g.halted) == (False, 1, True)
    layers = {"bronze_weather": "bronze", "bronze_mobility": "bronze",
              "silver_weather": "silver", "silver_mobility": "silver"}
    summary = {(r.level, r.name): (r.passed, r.total, r.pass_pct, r.all_passed)
               for r in Q.summarize_results(res, layers).collect()}
    assert summary[("layer", "bronze")] == (1, 2, 50.0, False)
    assert summary[("all", "all")] == (1, 2, 50.0, False)
    empty = Q.gate(res.limit(0)).first()
    assert (empty.passed, empty.failed_rules, empty.halted) == (True, 0, False)


def test_in_set_skips_nulls_and_counts_other_values(spark):
    df = spark.createDataFrame([("a",), ("b",), ("x",), (None,)], "kind string")
    suite = Q.Suite("kinds", (Q.in_set("kind", ["a", "b"]), Q.in_set("kind", ["a", "b", "x"]), Q.in_set("none", ["a"])))
    got = [(r.success, r.unexpected_count) for r in Q.run_suite(df, suite).collect()]
    assert got == [(False, 1), (True, 0), (False, None)]


def test_history_keeps_run_ids_as_text(spark, tmp_path):
    results = Q.run_suite(spark.range(1), Q.Suite("one", (Q.min_row_count(),)))
    store_results(results, str(tmp_path / "history"), "007")
    assert [r.run_id for r in read_history(spark, str(tmp_path / "history")).collect()] == ["007"]
