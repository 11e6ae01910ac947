"""Approximate and model-based marts checked against brute force on the tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aeolus.operators.series import consecutive_runs
from aeolus.operators.stats import least_squares_3
from aeolus.plans import marts, mobility
from aeolus.plans.workload import Workload
from aeolus.schemas import WORKPLACES
from tests.conftest import tables


@pytest.fixture(scope="module")
def folder():
    return tables("odd")


def test_quantiles_within_one_percent_of_rank(spark, folder):
    gold = Workload(spark, folder).gold_weather.select("region", "temperature_max").toPandas()
    gold = gold[gold.temperature_max.notna()]
    for r in marts.approx_temperature_quantiles(spark, folder).collect():
        values = np.sort(gold[gold.region == r.region].temperature_max.to_numpy())
        assert r.n == len(values)
        for q, answer in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert answer in values
            assert abs((values <= answer).mean() - q) <= 0.01 + 1.0 / len(values)


def test_distinct_places_within_five_percent(spark, folder):
    silver = Workload(spark, folder).silver_mobility.select("sub_region_1", "place_id").toPandas()
    exact = silver.groupby("sub_region_1").place_id.nunique()
    rows = {r.sub_region_1: r for r in marts.approx_distinct_places_per_area(spark, folder).collect()}
    assert set(rows) == set(exact.index)
    good = sum(abs(rows[a].places - n) <= 0.05 * n for a, n in exact.items())
    assert good >= 0.95 * len(exact)


def test_regression_matches_numpy(spark, folder):
    combined = Workload(spark, folder).combined.toPandas()
    xs = ["temperature_max", "precipitation_sum", "wind_speed_max"]
    fit = {r.region: r for r in marts.temperature_mobility_regression(spark, folder).collect()}
    for region, grp in combined.groupby("region"):
        grp = grp.dropna(subset=xs + [WORKPLACES])
        if len(grp) < 5:
            continue
        X = np.column_stack([np.ones(len(grp))] + [grp[x].to_numpy() for x in xs])
        y = grp[WORKPLACES].to_numpy()
        coef, *_ = np.linalg.lstsq(X, y, rcond=None)
        got = fit[region]
        assert got.n == len(grp)
        assert np.allclose([got.intercept, got.b_temp, got.b_precip, got.b_wind], coef,
                           rtol=1e-6, atol=1e-8)
        resid = y - X @ coef
        r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
        assert got.r2 == pytest.approx(r2, rel=1e-6, abs=1e-9)


def test_regression_singular_and_small_groups_are_null(spark):
    rows = [("a", float(i), 0.0, 1.0, float(i) * 2) for i in range(10)]
    rows += [("b", 1.0, 2.0, 3.0, 4.0)] * 3
    df = spark.createDataFrame(rows, "region string, x1 double, x2 double, x3 double, y double")
    got = {r.region: r for r in least_squares_3(df, ["region"], "y", ["x1", "x2", "x3"]).collect()}
    assert got["a"]._b0 is None and got["b"].intercept is None


def test_runs_match_brute_force(spark):
    days = pd.date_range("2020-01-01", periods=60, freq="D")
    rng = np.random.default_rng(3)
    temps = rng.choice([30.0, 36.0, np.nan], size=60, p=[0.4, 0.5, 0.1])
    keep = rng.random(60) > 0.1
    pdf = pd.DataFrame({"region": "R", "date": days.date[keep], "t": temps[keep]})
    df = spark.createDataFrame(pdf, "region string, date date, t double")
    hot = F.coalesce((F.col("t") >= 35) & ~F.isnan("t"), F.lit(False))
    got = sorted((r.start_date, r.days) for r in consecutive_runs(df, "region", hot).collect())
    expected, start, length, prev = [], None, 0, None
    for d, t in zip(pdf.date, pdf.t):
        if t >= 35 and prev is not None and start is not None and (d - prev).days == 1:
            length += 1
        elif t >= 35:
            if start is not None:
                expected.append((start, length))
            start, length = d, 1
        else:
            if start is not None:
                expected.append((start, length))
            start, length = None, 0
        prev = d
    if start is not None:
        expected.append((start, length))
    assert got == sorted(expected)


def test_name_variants_match_python(spark, folder):
    reports = spark.read.parquet(f"{folder}/mobility_reports.parquet").select(
        "sub_region_1").toPandas().dropna()
    counts = reports.sub_region_1.value_counts()
    norms = {raw: mobility.normalize_name(raw) for raw in counts.index}
    shared = pd.Series(norms).value_counts()
    expected = {raw for raw, n in norms.items() if shared[n] >= 2}
    got = {r.raw: (r.norm, r.rows) for r in mobility.mobility_area_name_variants(spark, folder)
           .collect()}
    assert set(got) == expected
    assert all(got[raw] == (norms[raw], counts[raw]) for raw in got)


def test_clusters_cover_every_area_once(spark, folder):
    out = marts.mobility_area_clusters(spark, folder, k=3).toPandas()
    areas = Workload(spark, folder).mobility_daily.select("sub_region_1").distinct().count()
    assert len(out) == areas and out.sub_region_1.is_unique
    assert set(out.cluster) <= {0, 1, 2}
