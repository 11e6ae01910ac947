"""Every job with a reference SQL statement returns exactly what the SQL returns.

Both run over the same input tables: Spark through the library, DuckDB over
views of the Parquet files. Columns stamped with the load time are skipped.
"""

from __future__ import annotations

import pytest

from aeolus.plans import marts
from aeolus.plans import marts_sql as MS
from tests.compare import assert_same, duck
from tests.conftest import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = tables(request.param)
    return path, duck(path)


@pytest.mark.parametrize("grain", ["day", "week", "month"])
def test_trend_grains(spark, grain):
    path = tables("sf0.001")
    con = duck(path)
    assert_same(marts.weather_trend(spark, path, grain), con, MS.weather_trend_sql(grain))
    assert_same(marts.mobility_trend(spark, path, grain), con, MS.mobility_trend_sql(grain))
    assert_same(marts.temperature_mobility_series(spark, path, grain), con,
                MS.temperature_mobility_series_sql(grain))
