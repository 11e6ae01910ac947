"""Drift between months against exact shares, and from stored summaries alone."""

from __future__ import annotations

import datetime as dt
import random

from aeolus.operators.drift import drift_report, store_summaries
from aeolus.session import scratch_path


def exact_distance(one: list[float], other: list[float]) -> float:
    return max(abs(sum(v <= x for v in one) / len(one) - sum(v <= x for v in other) / len(other))
               for x in {*one, *other})


def test_distances_from_stored_months(spark):
    pick, nan = random.Random(4), float("nan")
    months = {dt.date(2021, 1, 1): [pick.gauss(10, 4) for _ in range(900)],
              dt.date(2021, 2, 1): [pick.gauss(10, 4) for _ in range(700)],
              dt.date(2021, 4, 1): [float(pick.randrange(9, 14)) for _ in range(800)],
              dt.date(2021, 5, 1): [float(pick.randrange(12, 17)) for _ in range(500)]}
    history = scratch_path(spark, "drift")
    for month, values in [*months.items(), (dt.date(2021, 6, 1), [])]:
        # each month is stored by itself, so only its summary can tell the next one about it
        rows = spark.createDataFrame([(month, v) for v in [*values, None, nan]] + [(None, 1.0)],
                                     "run_month date, value double")
        store_summaries(rows, ["value"], "made_up", history)
    found = drift_report(spark, history).orderBy("run_month").collect()
    assert [row.row_count for row in found] == [902, 702, 802, 502, 2]
    assert [row.null_fraction for row in found] == [1 / n for n in (902, 702, 802, 502, 2)]
    assert found[0].distance is None and found[4].distance is None and not found[4].drifted
    values = list(months.values())
    for i in (1, 2, 3):
        assert abs(found[i].distance - exact_distance(values[i - 1], values[i])) <= 0.02
    assert [row.drifted for row in found[:4]] == [False, False, True, True]
