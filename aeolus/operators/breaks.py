"""Finding where a series moved to a new level."""

from __future__ import annotations

from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame

from aeolus.session import ship_package


def level_breaks(values: list[float], penalty: float) -> list[int]:
    """Where to cut ``values`` so that squared distances to segment means, plus cuts, cost least.

    Every cut costs ``penalty``. Of equally cheap solutions the one with fewer cuts counts,
    then the one that cuts earlier. All solutions are considered, by solving every rest
    of the series once; the work grows with the square of the length.
    """
    end = len(values)
    # distances don't depend on the level, and small numbers keep the sums exact
    level = sum(values) / max(end, 1)
    sums = [0.0, *accumulate(v - level for v in values)]
    squares = [0.0, *accumulate((v - level) ** 2 for v in values)]

    def spread(first: int, last: int) -> float:
        return squares[last] - squares[first] - (sums[last] - sums[first]) ** 2 / (last - first)

    best = {end: (0.0, 0, ())}
    for first in reversed(range(end)):
        whole = (round(spread(first, end), 6), 0, ())
        cut = ((round(spread(first, at) + penalty + best[at][0], 6), best[at][1] + 1, (at, *best[at][2]))
               for at in range(first + 1, end))
        best[first] = min(whole, min(cut, default=whole))
    return list(best[0][2])


def series_breaks(series: DataFrame, key: str, time: str, value: str, penalty: float) -> DataFrame:
    """One row for each break in each key's series: key, ``time`` of the first new value, and both means.

    A series is one key's rows in order of ``time``; it is handled by one task, so it should
    be a summary such as weekly means. Series without breaks give no row.
    """
    ship_package(series.sparkSession)

    def breaks(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(time)
        cuts = level_breaks(rows[value].tolist(), penalty)
        edges = [0, *cuts, len(rows)]
        means = [rows[value].iloc[a:b].mean() for a, b in zip(edges, edges[1:])]
        keys, times = (rows[name].astype(object).iloc[cuts].reset_index(drop=True) for name in (key, time))
        return pd.DataFrame({key: keys, time: times, "mean_before": means[:-1], "mean_after": means[1:]})

    kinds = dict(series.dtypes)
    return series.select(key, time, value).groupBy(key).applyInPandas(
        breaks, f"{key} {kinds[key]}, {time} {kinds[time]}, mean_before double, mean_after double")
