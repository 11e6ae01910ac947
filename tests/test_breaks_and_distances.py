"""Level breaks and nearest regions against brute force; pruned merges and split warehouse reads."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from aeolus.operators.breaks import level_breaks, series_breaks
from aeolus.operators.lookup import nearest_region
from aeolus.operators.merge import in_partitions, merge_latest


def cost(values: list[float], cuts: tuple[int, ...], penalty: float) -> float:
    edges, total = [0, *cuts, len(values)], penalty * len(cuts)
    for a, b in zip(edges, edges[1:]):
        mean = sum(values[a:b]) / (b - a)
        total += sum((v - mean) ** 2 for v in values[a:b])
    return round(total, 6)


def test_breaks_are_the_cheapest_cuts():
    pick = random.Random(2)
    for _ in range(150):
        values = [float(pick.choice([0, 0, 1, 9]) + shift) for shift in [pick.randrange(50)] * pick.randrange(1, 9)]
        penalty = pick.choice([0.5, 8.0, 40.0])
        every = [cuts for n in range(len(values)) for cuts in itertools.combinations(range(1, len(values)), n)]
        best = min(every, key=lambda cuts: (cost(values, cuts, penalty), len(cuts), cuts))
        assert tuple(level_breaks(values, penalty)) == best
        assert level_breaks([v + 1000 for v in values], penalty) == list(best)
    assert level_breaks([], 1.0) == level_breaks([3.3] * 80, 0.1) == []


def test_each_series_has_its_own_breaks(spark):
    rows = [("a", week, 10.0 if week < 7 else -20.0) for week in range(20)] + [("b", week, 5.0) for week in range(20)]
    found = series_breaks(spark.createDataFrame(rows, "area string, week int, level double"), "area", "week", "level", 50.0)
    assert [tuple(row) for row in found.collect()] == [("a", 7, 10.0, -20.0)]


def kilometres(a: float, b: float, c: float, d: float) -> float:
    """By the angle between two directions from the centre."""
    a, b, c, d = map(math.radians, (a, b, c, d))
    p, q = ((math.cos(x) * math.cos(y), math.cos(x) * math.sin(y), math.sin(x)) for x, y in ((a, b), (c, d)))
    cross = (p[1] * q[2] - p[2] * q[1], p[2] * q[0] - p[0] * q[2], p[0] * q[1] - p[1] * q[0])
    return 6371.0 * math.atan2(math.hypot(*cross), sum(x * y for x, y in zip(p, q)))


def test_nearest_region_equals_brute_force(spark):
    pick = random.Random(3)
    cells = [(i, pick.uniform(-90, 90), pick.uniform(-180, 180), f"r{i}", f"s{i}") for i in range(40)]
    cells += [(50, 0.0, 180.0, "edge", None), (60, 0.0, 180.0, "copy", None), (70, None, 1.0, "nowhere", None)]
    points = [(pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(300)] + [(0.0, 180.0), (0.0, -180.0)]
    grid = spark.createDataFrame(cells, "cell_id long, latitude double, longitude double, region string, sub_region string")
    found = nearest_region(spark.createDataFrame(points, "latitude double, longitude double"), grid, 1500.0).collect()
    for row in found:
        km, region = min((kilometres(row.latitude, row.longitude, lat, lon), region)
                         for _, lat, lon, region, _ in cells[:41])
        assert row.distance_km == pytest.approx(km, abs=1e-6) and row.region == (region if km <= 1500 else None)
    assert nearest_region(spark.createDataFrame(points[:1], "latitude double, longitude double"), grid.limit(0),
                          9.0).first().region is None


def test_a_merge_reads_only_the_partitions_that_it_touches(spark, tmp_path):
    path = str(tmp_path / "merged")
    month = {"month": F.concat(F.lit("m"), F.floor(F.col("key") / 10))}
    rows = spark.range(100).select(F.col("id").alias("key"), F.lit(1).alias("version"))
    merge_latest(spark, path, rows, ["key"], ["version"], partition_by=month)
    merged = merge_latest(spark, path, rows.where("key = 42").withColumn("version", F.lit(2)), ["key"], ["version"],
                          partition_by=month)
    assert merged.count() == 100 and merged.where("version = 2").count() == 1
    touched = spark.range(2000).select(F.concat(F.lit("m"), "id").alias("month"))
    pruned = spark.read.parquet(path).where(in_partitions(touched.where("month in ('m3', 'm2000')")))
    assert len(pruned.inputFiles()) == 10 and pruned.count() == 10
    assert "(month" in pruned._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1]
    assert spark.read.parquet(path).where(in_partitions(touched)).count() == 100
