"""Sources and sinks: CSV and JSON round trips, layer writes, merges, landing, fetch."""

from __future__ import annotations

import datetime as dt
import os
import time
import urllib.error
import urllib.request

import pytest
from pyspark.sql import functions as F

from aeolus.operators.merge import latest_by_key, merge_latest
from aeolus.sources.layers import LayerStore, read_layer
from aeolus.sources.transport import HttpTransport, Response

CSV_SCHEMA = "area string, note string, value double, day date"


def test_layer_replace_twice_keeps_one_copy(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    df = spark.range(10)
    store.replace("t", df)
    back, observed = store.replace("t", df)
    assert observed["rows"] == 10 and back.count() == 10


REVISIONS = "place string, day int, landed int, file string, v double"


def test_latest_by_key_is_order_independent_and_idempotent(spark, tmp_path):
    a = spark.createDataFrame([("p", 1, 1, "f1", 1.0), ("p", 2, 1, "f1", 2.0)], REVISIONS)
    b = spark.createDataFrame([("p", 1, 5, "f2", 9.0), ("p", 1, 5, "f2", None),
                               ("q", 1, 1, "f1", 3.0)], REVISIONS)
    order = ["landed", "file", "v"]
    one = str(tmp_path / "one")
    two = str(tmp_path / "two")
    merge_latest(spark, one, a, ["place", "day"], order)
    merge_latest(spark, one, b, ["place", "day"], order)
    merge_latest(spark, two, b, ["place", "day"], order)
    merge_latest(spark, two, a, ["place", "day"], order)
    again = merge_latest(spark, two, a, ["place", "day"], order)
    first = sorted(read_layer(spark, one).collect())
    assert first == sorted(again.collect())
    assert {(r.place, r.day): r.v for r in first} == {("p", 1): 9.0, ("p", 2): 2.0, ("q", 1): 3.0}
    direct = latest_by_key(a.unionByName(b), ["place", "day"], order)
    assert sorted(direct.collect()) == first


class FakeTransport:
    """Answers from a fixed table of made-up responses, for the test."""

    def __init__(self, answers):
        self.answers = answers

    def get(self, url):
        status, body = self.answers[url]
        return Response(status, body, None if status == 200 else "failed", 1.0)


def test_failed_calls_wait_side_by_side(monkeypatch):
    calls = []

    def urlopen(url, timeout):
        # made-up failures for the test: every third service is down, the others answer 404
        calls.append((url, time.monotonic()))
        if int(url) % 3 == 0:
            raise urllib.error.URLError("down")
        raise urllib.error.HTTPError(url, 404, "missing", None, None)

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    transport = HttpTransport(retries=2, backoff_s=0.2)
    start = time.monotonic()
    answers = list(transport.get_each(map(str, range(60))))
    assert time.monotonic() - start < 2.0
    assert sorted((i, a.status) for i, a in answers) == [(i, 404 if i % 3 else None) for i in range(60)]
    for url in map(str, range(60)):
        times = [at for called, at in calls if called == url]
        assert len(times) == (1 if int(url) % 3 else 3)
        assert all(b - a >= 0.2 * n for n, (a, b) in enumerate(zip(times, times[1:]), 1))
    assert transport.get("1").status == 404 and transport.get("3").error == "<urlopen error down>"


RESPONSES = "response_id bigint, location_id bigint, requested_at timestamp, status int, body string"


def test_partitioned_merge_rewrites_only_touched_months(spark, tmp_path):
    rows = "place string, day date, landed int, v double"
    d = dt.date
    first = spark.createDataFrame([("p", d(2020, 1, 5), 1, 1.0), ("p", d(2020, 2, 5), 1, 2.0)], rows)
    later = spark.createDataFrame([("p", d(2020, 2, 5), 2, 3.0), ("q", d(2020, 2, 6), 1, 4.0)],
                                  rows)
    month = {"month": F.date_format("day", "yyyy-MM")}
    path = str(tmp_path / "m")
    merge_latest(spark, path, first, ["place", "day"], ["landed", "v"], partition_by=month)
    january = sorted(os.listdir(tmp_path / "m" / "month=2020-01"))
    merged = merge_latest(spark, path, later, ["place", "day"], ["landed", "v"],
                          partition_by=month)
    assert sorted(os.listdir(tmp_path / "m" / "month=2020-01")) == january
    merged = merged.collect()
    assert {(r.place, r.day): r.v for r in merged} == {
        ("p", d(2020, 1, 5)): 1.0, ("p", d(2020, 2, 5)): 3.0, ("q", d(2020, 2, 6)): 4.0}
    again = merge_latest(spark, path, later, ["place", "day"], ["landed", "v"],
                         partition_by=month)
    assert sorted(again.collect()) == sorted(merged)


def test_bronze_mobility_skips_without_reports(spark, tmp_path):
    from aeolus.plans.mobility import bronze_mobility_ingest

    out = bronze_mobility_ingest(spark, str(tmp_path))
    assert out.count() == 0 and out.columns[-3:] == ["source", "file_type", "ingestion_time"]


def test_partitioned_merge_touches_many_partitions_and_takes_no_updates(spark, tmp_path):
    path = str(tmp_path / "m")
    part = {"part": F.col("key").cast("string")}
    old = spark.range(1000).selectExpr("id as key", "1 as version")
    merge_latest(spark, path, old.limit(0), ["key"], ["version"], partition_by=part)
    assert merge_latest(spark, path, old, ["key"], ["version"], partition_by=part).count() == 1000
    new = spark.range(500, 2500).selectExpr("id as key", "2 as version")
    merge_latest(spark, path, new, ["key"], ["version"], partition_by=part)
    again = merge_latest(spark, path, new.limit(0), ["key"], ["version"], partition_by=part)
    assert {r.version: r["count"] for r in again.groupBy("version").count().collect()} == {1: 500, 2: 2000}


def test_partitioned_replace_drops_partitions_without_rows(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    store.replace("t", spark.range(10).selectExpr("id", "id % 5 as part"), partition_by=["part"])
    back, _ = store.replace("t", spark.range(3).selectExpr("id", "id as part"), partition_by=["part"])
    assert sorted(r.id for r in back.collect()) == [0, 1, 2]
