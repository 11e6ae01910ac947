"""Edge cases of the series explode, silver cleaning, hourly reshaping and lookups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeolus.operators.lookup import assign_region
from aeolus.operators.reshape import (
    drop_missing_text,
    explode_daily,
    hourly_document,
    hourly_records,
    silver_mobility_rows,
    silver_weather_rows,
)
from aeolus.schemas import SILVER_WEATHER_COLUMNS, WEATHER_DOCUMENT

NULL6 = None


def doc(spark, daily, lat=37.9965, lon=23.7097):
    """One weather document, made up for the test, with the given ``daily`` series."""
    row = (lat, lon, 1.0, 7200, "Europe/Athens", "EET", 100.0, None, daily)
    return spark.createDataFrame([row], WEATHER_DOCUMENT).withColumn(
        "ingestion_time", F.lit("2024-01-01 00:00:00").cast("timestamp"))


def series(time=None, tmax=None, tmin=None, prec=None, snow=None, wind=None):
    return {"time": time, "temperature_2m_max": tmax, "temperature_2m_min": tmin,
            "precipitation_sum": prec, "snowfall_sum": snow, "wind_speed_10m_max": wind}


def test_zip_pads_to_the_longest_array(spark):
    d = doc(spark, series(["2020-01-01", "2020-01-02"], [1.0, 2.0, 3.0], [0.0], [0.0, 0.0],
                          [0.0, 0.0], [5.0, 5.0]))
    rows = silver_weather_rows(d).orderBy("temperature_max").collect()
    assert [r.temperature_max for r in rows] == [1.0, 2.0, 3.0]
    assert rows[2].date is None and rows[1].temperature_min is None
    assert rows[0].date == dt.date(2020, 1, 1)


def test_a_null_array_loses_the_document_unless_padded(spark):
    d = doc(spark, series(["2020-01-01"], [1.0], None, [0.0], [0.0], [1.0]))
    assert silver_weather_rows(d).count() == 0
    padded = silver_weather_rows(d, pad_missing=True).collect()
    assert len(padded) == 1 and padded[0].temperature_min is None


def test_empty_or_missing_series_gives_no_rows(spark):
    assert silver_weather_rows(doc(spark, series([], [], [], [], [], []))).count() == 0
    assert silver_weather_rows(doc(spark, None)).count() == 0
    assert silver_weather_rows(doc(spark, None), pad_missing=True).count() == 0


def test_invalid_date_text_becomes_null_without_error(spark):
    texts = ["x", "2021-02-30", "", "15/03/2021", "2021-3-5", "2021-03-05"]
    d = doc(spark, series(texts, [1.0] * 6, [0.0] * 6, [0.0] * 6, [0.0] * 6, [1.0] * 6))
    out = silver_weather_rows(d)
    assert out.columns == SILVER_WEATHER_COLUMNS and "source" not in out.columns
    dates = [r.date for r in out.collect()]
    assert dates.count(None) == 5 and dt.date(2021, 3, 5) in dates


def test_explode_position_column(spark):
    d = doc(spark, series(["2020-01-01", "2020-01-02"], [1.0, 2.0], [0.0, 0.0], [0.0, 0.0],
                          [0.0, 0.0], [1.0, 1.0]))
    out = explode_daily(d, position="pos").orderBy("pos").collect()
    assert [r.pos for r in out] == [0, 1]


def test_area_filter_drops_null_and_empty_only(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), (" Attica",), ("attica",)],
                               "sub_region_1 string")
    kept = sorted(r[0] for r in drop_missing_text(df, ["sub_region_1"]).collect())
    assert kept == [" ", "attica", " Attica"]


def test_silver_mobility_drops_four_columns(spark):
    cols = ("country_region_code string, country_region string, sub_region_1 string, "
            "sub_region_2 string, metro_area string, iso_3166_2_code string, "
            "census_fips_code string, place_id string")
    df = spark.createDataFrame([("GR", "Greece", "A", "B", None, None, None, "p")], cols)
    assert silver_mobility_rows(df).columns == ["country_region_code", "country_region",
                                                "sub_region_1", "place_id"]


HOURLY = ("doc_id bigint, latitude double, longitude double, timezone string, "
          "start_date string, end_date string, hourly struct<time: array<string>, "
          "temperature_2m: array<double>, relative_humidity_2m: array<double>, "
          "precipitation: array<double>, wind_speed_10m: array<double>>")


def test_hourly_follows_the_time_array(spark):
    # hourly documents made up for the test
    rows = [(1, 1.0, 2.0, "UTC", "2020-01-01", None,
             {"time": ["t0", "t1"], "temperature_2m": [1.0, 2.0, 3.0],
              "relative_humidity_2m": [50.0], "precipitation": None,
              "wind_speed_10m": [1.0, 1.0]}),
            (2, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, HOURLY)
    recs = hourly_records(docs).orderBy("doc_id", "pos").collect()
    assert [(r.time, r.temperature_2m, r.relative_humidity_2m, r.precipitation)
            for r in recs] == [("t0", 1.0, 50.0, None), ("t1", 2.0, None, None)]
    cleaned = {r.doc_id: r for r in hourly_document(docs, at="2024-01-01 00:00:00").collect()}
    assert cleaned[2].data == [] and cleaned[2].metadata.start_date == "unknown"
    assert cleaned[1].metadata.end_date == "unknown" and len(cleaned[1].data) == 2
    assert cleaned[1].metadata.city == "Athens"


GRID = [(101, "Crete", "Decentralized Administration of Crete", 35.3251, 25.2046),
        (202, "Aegean", "Decentralized Administration of the Aegean", 36.4499, 28.1984),
        (505, "Thessaly and Central Greece",
         "Decentralized Administration of Thessaly and Central Greece", 39.6134, 22.344)]


@pytest.fixture
def grid(spark):
    return spark.createDataFrame(GRID, "cell_id bigint, region string, sub_region string, "
                                       "latitude double, longitude double")


def test_lookup_rounds_half_away_and_keeps_rows(spark, grid):
    # returned coordinates made up for the test, around the grid cells
    pts = spark.createDataFrame(
        [(39.613354, 22.343967), (36.44985, 28.19835), (None, 25.2046), (35.3312, 25.1571),
         (35.3251, 25.2046), (35.3251, 25.2046)], "latitude double, longitude double")
    out = assign_region(pts, grid).collect()
    assert len(out) == 6
    got = [(r.region, r.sub_region) for r in out]
    assert got[0][0] == "Thessaly and Central Greece"
    assert got[1] == ("Aegean", "Decentralized Administration of the Aegean")
    assert got[2] == ("Unknown", None) and got[3] == ("Unknown", None)
    assert got[4][0] == got[5][0] == "Crete"


def test_lookup_with_a_duplicated_cell_keeps_row_count(spark, grid):
    twice = grid.unionByName(grid.withColumn("cell_id", F.col("cell_id") + 1000))
    pts = spark.createDataFrame([(35.3251, 25.2046)], "latitude double, longitude double")
    assert assign_region(pts, twice).count() == 1


class DocsOnly:
    """Stands in for a workload whose weather documents are given."""

    def __init__(self, docs):
        self.weather_docs = docs


def test_missing_units_object_is_its_own_group(spark, monkeypatch):
    from aeolus.plans import weather

    base = (1.0, 1.0, 1.0, 1, "GMT", "GMT", 1.0)
    docs = spark.createDataFrame([base + (None, None), base + ({"time": None}, None),
                                  base + ({"time": "iso8601"}, None)], WEATHER_DOCUMENT)
    monkeypatch.setattr(weather, "Workload", lambda spark, tables: DocsOnly(docs))
    rows = weather.units_drift_report(spark, "unused").collect()
    assert len(rows) == 3 and sum(r.doc_count for r in rows) == 3
    assert sum(1 for r in rows if r.time_unit is None) == 2
