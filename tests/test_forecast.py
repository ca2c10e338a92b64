"""The stock forecast beats repeating the known day, and knows nothing of later days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from conftest import folder
from dwellwatch import jobs
from dwellwatch.operators.forecast import stock_forecast
from dwellwatch.sources.tables import Tables


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_error_against_repeating_the_known_day(spark, name):
    path = folder(name)
    known = Tables(spark, path).latest - dt.timedelta(days=14)
    stock = {(r["day"], r["point"]): r["on_hand"] for r in jobs.point_timeline(spark, path).collect()}
    got = {(r["day"], r["point"]): r["on_hand"] for r in jobs.stock_forecast(spark, path).collect()}
    points = {p for (day, p), n in stock.items() if day <= known and n > 0}
    assert set(got) == {(known + dt.timedelta(days=i), p) for i in range(1, 15) for p in points}
    assert all(n >= 0 for n in got.values())
    error = sum(abs(n - stock[key]) for key, n in got.items())
    repeated = sum(abs(stock[known, p] - stock[day, p]) for day, p in got)
    print(name, error, repeated)
    assert error <= 0.9 * repeated


def test_later_days_change_nothing(spark):
    parcels = Tables(spark, folder("sf0.001")).parcels
    known = dt.date(2026, 3, 17)
    # What a parcel did after the known day is made up: all of them left the day after, or none came.
    cut = parcels.where(F.substring("inbound_at", 1, 10) <= "2026-03-17").withColumn(
        "snapshot_date", F.least("snapshot_date", F.lit(known + dt.timedelta(days=1))))
    assert diff(spark_rows(stock_forecast(parcels, known)), spark_rows(stock_forecast(cut, known))) == ""


def test_empty_table(spark):
    parcels = Tables(spark, folder("sf0.001")).parcels.where("false")
    assert stock_forecast(parcels, "2026-03-17").count() == 0
