"""Seven made-up sales lines with answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shelfcast.operators.demand import daily_demand
from shelfcast.plans.baselines import forecast_level, forecast_month_profile_rows

LINES = [
    ("offline", 1, "2023-11-30", "A", "1", 100.0, 9.0),
    ("offline", 2, "2023-12-01", "A", "1", 2.0, 10.0),
    ("offline", 3, "2023-12-01", "A", "1", 4.0, 12.0),
    ("offline", 4, "2024-09-26", "A", "1", 12.0, 20.0),
    ("offline", 5, "2024-01-15", "B", "1", -1.0, 5.0),
    ("offline", 6, "2024-02-29", "B", "2", 0.5, None),
    ("online", 1, "2023-12-01", "A", "1", 10.0, 17.0),
]


@pytest.fixture(scope="module")
def lines(spark):
    df = spark.createDataFrame(LINES, "channel string, row_idx long, date string, item_id string, "
                                      "store_id string, quantity double, price_base double")
    return df.withColumn("date", F.to_date("date"))


@pytest.fixture(scope="module")
def grid(spark):
    rows = [(0, "A", "1", "2024-10-05"), (1, "B", "1", "2024-10-05"), (2, "B", "2", "2024-10-05"),
            (3, "C", "1", "2024-10-05"), (4, "A", "1", "2024-09-05")]
    return spark.createDataFrame(rows, "row_id long, item_id string, store_id string, date string") \
        .withColumn("date", F.to_date("date"))


def test_daily_demand(lines):
    median = {(r.date, r.item_id, r.store_id): r for r in daily_demand(lines).collect()}
    mean = {(r.date, r.item_id, r.store_id): r for r in daily_demand(lines, "mean").collect()}
    assert len(median) == len(mean) == 5
    key = (dt.date(2023, 12, 1), "A", "1")
    assert median[key].quantity == 16 and median[key].price_base == 12 and mean[key].price_base == 13


@pytest.mark.parametrize("stat,both,offline", [("mean", 7.0, 6.0), ("median", 7.0, 4.0)])
def test_window_baselines(lines, grid, stat, both, offline):
    def run(df):
        return {r.row_id: r.quantity for r in
                forecast_level(df, grid, "2023-12-01", "2024-09-30", stat).collect()}
    got = run(lines)
    assert got[0] == both and got[1] == -1.0 and got[2] == 0.5 and got[3] == 0.0
    assert run(lines.where(F.col("channel") == "offline"))[0] == offline


def test_month_profile(lines, grid):
    got = {r.row_id: r.quantity for r in forecast_month_profile_rows(lines, grid).collect()}
    assert got[4] == 12.0
    assert got[0] == pytest.approx(39.111111, abs=1e-6)
    assert got[1] == 0.0
    assert got[3] is None
