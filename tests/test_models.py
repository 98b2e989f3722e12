"""Model jobs: structure on the real tables, accuracy on the planted signal."""

import os

import pytest
from shelfcast.plans import enriched, seasonal
from shelfcast.plans.baselines import forecast_mean_baseline
from tests.planted import write_planted_tables


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    info = write_planted_tables(spark, str(tmp_path_factory.mktemp("planted") / "data"))
    info["actuals"] = info["actuals"].toPandas()
    return info


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def rmse(frame, col, actual="actual"):
    return float((((frame[col] - frame[actual]) ** 2).mean()) ** 0.5)


def test_enriched_tree_has_at_most_two_values(spark, small_dir):
    fc = enriched.enriched_tree_forecast(spark, small_dir).toPandas()
    assert fc["quantity"].nunique() <= 2 and fc["quantity"].notna().all()


def test_seasonal_beats_series_mean_on_planted_signal(spark, planted_dir):
    fc = seasonal.forecast_seasonal_series(spark, planted_dir["folder"]).toPandas()
    base = forecast_mean_baseline(spark, planted_dir["folder"]).toPandas()
    joined = (fc.merge(planted_dir["actuals"], on="row_id")
              .merge(base.rename(columns={"quantity": "mean_level"}), on="row_id"))
    assert joined["fitted"].all()
    assert rmse(joined, "quantity") < rmse(joined, "mean_level")


def test_routing_thresholds_and_fallback(spark, planted_dir):
    out = seasonal.forecast_routed(spark, planted_dir["folder"]).toPandas()
    grid = spark.read.parquet(planted_dir["folder"] + "/forecast_grid.parquet").toPandas()
    routed = out.merge(grid, on="row_id")
    by_series = routed.groupby(["item_id", "store_id"])["method"].agg(lambda m: set(m))
    assert all(len(m) == 1 for m in by_series)
    method = {k: next(iter(v)) for k, v in by_series.items()}
    assert method[(f"{0xdef000000000 + 29:012x}", "1")] == "month_profile"
    assert method[(f"{0xdef000000000 + 30:012x}", "2")] == "seasonal"
    assert method[(f"{0xdef000000001:012x}", "3")] == "fallback"
    assert method[("0000000000ff", "1")] == "month_profile"
    new = routed[routed["item_id"] == "0000000000ff"]
    assert new["quantity"].isna().all()
    seasonal_rows = routed[routed["method"] == "seasonal"]
    assert seasonal_rows["quantity"].notna().all() and (seasonal_rows["quantity"] >= 0).all()
    assert len(out) == len(grid)
