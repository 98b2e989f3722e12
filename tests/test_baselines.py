import pytest

from shelfcast.plans import baselines as b
from shelfcast.plans import ensemble
from tests.oracle import assert_same

CASES = [
    (b.forecast_mean_baseline, b.FORECAST_MEAN_BASELINE_SQL),
    (b.forecast_mean_offline, b.FORECAST_MEAN_OFFLINE_SQL),
    (b.forecast_median_baseline, b.FORECAST_MEDIAN_BASELINE_SQL),
    (b.series_levels, b.SERIES_LEVELS_SQL),
    (b.forecast_month_profile, b.FORECAST_MONTH_PROFILE_SQL),
    (b.finalize_forecast, b.FINALIZE_FORECAST_SQL),
    (b.audit_forecast_table, b.AUDIT_FORECAST_SQL),
    (b.reconcile_forecast_ids, b.RECONCILE_FORECAST_IDS_SQL),
    (b.verify_written_forecast, b.VERIFY_WRITTEN_FORECAST_SQL),
    (b.parse_forecast_grid, b.PARSE_FORECAST_GRID_SQL),
    (b.compare_baselines, b.COMPARE_BASELINES_SQL),
    (b.rolling_backtest_baselines, b.ROLLING_BACKTEST_BASELINES_SQL),
    (ensemble.weighted_ensemble_forecast, ensemble.WEIGHTED_ENSEMBLE_FORECAST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_finalized_forecast_is_written_in_id_order(spark, data_root):
    import os
    out = b.finalize_forecast(spark, os.path.join(data_root, "sf0.001")).toPandas()
    assert out["row_id"].is_monotonic_increasing
    assert out["quantity"].notna().all()


def test_ensemble_weights_follow_accuracy():
    assert ensemble.accuracy_weights({"a": 1.0, "b": 2.0, "c": 2.0}) == pytest.approx({"a": 2 / 3, "b": 1 / 6, "c": 1 / 6})
    assert ensemble.accuracy_weights({"a": 0.0, "b": 0.0, "c": 2.0}) == {"a": 0.5, "b": 0.5, "c": 0.0}
    assert ensemble.accuracy_weights({"a": None, "b": None}) == {"a": 0.5, "b": 0.5}
