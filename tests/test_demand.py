import pytest

from shelfcast.plans import demand
from tests.oracle import assert_same

CASES = [
    (demand.daily_demand_table, demand.DAILY_DEMAND_SQL),
    (demand.daily_demand_mean_price_table, demand.DAILY_DEMAND_MEAN_PRICE_SQL),
    (demand.series_stats_table, demand.SERIES_STATS_SQL),
    (demand.series_month_profile_table, demand.SERIES_MONTH_PROFILE_SQL),
    (demand.monthly_activity_growth_table, demand.MONTHLY_ACTIVITY_GROWTH_SQL),
    (demand.daily_offline_totals_table, demand.DAILY_OFFLINE_TOTALS_SQL),
    (demand.monthly_offline_totals_table, demand.MONTHLY_OFFLINE_TOTALS_SQL),
    (demand.distinct_series_table, demand.DISTINCT_SERIES_SQL),
    (demand.demand_rollup_table, demand.DEMAND_ROLLUP_SQL),
    (demand.seasonal_training_history_table, demand.SEASONAL_TRAINING_HISTORY_SQL),
    (demand.demand_lag_features_table, demand.DEMAND_LAG_FEATURES_SQL),
    (demand.date_continuity_check_table, demand.DATE_CONTINUITY_CHECK_SQL),
    (demand.enrich_daily_demand_table, demand.ENRICH_DAILY_DEMAND_SQL),
    (demand.prune_catalog_to_sold_table, demand.PRUNE_CATALOG_TO_SOLD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)
