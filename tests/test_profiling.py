import pytest

from shelfcast.plans import profiling as p
from tests.oracle import assert_same

CASES = [
    (p.profile_tables_table, p.PROFILE_TABLES_SQL),
    (p.missing_values_table, p.MISSING_VALUES_SQL),
    (p.describe_quantity_price_table, p.DESCRIBE_QUANTITY_PRICE_SQL),
    (p.column_cardinality_table, p.COLUMN_CARDINALITY_SQL),
    (p.quantity_histogram_table, p.QUANTITY_HISTOGRAM_SQL),
    (p.box_stats_by_channel_table, p.BOX_STATS_BY_CHANNEL_SQL),
    (p.correlation_matrix_table, p.CORRELATION_MATRIX_SQL),
    (p.item_total_iqr_table, p.ITEM_TOTAL_IQR_SQL),
    (p.value_ranges_table, p.VALUE_RANGES_SQL),
    (p.trim_quantity_outliers_table, p.TRIM_QUANTITY_OUTLIERS_SQL),
    (p.top_items_table, p.TOP_ITEMS_SQL),
    (p.top_categories_table, p.TOP_CATEGORIES_SQL),
    (p.first_series_table, p.FIRST_SERIES_SQL),
    (p.sample_first_rows_table, p.SAMPLE_FIRST_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)
