import pytest
from pyspark.sql import functions as F

from shelfcast.plans import prices as p
from tests.oracle import assert_same, duckdb_result

CASES = [
    (p.last_price_per_series_table, p.LAST_PRICE_PER_SERIES_SQL),
    (p.grid_last_price_table, p.GRID_LAST_PRICE_SQL),
    (p.median_price_levels_table, p.MEDIAN_PRICE_LEVELS_SQL),
    (p.impute_grid_price_table, p.IMPUTE_GRID_PRICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_approx_levels_within_rank_error(spark, data_dir):
    """Each approximate median is a group value whose rank is within 1 % of n/2 (+1)."""
    approx = p.approx_price_levels_table(spark, data_dir).toPandas()
    exact = p.median_price_levels_table(spark, data_dir).toPandas()
    assert len(approx) == len(exact)
    head, tail = p.MEDIAN_PRICE_LEVELS_SQL.split("SELECT 'item'")
    values = duckdb_result(data_dir, head + "SELECT 'item'" + tail.replace(
        "median(price_base)", "list(price_base ORDER BY price_base)"))
    key = ["level", "item_id", "dept_name", "class_name"]
    merged = approx.merge(values, on=key, how="outer", suffixes=("", "_vals"))
    assert merged["median_price"].notna().all()
    for row in merged.itertuples():
        vals = list(row.median_price_vals)
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == row.median_price]
        assert ranks, row
        assert min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1
