import datetime as dt

import pytest

from shelfcast.plans import quality as q
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [(q.sales_quality_by_month, q.SALES_QUALITY_BY_MONTH_SQL),
                                     (q.train_grid_drift, q.TRAIN_GRID_DRIFT_SQL)], ids=["quality", "drift"])
def test_matches_duckdb_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_a_line_can_fail_several_checks_and_copies_count_once(spark):
    day = dt.date(2024, 5, 3)
    late, soon = dt.datetime(2024, 5, 5, 0, 0), dt.datetime(2024, 5, 4, 23, 59)
    sales = spark.createDataFrame(
        [("offline", 1, day, "a", "1", 2.0, 3.0, 6.01, soon)] * 3
        + [("offline", 2, day, "b", "9", -1.0, None, 5.0, late), ("offline", 3, day, "a", "1", 2.0, 3.0, 6.5, soon)],
        "channel string, row_idx long, date date, item_id string, store_id string, quantity double, price_base double, "
        "sum_total double, loaded_at timestamp")
    catalog = spark.createDataFrame([("a",), ("a",)], "item_id string")
    stores = spark.createDataFrame([("1",)], "store_id string")
    rows = q.quality_by_month(sales, catalog, stores).collect()
    assert {r.lines for r in rows} == {3} and {r.month for r in rows} == {dt.date(2024, 5, 1)}
    assert {r.check_name: r.failed for r in rows} == {
        "repeated": 2, "missing_price": 1, "missing_total": 0, "total_mismatch": 1, "not_positive": 1, "late": 1,
        "unknown_item": 1, "unlisted_store": 1}


def test_drift_is_0_for_equal_and_1_for_disjoint_distributions(spark):
    def counts(*rows):
        return spark.createDataFrame(rows, "feature string, value string, n long")
    history = counts(("same", "x", 1), ("same", None, 2), ("apart", "x", 3), ("part", "x", 1), ("part", "y", 2))
    grid = counts(("same", "x", 2), ("same", None, 4), ("apart", None, 6), ("part", "x", 4), ("part", "z", 2))
    got = {r.feature: r for r in q.distribution_drift(history, grid).collect()}
    assert (got["same"].distance, got["same"].unseen_share) == (0, 0)
    assert (got["apart"].distance, got["apart"].unseen_share) == (1, 1)
    assert got["part"].distance == pytest.approx(2 / 3) and got["part"].unseen_share == pytest.approx(1 / 3)
    assert (got["part"].history_values, got["part"].grid_values) == (2, 2)
