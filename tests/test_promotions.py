import pytest
from pyspark.sql import functions as F

from shelfcast.plans import promotions
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (promotions.promotion_uplift_table, promotions.PROMOTION_UPLIFT_SQL),
    (promotions.promotion_features, promotions.PROMOTION_FEATURES_SQL),
    (promotions.demand_with_promotions_backtest, promotions.DEMAND_WITH_PROMOTIONS_BACKTEST_SQL)])
def test_matches_duckdb(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_days_before_a_listed_day_belong_to_its_promotion(spark):
    # Made-up promotions: day 3 of one is listed on the 10th, day 2 of another on the 11th.
    rows = [(7, "2024-01-10", "1", "a", 10.0, 8.0, "x", 3), (3, "2024-01-11", "1", "a", 0.0, 5.0, None, 2), (1, "2024-01-11", "1", "a", 4.0, 1.0, "y", 2),
            (9, "2024-01-20", "1", "a", 4.0, 1.0, "z", 0)]
    table = spark.createDataFrame(rows, "row_idx long, date string, store_id string, item_id string, sale_price_before_promo double, "
                                        "sale_price_time_promo double, promo_type_code string, number_disc_day int").withColumn("date", F.to_date("date"))
    found = {str(r.date)[-2:]: (r.promo_day, r.promo_type, r.discount_depth) for r in promotions.promotion_days(table).collect()}
    assert found == {"08": (1, "x", pytest.approx(0.2)), "09": (2, "x", pytest.approx(0.2)), "10": (3, "x", pytest.approx(0.2)), "11": (2, "y", 0.75)}


def test_uplift_on_hand_made_rows(spark):
    # Made-up daily rows: one series sells 10 on its promotion day and 4 on other days.
    daily = spark.createDataFrame(
        [("2024-01-01", "1", "a", 4.0), ("2024-01-02", "1", "a", 10.0), ("2024-01-03", "1", "a", 4.0),
         ("2024-01-01", "2", "b", 3.0)], "date string, store_id string, item_id string, quantity double"
    ).withColumn("date", F.to_date("date"))
    promos = spark.createDataFrame([(i, "2024-01-02", "1", "a", 2.0, 1.0, None, 1) for i in range(2)],
                                   "row_idx long, date string, store_id string, item_id string, sale_price_before_promo double, "
                                   "sale_price_time_promo double, promo_type_code string, number_disc_day int") \
        .withColumn("date", F.to_date("date"))
    got = {(r.item_id, r.store_id): r for r in promotions.promotion_uplift(daily, promos).collect()}
    a = got[("a", "1")]
    assert (a.promo_days, a.regular_days, a.promo_mean, a.regular_mean) == (1, 2, 10.0, 4.0)
    assert abs(a.uplift - 1.5) < 1e-12
    b = got[("b", "2")]
    assert b.promo_days == 0 and b.promo_mean is None and b.uplift is None
