"""Cases where rounding, order of arrival or lenient parsing once changed a result."""

import datetime as dt

import numpy as np
import pytest

from shelfcast.operators.profile import correlation_matrix, describe, item_total_iqr
from shelfcast.operators.ranking import top_items
from shelfcast.schemas import SALES
from shelfcast.streaming.demand_upsert import current_table, start_upsert


def test_equal_totals_rank_by_item(spark):
    rows = [("b", 0.1), ("b", 0.2), ("a", 0.3)]
    ranked = top_items(spark.createDataFrame(rows, "item_id string, quantity double")).collect()
    assert [r.item_id for r in sorted(ranked, key=lambda r: r["rank"])] == ["a", "b"]


def test_streamed_lines_survive_any_order(spark, tmp_path):
    def line(i, day, loaded):
        return (i, day, "item", "1", 1.0, 2.0, 2.0, dt.datetime.combine(loaded, dt.time()))

    early, late = dt.date(2023, 3, 1), dt.date(2025, 1, 1)
    shop, web = str(tmp_path / "shop"), str(tmp_path / "web")
    for i, rows in enumerate([[line(1, early, early)], [line(2, early, late), line(1, early, early)]]):
        spark.createDataFrame(rows, SALES).coalesce(1).write.mode("append").parquet(shop)
    spark.createDataFrame([line(1, late, late)], SALES).coalesce(1).write.parquet(web)
    table = str(tmp_path / "daily")
    start_upsert(spark, {"store_sales": (shop, None), "online_sales": (web, None)}, table, str(tmp_path / "state")).awaitTermination()
    assert {(r.date, r.quantity) for r in current_table(spark, table).collect()} == {(early, 2.0), (late, 1.0)}


def test_constant_column_has_no_correlation(spark):
    rows = [(dt.date(2024, 1, d), 0.1, float(d), float(d)) for d in range(1, 20)]
    lines = spark.createDataFrame(rows, "date date, quantity double, price_base double, sum_total double")
    for r in correlation_matrix(lines).collect():
        assert r.corr is None or "quantity" not in (r.col_a, r.col_b)


def test_percentiles_over_many_ranges(spark):
    values = [float(i * i % 97) for i in range(500)] + [3.0] * 250
    rows = [(f"i{i}", v, None) for i, v in enumerate(values)] + [("none", None, None)]
    table = spark.createDataFrame(rows, "item_id string, quantity double, empty double")
    quartiles = np.percentile(values, [25, 50, 75])
    found = {r.column_name: r for r in describe(table, ["quantity", "empty"]).collect()}
    row = found["quantity"]
    assert row["count"] == 750 and (row.min, row.max) == (min(values), max(values))
    assert [row.mean, row["std"], row.p25, row.p50, row.p75] == pytest.approx([np.mean(values), np.std(values, ddof=1), *quartiles])
    assert found["empty"][1:] == (0, *[None] * 7)
    totals = item_total_iqr(table).first()
    assert totals["items"] == 751 and [totals.q1, totals.q3] == pytest.approx([quartiles[0], quartiles[2]])


def test_percentiles_of_no_rows(spark):
    table = spark.createDataFrame([], "item_id string, quantity double")
    assert describe(table, ["quantity"]).first()[1:] == (0, *[None] * 7)
    assert tuple(item_total_iqr(table).first()) == (0, None, None, None)
