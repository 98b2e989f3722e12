import pytest
from pyspark.sql import functions as F

from shelfcast.plans import ingest
from shelfcast.sources.checks import MissingColumnsError, check_required_columns
from tests.oracle import assert_same


def test_ingest_matches_duckdb(spark, data_dir):
    assert_same(ingest.ingest_channel_sales(spark, data_dir), data_dir, ingest.INGEST_CHANNEL_SALES_SQL)


def test_rerun_replaces_and_latest_run_is_complete(spark, data_dir):
    first = ingest.ingest_channel_sales(spark, data_dir).count()
    second = ingest.ingest_channel_sales(spark, data_dir).count()
    assert first == second
    assert ingest.latest_sales_table(spark).count() == second


def test_missing_columns_name_table_and_columns(spark, tmp_path):
    bad = spark.createDataFrame([(1, "a")], "row_idx long, item_id string")
    path = str(tmp_path / "store_sales.parquet")
    bad.write.parquet(path)
    with pytest.raises(MissingColumnsError) as err:
        ingest.read_source(spark, path, "store_sales")
    assert "store_sales" in str(err.value)
    assert err.value.missing == {"store_sales": ["date", "quantity", "store_id"]}


def test_required_column_report_and_raise(spark):
    tables = {
        "store_sales": spark.createDataFrame([], "date date, item_id string, quantity double, store_id string"),
        "online_sales": spark.createDataFrame([], "date date, item_id string, Quantity double"),
        "product_catalog": spark.createDataFrame([], "item_id string, dept_name string, class_name string"),
        "stores": spark.createDataFrame([], "store_id string, format string, city string, extra int"),
    }
    report = check_required_columns(spark, tables).where(~F.col("present")).collect()
    assert sorted((r.table_name, r.column_name) for r in report) == [
        ("online_sales", "quantity"), ("online_sales", "store_id")]
    with pytest.raises(MissingColumnsError) as err:
        check_required_columns(spark, tables, raise_on_missing=True)
    assert err.value.missing == {"online_sales": ["quantity", "store_id"]}


def test_csv_exports_keep_ids_and_match_columns_by_name(spark, tmp_path):
    # Made-up lines: ids that look like numbers, hold separators, quotes and line breaks, or are empty.
    ids = ["000000000012", "123456789e12", "a,b;c", 'say ""x""', "two\nlines", "cr\r\nlf", " padded ", "", "NaN", "null"]
    rows = "".join(f'{i},2025-01-0{i % 9 + 1},"{item}",07,{i}.5,,\n' for i, item in enumerate(ids))
    (tmp_path / "offline.csv").write_text(",date,item_id,store_id,quantity,price_base,sum_total\n" + rows + rows[:rows.index("\n") + 1], newline="")
    (tmp_path / "online.csv").write_text(",price_base,quantity,store_id,item_id,date,extra\n5,NaN,-1e3,,000,2025-02-28,?\n", newline="")
    (tmp_path / "grid.csv").write_text("row_id;item_id;store_id;date\n2;007;1;1.4.2025\n1;a,b;2;30.04.2025\n", newline="")
    sales, grid = ingest.import_exports(spark, {"store_sales": str(tmp_path / "offline.csv"), "online_sales": str(tmp_path / "online.csv")},
                                        str(tmp_path / "grid.csv"))
    found = {(r.channel, r.row_idx): (str(r.date), r.item_id, r.store_id, r.quantity, r.price_base, r.sum_total) for r in sales.collect()}
    assert found == {("offline", i): (f"2025-01-0{i % 9 + 1}", item.replace('""', '"'), "07", i + 0.5, None, None) for i, item in enumerate(ids)} | {
        ("online", 5): ("2025-02-28", "000", "", -1000.0, None, None)}
    assert sales.count() == len(ids) + 1
    assert sorted((r.row_id, r.item_id, str(r.date)) for r in grid.collect()) == [(1, "a,b", "2025-04-30"), (2, "007", "2025-04-01")]


def test_csv_exports_without_required_columns(spark, tmp_path):
    (tmp_path / "offline.csv").write_text(",date,store_id\n1,2025-01-01,7\n")
    with pytest.raises(MissingColumnsError) as err:
        ingest.import_exports(spark, {"store_sales": str(tmp_path / "offline.csv")}, "unread")
    assert err.value.missing == {"store_sales": ["item_id", "quantity"]}
