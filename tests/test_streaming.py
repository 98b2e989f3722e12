"""Streams equal their batch counterparts, also across restarts and repeated deliveries."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators.demand import daily_demand
from shelfcast.plans import demand
from shelfcast.streaming import demand_upsert
from tests.oracle import rows_of


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _write_chunks(df, folder, order_col, chunks, repeat_fraction=0.05):
    """Write ``df`` as ``chunks`` files in ``order_col`` order; a few rows of each chunk
    are delivered again in the next one."""
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("_q", F.ntile(chunks).over(Window.orderBy(order_col)))
    for i in range(1, chunks + 1):
        part = ranked.where(F.col("_q") == i)
        if i > 1:
            again = ranked.where(F.col("_q") == i - 1).sample(fraction=repeat_fraction, seed=i)
            part = part.unionByName(again)
        out = os.path.join(folder, f"write{i}")
        part.drop("_q").coalesce(1).write.parquet(out)
        (data_file,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        os.rename(os.path.join(out, data_file), os.path.join(folder, f"chunk{i}.parquet"))


def test_daily_upsert_equals_batch_across_restart(spark, small_dir, tmp_path):
    staged, live = tmp_path / "staged", tmp_path / "live"
    for name in ("store_sales", "online_sales"):
        _write_chunks(spark.read.parquet(f"{small_dir}/{name}.parquet"), str(staged / name), "loaded_at", 3)
        os.makedirs(live / name)
    table, ckpt = str(tmp_path / "daily"), str(tmp_path / "ckpt")
    sources = {name: (str(live / name), None) for name in ("store_sales", "online_sales")}
    for step in (1, 2, 3):
        for name in ("store_sales", "online_sales"):
            os.rename(staged / name / f"chunk{step}.parquet", live / name / f"chunk{step}.parquet")
        demand_upsert.start_upsert(spark, sources, table, ckpt).awaitTermination()
    got = demand_upsert.current_table(spark, table).toPandas()
    want = demand.daily_demand_table(spark, small_dir).toPandas()
    cols = list(want.columns)
    assert rows_of(got, cols) == rows_of(want, cols)


def test_daily_upsert_keeps_lines_without_a_date(spark, small_dir, tmp_path):
    cols = ["row_idx", "date", "item_id", "store_id", "quantity", "price_base", "loaded_at"]
    lines = spark.read.parquet(f"{small_dir}/store_sales.parquet").select(*cols).orderBy("row_idx").limit(40)
    # Made up for the test: every fourth line has lost its date.
    lines = lines.withColumn("date", F.when(F.col("row_idx") % 4 != 0, F.col("date"))).withColumn("channel", F.lit("offline"))
    assert not lines.where("date IS NULL").isEmpty()
    write = demand_upsert.merge_batch(str(tmp_path / "daily"))
    for batch_id in (0, 1):
        write(lines.where(F.col("row_idx") % 8 < 4 if batch_id else F.col("row_idx") % 8 >= 4), batch_id)
    got = demand_upsert.current_table(spark, str(tmp_path / "daily")).toPandas()
    want = daily_demand(lines).toPandas()
    cols = ["date", "store_id", "item_id", "quantity", "price_base"]
    assert want["date"].isna().any()
    assert rows_of(got, cols) == rows_of(want, cols)


def test_a_late_line_rewrites_only_its_own_day(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/store_sales.parquet").withColumn("channel", F.lit("offline"))
    first, second = [row.date for row in lines.select("date").distinct().orderBy("date").limit(2).collect()]
    write = demand_upsert.merge_batch(str(tmp_path / "daily"))

    def files():
        return {day: sorted(os.listdir(tmp_path / "daily" / f"date={day}")) for day in (first, second)}

    write(lines.where(F.col("date") <= F.lit(second)), 0)
    before = files()
    write(lines.where(F.col("date") == F.lit(second)).limit(1).withColumn("row_idx", F.lit(-1).cast("long")), 1)
    after = files()
    assert after[first] == before[first] and after[second] != before[second]


def test_waiting_files_are_merged_in_one_batch(spark, small_dir, tmp_path):
    source = str(tmp_path / "store_sales")
    _write_chunks(spark.read.parquet(f"{small_dir}/store_sales.parquet"), source, "item_id", 3)
    query = demand_upsert.start_upsert(spark, {"store_sales": (source, None)}, str(tmp_path / "daily"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert [p["numInputRows"] > 0 for p in query.recentProgress].count(True) == 1
