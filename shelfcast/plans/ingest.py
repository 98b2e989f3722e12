"""Ingestion of the two raw sales sources into one typed, de-duplicated sales table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.lines import dedupe_lines, tag_channel, union_sales
from shelfcast.operators.ranking import preview
from shelfcast.schemas import CHANNELS, SALES
from shelfcast.session import completed_runs, output_path, write_marker
from shelfcast.sources.checks import MissingColumnsError, check_required_columns
from shelfcast.sources.tables import conform, read_csv_table, read_grid_csv, table_path

log = logging.getLogger(__name__)

REQUIRED = ["date", "item_id", "quantity", "store_id"]
OUTPUT_COLUMNS = ["channel", "row_idx", "date", "item_id", "store_id", "quantity", "price_base",
                  "sum_total", "loaded_at"]


def read_source(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw source with the declared schema; fail naming the table and its absent
    required columns."""
    raw = spark.read.format(fmt).option("header", True).load(path)
    absent = [c for c in REQUIRED if c not in raw.columns]
    if absent:
        raise MissingColumnsError({name: absent})
    return conform(raw, SALES)


def unify(sources: dict[str, DataFrame]) -> DataFrame:
    """Channel-tagged lines, each (channel, row_idx) once, other values unchanged."""
    tagged = [tag_channel(df, CHANNELS[name]) for name, df in sources.items()]
    return dedupe_lines(union_sales(*tagged)).select(*OUTPUT_COLUMNS)


def write_sales_table(spark: SparkSession, lines: DataFrame, base: str) -> str:
    """Write a complete table to a new run folder and mark it committed; a run that stops
    midway leaves no marker, and readers only take marked runs."""
    run = output_path(spark, "tables", base)
    lines.write.partitionBy("channel").parquet(f"{run}/data")
    write_marker(spark, run)
    return run


def latest_sales_table(spark: SparkSession, base: str = "sales_lines") -> DataFrame | None:
    runs = completed_runs(spark, output_path(spark, "tables", base, fresh=False))
    return spark.read.parquet(f"{runs[-1]}/data") if runs else None


def ingest_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both sales sources, check them, tag channels, de-duplicate and write the
    unified table; returns the table as written."""
    sources = {name: read_source(spark, table_path(data_dir, name), name) for name in CHANNELS}
    run = write_sales_table(spark, unify(sources), "sales_lines")
    log.info("wrote sales lines to %s", run)
    return spark.read.parquet(f"{run}/data").select(*OUTPUT_COLUMNS)


def import_exports(spark: SparkSession, sales: dict[str, str], grid: str) -> tuple[DataFrame, DataFrame]:
    """Load CSV exports of sales and of the grid to forecast into typed tables.

    ``sales`` maps the sources' names to paths.  Required columns are checked before any row is
    read.  Lines keep their channel, and a line delivered twice counts once.  Both tables are
    written below the session's shared folder and returned as written; their first rows are
    logged.
    """
    files = {name: read_csv_table(spark, path, SALES) for name, path in sales.items()}
    check_required_columns(spark, files, {name: REQUIRED for name in files}, raise_on_missing=True)
    columns = [c for c in OUTPUT_COLUMNS if c != "loaded_at"]
    lines = union_sales(*[tag_channel(df, CHANNELS[name]) for name, df in files.items()])
    lines = lines.withColumns({c: F.lit(None).cast("double") for c in columns if c not in lines.columns})
    run = write_sales_table(spark, lines.select(*columns).distinct(), "imported_sales")
    loaded = spark.read.schema(lines.select(*columns).schema).parquet(f"{run}/data").select(*columns)
    grid_path = output_path(spark, "tables", "imported_grid")
    read_grid_csv(spark, grid).write.parquet(grid_path)
    loaded_grid = spark.read.parquet(grid_path)
    for name, df, index in (("sales", loaded, ["row_idx", "channel"]), ("grid", loaded_grid, ["row_id"])):
        for row in preview(df, index).collect():
            log.info("%s: %s", name, row)
    return loaded, loaded_grid


INGEST_CHANNEL_SALES_SQL = """SELECT DISTINCT 'offline' AS channel, row_idx, date, item_id, store_id, quantity,
       price_base, sum_total, loaded_at FROM store_sales
UNION ALL
SELECT DISTINCT 'online', row_idx, date, item_id, store_id, quantity, price_base, sum_total, loaded_at
FROM online_sales"""
