"""A one-split regression tree on daily demand with product, store and calendar features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_features
from shelfcast.operators.demand import daily_demand
from shelfcast.operators.enrich import enrich_catalog, enrich_stores
from shelfcast.operators.models import LABEL, score
from shelfcast.operators.one_split import fit_one_split
from shelfcast.operators.splits import train_val_test_split
from shelfcast.plans.common import catalog_first, lines, parsed_grid
from shelfcast.schemas import DAY_KEY
from shelfcast.sources.tables import read_table

ENRICHED_FEATURES = ["store_id", "item_id", "year", "month", "day", "day_of_week", "dept_name",
                     "class_name", "format", "city"]
TEXT_ATTRIBUTES = ["dept_name", "class_name", "format", "city"]


def _enriched(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    """Attach product and store attributes and calendar parts, all as category text;
    missing text is ``unknown``."""
    out = enrich_stores(enrich_catalog(df, catalog_first(spark, data_dir)),
                        read_table(spark, data_dir, "stores"))
    out = calendar_features(out, with_day=True).na.fill("unknown", subset=TEXT_ATTRIBUTES)
    return out.withColumns({c: F.col(c).cast("string") for c in ENRICHED_FEATURES})


def enriched_tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-1 tree fit on the training part of a 60/20/20 split (seed 1); every grid row
    gets one of its two leaf values."""
    daily = daily_demand(lines(spark, data_dir, ["date", "item_id", "store_id", "quantity", "price_base"]),
                         "mean")
    rows = train_val_test_split(daily, DAY_KEY, (0.6, 0.2, 0.2), seed=1)
    train = _enriched(spark, data_dir, rows.where(F.col("split") == "train")).withColumnRenamed("quantity", LABEL)
    model = fit_one_split(train, ENRICHED_FEATURES, LABEL)
    grid = _enriched(spark, data_dir, parsed_grid(spark, data_dir, with_calendar=False))
    return score(model, grid)
