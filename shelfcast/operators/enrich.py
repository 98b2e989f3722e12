"""Dimension joins: catalog and store attributes, semi-join pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.schemas import SERIES_KEY

def first_rows(dim: DataFrame, key: str, cols, order: str = "row_idx") -> DataFrame:
    """One dimension row per key: the one with the smallest ``order`` value, so a key
    listed twice never repeats the rows it is joined to."""
    picked = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    return (dim.groupBy(key).agg(picked.alias("_first"))
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in cols]))


def first_catalog_rows(catalog: DataFrame, cols=("dept_name", "class_name")) -> DataFrame:
    """One catalog row per item: the one with the smallest ``row_idx``."""
    return first_rows(catalog, "item_id", cols)


def fill_unknown(df: DataFrame, cols, value: str = "Unknown") -> DataFrame:
    """Replace null text in ``cols`` with ``value``."""
    return df.na.fill(value, subset=list(cols))


def enrich_catalog(df: DataFrame, first_catalog: DataFrame,
                   cols=("dept_name", "class_name")) -> DataFrame:
    """Left join of product attributes; items absent from the catalog stay null."""
    return df.join(first_catalog.select("item_id", *cols), "item_id", "left")


def enrich_stores(df: DataFrame, stores: DataFrame, cols=("format", "city")) -> DataFrame:
    """Left join of store attributes; adaptive execution broadcasts the list while it is small."""
    dim = first_rows(stores, "store_id", cols) if "row_idx" in stores.columns \
        else stores.select("store_id", *cols)
    return df.join(dim, "store_id", "left")


def prune_dimension(dim: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Dimension rows whose key occurs in the facts; never repeated by the fact count."""
    return dim.join(facts.select(key).distinct(), key, "left_semi")


def restrict_to_series(df: DataFrame, series: DataFrame) -> DataFrame:
    """Rows of ``df`` whose (item, store) is in ``series``."""
    return df.join(series.select(*SERIES_KEY), SERIES_KEY, "left_semi")
