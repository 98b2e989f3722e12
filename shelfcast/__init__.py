"""Retail demand forecasting on Spark.

Daily demand is built from till and online sales lines, profiled, enriched with product,
store and price features, and forecast per (item, store, day) with baselines, MLlib trees
and per-series seasonal fits.  Every operator is a ``DataFrame -> DataFrame`` function; the
jobs in :mod:`shelfcast.plans` and :mod:`shelfcast.streaming` take ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
