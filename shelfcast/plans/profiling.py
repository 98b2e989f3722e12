"""Data profiles: table shapes, nulls, distributions, correlations, rankings and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import profile as prof
from shelfcast.operators.cleaning import trim_percentiles
from shelfcast.operators.enrich import enrich_stores, fill_unknown
from shelfcast.operators.ranking import first_series, sample_first_rows, top_categories, top_items
from shelfcast.plans.common import FIRST_CATALOG_SQL, LINES_SQL, OFFLINE_LINES_SQL, catalog_first, lines
from shelfcast.schemas import CHANNELS, PROFILED_TABLES, TABLES
from shelfcast.sources.checks import REQUIRED_COLUMNS, check_required_columns
from shelfcast.sources.tables import read_table

LINE_FIELDS = ["date", "item_id", "store_id", "quantity", "price_base", "sum_total"]


def _profiled(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name, drop_index=(name != "forecast_grid"))


def profile_tables_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, type and non-null count of every column of the nine input tables."""
    parts = [prof.profile_table(_profiled(spark, data_dir, name), name) for name in PROFILED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _profile_sql(only_missing: bool) -> str:
    selects = []
    for name in PROFILED_TABLES:
        for field in TABLES[name].fields:
            if field.name == "row_idx":
                continue
            c = field.name
            if only_missing:
                selects.append(
                    f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
                    f"(count(*) - count({c}))::BIGINT AS nulls, "
                    f"100.0 * (count(*) - count({c})) / count(*) AS null_pct FROM {name} "
                    f"HAVING count(*) - count({c}) > 0")
            else:
                selects.append(
                    f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
                    f"'{field.dataType.simpleString()}' AS data_type, count(*)::BIGINT AS rows, "
                    f"count({c})::BIGINT AS non_null FROM {name}")
    return "\nUNION ALL\n".join(selects)


PROFILE_TABLES_SQL = _profile_sql(only_missing=False)


def missing_values_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per column, for columns that have nulls."""
    return prof.missing_values(profile_tables_table(spark, data_dir))


MISSING_VALUES_SQL = _profile_sql(only_missing=True)


def describe_quantity_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of quantity, price and revenue."""
    return prof.describe(lines(spark, data_dir, ["quantity", "price_base", "sum_total"]),
                         ["quantity", "price_base", "sum_total"])


DESCRIBE_QUANTITY_PRICE_SQL = f"WITH {LINES_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std, min({c}) AS min, quantile_cont({c}, 0.25) AS p25, "
    f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM lines"
    for c in ["quantity", "price_base", "sum_total"])


def column_cardinality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per grid column and the grid's row count."""
    return prof.column_cardinality(read_table(spark, data_dir, "forecast_grid"))


COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c})::BIGINT AS distinct, count(*)::BIGINT AS rows "
    f"FROM forecast_grid" for c in ["row_id", "item_id", "store_id", "date"])


def quantity_histogram_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line quantity in 50 equal-width bins from minimum to maximum."""
    return prof.histogram(spark, lines(spark, data_dir, ["quantity"]), "quantity", 50)


QUANTITY_HISTOGRAM_SQL = f"""WITH {LINES_SQL},
s AS (SELECT min(quantity) AS m, max(quantity) AS mx FROM lines),
b AS (SELECT CASE WHEN mx > m THEN least(floor((quantity - m) / ((mx - m) / 50)), 49) ELSE 0 END::INT AS bin
      FROM lines, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
r AS (SELECT range::INT AS bin FROM range(50), s WHERE range < CASE WHEN mx > m THEN 50 ELSE 1 END)
SELECT r.bin, m + r.bin * ((mx - m) / 50) AS lo,
       CASE WHEN mx > m THEN m + (r.bin + 1) * ((mx - m) / 50) ELSE mx END AS hi,
       coalesce(c.n, 0)::BIGINT AS count
FROM r CROSS JOIN s LEFT JOIN c USING (bin)"""


def box_stats_by_channel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier count of line quantity per channel."""
    return prof.box_stats(lines(spark, data_dir, ["quantity"]), "quantity", "channel")


BOX_STATS_BY_CHANNEL_SQL = f"""WITH {LINES_SQL},
q AS (SELECT channel, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.5) AS median,
             quantile_cont(quantity, 0.75) AS q3 FROM lines GROUP BY channel),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.channel, q1, median, q3,
       min(CASE WHEN quantity >= lo THEN quantity END) AS lower_whisker,
       max(CASE WHEN quantity <= hi THEN quantity END) AS upper_whisker,
       count(*) FILTER (WHERE quantity < lo OR quantity > hi)::BIGINT AS outliers
FROM lines JOIN f USING (channel) GROUP BY f.channel, q1, median, q3"""


def correlation_matrix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of quantity, price, revenue and calendar parts, on all
    lines and after trimming quantity outliers."""
    return prof.correlation_matrix(lines(spark, data_dir, ["date", "quantity", "price_base", "sum_total"]))


def _correlation_sql() -> str:
    cols = prof.CORRELATION_VARIABLES
    exprs = {"quantity": "quantity", "price_base": "price_base", "sum_total": "sum_total",
             "year": "year(date)::DOUBLE", "month": "month(date)::DOUBLE",
             "day": "day(date)::DOUBLE", "day_of_week": "(isodow(date) - 1)::DOUBLE"}
    selects = []
    for trimmed in (False, True):
        src = "v" if not trimmed else "v WHERE kept"
        for a in cols:
            for b in cols:
                selects.append(
                    f"SELECT {str(trimmed).upper()} AS trimmed, '{a}' AS col_a, '{b}' AS col_b, "
                    f"CASE WHEN stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 "
                    f"AND stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 "
                    f"THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END AS corr FROM {src}")
    body = ", ".join(f"{e} AS {c}" for c, e in exprs.items())
    return (f"WITH {LINES_SQL},\nb AS (SELECT quantile_cont(quantity, 0.01) AS lo, "
            f"quantile_cont(quantity, 0.99) AS hi FROM lines),\n"
            f"v AS (SELECT {body}, quantity BETWEEN lo AND hi AS kept FROM lines, b)\n"
            + "\nUNION ALL\n".join(selects))


CORRELATION_MATRIX_SQL = _correlation_sql()


def item_total_iqr_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and IQR of per-item total offline quantity."""
    return prof.item_total_iqr(lines(spark, data_dir, ["item_id", "quantity"], offline_only=True))


ITEM_TOTAL_IQR_SQL = f"""WITH {OFFLINE_LINES_SQL},
t AS (SELECT item_id, sum(quantity) AS total FROM lines GROUP BY item_id)
SELECT count(*)::BIGINT AS items, quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.75) AS q3,
       quantile_cont(total, 0.75) - quantile_cont(total, 0.25) AS iqr FROM t"""


def value_ranges_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and the range of sale dates and quantities."""
    return prof.value_range(lines(spark, data_dir, ["date", "quantity"]))


VALUE_RANGES_SQL = f"""WITH {LINES_SQL}
SELECT count(*)::BIGINT AS rows, min(date) AS min_date, max(date) AS max_date,
       min(quantity) AS min_quantity, max(quantity) AS max_quantity FROM lines"""


def trim_quantity_outliers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose quantity lies within the global 1st to 99th percentiles."""
    return trim_percentiles(lines(spark, data_dir, LINE_FIELDS)).select(
        "channel", "row_idx", *LINE_FIELDS)


TRIM_QUANTITY_OUTLIERS_SQL = f"""WITH {LINES_SQL},
b AS (SELECT quantile_cont(quantity, 0.01) AS lo, quantile_cont(quantity, 0.99) AS hi FROM lines)
SELECT channel, row_idx, date, item_id, store_id, quantity, price_base, sum_total
FROM lines, b WHERE quantity BETWEEN lo AND hi"""


def approx_trim_percentiles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier trim with sketch-based cut points (rank error 1/10,000) for large inputs."""
    return trim_percentiles(lines(spark, data_dir, LINE_FIELDS), approx=True).select(
        "channel", "row_idx", *LINE_FIELDS)


def check_required_columns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of every column the forecasting jobs need in each input table."""
    tables = {name: read_table(spark, data_dir, name) for name in REQUIRED_COLUMNS}
    return check_required_columns(spark, tables)


def top_items_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item ranked by total offline quantity, ties by item id."""
    return top_items(lines(spark, data_dir, ["item_id", "quantity"], offline_only=True))


TOP_ITEMS_SQL = f"""WITH {OFFLINE_LINES_SQL},
t AS (SELECT item_id, sum(quantity::DECIMAL(18, 6))::DOUBLE AS quantity FROM lines GROUP BY item_id)
SELECT row_number() OVER (ORDER BY quantity DESC, item_id)::INT AS rank, item_id, quantity FROM t"""


def top_categories_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five values by mean line quantity for channel, department, class, format, city."""
    partial = (lines(spark, data_dir, ["item_id", "store_id", "quantity"])
               .groupBy("channel", "item_id", "store_id")
               .agg(F.sum("quantity").alias("q"), F.count(F.lit(1)).alias("n")))
    cat = fill_unknown(catalog_first(spark, data_dir), ["dept_name", "class_name"])
    enriched = enrich_stores(partial.join(cat, "item_id", "left"), read_table(spark, data_dir, "stores"))
    return top_categories(enriched, ["channel", "dept_name", "class_name", "format", "city"])


TOP_CATEGORIES_SQL = f"""WITH {LINES_SQL}, {FIRST_CATALOG_SQL},
e AS (SELECT l.channel, l.quantity,
             CASE WHEN cat.item_id IS NOT NULL THEN coalesce(cat.dept_name, 'Unknown') END AS dept_name,
             CASE WHEN cat.item_id IS NOT NULL THEN coalesce(cat.class_name, 'Unknown') END AS class_name,
             s.format, s.city
      FROM lines l LEFT JOIN cat USING (item_id) LEFT JOIN stores s USING (store_id)),
g AS (SELECT 'channel' AS dimension, channel AS value, avg(quantity) AS m FROM e GROUP BY 2
      UNION ALL SELECT 'dept_name', dept_name, avg(quantity) FROM e WHERE dept_name IS NOT NULL GROUP BY 2
      UNION ALL SELECT 'class_name', class_name, avg(quantity) FROM e WHERE class_name IS NOT NULL GROUP BY 2
      UNION ALL SELECT 'format', format, avg(quantity) FROM e WHERE format IS NOT NULL GROUP BY 2
      UNION ALL SELECT 'city', city, avg(quantity) FROM e WHERE city IS NOT NULL GROUP BY 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY m DESC, value) AS rank FROM g)
SELECT dimension, rank::INT AS rank, value, m AS mean_quantity FROM r WHERE rank <= 5"""


def first_series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 3,000 distinct grid series in order of appearance."""
    return first_series(read_table(spark, data_dir, "forecast_grid"), 3000)


FIRST_SERIES_SQL = """WITH f AS (SELECT store_id, item_id, min(row_id) AS first_row_id
                   FROM forecast_grid GROUP BY store_id, item_id)
SELECT row_number() OVER (ORDER BY first_row_id)::INT AS rank, store_id, item_id, first_row_id
FROM f ORDER BY first_row_id LIMIT 3000"""


def sample_first_rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 10,000 lines of each source in index order."""
    return sample_first_rows(lines(spark, data_dir, LINE_FIELDS), CHANNELS.values(), 10_000).select(
        "channel", "row_idx", *LINE_FIELDS)


SAMPLE_FIRST_ROWS_SQL = f"""WITH {LINES_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY row_idx) AS rn FROM lines)
SELECT channel, row_idx, date, item_id, store_id, quantity, price_base, sum_total FROM r WHERE rn <= 10000"""
