"""Required-column checks, run before a job touches the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The columns each forecasting job reads from its inputs.
REQUIRED_COLUMNS = {
    "store_sales": ["date", "item_id", "quantity", "store_id"],
    "online_sales": ["date", "item_id", "quantity", "store_id"],
    "product_catalog": ["item_id", "dept_name", "class_name"],
    "stores": ["store_id", "format", "city"],
}


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns; names the table and every absent column."""

    def __init__(self, missing: dict[str, list[str]]):
        self.missing = missing
        text = "; ".join(f"{table} lacks {', '.join(cols)}" for table, cols in missing.items())
        super().__init__(f"missing required columns: {text}")


def missing_columns(tables: dict[str, DataFrame], required: dict[str, list[str]]) -> dict[str, list[str]]:
    """Absent required columns per table (exact, case-sensitive names)."""
    out = {}
    for name, cols in required.items():
        present = set(tables[name].columns)
        absent = [c for c in cols if c not in present]
        if absent:
            out[name] = absent
    return out


def check_required_columns(spark: SparkSession, tables: dict[str, DataFrame],
                           required: dict[str, list[str]] | None = None,
                           raise_on_missing: bool = False) -> DataFrame:
    """One row per (table, required column) with ``present``; optionally raise instead.

    Only schemas are inspected, so no data is read.
    """
    required = required or REQUIRED_COLUMNS
    if raise_on_missing:
        missing = missing_columns(tables, required)
        if missing:
            raise MissingColumnsError(missing)
    rows = [(name, col, col in set(tables[name].columns))
            for name, cols in required.items() for col in cols]
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)
