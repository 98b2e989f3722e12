"""Reading the retail tables with declared schemas.

Parquet is the storage format; comma- or semicolon-separated exports are read as text and
cast by column name, because a CSV schema binds by position and the export's column order
is not guaranteed.  Both readers select columns by name, so a projection that needs two
columns only scans two (the parquet ``ReadSchema`` shows it).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.dates import parse_dotted_date, parse_iso_date
from shelfcast.schemas import SERIES_KEY, TABLES


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = False) -> DataFrame:
    """Select the schema's columns by name and cast them; absent columns are left out.

    Absent columns are reported by :func:`shelfcast.sources.checks.check_required_columns`
    rather than invented here.
    """
    present = set(df.columns)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in present]
    if keep_extra:
        declared = {f.name for f in schema.fields}
        cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None,
               drop_index: bool = False) -> DataFrame:
    """Read one table as typed columns.

    ``drop_index`` removes the leading ``row_idx`` export index, as the profiling jobs do.
    """
    schema = schema or TABLES[name]
    df = conform(spark.read.parquet(table_path(data_dir, name)), schema)
    if drop_index and "row_idx" in df.columns:
        df = df.drop("row_idx")
    return df


def read_csv_text(spark: SparkSession, path: str, sep: str = ",", line_end: str = "\n") -> DataFrame:
    """CSV exports with a header, every column as text under its header name.

    A column without a name is the export's line index, ``row_idx``.  Quoted fields may hold
    separators, doubled quotes and line breaks, so a file is read by one task: export large
    tables as a folder of many files.  An empty field is null, a quoted empty one is not.
    """
    df = (spark.read.option("header", True).option("sep", sep).option("lineSep", line_end)
          .option("multiLine", True).option("quote", '"').option("escape", '"')
          # No field holds this character, so only unquoted empty fields become null.
          .option("nullValue", "\x00").option("maxCharsPerColumn", -1).csv(path))
    return df.toDF(*["row_idx" if re.fullmatch(r"_c\d+", name) else name for name in df.columns])


def from_text(column: str, data_type: T.DataType) -> Column:
    """A text field as ``data_type``: empty fields and ``NaN`` are null, other malformed ones fail."""
    text = F.col(column)
    if isinstance(data_type, T.StringType):
        return F.coalesce(text, F.lit("")) if column in SERIES_KEY else text
    text = F.when(~text.isin("", "NaN"), text)
    return parse_iso_date(text) if isinstance(data_type, T.DateType) else text.cast(data_type)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """CSV exports with the columns of ``schema`` that they have, matched by name.

    Ids stay text as written, whatever they look like; a missing id is an empty text.
    """
    raw = read_csv_text(spark, path, sep)
    return raw.select(*[from_text(f.name, f.dataType).alias(f.name) for f in schema.fields if f.name in raw.columns])


def read_grid_csv(spark: SparkSession, path: str) -> DataFrame:
    """The semicolon-separated grid of rows to forecast, with real dates."""
    return read_csv_table(spark, path, TABLES["forecast_grid"], sep=";").withColumn("date", parse_dotted_date("date"))
