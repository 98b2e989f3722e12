"""Tables that one run writes for itself, and deletes as soon as no later step reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import output_path


class Scratch:
    """Numbered tables below one new folder of the session's shared storage.

    Unlike cached blocks, they outlive the executors that wrote them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = output_path(spark, name)
        self.tables: list[DataFrame] = []

    def write(self, rows: DataFrame) -> DataFrame:
        """``rows`` as a table that later steps read again."""
        path = f"{self.folder}/{len(self.tables)}"
        rows.write.parquet(path)
        self.tables.append(self.spark.read.schema(rows.schema).parquet(path))
        return self.tables[-1]

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``write`` returned; nothing may read them afterwards."""
        path_of = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for table in tables:
            number = next(i for i, own in enumerate(self.tables) if own is table)
            path = path_of(f"{self.folder}/{number}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
