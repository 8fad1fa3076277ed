"""Reading source extracts stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.schemas import SOURCE_TABLES, TableSpec


def conform_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    return df.select([F.col(c).cast(t).alias(c) for c, t in spec.columns])


def read_source(spark: SparkSession, folder: str, table: str | TableSpec) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with the declared schema.

    Only declared columns are selected, so Parquet column pruning and
    predicate pushdown apply to everything downstream.
    """
    spec = SOURCE_TABLES[table] if isinstance(table, str) else table
    return conform_columns(spark.read.parquet(f"{folder.rstrip('/')}/{spec.name}.parquet"), spec)


class SourceFolder:
    """The six ledger extracts and four loan tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return read_source(self.spark, self.folder, name)
        raise AttributeError(name)
