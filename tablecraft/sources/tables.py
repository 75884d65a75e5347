"""Reading the input tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``. Reads are
plain ``spark.read.parquet`` calls, so Catalyst pushes filters and column pruning down to
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a table folder."""
    return spark.read.parquet(table_path(folder, name))


def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """All rows and columns of a catalog table, or of a Parquet dataset given by path."""
    if "/" in source or source.endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.table(source)


def register_tables(spark: SparkSession, folder: str, names: list[str] | tuple[str, ...]) -> None:
    """Expose tables of a folder as session views under their own names."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
