"""Loading from an operational database over JDBC.

The query runs as a subquery in ``dbtable`` so that a numeric column can split the read
into parallel ranges (Spark does not allow ``query`` together with ``partitionColumn``).
Credentials come from the caller's options; none are stored here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcPartitioning:
    """Split a read into ``num_partitions`` ranges of ``column`` between the bounds."""

    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int


def jdbc_query(
    spark: SparkSession,
    options: dict[str, str],
    sql: str,
    partitioning: JdbcPartitioning | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The result of ``sql`` on the database named by ``options`` (url, user, driver...)."""
    reader = spark.read.format("jdbc").options(**options).option("dbtable", f"({sql}) extract").option(
        "fetchsize", str(fetch_size)
    )
    if partitioning is not None:
        reader = (
            reader.option("partitionColumn", partitioning.column)
            .option("lowerBound", str(partitioning.lower_bound))
            .option("upperBound", str(partitioning.upper_bound))
            .option("numPartitions", str(partitioning.num_partitions))
        )
    return reader.load()
