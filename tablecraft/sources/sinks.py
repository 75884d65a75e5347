"""Writing results: typed tables, appends, session snapshots, stored views and CSV exports.

Every write is one distributed Spark write. Rows never pass through the driver, and a job
that fails before its commit leaves the target as it was, because Spark's file commit
protocol only publishes task output when the whole job commits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecraft.session import checkpoint_dir


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema``, in its order, cast to its types (matched by name)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, target: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a Parquet dataset at a path, or a catalog table by name."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if _is_path(target):
        writer.save(target)
    else:
        writer.saveAsTable(target)


def write_buckets(df: DataFrame, table: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Write a new catalog table in ``buckets`` by ``keys``, one sorted file each, and return it.

    Tables with as many buckets by the same keys are joined on them, and grouped by them,
    without another shuffle.
    """
    writer = df.repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def read_back(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target) if _is_path(target) else spark.table(target)


def table_exists(spark: SparkSession, target: str) -> bool:
    if not _is_path(target):
        return spark.catalog.tableExists(target)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(target)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def ensure_table(spark: SparkSession, target: str, schema: StructType) -> None:
    """Create an empty typed table unless it already exists."""
    if table_exists(spark, target):
        return
    empty = spark.createDataFrame([], schema)
    if _is_path(target):
        empty.write.mode("ignore").parquet(target)
    else:
        spark.catalog.createTable(target, source="parquet", schema=schema)


def append_rows(df: DataFrame, target: str, schema: StructType) -> None:
    """Append rows converted to the target's types. There is no key: a rerun adds them again."""
    spark = df.sparkSession
    ensure_table(spark, target, schema)
    out = conform(df, schema)
    if _is_path(target):
        out.write.mode("append").parquet(target)
    else:
        out.write.mode("append").insertInto(target)


def stage_snapshot(df: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
    """Materialize ``df`` into the checkpoint folder and publish it as a session view.

    With ``schema``, columns are matched by position and cast to its names and types, as
    when filling a declared staging table. The snapshot is reliable (written to shared
    storage, not executor memory), later reads do not recompute the input, and an earlier
    snapshot of the same name is replaced.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if schema is not None:
        if len(schema.fields) != len(df.columns):
            raise ValueError(f"{len(df.columns)} columns cannot fill a {len(schema.fields)}-column table")
        df = df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])
    snap = df.checkpoint(eager=True)
    spark.catalog.dropTempView(name)
    snap.createOrReplaceTempView(name)
    return spark.table(name)


def replace_view(spark: SparkSession, name: str, select_sql: str) -> DataFrame:
    """Define a stored view from ``select_sql``, replacing an earlier one, and return its rows.

    The view is evaluated on each read, so later changes to its tables show through. A name
    without a database means the current one, since a session view of the same name would
    otherwise be dropped and read in its place.
    """
    stored = name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
    spark.sql(f"DROP VIEW IF EXISTS {stored}")
    spark.sql(f"CREATE VIEW {stored} AS {select_sql}")
    return spark.table(stored)


def write_csv_dataset(df: DataFrame, path: str, headers: list[str]) -> None:
    """Write one CSV dataset with a header row of exact labels and untrimmed values.

    Values with separators, quotes or line breaks are quoted, and quotes in them doubled.
    """
    (
        df.toDF(*headers)
        .write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


def read_csv_dataset(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
