"""Cleaning operators: missing markers, filling values from peers, and removing duplicates.

A parcel, school or group of copies may hold a large share of all rows. None of these
operators sends such a group's rows to one task: grouping is done with map-side partial
aggregation (one row per key per task leaves each task), and full rows only meet a
one-row-per-key table in a join whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tablecraft.functions.numbers import nan_to_null as nan_to_null_col
from tablecraft.operators.ranking import row_number_within
from tablecraft.operators.relational import join_null_safe
from tablecraft.session import checkpoint_dir


def nan_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in every floating column (or in ``cols``); others pass through."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    targets = [c for c in (cols or df.columns) if c in floating]
    return df.withColumns({c: nan_to_null_col(c).cast(dict(df.dtypes)[c]) for c in targets})


def peer_values(df: DataFrame, key: str, col: str, donor: str = "donor") -> DataFrame:
    """One row per non-NULL ``key``: the smallest non-NULL ``col`` among its rows."""
    return (
        df.filter(F.col(key).isNotNull() & F.col(col).isNotNull())
        .groupBy(key)
        .agg(F.min(col).alias(donor))
    )


def fill_from_peers(df: DataFrame, key: str, col: str) -> DataFrame:
    """Fill a NULL ``col`` with the smallest non-NULL value among rows of the same ``key``.

    Row count and existing values are unchanged; a NULL key matches nothing, and a key
    whose values are all NULL stays NULL. Only the rows that need a value are joined to
    the per-key donor table; the others pass through without a shuffle. Running it on its
    own output changes nothing.
    """
    donors = peer_values(df, key, col, "__donor")
    missing = df.filter(F.col(col).isNull())
    filled = (
        missing.join(donors, on=key, how="left")
        .withColumn(col, F.coalesce(F.col(col), F.col("__donor")))
        .select(*df.columns)
    )
    return df.filter(F.col(col).isNotNull()).unionByName(filled)


def peer_candidates(df: DataFrame, key: str, id_col: str, col: str) -> DataFrame:
    """For each row lacking ``col``: how many other rows of its key could supply one.

    n_peers counts other rows with the same non-NULL key (with or without a value),
    n_peers_with_address those with a value, n_distinct_addresses their distinct values,
    and filled_address is the smallest value. A NULL key gives zeros and NULL.
    """
    stats = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("__rows"),
            F.count(col).alias("n_peers_with_address"),
            F.count_distinct(col).alias("n_distinct_addresses"),
            F.min(col).alias("filled_address"),
        )
    )
    missing = df.filter(F.col(col).isNull()).select(id_col, key)
    joined = missing.join(stats, on=key, how="left")
    return joined.select(
        id_col,
        key,
        F.coalesce(F.col("__rows") - 1, F.lit(0)).cast("bigint").alias("n_peers"),
        F.coalesce("n_peers_with_address", F.lit(0)).cast("bigint").alias("n_peers_with_address"),
        F.coalesce("n_distinct_addresses", F.lit(0)).cast("bigint").alias("n_distinct_addresses"),
        "filled_address",
    )


def keep_lowest_per_group(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Keep, of each group of rows equal in ``keys`` (NULLs equal), only the lowest ``id_col``.

    One grouped ``min`` over a struct led by the id picks the whole surviving row. Each
    task first keeps one row per key of its own input (partial aggregation), so a huge
    group of copies leaves every task as a single row, and the rows are shuffled once.
    """
    rest = [c for c in df.columns if c not in keys and c != id_col]
    best = df.groupBy(*keys).agg(F.min(F.struct(F.col(id_col), *[F.col(c) for c in rest])).alias("__best"))
    return best.select(*[F.col(k) if k in keys else F.col(f"__best.{k}").alias(k) for k in df.columns])


def number_duplicates(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Rows of groups equal in ``keys`` that hold more than one row, numbered by ``id_col``.

    Adds ``row_num`` (1 for the lowest id) and ``kept_<id_col>``, the group's lowest id.
    Group sizes come from partial aggregation; only rows of repeated groups, narrowed to
    the keys and the id, are numbered, with a range-partitioned numbering that splits a
    large group across tasks.
    """
    checkpoint_dir(df.sparkSession)
    narrow = df.select(*keys, id_col).checkpoint(eager=True)  # read twice, so computed once
    sizes = (
        narrow.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__n"), F.min(id_col).alias(f"kept_{id_col}"))
        .filter(F.col("__n") > 1)
        .drop("__n")
    )
    repeated = join_null_safe(narrow, sizes, keys, "inner")
    return row_number_within(repeated, keys, id_col, "row_num")
