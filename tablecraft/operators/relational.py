"""Relational building blocks: projections, filters, counts, totals and running sums.

These compose with ``DataFrame.transform``. Where an operation is a single Spark call the
function only names it; where scale needs care (running sums over a hot key, totals rows)
the docstring says how the plan avoids putting one key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def select_rename(df: DataFrame, cols: Sequence[str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """Pick and order columns, then rename some. Renaming an absent column does nothing."""
    return df.select(*cols).withColumnsRenamed(dict(renames or {}))


def filter_null(df: DataFrame, col: str, is_null: bool = True) -> DataFrame:
    """Rows where ``col`` is NULL (or, with ``is_null=False``, is not NULL)."""
    c = F.col(col)
    return df.filter(c.isNull() if is_null else c.isNotNull())


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose ``col`` matches a LIKE pattern, ignoring letter case."""
    return df.filter(F.col(col).ilike(pattern))



def insert_constant(df: DataFrame, name: str, value: object, dtype: DataType | str, after: str) -> DataFrame:
    """Insert a typed constant (or typed NULL) column right after column ``after``."""
    if after not in df.columns:
        raise ValueError(f"no column {after!r} to insert after")
    cols: list[Column] = []
    for existing in df.columns:
        cols.append(F.col(existing))
        if existing == after:
            cols.append(F.lit(value).cast(dtype).alias(name))
    return df.select(*cols)



def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns; an unknown name is an error (Spark's own ``drop`` ignores it)."""
    cols = list(cols)
    known = {c.lower() for c in df.columns}
    missing = [c for c in cols if c.lower() not in known]
    if missing:
        raise ValueError(f"cannot drop unknown columns: {missing}")
    return df.drop(*cols)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL; the result keeps the left key columns."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])




def value_counts(df: DataFrame, col: str, count_name: str = "n") -> DataFrame:
    """Distinct values with the number of non-NULL occurrences; the NULL group counts 0."""
    return df.groupBy(col).agg(F.count(col).alias(count_name))


def column_totals(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row of column sums in the columns' own types; an empty or all-NULL column gives 0."""
    types = dict(df.dtypes)
    return df.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(types[c]).alias(c) for c in cols])


def append_totals_row(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows followed by one totals row that has every other column NULL.

    The union keeps the input partitions first and the single totals partition last, so
    an ordered write or collect ends with the totals row without a global sort.
    """
    totals = column_totals(df, cols)
    return df.unionByName(totals, allowMissingColumns=True)


def running_sum(
    df: DataFrame,
    value: Column,
    partition: Sequence[str],
    order: Sequence[str],
    name: str,
    dtype: str | None = None,
    null_safe: bool = True,
    steps: DataFrame | None = None,
) -> DataFrame:
    """Cumulative sum per ``partition`` in ``order``; rows tied on the order share the total.

    Rows are first summed per (partition, order) value with map-side partial aggregation,
    the window then runs over those steps only, and the totals are joined back. A key
    holding a large share of the rows therefore never has to be sorted in one task: its
    window sees one row per distinct order value. The result is NULL until the first
    non-NULL value.

    ``steps`` gives these sums (the keys and ``__step``) if they are cheaper to come by than
    from ``df``, which is then evaluated once.

    With ``null_safe`` NULL keys group together; pass ``False`` when the keys are never
    NULL, so the join back is a plain equi-join that can reuse an existing partitioning.
    """
    keys = [*partition, *order]
    if steps is None:
        steps = df.groupBy(*keys).agg(F.sum(value).alias("__step"))
    window = Window.partitionBy(*partition).orderBy(*order)
    total = F.sum("__step").over(window)
    cumulative = steps.select(*keys, (total.cast(dtype) if dtype else total).alias(name))
    if null_safe:
        return join_null_safe(df, cumulative, keys, "left")
    return df.join(cumulative, keys, "left").select(*df.columns, name)


def sort_ascending(df: DataFrame, keys: Sequence[str | int]) -> DataFrame:
    """Sort by names or 1-based positions, NULLs first."""
    cols = [df.columns[k - 1] if isinstance(k, int) else k for k in keys]
    return df.orderBy(*[F.asc_nulls_first(c) for c in cols])


def sort_descending(df: DataFrame, metric: str) -> DataFrame:
    """Sort by a metric, largest first, NULLs last; ties are left in any order."""
    return df.orderBy(F.desc_nulls_last(metric))
