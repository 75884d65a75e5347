"""Running SQL kept in a file, with named date parameters bound by Spark.

Parameters are bound as typed literals through ``spark.sql(text, args=...)`` (``:name``
markers), never pasted into the text, so a value cannot change the query's shape.
"""

from __future__ import annotations

import datetime as _dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def read_query_text(path: str | Path) -> str:
    text = Path(path).read_text(encoding="utf-8").strip()
    return text[:-1] if text.endswith(";") else text


def run_stored_query(spark: SparkSession, path: str | Path, params: dict[str, object] | None = None) -> DataFrame:
    """Run the SQL in ``path`` with ``params`` bound to its ``:name`` markers."""
    args = dict(params or {})
    for key, value in args.items():
        if not isinstance(value, (str, int, float, bool, _dt.date, _dt.datetime)) and value is not None:
            raise TypeError(f"parameter {key!r} has unsupported type {type(value).__name__}")
    return spark.sql(read_query_text(path), args=args)
