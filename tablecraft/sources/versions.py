"""Tables kept in parts, of which a new version becomes valid all at once.

A table is a folder with ``data``, where each write has a folder of its own, and ``versions``,
where one small file per version says which write holds each part. Readers only see parts that
the newest version names, so a job that stops at any point changes nothing for them, and what
it wrote is never read. Any number of jobs may read a table while one writes to it.

Nothing is deleted here. :func:`unused_parts` lists what no recent version names, to be
removed once no reader needs it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Version:
    """What a table consists of: the folder under ``data`` for each part, named like its path."""

    number: int = 0
    parts: Mapping[str, str] = field(default_factory=dict)
    batches: Mapping[str, int] = field(default_factory=dict)  # the last one taken from each stream

    def under(self, start: str) -> dict[str, str]:
        return {part: folder for part, folder in self.parts.items() if part.startswith(start)}


def _files(spark: SparkSession, path: str):
    """The file system of ``path``, and its path class."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return new_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), new_path


def _names(spark: SparkSession, path: str) -> list[str]:
    files, new_path = _files(spark, path)
    return [s.getPath().getName() for s in files.listStatus(new_path(path))] if files.exists(new_path(path)) else []


def _numbers(spark: SparkSession, table: str) -> list[int]:
    return sorted(int(n[:-5]) for n in _names(spark, f"{table}/versions") if n.endswith(".json") and n[0] != ".")


def _read_version(spark: SparkSession, table: str, number: int) -> Version:
    files, new_path = _files(spark, table)
    stream = files.open(new_path(f"{table}/versions/{number:09d}.json"))
    try:
        return Version(number, **json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def current(spark: SparkSession, table: str) -> Version:
    """The newest version of a table; one without parts if there is none yet."""
    numbers = _numbers(spark, table)
    return _read_version(spark, table, numbers[-1]) if numbers else Version()


def write_parts(rows: DataFrame, table: str, by: Sequence[str] = (), under: str = "") -> dict[str, str]:
    """Write rows as new parts, one for each value of the columns ``by``, which isn't published yet.

    Each part is written by one task. ``under`` starts the names of all parts, in the form
    ``name=value``; it is the whole name if ``by`` is empty.
    """
    spark = rows.sparkSession
    folder = f"write={uuid.uuid4().hex}"
    path = "/".join(filter(None, [table, "data", folder, under]))
    if not by:
        rows.write.parquet(path)
        return {under: folder}
    rows.repartition(*by).write.partitionBy(*by).parquet(path)
    parts = [under]
    for _ in by:
        parts = [
            "/".join(filter(None, [part, name]))
            for part in parts
            for name in _names(spark, f"{table}/data/{folder}/{part}".rstrip("/"))
            if "=" in name
        ]
    return dict.fromkeys(parts, folder)


def read_parts(spark: SparkSession, table: str, parts: Mapping[str, str], schema: StructType | str) -> DataFrame:
    """Rows of the given parts (as a version names them), which may include columns that name parts."""
    none = spark.createDataFrame([], schema)
    if not parts:
        return none
    paths = [f"{table}/data/{folder}/{part}" for part, folder in parts.items()]
    rows = spark.read.schema(none.schema).option("basePath", f"{table}/data").parquet(*paths)
    return rows.select(*none.columns)


def publish(
    spark: SparkSession, table: str, before: Version, parts: Mapping[str, str], batches: Mapping[str, int] | None = None
) -> Version:
    """Make ``parts`` the whole table, as the version after ``before``.

    The version's file gets its name once it is complete. Raises RuntimeError if another job
    has published that version.
    """
    version = Version(before.number + 1, dict(parts), {**before.batches, **(batches or {})})
    files, new_path = _files(spark, table)
    hidden = new_path(f"{table}/versions/.{uuid.uuid4().hex}")
    out = files.create(hidden, False)
    out.write(bytearray(json.dumps({"parts": version.parts, "batches": version.batches}).encode()))
    out.close()
    named = new_path(f"{table}/versions/{version.number:09d}.json")
    if files.exists(named) or not files.rename(hidden, named):
        raise RuntimeError(f"another job has written version {version.number} of {table}")
    return version


def unused_parts(spark: SparkSession, table: str, versions: int = 10) -> list[str]:
    """Paths under a table that none of its last ``versions`` versions names.

    Parts that a running job has written but not published are among them.
    """
    numbers = _numbers(spark, table)[-versions:]
    used = {f"{folder}/{part}" for n in numbers for part, folder in _read_version(spark, table, n).parts.items()}

    def unused(path: str) -> Iterable[str]:
        if path in used:
            return
        if any(u.startswith(f"{path}/") for u in used):
            for name in filter(lambda n: "=" in n, _names(spark, f"{table}/data/{path}")):
                yield from unused(f"{path}/{name}")
        else:
            yield f"{table}/data/{path}"

    return [path for name in _names(spark, f"{table}/data") for path in unused(name)]
