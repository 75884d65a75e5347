"""Aggregates of a stream, kept as partial results that are merged level by level.

Each micro-batch is aggregated by itself and stored as a run of level 0. Once a level has ten
runs they are merged into one of the next level, so after a million batches a read opens at
most sixty runs, and every row is written anew once a level. Any aggregate whose partial
results can be merged will do: sums, counts, minima, lowest rows, sketches. The stream needs
no state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablecraft.sources.versions import current, publish, read_parts, write_parts

RUNS = 10  # of one level, which are then merged

Step = Callable[[DataFrame], DataFrame]


def add_run(partial: DataFrame, table: str, merge: Step, stream: str, batch: int) -> None:
    """Store a batch's partial results, merging full levels, unless the batch was taken before.

    The new run and all merges become valid at once.
    """
    spark = partial.sparkSession
    before = current(spark, table)
    if before.batches.get(stream, -1) >= batch:
        return
    run = f"run={before.number + 1}"
    parts = {**before.parts, **write_parts(partial, table, under=f"level=0/{run}")}
    level = 0
    while len(full := {p: f for p, f in parts.items() if p.startswith(f"level={level}/")}) >= RUNS:
        level += 1
        merged = merge(read_parts(spark, table, full, partial.schema))
        parts = {p: f for p, f in parts.items() if p not in full}
        parts |= write_parts(merged, table, under=f"level={level}/{run}")
    publish(spark, table, before, parts, {stream: batch})


def read_rollup(spark: SparkSession, table: str, schema: StructType, merge: Step) -> DataFrame:
    """The aggregates over all batches."""
    return merge(read_parts(spark, table, current(spark, table).parts, schema))


def fold_stream(rows: DataFrame, table: str, checkpoint: str, aggregate: Step, merge: Step) -> DataFrame:
    """Add what has arrived in the stream ``rows`` to the aggregates in ``table`` and return them.

    ``aggregate`` turns rows into partial results and ``merge`` several of these, with the same
    columns, into one.
    """
    spark = rows.sparkSession

    def take(batch: DataFrame, number: int) -> None:
        # The stream's id stays the same for as long as its checkpoint.
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        add_run(aggregate(batch), table, merge, stream, number)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_rollup(spark, table, aggregate(rows).schema, merge)
