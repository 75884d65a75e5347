"""Row numbers within groups that stay balanced when one group is huge.

``Window.partitionBy(keys).orderBy(order)`` sorts each group inside one task. When a group
holds a large share of all rows that task holds it too. Here rows are instead range
partitioned on (keys, order), so a large group is cut into consecutive segments on
different tasks. Each row's number is its position within its segment plus the number
of rows of its group in earlier segments, which a small per-segment table supplies.

Segment ids and positions come from the task that holds a row, so they are fixed once
with a reliable checkpoint before they are used twice (for the per-segment table and
for the rows); otherwise two evaluations planned differently could disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.operators.relational import join_null_safe
from tablecraft.session import checkpoint_dir


def row_number_within(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    name: str = "row_num",
    num_partitions: int | None = None,
    dtype: str = "int",
) -> DataFrame:
    """Number rows 1, 2, ... within each group of equal ``keys`` (NULLs equal) by ``order``.

    ``order`` must be unique within a group so the numbering is deterministic. The rows
    are checkpointed once into the session's checkpoint folder (a job runs when this is
    called). Groups of more than 2^31 rows need ``dtype="bigint"``.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*keys, order]
    segments = (
        df.repartitionByRange(parts, *[F.asc_nulls_first(c) for c in sort_cols])
        .sortWithinPartitions(*[F.asc_nulls_first(c) for c in sort_cols])
        .withColumn("__seg", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per (group, segment): where the group starts in the segment and how many
    # of its rows lie in earlier segments. A group spans at most ``parts`` segments.
    seg_stats = segments.groupBy(*keys, "__seg").agg(
        F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__len")
    )
    before = Window.partitionBy(*keys).orderBy("__seg").rowsBetween(Window.unboundedPreceding, -1)
    seg_stats = seg_stats.withColumn("__offset", F.coalesce(F.sum("__len").over(before), F.lit(0)))
    numbered = join_null_safe(segments, seg_stats.drop("__len"), [*keys, "__seg"], "inner")
    return numbered.withColumn(
        name, (F.col("__offset") + F.col("__pos") - F.col("__first") + 1).cast(dtype)
    ).drop("__seg", "__pos", "__first", "__offset")
