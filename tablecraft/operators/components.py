"""Groups of records that links connect, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.session import checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every node of ``links`` (a, b); connected nodes share a label.

    In each round every node joins whichever of itself and its neighbours comes first in an
    order drawn anew, and links inside the merged nodes vanish. The graph so shrinks by a
    constant factor a round, whatever its shape, and long chains need few rounds. The nodes' choices
    are written before they are joined, so a node with very many links can be split among tasks.
    Links may repeat and point either way; those with a null end are left out. The label is one
    of the group's nodes.
    """
    checkpoint_dir(links.sparkSession)
    pairs = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("apart"))
    open_links = pairs.where("apart").select("a", "b").distinct().checkpoint()
    rounds: list[DataFrame] = []
    while not open_links.isEmpty():
        place = lambda node: F.struct(F.xxhash64(node, F.lit(len(rounds))).alias("place"), F.col(node).alias("node"))
        both = open_links.unionByName(open_links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(place("b")).alias("first"))
        moves = first.select(F.col("a").alias("node"), F.least("first", place("a"))["node"].alias("label")).checkpoint()
        rounds.append(moves)
        for end in ("a", "b"):
            open_links = open_links.join(moves.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("label", end)
        open_links = open_links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        open_links = open_links.distinct().checkpoint()
    if not rounds:
        return open_links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = rounds.pop()
    while rounds:
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("later"))
        labels = rounds.pop().join(later, "label", "left").select("node", F.coalesce("later", "label").alias("label"))
    return labels
