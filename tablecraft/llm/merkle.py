"""Merkle trees over the rows of a table: what a dataset holds, in one digest.

Rows are hashed into leaves, each group's leaves into a subroot and the subroots into the
root. A row's proof, the digests beside its way up, shows that the root covers it without
any other row at hand.

Nodes are pivoted: conditional aggregates spread the nodes below a common parent into one
column per slot. Concatenated columns hash to the parent, and leaving out a node's own slot
gives its siblings. One pivot spans several levels, so a billion leaves take eight of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.staging import stage
from tablecraft.operators.ranking import row_number_within

SLOTS = 16  # most columns that one pivot spreads nodes into, unless the fanout is larger


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 (hexadecimal) of the values, each led by its length in bytes; nulls count as ``-``."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf's to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``proof``."""
    return F.aggregate(
        proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256)
    )


def _tree(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Trees over ``leaves`` (tree, place, digest and others), one for each value of ``tree``.

    Returns the leaves with their ``proof``, and the ``tree`` and ``digest`` of every top.
    """
    rows = row_number_within(leaves, ["tree"], "place", "number", dtype="bigint").drop("place")
    # A tree of n leaves is as high as n - 1 has digits in base ``fanout``.
    digits = F.length(F.conv((F.count("*") - 1).cast("string"), 10, fanout))
    heights = rows.groupBy("tree").agg(F.when(F.count("*") > 1, digits).otherwise(0).alias("height"))
    nodes = stage(rows.join(heights, "tree").withColumn("number", F.col("number") - 1), "merkle-leaves")
    highest = nodes.agg(F.max("height")).first()[0] or 0

    spanned = 1  # levels of one pivot
    while fanout ** (spanned + 1) <= SLOTS:
        spanned += 1
    width = fanout**spanned
    pivots = []
    for low in range(0, highest, spanned):
        slots = [F.max(F.when(F.col("number") % width == i, F.col("digest"))).alias(f"slot{i}") for i in range(width)]
        parent = F.floor(F.col("number") / width).cast("bigint").alias("parent")
        pivot = nodes.groupBy("tree", "height", parent).agg(*slots)
        pivot = pivot.select("tree", "height", "parent", F.array(*[f"slot{i}" for i in range(width)]).alias("level0"))
        for level in range(1, spanned + 1):
            below = F.col(f"level{level - 1}")
            above = []
            for first in range(0, fanout ** (spanned - level + 1), fanout):
                joined = F.sha2(F.array_join(F.slice(below, first + 1, fanout), ""), 256)
                node = F.when(F.col("height") >= low + level, joined).otherwise(below[first])
                above.append(F.when(below[first].isNotNull(), node))
            pivot = pivot.withColumn(f"level{level}", F.array(*above))
        pivot = stage(pivot, "merkle-nodes")
        pivots.append((low, nodes, pivot))
        nodes = pivot.select(
            "tree", "height", F.col("parent").alias("number"), F.col(f"level{spanned}")[0].alias("digest")
        )
    tops = nodes.select("tree", "digest")
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    proofs = nodes.withColumn("proof", no_steps)
    for low, nodes, pivot in reversed(pivots):
        above = proofs.select("tree", F.col("number").alias("parent"), F.col("proof").alias("further"))
        steps = []
        for level in range(spanned):
            place = F.floor(F.col("number") % width / fanout**level).cast("int")
            own, siblings = place % fanout, F.slice(f"level{level}", place - place % fanout + 1, F.lit(fanout))
            before = F.array_join(F.slice(siblings, F.lit(1), own), "")
            after = F.array_join(F.slice(siblings, own + 2, F.lit(fanout)), "")
            steps.append(F.when(F.col("height") > low + level, F.struct(before.alias("before"), after.alias("after"))))
        proof = F.concat(F.array_compact(F.array(*steps)), "further").alias("proof")
        inside = nodes.withColumn("parent", F.floor(F.col("number") / width).cast("bigint"))
        around = pivot.drop("height").join(above, ["tree", "parent"])
        proofs = inside.join(around, ["tree", "parent"]).select(*nodes.columns, proof)
    return proofs.drop("height", "number"), tops


def manifest(rows: DataFrame, leaf: str, group: str, order: str, fanout: int = 2) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of all and the ``proof`` between.

    ``leaf`` names the column of row digests. In each ``group`` (null is one) leaves stand in
    the order of ``order``, nulls first, and equal ones in that of their digests; every
    ``fanout`` (2 to 36) consecutive nodes have the SHA-256 of their joined digests as parent,
    also where fewer are left, until one remains. Groups are joined in their order the same
    way. A proof is an array of steps from leaf to root, each with the siblings ``before`` and
    ``after`` a node, joined. Repeated rows are leaves of their own, and a table without rows
    has no root. Columns of ``rows`` that have the names of the three new ones are replaced.
    """
    new = {"subroot", "root", "proof"}
    leaves = rows.select(
        F.struct(group).alias("tree"),
        F.struct(order, leaf).alias("place"),
        F.col(leaf).alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
    )
    below, subroots = _tree(leaves, fanout)
    groups = subroots.select(
        F.struct(F.lit(0).alias("all")).alias("tree"), F.col("tree").alias("place"), "digest", F.col("tree").alias("group")
    )
    above, root = _tree(groups, fanout)
    above = above.join(root.withColumnRenamed("digest", "root"), "tree").select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("further")
    )
    return below.join(above, "tree").select(
        *[F.col("row")[c].alias(c) for c in rows.columns if c not in new],
        "subroot", "root", F.concat("proof", "further").alias("proof"),
    )
