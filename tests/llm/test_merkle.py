"""Merkle manifests against trees built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tablecraft.llm import merkle

H = lambda text: hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The top of a tree and the siblings of each node, level by level."""
    places, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(places):
            run = place - place % fanout
            proofs[i] += nodes[run:place] + nodes[place + 1 : run + fanout]
            places[i] = place // fanout
        nodes = [H("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout", [2, 3, 20])
def test_roots_and_proofs(spark, fanout):
    rng = random.Random(fanout)
    sizes = {None: 1, "": 2, "a": 17, "b": 300, "é": 33}
    rows = [(rng.randrange(200), group, rng.choice(["x", "y", None])) for group, n in sizes.items() for _ in range(n)]
    rows += [rows[-1], (None, "a", "x"), (None, None, None)]
    table = spark.createDataFrame(rows, "id long, grp string, proof string").repartition(7)
    leaves = table.withColumn("leaf", merkle.row_digest("id", "grp", "proof"))
    found = merkle.manifest(leaves, "leaf", "grp", "id", fanout).select(
        "id", "grp", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("siblings"),
        merkle.folded_root(F.col("leaf"), F.col("proof")).alias("folded"),
        merkle.folded_root(F.lit("0"), F.col("proof")).alias("other"),
    ).collect()

    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, H("".join(map(field, row)))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    lower = {g: tree([leaf for *_, leaf in sorted(groups[g])], fanout) for g in names}
    root, upper = tree([lower[g][0] for g in names], fanout)
    expected = [
        (leaf, lower[g][0], root, H("".join(below + above)))
        for g, above in zip(names, upper)
        for (*_, leaf), below in zip(sorted(groups[g]), lower[g][1])
    ]
    assert sorted((r.leaf, r.subroot, r.root, r.siblings) for r in found) == sorted(expected)
    assert all(r.folded == root != r.other for r in found)


def test_tables_of_one_row_and_none(spark):
    table = spark.createDataFrame([(1, "a", "leaf")], "id long, grp string, leaf string")
    row = merkle.manifest(table, "leaf", "grp", "id").first()
    assert (row.subroot, row.root, row.proof) == ("leaf", "leaf", [])
    assert merkle.manifest(table.limit(0), "leaf", "grp", "id").collect() == []
