"""Near-duplicate embeddings: an exact range join under a distance limit.

Vectors are compared as unit vectors, whose distance follows from the cosine. Each vector
belongs to the cell of its nearest pivot, and is copied to every other cell that could hold a
vector within the limit. By the triangle inequality that takes two things: the other pivot is
at most twice the limit further away, and at most the limit further than the cell's radius.
So each cell finds all links of its own vectors by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.components import connected_components
from tablecraft.llm.staging import stage
from tablecraft.sources.tables import read_table

SAMPLE = 8_192  # vectors that pivots are picked from
VECTORS_PER_CELL = 4_000
ROWS_PER_BLOCK = 6_000  # a larger cell is compared in several tasks
MARGIN = 1e-6  # more than rounding can add to a distance

Group = tuple[int, int]  # label and number of dimensions


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * rows @ pivots.T, 0))


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """The vectors that can be linked, each once: node (its digest), key, copies, label, vector."""
    usable = vectors.where(
        "key IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    digest = F.concat(F.hex(F.xxhash64("label", "vector")), F.lit("-"), F.hex(F.xxhash64("vector", "label")))
    grouped = usable.groupBy("label", "vector").agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    return grouped.select(digest.alias("node"), "key", "copies", "label", "vector")


def pick_pivots(distinct: DataFrame) -> dict[Group, np.ndarray]:
    """Pivots of each group, vectors of the data in proportion to the group's size.

    Vectors that are far from all pivots are copied to most cells, so there are no more cells
    than the size of a cell asks for.
    """
    sizes = distinct.groupBy("label", F.size("vector").alias("dims")).count().collect()
    sample: dict[Group, list] = {}
    for row in distinct.orderBy("node").limit(SAMPLE).select("label", "vector").collect():
        sample.setdefault((row["label"], len(row["vector"])), []).append(row["vector"])
    wanted = {(r["label"], r["dims"]): -(-r["count"] // VECTORS_PER_CELL) for r in sizes}
    return {group: _unit(pd.Series(found[: wanted[group]])) for group, found in sample.items()}


def _by_group(batch: pd.DataFrame) -> Iterator[tuple[Group, pd.DataFrame]]:
    for (label, dimensions), part in batch.groupby(["label", batch["vector"].map(len)]):
        yield (int(label), int(dimensions)), part


def assign_cells(distinct: DataFrame, pivots: dict[Group, np.ndarray]) -> DataFrame:
    """``distinct`` with the cell of the nearest pivot and the distance to it.

    A group that the sample has missed is one cell, without a pivot.
    """

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, part in _by_group(batch):
                cell, away = np.zeros(len(part), int), np.zeros(len(part))
                if group in pivots:
                    distances = _distances(_unit(part["vector"]), pivots[group])
                    cell, away = distances.argmin(axis=1), distances.min(axis=1)
                yield part.assign(cell=cell, away=away)

    schema = "node string, copies long, label long, vector array<double>, cell int, away double"
    return distinct.select("node", "copies", "label", "vector").mapInPandas(assign, schema)


def copy_over_borders(placed: DataFrame, pivots: dict[Group, np.ndarray], limit: float) -> DataFrame:
    """Each vector in its own cell (home) and in all others that could hold a neighbour."""
    size = F.size("vector")
    radii = {
        (r["label"], r["dims"], r["cell"]): r["radius"]
        for r in placed.groupBy("label", size.alias("dims"), "cell").agg(F.max("away").alias("radius")).collect()
    } if pivots else {}  # one row per cell, and the number of pivots is limited

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, part in _by_group(batch):
                part = part.reset_index(drop=True)
                yield part.assign(home=True)
                if group not in pivots:
                    continue
                reach = np.array([radii.get((*group, c), -np.inf) for c in range(len(pivots[group]))]) + limit
                distances = _distances(_unit(part["vector"]), pivots[group])
                near = (distances <= reach) & (distances <= part["away"].to_numpy()[:, None] + 2 * limit)
                near[np.arange(len(part)), part["cell"]] = False
                row, cell = np.nonzero(near)
                if len(row):
                    yield part.iloc[row].assign(cell=cell, home=False)

    schema = "node string, copies long, label long, vector array<double>, cell int, away double, home boolean"
    return placed.mapInPandas(copy, schema).drop("away")


def compare_cells(members: DataFrame, cosine: float) -> DataFrame:
    """For each home vector and block of its cell: linked copies, and links (a list of nodes).

    Of the links, only enough are listed to connect what is linked.
    """
    cell = ["label", "dims", "cell"]
    members = members.withColumn("dims", F.size("vector"))
    sizes = members.groupBy(cell).agg(F.ceil(F.count("*") / ROWS_PER_BLOCK).cast("int").alias("n"))
    placed = members.join(sizes, cell).withColumn("block", F.pmod(F.xxhash64("node"), F.col("n")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    asking = placed.where("home").select("*", F.col("block").alias("x"), every.alias("y"), F.lit(True).alias("asks"))
    asked = placed.select("*", every.alias("x"), F.col("block").alias("y"), F.lit(False).alias("asks"))

    def compare(unit: pd.DataFrame) -> pd.DataFrame:
        left, right = unit[unit["asks"]], unit[~unit["asks"]].reset_index(drop=True)
        if left.empty or right.empty:
            return pd.DataFrame({"node": [], "n": [], "links": []}, dtype=object)
        rows, columns = _unit(left["vector"]), _unit(right["vector"])
        names, copies = right["node"].to_numpy(), right["copies"].to_numpy()
        group = np.arange(len(right))
        out = []
        for i, node in enumerate(left["node"]):
            linked = np.flatnonzero(columns @ rows[i] >= cosine)
            links = []
            if len(linked):
                other, first = np.unique(group[linked], return_index=True)
                links = names[linked[first]].tolist()
                if len(other) > 1:
                    group[np.isin(group, other)] = other[0]
            out.append((node, int(copies[linked].sum() - copies[linked][names[linked] == node].sum()), links))
        return pd.DataFrame(out, columns=["node", "n", "links"])

    units = asking.unionByName(asked).select(*cell, "x", "y", "asks", "node", "copies", "vector")
    return units.groupBy(*cell, "x", "y").applyInPandas(compare, "node string, n long, links array<string>")


def similar_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links between rows of ``vectors`` (key, vector, label) of one label by cosine.

    Columns: key, n_links (other rows with at least ``cosine``), component (the smallest key
    that links lead to). A row is linked with nothing if its key, label or vector is null or
    its vector is zero or has a null or non-finite component; vectors of unlike length aren't
    linked either. Rows may repeat; each gives a row and counts as a link of the others.
    """
    vectors = vectors.select(
        F.col("key").cast("long").alias("key"),
        F.col("vector").cast("array<double>").alias("vector"),
        F.col("label").cast("long").alias("label"),
    )
    distinct = stage(distinct_vectors(vectors), "vectors")
    pivots = pick_pivots(distinct)
    placed = stage(assign_cells(distinct, pivots), "cells")
    members = copy_over_borders(placed, pivots, float(np.sqrt(2 - 2 * cosine)) + MARGIN)
    found = stage(compare_cells(members, cosine), "links")
    counts = found.groupBy("node").agg(F.sum("n").alias("others"))
    linked = connected_components(found.select(F.col("node").alias("a"), F.explode("links").alias("b")))
    smallest = linked.join(distinct.select("node", "key"), "node").groupBy("component").agg(F.min("key").alias("least"))
    of_node = linked.join(smallest, "component").select("node", "least")
    classes = distinct.join(counts, "node", "left").join(of_node, "node", "left").select(
        "label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n"),
        F.coalesce("least", "key").alias("component"),
    )
    rows = vectors.join(classes, ["label", "vector"], "left")
    known = F.col("key").isNotNull()
    return rows.select(
        "key",
        F.when(known, F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(known, F.coalesce("component", "key")).alias("component"),
    )


def embedding_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings of one label that are alike (cosine of 0.98 or more).

    Columns: vec_id, n_links, component_id, kept (true for the smallest id of a group).
    """
    vectors = read_table(spark, tables, "embeddings")
    vectors = vectors.select(F.col("vec_id").alias("key"), F.col("embedding").alias("vector"), "label")
    return similar_vectors(vectors).select(
        F.col("key").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        F.col("key").eqNullSafe(F.col("component")).alias("kept"),
    )
