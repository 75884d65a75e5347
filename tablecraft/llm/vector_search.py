"""The best matches of many query vectors by exact inner product, found with MaxScore.

A vector is read as a document whose terms are its dimensions, weighted by whole numbers.
Bounds on what each term can add to a score split a query's terms: the essential ones are
summed first for all vectors of a block, and only vectors that can still reach the query's
k-th best score have the others added, a few at a time. Vectors are dealt into shards that
are searched on their own and whose best matches are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.staging import stage
from tablecraft.sources.tables import read_table

SHARD = 16_384  # vectors searched by one task
PACK = 65_536  # queries that a task searches them for
BLOCK = 256  # vectors, or queries, that share their bounds
PROBED = 8  # terms added to the scores of competitive vectors before they are judged again


def whole_weights(vectors: DataFrame, scale: float) -> DataFrame:
    """``key`` and ``weights`` (doubles, as bytes): the floor of ``scale`` times each component.

    Left out are rows without a key and vectors that are null or have a component that is null
    or not finite.
    """

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            weights = [np.floor(np.asarray(v, float) * scale) for v in batch["vector"]]
            good = [bool(np.isfinite(w).all()) for w in weights]
            yield pd.DataFrame({
                "key": batch["key"][good], "weights": [w.tobytes() for w, ok in zip(weights, good) if ok],
            })

    known = vectors.where("key IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    return known.select("key", "vector").mapInPandas(convert, "key long, weights binary")


def _matrix(weights: pd.Series, width: int) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    rows = [np.frombuffer(w) for w in weights]
    if all(len(r) == width for r in rows):
        return np.array(rows).reshape(len(rows), width)
    return np.array([np.pad(r, (0, width - len(r))) for r in rows])


def _alike_together(vectors: np.ndarray) -> np.ndarray:
    """An order of ``vectors`` in which those near the same one of a few stand side by side."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    directions = vectors / np.maximum(length, 1)
    few = directions[:: max(1, len(vectors) // 128)]
    return np.lexsort((length[:, 0], (directions @ few.T).argmax(axis=1)))


def _best(query: np.ndarray, score: np.ndarray, key: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` highest scores, the smaller key first among equal ones."""
    order = np.lexsort((key, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def search_shard(query_keys, queries, keys, vectors, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query key, vector key and score of each query's ``k`` best matches among ``vectors``."""
    blocks = []
    order = _alike_together(vectors)
    for start in range(0, len(order), BLOCK):
        members = order[start : start + BLOCK]
        postings = np.ascontiguousarray(vectors[members].T)  # of each term, the weight in every member
        blocks.append((keys[members], postings, postings.min(axis=1), postings.max(axis=1)))
    lows, highs = (np.array([b[i] for b in blocks]).T for i in (2, 3))
    found = []
    order = _alike_together(queries)
    for start in range(0, len(order), BLOCK):
        asked = order[start : start + BLOCK]
        terms, own = queries[asked], query_keys[asked]
        bounds = np.maximum(terms, 0) @ highs + np.minimum(terms, 0) @ lows
        least = np.full(len(asked), -np.inf)  # the k-th best score so far
        query, score, match = np.empty(0, int), np.empty(0), np.empty(0, np.int64)
        for b in np.argsort(-bounds.sum(axis=0), kind="stable"):
            live = np.flatnonzero(bounds[:, b] >= least)
            if not len(live):
                continue
            block_keys, postings, low, high = blocks[b]
            most = np.maximum(terms[live] * high, terms[live] * low)  # that a term can add
            by_bound = np.argsort(-most.sum(axis=0), kind="stable")
            rest = np.cumsum(most[:, by_bound[::-1]], axis=1)[:, ::-1]  # of a term and all after it
            # Terms are essential up to where the others can't reach the k-th best score alone.
            n = int(np.ceil((rest >= least[live][:, None]).sum(axis=1).mean()))
            partial = terms[live][:, by_bound[:n]] @ postings[by_bound[:n]]
            left = rest[:, n] if n < len(by_bound) else np.zeros(len(live))
            q, v = np.nonzero(partial + left[:, None] >= least[live][:, None])
            total = partial[q, v]
            while n < len(by_bound) and len(q):
                probed = by_bound[n : n + PROBED]
                total = total + np.einsum("ij,ij->i", terms[live][:, probed][q], postings[probed].T[v])
                n += PROBED
                left = rest[:, n] if n < len(by_bound) else np.zeros(len(live))
                competitive = total + left[q] >= least[live][q]
                q, v, total = q[competitive], v[competitive], total[competitive]
            other = block_keys[v] != own[live][q]
            if not other.any():
                continue
            query = np.concatenate([query, live[q[other]]])
            score = np.concatenate([score, total[other]])
            match = np.concatenate([match, block_keys[v[other]]])
            kept = _best(query, score, match, k)
            query, score, match = query[kept], score[kept], match[kept]
            full = np.flatnonzero(np.bincount(query, minlength=len(asked)) == k)
            least[full] = score[np.searchsorted(query, full, side="right") - 1]
        found.append((own[query], match, score))
    return tuple(np.concatenate(part) for part in zip(*found))


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``.

    Both have ``key`` (a whole number) and ``vector``; components are multiplied by ``scale``
    and rounded down first, so scores are whole and ties are real. Columns: query_id, rank
    (from 1), vec_id and score. Equal scores rank by the smaller key, and a query with fewer
    candidates gets them all. Rows with the query's own key are not among its matches. Other
    repeated rows are matches of their own, while of several queries with one key only the
    first by its bytes is asked. Rows that ``whole_weights`` leaves out take no part. Scores
    are exact up to 2^53.
    """
    asked = whole_weights(queries, scale).groupBy("key").agg(F.min("weights").alias("weights"))
    asked, vectors = stage(asked, "search-queries"), stage(whole_weights(vectors, scale), "search-vectors")
    shards, packs = -(-vectors.count() // SHARD), -(-asked.count() // PACK)

    def deal(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Rows dealt into their own parts, once for each part of the other table."""
        own_part = F.pmod(F.xxhash64("key", "weights"), F.lit(max(n_own, 1))).alias(own)
        others = F.explode(F.sequence(F.lit(0), F.lit(max(n_other, 1) - 1))).alias(other)
        return rows.select("key", "weights", own_part.cast("int").alias(own), others)

    def search(asked: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if not len(asked) or not len(vectors):
            return pd.DataFrame(columns=columns).astype("int64")
        width = max(map(len, [*asked["weights"], *vectors["weights"]])) // 8
        q, v = _matrix(asked["weights"], width), _matrix(vectors["weights"], width)
        if np.abs(q).max(initial=0) * np.abs(v).max(initial=0) * width < 2**24:
            q, v = q.astype(np.float32), v.astype(np.float32)  # still exact
        found = search_shard(asked["key"].to_numpy(), q, vectors["key"].to_numpy(), v, k)
        return pd.DataFrame(dict(zip(columns, found))).astype("int64")

    parts = ["pack", "shard"]
    found = (
        deal(asked, "pack", packs, "shard", shards).groupBy(*parts)
        .cogroup(deal(vectors, "shard", shards, "pack", packs).groupBy(*parts))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_top_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = read_table(spark, tables, "embeddings").select(F.col("vec_id").alias("key"), F.col("embedding").alias("vector"))
    return top_matches(vectors.where("key % 20 = 0"), vectors)
