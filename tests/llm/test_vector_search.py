"""Best matches against all inner products, one by one."""

import math
import random

import numpy as np

from tablecraft.llm import vector_search as vs


def all_pairs(queries, rows, k):
    whole = lambda v: [math.floor(64 * x) for x in v]
    usable = [(key, whole(v)) for key, v in rows if key is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for key, q in usable:
        if key in queries:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), other) for other, v in usable if other != key)
            found |= {(key, rank, other, -score) for rank, (score, other) in enumerate(scores[:k], 1)}
    return found


def test_clusters_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vs, "SHARD", 150)  # several shards and packs
    monkeypatch.setattr(vs, "PACK", 20)
    monkeypatch.setattr(vs, "BLOCK", 32)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 12))
    vectors = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=12) * 0.1]) for i in range(500)]
    vectors += [(600 + i, vectors[0][1]) for i in range(40)]  # ties beyond the 20th
    vectors += [(700, None), (720, [None] * 12), (740, [math.nan] * 12), (760, [math.inf] * 12), (None, vectors[1][1])]
    vectors += [(780, [0.0] * 12), (800, [-1e6] * 12), (820, [1.0, 2.0]), (840, [])]
    random.Random(2).shuffle(vectors)
    table = spark.createDataFrame(vectors, "key long, vector array<double>")
    found = vs.top_matches(table.where("key % 20 = 0"), table)
    expected = all_pairs({key for key, _ in vectors if key is not None and key % 20 == 0}, vectors, 20)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_fewer_candidates_than_asked_for_and_none(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [0.5]), (2, [-1.0])], "key long, vector array<float>")
    found = vs.top_matches(table.where("key = 0"), table, k=5).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2048), (0, 2, 2, -4096)]
    assert vs.top_matches(table.limit(0), table).collect() == []
    assert vs.top_matches(table, table.limit(0)).collect() == []


def test_embeddings(spark, sf0001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    found = vs.embedding_top_matches(spark, sf0001)
    assert sorted(map(tuple, found.collect())) == sorted(all_pairs({k for k, _ in rows if k % 20 == 0}, rows, 20))
