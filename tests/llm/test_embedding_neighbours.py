"""Links between embeddings agree with comparing every pair."""

import numpy as np
import pytest

from tablecraft.llm import embedding_neighbours as en


def brute_force(rows, cosine=0.98):
    usable = [
        i for i, (key, vector, label) in enumerate(rows)
        if key is not None and label is not None and vector and None not in vector
        and np.isfinite(vector).all() and any(vector)
    ]
    links, group = [0] * len(rows), list(range(len(rows)))
    for i in usable:
        for j in usable:
            a, b = np.array(rows[i][1], float), np.array(rows[j][1], float)
            if i != j and rows[i][2] == rows[j][2] and len(a) == len(b):
                if a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= cosine:
                    links[i] += 1
                    group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (key, _, _), g in zip(rows, group):
        if key is not None:
            least[g] = min(key, least.get(g, key))
    return sorted(((r[0], n, least.get(g)) for r, n, g in zip(rows, links, group)), key=str)


def result_of(spark, rows):
    vectors = spark.createDataFrame(rows, "key long, vector array<float>, label int")
    return sorted((tuple(r) for r in en.similar_vectors(vectors).collect()), key=str)


@pytest.fixture(scope="module")
def made_up_rows():
    rng = np.random.default_rng(3)
    rows = []
    for centre in rng.normal(size=(12, 8)):
        for _ in range(15):
            vector = centre + rng.normal(size=8) * rng.choice([0.0, 0.1, 0.2])
            rows.append((len(rows), [float(np.float32(x)) for x in vector * rng.choice([1, 7])], int(rng.integers(2))))
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 8, [nan] * 8, [inf] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + i, vector, 1) for i, vector in enumerate(odd)]
    return rows + [(2000, rows[0][1], None), (None, rows[0][1], rows[0][2]), rows[3], rows[3], (3, rows[40][1], 0)]


@pytest.mark.parametrize("block, cell", [(6_000, 4_000), (20, 4_000), (6_000, 10)])
def test_links_match_brute_force(spark, made_up_rows, monkeypatch, block, cell):
    monkeypatch.setattr(en, "ROWS_PER_BLOCK", block)
    monkeypatch.setattr(en, "VECTORS_PER_CELL", cell)
    assert result_of(spark, made_up_rows) == brute_force(made_up_rows)


def test_empty_table(spark):
    assert result_of(spark, []) == []
