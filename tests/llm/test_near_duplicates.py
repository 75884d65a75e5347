"""Near-duplicate groups agree with comparing every pair of rows."""

import random

import pytest
from pyspark.sql import functions as F

from tablecraft.llm import near_duplicates as nd
from tablecraft.llm.components import connected_components


def brute_force(rows, words, percent):
    """Smallest key reachable from each (key, text) row, by comparing all pairs."""
    sets = []
    for _, text in rows:
        found = (text or "").encode().lower().split()
        size = min(words, len(found))
        sets.append({tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and rows[i][0] is not None and rows[j][0] is not None:
                if 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                    group = [group[j] if g == group[i] else g for g in group]
    smallest = {}
    for (key, _), g in zip(rows, group):
        if key is not None:
            smallest[g] = min(key, smallest.get(g, key))
    return sorted(((k, len(s), smallest.get(g)) for (k, _), s, g in zip(rows, sets, group)), key=str)


def result_of(spark, rows, words, percent):
    texts = spark.createDataFrame(rows, "key long, text string")
    found = nd.near_duplicates(texts, words, percent).collect()
    return sorted(((r["key"], r["n_shingles"], r["component"]) for r in found), key=str)


@pytest.fixture(scope="module")
def made_up_rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeiostrn") for _ in range(4))
    rows, key = [], 0
    for family in range(25):
        base = [word() for _ in range(rng.choice([2, 3, 8, 60, 150]))]
        for _ in range(rng.choice([1, 2, 5, 30])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = word()
            rows.append((key, rng.choice([" ", "\n", "  "]).join(copy)))
            key += 1
    rng.shuffle(rows)
    return rows + [
        (9001, None), (9002, ""), (9003, " \t\n"), (9004, "one"), (9005, "ONE"), (9006, "one two"), (9007, "One  Two"),
        (9007, "One  Two"), (9008, "É b c d"), (9009, "é b c d"), (None, "one two"), (None, None),
        (9010, "x " * 50_000), (9011, "  a b"), (-5, rows[0][1]), (rows[1][0], rows[2][1]),
    ]


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, made_up_rows, words, percent):
    assert result_of(spark, made_up_rows, words, percent) == brute_force(made_up_rows, words, percent)


def test_neighbourhoods_cut_into_blocks_give_the_same_groups(spark, made_up_rows, monkeypatch):
    monkeypatch.setattr(nd, "SHINGLES_PER_BLOCK", 700)
    assert result_of(spark, made_up_rows, 3, 85) == brute_force(made_up_rows, 3, 85)


def test_documents_match_brute_force(spark, sf001):
    found = nd.document_near_duplicates(spark, sf001).collect()
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    expected = brute_force([tuple(d) for d in documents], 3, 85)
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found), key=str) == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_kept_documents_may_have_columns_of_any_name(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (3, "other words"), (3, "other words"), (None, "x")]
    names = ["text_hash", "kept_id", "key", "component", "count", "n_shingles", "class", "buckets"]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns({n: F.lit(n) for n in names})
    kept = nd.keep_one_of_each_group(documents)
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 1, 3] and kept.columns == documents.columns


def test_empty_table(spark):
    assert result_of(spark, [], 3, 85) == []


def test_components_of_chains_stars_and_repeats(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    edges = spark.createDataFrame(edges + [(None, 3)], "a long, b long")
    found = connected_components(edges).groupBy("component").agg(F.count("*").alias("n")).collect()
    assert {r["component"]: r["n"] for r in found} == {0: 41, 100: 60, 200: 2}
