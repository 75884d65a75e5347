"""Runs of repeated words against testing every period at every place."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tablecraft.llm import periodic_runs as pr


def all_runs(words):
    """Start, period and length of all runs, by comparing words at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period) and (start, end) not in found:
                found[start, end] = period  # the smallest, since periods ascend
            start = end - period + 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def looped(rng, n, letters):
    words = [rng.choice(letters) for _ in range(n)]
    for _ in range(rng.randrange(4)):
        start, period = rng.randrange(n), rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 60, 100])
        for i in range(start + period, min(n, start + period * rng.randint(2, 9) + rng.randrange(period))):
            words[i] = words[i - period]
    return words


def in_tiles(words):
    """Runs joined from tiles without Spark."""
    fragments = {}
    for step, start, boundary, codes in pr.tiles(words):
        for period, first, end in pr.solve_tile(step, boundary, codes):
            fragments.setdefault(period, set()).add((start + first, start + end))
    runs = []
    for period, parts in fragments.items():
        joined = []
        for start, end in sorted(parts):
            if joined and start + period <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], end)
            else:
                joined.append([start, end])
        runs += [(s, period, e - s) for s, e in joined if e - s >= max(24, 3 * period)]
    return sorted(runs)


@pytest.mark.parametrize("letters", ["ab", "abcd", [str(i) for i in range(500)]])
def test_tiles_find_all_runs(letters):
    rng = random.Random(len(letters))
    for _ in range(400):
        words = looped(rng, rng.choice([24, 30, 60, 200, 700]), letters)
        assert in_tiles(words) == all_runs(words), words


def test_documents(spark):
    rng = random.Random(5)
    texts = ["  ".join(looped(rng, rng.choice([5, 50, 400]), "abcdefgh")) for _ in range(120)]
    texts += [None, "", " \t\n", "x x " * 40, "word " * 60_000, texts[0], texts[0]]
    table = spark.createDataFrame(list(enumerate(texts)) + [(None, texts[1]), (0, texts[0])], "key int, text string")
    found = pr.periodic_runs(table.repartition(5)).collect()

    def expected(text):
        words = pr.WORD.findall(text or "")
        runs = all_runs(words) if len(words) < 1000 else [(0, 1, len(words))]
        dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        return tuple(runs), hashlib.sha256(kept.encode()).hexdigest()

    order = lambda rows: sorted(rows, key=repr)
    assert order((r.key, tuple(map(tuple, r.runs)), r.collapsed_sha256) for r in found) == order(
        (r.key, *expected(r.text)) for r in table.collect()
    )


def test_text_without_repeated_turns(spark):
    table = spark.createDataFrame([("a " + "b c " * 20 + "d",)], "text string")
    runs = F.array(F.struct(F.lit(1).alias("start"), F.lit(2).alias("period"), F.lit(40).alias("length")))
    assert table.select(pr.without_returns("text", pr.dropped_places(runs))).first()[0] == "a b c d"
    assert pr.periodic_runs(table.select(F.lit(1).alias("key"), "text").limit(0)).collect() == []
