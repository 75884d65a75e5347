"""Removed bytes agree with looking up every 100-byte string."""

import hashlib
import random

import pytest

from tablecraft.llm import repeated_text as rt


def brute_force(rows):
    first, expected = {}, []
    order = sorted({(key, text or "") for key, text in rows}, key=lambda r: (r[0] is None, r[0] or 0))
    for key, text in order:
        data = text.encode()
        for start in range(len(data) - 99):
            first.setdefault(data[start : start + 100], (key, text, start))
    for key, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            if first[data[start : start + 100]] != (key, text, start):
                gone[start : start + 100] = b"\1" * 100
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected.append((key, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(expected, key=str)


def result_of(spark, rows):
    found = rt.remove_repeats(spark.createDataFrame(rows, "key long, text string").repartition(5))
    return sorted((tuple(r) for r in found.collect()), key=str)


@pytest.fixture(scope="module")
def made_up_rows():
    rng = random.Random(8)
    fresh = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    passages = [fresh(n) for n in (60, 99, 100, 101, 130, 400, 900)]
    rows = []
    for key in range(160):
        text = "".join(rng.choice([fresh(rng.randint(0, 200)), rng.choice(passages)]) for _ in range(rng.randint(0, 6)))
        if rng.random() < 0.3 and rows:
            text = list(rng.choice(rows)[1])
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text) + 1) :][:1] = "x"
                text.insert(rng.randint(0, len(text)), "x")
            text = "".join(text)
        rows.append((key, text))
    rng.shuffle(rows)
    return rows + [
        (500, None), (501, ""), (502, "a" * 99), (503, "a" * 5_000), (504, "ab" * 400 + "a" * 300), (505, rows[3][1] * 3),
        (506, passages[5]), (506, passages[5]), (None, passages[5] + "z"), (-1, passages[6]),
    ]


def test_removed_bytes_match_brute_force(spark, made_up_rows):
    assert result_of(spark, made_up_rows) == brute_force(made_up_rows)


def test_long_texts_are_cut_into_blocks(spark, made_up_rows, monkeypatch):
    monkeypatch.setattr(rt, "BLOCK", 256)
    monkeypatch.setattr(rt, "UNITS_AT_ONCE", 10)
    assert result_of(spark, made_up_rows) == brute_force(made_up_rows)


def test_merging_runs():
    rng = random.Random(9)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(rng.randint(0, 40))) for _ in range(7)]

    def read(run):
        before = b""
        for string in run:
            yield rt.common_prefix(before, string, 0), string, None
            before = string

    merged = list(rt.merge_runs([read(run) for run in runs]))
    assert [string for _, string, _ in merged] == sorted(sum(runs, []))
    for (_, before, _), (common, string, _) in zip(merged, merged[1:]):
        assert common == rt.common_prefix(before, string, 0)


def test_documents(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    found = rt.documents_without_repeats(spark, sf0001).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute_force(rows)


def test_empty_table(spark):
    assert result_of(spark, []) == []
