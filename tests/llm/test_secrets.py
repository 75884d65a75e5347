"""Secrets in texts. All passwords, keys and tokens here are made up for the tests."""

import argparse
import ast
import asyncio
import email.message
import http
import logging
import os
import random
import re
import socket
import ssl
import string
import subprocess
import typing
import unittest

import pytest

from tablecraft.llm import secrets as sc

HEXADECIMAL = "0123456789abcdef"


@pytest.fixture(scope="module")
def ratios(spark):
    rng = random.Random(1)
    syllables = ["the", "ing", "er", "on", "ation", "is", "re", "st", "user", "name"]
    rows = []
    for _ in range(300):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(80)]
        words[7] = f'password="{"".join(rng.choices(HEXADECIMAL + "GHXYZ_", k=20))}"'
        rows.append((" ".join(words),))
    return sc.fit_ratios(spark.createDataFrame(rows + [(None,), ("",)], "text string"))


def spans_by_definition(text):
    found = [("assign", *m.span()) for m in sc.ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found, key=lambda s: (s[1], sc.KINDS.index(s[0])))


def test_patterns_follow_their_definition():
    rng = random.Random(2)
    parts = ["password", "TOKEN", "api_key", "apikey", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH12", "0123abcd", "é", "xyz", "\n", "/", "."]
    for _ in range(5_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert sc.pattern_spans(text) == spans_by_definition(text), repr(text)


def test_random_tokens_are_told_from_names(ratios):
    secret = "9f2aGb07X4eY1d8Z3_5cH"
    assert [s[0] for s in sc.find_secrets(f"value {secret} here", ratios)] == ["random"]
    for text in ["", "usernameisthestationing", "the_user_name_is_restoring", "x" * 100_000]:
        assert sc.find_secrets(text, ratios) == []


def test_names_in_programs_are_told_from_random_strings(spark, sf001):
    """The names are those of Python's standard library, which the models haven't seen."""
    ratios = sc.fit_ratios(spark.read.parquet(f"{sf001}/documents.parquet"))
    found = lambda token: any(s[0] == "random" for s in sc.find_secrets(f"see {token} there", ratios))
    for name in (
        "getUserNameFromDatabase", "MAX_RETRY_COUNT_DEFAULT", "/usr/local/lib/python3/site-packages",
        "com/example/project/MainActivity", "AbstractSingletonProxyFactoryBean",
    ):
        assert not found(name), name
    modules = [argparse, asyncio, ast, email.message, http, logging, os, socket, ssl, subprocess, typing, unittest]
    classes = [v for m in modules for v in vars(m).values() if isinstance(v, type)]
    names = sorted({n for place in modules + classes for n in dir(place) if len(n) >= 16})
    assert len(names) > 500 and sum(map(found, names)) < 0.05 * len(names)
    rng = random.Random(6)
    for letters in (string.ascii_letters + string.digits, string.ascii_lowercase + string.digits):
        tokens = ["".join(rng.choices(letters, k=20)) for _ in range(500)]
        assert sum(map(found, tokens)) > 0.95 * len(tokens)


def test_redaction_covers_overlapping_spans(ratios):
    text = 'a token = "0123456789abcdef0123" b'
    assert sc.redact(text, sc.find_secrets(text, ratios)) == 'a [secret]" b'


def test_documents(spark, sf001):
    found = {r["doc_id"]: r for r in sc.document_secrets(spark, sf001).collect()}
    for row in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect():
        spans = spans_by_definition(row["text"] or "")
        result = found[row["doc_id"]]
        assert [result[f"n_{k}"] for k in sc.KINDS[:3]] == [sum(s[0] == k for s in spans) for k in sc.KINDS[:3]]
        assert {":".join(map(str, s)) for s in spans} <= set(result["spans"].split(","))


def test_empty_table_and_repeated_rows(spark, scratch):
    ratios = sc.fit_ratios(spark.createDataFrame([], "text string"))
    assert abs(ratios).max() < 1e-9 and sc.find_secrets("9f2aGb07X4eY1d8Z3_5cH", ratios) == []
    rows = [(1, "token = 0123456789ab"), (1, "token = 0123456789ab"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for name, part in (("some", table), ("none", table.limit(0))):
        part.write.parquet(f"{scratch}/{name}/documents.parquet")
    found = sc.document_secrets(spark, f"{scratch}/some").select("doc_id", "n_assign", "spans").collect()
    assert sorted(map(tuple, found), key=repr) == [(1, 1, "assign:0:20")] * 2 + [(None, 0, "")]
    assert sc.document_secrets(spark, f"{scratch}/none").collect() == []
