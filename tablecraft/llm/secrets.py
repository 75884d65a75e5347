"""Finding secrets such as passwords, access keys and tokens in texts.

Patterns find values that are named or shaped like secrets. Two character Markov models find
further ones. One has learned how random strings continue, from the values the patterns find.
The other has learned ordinary identifiers, such as ``maxRetryCount`` or ``src/main_window``,
from the words of the documents joined in the ways that programmers join words. A long token
that the first model explains much better (by log-likelihood ratio) counts as a secret as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# Tokens long enough to hold a hexadecimal secret or to be judged by the models.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SIZE = len(ALPHABET) + 1  # code 0: any other character
CODES = np.zeros(256, np.int32)
CODES[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(1, SIZE)
UPPER, LOWER, DIGITS = slice(1, 27), slice(27, 53), slice(53, 63)
SEPARATORS = [ALPHABET.index(c) + 1 for c in "_-/"]
NUMBERED = 0.05  # share of words in identifiers that a number follows
# Share of characters that follow no rule, in random strings and in identifiers.
FREE_RANDOM, FREE_ORDINARY = 0.5, 0.05
FEW = 100  # occurrences of a character that tell as much about what follows it as knowing nothing
# Nats per character in favour of random strings. Of long names in programs about one in fifty
# exceeds it, and of random strings of 20 characters all but about one in fifty do.
LEAST_RATIO = 0.65

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of what the patterns find, in code points, by start and kind."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    for token in TOKEN.finditer(text):
        spans += [("hex", *m.span()) for m in HEX.finditer(text, *token.span())]
    return _in_order(spans)


def _in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _codes(text: str) -> np.ndarray:
    return CODES[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]


def _value(text: str, span: Span) -> str:
    """The secret itself, without the name in front of it."""
    value = text[span[1] : span[2]]
    return ASSIGN.match(value)[2] if span[0] == "assign" else value


def identifier_pairs(text: np.ndarray) -> np.ndarray:
    """How often one character follows another in identifiers made of a text's words.

    ``text`` has the same counts for the text itself. Words are taken in lower case, in upper
    case and with a capital, and are joined by a capital, a separator or a number.
    """
    inside = text[UPPER, UPPER] + text[UPPER, LOWER] + text[LOWER, UPPER] + text[LOWER, LOWER]
    first, last = text[0, UPPER] + text[0, LOWER], text[UPPER, 0] + text[LOWER, 0]
    words = first.sum()
    pairs = np.zeros((SIZE, SIZE))
    pairs[LOWER, LOWER] = 3 * inside
    pairs[UPPER, UPPER] = inside
    pairs[UPPER, LOWER] = 2 * first[:, None] * inside / np.maximum(inside.sum(axis=1, keepdims=True), 1)
    pairs[LOWER, UPPER] = 2 * np.outer(last, first) / max(words, 1)
    for letters, share in ((LOWER, 1 / 2), (UPPER, 1 / 4)):
        pairs[letters, SEPARATORS] = share * last[:, None]
        pairs[SEPARATORS, letters] = share * first
        pairs[letters, DIGITS] = NUMBERED * last[:, None] / 10
        pairs[DIGITS, letters] = NUMBERED * first / 20
    pairs[DIGITS, DIGITS] = NUMBERED * words / 100
    pairs[DIGITS, SEPARATORS] = pairs[SEPARATORS, DIGITS] = NUMBERED * words / 30
    return pairs


def _continuations(pairs: np.ndarray, free: float) -> np.ndarray:
    """Probability of each character after another, a share of them taken as equally likely."""
    pairs = pairs.copy()
    pairs[:, 0] = 0  # what ends a token says nothing about the token
    even = 1 / (SIZE - 1)
    known = (pairs + FEW * even) / (pairs.sum(axis=1, keepdims=True) + FEW)
    return (1 - free) * known + free * even


def fit_ratios(texts: DataFrame) -> np.ndarray:
    """For each pair of characters, how much likelier the second is in a random string (nats).

    Counts cover every row of ``texts`` (column text, null for empty), repeated ones each time.
    Without any secret in the data random strings are taken to be uniform, and without any
    text so are identifiers, so that nothing but the patterns' matches is found.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, SIZE * SIZE), np.int64)
        for batch in batches:
            for text in batch["text"]:
                for start in range(0, len(text), 1 << 20):
                    c = _codes(text[max(0, start - 1) : start + (1 << 20)])
                    totals[0] += np.bincount(c[:-1] * SIZE + c[1:], minlength=SIZE * SIZE)
                for span in pattern_spans(text):
                    c = _codes(_value(text, span))
                    totals[1] += np.bincount(c[:-1] * SIZE + c[1:], minlength=SIZE * SIZE)
        totals[0] -= np.minimum(totals[0], totals[1])
        sample, pair = np.nonzero(totals)
        yield pd.DataFrame({"sample": sample, "pair": pair, "n": totals[sample, pair]})

    counted = texts.where(F.col("text").isNotNull()).select("text").mapInPandas(count, "sample int, pair int, n long")
    counts = np.zeros((2, SIZE * SIZE))  # at most 2 * 68^2 rows come back
    for row in counted.groupBy("sample", "pair").agg(F.sum("n").alias("n")).collect():
        counts[row["sample"], row["pair"]] += row["n"]
    text, secrets = counts.reshape(2, SIZE, SIZE)
    ordinary = _continuations(identifier_pairs(text), FREE_ORDINARY)
    return (np.log(_continuations(secrets, FREE_RANDOM)) - np.log(ordinary)).ravel()


def find_secrets(text: str, ratios: np.ndarray) -> list[Span]:
    """All secrets of ``text``: the patterns' and the long tokens that look random."""
    spans = pattern_spans(text)
    taken = [(start, end) for _, start, end in spans]
    for token in TOKEN.finditer(text):
        start, end = token.span()
        if all(end <= a or start >= b for a, b in taken):
            c = _codes(token[0])
            if ratios[c[:-1] * SIZE + c[1:]].mean() >= LEAST_RATIO:
                spans.append(("random", start, end))
    return _in_order(spans)


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """``text`` with every stretch that spans cover replaced by ``mark``."""
    parts, done = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:]


def secret_spans(ratios: np.ndarray):
    """A column function from a text (null taken as empty) to its secrets."""

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: pd.Series) -> pd.Series:
        found = (find_secrets(t if isinstance(t, str) else "", ratios) for t in texts)
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], dtype=object)

    return scan.asNondeterministic()  # so that Spark doesn't run it once for each use


def without_secrets(ratios: np.ndarray):
    """A column function from a text to the text with its secrets replaced (null for null)."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [redact(t, find_secrets(t, ratios)) if isinstance(t, str) else None for t in texts], dtype=object
        )

    return clean.asNondeterministic()


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets found in every document, one row for each (null texts hold none).

    Columns: doc_id; n_assign, n_access and n_hex, the numbers of pattern matches by kind;
    base_sha256, a digest of these matches as kind:start:end joined by commas; spans, all
    secrets written in the same way.
    """
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    found = documents.select("doc_id", secret_spans(fit_ratios(documents))("text").alias("spans"))
    return found.select(
        "doc_id",
        number("assign").alias("n_assign"),
        number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
