"""Finding benchmark items that leaked into training documents.

The items form an inverted index with BM25 weights. Every document is cut into overlapping
passages, and each passage is a query: block-max WAND finds all items that it scores above a
threshold. An item counts as leaked if the passage also has most of its five-word shingles,
and at least half of those of its question and of its answer. A question or answer too short
for shingles must stand whole beside the other part, and an item too short for them must be
a whole line.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.tables import read_table

WORD = re.compile(r"\w+")
SHINGLE = 5  # words; chance alone repeats fewer
BETWEEN = 5  # words that may stand between a question and a short answer, such as "Answer:"
OVERLAP, PART_OVERLAP = 0.8, 0.5  # of the shingles of an item, and of its question or answer
THRESHOLD = 0.6  # of the score that the item's own text gets
K1, B = 1.2, 0.75
BLOCK = 64  # postings that share an upper bound
PASSAGE = 256  # words at least
INDEX_BYTES = 16 << 20  # of item text in one index; more items are split over several

MATCHES = "array<struct<item_id:long,score:double,overlap:double>>"


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)}


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's words up to its last question mark and after it, or else its two halves."""
    question, mark, answer = text.lower().rpartition("?")
    if mark and WORD.search(answer):
        return WORD.findall(question), WORD.findall(answer)
    words = WORD.findall(text.lower())
    return words[: len(words) // 2], words[len(words) // 2 :]


class ItemIndex:
    """An inverted index of (item_id, text) pairs, searched with whole passages.

    Weights are BM25 term scores over the item's total, so an item's own text scores 1.
    """

    def __init__(self, items: list[tuple[int, str]]):
        parts = [(item, *question_and_answer(text)) for item, text in items]
        self.lines: defaultdict[tuple[str, ...], list[int]] = defaultdict(list)
        for item, q, a in parts:
            if 0 < len(q) + len(a) < SHINGLE:
                self.lines[*q, *a].append(item)
        parts = [(item, q, a) for item, q, a in parts if len(q) + len(a) >= SHINGLE]
        self.parts = [(q, a) for _, q, a in parts]
        self.ids = [item for item, _, _ in parts]
        self.shingles = [(_shingles(q + a), _shingles(q), _shingles(a)) for _, q, a in parts]
        self.longest = max((len(q) + len(a) + BETWEEN for _, q, a in parts), default=0)
        counts = [Counter(q + a) for _, q, a in parts]
        held_by = Counter(term for count in counts for term in count)
        mean = sum(c.total() for c in counts) / max(len(counts), 1)
        self.weights: list[dict[str, float]] = []
        for count in counts:
            norm = K1 * (1 - B + B * count.total() / mean)
            scores = {
                t: math.log(1 + (len(counts) - held_by[t] + 0.5) / (held_by[t] + 0.5)) * n * (K1 + 1) / (n + norm)
                for t, n in count.items()
            }
            total = sum(scores.values())
            self.weights.append({t: s / total for t, s in scores.items()})
        postings: defaultdict[str, list[tuple[int, float]]] = defaultdict(list)
        for i, weights in enumerate(self.weights):
            for term, weight in weights.items():
                postings[term].append((i, weight))
        self.postings = {}
        for term, found in postings.items():
            places, weights = [i for i, _ in found], [w for _, w in found]
            blocks = [max(weights[i : i + BLOCK]) for i in range(0, len(weights), BLOCK)]
            self.postings[term] = places, weights, blocks, max(blocks)
        self.telling: dict[str, list[tuple[int, float]]] = {}
        self.telling_terms: frozenset[str] = frozenset()

    def choose_telling_terms(self, frequency: dict[str, int]) -> None:
        """Pick each item's terms that are rarest in the documents, for a quick test of passages.

        A passage that scores an item at the threshold lacks only so much weight; what it then
        must have of the item's picked terms counts as 1.
        """
        for place, weights in enumerate(self.weights):
            picked, left = [], 1.0
            for term in sorted(weights, key=lambda t: (frequency.get(t, 0), t)):
                if left <= THRESHOLD / 2:
                    break
                picked.append(term)
                left -= weights[term]
            needed = THRESHOLD - left - 1e-9
            for term in picked:
                self.telling.setdefault(term, []).append((place, weights[term] / needed))
        self.telling_terms = frozenset(self.telling)

    def may_hold_an_item(self, terms: set[str]) -> bool:
        """Whether ``terms`` have enough picked terms of any one item."""
        found: defaultdict[int, float] = defaultdict(float)
        for term in terms & self.telling_terms:
            for place, weight in self.telling[term]:
                found[place] += weight
        return any(weight >= 1 for weight in found.values())

    def search(self, terms: set[str]) -> list[tuple[int, float]]:
        """Places and scores of all items that ``terms`` score at the threshold or above."""
        # A cursor is [item at which it stands, position in the list, the term's postings].
        cursors = [[p[0][0], 0, p] for t in sorted(terms) if (p := self.postings.get(t))]
        found = []

        def advance(cursor: list, item: int) -> None:
            places = cursor[2][0]
            cursor[1] = bisect_left(places, item, cursor[1])
            cursor[0] = places[cursor[1]] if cursor[1] < len(places) else math.inf

        while True:
            cursors = sorted((c for c in cursors if c[0] < math.inf), key=lambda c: c[0])
            bound, pivot = 0.0, -1
            for i, cursor in enumerate(cursors):
                bound += cursor[2][3]
                if bound >= THRESHOLD:
                    pivot = i
                    break
            if pivot < 0:
                return found
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            ahead, block_bound, block_end = cursors[: pivot + 1], 0.0, math.inf
            for _, position, (places, _, blocks, _) in ahead:
                block = bisect_left(places, item, position) // BLOCK
                if block < len(blocks):
                    block_bound += blocks[block]
                    block_end = min(block_end, places[min(len(places), (block + 1) * BLOCK) - 1] + 1)
            if block_bound < THRESHOLD:  # no item up to the end of these blocks can reach it
                target = min(block_end, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else math.inf)
                for cursor in ahead:
                    advance(cursor, max(target, item + 1))
            elif ahead[0][0] == item:
                score = sum(c[2][1][c[1]] for c in ahead)
                if score >= THRESHOLD - 1e-9:
                    found.append((item, score))
                for cursor in ahead:
                    advance(cursor, item + 1)
            else:
                for cursor in ahead:
                    advance(cursor, item)

    def _has_short_part(self, place: int, passage: list[str]) -> bool:
        """Whether a question or answer without shingles stands beside the other part."""
        question, answer = self.parts[place]
        if min(len(question), len(answer)) >= SHINGLE or not question or not answer:
            return True
        if max(len(question), len(answer)) < SHINGLE:
            whole = question + answer
            return any(passage[i : i + len(whole)] == whole for i in range(len(passage)))
        short, long = sorted((question, answer), key=len)
        offsets = {tuple(long[i : i + SHINGLE]): i for i in range(len(long) - SHINGLE + 1)}
        for i in range(len(passage) - SHINGLE + 1):
            offset = offsets.get(tuple(passage[i : i + SHINGLE]))
            if offset is None:
                continue
            if short is answer:
                first = i - offset + len(long)
            else:
                first = i - offset - len(short) - BETWEEN
            if any(passage[j : j + len(short)] == short for j in range(max(first, 0), first + BETWEEN + 1)):
                return True
        return False

    def leaks(self, text: str) -> list[dict]:
        """Items that ``text`` holds, each with its best passage's score and overlap."""
        words = WORD.findall(text.lower())
        size = max(PASSAGE, 2 * self.longest)
        best: dict[int, tuple[float, float]] = {}
        # Passages overlap by the longest item, so each item lies whole in one of them.
        for start in range(0, max(1, len(words) - self.longest), size - self.longest):
            passage = words[start : start + size]
            terms = set(passage)
            if not self.may_hold_an_item(terms):
                continue
            shingles = None
            for place, score in self.search(terms):
                shingles = shingles or _shingles(passage)
                whole, *parts = self.shingles[place]
                overlap = len(whole & shingles) / len(whole)
                enough = overlap >= OVERLAP and all(len(p & shingles) >= PART_OVERLAP * len(p) for p in parts)
                if enough and self._has_short_part(place, passage):
                    best[place] = max(best.get(place, (0.0, 0.0)), (overlap, score))
        found = [{"item_id": self.ids[i], "score": s, "overlap": o} for i, (o, s) in sorted(best.items())]
        if self.lines:
            lines = {tuple(WORD.findall(line)) for line in text.lower().splitlines()}
            short = sorted(item for line in lines & self.lines.keys() for item in self.lines[line])
            found += [{"item_id": item, "score": 1.0, "overlap": 1.0} for item in short]
        return found


def build_indexes(texts: DataFrame, items: DataFrame) -> list[ItemIndex]:
    """Indexes of all ``items`` (item_id, text), each of limited size, for searching ``texts``.

    Items without an id or text are left out.
    """
    usable = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // INDEX_BYTES)
    indexes = []
    for part in range(parts):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        index = ItemIndex(sorted((r["item_id"], r["text"]) for r in rows))
        index.choose_telling_terms(_document_frequency(texts, index.postings.keys()))
        indexes.append(index)
    return indexes


def _document_frequency(texts: DataFrame, terms) -> dict[str, int]:
    """In how many rows of ``texts`` each of ``terms`` occurs."""
    terms = frozenset(terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(terms.intersection(WORD.findall(text.lower())))
        yield pd.DataFrame(counts.items(), columns=["term", "n"], dtype=object)

    counted = texts.where(F.col("text").isNotNull()).select("text").mapInPandas(count, "term string, n long")
    return {r["term"]: r["n"] for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}


def leaked_items(index: ItemIndex):
    """A column function from a text to the items of ``index`` that it holds."""

    @F.pandas_udf(MATCHES)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([index.leaks(t) if isinstance(t, str) else [] for t in texts], dtype=object)

    return find.asNondeterministic()  # so that Spark doesn't run it once for each use


def with_leaks(documents: DataFrame, items: DataFrame, column: str = "leaks") -> DataFrame:
    """``documents`` (with a column text) and, in ``column``, the items that each one holds."""
    found = documents.withColumn(column, F.array().cast(MATCHES))
    for index in build_indexes(documents, items):
        found = found.withColumn(column, F.concat(column, leaked_items(index)("text")))
    return found


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each benchmark item that a document holds: doc_id, item_id, score, overlap."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    found = with_leaks(documents, read_table(spark, tables, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
