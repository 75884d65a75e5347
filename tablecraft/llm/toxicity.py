"""Toxicity scores that see through disguised spelling.

Disguised words ("1d10t", "i d i o t", "idiooot") are read as a noisy channel: each written
character may stand for itself, for the letters it resembles, for a repeated letter or for
nothing, at a cost, and the cheapest reading under a character language model is found by
the Viterbi algorithm. The restored text is then scored with weighted words and word
beginnings, learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Container, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.near_duplicates import bucket_keys, shingle_set
from tablecraft.llm.staging import stage
from tablecraft.sources.tables import read_table

THRESHOLD = 0.7
SAMPLE = 12_000  # labelled documents of either class that the scores are learned from
FEWEST = 5  # toxic sample documents that an entry of the list must occur in
# Of an entry's log-likelihood ratio statistic (chi-squared, one degree of freedom): chance alone
# exceeds it once in 130,000 entries.
LEAST_EVIDENCE = 20.0

# Characters that are written in place of letters.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
# Of taking a character for a letter, of leaving it out, and of writing a letter twice.
LOOKALIKE_COST, DROP_COST, REPEAT_COST = 1.0, 8.0, 4.0
LISTED_COST = 7.0  # of a listed word among letters that are set apart; others cost their letters
LONGEST = 40  # letters of a word looked for among these
SYMBOLS = "!|@+$€"  # lookalikes that may as well be punctuation, the likeliest first
_SIGN = rf"(?:[^\W_]|[{re.escape(SYMBOLS)}])"
_GAP = r"[\s._*-]{1,3}"
DISGUISED = re.compile(
    rf"(?<![^\W_])(?P<spaced>(?:{_SIGN}{_GAP}){{2,}}{_SIGN})(?![^\W_])"  # single characters set apart
    rf"|(?<![^\W_])(?<![{re.escape(SYMBOLS)}])"
    rf"[^\W\d_]*(?:[{re.escape(''.join(LOOKALIKES))}]|([^\W\d_])\2\2){_SIGN}*"  # a lookalike or a letter three times
)
_NEEDS_READING = re.compile(rf"[{re.escape(''.join(LOOKALIKES))}]|(.)\1\1")
_SPLITS = [re.compile(f"[{re.escape(SYMBOLS[:n])}]+") for n in range(1, len(SYMBOLS) + 1)]
WORD = re.compile(r"[^\W\d_]+")
LETTERS = 28  # a to z, any other letter, and what stands between words


def _letter_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    latin = (points >= 97) & (points <= 122)
    other = (points >= 192) & ~latin
    return np.where(latin, points - 96, np.where(other, LETTERS - 1, 0)).astype(np.int32)


def letter_model(texts: DataFrame) -> np.ndarray:
    """Costs (negative log-likelihoods) of a letter after two others, from all of ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LETTERS**3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for start in range(0, len(text), 1 << 20):
                    c = _letter_codes(text[max(0, start - 2) : start + (1 << 20)])
                    total += np.bincount((c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], minlength=LETTERS**3)
        yield pd.DataFrame({"letters": np.flatnonzero(total), "n": total[total > 0]})

    counted = texts.where(F.length("text") > 2).select("text").mapInPandas(count, "letters int, n long")
    counts = np.full(LETTERS**3, 0.1)  # at most 28^3 rows come back
    for row in counted.groupBy("letters").agg(F.sum("n").alias("n")).collect():
        counts[row["letters"]] += row["n"]
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


def read_disguised(written: str, costs: np.ndarray) -> str:
    """The cheapest reading of ``written``, a word without its disguise."""
    # Best cost and reading for each pair of last letters; a reading is (reading before, letter).
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for character in re.sub(r"(\w)\1{2,}", r"\1\1", written.lower()):
        steps: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        if character.isalpha():
            options = [(character, 0.0)]
        else:
            options = [(letter, LOOKALIKE_COST) for letter in LOOKALIKES.get(character, "")]
        for (first, second), (cost, reading) in paths.items():
            ways = []
            if not character.isalpha():
                ways.append((cost + (DROP_COST if options else 0.0), reading, (first, second)))
            if reading and any(reading[1] == letter for letter, _ in options):
                ways.append((cost + REPEAT_COST, reading, (first, second)))
            for letter, price in options:
                code = ord(letter) - 96 if "a" <= letter <= "z" else LETTERS - 1
                ways.append((cost + price + costs[first, second, code], (reading, letter), (second, code)))
            for way, text, state in ways:
                if state not in steps or way < steps[state][0]:
                    steps[state] = way, text
        paths = steps
    end = min(paths, key=lambda state: paths[state][0] + costs[state[0], state[1], 0])
    letters, reading = [], paths[end][1]
    while reading:
        reading, letter = reading
        letters.append(letter)
    return "".join(reversed(letters))


def part_words(letters: str, costs: np.ndarray, listed: Container[str]) -> list[str]:
    """The cheapest division of ``letters`` into words, of which those in ``listed`` are cheap."""
    codes = _letter_codes(letters)
    spelled = np.zeros(len(codes) + 1)  # cost of the letters up to each place, but for the first two
    spelled[3:] = np.cumsum(costs[codes[:-2], codes[1:-1], codes[2:]])
    best, starts = [0.0], [0]
    for end in range(1, len(codes) + 1):
        ways = []
        for start in range(max(0, end - LONGEST), end):
            first = codes[start]
            if end - start == 1:
                price = costs[0, 0, first] + costs[0, first, 0]
            else:
                price = costs[0, 0, first] + costs[0, first, codes[start + 1]] + costs[codes[end - 2], codes[end - 1], 0]
                price += spelled[end] - spelled[start + 2]
            if price > LISTED_COST and any(e in listed for e in _entries(letters[start:end])):
                price = LISTED_COST
            ways.append((best[start] + price, start))
        cost, start = min(ways)
        best.append(cost)
        starts.append(start)
    words, end = [], len(codes)
    while end:
        words.append(letters[starts[end] : end])
        end = starts[end]
    return words[::-1]


def _readings(match: re.Match, costs: np.ndarray, listed: Container[str]) -> str:
    """All readings of a disguised word or of single characters set apart."""
    written = match[0]
    if match["spaced"]:
        if not re.search(r"[^\d\s._*-]", written):  # numbers
            return ""
        # Gaps wider than the narrowest part words, but may also be there to mislead.
        narrow = min(map(len, re.findall(_GAP, written)))
        parts = re.sub(_GAP, lambda gap: "" if len(gap[0]) == narrow else " ", written).split()
        joined = [read_disguised(part, costs) for part in dict.fromkeys([*parts, "".join(parts)])]
        return " ".join(word for letters in joined for word in (letters, *part_words(letters, costs, listed)))
    # A symbol may be a letter or stand beside the word, as in "1d10t!".
    parts = {written: None} | {part: None for split in _SPLITS for part in split.split(written)}
    return " ".join(read_disguised(p, costs) for p in parts if _NEEDS_READING.search(p) and not p.isdigit())


def restore(text: str, costs: np.ndarray, known: dict[str, str], listed: Container[str] = ()) -> str:
    """``text`` in lower case with its disguised words followed by their readings.

    ``known`` keeps readings from call to call, all with the same ``costs`` and ``listed``.
    """

    def reading(match: re.Match) -> str:
        written = match[0]
        if written.isdigit():
            return written
        if len(written) > 60:  # too rare to be worth keeping
            return f"{written} {_readings(match, costs, listed)}"
        if written not in known:
            if len(known) > 100_000:
                known.clear()
            known[written] = f"{written} {_readings(match, costs, listed)}"
        return known[written]

    return DISGUISED.sub(reading, text.lower())


def _entries(word: str) -> list[str]:
    """The word, with double letters as one, and its beginnings (with a trailing *)."""
    word = re.sub(r"(.)\1+", r"\1", word)
    return [word, *(f"{word[:n]}*" for n in range(4, min(len(word), 9)))]


class ToxicityModel:
    """A weighted list of words and beginnings, and the letter model that restores text."""

    def __init__(self, costs: np.ndarray, prior: float, weights: dict[str, float]):
        self.costs, self.prior, self.weights = costs, prior, weights
        self._readings: dict[str, str] = {}
        self._words: dict[str, float] = {}

    def score(self, text: str | None) -> float:
        """0 to 1; a null or empty text has the score of one without any listed word."""
        total = self.prior
        for word in set(WORD.findall(restore(text or "", self.costs, self._readings, self.weights))):
            weight = self._words.get(word)
            if weight is None:
                if len(self._words) > 300_000:
                    self._words.clear()
                weight = max((self.weights.get(e, 0.0) for e in _entries(word)), default=0.0)
                self._words[word] = weight
            total += weight
        return 1 / (1 + math.exp(-min(total, 30.0)))

    def __reduce__(self):
        return ToxicityModel, (self.costs, self.prior, self.weights)


def labelled_sample(texts: DataFrame, labels: DataFrame, size: int = SAMPLE) -> DataFrame:
    """Texts of up to ``size`` toxic and ``size`` other labelled keys, picked by a hash."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("key").isNotNull())
    known = known.groupBy("key").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("key")
    parts = [known.where(F.col("toxic") == c).orderBy(order, "key").limit(size) for c in (0, 1)]
    picked = parts[0].unionByName(parts[1])  # at most 2 * size short rows, so it can be broadcast
    return texts.where(F.col("text").isNotNull()).join(F.broadcast(picked), "key").select("text", "toxic")


def without_near_copies(texts: DataFrame) -> DataFrame:
    """One of each group of near copies in ``texts`` (text), a sample of limited size."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            buckets = [bucket_keys(s) if len(s := shingle_set(t, 3)) else [] for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "buckets": buckets})

    texts = texts.select("text", F.xxhash64("text").alias("id"))
    group: dict[int, int] = {}

    def leader(node: int) -> int:
        while group.setdefault(node, node) != node:
            group[node] = node = group[group[node]]
        return node

    first: dict[int, int] = {}  # document of each bucket
    for row in texts.mapInPandas(sketch, "id long, buckets array<long>").toLocalIterator():
        leader(row["id"])
        for bucket in row["buckets"]:
            a, b = leader(row["id"]), leader(first.setdefault(bucket, row["id"]))
            group[max(a, b)] = min(a, b)
    kept = texts.sparkSession.createDataFrame([(i,) for i in group if group[i] == i], "id long")
    return texts.join(F.broadcast(kept), "id").select("text")


def evidence(n: int, n_toxic: int, in_clean: int, n_clean: int) -> float:
    """How surely an entry is commoner in toxic documents (n of n_toxic) than in clean ones.

    The log-likelihood ratio statistic of its occurrences, 0 if it is not commoner.
    """
    expected = (n + in_clean) * n_toxic / max(n_toxic + n_clean, 1)
    if n <= expected:
        return 0.0
    others = in_clean * math.log(in_clean / (n + in_clean - expected)) if in_clean else 0.0
    return 2 * (n * math.log(n / expected) + others)


def fit_toxicity(texts: DataFrame, labels: DataFrame, costs: np.ndarray) -> ToxicityModel:
    """Learn from ``texts`` (key, text) and ``labels`` (key, toxic as 0 or 1)."""
    sample = stage(labelled_sample(texts, labels).distinct().repartition(64), "toxicity-sample")
    # Near copies would make chance words of one toxic document look like evidence from many.
    toxic = stage(without_near_copies(sample.where("toxic = 1")).repartition(64), "toxicity-toxic")
    clean = sample.where("toxic = 0").select("text")
    n_toxic, n_clean = toxic.count(), clean.count()
    n_labels = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    prior = math.log((n_labels.get(1, 0) + 1) / (n_labels.get(0, 0) + 1))

    def found(text: str, readings: dict[str, str]) -> set[str]:
        return {e for w in set(WORD.findall(restore(text, costs, readings))) for e in _entries(w)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        readings: dict[str, str] = {}
        for batch in batches:
            for text in batch["text"]:
                counts.update(found(text, readings))
        yield pd.DataFrame(counts.items(), columns=["entry", "n"], dtype=object)

    def counted(texts: DataFrame, name: str) -> DataFrame:
        return texts.mapInPandas(count, "entry string, n long").groupBy("entry").agg(F.sum("n").alias(name))

    # Log-likelihood ratio of meeting an entry in a toxic and in another document.
    ratio = lambda n, other: math.log((n + 0.5) / (n_toxic + 1)) - math.log((other + 0.5) / (n_clean + 1))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            strong = [
                ratio(n, other) + prior > 1 and evidence(n, n_toxic, other, n_clean) >= LEAST_EVIDENCE
                for n, other in zip(batch["in_toxic"], batch["in_clean"])
            ]
            yield batch[np.array(strong, bool)]

    often = counted(toxic, "in_toxic").where(F.col("in_toxic") >= FEWEST).join(counted(clean, "in_clean"), "entry", "left")
    judged = often.na.fill(0, ["in_clean"]).mapInPandas(judge, "entry string, in_toxic long, in_clean long")
    strong = {r["entry"]: (r["in_toxic"], r["in_clean"]) for r in judged.collect()}
    in_clean = Counter({e: other for e, (_, other) in strong.items()})
    proven = lambda e, n: evidence(n, n_toxic, in_clean[e], n_clean) >= LEAST_EVIDENCE

    def find_strong(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        readings: dict[str, str] = {}
        for batch in batches:
            yield pd.DataFrame({"entries": [sorted(strong.keys() & found(text, readings)) for text in batch["text"]]})

    documents = [r["entries"] for r in toxic.mapInPandas(find_strong, "entries array<string>").collect()]
    return ToxicityModel(costs, prior, {e: ratio(*strong[e]) for e in _explaining(documents, in_clean, proven)})


def _explaining(
    documents: list[list[str]], in_clean: Counter[str], proven: Callable[[str, int], bool], times: int = 6
) -> list[str]:
    """Entries picked one by one, each the one that explains most documents.

    A document explained ``times`` times counts no more. Entries are left out for which the
    documents that still count are no proof (``proven``), however many or few these are.
    """
    holders: defaultdict[str, set[int]] = defaultdict(set)
    for i, entries in enumerate(documents):
        for entry in entries:
            holders[entry].add(i)
    left = [times] * len(documents)
    picked = []
    while holders:
        best = max(holders, key=lambda e: (len(holders[e]) - in_clean[e], e[-1] != "*", len(e), e))
        explained = holders.pop(best)
        if len(explained) < FEWEST or not proven(best, len(explained)):
            continue
        picked.append(best)
        stem = best.rstrip("*")
        for entry in [e for e in holders if e.startswith(stem) or stem.startswith(e.rstrip("*"))]:
            del holders[entry]
        for i in explained:
            left[i] -= 1
            if not left[i]:
                for entry in documents[i]:
                    if entry in holders:
                        holders[entry].discard(i)
    return picked


def toxicity_score(model: ToxicityModel):
    """A column function from a text (null taken as empty) to its score."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t if isinstance(t, str) else None) for t in texts], dtype=float)

    return score.asNondeterministic()  # so that Spark doesn't run it once for each use


def _held_out(key) -> F.Column:
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def document_toxicity_model(spark: SparkSession, documents: DataFrame, tables: str) -> ToxicityModel:
    """Fitted to two thirds of the labels, by a checksum of the id."""
    labels = read_table(spark, tables, "labels").select(F.col("doc_id").alias("key"), "toxic")
    texts = documents.select(F.col("doc_id").alias("key"), "text")
    return fit_toxicity(texts, labels.where(~_held_out(F.col("key"))), letter_model(texts))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document.

    Columns: doc_id, held_out (a third, whose labels taught nothing), score (0 to 1) and
    predicted (1 from a score of 0.7).
    """
    documents = read_table(spark, tables, "documents")
    model = document_toxicity_model(spark, documents, tables)
    return documents.select("doc_id", toxicity_score(model)("text").alias("score")).select(
        "doc_id",
        _held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
