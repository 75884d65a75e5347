"""Language identification with string kernels.

Two texts are alike when they share many character n-grams: the kernel counts the n-grams
(one to three letters, blended) that occur in both, each once however often it occurs, over
the geometric mean of how many either has. A small set of landmark texts stands in for the
kernel matrix of the whole sample (Nyström), and one ridge regression per language is solved
on it. As this kernel is a product of presence vectors, landmarks and coefficients fold into
one weight per n-gram and language, so a batch of documents is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 1 << 17  # n-grams are told apart by a 17-bit hash
BLOCK = 1 << 20  # characters looked at together, whatever a text's length
TEXTS_PER_LANGUAGE = 250  # of the sample that the model is fitted to
LANDMARKS_PER_LANGUAGE = 50
RIDGE = 1e-3


_letters: list[np.ndarray] = []  # filled once per task


def letter_table() -> np.ndarray:
    """For each code point itself if it is a letter, else 0."""
    if not _letters:
        points = np.arange(0x110000, dtype=np.uint32)
        points[[not chr(c).isalpha() for c in range(0x110000)]] = 0
        _letters.append(points)
    return _letters[0]


def ngram_presence(text: str) -> np.ndarray | None:
    """Which n-gram buckets ``text`` has; None if it has no letter."""
    present = np.zeros(BUCKETS, bool)
    letters = False
    for start in range(0, len(text), BLOCK):
        block = text[max(0, start - 2) : start + BLOCK].lower()
        one = letter_table()[np.frombuffer(block.encode("utf-32-le", "replace"), np.uint32)]
        letters = letters or bool(one.any())
        one *= np.uint32(2654435761)
        two = (one[:-1] ^ (one[1:] >> np.uint32(7))) * np.uint32(2246822519)
        three = (two[:-1] ^ (one[2:] >> np.uint32(5))) * np.uint32(3266489917)
        for grams in (one, two, three):
            present[grams >> np.uint32(15)] = True
    return present if letters else None


@dataclass
class LanguageModel:
    languages: list[str]
    buckets: np.ndarray  # the n-grams that landmarks have
    weights: np.ndarray  # of each such n-gram for each language

    @classmethod
    def fit(cls, sample: list[tuple[str, bytes]]) -> LanguageModel:
        """Fit to (language, packed presence vector) pairs."""
        languages = sorted({language for language, _ in sample})
        unpack = lambda packed: np.unpackbits(np.frombuffer(packed, np.uint8)).view(bool)
        landmarks = []
        for language in languages:
            own = [packed for lang, packed in sample if lang == language]
            landmarks += [unpack(packed) for packed in own[:LANDMARKS_PER_LANGUAGE]]
        buckets = np.flatnonzero(np.any(landmarks, axis=0)) if landmarks else np.zeros(0, int)
        if not len(buckets):
            return cls([], buckets, np.zeros((0, 0), np.float32))

        def unit(rows: list[np.ndarray]) -> np.ndarray:
            return np.array([row[buckets] / np.sqrt(row.sum()) for row in rows], np.float32)

        marks = unit(landmarks)
        kernel = np.concatenate([unit([unpack(packed)]) @ marks.T for _, packed in sample]).astype(float)
        among = (marks @ marks.T).astype(float)
        names = np.array([language for language, _ in sample])
        targets = np.where(names[:, None] == np.array(languages), 1.0, -1.0)
        balance = 1 / np.array([(names == name).sum() for name in names])
        left = (kernel.T * balance) @ kernel + RIDGE * among + 1e-9 * np.eye(len(among))
        coefficients = np.linalg.solve(left, (kernel.T * balance) @ targets)
        return cls(languages, buckets, (marks.T @ coefficients).astype(np.float32))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text."""
        found, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        for start in range(0, len(texts), 64) if self.languages else []:
            vectors = {
                i: present
                for i, text in enumerate(texts[start : start + 64], start)
                if text and (present := ngram_presence(text)) is not None
            }
            if not vectors:
                continue
            rows = np.array([v[self.buckets] for v in vectors.values()], np.float32)
            sizes = np.sqrt([np.count_nonzero(v) for v in vectors.values()])
            outputs = (rows @ self.weights) / sizes[:, None]
            for i, output in zip(vectors, outputs):
                best = int(output.argmax())
                found[i] = self.languages[best]
                scores[i] = float(np.clip((output[best] + 1) / 2, 0, 1))
        return found, scores


def fit_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model of the languages in ``labelled`` (columns key, text, lang).

    At most ``per_language`` texts of each language are used, picked by a hash of the key.
    Rows without a language, or whose text has no letter, teach nothing.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel.fit([])
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 3 * per_language / n))])
    order = F.xxhash64(F.col("key"))
    likely = usable.where(F.pmod(order, F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(order, "text"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            present = [np.packbits(ngram_presence(t)).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "present": present})

    sample = likely.select("lang", "text", place.alias("place")).where(F.col("place") <= per_language)
    rows = sample.select("lang", "text").mapInPandas(pack, "lang string, present binary").collect()
    return LanguageModel.fit(sorted((r["lang"], bytes(r["present"])) for r in rows))


def predict_languages(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) for each row of ``texts`` (key, text).

    A text that is null or has no letter gets the language ``und`` and score 0.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, scores = model.predict([t if isinstance(t, str) else None for t in batch["text"]])
            yield pd.DataFrame({"key": batch["key"], "lang_pred": found, "score": scores})

    kind = texts.schema["key"].dataType.simpleString()
    return texts.select("key", "text").mapInPandas(predict, f"key {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document.

    Columns: doc_id, held_out, lang_pred, score. A quarter of the documents, by a checksum
    of their id, is held out of the fitting so that accuracy can be measured on it.
    """
    documents = read_table(spark, tables, "documents").select(F.col("doc_id").alias("key"), "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("key").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(documents.where(~held_out))
    # The key may be null, which pandas can't hold beside whole numbers: carry it as text.
    found = predict_languages(documents.select(F.col("key").cast("string").alias("key"), "text"), model)
    return found.select(
        F.col("key").cast("long").alias("doc_id"),
        F.coalesce(F.crc32("key") % 4 == 2, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )
