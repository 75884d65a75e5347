"""Stretches of text that repeat themselves: looped phrases, lines pasted over and over.

A run is a stretch of words in which each word equals the one a period before it, three times
the period and 24 words long at least, and as long as it can be. Every document is cut into
overlapping tiles for each octave of periods (up to 15 words, 16 to 31, 32 to 63 and so on),
whose size grows with the period. A tile is searched around one boundary between words, where
Z-functions tell how far the text repeats to either side at every distance. Spark then joins
what neighbouring tiles found of one run.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablecraft.llm.staging import stage

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST_WORDS, LEAST_TURNS = 24, 3  # of a run
GRAM = 8  # consecutive words that repeat where a run passes a boundary
SMALLEST = 8  # words between the boundaries of the first octave
TILE_BYTES = 8 << 20  # of tiles handed on at once


def _octaves(n: int) -> Iterator[tuple[int, int, int]]:
    """Step between boundaries, and the least and greatest period, of each octave in n words."""
    step = SMALLEST
    while n >= LEAST_WORDS and (step == SMALLEST or LEAST_TURNS * step <= n):
        yield step, 1 if step == SMALLEST else step, 2 * step - 1
        step *= 2


def tiles(words: list[str]) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Step, start, boundary and word codes of each tile around which a run may pass.

    Boundaries are so close that every run has one with a period and GRAM words to its right;
    there the next GRAM words return after a period. Left out are tiles in which they don't,
    and those whose words repeat with a shorter period, which an earlier octave finds.
    """
    n = len(words)
    if n < LEAST_WORDS:
        return
    codes = pd.factorize(np.array(words, object))[0].astype(np.int64)
    m = n - GRAM + 1
    factors = np.random.default_rng(1).integers(1, 2**63, GRAM, np.int64)
    grams = sum(codes[i : i + m] * factors[i] for i in range(GRAM))
    order = np.argsort(grams, kind="stable")
    returns = grams[order[1:]] == grams[order[:-1]]
    if not returns.any():
        return
    group = np.empty(m, np.int64)
    group[order] = np.concatenate([[0], np.cumsum(~returns)])
    places = group[order] * (n + 1) + order  # of all grams, sorted
    distance = np.zeros(m, np.int64)  # to the next occurrence of a gram, 0 if there is none
    distance[order[:-1][returns]] = np.diff(order)[returns]
    ends = np.append(np.flatnonzero(np.diff(distance)), m - 1)  # of stretches with one distance
    for step, low, high in _octaves(n):
        at = np.arange(0, m, step)
        at = at[distance[at] > 0]
        following = np.searchsorted(places, group[at] * (n + 1) + at + low)
        passes = places[np.minimum(following, m - 1)] <= group[at] * (n + 1) + at + high
        passes &= following < m
        if low > 1:
            same = ends[np.searchsorted(ends, at)] - at + 1
            passes &= (distance[at] > step // 2) | (same + GRAM - 1 < 2 * step)
        for boundary in at[passes].tolist():
            start = max(0, boundary - step)
            yield step, start, boundary - start, codes[start : boundary + 4 * step + GRAM].astype(np.int32)


def repeats_from_start(values: list[int]) -> list[int]:
    """The Z-function: for each place, how many values from there on equal the first ones."""
    n = len(values)
    z, left, right = [0] * n, 0, 0
    for i in range(1, n):
        length = min(right - i, z[i - left]) if i < right else 0
        while i + length < n and values[length] == values[i + length]:
            length += 1
        if i + length > right:
            left, right = i, i + length
        z[i] = length
    return z


def solve_tile(step: int, boundary: int, codes: np.ndarray) -> list[tuple[int, int, int]]:
    """Period, start and end of what the tile shows of each run that passes its boundary."""
    after = codes[boundary:].tolist()
    right = repeats_from_start(after)
    low, high = 1 if step == SMALLEST else step, min(2 * step, len(after)) - 1
    periods = [p for p in range(low, high + 1) if right[p] >= GRAM]
    if not periods:
        return []
    before = codes[:boundary][::-1].tolist()
    left = repeats_from_start([*before, -1, *codes[: boundary + high][::-1].tolist()])
    found = []
    for p in periods:
        # A period made of several equal parts is not the smallest one.
        if any(p % part == 0 and right[part] >= p - part for part in range(1, p // 2 + 1)):
            continue
        found.append((p, boundary - left[boundary + 1 + high - p], boundary + p + right[p]))
    return found


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document, with its text only if it has tiles, and a row per tile."""

    def rows(columns: dict, n: int, types: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in types], schema=types
        )

    for batch in batches:
        row, key, text = (batch.column(batch.schema.get_field_index(c)) for c in ("row", "key", "text"))
        types = pa.schema([
            ("row", pa.int64()), ("key", key.type), ("text", pa.string()), ("plain_sha256", pa.string()),
            ("step", pa.int32()), ("start", pa.int64()), ("boundary", pa.int32()), ("codes", pa.binary()),
        ])
        texts, digests, found, size = [], [], [], 0
        for number, value in zip(row.to_pylist(), text):
            value = value.as_py() or ""
            words = WORD.findall(value)
            n = 0
            for n, (step, start, boundary, codes) in enumerate(tiles(words), 1):
                found.append((number, step, start, boundary, codes.tobytes()))
                size += codes.nbytes
                if size > TILE_BYTES:
                    yield rows(dict(zip(("row", "step", "start", "boundary", "codes"), zip(*found))), len(found), types)
                    found, size = [], 0
            texts.append(value if n else None)
            digests.append(None if n else hashlib.sha256(" ".join(words).encode()).hexdigest())
        if found:
            yield rows(dict(zip(("row", "step", "start", "boundary", "codes"), zip(*found))), len(found), types)
        columns = {"row": row.to_pylist(), "text": texts, "plain_sha256": digests}
        documents = rows(columns, len(texts), types)
        yield documents.set_column(1, types.field("key"), key)


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for row, step, start, boundary, codes in batch.itertuples(index=False):
            for period, first, end in solve_tile(step, boundary, np.frombuffer(codes, np.int32)):
                found.append((row, period, start + first, start + end))
        yield pd.DataFrame(found, columns=["row", "period", "start", "end"], dtype="int64")


def _joined(fragments: DataFrame) -> DataFrame:
    """Whole runs (row, period, start, end) of fragments, which share a period if of one run."""
    along = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True)).cast("int")
    runs = fragments.distinct().withColumn("begins", begins).withColumn("run", F.sum("begins").over(along))
    runs = runs.groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start")
    return runs.where((length >= LEAST_WORDS) & (length >= LEAST_TURNS * F.col("period")))


@F.pandas_udf(StringType())
def without_returns(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """Words of each text joined by one space, but for those from one place to another."""

    def kept(text: str, places: np.ndarray) -> str:
        words = WORD.findall(text)
        keep = np.ones(len(words), bool)
        for start, end in zip(places[::2].tolist(), places[1::2].tolist()):
            keep[start:end] = False
        return " ".join([word for word, stays in zip(words, keep.tolist()) if stays])

    return pd.Series([kept(t, p) for t, p in zip(texts, dropped)], dtype=object)


def dropped_places(runs: Column) -> Column:
    """For ``without_returns``: where each run's second turn starts and where the run ends."""
    return F.flatten(F.transform(runs, lambda r: F.array(r["start"] + r["period"], r["start"] + r["length"])))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The runs of every text in ``documents`` (key, text).

    Columns: key, runs (start as a word number from 0, period and length, ordered by start and
    period) and collapsed_sha256, the digest of the text's words joined by one space with only
    the first turn of each run. ``without_returns`` gives that text. Null texts count as empty
    ones, which have no words and no runs. Rows stay apart whatever key they have.
    """
    key_type = documents.schema["key"].dataType.simpleString()
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "key", "text")
    read = stage(
        rows.mapInArrow(
            _read_documents,
            f"row long, key {key_type}, text string, plain_sha256 string, step int, start long, boundary int, codes binary",
        ),
        "runs-tiles",
    )
    dealt = read.where("step IS NOT NULL").select("row", "step", "start", "boundary", "codes").repartition("row", "step", "start")
    fragments = dealt.mapInPandas(_solve, "row long, period long, start long, end long")
    run = F.struct("start", "period", (F.col("end") - F.col("start")).alias("length"))
    runs = _joined(fragments).groupBy("row").agg(F.array_sort(F.collect_list(run)).alias("runs"))
    none = F.array().cast("array<struct<start:bigint,period:bigint,length:bigint>>")
    texts = read.where("step IS NULL AND text IS NOT NULL").select("row", "key", "text").join(runs, "row", "left")
    texts = texts.withColumn("runs", F.coalesce("runs", none))
    searched = texts.select("key", "runs", F.sha2(without_returns("text", dropped_places(F.col("runs"))), 256).alias("collapsed_sha256"))
    plain = read.where("step IS NULL AND text IS NULL").select("key", none.alias("runs"), F.col("plain_sha256").alias("collapsed_sha256"))
    return searched.unionByName(plain)
