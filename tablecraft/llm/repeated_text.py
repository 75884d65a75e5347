"""Removing text that repeats, byte for byte, anywhere in a collection.

A byte goes if some 100-byte string that covers it also starts earlier. All 100-byte windows of a
text are told apart by an anchor, the 32-byte string in the window with the smallest hash, so
equal windows have equal anchors. Neighbouring windows with one anchor form a unit, and two
steps decide them:

1. Digests of units and anchors are exchanged. A unit that occurred before repeats as a whole; an
   anchor that no other unit shares settles that its windows are new.
2. What is left, mostly the borders of repeated passages, is sorted as suffixes that start at the
   anchors. Tasks exchange sorted, front-coded runs and merge them with a loser tree that never
   compares a known common prefix again; suffixes that share an anchor so come out side by
   side, and their windows are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.staging import stage
from tablecraft.sources.tables import read_table

WINDOW, ANCHOR = 100, 32
SPREAD = WINDOW - ANCHOR + 1  # anchors that a window could have, and most windows of a unit
BLOCK = 1 << 18  # windows of a text looked at together
NO_KEY = 2**63 - 1  # texts without a key come after all others
UNITS_AT_ONCE = 50_000

_random = np.random.default_rng(7)
BYTES = _random.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
_tables: list[np.ndarray] = []  # filled once per task


def _powers() -> list[np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    if not _tables:
        for base in (BASE, pow(BASE, -1, 2**64)):
            factors = np.full(BLOCK + WINDOW, base, np.uint64)
            factors[0] = 1
            _tables.append(np.multiply.accumulate(factors))
    return _tables


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums along the last axis, from which the hash of any stretch follows."""
    values = BYTES[data] * _powers()[0][: data.shape[-1]]
    sums = np.zeros((*data.shape[:-1], data.shape[-1] + 1), np.uint64)
    np.cumsum(values, axis=-1, out=sums[..., 1:])
    return sums


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def cut_units(text: bytes) -> np.ndarray:
    """Units of ``text``, one a row: digests of anchor and unit, first window, windows, anchor's place."""
    found = []
    for first in range(0, len(text) - WINDOW + 1, BLOCK):
        data = np.frombuffer(text[first : first + BLOCK + WINDOW - 1], np.uint8)
        sums, inverse = _sums(data), _powers()[1]
        anchors = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: len(data) - ANCHOR + 1])
        # The place in the low bits makes the first of equal hashes the smallest.
        low = np.uint64(2 * BLOCK - 1)
        least, span = (anchors & ~low) | np.arange(len(anchors), dtype=np.uint64), 1
        while 2 * span <= SPREAD:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if span < SPREAD:
            least = np.minimum(least[: span - SPREAD], least[SPREAD - span :])
        place = (least & low).astype(np.int64)
        start = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
        count = np.diff(start, append=len(place))
        units = _mixed((sums[start + count - 1 + WINDOW] - sums[start]) * inverse[start])
        place = place[start]
        columns = [anchors[place].view(np.int64), units.view(np.int64), start + first, count, place + first]
        found.append(np.stack(columns, axis=1))
    return np.concatenate(found) if found else np.zeros((0, 5), np.int64)


def _spans(starts: np.ndarray, counts: np.ndarray) -> bytes:
    """(start, end) pairs of the bytes that runs of windows cover."""
    return np.stack([starts, starts + counts - 1 + WINDOW], axis=1).astype(np.int64).tobytes()


def _per_text(owner: np.ndarray, texts: np.ndarray, **columns) -> Iterator[tuple]:
    """For each text in ``owner`` (places in ``texts``), its key, hash and rows of the columns."""
    order = np.argsort(owner, kind="stable")
    starts = np.flatnonzero(np.diff(owner[order], prepend=-1))
    for rows in np.split(order, starts[1:]) if len(order) else []:
        yield (*map(int, texts[owner[rows[0]]]), {name: values[rows] for name, values in columns.items()})


UNIT_TYPE = "part int, texts binary, units binary"
FOUND_TYPE = "id long, text_hash long, repeated binary, open binary"


def _exchange_digests(texts: DataFrame, parts: int) -> DataFrame:
    """Digests of all units by anchor; of equal units in one batch only the first goes out."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch[["id", "text_hash"]].to_numpy(np.int64)
            units = [cut_units(t) for t in batch["data"]]
            owner = np.repeat(np.arange(len(units)), [len(u) for u in units])
            rows = np.column_stack([np.concatenate(units), owner])
            part = (rows[:, 0].view(np.uint64) >> np.uint64(20)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            ends = np.cumsum(np.bincount(part.astype(np.int64), minlength=parts))
            for i, own in enumerate(np.split(rows[order], ends[:-1])):
                if len(own):
                    here, own[:, 5] = np.unique(own[:, 5], return_inverse=True)
                    yield pd.DataFrame({"part": [i], "texts": [keys[here].tobytes()], "units": [_pack(own)]})

    return texts.mapInPandas(send, UNIT_TYPE)


def _pack(rows: np.ndarray) -> bytes:
    """Digests in 8 bytes each, the other four columns in 4."""
    return rows[:, :2].tobytes() + rows[:, 2:].astype(np.int32).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    n = len(data) // 32
    digests = np.frombuffer(data, np.int64, 2 * n).reshape(n, 2)
    return np.column_stack([digests, np.frombuffer(data, np.int32, offset=16 * n).reshape(n, 4)])


def _compare_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per text: the bytes that repeated units cover, and the units that remain open."""
    texts, units, before = [], [], 0
    for batch in batches:
        for keys, rows in zip(batch["texts"], batch["units"]):
            texts.append(np.frombuffer(keys, np.int64).reshape(-1, 2))
            own = _unpack(rows)
            own[:, 5] += before
            before += len(texts[-1])
            units.append(own)
    if not units:
        return
    texts, units = np.concatenate(texts), np.concatenate(units)
    keys = texts[units[:, 5]]
    units = units[np.lexsort((units[:, 2], keys[:, 1], keys[:, 0], units[:, 1], units[:, 0]))]
    new_anchor = np.diff(units[:, 0], prepend=units[0, 0] - 1) != 0
    new_unit = new_anchor | (np.diff(units[:, 1], prepend=0) != 0)
    group = np.cumsum(new_anchor) - 1
    shared = np.bincount(group, new_unit)[group] > 1
    # Rows that repeat key and text are one text; what repeats at the same place isn't earlier.
    keys = texts[units[:, 5]]
    anew = np.flatnonzero(new_unit)[np.cumsum(new_unit) - 1]
    same = (keys == keys[anew]).all(axis=1) & (units[:, 2] == units[anew, 2])
    rows = []
    for status, mask in (("repeated", ~same), ("open", same & new_unit & shared)):
        chosen = units[mask]
        for key, text_hash, own in _per_text(chosen[:, 5], texts, rows=chosen):
            found = own["rows"]
            packed = _spans(found[:, 2], found[:, 3]) if status == "repeated" else found[:, [0, 2, 3, 4]].tobytes()
            rows.append((key, text_hash, packed if status == "repeated" else None, packed if status == "open" else None))
    yield pd.DataFrame(rows, columns=["id", "text_hash", "repeated", "open"])


def front_code(strings: list[bytes]) -> tuple[bytes, bytes]:
    """Sorted ``strings`` as (common with the one before, own length) pairs and their own ends."""
    pairs, ends, before = np.zeros((len(strings), 2), np.int32), [], b""
    for i, string in enumerate(strings):
        common = common_prefix(before, string, 0)
        pairs[i] = common, len(string) - common
        ends.append(string[common:])
        before = string
    return pairs.tobytes(), b"".join(ends)


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes needn't be looked at."""
    most = min(len(a), len(b))
    if a[known:most] == b[known:most]:
        return most
    while a[known] == b[known]:
        known += 1
    return known


def merge_runs(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge sorted runs of (common with the one before, string, value) into one such run.

    Each string waits with the length of the prefix it shares with the last one put out. Of two
    strings the one with the longer such prefix is smaller; only if they tie is there anything
    to compare, and only behind that prefix.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads = [next(run, None) for run in runs] + [None] * (size - len(runs))
    heads = [head and (0, *head[1:]) for head in heads]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's prefix becomes what it shares with the winner."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        (x, left, _), (y, right, _) = heads[a], heads[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        common = common_prefix(left, right, x)
        winner, loser = (a, b) if left[common:] <= right[common:] else (b, a)
        heads[loser] = (common, *heads[loser][1:])
        return winner, loser

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


RUN_TYPE = "part int, prefixes binary, ends binary, places binary, fronts binary"


def _send_runs(parts: int):
    """Sort the open units of each batch as suffixes from their anchors, in a run per part."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs: dict[int, list] = {}
            for key, text_hash, data, units in batch.itertuples(index=False):
                for anchor, start, count, place in np.frombuffer(units, np.int64).reshape(-1, 4).tolist():
                    suffix, front = data[place : start + count - 1 + WINDOW], data[start:place]
                    part = ((anchor % 2**64) >> 20) % parts
                    runs.setdefault(part, []).append((suffix, front, key, text_hash, start, count))
            for part, run in runs.items():
                run.sort()
                prefixes, ends = front_code([r[0] for r in run])
                places = np.array([(*r[2:], len(r[1])) for r in run], np.int64).tobytes()
                fronts = b"".join(r[1] for r in run)
                yield pd.DataFrame([(part, prefixes, ends, places, fronts)], columns=[c.split()[0] for c in RUN_TYPE.split(", ")])

    return send


def _read_run(prefixes: bytes, ends: bytes, places: bytes, fronts: bytes) -> Iterator[tuple[int, bytes, tuple]]:
    string, end, front_end = b"", 0, 0
    pairs = np.frombuffer(prefixes, np.int32).reshape(-1, 2).tolist()
    for (common, own), place in zip(pairs, np.frombuffer(places, np.int64).reshape(-1, 5).tolist()):
        string = string[:common] + ends[end : end + own]
        end += own
        front = fronts[front_end : front_end + place[4]]
        front_end += place[4]
        yield common, string, (front, *place[:4])


def _repeated_windows(units: list[tuple]) -> Iterator[tuple]:
    """Compare windows of units (group, suffix, (front, key, text hash, start, count))."""
    group = np.array([u[0] for u in units])
    places = np.array([u[2][1:] for u in units], np.int64)
    fronts = np.array([len(u[2][0]) for u in units])
    width = WINDOW + SPREAD - 1
    data = np.frombuffer(b"".join((u[2][0] + u[1]).ljust(width, b"\0") for u in units), np.uint8)
    sums = _sums(data.reshape(len(units), width))
    owners, starts = [], []
    # Equal windows have their anchor at the same distance, so each distance is a matter of its own.
    for distance in range(SPREAD):
        first = fronts - distance  # of the window, within the unit
        rows = np.flatnonzero((first >= 0) & (first < places[:, 3]))
        if len(rows) < 2:
            continue
        first = first[rows]
        hashes = _mixed((sums[rows, first + WINDOW] - sums[rows, first]) * _powers()[1][first])
        at = places[rows, 2] + first
        order = np.lexsort((at, places[rows, 1], places[rows, 0], hashes, group[rows]))
        known = (np.diff(hashes[order]) == 0) & (np.diff(group[rows][order]) == 0)
        later = order[1:][known]
        owners.append(rows[later])
        starts.append(at[later])
    if owners:
        owners, starts = np.concatenate(owners), np.concatenate(starts)
        for key, text_hash, own in _per_text(owners, places[:, :2], starts=starts):
            yield key, text_hash, _spans(own["starts"], np.ones(len(own["starts"]), np.int64))


def _merge_and_compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge all runs of a partition and compare the windows of units that share an anchor."""
    runs = [_read_run(*row[1:]) for batch in batches for row in batch.itertuples(index=False)]
    units, group = [], 0
    columns = ["id", "text_hash", "repeated"]
    before = b""
    for common, suffix, place in merge_runs(runs):
        if before[:ANCHOR] != suffix[:ANCHOR]:
            if len(units) >= UNITS_AT_ONCE:
                yield pd.DataFrame(_repeated_windows(units), columns=columns)
                units = []
            group += 1
        units.append((group, suffix, place))
        before = suffix
    if units:
        yield pd.DataFrame(_repeated_windows(units), columns=columns)


def _remove(data: bytes, spans: list[bytes]) -> tuple[int, int, bytes]:
    """Bytes removed, maximal runs of them, and what is left, for packed (start, end) pairs."""
    pairs = np.concatenate([np.frombuffer(s, np.int64) for s in spans]).reshape(-1, 2) if spans else []
    if not len(pairs):
        return 0, 0, data
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, pairs[:, 0], 1)
    np.add.at(change, pairs[:, 1], -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()


def remove_repeats(texts: DataFrame, with_text: bool = False) -> DataFrame:
    """``texts`` (key, text) without bytes that a repeated 100-byte string covers.

    The string that starts first stays: in the text with the smallest key, or further ahead in
    the same text. Texts are judged as UTF-8; null counts as empty. Texts without a key come
    last. Rows with equal key and text are one text; unequal texts under one key are ordered by
    a hash. Columns: key, n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 and,
    with ``with_text``, kept (the bytes that stay, which may cut a character).
    """
    spark = texts.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = texts.select(
        F.coalesce(F.col("key").cast("long"), F.lit(NO_KEY)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
        F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("data"),
    )
    long_enough = rows.where(F.length("data") >= WINDOW)
    digests = _exchange_digests(long_enough, parts).repartition("part")
    found = stage(digests.mapInPandas(_compare_digests, FOUND_TYPE), "units")
    still_open = found.where("open IS NOT NULL").groupBy("id", "text_hash").agg(F.collect_list("open").alias("open"))
    once = long_enough.join(still_open, ["id", "text_hash"]).dropDuplicates(["id", "text_hash"])
    joined = once.select("id", "text_hash", "data", F.expr("aggregate(open, X'', (a, b) -> a || b)").alias("open"))
    runs = joined.mapInPandas(_send_runs(parts), RUN_TYPE).repartition("part")
    borders = runs.mapInPandas(_merge_and_compare, "id long, text_hash long, repeated binary")
    spans = found.where("repeated IS NOT NULL").select("id", "text_hash", "repeated").unionByName(borders)
    spans = stage(spans.groupBy("id", "text_hash").agg(F.collect_list("repeated").alias("spans")), "repeats")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, data, found in zip(batch["id"], batch["data"], batch["spans"]):
                removed, runs, kept = _remove(data, [] if found is None else list(found))
                out.append((key, len(data), removed, runs, hashlib.sha256(kept).hexdigest(), kept)[: 5 + with_text])
            yield pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][: 5 + with_text])

    kind = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    result = rows.join(spans, ["id", "text_hash"], "left").select("id", "data", "spans").mapInPandas(remove, kind)
    return result.withColumn("id", F.when(F.col("id") != NO_KEY, F.col("id"))).withColumnRenamed("id", "key")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without its repeated text: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    texts = read_table(spark, tables, "documents").select(F.col("doc_id").alias("key"), "text")
    return remove_repeats(texts).withColumnRenamed("key", "doc_id")
