"""Near-duplicate documents by MinHash.

Documents with equal shingle sets form one class from the start. The minima of many universal
hash functions, cut into bands, send classes that may be alike into common buckets; buckets
that share a class form a neighbourhood, found as a connected component. Within each
neighbourhood the full shingle sets are compared, so every link is exact, and the components
of these links are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tablecraft.llm.components import connected_components
from tablecraft.llm.staging import stage
from tablecraft.sources.tables import read_table

# A pair at 0.85 shares no bucket with a probability of (1 - 0.85^8)^32 = 0.00004.
BANDS, ROWS = 32, 8
SHINGLES_PER_BLOCK = 2_000_000  # of a neighbourhood, compared within one task

_random = np.random.default_rng(20)
FACTORS = _random.integers(1, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, BANDS * ROWS, np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``words``-word shingles of ``text``.

    Words are what ASCII white space separates, with A-Z in lower case. A text with fewer
    words has its whole sequence as one shingle; one without words has none.
    """
    hashes = np.fromiter(map(xxh3_64_intdigest, (text or "").encode().lower().split()), np.uint64)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    joined = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        joined = (joined ^ (joined >> np.uint64(29))) * MIX + hashes[i : i + len(joined)]
    return np.unique(joined ^ (joined >> np.uint64(32)))


def bucket_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band, made of the band's hash minima."""
    minima = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 1024):
        hashed = shingles[start : start + 1024, None] * FACTORS + OFFSETS
        np.minimum(minima, hashed.min(axis=0), out=minima)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in minima.reshape(BANDS, ROWS).T:
        keys = (keys ^ (keys >> np.uint64(29))) * MIX + column
    return keys.view(np.int64)


def document_classes(texts: DataFrame, words: int) -> DataFrame:
    """Of each row key, text_hash, n_shingles, class (a digest of the shingle set) and buckets."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, text_hash in batch.itertuples(index=False):
                found = shingle_set(text if isinstance(text, str) else None, words)
                linked = len(found) and isinstance(key, str)
                rows.append((
                    key, text_hash, len(found), xxh3_128_digest(found.tobytes()) if linked else None,
                    bucket_keys(found) if linked else None,
                ))
            yield pd.DataFrame(rows, columns=["key", "text_hash", "n_shingles", "class", "buckets"])

    rows = texts.select(F.col("key").cast("string").alias("key"), "text", F.xxhash64("text").alias("text_hash"))
    sketched = rows.mapInPandas(sketch, "key string, text_hash long, n_shingles long, class binary, buckets array<long>")
    return sketched.withColumn("key", F.col("key").cast("long"))


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of sets with a similarity of ``percent`` or more that connect all that are so linked."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    values, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(inverse, kind="stable")
    holders = owners[order]  # owners of each value, side by side
    ends = np.cumsum(np.bincount(inverse, minlength=len(values)))
    starts = np.concatenate([[0], ends[:-1]])
    shared = ends - starts > 1
    group = np.arange(len(sets))
    links, first = [], 0
    for i, size in enumerate(sizes):
        own = inverse[first : first + size]
        first += size
        own = own[shared[own]]
        if not len(own) or (group == group[i]).all():
            continue
        common = np.bincount(np.concatenate([holders[starts[v] : ends[v]] for v in own]), minlength=len(sets))
        alike = np.flatnonzero(100 * common >= percent * (size + sizes - common))
        for j in alike:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _similar_classes(texts: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between classes whose sets are alike, enough to connect each group."""
    keys = classes.select("class", F.explode("buckets").alias("bucket"))
    leaders = keys.groupBy("bucket").agg(F.min("class").alias("leader"), F.count("*").alias("n"))
    meet = keys.join(leaders.where("n > 1"), "bucket").select(F.col("class").alias("a"), F.col("leader").alias("b"))
    near = connected_components(meet)
    members = near.join(classes.select(F.col("class").alias("node"), "key", "n_shingles"), "node")
    sizes = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / SHINGLES_PER_BLOCK).cast("int").alias("n_blocks")
    )
    # Neighbourhoods too large for one task are cut into blocks; each pair of blocks is a unit.
    block = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    placed = members.join(sizes, "component").select("component", "node", "key", block.alias("block"), "n_blocks")
    units = placed.select(
        "node", "key", "component", "block", other
    ).select("node", "key", "component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    with_text = texts.where(F.col("key").isNotNull()).join(units, "key").select("component", "x", "y", "node", "text")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = {}
        for node, text in zip(group["node"], group["text"]):
            shingles = shingle_set(text if isinstance(text, str) else None, words)
            if xxh3_128_digest(shingles.tobytes()) == bytes(node):  # not another text under the same key
                found[bytes(node)] = shingles
        nodes = list(found)
        links = link_sets(list(found.values()), percent) if len(nodes) > 1 else []
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["a", "b"])

    return with_text.groupBy("component", "x", "y").applyInPandas(compare, "a binary, b binary")


def near_duplicates(texts: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of rows of ``texts`` (key, a whole number, and text) that are near-duplicates.

    Two rows are linked when their sets of ``words``-word shingles have a Jaccard similarity
    of at least ``percent`` / 100. Columns: key, text_hash, n_shingles, component (the smallest
    key that links lead to). Rows without words are linked with nothing, nor are rows without a key,
    whose component is null. Rows may repeat; each gives a row.
    """
    sketched = stage(document_classes(texts, words), "sketches")
    classes = sketched.where(F.col("class").isNotNull()).groupBy("class").agg(
        F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets")
    )
    classes = stage(classes, "classes")
    linked = connected_components(stage(_similar_classes(texts, classes, words, percent), "links"))
    grouped = linked.join(classes.select(F.col("class").alias("node"), "key"), "node")
    smallest = grouped.groupBy("component").agg(F.min("key").alias("smallest"))
    by_class = classes.select("class", "key").join(
        linked.join(smallest, "component").select(F.col("node").alias("class"), "smallest"), "class", "left"
    ).select("class", F.coalesce("smallest", "key").alias("component"))
    return sketched.join(by_class, "class", "left").select(
        "key", "text_hash", "n_shingles", F.coalesce("component", "key").alias("component")
    )


def keep_one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` (doc_id, text and any more) without near-duplicates of a smaller id.

    Of rows that repeat both id and text, one stays. Documents without an id all stay.
    """
    groups = near_duplicates(documents.select(F.col("doc_id").alias("key"), "text"), words, percent)
    # Names longer than any that documents have, so that none of them clashes.
    own = "_" * max(map(len, documents.columns))
    kept = groups.where(F.col("key") == F.col("component")).groupBy("key", "text_hash").count()
    kept = stage(kept.withColumnsRenamed({"key": f"{own}id", "text_hash": f"{own}hash"}), "kept")
    same = (F.col("doc_id") == F.col(f"{own}id")) & (F.xxhash64(documents["text"]) == F.col(f"{own}hash"))
    once = documents.join(kept.where("count = 1"), same, "left_semi")
    result = once.unionByName(documents.where(F.col("doc_id").isNull()))
    repeated = kept.where("count > 1")
    if not repeated.isEmpty():
        again = documents.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
        result = result.unionByName(again)
    return result


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent.

    Columns: doc_id, n_shingles, component_id, kept (true for the smallest id of a group).
    """
    texts = read_table(spark, tables, "documents").select(F.col("doc_id").alias("key"), "text")
    return near_duplicates(texts, words=3, percent=85).select(
        F.col("key").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("key").eqNullSafe(F.col("component")).alias("kept"),
    )
