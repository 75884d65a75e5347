"""Preparing a text corpus for training, from raw documents to token ids.

Each stage is a function of (spark, documents, tables folder). All but the last return the
documents that go on, with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm import decontamination, near_duplicates, piece_tokens, secrets, toxicity
from tablecraft.llm.staging import stage
from tablecraft.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity.document_toxicity_model(spark, docs, tables)
    return docs.where(toxicity.toxicity_score(model)("text") < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 percent."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = "_leaks"
    while leaks in docs.columns:
        leaks += "_"
    found = decontamination.with_leaks(docs, read_table(spark, tables, "benchmark"), leaks)
    return found.where(F.size(leaks) == 0).drop(leaks)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced and their lengths, if given, kept right."""
    clean = secrets.without_secrets(secrets.fit_ratios(docs))("text")
    cleaned = docs.withColumn("text", clean)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of every document: doc_id, n_tokens, ids."""
    encoded = piece_tokens.encode_texts(docs, piece_tokens.read_model())
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table of documents, each stage's result written in between."""
    docs = read_table(spark, tables, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables), name.replace(" ", "-"))
    return docs
