"""Each stage of the pipeline drops or changes what it should, and nothing else."""

import pytest

import corpus_pipeline as pipeline

STAGES = dict(pipeline.STAGES)


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def test_toxic_documents_go_and_clean_ones_stay(spark, documents, sf001):
    kept = {r["doc_id"] for r in STAGES["toxicity"](spark, documents, sf001).select("doc_id").collect()}
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("toxic IS NOT NULL").collect()
    toxic = {r["doc_id"] for r in labels if r["toxic"]}
    # The few toxic documents in other languages share no words to learn from.
    english = toxic & {r["doc_id"] for r in documents.where("lang = 'en'").select("doc_id").collect()}
    assert english and len(english & kept) <= 0.1 * len(english)
    clean = {r["doc_id"] for r in labels} - toxic
    assert len(clean & kept) >= 0.98 * len(clean)


def test_odd_rows_pass_all_stages(spark, sf001):
    # Made up for this test, the secret included.
    text = "some words that are long enough to count here and "
    rows = [
        (1, text + "one", 7), (2, text * 3, 7), (3, text * 3, 7), (3, text * 3, 7), (4, None, None), (5, "", 0),
        (None, text * 3, 7), (6, "password=a1b2c3d4e5f6a7b8 " + text, 7), (7, "word " * 30_000, 7),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long").selectExpr("*", "'x' AS leaks", "'y' AS score")
    columns = docs.columns
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns, name
    found = {r["doc_id"]: r for r in docs.collect()}
    assert docs.count() == len(found) == 7 and set(found) == {1, 2, 4, 5, 6, 7, None}
    assert found[6]["text"] == "[secret] " + text and found[6]["n_chars"] == len("[secret] " + text)
    assert found[4]["text"] is None and found[2]["text"] == text * 3
    tokens = {r["doc_id"]: r for r in STAGES["tokens"](spark, docs, sf001).collect()}
    assert tokens[4]["ids"] == tokens[5]["ids"] == [2] and len(tokens) == 7


def test_empty_documents(spark, documents, sf001):
    for name, stage in pipeline.STAGES:
        assert stage(spark, documents.limit(0), sf001).count() == 0, name


def test_whole_run(spark, documents, sf001):
    result = pipeline.run(spark, sf001)
    assert 0.5 * documents.count() < result.count() < documents.count()
