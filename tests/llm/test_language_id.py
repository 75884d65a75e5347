"""Languages are told apart on documents that taught the model nothing."""

from tablecraft.llm import language_id as li


def test_held_out_documents(spark, sf001):
    found = {r["doc_id"]: r for r in li.document_languages(spark, sf001).collect()}
    documents = spark.read.parquet(f"{sf001}/documents.parquet").where("text IS NOT NULL AND lang IS NOT NULL").collect()
    held_out = [found[d["doc_id"]]["lang_pred"] == d["lang"] for d in documents if found[d["doc_id"]]["held_out"]]
    assert len(held_out) > 100 and sum(held_out) >= 0.95 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_odd_rows(spark):
    english, german = "the cat and the other thing that was there", "der Hund und die andere Sache, die nicht da war"
    rows = [(i, text, lang) for i, (text, lang) in enumerate([(english, "en"), (german, "de")] * 20)]
    odd = [(100, None, "en"), (101, "", "en"), (102, "123 !? 😀", "en"), (103, english, None), (104, english * 30_000, None)]
    table = spark.createDataFrame(rows + odd, "key long, text string, lang string")
    model = li.fit_languages(table, per_language=5)
    found = {r["key"]: r for r in li.predict_languages(table, model).collect()}
    assert [found[k]["lang_pred"] for k in (0, 1, 100, 101, 102, 103, 104)] == ["en", "de", "und", "und", "und", "en", "en"]
    assert found[100]["score"] == 0


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "text", None)], "key long, text string, lang string")
    assert li.predict_languages(table, li.fit_languages(table)).first()["lang_pred"] == "und"
