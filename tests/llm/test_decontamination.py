"""Leaked benchmark items are found wherever they stand, and nothing else is."""

import random

import pytest

from tablecraft.llm import decontamination as dc


@pytest.fixture(scope="module")
def made_up_items():
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "of", "in"]) if rng.random() < 0.4 else "".join(rng.choices("aeiostrn", k=4))
    return [(i, " ".join(word() for _ in range(rng.randint(12, 60)))) for i in range(300)], word


def test_search_finds_all_items_above_the_threshold(made_up_items):
    items, word = made_up_items
    index = dc.ItemIndex(items)
    index.choose_telling_terms({"the": 9, "of": 8, "in": 7})
    rng = random.Random(3)
    for _ in range(200):
        words = [word() for _ in range(80)]
        for i in rng.sample(range(300), 3):
            own = items[i][1].split()
            words += rng.sample(own, int(len(own) * rng.uniform(0.4, 1)))
        terms = set(words)
        expected = {}
        for i, weights in enumerate(index.weights):
            score = sum(w for t, w in weights.items() if t in terms)
            if score >= dc.THRESHOLD:
                expected[i] = score
        assert dict(index.search(terms)) == pytest.approx(expected)
        assert index.may_hold_an_item(terms) or not expected


def test_leaks_in_long_and_odd_texts(spark, made_up_items):
    items, word = made_up_items
    rng = random.Random(4)
    rows, expected = [], set()
    for key in range(60):
        words = [word() for _ in range(rng.choice([0, 30, 300, 3000]))]
        if key % 2:
            i = rng.randrange(300)
            place = rng.randint(0, len(words))
            words[place:place] = items[i][1].upper().split()
            expected.add((key, i))
        rows.append((key, " \n".join(words), "x"))
    rows += [(100, None, "x"), (101, "", "x"), (None, items[5][1], "x"), (102, items[6][1], None), (102, items[6][1], None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, leak string")
    table = spark.createDataFrame(items + [(900, None), (None, "a b c d e f"), (901, "the of"), (902, "")], "item_id long, text string")
    found = dc.with_leaks(documents, table).select("doc_id", "leaks.item_id").collect()
    pairs = [(r["doc_id"], i) for r in found for i in r["item_id"]]
    assert len(found) == len(rows)
    assert sorted(pairs, key=str) == sorted([*expected, (None, 5), (102, 6), (102, 6)], key=str)


def test_short_answers_and_short_items():
    question = " ".join(f"word{i}" for i in range(20))
    index = dc.ItemIndex([(1, f"{question}? Paris"), (2, "Capital of Peru? Lima"), (3, "Why? " + question[::-1])])
    index.choose_telling_terms({})
    found = lambda text: [leak["item_id"] for leak in index.leaks(text)]
    assert found(f"Paris is far. {question}? Nobody knows") == []
    assert found(f"So {question}? Answer: Paris.") == [1]
    assert found(f"It says\ncapital of Peru? Lima\nand {question}") == [2]
    assert found(f"The capital of Peru, Lima, is large. {question[::-1]}") == []
    assert found(f"Why? {question[::-1]}") == [3]


def test_documents_hold_exactly_the_items_written_in_them(spark, sf001):
    found = {(r["doc_id"], r["item_id"]) for r in dc.contaminated_documents(spark, sf001).collect()}
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").collect()
    texts = spark.read.parquet(f"{sf001}/documents.parquet").where("text IS NOT NULL").collect()
    written = {(d["doc_id"], i["item_id"]) for d in texts for i in items if i["text"] in d["text"]}
    assert written and written <= found
    assert len(found) <= 1.2 * len(written)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert dc.with_leaks(documents, items).first()["leaks"] == []
    assert dc.with_leaks(documents.limit(0), spark.createDataFrame([(1, "a b c d e f")], items.schema)).count() == 0
