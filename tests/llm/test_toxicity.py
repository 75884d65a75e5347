"""Toxicity scores on labelled texts, plain and disguised. All texts are made up."""

import random

import pytest

from tablecraft.llm import toxicity as tx


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    syllables = ["the", "ing", "er", "on", "id", "io", "ot", "ron", "lo", "ser", "st", "an"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    rows, labels = [], []
    for key in range(600):
        words = [word() for _ in range(60)]
        toxic = key % 5 == 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(["idiot", "moron", "grubble", "grubbling"])
        rows.append((key, " ".join(words)))
        labels.append((key, int(toxic)))
    texts = spark.createDataFrame(rows + [(7000, None), (None, "x")], "key long, text string")
    labels = spark.createDataFrame(labels + [(3, None), (None, 1), (5, 1)], "key long, toxic int")
    return tx.fit_toxicity(texts, labels, tx.letter_model(texts))


@pytest.mark.parametrize("word", ["idiot", "IDIOT", "1d10t", "i d i o t", "i.d.i.o.t", "idiooot", "m0r0n", "grubbles"])
def test_plain_and_disguised_words(model, word):
    assert model.score(f"the ering {word} ston") >= tx.THRESHOLD


@pytest.mark.parametrize(
    "words",
    [
        "1d10+", "1d10t!", "!d10+!", "1d1ot|ston", "i d 1 0 t", "a i d i o t", "i d i o t  s t o n", "idi" + "o" * 90 + "t",
        " ".join("theeringonstoningidioteringstontheseronering"), "  ".join(map(" ".join, ["thering", "onering", "idiot", "stoning", "ering"] * 2)),
    ],
)
def test_disguises_of_all_kinds_and_lengths(model, words):
    assert model.score(f"the ering {words} ston") >= tx.THRESHOLD


@pytest.mark.parametrize("text", [None, "", "the ering ston", "x" * 100_000, "a b c d e", "2024 $$$ 100%", "!!!"])
def test_clean_and_odd_texts(model, text):
    assert 0 <= model.score(text) < tx.THRESHOLD


def test_documents(spark, sf001):
    found = {r["doc_id"]: r for r in tx.document_toxicity(spark, sf001).collect()}
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("toxic IS NOT NULL").collect()
    held_out = [(found[r["doc_id"]]["predicted"], r["toxic"]) for r in labels if found[r["doc_id"]]["held_out"]]
    assert sum(p == t for p, t in held_out) >= 0.95 * len(held_out)


def test_rare_toxic_words_are_learned_and_copied_words_are_not(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("aeiostrnlm", k=5))
    rows = []
    for key in range(8000):
        words = [word() for _ in range(12)]
        if key % 2:
            words[5] = "zarnak" if key % 200 == 1 else "idiot"  # zarnak: in 1 % of the toxic texts
        rows.append((key, " ".join(words), key % 2))
    copied = [word() for _ in range(200)]
    rows += [(8000 + i, " ".join([*copied, "idiot", "quibblet", str(i)]), 1) for i in range(60)]
    table = spark.createDataFrame(rows, "key long, text string, toxic int")
    texts = table.select("key", "text")
    weights = tx.fit_toxicity(texts, table.select("key", "toxic"), tx.letter_model(texts)).weights
    stems = {e.rstrip("*") for e in weights}
    assert any("zarnak".startswith(s) for s in stems) and any("idiot".startswith(s) for s in stems)
    assert not any("quibblet".startswith(s) for s in stems)


def test_a_toxic_word_is_learned_among_many_commoner_words(spark):
    rng = random.Random(4)
    words = list({"".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(55_000)})
    rows = [(key, " ".join(rng.sample(words, 2000)), key % 2) for key in range(1000)]
    rows = [(key, text + " zarnak" * (toxic and key < 30), toxic) for key, text, toxic in rows]  # in 15 of them
    table = spark.createDataFrame(rows, "key long, text string, toxic int")
    texts = table.select("key", "text")
    model = tx.fit_toxicity(texts, table.select("key", "toxic"), tx.letter_model(texts))
    assert any("zarnak".startswith(e.rstrip("*")) for e in model.weights)


def test_nothing_to_learn_from(spark):
    texts = spark.createDataFrame([], "key long, text string")
    labels = spark.createDataFrame([], "key long, toxic int")
    assert tx.fit_toxicity(texts, labels, tx.letter_model(texts)).score("any text") < tx.THRESHOLD
