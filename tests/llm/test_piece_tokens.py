"""Token ids equal those of the sentencepiece library, and decode to the same texts."""

import random

import pytest
import sentencepiece

from tablecraft.llm import piece_tokens as pt

PARTS = [
    "a", "b", "th", "e", " ", "  ", "\n", "\t", ".", "..", "é", "ß", "😀", "\x00", "▁", "́", "The", "1", "$$$",
    " " * 7, "中", "文", "\r", "​", "_", "==", "zażółć",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=pt.read_model())


def test_random_texts(library):
    rng = random.Random(1)
    tokenizer = pt.PieceTokenizer(pt.read_model())
    for _ in range(10_000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 14)))
        ids = tokenizer.encode(text).tolist()
        assert ids == library.encode(text, add_eos=True), repr(text)
        assert tokenizer.decode(ids) == library.decode(ids), repr(text)


def test_ids_that_no_text_has(library):
    rng = random.Random(2)
    tokenizer = pt.PieceTokenizer(pt.read_model())
    for _ in range(2_000):
        ids = [rng.choice([3 + rng.randrange(256), rng.randrange(259, 32_000)]) for _ in range(rng.randint(1, 8))]
        assert tokenizer.decode(ids) == library.decode(ids), ids


def test_table_with_odd_rows(spark, library):
    texts = [None, "", " ", "x" * 200_000, " " * 3_000, "same", "same"]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, "no key", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = pt.encode_texts(table, pt.read_model(), decoded=True)
    found = encoded.collect()
    assert len(found) == len(rows)
    for row in found:
        text = "no key" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text, add_eos=True) and row["decoded"] == text
    again = pt.decode_ids(encoded, pt.read_model())
    assert sorted(again.collect(), key=str) == sorted(encoded.select("doc_id", "decoded").collect(), key=str)
    assert pt.encode_texts(table.limit(0), pt.read_model()).count() == 0
