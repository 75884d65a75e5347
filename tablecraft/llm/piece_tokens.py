"""Encoding texts into SentencePiece ids and back.

The model is a merge-type (BPE) vocabulary: encoding a text means merging, again and again,
the adjacent pair whose union has the best score. The same result is found here without
merging whole texts. At each position the longest piece is tried first; a piece may follow
another only if merging the two pieces' joined text from scratch gives back just these two;
a position from which no piece leads on is marked as failed and never entered again.
Each stretch of text that no piece can reach across is encoded once and remembered.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Stretches that a Python worker remembers in each of two tables, about 30 MB each.
REMEMBERED = 250_000
ROWS = 200  # texts encoded before their ids are handed on


class PieceTokenizer:
    """Encodes and decodes with one SentencePiece BPE model, given as the file's bytes.

    The model must keep texts as they are (identity normalisation, a space put in front)
    and fall back to bytes for unknown characters.
    """

    def __init__(self, model: bytes):
        codecs.register_error("mark_each_byte", lambda e: ("�" * (e.end - e.start), e.end))
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end_id = vocabulary.eos_id()
        self._ids: dict[str, int] = {}
        self._scores: dict[str, float] = {}
        self._byte_ids = [0] * 256
        self._bytes: list[bytes] = []
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self._byte_ids[int(piece[3:5], 16)] = i
                self._bytes.append(bytes([int(piece[3:5], 16)]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i):
                self._bytes.append(b" \xe2\x81\x87 " if vocabulary.is_unknown(i) else b"")
            else:
                self._ids[piece] = i
                self._scores[piece] = vocabulary.get_score(i)
                self._bytes.append(piece.replace(SPACE, " ").encode())
        self._pieces = {i: piece for piece, i in self._ids.items()}
        self._lengths = {i: len(piece) for piece, i in self._ids.items()}
        self._automaton = ahocorasick.Automaton()
        self._shorter: dict[int, int] = {}  # of each piece, the longest piece that begins it
        for piece, i in self._ids.items():
            self._automaton.add_word(piece, (len(piece) - 1, i))
            starts = (self._ids.get(piece[:n]) for n in range(len(piece) - 1, 0, -1))
            self._shorter[i] = next((p for p in starts if p is not None), -1)
        self._automaton.make_automaton()
        self._characters = {p for p in self._ids if len(p) == 1}
        if not self._characters.issuperset("".join(self._ids)):
            raise ValueError("this vocabulary has pieces with characters that are no pieces")
        # No piece continues past a line break, and a space only begins pieces or fills them.
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in self._ids if len(p) > 1):
            raise ValueError("this vocabulary has pieces that reach across words or lines")
        self._stretches = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self._follows: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` followed by the end id."""
        known = self._known
        parts = []
        if text:
            for stretch in self._stretches.findall(SPACE + text.replace(" ", SPACE)):
                ids = known.get(stretch)
                if ids is None:
                    ids = self._remember(stretch)
                parts.append(ids)
        parts.append(np.int32(self.end_id).tobytes())
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; the space put in front is taken off."""
        text = b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "mark_each_byte")
        first = next((i for i in ids if self._bytes[i]), None)
        return text[1:] if self._pieces.get(first, "").startswith(SPACE) else text

    def _remember(self, stretch: str) -> bytes:
        if len(self._known) >= REMEMBERED:  # what isn't used again until the next time goes
            self._earlier, self._known = self._known, {}
        ids = self._earlier.get(stretch) or array("i", self._search(stretch)).tobytes()
        if len(stretch) <= 64:
            self._known[stretch] = ids
        return ids

    def _search(self, text: str) -> list[int]:
        """Encode a stretch of text by backtracking over its matching pieces."""
        # Matches come by their last character, so the longest from each start is kept.
        longest = {last - back: piece for last, (back, piece) in self._automaton.iter(text)}
        out: list[int] = []
        start = 0
        if not self._characters.issuperset(text):
            for position, character in enumerate(text):
                if character not in self._characters:  # no piece holds it: its bytes stand for it
                    out += self._path(longest, start, position)
                    out += [self._byte_ids[b] for b in character.encode()]
                    start = position + 1
        return out + self._path(longest, start, len(text))

    def _path(self, longest: dict[int, int], position: int, stop: int) -> list[int]:
        lengths, shorter, follows = self._lengths, self._shorter, self._follows
        failed = bytearray(stop + 1)
        path: list[int] = []
        left = -1
        piece = longest[position] if position < stop else -1
        while position < stop:
            while piece >= 0:
                end = position + lengths[piece]
                if not failed[end]:
                    fits = follows.get((left, piece))
                    if fits or fits is None and self._may_follow(left, piece):
                        break
                piece = shorter[piece]
            if piece >= 0:
                path.append(piece)
                left, position = piece, end
                piece = longest[position] if position < stop else -1
            else:
                failed[position] = 1
                last = path.pop()
                position -= lengths[last]
                left = path[-1] if path else -1
                piece = shorter[last]
        return path

    def _may_follow(self, left: int, right: int) -> bool:
        expected = [right] if left < 0 else [left, right]
        answer = self._merge("".join(self._pieces[i] for i in expected)) == expected
        self._follows[left, right] = answer
        return answer

    def _merge(self, text: str) -> list[int]:
        """Merge the best-scored adjacent pair, the leftmost of equals, until none is left."""
        score = self._scores.get
        parts = list(text)
        scores = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > -np.inf:
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], -np.inf)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], -np.inf)
        return [self._ids.get(part, -1) for part in parts]


def read_model(folder: str | None = None) -> bytes:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_texts(
    texts: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", decoded: bool = False
) -> DataFrame:
    """Columns ``key`` and ``ids`` (array of int), one row for each row of ``texts``.

    With ``decoded``, a third column of that name holds the text that the ids stand for. A
    null text counts as empty: its only id is the end id. Keys may be null or repeat.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer(model)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                found = [tokenizer.encode(t.as_py() or "") for t in rows.column(1)]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                columns = {"key": rows.column(0), "ids": ids}
                if decoded:
                    columns["decoded"] = pa.array([tokenizer.decode(i.tolist()) for i in found], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    rows = texts.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, ids array<int>" + ", decoded string" * decoded
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, model: bytes, key: str = "doc_id") -> DataFrame:
    """Columns ``key`` and ``decoded``, the text that ``ids`` stand for (null for null)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer(model)
        for batch in batches:
            texts = [None if i is None else tokenizer.decode(i) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["key", "decoded"])

    rows = encoded.select(F.col(key).alias("key"), "ids")
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(decode, f"key {kind}, decoded string").withColumnRenamed("key", key)


def document_tokens(spark: SparkSession, tables: str, model_folder: str | None = None) -> DataFrame:
    """Every document encoded with an end id, and decoded again, as counts and digests.

    Columns: doc_id, n_tokens (all ids), ids_sha256 (of the decimal ids joined by one
    space), decoded_sha256 (of the decoded text in UTF-8).
    """
    model = read_model(model_folder)
    encoded = encode_texts(read_table(spark, tables, "documents"), model, decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
