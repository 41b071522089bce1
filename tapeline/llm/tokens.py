"""Token ids of whole documents, computed with a ``tokenizers`` vocabulary inside Spark tasks.

Most running text repeats its words, so each worker keeps the ids of the pieces it has
already encoded, also from one task to the next.  A piece is a word with the white space before it.  Neither the byte-level
nor the word-end vocabularies join tokens across such a boundary, so the ids of a text are
the ids of its pieces, one after the other.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tapeline.functions.shipping import ship_by_value

ship_by_value(__name__)

# Pieces a worker gathers before it forgets those that it has met only before the last as many; bounds
# its memory.
REMEMBERED = 400_000
# Token bytes gathered before a batch of rows goes back to Spark.
BATCH_BYTES = 4_000_000

# Python counts four control characters as white space that Unicode, and vocabularies, don't.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
# Where a text may be cut: behind a Latin word, unless a mark may follow that joins its last letter; behind
# any other word only before white space, a full stop or comma; else before the next white space.
# In lower case, U+0130 ends in a mark that joins the punctuation behind it.
PIECE = re.compile(rf"\n(?=[{_LATIN}])| ?[{_LATIN}]++(?![^\0-\x7f])|{_SPACE}?[^\W\d_\u0130]+(?={_SPACE}|[.,])|{_SPACE}*{_OTHER}+|{_SPACE}+")
PLAIN_WORD = re.compile(f" ?[{_LATIN}]+")


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1
    characters stand for themselves, the others for the letters from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Text to token ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one Spark task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        # A text with the name of a special token is left to the library as a whole.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.letters = dict(enumerate(byte_letters()))
        self.space = self.letters[ord(" ")]
        # What the vocabulary's own rules make of a word shows how to look up plain words.
        probe = " Ab"
        if self.tokenizer.normalizer:
            probe = self.tokenizer.normalizer.normalize_str(probe)
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(probe) if self.tokenizer.pre_tokenizer else []
        self.plain = {"\u0120Ab": str, "ab": lambda word: word.strip().lower()}.get(parts[0][0] if len(parts) == 1 else "")

    def _encode(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces."""
        others = pieces
        if self.plain:
            others = []
            for piece in pieces:
                if PLAIN_WORD.fullmatch(piece):
                    word = self.plain(piece)
                    # Letters and all else that stands for itself need no look at their bytes.
                    word = word.replace(" ", self.space) if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
                    self.known[piece] = to_bytes([t.id for t in self.tokenizer.model.tokenize(word)])
                else:
                    others.append(piece)
        for i in range(0, len(others), 10_000):
            part = others[i:i + 10_000]
            for piece, code in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[piece] = to_bytes(code.ids)

    def ids(self, text: str) -> bytes:
        if any(name in text for name in self.special):
            return to_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        pieces = PIECE.findall(text)
        new = set(pieces).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, self.older = {}, self.known
            new = set(pieces)
        self.known.update({piece: self.older[piece] for piece in new if piece in self.older})
        self._encode([piece for piece in new if piece not in self.known])
        return b"".join(map(self.known.__getitem__, pieces))


def send_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Send the tokenizer file to the tasks, which need no copy of it; see ``worker_encoder``."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"vocabulary": file.read()})


def worker_encoder(sent: Broadcast) -> Encoder:
    """The encoder of this Python process.

    A worker keeps what was sent to it between tasks, and so the encoder put beside it, with all
    pieces that it knows.
    """
    kept = sent.value
    if "encoder" not in kept:
        kept["encoder"] = Encoder(kept["vocabulary"])
    return kept["encoder"]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Token ids of every document in pieces of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and a null text is
    empty.  ``end_id`` follows each document.  Only documents longer than ``capacity`` are
    cut; their last piece may be shorter.  Returns ``doc_id, piece, start, length, ids``:
    ``start`` counts the document's tokens before the piece, ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    vocabulary = send_vocabulary(docs.sparkSession, tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()
    id_type = docs.schema["doc_id"].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary)
        width = 4 * capacity
        for batch in batches:
            rows, size = [], 0
            kind = batch.schema.field("doc_id").type

            def flush(rows):
                doc, piece, start, ids = zip(*rows)
                return pa.record_batch({
                    "doc_id": pa.array(doc, kind), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array([len(b) // 4 for b in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary())})

            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.ids(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), width)):
                    rows.append((doc_id, k, at // 4, ids[at:at + width]))
                size += len(ids)
                if size > BATCH_BYTES:
                    yield flush(rows)
                    rows, size = [], 0
            if rows:
                yield flush(rows)

    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)
