"""Token ids in Arrow stream files of equal-length sequences.

The tokens of all documents, in ``doc_id`` order, are cut into sequences of one length.
Each file is an Arrow IPC stream whose record batches have two fixed-size-list columns:
``ids`` (unsigned, 16 bits wide if the vocabulary allows it, else 32) and ``mask`` (true for
a token, false for the padding that fills a file's last sequence).  Every batch but the last holds the same number of sequences, so a
memory-mapped file gives any sequence as a view, without copying.  A second, small stream
beside it lists the file's documents with their place.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.functions.shipping import ship_by_value
from tapeline.llm.tokens import send_vocabulary, worker_encoder

ship_by_value(__name__)

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 64

FILES_SCHEMA = "file string, first_doc_id bigint, n_documents bigint, n_tokens bigint"
DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def as_uri(folder: str) -> str:
    """The folder as a URI that Arrow's file systems accept."""
    return f"file://{folder}" if folder.startswith("/") else folder.replace("file:/", "file:///", 1) \
        if folder.startswith("file:/") and not folder.startswith("file://") else folder


class TokenFileWriter:
    """Writes one file and its document list as documents arrive."""

    def __init__(self, path: str, n_ids: int, length: int = SEQUENCE_LENGTH, per_batch: int = SEQUENCES_PER_BATCH):
        store, where = fs.FileSystem.from_uri(path)
        self.length, self.room = length, length * per_batch
        self.dtype = np.uint16 if n_ids <= 1 << 16 else np.uint32
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(self.dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.sinks = [store.open_output_stream(where), store.open_output_stream(where + ".documents")]
        self.tokens = pa.ipc.new_stream(self.sinks[0], self.schema)
        self.documents = pa.ipc.new_stream(self.sinks[1], DOCUMENT_SCHEMA)
        self.waiting, self.rows, self.n_tokens, self.n_documents = bytearray(), [], 0, 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.rows.append((doc_id, self.n_tokens, len(ids) // 4))
        self.n_tokens += len(ids) // 4
        self.n_documents += 1
        self.waiting += ids
        while len(self.waiting) >= 4 * self.room:
            self._write(bytes(self.waiting[:4 * self.room]))
            del self.waiting[:4 * self.room]
        if len(self.rows) >= 10_000:
            self._list()

    def _write(self, ids: bytes) -> None:
        values = np.frombuffer(ids, dtype="<u4")
        padded = np.zeros(-(-len(values) // self.length) * self.length, dtype=self.dtype)
        padded[:len(values)] = values
        mask = np.arange(len(padded)) < len(values)
        self.tokens.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, mask)],
            schema=self.schema))

    def _list(self) -> None:
        self.documents.write_batch(pa.record_batch(
            [pa.array(x, pa.int64()) for x in zip(*self.rows)], schema=DOCUMENT_SCHEMA))
        self.rows = []

    def close(self) -> None:
        if self.waiting:
            self._write(bytes(self.waiting))
        if self.rows:
            self._list()
        for part in (self.tokens, self.documents, *self.sinks):
            part.close()


class TokenFile:
    """Random access to one file; local files are memory-mapped, not copied."""

    def __init__(self, path: str):
        store, where = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        self.sources = [pa.memory_map(x) if local else store.open_input_file(x)
                        for x in (where, where + ".documents")]
        with pa.ipc.open_stream(self.sources[0]) as reader:
            self.length = reader.schema.field("ids").type.list_size
            batches = list(reader)
        self.ids = [b.column(0).flatten().to_numpy() for b in batches]
        self.mask = [b.column(1).flatten() for b in batches]
        self.room = len(self.ids[0]) if batches else 1

    def sequence(self, k: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of the ``k``-th sequence, as views."""
        batch, at = divmod(k * self.length, self.room)
        return self.ids[batch][at:at + self.length], self.mask[batch].slice(at, self.length)

    def span(self, start: int, count: int) -> Iterator[np.ndarray]:
        """Views that together hold ``count`` ids from the ``start``-th on."""
        while count > 0:
            batch, at = divmod(start, self.room)
            part = self.ids[batch][at:at + count]
            yield part
            start, count = start + len(part), count - len(part)

    def documents(self) -> Iterator[pa.RecordBatch]:
        with pa.ipc.open_stream(self.sources[1]) as reader:
            yield from reader

    def close(self) -> None:
        self.ids, self.mask = [], []
        for source in self.sources:
            source.close()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0,
                      length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode every document and write the files into ``folder``, a new shared folder.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); ``end_id`` follows each document.
    Documents are in ascending ``doc_id`` order within and across files, those without an
    id first.  Returns the list of files, also kept in ``folder/files``: ``file,
    first_doc_id, n_documents, n_tokens``.  A task that is repeated writes a new file; the
    list names only files of tasks that ended well.  An empty table gives an empty list.
    """
    spark = docs.sparkSession
    folder = as_uri(folder)
    vocabulary = send_vocabulary(spark, tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if writer is None:
                    store, where = fs.FileSystem.from_uri(folder)
                    store.create_dir(where, recursive=True)
                    name, first = f"{uuid.uuid4().hex}.arrows", doc_id
                    encoder = worker_encoder(vocabulary)
                    n_ids = max(end_id + 1, encoder.tokenizer.get_vocab_size())
                    writer = TokenFileWriter(f"{folder}/{name}", n_ids, length)
                writer.add(doc_id, encoder.ids(text.as_py() or "") + end)
        if writer:
            writer.close()
            yield pa.record_batch({"file": [name], "first_doc_id": pa.array([first], pa.int64()),
                                   "n_documents": [writer.n_documents], "n_tokens": [writer.n_tokens]})

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(write, FILES_SCHEMA).write.parquet(f"{folder}/files")
    return spark.read.schema(FILES_SCHEMA).parquet(f"{folder}/files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read the documents back: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the tokens of all documents before it in all files; ``ids_crc32`` is
    the unsigned checksum of the document's ids as little-endian unsigned 32-bit integers.
    """
    folder = as_uri(folder)
    # One row per file: small enough to add up in one place.
    before = F.sum("n_tokens").over(Window.orderBy(F.col("first_doc_id").asc_nulls_first())
                                    .rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, base in zip(*(c.to_pylist() for c in batch.columns)):
                file = TokenFile(f"{folder}/{name}")
                for docs in file.documents():
                    sums = []
                    for start, count in zip(docs.column("start").to_pylist(), docs.column("n_tokens").to_pylist()):
                        crc = 0
                        for part in file.span(start, count):
                            crc = zlib.crc32(part.astype("<u4"), crc)
                        sums.append(crc)
                    yield pa.record_batch({
                        "doc_id": docs.column("doc_id"),
                        "start": pa.array(docs.column("start").to_numpy() + base),
                        "n_tokens": docs.column("n_tokens"), "ids_crc32": pa.array(sums, pa.int64())})
                file.close()

    schema = T.StructType([T.StructField(n, T.LongType()) for n in ("doc_id", "start", "n_tokens", "ids_crc32")])
    return placed.repartition(max(1, files.count())).mapInArrow(read, schema)
