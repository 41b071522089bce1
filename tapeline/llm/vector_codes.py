"""Compress vectors to a few bytes: each part of a vector becomes its nearest codebook entry.

The codebooks come from the vectors themselves, by rounds of assigning every part to its
nearest entry and moving each entry to the mean of its parts.  All of it is done in whole
numbers, so results don't depend on how the rows are spread over tasks.

Entries are found by a geometric near-neighbour access tree.  A node has a few split points,
and every other entry of the node belongs to the nearest of them.  The node stores how near
and how far each split point is to the entries of each child.  A query knows its distance to
the split points and to the best entry so far, which rules out most children whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.functions.shipping import ship_by_value
from tapeline.operators.skew import salted_join
from tapeline.session import scratch_folder

ship_by_value(__name__)

# A component becomes a whole number of steps, 1024 to a unit.
STEPS_PER_UNIT = 1024
# Squared distances of vectors with larger components need more than 64 bits.
MAX_COMPONENT = 1 << 17
SPLIT_POINTS = 16
# Numbers that a task's table of differences may hold at once.
MAX_CELLS = 2_000_000
# Distances are rounded; by this share of them a child is taken to reach further than stored.
ROUNDING = 1e-12


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a[:, None, :] - b[None, :, :]).sum(axis=2)


class EntryTree:
    """The entries ``members`` of a codebook; ``points`` are its split points, ascending."""

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None):
        members = np.arange(len(entries)) if members is None else members
        self.entries, self.points, self.children = entries, members, []
        if len(members) <= SPLIT_POINTS:
            return
        # Each next split point is the entry farthest from those before it.
        chosen, nearest = [0], squared_distances(entries[members], entries[members[:1]])[:, 0]
        while len(chosen) < SPLIT_POINTS and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared_distances(entries[members], entries[members[chosen[-1:]]])[:, 0])
        if len(chosen) == 1:  # all entries are equal: the first stands for all
            self.points = members[:1]
            return
        self.points = np.sort(members[chosen])
        rest = np.setdiff1d(members, self.points)
        squared = squared_distances(entries[rest], entries[self.points])
        owner = squared.argmin(axis=1)
        for k in range(len(self.points)):
            if len(own := rest[owner == k]):
                away = np.sqrt(squared[owner == k])
                self.children.append((k, away.min(axis=0), away.max(axis=0), EntryTree(entries, own)))

    def search(self, parts: np.ndarray, rows: np.ndarray, best: np.ndarray, error: np.ndarray) -> None:
        """Update the nearest entry and squared distance of the ``parts`` at ``rows``."""
        if not len(rows):
            return
        squared = squared_distances(parts[rows], self.entries[self.points])
        first = squared.argmin(axis=1)  # of equal ones the lowest
        found, entry = squared[np.arange(len(rows)), first], self.points[first]
        better = (found < error[rows]) | ((found == error[rows]) & (entry < best[rows]))
        best[rows[better]], error[rows[better]] = entry[better], found[better]
        away = np.sqrt(squared)
        for home in (True, False):  # the nearest split point's child first: it narrows the search
            for k, low, high, child in self.children:
                at = np.flatnonzero((first == k) == home)
                if not home:
                    radius = np.sqrt(error[rows[at]])[:, None]
                    slack = ROUNDING * (away[at] + radius + high)
                    # An entry at exactly the best distance may have a lower number: it isn't ruled out.
                    out = (away[at] - radius > high + slack) | (away[at] + radius < low - slack)
                    at = at[~out.any(axis=1)]
                child.search(parts, rows[at], best, error)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each part's nearest entry, the lowest of equal ones."""
        best = np.full(len(parts), len(self.entries), dtype=np.int64)
        error = np.full(len(parts), np.iinfo(np.int64).max)
        block = max(1, MAX_CELLS // (SPLIT_POINTS * max(1, parts.shape[1])))
        for at in range(0, len(parts), block):
            self.search(parts, np.arange(at, min(len(parts), at + block)), best, error)
        return best, error


def whole_vectors(vectors: DataFrame, id_column: str, column: str, label: str) -> DataFrame:
    """``id, label, vector`` with whole components, without unusable vectors."""
    usable = F.col(column).isNotNull() & (F.size(column) > 0) & ~F.exists(
        column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= MAX_COMPONENT))
    return vectors.filter(usable).select(
        F.col(id_column).alias("id"), F.col(label).alias("label"),
        F.transform(column, lambda x: F.floor(STEPS_PER_UNIT * x.cast("double")).cast("int")).alias("vector"))


def _parts(batch: pa.RecordBatch, books: list[np.ndarray]) -> list[np.ndarray]:
    """The batch's vectors cut into one part for each codebook."""
    widths = [book.shape[1] for book in books]
    whole = batch.column("vector").flatten().to_numpy().reshape(-1, sum(widths)).astype(np.int64)
    return np.split(whole, np.cumsum(widths)[:-1], axis=1)


def _means(rows: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with every used entry moved to the mean of its parts, rounded down."""
    width = max(book.shape[1] for book in books)
    sums = [f"s{i}" for i in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books]
        totals = [np.zeros((len(book), 1 + width), dtype=np.int64) for book in books]
        for batch in batches:
            for tree, total, part in zip(trees, totals, _parts(batch, books)):
                entry, _ = tree.nearest(part)
                np.add.at(total[:, 1:1 + part.shape[1]], entry, part)
                total[:, 0] += np.bincount(entry, minlength=len(total))
        for k, total in enumerate(totals):
            used = np.flatnonzero(total[:, 0])
            yield pa.record_batch([pa.array(np.full(len(used), k)), pa.array(used), *map(pa.array, total[used].T.copy())],
                                  names=["part", "entry", "n", *sums])

    schema = T.StructType([T.StructField(name, T.LongType()) for name in ("part", "entry", "n", *sums)])
    moved = [book.copy() for book in books]
    # One row per codebook entry, whatever the number of vectors.
    for r in (rows.select("vector").mapInArrow(add, schema).groupBy("part", "entry")
              .agg(*[F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in ("n", *sums)]).collect()):
        wide = moved[r.part].shape[1]
        moved[r.part][r.entry] = [int(r[name]) // int(r.n) for name in sums[:wide]]
    return moved


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", label: str = "label",
                     parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """``(codes, codebooks)`` of the usable rows of ``vectors``.

    ``codes`` has ``id, code, error, label_error``: the entries' numbers in hexadecimal, two digits
    a part, the squared distance to them, and the sum of it over all rows with the same
    ``label``, null being a label too.  The codebooks start as the parts of the vectors with the
    smallest ids and have at most ``entries`` (256 or fewer) entries.

    Unusable are null and empty vectors, those with a null, non-finite or very large component
    (``MAX_COMPONENT``), and those of another length than the first.  If the length can't be
    cut into equal parts, the first ones are longer by one.  Repeated rows count as often as
    they occur; an empty table gives no rows and no codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hexadecimal digits a part: 1 to 256 entries")
    spark = vectors.sparkSession
    folder = scratch_folder(spark, "vector-codes")
    rows = whole_vectors(vectors, id_column, column, label)
    rows.write.parquet(f"{folder}/vectors")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/vectors")
    order = (F.col("id").asc_nulls_last(), "vector")
    first = rows.orderBy(*order).first()
    rows = rows.filter(F.size("vector") == (len(first.vector) if first else 0))
    start = np.array([r.vector for r in rows.orderBy(*order).limit(entries).collect()], dtype=np.int64)
    books = np.array_split(start, parts, axis=1) if len(start) else []
    for _ in range(rounds if books else 0):
        books = _means(rows, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books]
        for batch in batches:
            found = [tree.nearest(part) for tree, part in zip(trees, _parts(batch, books))]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.record_batch([batch.column("id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                                   pa.array(sum(error for _, error in found))], names=["id", "label", "code", "error"])

    schema = T.StructType([rows.schema["id"], rows.schema["label"], T.StructField("code", T.StringType()),
                           T.StructField("error", T.LongType())])
    rows.mapInArrow(encode, schema).write.parquet(f"{folder}/codes")
    codes = spark.read.schema(schema).parquet(f"{folder}/codes").withColumn("label", F.struct("label"))  # so that nulls are equal
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    share = codes.count() // int(spark.conf.get("spark.sql.shuffle.partitions")) + 1
    return salted_join(codes, totals, "label", "id", rows_per_task=share).select("id", "code", "error", "label_error"), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
