"""Remove every stretch of text that also occurs elsewhere, byte by byte.

A depth-limited radix sort orders text suffixes by their first ``WINDOW`` bytes only; what
it leaves in one group is exactly a repeated window.  Sorting every suffix would move each
byte hundreds of times, so the passes here work on few rows and drop groups of one early:

1. The first digit is half a window.  Of the half-windows inside a window, the one with the
   smallest hash is its anchor, which depends on the window's bytes alone, so equal windows
   have equal anchors.  Neighbouring windows mostly share their anchor and form a run.  Runs
   whose anchor occurs once are done: none of their windows repeats.
2. The second digit is all text that a run spans.  If all runs of an anchor agree in it, all
   their windows repeat.
3. Only where they differ is the last digit, the rest of each window, compared window by
   window, once for each different text.  Up to ``STEP`` neighbouring windows travel as one
   row, named by the text that they all cover, with only the few bytes that tell them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.functions.shipping import ship_by_value
from tapeline.session import scratch_folder

ship_by_value(__name__)

WINDOW = 400
ANCHOR = 200
# Neighbouring windows that travel together.
STEP = 20
# Window starts handled at once; bounds the memory that a very long text takes.
BLOCK = 1_000_000
_PLACE_BITS = 21


class RollingHash:
    """64-bit hashes of all windows of a given width at once."""

    def __init__(self):
        base = 0x9E3779B97F4A7C15
        self.random = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)  # a value per byte
        self.power, self.back = (self._powers(b) for b in (base, pow(base, -1, 2**64)))

    @staticmethod
    def _powers(base: int) -> np.ndarray:
        powers = np.full(BLOCK + WINDOW + 1, base, dtype=np.uint64)
        powers[0] = 1
        return np.multiply.accumulate(powers)

    def __call__(self, data: np.ndarray, width: int) -> np.ndarray:
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.random[data] * self.power[:len(data)], out=sums[1:])
        mixed = (sums[width:] - sums[:-width]) * self.back[:len(data) - width + 1]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def window_runs(text: bytes, rolling: RollingHash) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of window starts with a common anchor: first start, last start, anchor position
    and anchor hash, in arrays per block of the text."""
    data = np.frombuffer(text, dtype=np.uint8)
    span = WINDOW - ANCHOR + 1  # half-windows in a window
    for at in range(0, len(data) - WINDOW + 1, BLOCK):
        hashes = rolling(data[at:at + BLOCK + WINDOW - 1], ANCHOR)
        starts = len(hashes) - span + 1
        # The smallest hash in each window, the leftmost of equal ones.
        ranked = (hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
        padded = np.full(-(-len(ranked) // span) * span, 2**64 - 1, dtype=np.uint64)
        padded[:len(ranked)] = ranked
        padded = padded.reshape(-1, span)
        ahead = np.minimum.accumulate(padded, axis=1).ravel()
        behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(behind[:starts], ahead[span - 1:span - 1 + starts])
        anchor = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], starts) - 1
        yield first + at, last + at, anchor[first] + at, hashes[anchor[first]].view(np.int64)


def _longs(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.LongType()) for n in names])


_RUN = _longs("row", "first", "last", "anchor", "half", "whole")
# Neighbouring windows: ``core`` is the hash of what they all cover, ``ahead`` the distance of
# the first one to the anchor, ``rest`` the bytes before and after the core.
_STEP = T.StructType([*_longs("core", "text", "n", "ahead"), T.StructField("rest", T.BinaryType())])


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as they travel: compressed, they take half the space in a shuffle."""
    codec = pa.Codec("zstd", compression_level=9)
    for batch in batches:
        texts = [t.as_py() for t in batch.column("bytes")]
        yield pa.record_batch([*(batch.column(n) for n in batch.schema.names if n != "bytes"),
                               pa.array([len(t) for t in texts], pa.int64()),
                               pa.array([codec.compress(t, asbytes=True) if t else t for t in texts], pa.binary())],
                              names=[*(n for n in batch.schema.names if n != "bytes"), "n_bytes", "packed"])


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for size, packed in zip(batch.column("n_bytes").to_pylist(), batch.column("packed")):
        yield pa.decompress(packed.as_py(), size, "zstd", asbytes=True) if size else b""


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import xxhash

    rolling = RollingHash()
    for batch in batches:
        parts = []
        for row, text in zip(batch.column("row").to_pylist(), batch.column("bytes")):
            text = text.as_py()
            for first, last, anchor, half in window_runs(text, rolling):
                whole = np.array([xxhash.xxh3_64_intdigest(text[a:b + WINDOW])
                                  for a, b in zip(first.tolist(), last.tolist())], dtype=np.uint64).view(np.int64)
                parts.append((np.full(len(first), row), first, last, anchor, half, whole))
        if parts:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*parts)], names=_RUN.names)


def steps(text: bytes, run: dict) -> Iterator[tuple[int, int, int, int, bytes]]:
    """A run's windows as rows of ``_STEP``.  Equal windows are equally far from their anchors,
    so they have the same core and the same ``STEP - 1`` bytes of ``rest``."""
    import xxhash

    anchor, nearest = run["anchor"], run["anchor"] - run["last"]
    ahead = anchor - run["first"]
    while ahead >= nearest:
        low = ahead // STEP * STEP
        start, end = anchor - low, anchor - low - STEP + 1 + WINDOW
        core = xxhash.xxh3_64_intdigest(text[start:end])
        yield (core - (core >> 63 << 64), run["text"], run["n"], ahead,
               text[anchor - ahead:start] + text[end:anchor - max(low, nearest) + WINDOW])
        ahead = low - 1


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = (row for text, runs in zip(_texts(batch), batch.column("runs"))
                for run in runs.as_py() for row in steps(text, run))
        for some in batched(rows, 10_000):
            yield pa.record_batch([pa.array(c, pa.binary() if f.name == "rest" else pa.int64())
                                   for c, f in zip(zip(*some), _STEP)], names=_STEP.names)


def cut_spans(text: bytes, runs: list[dict]) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without its repeated windows, and the byte ranges that were cut.

    All windows of the ``runs`` repeat but those that start at the distances ``single``
    before the anchor.
    """
    spans: list[tuple[int, int]] = []
    for run in sorted(runs, key=lambda r: r["first"]):
        single = set(run["single"] or ())
        starts = [(run["first"], run["last"])] if not single else [
            (s, s) for s in range(run["first"], run["last"] + 1) if run["anchor"] - s not in single]
        for first, last in starts:
            if spans and first <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(spans[-1][1], last + WINDOW))
            else:
                spans.append((first, last + WINDOW))
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), spans


def repeated_runs(texts: DataFrame, packed: DataFrame) -> DataFrame:
    """Runs with repeated windows: ``row, first, last, anchor, single`` (see ``cut_spans``).

    ``texts`` has ``row`` and ``bytes``; ``packed`` has the same texts compressed.
    """
    spark = texts.sparkSession
    folder = scratch_folder(spark, "repeated-windows")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    runs = saved(texts.filter(F.length("bytes") >= WINDOW).mapInArrow(_runs, _RUN), "runs")
    # Saved, so that the join reads plain shuffles, of which Spark can split a hot one.
    again = saved(runs.groupBy("half").count().filter("count > 1").select("half"), "halves")
    runs = saved(runs.join(again, "half", "left_semi"), "repeated-anchors")

    # Different texts around an anchor, each with its number of runs and one of them.
    around = runs.groupBy("half", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first", "last", "anchor")).alias("one"))
    differ = runs.groupBy("half").agg((F.min("whole") != F.max("whole")).alias("differ")).filter("differ").select("half")
    text = F.xxhash64("half", "whole")
    unclear = (around.join(differ, "half", "left_semi")
               .select("one.row", F.struct("one.first", "one.last", "one.anchor", text.alias("text"), "n").alias("run"))
               .groupBy("row").agg(F.collect_list("run").alias("runs")))
    # Not fewer parts for small rows, since each row becomes as many as it has windows.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A window that occurs once names its own text, so no group has to be looked up again.
    single = (packed.join(unclear, "row").select("n_bytes", "packed", "runs").mapInArrow(_steps, _STEP)
              .repartition(parts, "core")
              .withColumn("place", F.explode(F.sequence(F.lit(0), F.length("rest") - (STEP - 1))))
              .groupBy("core", (F.col("ahead") - F.col("place")).cast("short").alias("distance"),
                       F.xxhash64(F.col("rest").substr(F.col("place") + 1, F.lit(STEP - 1))).alias("window"))
              .agg(F.sum("n").alias("n"), F.min("text").alias("text")).filter("n = 1")
              .groupBy("text").agg(F.collect_list("distance").alias("single")))
    return runs.withColumn("text", text).join(saved(single, "single-windows"), "text", "left").select("row", "first", "last", "anchor", "single")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, n_bytes, spans`` for every row of ``docs``.

    Each byte covered by a string of ``WINDOW`` bytes that also starts anywhere else, in
    the same text or another, is removed; strings are judged on the input.  ``kept`` holds
    the remaining UTF-8 bytes, which may begin or end inside a character; ``spans`` the
    removed ``start, end`` ranges.  A null text is empty; texts shorter than a window stay
    whole.  Repeated rows are copies of each other.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id",
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes"))
    packed = texts.mapInArrow(_compressed, T.StructType([
        texts.schema["row"], texts.schema["doc_id"], T.StructField("n_bytes", T.LongType()),
        T.StructField("packed", T.BinaryType())]))
    found = repeated_runs(texts.select("row", "bytes"), packed).groupBy("row").agg(
        F.collect_list(F.struct("first", "last", "anchor", "single")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [cut_spans(text, runs.as_py() or []) for text, runs in zip(_texts(batch), batch.column("runs"))]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "kept": pa.array([k for k, _ in done], pa.binary()),
                "n_bytes": batch.column("n_bytes"),
                "spans": pa.array([[{"start": a, "end": b} for a, b in s] for _, s in done],
                                  pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    schema = T.StructType([docs.schema["doc_id"], T.StructField("kept", T.BinaryType()), T.StructField("n_bytes", T.LongType()),
                           T.StructField("spans", T.ArrayType(_longs("start", "end")))])
    return packed.join(found, "row", "left").select("doc_id", "n_bytes", "packed", "runs").mapInArrow(cut, schema)
