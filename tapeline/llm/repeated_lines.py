"""Remove lines or paragraphs that an earlier document already has."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.functions.shipping import ship_by_value
from tapeline.session import scratch_folder

ship_by_value(__name__)

BREAKS = {"line": re.compile(r"\n"), "paragraph": re.compile(r"\n[^\S\n]*\n\s*")}
WORD = re.compile(r"\w+")
# Units with a single letter or digit are marks, such as those of a list, and stay.
MIN_CHARS = 2


def units(text: str, kind: str) -> Iterator[tuple[int, int]]:
    """Character ranges of a text's lines or paragraphs, each with the break after it."""
    at = 0
    for found in BREAKS[kind].finditer(text):
        yield at, found.end()
        at = found.end()
    if at < len(text):
        yield at, len(text)


def unit_digest(unit: str, min_chars: int) -> bytes | None:
    """Digest of a unit's words, case and punctuation aside; none if they have fewer than
    ``min_chars`` characters."""
    words = WORD.findall(unit.lower())
    if sum(map(len, words)) < max(1, min_chars):
        return None
    return hashlib.blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=16).digest()


def remove_repeated_units(docs: DataFrame, kind: str = "line", rank: str = "doc_id",
                          min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, text, n_units, removed`` for every row of ``docs``.

    Of units with the same words, the first one stays: the one in the row with the smallest
    ``rank`` (a column of ``docs``, nulls first), then the smallest ``doc_id``, then the
    first in the text.  The rest are cut from ``text``; ``removed`` has their ``start, end``
    in the original.  A null text is empty.  Rows that are equal throughout are one document
    and keep the same text.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "repeated-lines")
    # Told apart even if ids are missing or repeat.
    texts = docs.select("doc_id", F.col(rank).alias("rank"), F.coalesce("text", F.lit("")).alias("text"),
                        F.xxhash64("doc_id", rank, "text").alias("row"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, text in enumerate(batch.column("text")):
                text = text.as_py()
                for start, end in units(text, kind):
                    if digest := unit_digest(text[start:end], min_chars):
                        found.append((i, start, end, digest))
            if found:
                i, start, end, digest = zip(*found)
                own = batch.select(["doc_id", "rank", "row"]).take(pa.array(i))
                yield pa.record_batch([*own.columns, pa.array(start, pa.int64()), pa.array(end, pa.int64()),
                                       pa.array(digest, pa.binary())],
                                      names=["doc_id", "rank", "row", "start", "end", "digest"])

    kinds = {f.name: f for f in texts.schema}
    schema = T.StructType([kinds["doc_id"], kinds["rank"], kinds["row"], T.StructField("start", T.LongType()),
                           T.StructField("end", T.LongType()), T.StructField("digest", T.BinaryType())])
    texts.mapInArrow(digests, schema).write.parquet(f"{folder}/units")
    all_units = spark.read.schema(schema).parquet(f"{folder}/units")

    place = F.struct("rank", "doc_id", "row", "start")
    first = (all_units.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
             .filter("n > 1").drop("n"))
    # Saved, so that the join reads plain shuffles, of which Spark can split that of a very common unit.
    first.write.parquet(f"{folder}/repeated")
    first = spark.read.schema(first.schema).parquet(f"{folder}/repeated")
    removed = (all_units.join(first, "digest").filter(~place.eqNullSafe(F.col("first")))
               .groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("removed")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, spans in zip(batch.column("text"), batch.column("removed")):
                text, at, parts = text.as_py(), 0, []
                for span in spans.as_py() or []:
                    parts.append(text[at:span["start"]])
                    at = span["end"]
                kept.append("".join([*parts, text[at:]]))
                counts.append(sum(1 for _ in units(text, kind)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(counts, pa.int64()),
                                   batch.column("removed")], names=["doc_id", "text", "n_units", "removed"])

    spans = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    out = T.StructType([kinds["doc_id"], T.StructField("text", T.StringType()), T.StructField("n_units", T.LongType()),
                        T.StructField("removed", spans)])
    return (texts.join(removed, "row", "left")
            .withColumn("removed", F.coalesce("removed", F.array().cast(spans)))
            .select("doc_id", "text", "removed").mapInArrow(cut, out))
