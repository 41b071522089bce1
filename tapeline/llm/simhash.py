"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most four bits differ in at most four bytes, so at
least four of their eight positional bytes agree.  An inverted index finds such pairs.
Lists for single bytes would each hold 1/256 of the corpus; the index instead has a list
per value of three positional bytes, for twenty triples of positions chosen so that any
four agreeing positions contain one of them.  Pairs that meet in a list are kept if they
share at least four positional bytes and then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.functions.shipping import ship_by_value
from tapeline.llm.components import connected_components
from tapeline.llm.rows import unused
from tapeline.session import shared_dir

ship_by_value(__name__)

MAX_BITS = 4
MIN_SHARED_BYTES = 8 - MAX_BITS
# A list of more fingerprints is searched by midpoints instead of pair by pair.
LONG_LIST = 2000


def index_triples() -> list[tuple[int, int, int]]:
    """Triples of the positions 0-7 such that any four positions contain one.

    The positions form three groups in a circle; the triples are those inside a group and
    those with two positions in a group and one in the next.
    """
    group = [0, 0, 0, 1, 1, 1, 2, 2]
    chosen = []
    for triple in combinations(range(8), 3):
        in_group = [sum(group[p] == g for p in triple) for g in range(3)]
        if 3 in in_group or any(in_group[g] == 2 and in_group[(g + 1) % 3] == 1 for g in range(3)):
            chosen.append(triple)
    return chosen


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words.

    Only A-Z are lower-cased; words end at ASCII white space.
    """
    import xxhash

    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    count = max(1, len(found) - words + 1)
    ones, block = np.zeros(64, dtype=np.int64), 65_536
    for at in range(0, count, block):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(found[i:i + words]), 42)
                           for i in range(at, min(count, at + block))], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit integer) for every row of ``docs``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "fingerprint": pa.array([fingerprint(t.as_py(), words) for t in batch.column("text")], pa.int64())})

    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(compute, schema)


def near_pairs(prints: DataFrame, long_list: int = LONG_LIST) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``fingerprint``) that connect
    all fingerprints within ``MAX_BITS`` of each other.

    Lists of up to ``long_list`` fingerprints give their pairs.  The members of longer ones
    would give too many; each of them instead emits all values within half of ``MAX_BITS``
    bits.  Two fingerprints are within ``MAX_BITS`` exactly when they share such a value, and
    linking every one to the smallest that shares it keeps them connected.
    """
    byte = lambda p: F.shiftrightunsigned(F.col("fingerprint"), 8 * p).bitwiseAND(255)
    keys = [F.shiftleft(F.lit(k).cast("long"), 24)
            + F.shiftleft(byte(p), 16) + F.shiftleft(byte(q), 8) + byte(r)
            for k, (p, q, r) in enumerate(index_triples())]
    index = prints.select("fingerprint", F.explode(F.array(*keys)).alias("list"))
    lengths = index.groupBy("list").count().filter(F.col("count") > long_list).checkpoint()
    long_lists = lengths.count()
    short = index.join(lengths, "list", "left_anti") if long_lists else index

    differ = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum((F.shiftrightunsigned(differ, 8 * p).bitwiseAND(255) == 0).cast("int") for p in range(8))
    pairs = (short.withColumnRenamed("fingerprint", "a")
             .join(short.withColumnRenamed("fingerprint", "b"), "list")
             .filter((F.col("a") < F.col("b")) & (shared >= MIN_SHARED_BYTES)
                     & (F.bit_count(differ) <= MAX_BITS))
             .select("a", "b").distinct())
    if not long_lists:
        return pairs
    bits = [1 << k if k < 63 else -(1 << 63) for k in range(64)]
    near = [0, *bits, *(x ^ y for x, y in combinations(bits, 2))]
    assert MAX_BITS == 4  # the values within two bits
    crowded = index.join(lengths, "list", "left_semi").select("fingerprint").distinct()
    masks = F.array(*[F.lit(m).cast("long") for m in near])
    around = crowded.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("middle"))
    least = around.groupBy("middle").agg(F.min("fingerprint").alias("a"))
    stars = (around.join(least, "middle").filter("a <> fingerprint")
             .select("a", F.col("fingerprint").alias("b")).distinct())
    return pairs.union(stars)


def simhash_groups(docs: DataFrame, words: int = 4, long_list: int = LONG_LIST) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``MAX_BITS``
    differing bits.  Documents without words (null, empty) have fingerprint 0 and are linked
    like any other.  Rows without a ``doc_id`` are grouped too, but never name a group that
    has a document with one.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    linked = connected_components(near_pairs(distinct, long_list))
    named = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = named.withColumn("component", F.coalesce("component", "fingerprint"))
    # A checkpoint, so that the join reads plain shuffles, of which Spark can split that of a large group.
    least = groups.groupBy("component").agg(F.min("first_doc").alias("component_id")).checkpoint()
    names = groups.join(least, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4) -> DataFrame:
    """One row of each group: the one with the smallest ``doc_id``, one without an id only if
    no other has one.

    Rows are told apart by id and text together; of rows that share both one is kept.  Texts without
    words (null, empty) are copies of each other.  An empty table stays empty.
    """
    row, key = F.xxhash64("doc_id", "text"), unused(docs, "text_row")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row.alias("row"))
    groups = simhash_groups(docs.select(place.alias("doc_id"), "text"), words)
    dropped = groups.filter(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id.row").alias(key)).distinct()
    return docs.withColumn(key, row).join(dropped, key, "left_anti").dropDuplicates([key]).select(docs.columns)
