"""Pack tokenized documents into training sequences of a fixed capacity.

Which document goes where depends only on lengths, and there are at most ``capacity``
different ones.  So the plan is made from the count of pieces per length, a table whose
size does not depend on the corpus, and Spark then gives every piece its place.

Pieces above a third of the capacity are large: at most two of them share a sequence.
They are matched greedily, the longest with the longest partner that still fits.  Shorter
pieces then go, longest first, into the smallest remaining gap that takes them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.operators.paging import number_rows
from tapeline.session import shared_dir

SLOT_SCHEMA = T.StructType([
    T.StructField("length", T.LongType()), T.StructField("first", T.LongType()),
    T.StructField("after", T.LongType()), T.StructField("per_sequence", T.LongType()),
    T.StructField("first_sequence", T.LongType()), T.StructField("first_offset", T.LongType())])


class Gaps:
    """Sequences that still have room: ranges of sequence numbers by free tokens."""

    def __init__(self):
        self.sizes: list[int] = []
        self.ranges: dict[int, list[tuple[int, int]]] = {}

    def add(self, free: int, first: int, count: int) -> None:
        if free <= 0 or count <= 0:
            return
        if free not in self.ranges:
            insort(self.sizes, free)
            self.ranges[free] = []
        self.ranges[free].append((first, count))

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return the range with the smallest gap of at least ``length``."""
        at = bisect_left(self.sizes, length)
        if at == len(self.sizes):
            return None
        free = self.sizes[at]
        first, count = self.ranges[free].pop()
        if not self.ranges[free]:
            del self.ranges[free]
            self.sizes.pop(at)
        return free, first, count


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    A slot ``(length, first, after, per_sequence, first_sequence, first_offset)`` places
    the pieces numbered ``first .. after - 1`` among those of that length, ``per_sequence``
    side by side in each sequence from ``first_sequence`` on.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    if left and not 0 < min(left) <= max(left) <= capacity:
        raise ValueError("lengths must lie between 1 and the capacity")
    used = dict.fromkeys(left, 0)
    slots, gaps, sequences = [], Gaps(), 0

    def place(length: int, count: int, each: int, sequence: int, offset: int) -> None:
        slots.append((length, used[length], used[length] + count, each, sequence, offset))
        used[length] += count
        left[length] -= count

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        count = left[longest]
        fits = large[:bisect_right(large, capacity - longest)]
        if fits and fits[-1] == longest and count == 1:
            fits.pop()  # it can't be its own partner
        partner = fits[-1] if fits else 0
        if partner == longest:
            pairs = count // 2
            place(longest, 2 * pairs, 2, sequences, 0)
        else:
            pairs = min(count, left[partner]) if partner else count
            place(longest, pairs, 1, sequences, 0)
            if partner:
                place(partner, pairs, 1, sequences, longest)
        gaps.add(capacity - longest - partner, sequences, pairs)
        sequences += pairs
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if left[n]), reverse=True):
        while left[length]:
            found = gaps.take(length)
            if found is None:
                each = capacity // length
                found = capacity, sequences, -(-left[length] // each)
                sequences += found[2]
            free, first, count = found
            each = free // length
            full = min(count, left[length] // each)
            if full:
                place(length, full * each, each, first, capacity - free)
                gaps.add(free - each * length, first, full)
            if full < count:
                rest = left[length]
                if 0 < rest < each:
                    place(length, rest, rest, first + full, capacity - free)
                    gaps.add(free - rest * length, first + full, 1)
                    full += 1
                gaps.add(free, first + full, count - full)
    return slots


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence and a place in it.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and any other
    columns, which are kept.  Adds ``sequence_id`` (from 0) and ``offset``; the pieces of
    a sequence lie gapless from offset 0.  Repeated rows are packed as often as they occur.
    An empty table gives no rows.
    """
    spark = pieces.sparkSession
    shared_dir(spark)
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    before, at = {}, 0  # pieces numbered before those of each length
    for length in sorted(counts):
        before[length] = at
        at += counts[length]
    slots = [(n, before[n] + a, before[n] + b, *rest)
             for n, a, b, *rest in plan_slots(counts, capacity)]
    # Bounded by the capacity, not by the corpus: safe to broadcast.
    slots = F.broadcast(spark.createDataFrame(slots, SLOT_SCHEMA))
    numbered = number_rows(pieces, (F.col("length"), F.col("doc_id"), F.col("piece")))
    nth = F.col("pos") - F.col("first")
    return (numbered.join(slots, "length")
            .filter((F.col("pos") >= F.col("first")) & (F.col("pos") < F.col("after")))
            .withColumn("sequence_id", F.col("first_sequence") + F.floor(nth / F.col("per_sequence")))
            .withColumn("offset", F.col("first_offset") + (nth % F.col("per_sequence")) * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))
