"""Group words with those they are probably misspellings of.

Two words are near if one edit, a letter inserted, deleted or replaced, makes one of the other.  Such an
edit adds at most one letter and removes at most one, whatever the order.  So words become points of
letter counts, and a k-d tree over the points of one length finds, for words of that length and
of one letter less, the few that have nearly the same letters.  Only those are compared letter by letter.

The topmost cuts of the tree, whether a word has a letter at all, are made in Spark and split the
words into cells.  A word visits the cells that one edit can reach, and each cell is searched in one task.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.functions.shipping import ship_by_value
from tapeline.operators.chains import chain_ends
from tapeline.session import scratch_folder, shared_dir

ship_by_value(__name__)

MIN_LENGTH, MIN_COUNT = 6, 5
# A word's form is this many times as frequent at least.
RATIO = 5
# Different words that a task counts before it passes the counts on.
REMEMBERED = 500_000
# Words that the top cuts leave in a cell on average, over all lengths.
WORDS_PER_CELL = 50_000
# Letters share this many counts: those whose code points are equal modulo it.
COUNTS = 32
LEAF = 32
# Visitors compared with a leaf's words at once.
VISITORS = 50_000
# Pairs that a task gathers before it sums them up.
MAX_PAIRS = 4_000_000


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word, n``: how often each run of Latin letters (A-Z and U+00C0 to U+00FF) of at least
    ``min_length`` occurs in ``text``, with A-Z in lower case.  Null texts have no words."""
    letters = re.compile(rb"[a-z\xc0-\xff]{%d,}" % min_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                    "n": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for text in batch.column("text"):
                # One byte a character; those beyond Latin-1 become question marks.
                counts.update(letters.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(counts) > REMEMBERED:
                    yield flush()
                    counts.clear()
        yield flush()

    return (docs.select("text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _code_points(words: list[str], length: int) -> np.ndarray:
    return np.array(words, dtype=f"<U{length}").view(np.uint32).reshape(len(words), length)


def _letter_counts(points: np.ndarray) -> np.ndarray:
    slot = np.arange(len(points))[:, None] * COUNTS + points % COUNTS
    return np.bincount(slot.ravel(), minlength=len(points) * COUNTS).reshape(-1, COUNTS)


def _marks(counts: np.ndarray) -> np.ndarray:
    """Two bits a count, set if it is at least one and at least two."""
    bits = np.concatenate([counts >= 1, counts >= 2], axis=1)
    return np.packbits(bits, axis=1).view(np.uint64)[:, 0]


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of ``short`` are one edit away from those of ``long``, of equal length or one more."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    # Without the inserted letter, what stands before it and what follows it agree.
    before = np.minimum.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    after = np.minimum.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= short.shape[1]


def _even_cut(counts: np.ndarray) -> tuple[int | None, int | None]:
    """``(cut, letter)`` that parts the rows most evenly into those with at most ``cut`` of a letter and
    those with more; nothing if all rows are equal."""
    middle = np.partition(counts, len(counts) // 2, axis=0)[len(counts) // 2]
    cuts = np.stack([middle - 1, middle])
    below = np.stack([(counts <= cut).sum(axis=0) for cut in cuts])
    at = np.unravel_index(np.abs(2 * below - len(counts)).argmin(), below.shape)
    return (None, None) if below[at] in (0, len(counts)) else (cuts[at], at[1])


def near_pairs(words: list[str], visitors: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places ``(visitor, word)`` with one edit between them.

    ``words`` have one length, ``visitors`` the same or one less.
    """
    if not words or not visitors:
        return
    length, shorter = len(words[0]), len(visitors[0]) < len(words[0])
    letters, theirs = _code_points(words, length), _code_points(visitors, len(visitors[0]))
    counts, asked = _letter_counts(letters), _letter_counts(theirs)
    marks, asked_marks = _marks(counts), _marks(asked)
    may_remove = 0 if shorter else 1

    # Nodes still to search: their words, the visitors that reach their box, and the letters that
    # each of those may still add and remove.
    nodes = [(np.arange(len(words)), np.arange(len(visitors)), np.ones(len(visitors), int), np.full(len(visitors), may_remove))]
    while nodes:
        at, who, add, remove = nodes.pop()
        if not len(at) or not len(who):
            continue
        cut, letter = _even_cut(counts[at]) if len(at) > LEAF else (None, None)
        if cut is None:
            for k, m in product(range(0, len(at), LEAF), range(0, len(who), VISITORS)):
                some, them = at[k:k + LEAF], who[m:m + VISITORS]
                added = np.bitwise_count(marks[some] & ~asked_marks[them][:, None]) <= 1
                removed = np.bitwise_count(asked_marks[them][:, None] & ~marks[some]) <= may_remove
                i, j = np.nonzero(added & removed)
                right = _one_edit(theirs[them[i]], letters[some[j]])
                yield them[i[right]], some[j[right]]
            continue
        above = counts[at, letter] > cut
        lack = cut + 1 - asked[who, letter]  # letters to add to get above the cut
        for side, needs_add, needs_remove in ((above, np.maximum(lack, 0), 0), (~above, 0, np.maximum(1 - lack, 0))):
            near = (needs_add <= add) & (needs_remove <= remove)
            nodes.append((at[side], who[near], (add - needs_add)[near], (remove - needs_remove)[near]))


def _best(words: np.ndarray, n: np.ndarray, order: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """Per word: how many of the pairs it is in, and its most frequent partner."""
    a = np.concatenate([x for pair in pairs for x in pair] or [np.array([], int)])
    b = np.concatenate([x for pair in pairs for x in pair[::-1]] or [np.array([], int)])
    rank = np.lexsort((order[b], -n[b], a))
    a, b = a[rank], b[rank]
    first = np.flatnonzero(np.diff(a, prepend=-1))
    return pa.table({"word": pa.array(words[a[first]], pa.string()), "n_near": pa.array(np.diff(first, append=len(a))),
                     "form_n": pa.array(n[b[first]]), "form": pa.array(words[b[first]], pa.string())})


def _search_cell(cell: pa.Table) -> pa.Table:
    words, n = np.array(cell.column("word").to_pylist(), dtype=object), cell.column("n").to_numpy()
    order = np.argsort(np.argsort(words))
    own, size, length = cell.column("own").to_numpy(), np.array([len(w) for w in words]), cell.column("length")[0].as_py()
    residents = np.flatnonzero(own)
    found, pairs, held = [], [], 0
    for visitors in (residents, np.flatnonzero(~own & (size == length)), np.flatnonzero(size < length)):
        for a, b in near_pairs(list(words[residents]), list(words[visitors])):
            once = a < b if visitors is residents else slice(None)
            pairs.append((visitors[a[once]], residents[b[once]]))
            held += len(pairs[-1][0])
            if held > MAX_PAIRS:
                found.append(_best(words, n, order, pairs))
                pairs, held = [], 0
    return pa.concat_tables([*found, _best(words, n, order, pairs)])


def _cells(code: Column, length: Column, cuts: int) -> Column:
    """The cells a word is searched in: its own, and those with words of its length or one more
    that an edit can reach.  ``code`` has a bit for each of the ``cuts`` letters the word has."""
    single = [1 << k for k in range(cuts)]
    flips = [0, *single, *(a | b for a in single for b in single if a < b)]
    visits = []
    for flip in flips:
        added, removed = F.bit_count(F.lit(flip).bitwiseAND(F.bitwise_not(code))), F.bit_count(F.lit(flip).bitwiseAND(code))
        to = code.bitwiseXOR(F.lit(flip))
        # Two words of a length meet in one cell only: the one with the greater code.
        visits.append(F.when((added <= 1) & (removed <= 1) & (to >= code), F.struct(
            length.alias("length"), to.alias("cell"), F.lit(flip == 0).alias("own"))))
        visits.append(F.when((added <= 1) & (removed == 0), F.struct(
            (length + 1).alias("length"), to.alias("cell"), F.lit(False).alias("own"))))
    return F.filter(F.array(*visits), lambda visit: visit.isNotNull())


def near_words(words: DataFrame, words_per_cell: int = WORDS_PER_CELL) -> DataFrame:
    """``word, n_near, form, form_n`` for every word that has near words: how many there are, and the most
    frequent one, the first in code-point order of equally frequent ones.

    ``words`` has distinct ``word`` values with their count ``n``.
    """
    total = words.count()
    depth = max(0, math.ceil(math.log2(max(1, total) / words_per_cell)))
    has = F.explode(F.array_distinct(F.split("word", "")))
    letters = [r.letter for r in words.select(has.alias("letter")).filter("letter <> ''").groupBy("letter").count()
               .orderBy(F.abs(2 * F.col("count") - total), "letter").limit(depth).collect()]
    code = sum((F.when(F.contains("word", F.lit(letter)), 1 << k).otherwise(0) for k, letter in enumerate(letters)), F.lit(0))
    visits = (words.select("word", "n", F.length("word").alias("size"), code.alias("code"))
              .select("word", "n", F.explode(_cells(F.col("code"), F.col("size"), len(letters))).alias("visit"))
              .select("visit.*", "word", "n"))
    schema = "word string, n_near bigint, form_n bigint, form string"
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return (visits.groupBy("length", "cell").applyInArrow(_search_cell, schema)
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n")))


def group_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO,
                   words_per_cell: int = WORDS_PER_CELL) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``docs`` with at least ``min_length``
    letters and ``min_count`` occurrences ``n``.

    ``n_near`` counts its near words.  ``form`` is the most frequent of them if that is ``ratio`` times as
    frequent as the word, else null; ``form_n`` is its count.  ``root`` is the last word that following forms
    leads to, the word itself if it has no form.  Null texts have no words; repeated rows count as
    often as they occur; a table without such words gives no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    folder = scratch_folder(spark, "spelling-variants")
    count_words(docs, min_length).filter(F.col("n") >= min_count).write.parquet(f"{folder}/words")
    words = spark.read.schema("word string, n bigint").parquet(f"{folder}/words")
    formed = F.col("form_n") >= ratio * F.col("n")
    found = words.join(near_words(words, words_per_cell), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("form")).alias("form"),
        F.when(formed, F.col("form_n")).alias("form_n")).checkpoint()
    # Forms grow in frequency, so no way leads in a circle.
    forms = found.filter("form is not null").select(F.col("word").alias("node"), F.col("form").alias("next"))
    roots = chain_ends(forms).select(F.col("node").alias("word"), F.col("last").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
