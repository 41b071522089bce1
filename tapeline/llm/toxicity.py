"""A toxicity classifier that ignores which group of people a text mentions.

Logistic regression on the words of a text and on how they begin.  Toxic texts name some
groups more often than others, and a plain classifier would learn the names.  So each
labelled text that mentions a group also appears with the name swapped for another one,
and training penalises the squared change of its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.functions.shipping import ship_by_value
from tapeline.session import shared_dir

ship_by_value(__name__)

# Names that can stand for each other in a sentence.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "arab"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["immigrants", "refugees", "foreigners", "locals"], ["disabled", "elderly", "young"],
]
# Labelled texts used for training, at most; more teach little and training is local.
MAX_LABELLED = 20_000
# Features kept for training, those that tell the classes apart best.
MAX_FEATURES = 5_000
MIN_TEXTS = 5
# How far from chance a feature's share of toxic texts must be (chi-squared); among a
# million features of no meaning, hardly one gets there.
MIN_LEAD = 25.0
# Words without weight that a worker remembers; bounds its memory.
REMEMBERED = 500_000
PREFIXES = (4, 5)
WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """A word, and its first letters, which catch inflected and compound forms."""
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n)]


def swapped(words: set[str], groups: list[list[str]]) -> set[str] | None:
    """The words with each identity term replaced by the next of its kind; none if it has none."""
    after = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    return {after.get(w, w) for w in words} if any(w in after for w in words) else None


def fit(rows: list[tuple[int, list[int], list[int], list[int]]], n_features: int, fairness: float = 10.0,
        sparsity: float = 1e-4, steps: int = 500) -> tuple[np.ndarray, float]:
    """Weights and intercept from rows of a label, the text's features, and the features
    that a swap of identity terms would remove and add.

    Accelerated proximal gradient descent on the mean log loss, plus ``fairness`` times the
    mean squared score change of swapped texts, plus ``sparsity`` times the weights'
    absolute sum.
    """
    def flat(lists):
        return (np.repeat(np.arange(len(lists)), [len(x) for x in lists]),
                np.fromiter((f for x in lists for f in x), dtype=np.int64))

    labels = np.array([r[0] for r in rows], dtype=float)
    row, feature = flat([r[1] for r in rows])
    pairs = [r for r in rows if r[2] or r[3]]
    pair_row, pair_feature = flat([[*r[2], *r[3]] for r in pairs])
    sign = np.array([s for r in pairs for s in [1.0] * len(r[2]) + [-1.0] * len(r[3])])
    longest = lambda place: np.bincount(place, minlength=1).max()
    step = 1 / (0.25 * (1 + longest(row)) + 2 * fairness * longest(pair_row))

    weights = ahead = np.zeros(n_features + 1)  # the last one is the intercept
    momentum = 1.0
    for _ in range(steps):
        score = np.bincount(row, ahead[feature], len(labels)) + ahead[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / len(labels)
        slope = np.append(np.bincount(feature, error[row], n_features), error.sum())
        if pairs:
            change = np.bincount(pair_row, sign * ahead[pair_feature], len(pairs)) / len(pairs)
            slope[:-1] += 2 * fairness * np.bincount(pair_feature, sign * change[pair_row], n_features)
        new = ahead - step * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * sparsity, 0)
        after = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        ahead = new + (momentum - 1) / after * (new - weights)
        weights, momentum = new, after
    return weights[:-1], float(weights[-1])


def train(labelled: DataFrame, identity_terms: list[list[str]] = IDENTITY_TERMS,
          max_labelled: int = MAX_LABELLED) -> tuple[dict[str, float], float]:
    """Feature weights and intercept from ``labelled`` rows (``text``, ``toxic`` 0 or 1).

    Rows without text or label are left out.  More than ``max_labelled`` rows are thinned
    evenly.  Without rows of both classes every score is the share of toxic rows.
    """
    shared_dir(labelled.sparkSession)
    rows = labelled.filter("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    count = labelled.count()
    if count > max_labelled:
        rows = rows.filter(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1_000_000)) < int(1e6 * max_labelled / count))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = [], []
            for text in batch.column("text"):
                words = set(WORD.findall(text.as_py().lower()))
                swap = swapped(words, identity_terms)
                own.append(sorted({f for w in words for f in word_features(w)}))
                other.append(None if swap is None else sorted({f for w in swap for f in word_features(w)}))
            yield pa.record_batch([batch.column("toxic"), pa.array(own, pa.list_(pa.string())),
                                   pa.array(other, pa.list_(pa.string()))], names=["toxic", "own", "other"])

    described = rows.mapInArrow(describe, "toxic int, own array<string>, other array<string>").checkpoint()
    toxic, total = described.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    if not 0 < toxic < total:
        share = (toxic + 0.5) / (total + 1)
        return {}, float(np.log(share / (1 - share)))
    expected = F.col("n") * toxic / total
    telling = (described.select("toxic", F.explode("own").alias("feature")).groupBy("feature")
               .agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_TEXTS)
               .withColumn("lead", F.pow(F.col("t") - expected, 2) / expected).filter(F.col("lead") >= MIN_LEAD)
               .orderBy(F.col("lead").desc(), "feature").limit(MAX_FEATURES).collect())
    names = sorted({*(r["feature"] for r in telling),
                    *(f for group in identity_terms for word in group for f in word_features(word))})
    place = {name: i for i, name in enumerate(names)}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], []]
            for own, other in zip(batch.column("own").to_pylist(), batch.column("other").to_pylist()):
                own = {place[f] for f in own if f in place}
                other = own if other is None else {place[f] for f in other if f in place}
                for column, found in zip(columns, (own, own - other, other - own)):
                    column.append(sorted(found))
            yield pa.record_batch([batch.column("toxic"), *(pa.array(c, pa.list_(pa.int32())) for c in columns)],
                                  names=["toxic", "own", "gone", "new"])

    rows = [tuple(r) for r in described.mapInArrow(
        number, "toxic int, own array<int>, gone array<int>, new array<int>").collect()]
    weights, intercept = fit(rows, len(names))
    return {name: float(w) for name, w in zip(names, weights) if w}, intercept


def score(docs: DataFrame, weights: dict[str, float], intercept: float) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: the chance, 0 to 1, that its whole text
    is toxic.  Each feature counts once; a text without any, or none at all, gets the
    intercept's score."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain: set[str] = set()  # words seen that have no weight
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                found = set()
                for word in set(WORD.findall((text.as_py() or "").lower())) - plain:
                    if known := [f for f in word_features(word) if f in weights]:
                        found.update(known)
                    else:
                        plain.add(word)
                if len(plain) > REMEMBERED:
                    plain = set()
                scores.append(intercept + sum(weights[f] for f in sorted(found)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(scores, -30, 30))), pa.float64())],
                                  names=["doc_id", "score"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])
    return docs.select("doc_id", "text").mapInArrow(compute, schema)
