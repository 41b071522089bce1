"""Exact copies, vector codes and spelling variants against brute force on made-up rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeline.llm import exact_copies, spelling_variants, vector_codes
from tapeline.session import scratch_folder

DOCS = "doc_id bigint, text string, digest string, holder int"


def docs(spark, rows):
    """Made-up documents; the other columns have names that the operators use too."""
    return spark.createDataFrame([(i, t, f"d{n}", n) for n, (i, t) in enumerate(rows)], DOCS)


def test_one_row_of_equal_texts_stays(spark):
    texts = ["Same Text", "same text", "SAME TEXT ", "É", "é", None, "", "long " * 50_000, "Long " * 50_000, *["hot"] * 60]
    rows = [*enumerate(texts), (0, "Same Text"), (None, "hot"), (None, "unnamed"), (None, "unnamed"), (4, "hot")]
    index = exact_copies.DigestIndex(spark, scratch_folder(spark, "test-index"), buckets=4)
    groups = defaultdict(list)
    for i, text in rows:
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append(i)
    last = {key: max((i for i in ids if i is not None), default=None) for key, ids in groups.items()}
    want = Counter((i, last[key], len(ids)) for key, ids in groups.items() for i in ids)
    for _ in range(2):  # loading the same rows again gives the same result
        got = exact_copies.group_copies(docs(spark, rows), index).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
        assert Counter(r.digest for r in got if r.kept) == Counter({r.digest: 1 for r in got})
        assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_later_loads_keep_only_new_texts(spark):
    folder = scratch_folder(spark, "test-index")
    first = docs(spark, [(1, "a"), (2, "A"), (3, "b")])
    assert {r.doc_id for r in exact_copies.drop_copies(first, exact_copies.DigestIndex(spark, folder, 4)).collect()} == {2, 3}
    # Another session's catalogue doesn't know the files yet.
    spark.sql(f"DROP TABLE {exact_copies.DigestIndex(spark, folder).name}")
    index = exact_copies.DigestIndex(spark, folder, buckets=99)
    assert index.buckets == 4
    later = docs(spark, [(9, "a"), (10, "c"), (11, "C"), (12, None)])
    kept = exact_copies.drop_copies(later, index)
    assert kept.columns == later.columns
    assert sorted((r.doc_id, r.text, r.holder) for r in kept.collect()) == [(11, "C", 2), (12, None, 3)]
    got = {r.doc_id: (r.keep_id, r.kept) for r in exact_copies.group_copies(docs(spark, [(9, "a"), (20, "B")]), index).collect()}
    assert got == {9: (2, False), 20: (3, False)}
    assert exact_copies.group_copies(later.limit(0), index).count() == 0 and index.rows().count() == 4


def test_index_is_joined_where_it_lies(spark):
    index = exact_copies.DigestIndex(spark, scratch_folder(spark, "test-index"), buckets=8)
    exact_copies.group_copies(docs(spark, [(n, f"text {n}") for n in range(50)]), index)
    new = spark.range(9).select(exact_copies.text_digest(F.col("id").cast("string")).alias("digest")).distinct()
    plan = new.join(index.rows(), "digest", "left_anti")._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning(digest") == 1  # of the new texts only


def test_tree_finds_the_lowest_nearest_entry():
    rng = np.random.default_rng(1)
    for entries, width, spread in ((1, 3, 9), (17, 1, 4), (256, 2, 9), (256, 16, 300), (200, 4, 1 << 26), (64, 5, 1)):
        book = rng.integers(-spread, spread, (entries, width))
        book[entries // 2:] = book[rng.integers(0, entries, entries - entries // 2)]  # many equal entries
        parts = np.concatenate([rng.integers(-spread, spread, (500, width)), book])
        entry, error = vector_codes.EntryTree(book).nearest(parts)
        squared = vector_codes.squared_distances(parts, book)
        assert (entry == squared.argmin(axis=1)).all() and (error == squared.min(axis=1)).all()


def brute_force_codes(rows, entries, rounds):
    rows = sorted(rows)
    whole = np.floor(1024 * np.array([v for _, v, _ in rows], dtype=float)).astype(int)
    codes, error, books = [], 0, []
    for part in np.array_split(whole, 4, axis=1):
        book = part[:entries].copy()
        for n in range(rounds + 1):
            squared = ((part[:, None] - book[None]) ** 2).sum(-1)
            entry = squared.argmin(1)
            for k in set(entry.tolist()) if n < rounds else ():
                book[k] = part[entry == k].sum(0) // (entry == k).sum()
        codes.append(entry)
        error = error + squared.min(1)
        books.append(book)
    return {i: ("".join(f"{c[k]:02x}" for c in codes), error[k]) for k, (i, _, _) in enumerate(rows)}, books


@pytest.mark.parametrize("width", [8, 6])
def test_codes_match_brute_force(spark, width):
    rng = random.Random(width)
    rows = [(i, [round(rng.gauss(rng.choice([-1, 0, 2]), 0.2), 2) for _ in range(width)], rng.choice([None, 1, 2])) for i in range(400)]
    rows += [(400 + i, rows[i][1], 1) for i in range(50)]  # repeated vectors
    odd = [(-1, None, 1), (-2, [], 1), (-3, [None, *[0.0] * (width - 1)], 1), (-4, [float("nan")] * width, None),
           (-5, [float("-inf")] * width, 2), (-6, [1e9] * width, 2), (900, [0.5] * (width + 1), 1)]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows + odd], "vec_id bigint, embedding array<float>, label int, code string, error int")
    codes, books = vector_codes.compress_vectors(table.repartition(7), entries=40)
    want, want_books = brute_force_codes([(i, np.float32(v).tolist(), x) for i, v, x in rows], 40, 4)
    got = {r.id: r for r in codes.collect()}
    assert {i: (r.code, r.error) for i, r in got.items()} == want
    assert all((a == b).all() for a, b in zip(books, want_books, strict=True))
    sums = Counter()
    for i, _, label in rows:
        sums[label] += want[i][1]
    assert all(got[i].label_error == sums[label] for i, _, label in rows)


def test_no_vectors_give_no_codes(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id bigint, embedding array<float>, label int")
    codes, books = vector_codes.compress_vectors(table)
    assert codes.count() == 0 and books == [] and len(vector_codes.codebook_digest(books)) == 64


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("words_per_cell", [50_000, 20])
def test_near_words_match_brute_force(spark, words_per_cell):
    rng = random.Random(11)
    words = {"a" * 300, "a" * 299, "a" * 301, "b" + "a" * 299, "éééééé", "ééééé"}
    for _ in range(60):
        word = "".join(rng.choice("abcdeé") for _ in range(rng.randint(5, 9)))
        for _ in range(8):
            words.add(word)
            at, letter = rng.randrange(len(word)), rng.choice("abcde")
            word = rng.choice([word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:], word[:at] + word[at + 1:] or "a"])
    n = {w: rng.choice([5, 5, 30, 200, 1000]) for w in words}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    got = {r.word: (r.n_near, r.form, r.form_n) for r in spelling_variants.near_words(
        spark.createDataFrame(list(n.items()), "word string, n bigint"), words_per_cell).collect()}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in words if near[w]}
    assert got == {w: (len(near[w]), v, n[v]) for w, v in best.items()}


def test_variants_lead_to_their_root(spark):
    counts = {"holiday": 700, "holidy": 30, "holdy": 9, "hollidy": 6, "different": 40, "diferent": 9, "other": 4, "übrigen": 5}
    text = " ".join(w.title() for w, k in counts.items() for _ in range(k))
    rows = docs(spark, [(1, text), (2, None), (3, ""), (4, "日本語 ÜBRIGEN x1holiday2"), (5, "holdays " * 5)])
    got = {tuple(r) for r in spelling_variants.group_variants(rows, min_length=5).collect()}
    assert got == {
        ("holiday", None, "holiday", 701, 1, None), ("holidy", "holiday", "holiday", 30, 3, 701),
        ("holdy", None, "holdy", 9, 1, None), ("hollidy", "holidy", "holiday", 6, 1, 30),  # its own form has another one
        ("different", None, "different", 40, 1, None), ("diferent", None, "diferent", 9, 1, None),
        ("holdays", None, "holdays", 5, 0, None), ("Übrigen", None, "Übrigen", 6, 0, None)}  # only A-Z are lower-cased
    assert spelling_variants.group_variants(rows.limit(0)).count() == 0
