"""Brute-force versions, round trips and held-out accuracy on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.llm import (decontamination, jobs, licences, packing, quality, repeated_lines, repeated_windows, secrets,
                          simhash, token_files, tokens, toxicity)
from tapeline.llm.components import connected_components
from tapeline.session import scratch_folder

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ten", "sur", "ba") for b in ("ra", "den", "li", "mo", "tis", "", "gu")]


def made_up(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def docs(spark, texts):
    """Made-up documents; their extra ``row`` column has a name that operators use too."""
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "s", 0, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [made_up(rng, n) for n in (300, 220, 90, 60, 3, 1)]
    near = base[0].split()
    near[150] = "changed"
    return [*base, base[0], base[0], " ".join(near), made_up(rng, 40) + "\n" + base[1] + " " + made_up(rng, 40),
            None, "", " \n\t ", "é" * 500, "é" * 450, "The. The.\nThe. The.\nThe. The.", made_up(rng, 6000), "naïve ½ 12 it's  ok",
            "a <|endoftext|> b", "x<|endoftext|>.", "ALİ, VELİ. İ", "İstanbul İ"]


def test_packing_fills_sequences_without_gaps(spark):
    rng = random.Random(1)
    lengths = [rng.choice([rng.randint(1, 100), rng.randint(30, 60), 100, 34, 50]) for _ in range(700)]
    rows = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    filled = {}
    packed = packing.pack(rows, 100).collect()
    assert sorted(r.doc_id for r in packed) == list(range(700))
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 100
    assert len(filled) <= 1.02 * sum(lengths) / 100 + sum(n > 66 for n in lengths) * 0.34 + 1
    large = Counter(r.sequence_id for r in packed if 3 * r.length > 100)
    assert max(large.values()) == 2
    assert packing.pack(rows.limit(0), 100).count() == 0


def test_plan_places_every_length_once():
    for counts in ({}, {7: 1}, {40: 3}, {60: 2, 40: 5, 20: 9, 1: 7}, {34: 1, 33: 4}):
        slots = packing.plan_slots(counts, 100)
        placed = Counter()
        for length, first, after, *_ in slots:
            placed[length] += after - first
        assert placed == Counter(counts)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_pieces_match_the_library(spark, texts, name):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file(name)
    library = Tokenizer.from_file(path)
    got = {}
    for r in sorted(tokens.token_pieces(docs(spark, texts), path, 256).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got.get(r.doc_id, b"")) // 4 and r.length == len(r.ids) // 4 <= 256
        got[r.doc_id] = got.get(r.doc_id, b"") + bytes(r.ids)
    for i, text in enumerate(texts):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(got[i], "<u4").tolist() == want


def test_workers_keep_their_encoder(spark):
    """Later tasks of a Python process find the pieces that earlier ones have encoded."""
    import os

    import pyarrow as pa

    sent = tokens.send_vocabulary(spark, jobs.tokenizer_file("byte_bpe_50k.json"))

    def encode(batches):
        encoder = tokens.worker_encoder(sent)
        known = len(encoder.known)
        encoder.ids("some plain words")
        for batch in batches:
            yield pa.record_batch({"process": pa.array([os.getpid()] * len(batch)), "known": pa.array([known] * len(batch))})

    tasks = spark.range(0, 64, 1, 64).mapInArrow(encode, "process long, known long").collect()
    fresh = [r.process for r in tasks if not r.known]
    assert len(tasks) == 64 and len(fresh) == len(set(fresh)) < 64


def test_token_files_round_trip(spark, texts):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    folder = scratch_folder(spark, "test-token-files")
    files = token_files.write_token_files(docs(spark, texts), path, folder, length=64)
    start = 0
    for r, text in zip(sorted(token_files.read_token_files(files, folder).collect()), texts, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    one = files.first()
    file = token_files.TokenFile(f"{token_files.as_uri(folder)}/{one.file}")
    last = (one.n_tokens - 1) // 64
    ids, mask = file.sequence(last)
    assert len(ids) == len(mask) == 64 and sum(mask.to_pylist()) == one.n_tokens - 64 * last
    empty = scratch_folder(spark, "test-token-files")
    files = token_files.write_token_files(docs(spark, texts).limit(0), path, empty)
    assert token_files.read_token_files(files, empty).count() == 0


def test_any_four_bytes_hold_an_indexed_triple():
    triples = simhash.index_triples()
    assert len(triples) == 20
    assert all(any(set(t) <= set(four) for t in triples) for four in combinations(range(8), 4))


@pytest.mark.parametrize("long_list", [2000, 3])
def test_near_fingerprints_are_linked(spark, long_list):
    rng = random.Random(5)
    prints = {0, -1, 15}
    for _ in range(12):
        at = rng.getrandbits(64) - 2**63
        for _ in range(9):
            prints.add(at)
            for _ in range(rng.randint(1, 5)):
                bit = rng.randrange(64)
                at ^= 1 << bit if bit < 63 else -(1 << 63)
    prints = sorted(prints)
    group = {p: p for p in prints}
    for a, b in combinations(prints, 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
            old, new = group[b], group[a]
            group = {p: new if g == old else g for p, g in group.items()}
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {r.node: r.component for r in connected_components(simhash.near_pairs(rows, long_list)).collect()}
    assert Counter(Counter(got.get(p, p) for p in prints).values()) == Counter(Counter(group.values()).values())
    assert all((got.get(a, a) == got.get(b, b)) == (group[a] == group[b]) for a, b in combinations(prints, 2))


def test_simhash_groups_and_drop(spark, texts):
    got = {r.doc_id: r for r in simhash.simhash_groups(docs(spark, texts)).collect()}
    assert got[6].component_id == got[7].component_id == 0
    assert got[10].fingerprint == 0 and {got[i].component_id for i in (10, 11, 12)} == {10}
    assert got[1].component_id == 1
    kept = simhash.drop_near_duplicates(docs(spark, texts))
    assert kept.columns == docs(spark, texts).columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in got.values()}
    assert simhash.simhash_groups(docs(spark, texts).limit(0)).count() == 0


def test_repeated_bytes_are_removed(spark, texts):
    data = [(t or "").encode() for t in texts]
    size = repeated_windows.WINDOW
    seen = Counter(b[s:s + size] for b in data for s in range(len(b) - size + 1))
    got = {r.doc_id: r for r in repeated_windows.remove_repeats(docs(spark, texts)).collect()}
    for i, b in enumerate(data):
        cut = bytearray(len(b))
        for s in range(len(b) - size + 1):
            if seen[b[s:s + size]] > 1:
                cut[s:s + size] = b"\1" * size
        assert bytes(got[i].kept) == bytes(x for x, c in zip(b, cut) if not c)
        assert sum(s.end - s.start for s in got[i].spans) == sum(cut) and got[i].n_bytes == len(b)
    assert repeated_windows.remove_repeats(docs(spark, texts).limit(0)).count() == 0


def test_passages_with_other_surroundings_each_time(spark):
    rng = random.Random(15)
    shared, size = made_up(rng, 150), repeated_windows.WINDOW
    texts = [made_up(rng, 40) + shared[rng.randrange(300):-rng.randrange(1, 300)] + made_up(rng, 40) for _ in range(12)]
    seen = Counter(t[s:s + size] for t in texts for s in range(len(t) - size + 1))
    got = {r.doc_id: bytes(r.kept).decode() for r in repeated_windows.remove_repeats(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        cut = {s + k for s in range(len(text) - size + 1) if seen[text[s:s + size]] > 1 for k in range(size)}
        assert got[i] == "".join(c for k, c in enumerate(text) if k not in cut)
    assert any(got[i] != t for i, t in enumerate(texts))


def test_neighbouring_windows_travel_together():
    text, step = made_up(random.Random(16), 150).encode(), repeated_windows.STEP
    first, last, anchor = 10, 150, 163
    rows = list(repeated_windows.steps(text, {"first": first, "last": last, "anchor": anchor, "text": 2, "n": 1}))
    ahead = [row[3] - k for row in rows for k in range(len(row[4]) - step + 2)]
    assert ahead == [anchor - s for s in range(first, last + 1)]
    assert len(rows) == 8 and sum(len(row[4]) + 32 for row in rows) < 5 * len(ahead)


def test_report_of_removed_text_tells_where(spark, tmp_path):
    rng = random.Random(14)
    shared, own = made_up(rng, 200), made_up(rng, 30)
    docs(spark, [own + "\n" + shared, shared, own, None]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.remove_repeated_text(spark, str(tmp_path)).collect()}
    assert [[tuple(s) for s in got[i].spans] for i in range(4)] == [[(len(own) + 1, len(own) + 1 + len(shared))], [(0, len(shared))], [], []]
    assert got[1].n_removed == got[0].n_removed == len(shared) and got[0].n_spans == 1
    assert got[0].kept_sha256 == hashlib.sha256(f"{own}\n".encode()).hexdigest()


def test_repeated_lines_keep_the_first(spark):
    rows = docs(spark, ["One two three four.\nown line of this text", "x\nONE two, three four\nlast", None, "", "x\nx"])
    got = {r.doc_id: r for r in repeated_lines.remove_repeated_units(rows).collect()}
    assert got[0].text == "One two three four.\nown line of this text"
    assert got[1].text == "x\nlast" and [tuple(s) for s in got[1].removed] == [(2, 22)] and got[1].n_units == 3
    assert got[2].text == got[3].text == "" and got[4].text == "x\nx"


def test_repeated_lines_of_few_words_are_removed(spark):
    rows = docs(spark, ["All rights reserved.\n今日はとても良い天気ですね。\na", "b1\nall rights reserved\n今日はとても良い天気ですね"])
    got = {r.doc_id: r.text for r in repeated_lines.remove_repeated_units(rows).collect()}
    assert got == {0: rows.first().text, 1: "b1\n"}


def test_text_statistics_and_rules(spark, texts):
    got = {r.doc_id: r for r in quality.judge(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
    assert quality.judge(docs(spark, texts).limit(0)).count() == 0


def test_outliers_of_a_source_are_rejected(spark):
    rng = random.Random(2)
    clean = [" ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7))) for _ in range(80)) for _ in range(200)]
    junk = [t.replace(" ", "### ") for t in clean[:15]]
    kept = {r.doc_id for r in quality.keep_good(docs(spark, clean + junk)).collect()}
    assert kept == set(range(200))


def test_junk_of_a_small_source_is_rejected(spark):
    rng = random.Random(12)
    text = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7))) for _ in range(80))
    rows = [(i, text(), "en", "large") for i in range(300)] + [(i, text(), "en", "small") for i in range(300, 318)]
    rows += [(i, text(), "xx", None) for i in range(318, 321)]
    junk = [(400, text().replace(" ", "### "), "en", "small"), (401, text().replace(" ", "%% "), "en", "small"), (402, text().replace(" ", "### "), "xx", None)]
    kept = quality.keep_good(spark.createDataFrame(rows + junk, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in kept.collect()} == set(range(321))


def test_benchmark_items_are_found(spark):
    rng = random.Random(4)
    items = [made_up(rng, n) for n in (30, 18, 4)] + [None, ""]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    edited = items[0].split()
    edited[0] = "other"
    rows = docs(spark, [made_up(rng, 50) + " " + items[0].upper().replace(" ", ",\n") + " " + made_up(rng, 9), items[2],
                        " ".join(edited), made_up(rng, 300), None, "", made_up(rng, 5) + " " + " ".join(items[1].split()[:9])])
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_items(rows, bench).collect()}
    assert set(got) == {(0, 0), (1, 2), (2, 0)}
    assert got[0, 0].first_word == 50 and got[0, 0].similarity == 1.0 and 0.8 <= got[2, 0].similarity < 1
    assert decontamination.find_items(rows, bench.limit(0)).count() == 0
    assert {r.doc_id for r in decontamination.drop_contaminated(rows, bench).collect()} == {3, 4, 5, 6}


def test_benchmark_items_are_found_in_another_order(spark):
    rng = random.Random(5)
    item = [f"{w}{i}" for i, w in enumerate(made_up(rng, 60).split())]
    bench = spark.createDataFrame([(0, " ".join(item))], "item_id int, text string")
    rows = docs(spark, [" ".join([made_up(rng, 80), *item[30:], *item[:30], made_up(rng, 80)]), made_up(rng, 200)])
    found = decontamination.find_items(rows, bench).collect()
    assert [(r.doc_id, r.first_word) for r in found] == [(0, 80)] and 0.8 <= found[0].similarity < 1


def test_short_benchmark_items_are_found_inside_documents(spark):
    bench = spark.createDataFrame([(0, "Paris"), (1, "the red fox jumps")], "item_id int, text string")
    rows = docs(spark, ["we went to Paris in May of that year", "then the red fox jumps over it", "the red fox sleeps", "Paris"])
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(rows, bench).collect()} == {(0, 0), (1, 1), (3, 0)}


def test_filters_tell_rows_apart_without_ids(spark):
    rng = random.Random(9)
    item, good, other = made_up(rng, 30), made_up(rng, 90), made_up(rng, 90)
    bench = spark.createDataFrame([(0, item)], "item_id int, text string")
    rows = spark.createDataFrame([(None, item), (None, good), (None, good), (7, other), (7, other), (7, item)],
                                 "doc_id long, text string").selectExpr("*", "'en' lang", "'s' source")
    left = lambda df: sorted((r.doc_id or 0, r.text) for r in df.collect())
    assert left(decontamination.drop_contaminated(rows, bench)) == sorted([(0, good)] * 2 + [(7, other)] * 2)
    assert left(quality.keep_good(rows)) == sorted([(0, good)] * 2 + [(7, other)] * 2)
    assert left(simhash.drop_near_duplicates(rows)) == sorted([(0, good), (7, other), (7, item)])


def test_secrets_are_found_and_blanked(spark):
    rng = random.Random(6)
    # Made-up credentials, of no real account.
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(32)) for _ in range(30)]
    numbers = ["4" + "".join(rng.choice("0123456789") for _ in range(15)) for _ in range(30)]
    rows = docs(spark, [f"{made_up(rng, 5)} password={k} {made_up(rng, 5)}" for k in keys]
                + [f"{made_up(rng, 5)} order {n} {made_up(rng, 5)}" for n in numbers] + [None, "", "plain"])
    found = {r.doc_id: r for r in secrets.find_secrets(rows).collect()}
    assert {i for i, r in found.items() if r.secret} == set(range(30))
    first = rows.first().text
    assert first[found[0].start:found[0].start + found[0].length] == keys[0]
    clean = {r.doc_id: r.text for r in secrets.redact(rows).collect()}
    assert clean[0] == first.replace(keys[0], "[secret]") and clean[40] == rows.collect()[40].text and clean[60] is None
    assert secrets.find_secrets(rows.limit(0)).count() == 0
    unnamed = secrets.redact(rows.withColumn("doc_id", F.lit(None).cast("long"))).select("text").collect()
    assert sorted(r.text or "" for r in unnamed) == sorted(t or "" for t in clean.values())


def test_labelled_findings_remove_false_positives(spark):
    """Of labels from some sources the forest learns to tell keys from look-alikes in others."""
    rng = random.Random(13)
    chars = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    hexa, mixed = "0123456789abcdef", "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"
    rows, truth = [], {}
    for i in range(400):
        # Made-up keys and look-alikes, of no real account: checksums, versions and names stand where keys do.
        real = i % 2 == 0
        value = chars(mixed, rng.randint(20, 40)) if real else rng.choice([chars(hexa, 40), chars("0123456789", 16), "-".join(made_up(rng, 4).split())])
        rows.append((i, f"{made_up(rng, 6)} {rng.choice(['token', 'key', 'id', 'password'])}={value} {made_up(rng, 6)}", f"source{i % 8}"))
        truth[i] = value, int(real)
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secrets.find_candidates(table)
    known = [(*r, truth[r.doc_id][1]) for r in found.collect() if r.doc_id % 8 < 4 and r.candidate == truth[r.doc_id][0]]
    labelled = spark.createDataFrame(known, T.StructType([*found.schema, T.StructField("secret", T.IntegerType())]))
    got = {r.doc_id: r.secret for r in secrets.find_secrets(table, labelled).collect() if r.candidate == truth[r.doc_id][0]}
    unseen = [i for i in got if i % 8 >= 4]
    hits = sum(got[i] and truth[i][1] for i in unseen)
    assert len(unseen) > 150
    assert hits / sum(got[i] for i in unseen) > 0.95 and hits / sum(truth[i][1] for i in unseen) > 0.95


def test_secrets_of_any_form_are_blanked(spark):
    rng = random.Random(7)
    key = lambda n: "".join(rng.choice("abcdefghijkABCDEFGHIJK0123456789") for _ in range(n))
    # Made-up credentials, of no real account.
    values = [f"SG.{key(22)}.{key(43)}", f"ya29.{key(60)}", f"eyJ{key(20)}.eyJ{key(40)}.{key(43)}", "Tr0ub4dor&3", "correcthorsebatterystaple"]
    rows = docs(spark, [f"{made_up(rng, 20)} the {values[0]} and", f"see {values[1]}. {made_up(rng, 9)}", f"Bearer {values[2]} {made_up(rng, 9)}",
                        f'password = "{values[3]}" {made_up(rng, 9)}', f'password = "{values[4]}" {made_up(rng, 9)}',
                        f"https://hooks.example.com/services/{key(24)}/send"]
                + [f"{made_up(rng, 9)} api_key={key(24)} understanding responsibilities www.example.com {made_up(rng, 9)}" for _ in range(40)])
    before, clean = ({r.doc_id: r.text for r in df.collect()} for df in (rows, secrets.redact(rows)))
    for i, value in enumerate(values):
        assert clean[i] == before[i].replace(value, "[secret]")
    assert clean[5] == "https://hooks.example.com/services/[secret]/send"
    assert all("[secret] understanding responsibilities www.example.com" in clean[i] for i in range(6, 46))


def test_licence_texts_match_in_any_spelling(spark):
    rows = docs(spark, ["Copyright (c) 2020 A. Person\n\n" + licences.MIT.lower().replace("sublicense", "sublicence"),
                        "some text\nReleased under the MIT license\nmore", licences.MIT + " changed", None, ""])
    got = {(r.doc_id, r.scope, r.position, r.licence)
           for r in licences.find_licences(rows, licences.known_licences(spark)).collect()}
    assert got == {(0, "document", 0, "MIT"), (1, "line", 1, "MIT")}


def test_licence_texts_are_found_inside_documents(spark):
    known = {r.licence: r.text for r in licences.known_licences(spark).collect() if len(r.text) > 400}
    wrapped = re.sub(r"\s+", "\n", known["BSD-3-Clause"])
    comment = "\n".join(" * " + line for line in licences.APACHE_HEADER.split("\n"))
    rows = docs(spark, ["intro\n\n" + licences.MIT + "\nmore", "x\n" + wrapped, "/*\n" + comment + "\n */\nimport x",
                        known["MPL-2.0"], known["CC-BY-SA-4.0"] + "\nend", "a\n" + licences.MIT + " changed\nb"])
    got = {(r.doc_id, r.scope, r.position, r.licence)
           for r in licences.find_licences(rows, licences.known_licences(spark)).collect()}
    assert {(0, "lines", 2, "MIT"), (1, "lines", 1, "BSD-3-Clause"), (2, "lines", 1, "Apache-2.0"),
            (3, "document", 0, "MPL-2.0"), (4, "lines", 0, "CC-BY-SA-4.0")} <= got
    assert not [x for x in got if x[0] == 5]


def test_toxicity_ignores_the_group_named(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        # Made-up labels in which toxic texts mostly name one group.
        who = "women" if rng.random() < (0.8 if toxic else 0.1) else "men" if rng.random() < 0.5 else "people"
        rows.append((i, f"{made_up(rng, 12)} {who} {rng.choice(['awful', 'rotten']) if toxic else 'kind'}", int(toxic)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights, intercept = toxicity.train(data.filter("doc_id % 5 <> 0"))
    got = {r.doc_id: r.score for r in toxicity.score(data, weights, intercept).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(t) for i, _, t in rows if i % 5 == 0]) > 0.97
    assert abs(weights.get("women", 0) - weights.get("men", 0)) < 0.3
    odd = toxicity.score(docs(spark, [None, ""]), weights, intercept).collect()
    assert len(odd) == 2 and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.train(data.filter("toxic = 0"))[0] == {}
