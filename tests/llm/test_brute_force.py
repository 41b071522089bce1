"""Corpus operators against versions that try everything, on made-up rows."""

import random
import re
import zlib
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tapeline.llm import decontamination, jobs, licences, repeated_lines

WORDS = [a + b for a in ("ka", "lo", "mi", "ten", "sur", "ba") for b in ("ra", "den", "li", "mo", "tis", "", "gu")]


def made_up(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def docs(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


@pytest.mark.parametrize("kind,gap", [("line", "\n"), ("paragraph", "\n\n")])
def test_only_first_units_stay(spark, kind, gap):
    rng = random.Random(21)
    pool = [made_up(rng, rng.randint(1, 6)) for _ in range(40)] + ["", " ", "-", "a", "7", "été."]
    texts = [gap.join(rng.choice([u, u.upper(), u + "!"]) for u in rng.choices(pool, k=rng.randint(0, 9))) for _ in range(120)]
    texts += [None, "", gap.join(["hot line"] * 500), gap.join(made_up(rng, 5) for _ in range(3000))]
    ranks = [rng.choice([None, 1, 2, 3]) for _ in texts]
    rows = spark.createDataFrame(list(zip(range(len(texts)), texts, ranks)), "doc_id long, text string, rank int")
    breaks = r"\n" if kind == "line" else r"\n[^\S\n]*\n\s*"
    seen, want = set(), {}
    for i in sorted(range(len(texts)), key=lambda i: (ranks[i] or 0, i)):
        text, at, kept, cut = texts[i] or "", 0, "", []
        for end in [*(m.end() for m in re.finditer(breaks, text)), len(text)]:
            unit, words = text[at:end], " ".join(re.findall(r"\w+", text[at:end].lower()))
            if len(words) > 1 and words in seen:
                cut.append((at, end))
            else:
                kept += unit
            seen.add(words)
            at = end
        want[i] = kept, cut
    got = repeated_lines.remove_repeated_units(rows, kind, "rank").collect()
    assert {r.doc_id: (r.text, [tuple(s) for s in r.removed]) for r in got} == want and len(got) == len(want)
    assert repeated_lines.remove_repeated_units(rows.limit(0), kind).count() == 0


def test_every_window_like_an_item_is_found(spark):
    rng = random.Random(22)
    items = [made_up(rng, n) for n in (20, 20, 33, 50, 80)]
    texts = [made_up(rng, 200) for _ in range(10)] + [None, "", made_up(rng, 5000) + " " + items[0]]
    for item in items * 12:
        words = item.split()
        for _ in range(rng.randint(0, 2)):
            words[rng.choice([0, 1, -1, -2, rng.randrange(len(words))])] = "changed"
        turn = rng.choice([0, 0, 0, len(words) // 2])
        texts.append(" ".join([made_up(rng, rng.randint(0, 30)), *words[turn:], *words[:turn], made_up(rng, rng.randint(0, 30))]))
    shingles = lambda text: [tuple(w[i:i + 5]) for w in [(text or "").split()] for i in range(len(w) - 4)]
    want = {}
    for i, text in enumerate(texts):
        own = shingles(text)
        for k, item in enumerate(items):
            other = Counter(shingles(item))
            for at in range(len(own)):
                window = Counter(own[at:at + other.total()])
                alike = (window & other).total() / (window | other).total()
                if alike >= 0.8:
                    want[i, k] = max(want.get((i, k), 0), alike)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = {}
    for r in decontamination.find_items(docs(spark, texts), bench).collect():
        got[r.doc_id, r.item_id] = max(got.get((r.doc_id, r.item_id), 0), r.similarity)
    assert len(want) > 30 and got == pytest.approx(want)


def test_every_run_of_lines_that_is_a_licence_is_found(spark):
    rng = random.Random(23)
    known = {f"L{k}": made_up(rng, n) for k, n in enumerate((3, 8, 25, 60, 25))} | {"L9": "karan"}
    texts = [None, "", "\n\n", made_up(rng, 4000).replace(" ", "\n")]
    for text in [*known.values()] * 16:
        wrapped = "".join(w + rng.choice([" ", " ", ", ", "\n", "\n\n * "]) for w in text.upper().split())
        texts.append(rng.choice(["", "own words\n", "own "]) + wrapped + rng.choice(["", "\nown words", " own"]))
    want = set()
    for i, text in enumerate(texts):
        lines = [(n, w) for n, line in enumerate((text or "").split("\n")) if (w := re.findall(r"[^\W_]+", line.lower()))]
        for a in range(len(lines)):
            run = []
            for b in range(a, min(len(lines), a + 61)):
                run += lines[b][1]
                for name, licence in known.items():
                    if run == licence.split():
                        whole = len(lines) == b - a + 1
                        want |= {(i, "document", 0, name)} if whole else set()
                        want |= {(i, "line", lines[a][0], name)} if a == b and "\n" in text else set()
                        want |= {(i, "lines", lines[a][0], name)} if a < b and not whole else set()
    catalogue = spark.createDataFrame([*known.items(), ("none", None), ("none", "")], "licence string, text string")
    got = licences.find_licences(docs(spark, texts), catalogue)
    assert {(r.doc_id, r.scope, r.position, r.licence) for r in got.collect()} == want and len(want) > 25
    assert licences.find_licences(docs(spark, texts).limit(0), catalogue).count() == 0
    assert licences.find_licences(docs(spark, texts), catalogue.limit(0)).count() == 0


def test_fingerprints_and_their_groups(spark, tmp_path):
    rng = random.Random(24)
    base = [made_up(rng, 400) for _ in range(12)]
    texts = [*base, None, "", " \n", "One two", "one TWO", "É a b c d", "é a b c d", "x " * 20_000]
    for text in base * 3:
        words = text.split()
        words[rng.randrange(400)] = "changed"
        texts.append("\t".join(words))
    prints = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.group_near_duplicates(spark, str(tmp_path)).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)} and len(set(group)) < len(texts) - 5


def test_held_out_labels_change_no_score(spark, tmp_path):
    rng = random.Random(25)
    held_out = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    toxic = [i % 3 == 0 for i in range(400)]
    docs(spark, [f"{made_up(rng, 12)} {'awful' if t else 'kind'} {made_up(rng, 5)}" for t in toxic] + [None, ""]).write.parquet(f"{tmp_path}/a/documents.parquet")
    spark.read.parquet(f"{tmp_path}/a/documents.parquet").write.parquet(f"{tmp_path}/b/documents.parquet")
    scores = []
    for folder, swap in (("a", False), ("b", True)):
        labels = [(i, int(t != (swap and held_out(i)))) for i, t in enumerate(toxic)]
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{folder}/labels.parquet")
        scores.append({r.doc_id: r for r in jobs.score_toxicity(spark, f"{tmp_path}/{folder}").collect()})
    first, second = scores
    assert len(first) == 402 and all(r.held_out == held_out(i) and r.predicted == (r.score >= 0.5) for i, r in first.items())
    assert {i: r.score for i, r in first.items()} == pytest.approx({i: r.score for i, r in second.items()})
    assert sum(first[i].predicted == t for i, t in enumerate(toxic) if held_out(i)) > 0.97 * sum(map(held_out, range(400)))
