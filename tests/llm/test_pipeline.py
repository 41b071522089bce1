"""The corpus pipeline on a small made-up corpus with odd rows and columns."""

import random

import corpus_pipeline
from tapeline.llm import jobs, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, text_row int"


def save(spark, root, rows, items):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{root}/benchmark.parquet")


def test_stages_drop_blank_and_pack(spark, tmp_path):
    rng = random.Random(5)
    text = lambda n=90: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 7))) for _ in range(n))
    good, item = [text() for _ in range(60)], text(30)
    # A made-up key, of no real account.
    secret = good[5] + " password=9f8e7d6c5b4a39281706f5e4d3c2b1a0 end"
    texts = [*good[:5], secret, *good[6:], good[0], good[0], text(50) + " " + item + " " + text(20), "too short", None, "", text().replace(" ", "### ")]
    rows = [(i, t, "en", "web", 0, f"own {i}", i) for i, t in enumerate(texts)] + [(None, text(), None, None, None, None, None)]
    rows.append(rows[7])  # a repeated row
    save(spark, tmp_path, rows, [(1, item), (2, None)])

    docs, left = jobs.table(spark, str(tmp_path), "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
        left[name] = sorted((-1 if r.doc_id is None else r.doc_id) for r in docs.collect())
    clean = [-1, *range(60)]
    assert left["quality rules"] == sorted([*clean, 7, 60, 61, 62])
    assert left["near duplicates"] == [*clean, 62]
    assert left["benchmark decontamination"] == left["secret scans"] == clean
    rows = {r.doc_id: r for r in docs.collect()}
    assert rows[5].text == secret.replace("9f8e7d6c5b4a39281706f5e4d3c2b1a0", "[secret]") and rows[9]._row == "own 9" and rows[9].text == texts[9]

    packed = corpus_pipeline.run(spark, str(tmp_path))
    sizes = {r.doc_id: r.length for r in tokens.token_pieces(docs, jobs.tokenizer_file("word_bpe_49k.json"), jobs.SEQUENCE_TOKENS).collect()}
    assert {r.doc_id: r.length for r in packed.collect()} == sizes


def test_no_documents_give_no_sequences(spark, tmp_path):
    save(spark, tmp_path, [], [(1, "an item of the benchmark")])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
