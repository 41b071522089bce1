"""Which posts and media a load adds, on small made-up batches."""

from datetime import datetime

from tapeline.operators import loads

POST = "status_id long, author_id long, created_at timestamp, text string, quote_author_id long, quote_text string"
PARSED = f"batch_id long, pos long, {POST}"


def at(second):
    return datetime(2026, 12, 1, 9, 0, second)


def load(spark, stored, parsed, authors=(1, 2)):
    """Post ids and times in the next table, and the reasons of rows not added."""
    stored = spark.createDataFrame([(i, a, at(s), "old", None, None) for i, a, s in stored], POST)
    parsed = spark.createDataFrame([(1, k, i, a, at(s), f"text {k}", None, None) for k, (i, a, s) in enumerate(parsed)], PARSED)
    posts, rejects = loads.insert_new_statuses(stored, parsed, spark.createDataFrame([(a,) for a in authors], "author_id long"))
    return ({(r.status_id, r.created_at.second, r.text) for r in posts.collect()},
            {(r.pos, r.reason) for r in rejects.collect()})


def test_a_post_seen_with_two_times_keeps_its_first(spark):
    posts, rejects = load(spark, [], [(10, 1, 1), (10, 1, 2)])
    assert posts == {(10, 1, "text 0")} and rejects == set()


def test_reasons(spark):
    posts, rejects = load(spark, [(5, 1, 0)], [(5, 1, 0), (6, 1, 0), (7, 2, 3), (8, 2, 3), (9, 3, 4)])
    assert posts == {(5, 0, "old"), (7, 3, "text 2")}
    assert rejects == {(0, "already_stored"), (1, "key_collision"), (3, "key_collision"), (4, "unknown_author")}


def test_clashes_settle_in_order(spark):
    # 10 takes second 1; 11 can't, but comes again at second 2, which 12 then can't have.
    posts, rejects = load(spark, [], [(10, 1, 1), (11, 1, 1), (11, 1, 2), (12, 1, 2), (12, 1, 3), (10, 1, 4), (13, 1, 4)])
    assert posts == {(10, 1, "text 0"), (11, 2, "text 2"), (12, 3, "text 4"), (13, 4, "text 6")}
    assert rejects == set()


def test_loading_again_adds_nothing(spark):
    rows = [(10, 1, 1), (11, 1, 1), (12, 2, 1)]
    posts, _ = load(spark, [], rows)
    again, _ = load(spark, [(i, 1 if i < 12 else 2, s) for i, s, _ in posts], rows)
    assert {p[:2] for p in again} == {p[:2] for p in posts}


def test_media_of_stored_posts_only(spark):
    parsed = spark.createDataFrame(
        [(1, 0, 10, ["https://i.example/A.png ", "https://i.example/a.png", None]), (1, 1, 11, ["https://i.example/b.png"])],
        "batch_id long, pos long, status_id long, media_urls array<string>")
    posts = spark.createDataFrame([(10,)], "status_id long")
    stored = spark.createDataFrame([(10, "")], "status_id long, media_url string")
    got = loads.insert_new_media(stored, loads.media_rows(parsed), posts).collect()
    assert sorted(tuple(r) for r in got) == [(10, ""), (10, "https://i.example/A.png ")]


def test_loads_settle_on_keys_alone(spark, monkeypatch):
    seen = []
    settle = loads.first_on_both_keys
    monkeypatch.setattr(loads, "first_on_both_keys", lambda rows: seen.append(set(rows.columns)) or settle(rows))
    # The first poll row landed twice.
    parsed = spark.createDataFrame([(1, 0, 10, 1, at(1), "a", None, "b")] * 2 + [(1, 1, 11, 1, at(2), "c", 2, None)], PARSED)
    added, _ = loads.new_statuses(spark.createDataFrame([], POST), parsed, spark.createDataFrame([(1,)], "author_id long"))
    assert sorted((r.status_id, r.text, r.quote_author_id, r.quote_text) for r in added.collect()) == [
        (10, "a", None, "b"), (11, "c", 2, None)]
    assert seen == [{"batch_id", "pos", "status_id", "author_id", "created_at"}]


def test_keys_are_read_once(spark, monkeypatch, tmp_path):
    seen = []
    settle = loads.first_on_both_keys
    monkeypatch.setattr(loads, "first_on_both_keys", lambda rows: seen.append(rows.inputFiles()) or settle(rows))
    # Made-up rows: one landed twice, others lack an id, an author or a time.
    rows = [(1, 0, 10, 1, at(1), "a", None, None)] * 2 + [
        (1, 1, None, 1, at(2), "b", None, None), (1, 2, 11, None, at(3), "c", None, None), (1, 3, 12, 1, None, "d", None, None)]
    spark.createDataFrame(rows, PARSED).write.parquet(f"{tmp_path}/parsed")
    parsed = spark.read.schema(PARSED).parquet(f"{tmp_path}/parsed")
    added, _ = loads.new_statuses(spark.createDataFrame([], POST), parsed, spark.createDataFrame([(1,)], "author_id long"))
    assert seen == [[]]
    assert [(r.status_id, r.text) for r in added.collect()] == [(10, "a")]
