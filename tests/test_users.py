"""User-state replay against the sequential model, and request parsing against SQL."""

import pytest

from tapeline.plans import user_jobs as jobs

from tests import user_model
from tests.conftest import assert_same


def _same(df, rows):
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    want = sorted(rows, key=repr)
    assert len(got) == len(want)
    bad = [(a, b) for a, b in zip(got, want) if a != b]
    assert not bad, bad[:3]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_user_replay(spark, scale):
    from tests.conftest import data_root
    root = data_root(scale)
    profiles, favs_no_seed, seeds = user_model.replay(root, jobs.DEFAULT_FOLLOWS, with_seeds=False)
    _, favs, _ = user_model.replay(root, jobs.DEFAULT_FOLLOWS, with_seeds=True)
    _same(jobs.upsert_user_profiles(spark, root), profiles)
    _same(jobs.seed_default_favorites(spark, root), seeds)
    _same(jobs.upsert_favorites(spark, root), favs_no_seed)
    _same(jobs.apply_user_changes(spark, root), favs)


def test_parse_requests(spark, mid_root):
    assert_same(jobs.parse_user_requests(spark, mid_root), mid_root, jobs.PARSE_USER_REQUESTS_SQL)
    assert_same(jobs.author_follower_counts(spark, mid_root), mid_root,
                jobs.AUTHOR_FOLLOWER_COUNTS_SQL)


def test_parse_favorite_requests(spark, mid_root):
    import json

    import pyarrow.parquet as pq
    want = []
    for r in pq.read_table(f"{mid_root}/api_request.parquet").to_pylist():
        if r["path"] != "/api/v1/favorite" or r["method"] != "POST":
            continue
        try:
            body = json.loads(r["body"]) if r["body"] else None
        except ValueError:
            body = None
        ok = (isinstance(body, dict) and isinstance(body.get("user_profile"), dict)
              and isinstance(body["user_profile"].get("guid"), str)
              and isinstance(body.get("favorite_list"), list))
        items = []
        if ok:
            for i, it in enumerate(body["favorite_list"]):
                a = it.get("author_id") if isinstance(it, dict) else None
                act = user_model._active(it.get("active")) if isinstance(it, dict) else None
                if not isinstance(a, int) or isinstance(a, bool) or act is None:
                    ok = False
                items.append((i, a, act))
        if not ok:
            want.append((r["seq"], False, None, None, None, None))
        elif not items:
            want.append((r["seq"], True, user_model._key(body["user_profile"]["guid"]), None, None, None))
        else:
            g = user_model._key(body["user_profile"]["guid"])
            want += [(r["seq"], True, g, i, a, act) for i, a, act in items]
    _same(jobs.parse_favorite_requests(spark, mid_root), want)


def test_request_log_round_trip(spark, mid_root):
    from pyspark.sql import functions as F

    from tapeline.plans import feed_jobs
    from tapeline.sources.tables import read_table
    log = jobs.request_log_jsonl(spark, mid_root).cache()
    requests = read_table(spark, mid_root, "api_request")
    assert log.count() == requests.count()
    assert {r.level for r in log.select("level").distinct().collect()} == {"INFO"}
    # Feed lines carry the number of posts the request returned.
    counts = {r.seq: r["count"] for r in feed_jobs.feed_result_counts(spark, mid_root).collect()}
    feed = log.filter(F.col("url") == "/api/v1/status").select("count").collect()
    assert sorted(r["count"] for r in feed) == sorted(counts.values())
    # Profile writes are labelled by the replay; invalid bodies are client errors.
    users = {(r.action, r.status) for r in log.filter(F.col("url") == "/api/v1/user").collect()}
    assert ("register", "200 OK") in users and ("login", "200 OK") in users
    assert (None, "400 BAD REQUEST") in users
    # A known user's request without a push setting is a login that fails.
    assert ("login", "500 INTERNAL SERVER ERROR") in users
    # Every line names its request.
    assert log.join(requests.select("seq", "ip", F.col("path").alias("url")), ["seq", "ip", "url"]).count() == log.count()
    log.unpersist()


def test_seeds_report_missing_defaults(spark):
    from tapeline.operators.users import seed_default_favorites
    author = spark.createDataFrame([(1,), (2,)], "author_id bigint")
    regs = spark.createDataFrame([("u-a", 10), ("u-b", 20)], "guid string, seq bigint")
    seeds, missing = seed_default_favorites(regs, author, [1, 2, 3])
    assert sorted(tuple(r) for r in seeds.collect()) == [
        ("u-a", 1, 1, 10), ("u-a", 2, 1, 10), ("u-b", 1, 1, 20), ("u-b", 2, 1, 20)]
    assert [r.author_id for r in missing.collect()] == [3]


def test_author_lookup_by_id(spark, mid_root):
    from tapeline.operators.users import author_lookup
    from tapeline.sources.tables import read_table
    author = read_table(spark, mid_root, "author")
    some = author.orderBy("author_id").first()
    rows = author_lookup(author, some.author_id).collect()
    assert [r.author_id for r in rows] == [some.author_id]
    assert author_lookup(author, -12345).count() == 0
    assert author_lookup(author).count() == author.count()


def test_change_report_applies_once(spark, mid_root, tmp_path):
    from pyspark.sql import functions as F

    from tapeline.sources.tables import read_table
    from tapeline.streaming import user_stream
    state = str(tmp_path / "state")
    report = jobs.user_change_report(spark, mid_root, state)
    base = {name: read_table(spark, mid_root, name) for name in ("user_profile", "user_favorite")}
    profiles, favorites, _ = user_model.replay(mid_root, jobs.DEFAULT_FOLLOWS, with_seeds=True)
    total = report.agg(*(F.sum(c).alias(c) for c in report.columns[1:])).first()
    assert total.registrations == len(profiles) - base["user_profile"].count()
    assert total.follows - total.unfollows == sum(f[2] for f in favorites) - base["user_favorite"].filter("active = 1").count()
    for again in (False, True):
        if again:
            assert jobs.user_change_report(spark, mid_root, state).count() == 0
        stored = user_stream.final_tables(spark, state, base)
        _same(stored["user_profile"], profiles)
        _same(stored["user_favorite"], favorites)


def test_change_report_by_hand(spark, tmp_path):
    """Made-up requests of two days; the report and the rejects are written out by hand."""
    from datetime import date, datetime

    from tapeline.schemas import TABLES
    from tapeline.sources.batches import BatchedTables
    day = lambda d, h: datetime(2026, 12, d, h)
    user = lambda guid, push: f'{{"guid": "{guid}", "push_setting": {push}}}'
    follow = lambda guid, *items: '{"user_profile": {"guid": "%s"}, "favorite_list": [%s]}' % (
        guid, ", ".join(f'{{"author_id": {a}, "active": {x}}}' for a, x in items))
    default = jobs.DEFAULT_FOLLOWS[0]
    requests = [
        (1, day(1, 9), "user", user("new", 1)),                         # registers and follows the default author
        (2, day(1, 10), "user", user("OLD ", 0)),                       # logs in
        (3, day(1, 11), "favorite", follow("old", (7, 1), (8, 1))),     # follows 7; followed 8 already
        (4, day(1, 12), "favorite", follow("nobody", (7, 1))),          # unknown user
        (5, day(1, 13), "user", user("old", 1) + " }"),                 # text behind the object
        (6, day(2, 9), "favorite", follow("new", (default, 0), (7, 0))),  # ends one follow
        (7, day(2, 10), "favorite", follow("old", (99, 1))),            # unknown author
        (8, day(2, 11), "favorite", follow("old")),                     # changes nothing, but isn't rejected
        (9, day(2, 12), "user", user("old", "null")),                   # no push setting
        (10, day(2, 13), "user", '{"guid": "x", "guid": "old", "push_setting": 1}')]  # the last value of a key counts
    rows = {
        "api_request": [(s, t, "POST", f"/api/v1/{route}", None, None, None, body, "ip", None) for s, t, route, body in requests],
        "author": [(a, "@a", "a", None, "", "") for a in (default, 7, 8)],
        "user_profile": [("old", 1, None, day(1, 0), day(1, 0))], "user_favorite": [("old", 8, 1)]}
    for name, values in rows.items():
        spark.createDataFrame(values, TABLES[name]).write.parquet(f"{tmp_path}/in/{name}.parquet")
    got = {tuple(r) for r in jobs.user_change_report(spark, f"{tmp_path}/in", f"{tmp_path}/state").collect()}
    assert got == {(date(2026, 12, 1), 1, 1, 2, 0, 2), (date(2026, 12, 2), 0, 1, 0, 1, 2)}
    rejects = BatchedTables(spark, f"{tmp_path}/state", jobs.REPORT_SCHEMAS).rows("rejects").collect()
    assert {(r.seq, r.reason) for r in rejects} == {(4, "unknown_user"), (5, "malformed"), (7, "unknown_author"), (9, "push_setting_null")}


def test_a_batch_looks_stored_users_up_once(spark, tmp_path):
    from tapeline.schemas import TABLES
    from tapeline.sources.batches import BatchedTables
    from tapeline.sources.tables import read_table
    from tapeline.streaming import user_stream
    # Requests and stored rows made up for the test; some stored keys are null and one profile comes twice.
    follow = '{"user_profile": {"guid": "old"}, "favorite_list": [{"author_id": 7, "active": 0}, {"author_id": 8, "active": 1}]}'
    rows = {
        "api_request": [(1, None, "POST", "/api/v1/favorite", None, None, None, follow, "ip", None),
                        (2, None, "POST", "/api/v1/user", None, None, None, None, "ip", None)],
        "author": [(a, "@a", "a", None, "", "") for a in (7, 8)],
        "user_profile": [("old", 1, None, None, None)] * 2 + [(None, 1, None, None, None)],
        "user_favorite": [("Old ", 7, 1), ("old", 9, 1), ("old", None, 1), (None, 7, 1)]}
    for name, values in rows.items():
        spark.createDataFrame(values, TABLES[name]).write.parquet(f"{tmp_path}/in/{name}.parquet")
    tables = {name: read_table(spark, f"{tmp_path}/in", name) for name in rows}
    state = BatchedTables(spark, f"{tmp_path}/state", user_stream.STATE_SCHEMAS, user_stream.STATE_KEYS)
    done = user_stream.apply_requests(state, user_stream.keyed(tables), tables["author"], [], tables["api_request"], 0)
    assert {name: df.inputFiles() for name, df in done.items()} == {name: [] for name in done}
    assert {tuple(r) for r in done["user_favorite"].collect()} == {("Old ", 7, 0, "old"), ("old", 8, 1, "old")}
    assert {tuple(r) for r in done["follows"].collect()} == {(1, "unfollow"), (1, "follow")}
    assert [tuple(r) for r in done["rejects"].collect()] == [(2, "malformed")]


def test_bodies_are_one_json_value(spark):
    from tapeline.operators.users import parse_user_requests
    # Bodies made up for the test.
    bodies = {'{"guid": "a"}': None, ' {"guid": "a"}\n': None, '{"guid": 1, "guid": "a"}': None, '{"guid": "a"} xyz': "malformed",
              '{"guid": "a"}}': "malformed", '{"guid": "a"}, {"guid": "b"}': "malformed", '{"guid": "a"}] [': "malformed",
              "": "malformed", None: "malformed", "null": "not_an_object", '["a"]': "not_an_object", '{"guid": null}': "guid_missing"}
    rows = spark.createDataFrame([(i, None, "POST", "/api/v1/user", b) for i, b in enumerate(bodies)],
                                 "seq long, ts timestamp, method string, path string, body string")
    changes, rejects = parse_user_requests(rows)
    reasons = {r.seq: r.reason for r in rejects.collect()}
    assert [reasons.get(i) for i in range(len(bodies))] == list(bodies.values())
    assert {r.seq: r.guid for r in changes.filter("valid").collect()} == {0: "a", 1: "a", 2: "a"}


def test_null_and_missing_guids_differ(spark):
    from tapeline.operators.users import parse_favorite_requests
    # Bodies made up for the test.
    bodies = ['{"user_profile": {"guid": null}, "favorite_list": []}', '{"user_profile": {"guid": null}}',
              '{"user_profile": {}, "favorite_list": []}', '{"user_profile": {"guid": "U "}, "favorite_list": []}']
    rows = spark.createDataFrame([(i, None, "POST", "/api/v1/favorite", b) for i, b in enumerate(bodies)],
                                 "seq long, ts timestamp, method string, path string, body string")
    _, rejects = parse_favorite_requests(rows)
    assert {r.seq: r.reason for r in rejects.collect()} == {0: "guid_null", 1: "guid_missing", 2: "guid_missing"}


def test_refused_logins(spark):
    from tapeline.operators.users import refused_logins
    stored = spark.createDataFrame([("A ",)], "guid string")
    regs = spark.createDataFrame([("b", 5)], "guid string, seq long")
    changes = spark.createDataFrame([(1, True, "a", None), (2, True, "a", 1), (4, True, "b", None), (6, True, "b", None),
                                     (7, True, "c", None), (8, False, None, None)],
                                    "seq long, valid boolean, guid string, push_setting int")
    assert sorted(r.seq for r in refused_logins(stored, changes, regs).collect()) == [1, 6]
