"""Search, price reactions, visits, trends, traffic and snapshots: against SQL, and on made-up rows."""

import math
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tapeline.operators import prices, reactions, recommendations, reports, search, snapshots, tags, visits
from tapeline.operators.links import daily_top_links
from tapeline.plans import audience_jobs, feed_jobs, post_jobs, price_jobs, report_jobs
from tapeline.session import scratch_folder
from tapeline.sources.tables import read_table
from tapeline.streaming import traffic_stream, user_stream

from tests.conftest import assert_same, data_root, duck

at = lambda text: datetime.fromisoformat(f"2026-12-{text}")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("jobs,name", [(audience_jobs, "author_communities"), (report_jobs, "trending_tags"),
                                       (price_jobs, "price_series_filled")])
def test_against_sql(spark, scale, jobs, name):
    root = data_root(scale)
    assert_same(getattr(jobs, name)(spark, root), root, getattr(jobs, name.upper() + "_SQL"))


def test_reading_sessions(spark, small_root):
    assert_same(feed_jobs.reading_sessions(spark, small_root), small_root, feed_jobs.READING_SESSIONS_SQL)


def test_visits_end_after_a_longer_pause(spark):
    times = ["01T00:00", "01T05:59", "01T11:59", "01T18:00", "02T00:00:00.000001", "01T05:59"]
    rows = spark.createDataFrame([("a", at(t), 2) for t in times] + [("b", at("01T00:00"), 0)], "guid string, ts timestamp, posts long")
    got = {tuple(r) for r in visits.visits(rows).collect()}
    assert got == {("a", at("01T00:00"), at("01T11:59"), 4, 8), ("a", at("01T18:00"), at("01T18:00"), 1, 2),
                   ("a", at("02T00:00:00.000001"), at("02T00:00:00.000001"), 1, 2), ("b", at("01T00:00"), at("01T00:00"), 1, 0)}


def test_funnel_counts_steps_in_order(spark):
    table = lambda *rows: spark.createDataFrame([(g, s, at(t)) for g, s, t in rows], "guid string, seq long, ts timestamp")
    new = table(("a", 1, "01T10:00"), ("b", 2, "01T10:00"), ("c", 3, "01T10:00"), ("d", 4, "02T00:00"), ("e", 5, "02T01:00"))
    follows = table(("a", 10, "02T00:00"), ("a", 30, "03T00:00"), ("b", 11, "08T10:00"), ("c", 2, "01T11:00"), ("d", 12, "03T00:00"), ("x", 1, "01T00:00"))
    reads = table(("a", 20, "02T12:00"), ("a", 21, "02T12:00"), ("b", 22, "08T11:00"), ("d", 9, "02T12:00"), ("d", 40, "09T00:00"), ("e", 41, "02T12:00"))
    # b follows a week late, c before it registers; d reads before it follows, then a week late.
    assert {tuple(r) for r in visits.signup_funnel(new, follows, reads).collect()} == {(date(2026, 12, 1), 3, 1, 1), (date(2026, 12, 2), 2, 1, 0)}


def test_search_matches_brute_force(spark):
    rng = random.Random(3)
    common, rare = ["the", "market", "Up", "stocks"], [f"w{i}" for i in range(60)]
    posts = [(i, at(f"{rng.randint(1, 28):02}T00:00"), " ".join(rng.choice(common if rng.random() < 0.8 else rare) for _ in range(rng.randint(1, 9))) + rng.choice(["!", ""]))
             for i in range(400)] + [(900, at("01T00:00"), None), (901, at("01T00:00"), ""), (902, at("02T00:00"), "ÜBER, über")]
    searches = ["the market is UP", "w1 the w2", "w3", "stocks stocks", "über", "", None, "nothing here", *[f"{a} {b}" for a in common for b in rare[:9]]]
    found = search.search_posts(spark.createDataFrame(posts, "status_id long, created_at timestamp, text string"),
                                spark.createDataFrame([(s,) for s in searches * 2], "search string"), limit=5)
    words = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
    texts = {i: (t, words(text)) for i, t, text in posts}
    n, mean = Counter(w for _, ws in texts.values() for w in set(ws)), sum(len(ws) for _, ws in texts.values()) / len(texts)

    def score(asked, ws):
        return round(sum(math.log(1 + (len(texts) - n[w] + 0.5) / (n[w] + 0.5)) * 2.2 * ws.count(w) / (ws.count(w) + 0.3 + 0.9 * len(ws) / mean)
                         for w in asked if w in ws), 6)

    want = {}
    for text in searches:
        asked = sorted(set(words(text)))
        best = sorted(((-score(asked, ws), -t.timestamp(), i) for i, (t, ws) in texts.items() if set(asked) & set(ws)))[:5]
        want |= {(text, k + 1): (i, -s) for k, (s, _, i) in enumerate(best)}
    got = {(r.search, r.rank): (r.status_id, r.score) for r in found.collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(abs(got[k][1] - want[k][1]) < 2e-6 for k in want)


def test_prices_before_and_after_posts(spark):
    # Made-up bars: one day of A, then a day without any, then one more bar; B closes at 0.
    bars = spark.createDataFrame([("A", at("07T14:30"), 10.0), ("A", at("07T14:40"), 11.0), ("A", at("07T15:30"), 12.0),
                                  ("A", at("09T14:30"), 9.0), ("B", at("07T14:30"), 0.0), ("B", at("07T14:40"), 5.0)],
                                 "symbol string, begins_at timestamp, close double")
    listing = spark.createDataFrame([("$aa", "A"), ("$AAA", "A"), ("$b", "B")], "ticker string, symbol string")
    posts = [(1, "07T14:40", "$AA and $aaa"), (2, "07T14:39", "$AA"), (3, "07T14:45", "$aa $b"), (4, "07T16:00", "$AA"),
             (5, "09T14:00", "$AA"), (6, "20T00:00", "$AA"), (7, "07T14:45", "$AAX"), (8, "07T14:45", None)]
    got = reactions.price_reactions(spark.createDataFrame([(i, at(t), x) for i, t, x in posts], "status_id long, created_at timestamp, text string"), listing, bars)
    # A close known exactly at the post's time, or an hour after it, counts; nothing new follows post 4, and post 6 is too late.
    assert {tuple(r) for r in got.collect()} == {(1, "A", 10.0, 12.0, 20.0), (3, "A", 10.0, 12.0, 20.0), (3, "B", 0.0, 5.0, None), (5, "A", 12.0, 9.0, -25.0)}


def test_series_start_with_their_first_bar(spark):
    bars = spark.createDataFrame([("A", at("07T10:00"), 1.0), ("A", at("07T10:20"), 2.0), ("B", at("07T10:10"), 5.0), ("B", at("09T10:00"), 6.0)],
                                 "symbol string, begins_at timestamp, close double")
    got = sorted((r.symbol, r.begins_at, r.close, r.filled) for r in prices.filled_series(bars).collect())
    assert got == [("A", at("07T10:00"), 1.0, False), ("A", at("07T10:10"), 1.0, True), ("A", at("07T10:20"), 2.0, False), ("A", at("09T10:00"), 2.0, True),
                   ("B", at("07T10:10"), 5.0, False), ("B", at("07T10:20"), 5.0, True), ("B", at("09T10:00"), 6.0, False)]


def test_trends_forget_old_hours_slowly(spark):
    start = datetime(2026, 1, 1)
    uses = {0: 4, 1: 4, 30: 9, 2399: 2, 2400: 50, 2401: 1, 9000: 3}  # hours after the start, across stretches
    rows = [(1, i * 1000 + k, start + timedelta(hours=h, minutes=k % 60)) for i, (h, n) in enumerate(uses.items()) for k in range(n)]
    got = {r.hour: r for r in tags.tag_trends(spark.createDataFrame(rows + rows[:3], "tag_id int, status_id long, created_at timestamp")).collect()}
    for h, n in uses.items():
        r = got[start + timedelta(hours=h)]
        weights = [0.5 ** (k / 24) for k in range(1, h + 1)]
        usual = sum(w * uses.get(h - k, 0) for k, w in enumerate(weights, 1)) / sum(weights) if h else None
        assert r.posts == n and r.trending == (usual is not None and (n - usual) / math.sqrt(usual + 1) > 3)
        assert r.usual is None if h == 0 else math.isclose(r.usual, usual, rel_tol=1e-9, abs_tol=1e-12)


def test_readers_of_any_days(spark, mid_root):
    got = {r.day: r.readers for r in report_jobs.weekly_readers(spark, mid_root).collect()}
    _, exact = duck(mid_root, report_jobs.EXACT_WEEKLY_READERS_SQL)
    assert set(got) == {day for day, _ in exact} and all(abs(got[day] - n) <= 0.05 * n for day, n in exact)
    daily = reports.daily_readers(read_table(spark, mid_root, "api_request"))
    month = spark.createDataFrame([(date(2026, 12, 1), date(2026, 12, 31)), (date(2020, 1, 1), date(2020, 1, 2))], "first_day date, last_day date")
    _, ((n,),) = duck(mid_root, "SELECT count(DISTINCT lower(rtrim(userguid, ' '))) FROM api_request WHERE path = '/api/v1/status'")
    (r,) = reports.readers_between(daily, month).collect()
    assert abs(r.readers - n) <= 0.05 * n


def test_snapshots_differ_in_named_columns(spark):
    schema = "id long, b string, a int, tags array<string>"
    old = spark.createDataFrame([(1, "x", 1, None), (2, None, 1, ["t"]), (3, "x", 1, []), (4, "x", None, None), (5, "x", 1, None)], schema)
    new = spark.createDataFrame([(1, "x", 1, None), (2, "", 2, ["t"]), (3, "x", 1, None), (4, None, None, None), (6, "x", 1, None)], schema)
    changed = {(2, "changed", ("a", "b")), (3, "changed", ("tags",)), (4, "changed", ("b",))}
    rows = lambda df: {(r.id, r.change, tuple(r.changed_columns)) for r in df.collect()}
    assert rows(snapshots.table_changes(old, new, ["id"])) == changed | {(5, "removed", ()), (6, "added", ())}
    assert rows(snapshots.table_changes(new, old, ["id"])) == changed | {(5, "added", ()), (6, "removed", ())}


def test_communities_follow_the_nearest(spark):
    # Made-up followers: 1 and 2 share most, 3 is nearest to 2, 4 and 5 share theirs, 6 has its own.
    followers = {1: "abcd", 2: "abce", 3: "efgh", 4: "xyz", 5: "xy", 6: "q", 7: ""}
    favorites = spark.createDataFrame([(g, a, 1) for a, gs in followers.items() for g in gs] + [("x", 6, 0)], "user_guid string, author_id long, active int")
    users = spark.createDataFrame([(g,) for g in "abcdefghxyzq"], "guid string")
    authors = spark.createDataFrame([(a,) for a in followers], "author_id long")
    got = {tuple(r) for r in recommendations.author_communities(users, favorites, authors).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (5, 4, 2), (6, 6, 1), (7, 7, 1)}


def test_top_links_match_their_posts(spark, small_root):
    """Counted again from the cleaned posts and the follows."""
    cleaned = post_jobs.cleaned_polls(spark, small_root, include_reposts=False)
    previews = {r.url: r.preview_url for r in post_jobs.page_previews(spark, small_root).collect()}
    links, fans = {}, {}
    for r in cleaned.filter("NOT time_rejected AND NOT own_rejected AND drop_rule IS NULL AND link_1 IS NOT NULL").select("created_ts", "link_1", "author_id").collect():
        links.setdefault(r.created_ts.date(), {}).setdefault(r.link_1, []).append((r.created_ts, r.author_id))
    for r in read_table(spark, small_root, "user_favorite").filter("active = 1").collect():
        fans.setdefault(r.author_id, set()).add(r.user_guid)
    want = set()
    for day, pages in links.items():
        ranked = sorted(pages, key=lambda u: (-len({a for _, a in pages[u]}), min(t for t, _ in pages[u]), u))[:2]
        for k, url in enumerate(ranked, 1):
            authors = {a for _, a in pages[url]}
            want.add((day, k, url, len(authors), len(set().union(*(fans.get(a, set()) for a in authors))),
                      None if ".mp4" in url or ".mov" in url else previews.get(url)))
    got = daily_top_links(cleaned, post_jobs.page_previews(spark, small_root), read_table(spark, small_root, "user_favorite"), limit=2)
    assert {tuple(r) for r in got.collect()} == want and any(w[5] for w in want)


def test_traffic_counts_late_requests(spark):
    """Made-up requests in two deliveries, the later one with older requests; each falls into two windows."""
    request = lambda seq, t, path, method="GET", body=None: (seq, at(t), method, path, None, None, None, body, "ip", None)
    deliveries = [[request(1, "01T00:07", "/"), request(2, "01T00:10", "/"), request(5, "01T00:12", "/api/v1/user", "POST", '{"guid": "a"} x')],
                  [request(3, "01T00:04:59", "/"), request(4, "01T00:11", "/api/v1/user", "POST", '{"guid": "a"}'),
                   request(6, "01T00:11", "/api/v1/favorite", "POST", "[]")]]
    work = scratch_folder(spark, "test-traffic")
    from tapeline.schemas import API_REQUEST
    for k, rows in enumerate(deliveries):
        user_stream.land_requests(spark.createDataFrame(rows, API_REQUEST), f"{work}/in", [(0, 99)], k)
        traffic_stream.run_traffic_stream(spark, f"{work}/in", f"{work}/state", f"{work}/log")
    first = spark.createDataFrame(deliveries[0], API_REQUEST)  # the first batch runs again
    traffic_stream.BatchedTables(spark, f"{work}/state", traffic_stream.SCHEMAS).save(0, traffic=traffic_stream.route_traffic(first))
    got = {(r.window_start, r.path): (r.requests, r.malformed) for r in traffic_stream.traffic_so_far(spark, f"{work}/state").collect()}
    before = datetime(2026, 11, 30, 23, 55)
    assert got == {(before, "/"): (1, 0), (at("01T00:00"), "/"): (2, 0), (at("01T00:05"), "/"): (2, 0), (at("01T00:10"), "/"): (1, 0),
                   (at("01T00:05"), "/api/v1/user"): (2, 1), (at("01T00:10"), "/api/v1/user"): (2, 1),
                   (at("01T00:05"), "/api/v1/favorite"): (1, 1), (at("01T00:10"), "/api/v1/favorite"): (1, 1)}
