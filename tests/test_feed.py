from tapeline.plans import feed_jobs as jobs

from tests.conftest import assert_same


def test_status_author_view(spark, mid_root):
    assert_same(jobs.status_author_view(spark, mid_root), mid_root, jobs.STATUS_AUTHOR_VIEW_SQL)


def test_attach_media(spark, mid_root):
    assert_same(jobs.attach_media(spark, mid_root), mid_root, jobs.ATTACH_MEDIA_SQL)


def test_feed_filters(spark, mid_root):
    assert_same(jobs.feed_before_cursor(spark, mid_root), mid_root, jobs.FEED_BEFORE_CURSOR_SQL)
    assert_same(jobs.feed_by_author(spark, mid_root), mid_root, jobs.FEED_BY_AUTHOR_SQL)
    assert_same(jobs.feed_by_favorites(spark, mid_root), mid_root, jobs.FEED_BY_FAVORITES_SQL)


def test_feed_page(spark, mid_root):
    assert_same(jobs.feed_page(spark, mid_root), mid_root, jobs.FEED_PAGE_SQL)


def test_feed_pages_batch(spark, mid_root):
    assert_same(jobs.feed_pages_batch(spark, mid_root), mid_root, jobs.FEED_PAGES_BATCH_SQL)
    assert_same(jobs.feed_result_counts(spark, mid_root), mid_root, jobs.FEED_RESULT_COUNTS_SQL)


def test_feed_pages_all_users(spark, mid_root):
    assert_same(jobs.feed_pages_all_users(spark, mid_root), mid_root, jobs.FEED_PAGES_ALL_USERS_SQL)


def test_feed_all_pages(spark, mid_root):
    assert_same(jobs.feed_all_pages(spark, mid_root), mid_root, jobs.FEED_ALL_PAGES_SQL)


def test_feed_to_json(spark, mid_root):
    import json
    from datetime import timezone

    from tests.conftest import duck
    cols, view = duck(mid_root, jobs.STATUS_AUTHOR_VIEW_SQL)
    _, media = duck(mid_root, jobs.ATTACH_MEDIA_SQL)
    media = dict(media)
    want = {}
    for row in view:
        rec = dict(zip(cols, row))
        rec["created_at"] = int(rec["created_at"].replace(tzinfo=timezone.utc).timestamp() * 1000)
        want[rec["status_id"]] = {"status": rec, "media_urls": list(media.get(rec["status_id"], []))}
    got = {r.status_id: json.loads(r.json) for r in jobs.feed_to_json(spark, mid_root).collect()}
    assert got == want


def test_feed_page_for_a_user_and_cursor(spark, mid_root):
    from tapeline.operators import feed as feed_ops
    from tapeline.plans.common import SAMPLE_CURSOR_MS, busiest_follower
    from tapeline.sources.tables import read_table
    post, author, media, fav = (read_table(spark, mid_root, n)
                                for n in ("post", "author", "post_media", "user_favorite"))
    guid = busiest_follower(fav)
    page = feed_ops.feed_page(post, author, media, fav, now_ms=0,
                              max_created_at=SAMPLE_CURSOR_MS, userguid=guid.upper() + " ")
    sql = f"""
    SELECT CAST(row_number() OVER (ORDER BY created_at DESC, author_id, status_id) AS INTEGER) AS rank,
           status_id
    FROM post WHERE author_id IN (SELECT author_id FROM author)
      AND created_at < TIMESTAMP '2026-12-15 00:00:00'
      AND author_id IN (SELECT author_id FROM user_favorite WHERE active = 1
                        AND lower(rtrim(user_guid)) = '{guid}')
    QUALIFY rank <= 100
    """
    assert_same(page.select("rank", "status_id"), mid_root, sql)


def _time(second: int):
    from datetime import datetime, timedelta, timezone
    return datetime(2026, 9, 1, tzinfo=timezone.utc) + timedelta(seconds=second)


def test_pages_of_many_requests_reach_as_far_back_as_needed(spark):
    import random

    from tapeline.operators.pages import pages_for_requests
    rng = random.Random(5)
    # Author 1 writes most posts, authors 2 to 5 few, and author 6 many at once, long ago.
    posts = [(i, rng.choice([1] * 30 + [2, 3, 4, 5]), rng.randrange(600)) for i in range(600)]
    posts += [(1000 + i, 6, 20 + i % 3) for i in range(40)]
    reads = {seq: (rng.choice([[0], [1], [2], [6], [2, 3], [3, 6], [1, 4], [4, 5, 6], [7]]), rng.randrange(-5, 650))
             for seq in range(300)}
    feed = spark.createDataFrame([(i, a, _time(t)) for i, a, t in posts], "status_id bigint, author_id bigint, created_at timestamp")
    pairs = spark.createDataFrame([(seq, int(s > 0), s, _time(t)) for seq, (scopes, t) in reads.items() for s in scopes],
                                  "seq bigint, kind int, scope bigint, cursor timestamp")
    want = []
    for seq, (scopes, cursor) in reads.items():
        page = sorted((-t, a, i) for i, a, t in posts if t < cursor and (scopes == [0] or a in scopes))[:7]
        want += [(seq, rank, i, _time(-t), a) for rank, (t, a, i) in enumerate(page, 1)]
    for chunk_posts, group_pairs in ((20, 15), (150, 1000), (10_000, 1000)):
        pages = pages_for_requests(pairs, feed, limit=7, chunk_posts=chunk_posts, group_pairs=group_pairs)
        got = [(r.seq, r.rank, r.status_id, r.created_at.astimezone(_time(0).tzinfo), r.author_id) for r in pages.collect()]
        assert sorted(got) == sorted(want)


def test_a_request_is_one_row_however_many_authors_it_reads(spark):
    from tapeline.operators.pages import request_scopes
    requests = [(1, _time(1), None, "a"), (2, _time(2), 11, "a"), (3, _time(3), 99, "a"), (4, _time(4), None, "nobody"),
                (5, _time(5), 99, None), (6, _time(6), None, None), (1, _time(1), None, "a")]
    follows = [("a", author) for author in (10, 11, 12, 12)] + [("b", 13)]
    rows = request_scopes(spark.createDataFrame(requests, "seq bigint, cursor timestamp, author_id bigint, guid_key string"),
                          spark.createDataFrame(follows, "guid_key string, author_id bigint")).collect()
    assert sorted((r.seq, r.scopes and sorted(r.scopes)) for r in rows) == [(1, [10, 11, 12]), (2, [11]), (5, [99]), (6, None)]


def test_a_small_rest_of_requests_gets_no_group_of_its_own(spark):
    from tapeline.operators.pages import _parts
    requests = spark.createDataFrame([(0,)] * 3 + [(1,)] * 22 + [(2,)] * 38, "chunk int")
    assert sorted(tuple(r) for r in _parts(requests, 10).collect()) == [(0, 1), (1, 2), (2, 4)]


def test_requests_of_a_reader_share_a_group_unless_they_are_many(spark):
    from tapeline.operators.pages import _deal
    pairs = [(seq, 0, seq % 40) for seq in range(200)] + [(seq, 0, 99) for seq in range(200, 400)]
    dealt = _deal(spark.createDataFrame(pairs, "seq bigint, chunk int, reader int"),
                  spark.createDataFrame([(0, 10)], "chunk int, parts int"), 40).collect()
    assert sorted((r.seq, r.chunk, r.reader) for r in dealt) == pairs
    groups = {reader: {r.part for r in dealt if r.reader == reader} for reader in [*range(40), 99]}
    assert len(groups.pop(99)) > 3
    assert all(len(parts) == 1 for parts in groups.values()) and len(set.union(*groups.values())) > 3


def test_pages_of_many_requests_are_not_shuffled(spark, small_root):
    plan = jobs.feed_pages_batch(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    pages, _, _ = plan.partition("CoGroupsInArrow")
    assert pages != plan and "Exchange" not in pages and "Window" not in pages


def _between_pages_and_first_shuffle(df) -> str:
    """The steps of a plan after the pages are put together, up to the next shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    later, found, _ = plan.partition("CoGroupsInArrow")
    assert found
    return later.rpartition("Exchange")[2]


def test_result_counts_shuffle_no_posts(spark, small_root):
    assert "partial_count" in _between_pages_and_first_shuffle(jobs.feed_result_counts(spark, small_root))


def test_reading_sessions_shuffle_no_posts(spark, small_root):
    assert "partial_count" in _between_pages_and_first_shuffle(jobs.reading_sessions(spark, small_root))
