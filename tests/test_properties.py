"""Properties: batch pages equal single pages, replays change nothing, streams equal batch."""

from pyspark.sql import functions as F

from tapeline.operators import feed as feed_ops
from tapeline.operators.ingest import ingest_polls
from tapeline.operators.previews import extract_page_previews
from tapeline.plans import feed_jobs, stream_jobs, user_jobs
from tapeline.sources.tables import read_table, scan_timeline, table_path

from tests.conftest import data_root


def test_batch_pages_equal_single_pages(spark, mid_root):
    req, post, author, fav, media = (read_table(spark, mid_root, n) for n in
                                     ("api_request", "post", "author", "user_favorite", "post_media"))
    batch = feed_jobs.batch_pages(req, post, author, fav).cache()
    feed_req = req.filter((F.col("path") == "/api/v1/status") & (F.col("method") == "GET"))
    picks = []
    for cond in (F.col("userguid").isNotNull(), F.col("author_id").isNotNull(),
                 F.col("userguid").isNull() & F.col("author_id").isNull()):
        picks += feed_req.filter(cond).orderBy("seq").limit(3).collect()
    for r in picks:
        now_ms = int(r.ts.timestamp() * 1000)
        single = feed_ops.feed_page(post, author, media, fav, now_ms=now_ms,
                                    max_created_at=r.max_created_at, author_id=r.author_id,
                                    userguid=r.userguid)
        want = [(x.rank, x.status_id) for x in single.orderBy("rank").collect()]
        got = [(x.rank, x.status_id) for x in batch.filter(F.col("seq") == r.seq).orderBy("rank").collect()]
        if r.max_created_at is None:
            # The request's own time keeps microseconds; compare on it directly.
            cursor = F.lit(r.ts)
            want = [(i + 1, x.status_id) for i, x in enumerate(
                feed_ops.known_author_posts(post, author).filter(F.col("created_at") < cursor)
                .transform(lambda d: d if r.author_id is None else feed_ops.feed_by_author(d, r.author_id))
                .transform(lambda d: d if r.userguid is None else feed_ops.feed_by_favorites(d, fav, r.userguid))
                .orderBy(*feed_ops.page_order()).limit(100).collect())]
        assert got == want, r.seq
    batch.unpersist()


def test_ingest_replay_changes_nothing(spark):
    root = data_root("sf0.001")
    polls = scan_timeline(spark, table_path(root, "raw_status"))
    previews = extract_page_previews(read_table(spark, root, "fetched_page")).cache()
    base = [read_table(spark, root, n) for n in ("author", "post", "post_media")]
    once = ingest_polls(polls, previews, *base)
    first = [once.author.checkpoint(), once.post.checkpoint(), once.post_media.checkpoint()]
    twice = ingest_polls(polls, previews, *first)
    for a, b in zip(first, (twice.author, twice.post, twice.post_media)):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repartitioning_changes_nothing(spark, mid_root):
    from tapeline.operators import authors
    raw = scan_timeline(spark, table_path(mid_root, "raw_status"))
    a = authors.dedupe_authors(authors.extract_authors(raw))
    b = authors.dedupe_authors(authors.extract_authors(raw.repartition(13, "pos")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_equal_batch(spark):
    root = data_root("sf0.001")
    got = stream_jobs.stream_user_changes(spark, root)  # stops and starts again after each range
    want = user_jobs.apply_user_changes(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    polls = scan_timeline(spark, table_path(root, "raw_status"))
    res = ingest_polls(polls, extract_page_previews(read_table(spark, root, "fetched_page")),
                       *[read_table(spark, root, n) for n in ("author", "post", "post_media")])
    got = stream_jobs.stream_ingest_polls(spark, root)
    assert got.exceptAll(res.post).count() == 0 and res.post.exceptAll(got).count() == 0


def test_salted_join_equals_plain_join(spark):
    from tapeline.operators.skew import hot_keys, salted_join
    # One key holds most rows of the big side.
    big = spark.range(5000).selectExpr("CASE WHEN id % 10 < 7 THEN 1 ELSE id % 97 END AS k",
                                       "id AS u")
    small = spark.range(300).selectExpr("id % 100 AS k", "id AS v")
    assert [r.k for r in hot_keys(big, "k", rows_per_task=250).collect()] == [1]
    a = salted_join(big, small, "k", spread="u", rows_per_task=250).select("k", "u", "v")
    b = big.join(small, "k").select("k", "u", "v")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
