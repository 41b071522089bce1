"""Feed reads: the view, media lists, cursor filters, single and batch pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.keys import epoch_ms_to_ts, guid_key
from tapeline.operators import feed as feed_ops
from tapeline.operators import pages as page_ops
from tapeline.operators.paging import page_through
from tapeline.operators.visits import visits
from tapeline.plans.common import (
    BUSIEST_AUTHOR_SQL, BUSIEST_FOLLOWER_SQL, REPLAY_NOW_MS, SAMPLE_CURSOR_MS, USER_PAGE_CURSOR_MS,
    busiest_author, busiest_follower, tables,
)

FEED_ROUTE = "/api/v1/status"

_FEED_ROWS = "(SELECT p.* FROM post p WHERE p.author_id IN (SELECT author_id FROM author))"
_REPLAY_NOW = "TIMESTAMP '2027-01-01 00:00:00'"


def status_author_view(spark: SparkSession, root: str) -> DataFrame:
    """Every post of a known author with poster and quoted-author profiles."""
    post, author = tables(spark, root, "post", "author")
    return feed_ops.status_author_view(post, author)


STATUS_AUTHOR_VIEW_SQL = f"""
SELECT p.status_id, p.created_at, p.author_id, a.screen_name, a.name, a.profile_img_url, p.text,
       q.author_id AS quote_author_id, q.screen_name AS quote_screen_name, q.name AS quote_name,
       p.quote_text
FROM post p JOIN author a ON a.author_id = p.author_id
LEFT JOIN author q ON q.author_id = p.quote_author_id
"""


def attach_media(spark: SparkSession, root: str) -> DataFrame:
    """Each stored post with its distinct media URLs, sorted."""
    post, post_media = tables(spark, root, "post", "post_media")
    return feed_ops.attach_media(post, post_media)


ATTACH_MEDIA_SQL = """
SELECT p.status_id,
       coalesce((SELECT list_sort(list(DISTINCT m.media_url)) FROM post_media m
                 WHERE m.status_id = p.status_id), []::VARCHAR[]) AS media_urls
FROM post p
"""


def feed_to_json(spark: SparkSession, root: str) -> DataFrame:
    """The API's JSON record for every feed row."""
    post, author, post_media = tables(spark, root, "post", "author", "post_media")
    view = feed_ops.status_author_view(post, author)
    return feed_ops.feed_to_json(view, feed_ops.media_lists(view, post_media))


def feed_before_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows strictly older than mid-December."""
    post, author = tables(spark, root, "post", "author")
    rows = feed_ops.known_author_posts(post.select("status_id", "created_at", "author_id"), author)
    return feed_ops.feed_before_cursor(rows, SAMPLE_CURSOR_MS)


FEED_BEFORE_CURSOR_SQL = f"""
SELECT status_id, created_at, author_id FROM {_FEED_ROWS}
WHERE created_at < TIMESTAMP '2026-12-15 00:00:00'
"""


def feed_by_author(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows of the busiest author."""
    post, author = tables(spark, root, "post", "author")
    rows = feed_ops.known_author_posts(
        post.select("status_id", "created_at", "author_id", "quote_author_id"), author)
    return feed_ops.feed_by_author(rows, busiest_author(post, author))


FEED_BY_AUTHOR_SQL = f"""
SELECT status_id, created_at, author_id, quote_author_id FROM {_FEED_ROWS}
WHERE author_id = ({BUSIEST_AUTHOR_SQL})
"""


def feed_by_favorites(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows from the authors the most-following user actively follows."""
    post, author, fav = tables(spark, root, "post", "author", "user_favorite")
    rows = feed_ops.known_author_posts(post.select("status_id", "created_at", "author_id"), author)
    return feed_ops.feed_by_favorites(rows, fav, busiest_follower(fav))


FEED_BY_FAVORITES_SQL = f"""
SELECT status_id, created_at, author_id FROM {_FEED_ROWS}
WHERE author_id IN (SELECT author_id FROM user_favorite WHERE active = 1
                    AND lower(rtrim(user_guid)) = ({BUSIEST_FOLLOWER_SQL}))
"""


def feed_page(spark: SparkSession, root: str) -> DataFrame:
    """The first page of the whole feed at the replay clock."""
    post, author, post_media, fav = tables(spark, root, "post", "author", "post_media",
                                           "user_favorite")
    return feed_ops.feed_page(post, author, post_media, fav, now_ms=REPLAY_NOW_MS)


FEED_PAGE_SQL = f"""
WITH top AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, author_id, status_id) AS rank
  FROM {_FEED_ROWS} WHERE created_at < {_REPLAY_NOW}
  QUALIFY rank <= 100
)
SELECT CAST(t.rank AS INTEGER) AS rank, t.status_id, t.created_at, t.author_id, a.screen_name,
       a.name, a.profile_img_url, t.text, q.author_id AS quote_author_id,
       q.screen_name AS quote_screen_name, q.name AS quote_name, t.quote_text,
       coalesce((SELECT list_sort(list(DISTINCT m.media_url)) FROM post_media m
                 WHERE m.status_id = t.status_id), []::VARCHAR[]) AS media_urls
FROM top t JOIN author a ON a.author_id = t.author_id
LEFT JOIN author q ON q.author_id = t.quote_author_id
"""


def feed_page_for_user(spark: SparkSession, root: str) -> DataFrame:
    """The page before mid-November of the user who follows most authors."""
    post, author, post_media, fav = tables(spark, root, "post", "author", "post_media", "user_favorite")
    return feed_ops.feed_page(post, author, post_media, fav, now_ms=REPLAY_NOW_MS,
                              max_created_at=USER_PAGE_CURSOR_MS, userguid=busiest_follower(fav))


FEED_PAGE_FOR_USER_SQL = FEED_PAGE_SQL.replace(f"created_at < {_REPLAY_NOW}", f"""
    created_at < TIMESTAMP '2026-11-15 00:00:00' AND author_id IN (
      SELECT author_id FROM user_favorite WHERE active = 1 AND lower(rtrim(user_guid)) = ({BUSIEST_FOLLOWER_SQL}))""")


def feed_requests(api_request: DataFrame) -> DataFrame:
    """Logged feed requests as ``(seq, cursor, author_id, guid_key)``.

    The cursor is the request's ``max_created_at`` or, when absent, its time.
    """
    return (api_request
            .filter((F.col("path") == FEED_ROUTE) & (F.col("method") == "GET"))
            .select("seq",
                    F.coalesce(epoch_ms_to_ts(F.col("max_created_at")), F.col("ts")).alias("cursor"),
                    "author_id",
                    guid_key("userguid").alias("guid_key")))


def active_follows(user_favorite: DataFrame) -> DataFrame:
    return (user_favorite.filter(F.col("active") == 1)
            .select(guid_key("user_guid").alias("guid_key"), "author_id"))


def batch_pages(api_request: DataFrame, post: DataFrame, author: DataFrame,
                user_favorite: DataFrame) -> DataFrame:
    rows = feed_ops.known_author_posts(post.select("status_id", "author_id", "created_at"), author)
    return page_ops.feed_pages_batch(feed_requests(api_request), rows, active_follows(user_favorite))


def feed_pages_batch(spark: SparkSession, root: str) -> DataFrame:
    """The page every logged feed request would have returned."""
    req, post, author, fav = tables(spark, root, "api_request", "post", "author", "user_favorite")
    return batch_pages(req, post, author, fav)


_FEED_REQUESTS = """
(SELECT seq, coalesce(make_timestamp(max_created_at * 1000), ts) AS cursor, author_id,
        lower(rtrim(userguid)) AS g
 FROM api_request WHERE path = '/api/v1/status' AND method = 'GET')
"""

FEED_PAGES_BATCH_SQL = f"""
WITH r AS {_FEED_REQUESTS},
f AS {_FEED_ROWS},
c AS (
  SELECT r.seq, f.status_id, f.created_at, f.author_id FROM r JOIN f
    ON f.created_at < r.cursor AND (r.author_id IS NULL OR f.author_id = r.author_id)
  WHERE r.g IS NULL OR f.author_id IN (
    SELECT author_id FROM user_favorite u WHERE u.active = 1 AND lower(rtrim(u.user_guid)) = r.g)
)
SELECT seq, CAST(rank AS INTEGER) AS rank, status_id, created_at, author_id FROM (
  SELECT *, row_number() OVER (PARTITION BY seq ORDER BY created_at DESC, author_id, status_id)
         AS rank FROM c) WHERE rank <= 100
"""


def feed_result_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many posts each logged feed request returns."""
    req, post, author, fav = tables(spark, root, "api_request", "post", "author", "user_favorite")
    pages = batch_pages(req, post, author, fav)
    counts = pages.groupBy("seq").agg(F.count(F.lit(1)).cast("int").alias("count"))
    return (feed_requests(req).select("seq").join(counts, "seq", "left")
            .select("seq", F.coalesce("count", F.lit(0)).alias("count")))


FEED_RESULT_COUNTS_SQL = f"""
WITH p AS ({FEED_PAGES_BATCH_SQL})
SELECT r.seq, CAST(coalesce((SELECT count(*) FROM p WHERE p.seq = r.seq), 0) AS INTEGER) AS count
FROM {_FEED_REQUESTS} r
"""


def feed_pages_all_users(spark: SparkSession, root: str) -> DataFrame:
    """Every registered user's first page at the replay clock."""
    profile, fav, post, author = tables(spark, root, "user_profile", "user_favorite", "post",
                                        "author")
    followers = (fav.filter(F.col("active") == 1)
                 .join(profile.select(F.col("guid").alias("user_guid")), "user_guid", "left_semi")
                 .select(F.col("user_guid").alias("guid"), "author_id").distinct())
    rows = feed_ops.known_author_posts(post.select("status_id", "author_id", "created_at"), author)
    return page_ops.first_pages_for_followers(followers, rows, epoch_ms_to_ts(REPLAY_NOW_MS))


FEED_PAGES_ALL_USERS_SQL = f"""
WITH c AS (
  SELECT DISTINCT u.guid, f.status_id, f.created_at, f.author_id
  FROM user_profile u JOIN user_favorite uf ON uf.user_guid = u.guid AND uf.active = 1
  JOIN {_FEED_ROWS} f ON f.author_id = uf.author_id
  WHERE f.created_at < {_REPLAY_NOW}
)
SELECT guid, CAST(rank AS INTEGER) AS rank, status_id, created_at, author_id FROM (
  SELECT *, row_number() OVER (PARTITION BY guid ORDER BY created_at DESC, author_id, status_id)
         AS rank FROM c) WHERE rank <= 100
"""


def feed_all_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page of the most-following user's feed, cursor after cursor."""
    post, author, fav = tables(spark, root, "post", "author", "user_favorite")
    rows = feed_ops.known_author_posts(post.select("status_id", "author_id", "created_at"), author)
    rows = feed_ops.feed_by_favorites(rows, fav, busiest_follower(fav))
    rows = rows.filter(F.col("created_at") < epoch_ms_to_ts(REPLAY_NOW_MS))
    return page_through(rows)


FEED_ALL_PAGES_SQL = f"""
WITH RECURSIVE f AS (
  SELECT status_id, created_at, author_id,
         row_number() OVER (ORDER BY created_at DESC, author_id, status_id) - 1 AS pos
  FROM {_FEED_ROWS}
  WHERE created_at < {_REPLAY_NOW}
    AND author_id IN (SELECT author_id FROM user_favorite WHERE active = 1
                      AND lower(rtrim(user_guid)) = ({BUSIEST_FOLLOWER_SQL}))
),
g AS (SELECT created_at, max(pos) + 1 AS gend FROM f GROUP BY created_at),
e AS (SELECT f.pos, g.gend FROM f JOIN g USING (created_at)),
starts(k, s) AS (
  SELECT 0, 0 WHERE EXISTS (SELECT 1 FROM f)
  UNION ALL
  SELECT k + 1, e.gend FROM starts JOIN e ON e.pos = starts.s + 99
  WHERE e.gend < (SELECT count(*) FROM f)
)
SELECT CAST(k + 1 AS INTEGER) AS page, CAST(f.pos - s + 1 AS INTEGER) AS rank,
       f.status_id, f.created_at, f.author_id
FROM starts JOIN f ON f.pos >= s AND f.pos < s + 100
"""


def reading_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Readers' visits: when each began and ended, and how many pages and posts it took."""
    req, post, author, fav = tables(spark, root, "api_request", "post", "author", "user_favorite")
    reads = req.filter((F.col("path") == FEED_ROUTE) & (F.col("method") == "GET") & F.col("userguid").isNotNull())
    counts = batch_pages(reads, post, author, fav).groupBy("seq").agg(F.count(F.lit(1)).alias("posts"))
    return visits(reads.join(counts, "seq", "left").select(
        guid_key("userguid").alias("guid"), "ts", F.coalesce("posts", F.lit(0)).alias("posts")))


READING_SESSIONS_SQL = f"""
WITH c AS ({FEED_RESULT_COUNTS_SQL}),
r AS (SELECT lower(rtrim(userguid, ' ')) AS guid, ts, c.count AS posts FROM api_request JOIN c USING (seq) WHERE userguid IS NOT NULL),
b AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 6 HOURS, false) AS begins FROM r WINDOW w AS (PARTITION BY guid ORDER BY ts)),
v AS (SELECT *, sum(begins::INT) OVER (PARTITION BY guid ORDER BY ts) AS visit FROM b)
SELECT guid, min(ts) AS started, max(ts) AS ended, count(*) AS pages, CAST(sum(posts) AS BIGINT) AS posts FROM v GROUP BY guid, visit
"""
