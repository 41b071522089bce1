"""The feed: the post-author view, media lists, cursor filters and pages.

A feed row is a stored post whose author exists, with the author's profile
and, when known, the quoted author's handle and name.  Pages hold the newest
posts strictly before a cursor, ordered by ``created_at`` descending, then
``author_id`` and ``status_id`` ascending, so ties at a page edge resolve the
same way on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.keys import epoch_ms_to_ts, guid_key

PAGE_SIZE = 100



def page_order() -> tuple:
    """Page order: newest first, ties broken by author then post id."""
    return (F.col("created_at").desc(), F.col("author_id").asc(), F.col("status_id").asc())

FEED_COLUMNS = (
    "status_id", "created_at", "author_id", "screen_name", "name", "profile_img_url",
    "text", "quote_author_id", "quote_screen_name", "quote_name", "quote_text",
)


def known_author_posts(post: DataFrame, author: DataFrame) -> DataFrame:
    """Posts whose author exists; a semi join, so no author column is shuffled."""
    return post.join(author.select("author_id"), "author_id", "left_semi").select(*post.columns)


def _with_profiles(posts: DataFrame, author: DataFrame) -> DataFrame:
    poster = author.select("author_id", "screen_name", "name", "profile_img_url")
    quoted = author.select(
        F.col("author_id").alias("_quoted_id"),
        F.col("screen_name").alias("quote_screen_name"),
        F.col("name").alias("quote_name"),
    )
    # Most posts quote nobody; they go around the join instead of meeting in one task.
    quoting = posts.filter(F.col("quote_author_id").isNotNull()).join(
        quoted, F.col("quote_author_id") == F.col("_quoted_id"), "left")
    plain = posts.filter(F.col("quote_author_id").isNull())
    joined = quoting.unionByName(plain, allowMissingColumns=True).join(poster, "author_id", "inner")
    return joined.withColumn("quote_author_id", F.col("_quoted_id")).drop("_quoted_id")


def status_author_view(post: DataFrame, author: DataFrame) -> DataFrame:
    """Every post with a known author, with poster and quoted-author profiles.

    An unknown quoted author leaves ``quote_author_id`` and the quoted names
    NULL while ``quote_text`` is kept.
    """
    return _with_profiles(post, author).select(*FEED_COLUMNS)


def media_lists(post_ids: DataFrame, post_media: DataFrame) -> DataFrame:
    """``(status_id, media_urls)`` for the given posts: distinct URLs, sorted, [] if none.

    Media rows are semi-joined to the wanted posts before grouping, so only
    the media of those posts are shuffled.
    """
    ids = post_ids.select("status_id")
    grouped = (post_media.join(ids, "status_id", "left_semi")
               .groupBy("status_id")
               .agg(F.array_sort(F.collect_set("media_url")).alias("media_urls")))
    empty = F.array().cast("array<string>")
    return (ids.join(grouped, "status_id", "left")
            .withColumn("media_urls", F.coalesce("media_urls", empty)))


def attach_media(post: DataFrame, post_media: DataFrame) -> DataFrame:
    """Each stored post with the sorted list of its distinct media URLs."""
    return media_lists(post, post_media)


def cursor_ts(max_created_at: int | None, now_ms: int) -> Column:
    """The page cursor: ``max_created_at`` epoch ms, or now when absent."""
    return epoch_ms_to_ts(now_ms if max_created_at is None else max_created_at)


def feed_before_cursor(feed: DataFrame, max_created_at: int) -> DataFrame:
    """Feed rows strictly older than the cursor (epoch ms)."""
    return feed.filter(F.col("created_at") < epoch_ms_to_ts(max_created_at))


def feed_by_author(feed: DataFrame, author_id: int) -> DataFrame:
    """Feed rows posted by one author; quoting that author does not count."""
    return feed.filter(F.col("author_id") == F.lit(author_id).cast("long"))


def active_favorites(user_favorite: DataFrame, userguid: str) -> DataFrame:
    """Author ids one user follows with ``active = 1``; guids compared loosely."""
    return (user_favorite
            .filter((F.col("active") == 1) & (guid_key("user_guid") == guid_key(F.lit(userguid))))
            .select("author_id"))


def feed_by_favorites(feed: DataFrame, user_favorite: DataFrame, userguid: str) -> DataFrame:
    """Feed rows from authors the user actively follows, each post once."""
    return (feed.join(active_favorites(user_favorite, userguid), "author_id", "left_semi")
            .select(*feed.columns))


def _ranked(page: DataFrame) -> DataFrame:
    # The page is already cut to at most PAGE_SIZE rows, so numbering it in
    # one partition is bounded work.
    return page.withColumn("rank", F.row_number().over(Window.orderBy(*page_order())))


def feed_page(post: DataFrame, author: DataFrame, post_media: DataFrame,
              user_favorite: DataFrame, now_ms: int, max_created_at: int | None = None,
              author_id: int | None = None, userguid: str | None = None,
              limit: int = PAGE_SIZE) -> DataFrame:
    """One page of the feed: the newest ``limit`` posts before the cursor.

    The page keys come from a narrow scan (id, author, time) whose filters
    reach the Parquet reader and whose sort plans as a per-partition top-k,
    never a full sort.  The at most ``limit`` ids of the page are then pushed
    into the scans of the wide post columns and of the media as an ``IN``
    filter, so text and media are read for the page only.
    """
    candidates = post.select("status_id", "author_id", "created_at")
    candidates = candidates.filter(F.col("created_at") < cursor_ts(max_created_at, now_ms))
    if author_id is not None:
        candidates = feed_by_author(candidates, author_id)
    if userguid is not None:
        candidates = candidates.join(active_favorites(user_favorite, userguid),
                                     "author_id", "left_semi")
    candidates = known_author_posts(candidates, author)
    # Bounded by ``limit``: the page itself.
    ids = [row.status_id for row in
           candidates.orderBy(*page_order()).limit(limit).select("status_id").collect()]
    page_posts = post.filter(F.col("status_id").isin(ids))
    page = _with_profiles(page_posts, author)
    media = media_lists(page_posts, post_media.filter(F.col("status_id").isin(ids)))
    page = page.join(media, "status_id")
    return _ranked(page).select("rank", *FEED_COLUMNS, "media_urls")


def feed_to_json(view: DataFrame, media: DataFrame) -> DataFrame:
    """The API record of each feed row: ``{"status": {...}, "media_urls": [...]}``.

    ``created_at`` is written as epoch milliseconds and NULLs are kept.
    """
    status_fields = [F.unix_millis("created_at").alias("created_at") if c == "created_at"
                     else F.col(c) for c in FEED_COLUMNS]
    joined = view.join(media, "status_id", "left")
    record = F.struct(F.struct(*status_fields).alias("status"),
                      F.coalesce("media_urls", F.array().cast("array<string>")).alias("media_urls"))
    return joined.select("status_id",
                         F.to_json(record, {"ignoreNullFields": "false"}).alias("json"))
