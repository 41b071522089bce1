"""Idempotent loads of parsed posts and their media into the stored tables.

The stored post table has two unique keys, ``status_id`` and
``(created_at, author_id)``, and the first write wins on both; stored rows
never change.  Loads only append: running a load again with the same input
adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.schemas import MEDIA_URL_MAX_LEN, POST_MAX_LEN
from tapeline.session import shared_dir

POST_COLUMNS = ("status_id", "author_id", "created_at", "text", "quote_author_id", "quote_text")


def new_statuses(stored: DataFrame, parsed: DataFrame,
                 author_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows to append to the post table, rows not added with the reason)``.

    ``parsed`` holds ``batch_id, pos`` (load order) and the post columns;
    texts are cut to their column limits first.  A row is added when its
    author is known and neither key is stored or taken by an earlier row.

    Almost every row settles at once: it is the first on both its keys.  The
    few posts that share a key with another one, or were seen with two times,
    settle in rounds: rows that come first on both keys are added, those that
    clash with them leave, until none is left.  All this is settled on the keys
    alone; texts are looked up once, for the rows that are added.

    Reasons are ``unknown_author``, ``already_stored`` (the post id is) and
    ``key_collision`` (another post has the author and second).  Later
    sightings of a post that was added are neither added nor reported.
    """
    keys = ["batch_id", "pos", "status_id", "author_id", "created_at"]
    shared_dir(parsed.sparkSession)
    rows = parsed.select(*keys).checkpoint()  # several steps use the keys; they are small
    texts = parsed.select(
        *keys, F.substring("text", 1, POST_MAX_LEN["text"]).alias("text"), "quote_author_id",
        F.substring("quote_text", 1, POST_MAX_LEN["quote_text"]).alias("quote_text"))

    known = rows.join(author_ids.select("author_id").distinct(), "author_id", "left_semi")
    unknown = rows.join(author_ids.select("author_id"), "author_id", "left_anti")
    # The stored table is first cut to the keys this batch mentions (a semi
    # join whose small side can be broadcast), so a small batch never
    # shuffles the whole stored table.
    stored_ids = stored.select("status_id").join(
        rows.select("status_id").distinct(), "status_id", "left_semi")
    stored_pairs = stored.select("created_at", "author_id").join(
        rows.select("created_at", "author_id").distinct(), ["created_at", "author_id"], "left_semi")
    unstored = known.join(stored_ids, "status_id", "left_anti")
    fresh = unstored.join(stored_pairs, ["created_at", "author_id"], "left_anti")
    # A poll row may have landed twice.
    added = texts.join(first_on_both_keys(fresh), keys).dropDuplicates(keys).select(*POST_COLUMNS)

    def label(df: DataFrame, reason: str) -> DataFrame:
        return df.select("batch_id", "pos", "status_id", F.lit(reason).alias("reason"))

    rejects = (label(unknown, "unknown_author")
               .unionByName(label(known.join(stored_ids, "status_id", "left_semi"), "already_stored"))
               .unionByName(label(unstored.join(added.select("status_id"), "status_id", "left_anti"), "key_collision")))
    return added, rejects


def first_on_both_keys(rows: DataFrame) -> DataFrame:
    """The rows that are kept when they are added in ``(batch_id, pos)`` order and each
    post id and each (created_at, author_id) may be taken once."""
    shared_dir(rows.sparkSession)
    pair = ["created_at", "author_id"]
    order = F.struct("batch_id", "pos", "status_id", *pair)
    rest = [c for c in rows.columns if c not in ("status_id", *pair)]
    # One row per post and pair; later sightings can't win.
    posts = (rows.groupBy("status_id", *pair).agg(F.min_by(F.struct(*rest), F.struct("batch_id", "pos")).alias("_row"))
             .select("status_id", *pair, "_row.*"))
    ids = posts.groupBy("status_id").agg(F.count(F.lit(1)).alias("_pairs"))
    pairs = posts.groupBy(*pair).agg(F.count(F.lit(1)).alias("_ids"))
    counted = posts.join(ids, "status_id").join(pairs, pair).checkpoint()
    alone = (F.col("_pairs") == 1) & (F.col("_ids") == 1)
    added = counted.filter(alone).select(*posts.columns)
    left = counted.filter(~alone).select(*posts.columns).checkpoint()
    while not left.isEmpty():
        by_id = left.groupBy("status_id").agg(F.min(order).alias("_by_id"))
        by_pair = left.groupBy(*pair).agg(F.min(order).alias("_by_pair"))
        won = (left.join(by_id, "status_id").join(by_pair, pair)
               .filter((order == F.col("_by_id")) & (order == F.col("_by_pair"))).select(*posts.columns).checkpoint())
        added = added.unionByName(won)
        left = (left.join(won.select("status_id"), "status_id", "left_anti")
                .join(won.select(*pair), pair, "left_anti").select(*posts.columns).checkpoint())
    return added


def insert_new_statuses(stored: DataFrame, parsed: DataFrame,
                        author_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(next post table, rows not added with the reason)``; see ``new_statuses``."""
    added, rejects = new_statuses(stored, parsed, author_ids)
    return stored.select(*POST_COLUMNS).unionByName(added), rejects


def media_rows(parsed: DataFrame) -> DataFrame:
    """``(batch_id, pos, item, status_id, media_url)`` of parsed posts' media lists.

    A NULL URL is stored as '' and URLs are cut to the column limit.
    """
    return (parsed.select("batch_id", "pos", "status_id",
                          F.posexplode(F.coalesce("media_urls", F.array().cast("array<string>")))
                          .alias("item", "u"))
            .select("batch_id", "pos", "item", "status_id",
                    F.substring(F.coalesce("u", F.lit("")), 1, MEDIA_URL_MAX_LEN).alias("media_url")))


def media_key(col: str = "media_url") -> F.Column:
    """URLs compare case-insensitively and without trailing spaces."""
    return F.lower(F.rtrim(F.col(col)))


def new_media(stored: DataFrame, items: DataFrame, posts: DataFrame) -> DataFrame:
    """New ``(status_id, media_url)`` pairs to append for stored posts.

    ``items`` come from ``media_rows``; ``posts`` is the next post table, so
    a post seen again can gain URLs while media of posts that were not
    stored are skipped.  The first spelling of a URL stays.
    """
    # Cut the stored posts to the batch's ids first, so they aren't all shuffled.
    named = posts.select("status_id").join(items.select("status_id").distinct(), "status_id", "left_semi")
    cand = (items.join(named, "status_id", "left_semi")
            .withColumn("k", media_key()))
    have = (stored.join(items.select("status_id").distinct(), "status_id", "left_semi")
            .select("status_id", media_key().alias("k")))
    fresh = cand.join(have, ["status_id", "k"], "left_anti")
    first = fresh.groupBy("status_id", "k").agg(
        F.min_by("media_url", F.struct("batch_id", "pos", "item")).alias("media_url"))
    return first.select("status_id", "media_url")


def insert_new_media(stored: DataFrame, items: DataFrame, posts: DataFrame) -> DataFrame:
    """Next media table: ``new_media`` appended to the stored rows."""
    return stored.select("status_id", "media_url").unionByName(new_media(stored, items, posts))
