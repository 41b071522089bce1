"""Shared pieces of the runnable jobs: the replay clock and parameter picks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.keys import guid_key
from tapeline.sources.tables import read_table


def epoch_ms(text: str) -> int:
    """Epoch milliseconds of an ISO UTC time such as ``2027-01-01T00:00:00``."""
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp() * 1000)


# The clock used when replaying landed data: the end of the post span.  A live
# deployment passes the wall clock instead.
REPLAY_NOW_MS = epoch_ms("2027-01-01T00:00:00")
# Cursor of the sample "older than" query: mid-December.
SAMPLE_CURSOR_MS = epoch_ms("2026-12-15T00:00:00")
# Cursor of the sample page for one user: mid-November.
USER_PAGE_CURSOR_MS = epoch_ms("2026-11-15T00:00:00")


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def busiest_author(post: DataFrame, author: DataFrame) -> int:
    """The known author with the most stored posts (smallest id on ties); 0 without any."""
    row = (post.join(author.select("author_id"), "author_id", "left_semi")
           .groupBy("author_id").count()
           .orderBy(F.col("count").desc(), F.col("author_id").asc()).first())
    return int(row.author_id) if row else 0


BUSIEST_AUTHOR_SQL = """
    SELECT author_id FROM post WHERE author_id IN (SELECT author_id FROM author)
    GROUP BY author_id ORDER BY count(*) DESC, author_id LIMIT 1
"""


def busiest_follower(user_favorite: DataFrame) -> str:
    """The user (guid key) with the most active follows (smallest guid on ties); '' without any."""
    row = (user_favorite.filter(F.col("active") == 1)
           .groupBy(guid_key("user_guid").alias("g"))
           .agg(F.countDistinct("author_id").alias("c"))
           .orderBy(F.col("c").desc(), F.col("g").asc()).first())
    return row.g if row else ""


BUSIEST_FOLLOWER_SQL = """
    SELECT lower(rtrim(user_guid)) FROM user_favorite WHERE active = 1
    GROUP BY 1 ORDER BY count(DISTINCT author_id) DESC, 1 LIMIT 1
"""
