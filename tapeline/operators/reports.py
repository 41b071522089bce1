"""Monitoring reports over stored posts and the API request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.keys import guid_key

FEED_ROUTE = "/api/v1/status"


def author_daily_post_counts(post: DataFrame) -> DataFrame:
    """Stored posts per author and UTC day."""
    return (post.groupBy("author_id", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("posts")))


def request_route_summary(api_request: DataFrame) -> DataFrame:
    """Requests per UTC hour, path and method."""
    return (api_request.groupBy(F.date_trunc("hour", "ts").alias("hour"), "path", "method")
            .agg(F.count(F.lit(1)).alias("requests")))


def approx_daily_active_users(api_request: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct feed readers per UTC day (HyperLogLog++, ``rsd`` error).

    A sketch per day instead of exact distinct sets, so memory stays fixed
    per day however many users there are.
    """
    feed = api_request.filter((F.col("path") == FEED_ROUTE) & F.col("userguid").isNotNull())
    return (feed.groupBy(F.to_date("ts").alias("day"))
            .agg(F.approx_count_distinct(guid_key("userguid"), rsd).cast("double")
                 .alias("active_users")))


# Sketches of 2^14 registers: estimates are within 1% as a rule.
SKETCH_SIZE = 14


def daily_readers(api_request: DataFrame) -> DataFrame:
    """``day, readers``: a sketch of the distinct feed readers of each UTC day with any.

    Sketches have a fixed size and can be merged, so they answer for any days later on.
    """
    feed = api_request.filter((F.col("path") == FEED_ROUTE) & F.col("userguid").isNotNull())
    return (feed.groupBy(F.to_date("ts").alias("day"))
            .agg(F.hll_sketch_agg(guid_key("userguid"), SKETCH_SIZE).alias("readers")))


def readers_between(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (``first_day, last_day``, both included) with the estimated distinct ``readers``, from the
    sketches of ``daily_readers`` alone.  Ranges without a reader are left out."""
    days = ranges.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    return (days.join(daily, "day").groupBy("first_day", "last_day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("readers")).cast("double").alias("readers")))


def author_fanout(author: DataFrame, post: DataFrame, user_favorite: DataFrame) -> DataFrame:
    """Per author: active followers, active days, mean and peak posts per active
    day, and the feed rows a day of posting fans out to (followers x mean posts).

    Large fan-out authors are the ones whose posts are better pulled at read
    time than pushed into every follower's precomputed page.  Both inputs are
    aggregated per author before the join, so hot authors cost one partial
    aggregate per task.
    """
    followers = (user_favorite.filter(F.col("active") == 1).groupBy("author_id")
                 .agg(F.countDistinct("user_guid").alias("followers")))
    daily = author_daily_post_counts(post)
    activity = daily.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.avg("posts").alias("mean_daily_posts"),
        F.max("posts").alias("peak_daily_posts"))
    joined = (author.select("author_id").join(followers, "author_id", "left")
              .join(activity, "author_id", "left"))
    followers_col = F.coalesce("followers", F.lit(0))
    mean = F.coalesce("mean_daily_posts", F.lit(0.0))
    return joined.select(
        "author_id", followers_col.alias("followers"),
        F.coalesce("active_days", F.lit(0)).alias("active_days"),
        mean.alias("mean_daily_posts"),
        F.coalesce("peak_daily_posts", F.lit(0)).alias("peak_daily_posts"),
        (followers_col * mean).alias("daily_fanout_rows"))
