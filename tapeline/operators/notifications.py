"""Push notifications about posts that users missed since their last login."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.operators.skew import hot_keys, salted_join
from tapeline.session import shared_dir

MESSAGE_LENGTH = 100


def _counts_within(posts: DataFrame, span: Column, part: Column) -> DataFrame:
    """``(author_id, span, parts)``: how many posts each part of a time span holds."""
    return (posts.groupBy("author_id", span.alias("span"), part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("author_id", "span").agg(F.collect_list(F.struct("part", "n")).alias("parts")))


def _later(part: Column) -> Column:
    """Posts in the parts after ``part``; 0 where the span has no posts."""
    later = F.filter("parts", lambda p: p["part"] > part)
    return F.coalesce(F.aggregate(later, F.lit(0).cast("long"), lambda total, p: total + p["n"]), F.lit(0))


def missed_posts(user_profile: DataFrame, user_favorite: DataFrame, author: DataFrame, post: DataFrame) -> DataFrame:
    """``guid, missed_posts, status_id, message`` for every reachable user who missed posts.

    A user is reachable with push on and a device token.  Missed are the posts of
    actively followed, known authors after the user's last login; the newest one is
    quoted.

    No user is joined to posts.  A follow looks up three short lists of its author: posts
    per day, per minute of the login's day, and per time in the login's minute.  The newest
    missed post is the latest one of some followed author.
    """
    shared_dir(post.sparkSession)
    reachable = (user_profile.filter((F.col("push_setting") == 1) & (F.col("device_token") != ""))
                 .select("guid", "login_time"))
    known = author.select("author_id", "screen_name")
    follows = (user_favorite.filter("active = 1").select(F.col("user_guid").alias("guid"), "author_id").distinct()
               .join(reachable, "guid"))
    times = post.filter("created_at IS NOT NULL").select("author_id", "created_at")

    def ever(t: str) -> Column:
        return F.lit(0)

    def day(t: str) -> Column:
        return F.date_trunc("day", t)

    def minute(t: str) -> Column:
        return F.date_trunc("minute", t)

    text = F.concat("screen_name", F.lit(": "), F.coalesce("text", F.lit("")))
    latest = (post.filter("created_at IS NOT NULL").groupBy("author_id").agg(
        F.min(F.struct((-F.unix_micros("created_at")).alias("newest_first"), "status_id",
                       F.substring("text", 1, MESSAGE_LENGTH).alias("text"), "created_at")).alias("p"))
        .join(known, "author_id").select("author_id", "screen_name", "p.*")
        .select("author_id", F.struct("newest_first", "author_id", "status_id",
                                      F.substring(text, 1, MESSAGE_LENGTH).alias("message")).alias("latest"),
                F.col("created_at").alias("latest_time")))
    # Most users follow the same few authors.
    follows = follows.checkpoint()
    hot = hot_keys(follows, "author_id").checkpoint()
    counted = (salted_join(follows, latest, "author_id", "guid", hot=hot).filter("latest_time > login_time")
               .withColumn("missed", F.lit(0).cast("long")))
    for span, part in ((ever, day), (day, minute), (minute, F.col)):
        lists = _counts_within(times, span("created_at"), part("created_at"))
        counted = (salted_join(counted.withColumn("span", span("login_time")), lists, ["author_id", "span"], "guid", how="left", hot=hot)
                   .withColumn("missed", F.col("missed") + _later(part("login_time"))).drop("span", "parts"))
    return (counted.groupBy("guid").agg(F.sum("missed").alias("missed_posts"), F.min("latest").alias("latest"))
            .select("guid", "missed_posts", "latest.status_id", "latest.message"))


def add_notifications(user_notification: DataFrame, missed: DataFrame, now: Column) -> DataFrame:
    """The next notification table: a row per message, under ids above all stored ones."""
    last = user_notification.agg(F.coalesce(F.max("user_notification_id"), F.lit(0))).first()[0]
    new = missed.select((F.lit(last + 1) + F.monotonically_increasing_id()).alias("user_notification_id"),
                        F.col("guid").alias("user_guid"), "message", now.alias("created_time"))
    return user_notification.unionByName(new)
