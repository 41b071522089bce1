"""Tags: the legacy many-to-many bridge resolved against stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.operators.integrity import decimal_id

TAG_COUNT_CAP = 100


def join_status_tags(tag: DataFrame, post_tag: DataFrame, post: DataFrame) -> DataFrame:
    """``(tag_id, tag, status_id, created_at)`` per bridge row whose tag and post exist.

    The bridge stores post ids as text; only the exact decimal form of an id
    matches, and it is turned into a 64-bit id so the join with the post
    table is on integers.
    """
    bridge = post_tag.select(decimal_id(F.col("status_id")).alias("status_id"), "tag_id")
    return (bridge.join(tag.select("tag_id", "tag"), "tag_id")
            .join(post.select("status_id", "created_at"), "status_id")
            .select("tag_id", "tag", "status_id", "created_at"))


def tag_summary(tagged: DataFrame, cap: int = TAG_COUNT_CAP) -> DataFrame:
    """Per used tag: tagged posts capped at ``cap`` and the latest post time, newest first."""
    return (tagged.groupBy("tag_id", "tag")
            .agg(F.least(F.count(F.lit(1)), F.lit(cap)).cast("int").alias("count"),
                 F.max("created_at").alias("max_created_at"))
            .orderBy(F.col("max_created_at").desc(), F.col("tag_id").asc()))


def tag_daily_counts(tagged: DataFrame) -> DataFrame:
    """Distinct tagged posts per tag and UTC day."""
    return (tagged.groupBy("tag_id", F.to_date("created_at").alias("day"))
            .agg(F.countDistinct("status_id").alias("posts")))


# Weights halve in a day.  In a stretch this long an hour's weight falls by a factor of 2^100, so that the
# hours before the last stretch weigh nothing.
HALF_LIFE_HOURS, STRETCH_HOURS = 24, 2400
TRENDING_SCORE = 3


def tag_trends(tagged: DataFrame) -> DataFrame:
    """``tag_id, hour, posts, usual, score, trending`` for every hour in which a tag was used.

    ``usual`` is the mean number of posts in the hours before, since the tag's first, in which recent
    hours weigh more.  ``score`` tells by how much ``posts`` is above it; a tag is trending above
    ``TRENDING_SCORE``.  All of it is null or false in a tag's first hour.

    Hours without posts count as 0 without having a row: each hour's weight is a power of two counted from the
    start of its stretch, so the sum over earlier hours is a running sum.
    """
    hours = (tagged.groupBy("tag_id", F.date_trunc("hour", "created_at").alias("hour"))
             .agg(F.countDistinct("status_id").alias("posts")))
    number = F.floor(F.unix_seconds("hour") / 3600)
    age = lambda hours_: F.pow(F.lit(2.0), hours_ / HALF_LIFE_HOURS)
    tag = Window.partitionBy("tag_id")
    rows = (hours.withColumn("n", number).withColumn("stretch", F.floor(F.col("n") / STRETCH_HOURS))
            .withColumn("inside", F.col("n") % STRETCH_HOURS).withColumn("weighted", F.col("posts") * age(F.col("inside"))))
    same = F.sum("weighted").over(Window.partitionBy("tag_id", "stretch").orderBy("n").rowsBetween(Window.unboundedPreceding, -1))
    last = F.sum("weighted").over(tag.orderBy("stretch").rangeBetween(-1, -1))
    total = (F.coalesce(same, F.lit(0.0)) + F.coalesce(last, F.lit(0.0)) / age(F.lit(STRETCH_HOURS))) / age(F.col("inside"))
    k, fall = F.col("n") - F.min("n").over(tag), 0.5 ** (1 / HALF_LIFE_HOURS)
    weights = fall * (1 - 1 / age(k)) / (1 - fall)  # of the k hours before
    usual = F.when(k > 0, total / weights)
    score = (F.col("posts") - F.col("usual")) / F.sqrt(F.col("usual") + 1)
    return (rows.withColumn("usual", usual).withColumn("score", score)
            .select("tag_id", "hour", "posts", "usual", "score", F.coalesce(F.col("score") > TRENDING_SCORE, F.lit(False)).alias("trending")))


# '$' or '#' and the letters, digits and '_' behind it, none of which stands before it.
TAG_WORD = r"(?<![\p{L}\p{Nd}_])[$#][\p{L}\p{Nd}_]+"


def tag_words(post: DataFrame) -> DataFrame:
    """``(status_id, word)``: the different tag words of each post, in lower case."""
    # Taken apart first: lower case splits some letters in two.
    words = F.transform(F.regexp_extract_all("text", F.lit(TAG_WORD), F.lit(0)), F.lower)
    return post.select("status_id", F.explode(F.array_distinct(words)).alias("word"))


def mentioned_tags(post: DataFrame, tag: DataFrame) -> DataFrame:
    """``(status_id, tag_id)`` for every tag whose whole text a post mentions, in any case."""
    return (tag_words(post).join(tag.select("tag_id", F.lower("tag").alias("word")), "word")
            .select(F.col("status_id").cast("string").alias("status_id"), "tag_id").distinct())


def tag_posts(post: DataFrame, tag: DataFrame, post_tag: DataFrame) -> DataFrame:
    """The next tag bridge: all stored rows, and the mentioned tags that it lacks."""
    new = mentioned_tags(post, tag).join(post_tag, ["status_id", "tag_id"], "left_anti")
    return post_tag.select("status_id", "tag_id").unionByName(new)
