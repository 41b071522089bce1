"""The pages that accounts link to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.operators.posts import readable_polls
from tapeline.operators.previews import link_can_preview
from tapeline.operators.skew import salted_join

TOP_LINKS = 10


def daily_top_links(cleaned: DataFrame, previews: DataFrame, user_favorite: DataFrame, limit: int = TOP_LINKS) -> DataFrame:
    """``day, rank, link, authors, reach, preview_url``: each day's pages that most accounts posted.

    ``cleaned`` comes from ``clean_polls``; posts that the content rules drop don't count.  Among pages
    of equally many ``authors`` the one posted first leads.  ``reach`` is the number of users who
    follow one of them.
    """
    posted = (readable_polls(cleaned).filter("link_1 IS NOT NULL")
              .groupBy(F.to_date("created_ts").alias("day"), F.col("link_1").alias("link"), "author_id")
              .agg(F.min("created_ts").alias("first")))
    order = Window.partitionBy("day").orderBy(F.desc("authors"), "first", "link")
    top = (posted.groupBy("day", "link").agg(F.count(F.lit(1)).alias("authors"), F.min("first").alias("first"))
           .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit).drop("first"))
    # Most users follow the same few accounts, which also post most links.
    posters = posted.join(top.select("day", "link"), ["day", "link"]).select("day", "link", "author_id")
    follows = user_favorite.filter("active = 1").select("user_guid", "author_id").distinct()
    reach = (salted_join(follows, posters, "author_id", "user_guid").select("day", "link", "user_guid").distinct()
             .groupBy("day", "link").agg(F.count(F.lit(1)).alias("reach")))
    pages = previews.filter(link_can_preview(F.col("url"))).select(F.col("url").alias("link"), "preview_url")
    return (top.join(reach, ["day", "link"], "left").join(pages, "link", "left")
            .select("day", "rank", "link", "authors", F.coalesce("reach", F.lit(0)).alias("reach"), "preview_url"))
