"""What readers do in order: visits, and the way from signing up to reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.operators.skew import salted_join

VISIT_GAP_HOURS = 6
FUNNEL_DAYS = 7


def visits(requests: DataFrame, gap_hours: int = VISIT_GAP_HOURS) -> DataFrame:
    """``guid, started, ended, pages, posts`` of each visit.

    ``requests`` has ``guid, ts, posts``.  A visit is a longest run of a user's requests with at most
    ``gap_hours`` between neighbours.

    Requests within a stretch of time as long as the gap always belong together.  They are added up
    first, so a busy user brings a few rows a day to the window, not every request.
    """
    gap = gap_hours * 3_600_000_000
    parts = (requests.groupBy("guid", F.floor(F.unix_micros("ts") / gap).alias("part"))
             .agg(F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count(F.lit(1)).alias("pages"),
                  F.sum("posts").alias("posts")))
    in_order = Window.partitionBy("guid").orderBy("part")
    pause = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(in_order))
    return (parts.withColumn("begins", (F.coalesce(pause, F.lit(0)) > gap).cast("int"))
            .withColumn("visit", F.sum("begins").over(in_order))
            .groupBy("guid", "visit").agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                                          F.sum("pages").alias("pages"), F.sum("posts").alias("posts"))
            .drop("visit"))


def signup_funnel(registrations: DataFrame, follows: DataFrame, reads: DataFrame, days: int = FUNNEL_DAYS) -> DataFrame:
    """``day, registered, followed, readers``: how many of a day's new users followed an author and
    then read their feed, both within ``days`` days.

    All three inputs have ``guid, seq, ts``; steps count in the order of ``seq``.
    """
    new = registrations.select("guid", F.col("seq").alias("since"), F.col("ts").alias("registered_at"))
    in_time = F.col("ts") < F.col("registered_at") + F.expr(f"INTERVAL {days} DAYS")
    # The first follow is the one that most reads come after.
    first_follow = (follows.join(new, "guid").filter(in_time & (F.col("seq") > F.col("since")))
                    .groupBy("guid", "registered_at").agg(F.min("seq").alias("since")))
    readers = (salted_join(reads, first_follow, "guid", "seq").filter(in_time & (F.col("seq") > F.col("since")))
               .select("guid").distinct().withColumn("read", F.lit(True)))
    users = (new.join(first_follow.select("guid", F.lit(True).alias("follows")), "guid", "left")
             .join(readers, "guid", "left"))
    return users.groupBy(F.to_date("registered_at").alias("day")).agg(
        F.count(F.lit(1)).alias("registered"), F.count("follows").alias("followed"), F.count("read").alias("readers"))
