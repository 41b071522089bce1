"""How prices moved after posts about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.operators.tags import tag_words

BAR_LENGTH = "INTERVAL 10 MINUTES"


def latest_known(events: DataFrame, values: DataFrame, key: str, at: str, name: str) -> DataFrame:
    """As-of join: ``events`` with ``name``, the latest of the ``values`` of its ``key`` known by its time ``at``.

    ``values`` has ``key``, ``known_at`` and ``value``; ``name`` becomes a struct of the last two.  A value
    known exactly then counts.  Events without one are left out.

    A day of one key has few values, so they travel as one list, with the last one before it.  Each
    event looks into the list of its day: a plain join that Spark can split, however many events a key has.
    """
    day = Window.partitionBy(key).orderBy("day")
    days = (values.groupBy(key, F.to_date("known_at").alias("day"))
            .agg(F.array_sort(F.collect_list(F.struct("known_at", "value"))).alias("known"))
            .withColumn("before", F.lag(F.element_at("known", -1)).over(day))
            .withColumn("next_day", F.lead("day").over(day)))
    end = values.agg(F.to_date(F.max("known_at")).alias("end")).first().end
    # Days without values repeat what was known before them.
    last_day = F.coalesce(F.date_sub("next_day", 1), F.lit(end))
    lists = days.select(key, "known", "before", F.explode(F.sequence("day", last_day)).alias("day"))
    looked_up = events.withColumn("day", F.least(F.to_date(at), F.lit(end))).join(lists, [key, "day"])
    by_then = F.filter("known", lambda v: v["known_at"] <= F.col(at))
    return (looked_up.withColumn(name, F.coalesce(F.try_element_at(by_then, F.lit(-1)), F.col("before")))
            .filter(F.col(name).isNotNull()).drop("day", "known", "before"))


def price_reactions(post: DataFrame, listing: DataFrame, bars: DataFrame) -> DataFrame:
    """``status_id, symbol, price_before, price_after, pct_change`` for each post and symbol it names.

    ``listing`` gives the ``symbol`` that a ``ticker`` such as ``$abc`` stands for; ``bars`` are
    those of ``scan_price_bars``, whose close is known when the bar ends.  ``price_before`` is the
    latest close known at the post's time, ``price_after`` the latest an hour later.  Posts after which
    no newer close became known within the hour, as at night, have no row.
    """
    named = (tag_words(post).join(listing.select(F.lower("ticker").alias("word"), "symbol"), "word")
             .select("status_id", "symbol").distinct().join(post.select("status_id", "created_at"), "status_id"))
    closes = bars.select("symbol", (F.col("begins_at") + F.expr(BAR_LENGTH)).alias("known_at"), F.col("close").alias("value"))
    before = latest_known(named, closes, "symbol", "created_at", "earlier")
    later = before.withColumn("hour_later", F.col("created_at") + F.expr("INTERVAL 1 HOUR"))
    both = latest_known(later, closes, "symbol", "hour_later", "later").filter("later.known_at > earlier.known_at")
    a, b = F.col("earlier.value"), F.col("later.value")
    return both.select("status_id", "symbol", a.alias("price_before"), b.alias("price_after"),
                       F.try_divide(100 * (b - a), a).alias("pct_change"))
