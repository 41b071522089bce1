"""The API request log as JSON lines: one envelope per request.

The envelope holds ``timestamp`` (UTC, ``yyyy-MM-ddTHH:mm:ssZ``), ``level``
and ``message``.  The message always has the request's ``seq``, ``app_id, ip, method,
url`` (path), ``status`` and ``user_agent``; feed requests add ``action='query'``,
``userguid`` and ``count``; author requests add ``action='query'``; profile
writes add ``userguid`` and ``action`` ('login' or 'register').  Fields
that do not apply are NULL, so every line has one schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = ("timestamp string, level string, message struct<seq:bigint, app_id:string, action:string, userguid:string, "
              "count:int, ip:string, method:string, url:string, status:string, user_agent:string>")

OK, BAD_REQUEST, NOT_FOUND, SERVER_ERROR = ("200 OK", "400 BAD REQUEST", "404 NOT FOUND",
                                            "500 INTERNAL SERVER ERROR")

# Favorite lists are read item by item, so a bad item fails in the middle of the work.
FAILS_LATE = ("unknown_author", "author_id_missing", "active_invalid")


def log_records(api_request: DataFrame, feed_counts: DataFrame, user_changes: DataFrame,
                user_actions: DataFrame, favorite_rejects: DataFrame, author: DataFrame,
                app_id: str = "feed-api") -> DataFrame:
    """``(seq, line)``: the JSON log line of every request.

    ``feed_counts``: ``(seq, count)`` of feed requests.  ``user_changes``:
    parsed profile writes (``seq, valid, guid, push_setting``); ``user_actions``: ``(seq,
    action)`` of those applied, and of logins refused without a push setting.  ``favorite_rejects``: ``(seq, reason)``.
    """
    path, method = F.col("path"), F.col("method")
    is_feed = (path == "/api/v1/status") & (method == "GET")
    is_author = (path == "/api/v1/author") & (method == "GET")
    is_user = (path == "/api/v1/user") & (method == "POST")
    is_fav = (path == "/api/v1/favorite") & (method == "POST")
    known = author.select(F.col("author_id").alias("_known")).distinct()
    r = (api_request
         .join(feed_counts.withColumnRenamed("count", "_count"), "seq", "left")
         .join(user_changes.select("seq", F.col("valid").alias("_uvalid"),
                                   F.col("guid").alias("_uguid"), F.col("push_setting").alias("_upush")),
               "seq", "left")
         .join(user_actions.select("seq", F.col("action").alias("_uaction")), "seq", "left")
         .join(favorite_rejects.select("seq", F.col("reason").alias("_freason")), "seq", "left")
         .join(known, F.col("author_id") == F.col("_known"), "left"))
    status = (F.when(is_author & F.col("author_id").isNotNull() & F.col("_known").isNull(), NOT_FOUND)
              .when(is_user & ~F.coalesce("_uvalid", F.lit(False)), BAD_REQUEST)
              .when(is_user & F.col("_upush").isNull(), SERVER_ERROR)
              .when(is_fav & F.col("_freason").isin("unknown_user", "guid_null"), NOT_FOUND)
              .when(is_fav & F.col("_freason").isin(*FAILS_LATE), SERVER_ERROR)
              .when(is_fav & F.col("_freason").isNotNull(), BAD_REQUEST)
              .otherwise(OK))
    action = (F.when(is_feed | is_author, F.lit("query"))
              .when(is_user, F.col("_uaction")))
    userguid = F.when(is_feed, F.col("userguid")).when(is_user & F.col("_uvalid"), F.col("_uguid"))
    message = F.struct(
        "seq", F.lit(app_id).alias("app_id"), action.alias("action"), userguid.alias("userguid"),
        F.when(is_feed, F.coalesce("_count", F.lit(0))).cast("int").alias("count"),
        F.col("ip").alias("ip"), method.alias("method"), path.alias("url"),
        status.alias("status"), F.col("user_agent").alias("user_agent"))
    envelope = F.struct(F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"),
                        F.lit("INFO").alias("level"), message.alias("message"))
    return r.select("seq", F.to_json(envelope, {"ignoreNullFields": "false"}).alias("line"))


def write_log(lines: DataFrame, path: str) -> None:
    lines.select(F.col("line").alias("value")).write.mode("errorifexists").text(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON log lines back as a flat table."""
    parsed = spark.read.text(path).select(F.from_json("value", LOG_SCHEMA).alias("r"))
    return parsed.select("r.timestamp", "r.level", "r.message.*")
