"""Timeline polls and price bars as their services deliver them: one JSON object a line."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline import schemas
from tapeline.functions.bodies import whole_json


def read_json_feed(spark: SparkSession, path: str, name: str, kept: ExitStack | None = None) -> tuple[DataFrame, DataFrame]:
    """``(rows, damaged)`` of a feed with the declared schema of table ``name``.

    Missing fields are null.  ``damaged`` has the lines, unchanged as ``record``, that are
    no complete JSON object or hold a value of another type.

    With ``kept``, the feed is read and parsed once for both: what was parsed stays on the
    executors' disks until ``kept`` closes.
    """
    schema = T.StructType([*schemas.TABLES[name].fields, T.StructField("_damaged", T.StringType())])
    # The reader itself doesn't mind text behind an object.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    whole = F.col("r").isNotNull() & F.col("r._damaged").isNull() & whole_json(F.col("value")).isNotNull()
    parsed = (spark.read.text(path).select("value", F.from_json(
        "value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_damaged"}).alias("r"))
        .select(*(f"r.{c}" for c in schemas.TABLES[name].names), F.when(~whole, F.col("value")).alias("_record")))
    if kept:
        parsed = parsed.persist(StorageLevel.DISK_ONLY)
        kept.callback(parsed.unpersist)
    return (parsed.filter("_record IS NULL").drop("_record"),
            parsed.filter("_record IS NOT NULL").select(F.col("_record").alias("record")))


def timeline_rows(polls: DataFrame) -> DataFrame:
    """Ids, text and link and media addresses of each polled post; a missing list is null."""
    return polls.select(
        "batch_id", "pos", F.col("id").alias("status_id"), F.col("user.id").alias("author_id"), "created_at", "full_text",
        F.col("urls.expanded_url").alias("link_urls"), F.col("media.media_url_https").alias("media_urls"),
        F.col("quoted_status.user.id").alias("quote_author_id"), F.col("quoted_status.full_text").alias("quote_text"))
