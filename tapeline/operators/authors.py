"""Authors seen in the polls: extraction, last-seen profiles, upserts, history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.schemas import AUTHOR_MAX_LEN, AUTHOR_NOT_NULL

PROFILE = ("screen_name", "name", "profile_img_url", "location", "description")


def extract_authors(polls: DataFrame) -> DataFrame:
    """One record per poster (role 0) and per quoted author (role 1)."""
    people = F.array(
        F.struct(F.lit(0).alias("role"), F.col("user").alias("u")),
        F.when(F.col("quoted_status").isNotNull(),
               F.struct(F.lit(1).alias("role"), F.col("quoted_status.user").alias("u"))))
    exploded = (polls.select("batch_id", "pos", F.explode(people).alias("p"))
                .filter(F.col("p").isNotNull()))
    u = F.col("p.u")
    return exploded.select(
        "batch_id", "pos", F.col("p.role").alias("role"),
        u["id"].alias("author_id"),
        F.concat(F.lit("@"), u["screen_name"]).alias("screen_name"),
        u["name"].alias("name"),
        F.replace(u["profile_image_url_https"], F.lit("_normal"), F.lit("_400x400"))
        .alias("profile_img_url"),
        u["location"].alias("location"),
        u["description"].alias("description"))


def dedupe_authors(records: DataFrame) -> DataFrame:
    """One profile per author: the record with the greatest (batch_id, pos, role).

    A plain aggregate, so each task combines its own records before the
    shuffle and a busy author costs one row per task.
    """
    order = F.struct("batch_id", "pos", "role")
    latest = records.groupBy("author_id").agg(
        F.max_by(F.struct(*PROFILE), order).alias("p"))
    return latest.select("author_id", *[F.col("p")[c].alias(c) for c in PROFILE])


def author_problems(authors: DataFrame) -> F.Column:
    """The first NOT NULL or length problem of an author row, else NULL."""
    reason = None
    for c in AUTHOR_NOT_NULL:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"{c}:null")) if reason is None else reason.when(cond, F.lit(f"{c}:null"))
    for c, limit in AUTHOR_MAX_LEN.items():
        reason = reason.when(F.char_length(c) > limit, F.lit(f"{c}:too_long"))
    return reason


def valid_authors(incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid incoming rows, rejected rows with a reason)``."""
    checked = incoming.withColumn("reason", author_problems(incoming))
    return (checked.filter(F.col("reason").isNull()).select("author_id", *PROFILE),
            checked.filter(F.col("reason").isNotNull()))


def upsert_authors(current: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next author table and the rejected incoming rows.

    A valid incoming row replaces all attributes of the stored row with its
    id, or is added; invalid rows change nothing.  Running twice with the
    same input gives the same table.
    """
    valid, rejected = valid_authors(incoming)
    kept = current.join(valid.select("author_id"), "author_id", "left_anti")
    return kept.select("author_id", *PROFILE).unionByName(valid), rejected


def profile_versions(records: DataFrame) -> DataFrame:
    """Every distinct profile of each author with its first and last poll."""
    return (records.groupBy("author_id", *PROFILE)
            .agg(F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
                 F.count(F.lit(1)).alias("records")))
