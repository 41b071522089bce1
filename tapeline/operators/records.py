"""The JSON records that the API returns for authors and users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUTHOR_FIELDS = ("author_id", "description", "location", "name", "profile_img_url", "screen_name")
USER_FIELDS = ("device_token", "guid", "push_setting")


def api_records(author: DataFrame, user_profile: DataFrame) -> DataFrame:
    """``kind, id, json`` for every author and user; nulls are written, a user's times are not."""
    def records(rows: DataFrame, kind: str, key: str, fields: tuple[str, ...]) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("id"),
                           F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"))

    return records(author, "author", "author_id", AUTHOR_FIELDS).unionByName(
        records(user_profile, "user", "guid", USER_FIELDS))
