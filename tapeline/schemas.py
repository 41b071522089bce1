"""Declared schemas of the landed inputs and the stored tables.

Inputs are read with these schemas instead of inferring them, so a file with
a missing or retyped column fails loudly or reads as NULL, never silently
changes type.  Ids are 64-bit integers throughout; they exceed 2^53 and must
never pass through a double.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USER = _struct(
    ("id", LongType()), ("screen_name", StringType()), ("name", StringType()),
    ("location", StringType()), ("description", StringType()),
    ("profile_image_url_https", StringType()),
)
LINK = _struct(("url", StringType()), ("expanded_url", StringType()))
VARIANT = _struct(("content_type", StringType()), ("bitrate", LongType()), ("url", StringType()))
MEDIA = _struct(
    ("url", StringType()), ("display_url", StringType()), ("media_url_https", StringType()),
    ("video_info", _struct(("variants", ArrayType(VARIANT)))),
)
QUOTE = _struct(
    ("user", USER), ("full_text", StringType()), ("urls", ArrayType(LINK)),
    ("media", ArrayType(MEDIA)),
)

RAW_STATUS = _struct(
    ("batch_id", LongType()), ("pos", LongType()), ("id", LongType()),
    ("created_at", StringType()), ("full_text", StringType()), ("user", USER),
    ("urls", ArrayType(LINK)), ("media", ArrayType(MEDIA)), ("quoted_status", QUOTE),
    ("retweeted_status", _struct(("full_text", StringType()))),
)
FETCHED_PAGE = _struct(
    ("url", StringType()), ("status_code", IntegerType()), ("html", StringType()),
    ("fetched_at", TimestampType()),
)
PRICE_BAR = _struct(
    ("symbol", StringType()), ("begins_at", StringType()), ("open_price", StringType()),
    ("close_price", StringType()), ("high_price", StringType()), ("low_price", StringType()),
    ("volume", LongType()), ("session", StringType()), ("interpolated", BooleanType()),
)
API_REQUEST = _struct(
    ("seq", LongType()), ("ts", TimestampType()), ("method", StringType()),
    ("path", StringType()), ("max_created_at", LongType()), ("author_id", LongType()),
    ("userguid", StringType()), ("body", StringType()), ("ip", StringType()),
    ("user_agent", StringType()),
)

AUTHOR = _struct(
    ("author_id", LongType()), ("screen_name", StringType()), ("name", StringType()),
    ("profile_img_url", StringType()), ("location", StringType()), ("description", StringType()),
)
POST = _struct(
    ("status_id", LongType()), ("author_id", LongType()), ("created_at", TimestampType()),
    ("text", StringType()), ("quote_author_id", LongType()), ("quote_text", StringType()),
)
POST_MEDIA = _struct(("status_id", LongType()), ("media_url", StringType()))
USER_PROFILE = _struct(
    ("guid", StringType()), ("push_setting", IntegerType()), ("device_token", StringType()),
    ("created_time", TimestampType()), ("login_time", TimestampType()),
)
USER_FAVORITE = _struct(
    ("user_guid", StringType()), ("author_id", LongType()), ("active", IntegerType()),
)
USER_NOTIFICATION = _struct(
    ("user_notification_id", LongType()), ("user_guid", StringType()),
    ("message", StringType()), ("created_time", TimestampType()),
)
TAG = _struct(("tag_id", IntegerType()), ("tag", StringType()))
POST_TAG = _struct(("status_id", StringType()), ("tag_id", IntegerType()))

# Every table the jobs read, by its file name.
TABLES: dict[str, StructType] = {
    "raw_status": RAW_STATUS,
    "fetched_page": FETCHED_PAGE,
    "price_bar": PRICE_BAR,
    "api_request": API_REQUEST,
    "author": AUTHOR,
    "post": POST,
    "post_media": POST_MEDIA,
    "user_profile": USER_PROFILE,
    "user_favorite": USER_FAVORITE,
    "user_notification": USER_NOTIFICATION,
    "tag": TAG,
    "post_tag": POST_TAG,
}

# The stored (database-owned) tables, in parent-before-child order.
STORED_TABLES = (
    "author", "post", "post_media", "user_profile", "user_favorite",
    "user_notification", "tag", "post_tag",
)

# Column limits of the stored tables: NOT NULL columns and maximum lengths in
# characters.
AUTHOR_NOT_NULL = ("screen_name", "name", "location", "description")
AUTHOR_MAX_LEN = {
    "screen_name": 100, "name": 255, "location": 255,
    "profile_img_url": 500, "description": 500,
}
POST_MAX_LEN = {"text": 1000, "quote_text": 1000}
MEDIA_URL_MAX_LEN = 255
