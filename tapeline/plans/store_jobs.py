"""Jobs over the stored tables: authors from the polls, checks and typed scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import parse_post_time
from tapeline.operators import authors as author_ops
from tapeline.operators import integrity
from tapeline.operators import users as user_ops
from tapeline.schemas import AUTHOR_MAX_LEN, POST_MAX_LEN, STORED_TABLES
from tapeline.sources.outputs import save_outputs
from tapeline.sources.tables import read_table, scan_stored_table, scan_timeline, table_path


def poll_authors(spark: SparkSession, root: str) -> DataFrame:
    return author_ops.extract_authors(scan_timeline(spark, table_path(root, "raw_status")))


def extract_authors(spark: SparkSession, root: str) -> DataFrame:
    """Poster and quoted-author records of every non-repost poll row."""
    return poll_authors(spark, root)


_AUTHOR_RECORDS = """
(SELECT batch_id, pos, 0 AS role, "user" AS u FROM raw_status WHERE retweeted_status IS NULL
 UNION ALL
 SELECT batch_id, pos, 1, quoted_status."user" FROM raw_status
 WHERE retweeted_status IS NULL AND quoted_status IS NOT NULL)
"""

EXTRACT_AUTHORS_SQL = f"""
SELECT batch_id, pos, CAST(role AS INTEGER) AS role, u.id AS author_id,
       '@' || u.screen_name AS screen_name, u.name AS name,
       replace(u.profile_image_url_https, '_normal', '_400x400') AS profile_img_url,
       u.location AS location, u.description AS description
FROM {_AUTHOR_RECORDS}
"""


def dedupe_authors(spark: SparkSession, root: str) -> DataFrame:
    """The last-seen profile of every author in the polls."""
    return author_ops.dedupe_authors(poll_authors(spark, root))


DEDUPE_AUTHORS_SQL = f"""
SELECT author_id, screen_name, name, profile_img_url, location, description FROM (
  SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY batch_id DESC, pos DESC, role DESC)
         AS r FROM ({EXTRACT_AUTHORS_SQL})) WHERE r = 1
"""


def upsert_authors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The author table after applying the polls' latest profiles.

    Writes it as ``author``, and the incoming rows that break its limits as ``rejects``.
    """
    nxt, rejects = author_ops.upsert_authors(read_table(spark, root, "author"),
                                             author_ops.dedupe_authors(poll_authors(spark, root)))
    return save_outputs(spark, "authors", out, author=nxt, rejects=rejects)["author"]


UPSERT_AUTHORS_SQL = f"""
WITH i AS ({DEDUPE_AUTHORS_SQL}),
v AS (SELECT * FROM i WHERE screen_name IS NOT NULL AND name IS NOT NULL AND location IS NOT NULL
      AND description IS NOT NULL AND length(screen_name) <= 100 AND length(name) <= 255
      AND length(location) <= 255 AND coalesce(length(profile_img_url), 0) <= 500
      AND length(description) <= 500)
SELECT author_id, screen_name, name, profile_img_url, location, description FROM author
WHERE author_id NOT IN (SELECT author_id FROM v)
UNION ALL SELECT * FROM v
"""


def author_profile_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct profile of each author across polls, with first and last poll."""
    return author_ops.profile_versions(poll_authors(spark, root))


AUTHOR_PROFILE_VERSIONS_SQL = f"""
SELECT author_id, screen_name, name, profile_img_url, location, description,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(*) AS records
FROM ({EXTRACT_AUTHORS_SQL})
GROUP BY author_id, screen_name, name, profile_img_url, location, description
"""


def check_column_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Poll values that break the stored tables' NOT NULL and length limits."""
    polls = scan_timeline(spark, table_path(root, "raw_status"))
    u = F.col("user")
    handle = F.concat(F.lit("@"), u["screen_name"])
    avatar = F.replace(u["profile_image_url_https"], F.lit("_normal"), F.lit("_400x400"))
    not_null = {
        "created_at": parse_post_time(F.col("created_at")), "text": F.col("full_text"),
        "screen_name": handle, "name": u["name"], "location": u["location"],
        "description": u["description"],
    }
    max_len = {
        "text": (F.col("full_text"), POST_MAX_LEN["text"]),
        "quote_text": (F.col("quoted_status.full_text"), POST_MAX_LEN["quote_text"]),
        "screen_name": (handle, AUTHOR_MAX_LEN["screen_name"]),
        "name": (u["name"], AUTHOR_MAX_LEN["name"]),
        "location": (u["location"], AUTHOR_MAX_LEN["location"]),
        "description": (u["description"], AUTHOR_MAX_LEN["description"]),
        "profile_img_url": (avatar, AUTHOR_MAX_LEN["profile_img_url"]),
    }
    keyed = polls.withColumn("status_id", F.col("id"))
    return integrity.column_violations(keyed, ["batch_id", "pos", "status_id"], not_null, max_len)


_VIOLATIONS = [
    ("created_at", "null", "TRY_STRPTIME(created_at, '%a %b %d %H:%M:%S +0000 %Y') IS NULL"),
    ("text", "null", "full_text IS NULL"),
    ("screen_name", "null", '"user".screen_name IS NULL'),
    ("name", "null", '"user".name IS NULL'),
    ("location", "null", '"user".location IS NULL'),
    ("description", "null", '"user".description IS NULL'),
    ("text", "too_long", "length(full_text) > 1000"),
    ("quote_text", "too_long", "length(quoted_status.full_text) > 1000"),
    ("screen_name", "too_long", "length('@' || \"user\".screen_name) > 100"),
    ("name", "too_long", 'length("user".name) > 255'),
    ("location", "too_long", 'length("user".location) > 255'),
    ("description", "too_long", 'length("user".description) > 500'),
    ("profile_img_url", "too_long",
     "length(replace(\"user\".profile_image_url_https, '_normal', '_400x400')) > 500"),
]

CHECK_COLUMN_CONSTRAINTS_SQL = " UNION ALL ".join(
    f"SELECT batch_id, pos, id AS status_id, '{col}' AS \"column\", '{reason}' AS reason "
    f"FROM raw_status WHERE retweeted_status IS NULL AND coalesce({cond}, false)"
    for col, reason, cond in _VIOLATIONS)


def stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in STORED_TABLES}


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child rows of the stored tables whose parent row is missing."""
    return integrity.orphans(stored(spark, root))


_REFS = [
    ("post_author", "post", "author_id", "CAST(author_id AS VARCHAR)", "author", "author_id"),
    ("media_post", "post_media", "status_id", "CAST(status_id AS VARCHAR)", "post", "status_id"),
    ("favorite_user", "user_favorite", "user_guid", "user_guid", "user_profile", "guid"),
    ("favorite_author", "user_favorite", "author_id", "CAST(author_id AS VARCHAR)", "author",
     "author_id"),
    ("notification_user", "user_notification", "user_guid", "user_guid", "user_profile", "guid"),
    ("tag_post", "post_tag",
     "CASE WHEN CAST(TRY_CAST(status_id AS BIGINT) AS VARCHAR) = status_id "
     "THEN TRY_CAST(status_id AS BIGINT) END", "status_id", "post", "status_id"),
    ("tag_tag", "post_tag", "tag_id", "CAST(tag_id AS VARCHAR)", "tag", "tag_id"),
]

_CHECKED_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS relation, {text} AS missing, "
    f"({key}) IS NULL OR ({key}) NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL) AS orphan "
    f"FROM {child}"
    for name, child, key, text, parent, pk in _REFS)

CHECK_FOREIGN_KEYS_SQL = f"SELECT relation, missing FROM ({_CHECKED_SQL}) WHERE orphan"


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Child rows and orphans for every reference between stored tables."""
    return integrity.integrity_report(stored(spark, root))


REFERENTIAL_INTEGRITY_REPORT_SQL = f"""
SELECT relation, count(*) AS child_rows, count(*) FILTER (WHERE orphan) AS orphans
FROM ({_CHECKED_SQL}) GROUP BY relation
"""


def scan_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """Typed scan of the stored post table."""
    return scan_stored_table(spark, root, "post")


SCAN_STORED_TABLES_SQL = "SELECT * FROM post"


def author_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The author route without an id: every author."""
    return user_ops.author_lookup(read_table(spark, root, "author"))


AUTHOR_LOOKUP_SQL = "SELECT * FROM author"


def user_public_view(spark: SparkSession, root: str) -> DataFrame:
    """User profiles as the API returns them."""
    return user_ops.user_public_view(read_table(spark, root, "user_profile"))


USER_PUBLIC_VIEW_SQL = "SELECT guid, push_setting, device_token FROM user_profile"
