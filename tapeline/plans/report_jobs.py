"""Tag and monitoring report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators import reports as report_ops
from tapeline.operators import tags as tag_ops
from tapeline.sources.outputs import save_outputs
from tapeline.sources.tables import read_table


def tagged(spark: SparkSession, root: str) -> DataFrame:
    return tag_ops.join_status_tags(read_table(spark, root, "tag"),
                                    read_table(spark, root, "post_tag"),
                                    read_table(spark, root, "post"))


def join_status_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tagged posts with tag text and post time."""
    return tagged(spark, root)


_TAGGED = """
(SELECT t.tag_id, t.tag, p.status_id, p.created_at
 FROM post_tag pt JOIN tag t ON t.tag_id = pt.tag_id
 JOIN post p ON CAST(p.status_id AS VARCHAR) = pt.status_id)
"""

JOIN_STATUS_TAGS_SQL = f"SELECT * FROM {_TAGGED}"


def tag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: capped post count and latest post time, newest first."""
    return tag_ops.tag_summary(tagged(spark, root))


TAG_SUMMARY_SQL = f"""
SELECT tag_id, tag, CAST(least(count(*), 100) AS INTEGER) AS count, max(created_at) AS max_created_at
FROM {_TAGGED} GROUP BY tag_id, tag ORDER BY max_created_at DESC, tag_id
"""


def tag_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily tagged-post counts per tag."""
    return tag_ops.tag_daily_counts(tagged(spark, root))


TAG_DAILY_COUNTS_SQL = f"""
SELECT tag_id, CAST(created_at AS DATE) AS day, count(DISTINCT status_id) AS posts
FROM {_TAGGED} GROUP BY tag_id, CAST(created_at AS DATE)
"""


def author_daily_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts per author per day."""
    return report_ops.author_daily_post_counts(read_table(spark, root, "post"))


AUTHOR_DAILY_POST_COUNTS_SQL = """
SELECT author_id, CAST(created_at AS DATE) AS day, count(*) AS posts FROM post
GROUP BY author_id, CAST(created_at AS DATE)
"""


def request_route_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests per hour, route and method."""
    return report_ops.request_route_summary(read_table(spark, root, "api_request"))


REQUEST_ROUTE_SUMMARY_SQL = """
SELECT date_trunc('hour', ts) AS hour, path, method, count(*) AS requests FROM api_request
GROUP BY date_trunc('hour', ts), path, method
"""


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct feed readers per day."""
    return report_ops.approx_daily_active_users(read_table(spark, root, "api_request"))


EXACT_DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(ts AS DATE) AS day, CAST(count(DISTINCT lower(rtrim(userguid))) AS DOUBLE) AS active_users
FROM api_request WHERE path = '/api/v1/status' AND userguid IS NOT NULL
GROUP BY CAST(ts AS DATE)
"""


def author_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per author: followers, posting activity and the feed rows it fans out to per day."""
    return report_ops.author_fanout(read_table(spark, root, "author"),
                                    read_table(spark, root, "post"),
                                    read_table(spark, root, "user_favorite"))


AUTHOR_FANOUT_SQL = """
WITH f AS (SELECT author_id, count(DISTINCT user_guid) AS followers FROM user_favorite
           WHERE active = 1 GROUP BY author_id),
d AS (SELECT author_id, CAST(created_at AS DATE) AS day, count(*) AS posts FROM post
      GROUP BY author_id, CAST(created_at AS DATE)),
a AS (SELECT author_id, count(*) AS active_days, avg(posts) AS mean_daily_posts,
             max(posts) AS peak_daily_posts FROM d GROUP BY author_id)
SELECT au.author_id, coalesce(f.followers, 0) AS followers, coalesce(a.active_days, 0) AS active_days,
       coalesce(a.mean_daily_posts, 0.0) AS mean_daily_posts,
       coalesce(a.peak_daily_posts, 0) AS peak_daily_posts,
       coalesce(f.followers, 0) * coalesce(a.mean_daily_posts, 0.0) AS daily_fanout_rows
FROM author au LEFT JOIN f USING (author_id) LEFT JOIN a USING (author_id)
"""


def tag_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The tag bridge with the tags that posts mention added; writes it as ``post_tag``."""
    bridge = tag_ops.tag_posts(*(read_table(spark, root, name) for name in ("post", "tag", "post_tag")))
    return save_outputs(spark, "post-tags", out, post_tag=bridge)["post_tag"]


TAG_POSTS_SQL = r"""
SELECT status_id, tag_id FROM post_tag
UNION ALL
SELECT * FROM (
  SELECT DISTINCT CAST(p.status_id AS VARCHAR) AS status_id, t.tag_id
  FROM (SELECT status_id, lower(unnest(regexp_extract_all(
          text, '(?:^|[^\p{L}\p{Nd}_])([$#][\p{L}\p{Nd}_]+)', 1))) AS word FROM post) p
  JOIN tag t ON lower(t.tag) = p.word) m
WHERE NOT EXISTS (SELECT 1 FROM post_tag s WHERE s.status_id = m.status_id AND s.tag_id = m.tag_id)
"""


def trending_tags(spark: SparkSession, root: str) -> DataFrame:
    """Every hour in which a tag was used, and whether that was far more than usual for it."""
    return tag_ops.tag_trends(tagged(spark, root))


TRENDING_TAGS_SQL = f"""
WITH h AS (SELECT tag_id, date_trunc('hour', created_at) AS hour, count(DISTINCT status_id) AS posts FROM {_TAGGED} GROUP BY ALL),
a AS (SELECT *, date_diff('hour', min(hour) OVER (PARTITION BY tag_id), hour) AS k FROM h),
u AS (SELECT a.tag_id, a.hour, a.posts,
             (SELECT sum(b.posts * pow(0.5, date_diff('hour', b.hour, a.hour) / 24)) FROM h b
              WHERE b.tag_id = a.tag_id AND b.hour < a.hour)
             / nullif(list_sum(list_transform(range(1, a.k + 1), lambda i: pow(0.5, i / 24))), 0) AS usual FROM a)
SELECT *, (posts - usual) / sqrt(usual + 1) AS score, coalesce((posts - usual) / sqrt(usual + 1) > 3, false) AS trending FROM u
"""


def weekly_readers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Readers of each day and the six days before it, from stored daily summaries.

    Writes the summaries as ``daily_readers``, one row per day.
    """
    daily = save_outputs(spark, "readers", out, daily_readers=report_ops.daily_readers(
        read_table(spark, root, "api_request")))["daily_readers"]
    weeks = daily.select(F.date_sub("day", 6).alias("first_day"), F.col("day").alias("last_day"))
    return report_ops.readers_between(daily, weeks).select(F.col("last_day").alias("day"), "readers")


EXACT_WEEKLY_READERS_SQL = """
WITH r AS (SELECT DISTINCT CAST(ts AS DATE) AS day, lower(rtrim(userguid, ' ')) AS g FROM api_request
           WHERE path = '/api/v1/status' AND userguid IS NOT NULL)
SELECT d.day, CAST(count(DISTINCT r.g) AS DOUBLE) AS readers
FROM (SELECT DISTINCT day FROM r) d JOIN r ON r.day BETWEEN d.day - 6 AND d.day GROUP BY d.day
"""
