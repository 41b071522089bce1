"""Jobs that serve readers: notifications, suggestions, author influence, API records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.functions.keys import epoch_ms_to_ts
from tapeline.operators import notifications, recommendations, records
from tapeline.plans.common import REPLAY_NOW_MS, tables
from tapeline.sources.outputs import save_outputs
from tapeline.sources.tables import read_table


def notify_missed_posts(spark: SparkSession, root: str, out: str | None = None,
                        now_ms: int = REPLAY_NOW_MS) -> DataFrame:
    """What each reachable user missed since the last login.

    Writes ``missed`` and the next ``user_notification`` with a message for each of them.
    """
    missed = notifications.missed_posts(*tables(spark, root, "user_profile", "user_favorite", "author", "post"))
    missed = save_outputs(spark, "missed-posts", out and f"{out}/report", missed=missed)["missed"]
    sent = notifications.add_notifications(read_table(spark, root, "user_notification"), missed, epoch_ms_to_ts(now_ms))
    save_outputs(spark, "notifications", out, user_notification=sent)
    return missed


NOTIFY_MISSED_POSTS_SQL = """
SELECT u.guid, count(*) AS missed_posts,
       arg_min(p.status_id, (-epoch_us(p.created_at), p.author_id, p.status_id)) AS status_id,
       arg_min(left(a.screen_name || ': ' || p.text, 100), (-epoch_us(p.created_at), p.author_id, p.status_id)) AS message
FROM user_profile u
JOIN (SELECT DISTINCT user_guid, author_id FROM user_favorite WHERE active = 1) f ON f.user_guid = u.guid
JOIN author a ON a.author_id = f.author_id
JOIN post p ON p.author_id = f.author_id AND p.created_at > u.login_time
WHERE u.push_setting = 1 AND u.device_token <> ''
GROUP BY u.guid
"""


def recommend_authors(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten authors for each user to follow next."""
    return recommendations.recommend_authors(*tables(spark, root, "user_profile", "user_favorite", "author"))


RECOMMEND_AUTHORS_SQL = """
WITH f AS (SELECT DISTINCT user_guid AS guid, author_id FROM user_favorite WHERE active = 1
           AND user_guid IN (SELECT guid FROM user_profile) AND author_id IN (SELECT author_id FROM author)),
n AS (SELECT author_id, count(*) AS followers FROM f GROUP BY author_id),
s AS (SELECT x.author_id AS a, y.author_id AS b, count(*) AS n_both
      FROM f x JOIN f y ON x.guid = y.guid AND x.author_id <> y.author_id GROUP BY ALL),
c AS (SELECT f.guid, s.b AS author_id, nb.followers, max(n_both / (na.followers + nb.followers - n_both)) AS score
      FROM f JOIN s ON s.a = f.author_id JOIN n na ON na.author_id = s.a JOIN n nb ON nb.author_id = s.b
      WHERE NOT EXISTS (SELECT 1 FROM user_favorite u WHERE u.user_guid = f.guid AND u.author_id = s.b)
      GROUP BY ALL)
SELECT guid, CAST(row_number() OVER (PARTITION BY guid ORDER BY score DESC, followers DESC, author_id) AS INTEGER) AS rank,
       author_id, score
FROM c QUALIFY rank <= 10
"""


def author_influence(spark: SparkSession, root: str) -> DataFrame:
    """Every author's weight by quotes from authors who are quoted themselves."""
    return recommendations.author_influence(*tables(spark, root, "author", "post"))


def api_records_json(spark: SparkSession, root: str) -> DataFrame:
    """The API's JSON record of every author and user."""
    return records.api_records(*tables(spark, root, "author", "user_profile"))


API_RECORDS_JSON_SQL = """
SELECT 'author' AS kind, CAST(author_id AS VARCHAR) AS id, CAST(json_object(
    'author_id', author_id, 'description', description, 'location', location, 'name', name,
    'profile_img_url', profile_img_url, 'screen_name', screen_name) AS VARCHAR) AS json FROM author
UNION ALL
SELECT 'user', guid, CAST(json_object(
    'device_token', device_token, 'guid', guid, 'push_setting', push_setting) AS VARCHAR) FROM user_profile
"""


def author_communities(spark: SparkSession, root: str) -> DataFrame:
    """Groups of authors whose followers overlap, to be offered to new users as a whole."""
    return recommendations.author_communities(*tables(spark, root, "user_profile", "user_favorite", "author"))


AUTHOR_COMMUNITIES_SQL = """
WITH RECURSIVE f AS (SELECT DISTINCT user_guid AS guid, author_id FROM user_favorite WHERE active = 1
           AND user_guid IN (SELECT guid FROM user_profile) AND author_id IN (SELECT author_id FROM author)),
n AS (SELECT author_id, count(*) AS followers FROM f GROUP BY author_id),
s AS (SELECT x.author_id AS a, y.author_id AS b, count(*) AS n_both
      FROM f x JOIN f y ON x.guid = y.guid AND x.author_id <> y.author_id GROUP BY ALL),
nearest AS (SELECT a, arg_min(b, (-n_both / (na.followers + nb.followers - n_both), b)) AS b
            FROM s JOIN n na ON na.author_id = a JOIN n nb ON nb.author_id = b GROUP BY a),
links AS (SELECT a, b FROM nearest UNION SELECT b, a FROM nearest),
reached(a, b) AS (SELECT author_id, author_id FROM author UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)
SELECT a AS author_id, min(b) AS group_id, count(*) AS members FROM reached GROUP BY a
"""
