"""User-state jobs: replaying the request log into profiles and favorites."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.keys import guid_key
from tapeline.operators import request_log
from tapeline.operators import users as user_ops
from tapeline.operators import visits
from tapeline.plans.feed_jobs import FEED_ROUTE, batch_pages
from tapeline.session import scratch_folder, shared_dir
from tapeline.sources.batches import BatchedTables
from tapeline.sources.outputs import save_outputs
from tapeline.sources.tables import read_table
from tapeline.streaming import user_stream

# Authors every new user follows, as configured for this deployment.
DEFAULT_FOLLOWS = [28410337, 31775902, 94551780, 105338921, 117802466, 1290004771203551233]


def parse_user_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validated profile write requests; writes ``rejects`` with reasons."""
    changes, rejects = user_ops.parse_user_requests(read_table(spark, root, "api_request"))
    save_outputs(spark, "user-requests", out, rejects=rejects)
    return changes.select("seq", "valid", "guid", "device_token", "push_setting")


PARSE_USER_REQUESTS_SQL = """
WITH r AS (
  SELECT seq, body,
         CASE WHEN coalesce(json_valid(body), false) THEN
           CASE WHEN json_type(body) = 'OBJECT' THEN coalesce(json_type(body, '$.guid') = 'VARCHAR', false)
           ELSE false END
         ELSE false END AS v
  FROM api_request WHERE path = '/api/v1/user' AND method = 'POST'
)
SELECT seq, v AS valid,
       CASE WHEN v THEN lower(rtrim(json_extract_string(body, '$.guid'), ' ')) END AS guid,
       CASE WHEN v THEN json_extract_string(body, '$.device_token') END AS device_token,
       CASE WHEN v THEN TRY_CAST(json_extract_string(body, '$.push_setting') AS INTEGER) END
         AS push_setting
FROM r
"""


def parse_favorite_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validated favorite-list requests, one row per listed author; writes ``rejects`` with reasons."""
    items, rejects = user_ops.parse_favorite_requests(read_table(spark, root, "api_request"))
    save_outputs(spark, "favorite-requests", out, rejects=rejects)
    return items.select("seq", "valid", "guid", "item", "author_id", "active")


@dataclass
class ProfileReplay:
    user_profile: DataFrame
    actions: DataFrame
    registrations: DataFrame
    rejects: DataFrame


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in ("api_request", "user_profile", "user_favorite", "author")}


def _replay_profiles(tables: dict[str, DataFrame]) -> ProfileReplay:
    """Registrations and logins applied to the stored profiles."""
    shared_dir(tables["api_request"].sparkSession)
    changes, invalid = user_ops.parse_user_requests(tables["api_request"])
    # Checkpointed once, so that the log is scanned and its JSON parsed once.
    changes = changes.checkpoint()
    nxt, actions, rejects = user_ops.upsert_user_profiles(tables["user_profile"], changes)
    actions = actions.checkpoint()
    return ProfileReplay(nxt, actions, user_ops.registrations(actions), invalid.unionByName(rejects))


def _replay_favorites(tables: dict[str, DataFrame], regs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(applied items, rejects)`` of the favorite lists."""
    items, invalid = user_ops.parse_favorite_requests(tables["api_request"])
    applied, rejects = user_ops.applicable_favorites(items.checkpoint(), tables["user_profile"], regs, tables["author"])
    return (applied.select("guid", "author_id", "active", "seq", "item"), invalid.unionByName(rejects))


def _replay(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The outputs of ``apply_user_changes``."""
    done = _replay_profiles(tables)
    applied, rejects = _replay_favorites(tables, done.registrations)
    seeds, _ = user_ops.seed_default_favorites(done.registrations, tables["author"], DEFAULT_FOLLOWS)
    changes = applied.unionByName(seeds.withColumn("item", F.lit(-1)))
    return {"user_profile": done.user_profile,
            "user_favorite": user_ops.merge_favorites(tables["user_favorite"], changes),
            "actions": done.actions, "rejects": done.rejects.unionByName(rejects)}


def upsert_user_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The user profiles after the logged registrations and logins.

    Writes ``user_profile``, ``actions`` (each applied request as a login or a
    registration) and ``rejects``.
    """
    done = _replay_profiles(_tables(spark, root))
    return save_outputs(spark, "user-profiles", out, user_profile=done.user_profile, actions=done.actions,
                        rejects=done.rejects)["user_profile"]


def seed_default_favorites(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Default follows of every user the log registers; writes ``missing_authors``, the
    default authors that aren't stored."""
    seeds, missing = user_ops.seed_default_favorites(
        _replay_profiles(_tables(spark, root)).registrations, read_table(spark, root, "author"), DEFAULT_FOLLOWS)
    save_outputs(spark, "default-favorites", out, missing_authors=missing)
    return seeds


def upsert_favorites(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored favorites after the logged favorite lists (default seeds not included).

    Writes ``user_favorite`` and ``rejects``.
    """
    tables = _tables(spark, root)
    applied, rejects = _replay_favorites(tables, _replay_profiles(tables).registrations)
    merged = user_ops.merge_favorites(tables["user_favorite"], applied)
    return save_outputs(spark, "favorites", out, user_favorite=merged, rejects=rejects)["user_favorite"]


def apply_user_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole user-state replay: favorites with default seeds and applied lists.

    Writes the next ``user_profile`` and ``user_favorite``, the ``actions`` and all ``rejects``.
    """
    return save_outputs(spark, "user-changes", out, **_replay(_tables(spark, root)))["user_favorite"]


REPORT_SCHEMAS = user_stream.STATE_SCHEMAS | {
    "report": "day date, registrations bigint, logins bigint, follows bigint, unfollows bigint, rejected bigint",
    "applied": "last_seq bigint",
}


def user_change_report(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Add the logged changes to the user tables and count them per day.

    ``state`` is the folder of what earlier runs added (a new one by default) to the tables in
    ``root``; ``user_stream.final_tables`` gives the tables as they stand.  Every run takes only
    requests after the last one applied, so another run over the same log reports and
    changes nothing.  Each run's ``rejects``, with reasons, and ``report`` are kept there too.
    """
    stored = BatchedTables(spark, state or scratch_folder(spark, "user-state"), REPORT_SCHEMAS, user_stream.STATE_KEYS)
    run = stored.next_batch("applied")  # written last: a run that stopped before it is repeated
    tables = _tables(spark, root)
    last = stored.rows("applied").agg(F.max("last_seq")).first()[0]
    requests = tables["api_request"] if last is None else tables["api_request"].filter(F.col("seq") > last)
    done = user_stream.apply_requests(stored, user_stream.keyed(tables), tables["author"], DEFAULT_FOLLOWS, requests, run)
    report = user_ops.daily_changes(requests, done["actions"], done["follows"], done["rejects"])
    stored.save(run, **{name: done[name] for name in user_stream.STATE_SCHEMAS}, report=report)
    stored.save(run, applied=requests.agg(F.max("seq").alias("last_seq")).filter("last_seq IS NOT NULL"))
    return stored.rows("report").filter(F.col("batch") == run).drop("batch")


def signup_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Of each day's new users, how many follow an author and then read their feed within a week."""
    tables = _tables(spark, root)
    regs = _replay_profiles(tables).registrations
    applied, _ = _replay_favorites(tables, regs)
    requests = tables["api_request"]
    timed = lambda df: df.select("guid", "seq").distinct().join(requests.select("seq", "ts"), "seq")
    reads = (requests.filter((F.col("path") == FEED_ROUTE) & (F.col("method") == "GET") & F.col("userguid").isNotNull())
             .select(guid_key("userguid").alias("guid"), "seq", "ts"))
    return visits.signup_funnel(timed(regs), timed(applied.filter("active = 1")), reads)


def author_follower_counts(spark: SparkSession, root: str) -> DataFrame:
    """Users actively following each author; zero when none.

    Follows are counted per author before the join, so the hot default
    authors cost one partial count per task rather than a skewed join.
    """
    author = read_table(spark, root, "author")
    fav = read_table(spark, root, "user_favorite")
    counts = (fav.filter(F.col("active") == 1).groupBy("author_id")
              .agg(F.countDistinct("user_guid").alias("followers")))
    return (author.select("author_id").join(counts, "author_id", "left")
            .select("author_id", F.coalesce("followers", F.lit(0)).alias("followers")))


AUTHOR_FOLLOWER_COUNTS_SQL = """
SELECT a.author_id, count(DISTINCT f.user_guid) AS followers
FROM author a LEFT JOIN user_favorite f ON f.author_id = a.author_id AND f.active = 1
GROUP BY a.author_id
"""


def request_log_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Write the JSON log line of every request and read the lines back."""
    req = read_table(spark, root, "api_request")
    post, author, fav, profile = (read_table(spark, root, n)
                                  for n in ("post", "author", "user_favorite", "user_profile"))
    counts = (batch_pages(req, post, author, fav).groupBy("seq")
              .agg(F.count(F.lit(1)).cast("int").alias("count")))
    changes, _ = user_ops.parse_user_requests(req)
    _, actions, _ = user_ops.upsert_user_profiles(profile, changes)
    regs = user_ops.registrations(actions)
    items, fav_rejects = user_ops.parse_favorite_requests(req)
    _, not_applied = user_ops.applicable_favorites(items, profile, regs, author)
    labelled = actions.unionByName(user_ops.refused_logins(profile, changes, regs))
    lines = request_log.log_records(req, counts, changes, labelled,
                                    fav_rejects.unionByName(not_applied), author)
    out = scratch_folder(spark, "request-log")
    request_log.write_log(lines, out)
    return request_log.read_log(spark, out)
