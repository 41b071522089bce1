"""Export jobs: each writes into a new folder under the shared folder and reads it back."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.plans.common import REPLAY_NOW_MS
from tapeline.schemas import STORED_TABLES
from tapeline.session import scratch_folder
from tapeline.sources import exports
from tapeline.sources.tables import read_table


def export_user_profile_csv(spark: SparkSession, root: str) -> DataFrame:
    """User profiles exported as quoted CSV, read back."""
    out = scratch_folder(spark, "export-user-profile")
    exports.write_quoted_csv(exports.user_profile_lines(read_table(spark, root, "user_profile")), out)
    return exports.read_quoted_csv(spark, out, exports.PROFILE_EXPORT_COLUMNS)


EXPORT_USER_PROFILE_CSV_SQL = """
SELECT guid, coalesce(CAST(push_setting AS VARCHAR), '') AS push_enabled,
       coalesce(device_token, '') AS device_token,
       coalesce(CAST(epoch(created_time)::BIGINT AS VARCHAR), '') AS created_time,
       '' AS status_max_created_at
FROM user_profile
"""


def export_user_notification_csv(spark: SparkSession, root: str) -> DataFrame:
    """Notifications exported as quoted CSV, read back."""
    out = scratch_folder(spark, "export-user-notification")
    exports.write_quoted_csv(
        exports.user_notification_lines(read_table(spark, root, "user_notification")), out)
    return exports.read_quoted_csv(spark, out, exports.NOTIFICATION_EXPORT_COLUMNS)


EXPORT_USER_NOTIFICATION_CSV_SQL = """
SELECT CAST(user_notification_id AS VARCHAR) AS user_notification_id, user_guid, message,
       coalesce(CAST(epoch(created_time)::BIGINT AS VARCHAR), '') AS created_time
FROM user_notification
"""


def export_gzip_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Gzip exports of profiles and notifications under one root, run twice;
    rows read back per table after the second run."""
    out = scratch_folder(spark, "exports")
    tables = {
        "user_notification": exports.user_notification_lines(read_table(spark, root, "user_notification")),
        "user_profile": exports.user_profile_lines(read_table(spark, root, "user_profile")),
    }
    exports.export_gzip(tables, out)
    written = exports.export_gzip(tables, out)
    names = {"user_notification": exports.NOTIFICATION_EXPORT_COLUMNS,
             "user_profile": exports.PROFILE_EXPORT_COLUMNS}
    counts = [exports.read_quoted_csv(spark, path, names[name])
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows")
              for name, path in written.items()]
    return reduce(DataFrame.unionByName, counts)


EXPORT_GZIP_OVERWRITE_SQL = """
SELECT 'user_notification' AS table_name, count(*) AS rows FROM user_notification
UNION ALL SELECT 'user_profile', count(*) FROM user_profile
"""


def snapshot_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Weekday snapshot of every stored table at the replay clock, read back."""
    out = scratch_folder(spark, "snapshots")
    as_of = datetime.fromtimestamp(REPLAY_NOW_MS / 1000, tz=timezone.utc)
    written = exports.snapshot_by_weekday(
        {name: read_table(spark, root, name) for name in STORED_TABLES}, out, as_of)
    slot = exports.weekday_slot(as_of)
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), F.lit(slot).alias("slot"), "rows")
              for name, path in written.items()]
    return reduce(DataFrame.unionByName, counts)


SNAPSHOT_BY_WEEKDAY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'Fri' AS slot, count(*) AS rows FROM {t}" for t in STORED_TABLES)
