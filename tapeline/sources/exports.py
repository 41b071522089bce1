"""Exports: fully quoted CSV, gzip copies under one root, weekday snapshots.

The CSV format is headerless, every field in double quotes, NULL as an
empty field, a quote inside a field written ``\\"`` and a backslash ``\\\\``;
line breaks stay inside the quotes.  Lines are assembled with column
expressions and written as text, so the writer never trims or re-quotes a
value; the files read back with Spark's CSV reader in multi-line mode.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def quoted_field(value: Column) -> Column:
    text = F.coalesce(value.cast("string"), F.lit(""))
    escaped = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def quoted_csv_lines(df: DataFrame, fields: list[Column]) -> DataFrame:
    """One ``value`` line per row: the fields quoted and comma-separated."""
    return df.select(F.concat_ws(",", *[quoted_field(f) for f in fields]).alias("value"))


def write_quoted_csv(lines: DataFrame, path: str, compression: str | None = None,
                     mode: str = "overwrite") -> None:
    writer = lines.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def read_quoted_csv(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Read fully quoted CSV files back as string columns, nothing trimmed."""
    schema = StructType([StructField(n, StringType(), True) for n in names])
    df = (spark.read.schema(schema)
          .option("header", "false").option("quote", '"').option("escape", "\\")
          .option("multiLine", "true")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .csv(path))
    return df.select(*[F.coalesce(F.col(n), F.lit("")).alias(n) for n in names])


PROFILE_EXPORT_COLUMNS = ["guid", "push_enabled", "device_token", "created_time",
                          "status_max_created_at"]
NOTIFICATION_EXPORT_COLUMNS = ["user_notification_id", "user_guid", "message", "created_time"]


def user_profile_lines(user_profile: DataFrame) -> DataFrame:
    """Profile export: guid, push setting, token, created time (epoch s), last post time.

    The last-post time is not kept in the profile table; its field is empty.
    """
    return quoted_csv_lines(user_profile, [
        F.col("guid"), F.col("push_setting"), F.col("device_token"),
        F.unix_seconds("created_time"), F.lit(None).cast("string")])


def user_notification_lines(user_notification: DataFrame) -> DataFrame:
    """Notification export: id, user, message, created time (epoch s)."""
    return quoted_csv_lines(user_notification, [
        F.col("user_notification_id"), F.col("user_guid"), F.col("message"),
        F.unix_seconds("created_time")])


def export_gzip(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write each table's lines gzip-compressed to ``root/export/<name>/``,
    replacing the previous export there.  Returns the folders written."""
    out = {}
    for name, lines in tables.items():
        path = f"{root.rstrip('/')}/export/{name}"
        write_quoted_csv(lines, path, compression="gzip", mode="overwrite")
        out[name] = path
    return out


def weekday_slot(as_of: datetime) -> str:
    """English three-letter weekday of a UTC time: 'Mon' .. 'Sun'."""
    return ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")[as_of.weekday()]


def snapshot_by_weekday(tables: dict[str, DataFrame], root: str, as_of: datetime) -> dict[str, str]:
    """Write each table whole to ``root/<name>/dow=<slot>``, replacing that slot only.

    Seven slots rotate weekly; an empty table still replaces its slot.
    """
    slot = weekday_slot(as_of)
    out = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}/dow={slot}"
        df.write.mode("overwrite").parquet(path)
        out[name] = path
    return out
