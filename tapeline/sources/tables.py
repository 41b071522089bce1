"""Typed scans of the landed inputs and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema, no inference.

    Zone-free timestamps in the files are UTC instants; the jobs compute in
    UTC, so reading pins the session zone to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def scan_stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one stored table; every row unchanged, repeats included."""
    if name not in schemas.STORED_TABLES:
        raise ValueError(f"not a stored table: {name}")
    return read_table(spark, root, name)


def scan_timeline(spark: SparkSession, path: str, roster: DataFrame | None = None,
                  include_reposts: bool = False) -> DataFrame:
    """Landed timeline polls with their nested schema.

    Reposts are left out unless ``include_reposts``.  ``roster``, a DataFrame
    with a ``screen_name`` column, keeps only the listed accounts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    raw = spark.read.schema(schemas.RAW_STATUS).parquet(path)
    if not include_reposts:
        raw = raw.filter(F.col("retweeted_status").isNull())
    if roster is not None:
        raw = raw.join(roster.select(F.col("screen_name").alias("_handle")),
                       F.col("user.screen_name") == F.col("_handle"), "left_semi")
    return raw


def scan_timeline_rows(raw: DataFrame) -> DataFrame:
    """The identifying columns of each kept poll row."""
    return raw.select("batch_id", "pos", "id", F.col("user.id").alias("author_id"))


def conform(df: DataFrame, name: str) -> DataFrame:
    """A stored table read from elsewhere (JDBC, CSV, another engine's files),
    cast to its declared schema: declared columns in order, missing ones NULL,
    extra ones dropped.  Integers are cast directly, never through a double.
    """
    schema = schemas.TABLES[name]
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schema.fields])


def read_jdbc_table(spark: SparkSession, url: str, name: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """A stored table from a live database, conformed to its declared schema."""
    return conform(spark.read.jdbc(url, name, properties=properties or {}), name)
