"""Exact copies of texts, told by a lasting index of digests.

The index has one row per distinct text: its digest and the document that holds it, in a
table bucketed and sorted by digest.  New documents meet it in a sort-merge join that
reads the buckets where they lie; digests that it lacks are appended.  So each load costs a
pass over the index's short rows, and no text is read twice.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.functions.shipping import ship_by_value
from tapeline.llm.rows import unused
from tapeline.operators.skew import salted_join
from tapeline.session import scratch_folder

ship_by_value(__name__)


def _digests(texts: pd.Series) -> pd.Series:
    # Of bytes, Python lower-cases A-Z only.
    return texts.map(lambda text: hashlib.sha256(text.lower()).digest())


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z in lower case; a null text counts as empty."""
    return F.pandas_udf(_digests, T.BinaryType())(F.coalesce(text.cast("binary"), F.lit(b"")))


class DigestIndex:
    """The index kept in ``folder``, which is made if it is new.

    ``buckets`` counts for a new index only and defaults to the session's shuffle
    partitions.  One load at a time may append.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None, id_type: str = "bigint"):
        self.spark = spark
        folder = folder.rstrip("/")
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        (spark.createDataFrame([(buckets, id_type)], "buckets int, id_type string").coalesce(1)
         .write.mode("ignore").parquet(f"{folder}/settings"))
        self.buckets, id_type = spark.read.parquet(f"{folder}/settings").first()
        # The files outlast the session; its catalogue may have to learn of them again.
        self.name = f"digests_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"
        place = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, holder {id_type}) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{place}/digests'""")

    def rows(self) -> DataFrame:
        """``digest, holder`` of every text seen so far, to be joined where it lies."""
        return self.spark.table(self.name).hint("merge")

    def append(self, rows: DataFrame) -> None:
        # One task per bucket, so a load adds one file to each.
        rows.select("digest", "holder").repartition(self.buckets, "digest").write.insertInto(self.name)


def group_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """``doc_id, digest, keep_id, group_size, kept`` for every row of ``docs``, whose new texts
    the index learns.

    Texts are equal if they are after lower-casing A-Z; null counts as empty.  A text that the
    index knows stays with its document.  Of new equal texts the row with the largest ``doc_id``
    stays, one without an id only if no other has one; of rows that repeat both id and text,
    one.  ``keep_id`` is the id of the row that stays, ``group_size`` the number of equal texts
    in ``docs``.  Loading the same rows again gives the same result.  An empty table gives no
    rows and changes nothing.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "exact-copies")
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row"))
    digests.write.parquet(f"{folder}/digests")
    digests = spark.read.schema(digests.schema).parquet(f"{folder}/digests")

    # Saved, so that copies are counted before they are dealt out by digest for the joins.
    groups = digests.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count(F.lit(1)).alias("group_size"))
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.schema(groups.schema).parquet(f"{folder}/groups")
    new = groups.join(index.rows(), "digest", "left_anti")
    index.append(new.select("digest", F.col("last.doc_id").alias("holder")))

    # A text with more copies than an even share of the rows is dealt to several tasks.
    share = digests.count() // int(spark.conf.get("spark.sql.shuffle.partitions")) + 1
    found = salted_join(digests, groups.join(index.rows(), "digest"), "digest", "row", rows_per_task=share)
    kept = F.col("doc_id").eqNullSafe(F.col("holder")) & (F.col("row") == F.col("last.row"))
    return found.select("doc_id", "digest", F.col("holder").alias("keep_id"), "group_size", kept.alias("kept"))


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay (see ``group_copies``), all columns unchanged."""
    key = unused(docs, "text_key")
    kept = group_copies(docs, index).filter("kept").select(F.struct("doc_id", "digest").alias(key))
    named = docs.withColumn(key, F.struct(F.col("doc_id"), text_digest(F.col("text")).alias("digest")))
    return named.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)
