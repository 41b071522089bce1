"""Tables that batches add to, kept as Parquet with one partition per batch.

A batch reads what earlier ones wrote and writes its own partition of each table.  If it runs
again after a failure, it reads the same rows and replaces its partitions, so nothing is lost or
applied twice.  When there are many batches, ``fold`` writes the tables as they stand to a new
folder, from which new batches can start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.sources.outputs import save_outputs

NO_BATCH = -1


class BatchedTables:
    """``schemas`` gives each table's columns, ``keys`` the key columns of those in which a
    later batch's row replaces earlier ones; rows of the others are only added."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str], keys: dict[str, list[str]] | None = None):
        self.spark, self.root, self.schemas, self.keys = spark, root.rstrip("/"), schemas, keys or {}
        for name, schema in schemas.items():  # so that tables can be read before the first batch
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.root}/{name}/batch={NO_BATCH}")

    def save(self, batch: int, **tables: DataFrame) -> None:
        """Write the rows that ``batch`` adds to each table."""
        for name, rows in tables.items():
            (rows.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{self.root}/{name}"))

    def rows(self, name: str, before: int | None = None) -> DataFrame:
        """What batches added to a table, or those ``before`` one, with their ``batch``."""
        rows = self.spark.read.schema(f"{self.schemas[name]}, batch bigint").parquet(f"{self.root}/{name}")
        return rows if before is None else rows.filter(F.col("batch") < before)

    def next_batch(self, name: str) -> int:
        """The number after the last batch that added to a table."""
        return self.rows(name).agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]

    def table(self, name: str, base: DataFrame, before: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """``base`` with what all batches added, or those ``before`` one.

        ``only`` (a DataFrame of key columns) limits it to the keys that a batch touches, so
        a small batch does not aggregate whole tables.
        """
        rows = base.withColumn("batch", F.lit(NO_BATCH).cast("long")).unionByName(self.rows(name, before))
        if only is not None:
            rows = rows.join(only.distinct(), only.columns, "left_semi")
        if keys := self.keys.get(name):
            others = [c for c in base.columns if c not in keys]
            rows = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("_row")).select(*keys, "_row.*")
        return rows.select(base.columns)

    def fold(self, base: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
        """Write the tables in ``base`` with all batches' rows to the new folder ``out``."""
        return save_outputs(self.spark, "folded", out, **{name: self.table(name, rows) for name, rows in base.items()})
