"""Writes what a job produces beside its answer: next tables, rejects, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.session import scratch_folder


def save_outputs(spark: SparkSession, job: str, out: str | None, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each table to ``<out>/<name>`` as Parquet and return them as read back.

    ``out`` is a new folder; without one, a new folder of the job's name under the
    shared folder is used.  Existing outputs are never replaced.
    """
    folder = out or scratch_folder(spark, job)
    saved = {}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        saved[name] = spark.read.schema(df.schema).parquet(f"{folder}/{name}")
    return saved
