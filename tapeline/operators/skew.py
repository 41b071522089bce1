"""Joins where one key may hold a large share of the rows.

``salted_join`` finds the keys of the large side that hold more rows than one
task should take, spreads their rows over as many salt values as they fill
tasks, and repeats the small side's rows of that key once per salt.  Other
keys join as usual with salt 0.

``spread_nulls`` keeps rows without a key from meeting in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ROWS_PER_TASK = 100_000
# Bounds the list of hot keys, which is broadcast.
MAX_HOT_KEYS = 100_000


def hot_keys(big: DataFrame, key: str | list[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``(key..., _salts)`` for keys with more than ``rows_per_task`` rows.

    Beyond ``MAX_HOT_KEYS * rows_per_task`` rows in all, tasks take more rows
    instead of the list growing further.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    per_task = max(rows_per_task, big.count() // MAX_HOT_KEYS)
    return (counts.filter(F.col("_n") > per_task)
            .select(*keys, F.ceil(F.col("_n") / F.lit(per_task)).cast("int").alias("_salts")))


def spread_nulls(key: Column, *row: str) -> Column:
    """A text join key in which null is replaced by one of many values that match nothing."""
    return F.coalesce(key, F.concat(F.lit("\0"), F.hash(*row).cast("string")))


def salted_join(big: DataFrame, small: DataFrame, key: str | list[str], spread: str,
                rows_per_task: int = ROWS_PER_TASK, how: str = "inner", hot: DataFrame | None = None) -> DataFrame:
    """Inner or left join of ``big`` and ``small`` on ``key`` (one or more columns) with hot keys split.

    ``spread`` is a column of ``big`` whose hash picks the salt (a column
    with many values per key, such as a user id).
    ``hot`` is what ``hot_keys`` found for some of the key columns, for joins that share it.
    """
    keys = [key] if isinstance(key, str) else list(key)
    hot = F.broadcast(hot_keys(big, keys, rows_per_task) if hot is None else hot)
    hot_on = [c for c in hot.columns if c != "_salts"]
    big_s = (big.join(hot, hot_on, "left")
             .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                         .otherwise(F.pmod(F.hash(F.col(spread)), F.col("_salts"))))
             .drop("_salts"))
    small_s = (small.join(hot, hot_on, "left")
               .withColumn("_salt", F.explode(
                   F.when(F.col("_salts").isNull(), F.array(F.lit(0)))
                   .otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))))
               .drop("_salts"))
    return big_s.join(small_s, keys + ["_salt"], how).drop("_salt")
