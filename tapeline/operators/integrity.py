"""Data-quality checks: column limits and references between stored tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_violations(df: DataFrame, keys: list[str], not_null: dict[str, Column],
                      max_len: dict[str, tuple[Column, int]]) -> DataFrame:
    """One row per (row, column) that breaks a NOT NULL or length limit.

    ``not_null`` maps a target column name to its value; ``max_len`` maps a
    target name to its value and limit in code points.  Returns ``keys``
    plus ``column`` and ``reason`` ('null' or 'too_long').
    """
    checks = [F.when(v.isNull(), F.struct(F.lit(name).alias("column"), F.lit("null").alias("reason")))
              for name, v in not_null.items()]
    checks += [F.when(F.char_length(v) > limit,
                      F.struct(F.lit(name).alias("column"), F.lit("too_long").alias("reason")))
               for name, (v, limit) in max_len.items()]
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select(*keys, F.explode(found).alias("v"))
            .select(*keys, "v.column", "v.reason"))


def apply_limits(df: DataFrame, not_null: list[str], max_len: dict[str, int],
                 mode: str = "strict") -> tuple[DataFrame, DataFrame]:
    """Enforce column limits on rows about to be written.

    ``strict`` rejects a row with any violation (returned with a reason);
    ``ignore`` cuts over-long values to their limit and rejects only rows
    with a NULL in a NOT NULL column.
    """
    if mode not in ("strict", "ignore"):
        raise ValueError(mode)
    reason = None
    for c in not_null:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"{c}:null")) if reason is None else reason.when(cond, F.lit(f"{c}:null"))
    if mode == "strict":
        for c, limit in max_len.items():
            cond = F.char_length(c) > limit
            reason = (F.when(cond, F.lit(f"{c}:too_long")) if reason is None
                      else reason.when(cond, F.lit(f"{c}:too_long")))
    else:
        for c, limit in max_len.items():
            df = df.withColumn(c, F.substring(c, 1, limit))
    if reason is None:
        return df, df.limit(0).withColumn("reason", F.lit(None).cast("string"))
    checked = df.withColumn("reason", reason)
    return (checked.filter(F.col("reason").isNull()).drop("reason"),
            checked.filter(F.col("reason").isNotNull()))


@dataclass(frozen=True)
class Reference:
    """A child column that must match a parent key."""
    name: str
    child: str
    child_key: Column
    parent: str
    parent_key: str
    missing_text: Column


def decimal_id(text: Column) -> Column:
    """The id written as plain decimal text, else NULL (no padding, no sign tricks)."""
    as_id = text.try_cast("bigint")
    return F.when(as_id.cast("string") == text, as_id)


def stored_references() -> list[Reference]:
    """The seven references between the stored tables."""
    return [
        Reference("post_author", "post", F.col("author_id"), "author", "author_id",
                  F.col("author_id").cast("string")),
        Reference("media_post", "post_media", F.col("status_id"), "post", "status_id",
                  F.col("status_id").cast("string")),
        Reference("favorite_user", "user_favorite", F.col("user_guid"), "user_profile", "guid",
                  F.col("user_guid")),
        Reference("favorite_author", "user_favorite", F.col("author_id"), "author", "author_id",
                  F.col("author_id").cast("string")),
        Reference("notification_user", "user_notification", F.col("user_guid"), "user_profile",
                  "guid", F.col("user_guid")),
        Reference("tag_post", "post_tag", decimal_id(F.col("status_id")), "post", "status_id",
                  F.col("status_id")),
        Reference("tag_tag", "post_tag", F.col("tag_id"), "tag", "tag_id",
                  F.col("tag_id").cast("string")),
    ]


def _checked(ref: Reference, tables: dict[str, DataFrame]) -> DataFrame:
    child = tables[ref.child].select(ref.child_key.alias("_k"), ref.missing_text.alias("missing"))
    parent = tables[ref.parent].select(F.col(ref.parent_key).alias("_k")).distinct()
    found = parent.withColumn("_found", F.lit(True))
    return (child.join(found, "_k", "left")
            .select(F.lit(ref.name).alias("relation"), "missing",
                    F.col("_found").isNull().alias("orphan")))


def orphans(tables: dict[str, DataFrame], refs: list[Reference] | None = None) -> DataFrame:
    """One row per child row whose parent is missing: ``(relation, missing)``."""
    parts = [_checked(r, tables).filter("orphan").select("relation", "missing")
             for r in (refs or stored_references())]
    return reduce(DataFrame.unionByName, parts)


def integrity_report(tables: dict[str, DataFrame], refs: list[Reference] | None = None) -> DataFrame:
    """Child rows and orphans per reference, every reference listed."""
    parts = [_checked(r, tables).groupBy("relation").agg(
        F.count(F.lit(1)).alias("child_rows"),
        F.count(F.when(F.col("orphan"), 1)).alias("orphans"))
        for r in (refs or stored_references())]
    names = [(r.name,) for r in (refs or stored_references())]
    spark = next(iter(tables.values())).sparkSession
    all_refs = spark.createDataFrame(names, "relation string")
    return (all_refs.join(reduce(DataFrame.unionByName, parts), "relation", "left")
            .select("relation", F.coalesce("child_rows", F.lit(0)).alias("child_rows"),
                    F.coalesce("orphans", F.lit(0)).alias("orphans")))
