"""What differs between two snapshots of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digest(columns: list[str]) -> Column:
    """A checksum of a row that tells nulls from empty text."""
    return F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def table_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``change`` and ``changed_columns`` of every row that is only in the ``new`` snapshot ('added'),
    only in the ``old`` one ('removed'), or in both with other values ('changed').

    Both have the same columns; the ``keys`` are unique and not null.  Two nulls are equal.

    The snapshots are compared by a checksum per row.  Whole rows are only fetched where those
    differ, so an audit of a large table with few changes moves little of it.
    """
    columns = sorted(c for c in old.columns if c not in keys)
    marks = [df.select(*keys, _digest(columns).alias(name)) for df, name in ((old, "was"), (new, "is"))]
    differ = marks[0].join(marks[1], keys, "full").filter(~F.col("was").eqNullSafe(F.col("is")))
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").otherwise("changed")
    differ = differ.select(*keys, change.alias("change"))
    row = lambda df, name: df.select(*keys, F.struct(*columns).alias(name))
    both = (differ.filter("change = 'changed'").select(*keys)
            .join(row(old, "was"), keys).join(row(new, "is"), keys))
    names = F.array_compact(F.array(*[F.when(~F.col("was")[c].eqNullSafe(F.col("is")[c]), F.lit(c)) for c in columns]))
    return differ.join(both.select(*keys, names.alias("names")), keys, "left").select(
        *keys, "change", F.coalesce("names", F.array().cast("array<string>")).alias("changed_columns"))
