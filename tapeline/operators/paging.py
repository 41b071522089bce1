"""Paging backward through a whole feed, the way a client does.

Page 1 is the newest ``limit`` rows; each next page takes the newest
``limit`` rows strictly older than the last row of the page before.  Rows
sharing that last row's time but not on the page are skipped for good.

With rows numbered ``0..n-1`` in page order, a page starting at ``s`` ends
at ``s + limit`` and the next page starts at the end of the tie group (equal
``created_at``) holding row ``s + limit - 1``.  The page starts form a chain
``0 -> f(0) -> f(f(0)) ...``; ``page_through`` follows it by pointer doubling
(``O(log pages)`` joins) instead of one job per page.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.operators.feed import PAGE_SIZE, page_order
from tapeline.session import shared_dir


def number_rows(rows: DataFrame, order: tuple, partitions: int | None = None) -> DataFrame:
    """Add ``pos``, the 0-based place of each row in ``order``, without a one-partition window.

    Rows are range-partitioned and sorted within partitions; each row's place
    is its partition's offset (from per-partition counts, one row per
    partition) plus its place inside the partition.  The numbered rows are
    checkpointed so the range boundaries, sampled once, stay fixed.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (rows.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint())
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    per_part = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a bounded table, numbered in one place.
    offsets = per_part.withColumn(
        "_off", F.sum("_cnt").over(Window.orderBy("_pid")
                                   .rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    return (placed.join(F.broadcast(offsets), "_pid")
            .withColumn("pos", F.col("_off") + local)
            .drop("_pid", "_mono", "_off"))


def page_through(rows: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Pages of ``rows`` (``status_id, author_id, created_at``) as a client reads them.

    Returns ``(page, rank, status_id, created_at, author_id)``.
    """
    numbered = number_rows(rows.select("status_id", "author_id", "created_at"), page_order())
    n = numbered.count()
    if n == 0:
        return numbered.select(F.lit(0).alias("page"), F.lit(0).alias("rank"),
                               "status_id", "created_at", "author_id").limit(0)
    group_end = numbered.groupBy("created_at").agg((F.max("pos") + 1).alias("gend"))
    ends = numbered.join(group_end, "created_at").select("pos", "gend")

    # Possible page starts: row 0 and every tie-group end before n.
    starts = (group_end.select(F.col("gend").alias("s")).filter(F.col("s") < n)
              .unionByName(numbered.sparkSession.range(1).select(F.lit(0).cast("long").alias("s")))
              .distinct())
    last_of_page = F.col("s") + F.lit(limit - 1)
    step = (starts.join(ends, last_of_page == F.col("pos"), "left")
            .select("s", F.when(last_of_page >= n - 1, F.lit(n))
                    .otherwise(F.col("gend")).cast("long").alias("nxt"))
            .checkpoint())

    levels = max(1, math.ceil(math.log2(math.ceil(n / limit) + 1)))
    jumps = [step]
    for _ in range(1, levels):
        prev = jumps[-1]
        hop = (prev.alias("a").join(prev.alias("b"), F.col("a.nxt") == F.col("b.s"), "left")
               .select(F.col("a.s").alias("s"),
                       F.coalesce(F.col("b.nxt"), F.col("a.nxt")).alias("nxt"))
               .checkpoint())
        jumps.append(hop)

    reached = numbered.sparkSession.range(1).select(F.lit(0).cast("long").alias("s"),
                                                    F.lit(0).cast("long").alias("k"))
    for j in range(levels - 1, -1, -1):
        moved = (reached.join(jumps[j], "s")
                 .filter(F.col("nxt") < n)
                 .select(F.col("nxt").alias("s"), (F.col("k") + F.lit(2 ** j)).alias("k")))
        reached = reached.unionByName(moved).checkpoint()

    first_block = F.floor(F.col("s") / limit).cast("long")
    blocks = reached.withColumn("blk", F.explode(F.array(first_block, first_block + 1)))
    rows_b = numbered.withColumn("blk", F.floor(F.col("pos") / limit).cast("long"))
    paged = (rows_b.join(blocks, "blk")
             .filter((F.col("pos") >= F.col("s")) & (F.col("pos") < F.col("s") + limit)))
    return paged.select((F.col("k") + 1).cast("int").alias("page"),
                        (F.col("pos") - F.col("s") + 1).cast("int").alias("rank"),
                        "status_id", "created_at", "author_id")
