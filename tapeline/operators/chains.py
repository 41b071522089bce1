"""Where chains of links end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.session import shared_dir


def chain_ends(links: DataFrame) -> DataFrame:
    """``node, last``: the last node that following ``next`` from each ``node`` leads to.

    ``links`` has at most one ``next`` per ``node`` and no circles.  Every step doubles the way covered.
    """
    shared_dir(links.sparkSession)
    ends = links.select("node", F.col("next").alias("last")).checkpoint()
    while True:
        further = ends.select(F.col("node").alias("last"), F.col("last").alias("next"))
        moved = ends.join(further, "last", "left").checkpoint()
        ends = moved.select("node", F.coalesce("next", "last").alias("last"))
        if moved.filter("next is not null").isEmpty():
            return ends
