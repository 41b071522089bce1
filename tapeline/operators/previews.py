"""Link previews: parse fetched pages once, then join them to the posts' links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.html_meta import page_preview
from tapeline.functions.shipping import ship_by_value
from tapeline.operators.skew import spread_nulls

_PREVIEW_SCHEMA = "url string, fetched_at timestamp, preview_url string, preview_kind string"


def _previews(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [page_preview(h) for h in batch["html"]]
        yield pd.DataFrame({
            "url": batch["url"],
            "fetched_at": batch["fetched_at"],
            "preview_url": [f[0] if f else None for f in found],
            "preview_kind": [f[1] if f else None for f in found],
        })


def extract_page_previews(pages: DataFrame) -> DataFrame:
    """``(url, preview_url, preview_kind)``, one row per distinct url.

    The latest fetch of a url counts; only a 200 with a body can have a
    preview.  Pages are parsed where they are read (no shuffle of HTML); only
    the small parsed result is grouped by url.
    """
    ship_by_value("tapeline.functions.html_meta", __name__)
    parsed = (pages.filter((F.col("status_code") == 200) & F.col("html").isNotNull())
              .select("url", "fetched_at", "html")
              .mapInPandas(_previews, _PREVIEW_SCHEMA)
              .dropDuplicates(["url", "fetched_at"]))
    latest = pages.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    return (latest.join(parsed, ["url", "fetched_at"], "left")
            .select("url", "preview_url", "preview_kind"))


def link_can_preview(link: F.Column) -> F.Column:
    """Video links (``.mp4`` or ``.mov`` anywhere) are never fetched."""
    return link.isNotNull() & ~link.contains(".mp4") & ~link.contains(".mov")


def join_link_previews(links: DataFrame, previews: DataFrame) -> DataFrame:
    """Add ``preview_1`` and ``preview_2``: the preview of ``link_1`` and ``link_2``."""
    p = previews.filter(F.col("preview_url").isNotNull()).select("url", "preview_url")
    p1 = p.select(F.col("url").alias("_u1"), F.col("preview_url").alias("preview_1"))
    p2 = p.select(F.col("url").alias("_u2"), F.col("preview_url").alias("preview_2"))
    row = ("batch_id", "pos")  # most posts lack a link or two; don't gather them in one task
    out = (links.withColumn("_k1", spread_nulls(F.when(link_can_preview(F.col("link_1")), F.col("link_1")), *row))
           .withColumn("_k2", spread_nulls(F.when(link_can_preview(F.col("link_2")), F.col("link_2")), *row))
           .join(p1, F.col("_k1") == F.col("_u1"), "left")
           .join(p2, F.col("_k2") == F.col("_u2"), "left"))
    return out.drop("_k1", "_k2", "_u1", "_u2")
