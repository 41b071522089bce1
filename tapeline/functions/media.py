"""Media of a post: usable items, the chosen video rendition, display links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tapeline.schemas import MEDIA, VARIANT

LIVE_BROADCAST_HOST = "pscp.tv"
VIDEO_MP4 = "video/mp4"


def _items(media: Column) -> Column:
    return F.coalesce(media, F.array().cast(ArrayType(MEDIA)))


def usable_items(media: Column) -> Column:
    """Items that are not live broadcasts."""
    return F.filter(_items(media), lambda m: ~F.coalesce(
        m["media_url_https"].contains(LIVE_BROADCAST_HOST), F.lit(False)))


def pick_video_variant(video_info: Column) -> Column:
    """URL of the second-highest-bitrate MP4, of the only one, or NULL.

    Equal bitrates keep their order in the array.
    """
    variants = F.coalesce(video_info["variants"], F.array().cast(ArrayType(VARIANT)))
    mp4 = F.filter(variants, lambda v: v["content_type"] == VIDEO_MP4)
    ranked = F.array_sort(F.transform(mp4, lambda v, i: F.struct(
        (-v["bitrate"]).alias("k"), i.alias("i"), v["url"].alias("url"))))
    return (F.when(F.size(ranked) >= 2, F.get(ranked, 1)["url"])
            .when(F.size(ranked) == 1, F.get(ranked, 0)["url"]))


def native_media(media: Column) -> tuple[Column, Column]:
    """``(media_urls, rejected)`` of a post's own media.

    No usable item gives ``[]``.  If a usable item is a video the list holds
    one URL, chosen from the FIRST item's variants (NULL when it has no MP4);
    otherwise it holds the usable photos in order.  When that first item has
    no video info the post cannot be read: ``rejected`` and a NULL list.
    """
    usable = usable_items(media)
    has_video = F.exists(usable, lambda m: m["video_info"].isNotNull())
    first_info = F.get(_items(media), 0)["video_info"]
    rejected = has_video & first_info.isNull()
    urls = (F.when(rejected, F.lit(None).cast("array<string>"))
            .when(F.size(usable) == 0, F.array().cast("array<string>"))
            .when(has_video, F.array(pick_video_variant(first_info)))
            .otherwise(F.transform(usable, lambda m: m["media_url_https"])))
    return urls, rejected


def rewrite_media_links(text: Column, media: Column) -> Column:
    """Replace each item's short link with its display link, if any item is usable.

    Every item's link is replaced, skipped live broadcasts included.
    """
    rewritten = F.aggregate(_items(media), text, lambda t, m: F.when(
        m["url"].isNull() | m["display_url"].isNull(), t
    ).otherwise(F.replace(t, m["url"], m["display_url"])))
    return F.when(F.size(usable_items(media)) > 0, rewritten).otherwise(text)
