"""Jobs over the landed polls: scanning, cleaning steps, rules and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.media import pick_video_variant as video_variant
from tapeline.operators import links as link_ops
from tapeline.operators import posts as post_ops
from tapeline.operators import previews as preview_ops
from tapeline.sources.tables import read_table, scan_timeline as scan_polls, scan_timeline_rows, table_path

KEYS = ("batch_id", "pos", "status_id")


def cleaned_polls(spark: SparkSession, root: str, include_reposts: bool = True) -> DataFrame:
    raw = scan_polls(spark, table_path(root, "raw_status"), include_reposts=include_reposts)
    return post_ops.clean_polls(raw)


def scan_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Landed poll rows without reposts, repeats kept."""
    return scan_timeline_rows(scan_polls(spark, table_path(root, "raw_status")))


SCAN_TIMELINE_SQL = """
SELECT batch_id, pos, id, "user".id AS author_id FROM raw_status WHERE retweeted_status IS NULL
"""


def project_status(spark: SparkSession, root: str) -> DataFrame:
    """Ids, raw text (a repost's original), raw quote text and first link of every row."""
    c = cleaned_polls(spark, root)
    return c.select(*KEYS, "author_id", "quote_author_id", F.col("raw_text").alias("text"),
                    F.col("raw_quote").alias("quote_text"), "url")


PROJECT_STATUS_SQL = """
SELECT batch_id, pos, id AS status_id, "user".id AS author_id,
       quoted_status."user".id AS quote_author_id,
       CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.full_text ELSE full_text END
         AS text,
       quoted_status.full_text AS quote_text,
       CASE WHEN len(urls) > 0 THEN urls[1].expanded_url END AS url
FROM raw_status
"""


def parse_post_times(spark: SparkSession, root: str) -> DataFrame:
    """Post times as UTC instants, text and epoch seconds; malformed ones rejected."""
    c = cleaned_polls(spark, root)
    return c.select(*KEYS, F.col("created_ts").alias("created_at"), "created_text", "unixtime",
                    F.col("time_rejected").alias("rejected"))


def unescape_post_text(spark: SparkSession, root: str) -> DataFrame:
    """Text and quote text with HTML character references decoded once."""
    c = cleaned_polls(spark, root)
    return c.select(*KEYS, F.col("text_unescaped").alias("text"),
                    F.col("quote_unescaped").alias("quote_text"))


def expand_post_links(spark: SparkSession, root: str) -> DataFrame:
    """Text with short links replaced by their decoded expansions."""
    c = cleaned_polls(spark, root)
    return c.select(*KEYS, F.col("text_expanded").alias("text"),
                    F.col("quote_expanded").alias("quote_text"))


def pick_external_link(spark: SparkSession, root: str) -> DataFrame:
    """The links of each row that may give a preview: post's and quote's."""
    return cleaned_polls(spark, root).select(*KEYS, "link_1", "link_2")


def extract_native_media(spark: SparkSession, root: str) -> DataFrame:
    """Each row's own photo URLs, or its one video URL."""
    c = cleaned_polls(spark, root)
    return c.select(*KEYS, F.col("own_media").alias("media_urls"),
                    F.col("own_rejected").alias("rejected"))


def pick_video_variant(spark: SparkSession, root: str) -> DataFrame:
    """The chosen MP4 of rows whose first media item is a video."""
    raw = read_table(spark, root, "raw_status")
    first = F.get(F.col("media"), 0)["video_info"]
    return (raw.filter(first.isNotNull())
            .select("batch_id", "pos", F.col("id").alias("status_id"),
                    video_variant(first).alias("video_url")))


PICK_VIDEO_VARIANT_SQL = """
WITH v AS (
  SELECT batch_id, pos, id, media[1].video_info.variants AS vs FROM raw_status
  WHERE len(media) > 0 AND media[1].video_info IS NOT NULL
), m AS (
  SELECT batch_id, pos, id,
         list_sort(list_transform(
           list_filter(list_transform(coalesce(vs, []), lambda x, i: {'k': -x.bitrate, 'i': i, 'url': x.url,
                                                       'ct': x.content_type}),
                       lambda x: x.ct = 'video/mp4'),
           lambda x: {'k': x.k, 'i': x.i, 'url': x.url})) AS r
  FROM v
)
SELECT batch_id, pos, id AS status_id,
       CASE WHEN len(r) >= 2 THEN r[2].url WHEN len(r) = 1 THEN r[1].url END AS video_url
FROM m
"""


def rewrite_media_links(spark: SparkSession, root: str) -> DataFrame:
    """Text with media short links replaced by their display form."""
    c = cleaned_polls(spark, root)
    return c.select(*KEYS, F.col("text_clean").alias("text"),
                    F.col("quote_clean").alias("quote_text"))


def filter_global_noise(spark: SparkSession, root: str) -> DataFrame:
    """Non-repost rows with the account-independent noise rule that drops them."""
    c = cleaned_polls(spark, root, include_reposts=False)
    rule = F.col("drop_rule")
    return c.select(*KEYS, F.when(rule.isin(1, 2), rule).alias("drop_rule"))


def author_rule_flags(cleaned: DataFrame) -> DataFrame:
    return (cleaned.filter(F.col("retweeted_status").isNull() & ~F.col("own_rejected"))
            .select(*KEYS, "handle", "drop_rule"))


def filter_author_rules(spark: SparkSession, root: str) -> DataFrame:
    """Non-repost rows with the first content rule that drops them."""
    flags = author_rule_flags(cleaned_polls(spark, root, include_reposts=False))
    return flags.select(*KEYS, "drop_rule")


def rule_drop_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts each rule drops, per account handle."""
    flags = author_rule_flags(cleaned_polls(spark, root, include_reposts=False))
    return (flags.filter(F.col("drop_rule").isNotNull())
            .groupBy("handle", "drop_rule")
            .agg(F.countDistinct("status_id").alias("posts")))


def ingest_batch_report(spark: SparkSession, root: str) -> DataFrame:
    """Per poll: rows, reposts, distinct posts, unreadable times and rule drops."""
    c = cleaned_polls(spark, root)
    original = F.col("retweeted_status").isNull()
    dropped = original & ~F.col("own_rejected") & F.col("drop_rule").isNotNull()
    return (c.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~original, 1)).alias("reposts"),
        F.countDistinct(F.when(original, F.col("status_id"))).alias("distinct_posts"),
        F.count(F.when(original & F.col("time_rejected"), 1)).alias("bad_times"),
        F.count(F.when(dropped, 1)).alias("dropped")))


def page_previews(spark: SparkSession, root: str) -> DataFrame:
    return preview_ops.extract_page_previews(read_table(spark, root, "fetched_page"))


def extract_page_previews(spark: SparkSession, root: str) -> DataFrame:
    """Each fetched page's preview image or player URL."""
    return page_previews(spark, root)


def join_link_previews(spark: SparkSession, root: str) -> DataFrame:
    """The previews of each row's chosen links."""
    c = cleaned_polls(spark, root).select(*KEYS, "link_1", "link_2")
    joined = preview_ops.join_link_previews(c, page_previews(spark, root))
    return joined.select(*KEYS, "link_1", "preview_1", "link_2", "preview_2")


def resolve_media(spark: SparkSession, root: str) -> DataFrame:
    """Each readable row's media list from its four sources in priority order."""
    c = cleaned_polls(spark, root).filter(~F.col("own_rejected"))
    joined = preview_ops.join_link_previews(c, page_previews(spark, root))
    return post_ops.resolve_media(joined).select(*KEYS, "media_urls")


def normalized(spark: SparkSession, root: str) -> DataFrame:
    return post_ops.normalize_statuses(cleaned_polls(spark, root, include_reposts=False),
                                       page_previews(spark, root))


def normalize_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, filtered, media-resolved parsed posts, one per kept poll row."""
    return normalized(spark, root)


def media_source_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per account and media source, how many distinct kept posts got their media there.

    Sources in priority order: own media, the post's link preview, the quoted
    post's media, the quote's link preview, none.  Shows how much the page
    previews add and which accounts rely on them.
    """
    c = cleaned_polls(spark, root, include_reposts=False)
    resolved = post_ops.resolve_media(preview_ops.join_link_previews(post_ops.readable_polls(c), page_previews(spark, root)))
    return (resolved.groupBy("handle", "media_source")
            .agg(F.countDistinct("status_id").alias("posts")))


def daily_top_links(spark: SparkSession, root: str) -> DataFrame:
    """Each day's ten pages that most accounts linked to, with preview image and users reached."""
    return link_ops.daily_top_links(cleaned_polls(spark, root, include_reposts=False), page_previews(spark, root),
                                    read_table(spark, root, "user_favorite"))
