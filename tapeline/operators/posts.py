"""Cleaning polled posts: ids, times, text, links, own media and content rules.

``clean_polls`` adds every derived column to the raw poll rows in one
projection (no shuffle), in the order the cleaning depends on: text is
entity-decoded, then short links are expanded, then media links rewritten;
the content rules see that final text and the post's own media only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tapeline.functions.media import native_media, rewrite_media_links
from tapeline.functions.text import html_unescape, percent_decode
from tapeline.functions.times import parse_post_time
from tapeline.operators.previews import join_link_previews
from tapeline.schemas import LINK


@dataclass(frozen=True)
class ContentRules:
    """Drop rules, checked in order; the first that matches drops the post.

    Matches are case-sensitive substrings; handles compare exactly.
    """
    noise_word: str = "LISTEN"
    greeting_word: str = "weekend"
    greeting_moods: tuple[str, ...] = ("nice", "great")
    # Accounts with their own rules, by rule number 3 to 9.
    headline_account: str = "CNBC"
    breaking_account: str = "CNBCnow"
    media_only_accounts: tuple[str, ...] = ("markets", "crypto")
    squawk_account: str = "LiveSquawk"
    audio_account: str = "SquawkCNBC"
    options_account: str = "OptionsAction"
    # Words that keep a headline account's post, and the breaking marker.
    headline_words: tuple[str, ...] = ("premarket", "S&P")
    breaking_word: str = "BREAKING"
    percent_pattern: str = r"[0-9]+\.[0-9]+%"
    cashtag_pattern: str = r"\$[A-Z]+"


DEFAULT_RULES = ContentRules()

# Decoded links that cannot give a preview: on this host, or files by extension.
NO_PREVIEW_HOST = "twitter.com"
NO_PREVIEW_SUFFIXES = (".pdf", ".jpg", ".mp4")


def _links(urls: Column) -> Column:
    return F.coalesce(urls, F.array().cast(ArrayType(LINK)))


def expand_links(text: Column, urls: Column) -> Column:
    """Replace each short link, in array order, with its decoded expansion."""
    return F.aggregate(_links(urls), text, lambda t, u: F.when(
        u["url"].isNull() | u["expanded_url"].isNull(), t
    ).otherwise(F.replace(t, u["url"], percent_decode(u["expanded_url"]))))


def can_preview(link: Column) -> Column:
    bad = link.contains(NO_PREVIEW_HOST)
    for suffix in NO_PREVIEW_SUFFIXES:
        bad = bad | link.endswith(suffix)
    return link.isNotNull() & ~bad


def last_preview_link(urls: Column) -> Column:
    """The last decoded link of the array that may have a preview, or NULL."""
    decoded = F.transform(_links(urls), lambda u: percent_decode(u["expanded_url"]))
    return F.try_element_at(F.filter(decoded, can_preview), F.lit(-1))


def drop_rule(text: Column, handle: Column, first_link: Column, media_urls: Column,
              rules: ContentRules = DEFAULT_RULES) -> Column:
    """Number of the first content rule that drops the post, else NULL."""
    has_link = first_link.isNotNull() & (first_link != "")
    markets, crypto = rules.media_only_accounts

    def first_match(post: Column) -> Column:
        text, has_media = post["text"], post["has_media"]
        has = text.contains
        cashtag = text.rlike(rules.cashtag_pattern)
        moods = F.lit(False)
        for mood in rules.greeting_moods:
            moods = moods | has(mood)
        headline_kept = text.rlike(rules.percent_pattern)
        for word in rules.headline_words:
            headline_kept = headline_kept | has(word)
        return (F.when(has(rules.noise_word), 1)
                .when(has(rules.greeting_word) & moods, 2)
                .when((handle == rules.headline_account) & ~headline_kept, 3)
                .when((handle == rules.breaking_account) & ~has(rules.breaking_word)
                      & ~(has_link & has_media), 4)
                .when((handle == markets) & ~has_media, 5)
                .when((handle == crypto) & ~has_media, 6)
                .when((handle == rules.squawk_account) & ~cashtag & ~has_media, 7)
                .when((handle == rules.audio_account) & has(rules.noise_word), 8)
                .when((handle == rules.options_account) & ~cashtag, 9))

    # The text and media stand here once, however many words are looked for: a filter on the
    # rule repeats what they are made from as often as they are named.
    post = F.struct(text.alias("text"), F.coalesce(F.size(media_urls) > 0, F.lit(False)).alias("has_media"))
    return F.get(F.transform(F.array(post), first_match), F.lit(0))


def clean_polls(raw: DataFrame, rules: ContentRules = DEFAULT_RULES) -> DataFrame:
    """Raw poll rows with every cleaning column added.

    Added: ``status_id, author_id, handle, quote_author_id, url`` (first link,
    undecoded), ``created_ts, created_text, unixtime, time_rejected``,
    ``raw_text, raw_quote`` (a repost's original text), ``text_unescaped,
    quote_unescaped``, ``text_expanded, quote_expanded`` (the quote twice),
    ``text_clean, quote_clean`` (media links rewritten), ``link_1, link_2``,
    ``own_media, own_rejected, quote_media, quote_rejected, drop_rule``.
    """
    quote = F.col("quoted_status")
    df = raw.select(
        "*",
        F.col("id").alias("status_id"),
        F.col("user.id").alias("author_id"),
        F.col("user.screen_name").alias("handle"),
        quote["user"]["id"].alias("quote_author_id"),
        F.get(_links(F.col("urls")), 0)["expanded_url"].alias("url"),
        parse_post_time(F.col("created_at")).alias("created_ts"),
        F.when(F.col("retweeted_status").isNotNull(), F.col("retweeted_status.full_text"))
        .otherwise(F.col("full_text")).alias("raw_text"),
        quote["full_text"].alias("raw_quote"),
    )
    df = df.select(
        "*",
        F.date_format("created_ts", "yyyy-MM-dd HH:mm:ss").alias("created_text"),
        F.unix_seconds("created_ts").alias("unixtime"),
        F.col("created_ts").isNull().alias("time_rejected"),
        html_unescape(F.col("raw_text")).alias("text_unescaped"),
        html_unescape(F.col("raw_quote")).alias("quote_unescaped"),
    )
    own_media, own_rejected = native_media(F.col("media"))
    quote_media, quote_rejected = native_media(quote["media"])
    df = df.select(
        "*",
        expand_links(F.col("text_unescaped"), F.col("urls")).alias("text_expanded"),
        expand_links(expand_links(F.col("quote_unescaped"), quote["urls"]), quote["urls"])
        .alias("quote_expanded"),
        F.coalesce(last_preview_link(F.col("urls")), last_preview_link(quote["urls"]))
        .alias("link_1"),
        own_media.alias("own_media"),
        own_rejected.alias("own_rejected"),
        F.when(quote.isNotNull(), quote_media).alias("quote_media"),
        F.coalesce(quote_rejected, F.lit(False)).alias("quote_rejected"),
    )
    df = df.select(
        "*",
        rewrite_media_links(F.col("text_expanded"), F.col("media")).alias("text_clean"),
        rewrite_media_links(F.col("quote_expanded"), quote["media"]).alias("quote_clean"),
        F.when(quote.isNotNull(),
               F.coalesce(last_preview_link(quote["urls"]), F.col("link_1"))).alias("link_2"),
    )
    return df.withColumn("drop_rule", drop_rule(F.col("text_clean"), F.col("handle"),
                                                F.col("url"), F.col("own_media"), rules))


def resolve_media(cleaned: DataFrame) -> DataFrame:
    """Add ``media_urls``: the first non-empty of own media, the preview of
    ``link_1``, the quoted post's media and the preview of ``link_2``; else [].

    Expects ``preview_1`` and ``preview_2`` (see ``join_link_previews``).  A
    list holding one NULL, and a blank preview, count as non-empty.
    """
    def nonempty(c: Column) -> Column:
        return F.coalesce(F.size(c) > 0, F.lit(False))

    quote_media = F.when(~F.col("quote_rejected"), F.col("quote_media"))
    own = nonempty(F.col("own_media"))
    link = F.col("preview_1").isNotNull()
    quoted = nonempty(quote_media)
    quote_link = F.col("preview_2").isNotNull()
    return cleaned.withColumn(
        "media_urls",
        F.when(own, F.col("own_media"))
        .when(link, F.array(F.col("preview_1")))
        .when(quoted, quote_media)
        .when(quote_link, F.array(F.col("preview_2")))
        .otherwise(F.array().cast("array<string>"))
    ).withColumn(
        "media_source",
        F.when(own, "own").when(link, "link_preview").when(quoted, "quote")
        .when(quote_link, "quote_link_preview").otherwise("none"))


def readable_polls(cleaned: DataFrame) -> DataFrame:
    """Cleaned poll rows whose time and media can be read and that no content rule drops."""
    return cleaned.filter(~F.col("time_rejected") & ~F.col("own_rejected") & F.col("drop_rule").isNull())


def load_columns(cleaned: DataFrame) -> DataFrame:
    """The columns that loads, reports and ``normalize_statuses`` need, of every row."""
    return cleaned.select(
        "batch_id", "pos", "status_id", "author_id", "quote_author_id", "created_ts", "unixtime", "text_clean",
        "quote_clean", "url", "link_1", "link_2", "own_media", "own_rejected", "quote_media", "quote_rejected",
        "time_rejected", "drop_rule")


def normalize_statuses(cleaned: DataFrame, previews: DataFrame) -> DataFrame:
    """Parsed posts: one row per kept poll row, cleaned and media-resolved.

    Rows with an unreadable time or unreadable own media are rejected, rows a
    content rule drops are left out; previews are looked up only for the
    rows that remain.
    """
    resolved = resolve_media(join_link_previews(readable_polls(cleaned), previews))
    return resolved.select(
        "batch_id", "pos", "status_id", "author_id", "quote_author_id",
        F.col("created_ts").alias("created_at"), "unixtime",
        F.col("text_clean").alias("text"), F.col("quote_clean").alias("quote_text"),
        "media_urls", "url")


def rejected_polls(cleaned: DataFrame) -> DataFrame:
    """Poll rows the cleaning cannot read, with the reason."""
    reason = (F.when(F.col("time_rejected"), F.lit("bad_time"))
              .when(F.col("own_rejected"), F.lit("video_behind_photo")))
    return (cleaned.select("batch_id", "pos", "status_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))
