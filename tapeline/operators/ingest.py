"""The ingest step: polls in, next author, post and media tables out.

Authors are taken from every poll row before any content filtering and
written first; posts are cleaned, filtered and media-resolved, then loaded
with "first write wins" on both post keys; media follow their posts.
Replaying the same polls changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.operators import authors as author_ops
from tapeline.operators import loads
from tapeline.operators import posts as post_ops


@dataclass
class IngestResult:
    author: DataFrame
    post: DataFrame
    post_media: DataFrame
    author_changes: DataFrame
    post_added: DataFrame
    media_added: DataFrame
    author_rejects: DataFrame
    post_rejects: DataFrame
    unreadable: DataFrame

    def all_post_rejects(self) -> DataFrame:
        """Poll rows that can't be read and posts that weren't added, with the reason."""
        return self.post_rejects.unionByName(self.unreadable)


def ingest_polls(polls: DataFrame, previews: DataFrame, author: DataFrame, post: DataFrame,
                 post_media: DataFrame,
                 rules: post_ops.ContentRules = post_ops.DEFAULT_RULES) -> IngestResult:
    """Apply one set of landed polls (reposts already left out) to the stored tables.

    Returns the next tables and, for writers that append, just the rows that
    change: upserted authors, new posts and new media.
    """
    incoming = author_ops.dedupe_authors(author_ops.extract_authors(polls))
    next_author, author_rejects = author_ops.upsert_authors(author, incoming)
    changed_authors, _ = author_ops.valid_authors(incoming)
    # The cleaned batch feeds the post load, the media load and the reports.  It is
    # checkpointed before any row is left out: a filter on what cleaning finds would
    # clean every row once more.
    cleaned = post_ops.load_columns(post_ops.clean_polls(polls, rules)).checkpoint()
    kept = post_ops.readable_polls(cleaned)
    texts = kept.select("batch_id", "pos", "status_id", "author_id", "quote_author_id", F.col("created_ts").alias("created_at"),
                        F.col("text_clean").alias("text"), F.col("quote_clean").alias("quote_text"))
    # Only media need the previews, so no text is shuffled to find them.
    media = loads.media_rows(post_ops.normalize_statuses(kept, previews)).checkpoint()
    added, post_rejects = loads.new_statuses(post, texts, next_author.select("author_id"))
    added = added.checkpoint()
    next_post = post.select(*loads.POST_COLUMNS).unionByName(added)
    media_added = loads.new_media(post_media, media, next_post)
    next_media = post_media.select("status_id", "media_url").unionByName(media_added)
    return IngestResult(next_author, next_post, next_media, changed_authors, added, media_added,
                        author_rejects.select("author_id", "reason"), post_rejects, post_ops.rejected_polls(cleaned))
