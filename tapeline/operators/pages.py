"""Feed pages for many requests at once.

Each request asks for the newest ``limit`` posts strictly before its own
cursor, among all posts, one author's posts, or the posts of the authors a
user follows.  Joining every request to every candidate post explodes, and
ranking each author's posts in one window puts a hot account in one task.

``pages_for_requests`` cuts the feed's time into chunks of about
``CHUNK_POSTS`` posts.  Requests meet the posts of their cursor's chunk and of
the one before, which is all that most pages need, and a page is put together
where they meet, so its posts are never shuffled.  Requests whose authors wrote
fewer than ``limit`` posts in the chunk before also get each author's newest
``limit`` older posts, found by their place in the author's own order.  The
result is exact, and the work per request doesn't grow with the feed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.shipping import ship_by_value
from tapeline.operators.feed import PAGE_SIZE, page_order
from tapeline.operators.skew import salted_join
from tapeline.sources.outputs import save_outputs

ship_by_value(__name__)

CHUNK_POSTS = 10_000
# Pairs of a request and an author it reads that one group of requests holds.
GROUP_PAIRS = 20_000

_PAGES = "seq bigint, rank int, status_id bigint, at bigint, author_id bigint"


def _chunk_starts(posts: DataFrame, size: int, limit: int) -> list[float]:
    """Times at which chunks of about ``size`` posts begin, without the first.

    Every chunk but the last holds at least ``limit`` posts, so the whole feed's
    pages never reach further back than one chunk.
    """
    n = posts.count() // size
    if n < 2:
        return []
    starts = sorted(set(posts.approxQuantile("at", [i / n for i in range(1, n)], 0.1 / n)))
    # One row per chunk.
    held = {int(r.chunk): r["count"] for r in _in_chunks(posts, "at", starts).groupBy("chunk").count().collect()}
    kept, since = [], 0
    for i, start in enumerate(starts):
        since += held.get(i, 0)
        if since >= limit:
            kept.append(start)
            since = 0
    return kept


def _in_chunks(df: DataFrame, at: str, starts: list[float]) -> DataFrame:
    """``df`` with the ``chunk`` that each time falls into."""
    if not starts:
        return df.withColumn("chunk", F.lit(0))
    cut = Bucketizer(splits=[-float("inf"), *starts, float("inf")], inputCol=at, outputCol="_chunk")
    return cut.transform(df).withColumn("chunk", F.col("_chunk").cast("int")).drop("_chunk")


def _parts(requests: DataFrame, group_pairs: int, pairs: str = "1") -> DataFrame:
    """``(chunk, parts)``: about as many groups as the requests of a chunk fill.

    Each group gets all posts of the chunk, so a small rest gets no group of its own.
    """
    filled = F.round(F.sum(F.expr(pairs)) / group_pairs).cast("int")
    return requests.groupBy("chunk").agg(F.greatest(filled, F.lit(1)).alias("parts"))


def _deal(requests: DataFrame, parts: DataFrame, group_pairs: int, pairs: str = "1") -> DataFrame:
    """``requests`` with the ``part`` of their chunk, of as many as ``parts`` has for it.

    A reader's requests share a part, unless they would fill much of it.  Readers are only counted
    in parts that hold far more than ``group_pairs``.  ``pairs``: how much a request fills, in SQL.
    """
    dealt = requests.join(parts, "chunk").withColumn("part", F.pmod(F.hash("reader", F.lit(0)), "parts"))
    # Few rows: each stands for at least ``group_pairs`` pairs, or a quarter of that.
    crowded = F.broadcast(dealt.groupBy("chunk", "part").agg(F.sum(F.expr(pairs)).alias("n"))
                          .filter(F.col("n") > 2 * group_pairs).drop("n"))
    share = max(1, group_pairs // 4)
    busy = F.broadcast(dealt.join(crowded, ["chunk", "part"], "left_semi").groupBy("chunk", "reader")
                       .agg(F.ceil(F.sum(F.expr(pairs)) / share).cast("int").alias("salts")).filter(F.col("salts") > 1))
    salt = F.coalesce(F.pmod(F.hash("seq"), "salts"), F.lit(0))
    return (dealt.join(busy, ["chunk", "reader"], "left")
            .withColumn("part", F.pmod(F.hash("reader", salt), "parts")).drop("parts", "salts"))


def _older_posts(wanted: DataFrame, posts: DataFrame, limit: int) -> DataFrame:
    """``(chunk, part, status_id, author_id, at)``: the newest ``limit`` posts that each wanted
    author wrote earlier than the chunk before ``chunk``.

    ``wanted``: distinct ``(chunk, part, author_id)``.  An author's posts are numbered, oldest
    first, by adding up the author's posts per chunk, so no task sorts all posts of a busy one.
    """
    theirs = posts.join(wanted.select("author_id").distinct(), "author_id", "left_semi")
    per_chunk = theirs.groupBy("author_id", "chunk").agg(F.count(F.lit(1)).alias("n"))
    marks = per_chunk.select("author_id", "chunk", "n", F.lit(None).cast("int").alias("for_chunk")).unionByName(
        wanted.select("author_id", (F.col("chunk") - 2).alias("chunk"), F.lit(0).cast("long").alias("n"),
                      F.col("chunk").alias("for_chunk")).distinct())
    so_far = Window.partitionBy("author_id").orderBy("chunk").rangeBetween(Window.unboundedPreceding, 0)
    marks = marks.withColumn("upto", F.sum("n").over(so_far))

    oldest_first = Window.partitionBy("author_id", "chunk").orderBy(F.col("at").asc(), F.col("status_id").desc())
    numbered = (theirs.join(marks.filter(F.col("for_chunk").isNull()).select("author_id", "chunk", (F.col("upto") - F.col("n")).alias("before")),
                            ["author_id", "chunk"])
                .withColumn("place", F.col("before") + F.row_number().over(oldest_first) - 1)
                .select("author_id", "status_id", "at", "place", F.floor(F.col("place") / limit).alias("block")))
    # The last ``limit`` places up to one lie in two blocks of as many.
    last_block = F.floor((F.col("upto") - 1) / limit)
    found = (marks.filter(F.col("for_chunk").isNotNull() & (F.col("upto") > 0))
             .select("author_id", F.col("for_chunk").alias("chunk"), "upto", F.explode(F.array(last_block, last_block - 1)).alias("block"))
             .join(numbered, ["author_id", "block"])
             .filter((F.col("place") < F.col("upto")) & (F.col("place") >= F.col("upto") - limit)))
    return found.join(wanted, ["author_id", "chunk"]).select("chunk", "part", "status_id", "author_id", "at")


def _by_scope(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The row and the author of each author that the requests read."""
    scopes = requests["scopes"].combine_chunks()
    return pc.list_parent_indices(scopes).to_numpy(), pc.list_flatten(scopes).to_numpy()


def _lacking(requests: pa.Table, written: pa.Table, limit: int) -> pa.Table:
    """The authors read by requests whose authors together wrote fewer than ``limit`` posts."""
    row, scope = _by_scope(requests)
    seqs = requests["seq"].combine_chunks().dictionary_encode(null_encoding="encode")
    request = seqs.indices.to_numpy()[row]
    written = written.sort_by("author_id")
    authors, n = written["author_id"].to_numpy(), np.append(written["n"].to_numpy(), 0)
    at = np.searchsorted(authors, scope)
    held = np.where(np.append(authors, 0)[at] == scope, n[at], 0)
    lacking = np.unique(scope[np.bincount(request, held)[request] < limit])
    same = np.zeros(len(lacking), np.int64)
    return requests.select(["chunk", "part"]).take(same).append_column("author_id", pa.array(lacking, pa.int64()))


def _newest(requests: pa.Table, posts: pa.Table, limit: int) -> pa.Table:
    """The pages of a group of requests, from all posts that they can hold."""
    posts = posts.sort_by([("at", "descending"), ("author_id", "ascending"), ("status_id", "ascending")])
    n = len(posts)
    row, scope = _by_scope(requests)
    feeds = np.flatnonzero(requests["scopes"].is_null().to_numpy())
    seqs = requests["seq"].combine_chunks().dictionary_encode(null_encoding="encode")
    request = seqs.indices.to_numpy().astype(np.int64)[np.append(row, feeds)]
    # The first post, in page order, that is older than each cursor.
    begin = np.searchsorted(-posts["at"].to_numpy(), -requests["cursor"].to_numpy(), side="right")[np.append(row, feeds)]
    # Places of each author's posts, author by author; the whole feed is one more author.
    authors, code = np.unique(posts["author_id"].to_numpy(), return_inverse=True)
    places = np.concatenate([np.sort(code * n + np.arange(n)), len(authors) * n + np.arange(n)])
    author = np.searchsorted(authors, scope)
    known = np.append((np.append(authors, 0)[author] == scope) & (author < len(authors)), np.ones(len(feeds), bool))
    author = np.append(author, np.full(len(feeds), len(authors)))
    first = np.searchsorted(places, author * n + begin)
    many = np.where(known, np.minimum(np.searchsorted(places, (author + 1) * n) - first, limit), 0)
    # Each request's posts in page order, and their ranks.
    at = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
    found = np.sort(np.repeat(request, many) * n + places[at] % max(n, 1))
    request, place = np.divmod(found, max(n, 1))
    rank = np.arange(len(found)) - np.searchsorted(request, request)
    request, place, rank = (x[rank < limit] for x in (request, place, rank))
    page = posts.take(place)
    return pa.table({"seq": seqs.dictionary.take(pa.array(request)), "rank": pa.array(rank + 1, pa.int32()),
                     "status_id": page["status_id"], "at": page["at"], "author_id": page["author_id"]})


def pages_for_requests(requests: DataFrame, feed: DataFrame, limit: int = PAGE_SIZE, chunk_posts: int = CHUNK_POSTS,
                       group_pairs: int = GROUP_PAIRS) -> DataFrame:
    """Top ``limit`` posts per request.

    ``requests``: ``(seq, scopes, cursor)``, where ``scopes`` lists the authors that a
    request reads, null for the whole feed; or ``(seq, kind, scope, cursor)``, one row per
    request and scope (kind 1: an author id; kind 0: the whole feed).  A further column
    ``reader``, the same for all rows of a request, brings requests together that
    read the same authors, whose posts are then sent once.  ``feed``:
    ``(status_id, author_id, created_at)``.
    Returns ``(seq, rank, status_id, created_at, author_id)``.
    """
    spark = requests.sparkSession
    posts = save_outputs(spark, "feed-posts", None, posts=feed.filter(F.col("created_at").isNotNull()).select(
        "status_id", "author_id", F.unix_micros("created_at").alias("at")))["posts"]
    starts = _chunk_starts(posts, chunk_posts, limit)
    posts = _in_chunks(posts, "at", starts)
    if "scopes" not in requests.columns:
        requests = requests.filter(F.col("scope").isNotNull()).withColumn("scopes", F.when(F.col("kind") == 1, F.array("scope")))
    requests = _in_chunks(requests.filter(F.col("cursor").isNotNull())
                          .select("seq", "scopes", F.unix_micros("cursor").alias("cursor"),
                                  "reader" if "reader" in requests.columns else F.hash("seq").alias("reader")), "cursor", starts)
    requests = save_outputs(spark, "feed-requests", None, requests=requests)["requests"]

    # One row per chunk, so it can be broadcast.
    pairs = "greatest(size(scopes), 1)"
    parts = F.broadcast(_parts(requests, group_pairs, pairs))
    requests = _deal(requests, parts, group_pairs, pairs).drop("reader")
    groups = requests.groupBy("chunk", "part")

    def to_all_parts(rows: DataFrame) -> DataFrame:
        return rows.join(parts, "chunk").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    near = to_all_parts(posts.withColumn("chunk", F.explode(F.array(F.col("chunk"), F.col("chunk") + 1))))

    # Requests that the chunk before doesn't fill need older posts, if there are any.
    chunk_before = to_all_parts(posts.groupBy("author_id", (F.col("chunk") + 1).alias("chunk")).agg(F.count(F.lit(1)).alias("n"))
                                .filter(F.col("chunk") > 1))

    def lacking(some_requests: pa.Table, written: pa.Table) -> pa.Table:
        return _lacking(some_requests, written, limit)

    wanted = (groups.cogroup(chunk_before.groupBy("chunk", "part"))
              .applyInArrow(lacking, "chunk int, part int, author_id bigint").filter(F.col("chunk") > 1))
    columns = ["chunk", "part", "status_id", "author_id", "at"]
    posts = near.select(columns).unionByName(_older_posts(wanted, posts, limit))

    def newest(some_requests: pa.Table, some_posts: pa.Table) -> pa.Table:
        return _newest(some_requests, some_posts, limit)

    return (groups.cogroup(posts.groupBy("chunk", "part")).applyInArrow(newest, _PAGES)
            .select("seq", "rank", "status_id", F.timestamp_micros("at").alias("created_at"), "author_id"))


def request_scopes(requests: DataFrame, favorites: DataFrame) -> DataFrame:
    """``(seq, scopes, cursor, reader)``: the authors each feed request reads, null for the whole feed.

    ``requests``: ``(seq, cursor, author_id, guid_key)``.  ``favorites``:
    ``(guid_key, author_id)`` of active follows.  A user request reads the
    followed authors (only ``author_id`` when that is also given); an author
    request reads that author; a request with neither reads the whole feed.
    """
    follows = favorites.groupBy("guid_key").agg(F.collect_set("author_id").alias("follows"))
    asked = F.col("author_id")
    # Dealt by user once, for both the repeats of a request and the user's follows.
    by_user = (requests.filter(F.col("guid_key").isNotNull()).repartition("guid_key").dropDuplicates(["guid_key", "seq"])
               .join(follows, "guid_key")
               .filter(asked.isNull() | F.array_contains("follows", asked))
               .select("seq", F.when(asked.isNull(), F.col("follows")).otherwise(F.array(asked)).alias("scopes"), "cursor",
                       F.hash("guid_key").alias("reader")))
    others = (requests.filter(F.col("guid_key").isNull())
              .select("seq", F.when(asked.isNotNull(), F.array(asked)).alias("scopes"), "cursor",
                      F.hash(F.coalesce(asked, F.col("seq"))).alias("reader")))
    return by_user.unionByName(others)


def feed_pages_batch(requests: DataFrame, feed: DataFrame, favorites: DataFrame,
                     limit: int = PAGE_SIZE) -> DataFrame:
    """One page per feed request: ``(seq, rank, status_id, created_at, author_id)``.

    ``feed`` holds the candidate posts ``(status_id, author_id, created_at)``.
    """
    return pages_for_requests(request_scopes(requests, favorites), feed, limit)


def first_pages_for_followers(followers: DataFrame, feed: DataFrame, cursor: F.Column,
                              limit: int = PAGE_SIZE) -> DataFrame:
    """First page for every follower at one shared cursor.

    ``followers``: ``(guid, author_id)`` active follows.  With a shared cursor,
    a page can only hold each author's newest ``limit`` posts, so those are
    cut first; the cut plans as a group limit that runs before the shuffle,
    so even a hot author sends at most ``limit`` rows per input partition.
    """
    w_author = Window.partitionBy("author_id").orderBy(*page_order())
    newest = (feed.filter(F.col("created_at") < cursor)
              .withColumn("_r", F.row_number().over(w_author))
              .filter(F.col("_r") <= limit).drop("_r"))
    # Most users follow the same few authors: their follows are spread over
    # salt values, and only their (at most ``limit``) newest posts repeat.
    cands = salted_join(followers, newest, "author_id", spread="guid")
    w_user = Window.partitionBy("guid").orderBy(*page_order())
    return (cands.withColumn("rank", F.row_number().over(w_user))
            .filter(F.col("rank") <= limit)
            .select("guid", "rank", "status_id", "created_at", "author_id"))
