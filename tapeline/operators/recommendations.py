"""Authors a user may like, and how much weight an author's posts carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.operators.chains import chain_ends
from tapeline.operators.skew import salted_join
from tapeline.session import shared_dir

SUGGESTIONS = 10
FOLLOWS_PER_TASK = 1000
DAMPING = 0.85
# A round's share in an author's total at which the rounds end.  Later rounds add less
# than 0.85 / 0.15 times as much, which keeps results within 0.1%.
SMALL_SHARE = 2e-5
STEPS_PER_CHECKPOINT = 4


def similar_authors(follows: DataFrame) -> DataFrame:
    """``author_id, other_id, similarity, followers`` (of the other), from ``guid, author_id``.

    Similarity is the users following both, divided by those following at least one.
    """
    followers = follows.groupBy("author_id").agg(F.count(F.lit(1)).alias("followers"))
    # A user who follows very many gives a pair for every two of them: such users' pairs are dealt to several tasks.
    both = (salted_join(follows, follows.select("guid", F.col("author_id").alias("other_id")), "guid", "author_id",
                        rows_per_task=FOLLOWS_PER_TASK)
            .filter("author_id < other_id").groupBy("author_id", "other_id").agg(F.count(F.lit(1)).alias("both")))
    either_way = both.unionByName(both.select(F.col("other_id").alias("author_id"),
                                              F.col("author_id").alias("other_id"), "both"))
    return (either_way.join(followers.withColumnRenamed("followers", "own"), "author_id")
            .join(followers.withColumnRenamed("author_id", "other_id"), "other_id")
            .select("author_id", "other_id", (F.col("both") / (F.col("own") + F.col("followers") - F.col("both")))
                    .alias("similarity"), "followers"))


def _listed(user_profile: DataFrame, user_favorite: DataFrame) -> DataFrame:
    return (user_favorite.select(F.col("user_guid").alias("guid"), "author_id", "active")
            .join(user_profile.select("guid").distinct(), "guid", "left_semi"))


def known_follows(user_profile: DataFrame, user_favorite: DataFrame, author: DataFrame) -> DataFrame:
    """``guid, author_id``: whom each known user follows, of the known authors."""
    return (_listed(user_profile, user_favorite).filter("active = 1").select("guid", "author_id").distinct()
            .join(author.select("author_id"), "author_id", "left_semi").select("guid", "author_id"))


def author_communities(user_profile: DataFrame, user_favorite: DataFrame, author: DataFrame) -> DataFrame:
    """``author_id, group_id, members``: groups of authors whose followers overlap.

    Every author belongs with the one most similar to it, the smallest id of equally similar ones.  ``group_id`` is
    the group's smallest author; authors who share no follower with another are alone.

    Similarity never falls on the way from an author to the most similar one and on from there.  So
    every way ends in two authors who are each other's, and those name the group.
    """
    shared_dir(author.sparkSession)
    similar = similar_authors(known_follows(user_profile, user_favorite, author).checkpoint())
    nearest = (similar.groupBy("author_id").agg(F.min(F.struct((-F.col("similarity")).alias("rank"), "other_id")).alias("best"))
               .select(F.col("author_id").alias("node"), F.col("best.other_id").alias("next")).checkpoint())
    back = nearest.select(F.col("node").alias("next"), F.col("next").alias("back"))
    links = nearest.join(back, "next").filter((F.col("back") != F.col("node")) | (F.col("node") > F.col("next")))
    ends = chain_ends(links.select("node", "next"))
    named = (author.select("author_id").distinct().join(ends.withColumnRenamed("node", "author_id"), "author_id", "left")
             .select("author_id", F.coalesce("last", "author_id").alias("end")))
    groups = named.groupBy("end").agg(F.min("author_id").alias("group_id"), F.count(F.lit(1)).alias("members"))
    return salted_join(named, groups, "end", "author_id").select("author_id", "group_id", "members")


def recommend_authors(user_profile: DataFrame, user_favorite: DataFrame, author: DataFrame,
                      limit: int = SUGGESTIONS) -> DataFrame:
    """``guid, rank, author_id, score``: up to ``limit`` authors each user has no favorite row for.

    The score is the greatest similarity to an author the user follows; more followers,
    then the smaller id, break ties.

    A user with k favorite rows can skip at most k authors, so the first ``limit`` + k of
    each followed author's list hold every suggestion; the rest of the lists isn't joined.
    """
    shared_dir(author.sparkSession)
    listed = _listed(user_profile, user_favorite)
    follows = known_follows(user_profile, user_favorite, author).checkpoint()
    skipped = listed.groupBy("guid").agg(F.collect_set("author_id").alias("skipped"))
    most = skipped.agg(F.coalesce(F.max(F.size("skipped")), F.lit(0))).first()[0]

    best_first = Window.partitionBy("author_id").orderBy(F.desc("similarity"), F.desc("followers"), "other_id")
    lists = (similar_authors(follows).withColumn("place", F.row_number().over(best_first))
             .filter(F.col("place") <= limit + most)
             .groupBy("author_id").agg(F.array_sort(F.collect_list(
                 F.struct("place", "other_id", "similarity", "followers"))).alias("others")))
    candidates = (salted_join(follows.join(skipped, "guid"), lists, "author_id", "guid")
                  .select("guid", F.explode(F.filter(F.slice("others", 1, F.size("skipped") + limit),
                                                     lambda o: ~F.array_contains("skipped", o["other_id"]))).alias("o"))
                  .groupBy("guid", F.col("o.other_id").alias("author_id"))
                  .agg(F.max("o.similarity").alias("score"), F.first("o.followers").alias("followers")))
    ranked = Window.partitionBy("guid").orderBy(F.desc("score"), F.desc("followers"), "author_id")
    return (candidates.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= limit)
            .select("guid", "rank", "author_id", "score"))


def author_influence(author: DataFrame, post: DataFrame) -> DataFrame:
    """``author_id, influence``: the share of attention an author gets when readers follow quotes.

    A reader moves on from an author to one they quote, in proportion to the quotes, and
    starts over at any author with probability 0.15, or always where nobody is quoted.

    Starting over treats all authors alike, so influence is in proportion to the expected
    visits after one start at each author.  Every round adds the visits one quote further on.
    """
    shared_dir(author.sparkSession)
    ids = author.select("author_id").distinct()
    quotes = (post.filter("author_id <> quote_author_id").groupBy("author_id", "quote_author_id")
              .agg(F.count(F.lit(1)).alias("quotes"))
              .join(ids, "author_id", "left_semi")
              .join(ids.withColumnRenamed("author_id", "quote_author_id"), "quote_author_id", "left_semi"))
    totals = quotes.groupBy("author_id").agg(F.sum("quotes").alias("total"))
    links = (quotes.join(totals, "author_id")
             .select("author_id", "quote_author_id", (DAMPING * F.col("quotes") / F.col("total")).alias("share"))
             .checkpoint())
    visits = ids.select("author_id", F.lit(1.0).alias("total"), F.lit(1.0).alias("latest")).checkpoint()
    while (visits.agg(F.max(F.col("latest") / F.col("total"))).first()[0] or 0) > SMALL_SHARE:
        for _ in range(STEPS_PER_CHECKPOINT):
            arriving = (links.join(visits.filter("latest > 0").select("author_id", "latest"), "author_id")
                        .groupBy(F.col("quote_author_id").alias("author_id"))
                        .agg(F.sum(F.col("share") * F.col("latest")).alias("arriving")))
            visits = (visits.join(arriving, "author_id", "left")
                      .select("author_id", (F.col("total") + F.coalesce("arriving", F.lit(0.0))).alias("total"),
                              F.coalesce("arriving", F.lit(0.0)).alias("latest")))
        visits = visits.checkpoint()
    everyone = visits.agg(F.sum("total")).first()[0]
    return visits.select("author_id", (F.col("total") / F.lit(everyone)).alias("influence"))
