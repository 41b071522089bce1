"""Full-text search over posts, for many searches at once.

A post scores by the words it shares with a search: the rarer a word and the larger its part in the
post, the more.  Common words are in so many posts that no search can look at all of them.  So a search
first scores the posts with its rarest words.  The worst of the ``limit`` best scores is a floor:
words that couldn't reach it even all together need no look at their posts.  No result is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.operators.skew import salted_join
from tapeline.session import shared_dir

RESULTS = 10
# How much repeating a word counts, and how much a post's length.
REPETITION, LENGTH = 1.2, 0.75
DIGITS = 6


def words(text: Column) -> Column:
    """Runs of letters and digits of any script, in lower case."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def index_posts(post: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(posts, vocabulary)``.

    ``posts`` has each post's ``weights``, a map from its words to their part in it; ``vocabulary`` has
    for each ``word`` the number ``n`` of posts with it, its ``rarity``, and ``most``, the most it adds
    to any score.
    """
    parts = post.select("status_id", "created_at", words(F.col("text")).alias("words"))
    total, mean = parts.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    shape = REPETITION * (1 - LENGTH + LENGTH * F.size("words") / F.lit(mean or 1.0))

    def weight(word: Column) -> Column:
        times = F.size(F.filter("words", lambda other: other == word))
        return (REPETITION + 1) * times / (times + shape)

    own = F.array_distinct("words")
    posts = parts.select("status_id", "created_at", F.map_from_arrays(own, F.transform(own, weight)).alias("weights")).checkpoint()
    n = F.col("n")
    vocabulary = (posts.select(F.explode("weights").alias("word", "weight"))
                  .groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.max("weight").alias("weight"))
                  .withColumn("rarity", F.log(1 + (F.lit(total) - n + 0.5) / (n + 0.5)))
                  .select("word", "n", "rarity", (F.col("weight") * F.col("rarity")).alias("most")).checkpoint())
    return posts, vocabulary


def _best(posts: DataFrame, terms: DataFrame, looked_up: DataFrame, limit: int) -> DataFrame:
    """The best posts of each search among those with one of the words ``looked_up`` (``search, word``)."""
    lists = posts.select("status_id", F.explode(F.map_keys("weights")).alias("word"))
    found = salted_join(lists, looked_up.select("search", "word"), "word", "status_id").select("search", "status_id").distinct()
    score = F.aggregate("terms", F.lit(0.0), lambda sum_, term: sum_ + term["rarity"] * F.coalesce(
        F.try_element_at("weights", term["word"]), F.lit(0.0)))
    best_first = Window.partitionBy("search").orderBy(F.desc("score"), F.desc("created_at"), "status_id")
    return (found.join(posts, "status_id").join(terms, "search")
            .select("search", "status_id", "created_at", F.round(score, DIGITS).alias("score"))
            .withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= limit))


def search_posts(post: DataFrame, searches: DataFrame, limit: int = RESULTS) -> DataFrame:
    """``search, rank, status_id, score``: the ``limit`` best posts for each different ``search`` text.

    Newer posts, then smaller ids, come first among equal scores.  Posts that share no word with a
    search are never among its results.
    """
    shared_dir(post.sparkSession)
    posts, vocabulary = index_posts(post)
    asked = (searches.select("search").distinct()
             .select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("word"))
             .join(vocabulary, "word").checkpoint())
    terms = asked.groupBy("search").agg(F.sort_array(F.collect_list(F.struct("word", "rarity"))).alias("terms")).checkpoint()

    # The rarest words that have `limit` posts between them, counted twice where a post has two.
    rarest = Window.partitionBy("search").orderBy("n", "word").rowsBetween(Window.unboundedPreceding, -1)
    first = asked.withColumn("before", F.coalesce(F.sum("n").over(rarest), F.lit(0))).filter(F.col("before") < limit)
    floor = (_best(posts, terms, first, limit).groupBy("search")
             .agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("floor")).filter(F.col("found") == limit))

    weakest = Window.partitionBy("search").orderBy("most", "word").rowsBetween(Window.unboundedPreceding, 0)
    needed = (asked.withColumn("together", F.sum("most").over(weakest)).join(floor, "search", "left")
              .filter(F.col("floor").isNull() | (F.col("together") >= F.col("floor") - 2 * 10 ** -DIGITS)))
    return _best(posts, terms, needed, limit).select("search", "rank", "status_id", "score")
