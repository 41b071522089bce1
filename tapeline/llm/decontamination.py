"""Find benchmark items inside documents.

A stretch of a document as long as an item is a window.  Windows and items get 64-bit
SimHash fingerprints of their word shingles; fingerprints within ``MAX_BITS`` differ in at
most one bit in at least one of eight bytes, so an index of every byte's values with one
bit flipped or none finds them all.  What it finds is verified by the weighted similarity
of the shingles themselves.

A window as similar as ``MIN_SIMILARITY`` to an item has at least that share of the item's
shingles, in any order, so only windows with so many are fingerprinted.  All of it is
DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.rows import unused

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_BITS = 15
# Benchmarks with more shingles are joined by shuffling instead of broadcasting.
MAX_BROADCAST_SHINGLES = 2_000_000


def words(text: Column) -> Column:
    """Words of letters and digits, lower-cased."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(words: Column, n: int = SHINGLE_WORDS) -> Column:
    """Hashes of each ``n`` neighbouring words; none if there are fewer.

    ``words`` must be a stored column: it is read once per word.
    """
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - (n - 1), F.lit(0))),
                       lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, n)]))


def _shingles_of(words: Column, length: Column, lengths: list[int]) -> Column:
    """``shingles`` of as many words as ``length`` says, one of ``lengths``."""
    return F.coalesce(*[F.when(length == n, shingles(words, n)) for n in lengths])


def simhash(hashes: str) -> Column:
    """Fingerprint of an array column of hashes: a bit is 1 if set in over half of them."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (print, bit) -> print | shiftleft(
        cast(2 * size(filter({hashes}, h -> (shiftright(h, bit) & 1L) = 1L)) > size({hashes}) as bigint), bit))""")


def _bytes(print_: Column) -> list[Column]:
    return [F.shiftrightunsigned(print_, 8 * k).bitwiseAND(255).cast("int") for k in range(8)]


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, similarity``: where a document holds an item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Case,
    punctuation and line breaks are ignored.  ``similarity``, at least ``MIN_SIMILARITY``,
    is the shingles' weighted overlap: common occurrences over all.  Matches
    with one item that start in the same stretch of its length are reported once, by the best.  Items and documents without
    words match nothing; equal items match alike.
    """
    # Items of fewer words than a shingle has are one shingle of their own length.
    n = F.size("w")
    own = (items.select("item_id", "text").distinct().select("item_id", words(F.col("text")).alias("w")).filter(n > 0)
           .select("item_id", "w", n.alias("n_words"), F.least(n, F.lit(SHINGLE_WORDS)).alias("length"))
           .select("item_id", "n_words", "length", _shingles_of(F.col("w"), F.col("length"), list(range(1, SHINGLE_WORDS + 1))).alias("item"))
           .select("*", simhash("item").alias("item_print"), F.monotonically_increasing_id().alias("item_row")).checkpoint())
    total = own.agg(F.coalesce(F.sum(F.size("item")), F.lit(0))).first()[0]
    lengths = sorted(r.length for r in own.select("length").distinct().collect()) or [SHINGLE_WORDS]
    small = (lambda df: F.broadcast(df)) if total <= MAX_BROADCAST_SHINGLES else (lambda df: df)

    # A window with enough of an item's shingles has one of any few that are more than it may
    # lack; the item's rarest ones give the fewest documents to look at.
    enough = F.ceil(F.size("item") * F.lit(MIN_SIMILARITY) - 1e-9).cast("int")
    each = own.select("item_row", "length", (F.size("item") - enough + 1).alias("few"), F.explode("item").alias("shingle"))
    rare = (each.join(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses")), "shingle")
            .groupBy("item_row", "length", "few").agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("all"))
            .select("item_row", F.explode(F.slice("all", F.lit(1), F.col("few"))["shingle"]).alias("shingle")).distinct().checkpoint())
    parts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    likely = (parts.select("row", words(F.col("text")).alias("w"))
              .select("row", F.explode(F.concat(*[shingles(F.col("w"), k) for k in lengths])).alias("shingle"))
              .join(small(rare), "shingle").select("row", "item_row").distinct().checkpoint())

    # Places of the item's shingles; windows that hold enough of them begin in the stretches
    # that each such group of places allows.
    places = F.filter(F.transform("all", lambda h, i: F.when(F.array_contains("item", h), i)), lambda i: i.isNotNull())
    last = lambda i: F.get("places", i + F.col("enough") - 1)
    starts = F.array_distinct(F.flatten(F.transform("places", lambda at, i: F.when(
        last(i) - at < F.col("n"), F.sequence(F.greatest(last(i) - F.col("n") + 1, F.lit(0)), at)).otherwise(F.array().cast("array<int>")))))
    measured = (parts.join(likely, "row").join(small(own), "item_row")
                .select("row", "doc_id", "n_words", "length", "item", enough.alias("enough"), F.size("item").alias("n"), words(F.col("text")).alias("w"))
                .select("row", "doc_id", "n_words", "item", "enough", "n", _shingles_of(F.col("w"), F.col("length"), lengths).alias("all"))
                .select("row", "doc_id", "n_words", "enough", "n", "all", places.alias("places"))
                .select("row", "doc_id", "n_words", "n", F.explode(F.transform(starts, lambda at: F.struct(
                    at.alias("first_word"), F.slice("all", at + 1, F.col("n")).alias("window")))).alias("at"))
                .select("row", "doc_id", "n_words", "at.*").dropDuplicates(["row", "first_word", "n_words"])
                .select("*", simhash("window").alias("print")).checkpoint())

    flips = F.array(*[F.lit(x) for x in (0, *(1 << k for k in range(8)))])
    index = (own.select("item_row", "item_id", "item", "item_print", F.posexplode(F.array(*_bytes(F.col("item_print")))).alias("byte", "value"))
             .select("item_row", "item_id", "item", "item_print", "byte", F.explode(flips).alias("flip"), "value")
             .withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip"))
    # A window can only match the items that its document has shingles of.
    met = likely.join(small(own.select("item_row", "n_words")), "item_row")
    near = (measured.join(met, ["row", "n_words"])
            .select("*", F.posexplode(F.array(*_bytes(F.col("print")))).alias("byte", "value"))
            .join(small(index), ["item_row", "byte", "value"])
            .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= MAX_BITS)
            .dropDuplicates(["row", "first_word", "n_words", "item_id"]))

    key = ["row", "doc_id", "item_id", "first_word", "n_words"]
    side = lambda column, a, b: near.select(*key, F.explode(column).alias("shingle"), F.lit(a).alias("a"), F.lit(b).alias("b"))
    similar = (side("window", 1, 0).union(side("item", 0, 1))
               .groupBy(*key, "shingle").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
               .groupBy(*key).agg((F.sum(F.least("a", "b")) / F.sum(F.greatest("a", "b"))).alias("similarity"))
               .filter(F.col("similarity") >= MIN_SIMILARITY))
    best = F.max_by(F.struct("first_word", "n_words", "similarity"), F.struct("similarity", -F.col("first_word")))
    return (similar.groupBy("row", "doc_id", "item_id", F.floor(F.col("first_word") / F.col("n_words")).alias("block"))
            .agg(best.alias("best")).select("doc_id", "item_id", "best.*"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold an item, told apart by id and text together.

    Null and empty texts hold none; repeated rows go or stay together.
    """
    row, key = F.xxhash64("doc_id", "text"), unused(docs, "text_row")
    found = find_items(docs.select(row.alias("doc_id"), "text"), items).select(F.col("doc_id").alias(key)).distinct()
    return docs.withColumn(key, row).join(found, key, "left_anti").select(docs.columns)
