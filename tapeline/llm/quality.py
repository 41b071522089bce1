"""Quality rules: fixed limits and robust outlier rejection per language and source.

All of it is DataFrame expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.rows import unused
from tapeline.session import shared_dir

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long).

    Words are runs of characters other than ASCII white space; a null text has none.
    ``n_dup_lines`` counts lines with a word that equal an earlier line, ``n_repeat_words``
    the words inside three-word windows that occur at least twice in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spaced = F.translate(text, SPACES, " " * len(SPACES))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.translate(line, SPACES, "") != "")
    length = lambda column: F.length(column).cast("long")
    first = docs.select(
        "*", F.array_remove(F.split(spaced, " +"), "").alias("_words"), lines.alias("_lines"),
        length(F.translate(text, SPACES, "")).alias("word_chars"),
        (length(text) - length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"))
    # Windows as hashes: cheap to compare, and equal ones end up side by side when sorted.
    words = F.col("_words")
    window = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                         lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    second = first.select(
        *docs.columns, "word_chars", "n_symbols", F.size(words).cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        window.alias("_windows"))
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    third = second.withColumn("_sorted", F.when(repeated, F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    order = F.col("_sorted")
    same = F.filter(order, lambda x, k: F.coalesce(F.get(order, k + 1)["h"] == x["h"], F.lit(False))
                    | F.coalesce(F.get(order, k - 1)["h"] == x["h"], F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(
        same, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return third.select(*docs.columns, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        F.coalesce(F.when(order.isNotNull(), F.size(covered)), F.lit(0))
                        .cast("long").alias("n_repeat_words"))


MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Smallest standard deviation each statistic is given.  Where most texts have the same
# value (no symbols at all, say) the spread alone would make every other value an outlier.
FLOORS = {"word_length": 0.08, "symbols": 0.05, "repeated_lines": 0.5, "repeated_words": 0.1}
# The share of rows the estimate rests on, and what its covariance then lacks: the
# variance of four normal variables within their innermost three quarters is 1/1.49.
CORE, CORE_SCALE = 0.75, 1.49
# Squared distance beyond which one in a million rows of four normal variables lies.
MAX_DISTANCE = 33.4
# The estimate of a source is drawn towards that of its language, and that of a language towards
# that of all texts, as if it held this many rows of it.
DRAWN_ROWS = 100
# Tables of estimates with more rows are joined by shuffling instead of broadcasting.
MAX_BROADCAST_ROWS = 20_000
STEPS = 4


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated three-word windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def transformed() -> dict[str, Column]:
    """The statistic vector, brought near a normal shape."""
    per_word = lambda name: F.col(name) / F.greatest(F.col("n_words"), F.lit(1))
    return {"word_length": F.log(per_word("word_chars")), "symbols": F.log1p(per_word("n_symbols")),
            "repeated_lines": F.log1p(100 * per_word("n_dup_lines")),
            "repeated_words": per_word("n_repeat_words")}


def _with(rows: DataFrame, estimates: DataFrame, n_cells: int, on: str | list[str] = "cell") -> DataFrame:
    return rows.join(F.broadcast(estimates) if n_cells <= MAX_BROADCAST_ROWS else estimates, on)


def _root(estimates: DataFrame, names: list[str]) -> DataFrame:
    """Replace covariances ``c_i_j`` by the entries ``l_i_j`` of their Cholesky factor."""
    for i in range(len(names)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            estimates = estimates.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return estimates.drop(*[f"c_{i}_{j}" for i in range(len(names)) for j in range(i + 1)])


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance, by forward substitution."""
    steps: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}") - sum((F.col(f"l_{i}_{k}") * steps[k] for k in range(i)), F.lit(0.0))
        steps.append(rest / F.col(f"l_{i}_{i}"))
    return sum((s * s for s in steps), F.lit(0.0))


def core_estimates(rows: DataFrame, names: list[str], n_cells: int) -> DataFrame:
    """Centre ``m_i`` and covariance ``c_i_j`` per ``cell`` of the ``CORE`` share of its rows whose
    covariance has the smallest determinant, and their number ``n``.

    Starts from medians and quartile ranges.  Each step keeps the rows nearest to the
    centre and estimates anew from them, which never raises the determinant.
    """
    floor = [FLOORS[n] ** 2 for n in names]
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    quartiles = rows.groupBy("cell").agg(*[
        F.percentile_approx(n, [0.25, 0.5, 0.75]).alias(f"q_{i}") for i, n in enumerate(names)])
    now = quartiles.select(
        "cell", *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(len(names))],
        *[(F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.35, 2) + floor[i] if i == j else F.lit(0.0))
          .alias(f"c_{i}_{j}") for i, j in pairs])
    for _ in range(STEPS):
        now = _root(now, names).checkpoint()
        far = _with(rows, now, n_cells).select("cell", *names, _distance(names).alias("d"))
        limit = far.groupBy("cell").agg(F.percentile_approx("d", CORE).alias("limit")).checkpoint()
        core = _with(far, limit, n_cells).filter("d <= limit")
        now = core.groupBy("cell").agg(
            F.count(F.lit(1)).alias("n"), *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)],
            *[(F.covar_pop(names[i], names[j]) * CORE_SCALE + (floor[i] if i == j else 0.0)).alias(f"c_{i}_{j}")
              for i, j in pairs])
    return now.checkpoint()


def draw_towards(own: DataFrame, wider: DataFrame, names: list[str], on: list[str]) -> DataFrame:
    """Estimates as of the rows of ``own`` and ``DRAWN_ROWS`` rows of the ``wider`` group, which share ``on``."""
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    both = own.join(wider.select(*on, *[F.col(c).alias(f"w{c}") for c in wider.columns if c[:2] in ("m_", "c_")]), on)
    share = F.col("n") / (F.col("n") + DRAWN_ROWS)
    apart = lambda i: F.col(f"m_{i}") - F.col(f"wm_{i}")
    mixed = lambda c: share * F.col(c) + (1 - share) * F.col(f"w{c}")
    return both.select(
        *[c for c in own.columns if c[:2] not in ("m_", "c_")], *[mixed(f"m_{i}").alias(f"m_{i}") for i in range(len(names))],
        *[(mixed(f"c_{i}_{j}") + share * (1 - share) * apart(i) * apart(j)).alias(f"c_{i}_{j}") for i, j in pairs])


def judge(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source``, the text statistics, ``base_failed`` and ``kept`` for every
    row of ``docs``; its other columns are ignored.

    A text is kept if it passes the fixed limits and its statistics are no outlier among
    the texts of its language and source that pass them.  The fewer those are, the more their
    language and then all texts say about them.  Null languages and sources count as values of
    their own.  An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    vector = transformed()
    names = list(vector)
    # Measured once; a filter on unsaved statistics would compute them again per condition.
    measured = (text_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text").checkpoint()
                .withColumn("base_failed", base_failed())
                .withColumns(vector)
                .withColumns({"_lang": F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")),
                              "_source": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))}))
    passed = measured.filter("not base_failed").select("_lang", "_source", *names)

    # Each text counts for its source, for its language and for all.
    of = ["_lang", "_source"]
    rows = (passed.withColumn("cell", F.explode(F.array(
                F.struct(F.lit(0).alias("level"), F.lit("").alias("_lang"), F.lit("").alias("_source")),
                F.struct(F.lit(1).alias("level"), F.col("_lang"), F.lit("").alias("_source")),
                F.struct(F.lit(2).alias("level"), *of))))
            .select("cell", *names).checkpoint())
    n_cells = rows.select("cell").distinct().count()
    found = core_estimates(rows, names, n_cells).select("cell.*", "*").drop("cell")
    level = lambda k: found.filter(F.col("level") == k).drop("level")
    by_lang = draw_towards(level(1), level(0).drop("_lang"), names, ["_source"])
    by_source = _root(draw_towards(level(2), by_lang.drop("_source"), names, ["_lang"]), names).drop("n").checkpoint()
    by_source = F.broadcast(by_source) if n_cells <= MAX_BROADCAST_ROWS else by_source
    outlier = F.coalesce(_distance(names) > MAX_DISTANCE, F.lit(False))
    return measured.join(by_source, ["_lang", "_source"], "left").select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~outlier).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, all columns unchanged.

    Rows are told apart by id and text together, with language and source, which the rules use.
    Null and empty texts go, as they have too few words.
    """
    row, key = F.xxhash64("doc_id", "text", "lang", "source"), unused(docs, "text_row")
    rejected = judge(docs.withColumn("doc_id", row)).filter("not kept").select(F.col("doc_id").alias(key)).distinct()
    return docs.withColumn(key, row).join(rejected, key, "left_anti").select(docs.columns)
