"""Find credentials in documents and tell them from other long tokens.

Patterns find candidates; a random forest then removes the false positives.  It is trained
on labelled findings and looks at a candidate's length, its character transitions, how much
of it dictionary words cover, the path of its document and the words beside it.  All of it
is DataFrame expressions and Spark's own learning library.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm.rows import unused
from tapeline.session import shared_dir

# Whatever is assigned to a secret's name: up to the closing quote, or to the next space.
ASSIGNED = (r"(?<=[:=]\s{0,2}[\"']?)(?<=(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|secret[_-]?key|credential|private[_-]?key)"
            r"[\"'\]]{0,2}\s{0,2}[:=]\s{0,2}[\"']?)"
            r"(?:(?<=\")[^\"\n]+(?=\")|(?<=')[^'\n]+(?=')|[^\s\"'<>]*[^\s\"'<>,;.)])")
# A long run of key characters; slashes belong to it unless it is a part of an address.
RUN = r"(?<![A-Za-z0-9+/_.-])(?!//)[A-Za-z0-9+/_-]{12,}+(?!\.[A-Za-z0-9])={0,2}"
# The same with dots inside, or between the slashes of an address.
DOTTED = r"(?<![A-Za-z0-9+_-])(?=[A-Za-z0-9+_.-]{12})[A-Za-z0-9+_-]++(?:\.[A-Za-z0-9+_-]++)*+={0,2}"
CANDIDATE = f"{ASSIGNED}|{RUN}|{DOTTED}"
BESIDE = 40
# Shorter secrets may also be parts of other words.
LONG = 12
# Findings used for training, at most; a forest gains little from more.
MAX_LABELLED = 20_000

# Beginnings that providers give their keys.
KEY_FORMATS = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^sk_live_[A-Za-z0-9]{16,}$|^xox[abpr]-|^AIza[A-Za-z0-9_-]{35}$|^glpat-|^SG\.[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}$|^ya29\.[A-Za-z0-9_-]{20,}|^eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\."
SECRET_WORDS = r"(?i)(password|passwd|pwd|secret|token|api_?key|credential|private_?key)\W{0,4}$"
HARMLESS_WORDS = r"(?i)(commit|sha1|sha256|md5|checksum|digest|uuid|isbn|phone|order|invoice|version|id)\W{0,4}$"
SAMPLE_PATHS = r"(?i)(test|example|sample|mock|fixture|doc)"
# Words, or words joined by punctuation.
WORDS = r"^[+/_-]*([A-Z]?[a-z]+|[A-Z]+)([+/_.-]+([A-Z]?[a-z]+|[A-Z]+))*[+/_-]*$"
# The dictionary: the words that most documents have, of those in at least a few.
DICTIONARY_WORDS, WORD_DOCS = 20_000, 3

FEATURES = ["length", "case_changes", "digit_changes", "digits", "symbols", "distinct", "dictionary",
            "sample_path", "secret_word", "harmless_word", "assigned", "quoted"]


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id, path, start, candidate, before, after`` for every long token and every value
    assigned to a secret's name.

    ``start`` counts characters from 0; ``before`` and ``after`` are the text beside it.
    """
    # The text splits into the pieces between candidates; their lengths give the places.
    found = (docs
             .select("doc_id", F.col(path).cast("string").alias("path"), F.monotonically_increasing_id().alias("row"),
                     F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("hits"),
                     F.split("text", CANDIDATE, -1).alias("rest")))
    rest, hits = F.col("rest"), F.col("hits")
    beside = lambda *parts: F.concat_ws("", *parts)
    each = found.select("doc_id", "path", "row", F.posexplode(F.transform("hits", lambda hit, i: F.struct(
        hit.alias("candidate"), F.length(F.get(rest, i)).alias("gap"),
        F.right(beside(F.get(rest, i - 1), F.get(hits, i - 1), F.get(rest, i)), F.lit(BESIDE)).alias("before"),
        F.left(beside(F.get(rest, i + 1), F.get(hits, i + 1), F.get(rest, i + 2)), F.lit(BESIDE)).alias("after")))).alias("k", "hit"))
    so_far = Window.partitionBy("row").orderBy("k")
    ends = F.sum(F.col("hit.gap") + F.length("hit.candidate")).over(so_far)
    return each.select("doc_id", "path", (ends - F.length("hit.candidate")).cast("long").alias("start"),
                       "hit.candidate", "hit.before", "hit.after")


def _changes(text: Column, kinds: str) -> Column:
    """Places where one of two kinds of characters follows the other."""
    return F.size(F.regexp_extract_all(text, F.lit(kinds), F.lit(0))).cast("double")


def dictionary(docs: DataFrame) -> list[str]:
    """The most common words of ``docs``, by the number of documents that have them.

    A small table of how many words are how common tells from which number on they are few enough.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit("(?<![a-z0-9])[a-z]{3,20}(?![a-z0-9])"), F.lit(0)))
    counts = (docs.select(F.explode(words).alias("word")).groupBy("word").count().filter(F.col("count") >= WORD_DOCS)
              .withColumn("level", F.floor(50 * F.log("count"))).checkpoint())  # levels 2% apart
    left, lowest = DICTIONARY_WORDS, None
    for r in counts.groupBy("level").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("level")).collect():
        if r.words > left:
            break
        left, lowest = left - r.words, r.level
    return [] if lowest is None else [r.word for r in counts.filter(F.col("level") >= lowest).select("word").collect()]


def describe(candidates: DataFrame, words: list[str]) -> DataFrame:
    """``candidates`` with the ``FEATURES`` of the classifier; ``words`` is the dictionary."""
    text, size = F.col("candidate"), F.length("candidate")
    parts = F.regexp_extract_all(text, F.lit("[A-Z]?[a-z]+|[A-Z]+"), F.lit(0))
    known = F.array_join(F.filter(parts, lambda part: F.lower(part).isin(words)), "")
    share = lambda count: count / size
    flag = lambda column, pattern: F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")
    return candidates.withColumns({
        "length": size.cast("double"),
        "case_changes": share(_changes(text, "(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]")),
        "digit_changes": share(_changes(text, "(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]")),
        "digits": share(size - F.length(F.translate(text, "0123456789", ""))),
        "symbols": share(size - F.length(F.regexp_replace(text, "[^A-Za-z0-9]", ""))),
        "distinct": share(F.size(F.array_distinct(F.split(text, "")))),
        "dictionary": share(F.length(known)),
        "sample_path": flag("path", SAMPLE_PATHS),
        "secret_word": flag("before", SECRET_WORDS), "harmless_word": flag("before", HARMLESS_WORDS),
        "assigned": flag("before", r"[=:]\s*[\"']?$"), "quoted": flag("before", r"[\"']$")})


def label_by_format(candidates: DataFrame) -> DataFrame:
    """Findings whose form alone tells what they are, with ``secret`` 1 or 0.

    Keys in a provider's format and values assigned to a secret's name are secrets, unless
    they are dictionary words; plain numbers, values named as something harmless and tokens
    made of words aren't.
    """
    before, text = F.col("before"), F.col("candidate")
    named = before.rlike(SECRET_WORDS)
    secret = text.rlike(KEY_FORMATS) | (named & (text.rlike("[0-9].*[A-Za-z]|[A-Za-z].*[0-9]")
                                                 | ((F.col("assigned") == 1) & (F.col("dictionary") < 0.5) & text.rlike("[A-Za-z]"))))
    harmless = (text.rlike(r"^[0-9_/+.-]+$") | before.rlike(HARMLESS_WORDS) | text.rlike(WORDS)
                | text.rlike(r"^[A-Za-z]+[-_/][A-Za-z]+[-_/]?[0-9]{1,4}$"))
    return (candidates.withColumn("secret", F.when(secret, 1).when(harmless, 0)).filter("secret is not null"))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source",
                 max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, start, length, candidate, score, secret`` for every candidate in ``docs``.

    ``score`` is the forest's chance, 0 to 1, that it is a credential; ``secret`` is whether
    it is at least 0.5.  ``labelled`` has findings like those of ``find_candidates`` with
    ``secret`` 0 or 1; without it, candidates that their form gives away are used.  If all
    labels agree, so do all scores; without labels every candidate counts as a secret.
    """
    shared_dir(docs.sparkSession)
    words = dictionary(docs)
    found = describe(find_candidates(docs, path), words).checkpoint()
    known = describe(labelled, words) if labelled is not None else label_by_format(found)
    known = known.filter("secret in (0, 1)").select(*FEATURES, F.col("secret").cast("double").alias("secret"),
                                                      F.pmod(F.xxhash64("candidate", "before", "after"), F.lit(1_000_000)).alias("draw"))
    share, count = known.agg(F.avg("secret"), F.count(F.lit(1))).first()
    if share is None or share in (0.0, 1.0):
        scored = found.withColumn("score", F.lit(1.0 if share is None else share))
    else:
        if count > max_labelled:  # half of each kind, as secrets are few
            part = lambda share: int(min(1e6, 1e6 * max_labelled / 2 / (share * count)))
            known = known.filter(F.col("draw") < F.when(F.col("secret") == 1, part(share)).otherwise(part(1 - share)))
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(labelCol="secret", numTrees=20, maxDepth=6, seed=1, featureSubsetStrategy="sqrt")
        model = forest.fit(rows.transform(known).select("features", "secret"))
        scored = model.transform(rows.transform(found)).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", F.length("candidate").cast("long").alias("length"), "candidate", "score",
                         (F.col("score") >= 0.5).alias("secret"))


def redact(docs: DataFrame, mark: str = "[secret]", path: str = "source") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay.

    Rows are told apart by id and text together, so missing and repeated ids do no harm.  Null and
    empty texts stay as they are.
    """
    row, key, hits = F.xxhash64("doc_id", "text"), unused(docs, "text_row"), unused(docs, "secrets_found")
    secrets = (find_secrets(docs.select(row.alias("doc_id"), path, "text"), path=path).filter("secret")
               .groupBy(F.col("doc_id").alias(key))
               .agg(F.sort_array(F.collect_set(F.struct("start", "length", "candidate"))).alias(hits)))
    # The text between the secrets; long ones are blanked wherever else they stand, too.
    end = lambda i: F.coalesce(F.get(hits, i)["start"] + F.get(hits, i)["length"], F.lit(0)).cast("int")
    between = F.transform(hits, lambda secret, i: F.substring("text", end(i - 1) + 1, secret["start"].cast("int") - end(i - 1)))
    rest = F.substring("text", end(F.size(hits) - 1) + 1, F.length("text"))
    long = F.array_distinct(F.filter(F.col(f"{hits}.candidate"), lambda secret: F.length(secret) >= LONG))
    clean = F.aggregate(F.sort_array(long, asc=False), F.concat(F.array_join(between, mark), F.lit(mark), rest),
                        lambda text, secret: F.replace(text, secret, F.lit(mark)))
    return (docs.withColumn(key, row).join(secrets, key, "left")
            .withColumn("text", F.when(F.col(hits).isNull(), F.col("text")).otherwise(clean)).select(docs.columns))
