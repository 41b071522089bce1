"""Runnable jobs ``(spark, root) -> DataFrame`` over ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm import (
    decontamination, exact_copies, licences, packing, quality, repeated_lines, repeated_windows, secrets, simhash,
    token_files, tokens, toxicity, vector_codes,
)
from tapeline.session import scratch_folder

SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Place documents' tokens in training sequences of ``SEQUENCE_TOKENS``; see ``packing.pack``."""
    pieces = tokens.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048 tokens."""
    return pack_documents(table(spark, root, "documents"))


def write_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's tokens to Arrow files and list the documents as read back."""
    folder = scratch_folder(spark, "token-files")
    files = token_files.write_token_files(table(spark, root, "documents"),
                                          tokenizer_file("byte_bpe_50k.json"), folder)
    return token_files.read_token_files(files, folder)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    groups = simhash.simhash_groups(table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def group_exact_copies(spark: SparkSession, root: str, index: str | None = None) -> DataFrame:
    """Every document's digest and which of its exact copies stays.

    ``index`` is the folder of the digest index, a new one by default; later loads that name it
    keep only texts that it lacks.
    """
    seen = exact_copies.DigestIndex(spark, index or scratch_folder(spark, "digest-index"))
    return exact_copies.group_copies(table(spark, root, "documents"), seen).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as a four-byte code, with what the code loses."""
    codes, books = vector_codes.compress_vectors(table(spark, root, "embeddings"))
    return codes.select(F.col("id").alias("vec_id"), "code", "error", "label_error",
                        F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    return quality.judge(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def remove_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when text repeated over 400 bytes or more is removed, and where (``spans``)."""
    done = repeated_windows.remove_repeats(table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return done.select("doc_id", "n_bytes", removed.alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "spans")


def remove_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier one already has."""
    return repeated_lines.remove_repeated_units(table(spark, root, "documents"))


def find_licences(spark: SparkSession, root: str) -> DataFrame:
    """Documents and lines that are known licence texts or notices."""
    return licences.find_licences(table(spark, root, "documents"), licences.known_licences(spark))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, root, "labels").filter(~held_out).select("doc_id", "toxic")
    share = toxicity.MAX_LABELLED / max(1, labels.count())
    if share < 1:  # so few are left that the texts can be joined without moving them
        labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * share))
    model = toxicity.train(docs.join(F.broadcast(labels), "doc_id"))
    scores = toxicity.score(docs, *model)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold an item of the benchmark, and where."""
    return decontamination.find_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every credential in the documents; the token itself is left out of the report."""
    return secrets.find_secrets(table(spark, root, "documents")).filter("secret").drop("candidate", "secret")
