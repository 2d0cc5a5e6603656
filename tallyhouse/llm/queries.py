"""The corpus operators applied to the tables of a folder, with the settings of production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (decontamination, language_id, language_model, mixing, ngram_join, phrases, quality, secrets, sharding,
                            substring_dedup, token_files)
from tallyhouse.llm.tables import keep
from tallyhouse.llm.words import word_array
from tallyhouse.session import scratch_folder

END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in each document, and whether they keep it."""
    rows = quality.measured(_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    rows = keep(rows.select("doc.doc_id", *rows.columns[1:]), "measured")
    return quality.verdicts(rows, quality.references(rows, 50)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.jaccard_components(_table(spark, folder, "documents"), length=3, percent=90)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model finds each document; every seventh one, by hash, is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = language_model.score(docs, ~F.coalesce(held_out, F.lit(False)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or with other numbers and names."""
    return decontamination.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without passages of 50 words that an earlier one has."""
    return substring_dedup.without_repeats(_table(spark, folder, "documents"), length=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, and how many of each form."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    spans = secrets.scan(_table(spark, folder, "documents"))
    return spans.select(
        "doc_id", *map(count, secrets.FORMS),
        F.sha2(joined(F.filter("spans", lambda s: s.kind != "guess")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    docs = _table(spark, folder, "documents")
    size = F.size(word_array(F.col("text"))).cast("long")
    return mixing.with_copies(docs, size, weights=(3, 1, 2), share=1.5, most=2.0).select(
        "doc_id", size.alias("size"), "mix.source_size", "mix.target",
        (size * F.col("mix.copies")).alias("taken"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the token files of the corpus, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    parts = token_files.write_token_files(
        _table(spark, folder, "documents"), scratch_folder(spark, "tokens"), tokenizer, END_ID)
    return token_files.read_token_files(parts, tokenizer, END_ID).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in 16 shards of near-equal bytes."""
    placed = sharding.shard_by_likeness(_table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; every fifth one, by hash, is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = language_id.learn(docs.where(~held_out))
    found = language_id.predict(docs, network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than by chance."""
    return phrases.collocations(_table(spark, folder, "documents"), least=100, longest=5, best=2000)
