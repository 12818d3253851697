"""Corpus jobs over the tables of a data folder, as functions of ``(spark, data_dir)``.

Each job applies one operator to the whole ``documents`` table and reduces its
output to counts, flags and digests that are quick to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.benchmark_overlap import covered_words, find_benchmark_passages
from tripwright.llm.exact_duplicates import exact_duplicates
from tripwright.llm.importance_sampling import importance_sample
from tripwright.llm.language_model import score_texts
from tripwright.llm.near_duplicates import near_duplicate_groups
from tripwright.llm.quality_rules import judge_quality
from tripwright.llm.repeated_lines import drop_repeated_lines
from tripwright.llm.repeated_passages import remove_repeated_passages
from tripwright.llm.secret_scan import BASE_RULES, find_secrets
from tripwright.llm.source_mixing import label_domains, mix_documents
from tripwright.llm.token_counts import count_tokens, read_tokenizer
from tripwright.llm.toxicity import fit_toxicity, fold, score_toxicity
from tripwright.llm.whitening import whiten
from tripwright.sources.tables import read_table

TOKEN_LIMIT = 512
TOXIC_FROM = 0.3
#: Wanted shares of the training tokens: languages, and text of poor quality in any of them.
TARGET_SHARES = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.12, "poor": 0.02}


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a passage of 50 words in an earlier document already covers."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), window=50) \
        .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of the fit."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 4) == 2
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out))) \
        .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def repeated_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of 40 characters or more that at least five documents share, kept in the last of them."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"), min_chars=40, min_docs=5, keep="last") \
        .select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the base rules and of the learnt rules."""
    return judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_overlap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside passages of ten words that a benchmark item holds."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), 10)
    n_hit = covered_words(F.col("spans")).cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def token_counts_query(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length.

    The tokenizer folder defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return count_tokens(read_table(spark, data_dir, "documents"), read_tokenizer(spark, path)) \
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def secrets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and where they stand."""
    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    spans = F.col("spans")
    kinds = [r.kind for r in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(of_kind, kinds),
        F.sha2(joined(F.filter(spans, lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        joined(spans).alias("spans"))


def language_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out of the counts."""
    held_out = fold(F.col("doc_id"), 7) == 2
    return score_texts(read_table(spark, data_dir, "documents"), ~held_out) \
        .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, percent=90)


def mixing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of every document for a mixture with set shares of languages and little poor text."""
    docs = read_table(spark, data_dir, "documents")
    return mix_documents(docs, label_domains(read_table(spark, data_dir, "labels"), docs), TARGET_SHARES).drop("text")


def importance_sample_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the test items."""
    return importance_sample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                             percent=10, max_words=1, buckets=10_000, min_words=20, seed=2024) \
        .select("doc_id", "n_features", "weight", "score", "rank")


def whitened_embeddings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest components of every embedding, uncorrelated and of equal spread."""
    return whiten(read_table(spark, data_dir, "embeddings"), components=8) \
        .withColumn("deviation", F.expr("try_cast(deviation as bigint)"))


def exact_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that differ in white space at most, and which of them stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
