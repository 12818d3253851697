"""Clean a corpus for training: each stage works on all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.benchmark_overlap import remove_benchmark_passages
from tripwright.llm.near_duplicates import keep_one_of_each_group
from tripwright.llm.quality_rules import keep_good_documents
from tripwright.llm.queries import TARGET_SHARES
from tripwright.llm.repeated_lines import apply_bitmaps, keep_bitmaps
from tripwright.llm.rows import keep_rows
from tripwright.llm.source_mixing import label_domains, mix_documents
from tripwright.session import new_work_dir
from tripwright.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the rules learnt from labelled quality."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Boilerplate lines stay in one document only."""
    columns = docs.columns
    return apply_bitmaps(docs, keep_bitmaps(docs)).select(*columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each_group(docs, shingle=5, percent=80)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of test items are cut out."""
    return remove_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the rate at which they join the training mixture; those with rate 0 go."""
    domains = label_domains(read_table(spark, data_dir, "labels"), docs)
    mixed = mix_documents(docs, domains, TARGET_SHARES)
    return keep_rows(mixed, F.col("rate") > 0, mixed.columns)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored below the shared folder and read again."""
    docs, folder = read_table(spark, data_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
