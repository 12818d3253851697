"""Find texts that are equal apart from white space, and choose one row of each group.

Every partition counts the fingerprints of its texts in counting quotient
filters, one for each slice of the fingerprints.  The filters of a slice merge
in one task, where a text that fills a third of the corpus is a single slot
with a counter.  Only texts whose fingerprint was counted more than once are
then compared, byte for byte; all other texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.quotient_filter import merge_filters, pack_filter, unpack_filter
from tripwright.operators.relational import bounded_broadcast
from tripwright.session import shared_dir

# Fingerprints in one slice; a task holds about 50 bytes for each while it merges filters.
SLICE_ROWS = 2_000_000
# Groups of equal texts that are copied to every task; more of them are joined by a shuffle.
MAX_BROADCAST_GROUPS = 200_000


def without_white_space(text: Column) -> Column:
    """The text without spaces, tabs and line ends; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[\\x20\\x09-\\x0D]+", "")


def _filters_of_partition(slices: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.asarray(b.column(0)).view(np.uint64) for b in batches]
        values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        part = values % np.uint64(slices)
        order = np.argsort(part, kind="stable")
        values, part = values[order], part[order]
        for chunk in np.split(np.arange(len(values)), np.flatnonzero(part[1:] != part[:-1]) + 1) if len(values) else []:
            # The filter holds the fingerprint divided by the number of slices; the slice is the rest.
            yield pa.RecordBatch.from_arrays([pa.array([int(part[chunk[0]])], pa.int32()),
                                              pa.array([pack_filter(values[chunk] // np.uint64(slices))], pa.binary())],
                                             ["slice", "filter"])
    return build


def _repeated_in_slice(slices: int):
    def merge(key: tuple, table: pa.Table) -> pa.Table:
        values, counts = unpack_filter(merge_filters(table.column("filter").to_pylist()))
        repeated = values[counts > 1] * np.uint64(slices) + np.uint64(key[0].as_py())
        return pa.table({"fingerprint": repeated.view(np.int64)})
    return merge


def repeated_fingerprints(fingerprints: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The values of a ``long`` column that occur more than once, as ``fingerprint``."""
    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = max(parts, -(-fingerprints.count() // slice_rows))
    return fingerprints.mapInArrow(_filters_of_partition(slices), "slice int, filter binary") \
        .groupBy("slice").applyInArrow(_repeated_in_slice(slices), "fingerprint long")


def exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they are the same bytes without spaces, tabs and line
    ends; a null text counts as empty.  Of equal texts, the row stays whose
    original text has the most characters, then the one with the smallest id,
    a null id coming last.  Of rows that repeat both, exactly one stays.
    ``text_sha256`` is the digest of the text without white space.  Other columns
    are ignored, and an empty table gives an empty result.  A smaller
    ``fingerprint_bits`` saves no work, it only leaves more texts to compare.
    """
    shared_dir(docs.sparkSession)
    text = without_white_space(F.col("text"))
    fingerprint = F.shiftrightunsigned(F.xxhash64(text), 64 - fingerprint_bits) if fingerprint_bits < 64 else F.xxhash64(text)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)).alias("n_chars"),
        fingerprint.alias("fingerprint"), F.unhex(F.sha2(text, 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row")).checkpoint()

    repeated = repeated_fingerprints(rows.select("fingerprint")).checkpoint()
    # Grouped by the text itself: that compares bytes, and Spark combines copies before it shuffles them.
    equal = docs.select(fingerprint.alias("fingerprint"), text.alias("same_text")) \
        .join(bounded_broadcast(repeated), "fingerprint", "left_semi") \
        .groupBy("same_text").agg(F.count(F.lit(1)).alias("n")).filter("n > 1") \
        .select(F.unhex(F.sha2("same_text", 256)).alias("digest")).checkpoint()

    best_first = F.struct((-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = rows.join(bounded_broadcast(repeated), "fingerprint", "left_semi").groupBy("digest") \
        .agg(F.count(F.lit(1)).alias("group_size"), F.min(best_first).alias("keep")) \
        .join(equal, "digest", "left_semi").checkpoint()
    return rows.join(bounded_broadcast(groups, MAX_BROADCAST_GROUPS), "digest", "left").select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))

