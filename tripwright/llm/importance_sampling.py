"""Draw documents that resemble a target collection, by importance resampling.

Both collections are counted as hashed n-grams.  A document weighs the sum of
its features' log ratios between target and corpus; Gumbel noise from the id
turns the highest scores into a random draw without replacement, in which a
document's chance follows its weight.  Counts are kept for a fixed number of
buckets, so only a table of that size is ever gathered.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.words import small_slices, text_bytes
from tripwright.session import shared_dir

# Lower-cases A-Z and blanks every ASCII character that is neither letter nor digit.
FOLD = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


def feature_hashes(words: list[bytes], max_words: int) -> list[int]:
    """The crc32 of every run of 1 to ``max_words`` words joined by one space."""
    runs = [zlib.crc32(word) for word in words]
    hashes = list(runs)
    for more in range(1, max_words):
        # A checksum continues where the shorter run ended.
        runs = [zlib.crc32(word, zlib.crc32(b" ", run)) for run, word in zip(runs, words[more:])]
        hashes += runs
    return hashes


def _words_of_texts(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    data, bounds = text_bytes(batch.column("text"))
    folded = data.tobytes().translate(FOLD)
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield folded[start:end].split()


def bucket_counts(texts: DataFrame, buckets: int, max_words: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in (part for b in batches for part in small_slices(b)):
            found = Counter()
            for words in _words_of_texts(batch):
                found.update(feature_hashes(words, max_words))
            at = np.fromiter(found.keys(), np.int64, len(found)) % buckets
            np.add.at(total, at, np.fromiter(found.values(), np.int64, len(found)))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    summed = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in summed.collect():
        out[bucket] = n
    return out


def feature_gains(docs: DataFrame, target: DataFrame, buckets: int, max_words: int) -> np.ndarray:
    """Thousandths of the log ratio between target and corpus for each bucket, rounded down."""
    s, t = (bucket_counts(df, buckets, max_words) for df in (docs, target))
    all_s, all_t = float(s.sum() + buckets), float(t.sum() + buckets)
    return np.array([math.floor(1000 * math.log((float(a) + 1) * all_s / ((float(b) + 1) * all_t)))
                     for a, b in zip(t, s)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, max_words: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` for every row of ``docs``."""
    def weigh_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in small_slices(b)):
            n_words, n_features, weights = [], [], []
            for words in _words_of_texts(batch):
                hashes = np.array(feature_hashes(words, max_words), np.int64)
                n_words.append(len(words))
                n_features.append(len(hashes))
                weights.append(int(gains[hashes % len(gains)].sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (n_words, n_features, weights))],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(weigh_batches, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on the id and the seed alone; null without an id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(uniform))).cast("long")


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank`` (1, 2, 3...) by falling ``score``, then rising ``doc_id``.

    The rows are sorted over all tasks; the ranks of a task continue those of
    the tasks before it, so no task holds more than its range.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    # An id of monotonically_increasing_id holds the partition above bit 33 and the row's place in it below.
    placed = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order) \
        .withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("place", 33)
    before, offsets = 0, {}
    for number, n in sorted(placed.groupBy(part.alias("part")).count().collect()):
        offsets[number], before = before, before + n
    if not offsets:
        return placed.withColumn("rank", F.lit(None).cast("long")).drop("place")
    offset = F.create_map(*[F.lit(x).cast("long") for pair in offsets.items() for x in pair])
    return placed.withColumn("rank", F.element_at(offset, part) + F.col("place").bitwiseAND((1 << 33) - 1) + 1).drop("place")


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 10, max_words: int = 2,
                      buckets: int = 10_000, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every row of ``docs``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z in lower case; features are runs of up to ``max_words`` of them.  Of the
    documents with ``min_words`` words or more, the ``percent`` with the highest
    scores are drawn and carry their ``rank``; ties go to the smaller id.  A null
    or empty text has no features and weight 0.  A row without an id has no
    score and is never drawn; repeated rows score alike and may all be drawn.
    Other columns are ignored.  An empty target or corpus counts as one that
    holds every bucket equally.
    """
    shared_dir(docs.sparkSession)
    gains = feature_gains(docs, target, buckets, max_words)
    scored = weigh(docs, gains, max_words).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).checkpoint()
    eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    drawn = _ranked(scored.filter(eligible))
    size = percent * drawn.count() // 100
    return drawn.withColumn("rank", F.when(F.col("rank") <= size, F.col("rank"))) \
        .unionByName(scored.filter(~eligible).withColumn("rank", F.lit(None).cast("long")))
