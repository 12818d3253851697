"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram is a yes/no feature scaled by its naive Bayes log-count ratio: how
much more often it stands in toxic than in other labelled texts.  Counting runs
on Spark; n-grams whose ratio says little are dropped, which leaves a few
thousand features for the logistic regression that is fitted on the driver.
The fitted model is one table of weights by n-gram hash, so scoring reads each
text once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.words import CHUNK_BYTES, small_slices
from tripwright.session import new_work_dir

BUCKET_BITS = 20
SIZES = (4, 5, 6)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def ngram_buckets(texts: list[str | None], sizes: tuple[int, ...] = SIZES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the hash buckets of all n-grams and the text that each stands in."""
    lowered = [f" {(t or '').lower()} " for t in texts]
    lengths = np.array([len(t) for t in lowered], np.int64)
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    text = np.repeat(np.arange(len(lowered), dtype=np.int32), lengths)
    for size in sizes:
        n = len(codes) - size + 1
        if n <= 0:
            continue
        h = np.zeros(n, np.uint64)
        for k in range(size):
            h = (h + codes[k:k + n]) * _STEP
        whole = text[:n] == text[size - 1:]
        yield ((h ^ (h >> np.uint64(29))) * _STEP >> np.uint64(64 - BUCKET_BITS))[whole].astype(np.int32), text[:n][whole]


def _present(texts: list[str | None], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) pairs among the buckets marked in ``chosen``."""
    pairs = [text[at].astype(np.int64) << BUCKET_BITS | b[at]
             for b, text in ngram_buckets(texts) for at in [np.flatnonzero(chosen[b])]]
    pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


@dataclass
class ToxicityModel:
    bias: float
    buckets: np.ndarray
    weights: np.ndarray

    def scorer(self):
        table = np.zeros(1 << BUCKET_BITS, np.float64)
        table[self.buckets] = self.weights
        chosen = table != 0

        def score(texts: list[str | None]) -> np.ndarray:
            text, bucket = _present(texts, chosen)
            z = self.bias + np.bincount(text, table[bucket], minlength=len(texts))
            return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        return score


def _fit(row: np.ndarray, feature: np.ndarray, labels: np.ndarray, ratios: np.ndarray,
         steps: int = 400, ridge: float = 1.0) -> tuple[float, np.ndarray]:
    """Logistic regression on the scaled yes/no features, by gradient steps with momentum (Adam)."""
    w = np.zeros(len(ratios) + 1)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    scale = ratios[feature]
    for step in range(1, steps + 1):
        z = w[-1] + np.bincount(row, w[feature] * scale, minlength=len(labels))
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / len(labels)
        gradient = np.append(np.bincount(feature, error[row] * scale, minlength=len(ratios)) + ridge * w[:-1] / len(ratios),
                             error.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return float(w[-1]), w[:-1] * ratios


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, least_ratio: float = 2.0,
                 least_texts: int = 5) -> ToxicityModel:
    """Fit on at most ``max_rows`` rows of ``labels`` (``doc_id, toxic``), drawn by a hash of the id.

    An n-gram becomes a feature if it stands in ``least_texts`` labelled texts
    and its log-count ratio is at least ``least_ratio`` either way.  Without
    labels of both kinds every text gets the share of toxic labels (0.5 if
    there are none).
    """
    spark = docs.sparkSession
    drawn = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")) \
        .filter("doc_id is not null and toxic in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    path = new_work_dir(spark, "toxicity-sample") + "/rows"
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(drawn), "doc_id") \
        .select("toxic", "text").repartition(spark.sparkContext.defaultParallelism).write.parquet(path)
    sample = spark.read.parquet(path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for part in small_slices(batch, size=CHUNK_BYTES // 2):
                toxic = part.column("toxic").to_numpy()
                text, bucket = _present(part.column("text").to_pylist(), np.ones(1 << BUCKET_BITS, bool))
                for side in (0, 1):
                    total[side] += np.bincount(bucket[toxic[text] == side], minlength=1 << BUCKET_BITS)
        some = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[0][some]), pa.array(total[1][some])],
                                         ["bucket", "clean", "toxic"])

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    share = (toxic + 0.5) / (toxic + clean + 1)
    prior = float(np.log(share / (1 - share)))
    if not clean or not toxic:
        return ToxicityModel(prior, np.zeros(0, np.int64), np.zeros(0))
    ratio = F.log((F.col("toxic") + 1) / F.lit(toxic + 2)) - F.log((F.col("clean") + 1) / F.lit(clean + 2))
    kept = sample.mapInArrow(count, "bucket int, clean long, toxic long") \
        .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")) \
        .filter(F.col("clean") + F.col("toxic") >= least_texts) \
        .select("bucket", ratio.alias("ratio")).filter(F.abs("ratio") >= least_ratio).orderBy("bucket").toArrow()
    buckets, ratios = kept.column("bucket").to_numpy(), kept.column("ratio").to_numpy()
    chosen = np.zeros(1 << BUCKET_BITS, bool)
    chosen[buckets] = True

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch):
                text, bucket = _present(part.column("text").to_pylist(), chosen)
                at = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), pa.ListArray.from_arrays(pa.array(at), pa.array(bucket.astype(np.int32)))],
                    ["toxic", "buckets"])

    rows = sample.mapInArrow(features, "toxic int, buckets array<int>").toArrow().combine_chunks()
    lists = rows.column("buckets").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    bias, weights = _fit(row, np.searchsorted(buckets, lists.flatten().to_numpy()),
                         rows.column("toxic").to_numpy().astype(float), ratios) if len(buckets) else (prior, ratios)
    return ToxicityModel(bias, buckets, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: the probability that the text is toxic.

    The whole text counts; a null or empty text gets the score of a text
    without any telling n-gram.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = model.scorer()
        for batch in batches:
            for part in small_slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(of(part.column("text").to_pylist()))], ["doc_id", "score"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document by the checksum of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))
