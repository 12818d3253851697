"""Importance resampling against brute force; all texts are made up for these tests."""

import hashlib
import math
import random
import re
import zlib

import pytest

from tripwright.llm.importance_sampling import importance_sample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text, max_words):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, max_words, buckets, min_words, seed):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    counts = []
    for texts in ([t for _, t in docs], target):
        counts.append([0] * buckets)
        for text in texts:
            for feature in features(text, max_words)[1]:
                counts[-1][bucket(feature)] += 1
    s, t = counts
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    out = {}
    for i, text in docs:
        n_words, found = features(text, max_words)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in found)
        out[i] = [n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i in out if out[i][0] >= min_words), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(fit[:percent * len(fit) // 100], 1):
        out[i][4] = rank
    return out


@pytest.mark.parametrize("max_words,percent", [(1, 10), (3, 100)])
def test_draw_equals_brute_force(spark, max_words, percent):
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(["Taxi", "ride", "été", "ÉTÉ", "x1", "fare--", "日本", "night\x00day"]) for _ in range(n))
    texts = [None, "", "?!", "a", "Word" * 50_000, prose(20_000)] + [prose(rng.randrange(60)) for _ in range(150)]
    docs, target = list(enumerate(texts)), ["taxi ride at night", None, "", "fare x1 x1"]
    frame = spark.createDataFrame([(i, t, 0, "n") for i, t in docs], "doc_id long, text string, weight int, rank string").repartition(4)
    got = importance_sample(frame, spark.createDataFrame([(t,) for t in target], "text string"),
                            percent=percent, max_words=max_words, buckets=50, min_words=20, seed=2024).collect()
    want = expected(docs, target, percent, max_words, 50, 20, 2024)
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in got} == want
    assert len(got) == len(docs)


def test_draw_prefers_what_the_target_holds(spark):
    docs = spark.createDataFrame([(i, ("harbour " if i % 4 == 0 else "mountain ") * 30) for i in range(400)], "doc_id long, text string")
    target = spark.createDataFrame([("harbour harbour",)], "text string")
    drawn = [r.doc_id for r in importance_sample(docs, target).filter("rank is not null").collect()]
    assert len(drawn) == 40 and all(i % 4 == 0 for i in drawn)


def test_rows_without_id_and_empty_tables(spark):
    target = spark.createDataFrame([], "text string")
    docs = spark.createDataFrame([(None, "word " * 30), (1, "word " * 30), (1, "word " * 30)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r["rank"]) for r in importance_sample(docs, target, percent=100).collect())
    assert got == [(0, None), (1, 1), (1, 2)]
    assert importance_sample(docs.limit(0), target).count() == 0
