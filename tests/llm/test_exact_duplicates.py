"""Groups of equal texts against brute force; all texts are made up for these tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tripwright.llm.exact_duplicates import exact_duplicates
from tripwright.llm.quotient_filter import merge_filters, pack_filter, unpack_filter

SPACES = str.maketrans("", "", " \t\n\x0b\x0c\r")


@pytest.mark.parametrize("size,limit", [(0, 10), (1, 2**64), (500, 40), (3000, 2**64), (70_000, 2**63)])
def test_filters_merge_without_loss(size, limit):
    rng = random.Random(size)
    parts = [[rng.randrange(limit) for _ in range(size)] for _ in range(3)]
    parts[2] += parts[0][:100] * 3 + [0, 2**64 - 1]
    merged = merge_filters(pack_filter(np.array(p, np.uint64)) for p in parts)
    values, counts = unpack_filter(merged)
    assert values.tolist() == sorted(set(values.tolist()))
    assert dict(zip(values.tolist(), counts.tolist())) == Counter(v for p in parts for v in p)


def test_no_filters_merge_to_an_empty_one():
    assert len(unpack_filter(merge_filters([]))[0]) == 0


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").translate(SPACES), []).append((-len(text or ""), i is None, i or 0, i))
    return Counter((i, min(g)[3], len(g), hashlib.sha256(key.encode()).hexdigest())
                   for key, g in groups.items() for *_, i in g)


@pytest.mark.parametrize("bits", [64, 3])  # with 3 bits, most texts share a fingerprint
def test_groups_equal_brute_force(spark, bits):
    rng = random.Random(3)
    texts = [None, "", " \n", "a b", "ab", "a\tb\r\n", "a b", "A b", "é è", "éè ", "x" * 300_000, "x" * 300_000 + "\n"]
    texts += ["hot text"] * 60 + [" ".join(rng.choice("ab") for _ in range(4)) for _ in range(40)]
    rows = list(enumerate(texts)) + [(None, "hot text"), (None, "only here")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, row int, digest string") \
        .repartition(5)
    got = exact_duplicates(docs, fingerprint_bits=bits).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_one_row_stays_where_rows_repeat(spark):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (1, "same"), (2, "other")], "doc_id long, text string")
    got = exact_duplicates(docs).collect()
    assert sorted((r.doc_id, r.group_size, r.kept) for r in got) == [(1, 3, False), (1, 3, False), (1, 3, True), (2, 1, True)]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
