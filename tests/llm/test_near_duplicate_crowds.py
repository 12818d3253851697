"""Large crowds of near copies against brute force; all texts are made up for these tests."""

import random

import numpy as np
import pytest

from tripwright.llm import near_duplicates


def expected(texts, size, percent):
    words = [t.split() for t in texts]
    sets = [{tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set() for w in words]
    group = list(range(len(sets)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return {i: root(i) for i in range(len(sets))}


@pytest.mark.parametrize("seed,crowd,size,percent", [(1, 3, 3, 90), (2, 2, 5, 80), (3, 32, 3, 90), (4, 1, 1, 96)])
def test_no_link_is_lost_in_a_crowd(spark, monkeypatch, seed, crowd, size, percent):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    base = [word() for _ in range(90)]
    line = " ".join(word() for _ in range(12))
    texts, versions = [], [base]
    for _ in range(170):  # copies of copies, with zero to eight changed, dropped or added words
        copy = list(rng.choice(versions))
        for _ in range(rng.randrange(9)):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randrange(2)] = [word() for _ in range(rng.randrange(2))]
        versions += [copy] if rng.random() < 0.1 else []
        texts.append(" ".join(copy))
    # Short texts that share one frequent line, and equal texts.
    texts += [f"{line} {' '.join(word() for _ in range(rng.randrange(5)))}" for _ in range(60)] + texts[:10]
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = near_duplicates.near_duplicate_groups(docs, size, percent).collect()
    want = expected(texts, size, percent)
    assert len(set(want.values())) > 10
    assert {r.doc_id: r.component_id for r in got} == want


def test_frequent_shingles_stand_out_from_shared_counters():
    # Made-up counts: in a large corpus about 1,000 rare shingles share a counter.
    counts = np.random.default_rng(1).poisson(1000, 10_000)
    counts[:10] += 900
    found = near_duplicates._magnitudes(counts)
    assert found[:10].min() > found[10:].max()


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_agree_in_a_lot_and_related_ones_seldom_do(percent):
    # Made-up sets of 90 to 200 shingles: copies with as many changes as allowed, and copies that are half new.
    rng = np.random.default_rng(3)
    agreed = []
    for n in range(90, 201):
        one = rng.integers(0, 2**63, n, dtype=np.uint64)
        changed = n * (100 - percent) // (100 + percent)
        for new in (changed, n // 2):
            other = np.append(one[new:], rng.integers(0, 2**63, new, dtype=np.uint64))
            size_class = int(np.log(n) / near_duplicates._size_class(percent))
            lots = [near_duplicates._lots(np.sort(x), size_class, percent) for x in (one, other)]
            agreed.append((new == changed, len(np.intersect1d(*lots))))
    assert min(count for similar, count in agreed if similar) >= 1
    assert np.mean([count for similar, count in agreed if not similar]) < 5


def test_related_texts_are_compared_in_proportion_to_their_number(spark, monkeypatch):
    # Made-up versions of one text, each with so many changes of its own that few are similar to any other.
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(100_000)}"
    base, texts = [word() for _ in range(150)], []
    for _ in range(400):
        copy = list(base)
        for at in rng.sample(range(150), rng.randrange(3, 6)):
            copy[at] = word()
        texts.append(" ".join(copy))
    texts[100] = " ".join([*texts[300].split()[:-1], word()])
    compared, similar = [], near_duplicates._similar

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_similar", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, 3, 90).collect()}
    assert got == expected(texts, 3, 90) and got[300] == 100
    assert sum(compared) < near_duplicates.CROWD * len(texts)
