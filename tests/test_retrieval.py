import math
import os
import random

import pytest
import regex

from tests.oracle_compare import assert_same
from tripwright.operators.merge import create_database
from tripwright.plans import retrieval as R
from tripwright.plans import retrieval_sql as S
from tripwright.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retrieve_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(R.retrieve_context_query(spark, d), S.RETRIEVE_CONTEXT_SQL, d, rel=1e-6)


def test_chunks_rebuild_every_document(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    chunks = R.chunk_documents(docs, 37).collect()
    by_doc = {}
    for r in sorted(chunks, key=lambda r: (r.doc_id, r.chunk_no)):
        by_doc.setdefault(r.doc_id, []).append(r.chunk_text)
    for d in docs.collect():
        expected = [w for w in regex.split(r"\p{White_Space}+", d.text or "") if w]
        got = by_doc.get(d.doc_id, [])
        assert " ".join(got) == " ".join(expected)
        assert all(1 <= len(c.split(" ")) <= 37 for c in got)
        assert len(got) == -(-len(expected) // 37)


def test_index_replaces_store_and_embeds_equal_texts_equally(spark):
    # Made-up documents for the test, with odd white space and an empty text.
    docs = spark.createDataFrame(
        [(1, "alpha beta gamma  delta"), (2, "alpha beta gamma delta"), (3, "   "), (4, None)],
        "doc_id bigint, text string")
    store = f"{create_database(spark, 'test_index')}.passages"
    R.index_documents(spark, docs, store, 2)
    stored = R.index_documents(spark, docs, store, 2).collect()
    assert len(stored) == 4
    vecs = {(r.doc_id, r.chunk_no): r.embedding for r in stored}
    assert vecs[(1, 0)] == vecs[(2, 0)] and len(vecs[(1, 0)]) == R.EMBED_DIM


def test_prompts_hold_passages_in_rank_order(spark, sf0001):
    prompts = R.assemble_prompts_query(spark, sf0001).collect()
    hits = R.retrieve_context_query(spark, sf0001).collect()
    assert {p.question_id for p in prompts} == {h.question_id for h in hits}
    for p in prompts:
        assert p.prompt.startswith(R.SYSTEM_MESSAGE)
        assert p.prompt.index("[1] ") < p.prompt.index("[2] ") < p.prompt.index("[3] ")


def test_nearest_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    """Small whole numbers as made-up vectors, so that many scores tie."""
    monkeypatch.setattr(R, "QUESTION_BLOCK", 7)
    rng = random.Random(4)
    vector = lambda n: [float(rng.randrange(-1, 2)) for _ in range(n)]
    stored = [(i // 3, i % 3, vector(3)) for i in range(400)] + [(500, i, [1.0, 1.0, 0.0]) for i in range(300)]
    stored += [(600, 0, None), (601, 0, []), (602, 0, [math.nan, 1.0, 1.0]), (603, 0, [2.0, 1.0]), (604, 0, [None, 1.0, 1.0])]
    asked = [(i, vector(3)) for i in range(30)] + [(30, [1.0, 0.0]), (31, None), (32, [0.0] * 3), (None, [1.0] * 3)]
    norm = lambda v: math.sqrt(sum(x * x for x in v))
    usable = lambda v: v and None not in v and norm(v) > 0
    want = {}
    for q, v in asked:
        if q is not None and usable(v):
            scored = sorted((-round(sum(a * b for a, b in zip(v, w)) / norm(v) / norm(w), 12) + 0.0, d, c)
                            for d, c, w in stored if usable(w) and len(w) == len(v))
            want |= {(q, rank): (d, c, pytest.approx(-s)) for rank, (s, d, c) in enumerate(scored[:4], 1)}
    got = R.nearest(spark.createDataFrame(asked, "question_id long, embedding array<double>"),
                    spark.createDataFrame(stored, "doc_id long, chunk_no int, embedding array<float>").repartition(6),
                    4, cid=["doc_id", "chunk_no"]).collect()
    assert {(r.question_id, r["rank"]): (r.doc_id, r.chunk_no, r.score) for r in got} == want
    assert len(got) == len(want)


def test_a_chunk_finds_itself_and_unnamed_documents_do_not_matter(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    store = f"{create_database(spark, 'test_search')}.passages"
    chunks = R.index_documents(spark, docs, store, 60)
    texts = chunks.filter("chunk_no = 1").selectExpr("doc_id as item_id", "chunk_text as text")
    questions = texts.unionByName(texts.limit(3)).unionByName(
        spark.createDataFrame([(-1, None), (-2, " "), (None, "word")], "item_id long, text string"))
    hits = R.search_passages(questions, chunks, 3).checkpoint()
    first = {r.item_id: r for r in hits.filter("rank = 1").collect()}
    assert set(first) == {r.item_id for r in texts.collect()}
    assert all(r.score == pytest.approx(1, abs=1e-6) for r in first.values())
    assert hits.count() == 3 * len(first)

    named = docs.join(hits.select("doc_id").distinct(), "doc_id", "left_semi")
    fewer = R.search_passages(questions, R.index_documents(spark, named, f"{store}_named", 60), 3)
    assert sorted(map(tuple, fewer.collect())) == sorted(map(tuple, hits.collect()))
