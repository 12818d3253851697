"""Corpus operators against brute force on small tables with odd rows.

All texts, credentials included, are made up for these tests.
"""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwright.llm import benchmark_overlap
from tripwright.llm.benchmark_overlap import covered_words, find_benchmark_passages, remove_benchmark_passages
from tripwright.llm.language_model import BackoffAutomaton, score_texts
from tripwright.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups
from tripwright.llm.quality_rules import judge_quality, keep_good_documents
from tripwright.llm.repeated_lines import drop_repeated_lines
from tripwright.llm.repeated_passages import remove_repeated_passages
from tripwright.llm.secret_scan import find_secrets
from tripwright.llm.source_mixing import mix_documents
from tripwright.llm.token_counts import PrefixCounter, count_tokens
from tripwright.llm.toxicity import fit_toxicity, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG_LINE = "This line stands at the foot of very many pages."


def _texts():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared, base = prose(70), prose(200).split()
    texts = [None, "", " \n\t ", "a", "Été  naïve x", prose(3000), shared, f"{prose(30)} {shared} {prose(20)}"]
    texts += [f"{prose(20)}\n{LONG_LINE}\n{prose(5)}" for _ in range(6)]
    for _ in range(12):  # near copies of one text
        copy = list(base)
        copy[rng.randrange(200)] = "changed"
        texts.append(" ".join(copy))
    return texts + [texts[5], shared.upper()]


TEXTS = dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark):
    """Columns that clash with working names, and one row twice."""
    rows = [(i, t, "en", None, 1, "x") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, lang string, source string, shard int, key string")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 3 > 0), int(i % 2)) for i in TEXTS] + [(5, None, None)],
                                 "doc_id long, quality int, toxic int")


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_passages(docs):
    got, seen = _by_id(remove_repeated_passages(docs, 50)), {}
    for i, text in TEXTS.items():
        words = WORD.findall(text or "")
        covered = [False] * len(words)
        for j in range(len(words) - 49):
            if seen.setdefault(tuple(words[j:j + 50]), i) < i:
                covered[j:j + 50] = [True] * 50
        assert got[i]["kept_text"] == " ".join(w for w, c in zip(words, covered) if not c)
        assert got[i]["n_removed"] == sum(covered)


def test_passages_with_words_of_equal_code_are_told_apart(spark):
    """Made-up words ``q60`` and ``q63`` have the same code in the automaton."""
    texts = [" ".join(f"word{i} {w}" for i in range(30)) for w in ("q60", "q60", "q63", "q63")]
    got = _by_id(remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 50))
    assert [got[i]["n_removed"] for i in range(4)] == [0, 60, 0, 60]


def test_repeated_lines(docs):
    got = _by_id(drop_repeated_lines(docs))
    holders = [i for i, t in TEXTS.items() if LONG_LINE in (t or "")]
    for i, text in TEXTS.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if x != LONG_LINE or i == max(holders)]
        assert (got[i]["n_lines"], got[i]["n_dropped"], got[i]["kept_text"]) == \
            (len(lines), len(lines) - len(kept), "\n".join(kept))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs, size, percent):
    got, sets = _by_id(near_duplicate_groups(docs, size, percent)), {}
    for i, text in TEXTS.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(words))
        sets[i] = {tuple(words[j:j + n]) for j in range(len(words) - n + 1)} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_one_row_of_each_group_stays(spark):
    text = "one text that several rows of the table hold"
    rows = [(1, text, "b"), (1, text, "a"), (2, text, "c"), (3, "another text", "d"), (None, text, "e"), (None, text, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [(r["doc_id"], r["source"]) for r in keep_one_of_each_group(docs).collect()]
    assert sorted(got, key=str) == [(1, "a"), (3, "d"), (None, "e"), (None, "e")]


def test_benchmark_passages(spark, docs):
    words = TEXTS[5].split()
    items = spark.createDataFrame([("q1", " ".join(words[40:60]).upper()), ("q2", "naïve x"), ("q3", None), ("q4", "?")],
                                  "item_id string, text string")
    got = _by_id(find_benchmark_passages(docs, items).withColumn("n_hit", covered_words(F.col("spans"))))
    assert {i: (r["n_hit"], r["items"]) for i, r in got.items() if r["n_hit"]} == {
        5: (20, ["q1"]), len(TEXTS) - 2: (20, ["q1"])}
    clean = remove_benchmark_passages(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert len(_by_id(clean)[5]["text"].split()) == len(words) - 20


def test_all_benchmark_items_are_cut_from_the_original_text(spark, monkeypatch):
    words = [f"w{i}" for i in range(100)]
    text = lambda a, b: " ".join(words[a:b])
    docs = spark.createDataFrame([(1, text(0, 100)), (2, text(0, 50))], "doc_id long, text string")
    # Each item overlaps the next by half; together they cover words 10 to 45.
    items = spark.createDataFrame([(f"q{k}", text(k, k + 10)) for k in range(10, 40, 5)], "item_id string, text string")
    monkeypatch.setattr(benchmark_overlap, "BLOCK_WORDS", 10)
    assert len(benchmark_overlap._blocks(items)) > 1
    clean = _by_id(remove_benchmark_passages(docs, items))
    assert {i: r["text"].split() for i, r in clean.items()} == {1: words[:10] + words[45:]}


def test_benchmark_passages_of_rows_without_an_id_of_their_own(spark, monkeypatch):
    texts = {f"q{k}": " ".join(f"w{k}x{i}" for i in range(12)) for k in range(6)}
    items = spark.createDataFrame(list(texts.items()), "item_id string, text string")
    docs = spark.createDataFrame([(None, texts["q0"]), (None, texts["q1"]), (7, texts["q2"]), (7, texts["q2"]), (8, "none")],
                                 "doc_id long, text string")
    monkeypatch.setattr(benchmark_overlap, "BLOCK_WORDS", 10)
    assert len(benchmark_overlap._blocks(items)) > 1
    got = [(r["doc_id"], r["n_words"], r["items"]) for r in find_benchmark_passages(docs, items).collect()]
    assert sorted(got, key=str) == sorted(
        [(None, 12, ["q0"]), (None, 12, ["q1"]), (7, 12, ["q2"]), (7, 12, ["q2"]), (8, 1, [])], key=str)


def test_quality(docs, labels):
    got = _by_id(judge_quality(docs, labels))
    assert got[0]["n_words"] == 0 and got[0]["base_failed"] and not got[0]["kept"]
    assert got[5]["n_words"] == 3000 and not got[5]["base_failed"]
    assert keep_good_documents(docs, labels).columns == docs.columns


def test_toxicity_finds_held_out_insults(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(200)]
    rows = [(i, " ".join(rng.choices(words, k=60) + ["blockhead"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = _by_id(score_toxicity(data, fit_toxicity(data, data.filter("doc_id < 300"))))
    assert sum((scores[i]["score"] >= 0.3) == bool(toxic) for i, _, toxic in rows[300:]) >= 98


def test_language_model_prefers_seen_word_order(spark, docs):
    got = _by_id(score_texts(docs, F.lit(True)))
    assert got[0]["n_tokens"] == 1 and all(r["score"] < 0 for r in got.values())
    assert all(r["n_known"] == r["n_tokens"] for r in got.values())
    order = spark.createDataFrame([(i, "one two three four") for i in range(20)] + [(90, "four two one three")],
                                  "doc_id long, text string")
    scores = _by_id(score_texts(order, F.col("doc_id") < 20))
    assert scores[0]["score"] > scores[90]["score"] + 1


def test_language_model_counts_rare_words_in_order(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefgh", k=1500)) for _ in range(20)] + ["once upon a time", "upon once time a", "time", ""]
    got = _by_id(score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") != 21))
    tokens = [[*t.split(), None] for t in texts]
    runs = lambda t, size: [tuple(t[i:i + size]) for i in range(len(t) - size + 1)]
    counts = Counter(r for i, t in enumerate(tokens) if i != 21 for size in (1, 2, 3) for r in runs(t, size))
    after = Counter(r[:-1] for r in counts)
    words = {r: c for r, c in counts.items() if len(r) == 1}
    lost = (list(words.values()).count(1) + 0.5) / (len(words) + 1)

    def probability(run):
        if len(run) == 1:
            return (counts[run] - lost) / sum(words.values())
        shorter, seen = probability(run[1:]), counts[run[:-1]]
        return (max(counts[run] - 0.5, 0) + 0.5 * after[run[:-1]] * shorter) / seen if seen else shorter

    for i, t in enumerate(tokens):
        expected = sum(math.log10(probability(tuple(t[max(0, k - 2):k + 1]))) for k in range(len(t)))
        assert got[i]["score"] == pytest.approx(expected)


def test_long_texts_are_walked_in_pieces_side_by_side():
    """Made-up automaton: a word has a price of its own, and a lower one after the word before it."""
    automaton = object.__new__(BackoffAutomaton)
    automaton.words = 3
    automaton.arcs = np.array([0, 1, 2, 3 + 1, 6 + 2])  # words 0 to 2, then 1 after 0 and 2 after 1
    automaton.weight = np.array([-1.0, -2.0, -3.0, -0.25, -0.5])
    automaton.leads_to = np.array([1, 2, 3, 2, 3])
    automaton.falls_to, automaton.failure = np.zeros(4, np.int64), np.array([0.0, -0.125, -0.125, -0.125])
    steps, step = [], automaton.step
    automaton.step = lambda state, word: steps.append(1) or step(state, word)
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, 3, n) for n in (1, 2, 63, 64, 65, 5000)]

    def price(text):
        pairs = {(0, 1): -0.25, (1, 2): -0.5}
        alone = [-1.0, -2.0, -3.0]
        return alone[text[0]] + sum(pairs.get((a, b), alone[b] - 0.125) for a, b in zip(text.tolist(), text[1:].tolist()))

    got = automaton.walk(np.concatenate(texts), np.cumsum([len(t) for t in texts]))
    assert got == pytest.approx([price(t) for t in texts])
    assert len(steps) < 100


def test_token_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    got = _by_id(count_tokens(docs, definition))
    assert all(got[i]["n_tokens"] == count(t or "") for i, t in TEXTS.items())
    for text in ("I'll  go<|endoftext|> \n now, 漢字 12x ", "go  <|endoftext|>", "so!<|endoftext|><|endoftext|> \n<|endoftext|>' <|endoftext|>"):
        assert PrefixCounter(definition).prefix_counts(text) == [count(text[:i]) for i in range(len(text) + 1)]


def test_secrets(spark):
    texts = ["é token = 'abcdefgh12345' x", "secret=short", "AKIA" + "A1" * 8, "see 0123456789abcdef0 ok", None, ""]
    got = _by_id(find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [[tuple(s) for s in got[i]["spans"]] for i in range(6)] == [
        [("assign", 2, 24)], [], [("access", 0, 20)], [("hex", 4, 21)], [], []]


def test_mixing_reaches_the_targets(spark):
    data = spark.createDataFrame([(i, "some plain words here", "en" if i % 4 else "fr", "s", -1, None) for i in range(800)],
                                 "doc_id long, text string, lang string, source string, n_tokens int, rate string")
    mixed = mix_documents(data, data.selectExpr("doc_id", "lang as domain"), {"en": 0.5, "fr": 0.5})
    shares = {r["lang"]: r["n"] for r in mixed.groupBy("lang").agg(F.sum(F.col("rate") * F.col("n_tokens")).alias("n")).collect()}
    assert abs(shares["fr"] / sum(shares.values()) - 0.5) < 0.02
    reached = mixed.select("reached.*").distinct().collect()
    assert len(reached) == 1 and abs(reached[0]["fr"] - 0.5) <= 0.005


def test_mixing_comes_as_close_to_targets_out_of_reach_as_it_can(spark):
    """Every document is equally likely to be of either domain, so the shares can't differ."""
    data = spark.createDataFrame([(i, "some plain words here") for i in range(40)], "doc_id long, text string")
    mixed = mix_documents(data, data.selectExpr("doc_id", "if(doc_id % 2 = 0, 'a', 'b') as domain"), {"a": 0.8, "b": 0.2})
    assert mixed.count() == 40
    rate, reached = mixed.select("rate", "reached").first()
    assert reached["a"] == pytest.approx(reached["b"]) and rate == pytest.approx(0.64, abs=0.01)


def test_empty_tables(docs, labels):
    none = docs.limit(0)
    for df in (remove_repeated_passages(none), drop_repeated_lines(none), near_duplicate_groups(none),
               score_texts(none, F.lit(True)), find_secrets(none), judge_quality(none, labels.limit(0)),
               score_toxicity(none, fit_toxicity(none, labels.limit(0))), mix_documents(none, labels.selectExpr("doc_id", "'en' as domain"), {"en": 1})):
        assert df.count() == 0
