"""Score texts with a trigram model read as a weighted backoff automaton.

Every word, pair and triple of the training texts counts.  The states of the
automaton are the contexts that training saw: no word, one word, two words.  A
state has an arc for each word that followed it; any other word follows the
failure arc to the shorter context, at the price of the state's failure weight.
Each shard of documents compiles the part of the automaton that its texts can
reach, and walks all its texts side by side from left to right, one word a step.

Sequences are counted without a table that grows in one place.  Each shard of
documents sends its distinct sequences, sorted by hash and packed, to the
bucket of their hash range; the bucket adds them up and answers in the order
asked, so the way back needs no keys.  Triples go first, then pairs, then
words: the number of different words after a context is the number of longer
sequences that begin with it, and each of those is reported by one shard only.

Probabilities use absolute discounting.  The mass taken from seen words goes to
one class of unseen words, in the proportion in which words seen once suggest
it; for every context the probabilities of all words, the end and the unseen
class add up to one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.shards import into_shards, shard_count
from tripwright.llm.words import run_hashes, small_slices, split_words
from tripwright.session import new_work_dir

DISCOUNT = 0.5
SHARD_BYTES = 4_000_000
SLICE_BYTES = 500_000  # split into words at once
PIECE = 64  # tokens of a text that are walked one after the other
END = np.uint64(0x5DEECE66D)  # stands for the end of a text

_ASKED = "bucket int, shard int, keys binary, seen binary, after binary"
_TOLD = "shard int, size int, bucket int, seen binary, after binary, own binary, n long, v long, once long"


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and ends of all texts, and the text of each token."""
    hashes, lengths = [], []
    for part in small_slices(table, size=SLICE_BYTES):
        words = split_words(part.column("text"), fold_case=True)
        hashes.append(np.insert(words.hashes, words.first[1:], END))
        lengths.append(np.diff(words.first) + 1)
    return np.concatenate(hashes), np.repeat(np.arange(table.num_rows), np.concatenate(lengths))


def _sequences(tokens: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``size`` tokens of one text follow each other, and their hashes."""
    n = max(0, len(tokens) - size + 1)
    at = np.flatnonzero(text[:n] == text[size - 1:size - 1 + n])
    return at, _hashes(tokens, at, size)


def _hashes(tokens: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    return tokens[at] if size == 1 else run_hashes(tokens, at, at + size)


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, high bytes first: those are zero and take no room once compressed."""
    return np.diff(keys, prepend=np.uint64(0)).astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(">u8").ravel().astype(np.uint64), dtype=np.uint64)


def _answers(told: pa.Table, size: int, column: str, kind: type) -> np.ndarray:
    """What the buckets told about a shard's distinct sequences, in the order of their hashes."""
    rows = told.filter(pa.compute.equal(told.column("size"), size))
    order = np.argsort(rows.column("bucket").to_numpy())
    values = rows.column(column).to_pylist()
    return np.frombuffer(b"".join([values[i] for i in order]), kind)


def _ask(key: tuple[pa.Scalar, ...], table: pa.Table, told: pa.Table | None, size: int, buckets: int) -> pa.Table:
    """The distinct sequences of a shard by bucket, with their count in training and the words after them
    that this shard reports."""
    tokens, text = _tokens(table)
    at, hashes = _sequences(tokens, text, size)
    keys, number = np.unique(hashes, return_inverse=True)
    seen = np.bincount(number, table.column("train").to_numpy()[text[at]], len(keys)).astype(np.uint32)
    after = np.zeros(len(keys), np.uint32)
    if told is not None:
        at, hashes = _sequences(tokens, text, size + 1)
        first = np.unique(hashes, return_index=True)[1]
        own = at[first[_answers(told, size + 1, "own", np.bool_)]]
        after += np.bincount(np.searchsorted(keys, _hashes(tokens, own, size)), minlength=len(keys)).astype(np.uint32)
    starts = np.searchsorted(keys, np.array([b * 2**64 // buckets for b in range(buckets)], np.uint64))
    ends = np.append(starts[1:], len(keys))
    filled = np.flatnonzero(ends > starts)
    packed = lambda values: pa.array([values[starts[b]:ends[b]].tobytes() for b in filled], pa.binary())
    return pa.table({"bucket": filled.astype(np.int32), "shard": np.full(len(filled), key[0].as_py(), np.int32),
                     "keys": pa.array([_pack(keys[starts[b]:ends[b]]) for b in filled], pa.binary()), "seen": packed(seen), "after": packed(after)})


def _tell(key: tuple[pa.Scalar, ...], table: pa.Table, size: int) -> pa.Table:
    """Totals for every sequence that a shard asked about; ``own`` marks it for the first shard that trains on it."""
    shards = table.column("shard").to_numpy()
    order = np.argsort(shards)  # the same shard reports a sequence however often this runs
    asked = {c: table.column(c).to_pylist() for c in ("keys", "seen", "after")}
    keys = np.concatenate([_unpack(asked["keys"][i]) for i in order])
    seen, after = (np.frombuffer(b"".join([asked[c][i] for i in order]), np.uint32) for c in ("seen", "after"))
    ends = np.cumsum([len(asked["keys"][i]) // 8 for i in order])
    del asked
    distinct, number = np.unique(keys, return_inverse=True)
    total, follow = (np.bincount(number, c, len(distinct)).astype(np.int64) for c in (seen, after))
    trained = np.flatnonzero(seen)[::-1]
    first = np.full(len(distinct), -1)
    first[number[trained]] = trained  # of equal places the last one written stays
    own = np.zeros(len(keys), bool)
    own[first[first >= 0]] = True
    packed = lambda values: pa.array([v.tobytes() for v in np.split(values, ends[:-1])], pa.binary())
    once_per_bucket = lambda value: np.append(np.int64(value), np.zeros(len(order) - 1, np.int64))
    return pa.table({
        "shard": shards[order], "size": np.full(len(order), size, np.int32), "bucket": np.full(len(order), key[0].as_py(), np.int32),
        "seen": packed(total[number]), "after": packed(follow[number]), "own": packed(own),
        "n": once_per_bucket(total.sum()), "v": once_per_bucket((total > 0).sum()), "once": once_per_bucket((total == 1).sum())})


class BackoffAutomaton:
    """States, arcs and failure arcs that the texts of one shard can reach.

    State 0 is the empty context, followed by the shard's words and then its
    pairs.  ``arcs`` has the arcs sorted by state and word; state 0 has one for
    every word, so each walk finds an arc in the end.
    """

    def __init__(self, word: np.ndarray, told: pa.Table, pairs: tuple[np.ndarray, np.ndarray],
                 triples: tuple[np.ndarray, np.ndarray], alone: np.ndarray):
        """``word`` numbers the tokens, ``pairs`` and ``triples`` say where those start and number them;
        ``alone`` is the probability of each word without context."""
        count, after = ([_answers(told, size, column, np.int64) for size in (1, 2, 3)] for column in ("seen", "after"))
        self.words = len(alone)
        # The first place of each distinct pair and triple tells the words that it consists of.
        at = np.zeros(len(count[1]), np.int64)
        at[pairs[1][::-1]] = pairs[0][::-1]
        before, last = word[at], word[at + 1]
        known = np.flatnonzero(count[1] > 0)
        known = known[np.argsort(before[known] * self.words + last[known])]
        pair_at = np.zeros(len(word), np.int64)
        pair_at[pairs[0]] = pairs[1]
        at = np.zeros(len(count[2]), np.int64)
        at[triples[1][::-1]] = triples[0][::-1]
        context, shorter, third = pair_at[at], pair_at[at + 1], word[at + 2]
        seen = np.flatnonzero(count[2] > 0)
        seen = seen[np.argsort(context[seen] * self.words + third[seen])]

        # What a context leaves to shorter ones; nothing follows the end of a text.
        left = [np.where(a > 0, DISCOUNT * a / np.maximum(c, 1), 1) for c, a in zip(count[:2], after)]
        two = np.maximum(count[1] - DISCOUNT, 0) / np.maximum(count[0][before], 1) + left[0][before] * alone[last]
        three = np.maximum(count[2] - DISCOUNT, 0) / np.maximum(count[1][context], 1) + left[1][context] * two[shorter]

        first_pair = 1 + self.words
        self.arcs = np.concatenate([np.arange(self.words), (1 + before[known]) * self.words + last[known],
                                    (first_pair + context[seen]) * self.words + third[seen]])
        self.weight = np.log10(np.concatenate([alone, two[known], three[seen]]))
        self.leads_to = np.concatenate([np.where(count[0] > 0, 1 + np.arange(self.words), 0), first_pair + known, first_pair + shorter[seen]])
        self.falls_to = np.concatenate([np.zeros(first_pair, np.int64), 1 + last])
        self.failure = np.log10(np.concatenate([[1.0], *left]))

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states that ``word`` leads to, failure arcs included, and the log10 probabilities of these moves."""
        state, price = state.copy(), np.zeros(len(state))
        arc, falling = np.zeros(len(state), np.int64), np.arange(len(state))
        while len(falling):
            wanted = state[falling] * self.words + word[falling]
            found = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            arc[falling] = found
            falling = falling[self.arcs[found] != wanted]
            price[falling] += self.failure[state[falling]]
            state[falling] = self.falls_to[state[falling]]
        return self.leads_to[arc], price + self.weight[arc]

    def walk(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log10 probability of each text, its end included; text ``i`` stops before ``ends[i]``.

        Texts are walked in pieces.  A state tells two words at most, so a piece
        that starts two words early is in the state of the whole walk when it
        comes to its own words.
        """
        starts = np.append(0, ends[:-1])
        pieces = -(-(ends - starts) // PIECE)
        text = np.repeat(np.arange(len(ends)), pieces)
        first = starts[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        total, state = np.zeros(len(text)), np.zeros(len(text), np.int64)
        for ahead in range(-2, PIECE):
            at = first + ahead
            moving = np.flatnonzero((at >= starts[text]) & (at < ends[text]))
            state[moving], price = self.step(state[moving], words[at[moving]])
            if ahead >= 0:
                total[moving] += price
        return np.bincount(text, total, len(ends))


def _score(table: pa.Table, told: pa.Table, n: int, v: int, once: int) -> pa.Table:
    """Scores of a shard's texts; training has ``n`` tokens, ``v`` different ones, ``once`` of them seen once."""
    tokens, text = _tokens(table)

    def numbered(size: int) -> tuple[np.ndarray, np.ndarray]:
        at, hashes = _sequences(tokens, text, size)
        return at, np.unique(hashes, return_inverse=True)[1]

    word, seen, discount = numbered(1)[1], _answers(told, 1, "seen", np.int64), (once + 0.5) / (v + 1)
    alone = np.where(seen > 0, seen - discount, max(discount * v, 1)) / max(n, 1)
    automaton = BackoffAutomaton(word, told, numbered(2), numbered(3), alone)
    ends, c = np.cumsum(np.bincount(text, minlength=table.num_rows)), seen[word]
    add = lambda values: np.bincount(text, values, table.num_rows)
    return pa.table({
        "doc_id": table.column("doc_id"), "n_tokens": add(None), "n_known": add(c > 0).astype(np.int64),
        "train_tokens": np.full(table.num_rows, n, np.int64), "base_score": add(np.log10((c + 1) / (n + v + 1))),
        "score": automaton.walk(word, ends)})


def _asking(size: int, buckets: int) -> Callable[..., pa.Table]:
    if size == 3:
        return lambda key, table: _ask(key, table, None, size, buckets)
    return lambda key, table, told: _ask(key, table, told, size, buckets)


def _telling(size: int) -> Callable[..., pa.Table]:
    return lambda key, table: _tell(key, table, size)


def _scoring(n: int, v: int, once: int) -> Callable[..., pa.Table]:
    return lambda table, told: _score(table, told, n, v, once)


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Score every text with a model learnt from the rows where ``train`` holds.

    Words stand between ASCII white space, A-Z in lower case; every text ends
    with one more token.  Returns ``doc_id, n_tokens, n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under
    add-one smoothed word counts) and ``score`` (under the trigram model) for
    every row with an id.  Null and empty texts hold the end only.  Without
    training rows every token is unseen.
    """
    count = shard_count(docs, SHARD_BYTES, 1)
    by_shard = into_shards(docs, shards=count, train=F.coalesce(train, F.lit(False))).groupBy("shard")
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "language-model")
    told: dict[int, DataFrame] = {}
    for size in (3, 2, 1):
        shards = by_shard.cogroup(told[size + 1].groupBy("shard")) if told else by_shard
        shards.applyInArrow(_asking(size, count), _ASKED).groupBy("bucket").applyInArrow(_telling(size), _TOLD) \
            .write.parquet(f"{folder}/{size}", compression="zstd")
        told[size] = spark.read.parquet(f"{folder}/{size}")
        # The keys are not needed any more.  Spark deletes their shuffle files once the driver has
        # collected the plan as garbage, which by itself may take half an hour.
        spark.sparkContext._jvm.System.gc()
    totals = told[1].agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "v", "once")]).first()
    every = told[3].unionByName(told[2]).unionByName(told[1]).select("shard", "size", "bucket", "seen", "after")
    return by_shard.cogroup(every.groupBy("shard")).applyInArrow(
        _scoring(*totals), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double") \
        .select("doc_id", "n_tokens", "n_known", "base_score", "score", "train_tokens")
