"""Remove passages of a minimum length that already stand in an earlier document.

1. Every run of ``window`` words picks the phrase with the smallest hash among
   the short ones inside it.  Equal runs pick the same one, so only about one
   phrase in twenty words has to be shuffled to learn which passages recur.
2. A recurring phrase that always stands in the same passage confirms all of
   it.  Where the surroundings differ, the hashes of the runs are compared.
3. Each shard of documents compiles its confirmed phrases into one Aho-Corasick
   automaton over word codes and streams all its documents through it.  The
   passage around each hit is then checked by a 64-bit hash.

A passage that stands in a large part of all documents reaches a reducer once
per shard, not once per document.
"""

from __future__ import annotations

from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.shards import into_shards
from tripwright.llm.words import Words, run_hashes, small_slices, split_words

# The automaton reads each word as one of these characters, which take two bytes.
FIRST_CODE, CODES = 0x100, 0x700
NOWHERE = np.iinfo(np.int64).max

_HOLDERS = "key long, shard int, first long, last long"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _phrase_size(window: int) -> int:
    return max(1, window // 3)


def _phrase_hashes(words: Words, size: int) -> np.ndarray:
    at = np.arange(max(0, len(words.hashes) - size + 1))
    return run_hashes(words.hashes, at, at + size)


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of each window and the hash of the phrase that it picks."""
    starts, size = words.windows(window), _phrase_size(window)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    return starts, _sliding_min(_phrase_hashes(words, size), window - size + 1)[starts]


def _codes(words: Words) -> np.ndarray:
    return (FIRST_CODE + words.hashes % np.uint64(CODES)).astype("<u2")


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the runs in which none of ``keys`` changes."""
    change = np.ones(len(keys[0]), bool)
    if len(change):
        change[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    starts = np.flatnonzero(change)
    return starts, np.append(starts[1:], len(change))[:len(starts)]


def _reduced(keys: np.ndarray, columns: list[tuple[np.ufunc, np.ndarray]]) -> tuple[np.ndarray, list[np.ndarray]]:
    """One entry per distinct key, each column reduced by its function."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts, _ = _runs(keys)
    return keys[starts], [f.reduceat(c[order], starts) if len(starts) else c for f, c in columns]


def _looked_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray, missing) -> np.ndarray:
    """``values`` of ``keys`` found in the sorted ``known``, else ``missing``."""
    if not len(known):
        return np.full(len(keys), missing)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], missing)


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _joined(parts: list[np.ndarray], dtype) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def _anchors(window: int):
    size = _phrase_size(window)

    def of_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        picked, docs, around, before, length = [], [], [], [], []
        phrases = [np.zeros((0, size), "<u2")]
        for part in small_slices(table):
            words = split_words(part.column("text"))
            starts, anchors = _windows(words, window)
            if len(starts):
                doc = _column(part, "doc_id")[words.text_of_word()[starts]]
                a, b = _runs(anchors, doc)
                start, end = starts[a], starts[b - 1] + window
                # Where the phrase first stands in the passage of the windows that pick it.
                inside = _phrase_hashes(words, size)[start[:, None] + np.arange(window - size + 1)].argmin(axis=1)
                picked.append(anchors[a].view(np.int64))
                docs.append(doc[a])
                around.append(run_hashes(words.hashes, start, end).view(np.int64))
                before.append(inside)
                length.append(end - start)
                phrases.append(_codes(words)[(start + inside)[:, None] + np.arange(size)])
        doc, block = _joined(docs, np.int64), _joined(around, np.int64)
        keys, (first, last, low, high, one) = _reduced(_joined(picked, np.int64), [
            (np.minimum, doc), (np.maximum, doc), (np.minimum, block), (np.maximum, block), (np.minimum, np.arange(len(doc)))])
        return pa.table({"key": keys, "shard": np.full(len(keys), key[0].as_py(), np.int32),
                         "first": first, "last": last, "low": low, "high": high,
                         "before": _joined(before, np.int64)[one].astype(np.int32), "length": _joined(length, np.int64)[one],
                         "phrase": pa.array([p.tobytes() for p in np.concatenate(phrases)[one]], pa.binary())})
    return of_shard


def _differing_windows(window: int):
    def of_shard(key: tuple[pa.Scalar, ...], table: pa.Table, anchors: pa.Table) -> pa.Table:
        known = np.sort(_column(anchors, "key"))
        hashes, docs = [], []
        for part in small_slices(table) if len(known) else ():
            words = split_words(part.column("text"))
            starts, picked = _windows(words, window)
            starts = starts[_looked_up(picked.view(np.int64), known, np.ones(len(known), bool), False)]
            hashes.append(run_hashes(words.hashes, starts, starts + window).view(np.int64))
            docs.append(_column(part, "doc_id")[words.text_of_word()[starts]])
        doc = _joined(docs, np.int64)
        keys, (first, last) = _reduced(_joined(hashes, np.int64), [(np.minimum, doc), (np.maximum, doc)])
        return pa.table({"key": keys, "shard": np.full(len(keys), key[0].as_py(), np.int32),
                         "first": first, "last": last})
    return of_shard


def _covered(words: Words, docs: np.ndarray, window: int, automaton: ahocorasick.Automaton,
             phrases: dict[str, np.ndarray], windows: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Which words lie in a passage that an earlier document holds."""
    out, size = np.zeros(len(words.hashes) + 1, np.int32), _phrase_size(window)
    codes, bounds, hits = _codes(words).tobytes().decode("utf-16-le"), words.first.tolist(), []
    for text, (a, b) in enumerate(zip(bounds, bounds[1:])) if len(automaton) else ():
        hits += [(end + 1 - size, text, p) for end, alike in automaton.iter(codes, a, b) for p in alike]
    if not hits:
        return out[:-1] > 0
    at, text, phrase = np.array(hits).T
    known = {name: column[phrase] for name, column in phrases.items()}
    same = lambda start, end, hashes: run_hashes(words.hashes, start, end).view(np.int64) == hashes
    real = same(at, at + size, known["key"]) & (known["first"] < docs[text])

    def cover(start: np.ndarray, end: np.ndarray) -> None:
        np.add.at(out, start, 1)
        np.add.at(out, end, -1)

    start = at - known["before"]
    end = start + known["length"]
    whole = np.flatnonzero(real & known["whole"] & (start >= words.first[text]) & (end <= words.first[text + 1]))
    whole = whole[same(start[whole], end[whole], known["low"][whole])]
    cover(start[whole], end[whole])

    # Surroundings differ: each window around the phrase is looked up by itself.
    part = np.flatnonzero(real & ~known["whole"])
    start, text = (at[part, None] - np.arange(window - size + 1)).ravel(), np.repeat(text[part], window - size + 1)
    inside = (start >= words.first[text]) & (start + window <= words.first[text + 1])
    start, one = np.unique(start[inside], return_index=True)
    holder = _looked_up(run_hashes(words.hashes, start, start + window).view(np.int64), *windows, NOWHERE)
    start = start[holder < docs[text[inside][one]]]
    cover(start, start + window)
    return np.cumsum(out[:-1]) > 0


def _without_repeats(window: int):
    def of_shard(table: pa.Table, confirmed: pa.Table) -> pa.Table:
        is_phrase = confirmed.column("phrase").is_valid()
        runs, found = confirmed.filter(pa.compute.invert(is_phrase)), confirmed.filter(is_phrase)
        order = np.argsort(_column(runs, "key"))
        windows = _column(runs, "key")[order], _column(runs, "first")[order]
        phrases = {c: _column(found, c) for c in ("key", "first", "whole", "low", "before", "length")}
        automaton = ahocorasick.Automaton()
        for i, phrase in enumerate(found.column("phrase").to_pylist()):
            # Phrases whose words have the same codes share an entry and are told apart by their hash.
            pattern = phrase.decode("utf-16-le")
            automaton.add_word(pattern, (*automaton.get(pattern, ()), i))
        automaton.make_automaton()
        out = {"doc_id": [], "n_words": [], "n_removed": [], "kept_text": []}
        for part in small_slices(table):
            words = split_words(part.column("text"))
            kept = ~_covered(words, _column(part, "doc_id"), window, automaton, phrases, windows)
            data = words.data.tobytes()
            for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                own = data[words.text_ends[i]:words.text_ends[i + 1]].split()  # at the same bytes as split_words
                n = int(kept[a:b].sum())
                out["n_words"].append(b - a)
                out["n_removed"].append(b - a - n)
                out["kept_text"].append((b" ".join(own if n == b - a else compress(own, kept[a:b].tolist()))).decode())
            out["doc_id"] += part.column("doc_id").to_pylist()
        return pa.table(out, pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                                        ("kept_text", pa.string())]))
    return of_shard


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Drop each word covered by ``window`` consecutive words that also start in a document with a smaller id.

    Words are what stands between ASCII white space; they are compared as they
    are.  Returns ``doc_id, n_words, n_removed, kept_text`` for every input
    row with an id, the kept words joined by one space.  A null or empty text
    has no words; a text with fewer than ``window`` words keeps all of them;
    repeats within one document stay.  An empty table gives an empty result.
    """
    shards = into_shards(docs)
    by_shard = shards.groupBy("shard")
    anchors = by_shard.applyInArrow(_anchors(window), _HOLDERS + ", low long, high long, before int, length long, phrase binary")
    same = Window.partitionBy("key")
    holders = [F.min("first").over(same).alias("first"), F.max("last").over(same).alias("last")]
    recurring = anchors.select("key", "shard", *holders, (F.min("low").over(same) == F.max("high").over(same)).alias("whole"),
                               "low", "before", "length", "phrase").filter("first != last").drop("last")
    windows = by_shard.cogroup(recurring.filter("not whole").select("key", "shard").groupBy("shard")) \
        .applyInArrow(_differing_windows(window), _HOLDERS)
    differing = windows.select("key", "shard", *holders).filter("first != last").drop("last")
    confirmed = recurring.unionByName(differing, allowMissingColumns=True)
    return by_shard.cogroup(confirmed.groupBy("shard")) \
        .applyInArrow(_without_repeats(window), "doc_id long, n_words long, n_removed long, kept_text string")
