"""Find and remove passages of test items from training documents.

The normalised words of the items form one suffix automaton.  Each document
moves through it word by word; the automaton always knows the longest run of
words, ending here, that also stands in some item.  Stretches of a document
too short to hold a passage of known words are skipped beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.words import ALPHANUMERIC, Words, small_slices, split_words

# Words of test items in one automaton; larger item tables are handled in several blocks.
BLOCK_WORDS = 150_000
# Slices of documents that wait in memory while the automata of several blocks read them in turn.
HELD_SLICES = 32


class SuffixAutomaton:
    """All runs of words of a sequence; ``step`` extends the current match by a word."""

    def __init__(self, sequence: list[int]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        last = 0
        for word in sequence:
            last = self._append(last, word)

    def _new(self, arcs: dict[int, int], link: int, length: int) -> int:
        self.next.append(arcs)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _append(self, last: int, word: int) -> int:
        new = self._new({}, 0, self.length[last] + 1)
        p = last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][word]
            if self.length[q] != self.length[p] + 1:
                copy = self._new(dict(self.next[q]), self.link[q], self.length[p] + 1)
                while p >= 0 and self.next[p].get(word) == q:
                    self.next[p][word] = copy
                    p = self.link[p]
                self.link[q] = copy
                q = copy
            self.link[new] = q
        return new

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        if word in self.next[state]:
            return self.next[state][word], matched + 1
        return 0, 0

    def suffix_state(self, state: int, size: int) -> int:
        """The state of the last ``size`` matched words."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state


class ItemPassages:
    """Windows of ``window`` consecutive words of each item; a shorter item is one window."""

    def __init__(self, ids: list[str], texts: list[str], window: int):
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC, fold_case=True)
        self.known, codes = np.unique(words.hashes, return_inverse=True)
        items = [codes[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:])]
        # A different negative number after each item keeps matches from running on into the next.
        self.automaton = SuffixAutomaton([w for i, item in enumerate(items) for w in (*item, -1 - i)])
        self.items: dict[tuple[int, int], set[str]] = {}
        for name, item in zip(ids, items):
            size = min(window, len(item))
            state = matched = 0
            for word in item:
                state, matched = self.automaton.step(state, matched, word)
                if matched >= size:
                    self.items.setdefault((self.automaton.suffix_state(state, size), size), set()).add(name)
        self.sizes = sorted({size for _, size in self.items})

    def find(self, words: Words) -> dict[int, tuple[list[tuple[int, int]], set[str]]]:
        """For each text with hits: the merged word spans (counted within the text) and the items."""
        found: dict[int, tuple[list[tuple[int, int]], set[str]]] = {}
        if not self.sizes or not len(words.hashes):
            return found
        at = np.minimum(np.searchsorted(self.known, words.hashes), len(self.known) - 1)
        codes = np.where(self.known[at] == words.hashes, at, -1)
        text = words.text_of_word()
        # Runs of known words within one text that are long enough for the shortest window.
        cut = np.ones(len(codes), bool)
        cut[1:] = (text[1:] != text[:-1]) | ((codes[1:] < 0) != (codes[:-1] < 0))
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(codes))
        long = (codes[starts] >= 0) & (ends - starts >= self.sizes[0])
        for a, b in zip(starts[long].tolist(), ends[long].tolist()):
            state = matched = 0
            for p, word in enumerate(codes[a:b].tolist(), a + 1):
                state, matched = self.automaton.step(state, matched, word)
                for size in self.sizes:
                    if matched < size:
                        break
                    items = self.items.get((self.automaton.suffix_state(state, size), size))
                    if items:
                        i = int(text[a])
                        spans, names = found.setdefault(i, ([], set()))
                        names |= items
                        end = p - int(words.first[i])
                        start = end - size
                        while spans and spans[-1][1] >= start:
                            start = min(start, spans.pop()[0])
                        spans.append((start, end))
        return found


def _blocks(items: DataFrame) -> list[tuple[list[str], list[str]]]:
    """Ids and texts of the items in blocks that fit one automaton; at least one block, which may be empty."""
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")) \
        .filter("item_id is not null and text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // (6 * BLOCK_WORDS)))
    parts = [rows.filter(F.pmod(F.xxhash64("item_id"), F.lit(n)) == block).distinct().collect() for block in range(n)]
    return [([r["item_id"] for r in part], [r["text"] for r in part]) for part in parts]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, those that touch as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and out[-1][1] >= start:
            start, end = out[-1][0], max(end, out.pop()[1])
        out.append((start, end))
    return out


def _scan(batches: Iterator[pa.RecordBatch], blocks: list[tuple[list[str], list[str]]],
          window: int) -> Iterator[tuple[pa.RecordBatch, Words, dict[int, tuple[list[tuple[int, int]], set[str]]]]]:
    """Slices of the batches with their words and, as ``ItemPassages.find`` gives them, the hits of all blocks.

    Only one automaton is in memory at a time: with several blocks, each reads
    ``HELD_SLICES`` slices before the next one is built.
    """
    split = lambda part: split_words(part.column("text"), ALPHANUMERIC, fold_case=True)
    parts = (part for batch in batches for part in small_slices(batch))
    if len(blocks) == 1:
        passages = ItemPassages(*blocks[0], window)
        for part in parts:
            words = split(part)
            yield part, words, passages.find(words)
        return
    while held := list(islice(parts, HELD_SLICES)):
        found: list[dict[int, tuple[list[tuple[int, int]], set[str]]]] = [{} for _ in held]
        for block in blocks:
            passages = ItemPassages(*block, window)
            for part, hits in zip(held, found):
                for i, (spans, names) in passages.find(split(part)).items():
                    before = hits.get(i, ([], set()))
                    hits[i] = _merged(before[0] + spans), before[1] | names
            del passages
        for part, hits in zip(held, found):
            yield part, split(part), hits


def covered_words(spans: Column) -> Column:
    """Number of words inside an array of ``start, end`` spans that may overlap."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    add = lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["end"]))).alias("n"),
        F.greatest(acc["end"], s["end"]).alias("end"))
    return F.aggregate(F.sort_array(spans), start, add, lambda acc: acc["n"])


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id, n_words, spans, items``: where each document repeats ``window`` words of a test item.

    Words are runs of ASCII letters, digits and characters beyond ASCII, in
    lower case.  An item with fewer than ``window`` words counts as one window;
    an item without words never occurs.  ``spans`` holds ``start, end`` word
    positions, ``items`` the ids of the items.  Null and empty texts have no
    words.  Each input row gives one row, also without an id or with a repeated one.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    blocks = _blocks(items)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, found in _scan(batches, blocks, window):
            hits = [found.get(i, ((), ())) for i in range(part.num_rows)]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(np.diff(words.first), pa.int64()),
                pa.array([[{"start": a, "end": b} for a, b in spans] for spans, _ in hits], span),
                pa.array([sorted(names) for _, names in hits], pa.list_(pa.string()))],
                ["doc_id", "n_words", "spans", "items"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(find, f"doc_id {kind}, n_words long, spans array<struct<start int, end int>>, items array<string>")


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, most_covered: float = 0.5) -> DataFrame:
    """``docs`` with the passages of test items cut out of ``text``.

    A document of which more than ``most_covered`` of the words stand in such
    passages is dropped.  All columns stay; texts without a passage are
    unchanged, null texts included.
    """
    blocks = _blocks(items)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, found in _scan(batches, blocks, window):
            if not found:
                yield part
                continue
            at = part.schema.get_field_index("text")
            texts, stays = part.column("text").to_pylist(), np.ones(part.num_rows, bool)
            for i, (spans, _) in found.items():
                first, last = int(words.first[i]), int(words.first[i + 1])
                stays[i] = sum(b - a for a, b in spans) <= most_covered * (last - first)
                data, base, kept, done = texts[i].encode(), int(words.text_ends[i]), [], 0
                for a, b in spans:
                    kept.append(data[done:int(words.starts[first + a]) - base])
                    done = int(words.ends[first + b - 1]) - base
                texts[i] = b"".join([*kept, data[done:]]).decode()
            columns = [pa.array(texts, c.type) if k == at else c for k, c in enumerate(part.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=part.schema).filter(pa.array(stays))

    return docs.mapInArrow(cut, docs.schema)
