"""Find credentials with one automaton for all rules.

Every rule is a pattern over bytes.  Read from right to left, the patterns are
joined into one nondeterministic automaton, made deterministic by subset
construction and minimised into a transition array.  One backward pass over a
text then marks each position where some rule can begin; from there the rule's
own automaton runs forward to the longest end.  Matches of a rule are leftmost
and do not overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.words import small_slices


# Patterns: a set of bytes, or ("seq" | "any", parts), or ("many", part) for no or more repeats.

def one_of(characters: str, ranges: str = "") -> frozenset[int]:
    """A byte among ``characters`` or in the ranges, given as pairs: ``azAZ`` for a-z and A-Z."""
    return frozenset(map(ord, characters)).union(*(range(ord(a), ord(b) + 1) for a, b in zip(ranges[::2], ranges[1::2])))


def seq(*parts):
    return "seq", parts


def any_of(*parts):
    return "any", parts


def many(part, least: int = 0):
    return seq(*[part] * least, ("many", part))


def maybe(part):
    return any_of(part, seq())


def word(text: str, any_case: bool = False):
    return seq(*[one_of(c.lower() + c.upper() if any_case else c) for c in text])


def _backward(part):
    if isinstance(part, frozenset):
        return part
    kind, inner = part
    if kind == "many":
        return kind, _backward(inner)
    return kind, tuple(_backward(p) for p in (reversed(inner) if kind == "seq" else inner))


class Automaton:
    """Minimal deterministic automaton for patterns, as a flat array.

    ``table[state + byte]`` is the next state; states are multiples of 256.
    States from ``accepts`` on end a match of the patterns in ``ended[state]``.  ``anywhere`` lets a match begin at every byte;
    otherwise state ``dead`` means that no match can follow.
    """

    def __init__(self, patterns: list, anywhere: bool):
        self._free: list[list[int]] = []
        self._arcs: list[list[tuple[frozenset[int], int]]] = []
        start = self._node()
        finals = {}
        for i, pattern in enumerate(patterns):
            a, b = self._node(), self._node()
            self._free[start].append(a)
            self._build(pattern, a, b)
            finals[b] = i
        if anywhere:
            self._arcs[start].append((frozenset(range(256)), start))
        self._determine(start, finals)

    def _node(self) -> int:
        self._free.append([])
        self._arcs.append([])
        return len(self._free) - 1

    def _build(self, part, a: int, b: int) -> None:
        if isinstance(part, frozenset):
            self._arcs[a].append((part, b))
            return
        kind, inner = part
        if kind == "many":
            loop = self._node()
            self._free[a].append(loop)
            self._free[loop].append(b)
            self._build(inner, loop, loop)
        elif kind == "any":
            for p in inner:
                self._build(p, a, b)
        else:
            for p in inner:
                c = self._node()
                self._build(p, a, c)
                a = c
            self._free[a].append(b)

    def _closure(self, nodes: set[int]) -> frozenset[int]:
        seen, todo = set(nodes), list(nodes)
        while todo:
            for n in self._free[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        return frozenset(seen)

    def _determine(self, start: int, finals: dict[int, int]) -> None:
        # Bytes that no pattern tells apart share a column.
        marks = np.zeros(256, object)
        for i, s in enumerate({s for arcs in self._arcs for s, _ in arcs}):
            marks[list(s)] += 1 << i
        _, sample, column = np.unique(marks, return_index=True, return_inverse=True)
        sets, moves = [self._closure({start})], []
        number = {sets[0]: 0}
        for subset in sets:  # grows on the way
            row = []
            for byte in sample.tolist():
                to = self._closure({t for n in subset for s, t in self._arcs[n] if byte in s})
                if to not in number:
                    number[to] = len(sets)
                    sets.append(to)
                row.append(number[to])
            moves.append(row)
        moves = np.array(moves)
        ended = [frozenset(finals[n] for n in s if n in finals) for s in sets]
        # Merge states until only those stay apart that some continuation tells apart.
        kinds = {e: i for i, e in enumerate(dict.fromkeys(ended))}
        group, n = np.array([kinds[e] for e in ended]), 0
        while group.max() + 1 > n:
            n = group.max() + 1
            _, group = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)
            group = group.ravel()
        first = np.unique(group, return_index=True)[1]
        order = sorted(range(len(first)), key=lambda g: bool(ended[first[g]]))
        place = np.empty(len(first), np.int64)
        place[order] = np.arange(len(first))
        table = place[group[moves[first[order]]]][:, column]
        self.table = (table * 256).ravel().tolist()
        self.start = 256 * int(place[group[0]])
        self.accepts = 256 * sum(not ended[first[g]] for g in order)
        self.ended = {256 * i: ended[first[g]] for i, g in enumerate(order) if ended[first[g]]}
        dead = number.get(frozenset())
        self.dead = -1 if dead is None else 256 * int(place[group[dead]])

    def longest(self, data: bytes, at: int) -> int:
        """End of the longest match that begins at ``at``; -1 if there is none."""
        table, state = self.table, self.start
        end = at if state >= self.accepts else -1
        for i in range(at, len(data)):
            state = table[state + data[i]]
            if state == self.dead:
                break
            if state >= self.accepts:
                end = i + 1
        return end


@dataclass(frozen=True)
class Rule:
    """``head`` as long as possible, then ``tail``; matches that are too short are passed over."""

    kind: str
    tail: tuple
    head: tuple = ("seq", ())
    least_tail: int = 1


_ALNUM = one_of("", "azAZ09")
_QUOTE, _BLANKS = maybe(one_of("\"'")), many(one_of(" "))
_KEY = any_of(*(word(w, any_case=True) for w in ("password", "passwd", "secret", "token", "apikey", "api_key")))

#: Passwords and tokens given a value, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", many(one_of("+/_.=-", "azAZ09"), 1), seq(_KEY, _QUOTE, _BLANKS, one_of(":="), _BLANKS, _QUOTE), 12),
    Rule("access", seq(word("AKIA"), many(one_of("", "AZ09"), 1)), least_tail=18),
    Rule("hex", many(one_of("", "af09"), 16)),
)
#: Credentials with a form of their own.
FORMAT_RULES = (
    Rule("code_host", seq(word("gh"), one_of("pousr"), word("_"), many(_ALNUM, 1)), least_tail=24),
    Rule("chat", seq(word("xox"), one_of("abprs"), word("-"), many(one_of("-", "azAZ09"), 1)), least_tail=15),
    Rule("web_token", seq(word("eyJ"), *[many(one_of("_-", "azAZ09"), 1), word(".")] * 2, many(one_of("_-", "azAZ09"), 1))),
    Rule("private_key", seq(word("-----BEGIN "), many(one_of(" ", "AZ")), word("PRIVATE KEY-----"))),
)


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.starts = Automaton([_backward(seq(r.head, r.tail)) for r in rules], anywhere=True)
        self.heads = [Automaton([r.head], anywhere=False) for r in rules]
        self.tails = [Automaton([r.tail], anywhere=False) for r in rules]

    def _begins(self, data: bytes) -> dict[int, list[int]]:
        """For each rule, where it can begin, from left to right."""
        table, accepts, state = self.starts.table, self.starts.accepts, self.starts.start
        marks = []
        for i, byte in enumerate(data[::-1]):
            state = table[state + byte]
            if state >= accepts:
                marks.append((i, state))
        out: dict[int, list[int]] = {}
        for i, state in reversed(marks):
            for rule in self.starts.ended[state]:
                out.setdefault(rule, []).append(len(data) - 1 - i)
        return out

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """``start, rule, end`` of every match in characters, by start and then by rule."""
        data = text.encode()
        found = []
        for k, begins in self._begins(data).items():
            done = 0
            for at in begins:
                if at >= done:
                    body = self.heads[k].longest(data, at)
                    end = self.tails[k].longest(data, body) if body >= 0 else -1
                    if end >= 0:
                        done = end
                        if end - body >= self.rules[k].least_tail:
                            found.append((at, k, end))
        if found and len(data) != len(text):
            place = {0: 0}
            before = 0
            for edge in sorted({e for s in found for e in (s[0], s[2])}):
                place[edge] = place[before] + len(data[before:edge].decode())
                before = edge
            found = [(place[a], k, place[b]) for a, k, b in found]
        return sorted(found)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FORMAT_RULES) -> DataFrame:
    """``doc_id, spans``: kind, start and end (exclusive, in characters) of every credential.

    Spans are ordered by start, then by the order of ``rules``.  Every input
    row gives a row; null and empty texts have no spans.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            for part in small_slices(batch):
                spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in scanner.spans(t)]
                         for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, span)], ["doc_id", "spans"])

    return texts.mapInArrow(scan, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, "
                                  "spans array<struct<kind string, start int, end int>>")
