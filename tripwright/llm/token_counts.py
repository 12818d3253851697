"""Exact token counts of byte-pair encoded texts, at the end and at every prefix.

A text is first cut into pieces as the tokenizer cuts it; pieces are encoded
apart from each other.  Within a piece the encodings of all prefixes follow
from each other: the last token of a prefix is the one vocabulary entry that
ends there and that the merges would leave standing beside the last token of
the rest.  Pieces that begin alike share the counts of what they have in
common, and the total of a frequent piece is worked out once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.words import small_slices

# How byte-level tokenizers of this family cut a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Pieces remembered by a Python worker; the memory is emptied when full.
REMEMBERED = 1_200_000


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixCounter:
    """Token counts for the byte-level BPE described by a ``tokenizers`` JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE without a normalizer is supported")
        byte = _byte_characters()
        raw = lambda token: bytes(byte[c] for c in token)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(raw(a), raw(b)): i for i, (a, b) in enumerate(merges)}
        self.made = {a + b: (i, a, b) for (a, b), i in self.rank.items()}
        # Every ending of a token, and whether it is a token itself.
        self.endings = {t[i:]: False for t in self.made for i in range(len(t))}
        self.endings.update(dict.fromkeys([*self.made, *(bytes([b]) for b in range(256))], True))
        self.special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._split = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self._pieces = regex.compile(PIECES)
        self._totals: dict[str, int] = {}

    def _stands_beside(self, a: bytes, b: bytes) -> bool:
        """Whether the merges leave the bytes of two neighbouring tokens as these two.

        Undoes the merges that built both tokens, latest first.  If what then
        meets at their border could have merged before a merge already undone,
        the two would not have come about.  Of equal merges the left one comes first.
        """
        undone = len(self.rank)
        while True:
            if self.rank.get((a, b), undone) < undone:
                return False
            left, right = self.made.get(a), self.made.get(b)
            if left and (not right or left[0] > right[0]):
                undone, a = left[0], left[2]
            elif right:
                undone, b = right[0] + 1, right[1]
            else:
                return True

    def _extend(self, data: bytes, last: list[bytes], count: list[int]) -> None:
        """Go on from the prefixes of ``data`` already worked out to its end.

        ``last[i]`` is the last token of the first ``i`` bytes and ``count[i]``
        their number of tokens.
        """
        endings, beside = self.endings, self._stands_beside
        for end in range(len(last), len(data) + 1):
            for start in range(end - 1, -1, -1):
                token = data[start:end]
                if endings.get(token) and (not start or beside(last[start], token)):
                    last.append(token)
                    count.append(count[start] + 1)
                    break

    def learn(self, pieces: set[str]) -> None:
        """Work out and remember the totals of ``pieces``.

        In sorted order, a piece shares a prefix with the one before it, and
        so all the counts of that prefix.
        """
        new = sorted(p.encode() for p in pieces.difference(self._totals))
        if len(self._totals) + len(new) > REMEMBERED:
            self._totals.clear()
            new = sorted(p.encode() for p in pieces)
        before, last, count = b"", [b""], [0]
        for data in new:
            same = 0
            for a, b in zip(before, data):
                if a != b:
                    break
                same += 1
            del last[same + 1:], count[same + 1:]
            self._extend(data, last, count)
            self._totals[data.decode()] = count[-1]
            before = data

    def piece_counts(self, piece: str) -> list[int]:
        """Tokens of every prefix of one piece, by characters: entry 0 is the empty prefix."""
        last, count = [b""], [0]
        self._extend(piece.encode(), last, count)
        out, end = [0], 0
        for c in piece:
            end += len(c.encode())
            out.append(count[end])
        return out

    def _parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """Stretches of ordinary text and special tokens, in order."""
        done = 0
        for m in self._split.finditer(text) if self._split and any(s in text for s in self.special) else ():
            yield text[done:m.start()], False
            yield m[0], True
            done = m.end()
        yield text[done:], False

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        special, pieces = [0] * len(texts), [[] for _ in texts]
        for i, text in enumerate(texts):
            for part, one_token in self._parts(text):
                if one_token:
                    special[i] += 1
                else:
                    pieces[i] += self._pieces.findall(part)
        self.learn(set().union(*pieces))
        return [n + sum(map(self._totals.__getitem__, own)) for n, own in zip(special, pieces)]

    def count(self, text: str) -> int:
        return self.counts([text])[0]

    def prefix_counts(self, text: str) -> list[int]:
        """Tokens of ``text[:i]`` for every ``i`` from 0 to the length of the text.

        A cut inside a special token leaves ordinary text that may continue the
        piece before it, a cut inside a contraction leaves an apostrophe and
        letters, and white space before a cut belongs together: these few are
        counted as the pieces that they form when nothing follows.
        """
        out, tail, settled = [0], "", 0  # the last piece of ordinary text, and the count before it
        for part, special in self._parts(text):
            base = out[-1]
            if special:
                out += [settled + self.count(tail + part[:i]) for i in range(1, len(part))] + [base + 1]
                tail, settled = "", base + 1
                continue
            blank, before = -1, base  # where the white space before the cut began, and the count there
            for m in self._pieces.finditer(part):
                piece, at = m[0], m.start()
                counts = self.piece_counts(piece)
                for i in range(1, len(piece) + 1):
                    if piece[i - 1].isspace():
                        if blank < 0:
                            blank, before = at + i - 1, out[-1]
                        out.append(before + self.piece_counts(part[blank:at + i])[-1])
                    else:
                        blank = -1
                        cut = i < len(piece) and piece[0] == "'" and piece[1].isalpha()
                        out.append(base + (self.count(piece[:i]) if cut else counts[i]))
                tail, settled = piece, base
                base += counts[-1]
        return out


_counters: dict[int, PrefixCounter] = {}


def _counter(definition: str) -> PrefixCounter:
    """One counter for all tasks of a Python worker, with what it remembers."""
    key = hash(definition)
    if key not in _counters:
        _counters.clear()
        _counters[key] = PrefixCounter(definition)
    return _counters[key]


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file, which may lie in any store that Spark reads."""
    if "://" not in path:
        with open(path, encoding="utf-8") as f:
            return f.read()
    return spark.read.text(path, wholetext=True).first()[0]


def count_tokens(docs: DataFrame, tokenizer: str, prefixes: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row; with ``prefixes`` also ``prefix_tokens``.

    ``tokenizer`` is the content of a tokenizer file.  ``prefix_tokens[i]`` is
    the token count of the first ``i`` characters; see ``characters_within``.
    Null and empty texts have no bytes and no tokens.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            for part in small_slices(batch):
                own = part.column("text").to_pylist()
                columns = {"doc_id": part.column("doc_id"),
                           "n_bytes": pa.array([len(t.encode()) for t in own], pa.int64())}
                if prefixes:
                    every = [counter.prefix_counts(t) for t in own]
                    columns["n_tokens"] = pa.array([e[-1] for e in every], pa.int64())
                    columns["prefix_tokens"] = pa.array(every, pa.list_(pa.int32()))
                else:
                    columns["n_tokens"] = pa.array(counter.counts(own), pa.int64())
                yield pa.RecordBatch.from_pydict(columns)

    return texts.mapInArrow(count, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
                            + ", prefix_tokens array<int>" * prefixes)


def characters_within(budget: int, column: str = "prefix_tokens") -> Column:
    """Length of the longest prefix of at most ``budget`` tokens, from the stored counts."""
    fits = F.transform(F.reverse(column), lambda n: n <= budget)
    return F.size(column) - F.array_position(fits, True).cast("int")
