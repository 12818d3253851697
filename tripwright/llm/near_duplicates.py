"""Join documents whose word shingles overlap, and the groups that the links form.

Shingles are ordered from rare to frequent.  Two sets as similar as asked for
share one of their first few shingles, the prefix.  Documents with the same
prefix and size are handled as one group until single members have to be
compared:

1. equal sets are one member, represented by their smallest id;
2. members are compared with their group's leader, and leaders with the one
   leader that they share most prefix shingles with, if these are enough to be
   similar: at most one comparison per member, which already joins up nearly
   all copies;
3. only groups that still lie in different components and can reach the
   asked similarity by their prefixes are expanded into pairs of members;
4. where very many groups share a shingle, their members are compared with one
   of them, the pivot, which joins up most copies of one text.  For those that
   still lie in different components, all shingles are dealt by hash into one
   lot more than similar sets can have differences.  Two similar members then
   agree in a whole lot, and only members with an equal lot are paired;
5. where very many members have an equal lot, they are related texts, not yet
   found to be similar.  Each is compared with a pivot of the lot.  Similar
   members differ from the pivot in much the same shingles, so only those that
   share one of their first few differences are paired, and where these are
   very many again, they get a pivot of their own.

No link between components is lost.  Copies that the first comparisons join up
cost in proportion to their number, and so do related texts that stay apart.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.components import connected_components
from tripwright.llm.words import Words, mix, run_hashes, small_slices, split_words
from tripwright.operators.relational import bounded_broadcast
from tripwright.session import new_work_dir

# Counters that estimate how many texts hold a shingle; a fixed size at any scale.
COUNTERS, PART = 1 << 20, 1 << 15
# Bytes of text handled at once: what a worker holds beside its batch is about 40 times as much.
SLICE_BYTES = 500_000
# Groups that may share a shingle and still be paired with each other.
CROWD = 32
# How many times more members may share a difference from their pivot: few of their pairs pass the bounds.
PRUNED = 8
# Pivots that a member of nested crowds is compared with in turn, before what is left is paired.
PIVOT_ROUNDS = 3


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each run of ``size`` words; a shorter text is one run."""
    starts = words.windows(size)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    first, last = np.append(starts, words.first[short]), np.append(starts + size, words.first[short + 1])
    return run_hashes(words.hashes, first, last), words.text_of_word()[first]


def _sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, sorted by text and then by hash, and each text's first."""
    hashes, text = _shingles(words, size)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(words.first)))


def _frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How often shingles that share a counter occur in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in small_slices(batch, size=SLICE_BYTES):
                hashes, _ = _shingles(split_words(part.column("text"), fold_case=True), size)
                total += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(COUNTERS // PART), pa.int32()), pa.array([p.tobytes() for p in total.reshape(-1, PART)])],
            ["part", "counts"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PART, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "counts": [total.tobytes()]})

    schema = "part int, counts binary"
    parts = texts.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    out = np.zeros((COUNTERS // PART, PART), np.int64)
    for p in parts:
        out[p["part"]] = np.frombuffer(p["counts"], np.int64)
    return out.ravel()


def _prefix_size(n: np.ndarray, percent: int) -> np.ndarray:
    """Shingles of which sets with ``percent`` similarity must share one."""
    return n - -(-n * percent // 100) + 1


def _magnitudes(counts: np.ndarray) -> np.ndarray:
    """How far each counter stands out from what rare shingles add up to, as an order of magnitude.

    Counters are shared, so in a large corpus even those of rare shingles are
    high, all about equally.  Only what goes beyond their usual value and its
    spread tells that a shingle is frequent.
    """
    usual = np.median(counts)
    return np.log2(1 + np.maximum(counts - usual, 0) / (1 + 2 * np.sqrt(usual))).astype(np.uint64)


def _levels(texts: DataFrame, size: int) -> Broadcast:
    """The magnitude of each counter in the top bits; shingles of equal magnitude are ordered by hash."""
    return texts.sparkSession.sparkContext.broadcast(_magnitudes(_frequencies(texts, size)) << np.uint64(56))


def _ranked(hashes: np.ndarray, levels: Broadcast) -> np.ndarray:
    """Shingles as numbers that sort from rare to frequent."""
    return levels.value[(hashes % np.uint64(COUNTERS)).astype(np.int64)] | (hashes >> np.uint64(8))


def _features(texts: DataFrame, levels: Broadcast, size: int, percent: int) -> DataFrame:
    """Per text: number of shingles, a hash of the set, the prefix, and the group of equal prefix and size."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch, size=SLICE_BYTES):
                hashes, first = _sets(split_words(part.column("text"), fold_case=True), size)
                n = np.diff(first)
                ranked = _ranked(hashes, levels)
                whole = run_hashes(hashes, first[:-1], first[1:])
                prefixes = [np.sort(ranked[a:b])[:k].view(np.int64) if b > a else np.zeros(0, np.int64)
                            for a, b, k in zip(first[:-1], first[1:], _prefix_size(n, percent))]
                ends = np.cumsum([0, *map(len, prefixes)])
                flat = np.concatenate(prefixes)
                group = mix(run_hashes(flat.view(np.uint64), ends[:-1], ends[1:]) + n.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(whole.view(np.int64)),
                     pa.array(group.view(np.int64)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))],
                    ["doc_id", "n", "whole", "grp", "prefix"])

    return texts.mapInArrow(describe, "doc_id long, n long, whole long, grp long, prefix array<long>")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (``a, b`` and more) with the texts of both; only texts that take part are shuffled."""
    wanted = bounded_broadcast(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    texts = texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    one, two = (texts.select(F.col("doc_id").alias(i), F.col("text").alias(t)) for i, t in (("a", "text"), ("b", "text_b")))
    return pairs.join(one, "a").join(two, "b").select(*pairs.columns, "text", "text_b")


def _both_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[tuple[np.ndarray, np.ndarray]]]]:
    """Slices of pairs, and the shingle sets of each pair's two texts."""
    for batch in batches:
        for part in small_slices(batch, size=SLICE_BYTES):
            n = part.num_rows
            hashes, first = _sets(split_words(pa.concat_arrays([part.column("text"), part.column("text_b")]), fold_case=True), size)
            sets = np.split(hashes, first[1:-1])
            yield part, [(sets[i], sets[n + i]) for i in range(n)]


def _are_similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    if not len(x) or not len(y):
        return False
    common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
    return 100 * common >= percent * (len(x) + len(y) - common)


def _similar(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The rows of ``pairs`` (``a, b``) whose texts are similar enough, counted on the whole sets."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _both_sets(batches, size):
            yield part.select(["a", "b"]).filter(pa.array([_are_similar(x, y, percent) for x, y in sets], pa.bool_()))

    return _with_texts(pairs, texts).mapInArrow(compare, "a long, b long")


def _sizes_fit(a: str, b: str, percent: int) -> Column:
    return (100 * F.col(a) >= percent * F.col(b)) & (100 * F.col(b) >= percent * F.col(a))


def _unseen(percent: int) -> Column:
    """Most shingles that sets of ``n1`` and ``n2`` can share beyond those in both prefixes.

    All shingles up to the end of the prefix that ends first are known, so the
    rest of that set bounds what is left.
    """
    return F.ceil(F.greatest("n1", "n2") * percent / 100) - 1


def _size_class(percent: int) -> float:
    """Width of the classes of ``log(n)``: similar sets differ by one class at most."""
    return 1.001 * max(math.log(100 / percent), 1e-9)


def _lots(hashes: np.ndarray, size_class: int, percent: int) -> np.ndarray:
    """A hash for each lot of a set's shingles, as many as sets need of which the smaller is in ``size_class``.

    Similar sets of which the smaller has ``n`` shingles differ in at most
    ``n * (100 - percent) / percent`` of them, so one lot at least has no difference.
    """
    differences = math.exp((size_class + 1) * _size_class(percent)) * (100 - percent) / percent
    count = int(differences + 1e-6) + 1
    lot = (mix(hashes) % np.uint64(count)).astype(np.int64)
    order = np.argsort(lot, kind="stable")
    ends = np.cumsum(np.bincount(lot, minlength=count))
    place = np.arange(count, dtype=np.uint64) + (np.uint64(size_class + 1) << np.uint64(32))
    return mix(run_hashes(hashes[order], np.append(0, ends[:-1]), ends) + mix(place)).view(np.int64)


def _differences(x: np.ndarray, pivot: np.ndarray, levels: Broadcast, percent: int) -> tuple[bool, int, int, np.ndarray]:
    """Whether ``x`` is similar to ``pivot``, how many shingles it adds and lacks, and the first of these.

    Let ``x`` and ``y`` be similar, and not both similar to the pivot.  They differ
    in ``(100 - percent) / (100 + percent)`` of their joint size at most, and all
    other differences from the pivot are common to both.  So many are common that
    one is among the first few of each, added shingles before lacking ones.
    """
    added, lacking = (_ranked(np.setdiff1d(a, b, assume_unique=True), levels) for a, b in ((x, pivot), (pivot, x)))
    count, near = len(added) + len(lacking), _are_similar(x, pivot, percent)
    if near:  # the other one isn't, which tells how many differences it has at least
        common = -(-((100 + percent) * count + (100 - percent) * (len(pivot) - len(x))) // (2 * (100 + percent)))
        first = count - max(common, 1) + 1
    else:
        first = (100 - percent) * len(x) // percent + 1
    return near, len(added), len(lacking), np.concatenate([np.sort(added), np.sort(lacking)])[:max(first, 0)].view(np.int64)


def _around_pivots(spokes: DataFrame, texts: DataFrame, levels: Broadcast, size: int, percent: int) -> DataFrame:
    """``spokes`` (members ``a`` and pivots ``b`` with their parts) and how the members differ from the pivots."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _both_sets(batches, size):
            near, added, lacking, first = zip(*[_differences(x, y, levels, percent) for x, y in sets])
            yield pa.RecordBatch.from_arrays(
                [*part.select(["a", "part", "b", "part_b"]).columns, pa.array([len(x) for x, _ in sets], pa.int64()), pa.array(near),
                 pa.array(added, pa.int64()), pa.array(lacking, pa.int64()), pa.array(first, pa.list_(pa.int64()))],
                ["a", "part", "b", "part_b", "n", "near", "added", "lacking", "first"])

    return _with_texts(spokes, texts).mapInArrow(
        compare, "a long, part long, b long, part_b long, n long, near boolean, added long, lacking long, first array<long>")


def _crowd_pairs(crowd: DataFrame, texts: DataFrame, levels: Broadcast, size: int, percent: int,
                 stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Pairs ``a, b`` of members in different parts that may be similar, among them one for each link between parts
    that no other pairs connect.

    ``crowd`` has ``member, part``.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch, size=SLICE_BYTES):
                hashes, first = _sets(split_words(part.column("text"), fold_case=True), size)
                sets = np.split(hashes, first[1:-1])
                own = [int(math.log(max(len(x), 1)) / _size_class(percent)) for x in sets]
                lots = [[_lots(x, c - below, percent) for x, c in zip(sets, own)] for below in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), *[pa.array(x, pa.list_(pa.int64())) for x in lots]],
                    ["a", "n", "own", "below"])

    wanted = bounded_broadcast(crowd.select(F.col("member").alias("doc_id")).distinct())
    known = texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "text") \
        .mapInArrow(describe, "a long, n long, own array<long>, below array<long>") \
        .join(crowd.select(F.col("member").alias("a"), "part").distinct(), "a")
    # A pair meets in the class of the smaller set, which is the own one of at least one of them.
    unbounded = [F.lit(0).cast("long").alias(c) for c in ("differ", "added", "lacking")]
    sides = known.select("a", "n", "part", F.lit(False).alias("below"), F.explode("own").alias("lot"), *unbounded) \
        .union(known.select("a", "n", "part", F.lit(True), F.explode("below"), *unbounded))

    def paired(sides: DataFrame) -> DataFrame:
        left, right = (sides.select("lot", *[F.col(c).alias(c + s) for c in ("a", "n", "part", "below", "differ", "added", "lacking")])
                       for s in "12")
        # Differences that both can have in common, where this one is the first.
        common = 1 + F.least("added1", "added2") + F.least("lacking1", "lacking2")
        return left.filter("not below1").join(right, "lot").filter("part1 != part2 and (below2 or a1 < a2)") \
            .filter(_sizes_fit("n1", "n2", percent)) \
            .filter((100 + percent) * (F.col("differ1") + F.col("differ2") - 2 * common) <= (100 - percent) * (F.col("n1") + F.col("n2"))) \
            .select(F.least("a1", "a2").alias("a"), F.greatest("a1", "a2").alias("b"))

    pairs, most = None, CROWD
    for step in range(PIVOT_ROUNDS + 1):
        mixed = sides.groupBy("lot").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("size")) \
            .filter("low != high").select("lot", "size")
        sides = stored(sides.join(mixed, "lot"), f"lots-{step}")
        many = sides.filter(F.col("size") > most)
        last = step == PIVOT_ROUNDS or many.isEmpty()
        few = paired(sides if last else sides.filter(F.col("size") <= most))
        pairs = pairs.union(few) if pairs else few
        if last:
            return pairs.distinct()
        # The member of most crowds is the pivot of all of them, so others are compared with few pivots.
        known = many.groupBy("a").agg(F.sum("size").alias("met"))
        pivots = many.join(known, "a").groupBy("lot").agg(F.max_by(F.struct("a", "part"), F.struct("met", -F.col("a"))).alias("pivot"))
        spokes = many.join(pivots, "lot").filter("a != pivot.a").groupBy("a", F.col("pivot.a").alias("b")) \
            .agg(F.min("part").alias("part"), F.min("pivot.part").alias("part_b"))
        around = stored(_around_pivots(spokes, texts, levels, size, percent), f"around-pivots-{step}")
        pairs = pairs.union(around.filter("near and part != part_b").select(F.least("a", "b"), F.greatest("a", "b")))
        # Members similar to the pivot are in one part with it from here on.
        sides = around.select("a", "n", F.when(F.col("near"), F.col("part_b")).otherwise(F.col("part")).alias("part"), "b", "added", "lacking",
                              F.posexplode("first").alias("pos", "shingle")) \
            .select("a", "n", "part", F.lit(False).alias("below"), F.xxhash64("b", "shingle").alias("lot"),
                    (F.col("added") + F.col("lacking")).alias("differ"), F.greatest(F.col("added") - F.col("pos") - 1, F.lit(0)).alias("added"),
                    F.least("lacking", F.col("added") + F.col("lacking") - F.col("pos") - 1).alias("lacking"))
        most = CROWD * PRUNED


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row with an id.

    A document's set holds its distinct runs of ``shingle`` words (split at
    ASCII white space, A-Z in lower case); a shorter text is one run.  Two
    documents link when the size of the intersection is at least ``percent``
    of the size of the union.  ``component_id`` is the smallest id that links
    lead to.  Null and empty texts, and texts without words, link with nothing.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        # Later steps read the table.  Spark deletes the shuffle files behind it once the driver
        # has collected the plan as garbage, which by itself may take half an hour.
        spark.sparkContext._jvm.System.gc()
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).filter("doc_id is not null")
    levels = _levels(texts, shingle)
    features = stored(_features(texts, levels, shingle, percent), "features")
    filled = features.filter("n > 0")
    members = stored(filled.groupBy("grp", "n", "whole").agg(F.min("doc_id").alias("member")), "members")
    leaders = filled.groupBy("grp", "n").agg(F.min("doc_id").alias("leader"), F.any_value("prefix").alias("prefix"),
                                             (F.min("whole") != F.max("whole")).alias("several"))
    tokens = stored(leaders.select("grp", "n", "leader", "several", F.posexplode("prefix").alias("pos", "token")), "prefixes")

    # Prefix shingles that only one member has are most of them; the others are kept for both rounds.
    shared = tokens.groupBy("token").agg(F.min("leader").alias("b"), F.max("leader").alias("last"), F.max("several").alias("several")) \
        .filter("b != last or several").select("token", "b")
    met = stored(tokens.drop("several").join(shared, "token"), "shared-prefixes")
    # One comparison per member at most: with the leader of its group, or as a leader with another.
    # ``met`` names only the smallest leader of a shingle, so half of the needed ones are enough here.
    nearest = met.filter("leader != b").groupBy("leader", F.col("n").alias("n1"), "b").count() \
        .join(leaders.select(F.col("leader").alias("b"), F.col("n").alias("n2")), "b").filter(_sizes_fit("n1", "n2", percent)) \
        .filter((100 + percent) * (2 * F.col("count") + _unseen(percent)) >= percent * (F.col("n1") + F.col("n2"))) \
        .groupBy("leader").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b"))
    led = members.join(leaders.select("grp", "leader"), "grp").filter("member != leader") \
        .select(F.col("member").alias("a"), F.col("leader").alias("b"))
    first = stored(led.union(nearest.select("leader", "b")), "first-pairs")
    links = stored(_similar(first, texts, shingle, percent), "first-links")
    found = connected_components(links)

    # What is left: groups in different components that share prefix shingles.
    placed = stored(members.join(found, F.col("member") == F.col("node"), "left")
                    .select("grp", "n", "member", F.coalesce("component", "member").alias("part")), "placed")
    sides = met.select("token", "pos", "grp").join(placed.select("grp", "n", "part").distinct(), "grp")
    # Similar sets differ by one size class at most, so a pair meets in the smaller class of the two.
    own = F.floor(F.log("n") / _size_class(percent))
    sides = sides.withColumn("own", own).withColumn("class", F.explode(F.array(F.col("own"), F.col("own") - 1)))
    meeting = ["token", "class"]
    mixed = sides.groupBy(*meeting).agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("size")) \
        .filter("low != high")
    open_ = stored(sides.join(mixed.select(*meeting, "size"), meeting), "open-shingles")
    crowded = F.col("size") > CROWD
    # Shingles of crowds aren't counted for the pairs found here, so all of them may be shared as well.
    hidden = open_.filter(crowded).groupBy("grp", "part").count()
    few = open_.filter(~crowded).join(hidden, ["grp", "part"], "left").na.fill(0, ["count"])
    left, right = (few.select(*meeting, *[F.col(c).alias(c + s) for c in ("own", "pos", "grp", "n", "part", "count")]) for s in "12")
    reach = F.col("met") + F.least("count1", "count2") \
        + F.least(F.col("n1") - 1 - F.col("last1"), F.col("n2") - 1 - F.col("last2"), _unseen(percent))
    groups = left.join(right, meeting).filter("part1 < part2 and class = least(own1, own2)").filter(_sizes_fit("n1", "n2", percent)) \
        .groupBy("grp1", "part1", "n1", "count1", "grp2", "part2", "n2", "count2") \
        .agg(F.count("*").alias("met"), F.max("pos1").alias("last1"), F.max("pos2").alias("last2")) \
        .filter((100 + percent) * reach >= percent * (F.col("n1") + F.col("n2")))
    one, two = (placed.select(F.col("grp").alias("grp" + s), F.col("part").alias("part" + s), F.col("member").alias(m))
                for s, m in (("1", "a"), ("2", "b")))
    rest = groups.join(one, ["grp1", "part1"]).join(two, ["grp2", "part2"]).select("a", "b")
    # The pivot of a shingle is the member with the fewest rarer ones, which copies tend to stem from.
    crowd = stored(open_.filter(crowded).join(placed.select("grp", "part", "member"), ["grp", "part"])
                   .select(*meeting, "pos", "member", "n", "part"), "crowds")
    pivots = crowd.groupBy(*meeting).agg(F.min_by("member", F.struct("pos", "member")).alias("b"))
    spokes = crowd.join(pivots, meeting).filter("member != b").select(F.col("member").alias("a"), "b").distinct()
    near = stored(_similar(spokes, texts, shingle, percent), "pivot-links")
    joined = connected_components(links.union(near)) if not near.isEmpty() else found
    crowd = stored(crowd.select("member", "part").distinct().join(joined, F.col("member") == F.col("node"), "left")
                   .select("member", F.coalesce("component", "part").alias("part")), "joined-crowds")
    pairs = stored(rest.union(_crowd_pairs(crowd, texts, levels, shingle, percent, stored)), "rest-pairs")
    late = stored(_similar(pairs, texts, shingle, percent).union(near), "rest-links")
    if not late.isEmpty():
        found = connected_components(links.union(late))

    label = members.join(found, F.col("member") == F.col("node"), "left") \
        .select("grp", "n", "whole", F.coalesce("component", "member").alias("component_id"))
    return features.drop("prefix").join(label, ["grp", "n", "whole"], "left") \
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that with the smallest id; rows without an id stay.

    Where several rows have that id, the first in the order of their JSON text stays.
    """
    folder, key = new_work_dir(docs.sparkSession, "near-duplicates"), F.col("doc_id").cast("long")
    near_duplicate_groups(docs, shingle, percent).groupBy(F.col("doc_id").alias("_id")) \
        .agg(F.max(F.col("doc_id") != F.col("component_id")).alias("copy"), F.count("*").alias("rows")) \
        .filter("copy or rows > 1").write.parquet(f"{folder}/several")
    several = docs.sparkSession.read.parquet(f"{folder}/several")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    first = docs.join(several.filter("not copy"), key == F.col("_id"), "left_semi") \
        .groupBy(key).agg(F.min_by(row, F.to_json(row)).alias("row")).select("row.*")
    return docs.join(several, key == F.col("_id"), "left_anti").unionByName(first)
