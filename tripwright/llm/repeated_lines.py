"""Drop boilerplate lines that many documents share, keeping one copy.

Only line hashes, document ids and positions are shuffled.  They are packed
into blocks of documents first, so a line that stands in a third of all
documents reaches its range partition as a few rows.  There the blocks of each
hash follow each other in order of document; one pass finds the document that
keeps the line.  What comes back per document is a sparse bitmap of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.quality_rules import WHITE_SPACE

# Neighbouring document ids packed into one row; bounds the size of a packed row.
BLOCK = 1024


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    capitals = "".join(map(chr, range(65, 91)))
    stripped = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(stripped.rlike("[A-Z]"), F.translate(stripped, capitals, capitals.lower())).otherwise(stripped)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, keep: str = "last") -> DataFrame:
    """Which lines each document keeps: ``doc_id, n_dropped, keep_words``.

    Lines are numbered from 0; bit ``i % 64`` of ``keep_words[i div 64]`` is
    set where line ``i`` stays.  Groups of 64 lines that all stay are left out
    of the map, and so are documents that keep every line.  A line's key needs
    ``min_chars`` characters and ``min_docs`` documents to be dropped; the
    document with the smallest id (``keep='first'``) or the largest
    (``'last'``) keeps its copies.
    """
    # A document with a repeated id counts once for a key, with all its positions.
    placed = docs.filter("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(_lines(F.col("text").cast("string"))).alias("pos", "line")) \
        .filter(F.length("line") >= min_chars) \
        .withColumn("line", line_key(F.col("line"))).filter(F.length("line") >= min_chars)
    packed = placed.select(F.xxhash64("line").alias("h1"), F.hash("line").alias("h2"), "doc_id", "pos") \
        .groupBy("h1", "h2", F.floor(F.col("doc_id") / BLOCK).alias("block")) \
        .agg(F.collect_set(F.struct("doc_id", "pos")).alias("at"))
    packed = packed.withColumn("docs", F.size(F.array_distinct(F.col("at.doc_id")))) \
        .withColumn("edge", (F.array_min if keep == "first" else F.array_max)(F.col("at.doc_id")))
    # Sorted by hash and then by document; the first block of a key holds the document that keeps it.
    order = F.col("block").asc() if keep == "first" else F.col("block").desc()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = packed.repartitionByRange(parts, "h1", "h2")
    key = Window.partitionBy("h1", "h2")
    dropped = ranged.withColumns({
        "holder": F.first("edge").over(key.orderBy(order)),
        "found": F.sum("docs").over(key)}) \
        .filter(F.col("found") >= min_docs) \
        .select("holder", F.explode("at").alias("at")).filter("at.doc_id != holder")
    words = dropped.groupBy(F.col("at.doc_id").alias("doc_id"), F.floor(F.col("at.pos") / 64).cast("int").alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, at.pos % 64)")).alias("bits"))
    return words.groupBy("doc_id").agg(
        F.sum(F.bit_count("bits")).cast("long").alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("bits").alias("kept")))).alias("keep_words"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``text`` cut to the kept lines, plus ``n_lines`` and ``n_dropped``.

    A null text counts as one empty line and stays null.
    """
    side = bitmaps.select(F.col("doc_id").alias("_of"), F.col("n_dropped").alias("_n"), F.col("keep_words").alias("_keep"))
    both = docs.join(side.hint("shuffle_hash"), F.col("doc_id").cast("long") == F.col("_of"), "left")
    stays = lambda line, i: F.coalesce(
        F.getbit(F.try_element_at("_keep", F.floor(i / 64).cast("int")), i % 64) == 1, F.lit(True))
    kept = F.array_join(F.filter(_lines(F.col(text)), stays), "\n")
    return both.withColumns({
        "n_lines": F.length(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[^\n]+", "")).cast("long") + 1,
        text: F.when(F.col("_n").isNull(), F.col(text)).otherwise(kept),
        "n_dropped": F.coalesce("_n", F.lit(0)).cast("long")}).drop("_of", "_n", "_keep")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, keep: str = "last") -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_text`` for every row of ``docs``.

    Texts are split at line feeds.  A null or empty text has one empty line;
    repeated rows give repeated rows; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return apply_bitmaps(texts, keep_bitmaps(docs, min_chars, min_docs, keep)) \
        .select("doc_id", "n_lines", "n_dropped", F.col("text").alias("kept_text"))
