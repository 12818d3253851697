"""Document retrieval: chunking and embedding documents into a passage store,
nearest-neighbour search by cosine similarity, and prompt assembly.

Chunking is array work inside one row (``split``, ``transform``, ``slice``),
so a document's words are materialised once however many chunks it has.
The default embedder is hashed term frequency (``HashingTF``), fixed length
and deterministic; a caller can pass any ``Column -> Column`` embedder, for
instance a pandas UDF wrapping a model.

Search scores every stored vector against the questions, a block of them at a
time: a task multiplies batches of stored vectors with the block's matrix and
keeps the best k of each question, so nothing but those leaves the task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.operators.merge import create_database
from tripwright.operators.relational import bounded_broadcast
from tripwright.sources.tables import read_table

# Unicode white space (Java regex with UNICODE_CHARACTER_CLASS).
WORD_SEPARATORS = r"(?U)\s+"
EMBED_DIM = 64


def words(text: str | Column) -> Column:
    col = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(col, WORD_SEPARATORS), lambda w: w != F.lit(""))


def chunk_documents(docs: DataFrame, chunk_words: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per chunk of at most ``chunk_words`` consecutive words.

    One left-to-right regular-expression pass cuts the text into runs of up
    to ``chunk_words`` words (linear in the text's length); white space inside
    a chunk is then folded to single spaces.
    """
    if chunk_words < 1:
        raise ValueError("chunk size must be at least one word")
    runs = F.regexp_extract_all(
        F.coalesce(F.col(text_col), F.lit("")),
        F.lit(rf"(?U)\S++(?:\s++\S++){{0,{chunk_words - 1}}}+"), 0)
    chunks = F.transform(runs, lambda c: F.regexp_replace(c, WORD_SEPARATORS, " "))
    return (docs.select(id_col, chunks.alias("_chunks"))
            .select(id_col, F.posexplode("_chunks").alias("chunk_no", "chunk_text")))


def hashed_tf_embedding(df: DataFrame, text_col: str, out_col: str = "embedding",
                        dim: int = EMBED_DIM) -> DataFrame:
    """Hashed term counts of the lower-cased words, L2-normalised, as
    ``array<float>``; equal texts give equal vectors."""
    with_tokens = df.withColumn("_tokens", words(F.lower(F.col(text_col))))
    tf = HashingTF(numFeatures=dim, inputCol="_tokens", outputCol="_tf").transform(with_tokens)
    unit = Normalizer(p=2.0, inputCol="_tf", outputCol="_unit").transform(tf)
    return (unit.withColumn(out_col, vector_to_array("_unit", "float32"))
            .drop("_tokens", "_tf", "_unit"))


def index_documents(spark: SparkSession, docs: DataFrame, store: str, chunk_words: int,
                    embed: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Replace the passage store's contents with the documents' chunks and
    their embeddings; returns the stored table."""
    chunks = chunk_documents(docs, chunk_words)
    embedded = (embed or hashed_tf_embedding)(chunks, "chunk_text")
    (embedded.select(F.col("doc_id").cast("bigint"), F.col("chunk_no").cast("int"),
                     "chunk_text", F.col("embedding").cast("array<float>"))
     .write.mode("overwrite").format("parquet").saveAsTable(store))
    return spark.table(store)


def index_documents_query(spark: SparkSession, data_dir: str, chunk_words: int = 100) -> DataFrame:
    db = create_database(spark, "passages")
    return index_documents(spark, read_table(spark, data_dir, "documents"), f"{db}.passages",
                           chunk_words)


# Questions searched in one pass over the stored vectors, and scores held at once.
QUESTION_BLOCK = 10_000
SCORES_AT_ONCE = 2_000_000
# Rounding makes equal vectors tie wherever they stand in a matrix.
SCORE_DIGITS = 12


def _unit_vectors(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: rows with a vector of finite entries that isn't all zero, and those vectors at length 1."""
    lengths = np.asarray(pa.compute.list_value_length(column).fill_null(0))
    starts = np.cumsum(lengths) - lengths
    entries = np.asarray(column.flatten().cast(pa.float64()).fill_null(math.nan))
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        vectors = entries[starts[rows][:, None] + np.arange(length)]
        with np.errstate(invalid="ignore", over="ignore"):
            norms = np.sqrt((vectors ** 2).sum(axis=1))
        good = np.isfinite(norms) & (norms > 0)
        yield int(length), rows[good], vectors[good] / norms[good][:, None]


class _Best:
    """The best ``k`` rows of each question so far; ties go to the smaller ids."""

    def __init__(self, questions: int, k: int, ids: int):
        self.scores = np.full((questions, k), -np.inf)
        self.ids = np.zeros((ids, questions, k), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row for each question and a column for each of ``ids``, which are in order."""
        questions, k = self.scores.shape
        every = np.arange(questions)
        new_scores, new_ids = np.full_like(self.scores, -np.inf), np.zeros_like(self.ids)
        for place in range(min(k, scores.shape[1])):
            best = scores.argmax(axis=1)  # the first of equal ones, so the smallest id
            new_scores[:, place], new_ids[:, :, place] = scores[every, best], ids[:, best]
            scores[every, best] = -np.inf
        scores, ids = np.concatenate([self.scores, new_scores], axis=1), np.concatenate([self.ids, new_ids], axis=2)
        order = np.lexsort((*ids[::-1], -scores), axis=1)[:, :k]
        self.scores = np.take_along_axis(scores, order, axis=1)
        self.ids = np.take_along_axis(ids, order[None], axis=2)


def _search(questions: dict[int, tuple[np.ndarray, np.ndarray]], k: int, id_names: list[str]):
    """Best matches in one partition for questions given as ``{length: (ids, unit vectors)}``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {length: _Best(len(ids), k, len(id_names)) for length, (ids, _) in questions.items()}
        for batch in batches:
            ids = np.array([np.asarray(batch.column(c)) for c in id_names])
            for length, rows, vectors in _unit_vectors(batch.column("_vector")):
                if length not in questions:
                    continue
                order = np.lexsort(ids[::-1, rows])
                rows, vectors = rows[order], vectors[order]
                step = max(1, SCORES_AT_ONCE // len(questions[length][0]))
                for i in range(0, len(rows), step):
                    scores = questions[length][1] @ vectors[i:i + step].T
                    best[length].add(scores.round(SCORE_DIGITS), ids[:, rows[i:i + step]])
        for length, found in best.items():
            at, place = np.nonzero(found.scores > -np.inf)
            yield pa.RecordBatch.from_arrays(
                [pa.array(questions[length][0][at]), *(pa.array(c[at, place]) for c in found.ids), pa.array(found.scores[at, place])],
                ["question_id", *id_names, "score"])
    return search


def nearest(questions: DataFrame, candidates: DataFrame, k: int, vec: str = "embedding",
            qid: str = "question_id", cid: str | list[str] = "vec_id") -> DataFrame:
    """Per question, the ``k`` candidates of highest cosine similarity, ties to the lower id.

    NULL, all-zero and other-length vectors take no part.  Candidates are
    identified by one or several whole-number columns ``cid`` without NULLs.
    The stored vectors are read once for every ``QUESTION_BLOCK`` questions.
    """
    ids = [cid] if isinstance(cid, str) else cid
    asked = questions.select(F.col(qid).cast("long").alias("question_id"), F.col(vec).cast("array<double>").alias("_vector")) \
        .filter("question_id is not null and _vector is not null")
    stored = candidates.select(*[F.col(c).cast("long").alias(c) for c in ids], F.col(vec).cast("array<double>").alias("_vector")) \
        .dropna(subset=ids)
    blocks = max(1, -(-asked.count() // QUESTION_BLOCK))
    found = None
    for number in range(blocks):
        table = asked.filter(F.pmod(F.xxhash64("question_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        block = {}
        if table.num_rows:
            question_ids = np.asarray(table.column("question_id"))
            block = {n: (question_ids[rows], unit) for n, rows, unit in _unit_vectors(table.column("_vector").chunk(0)) if len(rows)}
        part = stored.mapInArrow(_search(block, k, ids), ", ".join(["question_id long", *(f"{c} long" for c in ids), "score double"]))
        found = part if found is None else found.unionByName(part)
    w = Window.partitionBy("question_id").orderBy(F.col("score").desc(), *ids)
    return found.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("question_id", F.col("rank").cast("int").alias("rank"), *ids, "score")


def search_passages(questions: DataFrame, store: DataFrame, k: int = 3, qid: str = "item_id", text: str = "text",
                    embed: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """The ``k`` stored chunks closest to each question text, as
    ``{qid}, rank, doc_id, chunk_no, chunk_text, score``.

    ``embed`` must be the embedder that filled the store.  Of rows that repeat a
    question id, the first text in order is asked; questions without words or id
    find nothing.
    """
    asked = questions.groupBy(F.col(qid).alias("question_id")).agg(F.coalesce(F.min(text), F.lit("")).alias("question"))
    hits = nearest((embed or hashed_tf_embedding)(asked, "question"), store, k, cid=["doc_id", "chunk_no"])
    return bounded_broadcast(hits).join(store.select("doc_id", "chunk_no", "chunk_text"), ["doc_id", "chunk_no"]).select(
        F.col("question_id").alias(qid), "rank", "doc_id", F.col("chunk_no").cast("int").alias("chunk_no"), "chunk_text", "score")


def search_passages_query(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The chunks of all documents closest to each test item."""
    return search_passages(read_table(spark, data_dir, "benchmark"), index_documents_query(spark, data_dir), k)


def retrieve_context(vectors: DataFrame, k: int = 3, question_below: int = 5) -> DataFrame:
    questions = vectors.filter(F.col("vec_id") < question_below) \
        .withColumnRenamed("vec_id", "question_id")
    candidates = vectors.filter(F.col("vec_id") >= question_below)
    return nearest(questions, candidates, k)


def retrieve_context_query(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return retrieve_context(read_table(spark, data_dir, "embeddings"), k)


SYSTEM_MESSAGE = ("You answer questions about the documents below. Use only the numbered "
                  "context passages; say so when they do not hold the answer.")


def assemble_prompts(hits: DataFrame, passages: DataFrame, questions: DataFrame,
                     system: str = SYSTEM_MESSAGE) -> DataFrame:
    """One prompt per question: the system message, the retrieved passages in
    rank order and the question text."""
    # hits hold at most k rows per question and the questions were size
    # checked, so their ids are small by construction.
    wanted = F.broadcast(hits.select("vec_id").distinct())
    texts = (passages.select(F.col("passage_id").alias("vec_id"), "passage")
             .join(wanted, "vec_id", "left_semi"))
    with_text = hits.join(texts, "vec_id", "left")
    context = (with_text.groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "passage"))).alias("_ctx")))
    lines = F.transform("_ctx", lambda s: F.concat(F.lit("["), s["rank"].cast("string"), F.lit("] "),
                                                   F.coalesce(s["passage"], F.lit(""))))
    asked = F.broadcast(hits.select("question_id").distinct())
    questions = questions.join(asked, "question_id", "left_semi")
    return (context.join(questions, "question_id", "left")
            .select("question_id", F.concat_ws("\n\n", F.lit(system),
                                               F.concat(F.lit("Context:\n"), F.array_join(lines, "\n")),
                                               F.concat(F.lit("Question: "),
                                                        F.coalesce("question", F.lit(""))))
                    .alias("prompt")))


def assemble_prompts_query(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Questions are the vectors below 5; a vector's text is the document of
    the same id."""
    docs = read_table(spark, data_dir, "documents")
    hits = retrieve_context(read_table(spark, data_dir, "embeddings"), k)
    passages = docs.select(F.col("doc_id").alias("passage_id"), F.col("text").alias("passage"))
    questions = docs.select(F.col("doc_id").alias("question_id"), F.col("text").alias("question"))
    return assemble_prompts(hits, passages, questions)
