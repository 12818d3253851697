"""Table creation and merges on Parquet catalog tables.

Parquet has no ``MERGE``, so merges are expressed with joins and partition
overwrites:

* insert-only merge: an anti join against the target's keys, then an append;
* incremental upsert: only the partitions that new rows fall into are
  rewritten (dynamic partition overwrite);
* interval replacement: the partitions overlapping the interval are rewritten,
  and those left without rows are overwritten with nothing.

Rows that will replace a partition are first materialised with
``checkpoint()`` so that the overwrite never reads the files it replaces.
All writes go through Spark's own commit protocol; the library never deletes
table files itself.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.operators.relational import MAX_BROADCAST_ROWS, bounded_broadcast
from tripwright.session import new_work_dir, shared_dir

# Partitions that a task writes side by side.  Only a task that meets more of them sorts its rows.
OPEN_FILES = 64


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_database(spark: SparkSession, label: str, location: str | None = None) -> str:
    """Create a fresh database whose tables live in the shared folder."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    location = location or new_work_dir(spark, label)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 partition_by: Sequence[str] = (), comments: Mapping[str, str] | None = None,
                 location: str | None = None, bucket_by: str | None = None,
                 buckets: int = 0) -> None:
    """``CREATE TABLE IF NOT EXISTS`` for a Parquet table, with column comments,
    optional partitions and optional hash buckets on one column (joins on
    that column then read the table without shuffling it)."""
    comments = comments or {}
    cols = []
    for f in schema.fields:
        text = f"`{f.name}` {f.dataType.simpleString()}"
        if f.name in comments:
            text += " COMMENT '" + comments[f.name].replace("'", "\\'") + "'"
        cols.append(text)
    ddl = f"CREATE TABLE IF NOT EXISTS {_q(name)} ({', '.join(cols)}) USING parquet"
    if partition_by:
        ddl += f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})"
    if bucket_by and buckets > 0:
        ddl += f" CLUSTERED BY (`{bucket_by}`) INTO {buckets} BUCKETS"
    if location:
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)


def _aligned(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """``df`` with the target's columns in the target's order and types."""
    target = spark.table(table).schema
    have = {c.lower() for c in df.columns}
    cols = [(F.col(f.name) if f.name.lower() in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields]
    return df.select(*cols)


def _partition_cols(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session option for the duration of a block, then restore it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextmanager
def small_tasks(spark: SparkSession):
    """Write files of at most half a million rows and read about one of them per task.

    What a task has to sort then stays the same however large the tables are."""
    with session_conf(spark, "spark.sql.files.maxRecordsPerFile", "500000"), \
            session_conf(spark, "spark.sql.files.maxPartitionBytes", "16m"):
        yield


@contextmanager
def open_files(spark: SparkSession, count: int = OPEN_FILES):
    """Let each task write up to ``count`` partitions side by side instead of sorting its rows by partition."""
    with session_conf(spark, "spark.sql.maxConcurrentOutputFileWriters", str(count)):
        yield


def bucket_spec(spark: SparkSession, table: str) -> tuple[list[str], int] | None:
    """Bucket columns and count of a catalog table, or None when unbucketed."""
    info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_q(table)}").collect()}
    if not info.get("Num Buckets"):
        return None
    cols = [c.strip(" `") for c in info["Bucket Columns"].strip("[]").split(",")]
    return cols, int(info["Num Buckets"])


def insert_into(spark: SparkSession, df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append to a catalog table, or overwrite only the partitions that the
    rows fall into (dynamic partition overwrite, scoped to this write).

    Rows bound for a bucketed table are first hash-partitioned like its
    buckets, so each task writes one bucket instead of a file per bucket.
    Other rows are written by the tasks that compute them: each adds a file to
    every partition it has rows of, and no row is shuffled or sorted for it."""
    aligned = _aligned(spark, df, table)
    spec = bucket_spec(spark, table)
    if spec:
        aligned = aligned.repartition(spec[1], *spec[0])
    with open_files(spark, 0 if spec else OPEN_FILES), \
            session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic" if overwrite else "static"):
        aligned.write.insertInto(table, overwrite=overwrite)


def merge_insert_only(spark: SparkSession, source: DataFrame, table: str, key: str,
                      max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> None:
    """Insert the source rows whose ``key`` is absent from ``table``.

    Rows of one batch that share a new key all go in; rerunning a batch adds
    nothing.  Only keys are compared, so ``source`` is computed up to three
    times but its rows are neither stored in between nor shuffled.  When the
    batch's distinct keys are provably few they are broadcast and the target's
    key column is only scanned.  The keys that both hold are broadcast too,
    unless they are so many that the rows are shuffled after all.
    """
    shared_dir(spark)
    target_keys = spark.table(table).select(key)
    if target_keys.isEmpty():
        insert_into(spark, source, table)
        return
    batch_keys = source.select(key).distinct()
    present = target_keys.join(bounded_broadcast(batch_keys, max_broadcast_rows), key, "left_semi").distinct().checkpoint()
    insert_into(spark, source.join(bounded_broadcast(present, max_broadcast_rows), key, "left_anti"), table)


def high_water_mark(df: DataFrame, cursor: str) -> Column:
    """The largest ``cursor`` value of ``df`` as a scalar subquery column."""
    return df.agg(F.max(cursor)).scalar()


def merge_incremental(spark: SparkSession, candidates: DataFrame, table: str, key: str,
                      cursor: str) -> None:
    """Upsert by ``key`` the candidates strictly after the table's largest ``cursor``.

    An empty (or missing-mark) target takes every candidate.  Only the
    partitions that receive new rows are rewritten.
    """
    mark = high_water_mark(spark.table(table), cursor)
    new = candidates.filter(mark.isNull() | (F.col(cursor) > mark))
    upsert_partitions(spark, new, table, key)


def values_of(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column, of which there are few."""
    return [r[0] for r in df.select(column).distinct().collect()]


def in_partitions(column: str, values: Sequence) -> Column:
    """Whether ``column`` is one of ``values``, among which NULL may be."""
    return F.col(column).isin([v for v in values if v is not None]) | (F.col(column).isNull() & F.lit(None in values))


def empty_partitions(spark: SparkSession, table: str, column: str, values: Sequence[str | None]) -> None:
    """Overwrite the listed partitions with nothing."""
    fields = [f for f in spark.table(table).schema.fields if f.name != column]
    nothing = ", ".join(f"cast(null as {f.dataType.simpleString()}) as `{f.name}`" for f in fields)
    for value in values:
        spark.sql(f"INSERT OVERWRITE TABLE {_q(table)} PARTITION (`{column}` = {'NULL' if value is None else repr(value)}) "
                  f"SELECT {nothing} WHERE false")


def upsert_partitions(spark: SparkSession, new: DataFrame, table: str, key: str) -> None:
    """Rewrite the partitions touched by ``new``: stored rows whose key is not in
    ``new``, plus ``new``."""
    parts = _partition_cols(spark, table)
    shared_dir(spark)
    new = _aligned(spark, new, table).checkpoint(eager=True)
    if new.isEmpty():
        return
    if not parts:
        stored = spark.table(table).checkpoint(eager=True)
        merged = stored.join(new.select(key), key, "left_anti").unionByName(new)
        insert_into(spark, merged.checkpoint(eager=True), table, overwrite=True)
        return
    stored = spark.table(table)
    for part in parts:  # plain filters, so that the scan leaves out all other partitions
        stored = stored.filter(in_partitions(part, values_of(new, part)))
    kept = stored.join(new.select(key), key, "left_anti")
    merged = kept.unionByName(new).checkpoint(eager=True)
    insert_into(spark, merged, table, overwrite=True)


def append_new_columns(spark: SparkSession, table: str, df: DataFrame) -> list[str]:
    """Add to ``table`` the columns of ``df`` it lacks; stored rows read NULL."""
    have = {f.name.lower() for f in spark.table(table).schema.fields}
    missing = [f for f in df.schema.fields if f.name.lower() not in have]
    if missing:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in missing)
        spark.sql(f"ALTER TABLE {_q(table)} ADD COLUMNS ({cols})")
    return [f.name for f in missing]


def replace_time_interval(spark: SparkSession, fresh: DataFrame, table: str, ts: str,
                          start, end, partition_of) -> None:
    """Replace the rows of ``table`` with ``start <= ts < end`` by ``fresh`` rows
    in that interval.

    ``partition_of(start, end)`` lists the partition values that can hold
    the interval; only those partitions are rewritten, and any left without
    rows is overwritten with nothing.
    """
    parts = _partition_cols(spark, table)
    if len(parts) != 1:
        raise ValueError("interval replacement needs a table with one partition column")
    pcol = parts[0]
    lo = F.lit(str(start)).cast("timestamp_ntz")
    hi = F.lit(str(end)).cast("timestamp_ntz")
    inside = (F.col(ts) >= lo) & (F.col(ts) < hi)
    values = [str(v) for v in partition_of(start, end)]
    shared_dir(spark)
    stored = spark.table(table).filter(F.col(pcol).cast("string").isin(values))
    kept = stored.filter(~inside | F.col(ts).isNull())
    incoming = _aligned(spark, fresh.filter(inside), table)
    merged = kept.unionByName(incoming).checkpoint(eager=True)
    filled = {str(r[0]) for r in merged.select(pcol).distinct().collect()}
    insert_into(spark, merged, table, overwrite=True)
    empty_partitions(spark, table, pcol, [v for v in values if v not in filled])


def days_between(start, end) -> list[dt.date]:
    """Calendar days that ``[start, end)`` touches."""
    s = dt.datetime.fromisoformat(str(start))
    e = dt.datetime.fromisoformat(str(end))
    days, d = [], s.date()
    while dt.datetime.combine(d, dt.time()) < e:
        days.append(d)
        d += dt.timedelta(days=1)
    return days


def reload_staging(spark: SparkSession, df: DataFrame, table: str, columns: Sequence[str]) -> None:
    """Load ``df`` into the listed columns of a staging table (the others stay
    NULL), replacing whatever the table held.  The rows are computed before
    anything is replaced, so ``df`` may read the table itself."""
    shared_dir(spark)
    rows = df.select(*columns).checkpoint()
    if parts := _partition_cols(spark, table):
        # Overwriting with dynamic partitions keeps those without new rows; static mode replaces all.
        with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
            _aligned(spark, rows, table).hint("rebalance", *parts).write.insertInto(table, overwrite=True)
    else:
        insert_into(spark, rows, table, overwrite=True)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a relation for SQL and read it back through the catalog."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize(spark: SparkSession, df: DataFrame, name: str, kind: str = "table",
                full_refresh: bool = False, key: str | None = None, cursor: str | None = None) -> DataFrame:
    """Keep a model as a ``view``, a ``table`` (rebuilt each run) or an
    ``incremental`` table (created on the first run or on ``full_refresh``,
    otherwise upserted by ``key`` past the stored ``cursor``)."""
    if kind == "view":
        return register_view(df, name)
    if kind == "table" or full_refresh or not spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
        df.write.format("parquet").saveAsTable(name)
        return spark.table(name)
    if kind != "incremental" or not key or not cursor:
        raise ValueError("incremental models need kind='incremental', a key and a cursor")
    merge_incremental(spark, df, name, key, cursor)
    return spark.table(name)
