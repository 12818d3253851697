"""Generic relational building blocks over DataFrames.

These compose built-in operators only, so Catalyst keeps pushdown, pruning and
whole-stage code generation across them.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup we are willing to copy to every executor.  Lookups above this
# size are joined with a regular shuffle join instead.
MAX_BROADCAST_ROWS = 2_000_000

_join_ids = itertools.count()


def is_small(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``dim`` holds at most ``max_rows`` rows (one cheap count)."""
    return dim.count() <= max_rows


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only when its row count is proven small.

    The count is one cheap scan of the (small) lookup; when the lookup is
    larger than ``max_rows`` the caller's join falls back to a shuffle join
    chosen by the optimizer.
    """
    n = dim.count()
    return F.broadcast(dim) if n <= max_rows else dim


def order_cols(order: Sequence[tuple[str | Column, str]]) -> list[Column]:
    """Turn ``[(col, 'asc'|'desc'), ...]`` into sort expressions, NULLs last."""
    out = []
    for c, direction in order:
        column = F.col(c) if isinstance(c, str) else c
        out.append(column.desc_nulls_last() if direction == "desc" else column.asc_nulls_last())
    return out


def dedup_keep_first(df: DataFrame, keys: Sequence[str],
                     order: Sequence[tuple[str | Column, str]]) -> DataFrame:
    """Keep one row per key: the first under ``order`` (NULLs last).

    One hash shuffle on the key.  Spark applies the ``row_number() == 1``
    limit in each map task before the shuffle as well (a partial
    ``WindowGroupLimit``), so a key held by a huge number of copied rows
    reaches the reducer as one row per map task.  Keys with NULL parts group
    together (window partitioning treats NULL as a value).
    """
    w = Window.partitionBy(*keys).orderBy(*order_cols(order))
    return (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def top_k(df: DataFrame, order: Sequence[tuple[str | Column, str]], k: int) -> DataFrame:
    """The first ``k`` rows under a total order (``TakeOrderedAndProject``)."""
    return df.orderBy(*order_cols(order)).limit(k)


def share_of_total(df: DataFrame, column: str, name: str = "share") -> DataFrame:
    """Each row's ``column`` divided by the column total.

    The total is an uncorrelated scalar subquery evaluated once, so no window
    over a single partition is needed.
    """
    total = df.agg(F.sum(column)).scalar()
    return df.withColumn(name, F.col(column) / total)


def union_tagged(frames: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """``UNION ALL`` by column name, each input labelled in column ``tag``."""
    out = None
    for label, frame in frames.items():
        tagged = frame.withColumn(tag, F.lit(label))
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("nothing to union")
    return out


def project_rename(df: DataFrame, mapping: Mapping[str, str],
                   constants: Mapping[str, object] | None = None) -> DataFrame:
    """Select and rename columns (``{new: old}``) and add constant columns."""
    cols = [F.col(old).alias(new) for new, old in mapping.items()]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)


def filter_present(df: DataFrame, column: str, allow_empty: bool = True) -> DataFrame:
    """Drop rows whose ``column`` is NULL, and empty text too unless allowed."""
    cond = F.col(column).isNotNull()
    if not allow_empty:
        cond = cond & (F.col(column) != F.lit(""))
    return df.filter(cond)


def _ntz(value: str | dt.date | dt.datetime) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def filter_time_range(df: DataFrame, ts: str, start, end, closed: bool = False) -> DataFrame:
    """Rows with ``start <= ts < end`` (midnight boundaries for dates), or
    ``start <= date(ts) <= end`` when ``closed``."""
    if closed:
        day = F.to_date(F.col(ts))
        return df.filter((day >= F.lit(str(start)).cast("date")) & (day <= F.lit(str(end)).cast("date")))
    return df.filter((F.col(ts) >= _ntz(start)) & (F.col(ts) < _ntz(end)))


def filter_on_day(df: DataFrame, ts: str, day) -> DataFrame:
    """Rows whose ``ts`` falls on one calendar day, written as a half-open
    range so the Parquet scan can skip row groups."""
    start = dt.date.fromisoformat(str(day))
    return filter_time_range(df, ts, start, start + dt.timedelta(days=1))


def join_lookup(fact: DataFrame, dim: DataFrame, fact_key: Column | str, dim_key: str,
                columns: Mapping[str, str], how: str = "left",
                max_rows: int = MAX_BROADCAST_ROWS, small: bool | None = None) -> DataFrame:
    """Left-join a lookup and add its ``columns`` (``{new: dim column}``).

    The lookup is broadcast when its size is proven small; the fact side is
    never shuffled in that case.  ``small`` passes the outcome of a size
    check already made on ``dim`` (for a lookup joined more than once).
    """
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    alias = f"_lk{next(_join_ids)}"
    side = dim.select(F.col(dim_key).alias(f"{alias}_key"),
                      *[F.col(src).alias(new) for new, src in columns.items()])
    if small is None:
        small = dim.count() <= max_rows
    side = F.broadcast(side) if small else side
    return fact.join(side, fk == F.col(f"{alias}_key"), how).drop(f"{alias}_key")


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.select(*columns).distinct()
