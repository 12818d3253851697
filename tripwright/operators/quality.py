"""Data-quality checks.

Every ``check_*`` function returns the offending rows, so an empty result
means the check passed.  ``failure_counts`` evaluates many declared tests of
one model together: all row-level tests share one scan and one aggregate,
and each uniqueness test adds one aggregation on its column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.operators.relational import bounded_broadcast


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` held by more than one row."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose non-NULL value is outside ``values``."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row."""
    keys = bounded_broadcast(parent.select(F.col(field_name).alias("_parent_key")).distinct())
    return (child.filter(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def check_freshness(df: DataFrame, ts: str, now, warn_hours: float = 24,
                    error_hours: float = 48, source: str | None = None) -> DataFrame:
    """One row: the newest ``ts`` and ``pass``/``warn``/``error`` for its age at ``now``."""
    now_col = F.lit(str(now)).cast("timestamp_ntz")
    newest = df.agg(F.max(ts).alias("max_loaded_at"))
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), now_col)
    status = (F.when(F.col("max_loaded_at").isNull(), "error")
              .when(age <= F.lit(int(warn_hours * 3_600_000_000)), "pass")
              .when(age <= F.lit(int(error_hours * 3_600_000_000)), "warn")
              .otherwise("error"))
    cols = [F.lit(source).alias("source")] if source is not None else []
    return newest.select(*cols, "max_loaded_at", status.alias("status"))


def check_contract(spark: SparkSession, df: DataFrame, contract: T.StructType) -> DataFrame:
    """One row per declared column that is missing or mistyped and per
    undeclared column; names compare case-insensitively."""
    actual = {f.name.lower(): f for f in df.schema.fields}
    declared = {f.name.lower(): f for f in contract.fields}
    rows = []
    for name, f in declared.items():
        got = actual.get(name)
        if got is None:
            rows.append((f.name, f.dataType.simpleString(), None))
        elif got.dataType != f.dataType:
            rows.append((f.name, f.dataType.simpleString(), got.dataType.simpleString()))
    for name, f in actual.items():
        if name not in declared:
            rows.append((f.name, None, f.dataType.simpleString()))
    schema = "column_name string, expected_type string, actual_type string"
    return spark.createDataFrame(rows, schema)


class ContractViolation(ValueError):
    """Raised when a table about to be written breaks its declared contract."""


def enforce_contract(spark: SparkSession, df: DataFrame, contract: T.StructType) -> DataFrame:
    """Return ``df`` unchanged when it satisfies ``contract``; raise otherwise."""
    mismatches = check_contract(spark, df, contract).collect()
    if mismatches:
        raise ContractViolation(
            "; ".join(f"{r.column_name}: expected {r.expected_type}, got {r.actual_type}"
                      for r in mismatches))
    return df


@dataclass
class DataTest:
    """One declared test: ``kind`` is not_null, unique, accepted_values,
    relationships or unique_combination."""
    kind: str
    column: str
    values: list = field(default_factory=list)
    parent: DataFrame | None = None
    parent_field: str | None = None


def failure_counts(model: str, df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Failure counts ``(model, test, column_name, failures)`` of ``tests`` on ``df``."""
    parts: list[DataFrame] = []
    row_tests = [t for t in tests if t.kind in ("not_null", "accepted_values", "relationships")]
    if row_tests:
        scanned = df
        aggs = []
        for i, t in enumerate(row_tests):
            if t.kind == "not_null":
                aggs.append(F.count_if(F.col(t.column).isNull()))
            elif t.kind == "accepted_values":
                bad = F.col(t.column).isNotNull() & ~F.col(t.column).isin(list(t.values))
                aggs.append(F.count_distinct(F.when(bad, F.col(t.column))))
            else:
                key = f"_parent{i}"
                keys = bounded_broadcast(t.parent.select(F.col(t.parent_field).alias(key)).distinct())
                scanned = scanned.join(keys, F.col(t.column) == F.col(key), "left")
                aggs.append(F.count_if(F.col(t.column).isNotNull() & F.col(key).isNull()))
        counts = scanned.agg(*[a.cast("bigint").alias(f"c{i}") for i, a in enumerate(aggs)])
        stack = ", ".join(f"'{t.kind}', '{t.column}', c{i}" for i, t in enumerate(row_tests))
        parts.append(counts.selectExpr(
            f"stack({len(row_tests)}, {stack}) as (test, column_name, failures)"))
    for t in tests:
        if t.kind == "unique":
            bad = check_unique(df, t.column)
        elif t.kind == "unique_combination":
            bad = check_unique_combination(df, [c.strip() for c in t.column.split(",")])
        else:
            continue
        parts.append(bad.agg(F.count(F.lit(1)).alias("failures"))
                     .select(F.lit(t.kind).alias("test"), F.lit(t.column).alias("column_name"),
                             "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(model).alias("model"), "test", "column_name",
                      F.col("failures").cast("bigint").alias("failures"))
