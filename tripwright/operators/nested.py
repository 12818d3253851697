"""Normalisation of nested records into a parent table and child tables.

A record's scalar fields (with nested structs flattened into
``parent__child`` names) form the parent table; every array field becomes a
child table with one row per element, its position and the parent's
deterministic id.  All of it is ``select`` and ``posexplode``: no data
leaves the executors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def snake_case(name: str) -> str:
    name = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    return re.sub(r"[^0-9a-zA-Z]+", "_", name).strip("_").lower()


def parent_id(keys: Sequence[str | Column]) -> Column:
    """Deterministic id of a parent record from its identifying columns."""
    parts = [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    return F.md5(F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts]))


def _flatten(schema: T.StructType, prefix: str = "", path: str = "") -> list[tuple[str, str, T.DataType]]:
    out = []
    for f in schema.fields:
        name = f"{prefix}__{snake_case(f.name)}" if prefix else snake_case(f.name)
        ref = f"{path}.`{f.name}`" if path else f"`{f.name}`"
        if isinstance(f.dataType, T.StructType):
            out += _flatten(f.dataType, name, ref)
        else:
            out.append((name, ref, f.dataType))
    return out


def normalize_nested(records: DataFrame, keys: Sequence[str], record_col: str,
                     table: str) -> dict[str, DataFrame]:
    """Split ``records`` (one row per record, the record a struct in
    ``record_col``, identified by ``keys``) into ``{table: parent,
    f"{table}__{field}": child, ...}``."""
    record_type = records.schema[record_col].dataType
    if not isinstance(record_type, T.StructType):
        raise TypeError(f"{record_col} must be a struct")
    pid = parent_id(keys)
    scalars, arrays = [], []
    for name, ref, dtype in _flatten(record_type, "", f"`{record_col}`"):
        (arrays if isinstance(dtype, T.ArrayType) else scalars).append((name, ref, dtype))
    parent = records.select(*keys, pid.alias("parent_id"),
                            *[F.col(ref).alias(name) for name, ref, _ in scalars])
    tables = {table: parent}
    for name, ref, dtype in arrays:
        exploded = records.select(*keys, pid.alias("parent_id"),
                                  F.posexplode(F.col(ref)).alias("list_idx", "value"))
        if isinstance(dtype.elementType, T.StructType):
            exploded = exploded.select(*keys, "parent_id", "list_idx", "value.*")
        tables[f"{table}__{name}"] = exploded
    return tables
