"""Filtering on costly expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """``columns`` of the rows where ``condition`` holds, computing each input column once.

    An ordinary filter moves below the projections that it reads and repeats
    their expressions there, several times over when they build on each other.
    It does not move through a generator.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    return df.select(F.explode_outer(F.when(condition, F.array(row))).alias("row")).filter("row is not null").select("row.*")
