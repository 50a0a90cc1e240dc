"""Optimizer barriers that prevent expensive expressions from being evaluated more than once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters read instead of recomputing.

    Catalyst pushes predicates through a projection by inlining the expression of every referenced column. It
    cannot do so through a generator, so the value is produced by exploding a single-element array.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))
