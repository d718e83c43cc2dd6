"""Optimizer barriers that prevent repeated or slow evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def with_pushdown_barrier(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each only once regardless of downstream use.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a filter
    on ten fields of a parsed payload would parse it ten times. A generator blocks this pushdown,
    and one that yields a single row has negligible overhead. Filters on the other columns are
    still pushed down to the scan.
    """
    for name, value in columns.items():
        df = df.withColumn(name, explode(array(value)))
    return df


def add_codegen_barrier(df: DataFrame, through: str) -> DataFrame:
    """Split whole-stage code generation at this point without changing the rows.

    Spark fuses row-level operators into one method, and the JVM does not JIT-compile methods over
    8 KB. Higher-order functions are not fused, so the `through` column is passed through one.
    """
    return df.withColumn(
        through, explode(transform(array(through), lambda value: value))
    )
