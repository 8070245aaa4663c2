"""Dense vector expressions over ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _arr(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("array<double>")


def l2_norm(v: str | Column) -> Column:
    """Euclidean length in double precision."""
    return F.sqrt(F.aggregate(_arr(v), F.lit(0.0), lambda acc, x: acc + x * x))


def unit_vector(v: str | Column) -> Column:
    """``v / |v|``; an all-zero vector stays all zeros."""
    arr = _arr(v)
    norm = l2_norm(arr)
    return F.when(norm == 0, F.transform(arr, lambda x: x * 0.0)).otherwise(
        F.transform(arr, lambda x: x / norm)
    )


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two equal-length vectors in double precision."""
    return F.aggregate(
        F.zip_with(_arr(a), _arr(b), lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )
