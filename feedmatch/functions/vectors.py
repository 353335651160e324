"""Dense-vector math as JVM expressions (no Python on the per-pair path).

Vectors are stored as ``array<float>`` and computed in double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_norm(v: Column) -> Column:
    """Euclidean norm in double; NULL for a NULL vector or a NULL element."""
    return F.sqrt(F.aggregate(v, F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def vector_dot(a: Column, b: Column) -> Column:
    """Dot product in double; NULL when lengths differ or an element is NULL."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.when(F.size(a) == F.size(b),
                  F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, p: acc + p))


def nonzero_count(v: Column) -> Column:
    """Number of non-zero elements."""
    return F.size(F.filter(v, lambda x: x != 0))


def finite_or_null(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def cosine_from_parts(dot: Column, norm_a: Column, norm_b: Column,
                      a: Column, b: Column) -> Column:
    """Cosine given precomputed norms (hoisted out of a pair join).

    NULL if either vector is NULL or their lengths differ; 0.0 if either norm
    is 0; else dot / (norm_a * norm_b); a non-finite result is NULL.
    """
    return (F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
            .when(F.size(a) != F.size(b), F.lit(None).cast("double"))
            .when((norm_a == 0) | (norm_b == 0), F.lit(0.0))
            .otherwise(finite_or_null(dot / (norm_a * norm_b))))


def cosine_similarity(a: Column, b: Column) -> Column:
    """Cosine similarity of two vector columns, with the NULL and zero rules above."""
    return cosine_from_parts(vector_dot(a, b), vector_norm(a), vector_norm(b), a, b)


def passes_threshold(score: Column, threshold: float) -> Column:
    """Strictly above the threshold; NULL and NaN never pass."""
    return score.isNotNull() & ~F.isnan(score) & (score > F.lit(float(threshold)))
