"""Vector column expressions: distances, scaling, validity and text form.

Vectors are ``ARRAY<DOUBLE>`` columns. Everything here is a built-in Spark
expression, evaluated on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Sum of squared element differences of two equally long vectors."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda s, x: s + x)


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    """L2 distance between two equally long vectors, square root included."""
    return F.sqrt(squared_distance(a, b))


def vector_divide(v: Column | str, n: Column | str | float) -> Column:
    """Divide every element by a scalar, turning sums into means."""
    n = F.lit(n) if isinstance(n, (int, float)) else _col(n)
    return F.transform(_col(v), lambda x: x / n)


def invalid_reason(v: Column | str, dim: int) -> Column:
    """Why a vector cannot be used, or null when it can.

    The first reason that applies: 'null' (no vector), 'length' (not exactly
    ``dim`` elements), 'null_element', 'non_finite' (NaN or an infinity).
    """
    v = _col(v)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.size(v) != F.lit(dim), F.lit("length"))
        .when(F.exists(v, lambda x: x.isNull()), F.lit("null_element"))
        .when(F.exists(v, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))), F.lit("non_finite"))
    )


def is_valid_vector(v: Column | str, dim: int) -> Column:
    """True when a vector has ``dim`` elements, all finite and not null."""
    return invalid_reason(v, dim).isNull()


def vector_text(v: Column | str, sep: str = " ", terminator: str = "") -> Column:
    """A vector as text: each value in Java's double form, joined by ``sep``.

    ``terminator`` is appended after the last value; the saved-model format
    ends every value with a tab, which is ``sep='\\t', terminator='\\t'``.
    """
    joined = F.array_join(F.transform(_col(v), lambda x: x.cast("string")), sep)
    return F.concat(joined, F.lit(terminator)) if terminator else joined
