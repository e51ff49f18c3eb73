"""Expressions on dense vectors held as ``array<double>``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    concat,
    forall,
    greatest,
    isnull,
    lit,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

from reelkin.functions.scalars import as_column, is_finite, let


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(first: Column | str, second: Column | str) -> Column:
    """Return the dot product, or null if the dimensions differ."""
    return _array_sum(zip_with(first, second, lambda x, y: x * y))


def squared_distance(first: Column | str, second: Column | str) -> Column:
    """Return the squared Euclidean distance, or null if the dimensions differ."""
    return _array_sum(zip_with(first, second, lambda x, y: (x - y) * (x - y)))


def vector_status(vector: Column | str, dim: int) -> Column:
    """Validate a vector and return the first failed check, or 'ok'.

    The checks, in order, are 'missing', 'wrong_length', 'not_finite' and 'zero'.
    """
    return (
        when(isnull(vector), "missing")
        .when(size(vector) != dim, "wrong_length")
        .when(~forall(vector, is_finite), "not_finite")
        .when(forall(vector, lambda x: x == 0), "zero")
        .otherwise("ok")
    )


def unit_vector(vector: Column | str) -> Column:
    """Return the L2-normalised vector, or null if it is empty, all zero or not finite.

    Dividing by the maximum absolute value first prevents overflow and underflow when squaring.
    """

    def safe_divide(values: Column, divisor: Column) -> Column:
        return let(divisor, lambda d: when(d > 0, transform(values, lambda x: x / d)))

    vector = as_column(vector)
    scaled = safe_divide(vector, greatest(array_max(vector), -array_min(vector)))
    normalised = let(
        scaled, lambda values: safe_divide(values, sqrt(dot(values, values)))
    )
    return when(forall(vector, is_finite), normalised)


def vector_cosine(first: Column | str, second: Column | str) -> Column:
    """Return the cosine similarity; null if a vector cannot be normalised or dimensions differ."""
    return dot(unit_vector(first), unit_vector(second))


def zero_pad(vector: Column | str, dim: int) -> Column:
    """Right-pad the vector with zeros to ``dim`` elements."""
    return concat(vector, array_repeat(lit(0.0), dim - size(vector)))
