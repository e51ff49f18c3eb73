"""Expressions on genre lists. Comparisons are sensitive to case, whitespace and Unicode form."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    array_size,
    bit_count,
    coalesce,
    lit,
    shiftleft,
    sort_array,
    split,
    sqrt,
    transform,
    try_divide,
)

from reelkin.functions.scalars import nested_literal

MASK_BITS = 64


def split_genres(text: Column | str) -> Column:
    """Split on pipes into non-empty genres, keeping order and duplicates. Null yields ``[]``."""
    return array_remove(split(coalesce(text, lit("")), r"\|"), "")


def genre_set(text: Column | str) -> Column:
    """Return the distinct genres sorted by code point, so equal sets produce equal arrays."""
    return sort_array(array_distinct(split_genres(text)))


def multi_hot(genres: Column | str, vocabulary: Sequence[str]) -> Column:
    """Multi-hot encode a genre list: 1 for each vocabulary entry present, otherwise 0."""
    vocab_array = nested_literal(list(vocabulary), "array<string>")
    return transform(
        vocab_array, lambda genre: array_contains(genres, genre).cast("double")
    )


def genre_cosine(first: Column | str, second: Column | str) -> Column:
    """Return the cosine similarity of two deduplicated genre lists; 0 if either is empty/null."""
    return _set_cosine(
        *map(array_size, (array_intersect(first, second), first, second))
    )


def genre_mask(genres: Column | str, vocabulary: Sequence[str]) -> Column:
    """Encode a genre list as a bitmask over a vocabulary of at most :data:`MASK_BITS` entries."""
    flags = multi_hot(genres, vocabulary).cast("array<bigint>")
    zero = lit(0).cast("bigint")
    return aggregate(flags, zero, lambda acc, flag: shiftleft(acc, 1).bitwiseOR(flag))


def mask_cosine(first: Column, second: Column) -> Column:
    """Compute :func:`genre_cosine` on bitmasks, avoiding string comparisons across many pairs."""
    return _set_cosine(*map(bit_count, (first.bitwiseAND(second), first, second)))


def _set_cosine(n_shared: Column, n_first: Column, n_second: Column) -> Column:
    cosine = try_divide(n_shared, sqrt(n_first.cast("double") * n_second))
    return coalesce(cosine, lit(0.0))
