"""Tests for column expressions."""

import math
import re
from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import array, col, struct

from reelkin.functions.fields import ID, NUMBER, DelimitedLine
from reelkin.functions.genres import (
    MASK_BITS,
    genre_cosine,
    genre_mask,
    genre_set,
    mask_cosine,
    multi_hot,
    split_genres,
)
from reelkin.functions.scalars import nested_literal, is_finite, round_half_up, utc_date
from reelkin.functions.vectors import vector_cosine, vector_status
from reelkin.operators.catalog import encode_genre_features, build_genre_vocabulary
from tests.building import make_timestamp, make_table
from tests.comparing import assert_rows_equal


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def fields_of(line):
    fields = (line or "").split("::")
    while fields and not fields[-1]:
        fields.pop()
    return fields


def test_whole_line_matching_is_equivalent_to_splitting(table):
    lines = [
        None,
        *("".join(chars) for n in range(8) for chars in product("1: \n", repeat=n)),
    ]
    line = DelimitedLine(col("line"), "::")
    checks = [
        *map(line.has_fields, (1, 2, 3)),
        line.starts_with(ID, ID),
        line.continues_with(ID, 1),
    ]
    expected = []
    for fields in map(fields_of, lines):
        is_id = [bool(re.fullmatch(ID, field)) for field in fields]
        has_fields = [len(fields) >= count for count in (1, 2, 3)]
        expected.append([*has_fields, is_id[:2] == [True, True], all(is_id[1:])])
    assert (
        values(table("line string", [(text,) for text in lines]), array(*checks))
        == expected
    )


def test_very_long_lines_are_matched_in_full(table):
    df = table(
        "line string",
        [("1::" + "t" * 500_000 + "::0" * 100_000 + end,) for end in "0x"],
    )
    line = DelimitedLine(col("line"), "::")
    checks = array(line.has_fields(100_002), line.continues_with(NUMBER, 2))
    assert values(df, checks) == [[True, True], [True, False]]


@pytest.mark.parametrize("separator", ["|", "*", "\t", "\\", "$$"])
def test_separator_is_matched_literally(table, separator):
    df = table("line string", [(f"1{separator}2",)])
    line = DelimitedLine(col("line"), separator)
    parsed = struct(line.starts_with(ID, ID), line.leading_value(2), line.pieces())
    assert values(df, parsed) == [(True, "2", ["1", "2"])]


@pytest.mark.parametrize("separator", ["", " ", ".", "-"])
def test_rejects_separator_that_can_appear_in_numbers(spark, separator):
    with pytest.raises(ValueError, match="cannot separate"):
        DelimitedLine(col("line"), separator)


def test_is_finite_is_false_for_null_nan_and_infinity(table):
    df = table(
        "x double", [(x,) for x in (0.0, -1e308, None, math.nan, math.inf, -math.inf)]
    )
    assert values(df, is_finite("x")) == [True, True, False, False, False, False]


def test_round_half_up_rounds_ties_away_from_zero(table):
    df = table(
        "x double", [(3.5078125,), (-3.5078125,), (0.99999949,), (1 + 2e-16,), (-1e-9,)]
    )
    assert values(df, round_half_up("x")) == [3.507813, -3.507813, 0.999999, 1.0, 0.0]


def test_nested_literal_preserves_precision_and_special_characters(spark):
    numbers = [0.1, 1 / 3, 5e-324, 1e300]
    strings = ['"', "\\", " ", "É", "🎞", "null"]
    assert values(spark.range(1), nested_literal(numbers, "array<double>")) == [numbers]
    assert values(spark.range(1), nested_literal(strings, "array<string>")) == [strings]


def test_utc_date_ignores_session_time_zone(strained):
    timestamps = [
        make_timestamp(microseconds=-1),
        datetime(1969, 12, 31, 1, tzinfo=UTC),
    ]
    df = make_table(
        strained, "moment timestamp", [(timestamp,) for timestamp in timestamps]
    )
    assert values(df, utc_date("moment")) == [date(2024, 12, 31), date(1969, 12, 31)]


def test_genres_are_case_and_whitespace_sensitive(table):
    df = table("genres string", [("b||B| b|b",), ("",), (None,)])
    assert values(df, split_genres("genres")) == [["b", "B", " b", "b"], [], []]
    assert values(df, genre_set("genres")) == [[" b", "B", "b"], [], []]
    assert values(df, multi_hot(split_genres("genres"), ["b", "b "]))[0] == [1, 0]


def test_genre_flags_are_ordered_by_first_appearance(table):
    genres = ["Drama|Comedy", "Sci-Fi|Drama", "Comedy|Comedy", "Docudrama", ""]
    movies = table(
        "movies", [(movie, None, text) for movie, text in enumerate(genres, start=1)]
    )
    vocabulary = build_genre_vocabulary(movies)
    assert vocabulary == ["Drama", "Comedy", "Sci-Fi", "Docudrama"]
    flags = [[1, 1, 0, 0], [1, 0, 1, 0], [0, 1, 0, 0], [0, 0, 0, 1], [0, 0, 0, 0]]
    assert_rows_equal(
        encode_genre_features(movies, vocabulary), list(enumerate(flags, start=1))
    )


def test_encodes_single_genre_vocabulary(table):
    movies = table("movies", [(3, None, "Comedy|Comedy")])
    assert_rows_equal(
        encode_genre_features(movies, build_genre_vocabulary(movies)), [(3, [1.0])]
    )


def test_genre_arrays_and_bitmasks_give_same_cosine(table):
    genres = [str(n) for n in range(MASK_BITS)]
    pairs = [(["0", "63"], ["0"]), (genres, genres[:32]), (["1"], []), (None, ["1"])]
    df = table("x array<string>, y array<string>", pairs)
    bitmask_cosine = mask_cosine(genre_mask("x", genres), genre_mask("y", genres))
    for cosine in (genre_cosine("x", "y"), bitmask_cosine):
        assert values(df, cosine) == pytest.approx([0.5**0.5, 0.5**0.5, 0, 0])


def test_vector_cosine_is_scale_invariant(table):
    vectors = [
        [2.0, 0.0],
        [3.0, 4.0],
        [0.0, 1.0],
        [-1.0, 0.0],
        [3e200, 4e200],
        [3e-200, 4e-200],
    ]
    df = table(
        "x array<double>, y array<double>", [([1.0, 0.0], vector) for vector in vectors]
    )
    assert values(df, vector_cosine("x", "y")) == pytest.approx(
        [1, 0.6, 0, -1, 0.6, 0.6]
    )


def test_invalid_vectors_have_error_status_and_null_cosine(table):
    cases = [
        (None, "missing"),
        ([], "wrong_length"),
        ([1.0], "wrong_length"),
        ([1.0, 1.0, 1.0], "wrong_length"),
        ([1.0, None], "not_finite"),
        ([1.0, math.nan], "not_finite"),
        ([-math.inf, 1.0], "not_finite"),
        ([0.0, -0.0], "zero"),
    ]
    df = table("x array<double>, y array<double>", [([1.0, 0.0], y) for y, _ in cases])
    assert values(df, vector_status("y", 2)) == [status for _, status in cases]
    assert values(df, vector_cosine("x", "y")) == [None] * len(cases)
