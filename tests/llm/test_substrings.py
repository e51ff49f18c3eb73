"""Tests for substring deduplication against a reference that tracks every word window in a set."""

import random
import re

import numpy as np
import pytest

from reelkin.llm import queries, queries_sql, substrings
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_text

pytestmark = pytest.mark.side_by_side


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_substring_dedup(rows, size):
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed = split(row[1]), set()
        for start in range(len(words) - size + 1):
            if (window := tuple(words[start : start + size])) in seen:
                removed.update(range(start, start + size))
            seen.add(window)
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        results[row] = row[0], len(words), len(removed), remaining_words
    return [results[row] for row in rows]


def assert_dedup_matches_reference(spark, rows, size, group_size):
    result_rows = substrings.remove_repeats(
        make_documents(spark, rows), size, group_size
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in result_rows
    ]
    assert sorted(actual, key=str) == sorted(
        reference_substring_dedup(rows, size), key=str
    )
    for row in result_rows:
        assert all(
            a.end < b.start for a, b in zip(row.repeats, row.repeats[1:], strict=False)
        )


def test_keeps_only_first_occurrence_of_each_passage(either_session):
    common = generate_text(0, 55)
    pattern = generate_text(1, 7)
    rows = [
        (n, f"{generate_text(n, n % 30)}\n{common} {generate_text(-n, n % 7)}")
        for n in range(90, 10, -1)
    ]
    rows += [(200, "echo " * 300), (201, f"{pattern} " * 9), (202, common.upper())]
    rows += [(300 + n, " ".join(split(common)[5 : 5 + n])) for n in (19, 20, 21)]
    rows += [
        (400, "same " * 20),
        (401, "again " * 21),
        rows[0],
        (None, common),
        *make_edge_case_rows(),
    ]
    assert_dedup_matches_reference(either_session, rows, size=20, group_size=256)


@pytest.mark.parametrize("size", [1, 5, 11])
def test_matches_reference_with_two_word_vocabulary(spark, size):
    rng = random.Random(size)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(60)]
    assert_dedup_matches_reference(spark, rows, size, group_size=128)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, "  x\ty\n\na b\nc z\n"), (3, None), (4, "a b c")]
    result_df = substrings.remove_repeats(make_documents(spark, rows), min_words=3)
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        [rows[0], (2, "  x\ty\n\nz\n"), rows[2], (4, "")],
    )


def test_deepest_nodes_group_identical_paths():
    paths = np.array(
        [[1, 2, 3], [1, 2, 4], [9, 2, 3], [1, 2, 3], [9, 2, 3], [5, 5, 5]], np.uint32
    )
    leaves, nodes = substrings.find_deepest_nodes(paths)
    assert sorted(sorted(leaves[nodes == node]) for node in set(nodes)) == [
        [0, 3],
        [2, 4],
    ]


def test_query_matches_sql_on_sample_data(spark, sample_data):
    result_df = queries.repeated_passages(spark, sample_data)
    assert_matches_sql(result_df, sample_data, queries_sql.REPEATED_PASSAGES)


def test_empty_input_returns_no_rows(spark):
    assert substrings.remove_repeats(make_documents(spark, [])).collect() == []
