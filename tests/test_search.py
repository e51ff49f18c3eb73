"""Tests for vector search against a brute-force reference implementation."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings

from reelkin.plans import shared_sql
from reelkin.plans.vectors import diversified_neighbours
from tests.building import make_table
from tests.comparing import as_tuples, assert_rows_equal, run_sql

pytestmark = pytest.mark.side_by_side


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vector_table(spark, id_column, vectors, vector_column="vector"):
    rows = list(enumerate(np.asarray(vectors).tolist()))
    return make_table(spark, f"{id_column} bigint, {vector_column} array<double>", rows)


def brute_force_top_k(queries, corpus, k, decimals=6, excluded_pairs=()):
    """Return the top k (query, rank, match, score) rows per query, using row indices as IDs."""
    results = []
    for query, scores in enumerate(queries @ corpus.T):
        order = np.argsort(
            -(scores if decimals is None else scores.round(decimals)), kind="stable"
        )
        candidates = (match for match in order if (query, match) not in excluded_pairs)
        ranked_matches = zip(range(1, k + 1), candidates, strict=False)
        results += [
            (query, rank, match, scores[match]) for rank, match in ranked_matches
        ]
    return results


def reference_mmr(vectors, anchors):
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    expected = []
    for anchor in anchors:
        others = [movie for movie in range(len(vectors)) if movie != anchor]
        candidates = sorted(
            sorted(others, key=lambda movie: -cosines[anchor, movie].round(6))[:50]
        )
        selected = []
        while candidates and len(selected) < 10:
            redundancy = (
                cosines[np.ix_(candidates, selected)].max(axis=1) if selected else 0
            )
            mmr_scores = 0.7 * cosines[anchor, candidates] - 0.3 * redundancy
            selected.append(candidates.pop(mmr_scores.round(6).argmax()))
            expected.append(
                (anchor, len(selected), selected[-1], cosines[anchor, selected[-1]])
            )
    return expected


def test_diversified_neighbours_match_reference_mmr(spark, sample_data):
    valid_vectors = run_sql(
        sample_data, f"WITH {shared_sql.VALID_VECTORS_CTE} SELECT * FROM usable"
    )
    ids, vectors = zip(*as_tuples(valid_vectors), strict=True)
    requested_ids = run_sql(sample_data, "SELECT movie_id FROM anchor_requests")[
        "movie_id"
    ]
    mmr_rows = reference_mmr(
        np.array(vectors), np.flatnonzero(np.isin(ids, requested_ids))
    )
    expected = [
        (ids[anchor], rank, ids[movie], cosine)
        for anchor, rank, movie, cosine in mmr_rows
    ]
    assert_rows_equal(diversified_neighbours(spark, sample_data), expected)
