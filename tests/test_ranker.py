"""Tests for the learned neighbour ranking model."""

from itertools import groupby

import pytest

from reelkin.models.ranker import FEATURE_COLUMNS, NeighbourRanker, build_pair_labels
from reelkin.plans import neighbours
from reelkin.sources.runs import read_report
from tests.building import make_timestamp
from tests.comparing import assert_rows_equal

pytestmark = pytest.mark.side_by_side

EXAMPLE_SCHEMA = ", ".join(
    f"{name} double" for name in (*FEATURE_COLUMNS, "label", "weight")
)


def test_labels_pair_prior_likes_with_non_deleted_first_ratings(table):
    ratings = table("ratings", [(1, 50, 5.0), (1, 60, 2.0), (2, 50, 1.0)])
    events = [
        (1, 1, 10, 4.5, False, make_timestamp(days=1)),
        (2, 1, 70, 1.0, False, make_timestamp(days=1)),
        (3, 1, 60, 5.0, False, make_timestamp(days=1)),
        (4, 1, 80, 5.0, False, make_timestamp(days=1)),
        (5, 1, 80, None, True, make_timestamp(days=2)),
        (6, 2, 10, 5.0, False, make_timestamp(days=1)),
    ]
    labels = build_pair_labels(ratings, table("rating_events", events + events[:1]))
    assert_rows_equal(labels.drop("is_test"), [(10, 50, 1.0, 1), (50, 70, 0.0, 1)])


def test_ranker_assigns_weight_to_predictive_feature(table):
    feature_values = (0.0, 0.5, 1.0)
    rows = [
        (
            cosine,
            vector_cos,
            0.0,
            1.0,
            label,
            1 + 20 * (vector_cos if label else 1 - vector_cos),
        )
        for cosine in feature_values
        for vector_cos in feature_values
        for label in (0, 1)
    ]
    ranker = NeighbourRanker.fit(table(EXAMPLE_SCHEMA, rows))
    assert ranker.weights["vector_cosine"] > 3
    assert ranker.weights["cosine"] == pytest.approx(0, abs=1e-3)


def test_roc_auc_uses_sample_weights_and_counts_ties_as_half(table):
    rows = [
        (0.9, 0.1, 0.5, 0, 1, 2),
        (0.5, 0.5, 0.5, 0, 1, 1),
        (0.5, 0.9, 0.5, 0, 0, 1),
    ]
    aucs = NeighbourRanker({"cosine": 1.0}, 0.0).areas_under_curve(
        table(EXAMPLE_SCHEMA, rows)
    )
    expected = {
        "score": 2.5 / 3,
        "cosine": 2.5 / 3,
        "vector_cosine": 0,
        "genre_cosine": 0.5,
    }
    assert aucs == pytest.approx(expected)


def test_ranker_predicts_likes_of_held_out_users(spark, larger_data, tmp_path):
    actual = neighbours.learned_neighbour_ranking(spark, larger_data, str(tmp_path))
    ranked_rows = sorted(actual.collect())
    aucs = read_report(spark, str(tmp_path))["test_auc"]
    assert aucs["score"] > 0.55
    assert aucs["score"] >= max(aucs.values()) - 0.01
    for _, rows in groupby(ranked_rows, key=lambda row: row.movie_id):
        ranks, scores = zip(
            *((row.place, round(row.score, 6)) for row in rows), strict=True
        )
        assert ranks == tuple(range(1, 11))[: len(ranks)]
        assert list(scores) == sorted(scores, reverse=True)
