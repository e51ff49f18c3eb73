"""Tests that raking matches the target marginals."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from reelkin.llm import mixing, queries
from tests.building import make_session_with_limits, make_table
from tests.comparing import as_tuples, assert_rows_equal
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_text

side_by_side = pytest.mark.side_by_side

PROFILE_SCHEMA = "doc_order bigint, doc_hash bigint, source string, lang string, topic int, n_tokens int"

TARGETS = {
    "source": {"web": 0.4, "books": 0.4, None: 0.2},
    "lang": {"north": 0.5, "south": 0.5},
    "topic": {"0": 0.25, "1": 0.75},
}


def profiles(spark):
    rng = random.Random(0)
    sources = ["web"] * 6 + ["books"] * 2 + ["code", None]
    languages = ["north"] * 3 + ["south", "east"]
    rows = [
        (
            n,
            n,
            rng.choice(sources),
            rng.choice(languages),
            n % 2,
            rng.randrange(50, 150),
        )
        for n in range(20_000)
    ]
    return make_table(spark, PROFILE_SCHEMA, [*rows, (-1, -1, "web", "north", 0, None)])


def sum_tokens_by(df, column, weight_column):
    totals_df = df.groupBy(column).agg(F.sum(col(weight_column) * col("n_tokens")))
    return dict(as_tuples(totals_df))


def collect_rates(calibration):
    return {row.rate for row in calibration.rates.collect()}


def long_tail_profiles(spark):
    """Build profiles with a hot source, a null source and 300 synthetic ones with up to 100x token skew."""
    sizes = {"hot": 50_000, None: 70} | {
        f"site{n}": 10 * (1 + n % 100) for n in range(300)
    }
    cells = [
        (source, lang, 0, size * (weight + n % 2))
        for n, (source, size) in enumerate(sizes.items())
        for lang, weight in [("north", 20), (None, 10)]
    ]
    return make_table(
        spark, PROFILE_SCHEMA, [(n, n, *cell) for n, cell in enumerate(cells)]
    )


@side_by_side
@pytest.mark.parametrize(("budget", "max_copies"), [(400_000, 1), (3_000_000, 20)])
def test_sample_matches_all_target_marginals(spark, budget, max_copies):
    profiles_df = profiles(spark)
    calibration = mixing.calibrate(profiles_df, TARGETS, budget, max_copies)
    sampled_df = mixing.sample_mixture(profiles_df, calibration)
    assert calibration.gap < 1e-8 and max(collect_rates(calibration)) <= max_copies
    for weight_column, tolerance in [("rate", 1e-6), ("n_copies", 0.03)]:
        for column, shares in TARGETS.items():
            actual = {
                str(k): n / budget
                for k, n in sum_tokens_by(sampled_df, column, weight_column).items()
            }
            explicit_shares = {
                value: actual.pop(value) for value in shares if value is not None
            }
            pooled_shares = explicit_shares | {None: sum(actual.values())}
            assert pooled_shares == pytest.approx({None: 0} | shares, abs=tolerance)
    assert_rows_equal(
        mixing.sample_mixture(profiles_df.repartition(5), calibration),
        as_tuples(sampled_df),
    )


def test_raking_preserves_odds_ratio():
    cells = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
    tokens = np.array([80.0, 10, 30, 20])
    rates, gap = mixing.rake(
        cells, tokens, [np.array([5.0, 5]), np.array([4.0, 6])], 1.0
    )
    assert gap < 1e-7 and rates[0] * rates[3] == pytest.approx(rates[1] * rates[2])


def test_warns_on_infeasible_targets(spark):
    with pytest.warns(UserWarning, match="misses a target"):
        calibration = mixing.calibrate(profiles(spark), TARGETS, 10**7)
    assert calibration.gap > 0.1 and collect_rates(calibration) == {0, 1}


@side_by_side
def test_tempered_shares_cover_every_value_with_tokens(spark):
    sizes = {"a": 100, "b": 9, "c": 4, None: 1, "d": 0}
    profiles_df = make_table(
        spark, PROFILE_SCHEMA, [(0, 0, name, None, 0, n) for name, n in sizes.items()]
    )
    shares = dict(as_tuples(mixing.tempered_shares(profiles_df, "source", 0.5)))
    assert shares == pytest.approx(
        {"a": 10 / 16, "b": 3 / 16, "c": 2 / 16, None: 1 / 16}
    )


@side_by_side
def test_skewed_high_cardinality_columns_match_marginals(spark):
    rng = random.Random(0)
    sources = ["hot"] * 900 + [None] * 9
    sources += [f"site{n}" for n in range(300) for _ in range(3 + n % 9)]
    languages = [None, *(f"lang{n}" for n in range(70) for _ in range(1 + n % 4))]
    rows = [
        (n, generate_text(n, 10), rng.choice(languages), name)
        for n, name in enumerate(sources)
    ]
    corpus_df = make_documents(spark, rows).withColumn(
        "subject", expr("doc_id % 97 % 60")
    )
    result_df = mixing.balanced_mixture(
        corpus_df, token_share=0.1, topic_column="subject"
    )
    for column, exponent in mixing.DEFAULT_EXPONENTS.items():
        raw_counts = sum_tokens_by(result_df.withColumn("all", lit(1)), column, "all")
        scale = (
            sum(raw_counts.values())
            / 10
            / sum(n**exponent for n in raw_counts.values())
        )
        expected = {value: scale * n**exponent for value, n in raw_counts.items()}
        assert sum_tokens_by(result_df, column, "rate") == pytest.approx(
            expected, rel=1e-6
        )


@side_by_side
@pytest.mark.parametrize("budget", [100_000, 3_000_000])
def test_rates_are_unchanged_when_cells_exceed_collect_limit(spark, budget):
    def fit_rates(session):
        profiles_df = long_tail_profiles(session)
        targets = {
            name: mixing.tempered_shares(profiles_df, name, 0.5)
            for name in ("lang", "source")
        }
        calibration = mixing.calibrate(profiles_df, targets, budget)
        rates_df = mixing.sample_mixture(profiles_df, calibration).select(
            "doc_order", "rate"
        )
        return dict(as_tuples(rates_df)) | {"gap": calibration.gap}

    limited_session = make_session_with_limits(
        spark, model_rows=100, broadcast_bytes=1000
    )
    assert fit_rates(limited_session) == pytest.approx(fit_rates(spark), rel=1e-9)


def test_warns_when_small_deviations_accumulate(spark):
    tail_rows = [(n, n, f"site{n}", None, 0, 1) for n in range(2000)]
    profiles_df = make_table(
        spark, PROFILE_SCHEMA, [*tail_rows, (-1, -1, "hot", None, 0, 10**6)]
    )
    with pytest.warns(UserWarning, match="misses a target"):
        targets = {"source": mixing.tempered_shares(profiles_df, "source", 0.5)}
        calibration = mixing.calibrate(profiles_df, targets, 30_000)
    assert calibration.gap == pytest.approx(0.6)
    assert sorted(collect_rates(calibration)) == pytest.approx([0.01, 1])


@side_by_side
def test_assigns_sampling_rates_to_edge_case_rows(spark):
    rows = [
        (n, generate_text(n, 50), "north", "web") for n in range(30)
    ] + make_edge_case_rows()
    actual = mixing.balanced_mixture(
        make_documents(spark, rows), {"source": 1, "topic": 1}
    ).collect()
    assert len(actual) == len(rows) and {row.n_copies for row in actual} == {0, 1}
    assert [row.rate for row in actual if row.n_tokens] == pytest.approx(
        [0.5] * (len(rows) - 2)
    )
    assert mixing.balanced_mixture(make_documents(spark, [])).collect() == []


@side_by_side
def test_supports_custom_topic_column(spark):
    corpus_df = make_documents(
        spark, [(n, generate_text(0, 20), "north", "web") for n in range(40)]
    )
    subject = expr("CASE WHEN doc_id < 25 THEN 'sport' WHEN doc_id < 35 THEN 'law' END")
    labelled_df = corpus_df.withColumn("subject", subject)
    result_df = mixing.balanced_mixture(
        labelled_df, {"topic": 0}, 0.3, topic_column="subject"
    )
    rates = dict(as_tuples(result_df.select("topic", "rate")))
    assert rates == pytest.approx({"sport": 4 / 25, "law": 4 / 10, None: 4 / 5})


@side_by_side
def test_source_mixture_query_matches_tempered_shares(spark, larger_data):
    result_df = queries.source_mixture(spark, larger_data).withColumn("all", lit(1))
    for column, exponent in mixing.DEFAULT_EXPONENTS.items():
        raw_counts = sum_tokens_by(result_df, column, "all")
        scale = (
            sum(raw_counts.values()) / 2 / sum(n**exponent for n in raw_counts.values())
        )
        expected = {value: scale * n**exponent for value, n in raw_counts.items()}
        assert sum_tokens_by(result_df, column, "rate") == pytest.approx(
            expected, rel=1e-4
        )
