"""Tests for benchmark decontamination, using injected leaks and a brute-force all-pairs baseline."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelkin.functions.arrow import from_matrix
from reelkin.llm import latent, queries
from reelkin.llm.decontamination import (
    BenchmarkIndex,
    Settings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    lcs_length,
)
from reelkin.llm.documents import read_corpus_table
from tests.building import make_table
from tests.comparing import as_tuples, assert_rows_equal
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    generate_words,
)

side_by_side = pytest.mark.side_by_side

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"


def pad_with_random_text(seed, passage):
    return (
        f"{generate_text(seed, seed % 90)} {passage} {generate_text(-seed, seed % 70)}"
    )


def replace_random_words(words, fraction, seed):
    replaced_indices = set(
        random.Random(seed).sample(range(len(words)), int(fraction * len(words)))
    )
    return " ".join(
        f"other{seed}" if i in replaced_indices else word
        for i, word in enumerate(words)
    )


@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 4), max_size=30)
)
def test_bit_parallel_lcs_matches_dynamic_programming(first, second):
    dp = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, j in np.ndindex(len(first), len(second)):
        diagonal = dp[i, j] + (first[i] == second[j])
        dp[i + 1, j + 1] = max(dp[i, j + 1], dp[i + 1, j], diagonal)
    assert lcs_length(first, second) == dp[-1, -1]


@side_by_side
def test_distributed_svd_finds_largest_singular_values(spark):
    rng = np.random.default_rng(0)
    terms = rng.integers(60, size=(9000, 4), dtype=np.int32)
    weights = (0.8**terms).astype(np.float32)
    dense = np.zeros((9000, 60))
    np.add.at(dense, (np.arange(9000)[:, None], terms), weights)
    sparse_rows = pa.table(
        {"terms": from_matrix(terms), "weights": from_matrix(weights)}
    )
    values, vectors = latent.randomised_svd(
        spark.createDataFrame(sparse_rows), 9000, 5, 1, 1
    )
    _, exact_values, exact_vectors = np.linalg.svd(dense, full_matrices=False)
    assert values == pytest.approx(exact_values[:5], rel=1e-3)
    assert np.abs(exact_vectors[:5] @ vectors[:60]) == pytest.approx(
        np.eye(5), abs=0.01
    )


@side_by_side
def test_latent_space_is_fitted_on_every_document_of_large_corpus(spark):
    rare_words = [f"rare{n}" for n in range(12)]
    corpus = make_documents(spark, [*enumerate(["common"] * 20_000 + rare_words)])
    benchmark = make_table(spark, BENCHMARK_SCHEMA, [(1, generate_text(1, 30))])
    space = latent.fit_latent_space(corpus, benchmark, rank=14, seed=1)
    terms = latent.Passages(pa.array(rare_words)).terms().max(axis=1)
    projection_norms = (
        np.linalg.norm(space.term_vectors[terms], axis=1) / space.idf[terms]
    )
    assert projection_norms == pytest.approx(1, abs=0.01)


@side_by_side
def test_passage_gram_product_matches_tf_idf_gram_product(spark):
    texts = make_documents(
        spark, [(n, generate_text(n, 7 * n)) for n in range(40)] + make_edge_case_rows()
    ).select("text")
    idf, _ = latent.compute_idf(texts)
    basis = np.random.default_rng(0).standard_normal((latent.N_TERMS, 3), "f4")
    expected = latent._gram_product(latent._tf_idf_rows(texts, idf), lambda: basis)
    actual = latent._passage_gram_product(texts, idf, lambda: basis)
    assert np.allclose(actual, expected, rtol=1e-3, atol=1e-3)


@side_by_side
def test_detects_copies_and_requires_answer_for_paraphrases(either_session):
    short_item = generate_words(1, 14)
    question = generate_words(2, 30)
    long_item = generate_words(3, 200)
    items = [
        (1, " ".join(short_item)),
        (2, " ".join(question), "forty two"),
        (3, " ".join(long_item)),
    ]
    items += [items[0], (4, None), (5, ""), (6, "one"), (None, generate_text(4, 25))]
    passages = {
        110: "!! ".join(short_item).upper(),
        111: replace_random_words(question, 0.2, 1),
        112: f"{replace_random_words(question, 0.4, 2)} The answer is Forty-two.",
        113: " ".join(long_item[70:130]),
        114: generate_text(4, 25),
        115: " ".join(long_item[33:48]),
        116: f"{'spam ' * 40} {' '.join(short_item)} {'spam ' * 40}",
        120: f"{replace_random_words(question, 0.4, 2)} The answer is seven.",
        121: " ".join(short_item[:6]),
        122: " ".join(reversed(question)),
    }
    rows = [(n, pad_with_random_text(n, passages.get(n, ""))) for n in range(100, 200)]
    rows += [
        rows[10],
        (None, " ".join(short_item)),
        (300, f"{generate_text(5, 30_000)} {items[0][1]}"),
    ]
    benchmark = with_conflicting_columns(
        make_table(either_session, BENCHMARK_SCHEMA, items)
    )
    corpus = make_documents(either_session, rows + make_edge_case_rows())
    actual = find_leaks(corpus, benchmark, Settings(block_bytes=1000)).select(
        "doc_id", "item_id"
    )
    assert_rows_equal(
        actual, [*enumerate([1, 2, 2, 3, None, 3, 1], start=110), (None, 1), (300, 1)]
    )


@side_by_side
@pytest.mark.parametrize(
    "settings", [Settings(), Settings(min_cosine=2)], ids=["usual", "exact"]
)
def test_short_items_require_full_match_and_nearby_answer(spark, settings):
    # The questions and answers are synthetic.
    question = "Who founded the town of Quillmere?"
    items = [
        (n, " ".join(f"q{n}w{i}" for i in range(n)), f"reply{n}") for n in range(1, 8)
    ]
    items += [
        (8, question, "Oda Brandt"),
        (9, question, "Oda"),
        (10, "Zinc or tin?", "tin"),
    ]
    injected_leaks = [(n, offset) for n in range(1, 8) for offset in range(50)]
    rows = [
        (
            100 * n + offset,
            f"{generate_text(offset, offset)} {items[n - 1][1]} reply{n}",
        )
        for n, offset in injected_leaks
    ]
    passages = {
        1: f"{question.upper()} {generate_text(1, 32)} Oda Brandt.",
        2: f"Oda! {question}",
        3: "Zinc or tin? Tin.",
        4: f"{question} Nobody knows.",
        5: f"{question} {generate_text(1, 33)} Oda Brandt.",
        6: "Who founded the old town of Quillmere? Oda Brandt.",
        7: "Zinc or tin?",
    }
    rows += [
        (n, pad_with_random_text(40 + n, passage)) for n, passage in passages.items()
    ]
    benchmark = make_table(spark, BENCHMARK_SCHEMA, items)
    actual = find_leaks(
        make_documents(spark, rows + make_edge_case_rows()), benchmark, settings
    )
    expected = [(100 * n + offset, n) for n, offset in injected_leaks] + [
        (1, 8),
        (1, 9),
        (2, 9),
        (3, 10),
    ]
    assert_rows_equal(actual.select("doc_id", "item_id"), expected)


@side_by_side
def test_latent_search_has_high_recall_against_brute_force(spark):
    items = [(n, generate_text(5000 + n, 14 + n % 45)) for n in range(600)]
    texts = [
        pad_with_random_text(
            n, replace_random_words(items[n][1].split(), n % 4 / 10, n)
        )
        for n in range(200)
    ]
    benchmark = make_table(spark, BENCHMARK_SCHEMA, items)
    settings = Settings()
    space = latent.fit_latent_space(
        make_documents(spark, [*enumerate(texts)]), benchmark, 128, 42
    )
    index = BenchmarkIndex(benchmark.toArrow(), space.idf, space.term_vectors, settings)
    passages = latent.Passages(pa.array(texts))

    def find_contaminated_texts(pairs):
        return {
            passages.owners[a] for a, b, *_ in pairs if index.confirm(passages, a, b)
        }

    candidates = list(index.candidates(passages))
    ground_truth = find_contaminated_texts(
        np.argwhere(passages.owners[:, None] == index.passages.owners)
    )
    assert len(ground_truth) > 190
    assert len(find_contaminated_texts(candidates) & ground_truth) >= 0.97 * len(
        ground_truth
    )
    assert len(candidates) < 0.05 * len(passages.owners) * len(index.passages.owners)


@side_by_side
def test_sample_data_leaks_match_substring_search(spark, larger_data):
    def read_normalised_texts(table_name):
        df = read_corpus_table(spark, larger_data, table_name)
        rows = as_tuples(df.select(df.columns[0], "text"))
        return [(key, re.sub(r"\W+", " ", f" {text.lower()} ")) for key, text in rows]

    items = read_normalised_texts("benchmark")
    leaks = [
        (n, [i for i, item in items if item in text])
        for n, text in read_normalised_texts("documents")
    ]
    actual = queries.contaminated_documents(spark, larger_data)
    expected = [(doc_id, bool(ids), ids) for doc_id, ids in leaks]
    assert_rows_equal(
        actual.select("doc_id", "contaminated", "leaks.item_id"), expected
    )


@side_by_side
def test_handles_empty_corpus_or_benchmark(spark):
    corpus = make_documents(spark, [(1, generate_text(1, 50))])
    empty_benchmark = make_table(spark, BENCHMARK_SCHEMA, [])
    assert drop_contaminated(corpus, empty_benchmark).collect() == corpus.collect()
    benchmark = make_table(spark, BENCHMARK_SCHEMA, [(1, generate_text(1, 50))])
    assert flag_contaminated(make_documents(spark, []), benchmark).collect() == []


def test_warns_with_count_of_short_items_without_answer(spark):
    items = [
        (1, generate_text(1, 7)),
        (2, generate_text(2, 3), "?"),
        (3, generate_text(3, 3), "yes"),
        (4, generate_text(4, 8)),
    ]
    corpus = make_documents(spark, [(1, generate_text(1, 50))])
    benchmark = make_table(spark, BENCHMARK_SCHEMA, items)
    with pytest.warns(UserWarning, match=r"fewer than 8 words and no answer\): 2$"):
        assert find_leaks(corpus, benchmark).collect() == []
