"""Tests for SimHash and embedding near-duplicate groups against brute-force pairwise comparison."""

import math
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from reelkin.llm import embeddings, queries, queries_sql, simhash
from reelkin.llm.documents import read_corpus_table
from reelkin.llm.links import EDGES_SCHEMA, connected_components
from tests.building import make_table
from tests.comparing import as_tuples, assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    label_connected_components,
    with_conflicting_columns,
    generate_words,
)

side_by_side = pytest.mark.side_by_side

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    ids = [doc_id for doc_id, _ in rows]
    return [*zip(ids, fingerprints, get_component_min_ids(ids, edges), strict=True)]


def get_component_min_ids(ids, edges):
    labels = label_connected_components(len(ids), edges)
    members = {}
    for label, node_id in zip(labels, ids, strict=True):
        members.setdefault(label, []).extend([] if node_id is None else [node_id])
    return [min(members[label], default=None) for label in labels]


def make_near_duplicate_chain(n):
    """Yield documents that each differ from the previous one by a word, so edges form long chains."""
    words = generate_words(0, 900)
    for step in range(n):
        words[step * 7] = f"edit{step}"
        yield n - step, " ".join(words)


def make_clustered_fingerprints(n):
    bit_flips = np.uint64(1) << np.random.default_rng(1).integers(
        64, size=(3, n), dtype=np.uint64
    )
    return np.unique(
        np.bitwise_xor.reduce(bit_flips) ^ np.uint64(0xF00D_FACE_1234_5678)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    return set(zip(*np.nonzero(np.triu(distances <= max_distance, 1)), strict=True))


@pytest.mark.parametrize("reach", [0, 2, 3])
def test_pivot_filter_prunes_exactly_the_pairs_exceeding_distance_bound(reach):
    fingerprints = make_clustered_fingerprints(500)
    distances = simhash.pivot_distances(fingerprints, 24)
    batches = simhash.candidate_pairs(distances, reach)
    candidates = [
        tuple(sorted(pair)) for batch in batches for pair in zip(*batch, strict=True)
    ]
    lower_bounds = np.abs(distances[:, :, None] - distances[:, None, :]).max(axis=0)
    assert sorted(candidates) == [
        *zip(*np.nonzero(np.triu(lower_bounds <= reach, 1)), strict=True)
    ]
    assert find_pairs_within_distance(fingerprints, reach) <= set(candidates)


@side_by_side
def test_dense_cluster_splits_into_small_buckets_without_losing_edges(spark):
    fingerprints = make_clustered_fingerprints(700)
    nodes_df = spark.createDataFrame(pa.table({"node": fingerprints.view(np.int64)}))
    assignments = simhash.assign_buckets(
        nodes_df, max_distance=2, cell_size=32
    ).toArrow()
    buckets = (
        assignments.group_by("cell")
        .aggregate([("node", "list")])["node_list"]
        .to_pylist()
    )
    assert max(map(len, buckets)) <= 4 * 32
    index = {node: i for i, node in enumerate(fingerprints.view(np.int64).tolist())}
    candidates = {
        pair
        for bucket in buckets
        for pair in combinations(sorted(map(index.get, bucket)), 2)
    }
    assert find_pairs_within_distance(fingerprints, 2) <= candidates


@side_by_side
def test_simhash_groups_are_transitive(either_session):
    rows = [*make_near_duplicate_chain(100), *make_edge_case_rows(), (500, "two words")]
    actual = simhash.simhash_groups(make_documents(either_session, rows), cell_size=16)
    actual = as_tuples(actual.select("doc_id", "fingerprint", "component_id"))
    unsigned = [
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ]
    assert sorted(unsigned, key=str) == sorted(
        reference_duplicate_groups(rows), key=str
    )


@side_by_side
def test_document_query_matches_brute_force(spark, sample_data):
    rows = as_tuples(read_corpus_table(spark, sample_data).select("doc_id", "text"))
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in reference_duplicate_groups(rows)
    ]
    assert_rows_equal(queries.near_duplicate_documents(spark, sample_data), expected)


@side_by_side
def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (1, a, "x"),
        (1, a, "y"),
        (2, a.upper()),
        (None, a),
        (2, b),
        (None, c),
        (None, c),
    ]
    docs_df = make_documents(spark, [*rows, (5, None), (4, ""), (9, d)])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, a), (2, b), (None, c), (4, ""), (9, d)],
    )


@side_by_side
def test_connected_components_label_chain_and_star_by_min_node(either_session):
    chain = np.random.default_rng(0).permutation(300).tolist()
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2000, n) for n in range(1000, 1500)),
    ]
    result_df = connected_components(make_table(either_session, EDGES_SCHEMA, edges))
    star = [*range(1000, 1500), 2000]
    assert_rows_equal(result_df, [(n, 0) for n in chain] + [(n, 1000) for n in star])


@pytest.mark.parametrize("width", [1, 3, 64, 3000])
def test_cosine_similarity_never_exceeds_quantised_upper_bound(width):
    rng = np.random.default_rng(width)
    vectors = rng.standard_cauchy((200, width)) * 10.0 ** rng.integers(
        -290, 290, (200, 1)
    )
    normalised = embeddings.unit_vectors(
        np.vstack([vectors, np.ones(width), -np.ones(width)])
    )
    upper_bounds = embeddings.cosine_upper_bounds(
        embeddings.quantise(normalised), embeddings.quantise(normalised)
    )
    assert (upper_bounds >= normalised @ normalised.T).all()
    assert np.median(upper_bounds - normalised @ normalised.T) < 0.004 * math.sqrt(
        width
    )


def make_clustered_vectors():
    """Build clusters with cosine similarities near the threshold, plus duplicate and invalid vectors."""
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(6, 24))
    vectors = centroids[rng.integers(6, size=240)] + rng.normal(0, 0.17, (240, 24))
    rows = [(500 - n, vector.tolist(), n % 2) for n, vector in enumerate(vectors)]
    first = rows[0][1]
    edge_cases = [
        None,
        [],
        [0.0] * 24,
        [None, *first[1:]],
        [math.nan] * 24,
        [math.inf] * 24,
        first[:5],
    ]
    rows += [
        (600 + n, vector, 0)
        for n, vector in enumerate([*edge_cases, *edge_cases, first, first])
    ]
    return [
        *rows,
        (700, first, None),
        (701, first, None),
        (702, [9 * x for x in first], 0),
    ]


def reference_embedding_groups(rows):
    def normalise(vector):
        values = np.array(vector or [0], float)
        return (
            values / np.linalg.norm(values)
            if np.isfinite(values).all() and values.any()
            else []
        )

    normalised = [
        normalise(vector) if label is not None else [] for _, vector, label in rows
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if rows[a][2] == rows[b][2] and len(normalised[a]) == len(normalised[b])
        if np.dot(normalised[a], normalised[b]) >= 0.98
    ]
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows))
    grouped = zip(ids, degrees, get_component_min_ids(ids, edges), strict=True)
    return [
        (vec_id, degree, group, vec_id == group) for vec_id, degree, group in grouped
    ]


@side_by_side
def test_embedding_groups_match_brute_force(either_session):
    rows = make_clustered_vectors()
    rows += [rows[3], (None, rows[4][1], 0), (None, None, 0), (500, [1.0, 2.0], 1)]
    vectors_df = with_conflicting_columns(
        make_table(either_session, EMBEDDING_SCHEMA, rows)
    )
    assert_rows_equal(
        embeddings.embedding_groups(vectors_df, tile_size=30),
        reference_embedding_groups(rows),
    )


@side_by_side
def test_embedding_query_matches_sql(spark, tmp_path):
    vectors_df = make_table(spark, EMBEDDING_SCHEMA, make_clustered_vectors())
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = queries.near_duplicate_embeddings(spark, str(tmp_path))
    assert_matches_sql(result_df, str(tmp_path), queries_sql.NEAR_DUPLICATE_EMBEDDINGS)


@side_by_side
def test_empty_input_returns_no_groups(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).collect() == []
    assert (
        embeddings.embedding_groups(make_table(spark, EMBEDDING_SCHEMA, [])).collect()
        == []
    )
