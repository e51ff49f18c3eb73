"""Near-duplicate embedding detection with int8 candidate filtering and float64 verification.

A unit vector u is stored as s*c + r, with int8 codes c, a scale s and a residual r whose norm e is
recorded. By Cauchy-Schwarz, the cosine similarity of two vectors differs from s*s'*dot(c, c') by at
most e + e' + e*e'. Pairs that stay below the threshold even with that margin are pruned. Only the
remaining candidates are shuffled in full precision, with no false negatives or false positives.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelkin.functions.arrow import to_matrix
from reelkin.functions.scalars import is_finite
from reelkin.llm.files import Batches
from reelkin.llm.links import UnionFind, label_components
from reelkin.scaling.sizing import (
    broadcast_if_small,
    collect_scalar,
    get_shuffle_partitions,
    estimate_task_count,
)
from reelkin.sources.scratch import write_scratch_table

_QUANTISED_SCHEMA = (
    "node bigint, family bigint, codes binary, scale double, error double"
)
_TILE_PAIR_COLUMNS = ["family", "low_tile", "high_tile"]
_TILE_PAIRS_PER_TASK = 8
_BLOCK_ROWS = 256

# Sums of this many int8 products stay below 2^24, so single precision computes them exactly.
_MAX_EXACT_TERMS = 2**24 // 127**2

# Covers rounding error in the upper bound itself, which is below 2^-20 per block of terms.
_ROUNDING_MARGIN = 1e-4
_VALUES_PER_BATCH = 2**21


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero, finite rows, scaling by a power of two first to avoid overflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the int8 codes, scale and residual norm of each unit vector."""
    scales = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scales[:, None])
    return (
        codes.astype(np.int8),
        scales,
        np.linalg.norm(vectors - codes * scales[:, None], axis=1),
    )


def cosine_upper_bounds(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return upper bounds on the pairwise cosine similarities of two quantised tiles."""
    (a, scale_a, error_a), (b, scale_b, error_b) = (
        [array.astype(np.float32) for array in tile] for tile in (left, right)
    )
    blocks = (
        slice(start, start + _MAX_EXACT_TERMS)
        for start in range(0, a.shape[1], _MAX_EXACT_TERMS)
    )
    bounds = sum(a[:, block] @ b[:, block].T for block in blocks)
    bounds *= np.outer(scale_a, scale_b)
    bounds += np.outer(1 + error_a, 1 + error_b)
    return bounds - (1 - _ROUNDING_MARGIN)


def _candidate_pairs(
    table: pa.Table, quantised: tuple[np.ndarray, ...], threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs, across two tiles or within one, that may reach the threshold.

    Each batch of pairs comes from one block of the matrix product, sized to fit the CPU cache.
    """
    low = table["low_tile"][0].as_py()
    high = table["high_tile"][0].as_py()
    tiles = table["tile"]
    tile_rows = (np.flatnonzero(tiles.to_numpy() == tile) for tile in (low, high))
    blocks = [
        np.array_split(indices, len(indices) // _BLOCK_ROWS + 1)
        for indices in tile_rows
    ]
    block_pairs = (
        combinations_with_replacement(blocks[0], 2) if low == high else product(*blocks)
    )
    for a, b in block_pairs:
        bounds = cosine_upper_bounds(
            *([array[block] for array in quantised] for block in (a, b))
        )
        left, right = np.unravel_index(
            np.flatnonzero(bounds >= threshold), bounds.shape
        )
        is_unique_pair = (left < right) | (a is not b)
        yield a[left[is_unique_pair]], b[right[is_unique_pair]]


def _exact_cosines(
    normalised: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    n_chunks = len(left) * normalised.shape[1] // _VALUES_PER_BATCH + 1
    chunks = zip(
        np.array_split(left, n_chunks), np.array_split(right, n_chunks), strict=True
    )
    return np.concatenate(
        [np.einsum("ij,ij->i", normalised[a], normalised[b]) for a, b in chunks]
    )


def _encode(batches: Batches) -> Batches:
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for rows in (batch.filter(dims == dim) for dim in np.unique(dims)):
            codes, scales, errors = quantise(unit_vectors(to_matrix(rows["vector"])))
            encoded = {"codes": [*map(bytes, codes)], "scale": scales, "error": errors}
            yield pa.record_batch(
                {"node": rows["node"], "family": rows["family"], **encoded}
            )


def _find_candidates(nodes: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Return the nodes that appear in at least one candidate pair, for each pair of tiles."""
    spark = nodes.sparkSession
    group_sizes = write_scratch_table(nodes.groupBy("family").count())
    # Reduce the tile size so that every task gets a tile pair, but not below one block.
    pairs_per_task = (
        collect_scalar(group_sizes, F.sum(F.pow("count", 2) / 2)) or 0
    ) / get_shuffle_partitions(spark)
    tile_size = min(tile_size, max(_BLOCK_ROWS, math.sqrt(pairs_per_task)))
    n_tiles = ceil(col("count") / tile_size).cast("int")
    tile_counts = group_sizes.select("family", n_tiles.alias("n_tiles"))
    n_pairs = (
        collect_scalar(tile_counts, F.sum(col("n_tiles") / 2 * (col("n_tiles") + 1)))
        or 0
    )
    encoded = write_scratch_table(
        nodes.select("node", "family", "vector").mapInArrow(_encode, _QUANTISED_SCHEMA)
    )
    tiled = (
        encoded.join(broadcast_if_small(tile_counts), "family")
        .withColumn("tile", pmod(F.hash("node"), "n_tiles"))
        .withColumn("other", explode(sequence(lit(0), col("n_tiles") - 1)))
        .withColumn("low_tile", least("tile", "other"))
        .withColumn("high_tile", greatest("tile", "other"))
        .drop("n_tiles", "other")
        .repartition(
            estimate_task_count(spark, n_pairs, _TILE_PAIRS_PER_TASK),
            *_TILE_PAIR_COLUMNS
        )
    )
    output_columns = [*_TILE_PAIR_COLUMNS, "tile", "node"]

    def filter_candidates(table: pa.Table) -> pa.Table:
        codes = np.frombuffer(b"".join(table["codes"].to_numpy()), np.int8).reshape(
            len(table), -1
        )
        quantised = codes, table["scale"].to_numpy(), table["error"].to_numpy()
        is_candidate = np.zeros(len(table), bool)
        for left, right in _candidate_pairs(table, quantised, threshold):
            is_candidate[left] = is_candidate[right] = True
        return table.select(output_columns).filter(is_candidate)

    return tiled.groupBy(*_TILE_PAIR_COLUMNS).applyInArrow(
        filter_candidates, tiled.select(*output_columns).schema
    )


def _verify_candidates(
    candidates: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return each linked ``node`` with its ``n_links`` and union-find ``parent``, per tile pair."""

    def verify_tile_pair(table: pa.Table) -> pa.Table:
        normalised = unit_vectors(to_matrix(table["vector"]))
        counts = table["n_rows"].to_numpy()
        union_find = UnionFind(len(table))
        n_links = np.zeros(len(table), np.int64)
        for left, right in _candidate_pairs(table, quantise(normalised), threshold):
            is_match = _exact_cosines(normalised, left, right) >= threshold
            left, right = left[is_match], right[is_match]
            union_find.link(left, right)
            np.add.at(n_links, left, counts[right])
            np.add.at(n_links, right, counts[left])
        node_ids = table["node"].to_numpy()
        result = pa.table(
            {"node": node_ids, "parent": node_ids[union_find.roots], "n_links": n_links}
        )
        return result.filter(n_links > 0)

    return (
        candidates.join(nodes.select("node", "vector", "n_rows"), "node")
        .groupBy(*_TILE_PAIR_COLUMNS)
        .applyInArrow(verify_tile_pair, "node bigint, parent bigint, n_links bigint")
    )


def embedding_groups(
    embeddings: DataFrame, threshold: float = 0.98, tile_size: int = 8192
) -> DataFrame:
    """Cluster ``vec_id, embedding, label`` rows whose cosine similarity reaches the threshold.

    Rows are compared only if they have the same non-null label and the same dimension. A vector
    that is null, empty or zero, or contains a null or non-finite value, is never linked. Exact
    duplicates, including repeated rows, are linked to each other and compared only once. Each
    label is split into tiles of at most roughly ``tile_size`` vectors; a task holds two at a time.

    Returns:
        One row per input row with its ``vec_id``, its ``n_links`` to other rows, the smallest id
        in its connected component as ``component_id``, and ``kept``, which is true if that id is
        its own. A null id is the ``component_id`` only if the component has no non-null id.
    """
    if threshold > 1:
        raise ValueError("No cosine exceeds 1")
    vector = col("embedding").cast("array<double>")
    is_valid = coalesce(
        col("label").isNotNull()
        & forall(vector, is_finite)
        & exists(vector, lambda value: value != 0),
        lit(False),
    )
    # Identify exact duplicates by a 128-bit hash to avoid shuffling the vector of every input row.
    blocking_key = xxhash64(array_size(vector), "label")
    content_hash = struct(
        xxhash64(blocking_key, vector), xxhash64(vector, blocking_key)
    )
    hashed = embeddings.select(
        col("vec_id").cast("bigint"),
        when(is_valid, content_hash.cast("struct<a: bigint, b: bigint>")).alias(
            "content"
        ),
        blocking_key.alias("family"),
        vector.alias("vector"),
    )
    nodes = write_scratch_table(
        hashed.filter(col("content").isNotNull())
        .groupBy("content", "family")
        .agg(
            first("vector").alias("vector"),
            F.min("vec_id").alias("first_id"),
            count("*").alias("n_rows"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    matches = write_scratch_table(
        _verify_candidates(
            _find_candidates(nodes, threshold, tile_size), nodes, threshold
        )
    )
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = coalesce("n_links", lit(0)) + col("n_rows") - 1
    components = write_scratch_table(
        label_components(nodes, matches.select("node", "parent"))
        .join(nodes, "node")
        .join(degrees, "node", "left")
        .select("content", n_links.alias("n_links"), "component_id")
    )
    component_id = coalesce("component_id", "vec_id")
    return hashed.join(broadcast_if_small(components), "content", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
