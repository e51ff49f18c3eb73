"""Detect near-duplicate documents with SimHash and pivot-based candidate filtering.

By the triangle inequality, if two fingerprints are within Hamming distance k, their distances to
any third fingerprint (a pivot) differ by at most k. Each task computes distances to many pivots,
prunes pairs whose largest difference exceeds k, and checks the exact Hamming distance of the rest.

Fingerprints are partitioned into buckets (cells) of bounded size. Bucketing misses no matches: a
matching pair agrees in at least one of k + 1 bit bands, and equal bands map to the same bucket.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from reelkin.functions.scalars import nested_literal
from reelkin.llm.arrays import expand_ranges, splitmix64, batch_slices
from reelkin.llm.documents import (
    KEY_COLUMNS,
    filter_by_keys,
    build_key_columns,
    keyed_texts,
)
from reelkin.llm.files import Batches
from reelkin.llm.links import EDGES_SCHEMA, UnionFind, label_components
from reelkin.llm.texts import as_bytes, text_chunks, use_small_batches
from reelkin.scaling.sizing import broadcast_if_small, collect_scalar
from reelkin.sources.scratch import write_scratch_table

HASH_SEED = 42

_FINGERPRINT_BITS = 64
_SORTED_PIVOTS = 3
_PAIRS_PER_BATCH = 2**20

# Split a bucket again if it exceeds its target size by this factor.
_BUCKET_OVERFLOW_FACTOR = 4


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(words[i:] for i in range(min(shingle_words, len(words)))), strict=False
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(
        -1, _FINGERPRINT_BITS
    )
    is_set = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(is_set).tobytes(), signed=True)


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, key columns and 64-bit ``fingerprint``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle size forms a single shingle. A null or blank text has fingerprint zero.
    """

    def compute_fingerprints(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            hashes = [
                fingerprint(text, shingle_words) for text in as_bytes(chunk["text"])
            ]
            yield chunk.drop_columns("text").append_column(
                "fingerprint", pa.array(hashes, "int64")
            )

    use_small_batches(documents.sparkSession)
    schema = "doc_id bigint, doc_order bigint, doc_hash bigint, fingerprint bigint"
    return keyed_texts(documents).mapInArrow(compute_fingerprints, schema)


def pivot_distances(hashes: np.ndarray, n_pivots: int) -> np.ndarray:
    """Compute the Hamming distance from each fixed, pseudo-random pivot to each fingerprint."""
    pivots = splitmix64(np.arange(1, n_pivots + 1, dtype=np.uint64))
    return np.bitwise_count(pivots[:, None] ^ hashes).astype(np.int8)


def candidate_pairs(
    table: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of column pairs that differ by at most ``radius`` in every row.

    Sorting by the first three rows turns their filter into range lookups, so pairs that fail it
    are never materialized.
    """
    radix = 2 * _FINGERPRINT_BITS + 1
    keys = radix ** np.arange(_SORTED_PIVOTS)[::-1] @ table[:_SORTED_PIVOTS]
    order = np.argsort(keys)
    keys = keys[order]
    table = table[_SORTED_PIVOTS:, order]
    indices = np.arange(len(order))
    deltas = product(range(radius + 1), range(-radius, radius + 1))
    centers = keys + np.array(
        [[(first * radix + second) * radix] for first, second in deltas]
    )
    starts = np.maximum(np.searchsorted(keys, centers - radius), indices + 1).ravel()
    counts = (np.searchsorted(keys, centers + radius, "right").ravel() - starts).clip(0)
    left_indices = np.tile(indices, len(centers))
    for batch in batch_slices(counts, _PAIRS_PER_BATCH):
        left = np.repeat(left_indices[batch], counts[batch])
        right = expand_ranges(starts[batch], counts[batch])
        for distances in table:
            in_range = np.flatnonzero(
                np.abs(distances[left] - distances[right]) <= radius
            )
            left, right = left[in_range], right[in_range]
        yield order[left], order[right]


def assign_buckets(nodes: DataFrame, max_distance: int, cell_size: int) -> DataFrame:
    """Assign each ``node`` to several buckets (``cell``) so that every matching pair shares one.

    Oversized buckets are split recursively by banding the unused bits. Splitting stops once the
    remaining bits cannot distinguish more than ``cell_size`` fingerprints.
    """
    n_bands, unused_bits = max_distance + 1, [list(range(_FINGERPRINT_BITS))]
    pending = nodes.select("node", lit(0).alias("band"))
    n_pending = nodes.count()
    completed = []
    while True:
        unused_bits = [
            [bit for i, bit in enumerate(bits) if i % n_bands != band]
            for bits, band in product(unused_bits, range(n_bands))
        ]
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in unused_bits], np.uint64
        )
        mask = get(
            nested_literal((~masks).view(np.int64).tolist(), "array<bigint>"),
            col("band"),
        )
        n_buckets = max(1, math.ceil(n_pending / cell_size))
        bucket = pmod(xxhash64(col("node").bitwiseAND(mask)), lit(n_buckets))
        bands = array(*(col("band") * n_bands + band for band in range(n_bands)))
        bucketed = pending.select("node", explode(bands).alias("band")).withColumn(
            "cell", xxhash64(lit(len(completed)), "band", bucket)
        )
        if (
            2 ** max(map(len, unused_bits)) <= cell_size
            or min(map(len, unused_bits)) < n_bands
        ):
            break
        sizes = bucketed.groupBy("cell").count()
        oversized = write_scratch_table(
            sizes.filter(col("count") > _BUCKET_OVERFLOW_FACTOR * cell_size)
        )
        if not (n_pending := collect_scalar(oversized, F.sum("count"))):
            break
        oversized = broadcast_if_small(oversized.select("cell"))
        completed.append(bucketed.join(oversized, "cell", "left_anti"))
        pending = write_scratch_table(bucketed.join(oversized, "cell", "left_semi"))
    return reduce(DataFrame.unionByName, completed, bucketed).select("cell", "node")


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    n_pivots: int = 24,
    cell_size: int = 1024,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Identical fingerprints share a node, so exact duplicates need no comparisons. Null and blank
    texts have fingerprint zero and are matched normally. Every input row, including duplicates,
    produces an output row. A null id is a component's minimum only if all of its ids are null.

    Returns:
        The columns of :func:`fingerprints`, the component's minimum fingerprint as ``root`` and
        its minimum ``doc_id`` as ``component_id``.
    """
    if n_pivots < _SORTED_PIVOTS or not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"Use at least {_SORTED_PIVOTS} pivots and a distance below {_FINGERPRINT_BITS}"
        )

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        node_ids = np.unique(bucket["node"])
        hashes = node_ids.view(np.uint64)
        union_find = UnionFind(len(node_ids))
        for left, right in candidate_pairs(
            pivot_distances(hashes, n_pivots), max_distance
        ):
            is_match = np.bitwise_count(hashes[left] ^ hashes[right]) <= max_distance
            union_find.link(left[is_match], right[is_match])
        return pa.table(union_find.links(node_ids))

    fingerprints_df = write_scratch_table(fingerprints(documents, shingle_words))
    nodes = write_scratch_table(
        fingerprints_df.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
        )
    )
    buckets = assign_buckets(nodes, max_distance, cell_size)
    edges = buckets.groupBy("cell").applyInArrow(find_bucket_edges, EDGES_SCHEMA)
    labels = label_components(nodes, edges).withColumnRenamed("node", "fingerprint")
    return fingerprints_df.join(
        broadcast_if_small(labels), "fingerprint", "left"
    ).select(
        *fingerprints_df.columns,
        coalesce("root", "fingerprint").alias("root"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group, choosing the smallest ``doc_id``."""
    groups = simhash_groups(documents, shingle_words, max_distance)
    canonical = write_scratch_table(
        groups.filter(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("root")
        .agg(
            *(F.min(name).alias(name) for name in KEY_COLUMNS),
            (count("*") > 1).alias("is_tied"),
        )
    )
    unique_df = filter_by_keys(documents, canonical.filter(~col("is_tied")))
    tied_keys = canonical.filter("is_tied")
    if tied_keys.isEmpty():
        return unique_df
    tied_df = filter_by_keys(documents, tied_keys)
    row = struct(tied_df["*"])
    first_row = min_by(row, to_json(row)).alias("row")
    return unique_df.union(
        tied_df.groupBy(*build_key_columns(tied_df)).agg(first_row).select("row.*")
    )
