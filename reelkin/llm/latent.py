"""Latent semantic analysis of passages, using a distributed randomised SVD of their TF-IDF matrix.

The SVD follows Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011, in the
single-pass Nystrom form. Passages are processed within their partitions. Only term-by-rank matrices
are shuffled, and feature hashing fixes the number of terms.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelkin.functions.arrow import from_matrix, to_matrix
from reelkin.llm.arrays import RollingHash, expand_ranges, lengths_to_offsets
from reelkin.llm.files import Batches
from reelkin.llm.texts import TokenizedTexts, text_chunks
from reelkin.scaling.sizing import estimate_task_count
from reelkin.sources.scratch import write_scratch_table

# A passage is two adjacent blocks of words, so consecutive passages overlap by half.
BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS

_TERM_BITS = 14
N_TERMS = 2**_TERM_BITS

_OVERSAMPLING = 8
_ROWS_PER_TASK = 4096
_BLOCKS_PER_TASK = 2**19
_TERMS_PER_CHUNK = 1024
_MATRIX_CHUNKS_SCHEMA = "slab bigint, values array<float>"

# Called inside a task to get a matrix with one row per term.
Basis = Callable[[], np.ndarray]


def term_indices(word_hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to TF-IDF columns. Column 0 is reserved for padding and has zero weight."""
    return np.maximum(word_hashes >> (64 - _TERM_BITS), 1).astype(np.int32)


class Passages:
    """Overlapping windows that cover every word in a batch of texts.

    Attributes:
        blocks: The terms of all texts, one padded block per row. Terms are deduplicated within
            each block, so that a frequently repeated word cannot dominate it.
        counts: The number of words in each text.
        owners: The index of each passage's source text.
        starts: The word offset of each passage within its text.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = TokenizedTexts(texts)
        self._hashes = words.hashes()
        self._offsets = words.offsets
        self.counts = words.counts
        n_blocks = np.maximum(-(-words.counts // BLOCK_WORDS), 2) * (words.counts > 0)
        block_offsets = lengths_to_offsets(n_blocks)[:-1]
        n_passages = np.maximum(n_blocks - 1, 0)
        self.blocks = np.zeros((n_blocks.sum(), BLOCK_WORDS), np.int32)
        word_positions = expand_ranges(block_offsets * BLOCK_WORDS, words.counts)
        self.blocks.reshape(-1)[word_positions] = term_indices(self._hashes)
        self.blocks.sort(axis=1)
        self.blocks[:, 1:] *= self.blocks[:, 1:] != self.blocks[:, :-1]
        self._first_halves = expand_ranges(block_offsets, n_passages)
        self.owners = np.repeat(np.arange(len(texts)), n_passages)
        self.starts = (self._first_halves - block_offsets[self.owners]) * BLOCK_WORDS

    def words_of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self._hashes[self._offsets[text_index] : self._offsets[text_index + 1]]

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each word n-gram and the index of the first passage it starts in."""
        n_ngrams = np.maximum(self.counts - n + 1, 0)
        starts = expand_ranges(self._offsets[:-1], n_ngrams)
        text_indices = np.arange(len(n_ngrams))
        blocks = (starts - np.repeat(self._offsets[:-1], n_ngrams)) // BLOCK_WORDS
        passage_offsets = np.repeat(
            np.searchsorted(self.owners, text_indices), n_ngrams
        )
        return RollingHash(self._hashes)(
            starts, starts + n
        ), passage_offsets + np.maximum(blocks - 1, 0)

    def terms(self) -> np.ndarray:
        """Return the term indices of each passage."""
        return np.hstack(
            [self.blocks[self._first_halves], self.blocks[self._first_halves + 1]]
        )

    def squared_lengths(self, idf: np.ndarray) -> np.ndarray:
        """Return the squared L2 norm of each passage's TF-IDF row."""
        terms = np.sort(self.terms(), axis=1)
        squares = idf[terms] ** 2
        in_both_blocks = terms[:, 1:] == terms[:, :-1]
        return squares.sum(axis=1) + 2 * (squares[:, 1:] * in_both_blocks).sum(axis=1)

    def sums(self, term_vectors: np.ndarray) -> np.ndarray:
        """Sum the term vectors of each passage."""
        block_sums = np.zeros((len(self.blocks), term_vectors.shape[1]), np.float32)
        for terms in self.blocks.T:
            block_sums += term_vectors.take(terms, axis=0)
        return block_sums[self._first_halves] + block_sums[self._first_halves + 1]

    def add_to_terms(self, vectors: np.ndarray, totals: np.ndarray) -> None:
        """Add each passage's vector to the row of each of its terms in ``totals``."""
        block_vectors = np.zeros((len(self.blocks) + 1, vectors.shape[1]), np.float32)
        block_vectors[self._first_halves] = vectors
        block_vectors[self._first_halves + 1] += vectors
        terms = self.blocks.ravel()
        postings = np.argsort(terms.astype(np.uint16), kind="stable") // BLOCK_WORDS
        counts = np.bincount(terms, minlength=N_TERMS)
        starts = lengths_to_offsets(counts)
        observed_terms = np.flatnonzero(counts[1:]) + 1
        # Bucket terms by frequency and sum each bucket at once, padding with the all-zero last row.
        buckets = np.ceil(2 * np.log2(counts[observed_terms]))
        for bucket_terms in (
            observed_terms[buckets == bucket] for bucket in np.unique(buckets)
        ):
            positions = np.arange(counts[bucket_terms].max())[:, None]
            block_indices = postings.take(starts[bucket_terms] + positions, mode="clip")
            block_indices[positions >= counts[bucket_terms]] = -1
            totals[bucket_terms] += block_vectors.take(block_indices, axis=0).sum(
                axis=0
            )

    def project(self, term_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Project passages into the latent space and return their unit vectors and norms."""
        vectors = self.sums(term_vectors)
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        return vectors / np.maximum(norms, 1e-20)[:, None], norms


@dataclass(frozen=True)
class LatentSpace:
    """Per-term ``idf`` weights, and the ``term_vectors`` that are summed to embed a passage."""

    idf: np.ndarray
    term_vectors: np.ndarray


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's smoothed IDF over the blocks of all texts, and the number of blocks."""

    def count_terms(batches: Batches) -> Batches:
        counts, n_blocks = np.zeros(N_TERMS, np.int64), 0
        for chunk in text_chunks(batches):
            blocks = Passages(chunk["text"]).blocks
            counts += np.bincount(blocks.ravel(), minlength=N_TERMS)
            n_blocks += len(blocks)
        counts[0] = n_blocks
        yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        texts.mapInArrow(count_terms, "term bigint, n bigint")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(N_TERMS)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    idf = np.log((counts[0] + 2) / (counts + 1)).astype(np.float32)
    idf[0] = 0
    return idf, int(counts[0])


def _gram_product(rows: DataFrame, basis: Basis) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` for a sparse matrix A with rows of ``terms`` and ``weights``."""

    def multiply(batches: Batches) -> Batches:
        matrix = basis()
        total = np.zeros_like(matrix)
        for batch in batches:
            terms, weights = (
                to_matrix(batch["terms"]).T,
                to_matrix(batch["weights"]).T[..., None],
            )
            projected = sum(
                weight * matrix[term]
                for term, weight in zip(terms, weights, strict=True)
            )
            for term, weight in zip(terms, weights, strict=True):
                flat_indices = term[:, None] * matrix.shape[1] + np.arange(
                    matrix.shape[1]
                )
                np.add.at(
                    total.reshape(-1),
                    flat_indices.ravel(),
                    (weight * projected).ravel(),
                )
        yield _to_matrix_chunks(total)

    return _sum_matrix_chunks(rows.mapInArrow(multiply, _MATRIX_CHUNKS_SCHEMA))


def _passage_gram_product(
    texts: DataFrame, idf: np.ndarray, basis: Basis
) -> np.ndarray:
    """Compute :func:`_gram_product` of the texts' :func:`_tf_idf_rows` without building them."""

    def multiply(batches: Batches) -> Batches:
        matrix = idf[:, None] * basis()
        total = np.zeros_like(matrix)
        for chunk in text_chunks(batches):
            passages = Passages(chunk["text"])
            projected = passages.sums(matrix) / passages.squared_lengths(idf)[:, None]
            passages.add_to_terms(projected, total)
        yield _to_matrix_chunks(idf[:, None] * total)

    return _sum_matrix_chunks(texts.mapInArrow(multiply, _MATRIX_CHUNKS_SCHEMA))


def _to_matrix_chunks(matrix: np.ndarray) -> pa.RecordBatch:
    chunks = matrix.reshape(N_TERMS // _TERMS_PER_CHUNK, -1)
    return pa.record_batch(
        {"slab": np.arange(len(chunks)), "values": from_matrix(chunks)}
    )


def _sum_matrix_chunks(partials: DataFrame) -> np.ndarray:
    """Sum the per-partition matrices, or return a column of zeros if there are none."""

    def sum_chunks(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            to_matrix(batch["values"]).sum(axis=0, keepdims=True) for batch in batches
        )
        yield pa.record_batch({"slab": [key[0].as_py()], "values": from_matrix(total)})

    chunks = (
        partials.groupBy("slab")
        .applyInArrow(sum_chunks, _MATRIX_CHUNKS_SCHEMA)
        .toArrow()
    )
    if not chunks.num_rows:
        return np.zeros((N_TERMS, 1), np.float32)
    return to_matrix(chunks.sort_by("slab")["values"]).reshape(N_TERMS, -1)


def randomised_svd(
    rows: DataFrame,
    n_rows: int,
    rank: int,
    seed: int,
    power_iterations: int = 0,
    further_rows: Callable[[Basis], np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse matrix's largest singular values and its right singular vectors as columns.

    Args:
        rows: At least one row, each with equal-length ``terms`` and float ``weights`` arrays.
        n_rows: The number of rows.
        rank: The number of singular values and vectors to return.
        seed: Seed for the random test matrix, which each task generates locally.
        power_iterations: The number of extra passes over the rows to improve accuracy.
        further_rows: Computes ``B.T @ B @ basis`` for additional rows B appended to the matrix.
    """
    sc = rows.sparkSession.sparkContext
    shape = (N_TERMS, rank + _OVERSAMPLING)
    rows = rows.repartition(math.ceil(n_rows / _ROWS_PER_TASK))

    def apply_gram(basis: Basis) -> np.ndarray:
        return _gram_product(rows, basis) + (further_rows(basis) if further_rows else 0)

    def random_basis() -> np.ndarray:
        return np.random.default_rng(seed).standard_normal(shape, "f4")

    test_matrix = random_basis()
    sketch = apply_gram(random_basis)
    for _ in range(power_iterations):
        test_matrix = np.ascontiguousarray(np.linalg.qr(sketch).Q)
        broadcast = sc.broadcast(test_matrix)
        sketch = apply_gram(lambda broadcast=broadcast: broadcast.value)
        broadcast.destroy()
    q, r = np.linalg.qr(sketch.astype(float))
    core = test_matrix.T.astype(float) @ sketch
    core_pinv = np.linalg.pinv(
        (core + core.T) / 2, np.finfo("f4").resolution, hermitian=True
    )
    eigenvalues, eigenvectors = np.linalg.eigh(r @ core_pinv @ r.T)
    top_k = np.argsort(-eigenvalues)[:rank]
    return np.sqrt(eigenvalues[top_k].clip(0)), (q @ eigenvectors[:, top_k]).astype(
        np.float32
    )


def _tf_idf_rows(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Return one L2-normalised TF-IDF row per passage."""

    def vectorise(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            passages = Passages(chunk["text"])
            terms = passages.terms()
            weights = idf[terms] / np.sqrt(passages.squared_lengths(idf))[:, None]
            yield pa.record_batch(
                {"terms": from_matrix(terms), "weights": from_matrix(weights)}
            )

    return texts.select("text").mapInArrow(
        vectorise, "terms array<int>, weights array<float>"
    )


def fit_latent_space(
    documents: DataFrame, queries: DataFrame, rank: int, seed: int
) -> LatentSpace:
    """Fit a latent space for searching the documents by the ``text`` of the queries.

    Term weights and the SVD use every passage of both tables. Document passages are down-weighted
    so that their total weight does not exceed that of the query passages.
    """
    idf, n_blocks = compute_idf(documents.select("text").union(queries.select("text")))
    query_rows = write_scratch_table(_tf_idf_rows(queries, idf))
    if not (n_query_rows := query_rows.count()):
        return LatentSpace(idf, np.zeros((N_TERMS, rank), np.float32))
    # Each task emits a full term matrix, so coalesce small partitions.
    n_tasks = estimate_task_count(documents.sparkSession, n_blocks, _BLOCKS_PER_TASK)
    texts = documents.select("text").coalesce(n_tasks)
    weight = n_query_rows / n_blocks

    def apply_document_gram(basis: Basis) -> np.ndarray:
        return weight * _passage_gram_product(texts, idf, basis)

    _, vectors = randomised_svd(
        query_rows, n_query_rows, rank, seed, further_rows=apply_document_gram
    )
    return LatentSpace(idf, idf[:, None] * vectors)
