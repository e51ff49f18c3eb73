"""Detection of verbatim and paraphrased benchmark items in a corpus.

Each corpus passage is projected into a latent semantic space and compared with the benchmark
passages by cosine similarity. Candidates are verified in the same task, where the text is already
loaded, using the passages' longest common subsequence (LCS) and a search for the item's answer.

Short items have little effect on a passage's embedding, so they are also found by exact match.
"""

import math
import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from reelkin.llm.documents import KEY_COLUMNS, exclude_by_keys, keyed_texts
from reelkin.llm.files import Batches
from reelkin.llm.latent import (
    BLOCK_WORDS,
    PASSAGE_WORDS,
    Passages,
    fit_latent_space,
    term_indices,
)
from reelkin.llm.texts import TokenizedTexts, text_chunks, use_small_batches
from reelkin.scaling.sizing import broadcast_if_small, collect_scalar
from reelkin.sources.scratch import write_scratch_table

_MATCHES_SCHEMA = (
    "doc_id bigint, doc_order bigint, doc_hash bigint, item_id bigint, "
    "start bigint, cosine double, lcs_share double, has_answer boolean"
)

_TILE_PASSAGES = 1024

# Number of trailing words used as a fallback when an item has no answer.
_CLOSING_WORDS = 3


@dataclass(frozen=True)
class Settings:
    """Settings for candidate generation and leak verification.

    Attributes:
        rank: Number of latent dimensions.
        seed: Random seed for initialising the SVD.
        min_cosine: Minimum cosine similarity of a candidate in the latent space.
        min_reach: Minimum projection of a candidate onto the item passage's vector, as a fraction
            of that vector's norm. Sharing one rare word gives a high cosine but a small projection.
        min_words: Minimum LCS length needed to rule out a chance match.
            Shorter items must appear in full and contiguously, with their explicit answer nearby.
        min_weight: Minimum fraction of the item passage's IDF weight covered by shared words.
        copy_share: Fraction of the item passage's words in the LCS that alone confirms a leak.
        paraphrase_share: LCS fraction that confirms a leak if the item's answer appears nearby.
        quote_words: Length of a shared word n-gram that confirms a partial leak of an item.
        block_bytes: Target size of each benchmark block. One block is broadcast per corpus scan.
    """

    rank: int = 128
    seed: int = 42
    min_cosine: float = 0.3
    min_reach: float = 0.25
    min_words: int = 8
    min_weight: float = 0.4
    copy_share: float = 0.7
    paraphrase_share: float = 0.5
    quote_words: int = 13
    block_bytes: int = 2**22


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the LCS length, using a bit-parallel algorithm that packs a DP row into an integer."""
    position_masks: dict[int, int] = {}
    for index, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << index
    row = full_mask = (1 << len(first)) - 1
    for match_mask in filter(None, map(position_masks.get, second)):
        row = (row + (row & match_mask) | row & ~match_mask) & full_mask
    return len(first) - row.bit_count()


def _has_common_ngram(first: np.ndarray, second: np.ndarray, n: int) -> bool:
    """Check whether two sequences of word hashes share an n-gram of length ``n``."""
    ngrams = (first[start : start + n].tobytes() for start in range(len(first) - n + 1))
    return any(map(second.tobytes().__contains__, ngrams))


def _contains_item_with_answer(
    words: np.ndarray, start: int, item: np.ndarray, answer: np.ndarray
) -> bool:
    """Check for an exact item match starting in the passage at ``start`` with its answer nearby."""
    span = words[start : start + PASSAGE_WORDS + len(item) - 1]
    if not len(answer) or len(span) < len(item):
        return False
    offsets = start + np.flatnonzero(
        (sliding_window_view(span, len(item)) == item).all(axis=1)
    )
    margin = PASSAGE_WORDS + len(answer)
    return any(
        _has_common_ngram(answer, context, len(answer))
        for offset in offsets
        for context in (words[:offset][-margin:], words[offset + len(item) :][:margin])
    )


class BenchmarkIndex:
    """Task-local index of one block of benchmark items in the latent space."""

    def __init__(
        self,
        items: pa.Table,
        idf: np.ndarray,
        term_vectors: np.ndarray,
        settings: Settings,
    ) -> None:
        self._idf = idf
        self._term_vectors = term_vectors
        self._settings = settings
        self._item_ids = items["item_id"].combine_chunks()
        self._answers = Passages(items["answer"].combine_chunks())
        self.passages = Passages(items["text"].combine_chunks())
        self._directions, self._lengths = self.passages.project(term_vectors)
        counts = self.passages.counts
        is_short = (
            (counts > 0) & (counts < settings.min_words) & (self._answers.counts > 0)
        )
        self._short_items = {}
        for n in np.unique(counts[is_short]).tolist():
            hashes, bench_idx = self.passages.runs(n)
            item_ngrams = np.flatnonzero(
                (is_short & (counts == n))[self.passages.owners[bench_idx]]
            )
            sorted_idx = item_ngrams[np.argsort(hashes[item_ngrams])]
            self._short_items[n] = hashes[sorted_idx], bench_idx[sorted_idx]

    def _short_candidates(self, passages: Passages) -> Iterator[tuple[int, int]]:
        """Yield (corpus, benchmark) passage indices where an exact match of a short item starts."""
        for n, (item_hashes, bench_idx) in self._short_items.items():
            hashes, corpus_idx = passages.runs(n)
            starts = np.searchsorted(item_hashes, hashes)
            for ngram_idx in np.flatnonzero(
                item_hashes.take(starts, mode="clip") == hashes
            ):
                stop = np.searchsorted(item_hashes, hashes[ngram_idx], "right")
                yield from product(
                    [corpus_idx[ngram_idx]], bench_idx[starts[ngram_idx] : stop]
                )

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield candidates as (corpus passage index, benchmark passage index, cosine)."""
        unit_vectors, norms = passages.project(self._term_vectors)
        tile_offsets = (
            range(0, len(side), _TILE_PASSAGES) for side in (norms, self._lengths)
        )
        for row, col in product(*tile_offsets):
            tile = (
                unit_vectors[row:][:_TILE_PASSAGES]
                @ self._directions[col:][:_TILE_PASSAGES].T
            )
            similar_idx = np.flatnonzero(tile >= self._settings.min_cosine)
            cosines = tile.take(similar_idx)
            corpus_idx, bench_idx = np.add(
                np.divmod(similar_idx, tile.shape[1]), [[row], [col]]
            )
            mask = (
                cosines * norms[corpus_idx]
                >= self._settings.min_reach * self._lengths[bench_idx]
            )
            yield from zip(
                corpus_idx[mask], bench_idx[mask], cosines[mask].tolist(), strict=True
            )
        for corpus_idx, bench_idx in self._short_candidates(passages):
            yield corpus_idx, bench_idx, float(
                unit_vectors[corpus_idx] @ self._directions[bench_idx]
            )

    def confirm(
        self, passages: Passages, corpus_idx: int, bench_idx: int
    ) -> tuple[float, bool] | None:
        """Return ``(lcs_share, has_answer)`` if the candidate pair is a leak, otherwise None."""
        settings = self._settings
        item = self.passages.owners[bench_idx]
        start = passages.starts[corpus_idx]
        item_words = self.passages.words_of(item)
        words = passages.words_of(passages.owners[corpus_idx])
        answer = self._answers.words_of(item)
        if len(item_words) < settings.min_words:
            return (
                (1.0, True)
                if _contains_item_with_answer(words, start, item_words, answer)
                else None
            )

        def get_context(margin: int) -> np.ndarray:
            return words[max(0, start - margin) : start + PASSAGE_WORDS + margin]

        target = item_words[self.passages.starts[bench_idx] :][:PASSAGE_WORDS]
        context = get_context(BLOCK_WORDS)
        length = lcs_length(target.tolist(), context.tolist())
        if length < settings.min_words:
            return None
        share = length / len(target)
        weights = self._idf[term_indices(target)]
        meets_min_weight = (
            weights[np.isin(target, context)].sum()
            >= settings.min_weight * weights.sum()
        )
        answer = answer if len(answer) else item_words[-_CLOSING_WORDS:]
        has_answer = _has_common_ngram(
            answer, get_context(2 * len(item_words) + len(answer)), len(answer)
        )
        min_share = settings.paraphrase_share if has_answer else settings.copy_share
        is_leak = (
            meets_min_weight
            and share >= min_share
            or _has_common_ngram(target, context, settings.quote_words)
        )
        return (share, has_answer) if is_leak else None

    def matches(self, chunk: pa.RecordBatch) -> Batches:
        """Yield the confirmed passage matches for a chunk of documents."""
        passages = Passages(chunk["text"])
        confirmed = [
            (corpus_idx, bench_idx, cosine, *result)
            for corpus_idx, bench_idx, cosine in self.candidates(passages)
            if (result := self.confirm(passages, corpus_idx, bench_idx))
        ]
        if confirmed:
            corpus_idx, bench_idx, *metrics = map(
                np.array, zip(*confirmed, strict=True)
            )
            keys = {
                name: chunk[name].take(passages.owners[corpus_idx])
                for name in ["doc_id", *KEY_COLUMNS]
            }
            item_ids = self._item_ids.take(self.passages.owners[bench_idx])
            starts = passages.starts[corpus_idx]
            metric_columns = dict(
                zip(["cosine", "lcs_share", "has_answer"], metrics, strict=True)
            )
            yield pa.record_batch(
                {**keys, "item_id": item_ids, "start": starts, **metric_columns}
            )


def _search_benchmark_block(
    texts: DataFrame, items: pa.Table, model_bc: Broadcast, settings: Settings
) -> DataFrame:
    """Scan all documents against one benchmark block and return the materialised matches."""
    block_bc = texts.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Batches) -> Batches:
        index = BenchmarkIndex(block_bc.value, settings=settings, **model_bc.value)
        for chunk in text_chunks(batches):
            yield from index.matches(chunk)

    matches = write_scratch_table(texts.mapInArrow(search_partition, _MATCHES_SCHEMA))
    block_bc.destroy()
    return matches


def _count_too_short(items: pa.Table, min_words: int) -> int:
    """Count non-empty items that have no answer and are too short to rule out chance matches."""
    total = 0
    for chunk in text_chunks(items.to_batches()):
        counts = TokenizedTexts(chunk["text"]).counts
        has_answer = TokenizedTexts(chunk["answer"]).counts > 0
        total += np.count_nonzero((counts > 0) & (counts < min_words) & ~has_answer)
    return total


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: Settings | None = None
) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains a passage of the item.

    The benchmark has ``item_id``, ``text`` and optionally ``answer``. Case and punctuation are
    ignored. Null and empty texts never match. An item shorter than ``min_words`` matches only if
    it appears in full within one passage length of its answer. Short items without an answer are
    indistinguishable from chance matches, so they are skipped and counted in a warning. Duplicate
    rows in either input produce a single pair, and items sharing an id are treated as one item.

    Returns:
        A materialised table with ``doc_id``, the document key, ``item_id``, the leak's approximate
        word offset (``start``), the maximum ``cosine`` and ``lcs_share``, and ``has_answer``.
    """
    use_small_batches(documents.sparkSession)
    settings = settings or Settings()
    texts = keyed_texts(documents)
    answer = F.col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        F.col("text").cast("string"),
        answer.cast("string").alias("answer"),
    ).distinct()
    model = fit_latent_space(texts, items, settings.rank, settings.seed)
    model_bc = documents.sparkSession.sparkContext.broadcast(vars(model))
    n_bytes = (
        collect_scalar(items, F.sum(octet_length(concat_ws(" ", *items.columns)))) or 1
    )
    n_blocks = math.ceil(n_bytes / settings.block_bytes)
    block_id = pmod(xxhash64(*items.columns), lit(n_blocks))
    blocks = (items.filter(block_id == i).toArrow() for i in range(n_blocks))
    block_matches, n_too_short = [], 0
    for block in blocks:
        block_matches.append(_search_benchmark_block(texts, block, model_bc, settings))
        n_too_short += _count_too_short(block, settings.min_words)
    model_bc.destroy()
    if n_too_short:
        reason = f"fewer than {settings.min_words} words and no answer"
        warnings.warn(
            f"Benchmark items not searched for ({reason}): {n_too_short}", stacklevel=2
        )
    matches = reduce(DataFrame.union, block_matches)
    max_metrics = [
        F.max(name).alias(name) for name in ("cosine", "lcs_share", "has_answer")
    ]
    pairs = matches.groupBy("doc_id", *KEY_COLUMNS, "item_id")
    return write_scratch_table(pairs.agg(F.min("start").alias("start"), *max_metrics))


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: Settings | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its ``leaks`` sorted by item."""
    leak = struct("item_id", "start", "lcs_share", "has_answer")
    leaks = find_leaks(documents, benchmark, settings).groupBy(*KEY_COLUMNS)
    leaks_by_doc = write_scratch_table(
        leaks.agg(sort_array(collect_list(leak)).alias("leaks"))
    )
    joined = keyed_texts(documents).join(
        broadcast_if_small(leaks_by_doc), KEY_COLUMNS, "left"
    )
    return joined.select(
        "doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: Settings | None = None
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the other rows unchanged."""
    return exclude_by_keys(documents, find_leaks(documents, benchmark, settings))
