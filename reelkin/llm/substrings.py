"""Deduplicate substrings using a suffix tree partitioned by prefix.

The tree is built over words and truncated at the minimum repeat length. A node at that depth with
multiple leaves is a repeated passage, and every leaf except the earliest is a duplicate.
Overlapping duplicates are merged into maximal repeats. There are four steps:

1. Prune unique suffixes before shuffling any words. Most suffixes become unique at a shallow depth.
   Identical passages share a minimizer, so a passage with a unique minimizer cannot repeat.
2. Extend frequent prefixes word by word until the suffixes of each prefix fit in one task's
   memory (Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction", 2011).
3. Partition the suffixes into groups by prefix and build each group's subtrees top-down.
4. Map the duplicate leaves of the deepest nodes back to their documents as word spans.

Edge labels store one byte of each word's hash. Collisions there can only delay a branch, since
every path ends in a 64-bit hash of the whole passage.
"""

import math
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    transform,
)

from reelkin.functions.arrow import to_lists
from reelkin.llm.arrays import (
    RollingHash,
    expand_ranges,
    lengths_to_offsets,
    run_starts,
    splitmix64,
    batch_slices,
)
from reelkin.llm.documents import KEY_COLUMNS, keyed_texts
from reelkin.llm.files import Batches
from reelkin.llm.findings import join_findings
from reelkin.llm.texts import as_bytes, text_chunks
from reelkin.scaling.limits import Limits
from reelkin.scaling.sizing import (
    semi_join,
    collect_scalar,
    get_shuffle_partitions,
    estimate_task_count,
)
from reelkin.sources.scratch import write_scratch_table, temporary_table

_SPANS_SCHEMA = "doc_order bigint, doc_hash bigint, start int, end int"
_PASSAGES_SCHEMA = "doc_order bigint, doc_hash bigint, start int, words array<bigint>"
_PACKED_RECORDS_SCHEMA = "group int, suffixes binary, spans binary"
_REPEATS_TYPE = "array<struct<start: int, end: int>>"

_POSITION_FIELDS = [("doc_order", "<i8"), ("doc_hash", "<i8"), ("start", "<i4")]
_SPAN_DTYPE = np.dtype([*_POSITION_FIELDS, ("end", "<i4")])

_MINIMIZER_WORDS = 8

# Extend a prefix if its suffixes would fill more than 1 / _PREFIXES_PER_GROUP of a group.
_PREFIXES_PER_GROUP = 16

# Prefix counts are sampled. This is the expected sample count at the frequency threshold.
_SAMPLES_AT_LIMIT = 32


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)


def _records_to_columns(records: np.ndarray) -> dict[str, np.ndarray]:
    return {name: np.ascontiguousarray(records[name]) for name in records.dtype.names}


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted array."""
    starts, ends = col("starts"), col("ends")

    def has_gap(end: Column, start: Column) -> Column:
        return coalesce(end < start, lit(True))

    merged_starts = F.filter(starts, lambda start, i: has_gap(get(ends, i - 1), start))
    merged_ends = F.filter(ends, lambda end, i: has_gap(end, get(starts, i + 1)))
    return (
        spans.groupBy(*KEY_COLUMNS)
        .agg(collect_set(shiftleft(col("start").cast("bigint"), 32) + col("end")))
        .toDF(*KEY_COLUMNS, "packed")
        .select(
            *KEY_COLUMNS,
            sort_array(transform("packed", lambda n: shiftright(n, 32))).alias(
                "starts"
            ),
            sort_array(transform("packed", lambda n: n % 2**32)).alias("ends"),
        )
        .select(
            *KEY_COLUMNS,
            arrays_zip(merged_starts, merged_ends).cast(_REPEATS_TYPE).alias("spans"),
        )
    )


def _minimizers(chunk: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Return one row per run of suffixes whose first ``depth`` words share a minimizer."""
    texts = [text.split() for text in as_bytes(chunk["text"])]
    word_hashes = _word_hashes(list(chain(*texts)))
    counts = np.array([*map(len, texts)])
    ngram_size = min(_MINIMIZER_WORDS, depth)
    n_suffixes = np.maximum(counts - depth + 1, 0)
    positions = np.arange(max(0, len(word_hashes) - ngram_size + 1))
    minima = ngrams = RollingHash(word_hashes)(positions, positions + ngram_size)
    window_size = 1
    while step := min(window_size, depth - ngram_size + 1 - window_size):
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    doc_indices = np.repeat(np.arange(len(texts)), n_suffixes)
    offsets = lengths_to_offsets(counts)
    suffixes = expand_ranges(offsets[:-1], n_suffixes)
    minimizers = minima[suffixes]
    run_offsets = np.flatnonzero(
        run_starts(doc_indices, minimizers)
        | (ngrams[suffixes + depth - ngram_size] == minimizers)
    )
    starts = (suffixes[run_offsets] - offsets[doc_indices[run_offsets]]).astype(
        np.int32
    )
    ends = starts + np.diff(run_offsets, append=len(suffixes)).astype(np.int32)
    keys = {name: chunk[name].take(doc_indices[run_offsets]) for name in KEY_COLUMNS}
    hashes = minimizers[run_offsets].view(np.int64)
    return pa.record_batch({**keys, "start": starts, "end": ends, "hash": hashes})


def _candidate_passages(texts: DataFrame, depth: int) -> DataFrame:
    """Return the passages, as word hashes, that contain all potentially repeated suffixes."""

    def compute_minimizers(batches: Batches) -> Batches:
        return (_minimizers(chunk, depth) for chunk in text_chunks(batches))

    def extract_passages(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            spans, doc_indices = (
                chunk["spans"].flatten(),
                chunk["spans"].value_parent_indices(),
            )
            words = [text.split() for text in as_bytes(chunk["text"])]
            passages = [
                words[doc_index][span["start"] : span["end"] + depth - 1]
                for doc_index, span in zip(
                    doc_indices.to_pylist(), spans.to_pylist(), strict=True
                )
            ]
            hashes = to_lists(
                _word_hashes([*chain(*passages)]).view("i8"), [*map(len, passages)]
            )
            keys = {name: chunk[name].take(doc_indices) for name in KEY_COLUMNS}
            yield pa.record_batch(
                {**keys, "start": spans.field("start"), "words": hashes}
            )

    minimizers = texts.mapInArrow(compute_minimizers, f"{_SPANS_SCHEMA}, hash bigint")
    with temporary_table(texts.sparkSession, minimizers) as runs:
        duplicate_hashes = (
            runs.groupBy("hash").count().filter(col("count") > 1).select("hash")
        )
        candidates = write_scratch_table(
            _merge_spans(semi_join(runs, duplicate_hashes))
        )
    return write_scratch_table(
        join_findings(texts, candidates, KEY_COLUMNS, "inner").mapInArrow(
            extract_passages, _PASSAGES_SCHEMA
        )
    )


def _suffix_dtype(depth: int) -> np.dtype:
    """Return a suffix's dtype: position and path (four words per element, then the passage hash)."""
    return np.dtype([*_POSITION_FIELDS, ("path", "<u4", (math.ceil(depth / 4) + 2,))])


def _pack(records: np.ndarray) -> bytes:
    """Serialize records as byte planes so their position fields compress well in the shuffle."""
    return records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes()


def _unpack(payloads: pa.Array, dtype: np.dtype) -> np.ndarray:
    planes = [
        np.frombuffer(raw, np.uint8).reshape(dtype.itemsize, -1)
        for raw in as_bytes(payloads)
    ]
    return np.frombuffer(np.hstack(planes).T.tobytes(), dtype)


class _Suffixes:
    """All suffixes of at least ``depth`` words in a batch of passages."""

    def __init__(self, passages: pa.RecordBatch, depth: int) -> None:
        lengths = passages["words"].value_lengths().to_numpy()
        self._passages = passages
        self._depth = depth
        self._counts = lengths - depth + 1
        self._words = passages["words"].flatten().to_numpy().view(np.uint64)
        self._hashes = RollingHash(self._words)
        self._firsts = expand_ranges(lengths_to_offsets(lengths)[:-1], self._counts)

    @classmethod
    def of(cls, batches: Batches, depth: int, batch_size: int) -> Iterator["_Suffixes"]:
        """Yield all suffixes of the input batches, about ``batch_size`` at a time."""
        for batch in batches:
            for row_slice in batch_slices(
                batch["words"].value_lengths().to_numpy(), batch_size
            ):
                yield cls(batch[row_slice], depth)

    def places(self) -> dict[str, np.ndarray]:
        """Return each suffix's document key and word offset within that document."""
        keys = {
            name: np.repeat(self._passages[name].to_numpy(), self._counts)
            for name in KEY_COLUMNS
        }
        return keys | {
            "start": expand_ranges(self._passages["start"].to_numpy(), self._counts)
        }

    def prefixes(
        self, length: int, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Hash the first ``length`` words of the selected suffixes (all by default)."""
        return self._hashes(self._firsts[indices], self._firsts[indices] + length)

    def shortest_rare_prefixes(self, frequent: np.ndarray) -> np.ndarray:
        """Return the hash of each suffix's shortest prefix not in the sorted ``frequent`` array."""
        hashes = self.prefixes(1)
        pending = np.arange(len(self._firsts))
        for length in range(2, self._depth + 1 if len(frequent) else 0):
            nearest = frequent.take(
                np.searchsorted(frequent, hashes[pending]), mode="clip"
            )
            pending = pending[nearest == hashes[pending]]
            hashes[pending] = self.prefixes(length, pending)
        return hashes

    def records(self) -> np.ndarray:
        """Return the suffixes as a structured array for shuffling."""
        records = np.zeros(len(self._firsts), _suffix_dtype(self._depth))
        for name, values in self.places().items():
            records[name] = values
        windows = sliding_window_view(self._words.astype(np.uint8), self._depth)
        records["path"].view(np.uint8)[:, : self._depth] = windows[self._firsts]
        records["path"][:, -2:] = self.prefixes(self._depth).view("<u4").reshape(-1, 2)
        return records


def _frequent_prefixes(
    passages: DataFrame, depth: int, threshold: int, batch_size: int
) -> np.ndarray:
    """Return the sorted hashes of prefixes shared by more than about ``threshold`` suffixes.

    These only affect how subtrees are partitioned, so approximate counts are sufficient.
    """
    stride = max(1, threshold // _SAMPLES_AT_LIMIT)

    def sample_prefixes(batches: Batches) -> Batches:
        for suffixes in _Suffixes.of(batches, depth, batch_size):
            positions = suffixes.places()
            sampling_keys = splitmix64(
                (positions["doc_hash"] + positions["start"]).view(np.uint64)
            )
            sample_indices = np.flatnonzero(sampling_keys % stride == 0)
            hashes = [
                suffixes.prefixes(length, sample_indices)
                for length in range(1, depth + 1)
            ]
            prefixes, counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch(
                {"prefix": prefixes.view(np.int64), "n": counts * stride}
            )

    counts = (
        passages.mapInArrow(sample_prefixes, "prefix bigint, n bigint")
        .groupBy("prefix")
        .sum("n")
    )
    frequent = counts.filter(col("sum(n)") > threshold).select("prefix").toArrow()
    return np.sort(frequent[0].to_numpy().view(np.uint64))


def find_deepest_nodes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie over ``paths`` and return the leaves of its deepest nodes, with their node ids.

    Each step partitions the leaves of every internal node among its children. Children with a
    single leaf are pruned from subsequent steps.
    """
    leaves = np.arange(len(paths))
    nodes = np.zeros(len(paths), np.int64)
    for edges in np.ascontiguousarray(paths.T):
        children = nodes << 32 | edges[leaves]
        order = np.argsort(children)
        leaves = leaves[order]
        nodes = np.cumsum(run_starts(children[order]))
        is_internal = np.bincount(nodes)[nodes] > 1
        leaves = leaves[is_internal]
        nodes = nodes[is_internal]
    return leaves, nodes


def _deduplicate_suffixes(
    suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the earliest suffix per path, and the spans covered by duplicates."""
    leaves, nodes = find_deepest_nodes(suffixes["path"])
    positions = [suffixes[name][leaves] for name, _ in _POSITION_FIELDS]
    order = np.lexsort(positions[::-1])
    leaves, nodes, positions = (
        leaves[order],
        nodes[order],
        [column[order] for column in positions],
    )
    is_first = np.zeros(len(leaves), bool)
    is_first[np.unique(nodes, return_index=True)[1]] = True
    # Suffixes from duplicate input rows share a position and do not count as repeats of each other.
    doc_order, doc_hash, starts = (
        column[~is_first & run_starts(*positions)] for column in positions
    )
    is_start = run_starts(doc_order, doc_hash) | (np.diff(starts, prepend=0) > depth)
    ends = starts[np.roll(is_start, -1)] + depth
    spans = np.rec.fromarrays(
        [doc_order[is_start], doc_hash[is_start], starts[is_start], ends], _SPAN_DTYPE
    )
    return np.delete(np.arange(len(suffixes)), leaves[~is_first]), spans


def find_repeats(
    documents: DataFrame, min_words: int = 20, group_size: int = 2**18
) -> DataFrame:
    """Return the key and maximal duplicate ``spans`` of each document that repeats earlier text.

    Suffixes are deduplicated by path before the shuffle to limit skew: even a passage shared by a
    third of all documents is sent to its group only once per batch.
    """
    if min_words < 1:
        raise ValueError("A repeat has at least one word")
    spark = documents.sparkSession
    suffix_dtype = _suffix_dtype(min_words)
    passages = _candidate_passages(keyed_texts(documents).drop("doc_id"), min_words)
    n_suffixes = (
        collect_scalar(passages, F.sum(array_size("words") - (min_words - 1))) or 0
    )
    n_groups = max(get_shuffle_partitions(spark), math.ceil(n_suffixes / group_size))
    # At most n_suffixes / threshold prefixes per length are frequent, bounding the broadcast size.
    min_threshold = (
        8 * min_words * n_suffixes // max(Limits.of(spark).broadcast_bytes, 2**20)
    )
    threshold = max(group_size // _PREFIXES_PER_GROUP, min_threshold, 1)
    frequent = _frequent_prefixes(passages, min_words, threshold, group_size)
    frequent = spark.sparkContext.broadcast(frequent)

    def partition_suffixes(batches: Batches) -> Batches:
        for suffixes in _Suffixes.of(batches, min_words, group_size):
            groups = (
                suffixes.shortest_rare_prefixes(frequent.value) % n_groups
            ).astype(np.int32)
            records = suffixes.records()
            unique_indices, spans = _deduplicate_suffixes(records, min_words)
            unique_indices = unique_indices[
                np.argsort(groups[unique_indices], kind="stable")
            ]
            group_starts = np.flatnonzero(run_starts(groups[unique_indices]))
            packed_suffixes = [
                *map(_pack, np.split(records.take(unique_indices), group_starts[1:]))
            ]
            # Attach the duplicate spans found so far to one output row; any group will do.
            packed_spans = [b""] * len(packed_suffixes)
            packed_spans[len(records) % len(packed_spans)] = _pack(spans)
            columns = {
                "group": groups[unique_indices[group_starts]],
                "suffixes": packed_suffixes,
                "spans": packed_spans,
            }
            yield pa.record_batch(columns)

    def find_group_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        suffixes = np.zeros(0, suffix_dtype)
        for batch in batches:
            suffixes = np.concatenate(
                [suffixes, _unpack(batch["suffixes"], suffix_dtype)]
            )
            unique_indices, spans = _deduplicate_suffixes(suffixes, min_words)
            suffixes = suffixes.take(unique_indices)
            yield pa.record_batch(
                _records_to_columns(
                    np.concatenate([_unpack(batch["spans"], _SPAN_DTYPE), spans])
                )
            )

    n_tasks = estimate_task_count(spark, n_groups, per_task=1)
    packed_df = passages.mapInArrow(
        partition_suffixes, _PACKED_RECORDS_SCHEMA
    ).repartitionById(n_tasks, "group")
    return write_scratch_table(
        _merge_spans(
            packed_df.groupBy("group").applyInArrow(find_group_repeats, _SPANS_SCHEMA)
        )
    )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    """Remove the words in ``spans`` from the text, along with their trailing whitespace."""
    indent = text[: len(text) - len(text.lstrip())]
    words = re.findall(rb"\S+\s*", text)
    for span in reversed(spans):
        del words[span["start"] : span["end"]]
    return indent + b"".join(words)


def remove_repeats(
    documents: DataFrame, min_words: int = 20, group_size: int = 2**18
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or starts at a lower offset
    in the same document. Words are split on ASCII whitespace and compared without normalization,
    against the original input rather than the remaining text. A null text stays null and has no
    words. Null ids sort last. Rows with the same id and text are treated as one document and each
    receive its result. Other rows that share an id are ordered by a hash of their text.

    Args:
        documents: The corpus.
        min_words: The minimum length of a repeat, in words.
        group_size: The number of suffixes whose subtrees one task builds in memory.

    Returns:
        Each row's ``doc_id``, the remaining ``text``, ``n_words`` before removal, ``n_removed``,
        and the removed ``repeats`` as word offsets from ``start`` to ``end`` (exclusive).
    """

    def deduplicate_texts(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            texts, repeats = as_bytes(chunk["text"]), chunk["spans"].to_pylist()
            pairs = zip(texts, repeats, strict=True)
            deduplicated = [
                _remove_spans(text, spans) if spans else text for text, spans in pairs
            ]
            is_null = chunk["text"].is_null().to_numpy(zero_copy_only=False)
            columns = {
                "doc_id": chunk["doc_id"],
                "text": pa.array(deduplicated, pa.binary(), mask=is_null).view(
                    pa.string()
                ),
                "n_words": [len(text.split()) for text in texts],
                "n_removed": [
                    sum(s["end"] - s["start"] for s in spans) for spans in repeats
                ],
                "repeats": chunk["spans"],
            }
            yield pa.record_batch(columns)

    repeats = find_repeats(documents, min_words, group_size)
    schema = f"doc_id bigint, text string, n_words bigint, n_removed bigint, repeats {_REPEATS_TYPE}"
    return (
        join_findings(keyed_texts(documents), repeats, KEY_COLUMNS, "left")
        .select("doc_id", "text", coalesce("spans", array()).alias("spans"))
        .mapInArrow(deduplicate_texts, schema)
    )
