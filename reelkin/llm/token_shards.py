"""Store token ids in wavelet-matrix shards that serve as both training data and a search index.

Each shard is a NumPy archive containing the bit planes and rank counts of its token ids, plus the
id and length of each document. The manifest has one row per shard, and a running total of its
token counts gives each shard's offset in the corpus.
"""

import io
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelkin.llm import encoding, files
from reelkin.llm.arrays import lengths_to_offsets
from reelkin.llm.documents import KEY_COLUMNS, keyed_texts
from reelkin.llm.texts import text_chunks, use_small_batches
from reelkin.llm.wavelet import WaveletMatrix
from reelkin.scaling.ordering import with_running_totals
from reelkin.scaling.sizing import estimate_task_count

_MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint"
_SHARDS_PER_TASK = 8
_POSITIONS_PER_BATCH = 2**16


@dataclass(frozen=True)
class Shard:
    """The ids, token counts and tokens of a contiguous range of documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard as a NumPy archive, which stores a checksum for each array."""
        buffer = io.BytesIO()
        np.savez(
            buffer,
            doc_ids=self.doc_ids.fill_null(0),
            id_is_null=self.doc_ids.is_null(),
            lengths=self.lengths,
            **vars(self.tokens),
        )
        return buffer.getvalue()

    @classmethod
    def load(cls, path: str) -> "Shard":
        """Load a shard from a file, raising an error if it is corrupt."""
        with files.open_file(path) as stream, np.load(stream) as archive:
            arrays = {
                field.name: archive[field.name] for field in fields(WaveletMatrix)
            }
            tokens = WaveletMatrix(**arrays | {"size": int(arrays["size"])})
            doc_ids = pa.array(archive["doc_ids"], mask=archive["id_is_null"])
            return cls(doc_ids, archive["lengths"], tokens)


def write_shards(
    documents: DataFrame,
    folder: str,
    vocabulary: str | None = None,
    eos_token_id: int = 0,
    shard_tokens: int = 2**23,
) -> DataFrame:
    """Tokenize all texts into shards under ``folder``, in ascending order of ``doc_id``.

    Each document ends with ``eos_token_id``, the only token of a null or empty text. A shard is
    flushed once it reaches ``shard_tokens``, and documents are never split. Duplicate rows are
    preserved, rows that share an id are ordered by a hash of their text, and null ids sort last.

    Returns:
        The manifest: each shard's ``file``, ``n_documents`` and ``n_tokens``. File names sort in
        corpus order.
    """
    use_small_batches(documents.sparkSession)
    tokenizer = encoding.BroadcastTokenizer(documents.sparkSession, vocabulary)

    def tokenize_into_shards(batches: files.Batches) -> Iterator[list[tuple]]:
        pending = []
        for chunk in text_chunks(batches, min(encoding.CHUNK_BYTES, shard_tokens)):
            ids, lengths = tokenizer.encoder().encode_ended(chunk["text"], eos_token_id)
            pending.append((chunk["doc_id"].to_pylist(), lengths, ids))
            if sum(len(ids) for _, _, ids in pending) >= shard_tokens:
                yield pending
                pending = []
        if pending:
            yield pending

    def write_partition(
        batches: files.Batches, writer: files.RollingFileWriter
    ) -> files.Batches:
        for chunks in tokenize_into_shards(batches):
            doc_ids, lengths, ids = zip(*chunks, strict=True)
            tokens = WaveletMatrix.build(np.concatenate(ids))
            doc_ids = pa.array(doc_ids, pa.list_(pa.int64())).flatten()
            file_name, _ = writer.append(
                Shard(doc_ids, np.concatenate(lengths), tokens).to_bytes()
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "file": file_name,
                        "n_documents": len(doc_ids),
                        "n_tokens": tokens.size,
                    }
                ]
            )

    sorted_df = (
        keyed_texts(documents)
        .repartitionByRange(*KEY_COLUMNS)
        .sortWithinPartitions(*KEY_COLUMNS)
    )
    return files.write_files(
        sorted_df.drop(*KEY_COLUMNS),
        folder,
        write_partition,
        _MANIFEST_SCHEMA,
        ".npz",
        file_bytes=0,
    )


def _shard_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shard's ``path`` and its ``start`` and ``end`` token offsets in the corpus."""
    manifest = with_running_totals(
        files.read_manifest(spark, folder), ["file"], end=col("n_tokens")
    )
    return manifest.select("path", (col("end") - col("n_tokens")).alias("start"), "end")


def _map_shards(
    shards: DataFrame, func: Callable[[Shard, int], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each shard and its start offset, loading one shard at a time."""

    def process_shards(batches: files.Batches) -> files.Batches:
        for batch in batches:
            for row in batch.to_pylist():
                yield from map(
                    pa.record_batch, func(Shard.load(row["path"]), row["start"])
                )

    # Repartition because the manifest is tiny and Spark would otherwise read all shards in one task.
    n_tasks = estimate_task_count(shards.sparkSession, shards.count(), _SHARDS_PER_TASK)
    return shards.repartition(n_tasks).mapInArrow(process_shards, schema)


def read_documents(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode all shards in a folder.

    Returns:
        Each document's ``doc_id``, ``start`` in the corpus, ``n_tokens`` including the EOS token,
        ``ids_crc32`` over the ids as little-endian 32-bit integers, and optionally the ``ids``.
    """

    def decode_shard(shard: Shard, start: int) -> Iterator[dict]:
        ids = shard.tokens.decode()
        offsets = lengths_to_offsets(shard.lengths)
        columns = {
            "doc_id": shard.doc_ids,
            "start": start + offsets[:-1],
            "n_tokens": shard.lengths,
            "ids_crc32": [
                zlib.crc32(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.view("<i4")
            )
        yield columns

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    schema += ", ids array<int>" if with_ids else ""
    return _map_shards(_shard_ranges(spark, folder), decode_shard, schema)


def read_range(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """Return each token's ``position`` and ``token_id`` from ``start`` to ``end`` (exclusive).

    Only shards that overlap the range are opened, and only the requested positions are decoded.
    """

    def decode_range(shard: Shard, shard_start: int) -> Iterator[dict]:
        stop = min(end, shard_start + shard.tokens.size)
        for batch_start in range(max(start, shard_start), stop, _POSITIONS_PER_BATCH):
            positions = np.arange(
                batch_start, min(batch_start + _POSITIONS_PER_BATCH, stop)
            )
            ids = shard.tokens.access(positions - shard_start)
            yield {"position": positions, "token_id": ids.view("<i4")}

    shards = _shard_ranges(spark, folder).filter(
        (col("start") < end) & (col("end") > start)
    )
    return _map_shards(shards, decode_range, "position bigint, token_id int")


def count_tokens(
    spark: SparkSession, folder: str, token_ids: Sequence[int]
) -> DataFrame:
    """Return ``n_occurrences`` for each ``token_id``, using only rank queries."""
    unique_ids = np.unique(np.array(token_ids, np.int32))

    def count_occurrences(shard: Shard, _: int) -> Iterator[dict]:
        counts = [shard.tokens.rank(token, shard.tokens.size) for token in unique_ids]
        yield {"token_id": unique_ids, "n": np.array(counts, np.int64)}

    counts = _map_shards(
        _shard_ranges(spark, folder), count_occurrences, "token_id int, n bigint"
    )
    return counts.groupBy("token_id").agg(F.sum("n").alias("n_occurrences"))


def find_token(spark: SparkSession, folder: str, token_id: int) -> DataFrame:
    """Return the corpus ``position``, ``doc_id`` and document ``offset`` of each token match."""

    def find_occurrences(shard: Shard, start: int) -> Iterator[dict]:
        offsets = lengths_to_offsets(shard.lengths)
        for positions in shard.tokens.select(token_id):
            doc_indices = np.searchsorted(offsets, positions, "right") - 1
            yield {
                "position": start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - offsets[doc_indices],
            }

    schema = "position bigint, doc_id bigint, offset bigint"
    return _map_shards(_shard_ranges(spark, folder), find_occurrences, schema)
