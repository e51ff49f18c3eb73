"""Count tokens per document in flat token files that have no index.

Each file is a raw array of token ids in which a separator id terminates each document. Tasks scan
its blocks for separators in parallel. A prefix scan over one summary row per block then finds the
start offset of each block's first document, even if it began many blocks earlier.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    substring_index,
    when,
)

from reelkin.llm import encoding, files
from reelkin.llm.texts import text_chunks
from reelkin.scaling.sizing import broadcast_if_small, estimate_task_count
from reelkin.sources.scratch import write_scratch_table

END_OF_TEXT = 50256

_BLOCKS_SCHEMA = (
    "path string, block bigint, file_tokens bigint, is_last boolean, ends array<bigint>"
)
_BYTES_PER_TASK = 2**28
_BLOCKS_PER_SEGMENT = 1024


def write_flat_tokens(
    documents: DataFrame,
    folder: str,
    vocabulary: str | None = None,
    separator: int = END_OF_TEXT,
    dtype: str = "<u2",
    file_bytes: int = 2**30,
) -> DataFrame:
    """Tokenize every row into flat files under ``folder``, appending the separator to each text.

    A null or empty text produces only a separator. The separator's literal string in a text is
    encoded as ordinary text, so it never splits a document. Duplicate rows are preserved.

    Returns:
        The ``doc_id``, ``file`` and ``ordinal`` (zero-based within its file) of each row.
    """
    tokenizer = encoding.BroadcastTokenizer(
        documents.sparkSession, vocabulary, specials_are_text=True
    )
    if separator < tokenizer.n_ids and separator not in tokenizer.special_ids:
        raise ValueError(
            f"The separator {separator} is an id that ordinary text can produce"
        )
    if max(separator, tokenizer.n_ids - 1) > np.iinfo(dtype).max:
        raise ValueError(f"The ids do not fit into {dtype}")

    def write_partition(
        batches: files.Batches, writer: files.RollingFileWriter
    ) -> files.Batches:
        next_ordinal = 0
        for chunk in text_chunks(batches, encoding.CHUNK_BYTES):
            ids, _ = tokenizer.encoder().encode_ended(chunk["text"], separator)
            file_name, offset = writer.append(ids.astype(dtype).tobytes())
            ordinals = np.arange(len(chunk)) + (next_ordinal if offset else 0)
            next_ordinal = ordinals[-1] + 1
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "file": [file_name] * len(chunk),
                    "ordinal": ordinals,
                }
            )

    texts = documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    schema = "doc_id bigint, file string, ordinal bigint"
    return files.write_files(texts, folder, write_partition, schema, ".bin", file_bytes)


def scan_separators(
    spark: SparkSession,
    path: str,
    separator: int = END_OF_TEXT,
    dtype: str = "<u2",
    block_tokens: int = 2**22,
) -> DataFrame:
    """Find document boundaries in the flat token files matching a folder or glob pattern.

    Two consecutive separators delimit an empty document. Ids after a file's last separator form a
    document that is not ``terminated``. An empty file has no documents, and a file truncated in
    the middle of an id raises ``ValueError``.

    Returns:
        Each document's ``path``, ``file``, ``ordinal`` and ``start`` within the file,
        ``n_tokens`` excluding the separator, and ``terminated``.
    """
    itemsize = np.dtype(dtype).itemsize
    files_df = files.list_files(spark, path).filter(col("length") > 0)
    is_truncated = col("length") % itemsize != 0
    n_bytes, truncated_file = files_df.agg(
        F.sum("length"), F.min(when(is_truncated, col("path")))
    ).first()
    if truncated_file is not None:
        raise ValueError(
            f"{truncated_file} does not hold a whole number of {itemsize}-byte ids"
        )

    def find_separators(batches: files.Batches) -> files.Batches:
        for batch in batches:
            for index, row in enumerate(batch.to_pylist()):
                block_start = row["block"] * block_tokens
                n_tokens = min(block_tokens, row["file_tokens"] - block_start)
                with files.open_file(row["path"]) as stream:
                    ids = np.frombuffer(
                        stream.read_at(n_tokens * itemsize, block_start * itemsize),
                        dtype,
                    )
                ends = np.flatnonzero(ids == separator) + block_start
                yield batch.slice(index, 1).append_column("ends", pa.array([ends]))

    last_block = expr(f"(length - 1) div {block_tokens * itemsize}")
    blocks = write_scratch_table(
        files_df.withColumn(
            "block", explode(sequence(lit(0).cast("bigint"), last_block))
        )
        .select(
            "path",
            "block",
            expr(f"length div {itemsize}").alias("file_tokens"),
            (col("block") == last_block).alias("is_last"),
        )
        .repartition(estimate_task_count(spark, n_bytes or 0, _BYTES_PER_TASK))
        .mapInArrow(find_separators, _BLOCKS_SCHEMA)
    )
    block_offsets = broadcast_if_small(write_scratch_table(_prefix_scan(blocks)))
    return _document_ranges(blocks.join(block_offsets, ["path", "block"]))


def _prefix_scan(blocks: DataFrame) -> DataFrame:
    """Compute the count and last position of the separators preceding each block in its file.

    The scan runs within segments of blocks and then over the segment totals, so that no single
    task sorts all blocks of a huge file.
    """

    def exclusive_scan(
        df: DataFrame, keys: list[str], order_col: str, prefix: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        count = coalesce(F.sum("n").over(window), lit(0))
        last = F.max("last").over(window)
        return df.select(
            *keys, order_col, count.alias(f"{prefix}_n"), last.alias(f"{prefix}_last")
        )

    segment_keys = ["path", "segment"]
    summaries = blocks.select(
        "path",
        expr(f"block div {_BLOCKS_PER_SEGMENT}").alias("segment"),
        "block",
        array_size("ends").alias("n"),
        array_max("ends").alias("last"),
    )
    totals = summaries.groupBy(*segment_keys).agg(
        F.sum("n").alias("n"), F.max("last").alias("last")
    )
    return (
        exclusive_scan(summaries, segment_keys, "block", "inner")
        .join(exclusive_scan(totals, ["path"], "segment", "outer"), segment_keys)
        .select(
            "path",
            "block",
            (col("inner_n") + col("outer_n")).alias("n_before"),
            coalesce("inner_last", "outer_last", lit(-1)).alias("last_before"),
        )
    )


def _document_ranges(blocks: DataFrame) -> DataFrame:
    """Pair consecutive boundaries to produce one row per document ending in each block."""
    bounds = concat(array("last_before"), "ends")
    file_end = col("file_tokens")
    has_trailing_tokens = col("is_last") & (element_at(bounds, -1) < file_end - 1)
    ends = when(has_trailing_tokens, array_append("ends", file_end)).otherwise(
        col("ends")
    )
    spans = arrays_zip(bounds.alias("previous"), ends.alias("end"))
    previous_end = col("span.previous")
    end = col("span.end")
    return (
        blocks.select(
            "path", "n_before", file_end, posexplode(spans).alias("index", "span")
        )
        .filter(end.isNotNull())
        .select(
            "path",
            substring_index("path", "/", -1).alias("file"),
            (col("n_before") + col("index")).alias("ordinal"),
            (previous_end + 1).alias("start"),
            (end - previous_end - 1).alias("n_tokens"),
            (end < file_end).alias("terminated"),
        )
    )
