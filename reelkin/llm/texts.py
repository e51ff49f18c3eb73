"""Read Arrow text columns in bounded chunks and tokenize them into NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from reelkin.llm.arrays import RollingHash, lengths_to_offsets, batch_slices

# Intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2**18

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**21

# Kana and CJK ideographs, which are written without spaces. Each counts as a word.
_CJK_RANGE = slice(0x3040, 0xA000)


def use_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default suits narrow rows. A batch of texts reaches tens of megabytes, and each task
    holds several copies of it outside the JVM heap.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def text_slices(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` bytes each, without splitting any text."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_bytes`` bytes of ``text`` each."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in text_slices(batch["text"], target_bytes)
        )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


class TokenizedTexts:
    """A batch of texts tokenized into lowercase alphabetic or alphanumeric words.

    Attributes:
        codes: The code points of all texts, with 0 for non-word characters.
        starts: The start offset of each word in ``codes``.
        ends: The exclusive end offset of each word in ``codes``.
        offsets: The number of words before each text, followed by the total word count.
    """

    def __init__(self, texts: pa.Array, with_digits: bool = True) -> None:
        lowered = [text.decode(errors="replace").lower() for text in as_bytes(texts)]
        codes = np.frombuffer(f" {' '.join(lowered)} ".encode("utf-32-le"), "<u4")
        alphabet = np.arange(codes.max() + 1, dtype=np.uint32)
        is_word_char = np.strings.isalnum if with_digits else np.strings.isalpha
        self.codes = (alphabet * is_word_char(alphabet.view("U1"))).take(codes)
        in_word = self.codes != 0
        continues_word = in_word[1:] & in_word[:-1]
        if len(alphabet) > _CJK_RANGE.start:
            is_cjk = (codes >= _CJK_RANGE.start) & (codes < _CJK_RANGE.stop)
            continues_word &= ~(is_cjk[1:] | is_cjk[:-1])
        self.starts = np.flatnonzero(in_word[1:] & ~continues_word) + 1
        self.ends = np.flatnonzero(in_word[:-1] & ~continues_word) + 1
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in lowered])
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return RollingHash(self.codes)(self.starts, self.ends)
