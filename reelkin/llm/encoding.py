"""Text tokenization in Spark tasks, using a vocabulary file from the ``tokenizers`` library."""

import os
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from reelkin.llm.arrays import expand_ranges, lengths_to_offsets
from reelkin.llm.texts import as_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Each distinct word is looked up once per chunk, so larger chunks save more lookups.
CHUNK_BYTES = 2**19

_CACHED_PIECES = 2**19
_MAX_CACHED_IDS = 2**22
_PIECES_PER_CALL = 256

# Byte classes. _UNSURE marks the leading bytes of characters that may be Unicode whitespace.
_LETTER, _SPACE, _MARK, _WIDE, _UNSURE = range(5)
_BYTE_CLASSES = np.full(256, _WIDE, np.uint8)
_BYTE_CLASSES[:128] = [_LETTER if chr(code).isalpha() else _MARK for code in range(128)]
_BYTE_CLASSES[[*range(32), 0xC2, 0xE1, 0xE2, 0xE3]] = _UNSURE
_BYTE_CLASSES[[ord(" "), ord("\n")]] = _SPACE


def default_vocabulary() -> str:
    """Return the path of the default byte-level vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Pass a vocabulary file, or set TOKENIZER_DIR to a folder of them"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def _safe_split_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets at which the byte-level pre-tokenizer splits regardless of context.

    These lie between texts, between an ASCII letter and an ASCII non-letter, before the last
    whitespace character preceding a word, and between a newline and a word.
    """
    classes = np.frombuffer(data.translate(_BYTE_CLASSES.tobytes()), np.uint8)
    is_space = classes == _SPACE
    is_newline = np.frombuffer(data, np.uint8) == ord("\n")
    word_follows = ~is_space[1:] & (classes[1:] != _UNSURE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    word_follows &= ~is_boundary[1:-1]
    is_boundary[:-2] |= is_space[:-1] & word_follows
    is_boundary[1:-1] |= is_newline[:-1] & word_follows
    is_boundary[1:-1] |= (classes[:-1] == _LETTER) & (
        is_space[1:] | (classes[1:] == _MARK)
    )
    return np.flatnonzero(is_boundary)


class Encoder:
    """Caching encoder that matches the tokenizer's output, without adding special tokens.

    A byte-level tokenizer encodes each word independently, so its input is split into words and
    looked up in a bounded cache. Only cache misses are passed to the tokenizer.
    """

    def __init__(self, tokenizer_json: str, specials_are_text: bool) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = specials_are_text
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._added = [
            t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[bytes, int] = {}
        self._ids = np.zeros(0, np.min_scalar_type(len(self._token_bytes) - 1))
        self._offsets = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        raw = as_bytes(texts)
        data = b"".join(raw)
        if not self._by_word or any(token in data for token in self._added):
            encoded = [self._encode(text.decode(errors="replace")) for text in raw]
            return np.fromiter(chain(*encoded), self._ids.dtype), np.array(
                [*map(len, encoded)]
            )
        text_offsets = lengths_to_offsets([*map(len, raw)])
        splits = _safe_split_offsets(data, text_offsets)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        slots = self._slots_of(as_bytes(words.dictionary))
        indices = words.indices.to_numpy()
        starts = self._offsets[slots]
        lengths = (self._offsets[slots + 1] - starts).take(indices)
        ids = self._ids.take(expand_ranges(starts.take(indices), lengths))
        return ids, np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(splits, text_offsets)]
        )

    def encode_ended(
        self, texts: pa.Array, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but append ``eos_id`` to each text and include it in the count."""
        ids, counts = self.encode(texts)
        ids = ids.astype(
            np.promote_types(ids.dtype, np.min_scalar_type(eos_id)), copy=False
        )
        return np.insert(ids, np.cumsum(counts), eos_id), counts + 1

    def _encode(self, text: str | list[str]) -> list[int]:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return self._tokenizer.encode_batch_fast([text], **options)[0].ids

    def _slots_of(self, words: list[bytes]) -> np.ndarray:
        """Return the cache slots of distinct words, encoding and caching any misses first."""
        if len(self._slots) > _CACHED_PIECES or len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        slots = np.fromiter(
            map(self._slots.get, words, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(slots < 0)
        new_words = [words[i] for i in misses.tolist()]
        decoded = [word.decode(errors="replace") for word in new_words]
        batch_starts = range(0, len(decoded), _PIECES_PER_CALL)
        encoded = (
            self._encode(decoded[i : i + _PIECES_PER_CALL]) for i in batch_starts
        )
        ids = np.fromiter(chain.from_iterable(encoded), self._ids.dtype)
        word_ends = np.cumsum([len(word.encode()) for word in decoded])
        id_ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), word_ends, "right")
        new_slots = range(len(self._slots), len(self._slots) + len(new_words))
        slots[misses] = new_slots
        self._slots.update(zip(new_words, new_slots, strict=True))
        self._offsets = np.concatenate(
            [self._offsets, id_ends + len(self._ids)], dtype=np.int32
        )
        self._ids = np.concatenate([self._ids, ids])
        return slots


class BroadcastTokenizer:
    """A tokenizer whose vocabulary file is read on the driver and broadcast to the executors.

    Attributes:
        n_ids: The vocabulary size.
        special_ids: The special token ids, in ascending order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        specials_are_text: bool = False,
    ) -> None:
        tokenizer_json = Path(path or default_vocabulary()).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.n_ids = tokenizer.get_vocab_size()
        added = tokenizer.get_added_tokens_decoder()
        self.special_ids = sorted(
            token_id for token_id, token in added.items() if token.special
        )
        self._shared = spark.sparkContext.broadcast(
            {"settings": (tokenizer_json, specials_are_text)}
        )

    def encoder(self) -> Encoder:
        """Return this worker process's encoder, whose cache is reused across its tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(*state["settings"])
        return state["encoder"]
