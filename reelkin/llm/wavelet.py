"""A wavelet matrix, which stores a token sequence as bit planes queryable without decoding.

See "The wavelet matrix: An efficient wavelet tree for large alphabets", Information Systems, 2015.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from reelkin.llm.arrays import lengths_to_offsets

# Each plane stores one 32-bit cumulative popcount per block of this many bits.
BLOCK_BITS = 512

# Planes are built and decoded in chunks that fit in the CPU cache.
_STRIDE = 2**16
_LOOKUPS_PER_BATCH = 2**12


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of fewer than 2^32 token ids, packed at the minimum bit width for its alphabet.

    A token's code is its index in the alphabet. Plane 0 holds bit 0 of every code. Each subsequent
    plane holds the next bit, after stably partitioning the codes on the previous bit, zeros first.

    Attributes:
        size: The number of tokens.
        alphabet: The distinct ids in ascending order.
        planes: Packed bits, indexed by plane, block and byte.
        ranks: The cumulative popcount before each block and after the last, for each plane.
    """

    size: int
    alphabet: np.ndarray
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, tokens: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a non-empty sequence of token ids."""
        is_present = np.zeros(int(tokens.max()) + 1, bool)
        is_present[tokens] = True
        alphabet = np.flatnonzero(is_present).astype("<u4")
        codes = (np.cumsum(is_present) - 1).astype(np.min_scalar_type(len(alphabet)))[
            tokens
        ]
        n_planes = (len(alphabet) - 1).bit_length()
        n_blocks = len(tokens) // BLOCK_BITS + 1
        planes = np.zeros((n_planes, n_blocks, BLOCK_BITS // 8), np.uint8)
        matrix = cls(
            len(tokens), alphabet, planes, np.zeros((n_planes, n_blocks + 1), "<u4")
        )
        next_codes = np.empty_like(codes)
        for level, plane in enumerate(planes):
            for start in range(0, len(codes), _STRIDE):
                bits = codes[start : start + _STRIDE] & (1 << level) != 0
                packed = np.packbits(bits, bitorder="little")
                plane.reshape(-1)[start // 8 : start // 8 + len(packed)] = packed
            matrix.ranks[level] = lengths_to_offsets(
                np.bitwise_count(plane.view("<u8")).sum(axis=1)
            )
            for chunk, indices, destination in matrix._moves(level):
                next_codes[destination] = codes[chunk].take(indices)
            codes, next_codes = next_codes, codes
        return matrix

    def decode(self) -> np.ndarray:
        """Decode the full token sequence."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        parent_codes = np.empty_like(codes)
        for level in reversed(range(len(self.planes))):
            codes[self._n_zeros(level) :] |= 1 << level
            for chunk, indices, child_slice in self._moves(level):
                parent_codes[chunk][indices] = codes[child_slice]
            codes, parent_codes = parent_codes, codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane.reshape(-1)[positions // 8] >> (positions % 8) & 1
            codes |= bits << level
            positions = self._descend(level, positions, bits)
        return self.alphabet[codes]

    def rank(self, token: int, position: int) -> int:
        """Count the occurrences of ``token`` before ``position``."""
        return len(self._leaves(token, position))

    def select(self, token: int) -> Iterator[np.ndarray]:
        """Yield all positions of ``token`` in ascending order, in batches of bounded size."""
        leaves = self._leaves(token, self.size)
        for start in leaves[::_LOOKUPS_PER_BATCH]:
            positions = np.arange(start, min(start + _LOOKUPS_PER_BATCH, leaves.stop))
            for level in reversed(range(len(self.planes))):
                positions = self._ascend(level, positions)
            yield positions

    def _n_zeros(self, level: int) -> int:
        return self.size - int(self.ranks[level, -1])

    def _moves(self, level: int) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield (chunk, indices in chunk, next-plane slice) for each chunk's zeros, then ones."""
        offsets = [0, self._n_zeros(level)]
        for start in range(0, self.size, _STRIDE):
            packed = self.planes[level].reshape(-1)[start // 8 : (start + _STRIDE) // 8]
            bits = np.unpackbits(packed, bitorder="little")[: self.size - start].view(
                bool
            )
            for bit, indices in enumerate(
                [np.flatnonzero(~bits), np.flatnonzero(bits)]
            ):
                destination = slice(offsets[bit], offsets[bit] + len(indices))
                offsets[bit] = destination.stop
                yield slice(start, start + _STRIDE), indices, destination

    def _descend(
        self, level: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        """Map positions with the given bits to the next plane using rank queries."""
        block, offsets = np.divmod(positions, BLOCK_BITS)
        n_bits = (
            (offsets[:, None] - np.arange(0, BLOCK_BITS, 64))
            .clip(0, 64)
            .astype(np.uint64)
        )
        words = self.planes[level][block].view("<u8") & ~(~np.uint64(0) << n_bits)
        n_ones = self.ranks[level][block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bits, self._n_zeros(level) + n_ones, positions - n_ones)

    def _ascend(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Map positions in the next plane back to ``level`` using select queries.

        All positions must have the same bit at ``level``.
        """
        bit = int(positions[0] >= self._n_zeros(level))
        ranks = positions - bit * self._n_zeros(level)
        prefix = self.ranks[level].astype(np.int64)
        if not bit:
            prefix = np.arange(len(prefix)) * BLOCK_BITS - prefix
        block = np.searchsorted(prefix, ranks, "right") - 1
        matches = (
            np.unpackbits(self.planes[level][block], axis=1, bitorder="little") == bit
        )
        exceeds_rank = (
            matches.cumsum(axis=1, dtype=np.int16) > (ranks - prefix[block])[:, None]
        )
        return block * BLOCK_BITS + exceeds_rank.argmax(axis=1)

    def _leaves(self, token: int, position: int) -> range:
        """Return the leaf-level range of the occurrences of ``token`` before ``position``."""
        code = int(np.searchsorted(self.alphabet, np.int64(token)))
        if code == len(self.alphabet) or self.alphabet[code] != token:
            return range(0)
        bounds = np.array([0, position])
        for level in range(len(self.planes)):
            bounds = self._descend(level, bounds, code >> level & 1)
        return range(*bounds)
