"""An alternating least squares (ALS) half-step on one block of users or movies, within a task.

Users and movies are identified by integer codes. A code modulo the block count gives its home
block, and hot keys have negative codes. A block stores the rating matrix cells of its own keys. It
receives the other side's vectors, solves for its keys, and sends each updated vector to the blocks
that need it.

To handle skew, a hot key's cells are stored only with its non-hot neighbours, not in its home
block. Those blocks send partial sums of its normal equations instead of vectors. This only changes
where terms are aggregated: each iteration still solves one vector per key from all of its cells.

Messages duplicate a vector for every destination block. Alternatively, a block can write an outbox,
which stores each vector once with its routes and is expanded into messages for a few blocks at a
time. A group of blocks can also share a task, and thus one copy of each vector and partial sum.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.functions.arrow import from_matrix, to_matrix

# Arrays are serialised as binary so the JVM copies them in bulk instead of element by element.
BLOCK_PARTS_SCHEMA = "block int, part bigint, data binary"
MESSAGES_SCHEMA = (
    "block int, is_sum boolean, codes binary, values binary, routes binary"
)
VECTORS_SCHEMA = "code bigint, features array<double>, explained double"

_MESSAGES_ARROW_SCHEMA = pa.schema(
    {"block": pa.int32(), "is_sum": pa.bool_()}
    | dict.fromkeys(["codes", "values", "routes"], pa.binary())
)

# Sentinel code that no key uses. It tags a whole block's Gram matrix Y'Y, for implicit feedback.
_BACKGROUND = 0

# Batch size, in values, for solving similarly sized keys together and for splitting messages.
_VALUES_PER_BATCH = 2**18
_PART_BYTES = 2**23

# Keys in the same size bucket have cell counts that differ by less than this factor.
_PADDING_FACTOR = 1.2

# A double's last byte holds its sign and high exponent bits. Only that byte compresses well.
_SPLIT_DOUBLE_DTYPE = np.dtype([("digits", "V7"), ("scale", "u1")])

# The multipliers of the SplitMix64 generator.
_SPLITMIX_CONSTANTS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

# Keys, then each cell's vector index, ``n`` and ``total``, with one padded row per key.
PaddedBatch = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Block:
    """The data of a block that is constant across iterations.

    Attributes:
        keys: The block's codes in ascending order, which puts hot keys first.
        n_ratings: Each key's rating count across all blocks.
        lots: A hash of each key's id.
        others: The sorted codes on the other side whose vectors the block needs.
        cells: Cells grouped by index in ``keys``, with indices into ``others``.
        lent_cells: Cells of hot neighbours grouped by their code, with indices into ``keys``.
        routes: Parallel arrays of sorted destination block groups and the key indices to send.
    """

    keys: np.ndarray
    n_ratings: np.ndarray
    lots: np.ndarray
    others: np.ndarray
    cells: list[PaddedBatch]
    lent_cells: list[PaddedBatch]
    routes: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, n_groups: int) -> "Block":
        """Build a block from the rating count ``n`` and ``total`` of each ``key, other`` pair.

        Each key also has a row with a null ``other``, holding its overall rating count in ``n`` and
        its id hash in ``lot``. ``n_groups`` is the number of block groups on the other side.
        """
        key_rows = rows.filter(rows["other"].is_null()).sort_by("key")
        keys, n_ratings, id_hashes = (
            key_rows[name].to_numpy() for name in ("key", "n", "lot")
        )
        others, src_idx, key_idx, n, total = _index_cells(rows, keys)
        is_non_hot = (keys > 0)[key_idx]
        has_hot_neighbour = (others < 0)[src_idx]
        hot = is_non_hot & has_hot_neighbour
        routed = is_non_hot & ~has_hot_neighbour
        other_groups = _downcast(others % n_groups)
        return cls(
            keys,
            n_ratings,
            id_hashes,
            others,
            cells=list(_padded_batches(key_idx, src_idx, n, total)),
            lent_cells=list(
                _padded_batches(others[src_idx[hot]], key_idx[hot], n[hot], total[hot])
            ),
            routes=_build_routes(
                keys, key_idx[routed], other_groups[src_idx[routed]], n_groups
            ),
        )

    def to_parts(self, block_id: int) -> pa.Table:
        """Serialise the block into rows matching :data:`BLOCK_PARTS_SCHEMA`."""
        arrays = []
        frame = pickle.dumps(vars(self), protocol=5, buffer_callback=arrays.append)
        data = pickle.dumps((frame, [_compress_array(array) for array in arrays]))
        parts = [
            data[start : start + _PART_BYTES]
            for start in range(0, len(data), _PART_BYTES)
        ]
        block_ids = np.full(len(parts), block_id, np.int32)
        return pa.table({"block": block_ids, "part": range(len(parts)), "data": parts})

    @classmethod
    def from_parts(cls, parts: pa.Table) -> "Block":
        """Deserialise a block from the output of :meth:`to_parts`."""
        frame, arrays = pickle.loads(
            b"".join(parts.sort_by("part")["data"].to_pylist())
        )
        return cls(
            **pickle.loads(
                frame, buffers=[_decompress_array(*array) for array in arrays]
            )
        )


def _index_cells(rows: pa.Table, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct ``other`` codes and each cell's other, key, ``n`` and ``total``.

    Cells are sorted by ``other``, and their others and keys are returned as indices. To limit
    memory use, only one column at a time is held in its full-width dtype.
    """
    order = _downcast(
        pc.sort_indices(rows["other"]).to_numpy()[: len(rows) - len(keys)]
    )

    def read_column(name: str) -> np.ndarray:
        return np.concatenate(
            [part.fill_null(0).to_numpy() for part in rows[name].chunks]
        )[order]

    others = np.unique(read_column("other"))
    src_idx = _downcast(np.searchsorted(others, read_column("other")))
    key_idx = _downcast(np.searchsorted(keys, read_column("key")))
    return (
        others,
        src_idx,
        key_idx,
        _downcast(read_column("n")),
        _downcast(read_column("total")),
    )


def _build_routes(
    keys: np.ndarray, key_idx: np.ndarray, to: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build deduplicated (group, key index) routes, broadcasting hot keys to every group."""
    direct_routes = np.unique(_downcast(to * np.int64(len(keys)) + key_idx))
    broadcast_routes = np.add.outer(
        np.arange(n_groups) * len(keys), np.flatnonzero(keys < 0)
    )
    routes = np.sort(np.append(direct_routes.astype(int), broadcast_routes))
    return _downcast(routes // len(keys)), _downcast(routes % len(keys))


def _compress_array(array: pickle.PickleBuffer) -> tuple[tuple[int, ...], bytes]:
    """Compress an array, grouping its bytes by significance to improve the compression ratio."""
    planes = (
        np.frombuffer(array.raw(), np.uint8).reshape(-1, memoryview(array).itemsize).T
    )
    return planes.shape, pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decompress_array(shape: tuple[int, ...], data: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, math.prod(shape), "zstd"), np.uint8)
    return np.stack(planes.reshape(shape), axis=1).ravel()


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast indices, counts or totals to the smallest lossless dtype."""
    if values.dtype.kind in "iu":
        return values.astype(np.min_scalar_type(values.max(initial=0)))
    with np.errstate(over="ignore"):
        as_float32 = values.astype(np.float32)
    return as_float32 if np.array_equal(as_float32, values) else values


def _padded_batches(
    labels: np.ndarray, src_idx: np.ndarray, n: np.ndarray, totals: np.ndarray
) -> Iterator[PaddedBatch]:
    """Group cells by label and batch similarly sized groups, padding with zero-count cells."""
    src_idx, n, totals = map(_downcast, (src_idx, n, totals))
    order = np.argsort(labels, kind="stable")
    distinct, starts, lengths = np.unique(
        labels[order], return_index=True, return_counts=True
    )
    buckets = np.log(lengths) // math.log(_PADDING_FACTOR)
    for in_bucket in (buckets == bucket for bucket in np.unique(buckets)):
        offsets = np.arange(lengths[in_bucket].max())
        is_valid = offsets < lengths[in_bucket, None]
        cells = order[starts[in_bucket, None] + offsets * is_valid]
        yield distinct[in_bucket], src_idx[cells], n[cells] * is_valid, totals[
            cells
        ] * is_valid


@dataclass(frozen=True)
class HalfStep:
    """The settings and solver for one ALS half-step.

    Attributes:
        n_blocks: The number of blocks per side.
        rank: The length of each vector.
        regularisation: The ridge penalty per rating.
        confidence: The extra weight of an observed cell. Setting it enables implicit feedback.
        keeps: Whether to keep new vectors in their home block for storage instead of sending them.
        defers: Whether to send vectors through an outbox; see :func:`messages_for`.
    """

    n_blocks: int
    rank: int
    regularisation: float
    confidence: float | None
    keeps: bool = False
    defers: bool = False

    def start(self, block: Block, seed: int) -> pa.Table:
        """Return messages for initial unit vectors that depend only on the seed and key ids."""
        salts = np.random.default_rng(seed % 2**64).integers(2**63, size=self.rank)
        bits = (block.lots[:, None] ^ salts).view(np.uint64)
        for multiplier in _SPLITMIX_CONSTANTS:
            bits = (bits ^ bits >> 31) * multiplier
        vectors = bits / np.linalg.norm(bits, axis=1, keepdims=True)
        return self._answer(block, vectors, np.zeros(len(vectors)))

    def resume(self, block: Block, stored: pa.Table) -> pa.Table:
        """Return messages for the block's stored ``features``, looked up by ``code``."""
        stored = stored.sort_by("code")
        rows = np.searchsorted(stored["code"].to_numpy(), block.keys)
        return self._answer(
            block, to_matrix(stored["features"])[rows], np.zeros(len(rows))
        )

    def forward(self, block: Block, results: pa.Table) -> pa.Table:
        """Return outgoing messages for vectors that an earlier step kept in the block."""
        return _table(
            self._messages(
                block, _gather_vectors(results, block.keys, self.rank + 1)[:, :-1]
            )
        )

    def run(self, block: Block, inbox: pa.Table) -> pa.Table:
        """Minimise the regularised error given ``inbox`` and return the block's messages."""
        return self._answer(block, *self._solutions(block, inbox))

    def _solutions(
        self, block: Block, inbox: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each key's vector and, if ``keeps`` is set, its reduction in squared error."""
        rank = self.rank
        penalties = self.regularisation * block.n_ratings
        src_vectors, hot_moments, global_gram = self._received(block, inbox)
        hot = slice(len(hot_moments))
        vectors = np.zeros((len(block.keys), rank))
        rhs_dots = np.zeros(len(block.keys))
        for keys, src_idx, weights, targets in self._terms(block.cells):
            terms = src_vectors.take(src_idx, axis=0), weights, targets
            if src_idx.shape[1] < rank and self.confidence is None:
                vectors[keys] = _solve_dual(*terms, penalties[keys])
            else:
                vectors[keys] = _solve_moments(
                    _moments(*terms), penalties[keys], global_gram
                )
            if (is_hot := keys < hot.stop).any():
                hot_moments[keys[is_hot]] += _moments(*(part[is_hot] for part in terms))
            if self.keeps:
                rhs_dots[keys] = np.vecdot(
                    vectors[keys], np.einsum("kcr,kc->kr", terms[0], targets)
                )
        vectors[hot] = _solve_moments(hot_moments, penalties[hot], global_gram)
        rhs_dots[hot] = np.vecdot(vectors[hot], hot_moments[..., rank])
        # A solution x of (A + penalty * I)x = b reduces the squared error by x.b + penalty * x.x.
        return vectors, rhs_dots + penalties * np.vecdot(vectors, vectors)

    def _received(
        self, block: Block, inbox: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack the vectors of ``block.others``, hot-key moments and the global Gram matrix."""
        shape = 1, self.rank * (self.rank + 3) // 2
        sum_codes = np.append(block.keys[block.keys < 0], _BACKGROUND)
        triangles = np.zeros((len(sum_codes), *shape))
        for codes, sums in _unpack_messages(
            inbox, *shape, to=block.keys[0] % self.n_blocks
        ):
            triangles[np.searchsorted(sum_codes, codes)] += sums
        totals = _unpack_upper_triangles(triangles, self.rank)
        return (
            _gather_vectors(inbox, block.others, self.rank),
            totals[:-1],
            totals[-1, :, :-1],
        )

    def _sums(
        self, vectors: np.ndarray, weights: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the cells' contributions to their keys' normal equations."""
        return _moments(vectors, weights, targets)

    def _terms(self, batches: list[PaddedBatch]) -> Iterator[PaddedBatch]:
        """Yield the batches in slices of bounded size, with each cell's weight and target."""
        for batch in batches:
            size = max(
                1, _VALUES_PER_BATCH // (self.rank * max(batch[1].shape[1], self.rank))
            )
            for start in range(0, len(batch[0]), size):
                labels, src_idx, n, totals = (
                    part[start : start + size] for part in batch
                )
                n = n.astype(float)
                if self.confidence is None:
                    yield labels, src_idx, n, totals.astype(float)
                else:
                    yield labels, src_idx, self.confidence * n, (
                        1 + self.confidence
                    ) * n

    def _answer(
        self, block: Block, vectors: np.ndarray, explained: np.ndarray
    ) -> pa.Table:
        if not self.keeps:
            return _table(self._messages(block, vectors))
        results = np.column_stack([vectors, explained])
        return _table(_pack_messages(block.keys % self.n_blocks, block.keys, results))

    def _messages(self, block: Block, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield vectors for the blocks of the keys' neighbours, and partial sums for hot ones."""
        blocks, key_idx = block.routes
        if self.defers:
            yield from _pack_vectors_with_routes(
                block.keys % self.n_blocks, block.keys, vectors, blocks, key_idx
            )
        else:
            yield from _route_vectors(block.keys, vectors, blocks, key_idx)
        for hot_codes, src_idx, weights, targets in self._terms(block.lent_cells):
            sums = _pack_upper_triangles(self._sums(vectors[src_idx], weights, targets))
            order = np.argsort(hot_codes % self.n_blocks)
            yield from _pack_messages(
                hot_codes[order] % self.n_blocks, hot_codes[order], sums[order]
            )
        if self.confidence is not None:
            block_gram = _pack_upper_triangles(
                np.pad(vectors.T @ vectors, [(0, 0), (0, 1)])[None]
            )
            sums = np.tile(block_gram, (self.n_blocks, 1, 1))
            yield from _pack_messages(
                np.arange(self.n_blocks), np.full(self.n_blocks, _BACKGROUND), sums
            )


@dataclass(frozen=True)
class OffsetStep(HalfStep):
    """A half-step that fits scalar biases relative to ``mean``, damped by ``regularisation``."""

    mean: float = 0.0

    def start(self, block: Block, seed: int) -> pa.Table:
        """Return messages for biases initialised to zero."""
        zeros = np.zeros(len(block.keys))
        return self._answer(block, zeros[:, None], zeros)

    def _solutions(
        self, block: Block, inbox: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        src_biases, hot_sums, _ = self._received(block, inbox)
        residual_sums = np.zeros(len(block.keys))
        residual_sums[: len(hot_sums)] = hot_sums[:, 0, 1]
        for keys, src_idx, weights, targets in self._terms(block.cells):
            residual_sums[keys] += self._sums(src_biases[src_idx], weights, targets)[
                :, 0, 1
            ]
        biases = residual_sums / (block.n_ratings + self.regularisation)
        return biases[:, None], np.zeros(len(biases))

    def _sums(
        self, vectors: np.ndarray, weights: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        residuals = targets - weights * (self.mean + vectors[..., 0])
        return np.column_stack([weights.sum(axis=1), residuals.sum(axis=1)])[:, None]


def process_blocks(parts: pa.Table, process: Callable[[Block], pa.Table]) -> pa.Table:
    """Deserialise and process a group of blocks one at a time, and return their messages."""
    block_ids = parts["block"].to_numpy()
    distinct_ids = np.unique(block_ids)
    if len(distinct_ids) == 1:
        return process(Block.from_parts(parts))
    outputs = (
        process(Block.from_parts(parts.filter(block_ids == i))) for i in distinct_ids
    )
    return _table(_combine_partial_sums(outputs))


def _combine_partial_sums(outputs: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Merge messages from several blocks, aggregating partial sums by code and destination."""
    totals = {}
    for messages in outputs:
        is_sum = np.asarray(messages["is_sum"])
        yield from (
            batch for batch in messages.to_batches() if not batch["is_sum"].true_count
        )
        for dst_block in np.unique(messages["block"].to_numpy()[is_sum]):
            partials = [
                *totals.get(dst_block, []),
                *_unpack_messages(messages, 1, -1, to=dst_block),
            ]
            codes = np.unique(
                np.concatenate([partial_codes for partial_codes, _ in partials])
            )
            total = np.zeros((len(codes), *partials[0][1].shape[1:]))
            for partial_codes, sums in partials:
                total[np.searchsorted(codes, partial_codes)] += sums
            totals[dst_block] = [(codes, total)]
    while totals:
        dst_block, [(codes, total)] = totals.popitem()
        yield from _pack_messages(np.full(len(codes), dst_block), codes, total)


def messages_for(
    outbox: Iterator[pa.RecordBatch], wave: range, rank: int
) -> Iterator[pa.RecordBatch]:
    """Expand an outbox into messages for the block groups in ``wave``."""

    def is_in_wave(blocks: np.ndarray) -> np.ndarray:
        return blocks.astype(int) % wave.stop % wave.step == wave.start

    for batch in outbox:
        is_sum = np.asarray(batch["is_sum"])
        yield batch.filter(is_sum & is_in_wave(batch["block"].to_numpy())).cast(
            _MESSAGES_ARROW_SCHEMA
        )
        routes = batch["routes"].filter(~is_sum)
        for (codes, vectors), packed in zip(
            _unpack_messages(batch, rank), routes, strict=True
        ):
            blocks, key_idx = pickle.loads(packed.as_py())
            mask = is_in_wave(blocks)
            yield from _route_vectors(codes, vectors, blocks[mask], key_idx[mask])


def read_results(
    batches: Iterator[pa.RecordBatch], rank: int
) -> Iterator[pa.RecordBatch]:
    """Yield each key's vector and the ``explained`` part of its sum of squared ratings.

    An outbox stores only vectors, so ``explained`` is 0 when reading one.
    """
    for batch in batches:
        for codes, values in _unpack_messages(batch, -1):
            features = from_matrix(values[:, :rank])
            explained = values[:, rank:].sum(axis=1)
            yield pa.record_batch(
                {"code": codes, "features": features, "explained": explained}
            )


def _moments(
    vectors: np.ndarray, weights: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Build each key's normal equations as the matrix [sum(weight * yy') | sum(target * y)]."""
    operands = (weights[..., None] * vectors, targets[..., None])
    return np.concatenate([vectors.mT @ operand for operand in operands], axis=2)


def _pack_upper_triangles(moments: np.ndarray) -> np.ndarray:
    """Pack each :func:`_moments` matrix into one row, omitting the redundant lower triangle."""
    rows, columns = np.triu_indices(moments.shape[1], m=moments.shape[2])
    return moments[:, None, rows, columns]


def _unpack_upper_triangles(triangles: np.ndarray, rank: int) -> np.ndarray:
    """Rebuild the moment matrices from the output of :func:`_pack_upper_triangles`."""
    rows, columns = np.triu_indices(rank, m=rank + 1)
    square = np.zeros((len(triangles), rank + 1, rank + 1))
    square[:, rows, columns] = square[:, columns, rows] = triangles[:, 0]
    return square[:, :rank]


def _solve(matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(matrices, rhs)
    except np.linalg.LinAlgError:
        # With extremely large ratings, rounding drops the ridge term and a matrix can be singular.
        return np.linalg.pinv(matrices) @ rhs


def _solve_moments(
    moments: np.ndarray, penalties: np.ndarray, global_gram: np.ndarray
) -> np.ndarray:
    rank = moments.shape[1]
    gram = moments[..., :rank] + global_gram
    gram[:, range(rank), range(rank)] += penalties[:, None]
    return _solve(gram, moments[..., rank:])[..., 0]


def _solve_dual(
    vectors: np.ndarray, weights: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Solve the dual ridge problem (one equation per cell) for keys with fewer cells than factors."""
    kernel = weights[..., None] * (vectors @ vectors.mT)
    diagonal = range(vectors.shape[1])
    kernel[:, diagonal, diagonal] += penalties[:, None]
    return (vectors.mT @ _solve(kernel, targets[..., None]))[..., 0]


def _table(messages: Iterable[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches(messages, _MESSAGES_ARROW_SCHEMA)


def _pack_messages(
    blocks: np.ndarray, codes: np.ndarray, values: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pack vectors or sums into messages of bounded size, splitting where the block changes."""
    size = max(1, _VALUES_PER_BATCH // math.prod(values.shape[1:]))
    for start in range(0, len(codes), size):
        dst_blocks, keys, chunk = (
            array[start : start + size] for array in (blocks, codes, values)
        )
        run_starts = np.flatnonzero(np.append(True, dst_blocks[1:] != dst_blocks[:-1]))
        columns = [
            dst_blocks[run_starts].astype(np.int32),
            np.full(len(run_starts), values.ndim == 3),
            _to_binary_array(
                [_serialise_codes(run) for run in np.split(keys, run_starts[1:])]
            ),
            _to_binary_array(
                [_serialise_values(run) for run in np.split(chunk, run_starts[1:])]
            ),
            pa.nulls(len(run_starts), pa.binary()),
        ]
        yield pa.record_batch(columns, schema=_MESSAGES_ARROW_SCHEMA)


def _to_binary_array(values: list[bytes]) -> pa.Array:
    """Build a binary array outside Arrow's memory pool, whose freed memory NumPy cannot reuse."""
    offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(values))]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


def _route_vectors(
    codes: np.ndarray, vectors: np.ndarray, blocks: np.ndarray, key_idx: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield messages that route the vector at each index in ``key_idx`` to its block."""
    size = max(1, _VALUES_PER_BATCH // vectors.shape[1])
    for start in range(0, len(key_idx), size):
        dst_blocks = blocks[start : start + size]
        indices = key_idx[start : start + size]
        yield from _pack_messages(
            dst_blocks, codes[indices], vectors.take(indices, axis=0)
        )


def _pack_vectors_with_routes(
    home: np.ndarray,
    codes: np.ndarray,
    vectors: np.ndarray,
    blocks: np.ndarray,
    key_idx: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Pack a block's vectors into rows of bounded size, each with its vectors' ``routes``."""
    size = max(1, _VALUES_PER_BATCH // vectors.shape[1])
    for row_idx, row in enumerate(_pack_messages(home, codes, vectors)):
        start = row_idx * size
        in_row = (start <= key_idx) & (key_idx < start + size)
        routes = pickle.dumps(
            (blocks[in_row], _downcast(key_idx[in_row].astype(int) - start))
        )
        yield pa.record_batch(
            [*row.columns[:-1], [routes]], schema=_MESSAGES_ARROW_SCHEMA
        )


def _serialise_codes(codes: np.ndarray) -> bytes:
    """Delta-encode the codes and group their bytes by significance to improve compression."""
    return np.diff(codes, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _deserialise_codes(data: pa.Buffer) -> np.ndarray:
    return (
        np.frombuffer(data, np.uint8).reshape(8, -1).T.ravel().view(np.int64).cumsum()
    )


def _serialise_values(values: np.ndarray) -> bytes:
    """Serialise doubles losslessly as a count, raw low bytes and compressed high bytes."""
    split = values.ravel().view(_SPLIT_DOUBLE_DTYPE)
    high_bytes = pa.compress(split["scale"].tobytes(), "zstd", asbytes=True)
    return b"".join([len(split).to_bytes(4), split["digits"].tobytes(), high_bytes])


def _deserialise_values(data: pa.Buffer) -> np.ndarray:
    split = np.empty(int.from_bytes(data[:4]), _SPLIT_DOUBLE_DTYPE)
    split["digits"] = np.frombuffer(
        data, _SPLIT_DOUBLE_DTYPE["digits"], len(split), offset=4
    )
    high_bytes = pa.decompress(data[4 + split["digits"].nbytes :], len(split), "zstd")
    split["scale"] = np.frombuffer(high_bytes, np.uint8)
    return split.view(float)


def _unpack_messages(
    messages: pa.Table | pa.RecordBatch, *shape: int, to: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each message's distinct codes and their values, reshaped to ``shape``.

    A 2-D shape selects partial sums; any other selects vectors. If ``to`` is set, only messages
    addressed to that block are read.
    """
    is_selected = np.asarray(messages["is_sum"]) == (len(shape) == 2)
    if to is not None:
        is_selected &= messages["block"].to_numpy() == to
    for row in np.flatnonzero(is_selected):
        codes = _deserialise_codes(messages["codes"][row].as_buffer())
        yield codes, _deserialise_values(messages["values"][row].as_buffer()).reshape(
            len(codes), *shape
        )


def _gather_vectors(
    messages: pa.Table, lookup_codes: np.ndarray, width: int
) -> np.ndarray:
    """Gather the vectors for ``lookup_codes``, which must be sorted, from the messages."""
    gathered = np.zeros((len(lookup_codes), width))
    for codes, vectors in (
        _unpack_messages(messages, width) if len(lookup_codes) else ()
    ):
        rows = np.searchsorted(lookup_codes, codes)
        is_match = lookup_codes.take(rows, mode="clip") == codes
        gathered[rows[is_match]] = vectors if is_match.all() else vectors[is_match]
    return gathered
