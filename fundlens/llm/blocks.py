"""Arrow and numpy helpers shared by the operators that work on blocks of rows.

Spark partitions, sorts and shuffles the rows; these helpers only cut what one
task receives into blocks of bounded size and expose text as byte arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = 0x9E3779B97F4A7C15


def text_blocks(
    batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Consecutive rows holding about ``max_bytes`` of text; a longer text is a block alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def key_blocks(
    batches: Iterable[pa.RecordBatch], key: str, max_bytes: int = 2 << 20
) -> Iterator[pa.Table]:
    """Blocks of rows sorted by ``key``, each cut where the key changes."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size < max_bytes:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(key).to_numpy()
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if last:
            yield table.slice(0, last)
            table = table.slice(last)
        held = table.to_batches()
        # A key larger than a block is looked at again only when it has doubled.
        size = 0 if last else -table.nbytes
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def byte_view(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all values back to back, offset of each value and the end); NULL is empty."""
    if isinstance(values, pa.ChunkedArray):
        values = pa.concat_arrays(values.chunks) if values.num_chunks else pa.array([], pa.binary())
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    where = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    if data is None or not len(values):
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[where[0] : where[-1]], where - where[0]


def as_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts that lie back to back in ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that their order is as good as random."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _ODD, np.uint64)
    down = np.full(size, pow(_ODD, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]`` that does not depend on the position."""
    up, down = _powers(1 << max(16, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def window_starts(offsets: np.ndarray, window: int) -> np.ndarray:
    """Every position from which ``window`` units fit into the same sequence."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.flatnonzero(np.arange(len(ends)) + window <= ends)


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For item i repeated ``counts[i]`` times: the item and the position in its run."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)


def star_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node reachable) that join the same nodes as the links a-b, one per node."""
    nodes, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = where[: len(a)], where[len(a) :]
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        ends = root[left], root[right]
        np.minimum.at(root, np.maximum(*ends), np.minimum(*ends))
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]
