"""Arrow and NumPy helpers for work inside a task, in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes(values: pa.Array) -> np.ndarray:
    """The bytes of each string or the elements of each list; 0 for a null."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return lengths.fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these lengths, each element's run and its place within that run."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - lengths_to_offsets(counts)[run]


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The strings' bytes end to end, without a copy, and their offsets in them."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The values cut into lists at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most `limit`, except that a heavier element stands alone."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, followed by the end of the last."""
    edges = np.ones(len(keys[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(edges)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    key: str,
    limit: int,
    weigh: Callable[[pa.RecordBatch], np.ndarray] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Cut rows that are sorted by `key` anew, into batches of whole groups that weigh about `limit`.

    A row weighs 1 unless `weigh` says otherwise. The caller bounds the size of a single group.
    """
    unfinished = None
    for batch in filter(len, batches):
        rows = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        starts = group_offsets(rows[key].to_numpy())[:-1]
        weights = np.diff(lengths_to_offsets(weigh(rows))[starts] if weigh else starts)
        for groups in iter_weighted_slices(weights, limit):
            yield rows[starts[groups.start] : starts[groups.stop]]
        unfinished = rows[starts[-1] :]
    if unfinished is not None:
        yield unfinished


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """The little-endian number made of the eight bytes from each position, and from the end; zeros follow."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """A cheap one-to-one mix of unsigned 64-bit numbers."""
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
