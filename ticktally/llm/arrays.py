"""Arrow and NumPy helpers for what tasks do to whole batches of rows.

Many short lists are held as one flat array and their *bounds*: list ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd number nearest to 2**64 over the golden ratio, a common multiplier for hashing.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """The bounds of consecutive lists of these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element of the flat array, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + length)``, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of rows that are equal in all columns."""
    if not len(columns[0]):
        return np.zeros(1, np.int64)
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(np.concatenate([[True], changes, [True]]))


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a list into runs ``(start, end)`` that weigh under ``limit`` without their last item."""
    return pairwise(
        find_run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    )


def chunk_texts(texts: pa.Array, size: int) -> Iterator[slice]:
    """Runs of whole texts of about ``size`` bytes, which keep working arrays small."""
    return (
        slice(*run) for run in chunk_by_weight(pc.binary_length(texts).to_numpy(), size)
    )


def mix64(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit numbers, with the constants of SplitMix64."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def to_binary(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each list as one binary value, without a copy."""
    offsets = pa.array(bounds * flat.itemsize).cast(pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(flat))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary(values: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``to_binary``. Strings give their UTF-8 bytes."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def to_struct_lists(rows: int, owner: np.ndarray, **fields) -> pa.Array:
    """For each of ``rows`` rows, a list of its structs. ``owner`` must be sorted."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, structs)


def normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of each text, plus a final 0, and their bounds.

    Letters are in lower case, and whatever is neither a letter nor a digit is 0.
    """
    strings = texts.to_pylist()
    points = np.frombuffer("\0".join([*strings, ""]).encode("utf-32-le"), np.uint32)
    present = [*range(128), *np.unique(points[points > 127]).tolist()]
    folding = np.zeros(present[-1] + 1, np.uint32)
    folding[present] = [
        ord(char.lower()[0]) * char.isalnum() for char in map(chr, present)
    ]
    return folding.take(points), lengths_to_offsets(
        [len(string) + 1 for string in strings]
    )
