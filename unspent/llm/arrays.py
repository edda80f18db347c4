"""Hashing and ragged-array helpers for the NumPy code that runs inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one, so that every bit of the result looks random."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of consecutive runs with these lengths starts, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of the runs that `offsets` delimits, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all `range(start, start + length)`, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The indexes of the first row and of every row that differs from the one before it."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def is_member(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Whether each of some unsigned 64-bit integers is one of `members`. One look into a table settles most."""
    if not len(members):
        return np.zeros(len(values), bool)
    bits = len(members).bit_length() + 1
    slots, member_slots = (
        (own * GOLDEN_GAMMA >> 64 - bits).view(np.int64) for own in (values, members)
    )
    table = np.full(1 << bits, members[0])
    is_contested = np.zeros(1 << bits, bool)
    table[member_slots] = members
    displaced = np.flatnonzero(table.take(member_slots) != members)
    is_contested[member_slots[displaced]] = True
    result = table.take(slots) == values
    unsure = np.flatnonzero(is_contested.take(slots))
    result[unsure] |= pc.is_in(values[unsure], pa.array(members[displaced])).to_numpy(
        zero_copy_only=False
    )
    return result


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """The probabilities that have these log-odds."""
    return np.exp(-np.logaddexp(0, -margins))


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """An Arrow column with one list for each run of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """An Arrow column with one list for each row of `matrix`."""
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of one or more equally long lists, as a matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """An Arrow column with the bytes of each run of `values`."""
    bounds = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(values)]
    )


def binary_values(
    runs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the values of a `binary_array`."""
    runs = (runs.combine_chunks() if isinstance(runs, pa.ChunkedArray) else runs).cast(
        pa.large_binary()
    )
    bounds = np.frombuffer(runs.buffers()[1], np.int64, len(runs) + 1, runs.offset * 8)
    values = np.frombuffer(runs.buffers()[2], np.uint8)[bounds[0] : bounds[-1]].view(
        dtype
    )
    return (bounds - bounds[0]) // values.itemsize, values


def encode_delta_varints(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """An Arrow column with a few bytes for each run of integers: the steps between them, seven bits to a byte."""
    steps = values.astype(np.int64)
    firsts = offsets[:-1][np.diff(offsets) > 0]
    steps[1:] -= values[:-1].astype(np.int64, copy=False)
    steps[firsts] = values[firsts]
    if -64 <= steps.min(initial=0) and steps.max(initial=0) < 64:
        steps = steps.astype(np.int8)
        content = (steps << 1) ^ (steps >> 7)
    else:
        left = ((steps << 1) ^ (steps >> 63)).view(np.uint64)
        lengths = np.ones(len(steps), np.uint8)
        for bits in range(7, int(left.max()).bit_length(), 7):
            lengths += left >= 1 << bits
        starts = lengths_to_offsets(lengths)
        content = np.empty(starts[-1], np.uint8)
        places = starts[:-1]
        offsets = starts[offsets]
        while len(left):
            goes_on = left > 127
            content[places] = left.astype(np.uint8) | goes_on.view(np.uint8) << 7
            longer = np.flatnonzero(goes_on)
            left = left[longer] >> 7
            places = places[longer] + 1
    return binary_array(offsets, content)


def decode_delta_varints(
    runs: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the values that were `packed`."""
    offsets, content = binary_values(runs, np.uint8)
    if content.max(initial=0) < 128:
        steps = ((content >> 1) ^ -(content & 1)).view(np.int8)
    else:
        # Each byte takes in the earlier ones of its step. A mask marks those that lie 1, 2, ... bytes before another.
        goes_on, digits = content > 127, content & 127
        masks = [goes_on[:-1]]
        lasts = np.flatnonzero(~goes_on)
        while (mask := masks[-1][:-1] & masks[-1][1:]).any():
            masks.append(mask)
        coded = digits.astype(np.min_scalar_type(1 << min(7 * len(masks) + 6, 63)))
        for depth, mask in enumerate(masks, 1):
            coded[depth:] *= mask.view(np.uint8) * 127 + 1
            coded[depth:] |= digits[:-depth] * mask.view(np.uint8)
        coded = coded.take(lasts)
        steps = ((coded >> 1) ^ -(coded & 1)).view(f"i{coded.itemsize}")
        offsets = np.searchsorted(lasts, offsets)
    sums = lengths_to_offsets(steps)
    sums[1:] -= np.repeat(sums[offsets[:-1]], np.diff(offsets))
    return offsets, sums[1:]
