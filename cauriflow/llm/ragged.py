"""Ragged arrays stored as flat values and offsets, used by tasks to process Arrow batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each value's 0-based position within its row, given the row lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def bounded_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges, each with at most `limit` values or a single oversized row."""
    start = 0
    while start < len(offsets) - 1:
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield start, stop
        start = stop


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]`. Text is UTF-8 bytes."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_rows(cls, rows: Sequence[Sequence[int]], dtype: type) -> "Ragged":
        values = np.fromiter(chain.from_iterable(rows), dtype)
        return cls(values, lengths_to_offsets([len(row) for row in rows]))

    @classmethod
    def from_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> "Ragged":
        """Group values into rows by `row_indices`, preserving their order within each row."""
        order = np.argsort(row_indices, kind="stable")
        return cls(
            values[order],
            lengths_to_offsets(np.bincount(row_indices, minlength=n_rows)),
        )

    @classmethod
    def from_arrow(cls, array: pa.Array) -> "Ragged":
        """Wrap non-null strings, binaries or numeric lists, zero-copy. Null elements become -1."""
        if pa.types.is_list(array.type):
            elements = (
                array.values.fill_null(-1) if array.values.null_count else array.values
            )
            values = elements.to_numpy()
            offsets = array.offsets.to_numpy().astype(np.int64)
        else:
            binary = array.cast(pa.large_binary())
            _, offset_buffer, value_buffer = binary.buffers()
            values = np.frombuffer(value_buffer or b"", np.uint8)
            offsets = np.frombuffer(
                offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset
            )
        return cls(values, offsets).between(0, len(array))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def between(self, start: int, stop: int) -> "Ragged":
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def slices(self, limit: int) -> Iterator["Ragged"]:
        return (
            self.between(*row_range)
            for row_range in bounded_ranges(self.offsets, limit)
        )

    def take(self, row_indices: np.ndarray) -> "Ragged":
        taken = Ragged.from_arrow(self.as_binary().take(row_indices))
        return Ragged(
            taken.values.view(self.values.dtype), taken.offsets // self.values.itemsize
        )

    def joined(self, boundaries: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of consecutive boundaries into one row."""
        return Ragged(self.values, self.offsets[boundaries])

    def as_binary(self) -> pa.Array:
        buffers = map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values))
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
