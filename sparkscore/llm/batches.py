"""Executor-side helpers that convert Arrow batches of text to flat NumPy arrays of bytes, words and hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 20

_HASH_MULTIPLIER = 0x9E3779B97F4A7C13
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``max_bytes`` of ``text`` each, to bound a task's array sizes."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(
            run_start_mask((np.cumsum(sizes) - sizes) // max_bytes)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def substrings(values: np.ndarray, length: int) -> np.ndarray:
    """Return a sliding-window view whose element i is ``values[i : i + length]`` as a comparable byte string."""
    return np.ndarray(
        len(values) - length + 1,
        f"S{length * values.itemsize}",
        values,
        strides=(values.itemsize,),
    )


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``length`` values by repeatedly doubling the window size."""
    hashes = values.astype(np.uint64, copy=False)
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, 2 * width + 1, 1 << 64))
            + hashes[step:]
        )
        width += step
    return hashes * np.uint64(_HASH_MULTIPLIER)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in one flat array: row i is ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """View the bytes of a string or binary column as ``dtype`` values. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        offsets = np.frombuffer(
            column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset
        )
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        return cls(data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize)

    @classmethod
    def with_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> RaggedArray:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.append(0, np.cumsum(lengths, dtype=np.int64)))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        bounds = self.bounds.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each position in ``values``."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def to_binary(self) -> pa.Array:
        """Convert the rows to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts: word i is ``data[starts[i] : ends[i]]``; text t starts at word ``bounds[t]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> Words:
        """Split texts on the given ASCII separators, first lowercasing A-Z if ``lower`` is set."""
        flat = RaggedArray.of(texts)
        data = flat.values.tobytes().lower() if lower else flat.values.tobytes()
        in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[flat.bounds] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, flat.bounds))

    def hashes(self) -> RaggedArray:
        """Return 64-bit word hashes, one row per text. Words up to 16 bytes are read as two integers and mixed."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(
            len(self.data) + 9, "<u8", self.data + bytes(16), strides=(1,)
        )
        head = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        tail = (
            uint64_view[self.starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 8)]
        )
        hashes = _mix_bits(
            _mix_bits(_mix_bits(head) + lengths.astype(np.uint64)) ^ tail
        )
        long_idx = np.flatnonzero(lengths > 16)
        hashes[long_idx] = [
            xxhash.xxh3_64_intdigest(word)
            for word in self.stretches(long_idx, long_idx + 1)
        ]
        return RaggedArray(hashes, self.bounds)

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the text span for each half-open range ``[start, end)`` of word indices."""
        return [
            self.data[a:b]
            for a, b in zip(self.starts[starts].tolist(), self.ends[ends - 1].tolist())
        ]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 32)) * np.uint64(_HASH_MULTIPLIER)
    return values ^ (values >> 29)
