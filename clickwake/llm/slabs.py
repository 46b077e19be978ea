"""Cache-sized NumPy buffers of whole texts, for operators that process text at the byte level."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from clickwake.llm.rows import encode_utf8

# Target buffer size. Texts are never split, so a longer text gets its own buffer.
TEXT_BUFFER_BYTES = 1 << 18


@dataclass(frozen=True)
class TextBuffer:
    """Consecutive texts from a batch, where text ``first_row + i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions that fall in each text. ``positions`` must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each byte position. ``positions`` must be sorted in ascending order."""
        return np.repeat(np.arange(len(self)), self.count(positions))

    def between(self, lower: str, upper: str) -> np.ndarray:
        """Return a mask of the bytes between ``lower`` and ``upper``, inclusive."""
        return self.data - np.uint8(ord(lower)) <= ord(upper) - ord(lower)

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != ord(" ")) & ~self.between("\t", "\r")

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the maximal true runs in ``mask``. Runs never cross text boundaries."""
        continues = np.zeros(len(mask) + 1, bool)
        continues[1:-1] = mask[1:] & mask[:-1]
        continues[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues[:-1]),
            np.flatnonzero(mask & ~continues[1:]) + 1,
        )


def iter_text_buffers(texts: pa.Array) -> Iterator[TextBuffer]:
    """Split a batch of texts into buffers, treating nulls as empty texts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(
            row + 1,
            int(np.searchsorted(offsets, offsets[row] + TEXT_BUFFER_BYTES, "right"))
            - 1,
        )
        yield TextBuffer(
            row,
            data[offsets[row] : offsets[end]],
            offsets[row : end + 1] - offsets[row],
        )
        row = end


def per_text(
    func: Callable[[TextBuffer], pa.Array], result_type: str, text: str
) -> Column:
    """Apply ``func`` to each text buffer in an Arrow UDF, returning a column with one value per text."""

    @arrow_udf(result_type)
    def map_buffers(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(buffer) for buffer in iter_text_buffers(texts)])

    return map_buffers(encode_utf8(text))


def to_arrow_strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from consecutive slices of ``data`` with the given lengths."""
    offsets = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by an integer key to about ``batch_size`` rows, never splitting a key across batches."""
    pending = None
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            chunk = batch.slice(start, batch_size)
            pending = chunk if pending is None else pa.concat_batches([pending, chunk])
            keys = pending[key].to_numpy()
            if last_key_start := int(np.searchsorted(keys, keys[-1])):
                yield pending.slice(0, last_key_start)
                pending = pending.slice(last_key_start)
    if pending is not None:
        yield pending
