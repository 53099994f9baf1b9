"""Array views of text batches for vectorized NumPy processing on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Target bytes of text per slice, to limit task memory. A longer text is never split.
SLICE_BYTES = 1 << 19

# 2^64 divided by the golden ratio: an odd multiplier that spreads small numbers over all bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(count)` for each count in `counts`."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices that each cover about `size` bytes of `texts`."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)])]


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into batches with about `size` bytes of `text` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], size)
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column and any additional columns."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in slice_by_bytes(columns[0])
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_slices, return_type)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


class TextBuffer:
    """A contiguous buffer of newline-terminated texts. Text i is `raw[starts[i]:ends[i]]`."""

    def __init__(self, texts: list[bytes]):
        lengths = np.array([len(text) for text in texts], np.int64)
        self.raw = b"\n".join([*texts, b"\n" * 8])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths

    def eight_bytes(self) -> np.ndarray:
        """Return a zero-copy view of the eight bytes at each offset as a little-endian uint64."""
        return np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=1)


class WordSpans:
    """Offsets of words delimited by ASCII whitespace. Text i has words `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: TextBuffer):
        self._texts = texts
        self._inside = (texts.data != ord(" ")) & (
            texts.data - ord("\t") > ord("\r") - ord("\t")
        )
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.append(
            np.searchsorted(self.starts, texts.starts), len(self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = self._texts.eight_bytes()
        lengths = self.ends - self.starts

        def read_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return uint64_view[starts] << (
                64 - 8 * np.minimum(remaining_bytes, 8)
            ).view(np.uint64)

        hashes = mix64(
            read_chunks(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, n_tail_chunks)
        offsets = 8 * (concat_ranges(n_tail_chunks) + 1)
        tail_hashes = mix64(
            read_chunks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets)
        )
        np.add.at(hashes, word_idx, mix64(tail_hashes + offsets.view(np.uint64)))
        return hashes

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of space-terminated words, and their start offsets followed by its length."""
        data = self._texts.data.copy()
        keep_mask = self._inside.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return data[keep_mask].tobytes(), np.append(
            0, np.cumsum(self.ends - self.starts + 1)
        )
