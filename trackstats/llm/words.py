"""Words of Arrow text columns as 64-bit hashes, computed with NumPy on the raw UTF-8 bytes.

Hashing every word of a batch at once avoids one Python object per word. Texts are taken in chunks
of a few megabytes, so memory follows the longest single text and not the batch. NULL reads as the
empty text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def text_chunks(
    column: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets into them) for runs of rows of about ``max_bytes``.

    A single longer text forms a chunk of its own.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_codes(is_word: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit code per byte value, 0 for bytes outside words; A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if lower:
        codes[65:91] = codes[97:123]
    codes[~is_word] = 0
    return codes


def spaced_words() -> np.ndarray:
    """Codes under which a word is a run of bytes other than space and U+0009 to U+000D."""
    is_word = np.ones(256, bool)
    is_word[[32, 9, 10, 11, 12, 13]] = False
    return byte_codes(is_word)


def powers(count: int, step: np.uint64 = _STEP) -> np.ndarray:
    """step ** 0 to step ** (count - 1), modulo 2 ** 64."""
    out = np.full(max(count, 1), step, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Words:
    """Hashes words of byte chunks; keeps its tables of powers between chunks."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """(word hashes, word offsets per row, first byte of each word, byte after each word)."""
        if len(self.up) <= len(data):
            self.up = powers(len(data) + 1)
            self.down = powers(len(data) + 1, _STEP_BACK)
        coded = self.codes[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = coded != 0
        change = inside[1:] != inside[:-1]
        firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
        split = firsts[inside[firsts] & inside[firsts + 1]]
        edges = np.flatnonzero(change)
        starts, ends = edges[::2], edges[1::2]
        if len(split):
            starts = np.sort(np.concatenate([starts, split]))
            ends = np.sort(np.concatenate([ends, split]))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(coded * self.up[: len(data)], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * self.down[starts])
        return hashes, np.searchsorted(starts, offsets), starts, ends


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; all words as one when there are fewer."""
    if len(hashes) == 0:
        return hashes
    span = min(size, len(hashes))
    joined = np.full(len(hashes) - span + 1, span, np.uint64)
    for k in range(span):
        joined = joined * _STEP + hashes[k : len(hashes) - span + 1 + k]
    return mix(joined)
