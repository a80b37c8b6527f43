"""Numpy views of Arrow text columns, and hashes of runs of symbols, for whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: White space that separates words: blank, and tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTE_CODES = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one array of UTF-8 bytes, and the offsets where each begins and
    ends (one more than there are texts). A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts take about ``most_bytes`` together; a longer text stands alone."""
    _, bounds = text_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray | None = None):
    """Start, end and text number of each word: a longest run of bytes inside one text for which
    ``inside`` (by byte value; anything but white space if not given) holds."""
    is_word = (~SPACES if inside is None else inside)[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(is_word[1:], is_word[:-1], out=edge[1:-1])
    edge[offsets] = True
    at = np.flatnonzero(edge)
    starts, ends = at[:-1], at[1:]
    keep = is_word[starts] if len(data) else np.zeros(0, bool)
    starts, ends = starts[keep], ends[keep]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


#: Bytes of words once A-Z are lowered: digits, letters and all beyond ASCII.
_TERM = np.zeros(256, bool)
_TERM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The different contents among pieces of bytes that follow each other, and which one each has."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    encoded = pa.Array.from_buffers(pa.large_binary(), max(len(bounds) - 1, 0), buffers).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A number for each of some words, which don't overlap and stand in order, equal only for equal
    words, and what the numbers stand for."""
    which, contents = pieces(data, np.stack([starts, ends], 1).ravel())
    return which[::2], contents


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of some words, which don't overlap and stand in order."""
    which, contents = word_numbers(data, starts, ends)
    codes = np.fromiter((xxhash.xxh3_64_intdigest(x.as_buffer()) for x in contents), np.uint64, len(contents))
    return codes[which]


def term_codes(column: pa.Array | pa.ChunkedArray, codes: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text (none if not asked for), and how many each text has.

    A-Z are lowered; words are runs of letters, digits and characters beyond ASCII.
    """
    data, offsets = text_bytes(column)
    data = np.where((data >= 0x41) & (data <= 0x5A), data + np.uint8(0x20), data)
    starts, ends, document = word_spans(data, offsets, _TERM)
    return word_codes(data, starts, ends) if codes else starts[:0], np.bincount(document, minlength=len(offsets) - 1)


def _power(name: str, factor: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of a factor, from its first power on."""
    if len(_powers.get(name, ())) < count:
        _powers[name] = np.multiply.accumulate(np.full(max(count, 1 << 16), factor, np.uint64))
    return _powers[name][:count]


#: Longest runs hashed by sums of powers. Some texts that repeat themselves at every scale, such as the
#: Thue-Morse sequence, have equal sums from about a thousand symbols on.
SUMMED = 256


class RunHashes:
    """64-bit hashes of any runs of a sequence of symbols: bytes, or codes of 64 bits.

    Equal runs have equal hashes; different ones share a hash about once in 2**64 pairs.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        codes = _BYTE_CODES[symbols] if symbols.dtype == np.uint8 else symbols
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(codes * _power("up", _BASE, len(symbols)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _power("down", _INVERSE, len(self.sums))
        hashes = mixed((self.sums[ends] - self.sums[starts]) * back[starts])
        for k in np.flatnonzero(ends - starts > SUMMED).tolist():
            hashes[k] = xxhash.xxh3_64_intdigest(np.ascontiguousarray(self.symbols[starts[k] : ends[k]]))
        return hashes

    def of_length(self, length: int) -> np.ndarray:
        """Hashes of all runs of one length, by where they start."""
        sums = self.sums[length:] - self.sums[: max(len(self.sums) - length, 0)]
        return mixed(sums * _power("down", _INVERSE, len(sums)))


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread each code over all 64 bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of all ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def binaries(parts: list[np.ndarray]) -> pa.Array:
    """Arrays as a column of binary values."""
    return pa.array([part.tobytes() for part in parts], pa.binary())
