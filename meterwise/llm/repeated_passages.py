"""Removes passages of words that an earlier document has too, found by relative Lempel-Ziv
parsing."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterwise.llm.arrays import RunHashes, spread, text_bytes, word_codes, word_spans
from meterwise.llm.shared_windows import Comparison, remove_later_windows, removed_runs
from meterwise.llm.suffix_array import common_prefixes, suffix_array


def remove_repeated_passages(
    documents: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Drop each word covered by ``length`` consecutive words that also start in a document with a
    smaller id. Words are separated by ASCII white space and compared as they are; passages are
    judged on the input, and overlaps count.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the longest
    removed runs: word positions, end exclusive) and ``kept`` (the other words, joined by single
    blanks). A null text has no words and texts of fewer than ``length`` words stay whole. Rows
    with equal ids don't count as smaller than each other; a null id is larger than all others.
    Other columns are left out.
    """
    how = Comparison(
        length=length,
        run=(length + 1) // 2,
        split=_word_codes,
        find_earlier=factors_of_earlier,
        finish=_kept_words,
        columns="n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept string",
        codes=True,
    )
    return remove_later_windows(documents, how, doc_id, text)


def factors_of_earlier(codes: np.ndarray, sizes: np.ndarray, firsts: np.ndarray, length: int) -> np.ndarray:
    """By position: whether a window of ``length`` words that starts there lies inside a factor.

    Blocks of words are parsed in the order of their documents, against all blocks of smaller ones.
    From the left, each factor is the longest match with any of those blocks. What counts are
    factors of ``length`` words or more; a window across a factor's end may still match elsewhere,
    so parsing goes on with the first such window.
    """
    seen = np.zeros(len(codes), bool)
    if len(codes) < length:
        return seen
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    windows = spread(starts, np.maximum(sizes.astype(np.int64) - length + 1, 0))
    _, name_of, counts = np.unique(
        RunHashes(codes).of(windows, windows + length), return_inverse=True, return_counts=True
    )
    shared = np.zeros(len(codes), bool)
    shared[windows[counts[name_of] > 1]] = True
    blocks = np.flatnonzero(np.logical_or.reduceat(shared, starts))
    if not len(blocks):
        return seen
    at = spread(starts[blocks], sizes[blocks])
    matches = _longest_matches(codes[at], sizes[blocks], firsts[blocks], length)
    matched = np.flatnonzero(matches >= length)
    begins, nexts = matched.tolist(), (matched + matches[matched] - length + 1).tolist()
    factor = 0
    while factor < len(begins):
        seen[at[begins[factor] : nexts[factor]]] = True
        factor = bisect_left(begins, nexts[factor], factor + 1)
    return seen


def _longest_matches(codes: np.ndarray, sizes: np.ndarray, firsts: np.ndarray, length: int) -> np.ndarray:
    """By position: how many words from there to the end of the block a block of a smaller document
    has too. Only matches of ``length`` words or more are found.

    Among the sorted suffixes, the longest match is the nearest one of a smaller document, on either
    side. That takes a few numbers for each word, however often a text repeats itself.
    """
    block = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(np.cumsum(sizes, dtype=np.int64), sizes) - np.arange(len(codes))
    text = np.ones(len(codes) + len(sizes) + 1, np.int32)
    text[-1] = 0
    position = np.arange(len(codes)) + block
    text[position] = np.unique(codes, return_inverse=True)[1] + 2
    array = suffix_array(text)
    shared = common_prefixes(text, array)[array]
    document = np.full(len(text), np.iinfo(np.int64).max)
    document[position[left >= length]] = firsts[block[left >= length]]
    document = document[array]
    starts = np.flatnonzero(shared < length)
    shared[starts] = 0
    differ = np.minimum.reduceat(document, starts) < np.maximum.reduceat(document, starts)
    chosen = np.flatnonzero(np.repeat(differ, np.diff(starts, append=len(array))))
    documents, prefixes = document[chosen].tolist(), shared[chosen].tolist()
    before = _shared_with_smaller(documents, prefixes)
    after = _shared_with_smaller(documents[::-1], [*prefixes, 0][:0:-1])[::-1]
    longest = np.zeros(len(text), np.int64)
    longest[array[chosen]] = np.maximum(before, after)
    return np.minimum(longest[position], left)


def _shared_with_smaller(documents: list[int], prefixes: list[int]) -> list[int]:
    """For each suffix, the prefix it shares with the last one before it of a smaller document, given
    those that neighbours share."""
    found, smaller = [], []
    for document, prefix in zip(documents, prefixes, strict=True):
        while smaller and smaller[-1][0] >= document:
            prefix = min(prefix, smaller.pop()[1])
        found.append(prefix if smaller else 0)
        smaller.append((document, prefix))
    return found


def _word_codes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    starts, ends, document = word_spans(data, offsets)
    return word_codes(data, starts, ends), np.searchsorted(document, np.arange(len(offsets))), starts, ends


def _kept_words(column: pa.ChunkedArray, split: tuple, removed: np.ndarray) -> dict[str, pa.Array]:
    _, offsets, starts, ends = split
    counts, spans = removed_runs(removed, offsets)
    data = np.append(text_bytes(column)[0], np.uint8(0x20))
    sizes = np.where(removed, 0, ends - starts + 1)
    joined = data[spread(starts[~removed], sizes[~removed])]
    joined[np.cumsum(sizes[~removed]) - 1] = 0x20
    bounds = np.append(0, np.cumsum(sizes))[offsets]
    without_last = np.ones(len(joined), bool)
    filled = bounds[1:] > bounds[:-1]
    without_last[bounds[1:][filled] - 1] = False
    bounds = bounds - np.append(0, np.cumsum(filled))
    kept = pa.Array.from_buffers(
        pa.string(), len(counts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(joined[without_last])]
    )
    return {"n_words": pa.array(np.diff(offsets)), "n_removed": pa.array(counts), "spans": spans, "kept": kept}
