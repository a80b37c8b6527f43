"""Removes strings of bytes that an earlier document has too, found with suffix arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterwise.llm.arrays import text_bytes
from meterwise.llm.shared_windows import Comparison, remove_later_windows, removed_runs
from meterwise.llm.suffix_array import common_prefixes, suffix_array


def remove_repeated_strings(
    documents: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Drop each byte covered by a string of ``length`` bytes that also starts in a document with a
    smaller id. Strings are judged on the input, and overlaps count.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the longest
    removed runs: byte positions, end exclusive) and ``kept`` (the other bytes, which may cut a
    character). A null text is empty and texts shorter than ``length`` stay whole. Rows with equal
    ids don't count as smaller than each other; a null id is larger than all others. Other columns
    are left out.
    """
    how = Comparison(
        length=length,
        run=(length + 1) // 2,
        split=text_bytes,
        find_earlier=windows_seen_earlier,
        finish=_kept_bytes,
        columns="n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary",
    )
    return remove_later_windows(documents, how, doc_id, text)


def windows_seen_earlier(symbols: np.ndarray, sizes: np.ndarray, firsts: np.ndarray, length: int) -> np.ndarray:
    """By position: whether the ``length`` bytes from there on lie inside their stretch and also in
    one of a smaller document.

    In the suffix array of all stretches, equal windows are neighbours that share ``length``
    symbols or more, so each run of such neighbours has one smallest document.
    """
    stretch = np.repeat(np.arange(len(sizes)), sizes)
    text = np.ones(len(symbols) + len(sizes) + 1, np.int32)
    text[-1] = 0
    position = np.arange(len(symbols)) + stretch
    text[position] = symbols.astype(np.int32) + 2
    array = suffix_array(text)
    shared = common_prefixes(text, array)[array]
    owner = np.full(len(text), -1, np.int64)
    left = np.repeat(np.cumsum(sizes, dtype=np.int64), sizes) - np.arange(len(symbols))
    owner[position[left >= length]] = stretch[left >= length]
    starts = np.flatnonzero(shared < length)
    smallest = np.iinfo(np.int64).max
    first = np.where(owner[array] >= 0, firsts[owner[array]], smallest)
    least = np.repeat(np.minimum.reduceat(first, starts), np.diff(starts, append=len(array)))
    seen = np.zeros(len(text), bool)
    seen[array] = (least < first) & (owner[array] >= 0)
    return seen[position]


def _kept_bytes(_: pa.ChunkedArray, split: tuple, removed: np.ndarray) -> dict[str, pa.Array]:
    data, offsets = split
    counts, spans = removed_runs(removed, offsets)
    ends = np.append(0, np.cumsum(np.diff(offsets) - counts))
    kept = pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[~removed])]
    )
    return {"n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(counts), "spans": spans, "kept": kept}
