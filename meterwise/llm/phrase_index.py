"""A positional index of a corpus, and the test passages that occur in it.

The index keeps each document's postings together with those of its neighbours, in blocks of a few
megabytes of text, so building it needs no shuffle and a common word is never gathered in one place.
Test items are looked up in every block, a bounded batch of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.arrays import binaries, slices, spread, term_codes
from meterwise.llm.storage import stored

#: Text in a block of the index, and text of test items that is looked up in one pass.
BLOCK_BYTES = 4 << 20
QUERY_BYTES = 8 << 20

_INDEX = "part int, block int, doc_ids binary, sizes binary, terms binary, counts binary, positions binary"


def build_index(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings of every word of every text, written to the shared folder.

    A-Z are lowered; words are runs of letters, digits and characters beyond ASCII. One row per
    block: its documents and their numbers of words, the 64-bit codes of its different words in
    order, how often each occurs, and where: word positions in the block, ascending for each word.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return stored(rows.mapInArrow(_indexed, _INDEX), "phrase-index")


def find_items(
    index: DataFrame, items: DataFrame, window: int = 13, slack: int = 2, item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """Which windows of test items occur in which documents.

    A window is ``window`` consecutive words of an item; an item of fewer, but not none, is one
    window. Returns for every indexed document ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``items`` (sorted ids, as strings, of items with occurring windows) and ``near``
    (ids of further items with a window whose words all lie within ``slack`` words of their places).
    Null texts have no words; a null item id counts as an empty string, and rows with one id as one
    item.
    """
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(text).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = max(1, -(-size // QUERY_BYTES))
    found = None
    for batch in range(batches):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(batches)) == batch).toArrow()
        windows = _Windows(part, window)
        counts = index.select("terms", "counts").mapInArrow(
            lambda rows, terms=windows.terms: _frequencies(rows, terms), "term int, count long"
        ).groupBy("term").agg(F.sum("count").alias("n")).toPandas()  # a row for each word of the batch
        windows.rarest_first(counts["term"].to_numpy(), counts["n"].to_numpy())
        hits = index.mapInArrow(lambda rows, asked=windows: _hits(rows, asked, slack), _HITS)
        found = hits if found is None else found.unionByName(hits)
    if batches > 1:
        found = found.groupBy("part", "block", "row").agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("items")).alias("items"),
            F.flatten(F.collect_list("near")).alias("near"),
            F.flatten(F.collect_list("spans")).alias("spans"),
        )
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda so_far, span: F.struct(
            F.greatest(so_far["end"], span["end"]).alias("end"),
            (so_far["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(so_far["end"], span["start"]))).alias("n"),
        ),
    )
    return found.select(
        "doc_id",
        "n_words",
        covered["n"].alias("n_hit"),
        F.array_sort(F.array_distinct("items")).alias("items"),
        F.array_sort(F.array_except("near", "items")).alias("near"),
    )


_HITS = (
    "part int, block int, row int, doc_id long, n_words long, items array<string>, near array<string>, "
    "spans array<struct<start: long, end: long>>"
)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, block = TaskContext.get().partitionId(), 0
    for batch in batches:
        for first, last in slices(batch.column("text"), BLOCK_BYTES):
            rows = batch.slice(first, last - first)
            words, sizes = term_codes(rows.column("text"))
            order = np.argsort(words, kind="stable")
            words = words[order]
            new = np.flatnonzero(np.append(True, words[1:] != words[:-1])[: len(words)])
            columns = [
                rows.column("doc_id").fill_null(_NO_ID).to_numpy(),
                sizes.astype(np.int32),
                words[new],
                np.diff(new, append=len(words)).astype(np.int32),
                order.astype(np.int32),
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), *(binaries([x]) for x in columns)],
                ["part", "block", "doc_ids", "sizes", "terms", "counts", "positions"],
            )
            block += 1


_NO_ID = np.iinfo(np.int64).min


class _Windows:
    """All windows of a batch of items, with the places of their words."""

    def __init__(self, items: pa.Table, window: int):
        words, sizes = term_codes(items["text"])
        self.names = np.array(items["item"].to_pylist() or [""], object)
        self.terms, word_of = np.unique(words, return_inverse=True)
        count = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        self.item = np.repeat(np.arange(len(sizes)), count)
        begins = spread(np.cumsum(sizes) - sizes, count)
        self.length = np.minimum(sizes, window)[self.item]
        place = np.arange(window)[None, :].repeat(len(begins), 0)
        self.has = place < self.length[:, None]
        at = np.where(self.has, begins[:, None] + place, 0)
        # Every worker gets these, so they are kept small.
        self.term, self.place = (word_of[at] if len(begins) else at).astype(np.int32), place.astype(np.int16)

    def rarest_first(self, term: np.ndarray, count: np.ndarray) -> None:
        """Order each window's words by how often they occur in the whole index."""
        frequency = np.zeros(len(self.terms) + 1, np.int64)
        frequency[term] = count
        key = np.where(self.has, frequency[self.term], np.iinfo(np.int64).max)
        order = np.argsort(key, axis=1, kind="stable")
        self.term, self.place, self.has = (
            np.take_along_axis(x, order, 1) for x in (self.term, self.place, self.has)
        )


def _frequencies(batches: Iterator[pa.RecordBatch], asked: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(asked), np.int64)
    for batch in batches:
        for terms, counts in zip(batch.column("terms"), batch.column("counts"), strict=True):
            _, at, where = np.intersect1d(
                np.frombuffer(terms.as_buffer(), np.uint64), asked, assume_unique=True, return_indices=True
            )
            total[where] += np.frombuffer(counts.as_buffer(), np.int32)[at]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(asked)), pa.int32()), pa.array(total)], ["term", "count"])


def _hits(batches: Iterator[pa.RecordBatch], windows: _Windows, slack: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            doc_ids, sizes = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["sizes"], np.int32)
            ends = np.cumsum(sizes, dtype=np.int64)
            window, start, exact = _occurrences(row, windows, ends, slack)
            document = np.searchsorted(ends, start, "right")
            begin = start - (ends - sizes)[document]
            lists: dict[str, list] = {name: [[] for _ in sizes] for name in ("items", "near", "spans")}
            names = windows.names[windows.item[window]]
            for at, name, first, length, hit in zip(
                document.tolist(), names, begin.tolist(), windows.length[window].tolist(), exact.tolist(), strict=True
            ):
                lists["items" if hit else "near"][at].append(name)
                if hit:
                    lists["spans"][at].append({"start": first, "end": first + length})
            count = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["part"]] * count, pa.int32()),
                    pa.array([row["block"]] * count, pa.int32()),
                    pa.array(np.arange(count), pa.int32()),
                    pa.array(doc_ids, mask=doc_ids == _NO_ID),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(lists["items"], pa.list_(pa.string())),
                    pa.array(lists["near"], pa.list_(pa.string())),
                    pa.array(lists["spans"], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                ["part", "block", "row", "doc_id", "n_words", "items", "near", "spans"],
            )


def _occurrences(row: dict, windows: _Windows, ends: np.ndarray, slack: int):
    """Window, first word position and exactness of each match in one block.

    Starting with the postings of each window's rarest word, shifted to where the window would
    begin, each further word keeps the starts that have a posting of it near enough.
    """
    terms, counts = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["counts"], np.int32).astype(np.int64)
    positions = np.frombuffer(row["positions"], np.int32).astype(np.int64)
    first = np.cumsum(counts) - counts
    at = np.searchsorted(terms, windows.terms)
    known = at < len(terms)
    known[known] = terms[at[known]] == windows.terms[known]
    begin = np.where(known, np.append(first, 0)[at], 0)
    count = np.where(known, np.append(counts, 0)[at], 0)

    whole = (~windows.has | (count[windows.term] > 0)).all(1) if len(windows.item) else np.zeros(0, bool)
    asked = np.flatnonzero(whole)
    rarest = windows.term[asked, 0]
    window = np.repeat(asked, count[rarest])
    start = positions[spread(begin[rarest], count[rarest])] - windows.place[window, 0]
    total = int(ends[-1]) if len(ends) else 0
    document = np.searchsorted(ends, start, "right")
    fits = (start >= 0) & (start + windows.length[window] <= np.append(ends, 0)[document])
    window, start = window[fits], start[fits]
    exact = np.ones(len(window), bool)
    step = total + 1
    sorted_postings = np.repeat(np.arange(len(counts)), counts) * step + positions
    for k in range(1, windows.term.shape[1]):
        term = windows.term[window, k]
        goal = start + windows.place[window, k]
        place = np.searchsorted(sorted_postings, at[term] * step + goal)
        last = begin[term] + count[term]
        after = np.where(place < last, positions[np.minimum(place, len(positions) - 1)] - goal, step)
        before = np.where(place > begin[term], goal - positions[place - 1], step)
        away = np.where(windows.has[window, k], np.minimum(after, before), 0)
        exact &= away == 0
        near = away <= slack
        window, start, exact = window[near], start[near], exact[near]
    return window, start, exact
