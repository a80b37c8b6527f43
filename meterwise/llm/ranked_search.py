"""The best documents for each query, by the words they share.

The index keeps, for blocks of a few megabytes of text, how much each word can add to each
document's score, with the largest such impact of every word. For the commonest words of a block it
also keeps what they reach together: the largest impact of one word among the documents that hold
the other. Two common words are seldom both strong in one document, so the bound of a pair lies
below the sum of their own largest impacts, and more documents can be passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.arrays import binaries, slices, spread, term_codes
from meterwise.llm.storage import stored

#: Text in a block of the index, and text of queries that is looked up in one pass.
BLOCK_BYTES = 4 << 20
QUERY_BYTES = 4 << 20
#: Words of a block whose pairs have bounds of their own. More make the index larger and queries faster.
PAIRED = 64

_INDEX = "doc_ids binary, terms binary, counts binary, places binary, impacts binary, tops binary, paired binary, joint binary"


def build_index(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Impacts of every word of every text, written to the shared folder, one row per block.

    A-Z are lowered; words are runs of letters, digits and characters beyond ASCII. A word that
    stands ``tf`` times among the ``n`` words of a document has the impact
    ``10**9 * tf // (1000 * tf + 8 * m)`` with ``m = 10 + 90 * n * N // L``, for ``N`` documents that
    have a word and ``L`` words in all.

    A block holds its documents' ids, the codes of its words in order, how many documents have each
    word, which ones, with what impact, and each word's largest impact; then its commonest words, and
    for each two of them the largest impact of the second where the first stands too.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    size = rows.select("text").mapInArrow(_sizes, "documents long, words long").agg(F.sum("documents"), F.sum("words")).first()
    total, words = size[0] or 0, size[1] or 0
    return stored(rows.mapInArrow(lambda batches: _indexed(batches, total, words), _INDEX), "ranked-index")


def search(index: DataFrame, queries: DataFrame, best: int = 10, query_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``best`` documents of each query: ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A document's score sums weight times impact over the different words of the query, for the weight
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` of a word in ``df`` of ``N`` documents. Only
    documents with a score above 0 are listed; of equal ones those with smaller ids come first, null
    before all. Rows of one query id, null included, are one query. Repeated documents are ranked each.
    """
    kind = queries.schema[query_id].dataType
    asked = queries.select(F.col(query_id).cast("string").alias("query"), F.col(text).cast("string").alias("text"))
    batches = max(1, -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES))
    total = index.select(F.sum(F.length("doc_ids")) / 8).first()[0] or 0
    found = None
    for batch in range(batches):
        part = _Queries(asked.where(F.pmod(F.xxhash64("query"), F.lit(batches)) == batch).toArrow())
        counts = index.select("terms", "counts").mapInArrow(
            lambda rows, terms=part.terms: _frequencies(rows, terms), "term int, count long"
        ).groupBy("term").agg(F.sum("count").alias("n")).toPandas()  # a row for each word of the queries
        part.weigh(counts["term"].to_numpy(), counts["n"].to_numpy(), int(total))
        hits = index.mapInArrow(lambda rows, part=part: _best(rows, part, best), "query string, doc_id long, score long")
        found = hits if found is None else found.unionByName(hits)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(F.col("query").cast(kind).alias(query_id), "rank", "doc_id", "score")


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in slices(batch.column("text"), BLOCK_BYTES):
            _, sizes = term_codes(batch.column("text").slice(first, last - first), codes=False)
            yield pa.RecordBatch.from_pydict({"documents": [int((sizes > 0).sum())], "words": [int(sizes.sum())]})


_NO_ID = np.iinfo(np.int64).min


def _indexed(batches: Iterator[pa.RecordBatch], total: int, words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in slices(batch.column("text"), BLOCK_BYTES):
            rows = batch.slice(first, last - first)
            codes, sizes = term_codes(rows.column("text"))
            filled = sizes > 0
            sizes = sizes[filled]
            if not len(sizes):
                continue
            document = np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort(codes, kind="stable")
            codes, document = codes[order], document[order]
            new_term = np.append(True, codes[1:] != codes[:-1])
            new = np.flatnonzero(new_term | np.append(True, document[1:] != document[:-1]))
            times, place = np.diff(new, append=len(codes)), document[new]
            length = 10 + np.array([90 * int(n) * total // words for n in sizes], np.int64)
            impacts = (10**9 * times // (1000 * times + 8 * length[place])).astype(np.int32)
            begins = np.flatnonzero(new_term[new])
            counts = np.diff(begins, append=len(new))
            paired = np.sort(np.argsort(-counts, kind="stable")[:PAIRED])
            columns = [
                rows.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)[filled],
                codes[new[begins]],
                counts.astype(np.int32),
                place.astype(np.int32),
                impacts,
                np.maximum.reduceat(impacts, begins),
                paired.astype(np.int32),
                _joint(paired, begins, counts, place, impacts, len(sizes)),
            ]
            yield pa.RecordBatch.from_arrays([binaries([x]) for x in columns], _INDEX.replace(" binary", "").split(", "))


def _joint(paired, begins, counts, place, impacts, size) -> np.ndarray:
    """For each two of the paired words, the largest impact of the second among the first's documents."""
    table = np.zeros((size, len(paired)), np.int32)
    lists = [slice(begins[term], begins[term] + counts[term]) for term in paired]
    for column, where in enumerate(lists):
        table[place[where], column] = impacts[where]
    return np.array([table[place[where]].max(0) for where in lists], np.int32)


def _frequencies(batches: Iterator[pa.RecordBatch], asked: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(asked), np.int64)
    for batch in batches:
        for terms, counts in zip(batch.column("terms"), batch.column("counts"), strict=True):
            at, known = _where(np.frombuffer(terms.as_buffer(), np.uint64), asked)
            total[known] += np.frombuffer(counts.as_buffer(), np.int32)[at[known]]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(asked)), pa.int32()), pa.array(total)], ["term", "count"])


def _where(terms: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each asked word among the words of a block, and whether it is there."""
    at = np.searchsorted(terms, asked)
    known = at < len(terms)
    known[known] = terms[at[known]] == asked[known]
    return at, known


class _Queries:
    """The different words of each query of a batch."""

    def __init__(self, rows: pa.Table):
        names = rows["query"].combine_chunks().dictionary_encode(null_encoding="encode")
        self.names = names.dictionary.to_pylist()
        codes, sizes = term_codes(rows["text"])
        self.terms, term = np.unique(codes, return_inverse=True)
        query = np.repeat(names.indices.to_numpy(zero_copy_only=False), sizes)
        pairs = np.unique(np.stack([query, term]), axis=1) if len(codes) else np.zeros((2, 0), np.int64)
        self.words = [pairs[1, pairs[0] == number] for number in range(len(self.names))]

    def weigh(self, term: np.ndarray, count: np.ndarray, total: int) -> None:
        held = np.zeros(len(self.terms), np.int64)
        held[term] = count
        self.weights = np.floor(1000 * np.log((2 * total + 2) / (2 * held + 1))).astype(np.int64)


def _best(batches: Iterator[pa.RecordBatch], queries: _Queries, best: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each query among all blocks of a task.

    What earlier blocks gave sets the score that documents of later ones must reach.
    """
    none = np.zeros(0, np.int64)
    kept = [(none, none) for _ in queries.words]
    for batch in batches:
        for row in batch.to_pylist():
            block = _Block(row, queries)
            for number, words in enumerate(queries.words):
                scores, ids = kept[number]
                least = int(scores[-1]) if len(scores) == best else 1
                documents, more = block.at_least(words, least)
                if len(documents):
                    scores, ids = np.append(scores, more), np.append(ids, block.doc_ids[documents])
                    order = np.lexsort((ids, -scores))[:best]
                    kept[number] = scores[order], ids[order]
    sizes = [len(scores) for scores, _ in kept]
    ids = np.concatenate([none, *[ids for _, ids in kept]])
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([name for name, size in zip(queries.names, sizes, strict=True) for _ in range(size)], pa.string()),
            pa.array(ids, mask=ids == _NO_ID),
            pa.array(np.concatenate([none, *[scores for scores, _ in kept]])),
        ],
        ["query", "doc_id", "score"],
    )


class _Block:
    """A block of the index, with the weights of a batch of queries."""

    def __init__(self, row: dict, queries: _Queries):
        def column(name, kind=np.int32):
            return np.frombuffer(row[name], kind)

        self.doc_ids = column("doc_ids", np.int64)
        self.places, self.impacts = column("places"), column("impacts")
        at, self.known = _where(column("terms", np.uint64), queries.terms)
        self.known &= queries.weights > 0
        at = np.where(self.known, at, 0)
        self.weights = queries.weights
        counts = column("counts").astype(np.int64)
        self.begins, self.counts = (np.cumsum(counts) - counts)[at], counts[at]
        self.tops = column("tops")[at] * queries.weights
        paired = column("paired")
        pair = np.minimum(np.searchsorted(paired, at), len(paired) - 1)
        self.pair = np.where(self.known & (paired[pair] == at), pair, -1)
        self.joint = column("joint").reshape(len(paired), len(paired))

    def bounds(self, words: np.ndarray) -> list[int]:
        """For each number of words, taken from the first on, the most that they add to any score.

        Two neighbours with a bound of their own may count together: the most they reach where both
        stand, or else the larger of the two alone.
        """
        most, tops, pairs, weights = [0], self.tops[words].tolist(), self.pair[words].tolist(), self.weights[words].tolist()
        for k, top in enumerate(tops):
            bound = most[k] + top
            if k and pairs[k] >= 0 and pairs[k - 1] >= 0:
                a, b = pairs[k - 1], pairs[k]
                both = weights[k] * int(self.joint[a, b]) + weights[k - 1] * int(self.joint[b, a])
                bound = min(bound, most[k - 1] + max(both, tops[k - 1], top))
            most.append(max(bound, most[k]))
        return most

    def at_least(self, words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that score ``least`` or more for a query's words."""
        words = words[self.known[words]]
        words = words[np.argsort(self.tops[words], kind="stable")]
        most = self.bounds(words)
        if most[-1] < least:
            return words[:0], words[:0]
        # Documents with none but the weakest words can't reach the score: only those of others are looked at.
        weak = int(np.searchsorted(most, least)) - 1
        strong = words[weak:]
        at = spread(self.begins[strong], self.counts[strong])
        gains = self.impacts[at] * np.repeat(self.weights[strong], self.counts[strong])
        scores = np.bincount(self.places[at], gains, len(self.doc_ids))  # whole numbers below 2**53
        documents = np.flatnonzero(scores)
        scores = scores[documents].astype(np.int64)
        for k in range(weak - 1, -1, -1):
            near = scores + most[k + 1] >= least
            documents, scores = documents[near], scores[near]
            if not len(documents):
                break
            where = slice(self.begins[words[k]], self.begins[words[k]] + self.counts[words[k]])
            places = self.places[where]
            at = np.minimum(np.searchsorted(places, documents), len(places) - 1)
            scores += np.where(places[at] == documents, self.impacts[where][at] * self.weights[words[k]], 0)
        good = scores >= least
        return documents[good], scores[good]
