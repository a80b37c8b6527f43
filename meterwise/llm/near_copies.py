"""SimHash fingerprints of documents and the groups that near-copies form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.arrays import binaries, slices, spread, text_bytes, word_spans
from meterwise.llm.components import smallest_reachable
from meterwise.llm.storage import stored

#: Text fingerprinted at a time, fingerprints in a tile, pairs compared at a time, and parts of the tiles with
#: one number of ones.
PIECE_BYTES = 1 << 20
TILE = 8192
ROWS = 64
DEALT = 16


def near_copy_groups(
    documents: DataFrame, shingle: int = 3, radius: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's fingerprint and the smallest id it is linked to, directly or over others.

    Words are separated by ASCII white space, with A-Z in lower case. A fingerprint bit is 1 if it
    is set in over half of the 64-bit hashes of all ``shingle``-word runs, repeats included; a text
    of fewer words is one run, and one without words has fingerprint zero, like a null. Documents
    are linked if their fingerprints differ in at most ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, one row per
    row of the input, repeated ids too. Other columns are left out. A group in which all ids are
    null has a null ``component_id``.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    prints = stored(_printed(rows, shingle), "fingerprints")
    grouped = _grouped(prints.groupBy("print").agg(F.min("doc_id").alias("first")), radius)
    firsts = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.select("print", "root").join(firsts, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_near_copies(
    documents: DataFrame, key: Column, shingle: int = 3, radius: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The ``key`` of one row from each group that :func:`near_copy_groups` finds.

    It is the row with the smallest id, a null id coming last, and of those the one with the smallest
    key. Keys must differ between rows, also between repeated ones.
    """
    rows = documents.select(
        F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).cast("long").alias("id"), key.alias("key")).alias("doc_id"),
        F.col(text).cast("string").alias("text"),
    )
    firsts = _printed(rows, shingle).groupBy("print").agg(F.min("doc_id").alias("first"))
    return _grouped(firsts, radius).groupBy("root").agg(F.min("first").alias("first")).select("first.key")


def _printed(rows: DataFrame, shingle: int) -> DataFrame:
    """The fingerprint of each text as ``print``, beside its ``doc_id``."""
    schema = rows.select("doc_id", F.lit(0).cast("long").alias("print")).schema
    return rows.mapInArrow(lambda batches: _fingerprints(batches, shingle), schema)


def _grouped(different: DataFrame, radius: int) -> DataFrame:
    """Add the ``root`` of its group to each different fingerprint."""
    different = stored(different, "fingerprints")
    links = linked_fingerprints(different.select("print"), radius)
    roots = smallest_reachable(links, "left", "right").withColumnsRenamed({"node": "print"})
    return different.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [
            fingerprints(batch.column("text").slice(first, last - first), shingle)
            for first, last in slices(batch.column("text"), PIECE_BYTES)
        ]
        codes = np.concatenate([np.zeros(0, np.uint64), *prints]).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes)], ["doc_id", "print"])


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The SimHash of each text, as :func:`near_copy_groups` defines it."""
    data, offsets = text_bytes(texts)
    starts, ends, document = word_spans(data, offsets)
    sizes = ends - starts + 1
    joined = np.append(data, np.uint8(0x20))[spread(starts, sizes)]
    joined[np.cumsum(sizes) - 1] = 0x20
    joined[(joined >= 0x41) & (joined <= 0x5A)] += 0x20
    bounds = np.append(0, np.cumsum(sizes))

    words = np.bincount(document, minlength=len(texts))
    first_word = np.cumsum(words) - words
    runs = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
    begins = spread(first_word, runs)
    finishes = begins + np.repeat(np.minimum(words, shingle), runs)
    buffer, of_run = memoryview(joined), xxhash.xxh64_intdigest
    spans = zip(bounds[begins].tolist(), (bounds[finishes] - 1).tolist(), strict=True)
    hashes = np.fromiter((of_run(buffer[a:b], 42) for a, b in spans), np.uint64, len(begins))

    out = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(runs)
    if len(filled):
        at = (np.cumsum(runs) - runs)[filled]
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), at)
            out[filled] |= (2 * ones > runs[filled].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links that connect all fingerprints (``print``, each once) within ``radius`` bits.

    Fingerprints with equally many ones form tiles. Every pair of tiles whose counts differ by at
    most ``radius`` is compared in full; the others can't hold a link. Of each pair of tiles, only
    links that join parts not yet connected are returned, so a dense group doesn't give its square.
    """
    ones = F.bit_count("print")
    tiles = stored(
        prints.select("print", ones.alias("ones"))
        .groupBy("ones", F.pmod(F.xxhash64("print"), _tiles_per_count(prints)).alias("part"))
        .applyInArrow(_tiles, "ones int, tile long, prints binary"),
        "fingerprints",
    )
    # Most fingerprints have about 32 ones, so the tiles that meet there are dealt out once more.
    dealt = F.pmod(F.xxhash64("tile"), F.lit(DEALT)).cast("int")
    right = tiles.select(F.col("ones").alias("meets"), dealt.alias("hand"), F.col("tile").alias("other"), F.col("prints").alias("others"))
    left = tiles.withColumn("meets", F.explode(F.sequence("ones", F.col("ones") + radius)))
    left = left.withColumn("hand", F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1))))
    pairs = left.join(right, ["meets", "hand"]).where((F.col("ones") < F.col("meets")) | (F.col("tile") <= F.col("other")))
    return pairs.select("prints", "others").mapInArrow(
        lambda batches: _links(batches, radius), "left long, right long"
    )


def _tiles_per_count(prints: DataFrame) -> int:
    """Parts in which the fingerprints of one count of ones are gathered: a tenth of all fall on the
    commonest count, so that each part is about one tile."""
    return max(1, prints.count() // (8 * TILE))


def _tiles(table: pa.Table) -> pa.Table:
    prints = np.sort(table["print"].to_numpy())
    parts = np.split(prints, range(TILE, len(prints), TILE))
    return pa.table(
        {
            "ones": pa.array([table["ones"][0].as_py()] * len(parts), pa.int32()),
            "tile": pa.array([int(part[0]) for part in parts], pa.int64()),
            "prints": binaries(parts),
        }
    )


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for mine, theirs in zip(batch.column("prints"), batch.column("others"), strict=True):
            left = np.frombuffer(mine.as_buffer(), np.uint64)
            right = np.frombuffer(theirs.as_buffer(), np.uint64)
            a, b = connecting_links(left, right, radius)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["left", "right"]
            )


def connecting_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two tiles: each fingerprint with the first one of its part, as seen here."""
    names, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    of_left, of_right = place[: len(left)], place[len(left) :]
    label = np.arange(len(names))
    for first in range(0, len(left), ROWS):
        rows = left[first : first + ROWS, None]
        row, column = np.nonzero(np.bitwise_count(rows ^ right[None, :]) <= radius)
        label = _merged(label, of_left[first + row], of_right[column])
    moved = np.flatnonzero(label != np.arange(len(names)))
    return names[moved], names[label[moved]]


def _merged(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the parts that links connect; a part is named by its smallest member."""
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return label
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            further = label[label]
            if (further == label).all():
                break
            label = further
