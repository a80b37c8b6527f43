"""Writes a corpus as compressed token ids and reads it back.

A file set is a folder of two Parquet tables. ``lengths`` has the code length of each token id.
``blocks`` has the documents by ascending id, about two million tokens to a row:

- ``part`` and ``block``: the order of the blocks;
- ``doc_ids`` and ``sizes``: the documents in the block and their numbers of tokens;
- ``bits``: the ids in a canonical Huffman code, and ``offsets``: the bit where every 256th id
  starts, so that each block is decoded by itself and from any of these places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.arrays import binaries, slices
from meterwise.llm.huffman import Code, code_lengths
from meterwise.llm.storage import discard, stored
from meterwise.llm.tokens import encode

#: Text in a partition, and in a block. Larger blocks take less time, as each different piece of text in a
#: block is encoded once.
PART_BYTES = 24 << 20
BLOCK_BYTES = 8 << 20
#: Longest code, unless the number of different ids needs more.
LONGEST = 16

_RAW = "part int, block int, doc_ids binary, sizes binary, ids binary"


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, end_id: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text with a tokenizer file, end each document with ``end_id``, and write the ids
    in ascending document order below ``path``, which must not exist.

    A null text is empty and so has the end id alone. Rows with equal ids all stay, in the order of
    their texts. A null id comes first. Other columns are left out.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = rows.repartitionByRange(max(1, -(-total // PART_BYTES)), "doc_id").sortWithinPartitions("doc_id", "text")
    raw = stored(ordered.mapInArrow(lambda batches: _tokenized(batches, tokenizer, end_id), _RAW), "token-ids")
    counts = raw.select("sizes", "ids").mapInArrow(_counted, "id long, count long").groupBy("id").agg(F.sum("count").alias("n"))
    found = counts.toPandas()  # one row for each id of the vocabulary that occurs
    per_id = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    per_id[found["id"]] = found["n"]
    lengths = code_lengths(per_id, max(LONGEST, int(len(found)).bit_length()))
    spark = documents.sparkSession
    table = [(int(k), int(lengths[k])) for k in np.flatnonzero(lengths)]
    spark.createDataFrame(table, "id long, length int").coalesce(1).write.parquet(f"{path}/lengths")
    raw.mapInArrow(lambda batches: _packed(batches, lengths), _PACKED).write.parquet(f"{path}/blocks")
    discard(raw)


_PACKED = "part int, block int, doc_ids binary, sizes binary, n_tokens long, bits binary, offsets binary"


def read_token_files(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of the ids as little-endian 32-bit integers) and, if asked for,
    the ``ids`` themselves."""
    table = spark.read.schema("id long, length int").parquet(f"{path}/lengths").toPandas()
    lengths = np.zeros(int(table["id"].max()) + 1 if len(table) else 1, np.uint8)
    lengths[table["id"]] = table["length"]
    blocks = spark.read.schema(_PACKED).parquet(f"{path}/blocks")
    columns = "part int, block int, doc_id long, before long, n_tokens long, ids_crc32 long"
    decoded = blocks.mapInArrow(
        lambda batches: _unpacked(batches, lengths, ids), columns + ", ids array<int>" * ids
    )
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "part", "block", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("in_part")
    ).join(parts.select("part", before.alias("of_part")), "part")
    return decoded.join(starts, ["part", "block"]).select(
        "doc_id",
        (F.col("of_part") + F.col("in_part") + F.col("before")).alias("start"),
        "n_tokens",
        "ids_crc32",
        *["ids"] * ids,
    )


def _tokenized(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, block = TaskContext.get().partitionId(), 0
    for batch in batches:
        for first, last in slices(batch.column("text"), BLOCK_BYTES):
            rows = batch.slice(first, last - first)
            ids, sizes = encode(rows.column("text"), tokenizer)
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            kind = np.uint16 if ids.max() < 1 << 16 else np.uint32
            columns = [rows.column("doc_id").fill_null(_NO_ID).to_numpy(), (sizes + 1).astype(np.int32), ids.astype(kind)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), *(binaries([x]) for x in columns)],
                ["part", "block", "doc_ids", "sizes", "ids"],
            )
            block += 1


_NO_ID = np.iinfo(np.int64).min


def _ids(row: dict) -> np.ndarray:
    """The ids of a block, stored with 16 bits each if they all fit."""
    total = int(np.frombuffer(row["sizes"], np.int32).sum())
    return np.frombuffer(row["ids"], np.uint16 if len(row["ids"]) == 2 * total else np.uint32)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1, np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.bincount(_ids(row))
            if len(counts) > len(total):
                total, counts = counts, total
            total[: len(counts)] += counts
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "count"])


def _packed(batches: Iterator[pa.RecordBatch], lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    code = Code(lengths)
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1)
            ids = _ids(row.to_pylist()[0])
            bits, offsets = code.encode(ids)
            yield pa.RecordBatch.from_arrays(
                [*row.columns[:4], pa.array([len(ids)], pa.int64()), *(binaries([x]) for x in (bits, offsets))],
                ["part", "block", "doc_ids", "sizes", "n_tokens", "bits", "offsets"],
            )


def _unpacked(batches: Iterator[pa.RecordBatch], lengths: np.ndarray, with_ids: bool) -> Iterator[pa.RecordBatch]:
    code = Code(lengths)
    for batch in batches:
        for row in batch.to_pylist():
            doc_ids, sizes = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["sizes"], np.int32)
            words, offsets = np.frombuffer(row["bits"], np.uint32), np.frombuffer(row["offsets"], np.int64)
            ids = code.decode(words, offsets, row["n_tokens"]).astype("<u4")
            ends = np.cumsum(sizes, dtype=np.int64)
            sums = [zlib.crc32(ids[end - size : end]) for end, size in zip(ends, sizes, strict=True)]
            count = len(sizes)
            columns = {
                "part": pa.array([row["part"]] * count, pa.int32()),
                "block": pa.array([row["block"]] * count, pa.int32()),
                "doc_id": pa.array(doc_ids, mask=doc_ids == _NO_ID),
                "before": pa.array(ends - sizes),
                "n_tokens": pa.array(sizes.astype(np.int64)),
                "ids_crc32": pa.array(sums, pa.int64()),
            }
            if with_ids:
                bounds = pa.array(np.append(0, ends), pa.int32())
                columns["ids"] = pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)
