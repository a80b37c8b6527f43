"""Finds every window of consecutive symbols that an earlier document has too.

A symbol is a byte or a word. Sending every window of every document through a shuffle would
multiply the corpus by the window length. Instead each window is named by its anchor, the least
hash among the shorter runs inside it. Equal windows have equal anchors, and neighbouring windows
mostly share one, so a document falls into stretches of windows with one anchor each:

1. Documents are grouped into chunks of a few megabytes. Each chunk asks, with 32 bits for each
   anchor, which of its anchors other documents have.
2. It sends only the stretches with such anchors, each different one once, to the shard that
   collects the anchor. They are stored in the shared folder.
3. The shard compares the stretches it got and answers, for each, whether a smaller document
   contains it, and else which of its windows smaller documents have.
4. The chunk turns the answers into removed runs of its documents.

A passage that many documents share gives each its own stretch, because stretches reach into what
surrounds it. For anchors with many different stretches, chunks therefore send the hashes of single
windows with their smallest documents. Spark finds the smallest of all for each window, so that such an
anchor is spread over many tasks.

Elsewhere, a hash only decides what is compared or which equal strings are sent once. Its 64 bits make
a wrong match as unlikely as a disk error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.arrays import RunHashes, binaries, spread
from meterwise.llm.storage import stored

#: Text in a chunk, and symbols that are hashed or compared at a time.
CHUNK_BYTES = 3 << 20
PIECE = 1 << 20
#: Different stretches of an anchor, summed over chunks, that one shard compares at most.
MOST_STRETCHES = 4096

_LAST_ID = np.iinfo(np.int64).max

#: Takes a chunk's texts; returns its symbols (bytes or 64-bit codes), where each document's
#: symbols begin and end, and for words the byte positions of their starts and ends.
Split = Callable[[pa.ChunkedArray], tuple]
#: Takes symbols of stretches one after the other, their lengths, the smallest document of each,
#: and the window length; returns by symbol whether a window starts there that a stretch of a
#: smaller document has.
FindEarlier = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]
#: Takes texts, what Split gave for them, and whether each symbol goes; returns output columns.
Finish = Callable[[pa.ChunkedArray, tuple, np.ndarray], dict[str, pa.Array]]


@dataclass(frozen=True)
class Comparison:
    """How documents are cut into symbols, compared and rewritten."""

    length: int
    run: int
    split: Split
    find_earlier: FindEarlier
    finish: Finish
    columns: str
    codes: bool = False


def remove_later_windows(documents: DataFrame, how: Comparison, doc_id: str, text: str) -> DataFrame:
    """One row per document with the columns of ``how``; see the module for the steps."""
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, -(-total // CHUNK_BYTES))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    by_chunk, most = rows.groupBy("chunk"), MOST_STRETCHES

    asked = by_chunk.applyInArrow(
        lambda table: _ask(table, how, chunks), "chunk long, shard long, anchors binary, more binary"
    )
    known = asked.groupBy("shard").applyInArrow(
        lambda table: _tell_repeated(table, most), "chunk long, shard long, repeated binary, common binary"
    )
    sent = stored(
        by_chunk.cogroup(known.groupBy("chunk")).applyInArrow(
            lambda table, answers: _send(table, answers, how, chunks), _SENT
        ),
        "shared-windows",
    )
    answers = (
        sent.where("shard is not null")
        .select("chunk", "shard", "symbols", "sizes", "firsts")
        .groupBy("shard")
        .applyInArrow(lambda table: _judge(table, how), "chunk long, shard long, whole binary, earlier binary")
    )
    windows = (
        sent.where("shard is null")
        .select("chunk", "windows", "lowest")
        .mapInArrow(_each_window, "chunk long, window long, low long")
    )
    least = windows.groupBy("window").agg(F.min("low").alias("least"))
    smaller = windows.join(least, "window").where("least < low").select("chunk", "window", "least")
    uses = sent.select("chunk", "shard", "sizes", "used", "used_at", "windows", "lowest")
    both = uses.unionByName(answers, allowMissingColumns=True).unionByName(smaller, allowMissingColumns=True)
    return by_chunk.cogroup(both.groupBy("chunk")).applyInArrow(
        lambda table, found: _rewrite(table, found, how), f"doc_id long, {how.columns}"
    )


_SENT = (
    "chunk long, shard long, symbols binary, sizes binary, firsts binary, "
    "used binary, used_at binary, windows binary, lowest binary"
)


def _in_order(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A chunk's documents by id, and their ids; a missing id comes last and counts as largest."""
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return table, table["doc_id"].fill_null(_LAST_ID).to_numpy()


def _stretches(symbols: np.ndarray, offsets: np.ndarray, how: Comparison):
    """Anchor, first window, number of windows and content hash of each stretch of windows that
    have one anchor and lie in one document."""
    room = np.minimum(np.diff(offsets), how.length - 1)
    whole = np.ones(len(symbols) + 1, bool)
    whole[spread(offsets[1:] - room, room)] = False
    parts = []
    for first in range(0, len(symbols) - how.length + 1, PIECE):
        piece = symbols[first : first + PIECE + how.length - 1]
        hashes = RunHashes(piece)
        anchors = _least(hashes.of_length(how.run), how.length - how.run + 1)
        inside = whole[first : first + len(anchors)]
        edge = np.ones(len(anchors) + 1, bool)
        edge[1:-1] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])
        at = np.flatnonzero(edge)
        starts, ends = at[:-1][inside[at[:-1]]], at[1:][inside[at[:-1]]]
        parts.append((anchors[starts], starts + first, ends - starts, hashes.of(starts, ends + how.length - 1)))
    if not parts:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none.astype(np.uint64)
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _shards(anchors: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Each anchor's shard, and the 32 bits that tell it apart there."""
    return (anchors >> np.uint64(32)) % np.uint64(shards), anchors.astype(np.uint32)


def _dealt(anchors: np.ndarray, shards: int):
    """For each shard that gets any of the anchors: its number and their positions."""
    shard, _ = _shards(anchors, shards)
    order = np.argsort(shard, kind="stable")
    at = np.flatnonzero(np.diff(shard[order], prepend=np.uint64(shards)))
    return [(int(shard[part[0]]), part) for part in np.split(order, at[1:]) if len(part)]


def _ask(table: pa.Table, how: Comparison, shards: int) -> pa.Table:
    table, _ = _in_order(table)
    symbols, offsets, *_ = how.split(table["text"])
    anchors, _, _, contents = _stretches(symbols, offsets, how)
    anchors, different = np.unique(anchors[np.unique(contents, return_index=True)[1]], return_counts=True)
    dealt, (_, names) = _dealt(anchors, shards), _shards(anchors, shards)
    chunk = table["chunk"][0].as_py()
    return pa.table(
        {
            "chunk": pa.array([chunk] * len(dealt), pa.int64()),
            "shard": pa.array([shard for shard, _ in dealt], pa.int64()),
            "anchors": binaries([names[part] for _, part in dealt]),
            "more": binaries([np.repeat(names[part], different[part] - 1) for _, part in dealt]),
        }
    )


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The arrays in a column of binaries as one, and where each begins and ends."""
    parts = [np.frombuffer(value.as_buffer(), kind) for value in column]
    offsets = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(part) for part in parts], out=offsets[1:])
    return np.concatenate([np.zeros(0, kind), *parts]), offsets


def _tell_repeated(table: pa.Table, most: int) -> pa.Table:
    """Which anchors several chunks ask about, and the places of those with over ``most`` different
    stretches. Each chunk asks about an anchor once, and names it again for each further stretch."""
    anchors, offsets = _joined(table["anchors"], np.uint32)
    order = np.argsort(anchors)
    same = np.flatnonzero(anchors[order][1:] == anchors[order][:-1])
    repeated = np.zeros(len(anchors), bool)
    repeated[order[same]] = repeated[order[same + 1]] = True
    bits = [np.packbits(part) for part in np.split(repeated, offsets[1:-1])]
    names, counts = np.unique(np.append(anchors, _joined(table["more"], np.uint32)[0]), return_counts=True)
    common = np.isin(anchors, names[counts > most])
    places = [np.flatnonzero(part).astype(np.int32) for part in np.split(common, offsets[1:-1])]
    return (
        table.select(["chunk", "shard"])
        .append_column("repeated", binaries(bits))
        .append_column("common", binaries(places))
    )


def _send(table: pa.Table, answers: pa.Table, how: Comparison, shards: int) -> pa.Table:
    table, ids = _in_order(table)
    symbols, offsets, *_ = how.split(table["text"])
    anchors, starts, counts, contents = _stretches(symbols, offsets, how)
    names, name_of = np.unique(anchors, return_inverse=True)
    elsewhere, common = np.zeros(len(names), bool), np.zeros(len(names), bool)
    bits = dict(zip(answers["shard"].to_pylist(), answers["repeated"], strict=True))
    places = dict(zip(answers["shard"].to_pylist(), answers["common"], strict=True))
    for shard, part in _dealt(names, shards):
        packed = np.frombuffer(bits[shard].as_buffer(), np.uint8)
        elsewhere[part] = np.unpackbits(packed, count=len(part))
        common[part[np.frombuffer(places[shard].as_buffer(), np.int32)]] = True
    document = np.searchsorted(offsets, starts, "right") - 1
    lowest, highest = np.full(len(names), len(ids)), np.full(len(names), -1)
    np.minimum.at(lowest, name_of, document)
    np.maximum.at(highest, name_of, document)
    keep = np.flatnonzero(((elsewhere | (lowest < highest)) & ~common)[name_of])

    _, first_use, use_of = np.unique(contents[keep], return_index=True, return_inverse=True)
    different = keep[first_use]
    columns: dict[str, list] = {name: [] for name in ("shard", "symbols", "sizes", "firsts", "used", "used_at")}
    by_content = np.argsort(use_of, kind="stable")
    use_counts = np.bincount(use_of, minlength=len(different))
    use_starts = np.cumsum(use_counts) - use_counts
    for shard, part in _dealt(anchors[different], shards):
        chosen = different[part]
        sizes = counts[chosen] + how.length - 1
        uses = keep[by_content[spread(use_starts[part], use_counts[part])]]
        columns["shard"].append(shard)
        columns["symbols"].append(symbols[spread(starts[chosen], sizes)])
        columns["sizes"].append(sizes.astype(np.int32))
        columns["firsts"].append(ids[document[chosen]])
        columns["used"].append(use_counts[part].astype(np.int32))
        columns["used_at"].append(starts[uses].astype(np.uint32))
    in_common = common[name_of]
    single = spread(starts[in_common], counts[in_common])
    if len(single):
        hashes = RunHashes(symbols).of(single, single + how.length).view(np.int64)
        windows, first = np.unique(hashes, return_index=True)
        columns["shard"].append(None)
        for name in ("symbols", "sizes", "firsts", "used", "used_at"):
            columns[name].append(windows[:0])
    rows = len(columns["shard"])
    alone = [windows, ids[np.searchsorted(offsets, single[first], "right") - 1]] if len(single) else []
    none = [np.zeros(0, np.int64)] * (rows - bool(alone))
    return pa.table(
        {
            "chunk": pa.array([table["chunk"][0].as_py()] * rows, pa.int64()),
            "shard": pa.array(columns.pop("shard"), pa.int64()),
            **{name: binaries(parts) for name, parts in columns.items()},
            "windows": binaries(none + alone[:1]),
            "lowest": binaries(none + alone[1:]),
        }
    )


def _each_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, windows, lowest in zip(*batch.columns, strict=True):
            windows, lowest = (np.frombuffer(column.as_buffer(), np.int64) for column in (windows, lowest))
            chunks = np.full(len(windows), chunk.as_py())
            yield pa.RecordBatch.from_arrays([*map(pa.array, (chunks, windows, lowest))], ["chunk", "window", "low"])


def _judge(table: pa.Table, how: Comparison) -> pa.Table:
    """For each stretch: whether a document smaller than the chunk's first one has it whole, and
    which of its windows documents have that are smaller than all that have it whole.

    Only stretches with a common anchor can share a window, so they are compared in batches of
    whole anchors, without those whose anchor comes with one stretch only.
    """
    kind = np.uint64 if how.codes else np.uint8
    symbols, _ = _joined(table["symbols"], kind)
    sizes, offsets = _joined(table["sizes"], np.int32)
    firsts, _ = _joined(table["firsts"], np.int64)
    ends = np.cumsum(sizes, dtype=np.int64)
    starts = ends - sizes
    hashes = RunHashes(symbols)
    contents = hashes.of(starts, ends)
    anchors = _least(hashes.of_length(how.run), how.length - how.run + 1)[starts]
    order = np.lexsort((firsts, contents, anchors))
    new = np.ones(len(order), bool)
    new[1:] = (contents[order][1:] != contents[order][:-1]) | (anchors[order][1:] != anchors[order][:-1])
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    different = order[new]

    anchor = anchors[different]
    edge = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    members = np.diff(edge, append=len(anchor))
    compared = np.flatnonzero(np.repeat(members > 1, members))
    before = np.cumsum(sizes[different[compared]], dtype=np.int64)
    batch = np.repeat(before[np.searchsorted(anchor[compared], np.unique(anchor[compared]))] // PIECE,
                      members[members > 1]) if len(compared) else before
    earlier = np.zeros(len(symbols), bool)
    for part in np.split(compared, np.flatnonzero(np.diff(batch)) + 1):
        if len(part):
            chosen = different[part]
            at = spread(starts[chosen], sizes[chosen])
            earlier[at] = how.find_earlier(symbols[at], sizes[chosen], firsts[chosen], how.length)
    source = different[which]
    answer = earlier[spread(starts[source], sizes[source])]
    cuts = np.append(0, ends)[offsets]
    return table.select(["chunk", "shard"]).append_column(
        "whole", binaries([np.packbits(part) for part in np.split(firsts[source] < firsts, offsets[1:-1])])
    ).append_column("earlier", binaries([np.packbits(part) for part in np.split(answer, cuts[1:-1])]))


def _rewrite(table: pa.Table, found: pa.Table, how: Comparison) -> pa.Table:
    table, ids = _in_order(table)
    split = how.split(table["text"])
    symbols, offsets = split[:2]
    change = np.zeros(len(symbols) + 1, np.int64)
    halves: dict[int, dict] = {}
    single = _later_windows(found, symbols, offsets, ids, how)
    np.add.at(change, single, 1)
    np.add.at(change, single + how.length, -1)
    for row in found.filter(pc.is_valid(found["shard"])).to_pylist():
        halves.setdefault(row["shard"], {}).update({k: v for k, v in row.items() if v is not None})
    for row in halves.values():
        sizes = np.frombuffer(row["sizes"], np.int32).astype(np.int64)
        whole = np.unpackbits(np.frombuffer(row["whole"], np.uint8), count=len(sizes)).astype(bool)
        earlier = np.unpackbits(np.frombuffer(row["earlier"], np.uint8), count=int(sizes.sum()))
        at = np.frombuffer(row["used_at"], np.uint32).astype(np.int64)
        used = np.frombuffer(row["used"], np.int32)
        of = np.repeat(np.arange(len(sizes)), used)
        user = ids[np.searchsorted(offsets, at, "right") - 1]
        later = whole[of] | (user > user[np.cumsum(used) - used][of])
        np.add.at(change, at[later], 1)
        np.add.at(change, at[later] + sizes[of[later]], -1)
        at, of = at[~later], of[~later]
        windows = np.flatnonzero(earlier[spread((np.cumsum(sizes) - sizes)[of], sizes[of])])
        hit = spread(at, sizes[of])[windows]
        np.add.at(change, hit, 1)
        np.add.at(change, hit + how.length, -1)
    removed = np.cumsum(change[:-1]) > 0
    return pa.table({"doc_id": table["doc_id"], **how.finish(table["text"], split, removed)})


def _later_windows(found: pa.Table, symbols: np.ndarray, offsets: np.ndarray, ids: np.ndarray, how: Comparison) -> np.ndarray:
    """Where windows start that were sent one by one and that a smaller document has."""
    sent = found.filter(pc.and_(pc.is_null(found["shard"]), pc.is_valid(found["windows"])))
    windows, lowest = _joined(sent["windows"], np.int64)[0], _joined(sent["lowest"], np.int64)[0].copy()
    if not len(windows):
        return windows
    smaller = found.filter(pc.is_valid(found["window"]))
    lowest[np.searchsorted(windows, smaller["window"].to_numpy())] = smaller["least"].to_numpy()
    sizes = np.diff(offsets)
    at = spread(offsets[:-1], np.maximum(sizes - how.length + 1, 0))
    hashes = RunHashes(symbols).of(at, at + how.length).view(np.int64)
    place = np.minimum(np.searchsorted(windows, hashes), len(windows) - 1)
    user = np.repeat(ids, np.maximum(sizes - how.length + 1, 0))
    return at[(windows[place] == hashes) & (lowest[place] < user)]


def removed_runs(removed: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Removed symbols of each document, and its longest runs of them, from its own start on."""
    edge = np.zeros(len(removed) + 1, bool)
    edge[1:-1] = removed[1:] != removed[:-1]
    edge[offsets] = True
    at = np.flatnonzero(edge)
    starts, ends = at[:-1], at[1:]
    keep = removed[starts]
    starts, ends = starts[keep], ends[keep]
    document = np.searchsorted(offsets, starts, "right") - 1
    totals = np.append(0, np.cumsum(removed))
    spans = pa.StructArray.from_arrays(
        [pa.array(starts - offsets[document]), pa.array(ends - offsets[document])], ["start", "end"]
    )
    bounds = np.searchsorted(document, np.arange(len(offsets)))
    return totals[offsets[1:]] - totals[offsets[:-1]], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)
