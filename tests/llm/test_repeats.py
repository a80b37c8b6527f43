"""Repeated strings and passages against plain enumerations of all windows."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest

from hard_texts import thue_morse
from meterwise.llm import shared_windows
from meterwise.llm.repeated_passages import factors_of_earlier, remove_repeated_passages
from meterwise.llm.repeated_strings import remove_repeated_strings
from meterwise.llm.suffix_array import common_prefixes, suffix_array


def _without_later_windows(documents, length):
    """Each document's symbols that no window starting in a smaller document covers."""
    smallest = {}
    for number, symbols in documents:
        for at in range(len(symbols) - length + 1):
            window = tuple(symbols[at : at + length])
            smallest[window] = min(smallest.get(window, number), number)
    kept = {}
    for number, symbols in documents:
        gone = [False] * len(symbols)
        for at in range(len(symbols) - length + 1):
            if smallest[tuple(symbols[at : at + length])] < number:
                gone[at : at + length] = [True] * length
        kept[number] = [s for s, g in zip(symbols, gone, strict=True) if not g]
    return kept


def _texts(letters, seed):
    """Invented texts cut from a few shared ones, with copies, repetitions, a null and an empty one."""
    rng = random.Random(seed)
    shared = ["".join(rng.choice(letters) for _ in range(400)) for _ in range(5)]
    rows = []
    for number in range(80):
        first, second = rng.choice(shared), rng.choice(shared)
        start = rng.randrange(400)
        middle = "".join(rng.choice(letters) for _ in range(rng.randrange(60)))
        rows.append((number, first[start : start + rng.randrange(200)] + middle + second[: rng.randrange(90)]))
    return [*rows, (90, None), (91, ""), (92, "a " * 300), (93, "a " * 200), (94, rows[3][1])]


@pytest.fixture(autouse=True)
def _small_chunks(monkeypatch):
    monkeypatch.setattr(shared_windows, "CHUNK_BYTES", 3000)


@pytest.mark.parametrize("length", [50, 12])
def test_strings_match_enumeration(spark, length):
    rows = _texts("aäb ", 3)
    frame = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, kept string")
    got = {row.doc_id: row for row in remove_repeated_strings(frame, length).collect()}
    want = _without_later_windows([(number, (text or "").encode()) for number, text in rows], length)
    assert {number: bytes(row.kept) for number, row in got.items()} == {k: bytes(v) for k, v in want.items()}
    for number, text in rows:
        row, data = got[number], (text or "").encode()
        assert row.n_bytes == len(data) and row.n_removed == sum(s.end - s.start for s in row.spans)
        for span in row.spans:
            data = data[: span.start] + b"\0" * (span.end - span.start) + data[span.end :]
        assert data.replace(b"\0", b"") == bytes(row.kept)


@pytest.mark.parametrize("length", [20, 6])
def test_passages_match_enumeration(spark, length):
    rows = _texts(["a ", "b\n", "ä c ", "b  "], 4)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {row.doc_id: row for row in remove_repeated_passages(frame, length).collect()}
    words = [(number, re.findall("[^\x20\x09-\x0d]+", text or "")) for number, text in rows]
    want = _without_later_windows(words, length)
    assert {number: row.kept for number, row in got.items()} == {k: " ".join(v) for k, v in want.items()}
    assert all(got[number].n_words == len(found) for number, found in words)
    assert any(row.n_removed for row in got.values())


@pytest.mark.parametrize("remove", [remove_repeated_strings, remove_repeated_passages])
def test_empty_table_and_missing_ids(spark, remove):
    assert remove(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = " ".join(f"w{n}" for n in range(80))
    frame = spark.createDataFrame([(None, text), (5, text), (5, text)], "doc_id long, text string")
    removed = sorted((row.doc_id or 99, row.n_removed > 0) for row in remove(frame).collect())
    assert removed == [(5, False), (5, False), (99, True)]


@pytest.mark.parametrize("remove", [remove_repeated_strings, remove_repeated_passages])
def test_a_common_line_is_not_gathered_in_one_place(spark, monkeypatch, remove):
    rng, tables = random.Random(6), []
    line = " ".join(f"l{n}" for n in range(12))
    words = [(n, [*(f"a{rng.random()}" for _ in range(9)), *line.split(), f"b{n}"]) for n in range(300)]
    frame = spark.createDataFrame([(n, " ".join(text)) for n, text in words], "doc_id long, text string")
    monkeypatch.setattr(shared_windows, "MOST_STRETCHES", 20, raising=False)
    store = shared_windows.stored
    monkeypatch.setattr(shared_windows, "stored", lambda *given: tables.append(store(*given)) or tables[-1])
    length = 10 if remove is remove_repeated_passages else 30
    got = {row.doc_id: row.kept for row in remove(frame, length).collect()}
    if remove is remove_repeated_passages:
        want = {number: " ".join(kept) for number, kept in _without_later_windows(words, length).items()}
    else:
        texts = [(number, " ".join(text).encode()) for number, text in words]
        want = {number: bytes(kept) for number, kept in _without_later_windows(texts, length).items()}
    assert got == want
    sizes = tables[0].where("shard is not null").selectExpr("shard", "length(sizes) / 4 as n").groupBy("shard").sum("n")
    assert max((row[1] for row in sizes.collect()), default=0) < 100


def test_a_text_that_repeats_one_line_takes_little_memory():
    line = np.random.default_rng(1).integers(1, 2**63, 26, dtype=np.uint64)
    codes, sizes = np.tile(line, 400), np.array([26 * 100, 26 * 300])
    tracemalloc.start()
    seen = factors_of_earlier(codes, sizes, np.array([1, 2]), 50)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.flatnonzero(seen).tolist() == list(range(26 * 100, 26 * 400 - 49))
    assert most < 1000 * len(codes)


def test_suffix_arrays_match_sorting():
    rng = np.random.default_rng(0)
    for _ in range(300):
        size = rng.integers(0, 900 if _ % 20 == 0 else 40)
        text = np.append(rng.integers(1, rng.integers(2, 5), size), 0)
        array = suffix_array(text)
        assert array.tolist() == sorted(range(len(text)), key=lambda at: text[at:].tolist())
        shared = common_prefixes(text, array)
        for before, after in zip(array[:-1], array[1:], strict=True):
            same = 0
            while text[before + same] == text[after + same]:
                same += 1
            assert shared[after] == same


@pytest.mark.parametrize("size", [1024, 4096])
def test_texts_with_equal_sums(spark, size):
    first, second = thue_morse("ab", size)
    common = " ".join(f"w{k}" for k in range(49))
    rows = [(1, f"{common} {first}"), (2, f"{common} {second}"), (3, first), (4, second * 2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {row.doc_id: row.kept for row in remove_repeated_passages(frame).collect()}
    assert got == dict(rows)
    want = _without_later_windows([(number, text.encode()) for number, text in rows], 50)
    assert {row.doc_id: bytes(row.kept) for row in remove_repeated_strings(frame).collect()} == {k: bytes(v) for k, v in want.items()}
