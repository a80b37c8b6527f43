"""Phrase search against plain comparison of all windows."""

from __future__ import annotations

import random
import re

import pytest

from meterwise.llm import phrase_index
from meterwise.llm.phrase_index import build_index, find_items


def _words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text)


def _expected(documents, items, window):
    out = {}
    for number, text in documents:
        words, hit, names = _words(text), set(), set()
        for item, passage in items:
            asked = _words(passage)
            length = min(window, len(asked))
            for first in range(len(asked) - length + 1 if asked else 0):
                for at in range(len(words) - length + 1):
                    if words[at : at + length] == asked[first : first + length]:
                        hit |= set(range(at, at + length))
                        names.add(str(item))
        out[number] = (len(words), len(hit), sorted(names))
    return out


@pytest.mark.parametrize("query_bytes", [8 << 20, 300])
def test_matches_all_windows(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(phrase_index, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(phrase_index, "QUERY_BYTES", query_bytes)
    rng = random.Random(8)
    vocabulary = ["a", "B", "ärger", "c1", "the"]

    def text(count):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n"]) for _ in range(count))

    items = [(k, text(rng.randrange(1, 14))) for k in range(25)] + [(30, None), (31, ""), (32, "..."), (3, "the the")]
    documents = [(k, text(rng.randrange(60)) + (rng.choice(items)[1] or "").upper()) for k in range(60)]
    documents += [(100, None), (101, ""), (102, "!?"), (103, "the")]
    index = build_index(spark.createDataFrame([(*row, "x") for row in documents], "doc_id long, text string, item string"))
    found = find_items(index, spark.createDataFrame(items, "item_id long, text string"), window=6)
    got = {row.doc_id: (row.n_words, row.n_hit, row["items"]) for row in found.collect()}
    assert got == _expected(documents, items, 6)


def test_near_matches(spark):
    def frame(rows, key):
        return spark.createDataFrame(rows, f"{key} long, text string")

    index = build_index(frame([(1, "x one two extra three four"), (2, "four one three two"), (3, "one two")], "doc_id"))
    found = {r.doc_id: r for r in find_items(index, frame([(9, "one two three four")], "item_id"), slack=1).collect()}
    assert (found[1].n_hit, found[1].near, found[2].near, found[3].near) == (0, ["9"], [], [])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], "doc_id long, item_id long, text string")
    assert find_items(build_index(none), some).count() == 0
    assert [(r.n_words, r.n_hit) for r in find_items(build_index(some), none).collect()] == [(2, 0)]
