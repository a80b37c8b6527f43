"""SimHash groups against plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from meterwise.llm import near_copies
from meterwise.llm.components import smallest_reachable
from meterwise.llm.near_copies import near_copy_groups


def _fingerprint(text, shingle=3):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", text)
    runs = [" ".join(words[k : k + shingle]) for k in range(max(len(words) - shingle + 1, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(links, nodes):
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("tile", [4, 8192])
def test_groups_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(near_copies, "TILE", tile)
    rng = random.Random(5)
    words = ["Ärger", "the", "THE", "of", "b", "c", "dd"]
    base = [[rng.choice(words) for _ in range(300)] for _ in range(4)]
    texts = [None, "", " \n", "one", "two words", "Two WORDS"]
    for _ in range(60):  # copies of invented texts with a few changed words
        copy = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(300)] = rng.choice(words)
        texts.append(rng.choice([" ", "\n"]).join(copy))
    rows = list(enumerate(texts))
    prints = {number: _fingerprint(text) for number, text in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    label = _groups(links, prints)
    frame = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, print int")
    got = {row.doc_id: (row.fingerprint, row.component_id) for row in near_copy_groups(frame).collect()}
    assert got == {number: (f"{prints[number]:016x}", label[number]) for number in prints}
    assert len(set(label.values())) < len(rows) - 20


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_paths_and_stars(spark):
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 540)]
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    rng.shuffle(links)
    label = _groups(links, {node for link in links for node in link})
    got = smallest_reachable(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {row.node: row.root for row in got} == {k: v for k, v in label.items() if k != v}
