"""The manifest against a tree built with plain lists."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from meterwise.llm.queries import verified_documents

_COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, tree string, place int"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _tree(nodes):
    """The top node, and for each leaf the runs on its way up with the leaf's place in them."""
    paths = [[] for _ in nodes]
    owners = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in owners[k]:
                    paths[leaf].append(([nodes[x] for x in run if x < k], [nodes[x] for x in run if x > k]))
        owners = [[leaf for k in run for leaf in owners[k]] for run in runs]
        nodes = [_hash(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], paths


def _expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees.append((own, *_tree([_leaf(r) for r in own])))
    root, above = _tree([subroot for _, subroot, _ in trees])
    out = []
    for (own, subroot, paths), upper in zip(trees, above, strict=True):
        for row, path in zip(own, paths, strict=True):
            claimed = row
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4]:
                claimed = (*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]))
            node = _leaf(claimed)
            for left, right in path + upper:
                node = _hash(*left, node, *right)
            beside = _hash(*[x for left, right in path + upper for x in left + right])
            out.append((row[0], _leaf(row), subroot, root, beside, node, node == root))
    return out


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 9, "": 1}, {"é": 600, "zz": 70, "a": 513, None: 3}])
def test_equals_a_tree_of_lists(spark, sizes):
    rng = random.Random(5)
    rows, number = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            number += rng.randrange(1, 4)
            rows.append((number, rng.choice(["s", None]), lang, rng.choice([5, None]), rng.choice(["Ab é", "low", "", None, "X" * 3000])))
    rows = rows if len(rows) == 1 else rows + rows[:2] + [(None, "s", rows[0][2], 1, "No id"), (None, "s", rows[0][2], 2, "No id")]
    rng.shuffle(rows)
    got = verified_documents(spark.createDataFrame([(*r, "x", 1) for r in rows], _COLUMNS))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(_expected(rows), key=str)


def test_empty_table(spark):
    assert verified_documents(spark.createDataFrame([], _COLUMNS)).count() == 0
