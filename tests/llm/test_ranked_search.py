"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from meterwise.llm import ranked_search
from meterwise.llm.ranked_search import build_index, search


def _words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text)


def _expected(documents, queries, best=10):
    texts = [(number, Counter(_words(text))) for number, text in documents]
    texts = [(number, words) for number, words in texts if words]
    total, length = len(texts), sum(sum(words.values()) for _, words in texts)
    held = Counter(word for _, words in texts for word in words)
    asked = {}
    for name, text in queries:
        asked.setdefault(name, set()).update(_words(text))
    out = []
    for name, terms in asked.items():
        scores = []
        for number, words in texts:
            m = 10 + 90 * sum(words.values()) * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * words[t] // (1000 * words[t] + 8 * m))
                for t in terms
                if t in words
            )
            if score > 0:
                scores.append((-score, number is not None, number or 0, number))
        out += [(name, rank, number, -score) for rank, (score, _, _, number) in enumerate(sorted(scores)[:best], 1)]
    return out


def _found(spark, documents, queries, best=10):
    docs = spark.createDataFrame([(*row, "x", 1) for row in documents], "doc_id long, text string, query string, terms int")
    found = search(build_index(docs.repartition(3)), spark.createDataFrame(queries, "item_id long, text string"), best)
    return [tuple(row) for row in found.collect()]


@pytest.mark.parametrize(("seed", "query_bytes", "paired"), [(1, 4 << 20, 64), (2, 200, 5), (3, 4 << 20, 1)])
def test_equals_scoring_all_documents(spark, monkeypatch, seed, query_bytes, paired):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(ranked_search, "PAIRED", paired)
    rng = random.Random(seed)
    vocabulary = [f"W{k}é" for k in range(60)] + ["the", "OF", "and", "3"]

    def text(count):
        return "".join(vocabulary[min(int(rng.expovariate(0.12)), 63)] + rng.choice([" ", ", ", "\n"]) for _ in range(count))

    documents = [(k, text(rng.randrange(1, 60))) for k in range(500)]
    documents += documents[:30] + [(k, documents[7][1]) for k in range(600, 640)]
    documents += [(900, None), (901, ""), (902, "?!"), (None, documents[7][1]), (903, text(5000))]
    queries = [(k, text(rng.randrange(1, 30))) for k in range(25)]
    queries += [(30, None), (31, ""), (32, "unknown"), (33, documents[7][1]), (3, "w1é w2é"), (None, "the and")]
    assert sorted(_found(spark, documents, queries), key=str) == sorted(_expected(documents, queries), key=str)


def test_words_in_every_document_add_nothing(spark):
    documents = [(k, "a b") for k in range(2000)]
    assert _found(spark, documents, [(1, "a b")]) == []


def test_empty_tables(spark):
    assert _found(spark, [], [(1, "a")]) == []
    assert _found(spark, [(1, "a")], []) == []
