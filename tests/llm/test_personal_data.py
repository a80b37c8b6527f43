"""Patterns against plain regular expressions, and what the random field adds."""

from __future__ import annotations

import random
import re

import numpy as np

from meterwise.llm.personal_data import Field, Graph, find_personal_data, pattern_spans, train

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        total = sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_patterns_equal_plain_expressions():
    rng = random.Random(4)
    parts = ["a", "@", "@b.c", ".", "1", "12", "255", "-", " ", "+", "(", ")", "_", "é", "4111 1111 1111 1111", "+1 (255) 555-8013"]
    for _ in range(20000):  # invented strings of the patterns' own characters
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(16)))
        want = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if _valid(k, m[0])]
        assert pattern_spans(text) == want, text


def test_numbers_without_end():
    assert pattern_spans("0" * 5000 + "1.1.1.1 " + "9" * 5000 + ".1.1.1") == [("ip", 0, 5007)]


def _texts(rng, count):
    """Invented addresses and numbers between invented words."""
    for _ in range(count):
        digits = "".join(rng.choice("0123456789") for _ in range(7))
        yield rng.choice([
            f"so call +1 ({digits[:3]}) 555-{digits[3:]} now", f"mail x{digits}@mail.example.com or",
            f"host {digits[0]}.2.{digits[1:3]}.4 is", f"in {digits[:4]} there were {digits[:2]} of them", f"token={digits}ab",
        ])


def test_field_adds_what_looks_alike():
    rng = random.Random(1)
    field = train(list(_texts(rng, 400)))
    text = "ask (255) 555-8013 or in 1987 the 12 with token=99ab"
    assert [text[a:b] for (_, a, b) in Graph([text], [pattern_spans(text)]).likely_spans(field, 0.9)[0]] == ["(255) 555-8013"]


def test_messages_equal_enumeration_without_circles():
    rng = np.random.default_rng(0)
    graph = Graph(["1 2 3 x 2"], [[]])
    field = Field(rng.normal(size=(graph.shapes.shape[1], 5)), rng.normal(size=(5, 5)), rng.normal(size=(5, 5)))
    own, total = graph.shapes @ field.features, np.zeros((4, 5))
    for labels in np.ndindex(5, 5, 5, 5):
        score = sum(own[k, label] for k, label in enumerate(labels))
        score += sum(field.neighbours[labels[a], labels[b]] for a, b in graph.pairs)
        score += sum(field.similar[labels[a], labels[b]] for a, b in graph.alike)
        for k, label in enumerate(labels):
            total[k, label] += np.exp(score)
    assert np.allclose(graph.beliefs(field, 200), total / total.sum(1, keepdims=True), atol=0.01)


def test_tables(spark):
    rows = [(k, text) for k, text in enumerate(_texts(random.Random(2), 200))] + [(900, None), (901, ""), (902, "a 1" * 9000)]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, base int")
    got = {row.doc_id: [tuple(span) for span in row.base] for row in find_personal_data(frame).collect()}
    assert got == {number: pattern_spans(text or "") for number, text in rows}
    assert find_personal_data(frame.limit(0)).count() == 0
