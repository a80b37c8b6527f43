"""Finds personal data by patterns, and by a skip-chain conditional random field around them.

The patterns find well-formed addresses and numbers. The random field adds tokens that look like
them. Its tokens are those with a digit or an at sign. Neighbouring tokens share a potential, and so
do equal or similar ones anywhere in a document, so what is clear in one place decides the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
_EDGE = ".,;:!?\"'"

Span = tuple[str, int, int]


def find_personal_data(
    documents: DataFrame, most_training: int = 2000, sure: float = 0.9, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Spans of personal data in every text, as code points, end exclusive.

    Patterns, leftmost and without overlaps for each kind: ``email``; ``ip``, four numbers up to
    255; ``card``, 16 to 19 digits that pass the Luhn test; ``phone``, a plus and 8 to 15 digits.
    The random field adds tokens that are of a kind with probability ``sure`` or more and don't
    touch a span of the patterns. It is trained on what the patterns find in at most
    ``most_training`` texts with a digit or at sign, those with the smallest hashes.

    Returns ``doc_id`` and the lists ``base`` and ``added``, by kind and start. A null text has
    none. Other columns are left out.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    asked = rows.where(F.col("text").rlike("[0-9@]")).withColumn("pick", F.xxhash64("doc_id", "text"))
    last = asked.select("pick").distinct().orderBy("pick").limit(most_training).agg(F.max("pick")).first()[0]
    sample = asked.where(F.col("pick") <= F.lit(last)).dropDuplicates(["pick"]).select("text") if last is not None else asked.select("text")
    field = train(sorted(row.text for row in sample.collect()))  # at most ``most_training`` texts
    spans = "array<struct<kind: string, start: long, end: long>>"
    return rows.mapInArrow(lambda batches: _found(batches, field, sure), f"doc_id long, base {spans}, added {spans}")


def _found(batches: Iterator[pa.RecordBatch], field: Field, sure: float) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        texts = [value.as_py() or "" for value in batch.column("text")]
        base = [pattern_spans(text) for text in texts]
        added = [[] for _ in texts]
        asked = [k for k, text in enumerate(texts) if _TOKEN.search(text)]
        if field.trained and asked:
            graph = Graph([texts[k] for k in asked], [base[k] for k in asked])
            for k, spans in zip(asked, graph.likely_spans(field, sure), strict=True):
                added[k] = spans
        columns = [
            pa.array([[dict(zip(("kind", "start", "end"), span, strict=True)) for span in spans] for spans in found], kind)
            for found in (base, added)
        ]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "base", "added"])


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start. Each takes time in proportion to the text."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        rest = _DOMAIN.match(text, at) if start < at else None
        if rest:
            found.append(("email", start, rest.end()))
            free = rest.end()
        else:
            free = max(free, start)
        at = text.find("@", max(at + 1, free))
    if re.search("[0-9]", text):
        for match in _IP.finditer(text):
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in match[0].split("."))):
                found.append(("ip", *match.span()))
        found += [("card", *match.span()) for match in _CARD.finditer(text) if _is_card(match[0])]
        for match in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append(("phone", *match.span()))
    return found


def _is_card(text: str) -> bool:
    """16 to 19 digits whose Luhn sum ends in 0."""
    digits = [int(c) for c in text if c.isdigit()] if len(text) < 40 else []
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


#: Shape features of a token: yes or no each.
_TESTS = [
    re.compile(pattern)
    for pattern in (
        "@", r"@.+\.", r"^\(?[0-9]", r"^[0-9.]+$", r"^[0-9]+$", r"^[0-9()-]+$", "[A-Za-z]", r"^\([0-9]{3}\)$",
        r"^[0-9]{3}-[0-9]{4}$", r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$", r"^[0-9]{4}$", r"^[0-9]{13,19}$", "[=:/\"]", r"^\+?[0-9]{1,3}$",
    )
]


@dataclass(frozen=True)
class Field:
    """Weights of the random field; label 0 is no personal data, the others are ``KINDS``."""

    features: np.ndarray
    neighbours: np.ndarray
    similar: np.ndarray

    @property
    def trained(self) -> bool:
        return bool(self.features.any())


class Graph:
    """The tokens of many documents, and the pairs that share a potential."""

    def __init__(self, texts: list[str], base: list[list[Span]]):
        self.document, self.spans, self.texts, shapes = [], [], texts, []
        label, pairs, alike = [], [], []
        self.count = len(texts)
        for number, (text, found) in enumerate(zip(texts, base, strict=True)):
            last_like: dict[str, int] = {}
            before = None
            for match in _TOKEN.finditer(text):
                token = match[0].strip(_EDGE)
                start = match.start() + match[0].find(token)
                node = len(label)
                self.document.append(number)
                self.spans.append((start, start + len(token)))
                shapes.append([bool(test.search(token)) for test in _TESTS])
                kinds = [KINDS.index(k) + 1 for k, a, b in found if a < start + len(token) and start < b]
                label.append(kinds[0] if kinds else 0)
                if before is not None and not text[before : match.start()].strip():
                    pairs.append((node - 1, node))
                before = match.end()
                for like in {token.lower(), re.sub("[^0-9a-z@]", "", token.lower())}:
                    if like in last_like and last_like[like] != node:
                        alike.append((last_like[like], node))
                    last_like[like] = node
        self.label = np.array(label, np.int64)
        self.shapes = np.column_stack([np.array(shapes, float).reshape(-1, len(_TESTS)), np.ones(len(label))])
        self.pairs = np.array(pairs, np.int64).reshape(-1, 2)
        self.alike = np.array(sorted(set(alike)), np.int64).reshape(-1, 2)

    def beliefs(self, field: Field, rounds: int = 20) -> np.ndarray:
        """Probability of each label for each token, by loopy message passing.

        All edges send their messages at once, each way, half mixed with the last ones; it ends when
        they settle or after ``rounds``.
        """
        own = self.shapes @ field.features
        edges = np.concatenate([self.pairs, self.alike])
        source, target = np.concatenate([edges, edges[:, ::-1]]).T if len(edges) else np.zeros((2, 0), np.int64)
        forth = np.concatenate([np.repeat(field.neighbours[None], len(self.pairs), 0), np.repeat(field.similar[None], len(self.alike), 0)])
        shared = np.concatenate([forth, forth.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), len(KINDS) + 1))
        total = own.copy()
        for _ in range(rounds if len(source) else 0):
            sent = (total[source] - messages[back])[:, :, None] + shared
            top = sent.max(1)
            new = top + np.log(np.exp(sent - top[:, None]).sum(1))
            new = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))
            moved, messages = np.abs(new - messages).max(), new
            total = own.copy()
            np.add.at(total, target, messages)
            if moved < 1e-3:
                break
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)

    def likely_spans(self, field: Field, sure: float) -> list[list[Span]]:
        """By document: tokens outside known spans that are of a kind; neighbours of one kind join."""
        found: list[list[Span]] = [[] for _ in range(self.count)]
        if not len(self.label):
            return found
        beliefs = self.beliefs(field)
        kind = beliefs.argmax(1)
        follows = set(map(tuple, self.pairs.tolist()))
        chosen = np.flatnonzero((kind > 0) & (beliefs.max(1) >= sure) & (self.label == 0))
        last = -2
        for node in chosen.tolist():
            spans, (start, end) = found[self.document[node]], self.spans[node]
            if last == node - 1 and (last, node) in follows and kind[last] == kind[node]:
                start = spans.pop()[1]
            spans.append((KINDS[kind[node] - 1], start, end))
            last = node
        return [sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1])) for spans in found]


def train(texts: list[str], steps: int = 300, rate: float = 0.5) -> Field:
    """Fit the weights to what the patterns find, by the likelihood of each token's label given those
    of the tokens that share a potential with it."""
    size = len(KINDS) + 1
    graph = Graph(texts, [pattern_spans(text) for text in texts])
    field = Field(np.zeros((len(_TESTS) + 1, size)), np.zeros((size, size)), np.zeros((size, size)))
    if not graph.label.any():
        return field
    truth = np.eye(size)[graph.label]

    def around(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        before, after = np.zeros_like(truth), np.zeros_like(truth)
        np.add.at(before, edges[:, 1], truth[edges[:, 0]])
        np.add.at(after, edges[:, 0], truth[edges[:, 1]])
        return before, after

    near, like = around(graph.pairs), around(graph.alike)
    for _ in range(steps):
        score = graph.shapes @ field.features + near[0] @ field.neighbours + near[1] @ field.neighbours.T
        score += like[0] @ field.similar + like[1] @ field.similar.T
        chance = np.exp(score - score.max(1, keepdims=True))
        error = (truth - chance / chance.sum(1, keepdims=True)) / len(truth)
        decay = 1 - 1e-4
        field = Field(
            decay * field.features + rate * 5 * graph.shapes.T @ error,
            decay * field.neighbours + rate * (near[0].T @ error + error.T @ near[1]),
            decay * field.similar + rate * (like[0].T @ error + error.T @ like[1]),
        )
    return field
