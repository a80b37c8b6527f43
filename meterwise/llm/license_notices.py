"""Licences that texts name, in notices and in identifier tags.

One automaton looks for the phrases of all notices and for the tag that introduces a licence
expression. Expressions are evaluated with two stacks, one for values and one for operators.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of notices, and the licence that each stands for.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "all rights reserved": "proprietary",
    "gnu affero general public license": "agpl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}

#: How freely a text may be used, from 0 to 1, by the first part of a licence's name. Others count as 0.
FREEDOM = {
    "agpl": 0.3, "apache": 1.0, "bsd": 1.0, "cc0": 1.0, "cc-by": 0.9, "cc-by-nc": 0.1, "cc-by-nd": 0.1, "cc-by-sa": 0.4,
    "epl": 0.6, "gpl": 0.4, "isc": 1.0, "lgpl": 0.6, "mit": 1.0, "mpl": 0.6, "proprietary": 0.0, "public-domain": 1.0,
    "unlicense": 1.0, "zlib": 1.0,
}

_TAG = "spdx license identifier"
_TAG_WORDS = 3
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NAME = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_BINDS = {"or": 1, "and": 2, "with": 3}

#: Each byte of a word in lower case, and a blank for every other one.
_AS_WORDS = bytes(
    value + 32 if 65 <= value <= 90 else value if 48 <= value <= 57 or 97 <= value <= 122 or value >= 128 else 32
    for value in range(256)
)

_FOUND = (
    "doc_id long, n_words long, notices array<struct<start: long, phrase: string, label: string, freedom: double>>, "
    "expressions array<struct<start: long, labels: array<string>, freedom: double>>"
)


def find_licenses(
    documents: DataFrame, phrases: Mapping[str, str] = PHRASES, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Licence notices and expressions in every text.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lowered. ``notices``
    lists every place where the words of a phrase stand one after the other, overlapping ones
    too: the number of the first word, from 0, the phrase, its label and how freely it lets the text
    be used. Of phrases that begin at one word only the longest counts. ``expressions`` lists what
    follows each ``SPDX-License-Identifier:``: the licences it names, and the same figure (see
    :func:`evaluate`).

    Null and empty texts have no words. Rows are returned one for one, repeated ones too, with
    ``doc_id``, ``n_words`` and both lists. Other columns are left out.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    phrases = dict(phrases)
    return rows.mapInArrow(lambda batches: _scanned(batches, phrases), _FOUND)


def freedom_of(label: str) -> float:
    """How freely a text under this licence may be used, from 0 to 1."""
    while label not in FREEDOM and "-" in label:
        label = label.rpartition("-")[0]
    return FREEDOM.get(label, 0.0)


def label_of(name: str) -> str:
    """The short label of a licence identifier: ``Apache-2.0`` is ``apache-2``, ``CC-BY-4.0`` ``cc-by``."""
    label = re.sub(r"(-only|-or-later|\+)$", "", name.lower().rstrip("."))
    if label.startswith(("cc", "bsd")):
        return re.sub(r"-\d.*$", "", label)
    return re.sub(r"(\.0)+$", "", label)


def evaluate(text: str, at: int = 0) -> tuple[list[str], float] | None:
    """The licences that the expression at a place names, and how freely it lets a text be used.

    ``with`` binds before ``and``, and ``and`` before ``or``. One may choose among licences joined
    by ``or``, so the freest counts; all those joined by ``and`` hold, so the least free one does. An
    exception after ``with`` takes away half of what a licence forbids. The expression ends with its
    line, or at the first name, sign or parenthesis that can't stand where it does. None if no
    licence comes before that.
    """
    values: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left[0], (left[1] + 1) / 2))
        else:
            values.append((left[0] | right[0], (max if operator == "or" else min)(left[1], right[1])))

    wants_name = True
    while token := _NAME.match(text, at):
        word, at = token[1], token.end()
        binds = _BINDS.get(word.lower(), 0)
        if wants_name != (word == "(" or not binds and word != ")"):
            break
        if word == "(":
            operators.append(word)
        elif word == ")":
            while operators and operators[-1] != "(":
                apply()
            if not operators:
                break
            operators.pop()
        elif binds:
            while operators and _BINDS.get(operators[-1], 0) >= binds:
                apply()
            operators.append(word.lower())
            wants_name = True
        else:
            values.append(({label_of(word)}, freedom_of(label_of(word))))
            wants_name = False
    while wants_name and operators:  # an operator at the end has nothing to join
        wants_name = operators.pop() == "("
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return (sorted(values[0][0]), values[0][1]) if values else None


def _automaton(phrases: Iterable[str]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def _scanned(batches: Iterator[pa.RecordBatch], phrases: dict[str, str]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton([*phrases, _TAG])
    schema = pa.schema([
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("notices", pa.list_(pa.struct([("start", pa.int64()), ("phrase", pa.string()), ("label", pa.string()), ("freedom", pa.float64())]))),
        ("expressions", pa.list_(pa.struct([("start", pa.int64()), ("labels", pa.list_(pa.string())), ("freedom", pa.float64())]))),
    ])
    for batch in batches:
        sizes, notices, expressions = [], [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            words = text.encode().translate(_AS_WORDS).split()
            sizes.append(len(words))
            places = dict(_places(b" ".join([b"", *words, b""]).decode(), automaton))
            notices.append([
                {"start": start, "phrase": phrase, "label": phrases[phrase], "freedom": freedom_of(phrases[phrase])}
                for start, phrase in sorted(places.items())
                if phrase != _TAG
            ])
            expressions.append(list(_expressions(text, {start for start, phrase in places.items() if phrase == _TAG})))
        columns = zip([batch.column("doc_id"), sizes, notices, expressions], schema, strict=True)
        yield pa.RecordBatch.from_arrays(
            [x if isinstance(x, pa.Array) else pa.array(x, field.type) for x, field in columns], schema=schema
        )


def _places(words: str, automaton) -> Iterator[tuple[int, str]]:
    """Number of the first word, and phrase, of each match in words with one blank around each.

    Of several phrases that begin with the same word, the longest comes last.
    """
    seen, blanks = 0, 0
    for end, phrase in automaton.iter(words):
        blanks += words.count(" ", seen, end + 1)
        seen = end + 1
        yield blanks - 2 - phrase.count(" "), phrase


def _expressions(text: str, tags: set[int]) -> Iterator[dict]:
    """The expression after each tag, given by the number of its first word."""
    if not tags:
        return
    for number, word in enumerate(_WORD.finditer(text)):
        tag = number + 1 - _TAG_WORDS
        if tag in tags and text.startswith(":", word.end()):
            found = evaluate(text, word.end() + 1)
            if found:
                yield {"start": tag, "labels": found[0], "freedom": found[1]}
