"""Licence notices against a plain comparison of words, and expressions against written results."""

from __future__ import annotations

import random
import re

import pytest

from meterwise.llm.license_notices import PHRASES, evaluate, find_licenses
from meterwise.llm.queries import licenses_of

_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text):
    return _WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _frame(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, phrase string, notices int")


def test_phrases_stand_where_their_words_do(spark):
    rng = random.Random(3)
    parts = ["under", "the", "MIT", "license", "cc", "by", "nc", "CC-BY-NC", "Apache License, Version 2", "été", "Under the MIT License"]
    rows = [(k, "".join(rng.choice(parts) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(rng.randrange(60)))) for k in range(80)]
    rows += [(100, None), (101, ""), (102, "?!"), (103, "cc by nc cc by nc"), (103, "cc by nc cc by nc"), (None, "éunder the mit license")]
    rows += [(104, "cc by nc, " * 50_000)]
    wanted = {p: PHRASES[p] for p in ("under the mit license", "apache license version 2", "cc by nc")}
    got = [(r.doc_id, r.n_words, [(x.start, x.phrase) for x in r.notices]) for r in find_licenses(_frame(spark, rows), wanted).collect()]
    expected = []
    for number, text in rows:
        words = _words(text)
        places = [
            (at, phrase) for at in range(len(words)) for phrase in wanted if words[at : at + phrase.count(" ") + 1] == phrase.split()
        ]
        expected.append((number, len(words), places))
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    ("expression", "labels", "freedom"),
    [
        ("MIT", ["mit"], 1.0),
        ("Apache-2.0 OR GPL-3.0-or-later", ["apache-2", "gpl-3"], 1.0),
        ("MIT AND GPL-2.0-only", ["gpl-2", "mit"], 0.4),
        ("MIT OR GPL-2.0 AND CC-BY-NC-4.0", ["cc-by-nc", "gpl-2", "mit"], 1.0),
        ("(MIT OR GPL-2.0) AND CC-BY-NC-4.0", ["cc-by-nc", "gpl-2", "mit"], 0.1),
        ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", ["gpl-2", "mit"], 0.7),
        ("MIT and (", ["mit"], 1.0),
        ("((MIT OR", ["mit"], 1.0),
        ("MIT) AND GPL-2.0", ["mit"], 1.0),
        ("MIT License follows", ["mit"], 1.0),
        ("MIT\nAND GPL-2.0", ["mit"], 1.0),
        ("LicenseRef-Own", ["licenseref-own"], 0.0),
    ],
)
def test_expressions(expression, labels, freedom):
    assert evaluate(expression) == (labels, pytest.approx(freedom))


@pytest.mark.parametrize("expression", ["", "AND MIT", ")", "((", "* MIT"])
def test_no_expression(expression):
    assert evaluate(expression) is None


def test_tags_in_texts(spark):
    text = "# SPDX-License-Identifier: MIT OR GPL-2.0 */\nspdx license identifier, too\nSPDX-License-Identifier:Apache-2.0"
    rows = [(1, text), (2, "SPDX-License-Identifier: (" * 20_000), (3, "Released under the GNU General Public License, version 3")]
    found = {r.doc_id: r for r in find_licenses(_frame(spark, rows)).collect()}
    assert [(x.start, x.labels) for x in found[1].expressions] == [(0, ["gpl-2", "mit"]), (12, ["apache-2"])]
    assert found[2].notices == []
    assert [x.label for x in found[3].notices] == ["gpl-3"]


def test_summary_of_each_document(spark):
    rows = [(1, "a Under the MIT license. SPDX-License-Identifier: CC-BY-SA-4.0\nunder the MIT license"), (2, "none"), (3, None)]
    got = {r.doc_id: tuple(r)[1:] for r in licenses_of(_frame(spark, rows)).collect()}
    assert got == {1: (17, 2, 1, 13, "mit", "cc-by-sa,mit", 0.4), 2: (1, 0, None, None, "", "", 1.0), 3: (0, 0, None, None, "", "", 1.0)}


def test_empty_table(spark):
    assert find_licenses(_frame(spark, [])).count() == 0
