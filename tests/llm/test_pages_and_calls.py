"""Main text of pages, and tool calls."""

from __future__ import annotations

import json
import time

import pytest

from meterwise.llm.main_text import extract, main_text
from meterwise.llm.tool_calls import format_tool_calls

LONG = "It is one of the long paragraphs that a reader of this page came for, and it says what the article is about. " * 2


def test_article_without_what_surrounds_it():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="with-sidebar">
    <header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><script>var t="</p><p>x";</script>
    <div class="ad">Buy this.</div><article><header><h1>A &amp; <i>B</i></h1></header><p><b>One<br>two.<p>  {LONG}</p>
    <!-- <p>hidden</p> --><p>End&nbsp;now&hellip;</p><div id="comments"><p>{LONG}</p></div></article>
    <footer>&copy; all</footer></body></html>"""  # an invented page
    assert extract(page) == f"A & B\n\nOne two.\n\n{' '.join(LONG.split())}\n\nEnd now…"


def test_blocks_without_an_article_element():
    page = f"""<div><a href=x>Start</a> <a href=y>About us</a></div><div id=content><p>{LONG}</p><p>Short one.</p><p>{LONG}</p>
    </div><div class=sidebar><p>{LONG}</p></div><div>Impressum</div>"""  # an invented page
    text = " ".join(LONG.split())
    assert extract(page) == f"{text}\n\nShort one.\n\n{text}"


def test_paragraphs_with_few_stop_words_and_links_in_an_article():
    names = "Anna Bergmann, Carla Dietrich, Emil Falkner, Greta Hansen, Ida Jansen, Karl Lorenz, Mia Nowak."
    links = "<p><a href=x>More stories</a> <a href=y>All topics</a></p>"
    for element in ("article", "div"):  # invented pages
        page = f"<{element}><p>{LONG}</p><p>{names}</p><p>{LONG}</p>{links}</{element}>"
        text = " ".join(LONG.split())
        assert extract(page) == f"{text}\n\n{names}\n\n{text}"


@pytest.mark.parametrize("page", ["", "<", "<p", "<script>", "<!-- x", "</div></p>", "<a href='x>y</a>"])
def test_broken_pages(page):
    assert extract(page) in ("", "<", "<p")


def test_all_rows_and_columns_stay(spark):
    frame = spark.createDataFrame([(1, None, "old"), (2, "<article>x", None), (2, "<article>x", None)], "page_id long, html string, text string")
    assert [tuple(row) for row in main_text(frame).collect()] == [(1, None, ""), (2, "<article>x", "x"), (2, "<article>x", "x")]
    assert main_text(frame.limit(0)).count() == 0


def test_calls(spark):
    calls = [  # invented calls
        (1, "a", None, "find", '{"query": "x", "limit": 5}'),
        (1, "b", "a", "find", ' {"limit":1.5,"query":"ü","more":{"b":1,"a":[true,null]}}'),
        (1, "b", "a", "find", ' {"limit":1.5,"query":"ü","more":{"b":1,"a":[true,null]}}'),
        (1, "c", "b", "find", "{"),
        (2, "d", "zz", "other", "{}"),
        (2, "e", "f", "find", '{"query":null}'),
        (2, "f", "e", "find", "[1]"),
        (3, None, None, None, None),
    ]
    got = format_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, after string, tool string, arguments string"),
        spark.createDataFrame(
            [(1, "a", "r1"), (1, "b", None), (2, "f", "x"), (2, "f", "y"), (3, None, "z")], "conv_id long, call_id string, content string"
        ),
        spark.createDataFrame(
            [("find", "query", "string", True), ("find", "limit", "integer", False)], "tool string, name string, type string, required boolean"
        ),
    ).collect()
    found = {(row.call_id, json.loads(row.message)["result"]): (row.level, row.problems) for row in got}
    assert found == {
        ("a", "r1"): (0, []),
        ("b", None): (1, ["unexpected more", "wrong type limit"]),
        ("c", None): (2, ["no result", "not an object"]),
        ("d", None): (0, ["no result", "unknown call", "unknown tool"]),
        ("e", None): (None, ["missing query", "no result"]),
        ("f", "x"): (None, ["not an object"]),
        ("f", "y"): (None, ["not an object"]),
        (None, None): (0, ["no result", "not an object"]),
    }
    message = next(row.message for row in got if row.call_id == "b")
    assert json.loads(message)["arguments"] == '{"limit":1.5,"more":{"a":[true,null],"b":1},"query":"ü"}'


def test_long_chains_and_empty_tables(spark):
    schema = "conv_id long, call_id long, after long, tool string, arguments string"
    calls = spark.createDataFrame([(1, k, k - 1 if k else None, "t", "{}") for k in range(70)], schema)
    results = spark.createDataFrame([], "conv_id long, call_id long, content string")
    parameters = spark.createDataFrame([], "tool string, name string, type string, required boolean")
    assert sorted((r.call_id, r.level) for r in format_tool_calls(calls, results, parameters).collect()) == [(k, k) for k in range(70)]
    assert format_tool_calls(calls.limit(0), results, parameters).count() == 0


def test_conversations_that_use_the_same_ids(spark):
    calls = [(1, "call_1", None), (1, "call_2", "call_1"), (2, "call_1", "call_2"), (None, "call_1", None)]  # invented calls
    results = [(1, "call_1", "one"), (2, "call_1", "two"), (None, "call_1", "none"), (3, "call_2", "other")]
    got = format_tool_calls(
        spark.createDataFrame([(*call, "t", "{}") for call in calls], "conv_id long, call_id string, after string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        spark.createDataFrame([], "tool string, name string, type string, required boolean"),
    ).collect()
    found = {(r.conv_id, r.call_id): (r.level, json.loads(r.message)["result"], "unknown call" in r.problems) for r in got}
    assert len(got) == 4 and found == {
        (1, "call_1"): (0, "one", False),
        (1, "call_2"): (1, None, False),
        (2, "call_1"): (0, "two", True),
        (None, "call_1"): (0, "none", False),
    }


def test_a_call_that_uses_several_results(spark):
    # Invented calls: c uses a and b, b uses a; x and y use each other, and z uses y and a.
    links = {"a": [None], "b": ["a"], "c": ["b", "a"], "d": ["a", "c", "gone"], "x": ["y"], "y": ["x"], "z": ["a", "y"]}
    links |= {f"n{k}": [f"n{j}" for j in (k - 1, k - 2, k - 5) if j >= 0] or [None] for k in range(40)}
    calls = [(None, name, after, "t", '{"limit": 2.0, "more": 123456789012345678901234}') for name, ups in links.items() for after in ups]
    got = format_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, after string, tool string, arguments string"),
        spark.createDataFrame([], "conv_id long, call_id string, content string"),
        spark.createDataFrame([("t", "limit", "integer", True), ("t", "more", "integer", True)], "tool string, name string, type string, required boolean"),
    ).collect()
    want = {"a": 0, "b": 1, "c": 2, "d": 3, "x": None, "y": None, "z": None} | {f"n{k}": k for k in range(40)}
    assert len(got) == len(want) and {r.call_id: r.level for r in got} == want
    assert {r.call_id: r.problems for r in got} == {name: ["no result"] + ["unknown call"] * (name == "d") for name in want}


def test_malformed_tags_take_little_time():
    begin = time.monotonic()
    for part in ("<script ", "<a ", '<a "', "<!", "<div>", "</ul></div>"):
        extract(part * (1_000_000 // len(part)))
    assert time.monotonic() - begin < 60
