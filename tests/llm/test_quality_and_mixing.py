"""Quality statistics and rules, and mixing, against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hard_texts import thue_morse
from meterwise.llm.mixing import mix_sources
from meterwise.llm.quality_rules import COUNTS, cover, learn_rules, measure, text_statistics, verdict

WORD = "[^\x20\x09-\x0d]+"


def _counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often = Counter(runs)
    hit = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(5)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(hit), "n_lines": len(lines),
        "n_capitals": len(re.findall("[A-Z]", text)),
    }


def test_statistics():
    rng = random.Random(1)
    texts = [None, "", " ", "\n\n", "a", "\na\na", "a\n a\na", "é\né\n", "x " * 40] + [
        "".join(rng.choice(["a", "é ", " b ", "\n", "#", "A ", "\n a", "\t"]) for _ in range(rng.randrange(120)))
        for _ in range(500)
    ] + ["\n".join(thue_morse("ab", 1024)), " ".join(thue_morse("ab", 4096, " ")), " ".join(thue_morse("ab", 2048) * 5)]
    found = measure(pa.array(texts))
    assert [dict(zip(COUNTS, row, strict=True)) for row in np.stack(found, 1).tolist()] == [_counts(t) for t in texts]


def test_learned_rules_hold_on_other_texts(spark):
    rng = random.Random(2)

    def text(poor):  # invented texts; poor ones are full of symbols or lists of long words
        words = ["".join(rng.choice("abcde") for _ in range(rng.randrange(1, 9))) for _ in range(60)]
        return " ".join(w + rng.choice(["%%%", "###", ""]) for w in words) if poor else " ".join(words)

    rows = [(k, text(k % 3 == 0), int(k % 3 != 0)) for k in range(900)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = documents.where("doc_id < 600").select("doc_id", "quality")
    rules = learn_rules(documents.drop("quality"), labels)
    judged = text_statistics(documents).where("document.doc_id >= 600").select("document.quality", verdict(rules).alias("kept"))
    assert judged.where(F.col("kept") == (F.col("quality") == 1)).count() > 285
    assert learn_rules(documents.drop("quality"), labels.where("quality > 5")) == []


def test_no_rule_without_reason():
    rng = np.random.default_rng(0)
    assert cover({"word_length": rng.random(900)}, rng.random(900) < 0.3, 0.95) == []


def _targets(sizes, weights=(1, 2, 3)):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % 3] for k, name in enumerate(names)}
    full, left = {}, sum(sizes.values())
    while True:
        others = [name for name in names if name not in full]
        target = {name: left * weight[name] / sum(weight[o] for o in others) for name in others}
        over = {name: 3.0 * sizes[name] for name in others if target[name] > 3 * sizes[name]}
        if not over:
            return full | target
        full |= over
        left -= sum(over.values())


@pytest.mark.parametrize("seed", [1, 2])
def test_mix_comes_near_its_targets(spark, seed):
    rng = random.Random(seed)
    names = [None, "", "a", "B", "ü", "c", "d", "only empty"]
    rows = []
    for k in range(1500):
        name = "a" if k % 3 == 0 else rng.choice(names)
        size = 0 if name == "only empty" else int(rng.paretovariate(1.2) * (1 if name == "c" else 30)) % 3000
        rows.append((k, name, "w " * size, "x"))
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string, target string")
    got = mix_sources(frame).collect()
    assert sorted(got) == sorted(mix_sources(frame.repartition(5)).collect())
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in got:
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        assert 0 <= row.copies <= 3 and row.taken == row.copies * row["size"]
    wanted = _targets(sizes)
    assert sorted(row.doc_id for row in got) == list(range(1500))
    for row in got:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(wanted[row.source])
    for name, target in wanted.items():
        assert abs(taken[name] - target) <= 0.02 * target + 1, name


def test_mix_of_odd_tables(spark):
    schema = "doc_id long, source string, text string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    empty = mix_sources(spark.createDataFrame([(1, None, None), (2, "a", "")], schema)).collect()
    assert [(row["size"], row.target, row.taken) for row in empty] == [(0, 0.0, 0)] * 2


def test_one_long_text_does_not_end_the_draw(spark):
    sizes = {k: 5 for k in range(200)} | {k: 500 for k in range(200, 202)}
    for seed in range(3):  # half of each source is wanted, of which a long text may leave out a part
        rows = [(k, name, "w " * size) for name in "ab" for k, size in sizes.items()]
        frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
        got = mix_sources(frame, weights=(1, 3), seed=seed).where("source = 'a'").collect()
        assert abs(sum(row.taken for row in got) - got[0].target) <= 5


def test_documents_are_taken_as_often_as_they_are_due(spark):
    sizes = [1 + k * k % 97 for k in range(300)] + [400] * 20
    draws = 60  # equal sources, each with a draw of its own; every other one gives 2/5 of its words, the rest 8/5
    rows = [(draw * 1000 + k, f"{draw:02d}", size) for draw in range(draws) for k, size in enumerate(sizes)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, n int").withColumn("text", F.expr("repeat('w ', n)"))
    copies, due = Counter(), {}
    for row in mix_sources(frame, weights=(1, 4)).collect():
        kind = int(row.source) % 2, row["size"].bit_length()
        copies[kind] += row.copies
        due[kind] = row.due
    held = Counter(size.bit_length() for size in sizes)
    for (often, digits), copies_due in due.items():
        # The last places of each draw go to documents that fit, which are mostly short.
        assert abs(copies[often, digits] / (draws / 2) - copies_due * held[digits]) < 2 + 0.03 * held[digits]
    for often, share in enumerate((0.4, 1.6)):
        assert sum(due[often, size.bit_length()] * size for size in sizes) == pytest.approx(share * sum(sizes))
        assert due[often, 9] == pytest.approx(min(3, 3 * due[often, 3]))
