"""The corpus pipeline on tables with repeated rows, missing ids and columns named like its own."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

_NAMES = ["quality", "labelled", "place", "copy", "times", "document", "file"]
_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} string" for name in _NAMES)


def _text(rng, words=300):
    return " ".join(rng.choice("abcdefghijklmnop") * 3 + str(rng.randrange(99)) for _ in range(words))


@pytest.fixture
def written(spark, tmp_path):
    """Writes rows of (doc_id, text, source) and a benchmark, and reads the documents back."""
    def write(rows, passages=("nothing of it",)):
        documents = [(number, text, "en", source, len(text or ""), *_NAMES) for number, text, source in rows]
        spark.createDataFrame(documents, _SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(list(enumerate(passages)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)
    return write


def _rows(frame):
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def test_poor_texts_go(spark, written):
    rng = random.Random(4)
    good = _text(rng)
    docs, folder = written([(1, good, "a"), (None, good, "a"), (None, "too short", "a"), (3, None, "a"), (3, "", "b")])
    kept = corpus_pipeline.quality(spark, docs, folder)
    assert kept.schema == docs.schema and _rows(kept) == [(1, good), (None, good)]


def test_one_row_of_each_group_of_near_copies_stays(spark, written):
    rng = random.Random(5)
    texts = [_text(rng) for _ in range(5)]
    near = texts[0] + " end"
    rows = [  # invented texts
        (7, texts[0]), (7, texts[0]), (None, near), (3, near), (3, near),
        (None, texts[1]), (None, texts[1]), (None, texts[2]), (5, texts[3]), (5, texts[4]),
    ]
    docs, folder = written([(*row, "a") for row in rows])
    kept = corpus_pipeline.near_copies(spark, docs, folder)
    want = [(3, near), (None, texts[1]), (None, texts[2]), (5, texts[3]), (5, texts[4])]
    assert kept.schema == docs.schema and _rows(kept) == sorted(want, key=str)


def test_only_rows_with_a_passage_go(spark, written):
    rng = random.Random(6)
    passage, clean = _text(rng, 30), _text(rng)
    docs, folder = written([(None, passage, "a"), (None, clean, "a"), (2, clean, "a"), (2, f"x {passage}", "a"), (4, None, "a")], [passage])
    kept = corpus_pipeline.decontamination(spark, docs, folder)
    assert kept.schema == docs.schema and _rows(kept) == [(2, clean), (4, None), (None, clean)]


def test_rows_without_ids_are_mixed_one_by_one(spark, written):
    rng = random.Random(7)
    docs, folder = written([(None, _text(rng, 10), "a" if k % 3 else None) for k in range(300)])
    mixed = corpus_pipeline.mixing(spark, docs, folder)
    words = {source: 10 * count for source, count in mixed.groupBy("source").count().collect()}
    assert mixed.schema == docs.schema and words == pytest.approx({"a": 1000, None: 2000}, abs=10)


def test_whole_run(spark, written):
    rng = random.Random(8)
    _, folder = written([(k if k % 5 else None, _text(rng, 60), f"s{k % 3}") for k in range(60)] + [(1, None, None)])
    found = corpus_pipeline.run(spark, folder).collect()
    assert len(found) > 30 and {r.start for r in found} >= {0} and all(r.n_tokens > 60 for r in found)


def test_empty_table(spark, written):
    _, folder = written([])
    assert corpus_pipeline.run(spark, folder).count() == 0
