"""Token files: exact round trips against the tokenizer itself, and codes of the best length."""

from __future__ import annotations

import os
import random
import zlib
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hard_texts import thue_morse
from meterwise.llm import token_files
from meterwise.llm.huffman import STRETCH, Code, code_lengths
from meterwise.llm.token_files import read_token_files, write_token_files
from meterwise.llm.tokens import encode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

ODD = [
    None, "", " ", "  ", "a", " a", "a  b", "a \n b\n\n c ", "été  à  la mer ", "x  y", "x  y", "\t\r\n x",
    "<|endoftext|> it's we'll  I'm", "漢字 かな 123 45.6", "a " * 5000, "don't  !!! ''s 's", "é é é", " é\n", "b'", " 's 're x",
]  # invented edge cases of white space, accents and special names


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_ids_equal_those_of_whole_texts(tokenizer):
    rng = random.Random(2)
    texts = ODD + ["a  <|endoftext|>  b ", " <|endoftext|>", "<|endoftext|>" * 3, "<|endof", "text|> c", "  <|endoftext|>\n x y"]
    texts += thue_morse("ab", 4096) + thue_morse("ab", 1024) + ["".join(rng.choice(" \n\tab1.'é ,s") for _ in range(rng.randrange(50))) for _ in range(3000)]
    ids, sizes = encode(pa.array(texts), PATH)
    parts = np.split(ids, np.cumsum(sizes)[:-1])
    for text, part in zip(texts, parts, strict=True):
        assert part.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_files_give_back_every_document(spark, tmp_path, monkeypatch, tokenizer):
    monkeypatch.setattr(token_files, "PART_BYTES", 4000)
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 900)
    rows = [(1000 - 3 * k, text) for k, text in enumerate(ODD)] + [(7, "again"), (7, "again"), (None, "no id")]
    frame = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, start int")
    write_token_files(frame, f"{tmp_path}/files", PATH)
    got = sorted(read_token_files(spark, f"{tmp_path}/files").collect(), key=lambda row: row.start)
    start = 0
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/none", PATH)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def _cost_without_limit(counts):
    heap, cost = [int(c) for c in counts if c], 0
    heapify(heap)
    while len(heap) > 1:
        pair = heappop(heap) + heappop(heap)
        cost += pair
        heappush(heap, pair)
    return cost


def test_codes():
    rng = np.random.default_rng(3)
    for size in (1, 2, 3, 50, 300):
        counts = rng.zipf(1.3, size).clip(max=10**6)
        counts[rng.random(size) < 0.2] = 0
        counts[0] = 5
        assert int((code_lengths(counts, 30) * counts).sum()) == max(_cost_without_limit(counts), 5 * (np.count_nonzero(counts) == 1))
        lengths = code_lengths(counts, 9)
        assert lengths.max() <= 9 and sum(2.0 ** -int(x) for x in lengths if x) <= 1
        code = Code(lengths)
        for count in (0, 1, STRETCH - 1, STRETCH, STRETCH + 1, 5 * STRETCH + 7):
            ids = rng.choice(np.flatnonzero(counts), count)
            assert code.decode(*code.encode(ids), count).tolist() == ids.tolist()
