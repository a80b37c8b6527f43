"""Token ids of many texts at once, with each different piece of text encoded once per batch."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from meterwise.llm.arrays import SPACES, pieces, spread, text_bytes

_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
#: Pieces handed to the tokenizer as one text.
_TOGETHER = 2000


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    """The tokenizer of a file, which of its tokens begin with a blank, and a pattern of those that
    stand for themselves in a text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    begins = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, number in tokenizer.get_vocab().items():
        begins[number] = token.startswith("Ġ")
    names = [re.escape(token.content.encode()) for token in tokenizer.get_added_tokens_decoder().values()]
    return tokenizer, begins, re.compile(b"|".join(names) or b"(?!)")


def encode(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one after the other, and how many each text has, by a byte-level tokenizer
    that splits text before blanks.

    A text may be cut before a blank that has a visible ASCII character on either side: a token
    starts there whatever surrounds the piece. That doesn't hold beside the names of special tokens, so
    texts with one are encoded whole.
    """
    data, offsets = text_bytes(texts)
    cut = np.zeros(len(data) + 1, bool)
    visible = _VISIBLE[data]
    cut[1:-2] = (data[1:-1] == 0x20) & (visible[:-2] | visible[2:]) if len(data) > 2 else False
    for name in _tokenizer(path)[2].finditer(np.ascontiguousarray(data)):
        text = int(np.searchsorted(offsets, name.start(), "right"))
        cut[offsets[text - 1] : offsets[text]] = False
    cut[offsets] = True
    starts = np.flatnonzero(cut)
    piece_of, contents = pieces(data, starts)
    data, bounds = text_bytes(contents)
    ids, sizes = _encode_pieces(data, bounds[:-1], bounds[1:], path)
    begins = np.cumsum(sizes) - sizes
    per_piece = np.append(0, np.cumsum(sizes[piece_of]))
    return ids[spread(begins[piece_of], sizes[piece_of])], np.diff(per_piece[np.searchsorted(starts, offsets)])


def _encode_pieces(data, starts, ends, path) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each piece, one after the other, and how many each has.

    Pieces of one blank and visible text go to the tokenizer many at a time: the ids of a piece end
    where the next token begins with a blank.
    """
    tokenizer, begins_blank, _ = _tokenizer(path)
    blanks = np.append(0, np.cumsum(SPACES[data]))
    plain = (blanks[ends] - blanks[starts] == 1) & (ends - starts > 1)
    plain[plain] = (data[starts[plain]] == 0x20) & _VISIBLE[data[ends[plain] - 1]]
    groups = [part for part in np.split(np.flatnonzero(plain), range(_TOGETHER, int(plain.sum()), _TOGETHER))]
    single = np.flatnonzero(~plain)
    texts = [data[spread(starts[part], (ends - starts)[part])].tobytes().decode() for part in groups if len(part)]
    texts += [data[a:b].tobytes().decode() for a, b in zip(starts[single], ends[single], strict=True)]
    found = [np.array(x.ids, np.uint32) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    ids = np.concatenate([np.zeros(0, np.uint32), *found])
    together = sum(len(x) for x in found[: len(found) - len(single)])
    new = np.flatnonzero(begins_blank[ids[:together]])
    if len(new) != int(plain.sum()):
        raise ValueError("the tokenizer doesn't start a token at every blank")
    sizes = np.zeros(len(starts), np.int64)
    order = np.concatenate([np.flatnonzero(plain), single])
    sizes[order] = np.concatenate(
        [np.diff(new, append=together), [len(x) for x in found[len(found) - len(single) :]]]
    ).astype(np.int64)
    in_order = np.cumsum(sizes[order]) - sizes[order]
    begins = np.empty(len(starts), np.int64)
    begins[order] = in_order
    return ids[spread(begins, sizes)], sizes
