"""Canonical Huffman codes of limited length for whole arrays of token ids."""

from __future__ import annotations

import numpy as np

#: Ids from one stored bit offset to the next. All stretches of a block are decoded side by side.
STRETCH = 256


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """The best code length of each id when none may exceed ``longest`` bits (package-merge);
    ids that don't occur get 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of more than {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights, merged, single = counts[used].astype(np.float64), None, []
    for _ in range(longest):
        packages = np.zeros(0) if merged is None else merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        single.append(order < len(weights))
    taken = 2 * len(used) - 2
    for is_single in reversed(single):
        ids = int(is_single[:taken].sum())
        lengths[used[:ids]] += 1
        taken = 2 * (taken - ids)
    return lengths


class Code:
    """The canonical code that given lengths define: shorter codes first, equal lengths by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths, self.longest = lengths, max(int(lengths.max(initial=1)), 1)
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        shares = 1 << (self.longest - lengths[ids].astype(np.int64))
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[ids] = (np.cumsum(shares) - shares) >> (self.longest - lengths[ids].astype(np.int64))
        self.id_of = np.zeros(1 << self.longest, np.uint32)
        self.id_of[: int(shares.sum())] = np.repeat(ids, shares)
        self.length_of = lengths[self.id_of].astype(np.int64)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bits of all ids as 32-bit words, and the bit offset of every ``STRETCH``-th id."""
        lengths = self.lengths[ids].astype(np.int64)
        offsets = np.cumsum(lengths) - lengths
        words = np.zeros(int(lengths.sum()) // 32 + 3, np.uint64)
        word = offsets >> 5
        shifted = self.codes[ids] << (64 - (offsets & 31) - lengths).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        if len(first):
            words[word[first]] = np.add.reduceat(shifted >> np.uint64(32), first)
            words[word[first] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
        return words.astype(np.uint32), offsets[::STRETCH]

    def decode(self, words: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` ids again, from the words and offsets that :meth:`encode` gave."""
        words, at = words.astype(np.uint64), offsets.astype(np.int64)
        ids = np.zeros((STRETCH, len(at)), np.uint32)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        for step in range(min(STRETCH, count)):
            if step == count - STRETCH * (len(at) - 1):
                at = at[:-1]
            window = pairs[at >> 5] >> (64 - self.longest - (at & 31)).astype(np.uint64)
            entry = window & np.uint64((1 << self.longest) - 1)
            ids[step, : len(at)] = self.id_of[entry]
            at = at + self.length_of[entry]
        return ids.T.reshape(-1)[:count]
