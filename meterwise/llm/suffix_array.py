"""Suffix arrays by induced sorting, and their common prefixes, as whole-array operations.

Suffixes are classed as smaller or larger than the one after them. The substrings between leftmost
smaller positions are sorted and named, the shorter text of names is sorted by recursion, and that
order induces the order of all suffixes. Each induction step goes through the symbols in order. It
takes as many neighbouring symbols at a time as don't feed each other, so the work is linear while
numpy handles long stretches at once. Once nearly every name is rare, sorting by doubled prefixes
is quicker than going through the names, and ends the recursion.
"""

from __future__ import annotations

import numpy as np

#: With fewer suffixes than this for each symbol, a text is sorted by doubled prefixes.
RARE = 100


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order. Symbols are whole numbers from 0; the last
    must be 0 and occur only there."""
    size = int(text.max()) + 1
    text = text.astype(np.uint16 if size <= 1 << 16 else np.int32)
    if len(text) < RARE * size:
        return _by_doubling(text)
    smaller = _smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    plan = _Buckets(text, smaller, size)
    by_symbol = leftmost[np.argsort(text[leftmost], kind="stable")]
    order = plan.induce(by_symbol)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    order = order[is_leftmost[order]]
    names = _names(text, order, leftmost)
    if names[-1] + 1 < len(order):
        of_position = np.zeros(len(text), np.int32)
        of_position[order] = names
        order = leftmost[suffix_array(of_position[leftmost])]
    return plan.induce(order)


def _by_doubling(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by their first 1, 2, 4, ... symbols until all differ."""
    rank, length = text.astype(np.int64), 1
    while True:
        key = rank * (int(rank.max()) + 1)
        key[:-length] += rank[length:]
        order = np.argsort(key)
        key = key[order]
        new = np.append(False, key[1:] != key[:-1])
        rank[order] = np.cumsum(new)
        length *= 2
        if new[1:].all():
            return order


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one after it; equal symbols take over the answer of
    what follows. The last, empty but for its end mark, counts as smaller."""
    smaller = np.ones(len(text), bool)
    np.less(text[:-1], text[1:], out=smaller[:-1])
    decided = np.ones(len(text), bool)
    np.not_equal(text[:-1], text[1:], out=decided[:-1])
    at = np.flatnonzero(decided)
    return np.repeat(smaller[at], np.diff(at, prepend=-1))


def _names(text: np.ndarray, order: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Rank of each sorted substring among the different ones; equal substrings share it."""
    end = np.zeros(len(text), np.int64)
    end[leftmost[:-1]] = leftmost[1:]
    end[leftmost[-1]] = leftmost[-1]
    length = end[order] - order
    new = np.ones(len(order), bool)
    new[1:] = length[1:] != length[:-1]
    open_pairs, step = np.flatnonzero(~new), 0
    while len(open_pairs):
        differ = text[order[open_pairs] + step] != text[order[open_pairs - 1] + step]
        new[open_pairs[differ]] = True
        step += 1
        open_pairs = open_pairs[~differ & (length[open_pairs] >= step)]
    return np.cumsum(new) - 1


def _neighbours(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs of symbols that follow each other, in order."""
    pairs = text[:-1].astype(np.int64) * size + text[1:]
    if size * size <= len(text):
        pairs = np.flatnonzero(np.bincount(pairs, minlength=size * size))
    else:
        pairs = np.unique(pairs)
    return np.divmod(pairs, size)


class _Buckets:
    """The stretch of the suffix array that belongs to each first symbol, and the order in which
    stretches can be worked through."""

    def __init__(self, text: np.ndarray, smaller: np.ndarray, size: int):
        self.text, self.smaller, self.size = text, smaller, size
        counts = np.bincount(text, minlength=size)
        self.ends = np.cumsum(counts)
        self.heads = self.ends - counts
        before, after = _neighbours(text, size)
        falls, rises = before > after, before < after
        nearest = np.full(size, size, np.int64)
        np.minimum.at(nearest, after[falls], before[falls])
        self.up_to = np.minimum.accumulate(nearest[::-1])[::-1]
        nearest = np.full(size, -1, np.int64)
        np.maximum.at(nearest, after[rises], before[rises])
        self.down_to = np.maximum.accumulate(nearest)
        self.own = before[before == after]

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Order of all suffixes from that of the leftmost smaller ones."""
        array = np.full(len(self.text), -1, np.int64)
        counts = np.bincount(self.text[seeds], minlength=self.size)
        array[np.repeat(self.ends - np.cumsum(counts), counts) + np.arange(len(seeds))] = seeds
        self._larger(array)
        self._smaller(array)
        return array

    def _larger(self, array: np.ndarray) -> None:
        """Place suffixes larger than their next one, from the smallest symbol up."""
        free, symbol, own, k = self.heads.copy(), 0, self.own, 0
        while symbol < self.size:
            if k < len(own) and own[k] == symbol:
                begin = self.heads[symbol]
                while begin < free[symbol]:
                    begin, end = free[symbol], (begin, free[symbol])
                    self._place(array[slice(*end)], free, array, False)
                rest = array[free[symbol] : self.ends[symbol]]
                self._place(rest[rest >= 0], free, array, False)
                symbol, k = symbol + 1, k + 1
                continue
            stop = int(self.up_to[symbol])
            if k < len(own):
                stop = min(stop, int(own[k]))
            found = array[self.heads[symbol] : self.ends[stop - 1]]
            self._place(found[found >= 0], free, array, False)
            symbol = stop

    def _smaller(self, array: np.ndarray) -> None:
        """Place suffixes smaller than their next one, from the largest symbol down."""
        free, symbol, own = self.ends.copy(), self.size - 1, self.own
        k = len(own) - 1
        while symbol > 0:
            if k >= 0 and own[k] == symbol:
                end = self.ends[symbol]
                while end > free[symbol]:
                    end, part = free[symbol], (free[symbol], end)
                    self._place(array[slice(*part)][::-1], free, array, True)
                self._place(array[self.heads[symbol] : free[symbol]][::-1], free, array, True)
                symbol, k = symbol - 1, k - 1
                continue
            stop = int(self.down_to[symbol])
            if k >= 0:
                stop = max(stop, int(own[k]))
            found = array[self.heads[stop + 1] : self.ends[symbol]][::-1]
            self._place(found, free, array, True)
            symbol = stop

    def _place(self, found: np.ndarray, free: np.ndarray, array: np.ndarray, smaller: bool) -> None:
        """Put the suffixes that begin one symbol earlier than those found into their stretches."""
        before = found[found > 0] - 1
        before = before[self.smaller[before] == smaller]
        if not len(before):
            return
        symbols = self.text[before]
        order = np.argsort(symbols, kind="stable")
        before, symbols = before[order], symbols[order]
        starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        counts = np.diff(starts, append=len(symbols))
        rank = np.arange(len(symbols)) - np.repeat(starts, counts)
        touched = symbols[starts]
        if smaller:
            array[np.repeat(free[touched], counts) - 1 - rank] = before
            free[touched] -= counts
        else:
            array[np.repeat(free[touched], counts) + rank] = before
            free[touched] += counts


def common_prefixes(text: np.ndarray, array: np.ndarray) -> np.ndarray:
    """By text position: how many symbols a suffix shares with the one sorted just before it.

    Where the symbols before the two suffixes agree too, the value is one less than that of the
    position before, so only the other positions are compared symbol by symbol.
    """
    before = np.full(len(text), -1, np.int64)
    before[array[1:]] = array[:-1]
    same = np.zeros(len(text), bool)
    both = np.flatnonzero(before > 0)
    both = both[both > 0]
    same[both] = text[both - 1] == text[before[both] - 1]
    shared = np.zeros(len(text), np.int64)
    compared = np.flatnonzero(~same)
    open_ones = compared[before[compared] >= 0]
    step = 0
    while len(open_ones):
        agree = text[open_ones + step] == text[before[open_ones] + step]
        open_ones = open_ones[agree]
        shared[open_ones] += 1
        step += 1
    last = np.repeat(compared, np.diff(compared, append=len(text)))
    return shared[last] - (np.arange(len(text)) - last)
