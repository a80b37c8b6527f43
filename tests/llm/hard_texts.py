"""Texts that simple checksums take for equal."""

from __future__ import annotations

from collections.abc import Sequence


def thue_morse(symbols: Sequence[str], size: int, between: str = "") -> list[str]:
    """The Thue-Morse sequence over two symbols, and the same with both exchanged."""
    order = [bin(k).count("1") % 2 for k in range(size)]
    return [between.join(symbols[k ^ swapped] for k in order) for swapped in (0, 1)]
