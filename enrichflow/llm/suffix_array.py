"""Suffix sorting by doubling the length of the prefixes compared, on whole arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where a new value starts in sorted ``keys``."""
    return np.concatenate([[True], keys[1:] != keys[:-1]])


def suffix_array(text: Sequence[int] | np.ndarray) -> list[int]:
    """Start positions of all suffixes of ``text`` in lexicographic order.

    Suffixes are sorted by their first few symbols, packed into one number.  Those that are
    still equal are then sorted by the rank of the suffix that follows the part compared, which
    doubles that part each time.  Suffixes that have their place are not looked at again.
    """
    symbols = np.asarray(text, np.int64)
    if not len(symbols):
        return []
    keys = (symbols - symbols.min() + 1).astype(np.uint64)  # 0 stands for the end of the text
    bits, width = int(keys.max()).bit_length(), 1
    while 2 * width * bits <= 64:
        after = np.concatenate([keys[width:], np.zeros(min(width, len(keys)), np.uint64)])
        keys = keys << np.uint64(width * bits) | after
        width *= 2

    order = np.argsort(keys)
    rank = np.zeros(len(order) + 1, np.int64)  # the place of the first equal suffix, from 1
    at, members, keys = np.arange(len(order)), order, keys[order]
    while True:
        new = _starts(keys)
        rank[members] = np.maximum.accumulate(np.where(new, at, 0)) + 1
        equal = ~(new & np.append(new[1:], True))
        at, members = at[equal], members[equal]
        if not len(at):
            return order.tolist()
        keys = rank[members] * len(rank) + rank[np.minimum(members + width, len(order))]
        by_key = np.argsort(keys)
        members, keys = members[by_key], keys[by_key]
        order[at] = members
        width *= 2
