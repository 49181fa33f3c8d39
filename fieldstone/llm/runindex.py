"""A run-length Burrows-Wheeler index of many short texts.

The transform of texts that repeat each other has few runs of equal characters. The index keeps one
entry per run (first row, character, how often the character came before), and for every group of
suffixes that agree on their first ``depth`` bytes where the first of them lies. Texts are streamed
backwards through the runs, all side by side: each step leads from the row of one suffix to the row
of the next longer one, whose group tells whether its first ``depth`` bytes also start earlier.
"""

from __future__ import annotations

import numpy as np


def _ranked(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and each key's rank; equal keys share one."""
    order = np.argsort(key)
    sorted_key = key[order]
    rank = np.empty(len(key), np.int64)
    rank[order] = np.cumsum(np.concatenate(([False], sorted_key[1:] != sorted_key[:-1])))
    return order, rank


class RunLengthIndex:
    """Index of ``texts`` (bytes end to end, with the length of each), in order of precedence."""

    def __init__(self, data: np.ndarray, lengths: np.ndarray, depth: int):
        ends = np.cumsum(lengths + 1) - 1
        symbols = np.zeros(len(data) + len(lengths), np.uint64)
        own = np.ones(len(symbols), bool)
        own[ends] = False
        symbols[own] = data.astype(np.uint64) + np.uint64(1)
        end = np.repeat(ends, lengths + 1)
        at = np.arange(len(symbols))

        # Ranks of suffixes by their first 7 bytes, then 14, 28 ...; an end marker counts as its text's number.
        key, padded = np.zeros(len(symbols), np.uint64), np.concatenate((symbols, np.zeros(7, np.uint64)))
        for k in range(7):
            key = key << np.uint64(9) | np.where(at + k <= end, padded[k:k + len(at)], np.uint64(0))
        key[ends] = 0
        order, rank = _ranked(key)
        rank += len(ends) - 1
        rank[ends] = np.arange(len(ends))
        reach, group = 7, None
        while True:
            if group is None and 2 * reach >= depth:
                rest = np.minimum(at + depth - reach, end)
                group = _ranked(rank.astype(np.uint64) << np.uint64(32) | rank[rest].astype(np.uint64))[1]
            if group is not None and rank.max() == len(rank) - 1:
                break
            order, rank = _ranked(rank.astype(np.uint64) << np.uint64(32) | rank[np.minimum(at + reach, end)].astype(np.uint64))
            reach *= 2
        order = np.argsort(rank)

        before = symbols[order - 1].astype(np.int64)
        heads = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        sizes = np.diff(np.append(heads, len(before)))
        by_char = np.argsort(before[heads], kind="stable")
        onto = np.empty(len(heads), np.int64)
        onto[by_char] = np.cumsum(sizes[by_char]) - sizes[by_char]
        self.run_heads, self.run_onto = heads, onto

        grouped = group[order]
        starts = np.flatnonzero(np.concatenate(([True], grouped[1:] != grouped[:-1])))
        self.group_heads, self.group_first = starts, np.minimum.reduceat(order, starts)
        self.ends, self.lengths, self.depth = ends, lengths, depth

    def earlier_matches(self) -> tuple[np.ndarray, np.ndarray]:
        """Where ``depth`` bytes start that also start earlier: the text's number and the offset in it."""
        lanes = np.argsort(-self.lengths, kind="stable")
        rows, longest = lanes.copy(), self.lengths[lanes]
        texts, offsets = [], []
        for step in range(1, int(longest[0]) + 1):
            active = np.searchsorted(-longest, -step, "right")
            lanes, rows, longest = lanes[:active], rows[:active], longest[:active]
            run = np.searchsorted(self.run_heads, rows, "right") - 1
            rows = self.run_onto[run] + rows - self.run_heads[run]
            if step >= self.depth:
                first = self.group_first[np.searchsorted(self.group_heads, rows, "right") - 1]
                found = lanes[first < self.ends[lanes] - step]
                texts.append(found)
                offsets.append(self.lengths[found] - step)
        return (np.concatenate(texts), np.concatenate(offsets)) if texts else (np.zeros(0, np.int64),) * 2
