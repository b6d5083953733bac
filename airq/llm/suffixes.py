"""Repeated substrings of a byte string from its Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

SMALL = 300  # rows up to which an interval is extended row by row


def sorted_rotations(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the rotations of ``data`` ordered by their first ``depth`` bytes or more."""
    n = len(data)
    around = np.r_[data, np.resize(data, 8)].astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | around[k : k + n]
    order = np.argsort(key)
    fresh = np.r_[True, key[order[1:]] != key[order[:-1]]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    known = 8
    while known < depth:
        last = np.r_[fresh[1:], True]
        tied = np.flatnonzero(~(fresh & last))  # places in groups of equal rotations
        if not len(tied):
            break
        starts = order[tied]
        group, then = rank[starts], rank[(starts + known) % n]
        by = np.argsort(group * n + then)
        order[tied] = starts[by]
        group, then = group[by], then[by]
        fresh[tied] = np.r_[True, (group[1:] != group[:-1]) | (then[1:] != then[:-1])]
        rank[order[tied]] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))[tied]
        known *= 2
    return order


def repeated_starts(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place on (around the end) start anywhere else too.

    Intervals of equal prefixes are extended backwards breadth first, so the common prefix of
    neighbours in the sorted order is settled by increasing value: an interval that ends where no
    value is known yet ends a common prefix of as many bytes as were extended before. The search
    stops at ``length``; neighbours still unsettled share at least so many bytes."""
    n = len(data)
    order = sorted_rotations(data, length + 1)
    before = data[order - 1]  # the transform
    by_byte = np.argsort(before, kind="stable")
    step = np.empty(n, np.int64)  # row of the rotation that starts one byte earlier
    step[by_byte] = np.arange(n)
    counts = np.bincount(before, minlength=256)
    firsts = np.cumsum(counts) - counts
    places = {c: by_byte[firsts[c] : firsts[c] + counts[c]] for c in np.flatnonzero(counts)}
    settled = np.zeros(n + 1, bool)
    settled[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        if not len(low):
            break
        small = high - low <= SMALL
        found = []
        if small.any():
            sizes = (high - low)[small]
            interval = np.repeat(np.arange(len(sizes)), sizes)
            rows = np.arange(len(interval)) + np.repeat(low[small] - (np.cumsum(sizes) - sizes), sizes)
            group = interval * 256 + before[rows]
            by = np.argsort(group, kind="stable")
            edge = np.flatnonzero(np.r_[True, group[by][1:] != group[by][:-1], True])
            earlier = step[rows[by]]
            found.append((earlier[edge[:-1]], earlier[edge[1:] - 1] + 1))
        if not small.all():
            wide_low, wide_high = low[~small], high[~small]
            for c, held in places.items():
                a, b = np.searchsorted(held, wide_low), np.searchsorted(held, wide_high)
                some = a < b
                found.append((firsts[c] + a[some], firsts[c] + b[some]))
        low, high = (np.concatenate(x) for x in zip(*found))
        new = ~settled[high]
        low, high = low[new], high[new]
        high, one = np.unique(high, return_index=True)
        low = low[one]
        settled[high] = True
    repeated = np.zeros(n, bool)
    repeated[order] = ~settled[:-1] | ~settled[1:]
    return repeated
