"""Suffix arrays by linear grouping.

Suffixes are first grouped by their Lyndon prefix, the longest prefix that is smaller than all
its own suffixes. Groups are taken in descending order. Each member points at the nearest
earlier suffix of a smaller group, whose prefix it extends, so those suffixes move up into new
groups of their own. Afterwards one pass over the finished part of the array emits every
group's members in order. Nothing is renamed and no pass is repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Start positions of all suffixes in ascending order.

    The last symbol must be smaller than all others. An empty sequence gives an empty list.
    """
    n = len(symbols)
    if n == 0:
        return []
    values = np.asarray(symbols)
    by_symbol = np.argsort(values, kind="stable")
    first = np.concatenate([[True], np.diff(values[by_symbol]) != 0])
    starts = np.flatnonzero(first)
    group = np.empty(n, np.int64)
    group[by_symbol] = np.repeat(starts, np.diff(np.append(starts, n)))
    stop = np.zeros(n, np.int64)
    stop[starts] = np.append(starts[1:], n)
    order, group, stop = by_symbol.tolist(), group.tolist(), stop.tolist()
    place = np.empty(n, np.int64)
    place[by_symbol] = np.arange(n)
    place = place.tolist()
    smaller = [-1] * n

    high = n
    while high > 0:
        low = group[order[high - 1]]
        if high - low == 1:
            high = low
            p = order[low] - 1
            while p >= 0 and group[p] > low:
                p = smaller[p]
            smaller[order[low]] = p
            if p < 0:
                continue
            old = group[p]
            last = stop[old] - 1
            if last > old:
                other, at = order[last], place[p]
                order[at], order[last] = other, p
                place[other], place[p] = at, last
                stop[old] = last
                stop[last] = last + 1
                group[p] = last
            continue
        extended: dict[int, int] = {}
        for i in sorted(order[low:high]):
            p = i - 1
            while p >= 0 and group[p] >= low:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                extended[p] = extended.get(p, 0) + 1
        high = low
        moved: dict[tuple[int, int], list[int]] = {}
        for p, count in extended.items():
            moved.setdefault((-count, group[p]), []).append(p)
        for (_, old), suffixes in sorted(moved.items()) if len(moved) > 1 else moved.items():
            end = last = stop[old]
            for p in suffixes:
                last -= 1
                other, at = order[last], place[p]
                order[at], order[last] = other, p
                place[other], place[p] = at, last
            stop[old] = last
            stop[last] = end
            for p in suffixes:
                group[p] = last

    out = [0] * n
    front = list(range(n))
    placed = bytearray(n)
    out[0] = n - 1
    placed[n - 1] = 1
    front[group[n - 1]] += 1
    for i in range(n):
        j = out[i] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            out[front[g]] = j
            front[g] += 1
            placed[j] = 1
            j = smaller[j]
    return out
