"""Suffix sorting of byte strings in two stages, and the common prefixes of neighbours."""

from __future__ import annotations

import numpy as np


def _words(symbols: np.ndarray) -> np.ndarray:
    """The eight symbols from each position on as one big-endian number, zeros after the end of a string."""
    out, alive = np.zeros(len(symbols), np.uint64), symbols > 0
    padded = np.concatenate([symbols, np.zeros(8, np.uint8)])
    for i in range(8):
        own = padded[i:i + len(symbols)]
        alive = alive & (own > 0)
        out |= np.where(alive, own, 0).astype(np.uint64) << np.uint64(56 - 8 * i)
    return out


def _sorted_directly(starts: np.ndarray, words: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` symbols, eight at a time; only ties go on to the next eight."""
    order = starts[np.argsort(words[starts])]
    key = words[order]
    tied = np.zeros(len(order) + 1, bool)
    tied[1:-1] = key[1:] == key[:-1]
    for at in range(8, depth, 8):
        places = np.flatnonzero(tied[:-1] | tied[1:])
        if not len(places):
            break
        group = np.cumsum(~tied[:-1])[places]
        own = order[places]
        key = np.where(own + at < ends[own], words[np.minimum(own + at, len(words) - 1)], 0)
        ranked = np.lexsort((key, group))
        order[places], key, group = own[ranked], key[ranked], group[ranked]
        again = np.zeros(len(order) + 1, bool)
        again[places[1:]] = (key[1:] == key[:-1]) & (group[1:] == group[:-1])
        tied = again
    return order


def suffix_order(symbols: np.ndarray, depth: int, least: int = 1) -> np.ndarray:
    """Positions of all suffixes of ``least`` symbols or more, sorted by at least their first ``depth`` symbols.

    Some shorter suffixes may be among them, in their place.

    Symbol 0 ends each string, the last one too, and no comparison passes it. Only suffixes smaller than their
    successor are sorted directly. Every other one is its first symbol and a smaller suffix; so a scan of the sorted
    suffixes, bucket by bucket of first symbols, meets their successors in order and appends them to their buckets.
    """
    n = len(symbols)
    changes = np.flatnonzero(symbols[1:] != symbols[:-1])
    rises = np.repeat(symbols[changes] < symbols[changes + 1], np.diff(np.concatenate([[-1], changes])))
    smaller = np.zeros(n, bool)
    smaller[:len(rises)] = rises
    smaller &= symbols > 0
    stops = np.flatnonzero(symbols == 0)
    ends = np.repeat(stops, np.diff(np.concatenate([[-1], stops])))
    direct = np.flatnonzero(smaller)
    # One that is too short is still needed if longer suffixes before it are to be induced from it.
    reach = np.maximum(np.concatenate([[0], direct[:-1] + 1]), np.concatenate([[0], stops + 1])[np.searchsorted(stops, direct)])
    direct = _sorted_directly(direct[ends[direct] - reach >= least], _words(symbols), ends, depth)
    first = symbols[direct]
    cuts = np.searchsorted(first, np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    out: list[np.ndarray] = []

    def scan(found: np.ndarray, bucket: int) -> np.ndarray:
        """Append the predecessors that are to be induced; those of the same bucket are returned."""
        before = found[found > 0] - 1
        symbol = symbols[before]
        before = before[(symbol > 0) & ~smaller[before]]
        symbol = symbols[before]
        order = np.argsort(symbol, kind="stable")
        before, symbol = before[order], symbol[order]
        same = before[:0]
        for part in np.split(before, np.flatnonzero(np.diff(symbol)) + 1) if len(before) else ():
            if symbols[part[0]] == bucket:
                same = part
            else:
                waiting[symbols[part[0]]].append(part)
        return same

    scan(stops, 0)
    for bucket in range(1, 256):
        wave = np.concatenate(waiting[bucket]) if waiting[bucket] else direct[:0]
        while len(wave):
            out.append(wave)
            wave = scan(wave, bucket)
        own = direct[cuts[bucket]:cuts[bucket + 1]]
        if len(own):
            out.append(own)
            scan(own, bucket)
    return np.concatenate(out) if out else direct


def neighbours_share(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix has at least ``length`` symbols in common with the one before it in the order."""
    words = _words(symbols)
    shared = np.zeros(len(order), bool)
    places = np.arange(1, len(order))
    last = len(symbols) - 1
    for at in [*range(0, length - 8, 8), length - 8]:  # the last eight may overlap the ones before
        a, b = words[np.minimum(order[places - 1] + at, last)], words[np.minimum(order[places] + at, last)]
        places = places[(a == b) & ((a & np.uint64(0xFF)) > 0)]  # a zero byte: the string ended
    shared[places] = True
    return shared
