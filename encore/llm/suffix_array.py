"""Suffix arrays by induced sorting, vectorised over whole buckets."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` in sorted order.

    ``text`` holds small non-negative integers and ends with 0, which occurs
    nowhere else. Suffixes smaller than their right neighbour are of type S,
    others of type L. The substrings between leftmost S positions are sorted
    and named; the text of names, at most half as long, is ranked; from that
    order all other suffixes are induced in one pass up and one pass down the
    buckets of equal first symbols.
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    change = np.where(text[1:] != text[:-1], np.arange(n - 1), n)
    change = np.minimum.accumulate(change[::-1])[::-1]
    small = np.r_[text[change] < text[change + 1], True]
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    order = _induce(text, small, leftmost)
    chosen = np.zeros(n, bool)
    chosen[leftmost] = True
    order = order[chosen[order]]
    names = _name_substrings(text, leftmost, order)
    if names.max() + 1 < len(names):
        order = leftmost[_rank_names(names)]
        order = _induce(text, small, order)
    else:
        order = _induce(text, small, leftmost[np.argsort(names)])
    return order


def _induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost S suffixes in order."""
    counts = np.bincount(text)
    tails = np.cumsum(counts)
    heads = tails - counts
    order = np.full(len(text), -1, np.int64)
    first = text[leftmost]
    by_symbol = leftmost[np.argsort(first, kind="stable")]
    seeds = np.split(by_symbol, np.cumsum(np.bincount(first, minlength=len(counts)))[:-1])

    free = heads.copy()
    for symbol in np.flatnonzero(counts):
        done = heads[symbol]
        while done < free[symbol]:  # suffixes that start with a run of this symbol come in waves
            wave, done = order[done:free[symbol]], free[symbol]
            _place(order, free, text, wave[wave > 0] - 1, ~small, 1)
        _place(order, free, text, seeds[symbol][seeds[symbol] > 0] - 1, ~small, 1)
    large_ends = free

    free = tails.copy()
    order[0] = len(text) - 1
    for symbol in np.flatnonzero(counts)[::-1]:
        done = tails[symbol]
        while done > free[symbol]:
            wave, done = order[free[symbol]:done][::-1], free[symbol]
            _place(order, free, text, wave[wave > 0] - 1, small, -1)
        wave = order[heads[symbol]:large_ends[symbol]][::-1] if symbol else order[:1]
        _place(order, free, text, wave[wave > 0] - 1, small, -1)
    return order


def _place(order: np.ndarray, free: np.ndarray, text: np.ndarray, found: np.ndarray, kind: np.ndarray,
           step: int) -> None:
    """Put suffixes of one type into their buckets, in the order found, from the free end on."""
    found = found[kind[found]]
    if not len(found):
        return
    symbols = text[found]
    by_symbol = np.argsort(symbols, kind="stable")
    symbols, found = symbols[by_symbol], found[by_symbol]
    starts = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
    sizes = np.diff(np.r_[starts, len(symbols)])
    rank = np.arange(len(symbols)) - np.repeat(starts, sizes)
    order[free[symbols] + (rank if step > 0 else -1 - rank)] = found
    free[symbols[starts]] += step * sizes


def _name_substrings(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Names, ascending with content, of the substrings that start at ``leftmost`` and end at the next one."""
    place = np.empty(len(text), np.int64)
    place[leftmost] = np.arange(len(leftmost))
    ends = np.r_[leftmost[1:], len(text) - 1] + 1
    sums = prefix_sums(text)
    sizes = (ends - leftmost)[place[order]]
    content = range_hashes(sums, order, order + sizes)
    new = np.r_[False, (content[1:] != content[:-1]) | (sizes[1:] != sizes[:-1])]
    names = np.empty(len(leftmost), np.int64)
    names[place[order]] = np.cumsum(new)
    return names


def _rank_names(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of the text of names, comparing twice as many names each time."""
    n, step, rank = len(names), 1, names
    while True:
        follow = np.zeros(n, np.int64)
        follow[:-step] = rank[step:] + 1
        keys = rank * (n + 1) + follow
        order = np.argsort(keys)
        ordered = keys[order]
        new = np.r_[False, ordered[1:] != ordered[:-1]]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        if rank.max() == n - 1:
            return order
        step *= 2


#: An odd base, its inverse modulo 2^64, and a random value for each symbol.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
VALUES = np.random.default_rng(7).integers(1, 1 << 63, 512, np.uint64)
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept for later calls."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(known)
    return known[:n]


def prefix_sums(text: np.ndarray) -> np.ndarray:
    """Sums of the values of the first 0, 1, ... symbols, each times a power of the base."""
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(VALUES[text] * powers(BASE, len(text)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of text[start:end], equal for equal content anywhere."""
    return (sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts]
