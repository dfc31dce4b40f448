"""Suffix arrays by induced sorting, in numpy.

A suffix is small (S) if it comes before the one that starts a character later,
else large (L).  S suffixes whose left neighbour is L (leftmost-smaller, LMS)
are sorted first, by naming the substrings between them and sorting the string
of names recursively.  Their order then induces that of all others: going
through the array, each suffix puts its left neighbour at the next free place
of that neighbour's first character.

The scan is sequential in principle.  Here it takes as many entries at once as
come before the first place that any of them fills, which gives the same order.
"""

from __future__ import annotations

import numpy as np

from cardwatch.llm.sequences import ranges


def _small(text: np.ndarray) -> np.ndarray:
    """Which suffixes are S.  The last one, the text's unique least character, is."""
    n = len(text)
    small = np.ones(n, dtype=bool)
    if n > 1:
        differs = np.flatnonzero(text[:-1] != text[1:])
        runs = np.diff(differs, prepend=-1)
        small[:-1] = np.repeat(text[differs] < text[differs + 1], runs)
    return small


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and its length."""
    starts = (values[1:] != values[:-1]).nonzero()[0]
    bounds = np.empty(len(starts) + 2, np.int64)
    bounds[0], bounds[-1] = 0, len(values)
    np.add(starts, 1, out=bounds[1:-1])
    return bounds[:-1], bounds[1:] - bounds[:-1]


def _induce(order: np.ndarray, text: np.ndarray, wanted: np.ndarray, free: np.ndarray) -> None:
    """Scan ``order`` and put the left neighbour of each entry, if ``wanted``,
    at the next free place of its character.  ``free`` is used up."""
    n, at, step = len(order), 0, 1024
    while at < n:
        block = order[at : at + step]
        source = (block > 0).nonzero()[0]
        left = block[source] - 1
        keep = wanted[left]
        source, left = source[keep], left[keep]
        if not len(left):
            at += len(block)
            step = min(step * 2, 1 << 20)
            continue
        first = text[left]
        by_character = np.argsort(first, kind="stable")
        first, left, source = first[by_character], left[by_character], source[by_character]
        starts, counts = _groups(first)
        places = np.arange(len(first)) + (free[first[starts]] - starts).repeat(counts)
        end = min(int(places.min()), at + len(block))
        if end - at < 32 < len(block):
            # Runs of one character fill the next places again and again: go singly.
            end = min(at + 256, n)
            for seat in range(at, end):
                previous = order[seat] - 1
                if previous >= 0 and wanted[previous]:
                    character = text[previous]
                    order[free[character]] = previous
                    free[character] += 1
            at, step = end, 512
            continue
        if end < at + len(block):
            ready = source < end - at
            first, left, places = first[ready], left[ready], places[ready]
            starts, counts = _groups(first)
            step = max(256, 2 * (end - at))
        else:
            step = min(step * 2, 1 << 20)
        order[places] = left
        free[first[starts]] += counts
        at = end


def _sorted_from(text: np.ndarray, small: np.ndarray, ends: np.ndarray, sizes: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in the order that ``lms`` induces.  LMS suffixes with the
    same first character must be in their final order among themselves."""
    order = np.full(len(text), -1, np.int32)
    by_character = np.argsort(text[lms], kind="stable")
    first = text[lms][by_character]
    counts = np.bincount(first, minlength=len(ends))
    seats = ends - counts
    order[np.arange(len(lms)) + (seats - (np.cumsum(counts) - counts))[first]] = lms[by_character]
    _induce(order, text, ~small, ends - sizes)
    # The same scan from the right; places are counted from there.
    _induce(order[::-1], text, small, len(text) - ends)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` in their order.  ``text`` holds
    small non-negative integers and ends with its only 0."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int32)
    small = _small(text)
    is_lms = small.copy()
    is_lms[0] = False
    is_lms[1:] &= ~small[:-1]
    lms = np.flatnonzero(is_lms)
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    order = _sorted_from(text, small, ends, sizes, lms)
    if len(lms) > 1:
        found = order[is_lms[order]].astype(np.int64)
        names = np.zeros(n, np.int32)
        names[found] = _names(text, lms, found)
        reduced = names[lms]
        if reduced.max() + 1 < len(lms):
            found = lms[suffix_array(reduced)]
        order = _sorted_from(text, small, ends, sizes, found)
    return order


def _names(text: np.ndarray, lms: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Numbers for the sorted LMS substrings ``found``: equal ones share one.
    A substring reaches to the next LMS position, included."""
    lengths = np.diff(lms, append=lms[-1]) + 1
    length_of = lengths[np.searchsorted(lms, found)]
    same = length_of[1:] == length_of[:-1]
    at = np.flatnonzero(same)
    if len(at):
        count = length_of[at]
        differs = text[ranges(found[at], count)] != text[ranges(found[at + 1], count)]
        same[at] = ~np.logical_or.reduceat(differs, np.cumsum(count) - count)
    return np.concatenate([[0], np.cumsum(~same)])


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position of ``text``, how much its suffix has in common with the
    one before it in ``order``.

    Where the characters left of both are equal, the value is one less than that
    of the position before.  Only the others are compared, eight bytes a step.
    """
    n = len(text)
    before = np.zeros(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = n - 1
    left = np.zeros(n, dtype=bool)
    left[1:] = (text[:-1] == text[before[1:] - 1]) & (before[1:] > 0)
    left[order[0]] = False
    own = np.flatnonzero(~left)
    padded = np.concatenate([text.astype("<u2"), np.arange(4, dtype="<u2")])
    fours = np.ndarray((n,), dtype="<u8", buffer=padded, strides=(2,))
    common = np.zeros(len(own), np.int64)
    todo, a, b = np.arange(len(own)), own, before[own]
    while len(todo):
        differs = fours[np.minimum(a, n - 1)] ^ fours[np.minimum(b, n - 1)]
        differs[(a >= n) | (b >= n)] = 1
        equal = np.bitwise_count(~differs & (differs - np.uint64(1))).astype(np.int64) // 16
        equal[differs == 0] = 4
        common[todo] += np.minimum(equal, n - np.maximum(a, b))
        more = differs == 0
        todo, a, b = todo[more], a[more] + 4, b[more] + 4
    common[own == order[0]] = 0
    run = np.diff(own, append=n)
    return np.repeat(common + own, run) - np.arange(n)
