"""Suffix arrays by induced sorting, and common prefixes in text order, in array operations.

A suffix is smaller-type if it sorts before the suffix after it, else larger-type. Suffixes
at which a smaller-type stretch begins are the leftmost-smaller ones. Once those are sorted,
one pass up and one pass down the buckets of first letters puts all others in their places,
in time proportional to the text. A bucket's entries are moved together, not one by one.
"""

from __future__ import annotations

import numpy as np


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in theirs (``seeds``). ``ends[c]``
    is where the bucket of letter c ends; the text's last letter is its only 0."""
    order = np.full(len(text), -1, np.int32)
    starts = np.concatenate([[0], ends[:-1]])
    letters = np.flatnonzero(ends > starts)
    by_letter = np.searchsorted(text[seeds], np.arange(len(ends) + 1))  # seeds are sorted by letter

    def move(entries: np.ndarray, heads: np.ndarray, kind: bool, step: int) -> None:
        """Put the suffixes before ``entries`` that are of ``kind`` next in their buckets."""
        before = entries[entries > 0] - 1
        before = before[smaller[before] == kind]
        if len(before) == 0:
            return
        letter = text[before]
        at = np.argsort(letter, kind="stable")
        counts = np.bincount(letter, minlength=len(ends))
        rank = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
        letter = letter[at]
        order[heads[letter] + rank * step] = before[at]
        heads += counts * step

    heads = starts.copy()
    for c in letters:  # upwards: larger-type suffixes from the front of each bucket
        done = starts[c]
        while done < heads[c]:
            done, entries = heads[c], order[done : heads[c]]
            move(entries, heads, False, 1)
        move(seeds[by_letter[c] : by_letter[c + 1]], heads, False, 1)
    larger, heads = heads, ends - 1
    for c in letters[::-1]:  # downwards: smaller-type suffixes from the back
        done = ends[c] - 1
        while done > heads[c]:
            done, entries = heads[c], order[heads[c] + 1 : done + 1][::-1]
            move(entries, heads, True, -1)
        move(order[starts[c] : larger[c]][::-1], heads, True, -1)
    order[0] = len(text) - 1
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of all suffixes of ``text`` (small integers from 1 on), sorted by at least
    their first ``depth`` letters; suffixes that agree on those are neighbours."""
    text = np.append(text, 0).astype(np.int16)
    n = len(text)
    rises = np.sign(np.diff(text.astype(np.int32)))
    # In a run of one letter, all suffixes are of the type of its last one.
    settled = np.where(rises != 0, np.arange(n - 1), n)
    settled = np.minimum.accumulate(settled[::-1])[::-1]
    smaller = np.append(rises[np.minimum(settled, n - 2)] > 0, True)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ends = np.cumsum(np.bincount(text))
    if n < 3:
        return np.arange(n - 1)

    # Induced sorting from any order by first letter sorts the substrings between seeds.
    order = _induce(text, smaller, lms[np.argsort(text[lms], kind="stable")], ends)
    place = np.full(n, -1, np.int32)
    place[lms] = np.arange(len(lms))
    by_substring = place[order]
    by_substring = by_substring[by_substring >= 0]
    sizes = np.append(np.diff(lms), 0) + 1
    a, b = by_substring[:-1], by_substring[1:]
    new = sizes[a] != sizes[b]
    left, at = np.flatnonzero(~new), 0
    one, other, size = lms[a[left]], lms[b[left]], sizes[a[left]]
    while len(left):  # compare neighbours letter by letter while they agree
        differs = text[one + at] != text[other + at]
        new[left[differs]] = True
        at += 1
        agree = ~differs & (size > at)
        left, one, other, size = left[agree], one[agree], other[agree], size[agree]
    names = np.empty(len(lms), np.int64)
    names[by_substring] = np.concatenate([[0], np.cumsum(new)])

    # Names of 1, 2, 4, ... substrings in a row, until all differ or cover the depth; each
    # substring has two letters at least before the next one.
    reach = 1
    while names.max(initial=0) + 1 < len(lms) and 2 * reach < depth:
        after = np.zeros(len(lms), np.int64)
        after[:-reach] = names[reach:] + 1
        pairs = names * (len(lms) + 1) + after
        rank = np.argsort(pairs)
        names[rank] = np.concatenate([[0], np.cumsum(np.diff(pairs[rank]) != 0)])
        reach *= 2
    return _induce(text, smaller, lms[np.argsort(names)], ends)[1:]


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each place of ``text`` (bytes), how many bytes its suffix shares with the one before
    it in ``order``, up to ``limit``.

    In text order the length falls by one at most from place to place, and by exactly one
    where the two bytes before both suffixes are equal. Only the other places are compared.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.zeros(limit + 8, text.dtype)])
    here = np.arange(n)
    follows = (before > 0) & (here > 0)
    follows &= padded[before - 1] == padded[here - 1]
    follows[1:] &= before[1:] == before[:-1] + 1
    compared = np.flatnonzero(~follows)
    length = np.zeros(n, np.int64)
    left = compared[before[compared] >= 0]
    inside = n - np.maximum(left, before[left])
    for at in range(n):
        same = (padded[left + at] == padded[before[left] + at]) & (at < inside)
        left, inside = left[same], inside[same]
        length[left] += 1
        if not len(left):
            break
    source = np.maximum.accumulate(np.where(~follows, here, 0))
    return np.minimum(length[source] - (here - source), limit)
