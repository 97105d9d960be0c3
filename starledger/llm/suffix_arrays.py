"""Suffix arrays of many short texts at once, by induced sorting, and their common prefixes.

The texts ("lanes") advance together, one step of the linear scan at a time, so that numpy does for a
thousand of them what a loop would do for one. Positions are those in all lanes joined; as every lane has
characters of its own, greater than those of the lanes before, one array holds all suffix arrays in turn.
"""

from __future__ import annotations

import numpy as np


def _suffix_types(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for suffixes that are smaller than the next one; a lane's last character counts as such."""
    turns = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    rising = np.append(text[turns[:-1]] < text[turns[:-1] + 1], True)
    smaller = np.repeat(rising, np.diff(turns, prepend=-1))
    smaller[ends] = True
    return smaller


def _induce(text: np.ndarray, smaller: np.ndarray, minima: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the order of the leftmost smaller ones, in two scans over the buckets.

    Lanes come by falling length, so those still running are always the first ones.
    """
    text = text.astype(np.int64)
    order = np.full(len(text), -1)
    counts = np.bincount(text)
    tails = np.cumsum(counts)
    grouped = minima[np.argsort(text[minima], kind="stable")].astype(np.int64)
    bucket = text[grouped]
    order[tails[bucket] - np.searchsorted(bucket, bucket, "right") + np.arange(len(bucket))] = grouped
    # The bucket of the suffix before each one, or -1 if the scan does not place that; the last item is for gaps.
    larger_before, smaller_before = np.full(len(text) + 1, -1), np.full(len(text) + 1, -1)
    larger_before[1:-1] = np.where(smaller[:-1], -1, text[:-1])
    smaller_before[1:-1] = np.where(smaller[:-1], text[:-1], -1)
    larger_before[starts] = smaller_before[starts] = -1
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), "left").tolist()  # lanes longer than i
    free, scan = tails - counts, starts.astype(np.int64)
    for lanes in running:
        at = order.take(scan[:lanes])
        scan[:lanes] += 1
        bucket = larger_before.take(at, mode="wrap")
        placed = np.flatnonzero(bucket >= 0)
        bucket = bucket.take(placed)
        to = free.take(bucket)
        order[to] = at.take(placed) - 1
        free[bucket] = to + 1
    free, scan = tails, starts + lengths - 1
    for lanes in running:
        at = order.take(scan[:lanes])
        scan[:lanes] -= 1
        bucket = smaller_before.take(at, mode="wrap")
        placed = np.flatnonzero(bucket >= 0)
        bucket = bucket.take(placed)
        to = free.take(bucket) - 1
        order[to] = at.take(placed) - 1
        free[bucket] = to
    return order


def _piece_ranks(code: np.ndarray, group: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Rank of each piece of ``code`` by its group and then its content: how many pieces are smaller.

    As many characters as a number holds are compared at once; those still tied go on with the next.
    """
    bits = int(code.max()).bit_length()
    ranks, left, done = group, np.arange(len(start)), 0
    while len(left):
        known = ranks[left]
        fit = max(1, (63 - int(known.max()).bit_length()) // bits)
        key = known.astype(np.int64)
        for k in range(done, done + fit):
            inside = k < length[left]
            key = key << bits | np.where(inside, code.take(start[left] + k, mode="clip"), 0)
        done += fit
        order = np.argsort(key, kind="stable")
        key, left = key[order], left[order]
        new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        size = np.diff(new, append=len(key))
        if ranks is group:
            ranks = np.empty(len(start), np.int64)
            ranks[left] = np.repeat(new, size)
        else:  # pieces of one earlier rank are still side by side
            known = ranks[left]
            run = np.flatnonzero(np.append(True, known[1:] != known[:-1]))
            ranks[left] = known + np.repeat(new, size) - np.repeat(run, np.diff(run, append=len(known)))
        left = left[np.repeat(size > 1, size) & (length[left] > done)]
    return ranks


def suffix_arrays(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Suffix arrays of all lanes, one after the other.

    ``text`` holds whole numbers; each lane, by falling length, ends with a 0 that it has nowhere else.
    """
    lane = np.repeat(np.arange(len(starts)), lengths)
    widths = np.maximum.reduceat(text, starts).astype(np.int64) + 1
    own = (text + (np.cumsum(widths) - widths)[lane]).astype(np.int32)
    ends = starts + lengths - 1
    smaller = _suffix_types(own, ends)
    is_minimum = smaller.copy()
    is_minimum[1:] &= ~smaller[:-1]
    is_minimum[starts] = False
    is_minimum[ends] = True
    minima = np.flatnonzero(is_minimum).astype(np.int32)

    # The pieces from one minimum to the next, in order; of equal characters, those before a rise are larger.
    length = np.diff(minima, append=len(text)) + 1
    length[np.searchsorted(minima, ends)] = 1
    ranks = _piece_ranks(text.astype(np.int64) * 2 + smaller, lane[minima], minima, length)
    by_rank = np.argsort(ranks, kind="stable")
    by_piece = minima[by_rank]
    new = np.append(True, np.diff(ranks[by_rank]) > 0)
    if new.all():
        return _induce(own, smaller, by_piece, starts, lengths)

    # Names of the pieces make a shorter text in each lane; its suffix array orders the pieces' suffixes.
    counts = np.bincount(lane[minima], minlength=len(starts))
    first = np.cumsum(counts) - counts
    rank = np.cumsum(new)
    names = np.empty(len(text), np.int32)
    names[by_piece] = rank - np.repeat(rank[first], counts)
    falling = np.argsort(-counts, kind="stable")
    moved = np.concatenate([[0], np.cumsum(counts[falling])[:-1]])
    shift = np.repeat(first[falling] - moved, counts[falling])
    pieces = minima[np.arange(len(minima)) + shift]
    ordered = pieces[suffix_arrays(names[pieces], moved, counts[falling])]
    return _induce(own, smaller, ordered, starts, lengths)


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every position, how much its suffix shares with the one before it in its lane's suffix array.

    Where the characters before both are equal too, it is one less than for the position before; only
    the others are compared.
    """
    place = np.arange(len(text), dtype=np.int32)
    before = np.empty(len(text), np.int32)
    before[order[1:]] = order[:-1]
    none = order[starts]
    before[none] = none
    is_start = np.zeros(len(text) + 1, bool)
    is_start[starts] = True
    compared = (text[place - 1] != text[before - 1]) | is_start[:-1] | is_start[before]
    compared[none] = True
    compared[(none + 1)[none + 1 < len(text)]] = True
    shared = np.zeros(len(text), np.int32)
    counted = compared.copy()
    counted[none] = False
    left, k = np.flatnonzero(counted), 0
    other = before[left]
    while len(left):
        equal = text[left + k] == text[other + k]
        shared[left[~equal]] = k
        left, other, k = left[equal], other[equal], k + 1
    at = np.maximum.accumulate(np.where(compared, place, 0))
    return shared[at] - (place - at)
