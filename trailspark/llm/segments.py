"""Signatures of word sets for an exact similarity join.

Sets are filed in size bands. For a band, the hash space is cut into segments so
numerous that two sets similar enough must agree on one of them (pigeonhole
principle), so equal segment contents are the join key. Which segments also file
every content with one element left out is decided per band by cost.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from trailspark.llm.wordhash import mix

BAND_RATIO = 1.25
LEAST_MEAN = 2.5


def most_difference(a: int, b: int, percent: int) -> int:
    """Largest symmetric difference of sets of sizes a and b with Jaccard >= percent / 100."""
    shared = -(-percent * (a + b) // (100 + percent))
    return a + b - 2 * shared


@dataclass(frozen=True)
class Band:
    """Sizes low .. high; ``segments`` in all, the first ``deleting`` of them also file one-deletion contents.

    ``spare`` segments are more than the pigeonhole needs, so a set may leave out that many empty ones.
    """

    number: int
    low: int
    high: int
    segments: int
    deleting: int
    spare: int


def _likely_empty(elements: int, plain: int, segments: int) -> float:
    """A count of empty plain segments that few sets of so many elements exceed."""
    mean = plain * (1 - 1 / segments) ** elements
    return mean + 3 * mean**0.5


@lru_cache(maxsize=64)
def bands(percent: int, largest: int) -> tuple[Band, ...]:
    """Bands covering the sizes 1 .. largest.

    A plan with d one-deletion and e plain segments finds every difference below
    2d + e. Its cost is the number of signatures a set files; plans whose segments
    would hold too few elements on average to tell sets apart are left out.
    """
    found, low = [], 1
    while low <= largest or not found:
        high = max(low, int(low * BAND_RATIO) - 1)
        need = most_difference(high, high, percent) + 1
        if high > 1:  # a partner one smaller may differ by one more
            need = max(need, most_difference(high - 1, high, percent) + 1)
        best = None
        for deleting in range(need // 2 + 1):
            segments = need - deleting
            spare = 0
            while 1 < segments > spare and spare < _likely_empty(low, segments + spare - deleting, segments + spare):
                spare += 1
            total = segments + spare
            mean = low / total
            if total > 1 and mean < LEAST_MEAN and deleting < need // 2:
                continue
            cost = total + deleting * (high / total + 1)
            if best is None or cost < best[0]:
                best = (cost, Band(len(found), low, high, total, deleting, spare))
            if deleting == 0:
                break
        found.append(best[1])
        low = high + 1
    return tuple(found)


def signatures(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set number, signature) pairs of sets given as sorted distinct hashes.

    Two different sets with Jaccard >= percent / 100 share at least one signature.
    """
    sizes = np.diff(bounds)
    owners, made = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for band in bands(percent, int(sizes.max(initial=0) * 2 + 1)):
        if band.segments == 1 and band.deleting == 0:
            continue  # sets this small are similar only when equal
        # Besides its own sets, a band takes those smaller ones that a set of the band can be similar to.
        chosen = np.flatnonzero((sizes <= band.high) & (100 * sizes >= percent * band.low) & (sizes > 0))
        if len(chosen):
            for owner, signature in _of_band(hashes, bounds, chosen, band):
                owners.append(owner)
                made.append(signature)
    return np.concatenate(owners), np.concatenate(made)


def _of_band(hashes: np.ndarray, bounds: np.ndarray, chosen: np.ndarray, band: Band):
    sizes = bounds[chosen + 1] - bounds[chosen]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    own = hashes[np.repeat(bounds[chosen] - starts[:-1], sizes) + np.arange(starts[-1])]
    count = np.uint64(band.segments)
    # Segments follow the order of the hashes, so each one's elements stand together.
    place = np.repeat(np.arange(len(chosen)) * band.segments, sizes) + (
        ((own >> np.uint64(32)) * count) >> np.uint64(32)
    ).astype(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    ends = np.append(begins[1:], len(own))
    values = mix(own ^ np.uint64(0x5851F42D4C957F2D))
    total = np.zeros(len(own) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    content = total[ends] - total[begins]
    place = place[begins]
    owner, segment = place // band.segments, place % band.segments
    label = mix((segment + (band.number << 32) + 1).astype(np.uint64))
    yield chosen[owner], mix(content + label)
    if band.deleting:
        with_deletions = segment < band.deleting
        lengths = np.where(with_deletions, ends - begins, 0)
        run = np.repeat(np.arange(len(begins)), lengths)
        element = np.repeat(begins - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        yield chosen[owner[run]], mix(content[run] - values[element] + label[run])
    filled = np.bincount(owner[segment >= band.deleting], minlength=len(chosen))
    crowded = band.segments - band.deleting - filled > band.spare
    # Empty segments: always filed among the one-deletion ones, else only by sets with more than the spare ones.
    short = np.flatnonzero(crowded | (np.bincount(owner[segment < band.deleting], minlength=len(chosen)) < band.deleting))
    for i in short:
        there = segment[np.searchsorted(owner, i) : np.searchsorted(owner, i + 1)]
        absent = np.setdiff1d(np.arange(band.segments if crowded[i] else band.deleting), there)
        yield np.full(len(absent), chosen[i]), mix(mix((absent + (band.number << 32) + 1).astype(np.uint64)))
