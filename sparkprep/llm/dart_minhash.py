"""DartMinHash: weighted minwise signatures from hashed darts.

Every element owns a strip as wide as its weight and a rank axis without end.  Darts hit that
area at random with density one.  Their places follow from hashes of the element alone, so two sets that
share an element see the same darts in it.  A dart also names one of ``k`` coordinates.  A
signature keeps each coordinate's dart of lowest rank.  Two signatures agree in a coordinate with
a probability equal to the weighted Jaccard similarity.  Only about ``k * ln k`` darts of lowest
rank are thrown, whatever the number of elements.
"""

from __future__ import annotations

import math

import numpy as np

U64 = np.uint64
STEP = U64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit hash (the splitmix64 finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def unit(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from hashes."""
    return ((x >> U64(11)).astype(np.float64) + 1.0) * 2.0**-53


def signature(elements: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` dart hashes of a non-empty set of distinct 64-bit elements with positive weights."""
    reach = k * (math.log(k) + 4.0) / float(weights.sum())
    while True:
        darts, ranks = throw(elements, weights, reach)
        darts = darts[np.argsort(ranks)]
        found, first = np.unique(darts % U64(k), return_index=True)
        if len(found) == k:
            return darts[first]
        reach *= 2.0


def throw(elements: np.ndarray, weights: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and ranks of all darts with a rank up to ``reach`` inside the elements' strips.

    Strips are cut into regions at weights 1, 2, 4, 8 and so on; each region has its own darts.
    """
    darts, ranks, low, width, layer = [], [], 0.0, 1.0, 0
    while len(elements):
        seeds = mix(elements + np.array(layer, U64) * np.array([STEP]))
        inside, base, done = weights, np.zeros(len(seeds)), 0
        while len(seeds):
            more = math.ceil(reach * width) + 1
            steps = mix(seeds[:, None] + np.arange(done + 1, done + more + 1, dtype=U64) * STEP)
            at = base[:, None] - np.cumsum(np.log(unit(steps)), axis=1) / width
            row, column = np.nonzero(at <= reach)
            hashes = mix(steps[row, column])
            hit = low + width * unit(mix(hashes)) <= inside[row]
            darts.append(hashes[hit])
            ranks.append(at[row, column][hit])
            on = at[:, -1] <= reach
            seeds, inside, base, done = seeds[on], inside[on], at[on, -1], done + more
        low = low + width
        wider = weights > low
        elements, weights = elements[wider], weights[wider]
        width, layer = low, layer + 1
    return np.concatenate(darts), np.concatenate(ranks)
