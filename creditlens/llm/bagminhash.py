"""Weighted minwise signatures (BagMinHash) of many multisets at once.

Each element of weight ``w`` stands for the interval from 0 to ``w``, cut at the
whole numbers.  Points fall on it as a Poisson process of rate 1, and each point
goes to one register at random; a register keeps its earliest point.  Two
multisets then agree in a register with a probability equal to their weighted
Jaccard similarity.  The process is built as a hierarchy: intervals that double
in length ([0, 1), [1, 2), [2, 4), ...) have a process each, and in an
element's last, partly covered interval every point draws its place and counts
only below ``w``.  An element stops when its next point comes later than all
registers of its set, so most elements draw one or two points.
"""

from __future__ import annotations

import numpy as np

from creditlens.llm.wordhash import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(state: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit states."""
    return ((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n_sets: int, registers: int) -> np.ndarray:
    """Signatures (n_sets, registers) of 64-bit values.

    ``owner`` is the sorted set number of each (set, element) pair, ``element``
    a 64-bit hash and ``weight`` a positive whole number.  Sets without elements
    get the greatest value in every register.
    """
    least = np.full(n_sets * registers, np.inf)
    parts = []
    level = 0
    while True:
        low = 0 if level == 0 else 1 << (level - 1)
        here = np.flatnonzero(weight > low)
        if not len(here):
            break
        length = max(low, 1)
        parts.append((owner[here], mix(element[here] ^ mix(np.full(1, level, np.uint64))), np.full(len(here), float(length)),
                      np.minimum(weight[here] - low, length) / length))
        level += 1
    if not parts:
        return np.full((n_sets, registers), np.iinfo(np.uint64).max, np.uint64)
    who, state, rate, share = (np.concatenate(x) for x in zip(*parts, strict=True))
    time = np.zeros(len(who))
    while len(who):
        state = mix(state + _STEP)
        time = time - np.log(_uniform(state)) / rate
        drawn = mix(state ^ np.uint64(0xD1B54A32D192ED03))
        place = (drawn >> np.uint64(32)).astype(np.float64) * 2.0 ** -32
        counts = place < share
        register = ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(least, who[counts] * registers + register[counts], time[counts])
        latest = least.reshape(n_sets, registers).max(axis=1)
        alive = time < latest[who]
        who, state, rate, share, time = who[alive], state[alive], rate[alive], share[alive], time[alive]
    return least.view(np.uint64).reshape(n_sets, registers)
