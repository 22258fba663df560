"""Split a text's long windows into groups that depend on their content alone.

Every window of ``size`` bytes belongs to the place in it whose short string has the smallest
hash. Equal windows in two texts choose the same place, so comparing groups finds all equal
windows, although there are only a few groups for each ``size`` bytes.
"""

from __future__ import annotations

import numpy as np

GRAM = 64
#: Windows handled at once, which bounds memory for very long texts.
STRETCH = 1 << 20


def smallest_places(data: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` bytes, the place (from the start of ``data``) of its smallest string."""
    state = data.astype(np.uint64) + np.uint64(1)
    step = 1
    while step < GRAM:
        state = (state[:-step] ^ (state[:-step] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + state[step:]
        step *= 2
    state = (state ^ (state >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    best = (state & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(state), dtype=np.uint64)
    width, span = size - GRAM + 1, 1
    while span * 2 <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    if span < width:
        best = np.minimum(best[:len(best) - (width - span)], best[width - span:])
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


def window_groups(raw: bytes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(place, first, last)``: the windows starting at ``first`` to ``last`` that belong to each place."""
    n = len(raw) - size + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    data, places, firsts = np.frombuffer(raw, np.uint8), [], []
    for start in range(0, n, STRETCH):
        end = min(n, start + STRETCH)
        found = smallest_places(data[start:end + size - 1], size) + start
        new = np.flatnonzero(np.diff(found, prepend=-1))
        places.append(found[new])
        firsts.append(new + start)
    place, first = np.concatenate(places), np.concatenate(firsts)
    new = np.flatnonzero(np.diff(place, prepend=-1))
    place, first = place[new], first[new]
    return place, first, np.append(first[1:], n) - 1
