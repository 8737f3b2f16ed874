"""64-bit hashes of many stretches of one text at once, from prefix sums."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    factors = np.full(n, base)
    factors[0] = 1
    return np.multiply.accumulate(factors)


# Text hashed at once; longer text is hashed in pieces, which keeps memory even.
PIECE = 1 << 19


class PrefixHash:
    """Hashes stretches of byte strings; keeps the powers of its base for one piece between texts."""

    def __init__(self) -> None:
        self._up, self._down = _powers(BASE, 1 << 12), _powers(INVERSE, 1 << 12)

    def stretches(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]`` for all starts, in ascending order, and ends; equal stretches have equal hashes."""
        if len(data) <= PIECE:
            return self._piece(data, starts, ends)
        hashes, first = np.empty(len(starts), "u8"), 0
        while first < len(starts):
            # A piece has all stretches that start within it, and goes on to the last of their ends.
            last, left = int(np.searchsorted(starts, starts[first] + PIECE)), starts[first]
            hashes[first:last] = self._piece(data[left:ends[first:last].max()], starts[first:last] - left, ends[first:last] - left)
            first = last
        return hashes

    def _piece(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        up, down = self._up, self._down
        if len(data) >= len(up):
            size = 1 << (len(data) + 1).bit_length()
            up, down = _powers(BASE, size), _powers(INVERSE, size)
            if size <= 4 * PIECE:  # only a single very long stretch needs more
                self._up, self._down = up, down
        sums = np.zeros(len(data) + 1, "u8")
        np.cumsum((data.astype("u8") + np.uint64(1)) * up[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype("u8"))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))
