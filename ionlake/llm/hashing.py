"""64-bit hashes of all words, word runs and byte windows of a text, computed at once.

A text's bytes become the coefficients of a polynomial modulo 2**64; the hash of any part is a
difference of two prefix sums, shifted back to position 0. Equal parts have equal hashes wherever
they stand, in every process.
"""

from __future__ import annotations

import numpy as np

BASE = 0x5851F42D4C957F2D
_INVERSE = pow(BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i for i < n (modulo 2**64), kept for the next call."""
    if len(_powers[0]) < n:
        size = max(2 * len(_powers[0]), n, 1 << 16)
        for k, base in enumerate((BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (one-to-one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """For a byte array, the sums from which parts() takes hashes; one more than there are bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def parts(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from start to before end, for each pair of positions."""
    return mixed((sums[end] - sums[start]) * powers(len(sums))[1][start] + (end - start).astype(np.uint64))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_hashes(data: bytes) -> np.ndarray:
    """Hashes of the words of a UTF-8 text, in order."""
    array = np.frombuffer(data, np.uint8)
    in_word = np.concatenate(([False], ~_SPACE[array], [False]))
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    return parts(prefix_sums(array), edges[::2], edges[1::2])


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``width`` words, A to Z in lower case.

    A text with fewer words has one shingle, all of them; one without words has none.
    """
    words = word_hashes((text or "").encode().lower())
    if not len(words):
        return words
    runs = max(1, len(words) - width + 1)
    found = np.full(runs, len(words) if runs == 1 else width, np.uint64)
    for k in range(min(width, len(words))):
        found = mixed(found * np.uint64(BASE) + words[k : k + runs])
    found.sort()
    return found[np.concatenate(([True], found[1:] != found[:-1]))]
