"""Hash the overlapping word sequences of many texts at once.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_FACTORS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(count, base, np.uint64)
        powers[0] = 1
        found.append(np.cumprod(powers, dtype=np.uint64))
    return found[0], found[1]


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, and where each text's words start (one more entry at the end)."""
    raw = [(text or "").encode().lower() for text in texts]
    data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    visible = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    edges = np.flatnonzero(visible[1:] != visible[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[: len(data)], dtype=np.uint64)])
    offsets = np.cumsum([0, *(len(own) + 1 for own in raw)])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words; empty if there are fewer."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total += words[k : k + count] * _FACTORS[k]
    return mix(total)


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """Per text the sorted set of its word sequences; a shorter text's whole sequence counts as one."""
    words, starts = word_hashes(texts)
    runs = sequence_hashes(words, width)
    found = []
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        if end - start >= width:
            found.append(np.unique(runs[start : end - width + 1]))
        else:
            found.append(sequence_hashes(words[start:end], end - start) if end > start else np.empty(0, np.uint64))
    return found
