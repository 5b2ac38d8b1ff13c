"""Sets of hashed word shingles of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BATCH_BYTES = 4_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACES = np.random.default_rng(11).integers(1, 2**63, 64, np.uint64) | np.uint64(1)

# ASCII letters in lower case; blanks are 0, every other byte counts one more than its code.
_CODES = np.arange(1, 257, dtype=np.uint64)
_CODES[ord("A") : ord("Z") + 1] += np.uint64(32)
_CODES[[0x20, *range(0x09, 0x0E)]] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its 64-bit hash."""
    inside = codes != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    place = np.arange(len(codes))
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(codes))))
    place[~inside] = 0
    powers = np.full(int(place.max()) + 1, _BASE)
    powers[0] = 1
    return starts, mix(np.add.reduceat(codes * np.multiply.accumulate(powers)[place], starts))


def shingle_sets(texts: Iterable[str | None], words: int) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of each text, sorted.

    Words are runs of anything but ASCII blanks, with A-Z in lower case. A text
    of fewer than ``words`` words is one shingle; one without words has none.
    """
    waiting, size = [], 0
    for text in texts:
        waiting.append((text or "").encode("utf-8"))
        size += len(waiting[-1])
        if size >= BATCH_BYTES:
            yield from _sets(waiting, words)
            waiting, size = [], 0
    yield from _sets(waiting, words)


def _sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    codes = _CODES[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    starts, hashes = word_hashes(codes)
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    hashes = np.append(hashes, np.zeros(words, np.uint64))
    whole = mix(sum(hashes[k : len(hashes) - words + k] * _PLACES[k] for k in range(words)))
    begin = 0
    for end in ends.tolist():
        if end - begin >= words:
            yield np.unique(whole[begin : end - words + 1])
        elif end > begin:
            own = hashes[begin:end] * _PLACES[: end - begin]
            yield mix(own.sum(dtype=np.uint64, keepdims=True))
        else:
            yield np.zeros(0, np.uint64)
        begin = end
