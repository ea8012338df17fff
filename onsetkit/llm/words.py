"""Hashes of all words of many texts at once, computed on the bytes with numpy.

A word is a run of bytes other than the ASCII white space characters; A-Z count
as a-z.  Equal words have equal 64-bit hashes in every process."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

#: Texts are handled in groups of about so many bytes; a longer text is a group of its own.
GROUP_BYTES = 1 << 20

_WRAP = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64, endpoint=False)
_VALUES[65:91] = _VALUES[97:123]


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``GROUP_BYTES`` of the base and of its inverse modulo 2**64."""
    def of(base: int) -> np.ndarray:
        steps = np.full(GROUP_BYTES + 1, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return of(_BASE), of(_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all others."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def grouped(texts: Sequence[str | None], size: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive groups of encoded texts with the place of the first; null is empty."""
    first, group, held = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if group and held + len(data) > size:
            yield first, group
            first, group, held = i, [], 0
        group.append(data)
        held += len(data) + 1
    if group:
        yield first, group


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of ``texts`` in order: their hashes, the offsets at which each
    text's words begin (one more than texts), the joined bytes and the words' ends in them."""
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    blank = _BLANK[data]
    change = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = change[::2], change[1::2]
    # A word's hash is a difference of sums up to its end and start.  The sums are made
    # block by block, so that a long text needs no more memory than its words.
    up, down = _powers()
    before, hashes = np.empty(len(starts), dtype=np.uint64), np.empty(len(starts), dtype=np.uint64)
    back, total = np.empty(len(starts), dtype=np.uint64), 0
    for at in range(0, len(data), GROUP_BYTES):
        block = data[at:at + GROUP_BYTES]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.take(_VALUES, block, out=sums[1:], mode="clip")
        sums[1:] *= up[:len(block)]
        np.cumsum(sums[1:], out=sums[1:])
        shift = pow(_BASE, at, 1 << 64)
        begun, ended = (slice(*np.searchsorted(x, (at, at + GROUP_BYTES))) for x in (starts, ends))
        before[begun] = sums[starts[begun] - at] * np.uint64(shift) + np.uint64(total)
        back[begun] = down[starts[begun] - at] * np.uint64(pow(_INVERSE, at, 1 << 64))
        hashes[ended] = sums[ends[ended] - at] * np.uint64(shift) + np.uint64(total)
        total = (total + int(sums[-1]) * shift) & _WRAP
    hashes = mix((hashes - before) * back + (ends - starts).astype(np.uint64))
    first = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return hashes, np.searchsorted(starts, first), data, ends
