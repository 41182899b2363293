"""Vectorised hashes of words, word windows and bytes over a batch of texts.

Every function works on one flat byte buffer that holds a batch of texts, so
the cost per word is a few array operations and no Python call.  Hashes are
polynomials over 64-bit words: the sum of ``value[i] * BASE**i`` over a prefix
gives the hash of any slice as a difference of two prefix sums, moved back to
position 0 with the inverse power (an odd base has one modulo 2**64).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
SEQUENCE_BASE = 0xC2B2AE3D27D4EB4F | 1

# Texts are processed in slices of about this many bytes, which keeps the
# working arrays inside the processor's caches.
SLICE_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(BASE))

# Blanks as most tokenisers by white space see them: space and \t \n \v \f \r.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` and of its inverse, modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, SLICE_BYTES * 2)
        inverse = pow(base, -1, 1 << 64)
        have = tuple(np.concatenate([np.ones(1, U64), np.cumprod(np.full(size - 1, b, U64))])
                     for b in (base, inverse))
        if size <= SLICE_BYTES * 8:
            _POWERS[base] = have
    return have


def prefix_sums(values: np.ndarray, base: int) -> np.ndarray:
    """Prefix sums of ``values[i] * base**i``, starting with 0."""
    out = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * powers(base, len(values) + 1)[0][:len(values)], out=out[1:])
    return out


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hashes of the slices ``[start, end)`` of the sequence behind ``sums``."""
    inverse = powers(base, len(sums))[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(U64))


def slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts holding about ``SLICE_BYTES`` together."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > SLICE_BYTES:
            yield first, i
            first, size = i, 0
        size += len(t) + 1
    if first < len(texts):
        yield first, len(texts)


class Words:
    """The words of a slice of texts: byte positions, hashes, and each text's word range.

    ``starts`` and ``ends`` are positions in ``data``; the words of text ``k``
    are ``bounds[k]:bounds[k + 1]``.  Words are runs of non-blank bytes, which
    never splits a UTF-8 character because blanks are ASCII.
    """

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join(texts) + b"\n"
        raw = np.frombuffer(self.data, dtype=np.uint8)
        blank = BLANK[raw]
        edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        if not blank[0]:
            edge = np.concatenate([[0], edge])
        self.starts, self.ends = edge[0::2], edge[1::2]
        self.offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        self.bounds = np.searchsorted(self.starts, self.offsets)
        sums = prefix_sums(BYTE_VALUES[raw], BASE)
        self.hashes = slice_hashes(sums, self.starts, self.ends, BASE)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive items (runs may span texts; callers cut them)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=U64)
    starts = np.arange(n)
    return slice_hashes(prefix_sums(hashes, SEQUENCE_BASE), starts, starts + width, SEQUENCE_BASE)
