"""Helpers for texts of any length inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

UPPER_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Longer texts are worked on in parts of about this size, which bounds memory.
PIECE_BYTES = 1 << 20
BLANKS = b" \t\n\r\v\f"


def pieces(data: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """Parts of a text of about ``size`` bytes, cut at blanks only, so that no word is split."""
    start = 0
    while len(data) - start > size:
        end = start + size
        # Look for the next blank in short steps: a word may be very long.
        while end < len(data) and data[end] not in BLANKS:
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]
