"""Very long texts in parts, so that a task holds the words of one part at a time."""

from __future__ import annotations

from collections.abc import Iterator

SLICE = 1 << 20


def slices_at_spaces(text, space, size: int = SLICE) -> Iterator:
    """Cut a text (``str`` or ``bytes``) at the first ``space`` after every ``size`` characters."""
    start = 0
    while len(text) - start > size:
        end = text.find(space, start + size)
        if end < 0:
            break
        yield text[start:end]
        start = end + 1
    yield text[start:] if start else text
