"""Replace character spans in text."""

from __future__ import annotations

from collections.abc import Iterable


def replace_spans(text: str, spans: Iterable[tuple[int, int]], replacement: str) -> str:
    """Replace each span of code points with `replacement`, merging overlapping or adjacent spans."""
    segments: list[str] = []
    position = 0
    for start, end in sorted(spans):
        if start > position or not segments:
            segments.append(text[position:start])
        position = max(position, end)
    return replacement.join([*segments, text[position:]])
