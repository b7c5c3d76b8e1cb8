"""Spans of findings in a text: (kind, start, end) in code points, with an exclusive end."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import accumulate

Span = tuple[str, int, int]


def joined(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` by start, then in the order of ``kinds``, separated by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2])))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class Cover:
    """Where sorted spans lie, so that another span is compared with few of them, however many there are."""

    def __init__(self, spans: Iterable[Span]):
        places = sorted((a, b) for _, a, b in spans)
        self._starts = [a for a, _ in places]
        self._ends = list(accumulate((b for _, b in places), max))

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self._starts, end)
        return before > 0 and self._ends[before - 1] > start
