"""Character spans found in texts: ``(kind, start, end)`` in code points, the end exclusive."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable
from hashlib import sha256
from itertools import accumulate

Span = tuple[str, int, int]


def matches(kind: str, pattern: re.Pattern, text: str, accepted: Callable[[re.Match], bool] = lambda m: True) -> list[Span]:
    """Leftmost matches that do not overlap; one that is not accepted is dropped, and the search goes on behind it."""
    return [(kind, m.start(), m.end()) for m in pattern.finditer(text) if accepted(m)]


def in_order(spans: Iterable[Span], kinds: list[str]) -> list[Span]:
    """Spans by start, and by the place of their kind in ``kinds`` where they start together."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def joined(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: Iterable[Span]) -> str:
    return sha256(joined(spans).encode()).hexdigest()


def apart(spans: Iterable[Span], taken: list[Span]) -> list[Span]:
    """The spans that overlap none of ``taken`` and none kept before them."""
    taken = sorted(taken, key=lambda s: s[1])
    starts, reach = [s[1] for s in taken], [0, *accumulate((s[2] for s in taken), max)]
    kept: list[Span] = []
    bounds: list[int] = []  # starts and ends of the kept spans in turn, all ascending
    for span in spans:
        place = bisect_right(bounds, span[1])
        free = place % 2 == 0 and (place == len(bounds) or span[2] <= bounds[place])
        if free and reach[bisect_left(starts, span[2])] <= span[1]:
            bounds[place:place] = span[1:]
            kept.append(span)
    return kept
