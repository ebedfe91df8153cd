"""Character spans of one text: overlap tests and redaction."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable


class Cover:
    """A set of disjoint ``(start, end)`` spans with look-ups in logarithmic time."""

    def __init__(self, spans: Iterable[tuple[int, int]] = ()):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def overlaps(self, start: int, end: int) -> bool:
        at = bisect_right(self.starts, start)
        return (at > 0 and self.ends[at - 1] > start) or (at < len(self.starts) and self.starts[at] < end)

    def add(self, start: int, end: int) -> bool:
        """Add a span unless it overlaps one that is there; whether it was added."""
        if self.overlaps(start, end):
            return False
        at = bisect_right(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)
        return True

    def replaced(self, text: str, mark: str) -> str:
        """``text`` with every span replaced by ``mark``."""
        pieces, done = [], 0
        for start, end in zip(self.starts, self.ends):
            pieces += [text[done:start], mark]
            done = end
        return "".join([*pieces, text[done:]])
