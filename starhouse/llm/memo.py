"""A bounded lookup that computes missing entries, shared by per-word work."""

from __future__ import annotations


class Memo(dict):
    """``memo[key]`` computes and remembers ``make(key)``.

    Text repeats its words, so work that depends on a word alone is done once
    per worker.  When the table holds ``limit`` entries it starts afresh, which
    bounds memory and changes no result.
    """

    def __init__(self, make, limit: int = 500_000):
        super().__init__()
        self.make = make
        self.limit = limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value
