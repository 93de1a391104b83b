"""What a Python worker remembers between texts, within a fixed number of entries."""

from __future__ import annotations

#: Entries of one memory; forgetting changes no result, only the time it takes.
REMEMBERED = 400_000


class Memory(dict):
    """A dictionary that makes missing entries, and starts afresh when it is full."""

    def __init__(self, make, most: int = REMEMBERED):
        super().__init__()
        self._make, self._most = make, most

    def __missing__(self, key):
        if len(self) >= self._most:
            self.clear()
        value = self[key] = self._make(key)
        return value

    def room(self, wanted: int) -> int:
        """Make room for entries that are added from outside; how many may be added."""
        if len(self) + wanted > self._most:
            self.clear()
        return min(wanted, self._most)
