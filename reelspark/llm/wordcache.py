"""A bounded memory of encoded words that keeps the ones in use."""

from __future__ import annotations


class WordCache(dict):
    """Words and their ids in two generations.

    Once the younger one is full it becomes the older one. Words that come up
    again move back, so frequent words stay and memory is bounded.
    """

    def __init__(self, most: int):
        super().__init__()
        self.most, self.older = most, {}

    def unknown(self, words: set[str]) -> list[str]:
        """The words still to be encoded; the others are ready to be looked up."""
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()
        missing = words - self.keys()
        known = missing & self.older.keys()
        self.update((word, self.older[word]) for word in known)
        return list(missing - known)
