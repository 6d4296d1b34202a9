"""Remembered token ids of words."""

from __future__ import annotations

from collections.abc import Callable, Iterable

#: Words of a generation. A worker remembers the present generation and the one before it.
CACHED_WORDS = 450_000


class WordIds:
    """Ids of words as little-endian unsigned 32-bit bytes. A word is encoded once as long as it is remembered, and words that
    keep coming up are never forgotten."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self.encode, self.known, self.before = encode, {}, {}

    def learn(self, distinct: set[str]) -> None:
        missing = distinct - self.known.keys()
        if len(self.known) + len(missing) > CACHED_WORDS:
            self.known, self.before, missing = {}, self.known, distinct
        self.known.update((w, self.before[w]) for w in missing if w in self.before)
        new = [w for w in missing if w not in self.known]
        if new:
            self.known.update(zip(new, self.encode(new), strict=True))

    def join(self, words: list[str]) -> bytes:
        """Ids of the words, one after the other."""
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self.learn(set(words))
            return b"".join(map(self.known.__getitem__, words))
