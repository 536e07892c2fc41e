"""Remembering what was computed for a word, within bounded memory."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """``memo[key]`` is ``function(key)``, remembered for keys of up to 64 characters.

    All entries are forgotten when ``size`` is reached, which bounds the memory whatever
    the vocabulary.
    """

    def __init__(self, function: Callable, size: int = 300_000):
        self.function = function
        self.size = size

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= 64:
            if len(self) >= self.size:
                self.clear()
            self[key] = value
        return value
