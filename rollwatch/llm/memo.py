"""A bounded memoisation cache with no Python function call overhead on hits."""

from collections.abc import Callable

MAX_KEY_LENGTH = 128


class Memo(dict):
    """A dict where ``memo[key]`` returns ``compute(key)``, caching the first ``capacity`` short keys.

    Entries are never evicted. Frequent words tend to appear early, so this works nearly as well as an
    eviction policy.
    """

    __slots__ = ("_capacity", "_compute")

    def __init__(self, compute: Callable, capacity: int = 400_000):
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: str | bytes):
        value = self._compute(key)
        if len(self) < self._capacity and len(key) <= MAX_KEY_LENGTH:
            self[key] = value
        return value
