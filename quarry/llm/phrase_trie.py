"""Counts phrases in bounded memory, as a trie of words over hash tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

MOST_ENTRIES = 600_000
BURST = 4096
WINDOWS_AT_ONCE = 500_000
_LOW = (1 << 32) - 1


class PhraseTrie:
    """Counts phrases of two or three words, each word given by a 64-bit code.

    A phrase's first word leads to a hash table with the counts of what may follow. In a trie of three words, a table of more than
    ``BURST`` entries bursts into one for each second word. When there are more than ``MOST_ENTRIES`` in
    all, whole subtrees leave as sorted runs, the largest first, until half are left. A phrase can
    be in several runs, so the counts of all runs have to be added up.
    """

    def __init__(self, words: int):
        self.words = words
        self.ids: dict[int, int] = {}  # codes to small numbers, so that two of them fit into one key
        self.codes: list[int] = []
        self.tables: dict[int, Counter] = {}  # by first word
        self.burst: dict[int, dict[int, Counter]] = {}  # by first and second word
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, phrases: np.ndarray) -> Iterator[np.ndarray]:
        """Count phrases, one per column; yields the runs that have to leave."""
        self.waiting.append(phrases)
        self.n_waiting += phrases.shape[1]
        if self.n_waiting >= WINDOWS_AT_ONCE:
            yield from self._insert()

    def finish(self) -> Iterator[np.ndarray]:
        """Yield all that is left as runs."""
        yield from self._insert()
        yield from self._spill(0)

    def _numbered(self, codes: np.ndarray) -> np.ndarray:
        distinct, places = np.unique(codes, return_inverse=True)
        numbers = np.empty(len(distinct), dtype=np.int64)
        for i, code in enumerate(distinct.tolist()):
            numbers[i] = self.ids.setdefault(code, len(self.codes))
            if numbers[i] == len(self.codes):
                self.codes.append(code)
        return numbers[places].reshape(codes.shape)

    def _insert(self) -> Iterator[np.ndarray]:
        if not self.n_waiting:
            return
        numbers = self._numbered(np.concatenate(self.waiting, axis=1))
        self.waiting, self.n_waiting = [], 0
        rest = numbers[1] if self.words == 2 else numbers[1] << 32 | numbers[2]
        order = np.lexsort((rest, numbers[0]))
        firsts, starts = np.unique(numbers[0][order], return_index=True)
        rest, ends = rest[order], [*starts[1:].tolist(), numbers.shape[1]]
        for first, a, b in zip(firsts.tolist(), starts.tolist(), ends):
            if first in self.burst:
                self._into_children(self.burst[first], Counter(rest[a:b].tolist()))
                continue
            table = self.tables.setdefault(first, Counter())
            table.update(rest[a:b].tolist())
            if self.words == 3 and len(table) > BURST:
                self.burst[first] = {}
                self._into_children(self.burst[first], self.tables.pop(first))
        if self._entries() > MOST_ENTRIES:
            yield from self._spill(MOST_ENTRIES // 2)

    @staticmethod
    def _into_children(children: dict[int, Counter], counts: Counter) -> None:
        for key, n in counts.items():
            children.setdefault(key >> 32, Counter())[key & _LOW] += n

    def _entries(self) -> int:
        return sum(map(len, self.tables.values())) + sum(len(t) for children in self.burst.values() for t in children.values())

    def _spill(self, keep: int) -> Iterator[np.ndarray]:
        """Let subtrees go until at most ``keep`` entries are left; each run is (word, ..., count) by column, sorted."""
        sizes = {first: len(t) for first, t in self.tables.items()}
        sizes |= {first: sum(map(len, children.values())) for first, children in self.burst.items()}
        left, keys, counts, firsts, lengths = sum(sizes.values()), [], [], [], []
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if left <= keep:
                break
            left -= sizes[first]
            if first in self.burst:
                for second, table in self.burst.pop(first).items():
                    keys.extend(second << 32 | third for third in table)
                    counts.extend(table.values())
            else:
                table = self.tables.pop(first)
                keys.extend(table)
                counts.extend(table.values())
            firsts.append(first)
            lengths.append(sizes[first])
        if keys:
            code, rest = np.array(self.codes, dtype=np.int64), np.array(keys, dtype=np.int64)
            words = [code[np.repeat(np.array(firsts, dtype=np.int64), lengths)]]
            words += [code[rest]] if self.words == 2 else [code[rest >> 32], code[rest & _LOW]]
            run = np.stack([*words, np.array(counts, dtype=np.int64)])
            yield run[:, np.lexsort(run[-2::-1])]
        if not self.tables and not self.burst:
            self.ids, self.codes = {}, []
