"""Periodic runs of words: stretches of a text that repeat themselves at once.

A run is a stretch of words in which every word equals the one ``period`` words before it, at least
two periods long, and which neither neighbour continues. The word suffixes of a text are sorted, and
neighbours in that order are united from the longest common prefix down to the shortest. Each class
keeps its positions in order. When two positions i < j become neighbours in a class at a common prefix
of n words, and j - i is n at most, the words from i to j + n repeat with period j - i. Such a stretch
is a run if nothing precedes it in the same period; every run is found this way, once and with its
smallest period.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ionlake.llm.hashing import BASE, mixed
from ionlake.llm.tables import free_name

#: Words that a run has at least.
SHORTEST = 12
BLOCK = 1000


class Positions:
    """A growing ordered set of positions, in blocks, so that a new one moves few others."""

    def __init__(self, first: int):
        self.blocks, self.starts, self.size = [[first]], [first], 1

    def __iter__(self) -> Iterator[int]:
        for block in self.blocks:
            yield from block

    def neighbours(self, x: int) -> tuple[int, int]:
        """The last position before x, or -1, and the first one after x, or a very large one."""
        b = bisect(self.starts, x) - 1
        if b < 0:
            return -1, self.starts[0]
        block = self.blocks[b]
        k = bisect(block, x)
        after = block[k] if k < len(block) else self.starts[b + 1] if b + 1 < len(self.starts) else 1 << 60
        return block[k - 1], after

    def add(self, x: int) -> None:
        b = max(0, bisect(self.starts, x) - 1)
        block = self.blocks[b]
        insort(block, x)
        self.starts[b] = block[0]
        self.size += 1
        if len(block) > BLOCK:
            self.blocks[b : b + 1] = block[: BLOCK // 2], block[BLOCK // 2 :]
            self.starts.insert(b + 1, block[BLOCK // 2])

    def unite(self, other: Positions) -> list[tuple[int, int]]:
        """Add the positions of a smaller set; returns the pairs of both that are now next to each other."""
        pairs, new = [], [*other]
        for k, x in enumerate(new):
            before, after = self.neighbours(x)
            if before >= 0 and (k == 0 or before > new[k - 1]):
                pairs.append((before, x))
            if after < 1 << 60 and (k + 1 == len(new) or after < new[k + 1]):
                pairs.append((x, after))
        for x in new:
            self.add(x)
        return pairs


def repeated(codes: np.ndarray, width: int) -> bool:
    """Whether any ``width`` codes in a row occur twice (or seem to, which is rare)."""
    n = len(codes) - width + 1
    if n < 2:
        return False
    spread = mixed(codes.astype(np.uint64) + np.uint64(1))
    found = np.zeros(n, np.uint64)
    for k in range(width):
        found = found * np.uint64(BASE) + spread[k : k + n]
    found.sort()
    return bool((found[1:] == found[:-1]).any())


def suffix_neighbours(codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order with ``least`` or more codes in common: (position, position, common).

    Ranks of prefixes are doubled in length until all differ, and kept to measure what neighbours share.
    """
    n = len(codes)
    ranks, width = [codes.astype(np.int32)], 1
    while True:
        rank = ranks[-1]
        behind = np.zeros(n, np.int64)
        behind[: max(0, n - width)] = rank[width:] + 1
        distinct, longer = np.unique(rank.astype(np.int64) * (n + 1) + behind, return_inverse=True)
        ranks.append(longer.astype(np.int32))
        width *= 2
        if len(distinct) == n:
            break
    order = np.empty(n, np.int64)
    order[ranks.pop()] = np.arange(n)
    a, b = order[:-1], order[1:]
    near = ranks[min(len(ranks) - 1, least.bit_length() - 1)]
    some = near[a] == near[b]
    a, b = a[some], b[some]
    common = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        x, y = a + common, b + common
        inside = np.maximum(x, y) < n
        same = inside & (ranks[k][np.where(inside, x, 0)] == ranks[k][np.where(inside, y, 0)])
        common += same.astype(np.int64) << k
    some = common >= least
    return a[some], b[some], common[some]


def runs_of(words: list[bytes], shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``shortest`` words, in this order."""
    last = dict(zip(words, range(len(words))))
    codes = np.fromiter(map(last.__getitem__, words), np.int64, len(words))
    least = -(-shortest // 2)  # a run shares at least half its words with itself, one period on
    if not repeated(codes, least):
        return []
    a, b, common = suffix_neighbours(codes, least)
    order = np.argsort(-common, kind="stable")
    above: dict[int, int] = {}
    classes: dict[int, Positions] = {}

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    found = []
    for x, y, n in zip(a[order].tolist(), b[order].tolist(), common[order].tolist()):
        x, y = top(x), top(y)
        large, small = classes.pop(x, None) or Positions(x), classes.pop(y, None) or Positions(y)
        if large.size < small.size:
            x, y, large, small = y, x, small, large
        above[y] = x
        classes[x] = large
        for i, j in large.unite(small):
            period = j - i
            if period <= n and period + n >= shortest and (i == 0 or codes[i - 1] != codes[j - 1]):
                found.append((i, period + n, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without what repeats: of each run only the first period stays."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("runs", ArrayType(StructType([StructField(c, LongType()) for c in ("start", "length", "period")]))),
    StructField("collapsed", StringType()),
])


def with_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``docs`` with a struct column ``periodic``: n_words, runs and collapsed.

    ``runs`` are structs of start (a word number from 0), length and period (in words), by start and
    then period; ``collapsed`` has the words of the text joined by single spaces, without those that
    any run repeats. Needs text; other columns pass through, and one named periodic gives the new
    column a leading underscore (it is the last one). A NULL, empty or blank text has no words, no runs
    and an empty ``collapsed``. Each row is looked at on its own, whole and whatever its length; a task
    needs about 200 bytes for each word of a text that repeats itself.
    """

    @F.pandas_udf(FOUND)
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                words = (text or "").encode().split()
                runs = runs_of(words, shortest)
                named = [{"start": s, "length": n, "period": p} for s, n, p in runs]
                rows.append((len(words), named, b" ".join(collapsed(words, runs)).decode()))
            yield pd.DataFrame(rows, columns=FOUND.names)

    return docs.withColumn(free_name(docs, "periodic"), find("text"))
