"""Byte-level BPE encoding in two tiers, and decoding.

A split pattern cuts a text into pieces, which are encoded one by one:

1. A piece that stands in the vocabulary as a whole has its id at once. A minimal perfect hash gives
   every vocabulary entry a slot of its own in a table without gaps; all pieces of a text are looked
   up together.
2. Any other piece starts as single bytes, linked in order. A heap holds the neighbours that can be
   joined, lowest rank first and from left to right among equals, until none are left.

Pieces and vocabulary entries are compared by 64-bit hashes. The ids equal those of tiktoken.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from ionlake.llm.hashing import mixed, parts, prefix_sums

#: The split pattern that belongs to the common English vocabulary of about 50,000 entries.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A worker keeps the ids of this many joined pieces, and those of as many before them. This bounds its
#: memory, not its results.
TABLE_SIZE = 400_000
#: Characters of a batch that are encoded together, which keeps the memory for ids small.
STEP = 1_000_000


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: a line for each entry, its bytes in base 64 and its id."""
    return {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, lines.splitlines())}


class PerfectHash:
    """Finds the place of a key among n known ones in a table of n slots.

    Keys are 64-bit hashes. They are dealt into n buckets. Buckets with several keys, largest first,
    try one displacement after another until all their keys fall on free slots; a single key takes any
    slot that is left.
    """

    def __init__(self, keys: np.ndarray):
        self.n = np.uint64(len(keys))
        self.moved = np.zeros(len(keys), np.int64)
        self.place = np.full(len(keys), -1, np.int64)
        bucket = (keys % self.n).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        groups.sort(key=len, reverse=True)
        several = sum(len(g) > 1 for g in groups)
        for g in groups[:several]:
            step = 0
            while True:
                step += 1
                slots = self.slots(keys[g], np.full(len(g), step))
                if len(set(slots.tolist())) == len(g) and (self.place[slots] < 0).all():
                    break
            self.moved[bucket[g[0]]], self.place[slots] = step, g
        free = np.flatnonzero(self.place < 0)
        single = np.array([g[0] for g in groups[several:]], np.int64)
        self.moved[bucket[single]], self.place[free] = -free - 1, single
        self.keys = keys[self.place]

    def slots(self, keys: np.ndarray, moved: np.ndarray) -> np.ndarray:
        """Where keys go with these displacements; a negative one names the slot itself."""
        tried = mixed(keys + np.maximum(moved, 0).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % self.n
        return np.where(moved < 0, -moved - 1, tried.astype(np.int64))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for unknown ones."""
        slots = self.slots(keys, self.moved[(keys % self.n).astype(np.int64)])
        return np.where(self.keys[slots] == keys, self.place[slots], -1)


def joined(piece: bytes, ranks: dict[bytes, int], first: list[list[int | None]]) -> list[int]:
    """Ids of one piece: its bytes, joined in the order of the ranks; ``first`` has the rank of every
    pair of bytes."""
    n, rank_of, push, pop = len(piece), ranks.get, heapq.heappush, heapq.heappop
    after, before = list(range(1, n + 2)), list(range(-1, n))
    # Rank of each part joined with the one after it. A heap entry of another rank is out of date.
    rank = [first[a][b] for a, b in zip(piece, piece[1:])]
    heap = [r << 32 | i for i, r in enumerate(rank) if r is not None]
    rank.append(None)
    heapq.heapify(heap)
    while heap:
        entry = pop(heap)
        i = entry & 0xFFFFFFFF
        if rank[i] != entry >> 32:
            continue
        gone = after[i]
        stop = after[i] = after[gone]
        rank[gone] = None
        if stop < n:
            before[stop] = i
            r = rank[i] = rank_of(piece[i : after[stop]])
            if r is not None:
                push(heap, r << 32 | i)
        else:
            rank[i] = None
        if i:
            left = before[i]
            r = rank[left] = rank_of(piece[left:stop])
            if r is not None:
                push(heap, r << 32 | left)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class BytePairs:
    """Encodes and decodes texts with one vocabulary and split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.split = regex.compile(pattern)
        entries = list(ranks)
        data = np.frombuffer(b"".join(entries), np.uint8)
        stops = np.cumsum([len(e) for e in entries])
        self.table = PerfectHash(parts(prefix_sums(data), np.append(0, stops[:-1]), stops))
        self.ids = np.array(list(ranks.values()), np.int32)
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for entry, rank in ranks.items():
            self.bytes[rank] = entry
        self.pairs = [[ranks.get(bytes((a, b))) for b in range(256)] for a in range(256)]
        self.joined: dict[int, bytes] = {}  # ids as 32-bit integers
        self.earlier: dict[int, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        found = [self.split.findall(t) for t in texts]
        counts = np.array([len(f) for f in found], np.int64)
        lengths = np.fromiter(map(len, chain.from_iterable(found)), np.int64, counts.sum())
        first_bytes = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        stops = first_bytes[np.cumsum(lengths)]
        starts = np.append(0, stops[:-1])[: len(stops)]
        keys = parts(prefix_sums(data), starts, stops)
        place = self.table.find(keys)
        whole = place >= 0
        ids = self.ids[place]
        sizes = np.ones(len(ids), np.int64)
        missed = np.flatnonzero(~whole)
        if len(missed):
            distinct, first, which = np.unique(keys[missed], return_index=True, return_inverse=True)
            if len(self.joined) > TABLE_SIZE:
                self.earlier, self.joined = self.joined, {}
            more = []
            for key, k in zip(distinct.tolist(), missed[first].tolist()):
                if (known := self.joined.get(key)) is None:
                    if (known := self.earlier.get(key)) is None:
                        piece = data[starts[k] : stops[k]].tobytes()
                        known = array("i", joined(piece, self.ranks, self.pairs)).tobytes()
                    self.joined[key] = known
                more.append(known)
            size = np.array([len(m) // 4 for m in more])
            sizes[missed] = size[which]
            begin = np.cumsum(sizes) - sizes
            all_ids = np.empty(int(sizes.sum()), np.int32)
            all_ids[begin[whole]] = ids[whole]
            # The ids of all missed pieces, one after the other, and where each of them goes.
            shift = np.repeat(begin[missed] - (np.cumsum(size[which]) - size[which]), size[which])
            source = np.repeat((np.cumsum(size) - size)[which] - (np.cumsum(size[which]) - size[which]), size[which])
            steps = np.arange(len(shift))
            all_ids[steps + shift] = np.frombuffer(b"".join(more), np.int32)[steps + source]
            ids = all_ids
        ends = np.append(0, np.cumsum(sizes))[np.cumsum(counts)]
        out = np.split(ids, ends[:-1])
        for k, text in enumerate(texts):
            if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text)):
                out[k] = self.by_library(text)
        return out

    def by_library(self, text: str) -> np.ndarray:
        """The ids of a text with characters so new that packages disagree on whether they are letters."""
        library = tiktoken.Encoding("ranks", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={})
        return np.array(library.encode_ordinary(text), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))


def steps(batches: Iterator[pd.Series]) -> Iterator[list]:
    """The same rows, about STEP characters at a time; None becomes an empty text."""
    for batch in batches:
        ready, size = [], 0
        for text in batch:
            ready.append(text or "")
            size += len(ready[-1])
            if size > STEP:
                yield ready
                ready, size = [], 0
        if ready:
            yield ready


def byte_pair_functions(spark: SparkSession, rank_file: str, pattern: str = PATTERN):
    """(encode, decode, round_trip) for the vocabulary in a rank file that Spark's driver can read.

    encode maps a text column to an array of ids, without special tokens, and NULL to an empty array;
    decode maps such an array back to bytes, and NULL to none. round_trip does both in one pass and
    gives a struct of ids and decoded. The vocabulary and its table (a few megabytes for 50,000
    entries) are sent to the executors. Texts may be of any length, and equal texts get equal ids.
    """
    with open(rank_file, "rb") as f:
        coder = spark.sparkContext.broadcast(BytePairs(read_ranks(f.read()), pattern))

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([ids for step in steps([batch]) for ids in coder.value.encode(step)], dtype=object)

    @F.pandas_udf("binary")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in ids:
            yield pd.Series([b"" if i is None else coder.value.decode(i) for i in batch], dtype=object)

    @F.pandas_udf(StructType([StructField("ids", ArrayType(IntegerType())), StructField("decoded", BinaryType())]))
    def round_trip(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for step in steps(texts):
            ids = coder.value.encode(step)
            yield pd.DataFrame({"ids": ids, "decoded": [coder.value.decode(i) for i in ids]})

    return encode, decode, round_trip


def ids_digest(ids: Column) -> Column:
    """SHA-256 of decimal ids joined by spaces."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " ").cast("binary"), 256)
