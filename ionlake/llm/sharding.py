"""Sharding through fixed virtual slots.

Records hash into a fixed number of slots; a small versioned table says which shard holds each
slot. Rebalancing edits that table and moves whole slots, so records never have to be hashed
again and only the moved slots travel. Everything the Spark driver sees has one entry per slot.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """One row per record: doc_id, size (UTF-8 bytes of the text plus 16), text_crc32 and
    virtual_slot.

    A NULL text counts as empty. The slot follows from doc_id and text, so records that repeat an
    id but not the text spread out; rows that are equal in both share a slot.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_loads(records: DataFrame, slots: int = SLOTS) -> list[tuple[int, int]]:
    """(bytes, rows) of every slot, empty slots included."""
    loads = [(0, 0)] * slots
    for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("b"), F.count("*").alias("n")).collect():
        loads[r["virtual_slot"]] = (r["b"], r["n"])
    return loads


def balanced_map(load: Sequence[int], shards: int) -> list[int]:
    """The shard of each slot: the heaviest slot left always goes to the lightest shard."""
    heap = [(0, 0, s) for s in range(shards)]
    owner = [0] * len(load)
    for slot in sorted(range(len(load)), key=lambda i: (-load[i], i)):
        total, held, shard = heapq.heappop(heap)
        owner[slot] = shard
        heapq.heappush(heap, (total + load[slot], held + 1, shard))
    return owner


def edited_map(owner: Sequence[int], load: Sequence[int], shards: int) -> list[int]:
    """A new version of a map for the present loads and shard count, moving few slots.

    Slots of shards that no longer exist move first. Then the heaviest shard gives the lightest
    one the slot that comes closest to evening out the two, until no move narrows the gap.
    """
    owner = list(owner)
    total = [0] * shards
    held: list[set[int]] = [set() for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(owner):
        if shard < shards:
            total[shard] += load[slot]
            held[shard].add(slot)
        else:
            homeless.append(slot)

    def put(slot: int, shard: int) -> None:
        owner[slot] = shard
        total[shard] += load[slot]
        held[shard].add(slot)

    for slot in sorted(homeless, key=lambda i: (-load[i], i)):
        put(slot, min(range(shards), key=lambda s: (total[s], s)))
    while True:
        heavy = max(range(shards), key=lambda s: (total[s], -s))
        light = min(range(shards), key=lambda s: (total[s], s))
        gap = total[heavy] - total[light]
        fits = [i for i in held[heavy] if 0 < load[i] < gap]
        if not fits:
            return owner
        slot = min(fits, key=lambda i: (abs(2 * load[i] - gap), i))
        held[heavy].remove(slot)
        total[heavy] -= load[slot]
        put(slot, light)


def save_map(spark: SparkSession, path: str, owner: Sequence[int], version: int) -> None:
    """Store one version of a slot map; earlier versions stay readable."""
    rows = [(slot, shard) for slot, shard in enumerate(owner)]
    spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> list[int]:
    """The shard of each slot in one version of a stored map, the latest by default."""
    maps = spark.read.parquet(path)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return [r["shard"] for r in maps.where(F.col("version") == version).orderBy("slot").collect()]


def place(records: DataFrame, owner: Sequence[int], loads: Sequence[tuple[int, int]]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, counted from 0 without gaps.

    Places run through a shard's virtual slots in turn, so that only a slot's own records are ever
    ordered together. Equal rows get their places in any order.
    """
    used: dict[int, int] = {}
    rows = []
    for slot, shard in enumerate(owner):
        rows.append((slot, shard, used.get(shard, 0)))
        used[shard] = used.get(shard, 0) + loads[slot][1]
    slots = records.sparkSession.createDataFrame(rows, "virtual_slot int, shard int, first long")
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("row", F.row_number().over(inside))
        .join(F.broadcast(slots), "virtual_slot")
        .withColumn("slot", F.col("first") + F.col("row") - 1)
        .drop("first", "row")
    )


def shard_documents(
    docs: DataFrame, map_path: str, shards: int = 40, slots: int = SLOTS, rebalance: bool = False
) -> DataFrame:
    """Deal all records into ``shards`` shards of near equal bytes and store the slot map.

    With ``rebalance`` the latest map under ``map_path`` is edited into a new version that moves
    few slots; otherwise version 1 is made from the measured loads. Returns with_slots() plus
    shard and slot. An empty table gives an empty result. One record heavier than a shard's fair
    part cannot be split, so its shard stays heavier.
    """
    spark = docs.sparkSession
    records = with_slots(docs, slots)
    loads = slot_loads(records, slots)
    load = [b for b, _ in loads]
    if rebalance:
        version = spark.read.parquet(map_path).agg(F.max("version")).first()[0] + 1
        owner = edited_map(load_map(spark, map_path), load, shards)
    else:
        version, owner = 1, balanced_map(load, shards)
    save_map(spark, map_path, owner, version)
    return place(records, owner, loads)
