import zlib
from collections import defaultdict

from ionlake.llm.sharding import balanced_map, edited_map, load_map, shard_documents


def test_shards_are_near_equal_and_gapless(make_docs, scratch):
    texts = [None, "", "ä" * 9] + ["x" * (7 * i % 90) for i in range(400)] + ["same"] * 5
    docs = make_docs([(i // 2 if i > 400 else i, t) for i, t in enumerate(texts)], "").selectExpr("*", "1 AS slot")
    rows = shard_documents(docs, f"{scratch}/map", shards=7).collect()
    assert len(rows) == len(texts)
    sizes, places = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        places[r["shard"]].append(r["slot"])
    assert max(sizes.values()) - min(sizes.values()) < 110
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    first = {r["doc_id"]: r for r in rows}
    assert (first[0]["size"], first[0]["text_crc32"]) == (16, 0)
    assert (first[2]["size"], first[2]["text_crc32"]) == (34, zlib.crc32(("ä" * 9).encode()))


def test_rebalancing_moves_few_slots_and_keeps_versions(make_docs, scratch, spark):
    docs = make_docs([(i, "x" * (i % 50)) for i in range(500)])
    shard_documents(docs, f"{scratch}/map", shards=5, slots=64)
    old = load_map(spark, f"{scratch}/map")
    grown = shard_documents(docs, f"{scratch}/map", shards=6, slots=64, rebalance=True)
    new = load_map(spark, f"{scratch}/map")
    moved = [(a, b) for a, b in zip(old, new) if a != b]
    assert load_map(spark, f"{scratch}/map", version=1) == old
    assert 0 < len(moved) <= 16 and sum(b == 5 for _, b in moved) >= len(moved) / 2
    assert grown.select("shard").distinct().count() == 6


def test_a_removed_shard_is_emptied():
    load = [5, 4, 3, 2, 1, 0]
    assert set(edited_map(balanced_map(load, 3), load, 2)) == {0, 1}


def test_empty_table(make_docs, scratch):
    assert shard_documents(make_docs([]), f"{scratch}/map").collect() == []
