"""Groups of near-duplicate documents by an exact Jaccard join on word n-grams.

Two documents are linked when their sets of word runs (shingles) have a Jaccard similarity of at
least a given percentage; a group is everything reachable through links. The join never compares
all documents with each other:

1. Documents with equal sets become one.
2. Each set is ordered rare shingles first. Two linked sets share a shingle among the first few of
   both (their prefixes), so an index of single prefix shingles finds them, as long as few sets
   hold the shingle.
3. Sets whose prefix reaches shingles that many sets hold are *crowded*. All their shingles are
   dealt into parts, more than two linked sets can differ in, and each part, a combination of a
   few shingles, is indexed as one. These combinations stay rare where single shingles do not.
4. Candidates are compared exactly. In a crowded bucket every set is compared with one pivot. Two
   others are compared only if these links leave them in different groups and they differ from the
   pivot in the same way: that search is an index of rare shingles again, now of the differences.

Shingles and sets are compared by 64- and 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ionlake.llm.hashing import mixed, shingles
from ionlake.llm.tables import looked_up
from ionlake.session import saved

#: A shingle found in more prefixes than this makes their documents crowded.
BUCKET = 30
#: Most shingles kept in the shared table of frequent ones (8 bytes each). The table only decides
#: the order of shingles, so its size has no influence on the result.
FREQUENT = 1_000_000
SKETCH = 256


def long_enough(a: Column, b: Column, percent: int) -> Column:
    """Whether two set sizes are close enough for a link."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def most_apart(sizes: Column | int, percent: int):
    """Largest symmetric difference of two linked sets with this total size, not rounded."""
    return sizes * (100 - percent) / (100 + percent)


def survey(docs: DataFrame, width: int) -> DataFrame:
    """One pass over all texts, with two kinds of rows: doc_id, n_shingles and set_key for each
    document, and token and n for shingles that some batch of documents holds twice or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, width) for t in batch.column("text").to_pylist()]
            key = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            size = pa.array([len(s) for s in sets], pa.int64())
            no_long, no_key = pa.nulls(len(sets), pa.int64()), pa.binary()
            names = ["doc_id", "n_shingles", "set_key", "token", "n"]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), size, pa.array(key, no_key), no_long, no_long], names
            )
            distinct = {k: s for k, s in zip(key, sets)}
            token, n = np.unique(np.concatenate([*distinct.values(), np.empty(0, np.uint64)]), return_counts=True)
            often = n > 1
            none = pa.nulls(int(often.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, none, pa.nulls(len(none), no_key), pa.array(token[often].view(np.int64)), pa.array(n[often])], names
            )

    schema = "doc_id long, n_shingles long, set_key binary, token long, n long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def frequent_tokens(surveyed: DataFrame) -> np.ndarray:
    """Sorted hashes of the shingles found most often, FREQUENT at most."""
    counts = surveyed.where("token IS NOT NULL").groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= BUCKET // 2)
    top = counts.orderBy(F.col("n").desc(), "token").limit(FREQUENT).select("token").toPandas()
    return np.sort(top["token"].to_numpy(np.int64).view(np.uint64))


def is_frequent(tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """For each token, whether the sorted table of frequent ones has it."""
    if not len(frequent):
        return np.zeros(len(tokens), bool)
    return frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] == tokens


def distinct_sets(docs: DataFrame, surveyed: DataFrame, frequent, width: int, percent: int) -> DataFrame:
    """The documents that no smaller doc_id has the set of: doc_id, n, prefix, crowded, sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                tokens = shingles(text, width)
                if len(tokens):
                    first = len(tokens) - -(-percent * len(tokens) // 100) + 1
                    rare = tokens[~is_frequent(tokens, frequent.value)]
                    bins = np.bincount((tokens % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH)
                    rows.append((
                        doc_id, len(tokens), rare[:first].view(np.int64), len(rare) < first,
                        np.minimum(bins, 255).astype(np.uint8).tobytes(),
                    ))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n", "prefix", "crowded", "sketch"]
            )

    members = surveyed.where("set_key IS NOT NULL").select("doc_id", "set_key")
    first = members.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = saved(members.join(first, "set_key").where("doc_id > first").select("doc_id").distinct(), "near-copies")
    sets = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, prefix array<long>, crowded boolean, sketch binary")
    return saved(looked_up(sets, copies, "doc_id", "left_anti"), "near-sets")


def prefix_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that share a prefix shingle; b is NULL where a's shingle is crowded."""

    def pairs(token: np.ndarray, doc: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        """Of whole buckets, one after the other."""
        start = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1]))) if len(token) else np.empty(0, int)
        size = np.diff(np.append(start, len(token)))
        size = np.repeat(size, size)
        crowded = np.unique(doc[size > BUCKET])
        token, doc, n = (x[(size > 1) & (size <= BUCKET)] for x in (token, doc, n))
        found = [np.empty((0, 2), np.int64)]
        for k in range(1, BUCKET):
            both = token[k:] == token[:-k]
            if not both.any():
                break
            x, y, nx, ny = doc[k:][both], doc[:-k][both], n[k:][both], n[:-k][both]
            near = (100 * np.minimum(nx, ny) >= percent * np.maximum(nx, ny)) & (x != y)
            found.append(np.unique(np.stack([np.minimum(x, y)[near], np.maximum(x, y)[near]], 1), axis=0))
        found = np.unique(np.concatenate(found), axis=0)
        none = pa.nulls(len(crowded), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([found[:, 0], crowded])), pa.chunked_array([pa.array(found[:, 1]), none]).combine_chunks()],
            ["a", "b"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([k, c.to_numpy()]) for k, c in zip(kept, batch.columns)]
            if not len(rows[0]):
                continue
            last = int(np.searchsorted(rows[0], rows[0][-1]))  # the last bucket may go on
            if len(rows[0]) - last > 4 * BUCKET:  # crowded for certain: a few rows stand for it
                yield pairs(*rows)
                kept = [r[-BUCKET - 1 :] for r in rows]
            else:
                yield pairs(*[r[:last] for r in rows])
                kept = [r[last:] for r in rows]
        yield pairs(*kept)

    tokens = sets.select(F.explode("prefix").alias("token"), "doc_id", "n")
    return tokens.repartition("token").sortWithinPartitions("token").mapInArrow(run, "a long, b long").distinct()


@F.pandas_udf(LongType())
def sketch_distance(a: pd.Series, b: pd.Series) -> pd.Series:
    """A lower bound of the symmetric difference of two sets, from their sketches."""
    return pd.Series([
        int(np.abs(np.frombuffer(x, np.uint8).astype(np.int16) - np.frombuffer(y, np.uint8)).sum()) for x, y in zip(a, b)
    ], dtype="int64")


def close_sketches(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches leave room for a link."""
    side = {s: sets.select(*[F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "n", "sketch")]) for s in "ab"}
    return (
        pairs.join(side["a"], F.col("a") == F.col("doc_id_a"))
        .join(side["b"], F.col("b") == F.col("doc_id_b"))
        .where(sketch_distance("sketch_a", "sketch_b") <= most_apart(F.col("n_a") + F.col("n_b"), percent))
        .select("a", "b")
        .distinct()
    )


def unusual_differences(pivot: np.ndarray, tokens: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that only one of the two sets has: as many as a set can differ in from one that it is linked
    with, and one more.

    Additions that few documents have come first, missing shingles that few have last, as most sets
    lack what only the pivot has. The order is the same for all sets with this pivot.
    """
    new, gone = tokens[~is_frequent(tokens, pivot)], pivot[~is_frequent(pivot, tokens)]
    rank = np.concatenate([np.where(is_frequent(new, frequent), 1, 0), np.where(is_frequent(gone, frequent), 1, 2)])
    both = np.concatenate([new, gone])
    most = int(most_apart(len(tokens) + 100 * len(tokens) // percent, percent))
    return both[np.lexsort((both, rank))][: most + 1]


def compared(pairs: DataFrame, texts: DataFrame, width: int, percent: int, frequent=None) -> DataFrame:
    """Compare saved pairs (a, b) exactly: adds n_a, n_b, common and linked, and with the table of frequent
    shingles also ``unusual``, the first differences of b from a (see :func:`unusual_differences`)."""

    @F.pandas_udf(StructType([StructField(c, LongType()) for c in ("n_a", "n_b", "common")] + [StructField("unusual", ArrayType(LongType()))]))
    def compare(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        rows, last, x = [], None, None
        for s, t in zip(a, b):
            if s is not last:
                last, x = s, shingles(s, width)
            y = shingles(t, width)
            unusual = unusual_differences(x, y, frequent.value, percent).view(np.int64) if frequent else None
            rows.append((len(x), len(y), int(is_frequent(y, x).sum()), unusual))
        return pd.DataFrame(rows, columns=["n_a", "n_b", "common", "unusual"])

    side = {s: texts.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"}
    both = looked_up(side["b"], pairs, "b", "inner").join(side["a"], "a")
    union = F.col("n_a") + F.col("n_b") - F.col("common")
    return both.select("a", "b", compare("text_a", "text_b").alias("r")).select("a", "b", "r.*").withColumn(
        "linked", 100 * F.col("common") >= percent * union
    )


def size_levels(percent: int, most: int = 1 << 40) -> np.ndarray:
    """Set sizes at which levels begin; the sizes of two linked sets lie at most one level apart."""
    starts = [1]
    while starts[-1] < most:
        starts.append(100 * starts[-1] // percent + 1)
    return np.array(starts, np.int64)


def combinations(texts: DataFrame, frequent, width: int, percent: int) -> DataFrame:
    """Rows (key, doc_id, n, own): the hashed combinations of each crowded set.

    A set is dealt into parts on its own size level and on the next one, where a linked larger
    set would be. On each level there are more parts than two linked sets of its sizes can differ
    in, so they agree in at least one. Empty parts count only if a set fills too few others.
    ``own`` is the share of rare shingles in thousandths, small for a set that others copy.
    """
    levels = size_levels(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                tokens = shingles(text, width)
                keys = []
                own_level = int(np.searchsorted(levels, len(tokens), "right")) - 1
                for level in (own_level, own_level + 1):
                    apart = int(most_apart(2 * (int(levels[level + 1]) - 1), percent))
                    parts = apart + 1 + apart // 4
                    part = (mixed(tokens) % np.uint64(parts)).astype(np.int64)
                    total = np.zeros(parts, np.uint64)
                    np.add.at(total, part, mixed(tokens ^ np.uint64(0x9E3779B97F4A7C15)))
                    filled = np.bincount(part, minlength=parts) > 0
                    use = np.flatnonzero(filled) if filled.sum() > apart else np.arange(parts)
                    keys.append(mixed(total[use] + mixed(use.astype(np.uint64) + np.uint64(level << 40))))
                keys = np.concatenate(keys)
                own = 1000 * int((~is_frequent(tokens, frequent.value)).sum()) // len(tokens)
                same = [pa.array(np.full(len(keys), v, np.int64)) for v in (doc_id, len(tokens), own)]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *same], ["key", "doc_id", "n", "own"])

    return texts.select("doc_id", "text").mapInArrow(run, "key long, doc_id long, n long, own long")


def pivot_pairs(texts: DataFrame, frequent, width: int, percent: int) -> DataFrame:
    """Each crowded set b compared with the pivot a of every combination it has, see :func:`compared`."""
    rows = combinations(texts, frequent, width, percent)
    pivots = rows.groupBy("key").agg(F.min(F.struct("own", "doc_id", "n")).alias("pivot"), F.count("*").alias("sets"))
    star = (
        rows.join(pivots.where("sets > 1"), "key")
        .where((F.col("doc_id") != F.col("pivot.doc_id")))
        .select(F.col("pivot.doc_id").alias("a"), F.col("doc_id").alias("b"))
        .distinct()
    )
    return saved(compared(saved(star, "near-stars"), texts, width, percent, frequent), "near-pivots")


def pairs_between_groups(star: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets with a common pivot that may be linked although ``labels`` has them in different groups.

    One of the two is not in the pivot's group. If it shared no difference from the pivot with the
    other, the pivot would lie between them and be linked to it as well. So two linked sets share
    differences, and at least half of what both have beyond the room for a link. The first one they share
    is then among the first differences of both, with enough others after it.
    """
    for c in "ab":
        label = labels.select(F.col("doc_id").alias(c), F.col("component").alias(f"_{c}"))
        star = looked_up(star, label, c, "left").withColumn(f"group_{c}", F.coalesce(f"_{c}", c)).drop(f"_{c}")
    member = star.select(
        F.col("a").alias("pivot"), F.col("b").alias("doc_id"), F.col("n_b").alias("n"), F.col("group_b").alias("group"),
        (F.col("group_a") != F.col("group_b")).alias("stranger"), (F.col("n_a") + F.col("n_b") - 2 * F.col("common")).alias("apart"),
        F.posexplode("unusual").alias("place", "token"),
    ).withColumn("left", F.col("apart") - F.col("place"))
    x, y = member.where("stranger").alias("x"), member.alias("y")
    shared = F.col("x.apart") + F.col("y.apart") - most_apart(F.col("x.n") + F.col("y.n"), percent)
    found = x.join(
        y,
        (F.col("x.pivot") == F.col("y.pivot")) & (F.col("x.token") == F.col("y.token")) & (F.col("x.group") != F.col("y.group"))
        & long_enough(F.col("x.n"), F.col("y.n"), percent) & (2 * F.least("x.left", "y.left") >= shared),
    )
    return found.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component): for every end of a link the smallest id it can reach.

    Each round gives a node the smallest label among its neighbours' and then the label of its
    label, so long chains close in few rounds. Every round is a written table.
    """
    edges = links.select(F.col("a").alias("x"), F.col("b").alias("y"))
    edges = saved(edges.union(edges.select("y", "x")).distinct(), "near-edges")
    labels = saved(edges.groupBy(F.col("x").alias("doc_id")).agg(F.least(F.min("y"), F.first("x")).alias("component")), "near-labels")
    while True:
        near = edges.join(labels.withColumnRenamed("doc_id", "y"), "y").groupBy(F.col("x").alias("doc_id")).agg(F.min("component").alias("near"))
        hop = labels.select(F.col("doc_id").alias("component"), F.col("component").alias("far"))
        new = labels.join(near, "doc_id").join(hop, "component", "left").select(
            "doc_id", F.least("component", "near", "far").alias("component"), F.col("component").alias("old")
        )
        new = saved(new, "near-labels")
        labels = new.drop("old")
        if new.where("component < old").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (which needs doc_id and text).

    component_id is the smallest doc_id of the group. Texts with fewer than ``width`` words have
    one shingle, all their words; NULL and wordless texts have none and stay alone. Different texts
    must have different ids; rows that occur twice are in the same group. An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    surveyed = saved(survey(docs, width), "near-survey")
    frequent = spark.sparkContext.broadcast(frequent_tokens(surveyed))
    sets = distinct_sets(docs, surveyed, frequent, width, percent)
    found = saved(prefix_pairs(sets, percent), "near-pairs")
    pairs = saved(close_sketches(found.where("b IS NOT NULL"), sets, percent), "near-candidates")
    crowded = found.where("b IS NULL").select("a").union(sets.where("crowded").select("doc_id")).distinct()
    crowded = saved(crowded.withColumnRenamed("a", "doc_id"), "near-crowded")
    needed = saved(pairs.select("a").union(pairs.select("b")).union(crowded).distinct().toDF("doc_id"), "near-needed")
    texts = saved(looked_up(docs, needed, "doc_id", "left_semi"), "near-texts")
    links = compared(pairs, texts, width, percent).where("linked").select("a", "b")
    crowd = texts.join(crowded, "doc_id")
    star = pivot_pairs(crowd, frequent, width, percent)
    labels = components(links.union(star.where("linked").select("a", "b")))
    rest = saved(pairs_between_groups(star, labels, percent), "near-rest")
    more = saved(compared(rest, crowd, width, percent).where("linked").select("a", "b"), "near-more")
    if not more.isEmpty():
        labels = components(more.union(labels.where("component < doc_id").select("doc_id", "component")))
    members = surveyed.where("token IS NULL").select("doc_id", "n_shingles", "set_key")
    first = members.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    first = first.join(labels.withColumnRenamed("doc_id", "first"), "first", "left").where("n > 1 OR component < first")
    first = saved(first.select("set_key", F.coalesce("component", "first").alias("component_id")), "near-sets-of-groups")
    return looked_up(members, first, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents whose group has one with a smaller doc_id."""
    group = near_duplicates(docs, **options)
    copies = saved(group.where("component_id < doc_id").select("doc_id").distinct(), "near-copies")
    return looked_up(docs, copies, "doc_id", "left_anti").select(*docs.columns)
