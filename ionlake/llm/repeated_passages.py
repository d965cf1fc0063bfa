"""Removing byte passages that occur more than once, within a document or across documents.

A byte goes if it lies in a string of ``length`` bytes that also starts somewhere else. Sorting
every suffix of a corpus would write many times its size to disk, so no suffixes are sorted. Instead,
windows of fixed length are grouped by their hashes, at positions chosen by the bytes that follow:

1. A thin sample of short strings finds the documents that can hold a repeated passage.
2. In these, positions are sampled more densely and grouped by the window that starts there, four
   fifths of ``length``. Those that also agree in the bytes before them and in a full ``length``
   after them lie inside a repeated passage, with every string in between.
3. Only around the ends of passages are strings looked at one by one.

Choosing by content means that two equal strings have the same samples at the same places. Strings
are compared by 64-bit hashes; grouping and spilling are Spark's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ionlake.llm.hashing import mixed, parts, prefix_sums
from ionlake.llm.tables import free_name, looked_up
from ionlake.session import saved

LENGTH = 400


class Text:
    """One text's bytes with their hashes; see the module's steps for the distances."""

    def __init__(self, text: str, length: int):
        self.data = np.frombuffer(text.encode(), np.uint8)
        self.sums = prefix_sums(self.data)
        self.size, self.length = len(self.data), length
        self.reach = length // 5

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return parts(self.sums, start, end)

    def sampled(self, every: int, room: int) -> np.ndarray:
        """About one in ``every`` positions with ``room`` bytes behind, by the next few bytes."""
        start = np.arange(max(0, self.size - room + 1))
        if every < 2:
            return start
        near = self.hashes(start, start + self.length // 10)
        return start[(near >> np.uint64(20)) % np.uint64(every) == 0]

    def suffixes(self) -> np.ndarray:
        """The dense sample of step 2."""
        return self.sampled(self.length // 25, self.length - self.reach)


def batched(batches: Iterator[pa.RecordBatch], length: int, columns: list[str], rows_of) -> Iterator[pa.RecordBatch]:
    """Long columns that ``rows_of(text, row)`` gives for each text of at least ``length`` bytes,
    after the text's doc_id; rows are sent on before they fill the memory."""
    ready: list[list[np.ndarray]] = []
    size = 0

    def flush() -> pa.RecordBatch:
        arrays = [np.concatenate([r[c] for r in ready]) for c in range(len(columns))]
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)) for a in arrays], columns)

    for batch in batches:
        for row in batch.to_pylist():
            text = Text(row["text"], length)
            if text.size >= length:
                values = rows_of(text, row)
                ready.append([np.full(len(values[0]), row["doc_id"], np.int64), *values])
                size += len(values[0])
            if size > 500_000:
                yield flush()
                ready, size = [], 0
    if ready:
        yield flush()


def merged(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.RecordBatch]:
    """Let one row stand for all of a batch that are equal in the columns ``by``.

    It carries their number, ``n``. The others, with n = 0, are known to be repeated and get keys of
    their own, so that a passage found everywhere is dealt over all tasks instead of one. The same goes
    for rows with key 0.
    """
    for batch in batches:
        values = [batch.column(c).to_numpy() for c in by]
        order = np.lexsort(values[::-1])
        new = np.concatenate(([True], np.logical_or.reduce([np.diff(v[order]) != 0 for v in values])))[: len(order)]
        n = np.zeros(len(order), np.int64)
        n[order[new]] = np.diff(np.append(np.flatnonzero(new), len(order)))
        key = batch.column("key").to_numpy()
        n[key == 0] = 0
        place = mixed(batch.column("doc_id").to_numpy().view(np.uint64)) + np.arange(len(order), dtype=np.uint64)
        columns = dict(zip(batch.schema.names, batch.columns)) | {"key": pa.array(np.where(n > 0, key, mixed(place).view(np.int64)))}
        yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(n)], [*columns, "n"])


def with_repeated(texts: DataFrame, length: int, columns: list[str], rows_of) -> DataFrame:
    """The rows that ``rows_of`` gives for all texts and whose key occurs at least twice or is 0, with
    ``all``, the number of rows that share the key (0 where it is not known)."""
    by = [c for c in ("key", "around") if c in columns]
    rows = texts.mapInArrow(
        lambda b: merged(batched(b, length, columns, rows_of), by), ", ".join(f"{c} long" for c in [*columns, "n"])
    )
    return rows.withColumn("all", F.sum("n").over(Window.partitionBy("key"))).where("all > 1 OR n = 0")


def candidates(texts: DataFrame, length: int) -> DataFrame:
    """doc_id of all documents that can hold a repeated string (step 1)."""
    short = length // 4

    def rows_of(text: Text, _) -> list[np.ndarray]:
        start = text.sampled(length // 10, short)
        edges = np.concatenate(([-1], start, [text.size - short + 1]))
        keys = text.hashes(start, start + short).view(np.int64)
        # A stretch without a sample could hide a repeated string, so such a text is always one.
        if np.diff(edges).max() > length - short + 1:
            keys = np.append(keys, 0)
        return [keys]

    return with_repeated(texts, length, ["doc_id", "key"], rows_of).select("doc_id").distinct()


def suffix_classes(texts: DataFrame, length: int) -> DataFrame:
    """Sampled suffixes that share their first bytes with another one (step 2).

    Rows: doc_id, pos, start and end of the surroundings, ``shared`` if another suffix has the
    same ones, and ``open`` if the strings around it must be looked at one by one.
    """
    reach = length // 5

    def rows_of(text: Text, _) -> list[np.ndarray]:
        pos = text.suffixes()
        start, end = np.maximum(0, pos - reach), np.minimum(text.size, pos + length)
        key = text.hashes(pos, pos + length - reach)
        return [pos, end, key, text.hashes(start, end) ^ (pos - start).astype(np.uint64)]

    same = Window.partitionBy("key", "around")
    rows = (
        with_repeated(texts, length, ["doc_id", "pos", "end", "key", "around"], rows_of)
        .withColumn("same", F.sum("n").over(same))
        .withColumn("first", F.row_number().over(same.orderBy("doc_id", "pos")) == 1)
    )
    return rows.select(
        "doc_id", "pos", F.greatest(F.lit(0), F.col("pos") - reach).alias("start"), "end",
        ((F.col("same") > 1) | (F.col("n") == 0)).alias("shared"),
        ((F.col("n") > 0) & (F.col("all") > F.col("same")) & F.col("first")).alias("open"),
    ).where("shared OR open")


def single_strings(texts: DataFrame, classes: DataFrame, length: int) -> DataFrame:
    """(doc_id, start) of repeated strings near the ends of passages (step 3)."""

    def rows_of(text: Text, row) -> list[np.ndarray]:
        pos = text.suffixes()
        last = text.size - length + 1
        start = np.arange(last)
        following = np.searchsorted(pos, start)
        next_pos = np.append(pos, 1 << 60)[following]
        wanted = np.isin(next_pos, row["open"] or []) | (next_pos - start >= text.reach)
        start = start[wanted]
        return [start, text.hashes(start, start + length)]

    open_ = classes.where("open").groupBy("doc_id").agg(F.collect_list("pos").alias("open"))
    texts = texts.join(open_, "doc_id", "left")
    return with_repeated(texts, length, ["doc_id", "start", "key"], rows_of).select("doc_id", "start")


def joined(spans: list) -> list[tuple[int, int]]:
    """The same spans in order, joined where they touch or overlap."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without(text: str, runs: list[tuple[int, int]]) -> bytes:
    """The bytes of a text outside some runs."""
    data = text.encode()
    edges = [0, *(x for run in runs for x in run), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


@F.pandas_udf(StructType([
    StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("sha256", StringType()),
    StructField("text", StringType()),
]))
def cut_report(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Bytes that go, in how many runs, and what is left: the digest of its bytes, and its text. NULL
    where spans are."""
    rows = []
    for text, found in zip(texts, spans):
        if found is None:
            rows.append((None,) * 4)
            continue
        holes = joined(found)
        left = without(text, holes)
        rows.append((sum(b - a for a, b in holes), len(holes), hashlib.sha256(left).hexdigest(), left.decode(errors="ignore")))
    return pd.DataFrame(rows, columns=["n_removed", "n_spans", "sha256", "text"], dtype=object)


@F.pandas_udf(StringType())
def cut_text(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """What is left of each text; the text itself where spans are NULL."""
    return pd.Series([
        t if s is None else without(t, joined(s)).decode(errors="ignore") for t, s in zip(texts, spans)
    ], dtype=object)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, spans) of all documents with something to remove.

    ``spans`` are structs of start and end, in bytes of the UTF-8 text, in no order and with
    overlaps. Documents of the same text are compared once: if it has ``length`` bytes, all of it
    is repeated, which also holds for rows that occur twice. Different texts must have different
    ids. NULL texts are empty.
    """
    docs = docs.select("doc_id", "text").where(F.octet_length("text") >= length)
    same = saved(
        docs.select("doc_id", F.octet_length("text").alias("size"), F.md5("text").alias("key")), "repeats-texts"
    )
    groups = same.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    groups = saved(groups, "repeats-groups")
    copied = saved(looked_up(same, groups, "key", "inner").select("doc_id", "size", "first"), "repeats-copies")
    texts = looked_up(docs, copied.where("doc_id > first").select("doc_id"), "doc_id", "left_anti")
    some = saved(candidates(texts, length), "repeats-candidates")
    texts = saved(looked_up(docs, some, "doc_id", "left_semi"), "repeats-candidate-texts")
    classes = saved(suffix_classes(texts, length), "repeats-suffixes")
    strings = single_strings(texts, classes, length)
    whole = classes.where(f"shared AND end - start >= {length}").select("doc_id", "start", "end")
    spans = (
        whole.union(strings.select("doc_id", "start", F.col("start") + length))
        .join(copied.select("doc_id"), "doc_id", "left_anti")
        .union(copied.select("doc_id", F.lit(0).cast("long"), F.col("size").cast("long")))
    )
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def removal_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For every document: doc_id, n_bytes, n_removed, n_spans (runs removed), kept_sha256 (of the
    remaining bytes) and text (the same, without characters that lost some of their bytes)."""
    text = F.coalesce("text", F.lit(""))
    # Only texts with something to remove are sent to Python.
    found = docs.select("doc_id", text.alias("text")).join(repeated_spans(docs, length), "doc_id", "left")
    cut = cut_report(F.when(F.col("spans").isNotNull(), F.col("text")), "spans")
    return found.select("doc_id", "text", cut.alias("cut")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.coalesce("cut.n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("cut.n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("cut.sha256", F.sha2(F.col("text").cast("binary"), 256)).alias("kept_sha256"),
        F.coalesce("cut.text", "text").alias("text"),
    )


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages taken out of text; all other columns stay.

    A character that loses some of its bytes goes altogether. A document of which nothing is left
    stays, with an empty text.
    """
    doc_id, spans = free_name(docs, "repeats_id"), free_name(docs, "repeats")
    found = repeated_spans(docs, length).toDF(doc_id, spans)
    return (
        docs.join(found, F.col("doc_id") == F.col(doc_id), "left")
        .withColumn("text", cut_text("text", spans))
        .drop(doc_id, spans)
    )
