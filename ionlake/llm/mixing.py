"""Mixing sources to target weights without sorting documents.

Every document has a fixed hash. A source's budget of words becomes a threshold: documents whose
hash lies below it are taken once more than the others. The threshold comes from histograms of
words by source and hash bucket; only the bucket that holds the boundary is refined, until it
holds one document. A larger budget raises the threshold, so the smaller mix lies inside the
larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ionlake.functions.order import global_row_number
from ionlake.llm.tables import WORD, free_name, group_key
from ionlake.session import saved

#: Hashes have HASH_BITS bits; each histogram level resolves LEVEL_BITS more of them.
HASH_BITS = 60
LEVEL_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_hash(*cols: Column) -> Column:
    """A fixed hash from 0 to 2**60 - 1."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, ceiling: float) -> DataFrame:
    """Words wanted from each source.

    ``sizes`` has one row per source: key, source (NULL allowed) and source_size. Sources in code
    point order, NULL last, take ``weights`` in turn and divide ``share`` times all words by them.
    No source goes above ``ceiling`` times its size; what it leaves is shared again among the rest.
    Adds target (double).
    """
    # The first three bytes of a name tell its range, so names are only ordered within ranges.
    range_ = F.conv(F.rpad(F.hex(F.substring(F.col("source").cast("binary"), 1, 3)), 6, "0"), 16, 10).cast("long")
    ranked = global_row_number(sizes, F.coalesce(range_, F.lit(1 << 24)), ["source"], "rank")
    turn = F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int")
    weight = F.array(*[F.lit(float(w)) for w in weights])[turn]
    table = saved(ranked.select("key", "source_size", weight.alias("weight")), "mix-sources")
    full = F.col("source_size") * F.lit(float(ceiling))
    budget = (table.agg(F.sum("source_size")).first()[0] or 0) * share
    level, capped = 0.0, -1
    while True:
        above = full <= F.lit(level) * F.col("weight")
        r = table.agg(
            F.count(F.when(above, 1)).alias("n"),
            F.coalesce(F.sum(F.when(above, full)), F.lit(0.0)).alias("held"),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)).alias("free"),
        ).first()
        if r["n"] == capped or not r["free"]:
            break
        capped, level = r["n"], max(level, (budget - r["held"]) / r["free"])
    return table.withColumn("target", F.least(full, F.lit(level) * F.col("weight"))).drop("weight")


def thresholds(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Turn each source's target into copies: ``whole`` for all its documents and one more for
    those with a hash below ``cut``.

    ``measured`` has a row per document: key, size and hash. The boundary document is taken if
    that brings the source nearer to its target; documents with the same hash are taken together.
    """
    size = F.col("source_size")
    whole = F.when(size > 0, F.floor(F.col("target") / size + F.lit(1e-9))).otherwise(F.lit(0)).cast("long")
    state = targets.withColumn("whole", whole).select(
        "*", F.greatest(F.col("target") - F.col("whole") * size, F.lit(0.0)).alias("rest"),
        F.lit(0).cast("long").alias("bucket"),
    )
    upto = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    for used in range(LEVEL_BITS, HASH_BITS + 1, LEVEL_BITS):
        parent = F.shiftright("hash", HASH_BITS - used + LEVEL_BITS)
        old = state.withColumnRenamed("bucket", "parent")
        sums = (
            measured.withColumn("parent", parent)
            .join(old.where("rest > 0").select("key", "parent"), ["key", "parent"])
            .groupBy("key", F.shiftright("hash", HASH_BITS - used).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count("*").alias("n"))
            .withColumn("upto", F.sum("words").over(upto))
        )
        edge = (
            sums.join(old.select("key", "rest"), "key")
            .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest")))
            .select("key", "bucket", "n", "words", (F.col("rest") - F.col("upto") + F.col("words")).alias("left"))
        )
        state = saved(
            old.drop("n", "words").join(edge, "key", "left").select(
                "key", "source_size", "target", "whole", F.coalesce("left", "rest").alias("rest"),
                F.coalesce(F.col("bucket"), F.shiftleft("parent", LEVEL_BITS)).alias("bucket"),
                "n", "words",
            ),
            "mix-thresholds",
        )
        if (state.agg(F.max("n")).first()[0] or 0) <= 1:
            break
    bits = HASH_BITS - used
    taken = F.coalesce(F.col("rest") * 2 >= F.col("words"), F.lit(False)).cast("long")
    return state.select(
        "key", "source_size", "target", "whole", F.shiftleft(F.col("bucket") + taken, bits).alias("cut")
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    ceiling: float = 2.0,
) -> DataFrame:
    """``docs`` with a struct column ``mix``: size, source_size, target and copies.

    Needs doc_id, text and source; further columns pass through, and one named mix gives the new
    column a leading underscore (it is the last one). A NULL text has size 0. A NULL source is a
    source of its own. Rows that agree in doc_id and text share a hash and are taken together.
    The choice depends on the rows only, so a second run takes the same documents.
    """
    key, size, hashed, out = (free_name(docs, n) for n in ("mix_key", "mix_size", "mix_hash", "mix"))
    rows = docs.withColumns({
        key: group_key(F.col("source")),
        size: word_count(F.col("text")),
        hashed: document_hash(F.col("doc_id"), F.col("text")),
    })
    measured = saved(
        rows.select(F.col(key).alias("key"), "source", F.col(size).alias("size"), F.col(hashed).alias("hash")),
        "mix-sizes",
    )
    sizes = measured.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    cuts = thresholds(measured, source_targets(sizes, weights, share, ceiling))
    cut = F.struct("source_size", "target", "whole", "cut")
    chosen = free_name(docs, "mix_cut")
    cuts = cuts.select(F.col("key").alias(key), cut.alias(chosen))
    copies = F.col(chosen)["whole"] + (F.col(hashed) < F.col(chosen)["cut"]).cast("long")
    return rows.join(cuts, key).select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.struct(
            F.col(size).alias("size"), F.col(chosen)["source_size"].alias("source_size"),
            F.col(chosen)["target"].alias("target"), copies.alias("copies"),
        ).alias(out),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as mix() takes it, with the columns of ``docs``."""
    mixed = mix(docs, **options)
    out, n = mixed.columns[-1], free_name(mixed, "mix_copy")
    return (
        mixed.where(F.col(out)["copies"] > 0)
        .withColumn(n, F.explode(F.sequence(F.lit(1).cast("long"), F.col(out)["copies"])))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
