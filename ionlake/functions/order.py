"""Exact positional work over a global row order, without a single-partition window.

Library files arrive as rows with a global position (``row_no`` or ``line_no``). Several jobs
need "the latest header at or before this line", "the n-th row in order" or "the first rank of
a key". A window ordered over the whole table would pull every row into one task, so these
helpers cut the order into fixed-width range buckets, work inside each bucket in parallel, and
stitch bucket edges through a small per-bucket summary (one row per bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per range bucket, as a power of two: 2**16 positions per bucket keeps every window task
# small (65,536 rows) and spreads a single large file over many tasks, while the summary stays
# at one row per 65,536 input rows (fifteen million rows for 10**12 lines, still one sort).
DEFAULT_BUCKET_BITS = 16


def position_bucket(order_col: str, bucket_bits: int = DEFAULT_BUCKET_BITS) -> Column:
    """Range bucket of a non-negative integer position."""
    return F.shiftright(F.col(order_col), bucket_bits)


def carry_forward(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    partition_cols: Sequence[str] = (),
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Add ``out_col``: the last non-NULL ``value_col`` at or before each row in ``order_col``
    order, within ``partition_cols``.

    Typical use: give every text line the position of the record header that opens its record.
    """
    parts = list(partition_cols)
    b = "_cf_bucket"
    df = df.withColumn(b, position_bucket(order_col, bucket_bits))
    within = (
        Window.partitionBy(*parts, b)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summary = df.groupBy(*parts, b).agg(
        F.max_by(F.col(value_col), F.when(F.col(value_col).isNotNull(), F.col(order_col))).alias(
            "_cf_last"
        )
    )
    earlier = Window.partitionBy(*parts).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *parts, b, F.last("_cf_last", ignorenulls=True).over(earlier).alias("_cf_carry")
    )
    return (
        df.withColumn("_cf_local", F.last(value_col, ignorenulls=True).over(within))
        .join(summary, [*parts, b], "left")
        .withColumn(out_col, F.coalesce(F.col("_cf_local"), F.col("_cf_carry")))
        .drop(b, "_cf_local", "_cf_carry")
    )


def global_row_number(
    df: DataFrame,
    bucket: Column,
    order_cols: Sequence[str | Column],
    out_col: str,
    partition_cols: Sequence[str] = (),
    total_col: str | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... in ``order_cols`` order within ``partition_cols``.

    ``bucket`` must be non-decreasing along the order (a coarse range key). Rows are numbered
    inside each bucket in parallel and shifted by the row count of all earlier buckets. With
    ``total_col`` the row count of the whole partition is added as well.
    """
    parts = list(partition_cols)
    b = "_rn_bucket"
    df = df.withColumn(b, bucket)
    counts = df.groupBy(*parts, b).agg(F.count(F.lit(1)).alias("_rn_n"))
    earlier = Window.partitionBy(*parts).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    totals = [F.sum("_rn_n").over(Window.partitionBy(*parts)).alias(total_col)] if total_col else []
    offsets = counts.select(
        *parts, b, F.coalesce(F.sum("_rn_n").over(earlier), F.lit(0)).alias("_rn_off"), *totals
    )
    within = Window.partitionBy(*parts, b).orderBy(*order_cols)
    return (
        df.join(offsets, [*parts, b], "inner")
        .withColumn(out_col, F.col("_rn_off") + F.row_number().over(within))
        .drop(b, "_rn_off")
    )


def weighted_offsets(
    df: DataFrame,
    bucket: Column,
    order_cols: Sequence[str | Column],
    weight_col: str,
    out_col: str,
    partition_cols: Sequence[str] = (),
    total_col: str | None = None,
) -> DataFrame:
    """Add ``out_col``: the total ``weight_col`` of all rows strictly before each row in
    ``order_cols`` order (within ``partition_cols``). Rows should be distinct in the order.

    With rows = distinct values and weight = their multiplicity this gives exact ranks with
    ties, which is how average ranks and order statistics are computed at scale. With
    ``total_col`` the total weight of the whole partition is added as well.
    """
    parts = list(partition_cols)
    b = "_wo_bucket"
    df = df.withColumn(b, bucket)
    sums = df.groupBy(*parts, b).agg(F.sum(weight_col).alias("_wo_w"))
    earlier = Window.partitionBy(*parts).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    totals = [F.sum("_wo_w").over(Window.partitionBy(*parts)).alias(total_col)] if total_col else []
    offsets = sums.select(
        *parts, b, F.coalesce(F.sum("_wo_w").over(earlier), F.lit(0)).alias("_wo_off"), *totals
    )
    within = (
        Window.partitionBy(*parts, b).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.join(offsets, [*parts, b], "inner")
        .withColumn(
            out_col,
            F.col("_wo_off") + F.coalesce(F.sum(weight_col).over(within), F.lit(0)),
        )
        .drop(b, "_wo_off")
    )


def previous_row(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    out_col: str,
    partition_cols: Sequence[str] = (),
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Add ``out_col``: a struct of ``value_cols`` from the previous row in ``order_col`` order
    (within ``partition_cols``), NULL for the first row.

    Inside a range bucket this is a plain ``lag``; the first row of a bucket takes the last row of
    the nearest earlier non-empty bucket from a one-row-per-bucket summary.
    """
    parts = list(partition_cols)
    b = "_pr_bucket"
    vals = F.struct(*[F.col(c) for c in value_cols])
    df = df.withColumn(b, position_bucket(order_col, bucket_bits))
    within = Window.partitionBy(*parts, b).orderBy(order_col)
    summary = df.groupBy(*parts, b).agg(F.max_by(vals, F.col(order_col)).alias("_pr_last"))
    earlier = Window.partitionBy(*parts).orderBy(b)
    summary = summary.select(*parts, b, F.lag("_pr_last").over(earlier).alias("_pr_carry"))
    return (
        df.withColumn("_pr_first", F.row_number().over(within) == 1)
        .withColumn("_pr_local", F.lag(vals).over(within))
        .join(summary, [*parts, b], "left")
        .withColumn(out_col, F.when(F.col("_pr_first"), F.col("_pr_carry")).otherwise(F.col("_pr_local")))
        .drop(b, "_pr_first", "_pr_local", "_pr_carry")
    )


def magnitude_bucket(value: Column, per_doubling: int = 1024) -> Column:
    """Order-preserving range bucket of a double that needs no statistics of the data.

    Positive values map to ``2**40 + floor(log2(v) * per_doubling)``, negative values to the
    mirror image below zero and zero to 0, so buckets never decrease as the value grows and each
    spans a ratio of at most ``2 ** (1 / per_doubling)``.
    """
    mag = F.floor(F.log2(F.abs(value)) * F.lit(per_doubling)).cast("long") + F.lit(1 << 40)
    return (
        F.when(value > 0, mag)
        .when(value < 0, -mag)
        .when(value == 0, F.lit(0).cast("long"))
    )


def grouped_medians(df: DataFrame, keys: Sequence[str], value_col: str, out_col: str) -> DataFrame:
    """``keys`` and ``out_col``: the exact median of ``value_col`` per group, NULL where a group has
    no value (NaN and NULL are left out).

    Each group's distinct values are counted and ranked in range buckets, so that a group of any
    size is spread over many tasks. NULL keys form groups as in ``groupBy``.
    """
    group = df.select(F.struct(*keys).alias("_gm_key"), F.col(value_col).cast("double").alias("_gm_value"))
    counts = group.where(F.col("_gm_value").isNotNull() & ~F.isnan("_gm_value")).groupBy("_gm_key", "_gm_value").count()
    ranked = weighted_offsets(
        counts, magnitude_bucket(F.col("_gm_value")), ["_gm_value"], "count", "_gm_before", ["_gm_key"], "_gm_total"
    )

    def at(position: Column) -> Column:
        inside = (F.col("_gm_before") <= position) & (position < F.col("_gm_before") + F.col("count"))
        return F.max(F.when(inside, F.col("_gm_value")))

    total = F.col("_gm_total")
    middle = ranked.groupBy("_gm_key").agg(((at(F.floor((total - 1) / 2)) + at(F.floor(total / 2))) / 2).alias(out_col))
    return group.select("_gm_key").distinct().join(middle, "_gm_key", "left").select("_gm_key.*", out_col)
