"""Agreement between measured and predicted spectra and retention times.

Per-precursor scores are grouped aggregations over shared fragments, or, for the dense scores,
expressions over the precursor's zero-filled ion grid (bounded by peptide length, so never a
hot group). Global rank statistics (Spearman over a whole table, order statistics for error
windows) use exact ranks from distinct values with multiplicities and range-bucket offsets; no
step orders a whole table inside one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ionlake.functions.order import grouped_medians, magnitude_bucket, weighted_offsets
from ionlake.operators.library import FRAGMENT_KEY, last_fragments
from ionlake.session import saved
from ionlake.sources.library import PRECURSOR

DENSE_METRICS = ("pearson", "cosine", "spearman", "kendall", "sa")


def _clamp(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(-1.0)), F.lit(1.0))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Population Pearson r over the rows where both values are present, as an aggregate;
    NULL (never an error) when either side is constant or there are fewer than two rows."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))


def angle_score(cosine: Column) -> Column:
    """Normalised spectral angle 1 - 2 acos(cosine) / pi, the cosine clamped to [-1, 1]."""
    return F.lit(1.0) - F.lit(2.0) * F.acos(_clamp(cosine)) / F.lit(math.pi)


# ---------------------------------------------------------------------------------------------
# Shared-fragment scores


def predicted_fragments(predicted: DataFrame) -> DataFrame:
    """One predicted intensity per precursor and fragment key."""
    return predicted.groupBy(*PRECURSOR, *FRAGMENT_KEY).agg(F.max("RelativeIntensity").alias("predicted"))


def pair_fragments(measured: DataFrame, predicted: DataFrame) -> DataFrame:
    """Measured (last duplicate wins) and predicted intensity of every fragment present in both
    spectra of a precursor; no zero filling."""
    m = last_fragments(measured).withColumnRenamed("RelativeIntensity", "measured")
    p = predicted_fragments(predicted)
    return m.join(p, [*PRECURSOR, *FRAGMENT_KEY], "inner").select(*PRECURSOR, *FRAGMENT_KEY, "measured", "predicted")


def spectrum_pearson(pairs: DataFrame) -> DataFrame:
    """Population Pearson r per precursor over its shared fragments; precursors with fewer than
    two pairs, a constant side or a missing measured intensity are left out."""
    agg = pairs.groupBy(*PRECURSOR).agg(
        F.count(F.lit(1)).cast("int").alias("n_shared"),
        pearson("measured", "predicted").alias("pcc"),
        ((F.min("measured") < F.max("measured")) & (F.count("measured") == F.count(F.lit(1)))).alias("_vm"),
        (F.min("predicted") < F.max("predicted")).alias("_vp"),
    )
    return agg.where((F.col("n_shared") >= 2) & F.col("_vm") & F.col("_vp") & F.col("pcc").isNotNull()).select(
        *PRECURSOR, "n_shared", "pcc"
    )


def spectral_angle(pairs: DataFrame) -> DataFrame:
    """Normalised spectral angle per precursor over shared fragments; left out when either
    norm is zero."""
    agg = pairs.groupBy(*PRECURSOR).agg(
        F.count(F.lit(1)).cast("int").alias("n_shared"),
        F.sum(F.col("measured") * F.col("predicted")).alias("_mp"),
        F.sum(F.col("measured") * F.col("measured")).alias("_mm"),
        F.sum(F.col("predicted") * F.col("predicted")).alias("_pp"),
    )
    cosine = F.col("_mp") / F.sqrt(F.col("_mm") * F.col("_pp"))
    return agg.where((F.col("_mm") > 0) & (F.col("_pp") > 0)).select(
        *PRECURSOR, "n_shared", angle_score(cosine).alias("sa")
    )


def shared_fragment_scores(pairs: DataFrame) -> DataFrame:
    """Pearson r and spectral angle per precursor in one grouped pass over the pairs; each is
    NULL where :func:`spectrum_pearson` or :func:`spectral_angle` would leave the precursor
    out."""
    agg = pairs.groupBy(*PRECURSOR).agg(
        F.count(F.lit(1)).cast("int").alias("n_shared"),
        pearson("measured", "predicted").alias("_r"),
        (
            (F.min("measured") < F.max("measured")) & (F.min("predicted") < F.max("predicted"))
            & (F.count("measured") == F.count(F.lit(1)))
        ).alias("_vary"),
        F.sum(F.col("measured") * F.col("predicted")).alias("_mp"),
        F.sum(F.col("measured") * F.col("measured")).alias("_mm"),
        F.sum(F.col("predicted") * F.col("predicted")).alias("_pp"),
    )
    cosine = F.col("_mp") / F.sqrt(F.col("_mm") * F.col("_pp"))
    return agg.select(
        *PRECURSOR, "n_shared",
        F.when((F.col("n_shared") >= 2) & F.col("_vary"), F.col("_r")).alias("pcc"),
        F.when((F.col("_mm") > 0) & (F.col("_pp") > 0), angle_score(cosine)).alias("sa"),
    )


# ---------------------------------------------------------------------------------------------
# Dense scores over the ion grid


def _arr_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)


def _dot(a: Column, b: Column) -> Column:
    return _arr_sum(F.zip_with(a, b, lambda x, y: x * y))


def _arrays(column: pa.Array) -> list[np.ndarray | None]:
    return [v.values.to_numpy(zero_copy_only=False) if v.is_valid else None for v in column]


@F.arrow_udf(ArrayType(DoubleType()))
def avg_ranks(a: pa.Array) -> pa.Array:
    """Average ranks (1-based, ties share their mean rank) of an array of doubles."""
    def ranks(v: np.ndarray) -> np.ndarray:
        _, at, n = np.unique(v, return_inverse=True, return_counts=True)
        return (np.cumsum(n) - (n - 1) / 2)[at]

    return pa.array([None if v is None else ranks(v) for v in _arrays(a)], pa.list_(pa.float64()))


@F.arrow_udf(ArrayType(DoubleType()))
def centred(a: pa.Array) -> pa.Array:
    """The values of an array less their mean."""
    return pa.array([None if v is None else v - v.sum() / max(len(v), 1) for v in _arrays(a)], pa.list_(pa.float64()))


@F.arrow_udf(DoubleType())
def array_kendall(x: pa.Array, y: pa.Array) -> pa.Array:
    """Kendall tau-b of two equal-length arrays; NULL when either side is constant.

    The signs of the differences to some hundred values at a time are compared at once; arrays are bounded
    ion grids."""
    def tau(a: np.ndarray, b: np.ndarray) -> float | None:
        ranks = [np.unique(v, return_inverse=True)[1] for v in (a, b)]
        both, untied = 0.0, [0, 0]
        for i in range(0, len(a), 256):
            s, t = (np.sign(r[i : i + 256, None] - r).ravel() for r in ranks)
            both += float(s @ t)
            untied = [untied[0] + np.count_nonzero(s), untied[1] + np.count_nonzero(t)]
        if not all(untied):
            return None
        return float("nan") if np.isnan(a).any() or np.isnan(b).any() else both / (float(untied[0]) * float(untied[1])) ** 0.5

    pairs = zip(_arrays(x), _arrays(y))
    return pa.array([None if a is None or b is None else tau(a, b) for a, b in pairs], pa.float64())


def ion_grid(length: Column, charge: Column) -> Column:
    """Names of the noloss b and y ions, numbers 1..L-1, charges 1..min(2, charge)."""
    nums = F.sequence(F.lit(1), length - 1)
    zs = F.sequence(F.lit(1), F.least(F.lit(2), charge))
    return F.flatten(
        F.transform(
            F.array(F.lit("b"), F.lit("y")),
            lambda t: F.flatten(F.transform(nums, lambda k: F.transform(zs, lambda z: F.concat(t, k.cast("string"), F.lit("+"), z.cast("string"))))),
        )
    )


def _noloss_map(df: DataFrame, value: str, name: str) -> DataFrame:
    key = F.concat(F.col("FragmentType"), F.col("FragmentNumber").cast("string"), F.lit("+"), F.col("FragmentCharge").cast("string"))
    cell = F.when(F.col("FragmentLossType") == "noloss", F.struct(key.alias("k"), F.col(value).alias("v")))
    return df.groupBy(*PRECURSOR).agg(F.map_from_entries(F.collect_list(cell)).alias(name))


def with_dense_scores(df: DataFrame, x: Column, y: Column, keep: Sequence[str]) -> DataFrame:
    """Add the five dense scores of two aligned intensity arrays to ``keep``.

    Ranks, deviations and Kendall's tau come from whole arrays at a time: an expression for each value would
    go through the array again for every one of them.
    """
    keep = list(keep)
    d = df.select(*keep, x.alias("_x"), y.alias("_y")).select(
        *keep, "_x", "_y",
        centred("_x").alias("_dx"), centred("_y").alias("_dy"),
        centred(avg_ranks("_x")).alias("_drx"), centred(avg_ranks("_y")).alias("_dry"),
        array_kendall("_x", "_y").alias("kendall"),
    )
    e = d.select(
        *keep, "kendall",
        ((F.array_min("_x") < F.array_max("_x")) & (F.array_min("_y") < F.array_max("_y"))).alias("_vary"),
        _dot(F.col("_x"), F.col("_y")).alias("_xy"), _dot(F.col("_x"), F.col("_x")).alias("_xx"),
        _dot(F.col("_y"), F.col("_y")).alias("_yy"),
        _dot(F.col("_dx"), F.col("_dy")).alias("_cxy"), _dot(F.col("_dx"), F.col("_dx")).alias("_cxx"),
        _dot(F.col("_dy"), F.col("_dy")).alias("_cyy"),
        _dot(F.col("_drx"), F.col("_dry")).alias("_rxy"), _dot(F.col("_drx"), F.col("_drx")).alias("_rxx"),
        _dot(F.col("_dry"), F.col("_dry")).alias("_ryy"),
    )
    cos = F.when((F.col("_xx") > 0) & (F.col("_yy") > 0), F.col("_xy") / F.sqrt(F.col("_xx") * F.col("_yy")))
    return e.select(
        *keep,
        F.when(F.col("_vary") & (F.col("_cxx") > 0) & (F.col("_cyy") > 0), F.col("_cxy") / F.sqrt(F.col("_cxx") * F.col("_cyy"))).alias("pearson"),
        cos.alias("cosine"),
        F.when((F.col("_rxx") > 0) & (F.col("_ryy") > 0), F.col("_rxy") / F.sqrt(F.col("_rxx") * F.col("_ryy"))).alias("spearman"),
        "kendall",
        F.when(cos.isNotNull(), angle_score(cos)).alias("sa"),
    )


def dense_similarity(measured: DataFrame, predicted: DataFrame, min_predicted: float = 1e-4) -> DataFrame:
    """Five scores per precursor over the zero-filled grid of noloss b and y ions (numbers
    1..L-1, charges 1..min(2, charge)); predictions below ``min_predicted`` count as 0.

    Both sides are reduced to one map per precursor and joined at precursor grain, so the
    grids are built in one projection without exploding cells.
    """
    m = _noloss_map(last_fragments(measured), "RelativeIntensity", "_m")
    lengths = measured.groupBy(*PRECURSOR).agg(F.max(F.length("StrippedPeptide")).alias("length"))
    p = _noloss_map(predicted_fragments(predicted).withColumnRenamed("predicted", "RelativeIntensity"),
                    "RelativeIntensity", "_p")
    joined = m.join(p, list(PRECURSOR), "inner").join(lengths, list(PRECURSOR), "inner")
    staged = joined.select(
        *PRECURSOR, F.col("length").cast("int").alias("length"), "_m", "_p",
        ion_grid(F.col("length"), F.col("PrecursorCharge")).alias("_grid"),
    )
    x = F.transform("_grid", lambda k: F.coalesce(F.try_element_at(F.col("_m"), k), F.lit(0.0)))
    y = F.transform(
        "_grid",
        lambda k: (lambda v: F.when(v < F.lit(min_predicted), F.lit(0.0)).otherwise(v))(
            F.coalesce(F.try_element_at(F.col("_p"), k), F.lit(0.0))
        ),
    )
    staged = staged.withColumn("grid_size", F.size("_grid").cast("int"))
    return with_dense_scores(staged, x, y, [*PRECURSOR, "length", "grid_size"])


def unpivot_scores(df: DataFrame, metrics: Sequence[str] = DENSE_METRICS, keep: Sequence[str] = ("length",)) -> DataFrame:
    """Long table ``(*keep, metric, score)``."""
    return df.select(
        *keep,
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("score")) for m in metrics])),
    )


def similarity_summary(dense: DataFrame, metrics: Sequence[str] = DENSE_METRICS) -> DataFrame:
    """Per metric and peptide length, and per metric over all lengths (length NULL): count of
    non-NULL scores, median, mean, unscaled MAD and population standard deviation."""
    long = unpivot_scores(saved(dense.select("length", *metrics), "dense-scores"), metrics)
    both = long.select("metric", "score", F.explode(F.array("length", F.lit(-1))).alias("_g"))
    keys = ["metric", "_g"]
    stats = both.groupBy(*keys).agg(
        F.count("score").alias("count"), F.avg("score").alias("mean"), F.stddev_pop("score").alias("stddev")
    ).join(grouped_medians(both, keys, "score", "median"), keys)
    dev = both.join(stats.select(*keys, "median"), keys).select(*keys, F.abs(F.col("score") - F.col("median")).alias("d"))
    mad = grouped_medians(dev, keys, "d", "mad")
    return stats.join(mad, keys, "left").select(
        "metric",
        F.when(F.col("_g") >= 0, F.col("_g")).cast("int").alias("length"),
        "count", "median", "mean", "mad", "stddev",
    ).orderBy("metric", F.col("length").asc_nulls_last())


def similarity_curve(dense: DataFrame, metrics: Sequence[str] = DENSE_METRICS, steps: int = 200) -> DataFrame:
    """Percent of scores strictly above and strictly below each cut-off j / steps, j = 0..steps,
    per metric, and the AUC (mean percent above / 100).

    Each score is mapped to the count of cut-offs below and above it; the per-metric histograms
    of those counts have at most ``steps + 2`` rows, and running sums over them give the curve.
    """
    long = unpivot_scores(dense, metrics, keep=()).where(F.col("score").isNotNull() & ~F.isnan("score"))
    s = F.col("score")
    k0 = F.floor(s * steps).cast("int")

    def cut(j: Column) -> Column:
        return j.cast("double") / F.lit(float(steps))

    # a = largest j with j/steps < s (-1 when none); b = smallest j with j/steps > s.
    a = F.when(s > cut(k0 + 1), k0 + 1).when(s > cut(k0), k0).otherwise(k0 - 1)
    b = F.when(s < cut(k0), k0).when(s < cut(k0 + 1), k0 + 1).otherwise(k0 + 2)
    marked = long.select("metric", F.least(F.greatest(a, F.lit(-1)), F.lit(steps)).alias("a"),
                         F.least(F.greatest(b, F.lit(0)), F.lit(steps + 1)).alias("b"))
    # One pass over the scores; everything after works on at most (steps + 2)^2 rows per metric.
    hist = marked.groupBy("metric", "a", "b").agg(F.count(F.lit(1)).alias("c"))
    above = hist.groupBy("metric", F.col("a").alias("j")).agg(F.sum("c").alias("na"))
    below = hist.groupBy("metric", F.col("b").alias("j")).agg(F.sum("c").alias("nb"))
    totals = hist.groupBy("metric").agg(F.sum("c").alias("n"))
    spark = dense.sparkSession
    grid = spark.range(0, steps + 1).select(
        F.col("id").cast("int").alias("j"), F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric")
    )
    g = grid.join(above, ["metric", "j"], "left").join(below, ["metric", "j"], "left").join(totals, ["metric"], "left")
    w_desc = Window.partitionBy("metric").orderBy(F.col("j").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_asc = Window.partitionBy("metric").orderBy("j").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.col("n").cast("double")
    curve = g.select(
        "metric", "j",
        cut(F.col("j")).alias("threshold"),
        F.when(n > 0, F.lit(100.0) * F.sum(F.coalesce("na", F.lit(0))).over(w_desc) / n).alias("percent_above"),
        F.when(n > 0, F.lit(100.0) * F.sum(F.coalesce("nb", F.lit(0))).over(w_asc) / n).alias("percent_below"),
    )
    auc = Window.partitionBy("metric")
    return curve.withColumn("auc", F.avg("percent_above").over(auc) / F.lit(100.0)).orderBy("metric", "j")


def share_above(curve: DataFrame, thresholds: Sequence[float] = (0.70, 0.75, 0.80, 0.85, 0.90),
                steps: int = 200) -> DataFrame:
    """The curve rows at the given cut-offs."""
    js = [int(round(t * steps)) for t in thresholds]
    return curve.where(F.col("j").isin(js))


# ---------------------------------------------------------------------------------------------
# Retention time


def average_ranks(df: DataFrame, value: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the average rank (1-based, ties share the mean) of ``value`` over the
    whole table (NULL values get NULL). Ranks come from the distinct values with their
    multiplicities and range-bucket offsets, joined back by value."""
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_w"))
    off = weighted_offsets(counts, magnitude_bucket(F.col(value)), [value], "_w", "_before")
    ranks = off.select(value, (F.col("_before") + (F.col("_w") + F.lit(1)) / F.lit(2.0)).alias(out_col))
    return df.join(ranks, value, "left")


def rt_metrics(df: DataFrame, observed: str = "observed", predicted: str = "predicted") -> DataFrame:
    """One row: n, RMSE, population Pearson, Spearman (average ranks), the standard R² and
    ``r2_pred`` = 1 - SS_res / sum((predicted - mean observed)²)."""
    base = df.select(F.col(observed).alias("o"), F.col(predicted).alias("p"))
    ranked = average_ranks(average_ranks(base, "o", "_ro"), "p", "_rp")
    agg = ranked.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("o") - F.col("p")) * (F.col("o") - F.col("p"))).alias("_ss"),
        pearson("o", "p").alias("pearson"),
        pearson("_ro", "_rp").alias("spearman"),
        F.var_pop("o").alias("_vo"),
        F.var_pop("p").alias("_vp"),
        F.avg("o").alias("_mo"),
        F.avg("p").alias("_mp"),
    )
    n = F.col("n").cast("double")
    ss_tot = F.col("_vo") * n
    ss_pred = F.col("_vp") * n + n * (F.col("_mp") - F.col("_mo")) * (F.col("_mp") - F.col("_mo"))
    return agg.select(
        "n",
        F.sqrt(F.col("_ss") / n).alias("rmse"),
        "pearson",
        "spearman",
        F.when(ss_tot > 0, F.lit(1.0) - F.col("_ss") / ss_tot).alias("r2"),
        F.when(ss_pred > 0, F.lit(1.0) - F.col("_ss") / ss_pred).alias("r2_pred"),
    )


def kth_smallest(df: DataFrame, value: str, k: Column, keys: Sequence[str] = ()) -> DataFrame:
    """The k-th smallest ``value`` (1-based, duplicates counted) per ``keys``; ``k`` is an
    expression over ``_n``, the number of non-NULL values. Exact, through distinct values with
    multiplicities and range-bucket offsets."""
    parts = list(keys)
    vals = df.where(F.col(value).isNotNull())
    counts = vals.groupBy(*parts, value).agg(F.count(F.lit(1)).alias("_w"))
    off = weighted_offsets(counts, magnitude_bucket(F.col(value)), [value], "_w", "_before",
                           partition_cols=parts, total_col="_n")
    with_k = off.withColumn("_k", k)
    return with_k.where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_w"))).select(
        *parts, F.col(value).alias("kth"), "_n"
    )


def rt_error_window(df: DataFrame, p: float = 0.95, observed: str = "observed", predicted: str = "predicted") -> DataFrame:
    """One row: n, window = 2 x the ceil(n p)-th smallest absolute error (no interpolation) and
    the window relative to the observed range."""
    errs = df.select(F.abs(F.col(observed) - F.col(predicted)).alias("err"), F.col(observed).alias("o"))
    stats = errs.agg(F.count(F.lit(1)).alias("n"), (F.max("o") - F.min("o")).alias("_range"))
    kth = kth_smallest(errs, "err", F.ceil(F.col("_n") * F.lit(p)).cast("bigint"))
    out = stats.join(kth, F.col("n") == F.col("_n"), "left")
    window = F.lit(2.0) * F.col("kth")
    return out.select(
        "n", window.alias("window"),
        F.when(F.col("_range") != 0, window / F.col("_range")).alias("relative"),
    )


def approx_rt_error_window(df: DataFrame, p: float = 0.95, accuracy: int = 10000,
                           observed: str = "observed", predicted: str = "predicted") -> DataFrame:
    """Like :func:`rt_error_window` with the order statistic from ``percentile_approx`` (rank
    error at most n / accuracy) in one aggregation pass; n and the range stay exact."""
    errs = df.select(F.abs(F.col(observed) - F.col(predicted)).alias("err"), F.col(observed).alias("o"))
    out = errs.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("err", p, accuracy).alias("_q"),
        (F.max("o") - F.min("o")).alias("_range"),
    )
    window = F.lit(2.0) * F.col("_q")
    return out.select("n", window.alias("window"), F.when(F.col("_range") != 0, window / F.col("_range")).alias("relative"))


def pair_rt(library_rt: DataFrame, predicted_rt: DataFrame) -> DataFrame:
    """Library and predicted RT of each modified peptide present in both tables."""
    return library_rt.select("ModifiedPeptide", F.col("iRT").alias("library_rt")).join(
        predicted_rt.select("ModifiedPeptide", F.col("predicted").alias("predicted_rt")), "ModifiedPeptide", "inner"
    )


def score_report(scores: DataFrame, metric_cols: Sequence[str], cut: float = 0.9) -> DataFrame:
    """Per score column: count, median, mean and share strictly above ``cut``."""
    long = scores.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("score"))
                                            for m in metric_cols]))).where(F.col("score").isNotNull())
    long = saved(long, "scores")
    rest = long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("score").alias("mean"),
        (F.count_if(F.col("score") > cut) / F.count(F.lit(1))).alias("share_above_0_9"),
    )
    return rest.join(grouped_medians(long, ["metric"], "score", "median"), "metric").select(
        "metric", "count", "median", "mean", "share_above_0_9"
    )
