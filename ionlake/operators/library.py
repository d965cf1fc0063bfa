"""Table-level jobs over a spectral library: profiles, filters, reductions, target selection,
splits and merges.

A library has one row per fragment of a precursor; precursor columns repeat. The precursor key
is ``(ModifiedPeptide, PrecursorCharge)``. "First" and "last" always mean by ``row_no`` (file
order), computed with ``min``/``max`` over structs that lead with ``row_no`` so the result is
deterministic. Per-precursor results are computed by aggregation and joined back rather than by
windows, so a precursor (or a protein group, or a run) holding a large share of all rows is
reduced by partial aggregation before any shuffle and never lands whole in one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionlake.functions import notation
from ionlake.functions.order import global_row_number, position_bucket, previous_row, carry_forward
from ionlake.sources.library import MAIN_NAMES, PRECURSOR

FRAGMENT_KEY = ("FragmentType", "FragmentNumber", "FragmentCharge", "FragmentLossType")


def _length() -> Column:
    return F.length("StrippedPeptide")


# ---------------------------------------------------------------------------------------------
# Projections


def project_library(lib: DataFrame, keep_protein_groups: bool = True) -> DataFrame:
    """Add the packed precursor id ``Precursor`` (``_PEPTIDE_.2``) and keep the main columns."""
    main = [c for c in MAIN_NAMES if keep_protein_groups or c != "ProteinGroups"]
    lead = ["row_no"] if "row_no" in lib.columns else []
    return lib.select(
        *lead,
        notation.precursor_id(F.col("ModifiedPeptide"), F.col("PrecursorCharge")).alias("Precursor"),
        *main,
    )


def split_precursor(df: DataFrame, col: str = "Precursor") -> DataFrame:
    """Split a packed precursor id at its last '.' back into the two key columns."""
    return df.withColumn("ModifiedPeptide", F.regexp_extract(col, r"^(.*)\.[^.]*$", 1)).withColumn(
        "PrecursorCharge", F.regexp_extract(col, r"\.([^.]*)$", 1).try_cast("int")
    )


# ---------------------------------------------------------------------------------------------
# Filters


def filter_length_charge(lib: DataFrame, min_len: int | None = 7, max_len: int | None = None,
                         charges: Sequence[int] | None = None) -> DataFrame:
    """Rows whose stripped length lies in ``[min_len, max_len]`` and whose charge is in
    ``charges``; each bound is optional."""
    cond = F.lit(True)
    if min_len is not None:
        cond = cond & (_length() >= min_len)
    if max_len is not None:
        cond = cond & (_length() <= max_len)
    if charges is not None:
        cond = cond & F.col("PrecursorCharge").isin(list(charges))
    return lib.where(cond)


def length_cutoff(lib: DataFrame, p: float, min_len: int = 7) -> DataFrame:
    """One row ``max_len``: the least length m such that at least ``p`` of the distinct stripped
    peptides of length >= ``min_len`` have length <= m.

    Works on the length histogram of distinct peptides (a few hundred rows at most), so the
    running sum over it is cheap.
    """
    hist = (
        lib.select("StrippedPeptide").distinct()
        .where(_length() >= min_len)
        .groupBy(_length().alias("len"))
        .count()
    )
    from pyspark.sql import Window

    w_all = Window.partitionBy()
    w_run = Window.orderBy("len").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(
        "len",
        F.sum("count").over(w_run).alias("cum"),
        F.sum("count").over(w_all).alias("total"),
    )
    return cum.where(F.col("cum") >= F.lit(p) * F.col("total")).agg(F.min("len").cast("int").alias("max_len"))


def filter_length_coverage(lib: DataFrame, p: float = 0.95, min_len: int = 7) -> DataFrame:
    """Rows with stripped length in ``[min_len, max_len]`` where ``max_len`` is the coverage
    cut-off of :func:`length_cutoff`; every row carries ``max_len``."""
    cut = length_cutoff(lib, p, min_len)
    return lib.join(F.broadcast(cut), (_length() >= min_len) & (_length() <= F.col("max_len")), "inner")


def precursor_counts(lib: DataFrame, cond: Column, name: str = "n") -> DataFrame:
    """Per precursor, the number of rows meeting ``cond`` (partial aggregation before shuffle)."""
    return lib.groupBy(*PRECURSOR).agg(F.count_if(cond).alias(name))


def filter_min_peaks(lib: DataFrame, n: int = 6, counted: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """All rows (loss rows included) of precursors with at least ``n`` ``noloss`` rows in
    ``counted``, by default the library itself. A join by a shuffle takes as many ``partitions``."""
    keep = precursor_counts(lib if counted is None else counted, F.col("FragmentLossType") == "noloss").where(F.col("n") >= n).select(*PRECURSOR)
    keep = keep.repartition(partitions, *PRECURSOR) if partitions else keep
    return lib.join(keep, list(PRECURSOR), "left_semi").select(*lib.columns)


def select_runs(lib: DataFrame, patterns: Sequence[str], col: str = "ReferenceRun",
                keep: Sequence[str] | None = ("row_no", "ReferenceRun")) -> DataFrame:
    """One subset per regular expression: rows whose ``col`` contains a match, tagged with the
    pattern in ``pattern``. A row matching several patterns appears once per pattern. One scan
    serves all patterns."""
    tags = F.array(*[F.when(F.col(col).rlike(p), F.lit(p)) for p in patterns])
    out = lib.withColumn("pattern", F.explode(F.filter(tags, lambda t: t.isNotNull())))
    cols = ["pattern", *(keep if keep is not None else [c for c in lib.columns])]
    return out.select(*cols)


# ---------------------------------------------------------------------------------------------
# Distributions and summaries


def _dist(df: DataFrame, key: Column, name: str) -> DataFrame:
    return df.groupBy(key.alias(name)).count().orderBy(name)


def length_distribution(lib: DataFrame) -> DataFrame:
    """Distinct stripped peptides per length."""
    return _dist(lib.select("StrippedPeptide").distinct(), _length().cast("int"), "length")


def missed_cleavage_distribution(lib: DataFrame) -> DataFrame:
    """Distinct stripped peptides per number of missed tryptic cleavages."""
    return _dist(
        lib.select("StrippedPeptide").distinct(), notation.missed_cleavages(F.col("StrippedPeptide")), "missed_cleavages"
    )


def charge_distribution(lib: DataFrame) -> DataFrame:
    """Distinct precursors per precursor charge."""
    return _dist(lib.select(*PRECURSOR).distinct(), F.col("PrecursorCharge"), "PrecursorCharge")


def oxidation_distribution(lib: DataFrame) -> DataFrame:
    """Distinct modified peptides per number of oxidised methionines (both notations)."""
    return _dist(
        lib.select("ModifiedPeptide").distinct(), notation.oxidation_count(F.col("ModifiedPeptide")), "oxidations"
    )


def library_profile(lib: DataFrame) -> DataFrame:
    """Length, missed-cleavage, charge and oxidation distributions as ``(metric, bucket, count)``.

    The precursor grain is computed once; the four histograms read it.
    """
    prec = lib.select(*PRECURSOR, "StrippedPeptide").distinct()
    peps = prec.select("StrippedPeptide").distinct()
    mods = prec.select("ModifiedPeptide").distinct()
    parts = [
        peps.select(F.lit("length").alias("metric"), _length().cast("int").alias("bucket")),
        peps.select(F.lit("missed_cleavage").alias("metric"),
                    notation.missed_cleavages(F.col("StrippedPeptide")).alias("bucket")),
        prec.select(*PRECURSOR).distinct().select(F.lit("charge").alias("metric"),
                                                  F.col("PrecursorCharge").alias("bucket")),
        mods.select(F.lit("oxidation").alias("metric"),
                    notation.oxidation_count(F.col("ModifiedPeptide")).alias("bucket")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("metric", "bucket").count().orderBy("metric", "bucket")


SUMMARY_METRICS = ("protein_groups", "proteins", "modified_peptides", "precursors", "stripped_peptides")


def _summary_values(lib: DataFrame) -> DataFrame:
    """Long table ``(metric, value)`` of the values whose distinct counts make the summary,
    read from the distinct precursor grain (a tenth of the rows or less)."""
    prec = lib.groupBy(*PRECURSOR, "StrippedPeptide", "ProteinGroups").agg(F.count(F.lit(1)).alias("n"))
    groups = prec.select("ProteinGroups").where(F.col("ProteinGroups").isNotNull()).distinct()
    proteins = groups.select(F.explode(F.split("ProteinGroups", ";")).alias("value")).where(F.length("value") > 0)
    return (
        prec.select(F.lit("rows").alias("metric"), F.lit(None).cast("string").alias("value"), "n")
        .unionByName(groups.select(F.lit("protein_groups").alias("metric"), F.col("ProteinGroups").alias("value"),
                                   F.lit(1).cast("bigint").alias("n")))
        .unionByName(proteins.select(F.lit("proteins").alias("metric"), "value", F.lit(1).cast("bigint").alias("n")))
        .unionByName(prec.select(F.lit("modified_peptides").alias("metric"), F.col("ModifiedPeptide").alias("value"),
                                 F.lit(1).cast("bigint").alias("n")))
        .unionByName(prec.select(F.lit("precursors").alias("metric"),
                                 F.concat_ws("\u0000", "ModifiedPeptide", F.col("PrecursorCharge").cast("string")).alias("value"),
                                 F.lit(1).cast("bigint").alias("n")))
        .unionByName(prec.select(F.lit("stripped_peptides").alias("metric"), F.col("StrippedPeptide").alias("value"),
                                 F.lit(1).cast("bigint").alias("n")))
    )


def _pivot_one_row(per_metric: DataFrame, value: str) -> DataFrame:
    return per_metric.agg(
        *[F.coalesce(F.max(F.when(F.col("metric") == m, F.col(value))), F.lit(0)).cast("bigint").alias(m)
          for m in ("rows", *SUMMARY_METRICS)]
    )


def library_summary(lib: DataFrame) -> DataFrame:
    """One row: row count and exact distinct counts of protein groups, single proteins,
    modified peptides, precursors and stripped peptides."""
    vals = _summary_values(lib)
    distinct = vals.groupBy("metric", "value").agg(F.sum("n").alias("n"))
    per_metric = distinct.groupBy("metric").agg(
        F.when(F.first("metric") == "rows", F.sum("n")).otherwise(F.count(F.lit(1))).alias("v")
    )
    return _pivot_one_row(per_metric, "v")


def approx_library_summary(lib: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like :func:`library_summary` with HyperLogLog++ distinct counts (relative standard
    deviation ``rsd``) and an exact row count; no shuffle of distinct values."""
    vals = _summary_values(lib)
    per_metric = vals.groupBy("metric").agg(
        F.when(F.first("metric") == "rows", F.sum("n"))
        .otherwise(F.approx_count_distinct("value", rsd)).alias("v")
    )
    return _pivot_one_row(per_metric, "v")


# ---------------------------------------------------------------------------------------------
# First / last wins


def distinct_analytes(lib: DataFrame, key: Sequence[str] = PRECURSOR) -> DataFrame:
    """Distinct keys with the row number where each is first seen and their rank 1, 2, ... in
    that order (exact global ranking through range buckets)."""
    firsts = lib.groupBy(*key).agg(F.min("row_no").alias("first_row_no"))
    ranked = global_row_number(firsts, position_bucket("first_row_no"), ["first_row_no"], "first_rank")
    return ranked.select(*key, "first_row_no", "first_rank")


def precursor_table(lib: DataFrame) -> DataFrame:
    """The first row (lowest ``row_no``) of each precursor, unchanged."""
    cols = lib.columns
    first = lib.groupBy(*PRECURSOR).agg(F.min(F.struct(*cols)).alias("_r"))
    return first.select(*[F.col("_r." + c).alias(c) for c in cols])


def peptide_rt(lib: DataFrame) -> DataFrame:
    """The iRT of the first row of each modified peptide (even when NULL)."""
    return lib.groupBy("ModifiedPeptide").agg(F.min(F.struct("row_no", "iRT")).alias("_r")).select(
        "ModifiedPeptide", F.col("_r.iRT").alias("iRT")
    )


def last_fragments(lib: DataFrame, value: str = "RelativeIntensity") -> DataFrame:
    """One row per precursor and fragment key: ``value`` of the highest-``row_no`` row."""
    return lib.groupBy(*PRECURSOR, *FRAGMENT_KEY).agg(F.max(F.struct("row_no", value)).alias("_r")).select(
        *PRECURSOR, *FRAGMENT_KEY, F.col("_r." + value).alias(value)
    )


def fragment_name(t: Column, n: Column, z: Column, loss: Column) -> Column:
    """Library-side fragment name ``b5+1-noloss``."""
    return F.concat(t, n.cast("string"), F.lit("+"), z.cast("string"), F.lit("-"), loss)


def collect_spectra(lib: DataFrame, normalize_to: float | None = None) -> DataFrame:
    """Per precursor, a map from fragment name to intensity; the last duplicate wins.

    With ``normalize_to`` every spectrum is scaled so its top peak equals that value.
    """
    frags = last_fragments(lib)
    if normalize_to is not None:
        frags = normalize_intensity(frags, normalize_to)
    return (
        frags.groupBy(*PRECURSOR)
        .agg(
            F.map_from_entries(
                F.collect_list(
                    F.struct(
                        fragment_name(F.col("FragmentType"), F.col("FragmentNumber"), F.col("FragmentCharge"),
                                      F.col("FragmentLossType")).alias("k"),
                        F.col("RelativeIntensity").alias("v"),
                    )
                )
            ).alias("spectrum")
        )
        .select(*PRECURSOR, "spectrum", F.size("spectrum").cast("int").alias("n_fragments"))
    )


def normalize_intensity(lib: DataFrame, max_num: float = 1.0, col: str = "RelativeIntensity") -> DataFrame:
    """Scale each precursor's spectrum so its highest intensity equals ``max_num``; NULL when the
    maximum is 0 or NULL. The maximum is aggregated per precursor and joined back."""
    tops = lib.groupBy(*PRECURSOR).agg(F.max(col).alias("_top"))
    scaled = F.when(F.col("_top") != 0, F.col(col) * F.lit(float(max_num)) / F.col("_top"))
    return lib.join(tops, list(PRECURSOR), "left").select(
        *[scaled.alias(c) if c == col else F.col(c) for c in lib.columns]
    )


def detect_blocks(lib: DataFrame, key: Sequence[str] = PRECURSOR, order_col: str = "row_no") -> DataFrame:
    """Runs of adjacent rows (in ``order_col`` order) with one key: first and last row number
    and size. A key that comes back later starts a new run."""
    withprev = previous_row(lib.select(order_col, *key), order_col, list(key), "_prev")
    same = F.lit(True)
    for k in key:
        same = same & F.col("_prev." + k).eqNullSafe(F.col(k))
    starts = withprev.withColumn("_start", F.when(F.col("_prev").isNull() | ~same, F.col(order_col)))
    marked = carry_forward(starts, order_col, "_start", "_block")
    return (
        marked.groupBy("_block", *key)
        .agg(F.max(order_col).alias("last_row_no"), F.count(F.lit(1)).alias("n_rows"))
        .select(*key, F.col("_block").alias("first_row_no"), "last_row_no", "n_rows")
    )


# ---------------------------------------------------------------------------------------------
# Targets


def target_group_hits(lib: DataFrame, targets: DataFrame, col: str = "ProteinGroups") -> DataFrame:
    """Distinct protein-group strings that hold a target accession as a whole ';' element.

    Works on distinct groups, exploded into accessions and equi-joined to the targets, so the
    probe is a hash join rather than a per-row set test.
    """
    groups = lib.select(col).where(F.col(col).isNotNull()).distinct()
    elems = groups.select(col, F.explode(F.split(col, ";")).alias("accession"))
    return elems.join(targets.select("accession").distinct(), "accession", "left_semi").select(col).distinct()


def keep_targets(lib: DataFrame, targets: DataFrame, col: str = "ProteinGroups") -> DataFrame:
    """Rows whose protein group holds any target accession; NULL groups never match."""
    return lib.join(target_group_hits(lib, targets, col), col, "left_semi").select(*lib.columns)


def remove_targets(lib: DataFrame, targets: DataFrame, col: str = "ProteinGroups") -> DataFrame:
    """The exact complement of :func:`keep_targets`; NULL groups are kept."""
    hits = target_group_hits(lib, targets, col).withColumnRenamed(col, "_hit")
    return lib.join(hits, F.col(col) == F.col("_hit"), "left_anti")


# ---------------------------------------------------------------------------------------------
# Splits


def key_split(keys: DataFrame, key: Sequence[str], ratios: Sequence[float], names: Sequence[str],
              seed: int, out_col: str = "part") -> DataFrame:
    """Seeded random split of distinct keys into parts of exact sizes.

    Keys are ranked by a seeded 64-bit hash (ties broken by the key itself) with an exact global
    row number; part i gets floor(n * r_i) keys for all but the last part, which takes the rest.
    The result depends only on the seed and the key set, not on partitioning.
    """
    total = float(sum(ratios))
    fracs = [r / total for r in ratios]
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    ranked = global_row_number(
        keys.select(*key).withColumn("_h", h),
        F.shiftright(F.col("_h"), 44),
        ["_h", *key],
        "_rank",
        total_col="_n",
    )
    part = None
    cum = F.lit(0).cast("bigint")
    for i, (name, fr) in enumerate(zip(names, fracs)):
        if i == len(names) - 1:
            part = part.otherwise(F.lit(name)) if part is not None else F.lit(name)
            break
        cum = cum + F.floor(F.col("_n") * F.lit(fr)).cast("bigint")
        cond = F.col("_rank") <= cum
        part = F.when(cond, F.lit(name)) if part is None else part.when(cond, F.lit(name))
    return ranked.select(*key, part.alias(out_col))


def split_by_key(lib: DataFrame, ratios: Sequence[float] = (8, 1, 1),
                 names: Sequence[str] = ("train", "validation", "test"), seed: int = 0,
                 key: Sequence[str] = PRECURSOR) -> DataFrame:
    """Seeded split of the distinct keys of a library (default: precursors, 8:1:1)."""
    return key_split(lib.select(*key).distinct(), key, ratios, names, seed)


# ---------------------------------------------------------------------------------------------
# Merges


def merge_hybrid_library(main: DataFrame, second: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
    """All main rows plus the second library's rows whose precursor the main one lacks.

    Whole precursors win, fragments never mix; columns align by name and a column missing on
    one side is NULL there.
    """
    extra = second.join(main.select(*PRECURSOR).distinct(), list(PRECURSOR), "left_anti").select(*second.columns)
    out = main.unionByName(extra, allowMissingColumns=True)
    return out.drop(*drop) if drop else out


def merge_protein_groups(*pairs: DataFrame, keep_order: bool = False) -> DataFrame:
    """Per peptide, the union of ';'-separated accessions over several ``(peptide, groups)``
    tables, joined by ';' in ascending order. With ``keep_order``, accessions of an earlier table stand before
    those of a later one, and within a table they go by their place in a group."""
    u = None
    for i, p in enumerate(pairs):
        p2 = p.toDF("peptide", "groups").where(F.col("groups").isNotNull()).distinct().withColumn("_table", F.lit(i))
        u = p2 if u is None else u.unionByName(p2)
    accs = u.select("peptide", "_table", F.posexplode(F.split("groups", ";")).alias("_place", "acc")).where(F.length("acc") > 0)
    first = F.min(F.struct("_table", "_place")) if keep_order else F.lit(0)
    accs = accs.groupBy("peptide", "acc").agg(first.alias("_first"))
    merged = accs.groupBy("peptide").agg(F.array_sort(F.collect_list(F.struct("_first", "acc")))["acc"].alias("_a"))
    return merged.select("peptide", F.array_join("_a", ";").alias("protein_groups"), F.size("_a").cast("int").alias("n_proteins"))
