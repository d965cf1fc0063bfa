"""Laws the operators keep on the test tables and on small rows built here."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ionlake.operators import library as L, peptides as P
from ionlake.plans import jobs as J, queries as Q
from ionlake.functions import notation


def test_keep_and_remove_targets_partition_the_library(spark, sf001):
    lib = Q.read_library(spark, sf001)
    keep, remove = Q.keep_targets(spark, sf001), Q.remove_targets(spark, sf001)
    assert keep.count() + remove.count() == lib.count()
    assert keep.join(remove, "row_no").count() == 0


def test_prefix_accession_does_not_match(spark):
    lib = spark.createDataFrame([(0, "P12345-2"), (1, "P12345;Q9"), (2, None), (3, "")], "row_no bigint, ProteinGroups string")
    targets = spark.createDataFrame([("P12345",)], "accession string")
    assert sorted(r.row_no for r in L.keep_targets(lib, targets).collect()) == [1]
    assert sorted(r.row_no for r in L.remove_targets(lib, targets).collect()) == [0, 2, 3]


def test_split_by_key_exact_sizes_and_stable(spark, sf001):
    lib = Q.read_library(spark, sf001)
    a = L.split_by_key(lib, (8, 1, 1), ("train", "validation", "test"), seed=7)
    n = lib.select("ModifiedPeptide", "PrecursorCharge").distinct().count()
    counts = {r.part: r["count"] for r in a.groupBy("part").count().collect()}
    assert counts["train"] == int(n * 0.8) and counts["validation"] == int(n * 0.1)
    assert sum(counts.values()) == n
    b = L.split_by_key(lib.repartition(13), (8, 1, 1), ("train", "validation", "test"), seed=7)
    assert a.exceptAll(b).count() == 0
    c = L.split_by_key(lib, (8, 1, 1), ("train", "validation", "test"), seed=8)
    assert a.exceptAll(c).count() > 0


def test_training_splits_keep_keys_together(spark, sf001):
    lib = Q.read_library(spark, sf001)
    tagged = lib.join(J.training_splits(lib, (9, 1), 3), "row_no")
    per_prec = tagged.groupBy("ModifiedPeptide", "PrecursorCharge").agg(F.count_distinct("intensity_split").alias("k"))
    per_mod = tagged.groupBy("ModifiedPeptide").agg(F.count_distinct("rt_split").alias("k"))
    assert per_prec.where("k > 1").count() == 0 and per_mod.where("k > 1").count() == 0


def test_site_list_round_trip(spark, sf001):
    lib = Q.read_library(spark, sf001).select("ModifiedPeptide").distinct()
    m = notation.marks(F.col("ModifiedPeptide"))
    current = lib.where(~F.col("ModifiedPeptide").contains("[Carbamidomethyl]") & ~F.col("ModifiedPeptide").contains("[Oxidation]"))
    back = current.select(
        "ModifiedPeptide",
        notation.apply_sites(notation.stripped(F.col("ModifiedPeptide")),
                             notation.parse_site_list(notation.site_list_text(m))).alias("again"),
    )
    assert back.where(F.col("ModifiedPeptide") != F.col("again")).count() == 0


def test_hybrid_merge_is_idempotent_and_never_mixes(spark, sf0001):
    main = Q._library(spark, sf0001).select(*L.MAIN_NAMES)
    virtual = Q.assemble_virtual_library(spark, sf0001)
    once = L.merge_hybrid_library(main, virtual)
    twice = L.merge_hybrid_library(once, virtual)
    assert once.count() == twice.count()
    prec = ["ModifiedPeptide", "PrecursorCharge"]
    from_virtual = once.join(main.select(*prec).distinct(), prec, "left_anti")
    assert from_virtual.join(main.select(*prec).distinct(), prec).count() == 0
    assert once.select(*prec).distinct().count() == main.select(*prec).union(virtual.select(*prec)).distinct().count()


def test_blocks_cover_every_row_once(spark, sf001):
    lib = Q.read_library(spark, sf001)
    blocks = L.detect_blocks(lib)
    assert blocks.agg(F.sum("n_rows")).first()[0] == lib.count()
    # a small table with a precursor coming back later, and gaps in numbering
    rows = [(0, "A", 2), (1, "A", 2), (5, "B", 2), (9, "A", 2), (10, "A", 3)]
    df = spark.createDataFrame(rows, "row_no bigint, ModifiedPeptide string, PrecursorCharge int")
    got = sorted((r.first_row_no, r.last_row_no, r.n_rows) for r in L.detect_blocks(df).collect())
    assert got == [(0, 1, 2), (5, 5, 1), (9, 9, 1), (10, 10, 1)]


def test_normalized_spectra_peak_at_one(spark, sf001):
    out = Q.normalize_intensity(spark, sf001)
    tops = out.groupBy("ModifiedPeptide", "PrecursorCharge").agg(F.max("RelativeIntensity").alias("m")).where("m is not null")
    assert tops.where("m != 1.0").count() == 0


def test_neutral_loss_ions_are_a_subset_of_the_ladder(spark, sf001):
    key = ["ModifiedPeptide", "PrecursorCharge", "FragmentType", "FragmentNumber", "FragmentCharge"]
    ladder = Q.fragment_ladder(spark, sf001)
    loss = Q.neutral_loss_ladder(spark, sf001)
    assert loss.join(ladder, key, "left_anti").count() == 0
    joined = loss.join(ladder.withColumnRenamed("FragmentMz", "full"), key)
    assert joined.where(F.col("FragmentMz") >= F.col("full")).count() == 0


def test_fragment_ladder_matches_library_annotation(spark, sf001):
    lib = Q._library(spark, sf001)
    ann = Q.annotate_mz(spark, sf001).withColumnRenamed("FragmentMz", "mz")
    noloss = lib.where("FragmentLossType = 'noloss' and FragmentType in ('b', 'y')").join(ann, "row_no")
    ladder = Q.fragment_ladder(spark, sf001)
    key = ["ModifiedPeptide", "PrecursorCharge", "FragmentType", "FragmentNumber", "FragmentCharge"]
    j = noloss.select(*key, "mz").join(ladder, key)
    assert j.count() > 0
    assert j.where(F.abs(F.col("mz") - F.col("FragmentMz")) > 1e-6).count() == 0


def test_similarity_curve_matches_direct_counts(spark, sf001):
    from ionlake.operators import similarity as S

    dense = Q.dense_similarity(spark, sf001).cache()
    curve = {(r.metric, r.j): r for r in S.similarity_curve(dense).collect()}
    rows = dense.collect()
    for metric in S.DENSE_METRICS:
        scores = [r[metric] for r in rows if r[metric] is not None]
        n = len(scores)
        above = []
        for j in range(201):
            t = j / 200
            got = curve[(metric, j)]
            want_above = 100.0 * sum(s > t for s in scores) / n
            want_below = 100.0 * sum(s < t for s in scores) / n
            assert abs(got.percent_above - want_above) < 1e-9 and abs(got.percent_below - want_below) < 1e-9
            above.append(want_above)
        assert abs(curve[(metric, 0)].auc - sum(above) / 201 / 100) < 1e-9
    dense.unpersist()


def test_similarity_summary_matches_direct_statistics(spark, sf001):
    import statistics

    from ionlake.operators import similarity as S

    dense = Q.dense_similarity(spark, sf001).cache()
    summary = {(r.metric, r.length): r for r in S.similarity_summary(dense).collect()}
    rows = dense.collect()
    for metric in S.DENSE_METRICS:
        for length in sorted({r.length for r in rows}) + [None]:
            scores = [r[metric] for r in rows if r[metric] is not None and (length is None or r.length == length)]
            got = summary[(metric, length)]
            assert got["count"] == len(scores)
            if scores:
                med = statistics.median(scores)
                assert abs(got.median - med) < 1e-9
                assert abs(got.mad - statistics.median([abs(s - med) for s in scores])) < 1e-9
                assert abs(got.stddev - statistics.pstdev(scores)) < 1e-9
    dense.unpersist()
