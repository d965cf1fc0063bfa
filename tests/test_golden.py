"""Worked examples: masses, notations, digestion, expansion, cut-offs and metrics."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ionlake.functions import notation
from ionlake.operators import ions, peptides as P, library as L, similarity as S, reports as R

PEP = "LGRPSLSSEVGVIICDISNPASLDEMAK"
MODPEP = "_" + PEP[:15] + "[Carbamidomethyl (C)]" + PEP[15:26] + "[Oxidation (M)]" + PEP[26:] + "_"
LIB = ("row_no bigint, PrecursorCharge int, ModifiedPeptide string, StrippedPeptide string, FragmentLossType string, "
       "FragmentNumber int, FragmentType string, FragmentCharge int")


def test_precursor_and_fragment_mz(spark):
    df = spark.createDataFrame([(0, 3, MODPEP, PEP, "noloss", 10, "y", 1), (1, 3, MODPEP, PEP, "noloss", 15, "b", 1)], LIB)
    rows = {r.row_no: r for r in ions.annotate_mz(df).collect()}
    assert rows[0].PrecursorMz == pytest.approx(992.1668502694666, abs=1e-9)
    assert rows[0].FragmentMz == pytest.approx(1091.5037505084001, abs=1e-9)
    assert rows[1].FragmentMz == pytest.approx(1568.8464885, abs=1e-9)


def test_unmarked_c_is_carbamidomethylated_once(spark):
    marked = "_AC[Carbamidomethyl (C)]K_"
    df = spark.createDataFrame([(0, 2, marked, "ACK", "noloss", 2, "b", 1), (1, 2, "_ACK_", "ACK", "noloss", 2, "b", 1)], LIB)
    a, b = [r.FragmentMz for r in ions.annotate_mz(df).orderBy("row_no").collect()]
    assert a == pytest.approx(b) and a == pytest.approx(71.0371138 + 103.0091844 + 57.0214637 + 1.0072766)


def test_unknown_loss_gives_null(spark):
    df = spark.createDataFrame([(0, 2, "_AAK_", "AAK", "CO2", 1, "b", 1)], LIB)
    assert ions.annotate_mz(df).first().FragmentMz is None


def test_mod_sites_and_notations(spark):
    d = spark.createDataFrame([("_C[Carbamidomethyl (C)]DM[Oxidation (M)]EDER_",)], "ModifiedPeptide string")
    sites = sorted((r.site, r.mod) for r in P.extract_mod_sites(d).collect())
    assert sites == [(1, "Carbamidomethyl[C]"), (3, "Oxidation[M]")]
    h = P.harmonize_notation(d).first()
    assert h.digit == "CD1EDER" and h.legacy == "_C[Carbamidomethyl]DM[Oxidation]EDER_"
    assert d.select(notation.site_list_text(notation.marks(F.col("ModifiedPeptide")))).first()[0] == \
        "1,Carbamidomethyl[C];3,Oxidation[M];"


def test_inexpressible_marks_give_null(spark):
    d = spark.createDataFrame([("_[Acetyl (Protein N-term)]AS[Phospho (STY)]K_",), ("_AN[Deamidated (NQ)]K_",)],
                              "ModifiedPeptide string")
    rows = {r.ModifiedPeptide: r for r in P.harmonize_notation(d).collect()}
    acetyl = rows["_[Acetyl (Protein N-term)]AS[Phospho (STY)]K_"]
    assert acetyl.digit is None and acetyl.legacy is None and acetyl.current is not None
    other = rows["_AN[Deamidated (NQ)]K_"]
    assert other.digit is None and other.legacy is None and other.current is None


def test_apply_sites_and_substitutions(spark):
    ps = spark.createDataFrame(
        [("x", "CDMEDER", "1,Carbamidomethyl[C];3,Oxidation[M];"), ("y", "ACDEFMGK", "1,Ala->Val[A];6,Oxidation[M];"),
         ("z", "AAK", "0,Acetyl[ProteinN-term];"), ("w", "STY", "2,Phospho[T];")],
        "spec string, peptide string, modinfo string")
    mp = {r.spec: r.ModifiedPeptide for r in P.apply_mod_sites(ps).collect()}
    assert mp["x"] == "_C[Carbamidomethyl (C)]DM[Oxidation (M)]EDER_"
    assert mp["z"] == "_[Acetyl (Protein N-term)]AAK_"
    assert mp["w"] == "_ST[Phospho (STY)]Y_"
    sub = {r.spec: r for r in P.apply_substitutions(ps).collect()}
    assert (sub["y"].peptide, sub["y"].modinfo, sub["y"].label) == ("VCDEFMGK", "6,Oxidation[M];", "1A6M")
    assert sub["x"].peptide == "CDMEDER" and sub["x"].modinfo == "1,Carbamidomethyl[C];3,Oxidation[M];"


def test_digestion_example(spark):
    prot = spark.createDataFrame([("P1", "MAKPEPTIDERCK")], "accession string, sequence string")
    got = sorted((r.start, r.mc, r.peptide) for r in P.digest_proteins(prot, (0, 1, 2), 7, 30).collect())
    assert got == [(0, 1, "MAKPEPTIDER"), (0, 2, "MAKPEPTIDERCK"), (3, 0, "PEPTIDER"), (3, 1, "PEPTIDERCK")]


@pytest.mark.parametrize("k,forms", [(0, 1), (1, 3), (2, 4)])
def test_modification_forms(spark, k, forms):
    peps = spark.createDataFrame([("ACMDMK",)], "peptide string")
    out = P.expand_modifications(peps, {"Carbamidomethyl[C]": -1, "Oxidation[M]": k})
    assert out.count() == forms
    assert all("C[Carbamidomethyl (C)]" in r.ModifiedPeptide for r in out.collect())


def test_length_cutoff_example(spark):
    rows, i = [], 0
    for n, length in [(5, 7), (3, 8), (1, 9), (1, 20)]:
        for k in range(n):
            rows.append((i, "A" * (length - 1) + chr(ord("B") + k)))
            i += 1
    lib = spark.createDataFrame(rows, "row_no bigint, StrippedPeptide string")
    assert L.length_cutoff(lib, 0.9, 7).first().max_len == 9


def test_site_localization_examples(spark):
    ev = spark.createDataFrame(
        [(1, "_AS(ph)TK_", "AS(0.9)T(0.1)K"), (2, "_AS(ph)TK_", "AS(0.75)T(0.25)K"), (3, "_ASTK_", None),
         (4, "_(ac)AS(ph)TK_", "AS(0.8)T(0.2)K"), (5, "_AS(ph)TK_", "AS(0.9)T(0.8)K"), (6, "_AS(ph)TK_", None)],
        "evidence_id bigint, modified_sequence string, phospho_probabilities string")
    assert sorted(r.evidence_id for r in R.filter_site_localization(ev).collect()) == [1, 3, 4, 6]


def test_spectral_angle_example(spark):
    pairs = spark.createDataFrame([("_A_", 2, 1.0, 1.0), ("_A_", 2, 0.0, 1.0)],
                                  "ModifiedPeptide string, PrecursorCharge int, measured double, predicted double")
    assert S.spectral_angle(pairs).first().sa == pytest.approx(0.5)
    assert S.spectrum_pearson(pairs).count() == 0


def test_rt_metrics_and_window_example(spark):
    rt = spark.createDataFrame([(10.0, 11.0), (20.0, 18.0), (30.0, 33.0), (40.0, 44.0)], "observed double, predicted double")
    m = S.rt_metrics(rt).first()
    assert (m.n, m.rmse, m.r2, m.r2_pred) == (4, pytest.approx(2.738613, abs=1e-6), pytest.approx(0.94), pytest.approx(0.955224, abs=1e-6))
    w = S.rt_error_window(rt).first()
    assert w.window == pytest.approx(8.0) and w.relative == pytest.approx(0.266667, abs=1e-6)


def test_merge_protein_groups_example(spark):
    a = spark.createDataFrame([("PEP", "Q1;Q2")], "p string, g string")
    b = spark.createDataFrame([("PEP", "Q2;Q3"), ("PEP", None)], "p string, g string")
    r = L.merge_protein_groups(a, b).first()
    assert (r.protein_groups, r.n_proteins) == ("Q1;Q2;Q3", 3)
    assert L.merge_protein_groups(b, a, keep_order=True).first().protein_groups == "Q2;Q3;Q1"


def test_dense_scores_of_identical_and_constant_spectra(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 0.0], [1.0, 2.0, 3.0, 0.0]), (2, [1.0, 1.0, 1.0, 1.0], [0.5, 0.1, 0.2, 0.3])],
                               "k int, x array<double>, y array<double>")
    rows = {r.k: r for r in S.with_dense_scores(df, F.col("x"), F.col("y"), ["k"]).collect()}
    same = rows[1]
    assert same.pearson == pytest.approx(1.0) and same.spearman == pytest.approx(1.0)
    assert same.kendall == pytest.approx(1.0) and same.sa == pytest.approx(1.0)
    const = rows[2]
    assert const.pearson is None and const.spearman is None and const.kendall is None
    assert not math.isnan(const.cosine)


def _brute_tau_b(x, y):
    import itertools
    from collections import Counter

    nc = nd = 0
    for i, j in itertools.combinations(range(len(x)), 2):
        p = (x[i] - x[j]) * (y[i] - y[j])
        nc += p > 0
        nd += p < 0
    n0 = len(x) * (len(x) - 1) / 2
    n1 = sum(t * (t - 1) / 2 for t in Counter(x).values())
    n2 = sum(t * (t - 1) / 2 for t in Counter(y).values())
    if n0 - n1 <= 0 or n0 - n2 <= 0:
        return None
    return (nc - nd) / math.sqrt((n0 - n1) * (n0 - n2))


def _brute_avg_ranks(x):
    return [sum(u < v for u in x) + (sum(u == v for u in x) + 1) / 2 for v in x]


def test_kendall_and_ranks_match_brute_force(spark):
    import random

    rng = random.Random(3)
    rows = []
    for k in range(30):
        n = rng.randint(2, 40)
        rows.append((k, [float(rng.randint(0, 4)) for _ in range(n)], [float(rng.randint(0, 3)) for _ in range(n)]))
    df = spark.createDataFrame(rows, "k int, x array<double>, y array<double>")
    got = {r.k: r for r in df.select("k", S.array_kendall(F.col("x"), F.col("y")).alias("t"),
                                     S.avg_ranks(F.col("x")).alias("r")).collect()}
    for k, x, y in rows:
        want = _brute_tau_b(x, y)
        assert (got[k].t is None) == (want is None)
        if want is not None:
            assert got[k].t == pytest.approx(want, abs=1e-12)
        assert got[k].r == pytest.approx(_brute_avg_ranks(x))


def test_report_consensus_on_small_rows(spark):
    # Made-up search-report rows: one precursor in three runs (one NULL quantity), one low-score row.
    rows = [("_A_.2", "r1", 0.95, 10.0), ("_A_.2", "r2", 0.99, 30.0), ("_A_.2", "r3", 0.97, None),
            ("_B_.2", "r1", 0.50, 5.0), ("_B_.2", "r1", 0.91, None)]
    df = spark.createDataFrame(rows, "eg_precursor_id string, r_file_name string, pg_cscore double, eg_total_quantity double")
    med = {(r.r_file_name, r.eg_precursor_id): r.eg_total_quantity_norm for r in R.replicate_consensus(df).collect()}
    assert med[("r3", "_A_.2")] == 20.0 and med[("r1", "_B_.2")] == 5.0
    avg = R.replicate_consensus(df, aggregate=F.max).collect()
    assert {r.eg_total_quantity_norm for r in avg if r.eg_precursor_id == "_A_.2"} == {30.0}
    cons = {r.eg_precursor_id: r for r in R.consensus_quantities(df.withColumn("pg_protein_groups", F.lit("P"))
                                                                  .withColumn("pg_qvalue", F.lit(0.0))).collect()}
    assert (cons["_A_.2"].n_runs, cons["_A_.2"].median_quantity) == (3, 20.0)
    assert (cons["_B_.2"].n_runs, cons["_B_.2"].median_quantity) == (1, None)


def test_dense_scores_of_a_long_grid_match_numpy(spark):
    rng = np.random.default_rng(5)
    x, y = (rng.integers(0, 9, 1500) / 8 for _ in "xy")
    df = spark.createDataFrame([(1, x.tolist(), y.tolist()), (2, [1.0], [1.0])], "k int, x array<double>, y array<double>")
    got = {r.k: r for r in S.with_dense_scores(df, F.col("x"), F.col("y"), ["k"]).collect()}
    ranks = [_brute_avg_ranks(v.tolist()) for v in (x, y)]
    assert got[1].pearson == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert got[1].spearman == pytest.approx(np.corrcoef(*ranks)[0, 1])
    signs = [np.sign(v[:, None] - v) for v in (x, y)]
    assert got[1].kendall == pytest.approx((signs[0] * signs[1]).sum() / np.sqrt(np.prod([np.abs(s).sum() for s in signs])))
    assert (got[2].pearson, got[2].spearman, got[2].kendall) == (None, None, None)
