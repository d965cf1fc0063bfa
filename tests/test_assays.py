"""Phosphosite isomers, decoys, undisturbed fragments, protein groups and protein quantities."""

from __future__ import annotations

from itertools import combinations
from math import exp, log
from statistics import median

import numpy as np
import pytest

from ionlake.functions import notation
from ionlake.operators import  peptides as P, proteins as PR, reports as R
from ionlake.plans import queries as Q


def test_nested_marks_aliases_and_templates(spark):
    rows = ["_(ac)AS(ph)TM(Oxidation (M))K_", "AS(PHOS)K", "_AS(ph)K(_", "_AA(ph)K_", None, ""]
    df = spark.createDataFrame([(r,) for r in rows], "ModifiedPeptide string")
    got = {}
    for r in P.extract_mod_sites(df, "()").collect():
        got.setdefault(r.ModifiedPeptide, []).append((r.site, r.mod))
    assert got == {rows[0]: [(0, "Acetyl[ProteinN-term]"), (2, "Phospho[S]"), (4, "Oxidation[M]")], rows[1]: [(2, "Phospho[S]")],
                   rows[3]: [(2, "ph")]}
    own = P.extract_mod_sites(spark.createDataFrame([("AS(p*)K",)], "ModifiedPeptide string"), "()", {"p*": "ph", "ph": "phospho"})
    assert own.first().mod == "Phospho[S]"
    with pytest.raises(ValueError):
        notation.resolved_aliases({"a": "b", "b": "a"})
    sites = spark.createDataFrame([("ASMK", "2,Phospho[S];3,Oxidation[M];")], "peptide string, modinfo string")
    assert P.apply_mod_sites(sites, template="({mod})", names={"Phospho": "ph"}).first().ModifiedPeptide == "_AS(ph)M(Oxidation)K_"
    assert P.apply_mod_sites(sites, template="[{mod} ({aa})]").first().ModifiedPeptide == "_AS[Phospho (S)]M[Oxidation (M)]K_"


def test_pooled_modifications_are_all_subsets(spark, monkeypatch):
    monkeypatch.setattr(P, "CHOICES_A_ROW", 7)
    pep = "SATYMSTK"
    pooled = ("Phospho[S]", "Phospho[T]", "Phospho[Y]")
    out = P.expand_modifications(spark.createDataFrame([(pep,), ("GGK",)], "peptide string"), {pooled: 3, "Acetyl[ProteinN-term]": 1}).collect()
    places = [i + 1 for i, c in enumerate(pep) if c in "STY"]
    expected = sorted(sorted(n + c) for k in range(4) for c in map(list, combinations(places, k)) for n in ([], [0]))
    assert sorted([s.site for s in r.sites] for r in out if r.StrippedPeptide == pep) == expected
    assert len({r.ModifiedPeptide for r in out}) == len(out) == len(expected) + 2


def test_phosphosite_isomers(spark):
    rows = ["_AS(ph)TM(ox)K_", "_AS(ph)TM(ox)K_", "_AS(ph)TM(Oxidation (M))K_", "_(ac)CS(ph)T(ph)YK_", "_AS(ph)TK(me)_", "_ASTK_", None, "_S(ph)(ph)TK_"]
    out = P.phosphosite_isomers(spark.createDataFrame([(r,) for r in rows], "modified_sequence string")).collect()
    got = {r.ModifiedPeptide: (r.modification, r.observed) for r in out}
    ph = "[Phospho (STY)]"
    front = "_[Acetyl (Protein N-term)]C[Carbamidomethyl (C)]"
    assert len(out) == 5 and set(got) == {
        f"_AS{ph}TM[Oxidation (M)]K_", f"_AST{ph}M[Oxidation (M)]K_", f"{front}S{ph}T{ph}YK_", f"{front}S{ph}TY{ph}K_", f"{front}ST{ph}Y{ph}K_"}
    assert got[f"_AS{ph}TM[Oxidation (M)]K_"] == ("2,Phospho[S];4,Oxidation[M];", True)
    assert sum(observed for _, observed in got.values()) == 2


def test_protein_groups(spark, sf0001):
    pairs = [("p", ["A", "B"]), ("q", ["A", "B", "C", "D"]), ("r", ["D"]), ("unseen", ["C"])]
    lib = spark.createDataFrame([("p",), ("q",), ("q",), ("r",), ("none",), (None,)], "StrippedPeptide string")
    out = PR.infer_protein_groups(lib, spark.createDataFrame(pairs, "peptide string, proteins array<string>"))
    assert sorted(map(tuple, out.collect())) == [("A;B", 2, 2, 1), ("D", 1, 2, 1)]

    lib, mapped = Q.read_library(spark, sf0001), Q.peptide_protein_map(spark, sf0001)
    seen = {r[0] for r in lib.select("StrippedPeptide").distinct().collect()}
    held, groups = {}, {}
    for r in mapped.collect():
        for a in r.proteins if r.peptide in seen else ():
            held.setdefault(a, set()).add(r.peptide)
    for a, peptides in held.items():
        groups.setdefault(frozenset(peptides), []).append(a)
    kept = [g for g in groups if not any(g < h for h in groups)]
    expected = sorted((";".join(sorted(groups[g])), len(groups[g]), len(g), sum(sum(p in h for h in kept) == 1 for p in g)) for g in kept)
    assert sorted(map(tuple, PR.infer_protein_groups(lib, mapped).collect())) == expected


def test_protein_quantities(spark, sf0001):
    report = R.filter_report(spark.read.parquet(f"{sf0001}/search_report.parquet"), 0.9)
    best = {}
    for r in report.collect():
        q = r.eg_total_quantity
        if r.pg_protein_groups and q is not None and 0 < q < float("inf"):
            runs = best.setdefault(r.pg_protein_groups, {}).setdefault(r.r_file_name, {})
            runs[r.eg_precursor_id] = max(q, runs.get(r.eg_precursor_id, 0))
    got = {(r.pg_protein_groups, r.r_file_name): (r.precursors, r.quantity) for r in PR.quantify_proteins(report.union(report)).collect()}
    assert set(got) == {(g, run) for g, runs in best.items() for run in runs}
    for g, runs in best.items():
        names = sorted(runs)
        linked, rows, ratios = {n: {n} for n in names}, [], []
        for a, b in combinations(names, 2):
            shared = runs[a].keys() & runs[b].keys()
            if shared:
                rows.append([(n == a) - (n == b) for n in names])
                ratios.append(median(log(runs[a][p] / runs[b][p]) for p in shared))
                both = linked[a] | linked[b]
                for n in both:
                    linked[n] = both
        x = np.linalg.lstsq(np.array(rows, float), np.array(ratios), rcond=None)[0] if rows else np.zeros(len(names))
        values = dict(zip(names, x))
        for n in names:
            total = sum(sum(runs[m].values()) for m in linked[n])
            share = exp(values[n]) / sum(exp(values[m]) for m in linked[n])
            assert got[g, n] == (len(runs[n]), pytest.approx(total * share, rel=1e-6))
