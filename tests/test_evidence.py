"""PSM identity, protein reports, heavy labels, binary peaks and medians on small rows."""

import struct
from statistics import median

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from ionlake.functions.order import grouped_medians
from ionlake.operators import ions
from ionlake.operators import peptides as P
from ionlake.operators import proteins as PR
from ionlake.operators import similarity as S
from ionlake.sinks import formats as K
from ionlake.sources import text as T
from ionlake.sources.binary import read_pf2_table

CELLS = ["b", "b_NH3", "b_H2O", "b_ModLoss", "y", "y_NH3", "y_H2O", "y_ModLoss"]


@pytest.fixture(scope="module")
def psms(spark):
    """Two peptides found in one scan, the first listed twice, once without its charge."""
    def row(peptide, charge, b, y):
        return ("R.7.7.2.0.dta", peptide, "", charge, b, "", "", "", y, "", "", "")

    rows = [row("AKC", 2, "b1+1,10;b2+1,5;", "y1+1,20;"), row("AKC", None, "b1+1,10;b2+1,5;", "y1+1,20;"),
            row("GGR", 2, "b1+1,1;b2+1,2;", "y1+1,4;y2+1,3;")]
    cells = ", ".join(f"{c} string" for c in CELLS)
    return spark.createDataFrame(rows, f"spec string, peptide string, modinfo string, charge int, {cells}")


def test_nearest_peak_within_tolerance_and_ties(spark):
    ion = [(1, "R.7.7.2.0.dta", "b", k, 1, mz) for k, mz in enumerate([500.0, 600.0, 700.0, 100.0])]
    theo = spark.createDataFrame(ion, "psm long, spec string, ion_type string, number int, charge int, theoretical_mz double")
    peaks = [("R", 7, 499.995, 0.1), ("R", 7, 500.005, 0.9), ("R", 7, 600.0125, 0.5), ("R", 7, 699.99, 0.3), ("R", 7, 699.999, 0.2),
             ("R", 8, 100.0, 1.0)]
    peaks = spark.createDataFrame(peaks, "raw_name string, scan int, mz double, intensity double")
    found = ions.match_peaks(theo, peaks).collect()
    assert {r["number"]: (r["matched_mz"], r["intensity"]) for r in found} == {
        0: (499.995, 0.1), 1: (None, 0.0), 2: (699.999, 0.2), 3: (None, 0.0)
    }
    wide = {r["number"]: r["matched_mz"] for r in ions.match_peaks(theo, peaks, dalton=0.02).collect()}
    assert wide == {0: 499.995, 1: 600.0125, 2: 699.999, 3: None}


def test_phosphosites(spark):
    digest = spark.createDataFrame([("P1", 3, "PEPSIDER"), ("P2", 0, "PEPSIDER"), ("P2", 20, "PEPSIDER")], "accession string, start int, peptide string")
    rows = [(1, "_PEPS(ph)IDER_", "PEPS(0.9)IDER"), (2, "_(ac)PEPS(ph)IDER_", None), (3, "_OTHERS(ph)_", "OTHERS(1)")]
    evidence = spark.createDataFrame(rows, "evidence_id long, modified_sequence string, phospho_probabilities string")
    assert sorted(map(tuple, PR.phosphosites(evidence, digest).collect())) == [
        ("P1", 7, "S", 2, 0.9), ("P2", 4, "S", 2, 0.9), ("P2", 24, "S", 2, 0.9)
    ]


def test_sequence_coverage(spark):
    proteins = spark.createDataFrame([("P", "MAKPEPTIDERCK"), ("Q", "AAAA")], "accession string, sequence string")
    lib = spark.createDataFrame([("PEPTIDER",), ("PEPTIDER",), ("PEPTIDERCK",), ("ELSEWHERE",)], "StrippedPeptide string")
    rows = PR.sequence_coverage(proteins, P.digest_proteins(proteins, (0, 1, 2), 7, 33), lib).collect()
    assert sorted(map(tuple, rows)) == [("P", 13, 2, 10, 10 / 13), ("Q", 4, 0, 0, 0.0)]


def test_heavy_labels(spark):
    row = Row(ModifiedPeptide="_PEKTIDER_", StrippedPeptide="PEKTIDER", PrecursorCharge=2, FragmentLossType="noloss",
              FragmentType="b", FragmentNumber=2, FragmentCharge=1, ProteinGroups="P")
    y = Row(**(row.asDict() | {"FragmentType": "y", "FragmentNumber": 6, "FragmentCharge": 2}))
    schema = "ModifiedPeptide string, StrippedPeptide string, PrecursorCharge int, FragmentLossType string, " \
             "FragmentType string, FragmentNumber int, FragmentCharge int, ProteinGroups string"
    rows = spark.createDataFrame([row, y], schema)
    got = {(r["FragmentType"], r["channel"]): r for r in ions.heavy_light(rows).collect()}
    both = 8.014199 + 10.008269
    assert got["b", "heavy"]["FragmentMz"] == got["b", "light"]["FragmentMz"]
    assert got["y", "heavy"]["FragmentMz"] - got["y", "light"]["FragmentMz"] == pytest.approx(both / 2)
    assert got["b", "heavy"]["PrecursorMz"] - got["b", "light"]["PrecursorMz"] == pytest.approx(both / 2)


def test_binary_peaks(spark):
    def record(scan, *peaks):
        return struct.pack("<ii", scan, len(peaks)) + b"".join(struct.pack("<dd", *p) for p in peaks)

    first, second, empty = record(5, (100.5, 2.0), (200.5, 3.0)), record(5, (300.5, 4.0)), record(6)
    data = first + second + empty
    index = struct.pack("<8i", 5, 0, 5, len(first), 6, len(first + second), 9, 10**6)
    files = [("R_HCDFT.pf2", data), ("R_HCDFT.pf2idx", index), ("ALONE_HCDFT.pf2", data)]
    table = spark.createDataFrame([(n, bytearray(c)) for n, c in files], "file_name string, content binary")
    assert [tuple(r) for r in read_pf2_table(table).collect()] == [("R", 5, 300.5, 4.0)]


def test_repeated_ms2_scan_counts_once(spark):
    text = ["H\tx", "S\t000005\t000005\t400.1", "Z\t2\t799", "100.5 1", "", "S\t000005\t000005\t400.1", "I\tRTime\t1", "200.5 2", "200.5 2"]
    lines = spark.createDataFrame([(i, "R_HCDFT.ms2", x) for i, x in enumerate(text)], "line_no long, file_name string, line string")
    assert [tuple(r) for r in T.read_ms2_peaks(lines).collect()] == [("R", 5, 200.5, 2.0)] * 2


def test_medians_of_groups(spark):
    rows = [("a", float(v)) for v in (3, 1, 2, 2, -5, 0)] + [(None, 7.5), (None, 1.5), ("b", float("nan")), ("b", None), ("c", 4.0)]
    found = grouped_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", "m").collect()
    assert {r["k"]: r["m"] for r in found} == {"a": median([3, 1, 2, 2, -5, 0]), None: 4.5, "b": None, "c": 4.0}


def test_a_constant_grid_has_no_pearson(spark):
    df = spark.createDataFrame([(1, [0.1] * 7, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7])], "id int, x array<double>, y array<double>")
    row = S.with_dense_scores(df, F.col("x"), F.col("y"), ["id"]).first()
    assert row["pearson"] is None and row["cosine"] is not None


def test_unknown_and_ambiguous_substitutions(spark):
    rows = [("s", "AAC", "1,Ala->Xle[A];"), ("s", "AAC", "2,Ala->Foo[A];")]
    out = P.apply_substitutions(spark.createDataFrame(rows, "spec string, peptide string, modinfo string")).collect()
    assert [(r["peptide"], r["modinfo"]) for r in out] == [("LAC", ""), ("AAC", "")]


def test_labeled_spectra_keep_precursors_without_entries(spark):
    rows = [(1, "_PEPTIDEK_", 2, "PEPTIDEK", "noloss", "b", 2, 1, None), (2, "_PEPTIDER_", 2, "PEPTIDER", "NH3", "y", 3, 1, 5.0)]
    lib = spark.createDataFrame(rows, "row_no long, ModifiedPeptide string, PrecursorCharge int, StrippedPeptide string, "
                                "FragmentLossType string, FragmentType string, FragmentNumber int, FragmentCharge int, RelativeIntensity double")
    out = {r["peptide"]: r for r in K.export_labeled_spectra(lib).collect()}
    assert [out["PEPTIDEK"][c] for c in CELLS] == [""] * 8
    assert out["PEPTIDER"]["y_NH3"] == "y3-NH3+1,5.0;"
