"""Readers and writers: text files split across tasks, CRLF input and write/read round trips."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from ionlake.plans import jobs as J, queries as Q
from ionlake.sinks import formats as K
from ionlake.sources import text as T
from ionlake.sources.library import read_library_tsv


def _write(path: str, text: str) -> None:
    with open(path, "w", newline="") as f:
        f.write(text)


def test_fasta_text_with_crlf_and_small_splits(spark, scratch):
    # Made-up protein database; records straddle input splits because the split size is tiny.
    text = ">sp|P1|ONE_X first protein\r\nMAKPEPTIDE\r\nRCK\r\n>P2 second\r\n\r\nAAAK\r\n>sp|P3|EMPTY_X no sequence\r\n" \
           ">sp|P1|ONE_X repeated later\r\nGGGK\r\n"
    _write(os.path.join(scratch, "db.fasta"), text * 1)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16")
    try:
        lines = T.text_lines(spark, scratch, glob="*.fasta")
        prot = {r.accession: r for r in T.read_fasta(lines).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert set(prot) == {"P1", "P2"}
    assert prot["P1"].sequence == "GGGK" and prot["P1"].title == "sp|P1|ONE_X repeated later"
    assert prot["P2"].sequence == "AAAK"


def test_library_tsv_round_trip(spark, sf0001, scratch):
    lib = Q.read_library(spark, sf0001)
    out = os.path.join(scratch, "lib")
    K.write_library(lib, out)
    back = read_library_tsv(spark, out).drop("row_no")
    cols = [c for c in lib.columns if c != "row_no"]
    assert back.select(*cols).exceptAll(lib.select(*cols)).count() == 0
    assert lib.select(*cols).exceptAll(back.select(*cols)).count() == 0
    # rows of a precursor are contiguous inside one file
    for f in glob.glob(os.path.join(out, "part-*")):
        seen, last = set(), None
        for line in open(f).read().splitlines()[1:]:
            key = tuple(line.split("\t")[:2])
            if key != last:
                assert key not in seen
                seen.add(key)
                last = key


def test_predicted_spectra_round_trip(spark, sf0001, scratch):
    pred = Q._predicted(spark, sf0001, include_mz=True)
    blocks = K.export_predicted_spectra(pred)
    out = os.path.join(scratch, "mgf")
    K.write_text_blocks(blocks, out)
    again = T.read_predicted_spectra(T.text_lines(spark, out))
    key = ["ModifiedPeptide", "PrecursorCharge", "FragmentType", "FragmentNumber", "FragmentCharge", "FragmentLossType"]
    orig = pred.where("RelativeIntensity > 1e-8").select(*key, F.round("RelativeIntensity", 8).alias("v"))
    back = again.select(*key, F.round("RelativeIntensity", 8).alias("v"))
    assert orig.exceptAll(back).count() == 0 and back.exceptAll(orig).count() == 0


def test_labeled_spectra_round_trip(spark, sf0001):
    exported = K.export_labeled_spectra(Q._library(spark, sf0001)).withColumn("file_name", F.lit("lib.plabel"))
    unpacked = T.read_labeled_spectra(exported)
    frags = Q._library(spark, sf0001).where("FragmentType in ('b', 'y')")
    n_frag = frags.select("ModifiedPeptide", "PrecursorCharge", "FragmentType", "FragmentNumber", "FragmentCharge",
                          "FragmentLossType").distinct()
    n_frag = n_frag.join(exported.select("ModifiedPeptide", F.col("charge").alias("PrecursorCharge")).distinct(),
                         ["ModifiedPeptide", "PrecursorCharge"])
    assert unpacked.count() == n_frag.count()


def test_requests_resume_without_duplicates(spark, sf0001, scratch):
    proteins = Q._proteins(spark, sf0001)
    J.run_requests_from_fasta(spark, proteins, scratch)
    first = spark.read.csv(os.path.join(scratch, "intensity_requests"), sep="\t", header=True).count()
    # A second run after a stop finds the committed outputs and keeps them.
    J.run_requests_from_fasta(spark, proteins, scratch)
    again = spark.read.csv(os.path.join(scratch, "intensity_requests"), sep="\t", header=True)
    assert again.count() == first == again.distinct().count()
    rt = spark.read.csv(os.path.join(scratch, "rt_requests"), sep="\t", header=True)
    assert rt.where("RT != '0.0000'").count() == 0


def test_filter_library_job_reports_cutoff(spark, sf0001, scratch):
    lib = Q.read_library(spark, sf0001)
    cut = J.run_filter_library(spark, lib, os.path.join(scratch, "filtered"))
    written = spark.read.csv(os.path.join(scratch, "filtered"), sep="\t", header=True)
    assert written.count() == Q.filter_library(spark, sf0001).count()
    assert written.where(F.length("StrippedPeptide") > cut).count() == 0


def test_ms2_and_mgf_peak_files(spark, scratch):
    # Made-up peak lists of one run in both text formats.
    _write(os.path.join(scratch, "runA_HCDFT.ms2"),
           "H\tCreationDate\tnow\nS\t000101\t000101\t500.25\nZ\t2\t999.5\n100.5 20.0\n200.25 30.5\n"
           "S\t000102\t000102\t600.5\nI\tRTime\t1.0\n150.0 1.0\n")
    _write(os.path.join(scratch, "runB.mgf"),
           "BEGIN IONS\nTITLE=runB.7.7.2.0.dta\nCHARGE=2+\n300.1 5.5\nEND IONS\n\n400.2 9.9\n")
    peaks = T.read_peak_lists(T.text_lines(spark, scratch))
    got = sorted((r.raw_name, r.scan, r.mz, r.intensity) for r in peaks.collect())
    assert got == [("runA", 101, 100.5, 20.0), ("runA", 101, 200.25, 30.5), ("runA", 102, 150.0, 1.0),
                   ("runB", 7, 300.1, 5.5)]


def test_plabel_files_round_trip(spark, sf0001, scratch):
    lib = Q._library(spark, sf0001)
    exported = K.export_labeled_spectra(lib)
    out = os.path.join(scratch, "plabel")
    K.write_labeled_spectra(exported, out)
    back = T.read_plabel_files(spark, out, glob="*.csv")
    cols = ["spec", "peptide", "modinfo", "charge", "b", "b_NH3", "b_H2O", "b_ModLoss", "y", "y_NH3", "y_H2O", "y_ModLoss"]
    assert back.select(*cols).exceptAll(exported.select(*cols)).count() == 0
    assert T.read_labeled_spectra(back).count() == T.read_labeled_spectra(exported.withColumn("file_name", F.lit("x"))).count()


def test_precursor_request_file(spark, sf0001, scratch):
    req = K.export_precursor_requests(Q._library(spark, sf0001))
    out = os.path.join(scratch, "req")
    K.write_precursor_requests(req, out)
    back = T.read_precursor_requests(spark, out)
    assert back.exceptAll(req.select("peptide", "modification", "charge")).count() == 0
    assert back.where("modification is null").count() == 0


def test_pf2_peaks_through_the_index(spark, scratch):
    import struct

    from ionlake.sources.binary import read_pf2_peaks

    # Made-up binary peak run: three scans written out of order, indexed by offset.
    spectra = {7: [(100.5, 2.0), (200.25, 4.5)], 3: [(150.0, 1.0)], 11: []}
    data, index = b"", b""
    for scan in (11, 3, 7):
        index += struct.pack("<ii", scan, len(data))
        peaks = spectra[scan]
        data += struct.pack("<ii", scan, len(peaks)) + b"".join(struct.pack("<dd", m, i) for m, i in peaks)
    with open(os.path.join(scratch, "runC_HCDFT.pf2"), "wb") as f:
        f.write(data)
    with open(os.path.join(scratch, "runC_HCDFT.pf2idx"), "wb") as f:
        f.write(index)
    got = sorted(tuple(r) for r in read_pf2_peaks(spark, scratch, partitions=3).collect())
    assert got == [("runC", 3, 150.0, 1.0), ("runC", 7, 100.5, 2.0), ("runC", 7, 200.25, 4.5)]
