"""Files that jobs write: a new folder for each run, and no result of other parameters."""

import os

import pytest
from pyspark.errors import AnalysisException

from ionlake.plans import jobs as J
from ionlake.plans import queries as Q


def read(spark, path):
    return spark.read.csv(path, sep="\t", header=True)


def test_other_parameters_never_reuse_a_file(spark, sf0001, scratch):
    lib = Q._library(spark, sf0001)
    J.run_filter_library(spark, lib, f"{scratch}/a", coverage=0.95)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        J.run_filter_library(spark, lib, f"{scratch}/a", coverage=0.3)
    J.run_filter_library(spark, lib, f"{scratch}/b", coverage=0.3)
    kept = J.filter_library(lib, coverage=0.3).count()
    assert read(spark, f"{scratch}/b").count() == kept < read(spark, f"{scratch}/a").count()


def test_requests_go_on_only_with_the_same_parameters(spark, sf0001, scratch):
    proteins = Q._proteins(spark, sf0001).limit(5)
    J.run_requests_from_fasta(spark, proteins, scratch, charges=[2])
    n = read(spark, f"{scratch}/intensity_requests").count()
    J.run_requests_from_fasta(spark, proteins, scratch, charges=[2])
    assert read(spark, f"{scratch}/intensity_requests").count() == n
    with pytest.raises(ValueError, match="was written with"):
        J.run_requests_from_fasta(spark, proteins, scratch, charges=[2, 3])


def test_requests_go_on_after_a_stop(spark, sf0001, scratch, monkeypatch):
    proteins, write, written = Q._proteins(spark, sf0001).limit(20), J.K.write_tsv, []

    def stops(df, path, **options):
        if len(written) == 3:
            raise RuntimeError("stopped")
        write(df, path, **options)
        written.append(path)

    monkeypatch.setattr(J.K, "write_tsv", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        J.run_requests_from_fasta(spark, proteins, scratch)
    before = [*written]
    monkeypatch.setattr(J.K, "write_tsv", lambda df, path, **options: (write(df, path, **options), written.append(path)))
    requests = J.run_requests_from_fasta(spark, proteins, scratch)
    assert len(before) == 3 and len(written) == len(set(written)) == 8
    found = [(r["peptide"], r["modification"] or "", int(r["charge"])) for r in read(spark, f"{scratch}/intensity_requests").collect()]
    expected = [(r["StrippedPeptide"], r["modification"], r["PrecursorCharge"]) for r in J.requests_from_fasta(proteins).collect()]
    assert sorted(found) == sorted(expected) and requests.count() == len(expected)
    rts = [r["sequence"] for r in read(spark, f"{scratch}/rt_requests").collect()]
    assert len(rts) == len(set(rts)) == requests.select("rt_sequence").distinct().count()


def test_target_sets_are_written_apart(spark, sf0001, scratch):
    lib, targets = Q._library(spark, sf0001), Q._targets(spark, sf0001)
    J.run_build_training_sets_by_target(lib, targets, scratch)
    assert sorted(os.listdir(scratch)) == [
        "test_intensity_requests", "test_library", "test_rt_requests", "train_labeled_spectra", "train_library", "train_rt"
    ]
    wanted = {r["accession"] for r in targets.collect()}
    groups = [{*(r["ProteinGroups"] or "").split(";")} for r in read(spark, f"{scratch}/train_library").collect()]
    assert not any(g & wanted for g in groups)
    test = read(spark, f"{scratch}/test_library")
    assert all({*r["ProteinGroups"].split(";")} & wanted for r in test.collect())
    assert test.count() + len(groups) == lib.count()
    assert {r["RT"] for r in read(spark, f"{scratch}/test_rt_requests").collect()} == {"0.0000"}


@pytest.mark.parametrize("name,folder", [
    ("write_library", "library"), ("export_labeled_spectra", "labeled_spectra"), ("export_precursor_requests", "precursor_requests"),
    ("export_rt_dataset", "rt_dataset"), ("build_heavy_light_library", "heavy_light_library"),
])
def test_queries_write_what_they_return(spark, sf0001, monkeypatch, scratch, name, folder):
    monkeypatch.setattr(Q, "_out", lambda _, kind: f"{scratch}/{kind}")
    rows = getattr(Q, name)(spark, sf0001).count()
    assert read(spark, f"{scratch}/{folder}").count() == rows


def test_large_libraries_are_dealt_over_more_tasks(spark, sf001, scratch, monkeypatch):
    lib = Q._library(spark, sf001)
    monkeypatch.setattr("ionlake.session.SORTED_ROWS", lib.count() // 20)
    J.run_filter_library(spark, lib, f"{scratch}/a")
    files = [f for f in os.listdir(f"{scratch}/a") if f.endswith(".csv")]
    assert len(files) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert read(spark, f"{scratch}/a").count() == J.filter_library(lib).count()


def test_large_libraries_are_joined_in_more_tasks(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = J.filter_library(Q._library(spark, sf001), partitions=19)
        assert kept.rdd.getNumPartitions() == 19
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
