"""Models that are judged on proteins they have not seen, and retention times that follow residue order."""

from __future__ import annotations

import os
import random

import pytest
from ionlake.plans import jobs as J, queries as Q
from ionlake.sinks import formats as K


@pytest.fixture(scope="module")
def peptides():
    """Made-up peptides whose retention time depends on which residues are neighbours."""
    rng = random.Random(3)
    rows = []
    for _ in range(3000):
        seq = "".join(rng.choices("ADEGKLSV", k=rng.randint(7, 14)))
        rows.append((seq, (len(seq) + 6.0 * seq.count("KL") - 4.0 * seq.count("DV")) / 50))
    return rows


def test_no_targets_give_counts_of_zero(spark, sf0001, scratch):
    lib = Q._library(spark, sf0001)
    nobody = spark.createDataFrame([("nobody",)], "accession string")
    r = J.validate_models_on_targets(lib, nobody, Q._catalog(spark, sf0001), scratch).first()
    assert (r["test_precursors"], r["test_peptides"]) == (0, 0)
    assert [r[c] for c in ("median_pcc", "median_sa", "rt_pearson", "rt_window_95")] == [None] * 4
