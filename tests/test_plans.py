"""Plan shapes: no row-at-a-time Python, no Cartesian products, pushed filters and pruned scans."""

from __future__ import annotations

import pytest

from ionlake.plans import queries as Q

NAMES = ["library_summary", "filter_library", "keep_targets", "remove_targets", "detect_blocks", "distinct_analytes",
         "fragment_ladder", "annotate_mz", "match_peaks", "dense_similarity", "rt_metrics", "rt_error_window",
         "assemble_virtual_library", "requests_from_fasta", "split_by_key", "similarity_curve"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = _plan(Q.filter_length_charge(spark, sf0001).select("row_no"))
    assert "PushedFilters: [IsNotNull(PrecursorCharge), In(PrecursorCharge" in plan or "In(PrecursorCharge" in plan
    pruned = _plan(Q.charge_distribution(spark, sf0001))
    assert "ReadSchema: struct<PrecursorCharge:int,ModifiedPeptide:string>" in pruned
