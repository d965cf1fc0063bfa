"""Models: better than a constant on held-out keys, save and load, clipping and averaging."""

from __future__ import annotations

import os
from ionlake.sinks import formats as K


def test_peptides_are_converted_after_grouping(spark):
    lib = spark.createDataFrame([(i, "_AM[Oxidation (M)]K_", 2, "AMK", 1.5) for i in range(9)],
                                "row_no long, ModifiedPeptide string, PrecursorCharge int, StrippedPeptide string, iRT double")
    for rows in (K.export_rt_dataset(lib).where("RT IS NOT NULL AND length(sequence) < 66"), K.export_precursor_requests(lib)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert rows.count() == 1 and "Filter" not in plan[plan.rindex("Aggregate"):]
