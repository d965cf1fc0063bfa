"""Measured scans against the library, libraries of identified runs and measuring schedules."""

from __future__ import annotations

import os
import re
from math import sqrt
from statistics import median

import numpy as np
import pyarrow as pa
import pytest
from ionlake.operators.peptides import apply_mod_sites
from ionlake.sources import text as T


def test_last_block_of_a_scan_counts(spark):
    # Two small peak files, made up for this test.
    mgf = ["BEGIN IONS", "TITLE=r.7.7.2.0.dta", "PEPMASS=400.5 9", "CHARGE=2+", "RTINSECONDS=60", "100 1", "END IONS", "",
           "BEGIN IONS", "TITLE=r.7.7.2.0.dta", "PEPMASS=401.5", "CHARGE=3+", "200 2", "201 x", "END IONS",
           "BEGIN IONS", "TITLE=r.8.8.2.0.dta", "END IONS", "BEGIN IONS", "100 1", "END IONS"]
    ms2 = ["H\tx", "S\t000009\t000009\t500.25", "I\tRTime\t2.5", "Z\t2\t999.5", "150.5 3", "S\t8\t8\t600.5", "Z\t1\t1"]
    schema = "line_no bigint, file_name string, line string"
    a = spark.createDataFrame([(i, "r_HCDFT.mgf", x) for i, x in enumerate(mgf)], schema)
    b = spark.createDataFrame([(i, "r_HCDFT.ms2", x) for i, x in enumerate(ms2)], schema)
    got = {r.scan: (r.raw_name, r.precursor_mz, r.charge, r.rt, [tuple(p) for p in r.peaks]) for r in T.read_spectra(a, b).collect()}
    assert got == {7: ("r", 401.5, 3, None, [(200.0, 2.0)]), 8: ("r", 600.5, 1, None, []), 9: ("r", 500.25, 2, 150.0, [(150.5, 3.0)])}
