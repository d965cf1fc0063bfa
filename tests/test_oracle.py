"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import close_multiset, diff, rows_of_duckdb, rows_of_spark
from ionlake.plans import queries as Q
from ionlake.plans.oracle import oracle_queries

TABLES = ("spectral_library", "fasta_lines", "target_lines", "labeled_spectra", "peak_lines", "prediction_lines",
          "rt_predictions", "search_report", "phospho_sites", "acquisitions", "mod_catalog_lines")

SQL = oracle_queries()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    root = os.path.join(data_root, scale)
    df = getattr(Q, name)(spark, root)
    con = duck(root)
    cur = con.execute(SQL[name])
    names = [d[0] for d in cur.description]
    expected = rows_of_duckdb(cur.fetchall(), names, df.columns)
    got = rows_of_spark(df, df.columns)
    if not close_multiset(got, expected):
        only_got, only_expected = diff(got, expected)
        pytest.fail(f"{name}: {len(got)} rows vs {len(expected)} expected\nonly in result: {only_got}\n"
                    f"only in reference: {only_expected}")
