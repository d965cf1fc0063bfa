"""Readers of spectral-library tables.

A library holds one row per fragment of a precursor; precursor columns repeat. Libraries come as
Parquet tables with a ``row_no`` file position, or as headed tab-separated text. Both readers
check the required columns, cast the known ones by name, turn NaN into NULL and keep a ``row_no``
that gives file order, which "first wins" and "last wins" rules depend on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The 13 main library columns and their types.
MAIN_COLUMNS = (
    ("PrecursorCharge", "int"),
    ("ModifiedPeptide", "string"),
    ("StrippedPeptide", "string"),
    ("iRT", "double"),
    ("LabeledPeptide", "string"),
    ("PrecursorMz", "double"),
    ("FragmentLossType", "string"),
    ("FragmentNumber", "int"),
    ("FragmentType", "string"),
    ("FragmentCharge", "int"),
    ("FragmentMz", "double"),
    ("RelativeIntensity", "double"),
    ("ProteinGroups", "string"),
)
# Optional columns with a known type.
EXTRA_COLUMNS = (("ReferenceRun", "string"), ("ReferenceRunMS1Response", "double"))

MAIN_NAMES = tuple(n for n, _ in MAIN_COLUMNS)
REQUIRED = tuple(n for n in MAIN_NAMES if n != "ProteinGroups")
KNOWN_TYPES = dict(MAIN_COLUMNS + EXTRA_COLUMNS + (("row_no", "bigint"),))
LIBRARY_COLUMNS = ("row_no",) + MAIN_NAMES + tuple(n for n, _ in EXTRA_COLUMNS)

PRECURSOR = ("ModifiedPeptide", "PrecursorCharge")
FRAGMENT = ("FragmentType", "FragmentNumber", "FragmentCharge", "FragmentLossType")


class MissingColumnsError(ValueError):
    """A library lacks required columns."""


def check_columns(df: DataFrame, required: Sequence[str] = REQUIRED) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(
            "library is missing required column(s): " + ", ".join(missing)
            + "; found: " + ", ".join(df.columns)
        )


def normalize_library(df: DataFrame) -> DataFrame:
    """Check required columns, cast known columns by name and turn NaN into NULL.

    Other columns pass through unchanged; the known columns come first in library order.
    """
    check_columns(df)
    out = []
    for name in df.columns:
        t = KNOWN_TYPES.get(name)
        c = F.col(name)
        if t is None:
            out.append(c)
            continue
        c = c.try_cast(t) if dict(df.dtypes)[name] == "string" and t != "string" else c.cast(t)
        if t == "double":
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(name))
    df = df.select(*out)
    known = [c for c in LIBRARY_COLUMNS if c in df.columns]
    rest = [c for c in df.columns if c not in KNOWN_TYPES]
    return df.select(*known, *rest)


def read_library(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet library table (with its ``row_no`` file position)."""
    df = normalize_library(spark.read.parquet(path))
    if "row_no" not in df.columns:
        df = add_file_order(df)
    return df


def read_library_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed tab-separated library text files; ``row_no`` numbers rows in file order
    (files by path, lines by position). Empty fields are NULL."""
    raw = spark.read.csv(path, sep="\t", header=True, inferSchema=False, nullValue="", emptyValue=None)
    return add_file_order(normalize_library(raw.select("*", "_metadata.file_path", "_metadata.file_block_start")),
                          from_metadata=True)


def add_file_order(df: DataFrame, from_metadata: bool = False) -> DataFrame:
    """Number rows 0, 1, ... in file order.

    Each input split keeps its rows contiguous under ``monotonically_increasing_id``; a split's
    rows are shifted by the row count of all earlier splits (a small per-split summary), so no
    task ever sees more than one split.
    """
    if not from_metadata:
        df = df.select("*", "_metadata.file_path", "_metadata.file_block_start")
    df = df.withColumn("_mid", F.monotonically_increasing_id())
    splits = df.groupBy("file_path", "file_block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.orderBy("file_path", "file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file_path", "file_block_start", "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
    )
    numbered = df.join(splits, ["file_path", "file_block_start"]).withColumn(
        "row_no", (F.col("_off") + F.col("_mid") - F.col("_first")).cast("bigint")
    )
    cols = [c for c in df.columns if c not in ("file_path", "file_block_start", "_mid", "row_no")]
    return numbered.select("row_no", *cols)
