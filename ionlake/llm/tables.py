"""Small helpers that the corpus jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ionlake.session import read_table

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def group_key(value: Column) -> Column:
    """A never-null text key that keeps NULL apart from every value, the empty text included."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


#: Rows of a looked-up table that are sent to every executor, some tens of megabytes.
SENT_ROWS = 1_000_000


def looked_up(rows: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
    """``rows`` joined with a saved table that may be small.

    A table of up to SENT_ROWS rows goes to every executor and ``rows`` stay where they are. A larger
    one is joined by a shuffle, in which adaptive execution can split a frequent key.
    """
    small = table.limit(SENT_ROWS + 1).count() <= SENT_ROWS
    return rows.join(F.broadcast(table) if small else table, key, how)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return read_table(spark, root, "documents")
