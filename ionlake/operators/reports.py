"""Jobs over search reports and site-localisation evidence.

A search report has one row per precursor and run. Consensus values are per-precursor medians
computed by aggregation (partial aggregation keeps a frequency map per group, so a precursor
seen in many runs is reduced before the shuffle) and joined back where every row needs them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("r_file_name", "eg_precursor_id", "pg_protein_groups", "pg_cscore", "pg_qvalue", "eg_total_quantity")


def filter_report(report: DataFrame, min_cscore: float = 0.9, score_col: str = "pg_cscore",
                  columns: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
    """The quantification columns of rows whose protein-group score is strictly above the
    cut-off (NULL scores fail)."""
    return report.where(F.col(score_col) > min_cscore).select(*columns)


def replicate_consensus(report: DataFrame, key: str = "eg_precursor_id", col: str = "eg_total_quantity",
                        aggregate: Callable[[Column], Column] = F.median,
                        keep: Sequence[str] | None = ("eg_precursor_id", "r_file_name", "eg_total_quantity")) -> DataFrame:
    """Append ``<col>_norm``: the group's aggregate of ``col`` (NULL-skipping median by
    default, any aggregate builder works). Rows are returned unchanged otherwise; nothing is
    divided."""
    name = f"{col}_norm"
    per_key = report.groupBy(key).agg(aggregate(F.col(col)).alias(name))
    out = report.join(per_key, key, "left")
    cols = list(keep) if keep is not None else report.columns
    return out.select(*cols, name)


def consensus_quantities(report: DataFrame, min_cscore: float = 0.9) -> DataFrame:
    """Per precursor over confidently identified rows: distinct runs and the median quantity."""
    kept = filter_report(report, min_cscore)
    return kept.groupBy("eg_precursor_id").agg(
        F.count_distinct("r_file_name").alias("n_runs"),
        F.median("eg_total_quantity").alias("median_quantity"),
    )


RESIDUE_TOKEN = r"[A-Z](?:\([^)]*\))?"


def residue_tokens(c: Column) -> Column:
    """One token per residue: the letter and the parenthesised annotation that follows it."""
    return F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(RESIDUE_TOKEN), 0)


def token_probability(token: Column) -> Column:
    """The number in parentheses after a residue, NULL when there is none."""
    return F.regexp_extract(token, r"\(([-+0-9.eE]+)\)$", 1).try_cast("double")


def filter_site_localization(evidence: DataFrame, accept: float = 0.75, refute: float = 0.75,
                             seq_col: str = "modified_sequence", prob_col: str = "phospho_probabilities",
                             mark: str = "(ph)") -> DataFrame:
    """Phospho evidence whose assigned sites are confidently localised: every residue marked
    ``(ph)`` has probability above ``accept`` and every other listed residue at most
    ``refute``. A residue without a probability is not judged. Rows without a mark or without
    probabilities pass.

    Sites are residue positions (annotations and terminal marks do not count), compared as
    parsed numbers on both strings.
    """
    seq_tok = residue_tokens(F.col(seq_col))
    prob_tok = residue_tokens(F.col(prob_col))
    assigned = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size(seq_tok), F.lit(1))),
        lambda i: F.coalesce(F.try_element_at(seq_tok, i), F.lit("")).endswith(mark),
    )
    probs = F.transform(prob_tok, token_probability)
    assigned_ok = F.forall(assigned, lambda i: F.coalesce(F.try_element_at(probs, i) > accept, F.lit(True)))
    others_ok = F.forall(
        F.sequence(F.lit(1), F.greatest(F.size(probs), F.lit(1))),
        lambda i: F.array_contains(assigned, i)
        | F.try_element_at(probs, i).isNull()
        | (F.try_element_at(probs, i) <= refute),
    )
    has_mark = F.col(seq_col).contains(mark)
    keep = ~has_mark | F.col(prob_col).isNull() | (assigned_ok & others_ok)
    return evidence.where(keep)
