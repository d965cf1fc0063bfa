"""Protein-level views of peptide evidence: phosphosites, sequence coverage, protein groups and
protein quantities."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ionlake.operators.reports import residue_tokens, token_probability


def phosphosites(evidence: DataFrame, digest: DataFrame, mark: str = "(ph)") -> DataFrame:
    """One row per phosphorylated residue of a protein: ``accession, position`` (from 1),
    ``residue, evidence_rows, best_probability``.

    ``evidence`` has ``evidence_id, modified_sequence, phospho_probabilities``; ``digest`` has
    ``accession, start`` (from 0) and ``peptide``. A peptide counts at every place that yields it.
    """
    tokens = evidence.select(
        "evidence_id", residue_tokens(F.col("modified_sequence")).alias("tokens"),
        F.transform(residue_tokens(F.col("phospho_probabilities")), token_probability).alias("listed"),
    )
    peptide = F.array_join(F.transform("tokens", lambda t: F.substring(t, 1, 1)), "")
    sites = tokens.select("evidence_id", peptide.alias("peptide"), "listed", F.posexplode("tokens").alias("index", "token")).where(
        F.col("token").endswith(mark)
    )
    sites = sites.select(
        "evidence_id", "peptide", "index", F.substring("token", 1, 1).alias("residue"),
        F.try_element_at("listed", F.col("index") + 1).alias("probability"),
    )
    placed = sites.join(digest.select("accession", "start", "peptide").distinct(), "peptide")
    return placed.groupBy("accession", (F.col("start") + F.col("index") + 1).cast("int").alias("position")).agg(
        F.min("residue").alias("residue"), F.count_distinct("evidence_id").alias("evidence_rows"),
        F.max("probability").alias("best_probability"),
    )


def sequence_coverage(proteins: DataFrame, digest: DataFrame, lib: DataFrame) -> DataFrame:
    """For every protein: ``length, peptides`` (distinct library peptides it yields), ``covered``
    residues and their share, ``coverage``. A protein without residues has no coverage (NULL)."""
    seen = lib.select(F.col("StrippedPeptide").alias("peptide")).distinct()
    spans = digest.select("accession", "start", "peptide").distinct().join(seen, "peptide", "left_semi")
    end = F.col("start") + F.length("peptide")
    before = Window.partitionBy("accession").orderBy("start", end).rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    covered = spans.withColumn("fresh", fresh).groupBy("accession").agg(
        F.count_distinct("peptide").alias("peptides"), F.sum("fresh").cast("int").alias("covered")
    )
    length = F.length("sequence").cast("int")
    return proteins.select("accession", length.alias("length")).join(covered, "accession", "left").select(
        "accession", "length", F.coalesce("peptides", F.lit(0)).alias("peptides"),
        F.coalesce("covered", F.lit(0)).alias("covered"),
        F.try_divide(F.coalesce("covered", F.lit(0)), F.col("length")).alias("coverage"),
    )


def infer_protein_groups(lib: DataFrame, protein_map: DataFrame) -> DataFrame:
    """Proteins grouped by the library peptides they yield: ``protein_group`` (accessions in order, joined
    by ';'), ``proteins, peptides, unique_peptides`` (those that no other row's group has).

    ``protein_map`` has ``peptide`` and its ``proteins``. Proteins with equal peptides form one group; a
    group whose peptides all belong to one larger group is left out. Only groups that share the rarest
    peptide of a group can hold all of them, so each group is compared with those alone.
    """
    seen = lib.select(F.col("StrippedPeptide").alias("peptide")).distinct()
    pairs = protein_map.join(seen, "peptide", "left_semi").select("peptide", F.explode("proteins").alias("accession"))
    proteins = pairs.groupBy("accession").agg(F.array_sort(F.collect_set("peptide")).alias("held"))
    groups = proteins.groupBy("held").agg(F.array_sort(F.collect_list("accession")).alias("members")).select(
        F.array_join("members", ";").alias("protein_group"), F.size("members").alias("proteins"), "held"
    )
    spread = groups.select("protein_group", "held", F.explode("held").alias("peptide"))
    counts = spread.groupBy("peptide").agg(F.count("*").alias("holders"))
    rarest = spread.select("protein_group", "peptide").join(counts, "peptide").groupBy("protein_group").agg(
        F.min(F.struct("holders", "peptide")).alias("rare")
    )
    small = groups.join(rarest.where("rare.holders > 1"), "protein_group").select("protein_group", "held", F.col("rare.peptide").alias("peptide"))
    large = spread.select("peptide", F.col("held").alias("others"))
    within = (F.size("others") > F.size("held")) & (F.size(F.array_except("held", "others")) == 0)
    explained = small.join(large, (small["peptide"] == large["peptide"]) & within, "left_semi").select("protein_group")
    kept = groups.join(explained, "protein_group", "left_anti")
    rows = kept.select("protein_group", "proteins", F.explode("held").alias("peptide"))
    single = rows.groupBy("peptide").agg(F.count("*").alias("holders"))
    return rows.join(single, "peptide").groupBy("protein_group", "proteins").agg(
        F.count("*").alias("peptides"), F.count_if(F.col("holders") == 1).alias("unique_peptides")
    )


def _run_shares(ratios: pd.DataFrame) -> pd.DataFrame:
    """For one protein group, from log ratios of pairs of runs to each run's share of the quantity of all runs
    linked with it (``part`` is the first of these)."""
    group = ratios["pg_protein_groups"].iloc[0]
    runs, ends = np.unique(np.concatenate([ratios["a"], ratios["b"]]).astype(str), return_inverse=True)
    a, b = ends[: len(ratios)], ends[len(ratios):]
    part = np.arange(len(runs))
    while True:
        low = np.minimum(part[a], part[b])
        merged = part.copy()
        np.minimum.at(merged, a, low)
        np.minimum.at(merged, b, low)
        if (merged == part).all():
            break
        part = merged
    # Least squares: for each run, the sum over its pairs of (own value - other value - ratio) is 0.
    system, right = np.zeros((len(runs), len(runs))), np.zeros(len(runs))
    ratio = ratios["ratio"].to_numpy()
    np.add.at(system, (a, a), 1.0)
    np.add.at(system, (b, b), 1.0)
    np.add.at(system, (a, b), -1.0)
    np.add.at(system, (b, a), -1.0)
    np.add.at(right, a, ratio)
    np.add.at(right, b, -ratio)
    shares = np.empty(len(runs))
    for first in np.unique(part):
        rows = np.flatnonzero(part == first)
        x = np.zeros(len(rows))
        x[1:] = np.linalg.solve(system[np.ix_(rows[1:], rows[1:])], right[rows[1:]])
        x = np.exp(x - x.max())
        shares[rows] = x / x.sum()
    return pd.DataFrame({"pg_protein_groups": group, "r_file_name": runs, "part": runs[part], "share": shares})


def quantify_proteins(report: DataFrame) -> DataFrame:
    """Quantities per protein group and run that can be compared between runs: ``pg_protein_groups,
    r_file_name, precursors, quantity``.

    For two runs that share precursors of a group, the ratio is the median of these precursors' ratios; the
    quantities fit all such ratios by least squares on a log scale. Over runs linked by shared precursors they
    add up to the summed quantities of the precursors. Rows without a group or without a finite quantity
    above 0 do not count; of a precursor's rows in a run the highest does. The medians are shuffled Spark
    aggregates; one task then solves a group from one row for each pair of runs.
    """
    key = ["pg_protein_groups", "r_file_name"]
    value = F.col("eg_total_quantity")
    usable = (F.length("pg_protein_groups") > 0) & (value > 0) & ~F.isnan(value) & (value < float("inf"))
    best = report.where(usable & F.col("r_file_name").isNotNull() & F.col("eg_precursor_id").isNotNull()).groupBy(
        *key, "eg_precursor_id"
    ).agg(F.max(value).alias("q"))
    one = best.select("pg_protein_groups", "eg_precursor_id", F.col("r_file_name").alias("a"), F.log("q").alias("qa"))
    two = best.select("pg_protein_groups", "eg_precursor_id", F.col("r_file_name").alias("b"), F.log("q").alias("qb"))
    ratios = one.join(two, ["pg_protein_groups", "eg_precursor_id"]).where("a < b").groupBy("pg_protein_groups", "a", "b").agg(
        F.median(F.col("qa") - F.col("qb")).alias("ratio")
    )
    shares = ratios.groupBy("pg_protein_groups").applyInPandas(
        _run_shares, "pg_protein_groups string, r_file_name string, part string, share double"
    )
    totals = best.groupBy(*key).agg(F.count("*").alias("precursors"), F.sum("q").alias("total"))
    linked = totals.join(shares, key, "left").withColumn("part", F.coalesce("part", "r_file_name"))
    together = F.sum("total").over(Window.partitionBy("pg_protein_groups", "part"))
    return linked.select(*key, "precursors", (F.coalesce("share", F.lit(1.0)) * together).alias("quantity"))
