"""Formatting and writing of libraries, requests, training files, spectra and results.

Each export is split into a *format* step that returns a DataFrame (so it can be inspected and
tested) and a thin partitioned write. Files are written as partitioned folders; rows that must
stay together (the fragments of a precursor, the lines of a block) are hash-partitioned by their
key and sorted within partitions, so they are contiguous in exactly one file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionlake.functions import masses as M
from ionlake.functions import notation
from ionlake.operators import ions
from ionlake.operators.library import last_fragments
from ionlake.sources.library import PRECURSOR
from ionlake.sources.text import ION_COLUMNS


def write_tsv(df: DataFrame, path: str, header: bool = True, partition_by: Sequence[str] | None = None,
              mode: str = "errorifexists") -> None:
    """Tab-separated text with NULL and empty values written as empty fields, by default to a new
    folder only."""
    w = (
        df.write.mode(mode).option("sep", "\t").option("header", header)
        .option("nullValue", "").option("emptyValue", "").option("quote", "\u0000")
    )
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def write_grouped_tsv(df: DataFrame, path: str, key: Sequence[str], order: Sequence[str] = (),
                      partitions: int | None = None, header: bool = True, drop: Sequence[str] = ()) -> None:
    """Tab-separated text in which the rows of each ``key`` are contiguous in one file."""
    parts = df.repartition(partitions, *key) if partitions else df.repartition(*key)
    out = parts.sortWithinPartitions(*key, *order)
    write_tsv(out.drop(*drop), path, header=header)


# ---------------------------------------------------------------------------------------------
# Libraries


def format_library(lib: DataFrame, helper_columns: Sequence[str] = ("row_no",)) -> DataFrame:
    """The library without helper columns; all other columns unchanged."""
    return lib.drop(*[c for c in helper_columns if c in lib.columns])


def write_library(lib: DataFrame, path: str, partitions: int | None = None) -> None:
    """Headed TSV of a library, fragments of each precursor together (in file order when the
    library carries ``row_no``)."""
    order = ["row_no"] if "row_no" in lib.columns else []
    write_grouped_tsv(lib, path, list(PRECURSOR), order, partitions, drop=order)


# ---------------------------------------------------------------------------------------------
# RT datasets


def export_rt_dataset(lib: DataFrame) -> DataFrame:
    """``sequence, RT`` for RT training: digit notation of each modified peptide (current or
    legacy), the iRT of the first library row among the peptides that map to it. Peptides
    with modifications the digit notation lacks are left out."""
    # Spark moves conditions on a grouping column to the rows before it groups. The peptide is therefore also
    # taken as a maximum, so that it is converted once and not for each of its fragments.
    firsts = lib.groupBy("ModifiedPeptide").agg(F.min(F.struct("row_no", "iRT")).alias("_f"), F.max("ModifiedPeptide").alias("_p"))
    digit = firsts.select(notation.to_digit(F.col("_p")).alias("sequence"), "_f").where(
        F.col("sequence").isNotNull()
    )
    return digit.groupBy("sequence").agg(F.min("_f").alias("_f")).select("sequence", F.col("_f.iRT").alias("RT"))


def rt_request_rows(sequences: DataFrame, col: str = "sequence") -> DataFrame:
    """RT prediction requests: digit sequences with RT ``0.0000``."""
    return sequences.select(F.col(col).alias("sequence"), F.lit("0.0000").alias("RT")).distinct()


def format_rt_values(df: DataFrame) -> DataFrame:
    return df.select("sequence", F.when(F.col("RT").isNotNull(), F.col("RT").cast("string")).alias("RT"))


# ---------------------------------------------------------------------------------------------
# Precursor requests and labeled spectra


def export_precursor_requests(lib: DataFrame) -> DataFrame:
    """One request per distinct precursor: stripped peptide, model-side site list (increasing
    site; empty when unmodified) and charge. Precursors with other marks are left out."""
    # The maximum keeps the condition below behind the grouping, as in export_rt_dataset.
    prec = lib.groupBy(*PRECURSOR).agg(F.min("StrippedPeptide").alias("peptide"), F.max("ModifiedPeptide").alias("_p"))
    marks = notation.marks(F.col("_p"))
    return prec.where(notation.has_only_supported(marks)).select(
        "ModifiedPeptide", "peptide",
        notation.site_list_text(marks).alias("modification"),
        F.col("PrecursorCharge").alias("charge"),
    )


def write_precursor_requests(requests: DataFrame, path: str) -> None:
    """Headed TSV ``peptide, modification, charge``; an empty modification list is an empty
    field."""
    write_tsv(requests.select("peptide", "modification", "charge"), path)


def _cell_column(t: Column, loss: Column) -> Column:
    suffix = F.when(loss == "noloss", F.lit("")).when(loss == "NH3", F.lit("_NH3")).when(loss == "H2O", F.lit("_H2O")) \
        .otherwise(F.lit("_ModLoss"))
    return F.concat(t, suffix)


def export_labeled_spectra(lib: DataFrame) -> DataFrame:
    """One labeled-spectrum row per precursor with eight packed ion columns.

    The last row of each fragment wins. An entry is ``b5+1,12.5;`` or ``b5-NH3+1,12.5;``
    (losses other than NH3 and H2O are ModLoss), ordered by number then charge; intensities are
    printed in Java's shortest round-trip form. A fragment whose last intensity is NULL has no
    entry; a precursor without entries keeps its row.
    """
    frags = last_fragments(lib)
    marks = notation.marks(F.col("ModifiedPeptide"))
    col = _cell_column(F.col("FragmentType"), F.col("FragmentLossType"))
    loss_tag = F.when(F.col("FragmentLossType") == "noloss", F.lit("")).when(
        F.col("FragmentLossType").isin("NH3", "H2O"), F.concat(F.lit("-"), F.col("FragmentLossType"))
    ).otherwise(F.lit("-ModLoss"))
    entry = F.concat(
        F.col("FragmentType"), F.col("FragmentNumber").cast("string"), loss_tag, F.lit("+"),
        F.col("FragmentCharge").cast("string"), F.lit(","), F.col("RelativeIntensity").cast("string"), F.lit(";"),
    )
    column = F.when(entry.isNotNull(), col)
    staged = frags.select(*PRECURSOR, column.alias("_col"), F.struct("FragmentNumber", "FragmentCharge", entry.alias("e")).alias("_s"))
    names = [c for c, _, _ in ION_COLUMNS]
    grouped = staged.groupBy(*PRECURSOR).agg(
        *[
            F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("_col") == c, F.col("_s")))), lambda s: s["e"]), "").alias(c)
            for c in names
        ]
    )
    prec = lib.groupBy(*PRECURSOR).agg(F.min("StrippedPeptide").alias("peptide"))
    joined = grouped.join(prec, list(PRECURSOR)).where(notation.has_only_supported(marks))
    return joined.select(
        "ModifiedPeptide",
        F.concat(F.col("PrecursorCharge").cast("string"), F.lit(".0.0")).alias("spec"),
        "peptide",
        notation.site_list_text(marks).alias("modinfo"),
        F.col("PrecursorCharge").alias("charge"),
        *names,
    )


def write_labeled_spectra(spectra: DataFrame, path: str) -> None:
    """Headed TSV with the hyphenated ion column names of labeled-spectrum files."""
    out = spectra.select(
        "spec", "peptide", "modinfo", "charge",
        *[F.col(c).alias(c.replace("_", "-")) for c, _, _ in ION_COLUMNS],
    )
    write_tsv(out, path)


# ---------------------------------------------------------------------------------------------
# Predicted spectra as MGF


def _fmt(x: Column, decimals: int) -> Column:
    return F.format_string(f"%.{decimals}f", x)


def export_predicted_spectra(predicted: DataFrame, min_intensity: float = 1e-8) -> DataFrame:
    """One annotated MGF block per precursor from predicted fragments (with ``FragmentMz``):
    title, precursor mass, count of peaks above ``min_intensity`` and the block text with one
    vector line per ion series (a value per cleavage site, 0 where absent) and the peaks
    sorted by m/z. An ion listed more than once counts with its highest intensity."""
    title = F.concat_ws("|", "StrippedPeptide", "modinfo", F.col("PrecursorCharge").cast("string"))
    series = F.concat(
        F.col("FragmentType"),
        F.when(F.col("FragmentLossType") == "noloss", F.lit("")).otherwise(F.concat(F.lit("-"), F.col("FragmentLossType"))),
        F.lit("+"), F.col("FragmentCharge").cast("string"),
    )
    name = F.concat(
        F.col("FragmentType"), F.col("FragmentNumber").cast("string"),
        F.when(F.col("FragmentLossType") == "noloss", F.lit("")).otherwise(F.concat(F.lit("-"), F.col("FragmentLossType"))),
        F.lit("+"), F.col("FragmentCharge").cast("string"),
    )
    L = F.length("StrippedPeptide")
    site = F.when(F.col("FragmentType").isin("b", "c"), F.col("FragmentNumber")).otherwise(L - F.col("FragmentNumber"))
    ion = ["StrippedPeptide", "modinfo", "PrecursorCharge", "FragmentType", "FragmentNumber", "FragmentCharge", "FragmentLossType"]
    once = predicted.groupBy(*ion).agg(F.max(F.struct("RelativeIntensity", "FragmentMz")).alias("_top")).select(*ion, "_top.*")
    staged = once.select(
        title.alias("title"), "StrippedPeptide", "modinfo", "PrecursorCharge",
        series.alias("_series"), site.alias("_site"), "RelativeIntensity", "FragmentMz", name.alias("_name"),
    )
    per_series = staged.groupBy("title", "_series").agg(
        F.min("StrippedPeptide").alias("_pep"),
        F.map_from_entries(F.collect_list(F.struct("_site", "RelativeIntensity"))).alias("_v"),
    )
    vec_line = F.concat(
        F.col("_series"), F.lit("="),
        F.array_join(
            F.transform(F.sequence(F.lit(1), F.length("_pep") - 1),
                        lambda i: _fmt(F.coalesce(F.try_element_at(F.col("_v"), i), F.lit(0.0)), 5)),
            ",",
        ),
    )
    vectors = per_series.groupBy("title").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_series", vec_line.alias("l")))), lambda s: s["l"]), "\n").alias("_vec")
    )
    peak = F.struct("FragmentMz", F.concat_ws(" ", _fmt(F.col("FragmentMz"), 6), _fmt(F.col("RelativeIntensity"), 8), "_name").alias("l"))
    peaks = staged.groupBy("title", "StrippedPeptide", "modinfo", "PrecursorCharge").agg(
        F.count_if(F.col("RelativeIntensity") > min_intensity).cast("int").alias("peak_count"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("RelativeIntensity") > min_intensity, peak))), lambda p: p["l"]), "\n").alias("_peaks"),
    )
    sites = notation.parse_site_list(F.col("modinfo"))
    shifts = ions.library_shifts(sites)
    with_mass = ions.with_masses(peaks, F.col("StrippedPeptide"), shifts)
    z = F.col("PrecursorCharge")
    pepmass = (F.col("_M") + z * F.lit(M.PROTON)) / z
    blocks = with_mass.join(vectors, "title", "left").select(
        "title", pepmass.alias("pepmass"), "peak_count", "_peaks", "_vec", "PrecursorCharge",
    )
    text = F.concat_ws(
        "\n",
        F.lit("BEGIN IONS"),
        F.concat(F.lit("TITLE="), F.col("title")),
        F.concat(F.lit("CHARGE="), F.col("PrecursorCharge").cast("string"), F.lit("+")),
        F.concat(F.lit("pepinfo="), F.col("title")),
        F.col("_vec"),
        F.concat(F.lit("PEPMASS="), _fmt(F.col("pepmass"), 5)),
        F.when(F.col("peak_count") > 0, F.col("_peaks")),
        F.lit("END IONS"),
    )
    return blocks.select("title", "pepmass", "peak_count", text.alias("block"))


def write_text_blocks(blocks: DataFrame, path: str, col: str = "block") -> None:
    """Write one text block per row (blocks separated by a newline)."""
    blocks.select(col).write.text(path)


# ---------------------------------------------------------------------------------------------
# RT interchange and results


def spelled_mass_shifts(seq: Column) -> Column:
    """Digit notation with modified residues spelled as bracketed mass shifts."""
    s = F.replace(seq, F.lit("1"), F.lit("M[16]"))
    s = F.replace(s, F.lit("2"), F.lit("S[80]"))
    s = F.replace(s, F.lit("3"), F.lit("T[80]"))
    return F.replace(s, F.lit("4"), F.lit("Y[80]"))


def export_rt_interchange(rt: DataFrame) -> DataFrame:
    """Rows for two other RT predictors: ``gptime`` (``K.seq.K`` with observed RT),
    ``elude_train`` (with observed RT) and ``elude_test`` (no RT)."""
    sp = spelled_mass_shifts(F.col("seq"))
    return rt.select(
        "seq",
        F.inline(F.array(
            F.struct(F.lit("gptime").alias("target"), F.concat(F.lit("K."), sp, F.lit(".K")).alias("text"), F.col("observed").alias("rt")),
            F.struct(F.lit("elude_train").alias("target"), sp.alias("text"), F.col("observed").alias("rt")),
            F.struct(F.lit("elude_test").alias("target"), sp.alias("text"), F.lit(None).cast("double").alias("rt")),
        )),
    ).select("target", "seq", "text", "rt")


def write_rt_interchange(rows: DataFrame, path: str) -> None:
    """One headerless file set per target (``target=<name>`` folders)."""
    timed = F.concat_ws("\t", "text", F.col("rt").cast("string"))  # only the text where there is no RT
    rows.select("target", timed.alias("line")).write.partitionBy("target").text(path)


def export_results(pcc: DataFrame, sa: DataFrame, rt: DataFrame) -> DataFrame:
    """Scores as ``kind, name, score, observed, predicted``: ``pcc`` and ``sa`` per precursor
    (``_PEP_.2``), ``rt`` per sequence."""
    name = notation.precursor_id(F.col("ModifiedPeptide"), F.col("PrecursorCharge"))
    none = F.lit(None).cast("double")
    return (
        pcc.select(F.lit("pcc").alias("kind"), name.alias("name"), F.col("pcc").alias("score"), none.alias("observed"), none.alias("predicted"))
        .unionByName(sa.select(F.lit("sa").alias("kind"), name.alias("name"), F.col("sa").alias("score"), none.alias("observed"), none.alias("predicted")))
        .unionByName(rt.select(F.lit("rt").alias("kind"), F.col("seq").alias("name"), none.alias("score"), "observed", "predicted"))
    )


def write_results(results: DataFrame, path: str) -> None:
    """``name<TAB>score`` files without header per score kind, and a headed
    ``seq, observed, predicted`` file for RT."""
    scores = results.where(F.col("kind") != "rt")
    write_tsv(scores.select("kind", "name", "score"), f"{path}/scores", header=False, partition_by=["kind"])
    write_tsv(results.where(F.col("kind") == "rt").select(F.col("name").alias("seq"), "observed", "predicted"), f"{path}/rt")

