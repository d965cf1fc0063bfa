"""Readers of the text inputs: FASTA, target lists, MGF prediction and peak files, RT tables,
labeled spectra, precursor requests and the modification catalog.

Text arrives as a *line table* ``(file_name, line_no, line)``: one row per line with a global,
increasing line number. Record structure (a FASTA entry, an MGF block) is recovered with
:func:`ionlake.functions.order.carry_forward`, which gives each line the position of the header
that opens its record without ever ordering a whole file inside one task. Records are then
grouped by that position, so every step is a parallel aggregation or join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ionlake.functions import notation
from ionlake.functions.order import carry_forward

def text_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read text files into a line table ``(file_name, line_no, line)``.

    ``line_no`` grows with the position in the file (files ordered by path). Each input split is
    numbered in parallel and shifted by the line counts of earlier splits.
    """
    reader = spark.read.option("pathGlobFilter", glob) if glob else spark.read
    raw = reader.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("file_block_start"),
    )
    raw = raw.withColumn("_mid", F.monotonically_increasing_id())
    splits = raw.groupBy("file_path", "file_block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.orderBy("file_path", "file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file_path", "file_block_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off")
    )
    return raw.join(splits, ["file_path", "file_block_start"]).select(
        "file_name",
        (F.col("_off") + F.col("_mid") - F.col("_first")).cast("bigint").alias("line_no"),
        F.regexp_replace("line", "\r$", "").alias("line"),
    )


def _trim_all(c: Column) -> Column:
    """Strip leading and trailing white space, carriage returns included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# ---------------------------------------------------------------------------------------------
# Target accessions


def read_targets(lines: DataFrame, header: bool = True) -> DataFrame:
    """Distinct target accessions from a one-column line table ``(line_no, line)``.

    With ``header`` the line with the lowest ``line_no`` is a header and is dropped. Lines are
    trimmed (carriage returns included); empty lines are dropped.
    """
    df = lines
    if header:
        first = lines.agg(F.min("line_no").alias("_hdr"))
        df = lines.join(F.broadcast(first), F.col("line_no") != F.col("_hdr"), "inner")
    return (
        df.select(_trim_all(F.col("line")).alias("accession"))
        .where(F.length("accession") > 0)
        .distinct()
    )


def targets_from_values(spark: SparkSession, accessions: list[str]) -> DataFrame:
    """Targets given as a Python list (trimmed, blank values dropped, distinct)."""
    df = spark.createDataFrame([(a,) for a in accessions], "line string")
    return df.select(_trim_all(F.col("line")).alias("accession")).where(F.length("accession") > 0).distinct()


# ---------------------------------------------------------------------------------------------
# FASTA


def read_fasta(lines: DataFrame) -> DataFrame:
    """One row per protein ``(accession, title, sequence)`` from FASTA line tables.

    A record starts at a line beginning with ``>``. The accession is the second ``|`` field of
    the header when it has one, else its first word. Sequence lines are joined with all white
    space removed; records without sequence are dropped; for a repeated accession the last
    record (highest line number) wins.
    """
    is_header = F.col("line").startswith(">")
    marked = lines.withColumn("_hdr", F.when(is_header, F.col("line_no")))
    marked = carry_forward(marked, "line_no", "_hdr", "_record", partition_cols=["file_name"])
    records = (
        marked.where(F.col("_record").isNotNull())
        .groupBy("file_name", "_record")
        .agg(
            F.max(F.when(is_header, F.col("line"))).alias("_header"),
            F.array_sort(F.collect_list(F.when(~is_header, F.struct("line_no", "line")))).alias("_body"),
        )
    )
    title = F.regexp_replace(F.substring(F.col("_header"), 2, 1 << 30), r"\s+$", "")
    accession = F.when(
        title.contains("|"), F.split(title, r"\|").getItem(1)
    ).otherwise(F.regexp_extract(title, r"^\s*(\S+)", 1))
    sequence = F.regexp_replace(F.array_join(F.transform("_body", lambda x: x["line"]), ""), r"\s", "")
    proteins = records.select(
        accession.alias("accession"), title.alias("title"), sequence.alias("sequence"), "_record"
    ).where(F.length("sequence") > 0)
    return (
        proteins.groupBy("accession")
        .agg(F.max_by(F.struct("title", "sequence"), F.col("_record")).alias("_p"))
        .select("accession", "_p.title", "_p.sequence")
    )


# ---------------------------------------------------------------------------------------------
# MGF blocks


def block_lines(lines: DataFrame, begin: str = "BEGIN IONS", end: str = "END IONS") -> DataFrame:
    """Lines strictly inside ``begin`` ... ``end`` blocks, with ``block`` = line number of the
    block's ``begin`` line. Lines outside blocks are dropped."""
    t = _trim_all(F.col("line"))
    marker = F.when(t == begin, F.col("line_no")).when(t == end, -F.col("line_no") - 1)
    # Lines without a file belong to no block; filtering them here also keeps the plans of the
    # title and peak branches identical, so the block pass is computed once and reused.
    lines = lines.where(F.col("file_name").isNotNull() & F.col("line").isNotNull())
    df = carry_forward(lines.withColumn("_mark", marker), "line_no", "_mark", "_state", partition_cols=["file_name"])
    return (
        df.where((F.col("_state") >= 0) & (F.col("_state") != F.col("line_no")))
        .withColumnRenamed("_state", "block")
        .drop("_mark")
    )


def _block_titles(blocks: DataFrame) -> DataFrame:
    return (
        blocks.where(F.col("line").startswith("TITLE="))
        .groupBy("file_name", "block")
        .agg(F.max_by(_trim_all(F.substring("line", 7, 1 << 30)), F.col("line_no")).alias("title"))
    )


def _peak_rows(blocks: DataFrame) -> DataFrame:
    fields = F.split(_trim_all(F.col("line")), r"\s+")
    return blocks.where(F.col("line").rlike(r"^\s*[0-9]")).select(
        "file_name",
        "block",
        "line_no",
        fields.getItem(0).try_cast("double").alias("mz"),
        fields.getItem(1).try_cast("double").alias("intensity"),
        F.when(F.size(fields) > 2, fields.getItem(2)).alias("ion_name"),
    )


ION_NAME = r"^([a-z])(\d+)(?:-([^+]+))?\+(\d+)$"


def parse_ion_name(name: Column) -> list[Column]:
    """``y7+1`` or ``b5-NH3+1`` into type, number, charge and loss (``noloss`` when none)."""
    loss = F.regexp_extract(name, ION_NAME, 3)
    return [
        F.regexp_extract(name, ION_NAME, 1).alias("FragmentType"),
        F.regexp_extract(name, ION_NAME, 2).try_cast("int").alias("FragmentNumber"),
        F.regexp_extract(name, ION_NAME, 4).try_cast("int").alias("FragmentCharge"),
        F.when(loss == "", F.lit("noloss")).otherwise(loss).alias("FragmentLossType"),
    ]


def read_predicted_spectra(lines: DataFrame, include_mz: bool = False) -> DataFrame:
    """One row per predicted fragment from annotated MGF line tables.

    ``TITLE=peptide|modinfo|charge`` gives the precursor; ``ModifiedPeptide`` is the canonical
    notation rebuilt from the site list. When several blocks share a title, the last block wins
    entirely. With ``include_mz`` the fragment m/z of each peak line is kept as ``FragmentMz``.
    """
    blocks = block_lines(lines)
    titles = _block_titles(blocks)
    winners = titles.groupBy("title").agg(F.max(F.struct("block", "file_name")).alias("_w")).select(
        "title", F.col("_w.block").alias("block"), F.col("_w.file_name").alias("file_name")
    )
    parts = F.split("title", r"\|")
    peptide = parts.getItem(0)
    modinfo = F.coalesce(parts.getItem(1), F.lit(""))
    precursors = winners.select(
        "file_name", "block",
        notation.apply_sites(peptide, notation.parse_site_list(modinfo)).alias("ModifiedPeptide"),
        peptide.alias("StrippedPeptide"),
        modinfo.alias("modinfo"),
        parts.getItem(2).try_cast("int").alias("PrecursorCharge"),
    )
    peaks = _peak_rows(blocks).join(precursors, ["file_name", "block"], "inner")
    cols = [
        "ModifiedPeptide", "StrippedPeptide", "modinfo", "PrecursorCharge",
        *parse_ion_name(F.col("ion_name")),
        F.col("intensity").alias("RelativeIntensity"),
    ]
    if include_mz:
        cols.append(F.col("mz").alias("FragmentMz"))
    out = peaks.select(*cols)
    return out.select(
        "ModifiedPeptide", "StrippedPeptide", "modinfo", "PrecursorCharge", "FragmentType", "FragmentNumber",
        "FragmentCharge", "FragmentLossType", "RelativeIntensity", *(["FragmentMz"] if include_mz else []),
    )


def raw_name(file_name: Column) -> Column:
    """Run name of a peak file: up to its last underscore, else up to its last dot."""
    return F.when(
        file_name.contains("_"), F.regexp_extract(file_name, r"^(.*)_[^_]*$", 1)
    ).otherwise(F.regexp_extract(file_name, r"^(.*)\.[^.]*$", 1))


def read_mgf_peaks(lines: DataFrame) -> DataFrame:
    """Peaks of MGF line tables. The scan is the fourth ``.`` field from the end of the block
    title. Repeated peaks stay."""
    blocks = block_lines(lines)
    titles = _block_titles(blocks)
    return (
        _peak_rows(blocks)
        .join(titles, ["file_name", "block"], "left")
        .select(
            raw_name(F.col("file_name")).alias("raw_name"),
            notation.spec_scan(F.col("title")).alias("scan"),
            "mz",
            "intensity",
        )
    )


def read_ms2_peaks(lines: DataFrame) -> DataFrame:
    """Peaks of MS2 text line tables: an ``S`` line (tab-separated ``S, scan, scan, m/z``) opens
    a spectrum; lines starting with a digit are its peaks (``mz intensity``). A scan that begins
    twice counts by its last block."""
    is_s = F.col("line").startswith("S")
    marked = carry_forward(lines.withColumn("_s", F.when(is_s, F.col("line_no"))), "line_no", "_s", "_rec",
                           partition_cols=["file_name"])
    scans = marked.where(is_s).select(
        "file_name", F.col("line_no").alias("_rec"),
        F.split(_trim_all(F.col("line")), r"\s+").getItem(1).try_cast("int").alias("scan"),
    ).groupBy("file_name", "scan").agg(F.max("_rec").alias("_rec"))
    fields = F.split(_trim_all(F.col("line")), r"\s+")
    peaks = marked.where(F.col("line").rlike(r"^\s*[0-9]") & F.col("_rec").isNotNull()).select(
        "file_name", "_rec",
        fields.getItem(0).try_cast("double").alias("mz"),
        fields.getItem(1).try_cast("double").alias("intensity"),
    )
    return peaks.join(scans, ["file_name", "_rec"]).select(
        raw_name(F.col("file_name")).alias("raw_name"), "scan", "mz", "intensity"
    )


def read_peak_lists(lines: DataFrame) -> DataFrame:
    """All peaks of measured peak-list line tables as ``raw_name, scan, mz, intensity``: files
    ending in ``.ms2`` are read as MS2 text, all others as MGF."""
    ms2 = F.lower(F.col("file_name")).endswith(".ms2")
    return read_mgf_peaks(lines.where(~ms2)).unionByName(read_ms2_peaks(lines.where(ms2)))


def _header(pattern: str) -> Column:
    """What the pattern finds in the last of a spectrum's lines that match it."""
    found = F.regexp_extract("line", pattern, 1)
    return F.max(F.when(found != "", F.struct("line_no", found.alias("text"))))["text"]


def read_spectra(mgf: DataFrame, ms2: DataFrame) -> DataFrame:
    """One row per measured scan of MGF and MS2 line tables: ``raw_name, scan, precursor_mz, charge``, ``rt``
    in seconds and ``peaks``, an array of ``mz, intensity``. Of a scan's blocks the last counts, an MS2 block
    before an MGF one. Blocks without a scan number are left out."""
    fields = F.split(_trim_all(F.col("line")), r"\s+")
    peak = F.struct(fields.getItem(0).try_cast("double").alias("mz"), fields.getItem(1).try_cast("double").alias("intensity"))
    peaks = F.filter(F.collect_list(F.when(F.col("line").rlike(r"^\s*[0-9]"), peak)),
                     lambda p: p["mz"].isNotNull() & p["intensity"].isNotNull())
    blocks = block_lines(mgf).groupBy("file_name", "block").agg(
        notation.spec_scan(_header(r"^TITLE=(.*\S)")).alias("scan"),
        _header(r"^PEPMASS=\s*([0-9.eE+-]+)").try_cast("double").alias("precursor_mz"),
        _header(r"^CHARGE=\s*(\d+)").try_cast("int").alias("charge"),
        _header(r"^RTINSECONDS=\s*([0-9.eE+-]+)").try_cast("double").alias("rt"),
        peaks.alias("peaks"), F.lit(0).alias("source"),
    )
    opened = ms2.withColumn("_s", F.when(F.col("line").startswith("S"), F.col("line_no")))
    records = carry_forward(opened, "line_no", "_s", "block", partition_cols=["file_name"]).where("block IS NOT NULL")
    records = records.groupBy("file_name", "block").agg(
        _header(r"^S\s+(\d+)").try_cast("int").alias("scan"),
        _header(r"^S\s+\S+\s+\S+\s+([0-9.eE+-]+)").try_cast("double").alias("precursor_mz"),
        _header(r"^Z\s+(\d+)").try_cast("int").alias("charge"),
        (_header(r"^I\s+RTime\s+([0-9.eE+-]+)").try_cast("double") * 60).alias("rt"),
        peaks.alias("peaks"), F.lit(1).alias("source"),
    )
    found = blocks.unionByName(records).where("scan IS NOT NULL").withColumn("raw_name", raw_name(F.col("file_name")))
    values = ["precursor_mz", "charge", "rt", "peaks"]
    last = found.groupBy("raw_name", "scan").agg(F.max_by(F.struct(*values), F.struct("source", "block")).alias("_r"))
    return last.select("raw_name", "scan", *[F.col(f"_r.{c}").alias(c) for c in values])


# ---------------------------------------------------------------------------------------------
# RT tables


def read_rt_table(df: DataFrame) -> DataFrame:
    """RT data or predictions in digit notation ``(row_no, file_name, seq, observed, predicted)``.

    For each ``(file_name, seq)`` the row with the highest ``row_no`` wins; ``ModifiedPeptide``
    decodes the digit notation to the canonical one.
    """
    last = df.groupBy("file_name", "seq").agg(
        F.max_by(F.struct("observed", "predicted"), F.col("row_no")).alias("_v")
    )
    return last.select(
        "file_name",
        "seq",
        notation.from_digit(F.col("seq")).alias("ModifiedPeptide"),
        F.col("_v.observed").alias("observed"),
        F.col("_v.predicted").alias("predicted"),
    )


def read_rt_text(spark: SparkSession, path: str, seq_col: str = "seq", observed_col: str = "observed",
                 predicted_col: str | None = "predicted") -> DataFrame:
    """Read headed tab-separated RT files into the RT table layout (file order as ``row_no``)."""
    from ionlake.sources.library import add_file_order

    raw = spark.read.csv(path, sep="\t", header=True)
    df = raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col(seq_col).alias("seq"),
        F.col(observed_col).try_cast("double").alias("observed"),
        (F.col(predicted_col).try_cast("double") if predicted_col else F.lit(None).cast("double")).alias("predicted"),
    )
    return add_file_order(df)


# ---------------------------------------------------------------------------------------------
# Labeled spectra

ION_COLUMNS = (
    ("b", "b", "noloss"),
    ("b_NH3", "b", "NH3"),
    ("b_H2O", "b", "H2O"),
    ("b_ModLoss", "b", "ModLoss"),
    ("y", "y", "noloss"),
    ("y_NH3", "y", "NH3"),
    ("y_H2O", "y", "H2O"),
    ("y_ModLoss", "y", "ModLoss"),
)


def psm_charge(charge: Column, spec: Column) -> Column:
    """The charge column, or when NULL the third ``.`` field from the end of the spectrum name."""
    return F.coalesce(charge.cast("int"), notation.spec_charge(spec))


def identified_psms(psms: DataFrame) -> DataFrame:
    """Distinct PSMs with an id, ``psm``. Rows equal in every column (a missing charge taken from
    ``spec``) are one PSM; rows that differ are different PSMs, even of one spectrum. A table that
    has ``psm`` already is returned as it is."""
    if "psm" in psms.columns:
        return psms
    rows = psms.withColumn("charge", psm_charge(F.col("charge"), F.col("spec"))).distinct()
    return rows.withColumn("psm", F.xxhash64(*rows.columns))


def read_labeled_spectra(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per labeled fragment peak of the eight packed ion columns. With further columns to ``keep``,
    ``entry_no`` gives the order of the entries of a cell.

    An ion cell holds ``name,intensity;`` entries such as ``b2+1,250.5;`` or ``b5-NH3+1,12.3;``.
    The loss type comes from the column. Identical input rows give repeated output rows.
    """
    cells = F.array(
        *[F.struct(F.lit(t).alias("t"), F.lit(loss).alias("loss"), F.col(c).alias("cell")) for c, t, loss in ION_COLUMNS]
    )
    exploded = df.select(
        "spec", "file_name", "peptide", "modinfo", *keep,
        psm_charge(F.col("charge"), F.col("spec")).alias("charge"),
        F.inline(cells),
    ).select(
        "spec", "file_name", "peptide", "modinfo", "charge", "t", "loss", *keep,
        F.posexplode(F.split(F.coalesce(F.col("cell"), F.lit("")), ";")).alias("entry_no", "entry"),
    )
    entry = _trim_all(F.col("entry"))
    name = F.substring_index(entry, ",", 1)
    return exploded.where(F.length(entry) > 0).select(
        "spec", "file_name", "peptide", "modinfo", "charge",
        F.regexp_extract(name, r"^([a-z])", 1).alias("FragmentType"),
        F.regexp_extract(name, r"^[a-z](\d+)", 1).try_cast("int").alias("FragmentNumber"),
        F.regexp_extract(name, r"\+(\d+)$", 1).try_cast("int").alias("FragmentCharge"),
        F.col("loss").alias("FragmentLossType"),
        F.substring_index(entry, ",", -1).try_cast("double").alias("intensity"),
        *([*keep, "entry_no"] if keep else []),
    )


def read_plabel_files(spark: SparkSession, path: str, glob: str = "*.plabel") -> DataFrame:
    """Labeled-spectrum files (headed TSV with ``spec, peptide, modinfo`` and the eight ion
    columns, hyphenated as ``b-NH3`` or with underscores, an optional ``charge``) of a folder,
    in the ``labeled_spectra`` table layout. A missing modification list becomes empty."""
    raw = spark.read.option("pathGlobFilter", glob).csv(path, sep="\t", header=True)
    names = {c.replace("-", "_"): c for c in raw.columns}
    ion_cols = [F.coalesce(F.col(f"`{names[c]}`"), F.lit("")).alias(c) if c in names else F.lit("").alias(c)
                for c, _, _ in ION_COLUMNS]
    charge = F.col("charge").try_cast("int") if "charge" in names else F.lit(None).cast("int")
    return raw.select(
        "spec",
        F.col("_metadata.file_name").alias("file_name"),
        "peptide",
        F.coalesce(F.col("modinfo"), F.lit("")).alias("modinfo"),
        charge.alias("charge"),
        *ion_cols,
    )


# ---------------------------------------------------------------------------------------------
# Precursor requests


def precursor_requests(df: DataFrame, peptide: str = "peptide", modification: str = "modification",
                       charge: str = "charge") -> DataFrame:
    """Normalise prediction requests to ``peptide, modification, charge``; a missing
    modification list becomes the empty string."""
    return df.select(
        _trim_all(F.col(peptide)).alias("peptide"),
        F.coalesce(F.col(modification), F.lit("")).alias("modification"),
        F.col(charge).try_cast("int").alias("charge"),
    )


def read_precursor_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read headed tab-separated request files ``peptide, modification, charge``."""
    raw = spark.read.csv(path, sep="\t", header=True, nullValue="")
    return precursor_requests(raw)


# ---------------------------------------------------------------------------------------------
# Modification catalog

COMPOSITION = r"(\d*[A-Z][a-z]*)\((-?\d+)\)"


def read_mod_catalog(lines: DataFrame) -> DataFrame:
    """Modification catalog lines into ``name, residues, position, mono_mass, avg_mass,
    loss_mass, composition``.

    Section, count and ``nameK=`` index lines are skipped. A definition line is ``NAME=residues
    position mono avg n [loss_mono loss_avg]*n composition``; ``loss_mass`` is the first loss
    (0 without one). A later definition of a name replaces an earlier one.
    """
    line = _trim_all(F.col("line"))
    defs = lines.where(
        line.contains("=")
        & ~line.startswith("[")
        & ~line.rlike(r"^modify_num=")
        & ~line.rlike(r"^name\d+=")
    )
    name = F.regexp_extract(line, r"^([^=]*)=", 1)
    value = F.regexp_extract(line, r"^[^=]*=(.*)$", 1)
    f = F.split(_trim_all(value), r"\s+")
    n_loss = f.getItem(4).try_cast("int")
    comp_text = F.element_at(f, -1)
    entries = F.regexp_extract_all(comp_text, F.lit(COMPOSITION), 0)
    composition = F.map_from_entries(
        F.transform(
            entries,
            lambda e: notation.record(
                k=F.regexp_extract(e, COMPOSITION, 1),
                v=F.regexp_extract(e, COMPOSITION, 2).cast("int"),
            ),
        )
    )
    parsed = defs.select(
        "line_no",
        name.alias("name"),
        f.getItem(0).alias("residues"),
        f.getItem(1).alias("position"),
        f.getItem(2).try_cast("double").alias("mono_mass"),
        f.getItem(3).try_cast("double").alias("avg_mass"),
        F.when(n_loss > 0, f.getItem(5).try_cast("double")).otherwise(F.lit(0.0)).alias("loss_mass"),
        composition.alias("composition"),
    )
    cols = ["residues", "position", "mono_mass", "avg_mass", "loss_mass", "composition"]
    return (
        parsed.groupBy("name")
        .agg(F.max_by(F.struct(*cols), F.col("line_no")).alias("_d"))
        .select("name", *[F.col("_d." + c).alias(c) for c in cols])
    )
