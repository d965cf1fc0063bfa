"""End-to-end jobs: the workflows a library team runs, composed from the operators.

Every job has a DataFrame form (returns the result, lazy) and, where the workflow produces
files, a ``run_*`` form that writes them. Outputs go to new folders only: a folder that holds an
earlier result is an error, never reused and never replaced, so a file always belongs to the
parameters of the run that wrote it. Only the request files of a whole proteome, which can take
long, go on after a stop (see :func:`write_once`).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ionlake.functions import notation
from ionlake.functions.masses import mz
from ionlake.functions.order import grouped_medians
from ionlake.operators import features as FT
from ionlake.operators import ions
from ionlake.operators import library as L
from ionlake.operators import models as MD
from ionlake.operators import peptides as P
from ionlake.operators import similarity as S
from ionlake.sinks import formats as K
from ionlake.session import saved, sorting_parts, table_state
from ionlake.sources.library import MAIN_NAMES, PRECURSOR
from ionlake.sources.text import identified_psms


def write_once(spark: SparkSession, path: str, parameters: dict, writer: Callable[[str], None],
               record: str | None = None) -> bool:
    """Run ``writer(path)`` unless an earlier run with the same parameters has finished it; True
    when it wrote.

    The parameters stand in a text file beside the output, ``<path>.parameters``, or in ``record``. An
    output of other parameters is an error. ``writer`` should append: what a stopped run left behind was never
    committed, and readers do not see it.
    """
    jvm = spark.sparkContext._jvm

    def exists(name: str) -> bool:
        p = jvm.org.apache.hadoop.fs.Path(f"{name}/_SUCCESS")
        return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    stated, record = json.dumps(parameters, sort_keys=True), record or f"{path}.parameters"
    if not exists(record):
        if exists(path):
            raise ValueError(f"{path} holds an output of unknown parameters")
        spark.createDataFrame([(stated,)], "value string").coalesce(1).write.mode("append").text(record)
    elif (found := spark.read.text(record).first()[0]) != stated:
        raise ValueError(f"{path} was written with {found}, not {stated}")
    if exists(path):
        return False
    writer(path)
    return True


# ---------------------------------------------------------------------------------------------
# Quality filtering


def filter_library(lib: DataFrame, min_len: int = 7, coverage: float | None = 0.95, max_len: int | None = None,
                   charges: Sequence[int] | None = (1, 2, 3, 4, 5), min_noloss: int | None = 6,
                   partitions: int | None = None) -> DataFrame:
    """The quality-filtered library in one lazy plan: length cut-off (a fixed ``max_len`` or the
    least length covering ``coverage`` of the distinct peptides), charges, and precursors with
    at least ``min_noloss`` noloss rows over the whole library. ``partitions`` deals a large library over
    more tasks, see :func:`ionlake.session.sorting_parts`."""
    out = lib
    if coverage is not None and max_len is None:
        out = L.filter_length_coverage(out, coverage, min_len).drop("max_len")
        out = L.filter_length_charge(out, None, None, charges)
    else:
        out = L.filter_length_charge(out, min_len, max_len, charges)
    if min_noloss is not None:
        out = L.filter_min_peaks(out, min_noloss, counted=lib, partitions=partitions)
    return out.select(*lib.columns)


def run_filter_library(spark: SparkSession, lib: DataFrame, out_path: str, min_len: int = 7,
                       coverage: float | None = 0.95, max_len: int | None = None,
                       charges: Sequence[int] | None = (1, 2, 3, 4, 5), min_noloss: int | None = 6) -> int | None:
    """Write the filtered library as a headed TSV (fragments of a precursor together) and
    return the length cut-off used."""
    cut = max_len
    if coverage is not None and max_len is None:
        row = L.length_cutoff(lib, coverage, min_len).first()
        cut = row["max_len"] if row else None
    parts = sorting_parts(lib)
    kept = filter_library(lib, min_len, None if cut is not None else coverage, cut, charges, min_noloss, parts)
    K.write_library(kept, out_path, parts)
    return cut


# ---------------------------------------------------------------------------------------------
# Training sets


def training_splits(lib: DataFrame, ratio: Sequence[float] = (9, 1), seed: int = 0) -> DataFrame:
    """Per library row, the intensity split (by precursor) and the RT split (by modified
    peptide), each an exact seeded split of the distinct keys."""
    names = ("train", "test")
    prec = L.key_split(lib.select(*PRECURSOR).distinct(), list(PRECURSOR), ratio, names, seed, "intensity_split")
    mods = L.key_split(lib.select("ModifiedPeptide").distinct(), ["ModifiedPeptide"], ratio, names, seed, "rt_split")
    return lib.select("row_no", *PRECURSOR).join(prec, list(PRECURSOR)).join(mods, "ModifiedPeptide").select(
        "row_no", "intensity_split", "rt_split"
    )


def run_build_training_sets(spark: SparkSession, lib: DataFrame, out_dir: str, ratio: Sequence[float] = (9, 1),
                            seed: int = 0) -> None:
    """Write RT train and test files (digit notation) and labeled-spectra train and test files."""
    tagged = saved(lib.join(training_splits(lib, ratio, seed), "row_no"), "training-rows")
    for part in ("train", "test"):
        rt_part = tagged.where(F.col("rt_split") == part).select(*lib.columns)
        K.write_tsv(K.format_rt_values(K.export_rt_dataset(rt_part)), f"{out_dir}/rt_{part}")
        ion_part = tagged.where(F.col("intensity_split") == part).select(*lib.columns)
        K.write_labeled_spectra(K.export_labeled_spectra(ion_part), f"{out_dir}/labeled_{part}")


def target_split(lib: DataFrame, targets: DataFrame) -> DataFrame:
    """The library with a column ``split``: ``test`` for rows of a target protein, else ``train``."""
    hits = L.target_group_hits(lib, targets).select(F.col("ProteinGroups").alias("_hit"))
    return lib.join(hits, F.col("ProteinGroups") == F.col("_hit"), "left").select(
        *lib.columns, F.when(F.col("_hit").isNotNull(), "test").otherwise("train").alias("split")
    )


def run_build_training_sets_by_target(lib: DataFrame, targets: DataFrame, out_dir: str) -> None:
    """Write both parts of :func:`target_split`: each library, the test precursors and peptides as
    requests for the two predictors, and the training spectra and retention times."""
    parts = saved(target_split(lib, targets), "target-split")
    test, train = (parts.where(F.col("split") == p).drop("split") for p in ("test", "train"))
    K.write_library(test, f"{out_dir}/test_library")
    K.write_precursor_requests(K.export_precursor_requests(test), f"{out_dir}/test_intensity_requests")
    K.write_tsv(K.rt_request_rows(K.export_rt_dataset(test)), f"{out_dir}/test_rt_requests")
    K.write_library(train, f"{out_dir}/train_library")
    K.write_labeled_spectra(K.export_labeled_spectra(train), f"{out_dir}/train_labeled_spectra")
    K.write_tsv(K.format_rt_values(K.export_rt_dataset(train)), f"{out_dir}/train_rt")


# ---------------------------------------------------------------------------------------------
# Prediction requests from a protein database


def requests_from_fasta(proteins: DataFrame, missed_cleavages: Sequence[int] = (0, 1, 2), min_len: int = 7,
                        max_len: int = 33, charges: Sequence[int] = (2, 3), max_oxidations: int = 1) -> DataFrame:
    """Prediction requests for a proteome: distinct tryptic peptides with carbamidomethyl on
    every C and up to ``max_oxidations`` oxidised M, crossed with ``charges``; with the
    model-side site list and the digit notation for RT requests."""
    digest = P.digest_proteins(proteins, missed_cleavages, min_len, max_len)
    return requests_from_peptides(digest.select("peptide").distinct(), charges, max_oxidations)


def requests_from_peptides(peptides: DataFrame, charges: Sequence[int] = (2, 3), max_oxidations: int = 1) -> DataFrame:
    """The requests of :func:`requests_from_fasta` for distinct peptides."""
    forms = P.expand_modifications(peptides, {"Carbamidomethyl[C]": -1, "Oxidation[M]": max_oxidations})
    sites_text = F.array_join(
        F.transform("sites", lambda s: F.concat(s["site"].cast("string"), F.lit(","), s["mod"], F.lit(";"))), ""
    )
    return forms.select(
        "StrippedPeptide", "ModifiedPeptide", sites_text.alias("modification"),
        F.explode(F.array(*[F.lit(int(z)) for z in charges])).alias("PrecursorCharge"),
        notation.to_digit(F.col("ModifiedPeptide")).alias("rt_sequence"),
    )


def run_requests_from_fasta(spark: SparkSession, proteins: DataFrame, out_dir: str, missed_cleavages: Sequence[int] = (0, 1, 2),
                            min_len: int = 7, max_len: int = 33, charges: Sequence[int] = (2, 3), max_oxidations: int = 1,
                            ranges: int = 4) -> DataFrame:
    """Write the intensity request file (``peptide, modification, charge``) and the RT request file
    (digit sequence with RT ``0.0000``), and return all requests.

    The proteome is digested once, into ``peptides``, and its requests are written in ``ranges`` of
    peptides by their hash, each a folder of its own. A run with the same proteins and arguments after a
    stop writes only what is not finished, so no request is missing and none stands there twice."""
    asked = {"proteins": [int(x or 0) for x in table_state(proteins)], "missed_cleavages": [*missed_cleavages], "min_len": min_len,
             "max_len": max_len, "charges": [*charges], "max_oxidations": max_oxidations, "ranges": ranges}
    digest = P.digest_proteins(proteins, missed_cleavages, min_len, max_len).select("peptide").distinct()
    part = F.pmod(F.xxhash64("peptide"), F.lit(ranges)).cast("int").alias("part")
    write_once(spark, f"{out_dir}/peptides", asked,
               lambda p: digest.select("peptide", part).write.mode("append").partitionBy("part").parquet(p))
    peptides = spark.read.schema("peptide string, part int").parquet(f"{out_dir}/peptides")
    files = {
        "intensity_requests": lambda req: req.select(
            F.col("StrippedPeptide").alias("peptide"), "modification", F.col("PrecursorCharge").alias("charge")),
        "rt_requests": lambda req: K.rt_request_rows(req, "rt_sequence"),
    }
    for k in range(ranges):
        req = requests_from_peptides(peptides.where(F.col("part") == k), charges, max_oxidations)
        for name, rows in files.items():
            write_once(spark, f"{out_dir}/{name}/part={k}", asked, lambda p: K.write_tsv(rows(req), p, mode="append"),
                       record=f"{out_dir}/finished/{name}-{k}")
    return requests_from_peptides(peptides, charges, max_oxidations)


def run_phosphosite_requests(evidence: DataFrame, lib: DataFrame, out_path: str, charges: Sequence[int] = (2, 3)) -> DataFrame:
    """Requests for all phosphosite isomers of the peptides in ``evidence``, with ``observed`` (this form was seen) and
    ``in_library`` (in any notation). Writes the requests that the library lacks to ``out_path``."""
    forms = P.phosphosite_isomers(evidence).withColumn("PrecursorCharge", F.explode(F.array(*[F.lit(z) for z in charges])))
    known = lib.select(notation.to_current(F.col("ModifiedPeptide")).alias("ModifiedPeptide"), "PrecursorCharge").distinct()
    found = forms.join(known.where("ModifiedPeptide IS NOT NULL").withColumn("_known", F.lit(True)), list(PRECURSOR), "left")
    requests = saved(found.select(
        "StrippedPeptide", "ModifiedPeptide", "modification", "PrecursorCharge", "observed",
        F.coalesce("_known", F.lit(False)).alias("in_library"),
    ), "isomers")
    lacking = requests.where("NOT in_library")
    K.write_precursor_requests(lacking.withColumnsRenamed({"StrippedPeptide": "peptide", "PrecursorCharge": "charge"}), out_path)
    return requests


# ---------------------------------------------------------------------------------------------
# Virtual and hybrid libraries


def build_virtual_library(spectra: DataFrame, rt: DataFrame, protein_map: DataFrame | None) -> DataFrame:
    """Virtual library rows: predicted fragments of each precursor whose modified peptide has a
    predicted RT (``ModifiedPeptide, predicted``), protein groups from the peptide-protein map
    ('' when none), ``LabeledPeptide`` = ``ModifiedPeptide`` and recomputed m/z values."""
    rts = rt.select("ModifiedPeptide", F.col("predicted").alias("iRT"))
    lib = spectra.join(rts, "ModifiedPeptide", "inner")
    if protein_map is not None:
        pm = protein_map.select(F.col("peptide").alias("StrippedPeptide"), F.array_join("proteins", ";").alias("ProteinGroups"))
        lib = lib.join(pm.hint("merge"), "StrippedPeptide", "left")  # a whole proteome is too large for the driver
    else:
        lib = lib.withColumn("ProteinGroups", F.lit(None).cast("string"))
    lib = lib.withColumn("ProteinGroups", F.coalesce("ProteinGroups", F.lit(""))).withColumn("LabeledPeptide", F.col("ModifiedPeptide"))
    lib = lib.withColumn("PrecursorMz", F.lit(None).cast("double")).withColumn("FragmentMz", F.lit(None).cast("double"))
    annotated = ions.annotate_mz(lib)
    return annotated.select(*MAIN_NAMES)


def build_hybrid_library(measured: DataFrame, virtual: DataFrame) -> DataFrame:
    """Measured rows (main columns) plus the virtual precursors the measured library lacks."""
    return L.merge_hybrid_library(measured.select(*MAIN_NAMES), virtual.select(*MAIN_NAMES))


def run_build_library(lib: DataFrame, out_path: str) -> None:
    """Write a virtual or hybrid library as a headed TSV, fragments of a precursor together."""
    K.write_library(lib, out_path)


def predicted_virtual_library(requests: DataFrame, protein_map: DataFrame, catalog: DataFrame,
                              intensity_model: MD.IntensityModel, rt_model: MD.AdditiveModel) -> DataFrame:
    """Virtual library rows for prediction requests (see :func:`requests_from_fasta`), with
    intensities and retention times from fitted models. Ions with next to no predicted intensity
    and requests that the intensity model cannot featurise give no rows."""
    asked = requests.select("ModifiedPeptide", F.col("StrippedPeptide").alias("peptide"), "modification", F.col("PrecursorCharge").alias("charge"))
    spectra = MD.predict_intensities(asked, catalog, intensity_model).where("intensity > 1e-8")
    peptides = requests.select("ModifiedPeptide", "StrippedPeptide", "rt_sequence").distinct()
    spectra = spectra.join(peptides.drop("rt_sequence"), "ModifiedPeptide").withColumn("FragmentLossType", F.lit("noloss"))
    rt = MD.predict_rt(peptides, [rt_model], "rt_sequence").join(peptides, F.col("seq") == F.col("rt_sequence"))
    return build_virtual_library(spectra.withColumnRenamed("intensity", "RelativeIntensity"), rt, protein_map)


def run_targeted_hybrid_library(lib: DataFrame, proteins: DataFrame, targets: DataFrame, catalog: DataFrame,
                                intensity_model: MD.IntensityModel, out_dir: str) -> DataFrame:
    """From a protein database and a target list to a hybrid library: predict the target proteins'
    precursors that the measured library lacks, with a retention-time model fitted on that library.
    Writes that model, the virtual and the hybrid library, and returns the hybrid rows."""
    spark = lib.sparkSession
    known = saved(K.export_rt_dataset(lib).where("RT IS NOT NULL"), "library-rts")
    known = FT.encode_rt_sequences(known, "sequence", observed="RT")
    rt_model = MD.fit_rt_model(known)
    rt_model.save(spark, f"{out_dir}/rt_model")
    wanted = proteins.join(targets.select("accession").distinct(), "accession", "left_semi")
    lacking = requests_from_fasta(wanted).join(lib.select(*PRECURSOR).distinct(), list(PRECURSOR), "left_anti")
    protein_map = P.peptide_protein_map(P.digest_proteins(proteins, (0, 1, 2), 7, 33))
    virtual = saved(predicted_virtual_library(lacking, protein_map, catalog, intensity_model, rt_model), "virtual-library")
    hybrid = build_hybrid_library(lib, virtual)
    K.write_library(virtual, f"{out_dir}/virtual_library")
    K.write_library(hybrid, f"{out_dir}/hybrid_library")
    return hybrid


def run_schedule_targets(lib: DataFrame, proteins: DataFrame, targets: DataFrame, out_path: str, share: float = 0.95) -> DataFrame:
    """When to measure each precursor of the target proteins: ``rt_start`` to ``rt_end`` around its library retention
    time, or around a predicted one where the library has none.

    The model learns from nine tenths of the library's peptides and is saved to ``out_path``. The time allowed is
    that within which ``share`` of the other peptides are predicted.
    """
    label = (F.col("RT") - MD.RT_MIN) / (MD.RT_MAX - MD.RT_MIN)
    known = K.export_rt_dataset(lib).where("RT IS NOT NULL").select(F.col("sequence").alias("seq"), F.col("RT").alias("observed"), label.alias("label"))
    parts = L.key_split(known.select("seq"), ["seq"], (9, 1), ("train", "test"), 0)
    known = saved(known.join(parts, "seq"), "scheduled-peptides")
    model = MD.fit_rt_model(known.where("part = 'train'"), always_order=True)
    model.save(lib.sparkSession, out_path)
    test = known.where("part = 'test'")
    width = S.rt_error_window(test.join(MD.predict_rt(test, [model]), "seq"), share).first()["window"]

    wanted = requests_from_fasta(proteins.join(targets.select("accession").distinct(), "accession", "left_semi"))
    wanted = wanted.where(F.col("StrippedPeptide").rlike(f"^[{FT.ALPHABET}]+$"))
    predicted = MD.predict_rt(wanted, [model], "rt_sequence").select(F.col("seq").alias("rt_sequence"), F.col("predicted").alias("predicted_rt"))
    rows = wanted.join(predicted, "rt_sequence").join(ions.peptide_masses(wanted).select("ModifiedPeptide", "_M"), "ModifiedPeptide").join(
        L.peptide_rt(lib).withColumnRenamed("iRT", "library_rt"), "ModifiedPeptide", "left"
    )
    middle = F.coalesce("library_rt", "predicted_rt")
    return rows.select(
        *PRECURSOR, mz(F.col("_M"), F.col("PrecursorCharge")).alias("PrecursorMz"), "library_rt", "predicted_rt",
        (middle - F.lit(width) / 2).alias("rt_start"), (middle + F.lit(width) / 2).alias("rt_end"),
    )


# ---------------------------------------------------------------------------------------------
# Reports


def library_similarity_report(measured: DataFrame, predicted: DataFrame) -> DataFrame:
    """Count, median, mean and share above 0.9 of the Pearson and spectral-angle scores of the
    precursors shared by a measured library and predicted spectra."""
    return S.score_report(S.shared_fragment_scores(S.pair_fragments(measured, predicted)), ["pcc", "sa"])


def rt_calibration_report(lib: DataFrame, predicted_rt: DataFrame, p: float = 0.95) -> DataFrame:
    """RT metrics and the error window of library RT (observed) against predicted RT for the
    peptides in both; pairs with a NULL value are left out."""
    pairs = S.pair_rt(L.peptide_rt(lib), predicted_rt).where(
        F.col("library_rt").isNotNull() & F.col("predicted_rt").isNotNull()
    ).select(F.col("library_rt").alias("observed"), F.col("predicted_rt").alias("predicted"))
    metrics = S.rt_metrics(pairs)
    window = S.rt_error_window(pairs, p).select(F.col("n").alias("_n"), "window", "relative")
    return metrics.join(window, F.col("n") == F.col("_n"), "left").drop("_n")


def target_coverage(targets: DataFrame, lib: DataFrame, predicted: DataFrame, protein_map: DataFrame) -> DataFrame:
    """Per target accession: distinct library precursors and stripped peptides whose protein
    group holds it, and distinct predicted precursors whose peptide it yields. Targets that
    nothing covers get zeros."""
    groups = lib.select(*PRECURSOR, "StrippedPeptide", "ProteinGroups").distinct().where(F.col("ProteinGroups").isNotNull())
    acc = groups.select(*PRECURSOR, "StrippedPeptide", F.explode(F.split("ProteinGroups", ";")).alias("accession")).distinct()
    acc = acc.join(targets.select("accession").distinct(), "accession", "left_semi")
    lib_counts = acc.groupBy("accession").agg(
        F.count_distinct(*PRECURSOR).alias("library_precursors"),
        F.count_distinct("StrippedPeptide").alias("library_peptides"),
    )
    pm = protein_map.select(F.col("peptide").alias("StrippedPeptide"), F.explode("proteins").alias("accession"))
    pm = pm.join(targets.select("accession").distinct(), "accession", "left_semi")
    pred = predicted.select(*PRECURSOR, "StrippedPeptide").distinct().join(pm, "StrippedPeptide")
    pred_counts = pred.groupBy("accession").agg(F.count_distinct(*PRECURSOR).alias("predicted_precursors"))
    return targets.select("accession").distinct().join(lib_counts, "accession", "left").join(pred_counts, "accession", "left").select(
        "accession",
        F.coalesce("library_precursors", F.lit(0)).cast("bigint").alias("library_precursors"),
        F.coalesce("library_peptides", F.lit(0)).cast("bigint").alias("library_peptides"),
        F.coalesce("predicted_precursors", F.lit(0)).cast("bigint").alias("predicted_precursors"),
    )


# ---------------------------------------------------------------------------------------------
# Intensity model evaluation and PSM scoring


def evaluate_intensity_model(psms: DataFrame, catalog: DataFrame, acquisitions: DataFrame | None,
                             model: MD.IntensityModel) -> DataFrame:
    """Per labeled-spectrum file and modification class (plus 'all'): PSM count and the medians
    of the dense scores between targets and clipped predictions over each PSM's grid."""
    eligible = identified_psms(FT.filter_model_eligible(psms))
    targets = FT.intensity_targets(eligible).drop("spec")
    sites = MD.site_vectors(FT.featurize_sites(eligible, catalog, acquisitions)).join(targets, ["psm", "site"], "inner")
    scores = MD.psm_grid_scores(model.predict(sites))
    classes = F.array(FT.mod_class(F.col("modinfo")), F.lit("all"))
    info = eligible.select("psm", "file_name", F.explode(classes).alias("mod_class"))
    tagged = saved(scores.join(info, "psm"), "intensity-scores")
    keys = ["file_name", "mod_class"]
    names = {"pearson": "pearson", "cosine": "cosine", "spearman": "spearman", "kendall": "kendall", "sa": "angle"}
    score = F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(c).alias("score")) for c, n in names.items()]))
    medians = grouped_medians(tagged.select(*keys, score), [*keys, "metric"], "score", "median")
    wide = medians.groupBy(*keys).agg(
        *[F.max(F.when(F.col("metric") == n, F.col("median"))).alias(f"median_{n}") for n in names.values()]
    )
    return tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("psm_count")).join(wide, keys)


def validate_models_on_targets(lib: DataFrame, targets: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Fit both predictors on the library without the target proteins, save them, and report in one row
    how well they predict those proteins: the precursors a predictor can be asked for, the median scores
    of their shared fragments, the peptides with a retention time, its correlation and 95% error window.

    Precursors that the intensity model cannot featurise have no scores. Without target rows the counts
    are 0 and the scores NULL."""
    spark = lib.sparkSession
    parts = saved(target_split(lib, targets), "target-split")
    test, train = (parts.where(F.col("split") == p).drop("split") for p in ("test", "train"))

    rt_of = lambda rows: saved(K.export_rt_dataset(rows).where("RT IS NOT NULL"), "library-rts")
    rt_model = MD.fit_rt_model(FT.encode_rt_sequences(rt_of(train), "sequence", observed="RT"))
    rt_model.save(spark, f"{out_dir}/rt_model")

    asked = K.export_precursor_requests(train).withColumnsRenamed({"modification": "modinfo"}).withColumn("spec", F.lit(""))
    keys = {"ModifiedPeptide": "ModifiedPeptide", "charge": "PrecursorCharge"}
    sites = FT.featurize_sites(FT.filter_model_eligible(asked), catalog, None, keep=("ModifiedPeptide",)).withColumnsRenamed(keys)
    sites = MD.site_vectors(sites.withColumn("charge", F.col("PrecursorCharge")))
    known = sites.join(FT.library_targets(train).hint("merge"), [*PRECURSOR, "site"])
    intensity_model = MD.fit_intensity_model(known, slots=[k for k, _, _ in MD.BY_SLOTS])
    intensity_model.save(spark, f"{out_dir}/intensity_model")

    requests = saved(K.export_precursor_requests(test), "target-requests")
    predicted = MD.predict_intensities(requests, catalog, intensity_model).select(
        *PRECURSOR, "FragmentType", "FragmentNumber", "FragmentCharge", F.lit("noloss").alias("FragmentLossType"),
        F.col("intensity").alias("RelativeIntensity"),
    )
    measured = test.where((F.col("FragmentLossType") == "noloss") & F.col("FragmentCharge").between(1, 2))
    scores = S.shared_fragment_scores(S.pair_fragments(measured, predicted))
    long = scores.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("score")) for m in ("pcc", "sa")])))
    medians = grouped_medians(saved(long.where("score IS NOT NULL"), "target-scores"), ["metric"], "score", "median")

    observed = rt_of(test)
    rts = saved(observed.join(MD.predict_rt(observed, [rt_model], "sequence"), F.col("sequence") == F.col("seq")).select(
        F.col("RT").alias("observed"), "predicted"), "target-rts")
    # One-row results, put together by a union and a global aggregate.
    found = [
        requests.agg(F.count("*").alias("test_precursors")),
        medians.groupBy().agg(*[F.max(F.when(F.col("metric") == m, F.col("median"))).alias(f"median_{m}") for m in ("pcc", "sa")]),
        observed.agg(F.count("*").alias("test_peptides")),
        rts.agg(S.pearson("observed", "predicted").alias("rt_pearson")),
        S.rt_error_window(rts).select(F.col("window").alias("rt_window_95")),
    ]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    return whole.agg(*[F.max(c).alias(c) for c in ("test_precursors", "median_pcc", "median_sa", "test_peptides", "rt_pearson", "rt_window_95")])


def score_psms(psms: DataFrame, peaks: DataFrame, catalog: DataFrame, acquisitions: DataFrame | None,
               model: MD.IntensityModel, min_mz: float = 10.0, max_mz: float = 2100.0) -> DataFrame:
    """Per measured PSM with a spectrum: matched ion count and the Pearson r between matched
    peak intensities and predictions (scaled by the highest matched intensity; predictions
    below 1e-4 or of ions outside ``min_mz``..``max_mz`` count as 0)."""
    base = identified_psms(psms.select("spec", "peptide", "modinfo", "charge"))
    normalized = ions.normalized_peaks(peaks)
    spectra = peaks.select("raw_name", "scan").distinct()
    with_spec = base.join(
        spectra, (ions.psm_run(F.col("spec")) == F.col("raw_name")) & (notation.spec_scan(F.col("spec")) == F.col("scan")), "left_semi"
    )
    theo = ions.psm_ions(with_spec, catalog, with_precursor=False)
    matched = ions.match_peaks(theo, normalized)
    # Only PSMs the model can featurise get predictions; the others score NULL.
    eligible = FT.filter_model_eligible(with_spec)
    feats = MD.site_vectors(FT.featurize_sites(eligible, catalog, acquisitions, keep=("psm", "peptide")))
    pred = model.predict(feats, slots=[k for k, _, _ in MD.BY_SLOTS])
    pred = MD.by_ion_rows(pred, ["psm"], F.length("peptide"), F.col("charge")).select(
        "psm", F.col("FragmentType").alias("ion_type"), F.col("FragmentNumber").alias("number"),
        F.col("FragmentCharge").alias("charge"), F.col("intensity").alias("pred"),
    )
    joined = matched.join(pred.hint("merge"), ["psm", "ion_type", "number", "charge"], "left")
    top = F.max(F.when(F.col("matched_mz").isNotNull(), F.col("intensity"))).over(Window.partitionBy("psm"))
    scaled = joined.withColumn("_top", top).withColumn("_p", F.coalesce(F.col("pred") * F.col("_top"), F.lit(0.0)))
    scaled = scaled.withColumn(
        "_p",
        F.when((F.col("_p") < 1e-4) | (F.col("theoretical_mz") < min_mz) | (F.col("theoretical_mz") > max_mz), F.lit(0.0)).otherwise(F.col("_p")),
    )
    agg = scaled.groupBy("psm", "spec").agg(
        F.count_if(F.col("matched_mz").isNotNull()).cast("int").alias("matched_ions"),
        S.pearson("intensity", "_p").alias("_r"),
        (F.min("intensity") < F.max("intensity")).alias("_vm"),
        (F.min("_p") < F.max("_p")).alias("_vp"),
    )
    return agg.select("spec", "matched_ions", F.when(F.col("_vm") & F.col("_vp"), F.col("_r")).alias("pcc"))


# ---------------------------------------------------------------------------------------------
# Library quality checks


def mz_consistency(lib: DataFrame, tolerance_ppm: float = 10.0) -> DataFrame:
    """How far recorded m/z values are from recomputed ones, per fragment type and loss type:
    rows checked, rows whose fragment m/z could not be recomputed, the largest absolute
    deviation of precursor and fragment m/z in ppm, and rows beyond ``tolerance_ppm``."""
    fresh = ions.annotate_mz(lib.select("row_no", *PRECURSOR, "StrippedPeptide", "FragmentLossType", "FragmentNumber",
                                        "FragmentType", "FragmentCharge"))
    recorded = lib.select("row_no", F.col("PrecursorMz").alias("_pmz"), F.col("FragmentMz").alias("_fmz"))
    j = fresh.join(recorded, "row_no")
    p_ppm = F.abs(F.col("_pmz") - F.col("PrecursorMz")) / F.col("PrecursorMz") * F.lit(1e6)
    f_ppm = F.abs(F.col("_fmz") - F.col("FragmentMz")) / F.col("FragmentMz") * F.lit(1e6)
    return j.groupBy("FragmentType", "FragmentLossType").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("FragmentMz").isNull()).alias("not_computable"),
        F.max(p_ppm).alias("max_precursor_ppm"),
        F.max(f_ppm).alias("max_fragment_ppm"),
        F.count_if((p_ppm > tolerance_ppm) | (f_ppm > tolerance_ppm)).alias("rows_beyond_tolerance"),
    )


def run_summary(lib: DataFrame) -> DataFrame:
    """Per reference run (NULL for rows without one): library rows, distinct precursors and
    stripped peptides, and the median MS1 response over the run's precursors."""
    prec = lib.groupBy("ReferenceRun", *PRECURSOR).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("StrippedPeptide").alias("_pep"),
        F.min(F.struct("row_no", "ReferenceRunMS1Response"))["ReferenceRunMS1Response"].alias("_ms1"),
    )
    peps = lib.groupBy(F.col("ReferenceRun").alias("_run")).agg(F.count_distinct("StrippedPeptide").alias("stripped_peptides"))
    per_run = prec.groupBy("ReferenceRun").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("precursors"),
    )
    medians = grouped_medians(prec, ["ReferenceRun"], "_ms1", "median_ms1_response").withColumnRenamed("ReferenceRun", "_med_run")
    per_run = per_run.join(medians, F.col("ReferenceRun").eqNullSafe(F.col("_med_run")), "left")
    return per_run.join(peps, F.col("ReferenceRun").eqNullSafe(F.col("_run")), "left").select(
        "ReferenceRun", "rows", "precursors", "stripped_peptides", "median_ms1_response"
    )
