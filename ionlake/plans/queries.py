"""Named queries over a folder of tables: each function takes ``(spark, root)`` where ``root``
holds one Parquet table per input (``spectral_library``, ``fasta_lines``, ``target_lines``,
``labeled_spectra``, ``peak_lines``, ``prediction_lines``, ``rt_predictions``,
``search_report``, ``phospho_sites``, ``acquisitions``, ``mod_catalog_lines``) and returns a
DataFrame. They fix the parameters of the standard workflow; the operators and jobs take
every parameter as an argument.

Queries whose job makes files write them to a new folder under the session's work folder, in
``out/<name>``. Queries that train a model save it there too; later queries of the same session load
it instead of fitting it again, as long as the tables it was fitted on have not changed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ionlake.operators import ions
from ionlake.operators import library as L
from ionlake.operators import peptides as P
from ionlake.operators import proteins as PR
from ionlake.operators import reports as R
from ionlake.operators import similarity as S
from ionlake.plans import jobs as J
from ionlake.session import new_work_path, read_table, saved, sorting_parts, table_path, table_state
from ionlake.sinks import formats as K
from ionlake.sources import binary as B
from ionlake.sources import text as T
from ionlake.sources.library import LIBRARY_COLUMNS, MAIN_NAMES, normalize_library

logger = logging.getLogger(__name__)

TEST_RT_FILE = "test_pred.txt"
VIRTUAL_RT_FILE = "virtual_pred.txt"
SEED = 0


# ---------------------------------------------------------------------------------------------
# Inputs


def _library(spark: SparkSession, root: str) -> DataFrame:
    return normalize_library(read_table(spark, root, "spectral_library"))


def _proteins(spark: SparkSession, root: str) -> DataFrame:
    return T.read_fasta(read_table(spark, root, "fasta_lines"))


def _protein_map(spark: SparkSession, root: str) -> DataFrame:
    return P.peptide_protein_map(P.digest_proteins(_proteins(spark, root), (0, 1, 2), 7, 33))


def _targets(spark: SparkSession, root: str) -> DataFrame:
    return T.read_targets(read_table(spark, root, "target_lines"))


def _predicted(spark: SparkSession, root: str, include_mz: bool = False) -> DataFrame:
    return T.read_predicted_spectra(read_table(spark, root, "prediction_lines"), include_mz)


def _rt(spark: SparkSession, root: str, file_name: str) -> DataFrame:
    return T.read_rt_table(read_table(spark, root, "rt_predictions")).where(F.col("file_name") == file_name)


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return T.read_mod_catalog(read_table(spark, root, "mod_catalog_lines"))


def _psms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labeled_spectra")


def _acquisitions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "acquisitions")


def _peaks(spark: SparkSession, root: str) -> DataFrame:
    return T.read_peak_lists(read_table(spark, root, "peak_lines"))


def _report(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_report")


def _out(spark: SparkSession, name: str) -> str:
    """A new folder for the files of one run of a query."""
    return new_work_path(spark, f"out/{name}")


# ---------------------------------------------------------------------------------------------
# Fitted models, saved once per session and state of their input tables

_saved_models: dict[tuple, str] = {}


def _model_key(spark: SparkSession, root: str, kind: str) -> tuple:
    """Changes with the rows that a model of this kind learns from."""
    tables = ["rt_predictions"] if kind.startswith("rt") else ["labeled_spectra", "acquisitions", "mod_catalog_lines"]
    state = [x for name in tables for x in table_state(read_table(spark, root, name))]
    return (spark.sparkContext.applicationId, kind, *state)


# ---------------------------------------------------------------------------------------------
# Library profiles


def library_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count and exact distinct counts of protein groups, single proteins, modified peptides, precursors and stripped peptides."""
    return L.library_summary(_library(spark, root))


def approx_library_summary(spark: SparkSession, root: str) -> DataFrame:
    """The library summary with HyperLogLog distinct counts (about 1% error) and an exact row count, for very large libraries."""
    return L.approx_library_summary(_library(spark, root))


def length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stripped peptides per peptide length."""
    return L.length_distribution(_library(spark, root))


def missed_cleavage_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stripped peptides per number of missed tryptic cleavages."""
    return L.missed_cleavage_distribution(_library(spark, root))


def charge_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct precursors per precursor charge."""
    return L.charge_distribution(_library(spark, root))


def oxidation_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct modified peptides per number of oxidised methionines, in either notation."""
    return L.oxidation_distribution(_library(spark, root))


def library_profile(spark: SparkSession, root: str) -> DataFrame:
    """Length, missed-cleavage, charge and oxidation histograms of the library in one table."""
    return L.library_profile(_library(spark, root))


def distinct_analytes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct precursors with the row where each first appears and their first-seen rank."""
    return L.distinct_analytes(_library(spark, root))


def precursor_table(spark: SparkSession, root: str) -> DataFrame:
    """The first row (in file order) of every precursor, including its MS1 response."""
    return L.precursor_table(_library(spark, root))


def peptide_rt(spark: SparkSession, root: str) -> DataFrame:
    """The iRT of the first row of each modified peptide (not an average)."""
    return L.peptide_rt(_library(spark, root))


def collect_spectra(spark: SparkSession, root: str) -> DataFrame:
    """Each precursor's spectrum as a map from fragment name to intensity; the last duplicate fragment wins."""
    return L.collect_spectra(_library(spark, root))


def detect_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of adjacent rows with one precursor: first and last row and size; a precursor that returns later starts a new run."""
    return L.detect_blocks(_library(spark, root))


# ---------------------------------------------------------------------------------------------
# Projections and filters


def read_library(spark: SparkSession, root: str) -> DataFrame:
    """The library with its known columns typed, NaN as NULL and file order kept."""
    return _library(spark, root).select(*LIBRARY_COLUMNS)


def project_library(spark: SparkSession, root: str) -> DataFrame:
    """The main library columns with the packed precursor id (`_PEPTIDE_.2`)."""
    return L.project_library(_library(spark, root))


def filter_length_charge(spark: SparkSession, root: str) -> DataFrame:
    """Rows with stripped length 7-25 and precursor charge 2, 3 or 4."""
    return L.filter_length_charge(_library(spark, root), 7, 25, (2, 3, 4))


def filter_length_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows up to the least length covering 95% of the distinct peptides of length 7 or more; rows carry the cut-off."""
    return L.filter_length_coverage(_library(spark, root), 0.95, 7)


def filter_min_peaks(spark: SparkSession, root: str) -> DataFrame:
    """All rows of precursors with at least six noloss fragment rows."""
    return L.filter_min_peaks(_library(spark, root), 6)


def filter_library(spark: SparkSession, root: str) -> DataFrame:
    """The quality-filtered library: length cut-off at 95% coverage, charges 1-5, at least six noloss fragments. Writes it and logs the cut-off."""
    lib = _library(spark, root)
    cut = J.run_filter_library(spark, lib, _out(spark, "filter_library"), 7, 0.95, None, (1, 2, 3, 4, 5), 6)
    logger.info("length cut-off: %s", cut)
    return J.filter_library(lib, 7, None, cut, (1, 2, 3, 4, 5), 6, sorting_parts(lib))


def select_runs(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose reference run matches each of the patterns 'hela' and 'lumos|fusion', tagged by pattern."""
    return L.select_runs(_library(spark, root), ["hela", "lumos|fusion"])


def normalize_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Every spectrum scaled so its top fragment has intensity 1."""
    return L.normalize_intensity(_library(spark, root), 1.0)


def keep_targets(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose protein group holds a target accession."""
    return L.keep_targets(_library(spark, root), _targets(spark, root))


def remove_targets(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose protein group holds no target accession (the complement of keep_targets)."""
    return L.remove_targets(_library(spark, root), _targets(spark, root))


def split_by_key(spark: SparkSession, root: str) -> DataFrame:
    """A seeded 8:1:1 split of the distinct precursors into train, validation and test."""
    return L.split_by_key(_library(spark, root), (8, 1, 1), ("train", "validation", "test"), SEED)


def build_training_sets_by_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per row, the seeded 9:1 split of its precursor (intensity training) and of its modified peptide (RT training). Writes the files of both parts."""
    lib = _library(spark, root)
    J.run_build_training_sets(spark, lib, _out(spark, "training_sets"), (9, 1), SEED)
    return J.training_splits(lib, (9, 1), SEED)


def build_training_sets_by_target(spark: SparkSession, root: str) -> DataFrame:
    """Per row, whether it belongs to a target protein (test) or not (train). Writes the files that
    both predictors need."""
    lib, targets = _library(spark, root), _targets(spark, root)
    J.run_build_training_sets_by_target(lib, targets, _out(spark, "target_sets"))
    return J.target_split(lib, targets).select("row_no", "split")


def filter_site_localization(spark: SparkSession, root: str) -> DataFrame:
    """Phospho evidence whose assigned sites are confidently localised (above 0.75) and no other site is likely."""
    return R.filter_site_localization(read_table(spark, root, "phospho_sites"), 0.75, 0.75)


def filter_report(spark: SparkSession, root: str) -> DataFrame:
    """The quantification columns of search-report rows with protein-group score above 0.9."""
    return R.filter_report(_report(spark, root), 0.9)


def replicate_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Each search-report row with the median quantity of its precursor over all runs."""
    return R.replicate_consensus(_report(spark, root))


def consensus_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Per precursor over confidently identified rows: number of runs and median quantity."""
    return R.consensus_quantities(_report(spark, root), 0.9)


# ---------------------------------------------------------------------------------------------
# Readers


def read_targets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct target accessions of the target list (header dropped, white space trimmed)."""
    return _targets(spark, root)


def read_fasta(spark: SparkSession, root: str) -> DataFrame:
    """One row per protein of the FASTA lines: accession, title and sequence; the last record of an accession wins."""
    return _proteins(spark, root)


def read_predicted_spectra(spark: SparkSession, root: str) -> DataFrame:
    """Predicted fragments of every precursor in the prediction MGF lines; the last block of a title wins."""
    return _predicted(spark, root)


def read_rt_table(spark: SparkSession, root: str) -> DataFrame:
    """RT rows per file and sequence (last duplicate wins) with the sequence decoded to canonical notation."""
    return T.read_rt_table(read_table(spark, root, "rt_predictions"))


def read_labeled_spectra(spark: SparkSession, root: str) -> DataFrame:
    """One row per labeled fragment peak of the eight packed ion columns."""
    return T.read_labeled_spectra(_psms(spark, root))


def read_precursor_requests(spark: SparkSession, root: str) -> DataFrame:
    """Prediction requests (peptide, modification list, charge) from the labeled spectra; missing lists become empty."""
    return T.precursor_requests(_psms(spark, root), "peptide", "modinfo", "charge")


def read_peak_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every peak of every measured spectrum: run, scan, m/z and intensity."""
    return _peaks(spark, root)


def read_peak_lists_pf2(spark: SparkSession, root: str) -> DataFrame:
    """Every peak of the binary PF2 runs and of the MS2 text runs, like read_peak_lists."""
    return B.read_pf2_table(read_table(spark, root, "pf2_files")).unionByName(T.read_ms2_peaks(read_table(spark, root, "ms2_lines")))


def read_mod_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The modification catalog: mass, first neutral loss and element composition per modification."""
    return _catalog(spark, root)


# ---------------------------------------------------------------------------------------------
# Peptide space


def digest_proteins(spark: SparkSession, root: str) -> DataFrame:
    """Tryptic peptides (0-2 missed cleavages, length 7-33) of every protein with start offset."""
    return P.digest_proteins(_proteins(spark, root), (0, 1, 2), 7, 33)


def peptide_protein_map(spark: SparkSession, root: str) -> DataFrame:
    """For each digested peptide, the sorted accessions that yield it."""
    return _protein_map(spark, root)


def expand_modifications(spark: SparkSession, root: str) -> DataFrame:
    """Every modified form of each digested peptide: carbamidomethyl on all C, oxidation on up to two M."""
    digest = P.digest_proteins(_proteins(spark, root), (0, 1, 2), 7, 33)
    return P.expand_modifications(digest.select("peptide"), {"Carbamidomethyl[C]": -1, "Oxidation[M]": 2}).drop("sites")


def expand_charges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct library modified peptides crossed with charges 2 and 3."""
    return P.expand_charges(_library(spark, root), (2, 3))


def extract_mod_sites(spark: SparkSession, root: str) -> DataFrame:
    """Stripped peptide and (site, modification) rows of each distinct library modified peptide."""
    return P.extract_mod_sites(_library(spark, root))


def apply_mod_sites(spark: SparkSession, root: str) -> DataFrame:
    """The canonical modified peptide of each labeled PSM's peptide and site list."""
    return P.apply_mod_sites(_psms(spark, root).select("spec", "peptide", "modinfo"))


def harmonize_notation(spark: SparkSession, root: str) -> DataFrame:
    """Current, legacy and digit notation of each distinct library modified peptide (NULL where inexpressible)."""
    return P.harmonize_notation(_library(spark, root))


def apply_substitutions(spark: SparkSession, root: str) -> DataFrame:
    """PSM peptides rewritten for residue substitutions, with those entries removed and a short site label."""
    return P.apply_substitutions(_psms(spark, root))


def requests_from_fasta(spark: SparkSession, root: str) -> DataFrame:
    """Prediction requests for the proteome: fixed carbamidomethyl C, at most one oxidised M, charges 2 and 3.
    Writes the request files of both predictors."""
    return J.run_requests_from_fasta(spark, _proteins(spark, root), _out(spark, "requests"))


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return J.requests_from_fasta(_proteins(spark, root), (0, 1, 2), 7, 33, (2, 3), 1)


def request_phosphosite_isomers(spark: SparkSession, root: str) -> DataFrame:
    """Prediction requests for every placing of the phosphates of each peptide seen phosphorylated, so that a search can
    tell the sites apart. Writes those that the library lacks."""
    return J.run_phosphosite_requests(read_table(spark, root, "phospho_sites"), _library(spark, root), _out(spark, "isomer_requests"))


def _spectra(spark: SparkSession, root: str) -> DataFrame:
    return T.read_spectra(read_table(spark, root, "peak_lines"), read_table(spark, root, "ms2_lines"))


def schedule_targets(spark: SparkSession, root: str) -> DataFrame:
    """When to measure each precursor of the target proteins, around its library or predicted retention time. Saves the model."""
    return J.run_schedule_targets(_library(spark, root), _proteins(spark, root), _targets(spark, root), _out(spark, "schedule_model"))


def infer_protein_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of proteins that the library's peptides tell apart, without proteins that larger groups explain."""
    return PR.infer_protein_groups(_library(spark, root), _protein_map(spark, root))


def quantify_proteins(spark: SparkSession, root: str) -> DataFrame:
    """Protein quantities per run that can be compared between runs, from the ratios of shared precursors."""
    return PR.quantify_proteins(R.filter_report(_report(spark, root), 0.9))


def merge_protein_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per peptide, the union of protein accessions seen in the library and in the search report."""
    lib = _library(spark, root).select("StrippedPeptide", "ProteinGroups")
    rep = _report(spark, root).select("pep_stripped_sequence", "pg_protein_groups")
    return L.merge_protein_groups(lib, rep)


def target_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per target protein: library precursors and peptides that cover it and predicted precursors it yields."""
    return J.target_coverage(_targets(spark, root), _library(spark, root), _predicted(spark, root), _protein_map(spark, root))


def phosphosite_report(spark: SparkSession, root: str) -> DataFrame:
    """Every confidently localised phosphosite with its place in each protein and its evidence."""
    digest = P.digest_proteins(_proteins(spark, root), (0, 1, 2), 7, 33)
    return PR.phosphosites(filter_site_localization(spark, root), digest)


def protein_sequence_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For every protein, the share of its sequence that peptides of the measured library cover."""
    proteins = _proteins(spark, root)
    return PR.sequence_coverage(proteins, P.digest_proteins(proteins, (0, 1, 2), 7, 33), _library(spark, root))


# ---------------------------------------------------------------------------------------------
# Ions


def fragment_ladder(spark: SparkSession, root: str) -> DataFrame:
    """Theoretical b, y, c and z ions with m/z for every site and fragment charge of each library precursor."""
    return ions.fragment_ladder(_library(spark, root))


def neutral_loss_ladder(spark: SparkSession, root: str) -> DataFrame:
    """Neutral-loss ions: each ion loses the loss of its highest-priority modification (phospho S, phospho T, oxidised M)."""
    return ions.neutral_loss_ladder(_library(spark, root))


def annotate_mz(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed precursor and fragment m/z of every library row."""
    return ions.annotate_mz(_library(spark, root)).select("row_no", "PrecursorMz", "FragmentMz")


def _psm_keys(spark: SparkSession, root: str) -> DataFrame:
    return T.identified_psms(_psms(spark, root).select("spec", "peptide", "modinfo", "charge"))


def match_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Each theoretical ion of each PSM matched to the nearest measured peak within 20 ppm (0 when none)."""
    theo = ions.psm_ions(_psm_keys(spark, root), _catalog(spark, root), with_precursor=True)
    return ions.match_peaks(theo, ions.normalized_peaks(_peaks(spark, root))).drop("psm")


# ---------------------------------------------------------------------------------------------
# Virtual and hybrid libraries


def assemble_virtual_library(spark: SparkSession, root: str) -> DataFrame:
    """Virtual library rows: predicted spectra with predicted RT, protein groups and computed m/z."""
    return J.build_virtual_library(_predicted(spark, root), _rt(spark, root, VIRTUAL_RT_FILE), _protein_map(spark, root))


def build_virtual_library(spark: SparkSession, root: str) -> DataFrame:
    """The virtual library of the predictions, written as a tab-separated table."""
    lib = saved(assemble_virtual_library(spark, root), "virtual-library")
    J.run_build_library(lib, _out(spark, "virtual_library"))
    return lib


def merge_hybrid_library(spark: SparkSession, root: str) -> DataFrame:
    """The measured library plus the virtual precursors it lacks; whole precursors win."""
    return L.merge_hybrid_library(_library(spark, root).select(*MAIN_NAMES), assemble_virtual_library(spark, root))


def build_hybrid_library(spark: SparkSession, root: str) -> DataFrame:
    """The hybrid library of measured and virtual precursors, written as a tab-separated table."""
    virtual = saved(assemble_virtual_library(spark, root), "virtual-library")
    lib = J.build_hybrid_library(_library(spark, root), virtual)
    J.run_build_library(lib, _out(spark, "hybrid_library"))
    return lib


def build_heavy_light_library(spark: SparkSession, root: str) -> DataFrame:
    """Each library row and its counterpart with heavy lysine and arginine, written as a
    tab-separated table."""
    columns = ["row_no", "channel", *[c for c in MAIN_NAMES if c != "LabeledPeptide"]]
    lib = ions.heavy_light(_library(spark, root)).select(*columns)
    J.run_build_library(lib, _out(spark, "heavy_light_library"))
    return lib


# ---------------------------------------------------------------------------------------------
# Agreement and RT


def pair_rt(spark: SparkSession, root: str) -> DataFrame:
    """Library and predicted RT of each modified peptide present in both."""
    return S.pair_rt(L.peptide_rt(_library(spark, root)), _rt(spark, root, VIRTUAL_RT_FILE))


def pair_fragments(spark: SparkSession, root: str) -> DataFrame:
    """Measured and predicted intensities of the fragments both spectra of a precursor hold."""
    return S.pair_fragments(_library(spark, root), _predicted(spark, root))


def spectrum_pearson(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r per precursor between measured and predicted intensities of shared fragments."""
    return S.spectrum_pearson(pair_fragments(spark, root))


def spectral_angle(spark: SparkSession, root: str) -> DataFrame:
    """Normalised spectral angle per precursor over shared fragments."""
    return S.spectral_angle(pair_fragments(spark, root))


def dense_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Pearson, cosine, Spearman, Kendall and spectral angle per precursor over the zero-filled ion grid."""
    return S.dense_similarity(_library(spark, root), _predicted(spark, root))


def similarity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, median, mean, MAD and standard deviation of the dense scores per peptide length and overall."""
    return S.similarity_summary(dense_similarity(spark, root))


def similarity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Percent of dense scores above and below each of 201 cut-offs per metric, with the AUC."""
    return S.similarity_curve(dense_similarity(spark, root))


def library_similarity_report(spark: SparkSession, root: str) -> DataFrame:
    """Count, median, mean and share above 0.9 of the Pearson and angle scores of shared precursors."""
    return J.library_similarity_report(_library(spark, root), _predicted(spark, root))


def rt_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, Pearson, Spearman and two R-squared forms of the test RT predictions."""
    return S.rt_metrics(_rt(spark, root, TEST_RT_FILE))


def rt_error_window(spark: SparkSession, root: str) -> DataFrame:
    """Width of the window holding 95% of the test RT errors, absolute and relative to the RT range."""
    return S.rt_error_window(_rt(spark, root, TEST_RT_FILE), 0.95)


def approx_rt_error_window(spark: SparkSession, root: str) -> DataFrame:
    """The 95% RT error window from an approximate order statistic, for very large prediction sets."""
    return S.approx_rt_error_window(_rt(spark, root, TEST_RT_FILE), 0.95)


def rt_calibration_report(spark: SparkSession, root: str) -> DataFrame:
    """RT metrics and the 95% error window of library RT against predicted RT for shared peptides."""
    return J.rt_calibration_report(_library(spark, root), _rt(spark, root, VIRTUAL_RT_FILE), 0.95)


# ---------------------------------------------------------------------------------------------
# Exports


def write_library(spark: SparkSession, root: str) -> DataFrame:
    """Write the library as a tab-separated table; returns its rows without the helper row number."""
    lib = _library(spark, root)
    K.write_library(lib, _out(spark, "library"))
    return K.format_library(lib)


def export_rt_dataset(spark: SparkSession, root: str) -> DataFrame:
    """RT training rows: digit-notation sequence and the first iRT of its modified peptides."""
    rt = K.export_rt_dataset(_library(spark, root))
    K.write_tsv(K.format_rt_values(rt), _out(spark, "rt_dataset"))
    return rt


def export_precursor_requests(spark: SparkSession, root: str) -> DataFrame:
    """One intensity-prediction request per library precursor with its model-side site list."""
    requests = K.export_precursor_requests(_library(spark, root))
    K.write_precursor_requests(requests, _out(spark, "precursor_requests"))
    return requests


def export_labeled_spectra(spark: SparkSession, root: str) -> DataFrame:
    """One labeled-spectrum row per library precursor with the eight packed ion columns."""
    spectra = K.export_labeled_spectra(_library(spark, root))
    K.write_labeled_spectra(spectra, _out(spark, "labeled_spectra"))
    return spectra


def export_predicted_spectra(spark: SparkSession, root: str) -> DataFrame:
    """One annotated MGF block per predicted precursor."""
    blocks = K.export_predicted_spectra(_predicted(spark, root, include_mz=True))
    K.write_text_blocks(blocks, _out(spark, "predicted_spectra"))
    return blocks


def export_rt_interchange(spark: SparkSession, root: str) -> DataFrame:
    """Test RT data spelled for two other RT predictors (mass-shift notation)."""
    rows = K.export_rt_interchange(_rt(spark, root, TEST_RT_FILE))
    K.write_rt_interchange(rows, _out(spark, "rt_interchange"))
    return rows


def export_results(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and angle scores per precursor and observed/predicted RT rows, ready for writing."""
    scores = saved(S.shared_fragment_scores(pair_fragments(spark, root)), "scores")
    results = K.export_results(
        scores.where("pcc IS NOT NULL"), scores.where("sa IS NOT NULL"), _rt(spark, root, TEST_RT_FILE)
    )
    K.write_results(results, _out(spark, "results"))
    return results


# ---------------------------------------------------------------------------------------------
# Model inputs and models


def validate_models_on_targets(spark: SparkSession, root: str) -> DataFrame:
    """How well models fitted without the target proteins predict those proteins' library spectra and
    retention times. Saves both models."""
    return J.validate_models_on_targets(
        _library(spark, root), _targets(spark, root), _catalog(spark, root), _out(spark, "target_validation")
    )


# ---------------------------------------------------------------------------------------------
# Streaming ingestion


# ---------------------------------------------------------------------------------------------
# Library quality checks


def mz_consistency_report(spark: SparkSession, root: str) -> DataFrame:
    """Deviation of the library's recorded precursor and fragment m/z from recomputed values, per
    fragment and loss type, with the rows beyond 10 ppm."""
    return J.mz_consistency(_library(spark, root), 10.0)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per reference run: library rows, precursors, stripped peptides and median MS1 response."""
    return J.run_summary(_library(spark, root))
