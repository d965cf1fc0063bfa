"""Ion arithmetic as table jobs: theoretical fragment ladders, neutral-loss ladders, m/z
annotation of library rows and matching of theoretical ions to measured peaks.

Masses are built from a per-peptide array of residue masses (carbamidomethyl counted once on
every C, modification shifts added at their residue, N-terminal shifts first). Ladders compute
the running sums once per precursor, before exploding into sites, ion types and charges.
Peak matching is a band join: ions and peaks share an m/z bin key, so it is an equi-join on
``(run, scan, bin)`` with a residual tolerance test, never a scan of all peaks per ion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionlake.functions import masses as M
from ionlake.functions import notation
from ionlake.sources.text import identified_psms
from ionlake.sources.library import PRECURSOR

SHIFT_STRUCT = "struct<site:int,mass:double>"

# Neutral losses of modified residues inside an ion, with their priority (lower wins):
# phospho S, phospho T, oxidised M.
MODLOSS = (("Phospho[S]", 1, 97.976896), ("Phospho[T]", 2, 97.976896), ("Oxidation[M]", 3, 63.998285))


def cleavage_sites(length: Column) -> Column:
    """Sites 1..L-1 of a peptide of ``length`` residues (empty below two residues). Guarding
    the array, rather than filtering rows on the length, keeps the optimizer from pushing a
    mass-derived predicate below the per-peptide aggregation."""
    return F.when(length >= 2, F.sequence(F.lit(1), length - 1)).otherwise(F.array().cast("array<int>"))


def _map(d: dict) -> Column:
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def library_shifts(marks: Column) -> Column:
    """Mass shifts ``array<struct<site, mass>>`` of parsed library marks. Carbamidomethyl is
    already part of every C, so its mark adds nothing; an unknown modification gives NULL."""
    shift = dict(M.MOD_MASS)
    shift["Carbamidomethyl[C]"] = 0.0
    mm = _map(shift)
    return F.transform(
        marks, lambda m: notation.record(site=m["site"], mass=F.try_element_at(mm, m["mod"]).cast("double"))
    ).cast(f"array<{SHIFT_STRUCT}>")


def residue_masses(peptide: Column, shifts: Column) -> Column:
    """Per residue 1..L: its mass (with carbamidomethyl on C) plus the shifts at that site.
    C-terminal shifts (site L+1) join the last residue. Unknown residues give NULL.

    The residue array is built from the sequence alone; the shifts are then added by one fold
    over the (few) shifts, so no per-residue expression re-reads the shift list.
    """
    rm = M.residue_mass_map()
    n = F.length(peptide)
    base = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.try_element_at(rm, F.substring(peptide, i, 1))
        + F.when(F.substring(peptide, i, 1) == "C", F.lit(M.CARBAMIDOMETHYL)).otherwise(F.lit(0.0)),
    )
    residue_shifts = F.filter(shifts, lambda s: s["site"] >= 1)
    return F.aggregate(
        residue_shifts,
        base,
        lambda acc, s: F.transform(
            acc, lambda m, k: m + F.when((k + 1 == s["site"]) | ((k + 1 == F.size(acc)) & (s["site"] == F.size(acc) + 1)), s["mass"]).otherwise(F.lit(0.0))
        ),
    )


def nterm_shift(shifts: Column) -> Column:
    """Sum of the site-0 shifts."""
    return F.aggregate(F.filter(shifts, lambda s: s["site"] == 0), F.lit(0.0), lambda acc, s: acc + s["mass"])


def b_ladder(res: Column, nterm: Column) -> Column:
    """Neutral b masses for 1..L residues: N-terminal shifts, then residues left to right, as
    running sums in one fold."""
    init = notation.record(sum=nterm, out=F.array().cast("array<double>"))
    folded = F.aggregate(
        res, init, lambda acc, x: notation.record(sum=acc["sum"] + x, out=F.array_append(acc["out"], acc["sum"] + x))
    )
    return folded["out"]


def with_masses(df: DataFrame, peptide: Column, shifts: Column) -> DataFrame:
    """Add ``_L`` (length), ``_nt`` (N-terminal shifts), ``_b`` (b-ion ladder, neutral) and
    ``_M`` (neutral peptide mass)."""
    staged = df.withColumn("_shifts", shifts).withColumn("_nt", nterm_shift(F.col("_shifts")))
    return (
        staged.withColumn("_b", b_ladder(residue_masses(peptide, F.col("_shifts")), F.col("_nt")))
        .withColumn("_L", F.size("_b"))
        .withColumn("_M", F.element_at("_b", -1) + F.lit(M.H2O))
        .drop("_shifts")
    )


def _loss_sites(marks: Column) -> Column:
    """``array<struct<prio, loss, site>>`` of the marks that carry a neutral loss."""
    prio = _map({m: p for m, p, _ in MODLOSS})
    loss = _map({m: x for m, _, x in MODLOSS})
    lossy = F.filter(marks, lambda m: F.try_element_at(prio, m["mod"]).isNotNull())
    return F.transform(
        lossy,
        lambda m: notation.record(
            prio=F.try_element_at(prio, m["mod"]),
            loss=F.try_element_at(loss, m["mod"]),
            site=m["site"],
        ),
    )


def _ladder(precursors: DataFrame, with_loss: bool, types: tuple[str, ...]) -> DataFrame:
    """One row per precursor, site, ion type and fragment charge with the neutral ``mass`` (and,
    with ``with_loss``, the ``loss_mass`` of the ion's highest-priority lossy modification).

    Masses are computed once per precursor; each site row holds its b and y masses, and a
    single generator over the fixed (type, charge) combinations expands it."""
    marks = notation.marks(F.col("ModifiedPeptide"))
    df = precursors.select(*PRECURSOR).distinct().withColumn("_marks", marks)
    df = with_masses(df, notation.stripped(F.col("ModifiedPeptide")), library_shifts(F.col("_marks")))
    extra = []
    if with_loss:
        df = df.withColumn("_lossy", _loss_sites(F.col("_marks")))
        extra = ["_lossy"]
    sites = df.select(*PRECURSOR, "_L", "_M", "_b", *extra, F.explode(cleavage_sites(F.col("_L"))).alias("site"))
    site_cols = [
        *PRECURSOR, "site", "_L",
        F.element_at("_b", F.col("site")).alias("_bm"),
        (F.col("_M") - F.element_at("_b", F.col("site"))).alias("_ym"),
    ]
    if with_loss:
        site_cols += [
            F.array_min(F.filter("_lossy", lambda s: s["site"] <= F.col("site")))["loss"].alias("_bl"),
            F.array_min(F.filter("_lossy", lambda s: s["site"] > F.col("site")))["loss"].alias("_yl"),
        ]
    per_site = sites.select(*site_cols)
    combos = F.array(*[
        F.struct(F.lit(t).alias("FragmentType"), F.lit(z).alias("FragmentCharge")) for t in types for z in (1, 2)
    ])
    ions = per_site.select("*", F.inline(combos)).where(F.col("FragmentCharge") <= F.col("PrecursorCharge"))
    t = F.col("FragmentType")
    n_side = t.isin("b", "c")
    mass = (
        F.when(t == "b", F.col("_bm"))
        .when(t == "c", F.col("_bm") + F.lit(M.NH3))
        .when(t == "y", F.col("_ym"))
        .otherwise(F.col("_ym") - F.lit(M.NH3) + F.lit(M.H))
    )
    out = ions.select(
        *PRECURSOR, "site", "FragmentType",
        F.when(n_side, F.col("site")).otherwise(F.col("_L") - F.col("site")).cast("int").alias("FragmentNumber"),
        F.col("FragmentCharge").cast("int").alias("FragmentCharge"),
        mass.alias("mass"),
        *([F.when(n_side, F.col("_bl")).otherwise(F.col("_yl")).alias("loss_mass")] if with_loss else []),
    )
    return out.where(F.col("loss_mass").isNotNull()) if with_loss else out


def fragment_ladder(precursors: DataFrame, types: tuple[str, ...] = ("b", "y", "c", "z")) -> DataFrame:
    """Theoretical ions of each distinct precursor: one row per site 1..L-1, ion type and
    fragment charge 1..min(2, precursor charge), with ``FragmentMz``."""
    ions = _ladder(precursors, False, types)
    return ions.select(
        *PRECURSOR, "site", "FragmentType", "FragmentNumber", "FragmentCharge",
        M.mz(F.col("mass"), F.col("FragmentCharge")).alias("FragmentMz"),
    )


def neutral_loss_ladder(precursors: DataFrame, types: tuple[str, ...] = ("b", "y", "c", "z")) -> DataFrame:
    """Neutral-loss ions: each ion that contains a modification with a loss loses the loss of
    the highest-priority one (phospho S, phospho T, oxidised M); other ions give no row."""
    ions = _ladder(precursors, True, types)
    return ions.select(
        *PRECURSOR, "FragmentType", "FragmentNumber", "FragmentCharge", "loss_mass",
        M.mz(F.col("mass") - F.col("loss_mass"), F.col("FragmentCharge")).alias("FragmentMz"),
    )


def peptide_masses(df: DataFrame) -> DataFrame:
    """Per distinct modified peptide: ``_b`` (neutral b ladder), ``_L`` and ``_M``."""
    mp = df.select("ModifiedPeptide").distinct()
    return with_masses(
        mp, notation.stripped(F.col("ModifiedPeptide")), library_shifts(notation.marks(F.col("ModifiedPeptide")))
    )


def annotate_mz(lib: DataFrame) -> DataFrame:
    """Recompute ``PrecursorMz`` and ``FragmentMz`` of every library row from its sequence,
    modifications (every C carbamidomethylated once) and loss type. Masses are computed once
    per distinct modified peptide and joined back; each row then only looks up its ion.
    Unknown losses or modifications give NULL."""
    masses = peptide_masses(lib)
    df = lib.join(masses, "ModifiedPeptide", "left")
    n = F.col("FragmentNumber")
    L = F.col("_L")
    valid = (n >= 1) & (n <= L)
    b = F.try_element_at(F.col("_b"), n)
    pep = F.col("_M")
    # y ion of n residues: the peptide less the b ion of the other L - n residues (b of 0
    # residues is the N-terminal shift alone).
    b_rest = F.when(n == L, F.col("_nt")).otherwise(F.try_element_at(F.col("_b"), L - n))
    y = pep - b_rest
    ion = (
        F.when(valid & (F.col("FragmentType") == "b"), b)
        .when(valid & (F.col("FragmentType") == "c"), b + F.lit(M.NH3))
        .when(valid & (F.col("FragmentType") == "y"), y)
        .when(valid & (F.col("FragmentType") == "z"), y - F.lit(M.NH3) + F.lit(M.H))
    )
    loss = M.loss_mass(F.col("FragmentLossType"))
    out = df.withColumn("PrecursorMz", M.mz(pep, F.col("PrecursorCharge"))).withColumn(
        "FragmentMz", M.mz(ion - loss, F.col("FragmentCharge"))
    )
    extra = [c for c in ("PrecursorMz", "FragmentMz") if c not in lib.columns]
    return out.select(*lib.columns, *extra)


HEAVY_LABELS = {"K": 8.014199, "R": 10.008269}


def heavy_light(lib: DataFrame, labels: dict[str, float] = HEAVY_LABELS) -> DataFrame:
    """Each library row as channel ``light`` and, if its peptide has a labelled residue, again as
    channel ``heavy``, with recomputed m/z values that include the labels of its residues."""
    light = annotate_mz(lib)
    pep, n = F.col("StrippedPeptide"), F.col("FragmentNumber")
    part = F.when(F.col("FragmentType") == "b", F.substring(pep, F.lit(1), n)).otherwise(
        F.substring(pep, F.greatest(F.length(pep) - n, F.lit(0)) + 1, F.length(pep))
    )

    def label_mass(seq: Column) -> Column:
        return sum((F.lit(m) * (F.length(seq) - F.length(F.replace(seq, F.lit(r), F.lit("")))) for r, m in labels.items()), F.lit(0.0))

    heavy = label_mass(pep) > 0
    both = light.withColumn("channel", F.explode(F.when(heavy, F.array(F.lit("light"), F.lit("heavy"))).otherwise(F.array(F.lit("light")))))
    added = (F.col("channel") == "heavy").cast("double")
    return both.withColumns({
        "PrecursorMz": F.col("PrecursorMz") + added * label_mass(pep) / F.col("PrecursorCharge"),
        "FragmentMz": F.col("FragmentMz") + added * label_mass(part) / F.col("FragmentCharge"),
    })


# ---------------------------------------------------------------------------------------------
# Matching theoretical ions to measured peaks

MAX_PEAK_MZ = 2100.0
PPM = 20.0
BIN_WIDTH = 0.05


def catalog_shifts(psms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``shifts`` to distinct ``(peptide, modinfo)`` pairs: the catalog mass of each listed
    modification at its site. Carbamidomethyl is part of every C already; a modification the
    catalog lacks gives a NULL mass. Works by exploding the site lists and joining the catalog
    on the name, then regrouping per pair."""
    pairs = psms.select("peptide", "modinfo").distinct()
    sites = pairs.select("peptide", "modinfo", F.posexplode(notation.parse_site_list(F.col("modinfo"))).alias("k", "s"))
    cat = catalog.select(F.col("name").alias("_name"), F.col("mono_mass").alias("_mass"))
    joined = sites.join(cat, F.col("s.mod") == F.col("_name"), "left").select(
        "peptide", "modinfo", "k",
        F.struct(
            F.col("s.site").alias("site"),
            F.when(F.col("s.mod") == "Carbamidomethyl[C]", F.lit(0.0)).otherwise(F.col("_mass")).alias("mass"),
        ).alias("shift"),
    )
    grouped = joined.groupBy("peptide", "modinfo").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("k", "shift"))), lambda x: x["shift"]).alias("shifts")
    )
    return pairs.join(grouped, ["peptide", "modinfo"], "left").select(
        "peptide", "modinfo", F.coalesce("shifts", F.array().cast(f"array<{SHIFT_STRUCT}>")).alias("shifts")
    )


def psm_ions(psms: DataFrame, catalog: DataFrame, with_precursor: bool = True) -> DataFrame:
    """Theoretical b and y ions of each PSM (charges 1..min(2, charge)) and, with
    ``with_precursor``, the precursor ion ``M`` (number = length) at each charge 1..charge.
    ``psms`` needs ``spec, peptide, modinfo, charge``; ions carry the PSM's id, ``psm``."""
    psms = identified_psms(psms.select("spec", "peptide", "modinfo", "charge", *[c for c in psms.columns if c == "psm"]))
    shifted = with_masses(catalog_shifts(psms, catalog), F.col("peptide"), F.col("shifts"))
    base = psms.join(shifted, ["peptide", "modinfo"], "inner")
    sites = base.select("*", F.explode(cleavage_sites(F.col("_L"))).alias("site"))
    b = F.element_at("_b", F.col("site"))
    frag = sites.select(
        "psm", "spec",
        F.inline(F.array(
            F.struct(F.lit("b").alias("ion_type"), F.col("site").alias("number"), b.alias("mass")),
            F.struct(F.lit("y").alias("ion_type"), (F.col("_L") - F.col("site")).alias("number"), (F.col("_M") - b).alias("mass")),
        )),
        F.explode(F.sequence(F.lit(1), F.least(F.lit(2), F.col("charge")))).alias("ion_charge"),
    )
    out = frag
    if with_precursor:
        prec = base.where(F.col("charge") >= 1).select(
            "psm", "spec", F.lit("M").alias("ion_type"), F.col("_L").alias("number"), F.col("_M").alias("mass"),
            F.explode(F.sequence(F.lit(1), F.col("charge"))).alias("ion_charge"),
        )
        out = frag.unionByName(prec)
    return out.select(
        "psm", "spec", "ion_type", F.col("number").cast("int").alias("number"), F.col("ion_charge").cast("int").alias("charge"),
        M.mz(F.col("mass"), F.col("ion_charge")).alias("theoretical_mz"),
    )


def normalized_peaks(peaks: DataFrame, max_mz: float = MAX_PEAK_MZ) -> DataFrame:
    """Peaks up to ``max_mz``, intensities divided by the highest remaining peak of their
    spectrum ``(raw_name, scan)``."""
    kept = peaks.where(F.col("mz") <= max_mz)
    tops = kept.groupBy("raw_name", "scan").agg(F.max("intensity").alias("_top"))
    return kept.join(tops, ["raw_name", "scan"]).select(
        "raw_name", "scan", "mz", F.try_divide(F.col("intensity"), F.col("_top")).alias("intensity")
    )


def psm_run(spec: Column) -> Column:
    """Run name of a spectrum name: everything before its first '.'."""
    return F.substring_index(spec, ".", 1)


def match_peaks(ions: DataFrame, peaks: DataFrame, ppm: float = PPM, bin_width: float = BIN_WIDTH,
                dalton: float | None = None) -> DataFrame:
    """For each theoretical ion the nearest normalised peak of its spectrum within ``ppm`` of
    the theoretical m/z (inclusive; ties to the lower m/z). Unmatched ions get ``matched_mz``
    NULL and intensity 0; one peak may serve several ions.

    ``ions``: ``psm, spec, ion_type, number, charge, theoretical_mz``; ``peaks``: normalised
    ``raw_name, scan, mz, intensity``. Every m/z bin the tolerance window touches is probed. With
    ``dalton`` the tolerance is that absolute distance instead, and bins are at least as wide as its window, so
    that an ion probes two or three of them at any tolerance.
    """
    if dalton is not None:
        bin_width = max(bin_width, 2.0 * dalton)
    tol = F.col("theoretical_mz") * F.lit(ppm * 1e-6) if dalton is None else F.lit(float(dalton))
    key = ["psm", "spec", "ion_type", "number", "charge"]
    probes = ions.select(
        *key, "theoretical_mz",
        psm_run(F.col("spec")).alias("raw_name"),
        notation.spec_scan(F.col("spec")).alias("scan"),
        F.explode(
            F.sequence(
                F.floor((F.col("theoretical_mz") - tol) / bin_width).cast("long"),
                F.floor((F.col("theoretical_mz") + tol) / bin_width).cast("long"),
            )
        ).alias("bin"),
    )
    binned = peaks.select(
        "raw_name", "scan", F.floor(F.col("mz") / bin_width).cast("long").alias("bin"),
        F.col("mz").alias("_mz"), F.col("intensity").alias("_int"),
    )
    dist = F.abs(F.col("_mz") - F.col("theoretical_mz"))
    cand = probes.join(binned, ["raw_name", "scan", "bin"], "inner").where(dist <= tol)
    best = cand.groupBy(*key).agg(F.min(F.struct(dist.alias("d"), F.col("_mz").alias("mz"), F.col("_int").alias("i"))).alias("_best"))
    return ions.join(best, key, "left").select(
        *key, "theoretical_mz",
        F.col("_best.mz").alias("matched_mz"),
        F.coalesce(F.col("_best.i"), F.lit(0.0)).alias("intensity"),
    )
