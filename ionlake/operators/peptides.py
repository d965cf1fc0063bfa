"""Peptide space: tryptic digestion, modification and charge expansion, site tables and notation
conversion.

Heavy per-peptide work (array building, site subsets) runs after a ``distinct`` at peptide
grain, so repeated peptides are expanded once. Digestion explodes each protein into pieces and
uses ``lead`` within the protein, which is linear in the protein length and needs no shuffle
beyond the one that grouped the protein.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ionlake.functions import notation

TRYPTIC_PIECE = r"[^KR]*[KR]|[^KR]+"

# Residue each built-in modification sits on.
MOD_RESIDUE = {
    "Carbamidomethyl[C]": "C",
    "Oxidation[M]": "M",
    "Phospho[S]": "S",
    "Phospho[T]": "T",
    "Phospho[Y]": "Y",
}

# Standard three-letter amino-acid names and their one-letter codes.
THREE_TO_ONE = {
    "Ala": "A", "Arg": "R", "Asn": "N", "Asp": "D", "Cys": "C", "Gln": "Q", "Glu": "E", "Gly": "G",
    "His": "H", "Ile": "I", "Leu": "L", "Lys": "K", "Met": "M", "Phe": "F", "Pro": "P", "Ser": "S",
    "Thr": "T", "Trp": "W", "Tyr": "Y", "Val": "V",
    "Xle": "L",  # leucine or isoleucine
}


def digest_proteins(proteins: DataFrame, missed_cleavages: int | Sequence[int] = (0, 1, 2),
                    min_len: int = 7, max_len: int = 33) -> DataFrame:
    """Every tryptic peptide of every protein: ``accession, start, mc, peptide``.

    The sequence is cut after every K and R (also before P); a tail without K or R is a piece.
    For piece i and each missed-cleavage count mc the peptide joins pieces i..i+mc when they
    exist. ``start`` is the 0-based offset. A single integer means exactly that many.
    """
    mcs = [missed_cleavages] if isinstance(missed_cleavages, int) else list(missed_cleavages)
    top = max(mcs)
    seq = F.regexp_replace("sequence", r"\s", "")
    pieces = proteins.select(
        "accession", F.posexplode(F.regexp_extract_all(seq, F.lit(TRYPTIC_PIECE), 0)).alias("i", "piece")
    )
    w = Window.partitionBy("accession").orderBy("i")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.col("piece")] + [F.lead("piece", k).over(w) for k in range(1, top + 1)]
    staged = pieces.select(
        "accession",
        F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)).cast("int").alias("start"),
        F.array(*cols).alias("_next"),
    )
    cands = F.array(
        *[
            F.struct(
                F.lit(mc).alias("mc"),
                F.when(F.element_at("_next", mc + 1).isNotNull(),
                       F.array_join(F.slice("_next", 1, mc + 1), "")).alias("peptide"),
            )
            for mc in mcs
        ]
    )
    out = staged.select("accession", "start", F.inline(cands))
    return out.where(
        F.col("peptide").isNotNull() & F.length("peptide").between(min_len, max_len)
    ).select("accession", "start", F.col("mc").cast("int").alias("mc"), "peptide")


def peptide_protein_map(digest: DataFrame) -> DataFrame:
    """For each digested peptide, the sorted distinct accessions that yield it."""
    return (
        digest.select("peptide", "accession").distinct()
        .groupBy("peptide")
        .agg(F.array_sort(F.collect_list("accession")).alias("proteins"))
        .select("peptide", "proteins", F.size("proteins").cast("int").alias("n_proteins"))
    )


def _positions(peptide: Column, residue: str) -> Column:
    return F.filter(F.sequence(F.lit(1), F.length(peptide)), lambda i: F.substring(peptide, i, 1) == residue)


def _mod_sites(peptide: Column, mod: str) -> Column:
    """``array<struct<site, mod>>`` of every place a modification can sit on."""
    if mod == "Acetyl[ProteinN-term]":
        places = F.array(F.lit(0))
    else:
        places = _positions(peptide, MOD_RESIDUE[mod])
    return F.transform(places, lambda i: notation.record(site=i.cast("int"), mod=F.lit(mod)))


def _by_site(sites: Column) -> Column:
    return F.array_sort(sites, lambda a, b: F.when(a["site"] < b["site"], -1).when(a["site"] > b["site"], 1).otherwise(0))


CHOICES_A_ROW = 4096


def choose_sites(df: DataFrame, sites: str, count: str, out: str) -> DataFrame:
    """One row for every way to take ``count`` elements of the array ``sites``, with those taken in ``out``.

    The ways are numbered, and each is built from its own number, so no row ever holds all of them:
    of the c ways to take k of m elements, c * k / m take the first one.
    """
    n, k = F.size(sites), F.col(count)
    steps = F.when(k > 0, F.sequence(F.lit(1), k)).otherwise(F.array().cast("array<int>"))
    ways = F.aggregate(steps, F.lit(1).cast("bigint"), lambda c, j: F.call_function("div", c * (n - k + j), j))
    counted = df.withColumn("_ways", F.when(k <= n, ways).otherwise(F.lit(0).cast("bigint"))).where("_ways > 0")
    size = F.lit(CHOICES_A_ROW).cast("bigint")
    blocks = counted.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_ways") - 1, size)))
    numbered = blocks.withColumn("_way", F.explode(F.sequence("_from", F.least(F.col("_from") + size, F.col("_ways")) - 1)))
    start = notation.record(way=F.col("_way"), ways=F.col("_ways"), left=k.cast("int"), seen=F.lit(0), taken=F.slice(sites, 1, 0))

    def step(s: Column, site: Column) -> Column:
        first = F.call_function("div", s["ways"] * s["left"], n - s["seen"])
        take = s["way"] < first
        return notation.record(
            way=F.when(take, s["way"]).otherwise(s["way"] - first),
            ways=F.when(take, first).otherwise(s["ways"] - first),
            left=s["left"] - take.cast("int"),
            seen=s["seen"] + 1,
            taken=F.when(take, F.array_append(s["taken"], site)).otherwise(s["taken"]),
        )

    return numbered.withColumn(out, F.aggregate(sites, start, step, lambda s: s["taken"])).drop("_ways", "_from", "_way")


def expand_modifications(peptides: DataFrame, mods: Mapping[str | tuple[str, ...], int] | None = None,
                         peptide_col: str = "peptide") -> DataFrame:
    """Every modified form of each distinct peptide.

    ``mods`` maps a modification to a count: -1 puts it on every site, 0 turns it off and k
    gives every subset of at most k sites (the empty one included); each variable modification
    multiplies the forms. A tuple of modifications shares one count, such as
    ``("Phospho[S]", "Phospho[T]", "Phospho[Y]"): 2`` for at most two phosphates. Default:
    carbamidomethyl on every C, oxidation on up to two M. Output: ``StrippedPeptide,
    ModifiedPeptide`` (canonical, wrapped in underscores), ``n_oxidations`` and the ``sites`` array.
    """
    mods = dict(mods) if mods is not None else {"Carbamidomethyl[C]": -1, "Oxidation[M]": 2}
    pooled = [((m,) if isinstance(m, str) else tuple(m), k) for m, k in mods.items()]
    df = peptides.select(F.col(peptide_col).alias("StrippedPeptide")).distinct()
    pep = F.col("StrippedPeptide")

    def places(names: tuple[str, ...]) -> Column:
        return F.concat(*[_mod_sites(pep, m) for m in names])

    fixed = [places(names) for names, k in pooled if k < 0]
    df = df.withColumn("sites", F.concat(F.array().cast(f"array<{notation.SITE_STRUCT}>"), *fixed))
    for names, k in pooled:
        if k > 0:
            df = df.withColumn("_places", places(names))
            df = df.withColumn("_count", F.explode(F.sequence(F.lit(0), F.least(F.lit(k), F.size("_places")))))
            df = choose_sites(df, "_places", "_count", "_taken").withColumn("sites", F.concat("sites", "_taken"))
    df = df.withColumn("sites", _by_site(F.col("sites")))
    n_ox = F.size(F.filter("sites", lambda s: s["mod"] == "Oxidation[M]")).cast("int")
    return df.select(
        "StrippedPeptide",
        notation.apply_sites(pep, F.col("sites")).alias("ModifiedPeptide"),
        n_ox.alias("n_oxidations"),
        "sites",
    )


def phosphosite_isomers(evidence: DataFrame, aliases: Mapping[str, str] = notation.ALIASES) -> DataFrame:
    """Every placing of the phosphates of each peptide seen phosphorylated: ``StrippedPeptide,
    ModifiedPeptide, modification`` and ``observed``, true for the forms that were seen.

    ``evidence`` has the peptide with marks in parentheses in ``modified_sequence``. The phosphates of a
    row are placed on all S, T and Y together; its oxidations and N-terminal acetyl stay where they are, and
    every C is carbamidomethylated. Rows without a phosphate, with any other mark, with two marks in one
    place or with brackets that do not match are left out.
    """
    parsed = evidence.select("modified_sequence").distinct().select(notation.parse_nested(F.col("modified_sequence")).alias("_p"))
    seen = parsed.where("_p IS NOT NULL").select(F.col("_p.peptide").alias("StrippedPeptide"), notation.named_sites(F.col("_p"), aliases).alias("_s"))
    plain = F.forall("_s", lambda s: s["mod"].isNotNull() & ~s["mod"].startswith("Carbamidomethyl"))
    single = F.size(F.array_distinct(F.transform("_s", lambda s: s["site"]))) == F.size("_s")
    seen = seen.where(F.coalesce(plain & single, F.lit(False))).select(
        "StrippedPeptide",
        _by_site(F.filter("_s", lambda s: s["mod"].startswith("Phospho"))).alias("_phosphates"),
        _by_site(F.filter("_s", lambda s: ~s["mod"].startswith("Phospho"))).alias("_others"),
    ).where(F.size("_phosphates") > 0).distinct()
    pep = F.col("StrippedPeptide")
    kinds = seen.groupBy("StrippedPeptide", "_others", F.size("_phosphates").alias("_count")).agg(
        F.collect_set("_phosphates").alias("_seen")
    )
    places = F.concat(*[_mod_sites(pep, m) for m in ("Phospho[S]", "Phospho[T]", "Phospho[Y]")])
    forms = choose_sites(kinds.withColumn("_places", _by_site(places)), "_places", "_count", "_taken")
    sites = _by_site(F.concat("_others", "_taken", _mod_sites(pep, "Carbamidomethyl[C]")))
    return forms.withColumn("_sites", sites).select(
        "StrippedPeptide",
        notation.apply_sites(pep, F.col("_sites")).alias("ModifiedPeptide"),
        notation.site_list_text(F.col("_sites")).alias("modification"),
        F.array_contains("_seen", F.col("_taken")).alias("observed"),
    )


def expand_charges(modpeps: DataFrame, charges: Sequence[int] = (2, 3)) -> DataFrame:
    """Distinct modified peptides crossed with the given charges."""
    return modpeps.select("ModifiedPeptide").distinct().select(
        "ModifiedPeptide", F.explode(F.array(*[F.lit(int(z)) for z in charges])).alias("PrecursorCharge")
    )


def extract_mod_sites(lib: DataFrame, brackets: str = "[]", aliases: Mapping[str, str] = notation.ALIASES) -> DataFrame:
    """Site table ``(ModifiedPeptide, StrippedPeptide, site, mod)`` of the distinct modified
    peptides; the mod is the model-side name (the bracket text when it has none). With ``brackets``
    other than ``[]``, marks may nest and use ``aliases``."""
    mp = lib.select("ModifiedPeptide").distinct()
    if brackets != "[]":
        parsed = mp.withColumn("_p", notation.parse_nested(F.col("ModifiedPeptide"), brackets)).where("_p IS NOT NULL")
        both = F.arrays_zip(notation.named_sites(F.col("_p"), aliases).alias("named"), F.col("_p.marks").alias("marks"))
        return parsed.select("ModifiedPeptide", F.col("_p.peptide").alias("StrippedPeptide"), F.explode(both).alias("m")).select(
            "ModifiedPeptide", "StrippedPeptide", F.col("m.named.site").alias("site"),
            F.coalesce("m.named.mod", "m.marks.mark").alias("mod"),
        )
    return mp.select(
        "ModifiedPeptide",
        notation.stripped(F.col("ModifiedPeptide")).alias("StrippedPeptide"),
        F.explode(notation.marks(F.col("ModifiedPeptide"))).alias("m"),
    ).select(
        "ModifiedPeptide",
        "StrippedPeptide",
        F.col("m.site").alias("site"),
        F.coalesce(F.col("m.mod"), F.regexp_replace(F.col("m.mark"), r"^\[|\]$", "")).alias("mod"),
    )


def apply_mod_sites(df: DataFrame, peptide: str = "peptide", modinfo: str = "modinfo", template: str | None = None,
                    names: Mapping[str, str] | None = None) -> DataFrame:
    """Add ``ModifiedPeptide``: a peptide with the marks of its ``site,Name[X];`` list, in canonical form or
    by a display ``template`` such as ``({mod})`` with other ``names`` (``{"Phospho": "ph"}``)."""
    return df.withColumn(
        "ModifiedPeptide", notation.apply_sites(F.col(peptide), notation.parse_site_list(F.col(modinfo)), template, names)
    )


def harmonize_notation(lib: DataFrame) -> DataFrame:
    """Current, legacy and digit notation of each distinct modified peptide; a modification
    the target notation cannot express gives NULL."""
    mp = lib.select("ModifiedPeptide").distinct()
    m = F.col("ModifiedPeptide")
    return mp.select("ModifiedPeptide", notation.to_current(m).alias("current"), notation.to_legacy(m).alias("legacy"),
                     notation.to_digit(m).alias("digit"))


def _three_to_one_map() -> Column:
    items = []
    for k, v in THREE_TO_ONE.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


SUBSTITUTION = r"^([A-Z][a-z]{2})->([A-Z][a-z]{2})\[(.*)\]$"


def apply_substitutions(df: DataFrame, peptide: str = "peptide", modinfo: str = "modinfo") -> DataFrame:
    """Rewrite peptides for residue substitutions such as ``1,Ala->Val[A];``.

    Each substitution replaces its residue by the one-letter code of the new amino acid and is
    removed from the list; an unknown name keeps the residue. Other entries stay in order. ``label`` joins site and bracketed
    residue of every original entry (``1A6M``).
    """
    sites = notation.parse_site_list(F.col(modinfo))
    t2o = _three_to_one_map()

    def is_sub(s: Column) -> Column:
        return s["mod"].rlike(SUBSTITUTION)

    subs = F.filter(sites, is_sub)
    new_pep = F.aggregate(
        subs,
        F.col(peptide),
        lambda acc, s: F.overlay(acc, F.coalesce(
            F.try_element_at(t2o, F.regexp_extract(s["mod"], SUBSTITUTION, 2)), F.substring(acc, s["site"], F.lit(1))
        ), s["site"], F.lit(1)),
    )
    kept = F.filter(sites, lambda s: ~is_sub(s))
    kept_text = F.array_join(
        F.transform(kept, lambda s: F.concat(s["site"].cast("string"), F.lit(","), s["mod"], F.lit(";"))), ""
    )
    label = F.array_join(
        F.transform(sites, lambda s: F.concat(s["site"].cast("string"), F.regexp_extract(s["mod"], r"\[([^\[\]]*)\]$", 1))),
        "",
    )
    return df.select(
        "spec",
        F.when(F.size(subs) > 0, new_pep).otherwise(F.col(peptide)).alias("peptide"),
        F.when(F.size(subs) > 0, kept_text).otherwise(F.col(modinfo)).alias("modinfo"),
        label.alias("label"),
    )
