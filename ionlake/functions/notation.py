"""Column expressions for the notations of modified peptides.

A modified peptide is written in one of three forms:

* current (canonical): ``_C[Carbamidomethyl (C)]DM[Oxidation (M)]EDER_``, N-terminal marks follow
  the leading underscore, ``S[Phospho (STY)]``, ``_[Acetyl (Protein N-term)]...``;
* legacy: ``C[Carbamidomethyl]`` and ``M[Oxidation]`` only;
* digit: ``CD1EDER``, where 1 is oxidised M, 2/3/4 are phospho S/T/Y and C is always
  carbamidomethylated.

Models and their request files use a site list instead: ``1,Carbamidomethyl[C];3,Oxidation[M];``
where the site is the number of residues before the mark (0 = N-terminus).

Everything here is a native Spark expression, evaluated per row inside whole-stage stages; jobs
apply them at peptide grain (after a ``distinct``) where they can.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MARK_PATTERN = r"\[[^\]]*\]"


SITE_STRUCT = "struct<site:int,mod:string>"

# Residues that a modification named without its residue can sit on ('' is the N-terminus).
MOD_PLACES = {"Carbamidomethyl": ("C",), "Oxidation": ("M",), "Phospho": ("S", "T", "Y"), "Acetyl": ("",)}

# Short names that search tools write for the same modifications.
ALIASES = {"ph": "Phospho", "phos": "Phospho", "ox": "Oxidation", "oxi": "Oxidation", "ac": "Acetyl"}


def record(**fields: Column) -> Column:
    """A struct with the given field names, built with explicit names so that the names hold
    inside higher-order functions and next to generators."""
    args = []
    for name, value in fields.items():
        args += [F.lit(name), value]
    return F.named_struct(*args)


def core(modified_peptide: Column) -> Column:
    """The modified peptide without its outer underscores."""
    return F.regexp_replace(modified_peptide, r"^_|_$", "")


def stripped(modified_peptide: Column) -> Column:
    """Residue letters only: underscores and bracketed marks removed."""
    return F.regexp_replace(core(modified_peptide), MARK_PATTERN, "")


def _model_name(mark: Column, residue: Column, site: Column) -> Column:
    text = F.regexp_replace(mark, r"^\[|\]$", "")
    return (
        F.when(text.isin("Carbamidomethyl (C)", "Carbamidomethyl") & (residue == "C"),
               F.lit("Carbamidomethyl[C]"))
        .when(text.isin("Oxidation (M)", "Oxidation") & (residue == "M"), F.lit("Oxidation[M]"))
        .when((text == "Phospho (STY)") & residue.isin("S", "T", "Y"),
              F.concat(F.lit("Phospho["), residue, F.lit("]")))
        .when((text == "Acetyl (Protein N-term)") & (site == 0), F.lit("Acetyl[ProteinN-term]"))
    )


def marks(modified_peptide: Column) -> Column:
    """Array of ``struct<site, residue, mark, mod>``, one per bracketed mark, in text order.

    ``site`` counts the residues before the mark, ``residue`` is the marked residue ('' at the
    N-terminus), ``mark`` the bracket text and ``mod`` the model-side name (NULL when the mark is
    not one of the supported modifications).
    """
    c = core(modified_peptide)
    chunks = F.split(c, MARK_PATTERN)
    found = F.regexp_extract_all(c, F.lit("(" + MARK_PATTERN + ")"), 1)

    def one(m: Column, k: Column) -> Column:
        before = F.array_join(F.slice(chunks, 1, k + 1), "")
        site = F.length(before)
        residue = F.substring(before, -1, 1)
        return record(site=site.cast("int"), residue=residue, mark=m, mod=_model_name(m, residue, site))

    return F.transform(found, one)


def resolved_aliases(aliases: Mapping[str, str]) -> dict[str, str]:
    """Lower-case names with the modification each stands for. An alias may point to another one;
    aliases that only point to each other, or to no modification, are an error."""
    steps = {k.lower(): v for k, v in aliases.items()}
    known = {m.lower(): m for m in MOD_PLACES}
    out = dict(known)
    for name in steps:
        at, seen = name, set()
        while at not in known:
            if at in seen or at not in steps:
                raise ValueError(f"alias {name!r} leads to no modification")
            seen.add(at)
            at = steps[at].lower()
        out[name] = known[at]
    return out


def parse_nested(text: Column, brackets: str = "()") -> Column:
    """``struct<peptide, marks: array<struct<site, mark>>>`` of a peptide whose marks stand in the given
    pair of brackets and may hold such brackets themselves, as in ``_(ac)AM(Oxidation (M))K_``.

    One pass over the characters counts the open brackets. NULL when the brackets do not match or
    anything but letters is left outside them.
    """
    opening, closing = brackets
    start = record(peptide=F.lit(""), depth=F.lit(0), mark=F.lit(""),
                   marks=F.array().cast("array<struct<site:int,mark:string>>"))

    def step(s: Column, c: Column) -> Column:
        inside = s["depth"] > 0
        depth = s["depth"] + F.when(c == opening, 1).when(c == closing, -1).otherwise(0)
        closed = inside & (depth == 0)
        mark = record(site=F.length(s["peptide"]).cast("int"), mark=s["mark"])
        return record(
            peptide=F.when(inside | (depth > 0) | (c == "_"), s["peptide"]).otherwise(F.concat(s["peptide"], c)),
            depth=depth,
            mark=F.when(inside & ~closed, F.concat(s["mark"], c)).otherwise(F.lit("")),
            marks=F.when(closed, F.array_append(s["marks"], mark)).otherwise(s["marks"]),
        )

    return F.aggregate(
        F.split(text, ""), start, step,
        lambda s: F.when((s["depth"] == 0) & s["peptide"].rlike("^[A-Za-z]+$"), record(peptide=s["peptide"], marks=s["marks"])),
    )


def named_sites(parsed: Column, aliases: Mapping[str, str] = ALIASES) -> Column:
    """Sites with model-side modification names from :func:`parse_nested`. Names count in any case, as an
    alias or with their residues behind them (``Oxidation (M)``); ``mod`` is NULL for any other mark and
    for a modification on a residue it cannot sit on."""
    known = F.create_map(*[F.lit(x) for pair in resolved_aliases(aliases).items() for x in pair])

    def one(m: Column) -> Column:
        name = F.try_element_at(known, F.lower(F.trim(F.regexp_replace(m["mark"], r"\s*\(.*\)\s*$", ""))))
        residue = F.when(m["site"] == 0, F.lit("")).otherwise(F.substring(parsed["peptide"], m["site"], F.lit(1)))
        mod = None
        for family, residues in MOD_PLACES.items():
            fits = (name == family) & residue.isin(*residues)
            text = F.lit("Acetyl[ProteinN-term]") if residues == ("",) else F.concat(F.lit(family + "["), residue, F.lit("]"))
            mod = F.when(fits, text) if mod is None else mod.when(fits, text)
        return record(site=m["site"], mod=mod)

    return F.transform(parsed["marks"], one)


def has_only_supported(marks_col: Column) -> Column:
    """True when every mark is a supported modification."""
    return F.forall(marks_col, lambda m: m["mod"].isNotNull())


def site_list_text(marks_col: Column) -> Column:
    """``site,Name[X];`` entries in increasing site order ('' when unmodified)."""
    ordered = F.array_sort(
        marks_col,
        lambda a, b: F.when(a["site"] < b["site"], -1).when(a["site"] > b["site"], 1).otherwise(0),
    )
    return F.array_join(
        F.transform(ordered, lambda m: F.concat(m["site"].cast("string"), F.lit(","), m["mod"], F.lit(";"))),
        "",
    )


def parse_site_list(text: Column) -> Column:
    """Parse ``site,Name[X];...`` into ``array<struct<site:int, mod:string>>`` in text order."""
    entries = F.filter(F.split(F.coalesce(text, F.lit("")), ";"), lambda e: F.length(F.trim(e)) > 0)
    return F.transform(
        entries,
        lambda e: record(
            site=F.regexp_extract(e, r"^\s*(-?\d+)\s*,", 1).try_cast("int"),
            mod=F.regexp_extract(e, r"^\s*-?\d+\s*,(.*)$", 1),
        ),
    )


def mod_display(mod: Column, template: str | None = None, names: Mapping[str, str] | None = None) -> Column:
    """Bracket text of a model-side modification name: in the current notation, or by a ``template`` in
    which ``{mod}`` stands for the name and ``{aa}`` for its residue, such as ``({mod})``. ``names`` gives
    other names to show, such as ``{"Phospho": "ph"}``."""
    name = F.regexp_extract(mod, r"^(.*)\[([^\[\]]*)\]$", 1)
    target = F.regexp_extract(mod, r"^(.*)\[([^\[\]]*)\]$", 2)
    if template is not None:
        shown = F.when(name != "", name).otherwise(mod)
        if names:
            shown = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), shown), shown)
        return F.replace(F.replace(F.lit(template), F.lit("{aa}"), target), F.lit("{mod}"), shown)
    return (
        F.when(name == "Phospho", F.lit("[Phospho (STY)]"))
        .when(mod == "Acetyl[ProteinN-term]", F.lit("[Acetyl (Protein N-term)]"))
        .when(name != "", F.concat(F.lit("["), name, F.lit(" ("), target, F.lit(")]")))
        .otherwise(F.concat(F.lit("["), mod, F.lit("]")))
    )


def apply_sites(peptide: Column, sites: Column, template: str | None = None,
                names: Mapping[str, str] | None = None) -> Column:
    """Modified peptide from a stripped peptide and parsed site list: canonical, or with marks in the
    form of ``template`` and ``names`` (see :func:`mod_display`).

    Each site's marks follow the residue at that site (the leading underscore for site 0) in
    site-list order. The marks are inserted by one fold over the sites sorted from the last
    position to the first, so earlier insertions never shift later ones.
    """
    n = F.length(peptide)
    valid = F.filter(sites, lambda s: s["site"].between(0, n + 1))
    indexed = F.transform(valid, lambda s, k: record(site=s["site"], k=k, text=mod_display(s["mod"], template, names)))
    ordered = F.array_sort(
        indexed,
        lambda a, b: F.when(a["site"] > b["site"], -1).when(a["site"] < b["site"], 1)
        .when(a["k"] > b["k"], -1).when(a["k"] < b["k"], 1).otherwise(0),
    )
    wrapped = F.concat(F.lit("_"), peptide, F.lit("_"))
    return F.aggregate(ordered, wrapped, lambda acc, s: F.overlay(acc, s["text"], s["site"] + 2, F.lit(0)))


# Supported marks in the current and legacy notations, as regular expressions on the residue
# and its bracket.
_CAM = r"C\[Carbamidomethyl(?: \(C\))?\]"
_OX = r"M\[Oxidation(?: \(M\))?\]"
_PHOSPHO = r"([STY])\[Phospho \(STY\)\]"
_ACETYL = r"^\[Acetyl \(Protein N-term\)\]"


def _has_mark(c: Column) -> Column:
    return c.contains("[")


def to_current(modified_peptide: Column) -> Column:
    """Current notation; legacy marks of the supported modifications are rewritten. NULL when a
    mark outside carbamidomethyl C, oxidised M, phospho S/T/Y and N-terminal acetyl occurs."""
    c = core(modified_peptide)
    rest = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(c, _CAM, "C"), _OX, "M"), _PHOSPHO, "$1"), _ACETYL, "")
    cur = F.regexp_replace(F.regexp_replace(c, r"C\[Carbamidomethyl\]", "C[Carbamidomethyl (C)]"), r"M\[Oxidation\]", "M[Oxidation (M)]")
    return F.when(~_has_mark(rest), F.concat(F.lit("_"), cur, F.lit("_")))


def to_legacy(modified_peptide: Column) -> Column:
    """Legacy notation, or NULL when a mark other than carbamidomethyl C or oxidised M occurs."""
    c = core(modified_peptide)
    rest = F.regexp_replace(F.regexp_replace(c, _CAM, "C"), _OX, "M")
    leg = F.regexp_replace(F.regexp_replace(c, r"C\[Carbamidomethyl \(C\)\]", "C[Carbamidomethyl]"), r"M\[Oxidation \(M\)\]", "M[Oxidation]")
    return F.when(~_has_mark(rest), F.concat(F.lit("_"), leg, F.lit("_")))


def to_digit(modified_peptide: Column) -> Column:
    """Digit notation, or NULL when a mark outside carbamidomethyl C, oxidised M and phospho
    S/T/Y occurs (N-terminal acetyl included)."""
    c = core(modified_peptide)
    d = F.regexp_replace(F.regexp_replace(c, _CAM, "C"), _OX, "1")
    d = F.regexp_replace(F.regexp_replace(F.regexp_replace(d, r"S\[Phospho \(STY\)\]", "2"), r"T\[Phospho \(STY\)\]", "3"), r"Y\[Phospho \(STY\)\]", "4")
    return F.when(~_has_mark(d), d)


def from_digit(seq: Column) -> Column:
    """Canonical modified peptide from digit notation."""
    s = seq
    # C first: none of the inserted bracket texts below contains a C or a digit.
    s = F.replace(s, F.lit("C"), F.lit("C[Carbamidomethyl (C)]"))
    s = F.replace(s, F.lit("1"), F.lit("M[Oxidation (M)]"))
    s = F.replace(s, F.lit("2"), F.lit("S[Phospho (STY)]"))
    s = F.replace(s, F.lit("3"), F.lit("T[Phospho (STY)]"))
    s = F.replace(s, F.lit("4"), F.lit("Y[Phospho (STY)]"))
    return F.concat(F.lit("_"), s, F.lit("_"))


def precursor_id(modified_peptide: Column, charge: Column) -> Column:
    """Packed precursor id ``_PEPTIDE_.2``."""
    return F.concat(modified_peptide, F.lit("."), charge.cast("string"))


def spec_charge(spec: Column) -> Column:
    """Charge from a spectrum name ``run.scan.scan.charge.0.dta`` (third field from the end)."""
    parts = F.split(spec, r"\.")
    return F.when(F.size(parts) >= 3, F.element_at(parts, -3)).try_cast("int")


def spec_scan(spec: Column) -> Column:
    """Scan number from a spectrum name (fourth field from the end)."""
    parts = F.split(spec, r"\.")
    return F.when(F.size(parts) >= 4, F.element_at(parts, -4)).try_cast("int")


def missed_cleavages(peptide: Column) -> Column:
    """Number of K and R, less one when the peptide ends in K or R and is longer than one."""
    kr = F.length(peptide) - F.length(F.regexp_replace(peptide, "[KR]", ""))
    ends = (F.length(peptide) > 1) & F.substring(peptide, -1, 1).isin("K", "R")
    return (kr - F.when(ends, 1).otherwise(0)).cast("int")


def oxidation_count(modified_peptide: Column) -> Column:
    """Occurrences of 'M[Oxidation' (current and legacy notation)."""
    return F.regexp_count(modified_peptide, F.lit(r"M\[Oxidation")).cast("int")
