"""Monoisotopic masses of residues, elements, modifications and neutral losses, and the small
column helpers that turn them into m/z. Ladders and annotations built from them live in
:mod:`ionlake.operators.ions`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published monoisotopic residue masses (C bare, without carbamidomethyl).
RESIDUE_MASS = {
    "A": 71.0371138, "C": 103.0091844, "D": 115.0269429, "E": 129.042593, "F": 147.0684139,
    "G": 57.0214637, "H": 137.0589118, "I": 113.0840639, "K": 128.094963, "L": 113.0840639,
    "M": 131.0404846, "N": 114.0429274, "P": 97.0527638, "Q": 128.0585774, "R": 156.101111,
    "S": 87.0320284, "T": 101.0476784, "V": 99.0684139, "W": 186.0793129, "Y": 163.0633285,
}

# Element and particle masses.
PROTON = 1.0072766
H = 1.0078250321
O = 15.9949146221
N = 14.0030740052
H2O = H * 2 + O
NH3 = N + H * 3

# Modification mass shifts of the supported modifications.
MOD_MASS = {
    "Carbamidomethyl[C]": 57.0214637,
    "Oxidation[M]": 15.9949146221,
    "Phospho[S]": 79.966331,
    "Phospho[T]": 79.966331,
    "Phospho[Y]": 79.966331,
    "Acetyl[ProteinN-term]": 42.010565,
}

# Neutral losses of fragment ions by library loss name (NULL for other names).
LOSS_MASS = {"noloss": 0.0, "NH3": NH3, "H2O": H2O, "H3PO4": 97.976896}

CARBAMIDOMETHYL = MOD_MASS["Carbamidomethyl[C]"]


def _map_literal(d: dict) -> Column:
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def residue_mass_map() -> Column:
    return _map_literal(RESIDUE_MASS)


def loss_mass(loss_type: Column) -> Column:
    """Mass of a library loss type; NULL for a name without a known mass."""
    return F.try_element_at(_map_literal(LOSS_MASS), loss_type)


def mz(mass: Column, charge: Column) -> Column:
    return mass / charge + F.lit(PROTON)


