"""Column expressions for molecular formulas and InChIKeys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    flatten,
    get,
    length,
    lit,
    log1p,
    substring,
    transform,
    when,
    zip_with,
)

from omicweave.functions.expressions import ColumnOrName, quote_identifier, to_column

# Mass of the most abundant isotope of each element in a plain formula, in daltons.
MONOISOTOPIC_MASSES = {
    "C": 12.0,
    "H": 1.00782503,
    "N": 14.00307401,
    "O": 15.99491462,
    "P": 30.973762,
    "S": 31.97207117,
}
# Mass gained in positive ion mode and lost in negative ion mode, in daltons.
PROTON_MASS = 1.007276
SKELETON_LENGTH = 14

_PLAIN_FORMULA = rf"\A(?:[{''.join(MONOISOTOPIC_MASSES)}][0-9]{{0,4}})++\z"
_INCHIKEY = r"\A[A-Z]{14}-[A-Z]{10}-[A-Z]\z"


def is_plain_formula(formula: ColumnOrName) -> Column:
    """Check that a formula contains only C, H, N, O, P and S with counts (no charges, brackets or metals)."""
    return to_column(formula).rlike(_PLAIN_FORMULA)


def atom_counts(formula_col: str) -> Column:
    """Count the atoms of each element in a formula column, in ``MONOISOTOPIC_MASSES`` order.

    Repeated symbols are summed, so ``CH3COOH`` equals ``C2H4O2``. Returns null unless the formula is plain.
    """
    count_exprs = [
        f"aggregate(regexp_extract_all({quote_identifier(formula_col)}, '{symbol}([0-9]*)', 1), 0L,"
        " (atoms, digits) -> atoms + IF(digits = '', 1, try_cast(digits AS INT)))"
        for symbol in MONOISOTOPIC_MASSES
    ]
    return when(
        is_plain_formula(quote_identifier(formula_col)),
        expr(f"array({', '.join(count_exprs)})"),
    )


def monoisotopic_mass(formula_col: str) -> Column:
    """Compute the monoisotopic mass from a formula column. Returns null unless the formula is plain."""
    masses = lit(list(MONOISOTOPIC_MASSES.values()))
    mass_per_element = zip_with(
        atom_counts(formula_col), masses, lambda count, mass: count * mass
    )
    return aggregate(mass_per_element, lit(0.0), lambda total, mass: total + mass)


def is_inchikey(key: ColumnOrName) -> Column:
    """Check that a string exactly matches the InChIKey format of 14-10-1 uppercase letters."""
    return to_column(key).rlike(_INCHIKEY)


def inchikey_skeleton(key: ColumnOrName) -> Column:
    """Return the first block of an InChIKey, which stereoisomers share, or null if the string is too short."""
    return when(length(key) >= SKELETON_LENGTH, substring(key, 1, SKELETON_LENGTH))


def formula_features(formula_col: str) -> Column:
    """Build the feature vector for a plain formula: each element's count, log count and ratio to carbon."""

    def build_features(counts: Column) -> Column:
        smoothed_carbon_count = get(counts, 0) + 1
        return flatten(
            transform(counts, lambda n: array(n, log1p(n), n / smoothed_carbon_count))
        )

    # Wrap the counts in an array so they can be reused without parsing the formula again.
    return flatten(transform(array(atom_counts(formula_col)), build_features))
