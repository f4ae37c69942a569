"""Column expressions for missing-value markers, name normalization and delimited lists."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat,
    lit,
    lower,
    split,
    substr,
    trim,
    when,
)

from omicweave.functions.expressions import ColumnOrName, to_column

# Missing-value markers used in instrument exports. Matches the default NA values in pandas.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_present(text: ColumnOrName) -> Column:
    """Check that a cell is neither null nor a missing-value marker. Never returns null."""
    text = to_column(text)
    return text.isNotNull() & ~text.isin(*MISSING_TOKENS)


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace a cell with null if it exactly matches a missing-value marker."""
    text = to_column(text)
    return when(~text.isin(*MISSING_TOKENS), text)


def normalize_name(text: ColumnOrName) -> Column:
    """Normalize a name for comparison by trimming spaces and applying Unicode lowercasing."""
    return lower(trim(text))


def split_list(cell: ColumnOrName, separator: str = ";") -> Column:
    """Split a delimited cell into untrimmed tokens, keeping empty and duplicate ones. Returns null if missing."""
    return split(null_if_missing(cell), re.escape(separator))


def distinct_tokens(cell: ColumnOrName, separator: str = ";") -> Column:
    """Return the distinct non-empty tokens of a delimited cell in order of appearance, or null if missing."""
    return array_distinct(array_remove(split_list(cell, separator), ""))


def replace_prefix(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace the prefix ``old`` with ``new``. Returns null if the string does not start with ``old``."""
    text = to_column(text)
    return when(text.startswith(old), concat(lit(new), substr(text, lit(len(old) + 1))))
