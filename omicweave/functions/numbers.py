"""Column expressions for parsing numbers and detecting missing or invalid measurements."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, get, lit, nanvl, regexp_extract

from omicweave.functions.expressions import ColumnOrName, to_column

_DECIMAL_NUMBER = r"\A *([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?) *\z"


def parse_double(text: ColumnOrName) -> Column:
    """Parse a string as a finite double, returning null if it is invalid.

    Stricter than a cast, which also accepts ``NaN``, ``Infinity``, ``1d`` and hexadecimal forms.
    """
    number = regexp_extract(text, _DECIMAL_NUMBER, 1).try_cast("double")
    # Use an array to drop values that overflow to infinity without parsing the string twice.
    return get(array_remove(array_remove(array(number), math.inf), -math.inf), 0)


def null_if_nan(number: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return nanvl(number, lit(None))


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither NaN nor infinite. Returns null for null input."""
    return F.abs(number) < math.inf


def is_valid_intensity(intensity: ColumnOrName) -> Column:
    """Check that an intensity is finite and positive. Returns null for null input."""
    return to_column(intensity).between(math.ulp(0.0), sys.float_info.max)
