"""Column expressions for parsing lines of delimited text into cells.

Spark's CSV reader requires one schema for all files in a scan and silently repairs malformed quoting.
Our input files each have their own column layout and malformed lines must be reported, so the files
are read as text and parsed here.

A cell may be enclosed in double quotes, with inner quotes doubled, and can then contain separators.
Backslashes, and quotes inside an unquoted cell, are treated as literal characters.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    length,
    lit,
    nullifzero,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from omicweave.functions.expressions import ColumnOrName, to_column


def split_csv_line(line: ColumnOrName, separator: str) -> Column:
    """Split a line into cells, preserving their quotes. Return null if a quoted cell is malformed."""
    line = to_column(line)
    sep_pattern = re.escape(separator)
    cell_pattern = rf'"(?:[^"]++|"")*+"|(?!")[^{sep_pattern}]*+'
    terminated_line = concat(line, lit(separator))
    return when(~line.contains('"'), split(line, sep_pattern)).when(
        terminated_line.rlike(rf"\A(?:(?:{cell_pattern}){sep_pattern})++\z"),
        regexp_extract_all(terminated_line, lit(f"({cell_pattern}){sep_pattern}"), 1),
    )


def unquote_cell(cell: Column) -> Column:
    """Unquote and unescape a cell. An empty cell becomes null, while ``""`` becomes an empty string."""
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).when(cell != "", cell)


def cell_at(cells: ColumnOrName, index: ColumnOrName | int) -> Column:
    """Return the unquoted cell at a zero-based index, or null if the index is null or out of bounds."""
    return unquote_cell(get(cells, index))


def header_index(header: ColumnOrName, name: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of a name in a header array, or null if absent."""
    return (nullifzero(array_position(header, name)) - 1).cast("int")
