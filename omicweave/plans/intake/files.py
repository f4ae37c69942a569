"""Header validation, line parsing and quarantine for a directory tree of input files.

Each file's header is reduced to a few column positions and joined to its lines, so files with
different layouts are parsed in the same job and a large file is parsed by many tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    expr,
    get,
    inline,
    min_by,
    struct,
    transform,
    when,
)

from omicweave.functions.cells import (
    cell_at,
    header_index,
    split_csv_line,
    unquote_cell,
)
from omicweave.functions.expressions import (
    literal_column,
    prevent_inlining,
    map_literal_values,
    named_columns,
    is_in,
)
from omicweave.functions.text import replace_prefix
from omicweave.operators.joins import skew_join
from omicweave.plans.intake.formats import KNOWN_FORMATS, PROTEIN_GROUPS, FileFormat
from omicweave.plans.proteomics.groups import (
    INTENSITY_HEADER_PREFIX,
    SAMPLE_HEADER_PREFIX,
)
from omicweave.sources import filesystem
from omicweave.sources.lines import list_files, read_lines
from omicweave.sources.scratch import materialize
from omicweave.sources.tables import write_table

FILE_KEY = ["folder", "file_name"]


def read_directory_lines(
    spark: SparkSession, root: str, file_names: Sequence[str] = ()
) -> DataFrame:
    """Read the lines of the files under ``root``. The ``folder`` column is relative to ``root``."""
    return _add_folder_and_file_name(read_lines(spark, root, file_names), root)


def read_headers(lines: DataFrame, formats: Sequence[FileFormat]) -> DataFrame:
    """Return the parsed ``header`` of each file that has a header line, or null if that line is malformed."""
    candidates = lines.filter(f"line_no <= {max(fmt.header_line for fmt in formats)}")
    return (
        candidates.filter(col("line_no") == _header_line(formats))
        .groupBy(*FILE_KEY)
        .agg(_first_line_text(lines))
        .select(
            *FILE_KEY, transform(_parse_cells(formats), unquote_cell).alias("header")
        )
    )


def read_preambles(lines: DataFrame, kind: FileFormat) -> DataFrame:
    """Return each file's ``preamble``: the cells of each line before the header, null if missing or malformed."""
    preamble_lines = lines.filter(is_in("file_name", kind.file_names)).filter(
        f"line_no < {kind.header_line}"
    )
    parsed_lines = (
        preamble_lines.groupBy(*FILE_KEY, "line_no")
        .agg(_first_line_text(lines))
        .withColumn("cells", _parse_cells([kind]))
    )
    cells_by_line_sql = ", ".join(
        f"max(cells) FILTER (WHERE line_no = {line_no})"
        for line_no in range(1, kind.header_line)
    )
    return parsed_lines.groupBy(*FILE_KEY).agg(
        *named_columns(preamble=f"array({cells_by_line_sql})")
    )


def parse_header_samples() -> Column:
    """Return the samples declared in ``header``, each with the name and position of its intensity column."""

    def build_sample_struct(name: Column) -> Column:
        intensity_column = replace_prefix(
            name, SAMPLE_HEADER_PREFIX, INTENSITY_HEADER_PREFIX
        )
        return struct(
            replace_prefix(name, SAMPLE_HEADER_PREFIX, "").alias("sample_name"),
            intensity_column.alias("intensity_column"),
            header_index("header", intensity_column).alias("intensity_position"),
        )

    sample_headers = F.filter(
        "header", lambda name: name.startswith(SAMPLE_HEADER_PREFIX)
    )
    return transform(array_distinct(sample_headers), build_sample_struct)


def discover_samples(lines: DataFrame) -> DataFrame:
    """Return the samples of every protein group file, even if its header is missing required columns."""
    return read_headers(lines, [PROTEIN_GROUPS]).select(
        "folder", inline(parse_header_samples())
    )


def check_headers(
    lines: DataFrame, formats: Sequence[FileFormat] = KNOWN_FORMATS
) -> DataFrame:
    """Validate headers, returning one row per file with its ``header``, ``missing_columns`` and ``status``."""
    required_by_file = {
        name: fmt.required for fmt in formats for name in fmt.file_names
    }
    files_with_samples = [
        name for fmt in formats if fmt.has_samples for name in fmt.file_names
    ]
    missing_required = "transform(filter(required, names -> NOT arrays_overlap(names, array_compact(header))), names -> names[0])"
    missing_intensity = (
        "filter(samples, sample -> sample.intensity_position IS NULL).intensity_column"
    )
    status = (
        "CASE WHEN required IS NULL THEN 'unknown_file' WHEN header IS NULL THEN 'no_header'"
        " WHEN size(missing_columns) > 0 THEN 'missing_columns' ELSE 'ok' END"
    )
    return (
        lines.select(*FILE_KEY)
        .distinct()
        .join(read_headers(lines, formats), FILE_KEY, "left")
        .withColumns(
            {
                "required": map_literal_values("file_name", required_by_file),
                "samples": when(
                    is_in("file_name", files_with_samples), parse_header_samples()
                ),
            }
        )
        .select(
            "*",
            *named_columns(
                missing_columns=f"sort_array(flatten(array_compact(array({missing_required}, {missing_intensity}))))"
            ),
        )
        .select(
            *FILE_KEY,
            *named_columns(status=status),
            "missing_columns",
            "header",
            "samples",
        )
    )


def validate_files(
    lines: DataFrame, formats: Sequence[FileFormat] = KNOWN_FORMATS
) -> DataFrame:
    """Return each file's status, missing columns, and counts of total, malformed and short data lines."""
    width_counts = (
        _filter_data_lines(lines, formats)
        .groupBy(*FILE_KEY, array_size(_parse_cells(formats)).alias("width"))
        .agg(*named_columns(n="count(*)"))
    )

    def count_lines_expr(condition: str) -> str:
        return f"coalesce(sum(n) FILTER (WHERE header_width IS NOT NULL AND ({condition})), 0)"

    files = check_headers(lines, formats).select(
        "*", *named_columns(header_width="array_size(header)")
    )
    return (
        files.join(width_counts, FILE_KEY, "left")
        .groupBy(*FILE_KEY, "status", "missing_columns")
        .agg(
            *named_columns(
                n_lines=count_lines_expr("true"),
                n_broken=count_lines_expr("width IS NULL OR width > header_width"),
                n_short=count_lines_expr("width < header_width"),
            )
        )
    )


def validate_tree(spark: SparkSession, root: str) -> DataFrame:
    """Run ``validate_files`` on all files under ``root``, including empty files."""
    placeholder_lines = list_files(spark, root).selectExpr(
        "file_path", "0 AS line_no", "'' AS line_text"
    )
    return validate_files(
        _add_folder_and_file_name(
            read_lines(spark, root).union(placeholder_lines), root
        )
    )


class ParsedFiles:
    """The files of one format, parsed into the requested columns.

    ``columns`` maps each output column to its accepted header names, in order of preference. A column
    that is missing from a file is null.
    """

    def __init__(
        self, lines: DataFrame, kind: FileFormat, columns: Mapping[str, Sequence[str]]
    ):
        lines = lines.filter(is_in("file_name", kind.file_names))
        positions = transform(
            literal_column(list(columns.values())),
            lambda aliases: get(
                array_compact(
                    transform(aliases, lambda name: header_index("header", name))
                ),
                0,
            ),
        )
        self._files = materialize(
            check_headers(lines, [kind]).withColumn("positions", positions)
        )
        problem = "CASE WHEN cells IS NULL THEN 'bad_quoting' WHEN size(cells) > width THEN 'too_many_cells' END"
        self._lines = (
            skew_join(_filter_data_lines(lines, [kind]), self.accepted(), FILE_KEY)
            .withColumn("cells", prevent_inlining(_parse_cells([kind])))
            .withColumn(
                "values",
                transform("positions", lambda position: cell_at("cells", position)),
            )
            .select(
                "*",
                *named_columns(
                    problem=problem,
                    **{name: f"values[{index}]" for index, name in enumerate(columns)},
                ),
            )
        )

    def accepted(self) -> DataFrame:
        """Return the files with a valid header. ``named_positions`` gives each ``name`` and its first ``position``."""
        position_struct = "named_struct('name', name, 'position', int(array_position(header, name)) - 1)"
        named_positions = f"transform(array_distinct(array_compact(header)), name -> {position_struct}) AS named_positions"
        valid_files = self._files.filter("status = 'ok'")
        return valid_files.selectExpr(
            *FILE_KEY, "size(header) AS width", "positions", "samples", named_positions
        )

    def reject(self, condition: str, reason: str) -> None:
        """Mark lines matching a SQL condition for quarantine. Lines already rejected keep their original reason."""
        self._lines = self._lines.withColumn(
            "problem", coalesce("problem", when(expr(condition), reason))
        )

    def rows(self) -> DataFrame:
        """Return the valid lines of accepted files: the requested columns, all ``cells`` and the file's ``samples``."""
        return self._lines.filter("problem IS NULL")

    def write_quarantine(self, output_folder: str) -> None:
        """Write rejected files (null ``line_no``) and lines, with the reason, to ``<output_folder>/quarantine``."""
        rejected_files = self._files.filter("status != 'ok'").selectExpr(
            *FILE_KEY, "status AS reason", "missing_columns"
        )
        rejected_lines = self._lines.filter("problem IS NOT NULL").selectExpr(
            *FILE_KEY, "problem AS reason", "line_no", "line_text"
        )
        write_table(
            rejected_files.unionByName(rejected_lines, allowMissingColumns=True),
            output_folder,
            "quarantine",
        )


def _add_folder_and_file_name(lines: DataFrame, root: str) -> DataFrame:
    start_index = filesystem.depth(lines.sparkSession, root) + 2
    # Paths are percent-encoded URIs. Escape plus signs first so that url_decode doesn't turn them into spaces.
    parts = "split(url_decode(replace(parse_url(file_path, 'PATH'), '+', '%2B')), '/')"
    return lines.select("*", *named_columns(parts=parts)).selectExpr(
        f"array_join(slice(parts, {start_index}, greatest(size(parts) - {start_index}, 0)), '/') AS folder",
        "element_at(parts, -1) AS file_name",
        "line_no",
        "line_text",
    )


def _first_line_text(lines: DataFrame) -> Column:
    """Aggregate duplicate lines to the text with the lowest ``row_id``, or the minimum text without that column."""
    return min_by(
        "line_text", "row_id" if "row_id" in lines.columns else "line_text"
    ).alias("line_text")


def _header_line(formats: Sequence[FileFormat]) -> Column:
    return map_literal_values(
        "file_name",
        {name: fmt.header_line for fmt in formats for name in fmt.file_names},
    )


def _filter_data_lines(lines: DataFrame, formats: Sequence[FileFormat]) -> DataFrame:
    return lines.filter("line_text != ''").filter(
        col("line_no") > _header_line(formats)
    )


def _parse_cells(formats: Sequence[FileFormat]) -> Column:
    split_exprs = []
    for separator in dict.fromkeys(fmt.separator for fmt in formats):
        file_names = [
            name
            for fmt in formats
            if fmt.separator == separator
            for name in fmt.file_names
        ]
        split_exprs.append(
            when(is_in("file_name", file_names), split_csv_line("line_text", separator))
        )
    return coalesce(*split_exprs)
