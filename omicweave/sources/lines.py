"""Readers for text files with line numbers, and for delimited files whose header follows a preamble.

Large files are read in parallel, in blocks (input splits). A first pass only counts the lines in each block. A line's
number is then its position in its block plus the line count of the file's preceding blocks, so the lines themselves are
never copied, shuffled or sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, transform, when

from omicweave.functions.cells import split_csv_line, unquote_cell
from omicweave.functions.expressions import named_columns
from omicweave.functions.text import null_if_missing
from omicweave.operators.joins import (
    materialize_join_side,
    hint_join_by_size,
    total_bytes_expr,
)
from omicweave.operators.ordered import add_row_numbers
from omicweave.operators.reshape import require_columns, union_all
from omicweave.sources.scratch import materialize, materialize_observed

PARTITION_BY_FILE = "PARTITION BY file_path"

_BLOCK_ID_EXPR = "xxhash64(file_path, block) AS block_id"


class LineScan:
    """A text scan with line numbers. Line endings may be any mix of LF, CRLF and CR.

    ``lines`` has ``file_path``, ``line_no`` (1-based), ``line_text``, the scan's other columns and the columns defined
    by ``block_exprs``, which are SQL expressions over ``blocks``. ``blocks`` has one row per block, with ``n_rows``,
    the offset ``shift`` that converts a ``serial`` to a line number, and the aggregates in ``measures``. ``totals``
    holds the results of SQL aggregates over ``blocks``.

    All block summaries of a file are processed in one task, so each measure must be small. Use ``list_blocks`` for
    aggregates that grow with the number of lines.
    """

    def __init__(
        self,
        scan: DataFrame,
        measures: Mapping[str, str] | None = None,
        block_exprs: Mapping[str, str] | None = None,
        totals: Mapping[str, str] | None = None,
    ):
        positioned_rows = _with_fixed_splits(
            with_row_positions(scan).withColumnRenamed("value", "line_text")
        )
        blocks = _with_block_offsets(
            _summarize_blocks(positioned_rows, **measures or {})
        ).select("*", *named_columns(**block_exprs or {}))
        lookup_columns = ["block_id", "shift", *(block_exprs or ())]
        size_expr = total_bytes_expr(blocks.select(lookup_columns))
        self.blocks, self.totals = materialize_observed(
            blocks, n_bytes=size_expr, **totals or {}
        )
        block_offsets = hint_join_by_size(
            self.blocks.select(lookup_columns), self.totals["n_bytes"]
        )
        self._block_columns = ["file_path", "block", *lookup_columns]
        self._shifted = positioned_rows.selectExpr("*", _BLOCK_ID_EXPR).join(
            block_offsets, "block_id"
        )
        self.lines = self._shifted.selectExpr(
            "file_path",
            "serial + shift AS line_no",
            "* EXCEPT (file_path, block, block_id, serial, shift)",
        )

    def list_blocks(self, condition: str, **agg_exprs: str) -> DataFrame:
        """Rescan and aggregate the lines matching ``condition`` per block, keeping ``shift`` and ``block_exprs``."""
        return (
            self._shifted.filter(condition)
            .groupBy(self._block_columns)
            .agg(*named_columns(**agg_exprs))
        )


def with_row_positions(scan: DataFrame) -> DataFrame:
    """Add ``file_path``, ``block`` and a ``serial`` that is consecutive within each block to a file scan."""
    return scan.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        "*",
    )


def aggregate_blocks(scans: Sequence[DataFrame], **agg_exprs: str) -> DataFrame:
    """Aggregate rows per block, adding the offset ``shift`` that converts a ``serial`` to a row number in its file.

    The scans must have the columns added by ``with_row_positions``, and each file must belong to a single scan. The
    aggregates are materialized per block; only a file's row counts are gathered in one task.
    """
    blocks = materialize(
        union_all(_summarize_blocks(scan, **agg_exprs) for scan in scans)
    )
    block_offsets = materialize_join_side(
        _with_block_offsets(blocks).select("block_id", "shift")
    )
    return blocks.join(block_offsets, "block_id").select(
        "file_path", "shift", *agg_exprs
    )


def read_lines(
    spark: SparkSession, path: str, file_names: Sequence[str] = ()
) -> DataFrame:
    """Recursively read the files under a path as ``file_path``, ``line_no`` (1-based) and ``line_text``.

    ``file_names`` restricts the scan to files with those names.
    """
    glob_filter = "{" + ",".join(file_names) + "}" if file_names else None
    return LineScan(
        spark.read.text(path, recursiveFileLookup=True, pathGlobFilter=glob_filter)
    ).lines


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_path`` of every file under a path. Uses Spark's file index, because scans skip empty files."""
    paths = spark.read.text(path, recursiveFileLookup=True)._jdf.inputFiles()
    listing = spark._jsparkSession.createDataset(
        getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
            paths
        ),
        getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING(),
    )
    return DataFrame(listing.toDF(), spark).toDF("file_path")


class DelimitedFile:
    """A delimited file, or a directory of part files that share the same preamble length and header.

    ``preamble`` maps the number of each line before the header to its cells, taken from one of the part files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        separator: str = "\t",
        header_line: int = 1,
    ):
        self.path = path
        self._header_line = header_line
        self._scan = LineScan(
            spark.read.text(path, recursiveFileLookup=True),
            measures={"last_empty": "max(IF(line_text = '', serial, NULL))"},
            totals={"has_gaps": f"max(last_empty + shift) > {header_line}"},
        )
        lines = self._scan.lines.withColumn(
            "cells", split_csv_line("line_text", separator)
        )
        unquoted_lines = lines.withColumn("cells", transform("cells", unquote_cell))
        header_row = unquoted_lines.filter(f"line_no = {header_line}").first()
        if header_row is None or header_row.cells is None:
            raise ValueError(f"{path} needs one readable header on line {header_line}")
        self.header: list[str] = [name or "" for name in header_row.cells]
        preamble_lines = unquoted_lines.filter(
            (col("file_path") == header_row.file_path) & (col("line_no") < header_line)
        )
        self.preamble = {
            line.line_no: line.cells or []
            for line in preamble_lines.take(header_line - 1)
        }

        is_header_mismatch = (col("line_no") == header_line) & (
            col("line_text") != header_row.line_text
        )
        mismatch_error = expr(
            "raise_error(concat('Another header than that of the other parts in ', file_path))"
        )
        is_data = expr(f"line_no > {header_line} AND line_text != ''")
        self._data = lines.filter(
            when(is_header_mismatch, mismatch_error).otherwise(is_data)
        )

    def table(
        self, required_columns: Mapping[str, str], all_columns: bool = True
    ) -> DataFrame:
        """Return the columns as strings, plus a 0-based ``row_id`` ordered by file and line.

        ``required_columns`` maps output column names to headers. With ``all_columns``, the remaining columns are
        appended under their header names. Spark column names are case-insensitive, so only the first of any headers
        that differ only in case is kept.
        """
        column_to_header = dict(required_columns)
        reserved_names = {
            name.lower()
            for name in (*required_columns, *required_columns.values(), "row_id", "")
        }
        for header in self.header if all_columns else ():
            if header.lower() not in reserved_names:
                reserved_names.add(header.lower())
                column_to_header[header] = header
        temp_columns = [f"cell_{index}" for index in range(len(column_to_header))]
        df = self.select(list(column_to_header.values())).toDF(
            "file_path", "line_no", *temp_columns
        )
        return (
            self._numbered(df)
            .select(*temp_columns, "row_id")
            .toDF(*column_to_header, "row_id")
        )

    def select(self, names: Sequence[str]) -> DataFrame:
        """Return ``file_path``, ``line_no`` and the named columns as strings, with missing cells as null.

        Reading fails on any line with malformed quoting or more cells than the header.
        """
        require_columns(self.header, names, self.path)
        validated_cells = expr(
            f"IF(size(cells) <= {len(self.header)} AND cells IS NOT NULL, cells,"
            " raise_error(concat('Broken line ', line_no, ' in ', file_path)))"
        )
        positions = lit([self.header.index(name) for name in names])
        values = transform(
            positions, lambda position: unquote_cell(get("cells", position))
        )
        return (
            self._data.withColumn("cells", validated_cells)
            .withColumn("cells", transform(values, null_if_missing))
            .select(
                "file_path",
                "line_no",
                *(get("cells", index).alias(name) for index, name in enumerate(names)),
            )
        )

    def _numbered(self, df: DataFrame) -> DataFrame:
        """Add ``row_id``, computed directly from the line numbers unless empty lines leave gaps in them."""
        if self._scan.totals["has_gaps"]:
            return add_row_numbers(df, [], ["file_path", "line_no"], "row_id")
        row_counts = self._scan.blocks.groupBy("file_path").agg(
            *named_columns(n=f"greatest(sum(n_rows) - {self._header_line}, 0)")
        )
        file_offsets = row_counts.selectExpr(
            "file_path", "sum(n) OVER (ORDER BY file_path) - n AS first_id"
        )
        file_offsets, metrics = materialize_observed(
            file_offsets, n_bytes=total_bytes_expr(file_offsets)
        )
        rows_with_offsets = df.join(
            hint_join_by_size(file_offsets, metrics["n_bytes"]), "file_path"
        )
        return rows_with_offsets.withColumn(
            "row_id", expr(f"first_id + line_no - {self._header_line + 1}")
        )


def _summarize_blocks(positioned_rows: DataFrame, **measures: str) -> DataFrame:
    blocks = positioned_rows.groupBy("file_path", "block").agg(
        *named_columns(n_rows="count(*)", last="max(serial)", **measures)
    )
    return blocks.selectExpr("*", _BLOCK_ID_EXPR)


def _with_block_offsets(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr(
        "* EXCEPT (last)",
        f"sum(n_rows) OVER ({PARTITION_BY_FILE} ORDER BY block) - last AS shift",
    )


def _with_fixed_splits(scan: DataFrame) -> DataFrame:
    """Pin the scan's input splits so that ``serial`` values are stable across jobs.

    Spark replans file splits for each job based on the cores available at the time. A DataFrame built from the scan's
    JVM-side RDD keeps one set of splits, and can still be recomputed after an executor is lost.
    """
    spark = scan.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.rdd(), scan._jdf.schema()), spark
    )
