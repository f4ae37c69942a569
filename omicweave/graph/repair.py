"""Normalize import files with mixed line endings, caused by appends on different systems, so any tool can read them."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, concat, lit, sort_array, zip_with

from omicweave.functions.expressions import map_literal_values, named_columns, is_in
from omicweave.graph.import_files import table_name_expr
from omicweave.operators.ordered import SlicedGroups, WindowAggregate
from omicweave.session import IntSetting, run_concurrently
from omicweave.sources import filesystem
from omicweave.sources.csv_files import write_records
from omicweave.sources.csv_records import CsvRecords
from omicweave.sources.scratch import materialize
from omicweave.sources.tables import write_table

logger = logging.getLogger(__name__)

CSV_PART_BYTES = IntSetting("spark.omicweave.csvPartBytes", 128 * 1024 * 1024)

_LINE_END_NAMES = {"\n": "LF", "\r\n": "CRLF", "\r": "CR"}


class RepairResult(NamedTuple):
    """The recovered and rejected records of a repair.

    ``records`` contains every recovered data record: its ``file_name``, 1-based ``record_no``, starting ``line_no``,
    original ``line_end`` (null for an unterminated last line), and non-null ``cells`` as a sorted list of
    ``column=value``. ``refused`` contains the ``file_name``, ``file_path`` and ``line_no`` of each record with an
    unclosed quote.
    """

    records: DataFrame
    refused: DataFrame


def repair_import_folder(
    spark: SparkSession, import_folder: str, output_folder: str
) -> RepairResult:
    """Rewrite every ``.csv`` in a folder as a directory of part files with LF record terminators.

    Record order and text are preserved, including line breaks inside cells and the distinction between null and empty,
    so loading either folder produces the same graph. A file that ends inside a quoted cell is skipped and reported in
    ``<output_folder>/refused``; the remaining files are still written.
    """
    paths = [
        f"{import_folder}/{name}"
        for name in filesystem.list_names(spark, import_folder)
        if name.endswith(".csv")
    ]
    if not paths:
        raise FileNotFoundError(f"{import_folder} holds no CSV file")
    parsed = CsvRecords(
        spark, paths, table_name_expr(spark, import_folder), line_ends=True
    )
    rejected_df = write_table(
        parsed.unclosed.withColumnRenamed("table_name", "file_name"),
        output_folder,
        "refused",
    )
    headers = dict(parsed.headers)
    for name, line_no in rejected_df.groupBy("file_name").min("line_no").collect():
        logger.warning(
            "Refused %s.csv: it ends inside a quoted cell of line %d", name, line_no
        )
        del headers[name]

    valid_df = parsed.records.filter(is_in("table_name", headers))
    ordered_groups = SlicedGroups.of(
        valid_df.select(
            "table_name", "file_path", "line_no", "line_end", "record_text"
        ),
        ["table_name"],
        ["file_path", "line_no"],
    )
    size_expr = "(octet_length(record_text) + 1)"
    totals_df = ordered_groups.with_totals(
        record_no=WindowAggregate("sum", "1"), n_bytes=WindowAggregate("sum", size_expr)
    ).rows()
    part_expr = f"int((n_bytes - {size_expr}) DIV {CSV_PART_BYTES.get(spark)}) AS part"
    records_df = materialize(
        totals_df.selectExpr("* EXCEPT (file_path, n_bytes)", part_expr)
    )
    max_part_ids = dict(records_df.groupBy("table_name").max("part").collect())

    def rewrite_file(name: str) -> None:
        table_df = records_df.filter(is_in("table_name", [name])).repartitionById(
            max_part_ids.get(name, 0) + 1, "part"
        )
        text_df = table_df.sortWithinPartitions("record_no").select("record_text")
        write_records(text_df, lit(headers[name].text), f"{output_folder}/{name}.csv")

    run_concurrently(spark, [partial(rewrite_file, name) for name in headers])
    column_names = map_literal_values(
        "table_name",
        {name: header.names for name, header in parsed.headers.items()} or {"": [""]},
    )
    labeled_cells = zip_with(
        column_names, parsed.values(), lambda name, value: concat(name, lit("="), value)
    )
    report_df = records_df.select(
        *named_columns(file_name="table_name"),
        "record_no",
        "line_no",
        map_literal_values("line_end", _LINE_END_NAMES).alias("line_end"),
        sort_array(array_compact(labeled_cells)).alias("cells"),
    )
    return RepairResult(report_df, rejected_df)
