"""Intermediate results of file intake, for checking each step in isolation."""

from pyspark.sql import DataFrame, SparkSession

from omicweave.functions import text
from omicweave.plans.intake.files import read_headers
from omicweave.plans.intake.formats import PROTEIN_GROUPS
from omicweave.plans.proteomics.groups import (
    INTENSITY_HEADER_PREFIX,
    SAMPLE_HEADER_PREFIX,
)
from omicweave.sources.tables import read_table


def swap_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every header cell of the protein group files, with its corresponding intensity column, if any."""
    headers = read_headers(read_table(spark, data_dir, "inbox_lines"), [PROTEIN_GROUPS])
    header_names = headers.selectExpr(
        "folder", "posexplode(header) AS (header_position, header_name)"
    )
    return header_names.withColumn(
        "intensity_column",
        text.replace_prefix(
            "header_name", SAMPLE_HEADER_PREFIX, INTENSITY_HEADER_PREFIX
        ),
    )
