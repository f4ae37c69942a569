"""The crosswalk between ChEBI compound ids and InChIKeys.

A crosswalk DataFrame has the columns ``chebi_id`` and ``inchikey``. The mapping is many-to-many and may contain
duplicate pairs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from omicweave.functions.expressions import named_columns
from omicweave.functions.text import null_if_missing
from omicweave.operators.components import cluster_items
from omicweave.operators.joins import skew_join
from omicweave.sources.csv_files import read_csv_typed, write_csv
from omicweave.sources.jdbc import Database

STRUCTURES_TABLE = "structures"
INCHIKEY_TYPE = "InChIKey"

# File name and schema of the CSV export.
EXPORT_NAME = "chebi_inchikey_conversion.csv"
EXPORT_COLUMNS = {"chebi_id": "bigint", "InChIKey": "string"}

# Maps the structures table's column names in a ChEBI database dump to the names used here.
_DUMP_COLUMN_RENAMES = {"structure": "structure_text", "type": "structure_type"}


def extract_crosswalk(structures: DataFrame) -> DataFrame:
    """Extract one pair per InChIKey row of a structures table. Missing keys are kept as null."""
    structure_type = col("structure_type")
    # Database collations may ignore case or trailing spaces, so only the prefix predicate is pushed down
    # and Spark does the exact binary comparison.
    is_inchikey_row = structure_type.startswith(INCHIKEY_TYPE) & (
        structure_type.cast("binary") == lit(INCHIKEY_TYPE.encode())
    )
    return (
        structures.withColumnsRenamed(_DUMP_COLUMN_RENAMES)
        .filter(is_inchikey_row)
        .select(
            *named_columns(chebi_id="bigint(compound_id)"),
            null_if_missing("structure_text").alias("inchikey"),
        )
    )


def export_crosswalk(
    spark: SparkSession,
    database: Database,
    output_folder: str,
    partition_column: str = "compound_id",
) -> str:
    """Extract the crosswalk from a structure database, write it as CSV and return the output path."""
    return write_crosswalk(
        extract_crosswalk(database.read(spark, STRUCTURES_TABLE, partition_column)),
        output_folder,
    )


def write_crosswalk(crosswalk: DataFrame, output_folder: str) -> str:
    """Write a crosswalk as CSV with a header, overwriting any existing export, and return its path."""
    path = f"{output_folder}/{EXPORT_NAME}"
    write_csv(
        crosswalk.select("chebi_id", "inchikey").toDF(*EXPORT_COLUMNS),
        path,
        replace=True,
    )
    return path


def read_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """Read a crosswalk from its CSV export."""
    return read_csv_typed(spark, path, EXPORT_COLUMNS).toDF("chebi_id", "inchikey")


def group_compound_ids_by_key(crosswalk: DataFrame) -> DataFrame:
    """Return one row per ``inchikey`` with its distinct ``chebi_ids`` in ascending order."""
    return (
        crosswalk.dropna()
        .groupBy("inchikey")
        .agg(*named_columns(chebi_ids="sort_array(collect_set(chebi_id))"))
    )


def cluster_compounds(crosswalk: DataFrame) -> DataFrame:
    """Cluster equivalent compound ids, i.e. those transitively connected by shared InChIKeys."""
    # Emit each compound's own id as an item alongside its InChIKeys.
    items = cluster_items(
        crosswalk.dropna().selectExpr(
            "chebi_id AS holder",
            "stack(2, inchikey, false, string(chebi_id), true) AS (name, is_compound)",
        )
    )
    clusters = items.groupBy("cluster").agg(
        *named_columns(
            cluster_id="min(holder)",
            n_compounds="count_if(is_compound)",
            n_keys="count_if(NOT is_compound)",
        )
    )
    compounds = items.filter("is_compound").selectExpr("holder AS chebi_id", "cluster")
    return skew_join(compounds, clusters, "cluster").drop("cluster")
