"""Read spectral libraries and map their compounds to ChEBI IDs.

A DataFrame of library entries has at least the columns ``entry_id`` and ``inchikey``.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from omicweave.functions.expressions import named_columns, is_in
from omicweave.operators.joins import skew_join
from omicweave.operators.ordered import average_rank
from omicweave.operators.reshape import union_aligned
from omicweave.plans.metabolomics.annotations import NEGATIVE, POSITIVE
from omicweave.plans.metabolomics.crosswalk import (
    group_compound_ids_by_key,
    read_crosswalk,
)
from omicweave.sources.sqlite import read_sqlite

# Source table name (misspelled in the library files), column mapping, and placeholders for unknown InChIKeys.
LIBRARY_TABLE = "compondPrimary"
FILE_COLUMNS = {"ID": "entry_id", "InChIKey": "inchikey"}
PLACEHOLDER_KEYS = ("", "Internal Standard")

# Maps each ``library_file`` value in the library_compounds table to its ion mode.
ION_MODES = {"pos": POSITIVE, "neg": NEGATIVE}

TiePolicy = Literal["drop", "keep"]


def read_libraries(
    spark: SparkSession,
    positive_path: str,
    negative_path: str,
    *,
    keys_only: bool = False,
) -> DataFrame:
    """Read both SQLite library files into one DataFrame with an ``ion_mode`` column.

    Schemas are merged: missing columns are null and columns with conflicting types become strings. With
    ``keys_only``, only IDs and InChIKeys are read, and null or placeholder keys are filtered out in SQLite.
    """
    has_key = (
        f"InChIKey COLLATE BINARY NOT IN ({', '.join('?' * len(PLACEHOLDER_KEYS))})"
    )
    options = (
        {
            "columns": list(FILE_COLUMNS),
            "where": has_key,
            "parameters": PLACEHOLDER_KEYS,
        }
        if keys_only
        else {}
    )

    def read_library(path: str, ion_mode: str) -> DataFrame:
        entries = read_sqlite(spark, path, LIBRARY_TABLE, **options).withColumnsRenamed(
            FILE_COLUMNS
        )
        return entries.withColumns(
            {"entry_id": col("entry_id").try_cast("bigint"), "ion_mode": lit(ion_mode)}
        )

    return union_aligned(
        read_library(positive_path, POSITIVE), read_library(negative_path, NEGATIVE)
    )


def drop_placeholders(entries: DataFrame) -> DataFrame:
    """Drop entries with a placeholder InChIKey. Entries with a null key are kept."""
    return entries.filter(isnull("inchikey") | ~is_in("inchikey", PLACEHOLDER_KEYS))


def map_library_to_chebi(
    entries: DataFrame, crosswalk: DataFrame, ties: TiePolicy = "drop"
) -> DataFrame:
    """Return the crosswalk rows whose InChIKey matches a library compound.

    Each compound is represented by its entry with the lowest ID. If several entries share that ID, for example
    when both files use it, ``ties="drop"`` excludes the compound and ``ties="keep"`` includes it.
    """
    if ties not in ("drop", "keep"):
        raise ValueError(f"ties must be 'drop' or 'keep', not {ties!r}")
    compounds = _aggregate_compounds(entries).filter("lowest_id IS NOT NULL")
    if ties == "drop":
        compounds = compounds.filter("n_lowest = 1")
    return skew_join(crosswalk, compounds.select("inchikey"), "inchikey", "left_semi")


def convert_library(
    spark: SparkSession,
    positive_path: str,
    negative_path: str,
    crosswalk_path: str,
    ties: TiePolicy = "drop",
) -> DataFrame:
    """Run ``map_library_to_chebi`` on two SQLite library files and a published crosswalk."""
    entries = read_libraries(spark, positive_path, negative_path, keys_only=True)
    return map_library_to_chebi(entries, read_crosswalk(spark, crosswalk_path), ties)


def build_conversion_report(entries: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Report each library compound's ChEBI IDs and its status: converted, or the reason it was dropped."""
    status = (
        "CASE WHEN lowest_id IS NULL THEN 'no_id' WHEN n_lowest > 1 THEN 'tied'"
        " WHEN chebi_ids IS NULL THEN 'unmatched' ELSE 'converted' END"
    )
    return (
        _aggregate_compounds(entries)
        .join(group_compound_ids_by_key(crosswalk), "inchikey", "left")
        .select(
            "inchikey",
            "n_entries",
            "lowest_id",
            *named_columns(chebi_ids="coalesce(chebi_ids, array())", status=status),
        )
    )


def rank_entries(entries: DataFrame) -> DataFrame:
    """Add ``average_rank`` by entry ID within each InChIKey, and an ``is_first`` flag for an untied first rank."""
    return average_rank(entries, "inchikey", "entry_id").select(
        "*", *named_columns(is_first="average_rank <=> 1")
    )


def _aggregate_compounds(entries: DataFrame) -> DataFrame:
    """Compute ``n_entries``, ``lowest_id`` and its count ``n_lowest`` per non-null, non-placeholder InChIKey."""
    return (
        drop_placeholders(entries)
        .filter("inchikey IS NOT NULL")
        .groupBy("inchikey", "entry_id")
        .agg(*named_columns(n="count(*)"))
        .groupBy("inchikey")
        .agg(
            *named_columns(
                n_entries="sum(n)",
                lowest_id="min(entry_id)",
                n_lowest="min_by(n, entry_id)",
            )
        )
    )
