"""Schema, reader and column helpers for protein groups.

A protein group is a set of proteins that the observed peptides can't distinguish. A DataFrame of groups
has ``row_id``, ``experiment_id``, the ``;``-delimited lists ``protein_ids`` and ``peptide_sequences``,
and two columns per sample: ``peptides_<sample>``, which defines the sample name, and ``lfq_intensity_<sample>``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, posexplode

from omicweave.functions.across import array_of, valid_intensity
from omicweave.functions.expressions import literal_column, quote_identifier
from omicweave.functions.numbers import parse_double, is_valid_intensity, null_if_nan
from omicweave.operators.reshape import require_columns
from omicweave.sources.lines import DelimitedFile

LIST_COLUMNS = ("protein_ids", "peptide_sequences")
SAMPLE_PREFIX = "peptides_"
INTENSITY_PREFIX = "lfq_intensity_"

# Column headers and protein ID prefixes in a MaxQuant proteinGroups.txt file.
PROTEINS_HEADER = "Protein IDs"
PEPTIDES_HEADER = "Peptide sequences"
SCORE_HEADER = "Score"
SAMPLE_HEADER_PREFIX = "Peptides "
INTENSITY_HEADER_PREFIX = "LFQ intensity "
DECOY_PREFIX = "REV__"
CONTAMINANT_PREFIX = "CON__"


def parse_sample_names(
    columns: Iterable[str], prefix: str = SAMPLE_PREFIX
) -> list[str]:
    """Extract the distinct sample names from the column names that start with ``prefix``."""
    return list(
        dict.fromkeys(
            name.removeprefix(prefix) for name in columns if name.startswith(prefix)
        )
    )


def get_sample_names(groups: DataFrame, *extra_required_columns: str) -> list[str]:
    """Return the sample names, raising an error that lists any missing intensity or extra required columns."""
    samples = parse_sample_names(groups.columns)
    required_columns = [
        *extra_required_columns,
        *(INTENSITY_PREFIX + sample for sample in samples),
    ]
    require_columns(groups.columns, required_columns, "The protein group table")
    return samples


def intensity_array(groups: DataFrame) -> Column:
    """Return a group's intensities as an array column, in ``get_sample_names`` order."""
    return expr(
        array_of(
            quote_identifier(INTENSITY_PREFIX + sample)
            for sample in get_sample_names(groups)
        )
    )


def measured_intensity_exprs(groups: DataFrame) -> list[str]:
    """Return SQL for each sample's intensity (null unless finite and positive), in ``get_sample_names`` order."""
    return [
        valid_intensity(INTENSITY_PREFIX + sample)
        for sample in get_sample_names(groups)
    ]


def log_intensity_exprs(groups: DataFrame) -> dict[str, str]:
    """Return SQL for the log2 of each measured intensity, keyed by column name (``log_0``, ``log_1``, ...)."""
    return {
        f"log_{position}": f"log2({intensity})"
        for position, intensity in enumerate(measured_intensity_exprs(groups))
    }


def sample_name_at(groups: DataFrame, position: str) -> Column:
    """Look up the sample name by the ``position`` column, an index into ``get_sample_names``."""
    return get(literal_column(get_sample_names(groups)).cast("array<string>"), position)


def unpivot_samples(groups: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per group and sample, with ``id_columns``, ``sample_name`` and ``lfq_intensity``.

    NaN is converted to null. The result is empty if there are no samples.
    """
    exploded = groups.select(
        *id_columns, posexplode(intensity_array(groups)).alias("position", "intensity")
    )
    return exploded.select(
        *id_columns,
        sample_name_at(groups, "position").alias("sample_name"),
        null_if_nan("intensity").alias("lfq_intensity"),
    )


def unpivot_detected_intensities(groups: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot samples and drop zero intensities, which mean "not detected". Null intensities are kept."""
    return unpivot_samples(groups, *id_columns).filter(
        "lfq_intensity IS DISTINCT FROM 0"
    )


def unpivot_measured_intensities(groups: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot samples and keep only finite, positive intensities."""
    return unpivot_samples(groups, *id_columns).filter(
        is_valid_intensity("lfq_intensity")
    )


def read_protein_groups(
    spark: SparkSession, path: str, experiment_id: str, all_columns: bool = True
) -> DataFrame:
    """Read one experiment's tab-separated protein group file into a DataFrame.

    ``score`` is included if the file has it. With ``all_columns``, other columns are kept as strings under their headers.
    """
    source = DelimitedFile(spark, path)
    list_headers = dict(zip(LIST_COLUMNS, (PROTEINS_HEADER, PEPTIDES_HEADER)))
    samples = parse_sample_names(source.header, SAMPLE_HEADER_PREFIX)
    count_headers = {
        SAMPLE_PREFIX + sample: SAMPLE_HEADER_PREFIX + sample for sample in samples
    }
    double_headers = {
        INTENSITY_PREFIX + sample: INTENSITY_HEADER_PREFIX + sample
        for sample in samples
    }
    if SCORE_HEADER in source.header:
        double_headers["score"] = SCORE_HEADER
    typed_columns = {
        name: col(quote_identifier(name)).try_cast("int") for name in count_headers
    }
    typed_columns |= {
        name: parse_double(quote_identifier(name)) for name in double_headers
    }
    typed_columns["experiment_id"] = lit(experiment_id)
    return source.table(
        list_headers | count_headers | double_headers, all_columns
    ).withColumns(typed_columns)
