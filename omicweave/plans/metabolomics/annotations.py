"""Filtering of aligned peak annotations and mapping to compound ids.

A peak is *confident* if it has an InChIKey and a name, and the name is not flagged as assigned
without a fragment (MS2) spectrum.
"""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from omicweave.functions.chemistry import inchikey_skeleton
from omicweave.functions.expressions import named_columns, quote_identifier
from omicweave.functions.numbers import parse_double, null_if_nan
from omicweave.functions.text import is_present, null_if_missing
from omicweave.operators.joins import flag_matches, skew_join
from omicweave.plans.metabolomics.crosswalk import read_crosswalk
from omicweave.sources.lines import DelimitedFile

logger = logging.getLogger(__name__)

POSITIVE, NEGATIVE = "Positive", "Negative"

# MS-DIAL alignment export format: the header line, the column headers, the marker for names without
# MS2 evidence, and the preamble line that identifies the injection columns.
HEADER_LINE = 5
HEADERS = {
    "alignment_id": "Alignment ID",
    "average_rt_min": "Average Rt(min)",
    "average_mz": "Average Mz",
    "metabolite_name": "Metabolite name",
    "adduct_type": "Adduct type",
    "post_curation_result": "Post curation result",
    "formula": "Formula",
    "inchikey": "INCHIKEY",
}
NO_MS2_MARKER = "w/o MS2"
FILE_TYPE_LINE = 2
FILE_TYPES = ("Sample", "Standard", "QC", "Blank")

HEIGHT_PREFIX = "height_"
NUMERIC_COLUMNS = ("average_rt_min", "average_mz")
ANNOTATION_COLUMNS = tuple(name for name in HEADERS if name != "alignment_id")
_OPTIONAL_TEXT_COLUMNS = ("adduct_type", "post_curation_result", "formula")


class CombinedAnnotations(NamedTuple):
    """Annotations joined to their compound ids, and the number of unmatched annotations."""

    rows: DataFrame
    n_unmatched: int


def lacks_fragments() -> Column:
    """Return whether a peak's name contains ``NO_MS2_MARKER`` (case-sensitive)."""
    return col("metabolite_name").contains(NO_MS2_MARKER)


def is_confident() -> Column:
    """Return whether a peak is confidently identified. The result is never null."""
    return is_present("inchikey") & is_present("metabolite_name") & ~lacks_fragments()


def filter_confident_annotations(alignments: DataFrame) -> DataFrame:
    """Filter to confident peaks, keeping all columns and converting missing annotation values to null."""
    cleaned_columns = {name: null_if_nan(name) for name in NUMERIC_COLUMNS}
    cleaned_columns |= {name: null_if_missing(name) for name in _OPTIONAL_TEXT_COLUMNS}
    return alignments.filter(is_confident()).withColumns(cleaned_columns)


def select_annotation_columns(alignments: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply ``filter_confident_annotations`` and select only ``extra_columns`` and the annotation columns."""
    return filter_confident_annotations(alignments).selectExpr(
        *extra_columns, *ANNOTATION_COLUMNS
    )


def attach_compound_ids(annotations: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Left join annotations to the crosswalk, one row per match. Unmatched annotations get a null ``chebi_id``."""
    return skew_join(annotations, crosswalk, "inchikey", "left").selectExpr(
        *annotations.columns, "chebi_id"
    )


def combine_annotations(
    positive: DataFrame, negative: DataFrame, crosswalk: DataFrame
) -> CombinedAnnotations:
    """Union the confident annotations of both ion modes and attach compound ids, without deduplicating."""
    annotations = select_annotation_columns(
        positive.unionByName(negative, allowMissingColumns=True), "experiment_id"
    )
    key_counts = attach_compound_ids(annotations.groupBy("inchikey").count(), crosswalk)
    (n_unmatched,) = (
        key_counts.filter("chebi_id IS NULL")
        .selectExpr("coalesce(sum(count), 0)")
        .first()
    )
    if n_unmatched:
        logger.warning("%d annotations have no chebi_id", n_unmatched)
    return CombinedAnnotations(attach_compound_ids(annotations, crosswalk), n_unmatched)


def read_alignments(
    spark: SparkSession,
    path: str,
    experiment_id: str,
    ion_mode: str,
    samples: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all columns of a tab-separated alignment export into a DataFrame of peaks, skipping the preamble.

    Each injection column becomes a numeric ``height_<sample>`` column. ``samples`` maps headers to sample names;
    by default the injection columns are detected from the preamble and their headers are used as sample names.
    Columns that this library doesn't use remain strings under their original headers.
    """
    source = DelimitedFile(spark, path, header_line=HEADER_LINE)
    if samples is None:
        file_types = zip(source.header, source.preamble[FILE_TYPE_LINE])
        samples = {
            header: header
            for header, file_type in file_types
            if file_type in FILE_TYPES
        }
    height_headers = {
        HEIGHT_PREFIX + sample: header for header, sample in samples.items()
    }
    typed_columns = {
        name: parse_double(quote_identifier(name))
        for name in (*NUMERIC_COLUMNS, *height_headers)
    }
    typed_columns["alignment_id"] = col("alignment_id").try_cast("bigint")
    metadata_columns = {"experiment_id": lit(experiment_id), "ion_mode": lit(ion_mode)}
    return source.table(HEADERS | height_headers).withColumns(
        typed_columns | metadata_columns
    )


def combine_annotation_files(
    spark: SparkSession,
    positive_path: str,
    negative_path: str,
    crosswalk_path: str,
    experiment_id: str,
) -> CombinedAnnotations:
    """Run ``combine_annotations`` on one experiment's two alignment exports and an exported crosswalk."""

    def read_export(path: str) -> DataFrame:
        raw_rows = DelimitedFile(spark, path, header_line=HEADER_LINE).select(
            list(HEADERS.values())
        )
        typed_columns = {name: parse_double(name) for name in NUMERIC_COLUMNS}
        return raw_rows.toDF("file_path", "line_no", *HEADERS).withColumns(
            {**typed_columns, "experiment_id": lit(experiment_id)}
        )

    return combine_annotations(
        read_export(positive_path),
        read_export(negative_path),
        read_crosswalk(spark, crosswalk_path),
    )


def build_filter_report(alignments: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count all peaks per experiment and ion mode by outcome: matched, unmatched, or the reason they were dropped."""
    drop_reason = (
        when(~is_present("inchikey"), "no_key")
        .when(~is_present("metabolite_name"), "no_name")
        .when(lacks_fragments(), "no_ms2")
    )
    peak_counts = (
        alignments.withColumn("reason", drop_reason)
        .groupBy(
            "experiment_id",
            "ion_mode",
            "reason",
            *named_columns(inchikey="IF(reason IS NULL, inchikey, NULL)")
        )
        .agg(*named_columns(n_rows="count(*)"))
    )
    outcome_expr = "coalesce(reason, IF(is_known, 'matched', 'unmatched'))"
    return (
        flag_matches(peak_counts, crosswalk, "inchikey", "is_known")
        .groupBy("experiment_id", "ion_mode", *named_columns(outcome=outcome_expr))
        .agg(*named_columns(n_rows="sum(n_rows)"))
        .select(
            "*",
            *named_columns(
                share="n_rows / sum(n_rows) OVER (PARTITION BY experiment_id, ion_mode)"
            )
        )
    )


def find_unmatched_keys(alignments: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Find confident InChIKeys missing from the crosswalk, suggesting a compound with the same skeleton if any."""
    first_row_aggs = {
        "metabolite_name": "min_by(metabolite_name, row_id)",
        "row_id": "min(row_id)",
    }
    key_stats = (
        alignments.filter(is_confident())
        .groupBy("inchikey", "experiment_id")
        .agg(*named_columns(**first_row_aggs, n_rows="count(*)"))
        .groupBy("inchikey")
        .agg(
            *named_columns(
                **first_row_aggs, n_rows="sum(n_rows)", n_experiments="count(*)"
            )
        )
    )
    unmatched = key_stats.join(
        crosswalk.select("inchikey").distinct(), "inchikey", "left_anti"
    )
    skeleton_lookup = crosswalk.groupBy(
        inchikey_skeleton("inchikey").alias("skeleton")
    ).agg(*named_columns(suggested_chebi_id="min(chebi_id)"))
    suggestions = skew_join(
        unmatched.withColumn("skeleton", inchikey_skeleton("inchikey")),
        skeleton_lookup,
        "skeleton",
        "left",
    )
    return suggestions.drop("skeleton", "row_id")
