"""Protein quantification by spectral counting.

Matches are first filtered to control the false discovery rate. Proteins with identical peptide sets are then grouped, and
the spectra of shared peptides are allocated in proportion to each group's unique spectra (Zhang et al., Anal. Chem. 2010).
"""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from omicweave.functions.expressions import named_columns
from omicweave.operators.gather import repartition_by_key_size
from omicweave.operators.joins import materialize_join_side, skew_join
from omicweave.operators.ordered import SlicedGroups, WindowAggregate
from omicweave.plans.proteomics.bundles import (
    BUNDLE_KEYS,
    IS_VALID_MATCH,
    bundle_peptides,
)
from omicweave.plans.proteomics.identification import PEPTIDE_KEYS, PROTEIN_KEYS
from omicweave.session import run_concurrently
from omicweave.sources.csv_files import write_csv
from omicweave.sources.scratch import materialize
from omicweave.sources.tables import write_table

logger = logging.getLogger(__name__)

# 1%, plus a floating-point tolerance so that a mean of exactly 1% is accepted.
MAX_MEAN_ERROR = 0.010000001

_EDGES_PER_FILE = 2_000_000
_MATCH_COLUMNS = ["row_id", *PEPTIDE_KEYS, "sample_name"]
_GROUP_KEYS = ["experiment_id", "group_id"]
_SAMPLE_GROUP_KEYS = ["experiment_id", "sample_name", "group_id"]


class SpectralCounts(NamedTuple):
    """Spectral ``counts`` per experiment, sample and group, with the excluded matches in ``problems``."""

    counts: DataFrame
    problems: DataFrame


def quantify_from_spectra(
    matches: DataFrame,
    groups: DataFrame,
    output_folder: str,
    max_mean_error: float = MAX_MEAN_ERROR,
) -> SpectralCounts:
    """Count each group's spectra per sample, and write them as edges to ``QUANTIFICATION/experiment=<id>``.

    Within each experiment, matches are accepted in ascending order of error probability while the cumulative mean stays
    below ``max_mean_error``. The counts contain ``protein_ids``, ``group_id`` (the first protein ID), ``n_unique``,
    ``n_shared`` and ``spectral_count``; a sample's spectral counts sum to its number of counted matches. Excluded
    matches are written to ``problems``, labelled ``invalid``, ``rejected``, ``no_sample`` or ``no_protein``.
    """
    spark = matches.sparkSession
    jobs = [
        partial(bundle_peptides, groups),
        partial(compute_error_thresholds, matches, max_mean_error),
    ]
    bundles, thresholds = run_concurrently(spark, jobs)
    problem_expr = f"""CASE WHEN NOT {IS_VALID_MATCH} THEN 'invalid'
        WHEN threshold IS NULL OR error_probability > threshold THEN 'rejected'
        WHEN sample_name IS NULL THEN 'no_sample' END"""
    classified = skew_join(matches, thresholds, "experiment_id", "left").select(
        *_MATCH_COLUMNS, *named_columns(problem=problem_expr)
    )
    # Counted matches only need their sample and bundle from here on. Those without a bundle keep all columns for the report.
    orphan_columns = named_columns(
        orphan=f"IF(first_row IS NULL, struct({', '.join(_MATCH_COLUMNS)}), NULL)"
    )
    accepted = skew_join(
        classified.filter("problem IS NULL"), bundles.peptides, PEPTIDE_KEYS, "left"
    )
    accepted = materialize(
        accepted.select("sample_name", *BUNDLE_KEYS, *orphan_columns)
    )
    orphans = accepted.filter("first_row IS NULL").selectExpr(
        "orphan.*", "'no_protein' AS problem"
    )
    problems = write_table(
        classified.filter("problem IS NOT NULL").union(orphans),
        output_folder,
        "problems",
    )
    if problem_counts := dict(problems.groupBy("problem").count().collect()):
        logger.warning("Peptide matches that weren't counted: %s", problem_counts)

    protein_groups = materialize(group_indistinguishable_proteins(bundles.holders))
    group_bundles = skew_join(
        bundles.holders.withColumnRenamed("uniprot_id", "group_id"),
        protein_groups,
        _GROUP_KEYS,
        "left_semi",
    )
    counted_matches = accepted.filter("first_row IS NOT NULL")
    bundle_counts = counted_matches.groupBy("sample_name", *BUNDLE_KEYS).agg(
        *named_columns(n_spectra="count(*)")
    )
    # Shuffle one row per group, and explode it into sample-protein pairs only in the write task.
    quantified = materialize(
        _allocate_spectra(bundle_counts, materialize(group_bundles)).join(
            protein_groups.hint("merge"), _GROUP_KEYS
        )
    )
    edge_counts = quantified.groupBy("experiment_id").agg(
        *named_columns(n_rows="sum(bigint(size(samples)) * size(protein_ids))")
    )
    repartitioned = repartition_by_key_size(
        quantified,
        "experiment_id",
        "group_id",
        _EDGES_PER_FILE,
        materialize_join_side(edge_counts),
    )
    edges = _explode_sample_counts(repartitioned).selectExpr(
        "sample_name",
        "explode(protein_ids) AS uniprot_id",
        "group_id",
        "spectral_count",
        "experiment_id AS experiment",
    )
    write_csv(edges, f"{output_folder}/QUANTIFICATION", partition_by="experiment")
    return SpectralCounts(_explode_sample_counts(quantified), problems)


def compute_error_thresholds(matches: DataFrame, max_mean_error: float) -> DataFrame:
    """Compute each experiment's ``threshold``: the highest error probability with a cumulative mean below ``max_mean_error``."""
    error_counts = (
        matches.filter(IS_VALID_MATCH)
        .groupBy("experiment_id", "error_probability")
        .agg(*named_columns(n="count(*)"))
    )
    running_totals = SlicedGroups.of(
        error_counts, ["experiment_id"], ["error_probability"]
    ).with_totals(
        n_matches=WindowAggregate("sum", "n"),
        n_wrong=WindowAggregate("sum", "n * error_probability"),
    )
    below_limit = running_totals.rows().filter(
        f"n_wrong / n_matches < {max_mean_error}D"
    )
    return materialize_join_side(
        below_limit.groupBy("experiment_id").agg(
            *named_columns(threshold="max(error_probability)")
        )
    )


def group_indistinguishable_proteins(bundle_proteins: DataFrame) -> DataFrame:
    """Group each experiment's proteins with identical peptides into ``protein_ids``, using 128-bit hashes of their bundles."""
    hash_exprs = {
        f"hash_{seed}": f"bit_xor(xxhash64({seed}, {', '.join(BUNDLE_KEYS)}))"
        for seed in range(2)
    }
    grouped_by_hash = (
        bundle_proteins.groupBy(*PROTEIN_KEYS)
        .agg(*named_columns(**hash_exprs))
        .groupBy("experiment_id", *hash_exprs)
    )
    group_aggs = named_columns(
        group_id="min(uniprot_id)", protein_ids="sort_array(collect_list(uniprot_id))"
    )
    return grouped_by_hash.agg(*group_aggs).drop(*hash_exprs)


def _allocate_spectra(bundle_counts: DataFrame, group_bundles: DataFrame) -> DataFrame:
    """Allocate each bundle's spectra per sample to the groups containing it. Return one row per group with a ``samples`` array."""
    sample_bundle_keys = ["sample_name", *BUNDLE_KEYS]
    shared_bundles = (
        group_bundles.groupBy(*BUNDLE_KEYS)
        .agg(*named_columns(n_groups="count(*)"))
        .filter("n_groups > 1")
    )
    group_spectra = skew_join(
        skew_join(group_bundles, shared_bundles, BUNDLE_KEYS, "left"),
        bundle_counts,
        BUNDLE_KEYS,
    )
    group_evidence = group_spectra.groupBy(*_SAMPLE_GROUP_KEYS).agg(
        *named_columns(
            n_unique="sum(IF(n_groups IS NULL, n_spectra, 0))",
            shared=f"collect_list(struct({', '.join(BUNDLE_KEYS)}, n_groups, n_spectra)) FILTER (WHERE n_groups > 1)",
        )
    )
    group_evidence = materialize(group_evidence)
    shared_spectra = group_evidence.selectExpr(
        *_SAMPLE_GROUP_KEYS, "n_unique", "inline(shared)"
    )
    unique_totals = shared_spectra.groupBy(*sample_bundle_keys).agg(
        *named_columns(all_unique="sum(n_unique)")
    )
    allocation_expr = (
        "n_spectra * IF(all_unique > 0, n_unique / all_unique, 1 / n_groups)"
    )
    allocations = skew_join(
        shared_spectra, unique_totals.hint("merge"), sample_bundle_keys
    ).select(
        *_SAMPLE_GROUP_KEYS,
        "n_unique",
        "n_spectra",
        *named_columns(portion=allocation_expr),
    )
    unique_only = group_evidence.filter("size(shared) = 0").selectExpr(
        *_SAMPLE_GROUP_KEYS, "n_unique", "0L", "0D"
    )
    count_aggs = named_columns(
        n_unique="max(n_unique)",
        n_shared="sum(n_spectra)",
        spectral_count="max(n_unique) + sum(portion)",
    )
    counts = (
        allocations.union(unique_only)
        .repartition(*_GROUP_KEYS)
        .groupBy(*_SAMPLE_GROUP_KEYS)
        .agg(*count_aggs)
    )
    sample_aggs = named_columns(
        samples="collect_list(struct(sample_name, n_unique, n_shared, spectral_count))"
    )
    return counts.groupBy(*_GROUP_KEYS).agg(*sample_aggs)


def _explode_sample_counts(quantified: DataFrame) -> DataFrame:
    exploded = quantified.selectExpr(*_GROUP_KEYS, "protein_ids", "inline(samples)")
    return exploded.select(
        *_SAMPLE_GROUP_KEYS, "protein_ids", "n_unique", "n_shared", "spectral_count"
    )
