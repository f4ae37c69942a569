"""Match records by normalized name where there is no shared identifier."""

from pyspark.sql import DataFrame

from omicweave.functions.expressions import named_columns
from omicweave.functions.text import normalize_name
from omicweave.graph.model import PropertyGraph
from omicweave.operators.joins import flag_matches, many_to_many_skew_join, skew_join
from omicweave.operators.similarity import match_within_two_edits
from omicweave.plans.knowledge.metabolites import get_chemical_records, get_synonyms
from omicweave.plans.metabolomics.annotations import is_confident
from omicweave.sources.scratch import materialize


def with_normalized_name(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null or blank, and add its normalized value as ``folded_name``."""
    return df.filter(f"trim({column}) != ''").withColumn(
        "folded_name", normalize_name(column)
    )


def get_named_peaks(alignments: DataFrame) -> DataFrame:
    """Return the confident peaks that have a name, with the normalized name as ``folded_name``."""
    return with_normalized_name(alignments.filter(is_confident()), "metabolite_name")


def resolve_by_synonym(alignments: DataFrame, graph: PropertyGraph) -> DataFrame:
    """Resolve each annotation name to the zero, one or more metabolites that have it as a synonym."""
    name_counts = (
        get_named_peaks(alignments)
        .groupBy("folded_name")
        .agg(*named_columns(n_rows="count(*)"))
    )
    matched_synonyms = skew_join(
        get_synonyms(graph), name_counts, "folded_name", "left_semi"
    )
    ids_by_name = matched_synonyms.groupBy("folded_name").agg(
        *named_columns(ids="sort_array(collect_set(metabolite_id))")
    )
    status = "CASE WHEN ids IS NULL THEN 'unknown' WHEN size(ids) = 1 THEN 'unique' ELSE 'ambiguous' END"
    return name_counts.join(ids_by_name, "folded_name", "left").select(
        "folded_name",
        "n_rows",
        *named_columns(metabolite_ids="coalesce(ids, array())", status=status),
    )


def suggest_spellings(alignments: DataFrame, graph: PropertyGraph) -> DataFrame:
    """Return all synonyms within edit distance 2 of each annotation name that has no exact synonym match."""
    synonyms = graph.nodes("Synonym", "synonym_id", "synonym_text")
    known_names = (
        with_normalized_name(synonyms, "synonym_text").select("folded_name").distinct()
    )
    unmatched_names = (
        get_named_peaks(alignments)
        .select("folded_name")
        .distinct()
        .join(known_names, "folded_name", "left_anti")
    )
    return match_within_two_edits(
        unmatched_names.toDF("probe"), known_names.toDF("entry")
    ).toDF("folded_name", "folded_synonym", "distance")


def link_graphs(
    reaction_graph: PropertyGraph, metabolite_graph: PropertyGraph
) -> DataFrame:
    """Match the reaction graph's metabolites to those of the metabolite graph by normalized name.

    ``formula_agrees`` and ``n_candidates`` indicate how reliable each link is.
    """
    records = get_chemical_records(metabolite_graph, "common_name", "mol_formula")
    metabolite_names = materialize(
        get_synonyms(metabolite_graph)
        .select("folded_name", "metabolite_id")
        .union(
            with_normalized_name(records, "common_name").select(
                "folded_name", "metabolite_id"
            )
        )
        .distinct()
    )
    rxn_metabolites = reaction_graph.nodes(
        "Metabolite", "rxn_metabolite_id", "node_name", "chemical_formula"
    )
    candidate_counts = metabolite_names.groupBy("folded_name").agg(
        *named_columns(n_candidates="count(*)")
    )
    links = many_to_many_skew_join(
        skew_join(
            with_normalized_name(rxn_metabolites, "node_name"),
            candidate_counts,
            "folded_name",
        ),
        metabolite_names,
        "folded_name",
    )
    formulas = records.filter("mol_formula != ''").selectExpr(
        "metabolite_id", "mol_formula AS chemical_formula"
    )
    return flag_matches(links, formulas, formulas.columns, "formula_agrees").select(
        "rxn_metabolite_id", "metabolite_id", "formula_agrees", "n_candidates"
    )
