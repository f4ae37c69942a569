"""Metabolite lookups, profiles and data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from omicweave.functions.chemistry import (
    is_inchikey,
    monoisotopic_mass,
    inchikey_skeleton,
)
from omicweave.functions.expressions import named_columns
from omicweave.functions.numbers import parse_double
from omicweave.functions.text import normalize_name
from omicweave.graph.model import PropertyGraph
from omicweave.operators.keyed import first_per_key


def get_synonyms(graph: PropertyGraph) -> DataFrame:
    """Return each ``metabolite_id`` with the ``synonym_text`` and normalized ``folded_name`` of its non-blank synonyms."""
    synonyms = graph.targets(
        "HAS_SYNONYM", "metabolite_id", "synonym_id", "synonym_text"
    )
    return synonyms.withColumn("folded_name", normalize_name("synonym_text")).filter(
        "folded_name != ''"
    )


def get_chemical_records(graph: PropertyGraph, *properties: str) -> DataFrame:
    """Return each ``metabolite_id`` with the ``record_id`` and requested ``properties`` of its chemical records."""
    return graph.targets("HAS_PROPERTIES", "metabolite_id", "record_id", *properties)


def classes(graph: PropertyGraph) -> DataFrame:
    """Return each ``metabolite_id`` with the ``class_id``, ``class_level_name`` and ``class_name`` of its classes."""
    return graph.targets(
        "HAS_CLASS", "metabolite_id", "class_id", "class_level_name", "class_name"
    )


def get_super_classes(graph: PropertyGraph) -> DataFrame:
    """Return ``classes`` filtered to the broadest level, ``super_class``."""
    return classes(graph).filter("class_level_name = 'super_class'")


def metabolite_profiles(graph: PropertyGraph) -> DataFrame:
    """Build one searchable row per metabolite with its first chemical record, synonyms, classes and edge counts."""
    chemical_columns = ["common_name", "inchi_key", "monoisotop_mass"]
    synonyms = graph.targets(
        "HAS_SYNONYM", "metabolite_id", "synonym_id", "synonym_text"
    )
    edge_file_by_column = {
        "n_pathways": "contains_metabolite",
        "n_ontology_terms": "has_ontology",
        "n_features": "matches_to",
    }
    edges = graph.stacked_edges(
        [graph.schema.edge(file_name) for file_name in edge_file_by_column.values()]
    )
    attribute_tables = [
        first_per_key(
            get_chemical_records(graph, *chemical_columns),
            ["metabolite_id"],
            "record_id",
            chemical_columns,
        ),
        synonyms.groupBy("metabolite_id").agg(
            *named_columns(synonyms="sort_array(collect_set(synonym_text))")
        ),
        classes(graph)
        .groupBy("metabolite_id")
        .agg(*named_columns(classes="sort_array(collect_set(class_name))")),
        edges.groupBy(
            *named_columns(
                metabolite_id="IF(file_name = 'has_ontology', src_key, dst_key)"
            )
        ).agg(
            *named_columns(
                **{
                    name: f"count_if(file_name = '{file_name}')"
                    for name, file_name in edge_file_by_column.items()
                }
            )
        ),
    ]
    profiles = graph.nodes("Metabolite", "metabolite_id")
    for table in attribute_tables:
        profiles = profiles.join(table, "metabolite_id", "left")
    array_columns = {name: coalesce(name, array()) for name in ("synonyms", "classes")}
    return profiles.fillna(0, list(edge_file_by_column)).withColumns(array_columns)


def ambiguous_synonyms(graph: PropertyGraph) -> DataFrame:
    """Find synonyms that map to more than one metabolite, ignoring case and leading or trailing spaces."""
    agg_exprs = named_columns(
        metabolite_ids="sort_array(collect_set(metabolite_id))",
        n_spellings="count(DISTINCT synonym_text)",
    )
    return (
        get_synonyms(graph)
        .groupBy("folded_name")
        .agg(*agg_exprs)
        .filter("size(metabolite_ids) > 1")
        .selectExpr(
            "folded_name",
            "bigint(size(metabolite_ids)) AS n_metabolites",
            "metabolite_ids",
            "n_spellings",
        )
    )


def stereoisomer_groups(graph: PropertyGraph) -> DataFrame:
    """Group metabolites by InChIKey skeleton, keeping the skeletons with more than one distinct InChIKey."""
    return (
        get_chemical_records(graph, "inchi_key")
        .filter(is_inchikey("inchi_key"))
        .groupBy(inchikey_skeleton("inchi_key").alias("skeleton"))
        .agg(
            *named_columns(
                inchi_keys="sort_array(collect_set(inchi_key))",
                metabolite_ids="sort_array(collect_set(metabolite_id))",
            )
        )
        .filter("size(inchi_keys) > 1")
    )


def formula_mass_check(graph: PropertyGraph, tolerance: float = 0.01) -> DataFrame:
    """Validate each chemical record's stated monoisotopic mass against the mass computed from its formula."""
    status_expr = (
        "CASE WHEN formula_mass IS NULL THEN 'no_formula' WHEN stated_mass IS NULL THEN 'no_mass'"
        f" WHEN abs(stated_mass - formula_mass) <= {tolerance}D THEN 'ok' ELSE 'mismatch' END"
    )
    return (
        graph.nodes("Chem_Props", "chem_source_id", "monoisotop_mass", "mol_formula")
        .select(
            "chem_source_id",
            *named_columns(stated_mass="monoisotop_mass"),
            monoisotopic_mass("mol_formula").alias("formula_mass"),
        )
        .select("*", *named_columns(status=status_expr))
    )


def ontology_count_check(graph: PropertyGraph) -> DataFrame:
    """Reconcile each ontology term's source-reported member count with the number of members loaded."""
    members = graph.edges("HAS_ONTOLOGY", "metabolite_id", "ontology_id")
    actual_counts = members.groupBy("ontology_id").agg(
        *named_columns(actual_count="count(*)")
    )
    status_expr = (
        "CASE WHEN stated_count IS NULL THEN 'unstated' WHEN stated_count = actual_count THEN 'equal'"
        " WHEN stated_count > actual_count THEN 'too_high' ELSE 'too_low' END"
    )
    return (
        graph.nodes("Ontology", "ontology_id", "common_name", "met_count")
        .select(
            "ontology_id",
            "common_name",
            parse_double("met_count").alias("stated_count"),
        )
        .join(actual_counts, "ontology_id", "left")
        .fillna(0, "actual_count")
        .select("*", *named_columns(status=status_expr))
    )
