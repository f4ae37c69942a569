"""Build peptide nodes and proteomics graph edges from protein groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, posexplode

from omicweave.functions.expressions import named_columns
from omicweave.functions.text import distinct_tokens, is_present, split_list
from omicweave.graph.catalog import PROTEOMICS_GRAPH
from omicweave.graph.store import GraphStore, Load
from omicweave.operators.ordered import assign_first_seen_ids, add_row_numbers
from omicweave.operators.reshape import explode_delimited, union_all
from omicweave.plans.proteomics.groups import (
    LIST_COLUMNS,
    unpivot_detected_intensities,
    get_sample_names,
)


def explode_list_columns(groups: DataFrame) -> DataFrame:
    """Explode both list columns into tokens, keeping the row ordinal within the experiment and the list position."""
    list_rows = groups.select("experiment_id", "row_id", *LIST_COLUMNS)
    numbered_rows = add_row_numbers(
        list_rows, ["experiment_id"], ["row_id"], "row_ordinal"
    )
    unpivoted = numbered_rows.unpivot(
        ["experiment_id", "row_ordinal"], list(LIST_COLUMNS), "list_name", "cell"
    )
    return explode_delimited(unpivoted, "cell")


def build_peptide_catalog(groups: DataFrame) -> DataFrame:
    """Return each experiment's distinct peptides, numbered from 0 in order of first appearance."""
    tokens = posexplode(split_list("peptide_sequences")).alias(
        "position", "peptide_sequence"
    )
    peptides = groups.select("experiment_id", "row_id", tokens)
    return assign_first_seen_ids(
        peptides,
        ["experiment_id"],
        "peptide_sequence",
        ["row_id", "position"],
        "peptide_id",
    )


def build_experiment_peptide_edges(groups: DataFrame) -> DataFrame:
    """Build an edge from each experiment to each distinct peptide observed in it."""
    peptide = explode(split_list("peptide_sequences")).alias("peptide_sequence")
    return groups.select(peptide, "experiment_id").distinct()


def build_inference_edges(
    groups: DataFrame, origin: str = "experiment_id"
) -> DataFrame:
    """Build an edge for every protein-peptide pair within a group, as reported by the search engine.

    Both lists are in the same row, so no join or shuffle is needed. Duplicates are kept. Each edge includes
    its group's ``origin`` column.
    """
    protein = explode(split_list("protein_ids")).alias("uniprot_id")
    return (
        groups.withColumn("peptides", split_list("peptide_sequences"))
        .select(origin, protein, "peptides")
        .selectExpr(origin, "uniprot_id", "explode(peptides) AS peptide_sequence")
    )


def build_quantification_edges(
    groups: DataFrame, origin: str = "experiment_id"
) -> DataFrame:
    """Build an edge between each protein and each sample that detected its group, with the full group intensity."""
    with_proteins = groups.withColumn("proteins", split_list("protein_ids"))
    return unpivot_detected_intensities(with_proteins, origin, "proteins").selectExpr(
        origin, "explode(proteins) AS uniprot_id", "lfq_intensity", "sample_name"
    )


def with_token_sets(groups: DataFrame) -> DataFrame:
    """Add ``proteins`` and ``peptides`` arrays containing the distinct non-empty tokens of each list."""
    return groups.withColumns(
        {
            "proteins": distinct_tokens("protein_ids"),
            "peptides": distinct_tokens("peptide_sequences"),
        }
    )


def filter_groups_with_evidence(groups: DataFrame) -> DataFrame:
    """Keep the groups with at least one protein and one peptide, and apply ``with_token_sets``."""
    has_protein, has_peptide = (
        is_present(name) & col(name).rlike("[^;]") for name in LIST_COLUMNS
    )
    return with_token_sets(groups.filter(has_protein & has_peptide))


def build_peptide_protein_pairs(groups: DataFrame) -> DataFrame:
    """Return ``experiment_id``, ``peptide_sequence`` and ``uniprot_id``, once per group that lists the pair."""
    return (
        with_token_sets(groups)
        .selectExpr("experiment_id", "explode(proteins) AS uniprot_id", "peptides")
        .selectExpr(
            "experiment_id", "explode(peptides) AS peptide_sequence", "uniprot_id"
        )
    )


def build_peptide_registry(groups: DataFrame) -> DataFrame:
    """Assign each peptide a global ID and count the experiments and proteins it occurs in.

    IDs are assigned in order of first appearance, so appending rows never changes an existing ID.
    """
    occurrences = with_token_sets(groups).selectExpr(
        "experiment_id",
        "row_id",
        "posexplode(peptides) AS (position, peptide_sequence)",
    )
    first_seen_aggs = {"row_id": "min(row_id)", "position": "min_by(position, row_id)"}
    peptide_stats = (
        occurrences.groupBy("peptide_sequence", "experiment_id")
        .agg(*named_columns(**first_seen_aggs))
        .groupBy("peptide_sequence")
        .agg(
            *named_columns(
                **first_seen_aggs,
                first_experiment_id="min_by(experiment_id, row_id)",
                n_experiments="count(*)",
            )
        )
    )
    protein_counts = (
        build_peptide_protein_pairs(groups)
        .groupBy("peptide_sequence")
        .agg(*named_columns(n_proteins="count(DISTINCT uniprot_id)"))
    )
    peptides = peptide_stats.join(
        protein_counts.hint("merge"), "peptide_sequence", "left"
    ).fillna(0, "n_proteins")
    return add_row_numbers(peptides, [], ["row_id", "position"], "peptide_id").select(
        "peptide_id",
        "peptide_sequence",
        "first_experiment_id",
        "n_experiments",
        "n_proteins",
    )


def load_proteomics_graph(groups: DataFrame, store: GraphStore) -> Load:
    """Merge experiment, peptide, protein and sample nodes, and the edges between them, into a graph store.

    Samples are keyed by ``<experiment_id>/<sample name>``. Reloading an experiment is idempotent.
    """
    samples = lit(get_sample_names(groups, *LIST_COLUMNS)).cast("array<string>")
    tokenized_groups = with_token_sets(groups)
    experiments = groups.groupBy("experiment_id").agg(
        *named_columns(row_id="min(row_id)")
    )
    sample_key = "concat(experiment_id, '/', sample_name)"

    def build_nodes(df: DataFrame, file_name: str, key: str) -> DataFrame:
        return df.select(
            "row_id", *named_columns(file_name=f"'{file_name}'", node_key=key)
        )

    def build_edges(
        df: DataFrame, file_name: str, src: str, dst: str, *properties: str
    ) -> DataFrame:
        return df.select(
            "row_id",
            *properties,
            *named_columns(file_name=f"'{file_name}'", src_key=src, dst_key=dst),
        )

    node_dfs = [
        build_nodes(experiments, "experiments", "experiment_id"),
        build_nodes(tokenized_groups, "peptides", "explode(peptides)"),
        build_nodes(tokenized_groups, "proteins", "explode(proteins)"),
        build_nodes(
            experiments.withColumn("sample_name", explode(samples)),
            "samples",
            sample_key,
        ),
    ]
    protein_rows = tokenized_groups.withColumn("protein", explode("proteins"))
    detected_intensities = unpivot_detected_intensities(
        tokenized_groups, "row_id", "experiment_id", "proteins"
    )
    edge_dfs = [
        build_edges(tokenized_groups, "MAXQUANT", "experiment_id", "explode(peptides)"),
        build_edges(protein_rows, "INFERENCE", "explode(peptides)", "protein"),
        build_edges(
            detected_intensities,
            "QUANTIFICATION",
            sample_key,
            "explode(proteins)",
            "lfq_intensity",
        ),
    ]
    return store.merge(
        PROTEOMICS_GRAPH, union_all(node_dfs), union_all(edge_dfs), check_ends=False
    )
