"""Graph algorithms on the metabolite network, which has an edge from each substrate of a reaction to each product.

A few *currency* metabolites, such as water and ATP, take part in most reactions and would connect
nearly all nodes. They are identified as the metabolites with the highest reaction counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from omicweave.functions.expressions import named_columns
from omicweave.graph.model import PropertyGraph
from omicweave.graph.search import find_nodes
from omicweave.operators.communities import detect_communities
from omicweave.operators.components import symmetrize_edges
from omicweave.operators.cycles import strongly_connected_components
from omicweave.operators.joins import many_to_many_skew_join, skew_join
from omicweave.operators.pagerank import pagerank
from omicweave.operators.propagation import forward_closure, find_nearest_sources
from omicweave.plans.reactions.tables import (
    IS_PRODUCT,
    IS_SUBSTRATE,
    get_catalysts,
    get_participants,
)
from omicweave.sources.scratch import materialize

N_CURRENCY_METABOLITES = 6

# A reaction with more substrate-product pairs than this becomes an intermediate node instead of direct edges.
_MAX_DIRECT_LINKS = 16
_ROLE_COUNT_EXPRS = {
    "n_consuming": f"count_if({IS_SUBSTRATE})",
    "n_producing": f"count_if({IS_PRODUCT})",
}


def find_dead_ends(graph: PropertyGraph) -> DataFrame:
    """Find dead-end metabolites: those that are never produced or never consumed."""
    role_counts = (
        get_participants(graph, "edge_role")
        .groupBy("metabolite_id")
        .agg(*named_columns(**_ROLE_COUNT_EXPRS))
    )
    status_expr = "CASE WHEN n_consuming > 0 THEN 'never_produced' WHEN n_producing > 0 THEN 'never_consumed' ELSE 'unused' END"
    return (
        graph.nodes("Metabolite", "metabolite_id", "node_name")
        .join(role_counts, "metabolite_id", "left")
        .fillna(0, list(_ROLE_COUNT_EXPRS))
        .filter("n_consuming = 0 OR n_producing = 0")
        .select("*", *named_columns(status=status_expr))
    )


def find_downstream_metabolites(
    graph: PropertyGraph, gene: str, n_currency: int = N_CURRENCY_METABOLITES
) -> DataFrame:
    """Find metabolites reachable from the products of a gene's enzymes, with the distance and nearest source."""
    participants = materialize(get_participants(graph, "edge_role"))
    participants = _exclude_currency(
        participants, _find_currency_metabolites(participants, n_currency)
    )
    proteins = find_nodes(graph, "Protein", gene_name=gene).selectExpr(
        "node_key AS protein_id"
    )
    reactions = (
        skew_join(get_catalysts(graph), proteins, "protein_id", "left_semi")
        .select("reaction_id")
        .distinct()
    )
    products = skew_join(
        participants.filter(IS_PRODUCT), reactions, "reaction_id", "left_semi"
    )
    reachable = find_nearest_sources(
        products.selectExpr("concat('m', metabolite_id) AS node").distinct(),
        _build_sparse_conversion_edges(participants),
    )
    return _filter_metabolite_nodes(reachable).selectExpr(
        "metabolite_id", "distance", "substr(source, 2) AS source_id"
    )


def find_interconvertible_pools(
    graph: PropertyGraph, n_currency: int = N_CURRENCY_METABOLITES
) -> DataFrame:
    """Assign each non-currency metabolite to a pool, defined as its strongly connected component."""
    participants = materialize(get_participants(graph, "edge_role"))
    currency = _find_currency_metabolites(participants, n_currency)
    components = _filter_metabolite_nodes(
        strongly_connected_components(
            _build_sparse_conversion_edges(_exclude_currency(participants, currency))
        )
    )
    pools = components.groupBy("component").agg(
        *named_columns(pool_id="min(metabolite_id)", pool_size="count(*)")
    )
    return (
        _exclude_currency(graph.nodes("Metabolite", "metabolite_id"), currency)
        .join(skew_join(components, pools, "component"), "metabolite_id", "left")
        .select(
            "metabolite_id",
            *named_columns(
                pool_id="coalesce(pool_id, metabolite_id)",
                pool_size="coalesce(pool_size, 1)",
            ),
        )
    )


def compute_centrality(graph: PropertyGraph, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of every metabolite, including currency metabolites."""
    conversions = _build_conversion_edges(
        materialize(get_participants(graph, "edge_role"))
    ).distinct()
    return pagerank(
        graph.nodes("Metabolite", "node"), conversions, iterations
    ).withColumnRenamed("node", "metabolite_id")


def find_producible_metabolites(
    graph: PropertyGraph, n_currency: int = N_CURRENCY_METABOLITES
) -> DataFrame:
    """Return the first round in which each metabolite becomes available, or null if it never does.

    A reaction requires all its substrates. The seed set is the currency metabolites plus the nutrients,
    which are consumed but never produced.
    """
    participants = materialize(get_participants(graph, "edge_role"))
    role_counts = participants.groupBy("metabolite_id").agg(
        *named_columns(**_ROLE_COUNT_EXPRS)
    )
    nutrients = role_counts.filter("n_consuming > 0 AND n_producing = 0").select(
        "metabolite_id"
    )
    seeds = (
        nutrients.union(_find_currency_metabolites(participants, n_currency))
        .distinct()
        .toDF("item")
    )
    substrates, products = (
        participants.filter(role_filter).selectExpr(
            "reaction_id AS rule", "metabolite_id AS item"
        )
        for role_filter in (IS_SUBSTRATE, IS_PRODUCT)
    )
    available = forward_closure(seeds, substrates, products).toDF(
        "metabolite_id", "first_round"
    )
    return graph.nodes("Metabolite", "metabolite_id").join(
        available, "metabolite_id", "left"
    )


def detect_modules(
    graph: PropertyGraph, n_currency: int = N_CURRENCY_METABOLITES
) -> DataFrame:
    """Cluster non-isolated metabolites into densely connected modules, each labelled by its minimum metabolite ID."""
    participants = materialize(get_participants(graph, "edge_role"))
    conversions = _build_conversion_edges(
        _exclude_currency(
            participants, _find_currency_metabolites(participants, n_currency)
        )
    )
    undirected_edges = materialize(
        conversions.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        ).distinct()
    )
    degrees = (
        symmetrize_edges(undirected_edges)
        .groupBy(*named_columns(node="src"))
        .agg(*named_columns(n_neighbours="count(*)"))
    )
    assignments = materialize(
        degrees.join(detect_communities(undirected_edges), "node")
    )
    module_ids = assignments.groupBy("community").agg(
        *named_columns(module_id="min(node)")
    )
    return skew_join(assignments, module_ids, "community").selectExpr(
        "node AS metabolite_id", "n_neighbours", "module_id"
    )


def _find_currency_metabolites(participants: DataFrame, n: int) -> DataFrame:
    sorted_counts = (
        participants.groupBy("metabolite_id")
        .count()
        .orderBy(desc("count"), "metabolite_id")
    )
    return sorted_counts.limit(n).select("metabolite_id")


def _exclude_currency(df: DataFrame, currency: DataFrame) -> DataFrame:
    return df.join(broadcast(currency), "metabolite_id", "left_anti")


def _build_conversion_edges(participants: DataFrame) -> DataFrame:
    """Build an edge from substrate ``src`` to product ``dst`` for every substrate-product pair of each reaction."""
    substrates = participants.filter(IS_SUBSTRATE).selectExpr(
        "reaction_id", "metabolite_id AS src"
    )
    products = participants.filter(IS_PRODUCT).selectExpr(
        "reaction_id", "metabolite_id AS dst"
    )
    return many_to_many_skew_join(substrates, products, "reaction_id").drop(
        "reaction_id"
    )


def _build_sparse_conversion_edges(participants: DataFrame) -> DataFrame:
    """Build a linear-size edge list with the same reachability and distances as ``_build_conversion_edges``.

    Metabolite nodes are prefixed with ``m``. A large reaction, such as one for biomass, becomes a node prefixed
    with ``r``, with edges of length 1 from its substrates and edges of length 0 to its products.
    """
    role_counts = participants.groupBy("reaction_id").agg(
        *named_columns(**_ROLE_COUNT_EXPRS)
    )
    large_reactions = role_counts.filter(
        f"n_consuming * double(n_producing) > {_MAX_DIRECT_LINKS}"
    ).select("reaction_id")
    direct_edges = _build_conversion_edges(
        skew_join(participants, large_reactions, "reaction_id", "left_anti")
    ).distinct()
    metabolite_node = "concat('m', metabolite_id)"
    reaction_node = "concat('r', reaction_id)"
    large_reaction_participants = skew_join(
        participants, large_reactions, "reaction_id", "left_semi"
    )
    return (
        direct_edges.selectExpr(
            "concat('m', src) AS src", "concat('m', dst) AS dst", "1 AS length"
        )
        .union(
            large_reaction_participants.filter(IS_SUBSTRATE).selectExpr(
                metabolite_node, reaction_node, "1"
            )
        )
        .union(
            large_reaction_participants.filter(IS_PRODUCT).selectExpr(
                reaction_node, metabolite_node, "0"
            )
        )
    )


def _filter_metabolite_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.filter("startswith(node, 'm')").withColumn(
        "metabolite_id", expr("substr(node, 2)")
    )
