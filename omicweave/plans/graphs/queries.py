"""Queries that store and audit the graphs in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from omicweave.graph import deliveries
from omicweave.graph.catalog import METABOLITE_GRAPH, REACTION_GRAPH
from omicweave.graph.search import build_value_index
from omicweave.graph.store import GraphStore
from omicweave.operators.reshape import union_all
from omicweave.plans.graphs import audit
from omicweave.plans.inputs import load_metabolite_graph, load_reaction_graph
from omicweave.session import run_concurrently
from omicweave.sources.scratch import new_scratch_path
from omicweave.sources.tables import write_table


def _store_both_graphs(
    spark: SparkSession, data_dir: str, output: str | None, with_edges: bool = True
) -> GraphStore:
    path = output or new_scratch_path(spark, "store")
    graphs = load_metabolite_graph(spark, data_dir), load_reaction_graph(
        spark, data_dir
    )
    merge = GraphStore(spark, path).merge
    merge_tasks = [
        partial(
            merge,
            graph.schema,
            graph.node_rows,
            graph.edge_rows if with_edges else None,
        )
        for graph in graphs
    ]
    run_concurrently(spark, merge_tasks)
    return GraphStore(spark, path)


def store_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both graphs to one store and return a summary of its contents."""
    return _store_both_graphs(spark, data_dir, output).describe()


def index_node_properties(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the nodes of both graphs and return an inverted index from keys and names to nodes."""
    store = _store_both_graphs(spark, data_dir, output, with_edges=False)
    return union_all(
        build_value_index(store.open(schema.name))
        for schema in (METABOLITE_GRAPH, REACTION_GRAPH)
    )


def merge_metabolite_graph_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the metabolite graph's loads sequentially and return the source row of each node and edge."""
    view = load_metabolite_graph(spark, data_dir)
    store = GraphStore(spark, output or new_scratch_path(spark, "store"))
    deliveries.merge_all_loads(store, view)
    return store.view(store.current(view.schema)).elements("load_no", "row_id")


def resume_reaction_graph_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the reaction graph's batches, stopping and resuming midway, and return the batch journal."""
    view = load_reaction_graph(spark, data_dir)
    path = output or new_scratch_path(spark, "store")
    deliveries.apply_pending_batches(
        GraphStore(spark, path), view, stop_after=len(view.schema.nodes)
    )
    reopened_store = GraphStore(spark, path)
    deliveries.apply_pending_batches(reopened_store, view)
    return deliveries.read_batch_journal(reopened_store, view.schema)


def dangling_edge_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the edge rows dropped during loading, partitioned by graph and file."""
    dangling_edges = union_all(
        audit.find_dangling_edges(load_graph(spark, data_dir))
        for load_graph in (load_metabolite_graph, load_reaction_graph)
    )
    return write_table(
        dangling_edges, output, "dangling_edge_rows", ["graph_name", "file_name"]
    )


def edge_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metabolite graph edge rows with malformed keys, along with the suggested corrections."""
    return audit.suggest_key_repairs(load_metabolite_graph(spark, data_dir))


def node_property_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property updates that the metabolite graph ignores because it keeps the first row per key."""
    return audit.find_property_conflicts(load_metabolite_graph(spark, data_dir))


def lost_reaction_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metabolites with multiple roles in one reaction; the graph keeps only the first role."""
    conflicts = audit.find_discarded_edge_values(
        load_reaction_graph(spark, data_dir), "CONTAINS", "edge_role"
    )
    return conflicts.toDF(
        "reaction_id", "metabolite_id", "kept_role", "lost_roles", "n_rows"
    )


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree and out-degree of every node in the metabolite graph."""
    return audit.node_degrees(load_metabolite_graph(spark, data_dir))
