"""Incremental maintenance of pathway membership as loads are merged into the stored reaction graph.

A pathway's members are the metabolites and proteins of its reactions, and a member's support is the number of those
reactions that involve it. Membership is a join of pathway reactions with reaction members. Both inputs are
append-only, so the delta of the join for one load is

    (new pathway reactions JOIN all members) UNION ALL (previous pathway reactions JOIN new members).

Both terms prefilter the stored edges to the reactions affected by the load. The deltas are appended to two side tables
of the graph and committed atomically with the load.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from omicweave.functions.expressions import named_columns
from omicweave.graph.catalog import REACTION_GRAPH
from omicweave.graph.model import PropertyGraph
from omicweave.graph.store import GraphStore, Load, SideTable
from omicweave.operators.joins import many_to_many_skew_join
from omicweave.operators.reshape import union_all
from omicweave.operators.sieve import KeySieve
from omicweave.plans.reactions.tables import (
    MEMBER_KEYS,
    get_pathway_reactions,
    get_reaction_members,
)
from omicweave.session import run_concurrently
from omicweave.sources.scratch import materialize

_PATHWAY_MEMBER_KEYS = ("pathway_id", *MEMBER_KEYS)
_PATHWAY_MEMBER_SCHEMA = "pathway_id STRING, member_label STRING, member_key STRING"

# Rows are deltas: sum them to get a member's total support.
SUPPORT_TABLE = SideTable(
    "pathway_support", f"{_PATHWAY_MEMBER_SCHEMA}, support BIGINT", _PATHWAY_MEMBER_KEYS
)
CHANGES_TABLE = SideTable(
    "pathway_changes",
    f"load_no INT, {_PATHWAY_MEMBER_SCHEMA}, n_before BIGINT, n_after BIGINT",
    ("load_no", *_PATHWAY_MEMBER_KEYS),
)


def publish_load(
    store: GraphStore,
    load_no: int,
    node_rows: DataFrame | None,
    edge_rows: DataFrame | None,
    order: str = "row_id",
) -> Load:
    """Merge one load like ``GraphStore.merge``, and log every pathway member whose support increased.

    Reapplying the latest load is a no-op. If another writer has added edges since the last load, the stored support is
    fully recomputed first; those edges do not appear in the change log.
    """
    previous_manifest = store.current(REACTION_GRAPH)
    load = store.prepare(REACTION_GRAPH, node_rows, edge_rows, order=order)
    previous_graph = store.view(load.manifest, previous_manifest.folders)
    if not previous_manifest.is_current(SUPPORT_TABLE):
        support = _count_support(
            many_to_many_skew_join(
                get_pathway_reactions(previous_graph),
                get_reaction_members(previous_graph),
                "reaction_id",
            )
        )
        load = store.append(
            load.excluding(previous_manifest.segments(SUPPORT_TABLE.name)),
            SUPPORT_TABLE,
            support,
        )
    if load.manifest.edge_revision > previous_manifest.edge_revision:
        delta_graph = store.view(load.manifest, load.new_folders)
        deltas, changed_key_filter = KeySieve.over(
            _compute_support_deltas(
                previous_graph, delta_graph, store.view(load.manifest)
            ),
            _PATHWAY_MEMBER_KEYS,
        )
        previous_support = (
            changed_key_filter.narrow(store.read(load.manifest, SUPPORT_TABLE))
            .groupBy(*_PATHWAY_MEMBER_KEYS)
            .agg(*named_columns(n_before="sum(support)"))
        )
        changes = materialize(
            deltas.join(previous_support, list(_PATHWAY_MEMBER_KEYS), "left").fillna(
                0, "n_before"
            )
        )
        change_log = changes.select(
            "*",
            lit(load_no).alias("load_no"),
            *named_columns(n_after="n_before + support"),
        )
        load = store.append(
            store.append(load, SUPPORT_TABLE, changes), CHANGES_TABLE, change_log
        )
    return store.commit(load)


def read_pathway_changes(store: GraphStore) -> DataFrame:
    """Read the change log: per ``load_no``, the members whose support increased from ``n_before`` to ``n_after``."""
    return store.read(store.current(REACTION_GRAPH), CHANGES_TABLE)


def read_pathway_members(store: GraphStore) -> DataFrame:
    """Read each pathway's members and their ``support`` as of the latest published load."""
    return (
        store.read(store.current(REACTION_GRAPH), SUPPORT_TABLE)
        .groupBy(*_PATHWAY_MEMBER_KEYS)
        .agg(*named_columns(support="sum(support)"))
    )


def _compute_support_deltas(
    previous_graph: PropertyGraph,
    delta_graph: PropertyGraph,
    current_graph: PropertyGraph,
) -> DataFrame:
    spark = delta_graph.edge_rows.sparkSession
    filter_jobs = [
        partial(KeySieve.over, get_edges(delta_graph), ["reaction_id"])
        for get_edges in (get_pathway_reactions, get_reaction_members)
    ]
    (new_reactions, new_reaction_filter), (new_members, new_member_filter) = (
        run_concurrently(spark, filter_jobs)
    )
    join_side_jobs = [
        partial(
            _union_join_terms,
            new_reactions,
            new_member_filter.narrow(get_pathway_reactions(previous_graph)),
        ),
        partial(
            _union_join_terms,
            new_reaction_filter.narrow(get_reaction_members(current_graph)),
            new_members,
        ),
    ]
    return _count_support(
        many_to_many_skew_join(
            *run_concurrently(spark, join_side_jobs), ["reaction_id", "term"]
        )
    )


def _union_join_terms(*terms: DataFrame) -> DataFrame:
    """Union one side of several joins, tagging each with a ``term`` index so they can run as a single join."""
    return materialize(
        union_all(df.withColumn("term", lit(index)) for index, df in enumerate(terms))
    )


def _count_support(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy(*_PATHWAY_MEMBER_KEYS).agg(
        *named_columns(support="count(*)")
    )
