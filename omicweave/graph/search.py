"""Node lookups and graph traversal."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from omicweave.functions.expressions import map_literal_values, named_columns
from omicweave.graph.merge import ENDPOINTS, filter_by_tables
from omicweave.graph.model import PropertyGraph
from omicweave.operators.joins import many_to_many_skew_join, skew_join
from omicweave.operators.reshape import require_columns, union_all
from omicweave.operators.sieve import KeySieve
from omicweave.sources.scratch import materialize

# A single task produces this many walks in seconds, so nodes with fewer walks don't need skew handling.
_HUB_WALK_THRESHOLD = 5_000_000


class Hop(NamedTuple):
    """One traversal step: the edge table to follow and the output column name for the node key it reaches."""

    edge: str
    arrives_as: str
    backwards: bool = False


def find_nodes(
    graph: PropertyGraph, label: str, /, **filters: str | float
) -> DataFrame:
    """Return the nodes with the given label whose ``node_key`` or properties equal the given values.

    A column may also be specified by its search name or import header, such as ``gene`` or ``ramp_id``. On a stored
    graph the predicates are pushed down to the Parquet scan, which skips all but a few pages for a key, and all but
    a few row groups for a rare value of a searchable property.
    """
    spec = graph.schema.node(label)
    nodes_df = graph.table(spec.file_name)
    columns = list(map(spec.column_of, filters))
    require_columns(nodes_df.columns, columns, label)
    column_types = dict(nodes_df.dtypes)
    for column, value in zip(columns, filters.values()):
        nodes_df = nodes_df.filter(col(column) == lit(value).cast(column_types[column]))
    return nodes_df


def find_nodes_by_values(
    graph: PropertyGraph, label: str, column: str, values_df: DataFrame
) -> DataFrame:
    """Look up every value of a single-column DataFrame in a key or property column.

    The result has one row per distinct value and matching node. An unmatched value appears
    once, with a null ``node_key``.
    """
    column = graph.schema.node(label).column_of(column)
    values_df, key_filter = KeySieve.over(values_df.toDF(column).distinct(), [column])
    return skew_join(
        values_df, key_filter.narrow(find_nodes(graph, label)), column, "left"
    )


def build_value_index(graph: PropertyGraph) -> DataFrame:
    """Build an inverted index from each label, search name and value to the keys of the matching nodes."""
    tables = graph.schema.nodes
    columns = list(
        dict.fromkeys(column for spec in tables for column in spec.search_names)
    )
    search_fields = {
        spec.file_name: [
            [spec.label, name, column] for column, name in spec.search_names.items()
        ]
        for spec in tables
    }
    value_expr = (
        "CASE entry[2] "
        + " ".join(f"WHEN '{column}' THEN string({column})" for column in columns)
        + " END"
    )
    return (
        graph.stacked_nodes(tables, columns[1:])
        .withColumn("entry", explode(map_literal_values("file_name", search_fields)))
        .select(
            "node_key",
            *named_columns(
                label="entry[0]", property_name="entry[1]", property_value=value_expr
            ),
        )
        .dropna()
        .groupBy(
            lit(graph.schema.name).alias("graph_name"),
            "label",
            "property_name",
            "property_value",
        )
        .agg(
            *named_columns(
                node_keys="sort_array(collect_list(node_key))", n_nodes="count(*)"
            )
        )
    )


def traverse(
    graph: PropertyGraph,
    start_label: str,
    start_col: str,
    hops: Sequence[Hop],
    start_keys: DataFrame | None = None,
) -> DataFrame:
    """Return every walk along ``hops`` from the nodes labeled ``start_label``, with one key column per step.

    ``start_keys``, a single-column DataFrame, restricts the start nodes; only the edges reachable from them are
    then shuffled. A walk may revisit a node or an edge. Incomplete walks are dropped.
    """
    key_cols = [start_col, *(hop.arrives_as for hop in hops)]
    if len(set(key_cols)) < len(key_cols):
        raise ValueError(f"Each step needs a column name of its own: {key_cols}")
    current_spec, hop_dfs = graph.schema.node(start_label), []
    for hop, from_col in zip(hops, key_cols):
        spec = graph.schema.edge(hop.edge)
        from_spec, to_spec = (
            (spec.target, spec.source) if hop.backwards else (spec.source, spec.target)
        )
        if from_spec != current_spec:
            direction = "backwards" if hop.backwards else "forwards"
            raise ValueError(
                f"{spec.table_name} can't be followed {direction} from {current_spec.label}"
            )
        endpoint_cols = (
            (hop.arrives_as, from_col) if hop.backwards else (from_col, hop.arrives_as)
        )
        hop_dfs.append(graph.edges(spec.file_name, *endpoint_cols))
        current_spec = to_spec

    hop_dfs = hop_dfs or [graph.nodes(start_label, start_col)]
    if start_keys is None:
        max_degrees = _compute_max_degrees(*_get_hop_join_keys(graph, hops))
    else:
        hop_dfs = _semi_join_reduce(hop_dfs, key_cols, start_keys)
        key_dfs = [
            hop_df.select(join_key)
            for i, join_key in enumerate(key_cols[1:-1])
            for hop_df in hop_dfs[i : i + 2]
        ]
        max_degrees = _compute_max_degrees(key_dfs, range(len(key_dfs)))
    walks_df = hop_dfs[0]
    for n_joined, (hop_df, join_key, may_be_hub) in enumerate(
        zip(hop_dfs[1:], key_cols[1:], _flag_possible_hubs(max_degrees))
    ):
        if may_be_hub:
            # This join reads its inputs twice, so materialize to keep the query plan from doubling at every hop.
            walks_df = many_to_many_skew_join(
                materialize(walks_df) if n_joined else walks_df, hop_df, join_key
            )
        else:
            walks_df = skew_join(walks_df, hop_df, join_key)
    return walks_df.select(*key_cols)


def _semi_join_reduce(
    hop_dfs: Sequence[DataFrame], key_cols: Sequence[str], start_keys: DataFrame
) -> list[DataFrame]:
    """Prune each hop's edges with a semi-join reduction.

    The forward pass keeps edges reachable from the start keys, and the backward pass keeps those that lead to a
    complete walk. Subsequent joins therefore never produce a partial walk that is discarded later.
    """
    reduced_dfs, (_, frontier) = [], KeySieve.over(
        start_keys.toDF(key_cols[0]), key_cols[:1]
    )
    for hop_df, to_col in zip(hop_dfs, key_cols[1:] or key_cols):
        hop_df, frontier = KeySieve.over(frontier.select(hop_df), [to_col])
        reduced_dfs.append(hop_df)
    for i in reversed(range(1, len(hop_dfs))):
        next_keys_df = reduced_dfs[i].select(key_cols[i]).distinct()
        reduced_dfs[i - 1] = materialize(
            skew_join(reduced_dfs[i - 1], next_keys_df, key_cols[i], "left_semi")
        )
    return reduced_dfs


def _get_hop_join_keys(
    graph: PropertyGraph, hops: Sequence[Hop]
) -> tuple[list[DataFrame], list[int]]:
    """Return one DataFrame per distinct join key column, and an index into that list for each side of each join."""
    endpoints = [
        (graph.schema.edge(hop.edge), side)
        for hop in hops
        for side in (ENDPOINTS[::-1] if hop.backwards else ENDPOINTS)
    ][1:-1]
    distinct_endpoints = list(dict.fromkeys(endpoints))
    key_dfs = [
        filter_by_tables(graph.edge_rows, [spec]).select(f"{side}_key")
        for spec, side in distinct_endpoints
    ]
    return key_dfs, list(map(distinct_endpoints.index, endpoints))


def _compute_max_degrees(
    key_dfs: Sequence[DataFrame], indices: Sequence[int]
) -> list[int]:
    """Return the count of the most frequent non-null key in each single-column DataFrame selected by ``indices``."""
    if not key_dfs:
        return []
    keys_df = union_all(
        df.toDF("key").withColumn("number", lit(i)) for i, df in enumerate(key_dfs)
    )
    max_counts = dict(
        keys_df.dropna()
        .groupBy("number", "key")
        .count()
        .groupBy("number")
        .max("count")
        .collect()
    )
    return [max_counts.get(index, 0) for index in indices]


def _flag_possible_hubs(max_degrees: Sequence[int]) -> Iterator[bool]:
    """Yield whether each join between consecutive hops may contain a hub node, given its max in- and out-degree."""
    max_incoming_walks = 1
    for in_degree, out_degree in zip(max_degrees[::2], max_degrees[1::2]):
        max_incoming_walks *= in_degree
        yield max_incoming_walks * out_degree > _HUB_WALK_THRESHOLD
