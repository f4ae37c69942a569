"""Streaming merges of node and edge rows.

As in a batch load, the row with the lowest ``row_id`` supplies the properties, regardless of arrival order.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from omicweave.functions.expressions import map_literal_values, named_columns
from omicweave.graph.merge import (
    ENDPOINTS,
    get_endpoint_files,
    flag_endpoints,
    nullify_undeclared_properties,
    filter_by_tables,
    cast_numeric_properties,
)
from omicweave.graph.schema import EDGE_KEY, NODE_KEY, GraphSchema, collect_properties
from omicweave.operators.joins import materialize_join_side, skew_join
from omicweave.operators.keyed import anti_join, first_per_key
from omicweave.sources.scratch import IterationState
from omicweave.streaming.tables import UpsertTable, start_upsert_stream, start


@dataclass(frozen=True)
class NodeMerge:
    """Streaming job that upserts a graph's nodes and counts the input rows for each."""

    schema: GraphSchema
    folder: str

    def start(
        self, node_rows: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job."""
        properties = ", ".join(["row_id", *collect_properties(self.schema.nodes)])
        # Each row with a null key forms its own group, so it is retained separately from the nodes.
        merged_df = (
            filter_by_tables(node_rows, self.schema.nodes)
            .groupBy(
                *NODE_KEY,
                *named_columns(keyless_row="IF(node_key IS NULL, row_id, NULL)"),
            )
            .agg(
                *named_columns(
                    first=f"min_by(struct({properties}), row_id)", n_rows="count(*)"
                )
            )
            .select(*self._table.keys, "first.*", "n_rows")
        )
        typed_df = cast_numeric_properties(
            nullify_undeclared_properties(merged_df, self.schema.nodes),
            self.schema.nodes,
        )
        return start_upsert_stream(typed_df, self._table, self.folder, interval)

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return the current nodes."""
        return (
            self._table.read(spark)
            .filter("keyless_row IS NULL")
            .drop("keyless_row", "row_id")
        )

    def rejected_rows(self, spark: SparkSession) -> DataFrame:
        """Return the rows rejected so far for having a null key."""
        return (
            self._table.read(spark)
            .filter("keyless_row IS NOT NULL")
            .drop("keyless_row", "n_rows")
        )

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(f"{self.folder}/nodes", (*NODE_KEY, "keyless_row"))


@dataclass(frozen=True)
class EdgeMerge:
    """Streaming job that stores each edge once both endpoints have arrived, buffering it indefinitely until then.

    All state is kept in append-only tables on disk. Each micro-batch processes its own edges plus the waiting edges
    whose missing endpoint it contains, and looks up only those edges' endpoints. This scans earlier rows, but shuffles
    them only when the batch has too many keys to broadcast or a snapshot is written.
    """

    schema: GraphSchema
    folder: str

    def start(
        self, node_rows: DataFrame, edge_rows: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job."""
        nodes = (
            filter_by_tables(node_rows, self.schema.nodes).select(*NODE_KEY).dropna()
        )
        edges = filter_by_tables(edge_rows, self.schema.edges).select(
            *EDGE_KEY, "row_id", *collect_properties(self.schema.edges)
        )
        edges = nullify_undeclared_properties(
            edges.dropna(subset=EDGE_KEY), self.schema.edges
        )
        combined_df = edges.unionByName(nodes, allowMissingColumns=True)
        merge_batch = partial(self._merge_batch, defaultdict(IterationState))
        return start(
            combined_df.writeStream.foreachBatch(merge_batch), self.folder, interval
        )

    def edges(self, spark: SparkSession) -> DataFrame:
        """Return the current edges, each with a ``status`` of ``stored`` or ``waiting``."""
        as_of = self._waiting.changes.newest(spark).number
        stored_edges = self._stored.read(spark, as_of).withColumn(
            "status", lit("stored")
        )
        waiting_edges = self._unstored(
            as_of, self._waiting.read(spark, as_of)
        ).withColumn("status", lit("waiting"))
        columns = [*EDGE_KEY, "status", *collect_properties(self.schema.edges)]
        return stored_edges.select(columns).union(waiting_edges.select(columns))

    def _merge_batch(
        self, scratch: Mapping[str, IterationState], batch_df: DataFrame, batch_id: int
    ) -> None:
        spark = batch_df.sparkSession
        new_nodes = self._nodes.write(
            batch_df.select(*NODE_KEY).dropna().distinct(), batch_id
        )

        candidate_edges = batch_df.filter("node_key IS NULL").drop("node_key")
        if batch_id > 0:
            waiting_edges = self._waiting.versions(spark, batch_id - 1)
            new_node_keys = materialize_join_side(new_nodes, scratch["arrived"])
            for endpoint in ENDPOINTS:
                unmatched_edges = self._with_end_files(
                    waiting_edges.filter(f"NOT {endpoint}_found")
                )
                join_keys = [f"{endpoint}_file", f"{endpoint}_key"]
                candidate_edges = candidate_edges.union(
                    skew_join(
                        unmatched_edges,
                        new_node_keys.toDF(*join_keys),
                        join_keys,
                        "left_semi",
                    ).select(candidate_edges.columns)
                )
        edges, _ = scratch["edges"].advance(
            first_per_key(candidate_edges, EDGE_KEY, "row_id")
        )

        endpoint_keys = (
            self._with_end_files(edges)
            .selectExpr("stack(2, src_file, src_key, dst_file, dst_key)")
            .toDF(*NODE_KEY)
        )
        known_nodes = self._nodes.versions(spark, batch_id)
        lookup_keys = materialize_join_side(endpoint_keys.distinct(), scratch["needed"])
        nodes, _ = scratch["nodes"].advance(
            skew_join(known_nodes, lookup_keys, NODE_KEY, "left_semi")
        )
        flagged_edges, _ = scratch["checked"].advance(
            flag_endpoints(edges, self.schema.edges, nodes)
        )

        # Readers get the latest batch ID from the waiting table, so writing it last commits the batch atomically.
        self._stored.write(
            flagged_edges.filter("src_found AND dst_found").selectExpr(
                *candidate_edges.columns
            ),
            batch_id,
        )
        self._waiting.write(
            flagged_edges.filter("NOT (src_found AND dst_found)"),
            batch_id,
            partial(self._unstored, batch_id),
        )

    def _with_end_files(self, edges: DataFrame) -> DataFrame:
        file_columns = {
            f"{endpoint}_file": map_literal_values(
                "file_name", get_endpoint_files(self.schema.edges, endpoint)
            )
            for endpoint in ENDPOINTS
        }
        return edges.withColumns(file_columns)

    def _unstored(self, as_of: int, waiting_edges: DataFrame) -> DataFrame:
        """Filter out stored edges, which remain in the waiting table until its next snapshot."""
        return anti_join(
            waiting_edges,
            self._stored.versions(waiting_edges.sparkSession, as_of),
            EDGE_KEY,
        )

    @property
    def _waiting(self) -> UpsertTable:
        return UpsertTable(f"{self.folder}/waiting", EDGE_KEY, order="row_id")

    @property
    def _nodes(self) -> UpsertTable:
        return UpsertTable(f"{self.folder}/nodes", NODE_KEY)

    @property
    def _stored(self) -> UpsertTable:
        return UpsertTable(f"{self.folder}/stored", EDGE_KEY, order="row_id")
