"""Append-only graph storage backed by Parquet tables.

::

    <store>/<graph>/nodes/segment=<id>/file_name=<table>/part-*.parquet
    <store>/<graph>/edges/segment=<id>/file_name=<table>/part-*.parquet
    <store>/<graph>/rejected/segment=<id>/part-*.parquet
    <store>/<graph>/<side table>/segment=<id>/part-*.parquet
    <store>/<graph>/manifests/<version>.json

A load writes its new rows as a segment, then publishes a manifest that lists it. Readers use the
latest manifest, so loads are atomic and orphaned files from a failed load are harmless.
The files of a segment are sorted and cover disjoint key ranges, so Parquet statistics and the page
index prune a lookup to the one page that could contain the key. Searchable properties and edge targets
are unsorted; lookups on those use Parquet Bloom filters to skip row groups.

A load prefilters the stored keys by its own keys before joining, so shuffle size is roughly proportional
to the load, regardless of graph size. Run only one load at a time per graph.
"""

import json
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from omicweave.functions.expressions import named_columns
from omicweave.graph.merge import (
    deduplicate_edges,
    merge_nodes,
    resolve_batch_endpoints,
    resolve_endpoints,
    filter_by_tables,
)
from omicweave.graph.model import PropertyGraph
from omicweave.graph.schema import (
    EDGE_KEY,
    NODE_KEY,
    LINEAGE_COLUMNS,
    EdgeSpec,
    GraphSchema,
    NodeSpec,
    collect_properties,
)
from omicweave.operators.keyed import prefiltered_anti_join
from omicweave.operators.reshape import union_all
from omicweave.operators.sieve import KeySieve
from omicweave.session import IntSetting, run_concurrently
from omicweave.sources import filesystem
from omicweave.sources.records import from_records
from omicweave.sources.scratch import materialize_observed

logger = logging.getLogger(__name__)

ROW_GROUP_BYTES = IntSetting("spark.omicweave.rowGroupBytes", 32 * 1024 * 1024)

_KEY_COLUMNS_BY_KIND = {"nodes": NODE_KEY, "edges": EDGE_KEY}
_TIER_RATIO = 4


class NullKeyError(ValueError):
    """Raised when a strict load encounters a node row with a null key."""


@dataclass(frozen=True)
class SideTable:
    """A table derived from a graph's edges and stored alongside them, with its DDL schema and sort columns."""

    name: str
    layout: str
    keys: Sequence[str]


@dataclass(frozen=True)
class Manifest:
    """One version of a stored graph: its schema, segment folders and journal entries written by loaders.

    ``edge_revision`` counts the loads that added edges. ``side_tables`` holds each side table's DDL schema, its sort
    keys and the edge revision of its last append.
    """

    schema: GraphSchema
    version: int = 0
    folders: Sequence[str] = ()
    journal: Sequence[dict[str, Any]] = ()
    edge_revision: int = 0
    side_tables: Mapping[str, dict[str, Any]] = field(default_factory=dict)

    def segments(self, kind: str) -> list[str]:
        """Return the segment folders of ``nodes``, ``edges``, ``rejected`` rows or a side table."""
        return [folder for folder in self.folders if folder.startswith(f"{kind}/")]

    def is_current(self, table: SideTable) -> bool:
        """Return whether a side table is up to date, meaning no edges have been added since its last append."""
        if table.name not in self.side_tables:
            return not self.segments("edges")
        return self.side_tables[table.name]["edge_revision"] == self.edge_revision


@dataclass(frozen=True)
class Load:
    """The state of a load: its resulting manifest, the folders it wrote and the number of null-key node rows."""

    manifest: Manifest
    new_folders: Sequence[str] = ()
    n_rejected: int = 0

    def including(self, folder: str) -> "Load":
        """Return a copy of this load with ``folder`` added."""
        manifest = replace(self.manifest, folders=[*self.manifest.folders, folder])
        return replace(self, manifest=manifest, new_folders=[*self.new_folders, folder])

    def excluding(self, folders: Collection[str]) -> "Load":
        """Return a copy of this load with the given existing folders removed from its manifest."""
        return self.noting(
            folders=[
                folder for folder in self.manifest.folders if folder not in folders
            ]
        )

    def noting(self, **fields: Any) -> "Load":
        """Return a copy of this load with the given manifest fields replaced."""
        return replace(self, manifest=replace(self.manifest, **fields))


class GraphStore:
    """A directory that stores any number of graphs by name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def graph_names(self) -> list[str]:
        """List the graphs that have at least one published load."""
        return [
            name
            for name in filesystem.list_names(self.spark, self.path)
            if self.manifest(name)
        ]

    def manifest(self, name: str) -> Manifest | None:
        """Return a graph's latest manifest, or None before its first load."""
        manifest_dir = f"{self.path}/{name}/manifests"
        versions = filesystem.list_names(self.spark, manifest_dir)
        if not versions:
            return None
        fields = json.loads(
            filesystem.read_text(self.spark, f"{manifest_dir}/{versions[-1]}")
        )
        return Manifest(**{**fields, "schema": GraphSchema.from_dict(fields["schema"])})

    def current(self, schema: GraphSchema) -> Manifest:
        """Return a graph's latest manifest, or an empty manifest before its first load."""
        return self.manifest(schema.name) or Manifest(schema)

    def open(self, name: str) -> PropertyGraph:
        """Open a snapshot of a graph's latest version. Later loads don't affect the snapshot."""
        return self.view(self._existing(name))

    def view(
        self, manifest: Manifest, folders: Sequence[str] | None = None
    ) -> PropertyGraph:
        """Read the graph described by a published or unpublished manifest, optionally restricted to ``folders``."""
        schema = manifest.schema
        manifest = manifest if folders is None else replace(manifest, folders=folders)
        nodes_df = self._read(manifest, "nodes", schema.node_layout())
        return PropertyGraph(
            schema, nodes_df, self._read(manifest, "edges", schema.edge_layout())
        )

    def count_added(self, load: Load) -> dict[str, int]:
        """Count the nodes or edges that a load added, for each file name in its graph."""
        added_df = self.view(load.manifest, load.new_folders).elements()
        counts = dict(added_df.groupBy("file_name").count().collect())
        return {
            spec.file_name: counts.get(spec.file_name, 0)
            for spec in load.manifest.schema.tables
        }

    def rejected_rows(self, name: str) -> DataFrame:
        """Return the node rows that were quarantined for having a null key."""
        manifest = self._existing(name)
        return self._read(
            manifest, "rejected", manifest.schema.node_layout(typed=False)
        )

    def read(self, manifest: Manifest, table: SideTable) -> DataFrame:
        """Read a side table as of the given manifest version."""
        return self._read(manifest, table.name, table.layout)

    def merge(
        self,
        schema: GraphSchema,
        nodes_df: DataFrame | None,
        edges_df: DataFrame | None,
        **options: Any,
    ) -> Load:
        """Insert new nodes and then new edges by calling ``prepare`` with ``options``, followed by ``commit``."""
        return self.commit(self.prepare(schema, nodes_df, edges_df, **options))

    def prepare(
        self,
        schema: GraphSchema,
        nodes_df: DataFrame | None,
        edges_df: DataFrame | None,
        *,
        order: str = "row_id",
        strict: bool = False,
        check_ends: bool = True,
    ) -> Load:
        """Stage new nodes and then new edges, without making them visible to readers.

        Node rows with a null key are quarantined and logged; if ``strict``, they fail the load instead and
        nothing is committed. Edge rows with an endpoint that is neither stored nor staged are dropped. Callers that
        derive their node rows from the edge endpoints can skip the two joins with ``check_ends=False``.
        """
        load = self.begin(schema)
        if nodes_df is not None:
            load = self.add_nodes(load, nodes_df, schema.nodes, order)
        if strict and load.n_rejected:
            raise NullKeyError(
                f"{load.n_rejected} node rows of the {schema.name} graph have no key"
            )
        if edges_df is not None:
            load = self.add_edges(load, edges_df, schema.edges, order, check_ends)
        return load

    def commit(self, load: Load) -> Load:
        """Publish a load, unless it has no new segments and no schema change."""
        previous = self.manifest(load.manifest.schema.name)
        if (
            previous
            and previous.schema == load.manifest.schema
            and not load.new_folders
        ):
            return replace(load, manifest=previous)
        self.publish(load)
        return load

    def begin(self, schema: GraphSchema) -> Load:
        """Start a load on top of the latest version. It is not visible to readers until ``publish``."""
        current = self.current(schema)
        return Load(
            replace(
                current,
                schema=_merge_schemas(current.schema, schema),
                version=current.version + 1,
            )
        )

    def add_nodes(
        self,
        load: Load,
        df: DataFrame,
        tables: Sequence[NodeSpec],
        order: str = "row_id",
    ) -> Load:
        """Write the new nodes for the given tables and quarantine rows with a null key."""
        nodes_df = merge_nodes(
            df, tables, [*LINEAGE_COLUMNS, *collect_properties(tables)], order
        )
        null_key_df = filter_by_tables(df, tables).filter("node_key IS NULL")
        load, (rejected_dir, n_rejected) = run_concurrently(
            self.spark,
            [
                partial(self._add, load, "nodes", nodes_df),
                partial(self._set_aside, load, null_key_df),
            ],
        )
        if n_rejected:
            logger.warning(
                "%d node rows of the %s graph have no key",
                n_rejected,
                load.manifest.schema.name,
            )
        return replace(
            load.including(rejected_dir) if rejected_dir else load,
            n_rejected=load.n_rejected + n_rejected,
        )

    def add_edges(
        self,
        load: Load,
        df: DataFrame,
        tables: Sequence[EdgeSpec],
        order: str = "row_id",
        check_ends: bool = True,
    ) -> Load:
        """Write the new edges for the given tables."""
        edges_df = deduplicate_edges(
            df, tables, [*LINEAGE_COLUMNS, *collect_properties(tables)], order
        )
        if check_ends:
            # Prefiltering the node keys has no benefit when all nodes came from this load.
            has_prior_nodes = not set(load.manifest.segments("nodes")) <= set(
                load.new_folders
            )
            edges_df = (
                resolve_batch_endpoints if has_prior_nodes else resolve_endpoints
            )(edges_df, tables, self._keys(load, "nodes"))
        updated_load = self._add(load, "edges", edges_df)
        return (
            load
            if updated_load is load
            else updated_load.noting(edge_revision=load.manifest.edge_revision + 1)
        )

    def append(self, load: Load, table: SideTable, df: DataFrame) -> Load:
        """Append rows to a side table as part of a load, marking it up to date with that load's edge revision."""
        metadata = {
            "layout": table.layout,
            "keys": table.keys,
            "edge_revision": load.manifest.edge_revision,
        }
        load = load.noting(
            side_tables={**load.manifest.side_tables, table.name: metadata}
        )
        return self._write(
            load, table.name, df.to(StructType.fromDDL(table.layout)), table.keys
        )

    def publish(
        self, load: Load, journal_entries: Sequence[dict[str, Any]] = ()
    ) -> None:
        """Atomically make a load visible to readers, together with any new journal entries."""
        manifest = replace(
            load.manifest, journal=[*load.manifest.journal, *journal_entries]
        )
        name = manifest.schema.name
        path = f"{self.path}/{name}/manifests/{manifest.version:010d}.json"
        filesystem.write_text_atomic(self.spark, path, json.dumps(asdict(manifest)))
        logger.info("Published version %d of the %s graph", manifest.version, name)

    def compact(self, name: str, *, full: bool = False) -> Load:
        """Compact small segments, or all segments if ``full``, into sorted files.

        Compaction is size-tiered: a segment is skipped if it and every larger one are each over four times the total
        size of the segments smaller than them. Segment count and write amplification therefore grow logarithmically
        with graph size. Old segments are retained for readers of earlier versions but omitted from the new manifest.
        """
        load = self.begin(self._existing(name).schema)
        manifest = load.manifest
        schema = load.manifest.schema
        tables = {
            "nodes": (schema.node_layout(), NODE_KEY),
            "edges": (schema.edge_layout(), EDGE_KEY),
            "rejected": (
                schema.node_layout(typed=False),
                ("file_name", *LINEAGE_COLUMNS),
            ),
        } | {
            kind: (metadata["layout"], metadata["keys"])
            for kind, metadata in manifest.side_tables.items()
        }
        for kind, (ddl, sort_keys) in tables.items():
            folders = manifest.segments(kind)
            if not full:
                folders = select_segments_to_compact(
                    {
                        folder: filesystem.size(
                            self.spark, f"{self.path}/{name}/{folder}"
                        )
                        for folder in folders
                    }
                )
            if len(folders) > 1:
                df = self._read(replace(manifest, folders=folders), kind, ddl)
                load = self._write(load.excluding(folders), kind, df, sort_keys)
        return self.commit(load)

    def describe(self) -> DataFrame:
        """Return the row count and (source) key range of every table in every graph, including empty tables."""
        summary_dfs = [self._describe(self.open(name)) for name in self.graph_names()]
        if not summary_dfs:
            raise FileNotFoundError(f"{self.path} holds no graph")
        return union_all(summary_dfs)

    def _describe(self, graph: PropertyGraph) -> DataFrame:
        tables = [
            {
                "graph_name": graph.schema.name,
                "table_name": spec.table_name,
                "file_name": spec.file_name,
            }
            for spec in graph.schema.tables
        ]
        tables_df = from_records(
            self.spark, tables, "graph_name STRING, table_name STRING, file_name STRING"
        )
        stats_df = (
            graph.elements()
            .groupBy("file_name")
            .agg(
                *named_columns(
                    n_rows="count(*)", min_key="min(src_key)", max_key="max(src_key)"
                )
            )
        )
        return (
            tables_df.join(stats_df, "file_name", "left")
            .fillna(0, "n_rows")
            .drop("file_name")
        )

    def _existing(self, name: str) -> Manifest:
        manifest = self.manifest(name)
        if manifest is None:
            raise FileNotFoundError(f"{self.path} holds no graph named {name}")
        return manifest

    def _read(self, manifest: Manifest, kind: str, ddl: str) -> DataFrame:
        root = f"{self.path}/{manifest.schema.name}"
        paths = [f"{root}/{folder}" for folder in manifest.segments(kind)]
        if not paths:
            return from_records(self.spark, [], ddl)
        return (
            self.spark.read.schema(ddl)
            .option("basePath", f"{root}/{kind}")
            .parquet(*paths)
            .drop("segment")
        )

    def _keys(self, load: Load, kind: str) -> DataFrame:
        return self._read(
            load.manifest,
            kind,
            ", ".join(f"{key} STRING" for key in _KEY_COLUMNS_BY_KIND[kind]),
        )

    def _add(self, load: Load, kind: str, df: DataFrame) -> Load:
        if load.manifest.segments(kind):
            df = prefiltered_anti_join(
                df, self._keys(load, kind), _KEY_COLUMNS_BY_KIND[kind]
            )
        return self._write(load, kind, df, _KEY_COLUMNS_BY_KIND[kind])

    def _write(
        self, load: Load, kind: str, df: DataFrame, sort_keys: Sequence[str]
    ) -> Load:
        """Write ``df`` as a new segment and return the updated load, or the same load object if ``df`` is empty."""
        folder, path = self._new_folder(load, kind)
        options = {
            "parquet.block.size": ROW_GROUP_BYTES.get(self.spark),
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        for column in {
            "nodes": load.manifest.schema.searched_properties(),
            "edges": ["dst_key"],
        }.get(kind, ()):
            options[f"parquet.bloom.filter.enabled#{column}"] = True
        writer = (
            df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .write.options(**options)
        )
        writer.parquet(
            path, partitionBy="file_name" if kind in _KEY_COLUMNS_BY_KIND else None
        )
        has_rows = (
            filesystem.list_names(self.spark, path)
            if kind in _KEY_COLUMNS_BY_KIND
            else not df.isEmpty()
        )
        return load.including(folder) if has_rows else load

    def _set_aside(self, load: Load, df: DataFrame) -> tuple[str | None, int]:
        """Quarantine the rows that no earlier load has rejected.

        Return the new folder (None if there are no new rows) and the total input row count. Rows are compared as a
        multiset on their full content, including ``load_no`` and ``row_id`` where present.
        """
        df, metrics = materialize_observed(df, n_rows="count(*)")
        if not metrics["n_rows"]:
            return None, 0
        ddl = load.manifest.schema.node_layout(typed=False)
        stored_df = self._read(load.manifest, "rejected", ddl)
        new_df = union_all([stored_df.limit(0), df]).select(stored_df.columns)
        if load.manifest.segments("rejected"):
            select_exprs = ["*", "xxhash64(*) AS content"]
            hash_filter = KeySieve(
                new_df.to(stored_df.schema).selectExpr(select_exprs[1]),
                metrics["n_rows"],
            )
            new_df = new_df.exceptAll(
                hash_filter.narrow(stored_df.selectExpr(select_exprs)).drop("content")
            )
            if new_df.isEmpty():
                return None, metrics["n_rows"]
        folder, path = self._new_folder(load, "rejected")
        new_df.write.parquet(path)
        return folder, metrics["n_rows"]

    def _new_folder(self, load: Load, kind: str) -> tuple[str, str]:
        folder = f"{kind}/segment=s{uuid.uuid4().hex}"
        return folder, f"{self.path}/{load.manifest.schema.name}/{folder}"


def select_segments_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """Return the smallest segments, up to the last that is at most ``_TIER_RATIO`` times the total size before it."""
    segments = sorted(sizes, key=sizes.__getitem__)
    prefix_sums = accumulate(map(sizes.__getitem__, segments), initial=0)
    cutoffs = [
        n
        for n, (name, total) in enumerate(zip(segments, prefix_sums), 1)
        if sizes[name] <= _TIER_RATIO * total
    ]
    return segments[: max(cutoffs, default=0)]


def _merge_schemas(stored: GraphSchema, incoming: GraphSchema) -> GraphSchema:
    """Extend the stored schema with the incoming schema's new tables. Redefining a stored table is an error."""
    stored_specs = {spec.file_name: spec for spec in stored.tables}
    if conflicts := [
        spec.file_name
        for spec in incoming.tables
        if stored_specs.get(spec.file_name, spec) != spec
    ]:
        raise ValueError(
            f"The {stored.name} graph is stored with another layout for: {', '.join(conflicts)}"
        )
    nodes = dict.fromkeys(stored.nodes + incoming.nodes)
    edges = dict.fromkeys(stored.edges + incoming.edges)
    return GraphSchema(stored.name, tuple(nodes), tuple(edges))
