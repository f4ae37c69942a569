"""Apply incremental loads to a stored graph in order, with support for resuming after an interruption."""

import logging
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame

from omicweave.functions.expressions import named_columns
from omicweave.graph.merge import resolve_batch_endpoints, filter_by_tables
from omicweave.graph.model import ImportView
from omicweave.graph.schema import EDGE_KEY, EdgeSpec, GraphSchema
from omicweave.graph.store import GraphStore
from omicweave.session import run_concurrently
from omicweave.sources.records import from_records

logger = logging.getLogger(__name__)

JOURNAL_SCHEMA = (
    "load_no INT, file_name STRING, status STRING, n_rows BIGINT, n_added BIGINT, n_dangling BIGINT,"
    " n_known BIGINT"
)


@dataclass(frozen=True)
class FileBatch:
    """Status and row counts for one file within one load."""

    load_no: int
    file_name: str
    status: str
    n_rows: int
    n_added: int = 0
    n_dangling: int = 0
    n_known: int = 0


def merge_load(store: GraphStore, import_view: ImportView, load_no: int) -> None:
    """Merge the rows of one load into the store.

    An edge row that arrives before either of its nodes is dropped and must be resent in a later load.
    """
    load_filter = f"load_no = {load_no}"
    store.merge(
        import_view.schema,
        import_view.node_rows.filter(load_filter),
        import_view.edge_rows.filter(load_filter),
    )


def merge_all_loads(store: GraphStore, import_view: ImportView) -> None:
    """Merge all loads in ascending order of load number."""
    for load_no in list_load_numbers(import_view):
        merge_load(store, import_view, load_no)


def list_load_numbers(import_view: ImportView) -> list[int]:
    """Return the distinct load numbers in ascending order."""
    load_numbers = (
        import_view.node_rows.select("load_no")
        .union(import_view.edge_rows.select("load_no"))
        .distinct()
    )
    return sorted(load_no for (load_no,) in load_numbers.collect())


def get_pending_batches(store: GraphStore, import_view: ImportView) -> list[FileBatch]:
    """Return the batches not yet recorded in the journal, ordered by load number with node files first.

    A node batch that contains a null key is marked ``refused``.
    """
    schema = import_view.schema
    committed = {
        (entry["load_no"], entry["file_name"])
        for entry in store.current(schema).journal
    }
    nodes = filter_by_tables(import_view.node_rows, schema.nodes).selectExpr(
        "load_no", "file_name", "node_key IS NULL AS keyless"
    )
    edges = filter_by_tables(import_view.edge_rows, schema.edges).selectExpr(
        "load_no", "file_name", "false"
    )
    summaries = (
        nodes.union(edges)
        .groupBy("load_no", "file_name")
        .agg(
            *named_columns(
                status="IF(bool_or(keyless), 'refused', 'loaded')", n_rows="count(*)"
            )
        )
    )
    table_order = {spec.file_name: index for index, spec in enumerate(schema.tables)}
    pending = [
        FileBatch(*row)
        for row in summaries.collect()
        if (row.load_no, row.file_name) not in committed
    ]
    return sorted(
        pending, key=lambda batch: (batch.load_no, table_order[batch.file_name])
    )


def apply_pending_batches(
    store: GraphStore, import_view: ImportView, stop_after: int | None = None
) -> None:
    """Apply all pending batches, or only the next ``stop_after`` of them.

    A batch's rows and journal entry are committed atomically, so an interrupted run can be resumed
    by calling this again and each batch is applied exactly once. A refused batch writes no data and
    does not block later ones. Batches from the same load are processed in the same Spark jobs.
    """
    pending = get_pending_batches(store, import_view)[:stop_after]
    for load_no, batches in groupby(pending, key=lambda batch: batch.load_no):
        _commit_batches(store, import_view, load_no, list(batches))


def read_batch_journal(store: GraphStore, schema: GraphSchema) -> DataFrame:
    """Return the journal of a stored graph, with one row per loaded or refused batch."""
    return from_records(store.spark, store.current(schema).journal, JOURNAL_SCHEMA)


def _commit_batches(
    store: GraphStore, import_view: ImportView, load_no: int, batches: list[FileBatch]
) -> None:
    schema = import_view.schema
    accepted_files = {batch.file_name for batch in batches if batch.status == "loaded"}
    node_tables = [spec for spec in schema.nodes if spec.file_name in accepted_files]
    edge_tables = [spec for spec in schema.edges if spec.file_name in accepted_files]
    node_rows, edge_rows = (
        df.filter(f"load_no = {load_no}")
        for df in (import_view.node_rows, import_view.edge_rows)
    )

    load = store.begin(schema)
    resolved_counts = {spec.file_name: 0 for spec in edge_tables}
    if node_tables:
        load = store.add_nodes(load, node_rows, node_tables)
    if edge_tables:
        count_resolved = partial(
            _count_resolved_edges,
            edge_rows,
            edge_tables,
            store.view(load.manifest).node_rows,
        )
        add_edges = partial(store.add_edges, load, edge_rows, edge_tables)
        load, counts = run_concurrently(store.spark, [add_edges, count_resolved])
        resolved_counts.update(counts)
    added_counts = store.count_added(load)

    def finalize_batch(batch: FileBatch) -> FileBatch:
        if batch.status == "refused":
            logger.warning(
                "Refused %s of load %d: a row has no key", batch.file_name, load_no
            )
            return batch
        n_added = added_counts[batch.file_name]
        n_valid = resolved_counts.get(batch.file_name, batch.n_rows)
        return replace(
            batch,
            n_added=n_added,
            n_dangling=batch.n_rows - n_valid,
            n_known=n_valid - n_added,
        )

    store.publish(load, [asdict(finalize_batch(batch)) for batch in batches])


def _count_resolved_edges(
    edge_rows: DataFrame, tables: list[EdgeSpec], nodes: DataFrame
) -> dict[str, int]:
    resolved = resolve_batch_endpoints(edge_rows.select(*EDGE_KEY), tables, nodes)
    return dict(resolved.groupBy("file_name").count().collect())
