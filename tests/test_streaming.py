"""Streaming job tests. Each input batch is processed by a new run of the job, so every step also tests a restart."""

from datetime import UTC, date, datetime

import pytest

from omicweave.graph.catalog import REACTION_GRAPH
from omicweave.streaming.graphs import EdgeMerge, NodeMerge
from omicweave.streaming.results import (
    AnnotationStream,
    DailyAnnotationRates,
    SampleTotals,
)
from omicweave.streaming.tables import BATCHES_PER_SNAPSHOT, UpsertTable
from tests.builders import frame
from tests.comparison import assert_rows_equal

NODE_ROWS = REACTION_GRAPH.node_layout(typed=False)
EDGE_ROWS = REACTION_GRAPH.edge_layout(typed=False)
PEAKS_SCHEMA = (
    "row_id BIGINT, experiment_id STRING, ion_mode STRING, alignment_id BIGINT, exported_at TIMESTAMP,"
    " metabolite_name STRING, inchikey STRING"
)


class FileStreamSource:
    def __init__(self, spark, folder, layout):
        folder.mkdir()
        self.spark = spark
        self.path = str(folder)
        self.layout = layout

    def after(self, *rows):
        """Append the rows to the source directory and return a streaming DataFrame that reads it."""
        frame(self.spark, self.layout, rows).write.parquet(self.path, mode="append")
        return self.spark.readStream.schema(self.layout).parquet(self.path)


@pytest.fixture(autouse=True)
def small_state(configure):
    configure("spark.sql.shuffle.partitions", 2)
    configure(BATCHES_PER_SNAPSHOT.key, 2)


def delete_batch_commit(folder, batch_id):
    """Delete a batch's commit log entry to simulate a crash after the write, so the batch is replayed on restart."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (folder / "progress/commits" / name).unlink()


def test_node_merge_keeps_lowest_row_id_even_when_it_arrives_last(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", NODE_ROWS)
    job = NodeMerge(REACTION_GRAPH, f"{tmp_path}/job")
    job.start(
        source.after(
            ("metabolites", "M", 1, 9, "late", "X", "1"),
            ("proteins", None, 1, 8, "lost"),
        )
    ).awaitTermination()
    assert_rows_equal(
        job.nodes(spark), [("metabolites", "M", "late", "X", 1.0, None, 1)]
    )
    job.start(
        source.after(
            ("metabolites", "M", 1, 2, None, "H2O", "18", "stray"), ("other", "M", 1, 3)
        )
    ).awaitTermination()
    delete_batch_commit(tmp_path / "job", 1)
    job.start(source.after(("proteins", None, 1, 4, "lost"))).awaitTermination()
    assert_rows_equal(
        job.nodes(spark), [("metabolites", "M", None, "H2O", 18.0, None, 2)]
    )
    assert_rows_equal(
        job.rejected_rows(spark).select("row_id", "node_name"),
        [(4, "lost"), (8, "lost")],
    )


def test_edge_merge_keeps_edge_pending_until_both_endpoints_exist(spark, tmp_path):
    node_source = FileStreamSource(spark, tmp_path / "nodes", NODE_ROWS)
    edge_source = FileStreamSource(spark, tmp_path / "edges", EDGE_ROWS)
    job = EdgeMerge(REACTION_GRAPH, f"{tmp_path}/job")
    edge = ("reaction_to_metabolite", "R", "M")
    job.start(
        node_source.after(("reactions", "R"), ("proteins", "M")),
        edge_source.after((*edge, 1, 7, "product")),
    ).awaitTermination()
    assert_rows_equal(job.edges(spark), [(*edge, "waiting", "product")])
    job.start(
        node_source.after(("metabolites", "M")), edge_source.after()
    ).awaitTermination()
    assert_rows_equal(job.edges(spark), [(*edge, "stored", "product")])
    delete_batch_commit(tmp_path / "job", 1)
    job.start(
        node_source.after(),
        edge_source.after((*edge, 1, 3, None), (*edge, 1, 9, "substrate")),
    ).awaitTermination()
    assert_rows_equal(job.edges(spark), [(*edge, "stored", None)])


def test_annotation_stream_appends_confident_peaks_exactly_once(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", PEAKS_SCHEMA)
    job = AnnotationStream(f"{tmp_path}/job")
    crosswalk_df = frame(
        spark, "chebi_id BIGINT, inchikey STRING", [(11, "K1"), (10, "K1"), (10, "K1")]
    )
    peaks = [
        (n, "E", "Positive", 0, None, name, key)
        for n, (name, key) in enumerate([("a", "K1"), ("w/o MS2", "K1"), ("b", "K9")])
    ]
    job.start(source.after(*peaks[:2]), crosswalk_df).awaitTermination()
    delete_batch_commit(tmp_path / "job", 0)
    job.start(source.after(peaks[2]), crosswalk_df).awaitTermination()
    assert_rows_equal(
        job.annotations(spark).select("row_id", "chebi_ids"), [(0, [10, 11]), (2, [])]
    )


def test_sample_totals_accumulate_across_batches(spark, tmp_path):
    source = FileStreamSource(
        spark,
        tmp_path / "in",
        "experiment_id STRING, protein_ids STRING, lfq_intensity_a DOUBLE, peptides_a INT",
    )
    job = SampleTotals(f"{tmp_path}/job")
    job.start(source.after(("E", "P1;P2", 5.0), ("F", "P1", 0.0))).awaitTermination()
    job.start(source.after(("E", "P1;;P1", None), ("E", None, 2.0))).awaitTermination()
    assert_rows_equal(job.totals(spark), [("E", "a", 5, 2, 7.0), ("F", "a", 0, 0, 0.0)])


def test_daily_rates_count_late_peaks_by_utc_date_and_ignore_duplicates(
    spark, tmp_path, configure
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    source = FileStreamSource(spark, tmp_path / "in", PEAKS_SCHEMA)
    job = DailyAnnotationRates(f"{tmp_path}/job")
    march, june = (
        ("E", "Positive", None, datetime(2024, month, 1, 23, tzinfo=UTC))
        for month in (3, 6)
    )
    job.start(
        source.after((0, *march, "a", "K1"), (1, *june, "a", "K1"))
    ).awaitTermination()
    delete_batch_commit(tmp_path / "job", 0)
    job.start(
        source.after((2, *march, "a", "K1"), (3, *march, "Unknown", "null"))
    ).awaitTermination()
    assert_rows_equal(
        job.rates(spark),
        [
            (date(2024, 3, 1), "Positive", 2, 1, 0.5),
            (date(2024, 6, 1), "Positive", 1, 1, 1.0),
        ],
    )


def test_upsert_table_skips_uncommitted_batches_and_reads_from_snapshot(
    spark, tmp_path
):
    table = UpsertTable(str(tmp_path), ["key"])
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)]]):
        table.write(frame(spark, "key STRING, n INT", rows), batch_id)
    (tmp_path / "kind=changes/batch=3/attempt=crashed").mkdir(parents=True)
    assert_rows_equal(table.read(spark), [("a", 2), ("b", 1), ("c", 3)])
    assert_rows_equal(table.read(spark, as_of=0), [("a", 1), ("b", 1)])
    assert table.versions(spark).count() == 3


def test_upsert_table_deletes_only_superseded_directories_written_by_current_process(
    spark, tmp_path
):
    table = UpsertTable(str(tmp_path), ["key"])
    other_process_dir = tmp_path / "kind=changes/batch=0/attempt=earlier"
    other_process_dir.mkdir(parents=True)
    for batch_id in range(8):
        table.write(
            frame(spark, "key INT, n INT", [(batch_id % 5, batch_id)]), batch_id
        )
    assert sorted(path.name for path in tmp_path.glob("kind=changes/*")) == [
        f"batch={n}" for n in (0, 5, 6, 7)
    ]
    assert (
        list(other_process_dir.parent.iterdir()) == [other_process_dir]
        and len(list(tmp_path.glob("kind=snapshot/*"))) == 2
    )
    assert_rows_equal(table.read(spark), [(0, 5), (1, 6), (2, 7), (3, 3), (4, 4)])


def get_shuffle_records_written(spark):
    context = spark.sparkContext._jsc.sc()
    return (
        context.env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .METRIC_SHUFFLE_RECORDS_WRITTEN()
        .getCount()
    )


def test_small_batch_does_not_shuffle_existing_state(spark, tmp_path, configure):
    configure(BATCHES_PER_SNAPSHOT.key, 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    node_source = FileStreamSource(spark, tmp_path / "nodes", NODE_ROWS)
    edge_source = FileStreamSource(spark, tmp_path / "edges", EDGE_ROWS)
    job = EdgeMerge(REACTION_GRAPH, f"{tmp_path}/job")
    keys = list(map(str, range(20_000)))
    initial_nodes_df = node_source.after(*(("reactions", key) for key in keys))
    job.start(
        initial_nodes_df,
        edge_source.after(
            *(("reaction_to_metabolite", key, key, 1, 0) for key in keys)
        ),
    ).awaitTermination()
    records_before = get_shuffle_records_written(spark)
    incremental_streams = node_source.after(("metabolites", "7")), edge_source.after(
        ("reaction_to_metabolite", "8", "7", 1, 1)
    )
    job.start(*incremental_streams).awaitTermination()
    assert 0 < get_shuffle_records_written(spark) - records_before < 100
    assert_rows_equal(
        job.edges(spark).groupBy("status").count(), [("stored", 2), ("waiting", 19_999)]
    )
