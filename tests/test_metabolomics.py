import sqlite3
from contextlib import closing

import numpy as np
import pytest
from omicweave.graph.store import GraphStore
from omicweave.plans.inputs import load_compound_crosswalk
from omicweave.plans.integration.identifications import load_annotations
from omicweave.plans.integration.measurements import link_measurements
from omicweave.plans.integration.queries import (
    link_measurements_to_samples,
    load_annotations_into_graph,
)
from omicweave.plans.metabolomics import annotations, consensus, crosswalk, libraries
from omicweave.plans.metabolomics.peaks import compute_fold_changes
from omicweave.sources.tables import read_table
from tests.builders import frame, write_lines
from tests.comparison import assert_rows_equal


@pytest.fixture
def crosswalk_csv(tmp_path):
    return write_lines(
        tmp_path / "crosswalk.csv",
        "chebi_id,InChIKey",
        "10,K1",
        "11,K1",
        "20,K2",
        "30,K3",
        "40,",
    )


@pytest.fixture
def library_files(tmp_path):
    positive = [
        (1, "K1"),
        (2, "K1"),
        (3, "K2"),
        (4, ""),
        (5, "Internal Standard"),
        (6, None),
        (None, "K3"),
    ]
    negative = [(3, "K2"), (7, "K3"), (8, "K9")]
    files = {
        "pos.db": (
            "ID INTEGER, InChIKey TEXT, energy INTEGER DEFAULT 20, ccs REAL DEFAULT 1.5",
            positive,
        ),
        "neg.db": ("energy TEXT DEFAULT 'ramp', InChIKey TEXT, ID TEXT", negative),
    }
    for name, (columns, rows) in files.items():
        with closing(sqlite3.connect(tmp_path / name)) as connection, connection:
            connection.execute(f"CREATE TABLE compondPrimary ({columns})")
            connection.executemany(
                "INSERT INTO compondPrimary (ID, InChIKey) VALUES (?, ?)", rows
            )
    return [str(tmp_path / name) for name in files]


def write_alignments(path, *peaks):
    lines = [
        f"{n}\t1.5\t90.05\t{name}\t[M+H]+\tnull\tC3H7NO2\t{key}\t123"
        for n, (name, key) in enumerate(peaks)
    ]
    return write_lines(
        path,
        *["preamble"] * 4,
        "\t".join([*annotations.HEADERS.values(), path.stem]),
        *lines,
    )


def test_combines_positive_and_negative_alignment_exports(
    spark, tmp_path, crosswalk_csv, caplog
):
    peaks = [
        ("alanine", "K1"),
        ("w/o MS2:glycine", "K2"),
        ("Unknown", "null"),
        ("W/O MS2:serine", "K3"),
        ("", "K2"),
    ]
    positive = write_alignments(tmp_path / "pos.tsv", *peaks)
    negative = write_alignments(
        tmp_path / "neg.tsv", ("alanine", "K1"), ("novel", "K9")
    )
    combined = annotations.combine_annotation_files(
        spark, positive, negative, crosswalk_csv, "E"
    )
    matches = 2 * [("alanine", "K1", 10), ("alanine", "K1", 11)] + [
        ("W/O MS2:serine", "K3", 30),
        ("novel", "K9", None),
    ]
    assert_rows_equal(
        combined.rows,
        [
            ("E", 1.5, 90.05, name, "[M+H]+", None, "C3H7NO2", *ids)
            for name, *ids in matches
        ],
    )
    assert combined.n_unmatched == 1 and "1 annotations have no chebi_id" in caplog.text


def test_read_alignments_keeps_all_columns_and_supports_fold_changes(spark, tmp_path):
    header = "\t".join(
        [*annotations.HEADERS.values(), "S/N average", "wt rep.1", "ko rep.1"]
    )
    peak = "7\t1.5\t90.05\talanine\t[M+H]+\tnull\tC3H7NO2\tK1\t12.50\t100\t250"
    path = write_lines(
        tmp_path / "pos.tsv",
        "",
        "\t" * 8 + "File type\tSample\tSample",
        "",
        "",
        header,
        peak,
    )
    alignments = annotations.read_alignments(spark, path, "E", "Positive")
    confident = annotations.filter_confident_annotations(alignments).first()
    assert (
        confident["S/N average"],
        confident["height_wt rep.1"],
        confident.alignment_id,
    ) == ("12.50", 100.0, 7)
    expected = [("E", "K1", 0, "Positive", 100.0, 250.0, 2.5)]
    assert_rows_equal(compute_fold_changes(alignments, "wt", "ko"), expected)
    renamed = annotations.read_alignments(
        spark, path, "E", "Positive", {"wt rep.1": "ctrl_1", "ko rep.1": "treat_1"}
    )
    assert_rows_equal(compute_fold_changes(renamed), expected)


def test_unions_libraries_with_different_schemas(spark, library_files):
    entries = libraries.read_libraries(spark, *library_files)
    assert dict(entries.dtypes)["entry_id"] == "bigint"
    assert_rows_equal(
        entries.select("ion_mode", "energy", "ccs"),
        7 * [("Positive", "20", 1.5)] + 3 * [("Negative", "ramp", None)],
    )


def test_load_annotations_is_idempotent_and_reports_unlinked_keys(
    spark, awkward_dir, tmp_path
):
    initial_edges = load_annotations_into_graph(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    alignments = read_table(spark, awkward_dir, "alignments")
    reordered = alignments.withColumn("row_id", -alignments["row_id"])
    rerun = load_annotations(
        reordered,
        load_compound_crosswalk(spark, awkward_dir),
        GraphStore(spark, str(tmp_path)),
    )
    assert initial_edges
    assert_rows_equal(rerun.edges, initial_edges)
    assert {row.problem for row in rerun.unlinked.collect()} == {
        "no_compound_id",
        "no_metabolite",
        "no_experiment",
    }


def test_consensus_features_of_dense_peaks_match_all_pairs_reference(spark):
    rng = np.random.default_rng(0)
    points = np.repeat(rng.uniform(0, 16, (90, 2)), 12, axis=0) + rng.normal(
        0, 0.15, (1_080, 2)
    ).round(1)
    mz = 500 + points[:, 0] * 0.005
    rt = points[:, 1] * 0.2
    adjacency = (abs(mz - mz[:, None]) <= 0.00001 * np.minimum(mz, mz[:, None])) & (
        abs(rt - rt[:, None]) <= 0.2
    )
    labels = np.arange(len(mz))
    while (
        labels != (next_labels := np.where(adjacency, labels, len(mz)).min(axis=1))
    ).any():
        labels = next_labels
    peaks = frame(
        spark,
        "row_id BIGINT, average_mz DOUBLE, average_rt_min DOUBLE",
        zip(range(len(mz)), mz, rt),
    )
    constant_columns = [
        f"'x' AS {name}"
        for name in ("experiment_id", "ion_mode", "metabolite_name", "inchikey")
    ]
    features = consensus.build_consensus_features(
        peaks.selectExpr("*", *constant_columns)
    )
    assert_rows_equal(
        features.select("row_id", "consensus_id"), enumerate(labels.tolist())
    )


def test_link_measurements_is_idempotent(spark, sample_dir, tmp_path):
    initial_edges = link_measurements_to_samples(
        spark, sample_dir, str(tmp_path)
    ).collect()
    tables = (
        read_table(spark, sample_dir, name) for name in ("protein_groups", "alignments")
    )
    rerun = link_measurements(*tables, GraphStore(spark, str(tmp_path)))
    assert initial_edges and rerun.graph_version == 1
    assert_rows_equal(rerun.edges, initial_edges)
    assert {row.sample_id for row in rerun.unlinked.collect()}.isdisjoint(
        row.sample_id for row in initial_edges
    )
