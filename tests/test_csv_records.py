"""Tests for consistent CSV parsing at any file size. The malformed files in these tests are synthetic."""

import csv
import gzip
import io
import random

import pytest

from omicweave.graph.catalog import REACTION_GRAPH
from omicweave.graph.import_files import load_import_folder
from omicweave.graph.repair import CSV_PART_BYTES, repair_import_folder
from omicweave.graph.store import GraphStore
from tests.comparison import assert_rows_equal

LINE_ENDINGS = ["\n", "\r\n", "\r"]
# Plain cells, stray quotes, and quoted multiline text whose inner lines look like records or the start of a cell.
CELLS = [
    "a",
    "µ𝒜",
    " ",
    "C\\",
    '5" disk',
    ' "x',
    '""""',
    '"a,b"',
    '"\r"',
    '"\n"',
    '"\r\n\r\n"',
    '"\n\r"',
]
CELLS += ['"x\n1,""y"",2\nz"', '"\n""\n"', '"a\r,"', '"' + "long\r\n" * 40 + '"']


def test_repair_preserves_records_and_graph_and_rejects_truncated_file(
    spark, tmp_path, configure
):
    configure(CSV_PART_BYTES.key, 300)
    names = ['"two\r\nlines"', '""', "", *(f"name {n}" for n in range(3, 110))]
    records = [f"R{n % 100},{name}" for n, name in enumerate(names)]
    text = "".join(
        record + LINE_ENDINGS[n % 3] for n, record in enumerate(records, 1)
    ).rstrip("\r\n")
    (tmp_path / "in").mkdir()
    (tmp_path / "in/reactions.csv").write_bytes(
        f"reaction_id,reaction_name\r\n{text}".encode()
    )
    (tmp_path / "in/a b+c.csv").write_bytes(b"only,header")
    (tmp_path / "in/proteins.csv").write_bytes(b'protein_id\rP1\r"P2\rP3')

    result = repair_import_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_rows_equal(result.refused.select("file_name", "line_no"), [("proteins", 3)])
    expected_records = [
        ("reactions", 1, 2, "CRLF", ["reaction_id=R0", "reaction_name=two\r\nlines"]),
        ("reactions", 2, 4, "CR", ["reaction_id=R1", "reaction_name="]),
        ("reactions", 3, 5, "LF", ["reaction_id=R2"]),
        ("reactions", 110, 112, None, ["reaction_id=R9", "reaction_name=name 109"]),
    ]
    assert_rows_equal(
        result.records.filter("record_no NOT BETWEEN 4 AND 109"), expected_records
    )

    assert sorted(path.name for path in tmp_path.glob("out/*")) == [
        "a b+c.csv",
        "reactions.csv",
        "refused",
    ]
    parts = [
        path.read_bytes().decode().split("\n", 1)
        for path in sorted(tmp_path.glob("out/reactions.csv/part-*"))
    ]
    assert len(parts) > 3 and {header for header, _ in parts} == {
        "reaction_id,reaction_name"
    }
    assert "".join(body for _, body in parts) == "".join(
        f"{record}\n" for record in records
    )
    expected_nodes = [
        ("R0", "two\r\nlines"),
        ("R1", ""),
        ("R2", None),
        *((f"R{n}", f"name {n}") for n in range(3, 100)),
    ]
    for folder in (f"{tmp_path}/in", f"{tmp_path}/out"):
        load_import_folder(
            spark,
            REACTION_GRAPH.part("Reaction"),
            folder,
            f"{folder}-store",
            strict=True,
        )
        assert_rows_equal(
            GraphStore(spark, f"{folder}-store").open("reaction").table("Reaction"),
            expected_nodes,
        )
