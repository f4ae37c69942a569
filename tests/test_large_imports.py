"""Tests for import files that are too large to sort within their scan tasks."""

from math import ceil

from pyspark.sql.functions import spark_partition_id

from omicweave.graph.catalog import REACTION_GRAPH
from omicweave.graph.import_files import read_import_folder
from omicweave.graph.merge import merge_nodes
from tests.builders import write_lines
from tests.comparison import assert_rows_equal


def test_large_import_bounds_partition_size_and_keeps_first_row_per_key(
    spark, configure, tmp_path
):
    configure("spark.omicweave.importTaskBytes", 50_000)
    schema = REACTION_GRAPH.part("Metabolite")
    n_lines = 2_000 + 500 * spark.sparkContext.defaultParallelism
    for part, n_keys in (("b", 5), ("a", 3)):
        lines = (f"M{n * n_keys // n_lines},{part}{n}" for n in range(n_lines))
        write_lines(
            tmp_path / "metabolites.csv" / f"{part}.csv",
            "metabolite_id,metabolite_name",
            *lines,
        )
    rows, _ = read_import_folder(spark, schema, str(tmp_path))
    assert (
        max(
            n_rows for _, n_rows in rows.groupBy(spark_partition_id()).count().collect()
        )
        < 2_000
    )
    expected = [(f"M{key}", f"a{ceil(key * n_lines / 3)}") for key in range(3)]
    expected += [(f"M{key}", f"b{ceil(key * n_lines / 5)}") for key in (3, 4)]
    assert_rows_equal(
        merge_nodes(rows, schema.nodes, ["node_name"], "file_order").drop("file_name"),
        expected,
    )
