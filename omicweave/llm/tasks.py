"""Helpers for applying kernels row by row and for splitting groups into task-sized chunks."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from omicweave.functions.expressions import named_columns
from omicweave.llm.arrays import slice_by_weight
from omicweave.operators.joins import materialize_join_side, skew_join
from omicweave.operators.kernels import Batches, Kernel, run_kernel_with_schema
from omicweave.shipping import ship_package


def with_kernel_column(
    frame: DataFrame, name: str, kernel: Kernel, layout: str, **inputs: str
) -> DataFrame:
    """Add or replace a struct column with the output of a kernel that returns one result per row.

    ``layout`` is the DDL schema of the struct. Only the SQL expressions in ``inputs`` are sent to the Python worker.
    """
    ship_package(frame.sparkSession)
    schema = StructType.fromDDL(layout)
    run_kernel = partial(run_kernel_with_schema, kernel, to_arrow_schema(schema))

    def apply_kernel(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            batch.to_struct_array()
            for batch in run_kernel(map(pa.RecordBatch.from_struct_array, rows))
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in downstream filters on its result.
    kernel_udf = arrow_udf(apply_kernel, schema).asNondeterministic()
    return frame.withColumn(name, kernel_udf(struct(*named_columns(**inputs))))


def slice_by_group(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Split ``map_groups`` batches at group boundaries into slices with about ``max_bytes`` of a binary column each."""
    for batch in batches:
        group_ids = batch["group"].to_numpy()
        group_offsets = np.searchsorted(group_ids, np.arange(group_ids[-1] + 2))
        group_bytes = np.add.reduceat(
            pc.binary_length(batch[column]).to_numpy(),
            group_offsets[:-1],
            dtype=np.int64,
        )
        for part in slice_by_weight(group_bytes, max_bytes):
            rows = slice(group_offsets[part.start], group_offsets[part.stop])
            yield batch[rows].drop_columns("group").append_column(
                "group", pa.array(group_ids[rows] - part.start)
            )
        pa.default_memory_pool().release_unused()


def deal_tiles(
    rows: DataFrame, key: str, row_id_cols: str, weight: str, block_weight: int
) -> DataFrame:
    """Partition each group into tiles so that every ``probes`` row is paired with every row of its group exactly once.

    Adds ``tile``, and ``probed`` to flag the build-side rows. A small group is a single tile. A large group is
    replicated over a grid of probe-side blocks by build-side blocks, each with a weight of about ``block_weight``.
    ``row_id_cols`` lists the columns that identify a row within its group. Each group must have at least one probe row.
    """
    grid_sizes = rows.groupBy(key).agg(
        *named_columns(
            n_across=f"least(count(*), ceil(sum({weight}) / {block_weight}))",
            n_down=f"least(count_if(probes), ceil(sum(IF(probes, {weight}, 0)) / {block_weight}))",
        )
    )
    tiles_expr = f"""inline(IF(n_across IS NULL, array(struct(0L AS tile, asks AS probes, true AS probed)), concat(
        transform(sequence(0, n_down - 1), down ->
            struct(down * n_across + pmod(xxhash64({row_id_cols}), n_across) AS tile, false AS probes, true AS probed)),
        transform(IF(asks, sequence(0, n_across - 1), array()), across ->
            struct(pmod(xxhash64({row_id_cols}), n_down) * n_across + across AS tile, true AS probes, false AS probed)))))"""
    joined = skew_join(
        rows, materialize_join_side(grid_sizes.where("n_across > 1")), key, "left"
    )
    return joined.withColumnRenamed("probes", "asks").selectExpr(
        "* EXCEPT (asks, n_across, n_down)", tiles_expr
    )
