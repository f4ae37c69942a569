"""Build small DataFrames from in-memory metadata records."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame like ``createDataFrame``, but without Python workers and with a size known to the optimizer."""
    rows = inline(from_json(lit(json.dumps(records)), f"ARRAY<STRUCT<{schema}>>"))
    return spark.range(0, 1, 1, 1).select(rows).limit(len(records))
