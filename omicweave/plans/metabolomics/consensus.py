"""Clustering of peaks across experiments into consensus features.

Peaks are binned on a grid of log m/z and retention time. Cells are slightly smaller than the tolerances, so all peaks
in a cell are linked and collapse into one node. Two cells are linked if any of their peaks are, which depends only on
each cell's skyline (Pareto-optimal) points. This avoids generating all peak pairs for a compound detected in every
experiment.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, when

from omicweave.functions.expressions import literal_column, named_columns
from omicweave.functions.numbers import is_finite, is_valid_intensity
from omicweave.operators.components import connected_components
from omicweave.operators.joins import many_to_many_skew_join, skew_join
from omicweave.operators.ordered import SlicedGroups, WindowAggregate
from omicweave.plans.metabolomics.annotations import is_confident
from omicweave.sources.scratch import materialize

_GRID_CELL_KEY = ["ion_mode", "mass_cell", "time_cell"]
_CELL_WIDTH = 0.9
_FORWARD_NEIGHBOUR_OFFSETS = [
    offset for offset in product(range(3), range(-2, 3)) if offset > (0, 0)
]


def build_consensus_features(
    alignments: DataFrame, mass_tolerance: float = 0.00001, time_tolerance: float = 0.2
) -> DataFrame:
    """Assign each peak with a valid m/z and retention time to a consensus feature.

    Peaks of the same ion mode are linked if their m/z values differ by at most ``mass_tolerance`` times the smaller
    one and their retention times by at most ``time_tolerance`` minutes. A feature is a connected component of these
    links, and its ``consensus_id`` is its lowest ``row_id``. Each peak is returned with its feature's size and most
    frequent confident InChIKey, with ties broken by the smallest key.
    """
    if not (0 < mass_tolerance <= 0.1 and time_tolerance > 0):
        raise ValueError(
            "Tolerances must be above 0, and the mass tolerance at most 0.1"
        )
    peaks = alignments.filter(
        is_valid_intensity("average_mz") & is_finite("average_rt_min")
    ).select(
        "*",
        *named_columns(
            mass_cell=f"rint(ln(average_mz) / {_CELL_WIDTH * mass_tolerance}D)",
            time_cell=f"rint(average_rt_min / {_CELL_WIDTH * time_tolerance}D)",
        ),
    )
    skyline_points = materialize(_find_skyline_points(peaks))
    points_with_offsets = skyline_points.withColumn(
        "step", explode(literal_column(_FORWARD_NEIGHBOUR_OFFSETS))
    )
    neighbour_key_exprs = [
        "ion_mode",
        "mass_cell + step[0] AS mass_cell",
        "time_cell + step[1] AS time_cell",
    ]
    neighbour_probes = points_with_offsets.selectExpr(
        *neighbour_key_exprs, "struct(node, mz, rt) AS own"
    )
    edges = (
        many_to_many_skew_join(neighbour_probes, skyline_points, _GRID_CELL_KEY)
        .filter(
            f"abs(mz - own.mz) <= {mass_tolerance}D * least(mz, own.mz) AND abs(rt - own.rt) <= {time_tolerance}D"
        )
        .selectExpr("own.node AS src", "node AS dst")
    )
    cells = (
        skyline_points.select(*_GRID_CELL_KEY, "node")
        .distinct()
        .join(connected_components(edges), "node", "left")
    )
    assigned_peaks = materialize(
        skew_join(
            peaks,
            cells.selectExpr(*_GRID_CELL_KEY, "coalesce(component, node) AS feature"),
            _GRID_CELL_KEY,
        ).select(
            "row_id",
            "experiment_id",
            "feature",
            when(is_confident(), col("inchikey")).alias("inchikey"),
        )
    )

    feature_stats = assigned_peaks.groupBy("feature").agg(
        *named_columns(
            consensus_id="min(row_id)",
            n_peaks="count(*)",
            n_experiments="count(DISTINCT experiment_id)",
        )
    )
    key_counts = (
        assigned_peaks.filter("inchikey IS NOT NULL")
        .groupBy("feature", "inchikey")
        .count()
    )
    consensus_keys = key_counts.groupBy("feature").agg(
        *named_columns(consensus_inchikey="min(struct(-count, inchikey)).inchikey")
    )
    return skew_join(
        assigned_peaks.select("row_id", "feature"),
        feature_stats.join(consensus_keys, "feature", "left"),
        "feature",
    ).drop("feature")


def _find_skyline_points(peaks: DataFrame) -> DataFrame:
    """Return each cell's ``node`` and its (``mz``, ``rt``) points that are non-dominated towards at least one corner."""
    rt_ranges = peaks.groupBy(*_GRID_CELL_KEY, *named_columns(mz="average_mz")).agg(
        *named_columns(
            row_id="min(row_id)",
            earliest="min(average_rt_min)",
            latest="max(average_rt_min)",
        )
    )
    corner_aggs = {
        "light_early": WindowAggregate("min", "struct(earliest, mz)"),
        "light_late": WindowAggregate("min", "struct(-latest, mz)"),
        "heavy_early": WindowAggregate("max", "struct(-earliest, mz)", "from_row"),
        "heavy_late": WindowAggregate("max", "struct(latest, mz)", "from_row"),
    }
    windowed = SlicedGroups.of(rt_ranges, _GRID_CELL_KEY, ["mz"]).with_totals(
        node=WindowAggregate("min", "row_id", "whole_group"), **corner_aggs
    )
    skyline = windowed.rows().filter(
        " OR ".join(f"{name} = {agg.value}" for name, agg in corner_aggs.items())
    )
    return skyline.selectExpr(
        *_GRID_CELL_KEY,
        "node",
        "mz",
        "explode(array_distinct(array(earliest, latest))) AS rt",
    )
