"""Match aligned peaks to known features, and compare them across ion modes and conditions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, lit, size, try_divide, when

from omicweave.functions.across import max_of, mean_of, valid_intensity
from omicweave.functions.expressions import named_columns, is_in
from omicweave.functions.numbers import parse_double, is_finite, is_valid_intensity
from omicweave.operators.joins import flag_matches, skew_join
from omicweave.operators.keyed import first_per_key
from omicweave.operators.ordered import SlicedGroups, WindowAggregate
from omicweave.plans.metabolomics.annotations import (
    HEIGHT_PREFIX,
    NEGATIVE,
    POSITIVE,
    is_confident,
)

COMPOUND_KEY = ["experiment_id", "inchikey"]

# Cell width is in tolerances and search radius is in cells. The radius is slightly over one tolerance,
# so a feature spans at most two cells per axis and rounding errors can't cause a missed match.
_CELL_WIDTH = 2.5
_SEARCH_RADIUS = 0.45


def match_to_features(
    alignments: DataFrame,
    features: DataFrame,
    mass_tolerance: float = 0.00001,
    time_tolerance: float = 0.2,
) -> DataFrame:
    """Match each peak to the feature nearest in mass within both tolerances. Unmatched peaks are dropped.

    ``features`` has ``feature_id`` and the string columns ``precursor_mz`` and ``retention_time``. The mass
    tolerance is a fraction of the feature's mass; the time tolerance is in minutes. Both sides are binned
    on a grid of log mass and time, which turns the range join into an equi-join on the grid cell.
    """
    if not (0 < mass_tolerance <= 0.1 and time_tolerance > 0):
        raise ValueError(
            "Tolerances must be above 0, and the mass tolerance at most 0.1"
        )
    mass_axis = f"ln(mz) / {_CELL_WIDTH * mass_tolerance}D"
    time_axis = f"rt / {_CELL_WIDTH * time_tolerance}D"

    def explode_nearby_cells(axis: str) -> str:
        return f"explode(array_distinct(array(floor({axis} - {_SEARCH_RADIUS}), floor({axis} + {_SEARCH_RADIUS}))))"

    binned_features = (
        features.groupBy(
            parse_double("precursor_mz").alias("mz"),
            parse_double("retention_time").alias("rt"),
        )
        .agg(*named_columns(feature_id="min(feature_id)", n_features="count(*)"))
        .filter("mz > 0 AND rt IS NOT NULL")
        .select("*", *named_columns(mass_cell=explode_nearby_cells(mass_axis)))
        .select("*", *named_columns(time_cell=explode_nearby_cells(time_axis)))
        .withColumnsRenamed({"mz": "precursor_mz", "rt": "retention_time"})
    )
    binned_peaks = (
        alignments.filter(
            is_valid_intensity("average_mz") & is_finite("average_rt_min")
        )
        .selectExpr("row_id", "average_mz AS mz", "average_rt_min AS rt")
        .select(
            "*",
            *named_columns(
                mass_cell=f"floor({mass_axis})", time_cell=f"floor({time_axis})"
            ),
        )
    )
    return (
        skew_join(binned_peaks, binned_features, ["mass_cell", "time_cell"])
        .filter(f"abs(mz - precursor_mz) <= {mass_tolerance}D * precursor_mz")
        .filter(f"abs(rt - retention_time) <= {time_tolerance}D")
        .groupBy("row_id", "mz")
        .agg(
            *named_columns(
                n_candidates="sum(n_features)",
                best="min(struct(abs(mz - precursor_mz), feature_id, precursor_mz))",
            )
        )
        .selectExpr(
            "row_id",
            "n_candidates",
            "best.feature_id",
            "best.precursor_mz",
            "(mz - best.precursor_mz) / best.precursor_mz * 1e6 AS ppm_error",
        )
    )


def compute_ion_mode_agreement(alignments: DataFrame, library: DataFrame) -> DataFrame:
    """Return the detected ion modes, retention time gap and library membership per experiment and compound.

    The closest positive and negative peaks are adjacent when sorted by retention time, so each peak is
    compared only with the most recent preceding peak of the other mode.
    """
    counts_by_rt = (
        alignments.filter(is_confident() & is_in("ion_mode", [POSITIVE, NEGATIVE]))
        .groupBy(
            *COMPOUND_KEY,
            when(is_finite("average_rt_min"), col("average_rt_min")).alias("rt"),
        )
        .agg(
            *named_columns(
                n_positive=f"count_if(ion_mode = '{POSITIVE}')",
                n_negative=f"count_if(ion_mode = '{NEGATIVE}')",
            )
        )
    )
    ordered_by_rt = SlicedGroups.of(counts_by_rt, COMPOUND_KEY, ["rt"]).with_totals(
        last_positive=WindowAggregate("max", "IF(n_positive > 0, rt, NULL)"),
        last_negative=WindowAggregate("max", "IF(n_negative > 0, rt, NULL)"),
    )
    seen_in = "CASE WHEN sum(n_negative) = 0 THEN 'positive' WHEN sum(n_positive) = 0 THEN 'negative' ELSE 'both' END"
    compounds = (
        ordered_by_rt.rows()
        .groupBy(*COMPOUND_KEY)
        .agg(
            *named_columns(
                n_positive="sum(n_positive)",
                n_negative="sum(n_negative)",
                seen_in=seen_in,
                rt_gap="min(abs(last_positive - last_negative))",
            )
        )
    )
    return flag_matches(compounds, library, "inchikey", "in_library").selectExpr(
        *compounds.columns, "in_library"
    )


def compute_fold_changes(
    alignments: DataFrame, control: str = "ctrl_", treated: str = "treat_"
) -> DataFrame:
    """Compute the treated/control fold change of the highest peak per experiment and identified compound.

    ``control`` and ``treated`` are sample name prefixes in the ``height_<sample>`` columns. Peaks from files with
    different samples have a ``heights`` array instead; in that case, the two arguments are ``sample_class`` values.
    """
    if "heights" in alignments.columns:
        valid_heights = "filter(heights, sample -> sample.height > 0 AND sample.height < double('inf'))"
        summary_columns = named_columns(top=f"array_max({valid_heights}.height)")
        for name, sample_class in (("mean_ctrl", control), ("mean_treat", treated)):
            class_heights = F.filter(
                expr(valid_heights),
                lambda sample: sample["sample_class"] == sample_class,
            )["height"]
            summary_columns.append(
                try_divide(
                    aggregate(class_heights, lit(0.0), lambda acc, x: acc + x),
                    size(class_heights),
                ).alias(name)
            )
    else:
        control_heights, treated_heights, all_heights = (
            [
                valid_intensity(name)
                for name in alignments.columns
                if name.startswith(HEIGHT_PREFIX + prefix)
            ]
            for prefix in (control, treated, "")
        )
        summary_columns = named_columns(
            top=max_of(all_heights),
            mean_ctrl=mean_of(control_heights),
            mean_treat=mean_of(treated_heights),
        )
    peaks = (
        alignments.filter(is_confident())
        .select(*COMPOUND_KEY, "row_id", "ion_mode", *summary_columns)
        .filter("top IS NOT NULL")
    )
    highest_peaks = first_per_key(peaks, COMPOUND_KEY, "struct(-top, row_id)").drop(
        "top"
    )
    return highest_peaks.selectExpr(
        "*", "try_divide(mean_treat, mean_ctrl) AS fold_change"
    )
