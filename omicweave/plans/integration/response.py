"""Pathway-level treatment response analysis that combines protein and metabolite measurements."""

from pyspark.sql import DataFrame

from omicweave.functions.across import count_of, mean_of, valid_intensity
from omicweave.functions.expressions import named_columns
from omicweave.graph.model import PropertyGraph
from omicweave.operators.joins import many_to_many_skew_join, skew_join
from omicweave.operators.keyed import first_per_key
from omicweave.operators.reshape import explode_delimited
from omicweave.operators.statistics import benjamini_hochberg, chi_square_tail_expr
from omicweave.plans.integration.names import get_named_peaks, with_normalized_name
from omicweave.plans.metabolomics.annotations import HEIGHT_PREFIX
from omicweave.plans.proteomics.groups import INTENSITY_PREFIX
from omicweave.plans.reactions.tables import (
    MEMBER_KEYS,
    get_pathway_reactions,
    get_reaction_members,
)
from omicweave.sources.scratch import materialize

_EPSILON = 1e-9
_MIN_P_VALUE = 1e-290
_NODE_LABEL_BY_KIND = {"protein": "Protein", "metabolite": "Metabolite"}


def compute_joint_response(
    groups: DataFrame,
    alignments: DataFrame,
    graph: PropertyGraph,
    control_prefix: str = "ctrl_",
    treated_prefix: str = "treat_",
) -> DataFrame:
    """Test each pathway for a treatment response in every experiment that measured at least one of its members.

    Samples are assigned to a condition by whether their name starts with ``control_prefix`` or ``treated_prefix``.
    A member's log2 fold change is its mean log2 signal in treated samples minus that in control samples, standardised
    across the experiment's nodes with the same label. ``protein_z`` and ``metabolite_z`` are Stouffer z-scores over
    the pathway's ``n_proteins`` and ``n_metabolites`` members; each is null if there are no such members or the fold
    changes have zero variance. ``p_value`` comes from a chi-square test on the sum of their squares, and ``q_value``
    is the Benjamini-Hochberg adjustment within the experiment.
    """
    fold_changes = materialize(
        _compute_node_fold_changes(
            groups, alignments, graph, control_prefix, treated_prefix
        )
    )
    group_keys = ["experiment_id", "member_label"]
    background_stats = fold_changes.groupBy(*group_keys).agg(
        *named_columns(centre="avg(change)", deviation="stddev_pop(change)")
    )
    pathway_members = many_to_many_skew_join(
        materialize(get_pathway_reactions(graph)),
        materialize(get_reaction_members(graph)),
        "reaction_id",
    )
    # Both sides are skewed: a common metabolite appears in most pathways and most experiments.
    measured_members = many_to_many_skew_join(
        fold_changes,
        materialize(pathway_members.select("pathway_id", *MEMBER_KEYS).distinct()),
        MEMBER_KEYS,
    )
    pathway_means = measured_members.groupBy(*group_keys, "pathway_id").agg(
        *named_columns(n="count(*)", mean="avg(change)")
    )
    z_expr = f"IF(deviation < {_EPSILON}, NULL, sqrt(n) * (mean - centre) / deviation)"
    z_scores = skew_join(pathway_means, background_stats, group_keys).select(
        "*", *named_columns(z=f"IF(abs({z_expr}) < {_EPSILON}, 0D, {z_expr})")
    )

    agg_exprs = {}
    for kind, label in _NODE_LABEL_BY_KIND.items():
        agg_exprs[f"n_{kind}s"] = f"sum(IF(member_label = '{label}', n, 0))"
        agg_exprs[f"{kind}_z"] = f"max(IF(member_label = '{label}', z, NULL))"
    z_columns = [f"{kind}_z" for kind in _NODE_LABEL_BY_KIND]
    p_value_expr = chi_square_tail_expr(
        " + ".join(f"coalesce({z} * {z}, 0D)" for z in z_columns),
        f"greatest({count_of(z_columns)}, 1)",
    )
    pathway_scores = z_scores.groupBy("experiment_id", "pathway_id").agg(
        *named_columns(**agg_exprs)
    )
    pathway_scores = pathway_scores.select(
        "*", *named_columns(p_value=f"greatest({p_value_expr}, {_MIN_P_VALUE}D)")
    )
    return benjamini_hochberg(pathway_scores, ["experiment_id"], "pathway_id")


def _compute_node_fold_changes(
    groups: DataFrame,
    alignments: DataFrame,
    graph: PropertyGraph,
    control_prefix: str,
    treated_prefix: str,
) -> DataFrame:
    """Return the log2 fold ``change`` per experiment and protein or metabolite node, from its first row that has one."""
    exploded_groups = explode_delimited(
        _with_log_fold_change(
            groups, INTENSITY_PREFIX, control_prefix, treated_prefix, "protein_ids"
        ),
        "protein_ids",
    )
    changes_by_token = first_per_key(
        exploded_groups, ["experiment_id", "token"], "row_id", ["change"]
    )
    proteins = skew_join(
        changes_by_token, graph.nodes("Protein", "token"), "token", "left_semi"
    )

    peaks = _with_log_fold_change(
        get_named_peaks(alignments),
        HEIGHT_PREFIX,
        control_prefix,
        treated_prefix,
        "folded_name",
    )
    changes_by_name = materialize(
        first_per_key(peaks, ["experiment_id", "folded_name"], "row_id", ["change"])
    )
    metabolite_names = with_normalized_name(
        graph.nodes("Metabolite", "member_key", "node_name"), "node_name"
    ).drop("node_name")
    metabolites = many_to_many_skew_join(
        changes_by_name, metabolite_names, "folded_name"
    )
    return metabolites.selectExpr(
        "experiment_id", "'Metabolite' AS member_label", "member_key", "change"
    ).union(proteins.selectExpr("experiment_id", "'Protein'", "token", "change"))


def _with_log_fold_change(
    df: DataFrame,
    column_prefix: str,
    control_prefix: str,
    treated_prefix: str,
    key: str,
) -> DataFrame:
    """Compute the log2 fold ``change`` for rows with at least two valid measurements in each condition."""
    control_exprs, treated_exprs = (
        [
            f"log2({valid_intensity(name)})"
            for name in df.columns
            if name.startswith(column_prefix + condition)
        ]
        for condition in (control_prefix, treated_prefix)
    )
    valid_rows = df.filter(
        f"{count_of(control_exprs)} >= 2 AND {count_of(treated_exprs)} >= 2"
    )
    return valid_rows.select(
        "row_id",
        "experiment_id",
        key,
        *named_columns(change=f"{mean_of(treated_exprs)} - {mean_of(control_exprs)}"),
    )
