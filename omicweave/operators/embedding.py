"""Node embeddings using fast random projection (FastRP; Chen et al., CIKM 2019)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from omicweave.functions.across import sum_of
from omicweave.functions.expressions import named_columns
from omicweave.operators.components import symmetrize_edges
from omicweave.operators.joins import skew_join
from omicweave.sources.scratch import materialize

# Weights for a node's own random vector and its one-hop and two-hop neighbourhood aggregates.
HOP_WEIGHTS = (0.25, 1.0, 1.0)


def embed_nodes(
    nodes: DataFrame,
    edges: DataFrame,
    dimensions: int = 24,
    hop_weights: Sequence[float] = HOP_WEIGHTS,
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each ``node``; similar neighbourhoods give similar embeddings.

    Each node is initialized with a sign vector from the bits of its 64-bit hash, which also serves as the join
    key. At each hop, a node sums its neighbours' vectors, each divided by the square root of that neighbour's
    degree so that high-degree nodes don't make all embeddings alike. Edges are treated as undirected.
    """
    if not 1 <= dimensions <= 64:
        raise ValueError("dimensions must be from 1 to 64")
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    initial_exprs = {
        name: f"(2 * getbit(id, {bit}) - 1) / sqrt({dimensions})"
        for bit, name in enumerate(dim_cols)
    }
    neighbours = symmetrize_edges(
        materialize(edges.selectExpr("xxhash64(src) AS src", "xxhash64(dst) AS dst"))
    )

    hop_vectors = nodes.selectExpr("node", "xxhash64(node) AS id")
    terms = {name: [f"{hop_weights[0]}D * {initial_exprs[name]}"] for name in dim_cols}
    layer, message_exprs = (
        neighbours.groupBy(*named_columns(id="src")).agg(
            *named_columns(degree="count(*)")
        ),
        initial_exprs,
    )
    for hop, weight in enumerate(hop_weights[1:], 1):
        messages = skew_join(
            neighbours.toDF("id", "dst"),
            layer.selectExpr("*", "1 / sqrt(degree) AS pull"),
            "id",
        )
        aggregates = named_columns(
            degree="count(*)",
            **{name: f"sum({message_exprs[name]} * pull)" for name in dim_cols},
        )
        layer = materialize(
            _normalize_vectors(
                messages.groupBy(*named_columns(id="dst")).agg(*aggregates),
                dim_cols,
                "id",
                "degree",
            )
        )
        message_exprs = {name: f"vector[{dim}]" for dim, name in enumerate(dim_cols)}
        hop_vectors = hop_vectors.join(
            layer.selectExpr("id", f"vector AS hop_{hop}"), "id", "left"
        )
        for dim, name in enumerate(dim_cols):
            terms[name].append(f"{weight}D * hop_{hop}[{dim}]")
    weighted_sums = hop_vectors.select(
        "node", *named_columns(**{name: sum_of(terms[name]) for name in dim_cols})
    )
    return _normalize_vectors(weighted_sums, dim_cols, "node").toDF("node", "embedding")


def _normalize_vectors(
    df: DataFrame, dim_cols: list[str], *passthrough_cols: str
) -> DataFrame:
    l2_norm = (
        f"greatest(sqrt({' + '.join(f'{name} * {name}' for name in dim_cols)}), 1e-300)"
    )
    scaled_exprs = ", ".join(f"float({name} * scale)" for name in dim_cols)
    return df.selectExpr("*", f"1 / {l2_norm} AS scale").selectExpr(
        *passthrough_cols, f"array({scaled_exprs}) AS vector"
    )
