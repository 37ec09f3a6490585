"""Connected components by graph contraction (based on Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-ranked node among itself and its neighbours, until
no edges remain. Iterations alternate between two orderings. Natural order collapses a star into its
minimum node in one step. Random order shrinks any graph by a constant factor, including long
chains, so the number of iterations is logarithmic and each is cheaper than the last.
"""

from pyspark.sql import DataFrame

from codeledger.frames import summarize
from codeledger.operators.joins import join_lookup
from codeledger.sources.scratch import materialize


def build_shared_key_edges(node_keys: DataFrame, having: str = "true") -> DataFrame:
    """Build edges ``a, b`` that connect nodes sharing a key, from ``node, key`` rows.

    Each node is linked to the minimum node for its key, so a key with n nodes yields n edges rather
    than all pairs. ``having`` is an aggregate condition that a key's rows must meet.
    """
    hubs = summarize(
        node_keys,
        ["key"],
        "min(node) AS hub",
        f"min(node) != max(node) AND {having} AS links",
    )
    shared_keys = hubs.filter("links").drop("links")
    return join_lookup(node_keys, shared_keys, ["key"]).selectExpr(
        "hub AS a", "node AS b"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node connected to another node by ``edges`` (``a, b``).

    Each component is identified by one of its nodes.
    """
    edges = _deduplicate_edges(edges)
    contractions = []
    while not edges.isEmpty():
        contractions.append(
            materialize(_choose_neighbours(edges, turn=len(contractions)), "merges")
        )
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "a", contractions[-1]), "b", contractions[-1])
        )
    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        labels = materialize(_relabel(contraction, "component", labels), "components")
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct(), "edges")


def _choose_neighbours(edges: DataFrame, turn: int) -> DataFrame:
    adjacency = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    rank_sql = f"xxhash64({turn}, neighbour)" if turn % 2 else "0"
    return summarize(
        adjacency,
        ["node"],
        f"min(struct({rank_sql}, neighbour)).neighbour AS component",
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unlabelled nodes unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    return join_lookup(df, lookup, [column], "left").selectExpr(
        f"* EXCEPT ({column}, _label)", f"coalesce(_label, {column}) AS {column}"
    )
