"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_spark.relational.joins import join_lookup
from holdings_spark.sources.scratch import checkpoint, stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Find the connected components of an edge list with non-null endpoints ``a`` and ``b``.

    Returns ``node`` and ``component`` for every node connected to another node. The component label
    is one of its nodes.

    Each step merges every node into the lowest-hash node within two hops. This contracts a star
    graph in one step and otherwise removes a constant fraction of the nodes, so a path of n nodes
    takes about log n steps.
    """
    both_directions = F.expr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
    edges = checkpoint(edge_list.filter("a <> b").select(both_directions).distinct())
    mappings = [_find_representatives(edges, step=0)]
    while not (edges := _contract_edges(edges, mappings[-1])).isEmpty():
        mappings.append(_find_representatives(edges, step=len(mappings)))

    labels = mappings.pop().selectExpr("node", "leader AS component")
    for mapping in reversed(mappings):
        joined = join_lookup(
            mapping, labels.withColumnRenamed("node", "leader"), ["leader"]
        )
        labels = joined.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def _find_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Return each node's degree and representative (``leader``): the min-hash node in two hops."""

    def select_min_hash_node(df: DataFrame, *candidates: str) -> DataFrame:
        hashed = [
            F.struct(F.xxhash64(F.lit(step), c), F.col(c).alias("node"))
            for c in candidates
        ]
        representative = F.min(F.least(*hashed))["node"]
        degree = F.count("*")
        by_node = df.groupBy(F.col("a").alias("node"))
        return stage(
            by_node.agg(representative.alias("leader"), degree.alias("degree"))
        )

    one_hop = select_min_hash_node(edges, "a", "b").withColumnRenamed("node", "b")
    return select_min_hash_node(
        join_lookup(edges, one_hop, ["b"], "inner", row_counts="degree"), "a", "leader"
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, dropping self-loops and duplicate edges."""
    for endpoint in "ab":
        lookup = representatives.withColumnRenamed("node", endpoint)
        joined = join_lookup(edges, lookup, [endpoint], "inner", row_counts="degree")
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return checkpoint(edges.filter("a <> b").distinct())
