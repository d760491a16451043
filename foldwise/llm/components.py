"""Connected components using large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.frames import Hint, choose_join_hint, stage
from foldwise.operators.joins import lookup


def _min_component_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("lowest"))


def _large_star(edges: DataFrame, hint: Hint) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_component_per_node(edges).withColumnRenamed(
        "node", "component"
    )
    joined = lookup(edges, hint(min_neighbours), ["component"])
    return joined.select("node", F.coalesce("lowest", "component").alias("component"))


def _small_star(edges: DataFrame, hint: Hint) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = lookup(edges, hint(_min_component_per_node(edges)), ["node"])
    larger_endpoint = F.expr("IF(component = lowest, node, component)")
    return joined.select(
        larger_endpoint.alias("node"), F.col("lowest").alias("component")
    ).distinct()


def _count_unconverged_edges(edges: DataFrame) -> int:
    """Return the number of edges, or 0 if every component has converged to a star."""
    endpoints = edges.selectExpr("stack(2, node, 1, component, 0) AS (id, is_higher)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("is_higher").alias("down"), F.count("*").alias("n")
    )
    return degrees.selectExpr("IF(bool_or(down > 0 AND n > 1), sum(down), 0)").first()[
        0
    ]


def components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its smallest reachable id, ``component``.

    The smallest node of a component gets no row. The number of iterations is logarithmic in the
    component size; each uses partial aggregations and joins whose skewed keys can be split.
    """
    endpoint_cols = edge_list.columns
    oriented = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("component"),
    )
    edges = stage(oriented.filter("node != component"))
    while n_edges := _count_unconverged_edges(edges):
        hint = choose_join_hint(n_edges)
        edges = stage(_small_star(_large_star(edges, hint), hint))
    return edges


def merged(df: DataFrame, component_mapping: DataFrame) -> DataFrame:
    """Remap ``component`` using the output of ``components``, leaving unmatched ids unchanged."""
    joined = df.join(component_mapping.toDF("component", "root"), "component", "left")
    return joined.withColumn("component", F.coalesce("root", "component")).drop("root")
