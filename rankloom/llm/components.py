"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a pre-aggregated minimum and a many-to-one join, which is salted to handle skew from high-degree nodes.
The number of steps is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.staging import as_lookup, staged


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    return staged(
        oriented_edges.filter(F.col("high") != F.col("low")).distinct(), "edges"
    )


def _with_min_neighbour(edges: DataFrame, join_key: str, salt_col: str) -> DataFrame:
    """Add a ``lowest`` column with the minimum of each edge's ``join_key`` node and that node's neighbours."""
    minima = staged(
        edges.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest"),
        "lowest-neighbours",
    )
    return (
        as_lookup(minima, join_key)
        .join(edges, "left", salt_by=salt_col)
        .withColumn("lowest", F.coalesce("lowest", join_key))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _canonicalize_edges(
        _with_min_neighbour(edges, "low", "high").select("high", "lowest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _canonicalize_edges(
        _with_min_neighbour(edges, "high", "low").select(
            source_node.alias("high"), "lowest"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).count() == 0


def connected_components(edges: DataFrame, node_col: str = "node") -> DataFrame:
    """Map each node of a two-column edge list to its ``component``, the smallest reachable node. Roots are omitted."""
    edges = _canonicalize_edges(edges)
    while not _is_star_forest(edges):
        edges = _large_star(_small_star(edges))
    return edges.toDF(node_col, "component")
