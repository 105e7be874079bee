"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.llm.frames import stored
from starshelf.operators.lookups import join_lookup


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    min_neighbour_df = edges_df.groupBy("node").agg(
        F.min(F.least("node", "root")).alias("smallest")
    )
    return join_lookup(edges_df, min_neighbour_df, "node")


def _large_star(edges_df: DataFrame) -> DataFrame:
    symmetric_df = _with_min_neighbour(edges_df.union(edges_df.select("root", "node")))
    return symmetric_df.filter(F.col("root") > F.col("node")).select("root", "smallest")


def _small_star(edges_df: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges_df).select(
        F.explode(F.array("node", "root")), "smallest"
    )


def _canonicalize_edges(pairs_df: DataFrame) -> DataFrame:
    edges_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("node"),
        F.least(*pairs_df.columns).alias("root"),
    )
    return stored(edges_df.filter(F.col("node") != F.col("root")).distinct())


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (node, is_leaf)")
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("max(is_leaf) = 1 AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``node`` to its ``root``, the smallest node in its component.

    Roots have no row of their own. The number of steps is logarithmic in component size, and each is materialized.
    """
    edges_df = _canonicalize_edges(pairs_df)
    while not _is_star_forest(edges_df):
        edges_df = _canonicalize_edges(
            _small_star(_canonicalize_edges(_large_star(edges_df)))
        )
    return edges_df
