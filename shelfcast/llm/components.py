"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the component size, even for a chain. A node's neighbours are only
aggregated to their minimum, so the edges of a high-degree node are never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `key, root` rows mapping each non-root node to the smallest node in its component.

    `edges_df` must have two columns of the same orderable type. Self-loops, duplicate edges and
    edges with a null endpoint are ignored.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("key"), F.least(*endpoint_cols).alias("root")
    )
    edges_df = materialize(edges_df.filter("key != root").distinct())
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges_df.groupBy("key").agg(F.min("root")).toDF("root", "lowest")
    joined_df = edges_df.join(min_neighbour_df, "root", "left")
    return joined_df.select("key", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("key").agg(F.min("root").alias("lowest"))
    relinked_df = (
        edges_df.join(min_neighbour_df, "key")
        .filter("root != lowest")
        .select("root", "lowest")
    )
    return min_neighbour_df.union(relinked_df).toDF("key", "root").distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge, so that each component is a star."""

    def build_endpoint(node_col: str, has_root: bool) -> Column:
        return F.struct(
            F.col(node_col).alias("node"), F.lit(has_root).alias("has_root")
        )

    endpoints_df = edges_df.select(
        F.inline(F.array(build_endpoint("key", True), build_endpoint("root", False)))
    )
    is_unresolved = F.bool_or("has_root") & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
