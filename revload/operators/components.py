"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and the number of iterations is logarithmic in the length of a chain.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revload.sources.scratch import materialize, release


def link_by_shared_label(rows: DataFrame, node: str, label: str) -> DataFrame:
    """Map each ``node`` to its component's ``root``, treating shared labels as edges.

    The root is the smallest node in the component. Roots and isolated nodes are omitted.
    """
    memberships_df = (
        rows.select(F.col(label).alias("hub"), F.col(node).alias("other"))
        .dropna()
        .distinct()
    )
    return connected_components(
        _with_min_neighbour(memberships_df)
        .filter(F.col("other") != F.col("least"))
        .select(F.col("other").alias("node"), F.col("least").alias("root"))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum, given edges pointing to a smaller ``root``."""
    edges_df = materialize(edges_df.distinct())
    while not _is_star_forest(edges_df):
        previous_df = edges_df
        edges_df = materialize(_small_star(_large_star(edges_df)))
        release(previous_df)
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node has exactly one root and no root has a root of its own."""
    endpoints = F.array(
        F.struct(F.col("node").alias("end"), F.lit(True).alias("leaves")),
        F.struct(F.col("root").alias("end"), F.lit(False).alias("leaves")),
    )
    is_unconverged = F.bool_or("leaves") & (F.count("*") > 1)
    nodes_df = (
        edges_df.select(F.inline(endpoints))
        .groupBy("end")
        .agg(is_unconverged.alias("tangled"))
    )
    return nodes_df.filter("tangled").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    bidirectional_edges = F.array(
        F.struct(F.col("node").alias("hub"), F.col("root").alias("other")),
        F.struct(F.col("root").alias("hub"), F.col("node").alias("other")),
    )
    return (
        _with_min_neighbour(edges_df.select(F.inline(bidirectional_edges)))
        .filter(F.col("other") > F.col("hub"))
        .select(F.col("other").alias("node"), F.least("least", "hub").alias("root"))
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    is_not_min = F.col("other") != F.col("least")
    return (
        _with_min_neighbour(
            edges_df.withColumnsRenamed({"node": "hub", "root": "other"})
        )
        .select(
            F.when(is_not_min, F.col("other")).otherwise(F.col("hub")).alias("node"),
            F.col("least").alias("root"),
        )
        .distinct()
    )


def _with_min_neighbour(pairs_df: DataFrame) -> DataFrame:
    """Add each hub's minimum neighbour as ``least`` to distinct (``hub``, ``other``) pairs.

    To handle skew, pairs are salted into one bucket per shuffle partition and pre-aggregated, so
    a hub's window holds only one row per salt.
    """
    num_partitions = int(pairs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = pairs_df.withColumn(
        "salt", F.pmod(F.xxhash64("other"), F.lit(num_partitions))
    )
    min_neighbours_df = (
        salted_df.groupBy("hub", "salt")
        .agg(F.min("other").alias("least"))
        .withColumn("least", F.min("least").over(Window.partitionBy("hub")))
    )
    return salted_df.join(min_neighbours_df, ["hub", "salt"]).drop("salt")
