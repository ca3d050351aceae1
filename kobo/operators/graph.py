"""Connected components with the large-star / small-star algorithm.

For a bipartite graph, nodes on one side (say distributors) are linked when they share a node on the other side
(a salesperson). Both kinds of node go into one graph, numbered so that every node of the
first kind sorts before every node of the second; each component is then labelled with its
smallest node, which is a node of the first kind whenever the component has one.

Each round applies two edge rewrites (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). Large-star: every node hands its larger neighbours to the smallest node of its
neighbourhood. Small-star: every node links itself and its smaller neighbours to the
smallest of them. Both are a join and a minimum aggregate, which combine map-side, so a node
touching a third of the graph is reduced before it is shuffled, and the number of rounds
grows with the logarithm of the component size rather than with its diameter. The edges are
checkpointed to the shared checkpoint folder every round, which cuts the lineage and lets a
lost executor be recovered from the last round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kobo.session import checkpoint_root

_CODE = "decimal(38,0)"


def _shift() -> Column:
    """2^63: moves signed 64-bit keys to non-negative codes."""
    return F.expr(f"CAST('{2**63}' AS {_CODE})")


def _side() -> Column:
    """2^64: added to second-side codes so they sort after every first-side code."""
    return F.expr(f"CAST('{2**64}' AS {_CODE})")


def _encode(key: Column, second_side: bool) -> Column:
    """A 64-bit key as a non-negative code; second-side codes sort after all first-side ones."""
    code = (key.cast(_CODE) + _shift()).cast(_CODE)
    return (code + _side()).cast(_CODE) if second_side else code


def _decode_first_side(code: Column) -> Column:
    return (code - _shift()).cast("bigint")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.join(smallest, "a").where(F.col("b") > F.col("a")) \
        .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = _both_ways(edges).where(F.col("b") < F.col("a"))
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    linked = down.join(smallest, "a").where(F.col("b") != F.col("m")) \
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over ``edges`` (a, b), for every node.

    Edges may repeat, point either way or join a node to itself.
    """
    checkpoint_root(edges.sparkSession)
    current, before = edges.select("a", "b").distinct().checkpoint(), None
    while True:
        # Equal counts and hashes mean that the round changed no edge.
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        current, before = _small_star(_large_star(current)).checkpoint(), state
    # At the fixed point every component is a star around its smallest node.
    both = _both_ways(current).groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("component"))
    alone = edges.where("a = b").select("a", F.col("a").alias("component"))
    return both.unionByName(alone).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("component"))


def bipartite_components(spark: SparkSession, edges: DataFrame, node: str,
                         connector: str) -> DataFrame:
    """(node, component_id, component_size) for every ``node`` appearing in ``edges``;
    component_id is the smallest ``node`` reachable through shared connectors."""
    checkpoint_root(spark)
    pairs = edges.select(node, connector).distinct()
    if not isinstance(pairs.schema[connector].dataType, T.IntegralType):
        # Non-numeric connectors get unique 64-bit ids; the mapping is checkpointed at once so
        # that a recomputation can never number them differently.
        ids = pairs.select(connector).distinct() \
            .withColumn("_id", F.monotonically_increasing_id()).checkpoint()
        pairs = pairs.join(ids, connector).select(node, F.col("_id").alias(connector))
    current = pairs.select(_encode(F.col(node), False).alias("a"),
                           _encode(F.col(connector), True).alias("b"))
    labels = connected_components(current).select(F.col("node").alias("a"), F.col("component").alias("label"))
    firsts = labels.where(F.col("a") < _side()).select(
        _decode_first_side(F.col("a")).alias(node),
        _decode_first_side(F.col("label")).alias("component_id"))
    sizes = firsts.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return firsts.join(sizes, "component_id").select(node, "component_id", "component_size")
