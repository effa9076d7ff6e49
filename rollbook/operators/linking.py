"""Connected components of links and of shared keys, in a logarithmic number of Spark rounds.

Records that share a key value belong together, transitively. Instead of emitting every pair of
records within a key (quadratic in a hot key), each record is linked to the key's smallest record.

Components then come from alternating star operations. A round links each node's larger
neighbours to its smallest neighbour, then each node's smaller neighbours to the smallest of them.
Long chains halve from round to round, and the edges end as one star around each component's
smallest node. Both steps take a grouped minimum, aggregated map-side, and a join, so no task
collects the neighbours of a hot node. Each round's edges are checkpointed to the shared checkpoint
folder, which keeps the plan short and survives a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.sources.warehouse import ensure_checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    """Number and order-free checksum of the edges."""
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
    return tuple(row)


def link_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """(node, component) for every node with a link to another node.

    ``component`` is the smallest node reachable. Links with a NULL end and links of a node to
    itself are ignored; their nodes get no row unless another link names them.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.filter(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
             .distinct().checkpoint())
    state = _state(edges)
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        smallest = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("hub"))
        large = (both.filter("other > node").join(smallest, "node")
                 .select(F.col("other").alias("high"), F.col("hub").alias("low")).distinct())
        smallest = large.groupBy("high").agg(F.min("low").alias("hub"))
        edges = (large.join(smallest, "high")
                 .select(F.explode(F.array(F.struct("high", F.col("hub").alias("low")),
                                           F.struct(F.col("low").alias("high"),
                                                    F.col("hub").alias("low")))).alias("edge"))
                 .select("edge.*").filter("high != low").distinct().checkpoint())
        before, state = state, _state(edges)
        if state == before:
            hubs = edges.select(F.col("low").alias("node"), F.col("low").alias("component"))
            return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
                    .unionAll(hubs.distinct()))


def connected_components(memberships: DataFrame, node: str = "node",
                         key: str = "key") -> DataFrame:
    """(node, component) for every node of ``memberships`` (node, key) rows.

    Nodes with a NULL key belong to no key and form a component alone.
    ``component`` is the smallest node id of the component, so it depends only
    on the partition of nodes, not on row order.
    """
    rows = memberships.select(F.col(node).alias("node"), F.col(key).alias("key"))
    keyed = rows.filter("key is not null")
    hubs = keyed.groupBy("key").agg(F.min("node").alias("hub"))
    linked = link_components(keyed.join(hubs, "key"), "node", "hub")
    return (rows.select("node").distinct().join(linked, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
