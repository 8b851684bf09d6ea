"""Connected components, each named by its smallest member.

Links are contracted towards small ids by turns of two star operations: every
node hands its larger neighbours to the smallest one, then its smaller
neighbours. Any graph becomes a set of stars after a number of turns that grows
with the logarithm of its longest path, so there is no limit on turns. Each
turn takes minima by partial aggregation and joins them back, with the links of a
node that holds many of them spread over several tasks; no group is
gathered in one task and no pairs are made within one. Each turn is stored in
the cluster's shared folder, so that lost executors cost no earlier turn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.joins import salted_join
from fundlens.operators.sketches import hot_key_salts
from fundlens.sources.tables import stored

# The largest share of all links that one node brings to a task.
HOT_SHARE = 0.01


def _towards_smallest(links: DataFrame, salts: Sequence[tuple[object, int]] = ()) -> DataFrame:
    """(u, v, m): each link of u with the smallest of u and its neighbours.

    ``salts`` lists the nodes with many links (see :func:`hot_key_salts`).
    """
    least = links.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("m"))
    return salted_join(links, least, "u", "_u", salts, ["v"]).select("u", "v", F.least("u", "m").alias("m"))


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def components_of_links(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that is linked to another one.

    ``component`` is the smallest node reachable. NULL ends and links of a node
    to itself are ignored. Ids must be sortable and of one type.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v")))
        .distinct()
    )
    before = _summary(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Only here can a node have many links: afterwards each has few smaller neighbours.
        large = _towards_smallest(both, hot_key_salts(both, "u", HOT_SHARE)).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _towards_smallest(large.distinct())
        edges = stored(
            small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
            .where("u > v")
            .distinct()
        )
        now = _summary(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def connected_components(nodes: DataFrame, id_col: str, link_cols: Sequence[str]) -> DataFrame:
    """(id, component): nodes that share a non-NULL value of a link column belong together.

    Every node of a group is linked to the group's smallest node.
    """
    ids = nodes.select(id_col, *link_cols)
    links = None
    for c in link_cols:
        members = ids.select(F.col(id_col).alias("_a"), F.col(c).alias("_g")).where("_g is not null")
        part = members.join(members.groupBy("_g").agg(F.min("_a").alias("_b")), "_g").select("_a", "_b")
        links = part if links is None else links.unionByName(part)
    found = components_of_links(links, "_a", "_b")
    return (
        ids.select(id_col)
        .distinct()
        .join(found.withColumnRenamed("node", id_col), id_col, "left")
        .select(id_col, F.coalesce("component", id_col).alias("component"))
    )


def with_component_size(components: DataFrame, comp_col: str = "component") -> DataFrame:
    """``components`` with ``_size``, the number of rows of its component."""
    sizes = components.groupBy(comp_col).agg(F.count(F.lit(1)).alias("_size"))
    return components.join(sizes, comp_col)
