"""Distributed connected components for graphs of any size.

A graph that is too large for one task is contracted first: every node merges into the node with the lowest hash
among itself and its neighbours. This shrinks even a long chain, such as a river, by a constant factor per iteration
(Bögeholz, Brand and Todor 2020, "In-database connected component analysis").
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, struct, xxhash64

from coverloom.operators.joins import salted_join
from coverloom.runtime import materialize_table

# Maximum number of links to process in a single task.
LINKS_PER_TASK = 1_000_000


def label_local_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the lowest node id in its component. Node ids are 0-based."""
    root = np.arange(n_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root


def _solve_components_locally(links: pd.DataFrame) -> pd.DataFrame:
    nodes, endpoint_indices = np.unique(
        np.concatenate([links["node"], links["other"]]), return_inverse=True
    )
    root = label_local_components(len(nodes), *np.split(endpoint_indices, 2))
    scope = {
        name: links[name].iloc[0] for name in links.columns.drop(["node", "other"])
    }
    return pd.DataFrame({**scope, "node": nodes, "component": nodes[root]})


def _assign_leaders(links: DataFrame, scope: Sequence[str], seed: int) -> DataFrame:
    """Return each ``node`` with the ``leader`` it merges into and its degree as ``n_rows``."""
    candidates = links.selectExpr(
        *scope,
        "stack(4, node, node, node, other, other, node, other, other) AS (node, choice)",
    )
    sort_key = struct(xxhash64(lit(seed), "choice"), "choice")
    leader = F.min(sort_key)["choice"].alias("leader")
    return candidates.groupBy(*scope, "node").agg(
        leader, expr("count(*) DIV 2 AS n_rows")
    )


def _contract_links(
    links: DataFrame, leaders: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the distinct links between different leaders.

    Each pass maps one endpoint to its leader and swaps the two endpoints.
    """
    for _ in range(2):
        with_leader = salted_join(links, leaders, [*scope, "node"], ["other"])
        links = with_leader.selectExpr(*scope, "other AS node", "leader AS other")
    normalized = links.selectExpr(
        *scope, "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return normalized.where("node != other").distinct()


def connected_components(
    links: DataFrame, scope: Sequence[str], seed: int = 0
) -> DataFrame:
    """Label every linked ``node`` with its ``component``, identified by one of its member nodes.

    ``links`` is an edge list with bigint columns ``node`` and ``other``, and is read more than once. The ``scope``
    columns are the grouping keys that identify independent graphs.
    """
    links = links.select(*scope, "node", "other")
    n_links = links.count()
    if n_links <= LINKS_PER_TASK:
        return links.groupBy(*scope).applyInPandas(
            _solve_components_locally,
            links.withColumnRenamed("other", "component").schema,
        )

    leaders = materialize_table(_assign_leaders(links, scope, seed), "leaders")
    contracted_links = materialize_table(
        _contract_links(links, leaders, scope), "links"
    )
    leader_components = connected_components(
        contracted_links, scope, seed + 1
    ).withColumnRenamed("node", "leader")
    member_counts = leaders.groupBy(*scope, "leader").agg(count("*").alias("n_rows"))
    components = materialize_table(
        leader_components.join(member_counts, [*scope, "leader"]), "components"
    )
    members = salted_join(
        leaders.drop("n_rows"), components, [*scope, "leader"], ["node"], "left"
    )
    return members.select(
        *scope, "node", coalesce("component", "leader").alias("component")
    )
