"""Resolve parent chains (employee -> manager -> ...) by pointer jumping.

Every round doubles the distance each unresolved row has looked ahead: a row
looks up the state of the node it currently points at, and either inherits
that node's answer or jumps to that node's pointer. Chains of length L settle
in about log2(L) rounds of one join each. A row still unresolved once it has
looked further ahead than there are nodes sits on a cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.session import reliable_checkpoint, shared_root


def resolve_chains(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Per node: ``top_id`` (first ancestor without a known parent) and ``depth`` (steps to it).

    A node whose parent is NULL or names no node is its own top, depth 0.
    Nodes on or leading into a cycle get NULL for both.
    """
    shared_root(nodes.sparkSession)
    n_nodes = nodes.count()
    ids = nodes.select(F.col(id_col).alias("_id")).where(F.col("_id").isNotNull()).dropDuplicates()
    edges = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    linked = edges.join(ids, edges["parent"] == ids["_id"], "left")
    # state: id, ptr (node reached), dist (steps to ptr), top/depth once resolved
    state = linked.select(
        "id",
        F.when(F.col("_id").isNull(), F.col("id")).otherwise(F.col("parent")).alias("ptr"),
        F.when(F.col("_id").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.when(F.col("_id").isNull(), F.col("id")).alias("top"),
        F.when(F.col("_id").isNull(), F.lit(0)).cast("long").alias("depth"),
    )
    state = reliable_checkpoint(state)
    while True:
        open_rows = state.where(F.col("top").isNull() & (F.col("dist") <= n_nodes))
        if open_rows.limit(1).count() == 0:
            break
        look = state.select(
            F.col("id").alias("_nid"), F.col("ptr").alias("_nptr"), F.col("dist").alias("_ndist"),
            F.col("top").alias("_ntop"), F.col("depth").alias("_ndepth"),
        ).dropDuplicates(["_nid"])
        j = state.join(look, state["ptr"] == look["_nid"], "left")
        unresolved = F.col("top").isNull()
        inherit = unresolved & F.col("_ntop").isNotNull()
        state = j.select(
            "id",
            F.when(unresolved & ~inherit, F.col("_nptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(unresolved & ~inherit, F.col("dist") + F.col("_ndist")).otherwise(F.col("dist")).alias("dist"),
            F.when(inherit, F.col("_ntop")).otherwise(F.col("top")).alias("top"),
            F.when(inherit, F.col("dist") + F.col("_ndepth")).otherwise(F.col("depth")).alias("depth"),
        )
        state = reliable_checkpoint(state)
    return state.select(
        F.col("id").alias(id_col),
        F.col("top").alias("top_id"),
        F.when(F.col("top").isNotNull(), F.col("depth")).alias("depth"),
    )
