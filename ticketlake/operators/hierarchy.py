"""Management hierarchy over the employee directory.

The graph has one node per distinct non-NULL ``EMP_ID`` and at most one
edge per node: to the smallest non-NULL ``EMP_MGR_ID`` on its rows, when
that id is itself a node. Such a graph is a forest whose roots may be
replaced by loops. Depths, roots and loop labels are found by pointer
doubling: each round joins the node table with itself, doubling how far
every pointer reaches, so the rounds grow with the logarithm of the longest chain or
loop, and one or two more tell that nothing changes any longer. Every
round is written to the shared checkpoint folder and read back, which
cuts the lineage and gives the next round's joins real size statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.plans.storage import materialize


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df, "hierarchy")


def edges(employees: DataFrame) -> DataFrame:
    """(node, parent) for every node; parent is NULL when there is no edge."""
    nodes = employees.where(F.col("EMP_ID").isNotNull()).groupBy("EMP_ID").agg(
        F.min("EMP_MGR_ID").alias("_mgr")
    )
    known = nodes.select(F.col("EMP_ID").alias("_id"))
    return nodes.join(known, nodes["_mgr"] == known["_id"], "left").select(
        F.col("EMP_ID").alias("node"), F.col("_id").alias("parent")
    )


def resolve_roots(graph: DataFrame) -> DataFrame:
    """(node, depth, root) with NULL depth and root for nodes on or into a loop,
    plus ``far``: for those nodes, a node on their loop.

    A round that leaves both the number of moving pointers and that of their targets as
    they were is the last: a chain longer than the pointers' reach would end some
    pointers, and a longer way into a loop would take targets off that way."""
    state = graph.select(
        "node",
        F.col("parent").alias("nxt"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        F.when(F.col("parent").isNull(), F.col("node")).alias("root"),
    ).transform(_cut)
    moved = before = None
    while moved is None or moved != before:
        b = state.select(
            F.col("node").alias("b_node"),
            F.col("nxt").alias("b_nxt"),
            F.col("dist").alias("b_dist"),
            F.col("root").alias("b_root"),
        )
        j = state.join(b, state["nxt"] == b["b_node"], "left")
        moving = F.col("nxt").isNotNull()
        state = j.select(
            "node",
            F.when(moving, F.col("b_nxt")).alias("nxt"),
            F.when(moving, F.col("dist") + F.col("b_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(moving, F.col("b_root")).otherwise(F.col("root")).alias("root"),
        ).transform(_cut)
        before, moved = moved, state.agg(F.count("nxt"), F.count_distinct("nxt")).first()
        if moved[0] == 0:
            break
    return state.select(
        "node",
        F.when(F.col("root").isNotNull(), F.col("dist")).cast("int").alias("depth"),
        "root",
        F.col("nxt").alias("far"),
    )


def loops(graph: DataFrame, resolved: DataFrame) -> DataFrame:
    """(node, cycle_length, cycle_min_id) for every node on a loop.

    The pointers of unresolved nodes lie on loops and cover every loop node.
    Loop minima are found by doubling along the loop, until a round changes none."""
    on_loop = resolved.where(F.col("far").isNotNull()).select(F.col("far").alias("node")).distinct()
    if on_loop.isEmpty():
        return graph.sparkSession.createDataFrame([], "EMP_ID long, cycle_length int, cycle_min_id long")
    ring = graph.join(on_loop, "node").select("node", F.col("parent").alias("nxt"))
    state = ring.select("node", "nxt", F.least("node", "nxt").alias("mn")).transform(_cut)
    changed = True
    while changed:
        b = state.select(F.col("node").alias("b_node"), F.col("nxt").alias("b_nxt"), F.col("mn").alias("b_mn"))
        state = (
            state.join(b, state["nxt"] == b["b_node"])
            .select("node", F.col("b_nxt").alias("nxt"), F.least("mn", "b_mn").alias("mn"), (F.col("b_mn") < F.col("mn")).alias("lower"))
            .transform(_cut)
        )
        changed = not state.where("lower").isEmpty()
    sizes = state.groupBy("mn").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return state.join(sizes, "mn").select(
        F.col("node").alias("EMP_ID"), "cycle_length", F.col("mn").alias("cycle_min_id")
    )


def depth_levels(employees: DataFrame) -> DataFrame:
    """Depth, top manager and number of direct reports of every employee."""
    graph = edges(employees).transform(_cut)
    resolved = resolve_roots(graph)
    reports = graph.where(F.col("parent").isNotNull()).groupBy("parent").agg(
        F.count(F.lit(1)).alias("direct_reports")
    )
    return resolved.join(reports, resolved["node"] == reports["parent"], "left").select(
        F.col("node").alias("EMP_ID"),
        "depth",
        F.col("root").alias("root_id"),
        F.coalesce("direct_reports", F.lit(0).cast("bigint")).alias("direct_reports"),
    )


def cycle_members(employees: DataFrame) -> DataFrame:
    """Employees on a management loop, with loop length and smallest id."""
    graph = edges(employees).transform(_cut)
    return loops(graph, resolve_roots(graph))


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """Add up ``size`` and ``total`` of each node of a forest and all nodes below it.

    ``nodes`` is (top, nxt, size, total), ``nxt`` being the node above. Each round
    doubles the depth that the sums cover: a node gains the sums of those whose
    pointers have reached it, and the pointers move on. There is one row per node
    throughout, and what reaches one node is added up before it is shuffled."""
    state = nodes
    while True:
        below = state.where("nxt is not null").groupBy(F.col("nxt").alias("top")).agg(F.sum("size").alias("more"), F.sum("total").alias("more_total"))
        onward = state.select(F.col("top").alias("nxt"), F.col("nxt").alias("further"))
        added = lambda x, more: (F.col(x) + F.coalesce(more, F.lit(0))).alias(x)
        found = state.join(below, "top", "left").join(onward, "nxt", "left")
        state = found.select("top", F.col("further").alias("nxt"), added("size", "more"), added("total", "more_total")).transform(_cut)
        if state.where("nxt is not null").isEmpty():
            return state.drop("nxt")


def chain_rollup(employees: DataFrame, direct: DataFrame) -> DataFrame:
    """Complaints owned anywhere below each employee.

    ``direct`` holds (EMP_ID, direct_complaints), once per employee. subtree_size counts the
    distinct nodes having the employee as an ancestor, plus the employee;
    subtree_complaints sums their direct counts. The members of a loop are above
    each other, so a loop is summed as one node, and each member has its sums."""
    graph = edges(employees).transform(_cut)
    on_loop = loops(graph, resolve_roots(graph)).select(F.col("EMP_ID").alias("node"), F.col("cycle_min_id").alias("loop")).transform(_cut)
    above = on_loop.select(F.col("node").alias("parent"), F.col("loop").alias("parent_loop"))
    counts = direct.select(F.col("EMP_ID").alias("node"), F.col("direct_complaints").alias("own"))
    placed = graph.join(on_loop, "node", "left").join(above, "parent", "left").join(counts, "node", "left")
    placed = placed.select(
        "node",
        F.coalesce("loop", "node").alias("top"),
        F.when(F.col("loop").isNull(), F.coalesce("parent_loop", "parent")).alias("nxt"),
        F.coalesce("own", F.lit(0)).cast("bigint").alias("own"),
    ).transform(_cut)
    sums = subtree_sums(placed.groupBy("top").agg(F.max("nxt").alias("nxt"), F.count("*").alias("size"), F.sum("own").alias("total")))
    return placed.join(sums, "top").select(
        F.col("node").alias("EMP_ID"),
        F.col("own").alias("direct_complaints"),
        F.col("size").alias("subtree_size"),
        F.col("total").alias("subtree_complaints"),
    )
