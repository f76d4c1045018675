"""Graph algorithms implemented as iterative joins.

Intermediate results are saved to the shared checkpoint directory to truncate lineage and allow recovery after
executor loss. Joins on nodes are salted to handle skew from high-degree nodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    min_by,
    stack,
    struct,
    when,
    xxhash64,
)

from storepulse.operators.joins import SaltedFacts, lookup_join
from storepulse.operators.ranking import top_n
from storepulse.storage.scratch import ScratchTable, save

# Following parent pointers for extra steps saves iterations, and needs no shuffle once they can be broadcast.
SMALL_GRAPH_STEPS = 4
CHECKPOINT_INTERVAL = 5
# Most searches finish within this many hops. The remaining nodes are mostly chains, which are searched with shortcuts.
SINGLE_HOPS = 8
# Maximum size of a group that a shortcut can pass through, and maximum shortcuts of each length per node.
SMALL_GROUP_SIZE = 4
SHORTCUTS_PER_NODE = 6


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _relabel(
    rows: DataFrame, column: str, labels: DataFrame, is_small: bool
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(
        col("node").alias(column), col("label").alias("_label")
    )
    relabelled = lookup_join(rows, label_lookup, [column], "left", is_small)
    return relabelled.withColumn(column, coalesce("_label", column)).select(
        rows.columns
    )


def _choose_merge_labels(edges: DataFrame, seed: int) -> tuple[DataFrame, bool]:
    """Return a mapping from each ``node`` to a nearby merge target (``label``), and whether it can be broadcast."""

    def priority(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    symmetric_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "label")
    )
    parents = save(
        symmetric_edges.groupBy("node").agg(
            min_by("label", priority("label")).alias("label")
        ),
        "choices",
    )
    walks = parents.rows
    for _ in range(SMALL_GRAPH_STEPS if parents.is_small else 1):
        walks = _relabel(
            walks.withColumn("previous", col("label")),
            "label",
            parents.rows,
            parents.is_small,
        )
    # Every walk eventually enters a two-node cycle. Picking the node with the lower hash merges both sides.
    merge_target = when(
        priority("previous") < priority("label"), col("previous")
    ).otherwise(col("label"))
    merges = walks.select("node", merge_target.alias("label"))
    # The merges are joined three times. Materialise them so that each join does not repeat the walks and broadcasts.
    return save(merges, "merges").rows, parents.is_small


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` that has an edge ``(a, b)`` to another node.

    In each iteration, every node picks its lowest-hash neighbour as its parent, follows parent pointers for a few
    steps, and merges into the node it reaches. A star contracts in one iteration and a chain shrinks by a constant
    factor on average, so the iteration count is logarithmic (based on randomised contraction; Bögeholz, Brand and
    Todor, 2020).
    """
    remaining = save(_distinct_edges(edges), "edges")
    merges: list[tuple[DataFrame, bool]] = []
    while remaining.count or not merges:
        merge, is_small = _choose_merge_labels(remaining.rows, seed=len(merges))
        merges.append((merge, is_small))
        contracted = _relabel(
            _relabel(remaining.rows, "a", merge, is_small), "b", merge, is_small
        )
        previous = remaining
        remaining = save(_distinct_edges(contracted), "edges")
        previous.release()
    remaining.release()

    labels, is_small = merges.pop()
    for merge, merge_is_small in reversed(merges):
        labels = _relabel(merge, "label", labels, is_small)
        is_small = merge_is_small
    return labels


def _limit_walks_per_node(walks: DataFrame) -> DataFrame:
    sampled_walks = top_n(
        walks.distinct(), ["node"], [xxhash64(*walks.columns)], SHORTCUTS_PER_NODE
    )
    return save(sampled_walks.drop("rank"), "shortcuts").rows


def _single_hop_walks(members: DataFrame) -> DataFrame:
    """Build one-hop walks from ``node`` to ``target``, with their ``length`` and ``first`` and ``last`` groups."""
    small_groups = save(
        members.groupBy("group")
        .count()
        .filter(col("count").between(2, SMALL_GROUP_SIZE)),
        "narrow",
    )
    eligible_members = lookup_join(
        members, small_groups.rows, ["group"], "semi", small_groups.is_small
    )
    edges = eligible_members.join(
        eligible_members.withColumnRenamed("node", "target"), "group"
    ).filter("node != target")
    edges = edges.groupBy("node", "target").agg(F.min("group").alias("first"))
    return _limit_walks_per_node(
        edges.selectExpr("node", "target", "1 AS length", "first", "first AS last")
    )


def _double_walks(walks: DataFrame) -> DataFrame:
    """Concatenate pairs of walks to double their length, excluding pairs that backtrack."""
    join_condition = expr(
        "one.target = two.node AND one.last != two.first AND one.node != two.target"
    )
    joined = walks.alias("one").join(walks.alias("two"), join_condition)
    doubled = joined.selectExpr(
        "one.node", "two.target", "2 * one.length AS length", "one.first", "two.last"
    )
    return _limit_walks_per_node(doubled)


def _search_with_shortcuts(members: ScratchTable, frontier: ScratchTable) -> DataFrame:
    """Relax each node's ``hops`` and ``source`` until convergence, using single hops and shortcuts of doubling length.

    Every shortcut is a real walk in the graph, so the choice of shortcuts affects only convergence speed, not results.
    """
    distances = frontier
    longest_walks = _single_hop_walks(members.rows)
    shortcuts, length = longest_walks, 1
    with SaltedFacts(members.rows, ["node"]) as by_node, SaltedFacts(
        members.rows, ["group"]
    ) as by_group:
        while True:
            reached_groups = by_node.join(
                distances.rows, is_small=distances.is_small
            ).groupBy("group")
            groups = reached_groups.agg(
                F.min(struct("hops", "source")).alias("best")
            ).select("group", "best.*")
            neighbours = by_group.join(groups, is_small=members.is_small)
            candidates = (
                distances.rows.selectExpr(
                    "node", "hops", "source", "false AS is_better"
                )
                .union(neighbours.selectExpr("node", "hops + 1", "source", "true"))
                .union(
                    shortcuts.join(distances.rows, "node").selectExpr(
                        "target", "hops + length", "source", "true"
                    )
                )
            )
            shortest = candidates.groupBy("node").agg(
                F.min(struct("hops", "source", "is_better")).alias("best")
            )
            distances = save(shortest.select("node", "best.*"), "distances")
            if distances.rows.filter("is_better").isEmpty():
                return distances.rows.drop("is_better")
            if (length := 2 * length) < members.count:
                longest_walks = _double_walks(longest_walks)
                shortcuts = shortcuts.union(longest_walks)


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each reachable ``node``'s nearest ``source`` and distance in ``hops``, breaking ties by smallest source.

    ``memberships`` must have distinct ``(node, group)`` rows, and ``sources`` distinct ``node`` rows. Nodes in a group
    are one hop apart, but the search traverses the group instead of generating pairwise edges. It starts as a
    breadth-first search. If that has not finished after ``SINGLE_HOPS`` hops, it switches to shortcuts on the
    remaining nodes, where a chain of ``n`` nodes takes about ``log2(n)`` iterations.
    """
    members = save(memberships, "memberships")
    layers = [
        save(
            sources.select("node", lit(0).alias("hops"), col("node").alias("source")),
            "layer",
        )
    ]
    min_source = F.min("source").alias("source")

    def read_layers(tables: list[ScratchTable]) -> DataFrame:
        return sources.sparkSession.read.schema(layers[0].rows.schema).parquet(
            *(str(table.folder) for table in tables)
        )

    with SaltedFacts(members.rows, ["node"]) as by_node, SaltedFacts(
        members.rows, ["group"]
    ) as by_group:
        while (frontier := layers[-1]).count and len(layers) <= SINGLE_HOPS:
            groups = (
                by_node.join(frontier.rows, is_small=frontier.is_small)
                .groupBy("group")
                .agg(min_source)
            )
            # The groups are a subset of the memberships, so they can be broadcast whenever the memberships can.
            reached = (
                by_group.join(groups, is_small=members.is_small)
                .groupBy("node")
                .agg(min_source)
            )
            # The graph is undirected, so any previously visited neighbour is in one of the last two layers.
            for visited in layers[-2:]:
                reached = reached.join(visited.rows, "node", "anti")
            layers.append(
                save(
                    reached.select("node", lit(len(layers)).alias("hops"), "source"),
                    "layer",
                )
            )
    if not frontier.count:
        return read_layers(layers)
    remaining_members = save(
        members.rows.join(read_layers(layers[:-1]), "node", "anti"), "unreached"
    )
    return read_layers(layers[:-1]).union(
        _search_with_shortcuts(remaining_members, frontier)
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float, hub: object
) -> DataFrame:
    """Compute the PageRank ``score`` of each distinct ``node`` over distinct edges ``(node, target, weight)``.

    Scores sum to 1. Teleport and dangling-node mass is distributed uniformly across all nodes. That base score is
    stored in one virtual node, so each iteration needs only a single join. ``hub`` is the virtual node's ID and must
    not collide with any other node's.
    """
    nodes = save(nodes.select("node"), "nodes")
    edges = save(edges, "edges").rows
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    edge_links = lookup_join(
        edges, out_weights, ["node"], is_small=nodes.is_small
    ).select(
        "node", "target", (col("weight") / col("outgoing") * damping).alias("share")
    )
    teleport_share = when(col("outgoing").isNull(), 1.0).otherwise(1 - damping)
    to_hub = nodes.rows.join(out_weights, "node", "left").select(
        "node", lit(hub), teleport_share / nodes.count
    )
    links = edge_links.union(to_hub)
    # Every node has the base score, so the hub's outgoing shares are the sum of all nodes' shares.
    from_hub = links.groupBy(lit(hub), "target").sum("share")
    links = save(links.union(from_hub), "links")

    ranks = nodes.rows.sparkSession.range(1).select(
        lit(hub).alias("node"), lit(1 / max(nodes.count, 1)).alias("received")
    )
    with SaltedFacts(links.rows, ["node"]) as by_node:
        for remaining in reversed(range(iterations)):
            ranks = (
                by_node.join(ranks, is_small=nodes.is_small)
                .groupBy(col("target").alias("node"))
                .agg(F.sum(col("received") * col("share")).alias("received"))
            )
            if remaining % CHECKPOINT_INTERVAL == 0:
                ranks = save(ranks, "ranks").rows
    links.release()
    base_score = ranks.filter(col("node") == hub).agg(F.sum("received")).first()[0]
    return nodes.rows.join(ranks, "node", "left").select(
        "node", (coalesce("received", lit(0)) + base_score).alias("score")
    )
