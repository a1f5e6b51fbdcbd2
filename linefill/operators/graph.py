"""Graph algorithms: connected components, minimum spanning forests and hop counts.

Each iteration is materialized in the shared checkpoint folder, which keeps query plans short and limits recomputation
after an executor failure to one iteration.
"""

from collections.abc import Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.operators.keys import union_by_name
from linefill.operators.skew import broadcast_or_salted_join
from linefill.storage.scratch import materialize

# A graph that has been contracted to this many edges fits easily in the memory of one task.
EDGES_PER_TASK = 200_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, a representative node connected to it by the edges ``(node, other)``.

    In each iteration, every node merges into its neighbour (or itself) with the lowest hash. Reseeding the hash shrinks
    any graph by a constant fraction per iteration, so even a long chain needs only O(log n) iterations (randomised
    contraction; Bögeholz, Brand and Todor, ICDE 2020). Once at most ``edges_per_task`` edges remain, a single task
    finishes with union-find. Handles skew from both high-degree nodes and very large components.
    """
    mappings = []
    edges = _simplify_edges(edges)
    for seed in count():
        candidates = edges.selectExpr(
            "stack(4, node, node, node, other, other, node, other, other) AS (node, choice)"
        )
        mapping = materialize(
            candidates.groupBy("node").agg(
                F.expr(f"min_by(choice, xxhash64(choice, {seed})) AS merged")
            )
        )
        mappings.append(mapping)
        edges = _simplify_edges(_relabel_nodes(edges, ["node", "other"], mapping))
        if (remaining_edge_count := edges.count()) <= edges_per_task:
            break
    if remaining_edge_count:
        mappings.append(
            materialize(edges.coalesce(1).mapInArrow(_union_find, mapping.schema))
        )

    final_mapping = mappings.pop()
    while mappings:
        final_mapping = materialize(
            _relabel_nodes(mappings.pop(), ["merged"], final_mapping)
        )
    components = final_mapping.selectExpr("node", "merged AS component")
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the ``link`` of each edge ``(node, other)`` in the minimum spanning forest.

    ``link`` must be unique and serves as the edge weight. In each iteration, every component selects its minimum-weight
    edge, which at least halves the number of components (Borůvka, 1926).
    """
    edges, forest_links = materialize(edges), [edges.select("link").limit(0)]
    while not edges.isEmpty():
        arcs = edges.selectExpr(
            "link", "stack(2, node, other, other, node) AS (node, other)"
        )
        min_edges = materialize(
            arcs.groupBy("node")
            .agg(F.expr("min(struct(link, other)) AS it"))
            .select("node", "it.*")
        )
        forest_links.append(min_edges.select("link").distinct())
        components = materialize(
            connected_components(
                min_edges.select("node"), min_edges.select("node", "other")
            )
        )
        contracted = _relabel_nodes(
            edges,
            ["node", "other"],
            components.withColumnRenamed("component", "merged"),
        )
        edges = materialize(
            contracted.filter("node != other")
            .groupBy("node", "other")
            .agg(F.min("link").alias("link"))
        )
    return union_by_name(forest_links)


def nearest_sources(sources: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` and nearest ``source`` (smallest on ties) for each node reachable from ``sources``.

    Two nodes are one hop apart if they share a ``circle`` in ``memberships``, whose rows must be distinct. The search
    traverses the bipartite graph of nodes and circles, so it never builds member pairs, and it has no depth limit.
    Chains of degree-2 vertices are contracted first, so it takes one iteration per junction rather than per hop.
    """
    node_vertex = "struct(false AS is_circle, node AS id)"
    circle_vertex = "struct(true AS is_circle, circle AS id)"
    arcs = memberships.selectExpr(
        f"stack(2, {node_vertex}, {circle_vertex}, {circle_vertex}, {node_vertex}) AS (start, next)"
    )
    source_vertices = sources.selectExpr(
        f"{node_vertex} AS start", "struct(0 AS steps, node AS source) AS best"
    ).distinct()
    extended_arcs = _extend_arcs_through_chains(arcs, source_vertices)

    def propagate_distances(distances: DataFrame, paths: DataFrame) -> DataFrame:
        joined = broadcast_or_salted_join(
            paths, distances.selectExpr("start AS end", "best"), ["end"]
        )
        return joined.selectExpr(
            "start",
            "struct(best.steps + steps AS steps, best.source AS source) AS best",
        )

    reached = materialize(source_vertices.withColumn("improved", F.lit(True)))
    while not (frontier := reached.filter("improved")).isEmpty():
        known_distances = reached.selectExpr("start", "best", "best AS known")
        candidates = union_by_name(
            [
                known_distances,
                propagate_distances(frontier, extended_arcs.filter("NOT in_chain")),
            ]
        )
        aggregations = (
            F.expr("min(best) AS best"),
            F.expr("NOT min(best) <=> min(known) AS improved"),
        )
        reached = materialize(candidates.groupBy("start").agg(*aggregations))
    return (
        union_by_name(
            [reached, propagate_distances(reached, extended_arcs.filter("in_chain"))]
        )
        .filter("NOT start.is_circle")
        .groupBy(F.expr("start.id AS node"))
        .agg(F.expr("min(best) AS best"))
        .selectExpr("node", "int(best.steps / 2) AS hops", "best.source")
    )


def _extend_arcs_through_chains(
    arcs: DataFrame, source_vertices: DataFrame
) -> DataFrame:
    """Extend each arc through ``in_chain`` vertices by pointer doubling, recording its ``end`` and length in ``steps``.

    A vertex is in a chain if it has exactly two neighbours and is not a source. A path in a cycle of such vertices has
    no end, so doubling stops once it is longer than all chains combined.
    """
    chain_vertices = (
        arcs.groupBy("start")
        .count()
        .filter("count = 2")
        .join(source_vertices, "start", "left_anti")
    )
    paths = arcs.join(chain_vertices, "start", "left").selectExpr(
        "start",
        "next",
        "count IS NOT NULL AS in_chain",
        "start AS last",
        "next AS end",
        "1 AS steps",
    )
    paths = materialize(paths)
    for iteration in range(paths.filter("in_chain").count().bit_length()):
        continuations = paths.filter("in_chain").selectExpr("struct(*) AS onward")
        extended = paths.join(
            continuations, F.expr("onward.start = end AND onward.next != last"), "left"
        ).selectExpr(
            "start",
            "next",
            "in_chain",
            "coalesce(onward.last, last) AS last",
            "coalesce(onward.end, end) AS end",
            "steps + coalesce(onward.steps, 0) AS steps",
        )
        paths = materialize(extended)
        if paths.filter(f"steps = {2 << iteration}").isEmpty():
            break
    return paths


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        [edges[name].combine_chunks() for name in ("node", "other")]
    )
    # Identify each node by the index of its first occurrence, which works for any node type.
    index_by_node: dict[str, int] = {}
    endpoint_indices = [
        index_by_node.setdefault(repr(node), index)
        for index, node in enumerate(endpoints.to_pylist())
    ]
    parent = list(range(len(endpoints)))

    def find_root(index: int) -> int:
        while parent[index] != index:
            parent[index] = index = parent[parent[index]]
        return index

    for src, dst in zip(endpoint_indices, endpoint_indices[len(edges) :]):
        parent[find_root(src)] = find_root(dst)
    node_indices = list(index_by_node.values())
    yield pa.record_batch(
        {
            "node": endpoints.take(node_indices),
            "merged": endpoints.take(list(map(find_root, node_indices))),
        }
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("node != other").selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return materialize(canonical_edges.distinct())


def _relabel_nodes(
    pairs: DataFrame, columns: Sequence[str], mapping: DataFrame
) -> DataFrame:
    """Replace each node in ``columns`` of the distinct ``pairs`` with its ``merged`` node from ``mapping``, if any."""
    # Relabelling creates duplicate pairs, so keep a hash of the original pair to salt the rows of high-degree nodes.
    rows = pairs.withColumn("_pair", F.xxhash64(*pairs.columns))
    for column in columns:
        labelled = broadcast_or_salted_join(
            rows,
            mapping.selectExpr(f"node AS {column}", "merged AS _label"),
            [column],
            "left",
        )
        rows = labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
    return rows.select(pairs.columns)
