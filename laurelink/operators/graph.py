"""Graph algorithms. Every step is staged to shared storage, so losing an executor recomputes at most one step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelink.operators.groups import top_n_per_group, union_all
from laurelink.operators.lookup import LookupProbe, lookup
from laurelink.operators.sizing import get_shuffle_partitions
from laurelink.sources.scratch import stage

# Groups up to this size are expanded into pairwise edges; larger groups are kept as membership rows.
SMALL_GROUP_SIZE = 8

# Maximum groups per circle (see GroupGraph.neighbour_counts), and approximate members per task when expanding a group.
CIRCLE_GROUPS = 8
BLOCK_MEMBERS = 64

# BFS prunes traversed edges at this interval, so a long tail of levels does not rescan the whole graph.
BFS_LEVELS_PER_PRUNING = 16


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column ``input_edges`` with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected components in
    MapReduce and beyond" (SoCC 2014), which collapse even long chains in a logarithmic number of steps.
    """
    node_pairs = input_edges.toDF("one", "other").where("one <> other")
    edges = stage(
        node_pairs.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    leaves = edges.selectExpr("high AS node", "low AS component")
    return leaves.unionByName(
        edges.selectExpr("low AS node", "low AS component").distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS is_inner"))
        .where("is_inner")
        .isEmpty()
    )


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup(
        edges, {"low": _find_min_neighbours(edges, "low")}, spread_by=["high"]
    )
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(
        edges, {"high": _find_min_neighbours(edges, "high")}, spread_by=["low"]
    )
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


class GroupGraph:
    """A co-membership graph, in which two members are neighbours if they share a group.

    ``groups`` has a unique integer ``group_id`` and a ``members`` array of distinct strings.
    """

    def __init__(self, groups: DataFrame, small_group: int = SMALL_GROUP_SIZE):
        groups = stage(groups)
        large_groups = groups.withColumn("size", F.size("members")).where(
            F.col("size") > small_group
        )
        self._sizes = large_groups.select("group_id", "size")
        self._large = large_groups.select(
            "group_id", "size", F.explode("members").alias("member")
        )
        self._pairs = stage(
            groups.where(F.size("members") <= small_group)
            .select(F.explode("members").alias("member"), "members")
            .select("member", F.explode("members").alias("neighbour"))
            .where("member <> neighbour")
            .distinct()
        )

    def neighbour_counts(self) -> DataFrame:
        """Return the exact number of distinct ``neighbours`` for each ``member`` that has any.

        A member's ``circle`` lists its largest group and the next few of comparable size. The largest
        is counted from its size alone, and the others are expanded once per distinct circle. Only the
        remaining groups are expanded per member, adding the neighbours that are not already in the circle.
        """
        ranked = top_n_per_group(
            self._large, ["member"], [F.desc("size"), "group_id"], CIRCLE_GROUPS, "rank"
        )
        circle_expr = "transform(filter(groups, g -> pow(g.size, 2) >= groups[0].size), g -> g.group_id)"
        circles = stage(
            ranked.groupBy("member")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(rank, group_id, size))) AS groups"
                )
            )
            .selectExpr(
                "member", f"{circle_expr} AS circle", "groups[0].size - 1L AS gain"
            )
        )
        circle_groups = (
            circles.select("circle")
            .distinct()
            .selectExpr("circle", "posexplode(circle) AS (rank, group_id)")
        )
        candidates = self._members_of(
            circle_groups.where("rank > 0").drop("rank")
        ).selectExpr("*", "array(circle[0]) AS counted")
        circle_counts = self._count_outside(candidates, "circle")

        remaining = lookup(self._large, {"member": circles}, ["group_id"]).where(
            "NOT array_contains(circle, group_id)"
        )
        edges = (
            self._members_of(remaining.select("member", "group_id"))
            .union(self._pairs)
            .distinct()
        )
        counted_groups = circles.selectExpr("member", "circle AS counted")
        partial_counts = [
            circles,
            lookup(circles.drop("gain"), {"circle": circle_counts}, ["member"]),
            self._count_outside(
                lookup(
                    edges, {"member": counted_groups}, ["neighbour"], costly_rows=True
                ),
                "member",
            ),
        ]
        return (
            union_all(partial_counts)
            .groupBy("member")
            .agg(F.sum("gain").alias("neighbours"))
        )

    def _members_of(self, df: DataFrame) -> DataFrame:
        """Expand ``group_id`` into one row per distinct ``neighbour`` in that group, joining in hashed blocks."""
        num_blocks = F.ceil(F.col("size") / BLOCK_MEMBERS)
        block_members = self._large.select(
            "group_id", F.pmod(F.xxhash64("member"), num_blocks), "member"
        )
        with_sizes = lookup(stage(df), {"group_id": self._sizes}, df.columns)
        exploded = with_sizes.withColumn(
            "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
        )
        # The join fans out, so its partitions must not be coalesced based on their small input size.
        join_keys = ["group_id", "block"]
        exploded = exploded.repartition(
            get_shuffle_partitions(df.sparkSession), *join_keys
        ).hint("merge")
        return (
            exploded.join(block_members.toDF(*join_keys, "neighbour"), join_keys)
            .drop(*join_keys, "size")
            .distinct()
        )

    def _count_outside(self, df: DataFrame, key_col: str) -> DataFrame:
        """Count, per ``key_col``, the neighbours that are in none of the ``counted`` groups, as ``gain``."""
        candidates = df.select(
            key_col, "neighbour", F.explode_outer("counted").alias("group_id")
        )
        members = self._large.selectExpr("group_id", "member AS neighbour", "size")
        joined = lookup(
            candidates,
            {("group_id", "neighbour"): members},
            [key_col],
            costly_rows=True,
        )
        unmatched = (
            joined.groupBy(key_col, "neighbour")
            .agg(F.count("size").alias("hits"))
            .where("hits = 0")
        )
        return unmatched.groupBy(key_col).agg(F.count("*").alias("gain"))

    def distances(self, sources: DataFrame) -> DataFrame:
        """Return each reachable ``member`` with its nearest ``source`` (the smallest on ties) and ``distance``.

        Runs a breadth-first search until the frontier is empty. A level's neighbours can only be in
        the previous, current or next level, so no step needs the full set of visited members.
        """
        pairs, large_groups = LookupProbe(self._pairs), LookupProbe(
            self._large.drop("size")
        )
        levels = [
            stage(sources.selectExpr("member", "0 AS distance", "member AS source"))
        ]
        while not levels[-1].isEmpty():
            if len(levels) % BFS_LEVELS_PER_PRUNING == 0:
                traversed = {
                    "member": union_all(levels[-BFS_LEVELS_PER_PRUNING - 1 : -1])
                }
                pairs, large_groups = (
                    LookupProbe(
                        stage(
                            probe.lookup(traversed)
                            .where("source IS NULL")
                            .select(probe.rows.columns)
                        )
                    )
                    for probe in (pairs, large_groups)
                )
            visited = [level.select("member") for level in levels[-2:]]
            reached = (
                union_all(
                    [
                        _expand_frontier(
                            levels[-1].drop("distance"), pairs, large_groups
                        ),
                        *visited,
                    ]
                )
                .groupBy("member")
                .agg(
                    F.min("source").alias("source"),
                    F.expr("every(source IS NOT NULL) AS is_new"),
                )
            )
            levels.append(
                stage(
                    reached.where("is_new").selectExpr(
                        "member", f"{len(levels)} AS distance", "source"
                    )
                )
            )
        return union_all(levels)


def _expand_frontier(
    frontier: DataFrame, pairs: LookupProbe, large_groups: LookupProbe
) -> DataFrame:
    """Propagate each member's ``source`` to its neighbours, expanding each large group once with its smallest source."""
    via_pairs = pairs.lookup({"member": frontier}).dropna()
    group_sources = (
        large_groups.lookup({"member": frontier})
        .dropna()
        .groupBy("group_id")
        .agg(F.min("source").alias("source"))
    )
    via_groups = large_groups.lookup({"group_id": group_sources}).dropna()
    return via_pairs.selectExpr("neighbour AS member", "source").union(
        via_groups.select("member", "source")
    )
