"""A manifest that proves the rows of a dataset: a hash tree per group of rows, and one over the groups.

Every node is labelled with the interval of leaf ranks that it covers. A node
is above a leaf if its interval holds the leaf's, and the leaf's siblings on a
level are what remains of the parent's interval. Levels are taken in buckets:
``CELL_LEVELS`` levels over a run of leaves make a cell of bounded size, and
rows only ever meet the nodes of their own cell, however large their group is.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shared import stored

#: Nodes that get one parent, in order; the last parent of a level may have fewer.
FANOUT = 3
#: Levels that one join attaches.
CELL_LEVELS = 5

PATH = "array<struct<left: string, right: string>>"


class Tier(NamedTuple):
    """The nodes of one level, and those of the next ``CELL_LEVELS`` levels with their children."""

    floor: DataFrame
    parents: DataFrame
    width: int  # leaves under a whole cell


def digest(*inputs: Column) -> Column:
    return F.sha2(F.concat(*inputs), 256)


def row_digest(*columns: Column) -> Column:
    """The digest of a row: of each column its length in bytes, a colon and its text, or a dash where it is null."""
    texts = [c.cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def ranked(leaves: DataFrame) -> DataFrame:
    """Adds ``lo`` and ``hi``, the interval of a leaf's own rank in its tree, and ``size``, the tree's leaves.

    Leaves are dealt out by ranges of (tree, place), so a tree of any size
    spreads over many tasks. A rank is the place in the range plus the leaves
    that earlier ranges hold.
    """
    order = ["tree", "place", "digest"]
    rows = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("number", F.monotonically_increasing_id()), "manifest-leaves")
    rows = rows.withColumn("part", F.shiftright("number", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(tree).alias("size"))
    lo = F.col("number") + F.col("shift")
    return rows.join(parts, ["tree", "part"]).select("tree", lo.alias("lo"), (lo + 1).alias("hi"), "size", "digest", "row")


def cell_of(width: int) -> Column:
    return F.floor(F.col("lo") / F.lit(width)) if width < 1 << 50 else F.lit(0).cast("long")


def parents_over(floor: DataFrame, level: int) -> DataFrame:
    """The nodes of the next levels over the floor: tree, cell, level, lo, hi, size, digest, children.

    A tree has a level if the one below has several nodes.
    """
    below = floor.select("tree", cell_of(FANOUT ** (level + CELL_LEVELS)).alias("cell"), "lo", "hi", "size", "digest")
    below = below.repartition("tree", "cell")
    levels = []
    for above in range(level + 1, level + CELL_LEVELS + 1):
        child = F.struct("lo", "hi", "digest")
        below = (below.groupBy("tree", "cell", cell_of(FANOUT ** above).alias("run"))
                 .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.max("size").alias("size"),
                      F.array_sort(F.collect_list(child)).alias("children"))
                 .where(F.col("size") > FANOUT ** (above - 1))
                 .select("tree", "cell", F.lit(above).alias("level"), "lo", "hi", "size",
                         digest(F.array_join("children.digest", "")).alias("digest"), "children"))
        levels.append(below)
    nodes = levels[0]
    for more in levels[1:]:
        nodes = nodes.unionByName(more)
    return nodes


def grow(leaves: DataFrame) -> tuple[list[Tier], DataFrame]:
    """The trees over (tree, place, digest, row), from the leaves up, and their roots: (tree, digest)."""
    floor = ranked(leaves)
    largest = floor.agg(F.max("size")).first()[0] or 0
    tiers, roots = [], floor.where("size = 1").select("tree", "digest")
    level = 0
    while not tiers or FANOUT ** level < largest:
        parents = stored(parents_over(floor, level), "manifest-nodes")
        top = level + CELL_LEVELS
        tiers.append(Tier(floor, parents, FANOUT ** top))
        last = (F.pow(F.lit(float(FANOUT)), "level") >= F.col("size"))
        roots = roots.unionByName(parents.where(last).select("tree", "digest"))
        floor = parents.where((F.col("level") == top) & (F.col("size") > FANOUT ** top)).select(
            "tree", "lo", "hi", "size", "digest", F.lit(None).cast("struct<n: int>").alias("row"))
        level = top
    return tiers, roots


def with_paths(tiers: list[Tier], over: DataFrame) -> DataFrame:
    """Leaves with their siblings on every level: tree, digest, row, path, top.

    ``over`` has (tree, path, top) per tree: what follows above its root, and
    anything its leaves are to carry. Paths go down from cell to cell, so that
    a row of a very large tree meets those of its own cell only.
    """
    above = None
    for floor, parents, width in reversed(tiers):
        ends = floor.where(F.col("size") <= width).select("tree").distinct().join(over, "tree")
        cells = ends.select("tree", F.lit(0).cast("long").alias("cell"), "path", "top")
        if above is not None:
            cells = cells.unionByName(above.select("tree", cell_of(width).alias("cell"), "path", "top"))
        nodes = floor.withColumn("cell", cell_of(width)).alias("node")
        holds = ((F.col("node.tree") == F.col("parent.tree")) & (F.col("node.cell") == F.col("parent.cell"))
                 & (F.col("parent.lo") <= F.col("node.lo")) & (F.col("node.hi") <= F.col("parent.hi")))
        left = F.filter("parent.children", lambda c: c["hi"] <= F.col("node.lo"))["digest"]
        right = F.filter("parent.children", lambda c: c["lo"] >= F.col("node.hi"))["digest"]
        step = F.struct(F.col("parent.level").alias("level"), F.array_join(left, "").alias("left"),
                        F.array_join(right, "").alias("right"))
        steps = nodes.join(parents.alias("parent"), holds, "left").select(
            "node.*", F.when(F.col("parent.level").isNotNull(), step).alias("step"))
        own = steps.groupBy("tree", "cell", "lo").agg(
            F.first("hi").alias("hi"), F.first("digest").alias("digest"), F.first("row").alias("row"),
            F.array_sort(F.collect_list("step")).alias("steps"))
        path = F.transform("steps", lambda s: F.struct(s["left"].alias("left"), s["right"].alias("right")))
        above = own.join(cells, ["tree", "cell"]).select(
            "tree", "lo", "hi", "digest", "row", F.concat(path, "path").alias("path"), "top")
    return above.select("tree", "digest", "row", "path", "top")


def manifest(rows: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to rows that have a digest in the column ``leaf``.

    The rows of a group, in ascending order, are the leaves of its tree. The
    groups' roots, in bytewise order of the groups (null first), are the leaves
    of the tree that gives ``root``. ``path`` holds the digests left and right of
    the row's own ancestor on every level, from the leaf to the root.

    Rows with equal places are ordered by their digest; a null place comes
    first. A repeated row is a leaf of its own. A table without rows gives none.
    Columns named like the added ones are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    trees, subroots = grow(rows.select(tree.alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("digest"),
                                       F.struct(*kept).alias("row")))
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest",
                               F.struct(F.col("tree").alias("tree")).alias("row"))
    tops, root = grow(subroots)
    start = root.select("tree", F.array().cast(PATH).alias("path"), F.col("digest").alias("top"))
    over = with_paths(tops, start).select(F.col("row.tree").alias("tree"), "path",
                                          F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"))
    return with_paths(trees, stored(over, "manifest-groups")).select("row.*", "top.*", "path")


def siblings_digest(path: Column) -> Column:
    """The digest of all siblings on a path, level by level, left to right."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to: the manifest's root if the row is unchanged."""
    return F.aggregate(path, leaf, lambda own, s: digest(s["left"], own, s["right"]))
