"""A Merkle manifest of a table: one root digest, and a proof for every row.

Rows are leaves.  The leaves of each group form a tree, and the roots of these
trees form the tree above them.  A row's proof holds the digests that stand
beside its path to the root, so anyone with the row, its proof and the root can
tell whether the row is unchanged.

Proofs are found by pointer jumping.  Every node first knows its parent and the
siblings on the way there.  Then each round joins the nodes with the nodes that
they point at: a node takes over the other's pointer and appends its siblings,
which doubles the distance.  A tree of 14 levels takes four rounds.
"""

import posixpath

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brigade.operators.numbering import PLACE_BITS, in_order
from brigade.session import work_folder

CHILDREN = 3
SIBLINGS = "array<struct<left: string, right: string, top: boolean>>"


def field(value: Column) -> Column:
    """A value so that no two lists of values read the same: bytes, colon, text; null is a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """Hexadecimal SHA-256 digest of a row."""
    return F.sha2(F.concat(*map(field, values)), 256)


def fold(digest: Column, siblings: Column) -> Column:
    """The digest above, after all the given levels."""
    return F.aggregate(siblings, digest, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def _grouped(nodes: DataFrame, top: bool) -> DataFrame:
    """One row for each node: its parent, the parent's digest and the siblings on the way.

    ``nodes`` has tree and place (its name), up_tree and up_place (the
    parent's), at (its order), digest, size (nodes on its level of the tree)
    and row.  A level of one node is the tree's root: it is passed on as it is.
    """
    runs = nodes.groupBy("up_tree", "up_place").agg(F.array_sort(F.collect_list(F.struct("at", "digest", "tree", "place", "row"))).alias("run"), F.first("size").alias("size"))
    digests = F.transform("run", lambda n: n["digest"])
    runs = runs.withColumns({"digests": digests, "up_digest": F.when(F.col("size") == 1, F.get("run.digest", F.lit(0))).otherwise(F.sha2(F.array_join(digests, ""), 256))})
    beside = F.struct(
        F.array_join(F.slice("digests", 1, F.col("k")), "").alias("left"),
        F.array_join(F.slice("digests", F.col("k") + 2, CHILDREN), "").alias("right"),
        F.lit(top).alias("top"),
    )
    return runs.select("*", F.posexplode("run").alias("k", "node")).select(
        F.col("node.tree").alias("tree"), F.col("node.place").alias("place"), "up_tree", "up_place",
        F.when(F.col("size") == 1, F.array().cast(SIBLINGS)).otherwise(F.array(beside)).alias("siblings"),
        F.col("node.row").alias("row"), (F.col("k") == 0).alias("first"), "up_digest", F.ceil(F.col("size") / CHILDREN).alias("up_size"),
    )


def _parents(edges: DataFrame) -> DataFrame:
    up = F.floor(F.col("up_place") / CHILDREN)
    return edges.where("first").select(
        F.col("up_tree").alias("tree"), F.col("up_place").alias("place"), F.col("up_tree"), up.alias("up_place"), F.col("up_place").alias("at"),
        F.col("up_digest").alias("digest"), F.col("up_size").alias("size"), F.lit(None).cast(edges.schema["row"].dataType).alias("row"),
    )


def _levels(nodes: int) -> int:
    count = 0
    while nodes > 1:
        nodes, count = -(-nodes // CHILDREN), count + 1
    return count


def _numbered(rows: DataFrame, folder: str) -> tuple[DataFrame, int, int]:
    """Stored rows with ``place`` (0, 1, ... within their tree, in order of ``at``) and
    ``size`` of the tree; the largest size; how many trees there are.

    Rows are sorted in ranges, so the rows of a large tree spread over many
    tasks; places follow from the number of rows in the ranges before.
    """
    spark = rows.sparkSession
    in_order(rows, [F.col("tree"), F.col("at")]).withColumn("_at", F.monotonically_increasing_id()).write.parquet(posixpath.join(folder, "rows"))
    stored = spark.read.parquet(posixpath.join(folder, "rows")).withColumn("_range", F.shiftright("_at", PLACE_BITS))
    own, before = Window.partitionBy("tree"), Window.partitionBy("tree").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        stored.groupBy("tree", "_range")
        .agg(F.count("*").alias("rows"), F.min("_at").alias("start"))
        .select("tree", "_range", F.sum("rows").over(own).alias("size"), (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("start")).alias("shift"))
    )
    shifts.write.parquet(posixpath.join(folder, "shifts"))
    shifts = spark.read.parquet(posixpath.join(folder, "shifts"))
    largest, trees = shifts.agg(F.coalesce(F.max("size"), F.lit(0)), F.count_distinct("tree")).first()
    return stored.join(shifts, ["tree", "_range"]).withColumn("place", F.col("_at") + F.col("shift")).drop("_range", "_at", "shift"), largest, trees


def manifest(rows: DataFrame) -> DataFrame:
    """Every row's proof, and the root of them all.

    ``rows`` has the columns ``group`` (string), ``at`` (the order within the
    group), ``leaf`` (a digest, see ``row_digest``) and ``row`` (anything to
    carry along).  Returns ``row, leaf, siblings, root``.  ``siblings`` lists,
    from the leaf to the root, what is put before and after the digest at each
    level; ``top`` marks the levels above the group's own root.

    Groups are ordered by their bytes, null first.  Rows of one place in the
    order follow each other by digest, so repeated rows may stand for one
    another.  A table of one row has that row's digest as its root and empty
    proofs; an empty table gives no rows.
    """
    spark = rows.sparkSession
    folder = work_folder(spark, "merkle")
    at = lambda name: posixpath.join(folder, name)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(at(name))
        return spark.read.parquet(at(name))

    # Groups get a name that is never null and sorts as the group does.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit(""))
    leaves, largest, trees = _numbered(rows.select(tree.alias("tree"), F.struct("at", "leaf").alias("at"), F.struct("row", "leaf").alias("row")), at("leaves"))
    own, above = _levels(largest), _levels(trees)

    nodes = leaves.select("tree", "place", F.col("tree").alias("up_tree"), F.floor(F.col("place") / CHILDREN).alias("up_place"), F.col("place").alias("at"), F.col("row.leaf").alias("digest"), "size", "row")
    edges = []
    for level in range(own + above):
        if level == own:  # each group is down to its root: they are the leaves of the tree above
            nodes = _top(nodes, at("groups"))
        edges.append(stored(_grouped(nodes, top=level >= own), f"level-{level}"))
        nodes = _parents(edges[-1])
    if not edges:  # one row or none
        return leaves.select("row.row", "row.leaf", F.array().cast(SIBLINGS).alias("siblings"), F.col("row.leaf").alias("root"))
    root = nodes.first()["digest"]

    # Ways from level to level: a way of length d starts at every level divisible by d.
    ways = [e.select("tree", "place", "up_tree", "up_place", "siblings", *(["row"] * (k == 0))) for k, e in enumerate(edges)]
    length = 1
    while len(ways) > 1:
        ways = [_jump(ways[k], ways[k + 1]) if k + 1 < len(ways) else ways[k] for k in range(0, len(ways), 2)]
        # Leaves are read once, at the end; the fewer nodes above them are stored after each round.
        length *= 2
        ways = [ways[0], *(stored(w, f"way-{k * length}-{length}") for k, w in enumerate(ways[1:], 1))]
    return ways[0].select("row.row", "row.leaf", "siblings", F.lit(root).alias("root"))


def _top(nodes: DataFrame, folder: str) -> DataFrame:
    """The groups' roots as leaves of one tree; each keeps its name, by which its group points at it."""
    named = nodes.select(F.lit("").alias("tree"), F.col("tree").alias("at"), F.struct("tree", "place", "digest", "row").alias("node"))
    return _numbered(named, folder)[0].select(
        "node.tree", "node.place", F.lit("").alias("up_tree"), F.floor(F.col("place") / CHILDREN).alias("up_place"), F.col("place").alias("at"), "node.digest", "size", "node.row"
    )


def _jump(near: DataFrame, far: DataFrame) -> DataFrame:
    """Ways of twice the length: each node goes on from the node it points at.

    A node has at most ``CHILDREN ** length`` nodes below it that point at it,
    and the nodes pointed at are fewer by that factor.  Where that makes a hot
    key, they are few enough for Spark to send them to every task.
    """
    on = far.select(F.col("tree").alias("up_tree"), F.col("place").alias("up_place"), F.struct("up_tree", "up_place", "siblings").alias("on"))
    keep = [c for c in near.columns if c not in ("up_tree", "up_place", "siblings")]
    return near.join(on, ["up_tree", "up_place"]).select(*keep, F.col("on.up_tree").alias("up_tree"), F.col("on.up_place").alias("up_place"), F.concat("siblings", "on.siblings").alias("siblings"))
