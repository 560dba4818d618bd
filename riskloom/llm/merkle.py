"""Merkle manifest of a dataset, with a proof for every row.

The rows of each group form a tree of SHA-256 digests over consecutive runs of
``ARITY`` nodes, and the groups' roots form one more tree above.  Trees are
built in blocks of many levels at once, so that one shuffle climbs all of them.
Every block keeps, for each node at its bottom, the siblings on the way to its
top.  Pointer jumping then joins these segments to themselves: each join
doubles the distance to the ancestor reached, until all segments end at the
root.  Rows take over what the top of their block has found, so they are never
shuffled with their proofs.

A proof is text: for every level ``;``, the digests left of the node, ``_`` and
those right of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordered import ordered_scan
from riskloom.session import job_dir

ARITY = 2
LEVELS = 10  # that a block spans
WIDTH = ARITY ** LEVELS
ABOVE_GROUPS = "top"  # name of the tree over the groups; theirs begin with "="


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the columns' values, each with its length in bytes; null is ``-``."""
    parts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-")) for p in parts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` gives with the siblings of ``proof``."""
    steps = F.filter(F.split(proof, ";"), lambda s: s != "")
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(
        F.concat(F.substring_index(s, "_", 1), node, F.substring_index(s, "_", -1)), 256))


def siblings(proof: Column) -> Column:
    """All digests of ``proof``, from the leaf to the root, put together."""
    return F.translate(proof, ";_", "")


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / ARITY).cast("int") - 1)
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * ARITY + 1, ARITY), ""), 256))


def _step(nodes: Column, place: Column) -> Column:
    """The siblings of the node at ``place`` among the ``nodes`` of a level."""
    own = place % ARITY
    return F.concat(F.lit(";"), F.array_join(F.slice(nodes, place - own + 1, own), ""), F.lit("_"),
                    F.array_join(F.slice(nodes, place + 2, F.lit(ARITY - 1) - own), ""))


def _blocks(nodes: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Nodes of one level (``tree``, ``place``, ``digest``, ``size`` of the
    level, any ``item``) gathered by ``WIDTH``, with the levels above them.

    ``sizes`` gives ``size`` by tree where the nodes don't have it."""
    member = F.struct("place", "digest", *(["item"] if "item" in nodes.columns else []))
    size = [] if sizes is not None else [F.max("size").alias("size")]
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / WIDTH).alias("block")).agg(
        F.sort_array(F.collect_list(member)).alias("members"), *size)
    if sizes is not None:
        blocks = blocks.join(sizes, "tree")
    # A small tree ends below the top of its block.
    height = reduce(lambda a, b: a + b, [(F.col("size") > ARITY ** n).cast("int") for n in range(LEVELS)])
    climbs = F.slice(F.array(*[F.lit(n) for n in range(LEVELS)]), F.lit(1), height)
    levels = F.aggregate(climbs, F.array(F.col("members.digest")),
                         lambda found, _: F.concat(found, F.array(_parents(F.element_at(found, -1)))))
    return blocks.withColumn("levels", levels)


def _tops(blocks: DataFrame) -> DataFrame:
    return blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / WIDTH).alias("size"),
                         F.element_at(F.element_at("levels", -1), 1).alias("digest"))


def _members(blocks: DataFrame) -> DataFrame:
    """Every node at the bottom of a block with its ``steps`` to the top."""
    place = (F.col("member.place") % WIDTH).cast("int")
    steps = F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), lambda nodes, n: _step(
        nodes, F.floor(place / F.pow(F.lit(float(ARITY)), n)).cast("int")))
    return (blocks.withColumn("member", F.explode("members"))
            .withColumn("steps", F.array_join(steps, "")).drop("members", "levels"))


def _node(tree: Column | str, level: int, place: Column | str) -> Column:
    return F.struct(F.col(tree).alias("tree") if isinstance(tree, str) else tree.alias("tree"), F.lit(level).alias("level"),
                    (F.col(place) if isinstance(place, str) else place).cast("long").alias("place"))


def _pointers(found: DataFrame, node: Column, above: Column, steps: Column, subroot: Column | None = None,
              root: Column | None = None) -> DataFrame:
    missing = F.lit(None).cast("string")
    return found.select(node.alias("node"), above.alias("above"), steps.alias("steps"),
                        (missing if subroot is None else subroot).alias("subroot"), (missing if root is None else root).alias("root"))


def _climb(nodes: DataFrame, level: int, largest: int) -> tuple[list[DataFrame], list[DataFrame], int]:
    """Pointers from ``nodes`` to the tops of their blocks, and on to the roots.

    Also returns each tree's root, with its ``level``, and the last level."""
    pointers, roots = [], []
    while True:
        nodes = nodes.checkpoint()
        roots.append(nodes.filter("size = 1").withColumn("level", F.lit(level)))
        if largest <= 1:
            return pointers, roots, level
        blocks = _blocks(nodes.filter("size > 1"))
        pointers.append(_pointers(_members(blocks), _node("tree", level, "member.place"), _node("tree", level + 1, "block"), F.col("steps")))
        nodes, level, largest = _tops(blocks), level + 1, -(-largest // WIDTH)


def with_proofs(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row.

    ``leaf`` names the column with a row's digest, ``group`` the one that tells
    its tree (null is a group of its own, and the first), and ``order`` the one
    that rows of a tree ascend by, null first.  Rows equal in it follow their
    digests.  While a level has several nodes, the next one has the SHA-256 of
    every run of ``ARITY`` of them, the last run possibly shorter; so a lone
    row is its tree's root.  All columns are kept, but for those with the names
    of added ones; they travel with the tree, so hand over no whole texts and
    no maps.  An empty table gives an empty result.
    """
    rows = rows.drop(*{"subroot", "root", "proof"} - {leaf, group, order})
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    slim = rows.select(tree.alias("tree"), F.col(leaf).alias("digest"), F.col(order).alias("rank"), F.struct("*").alias("item"))
    placed = ordered_scan(slim, ["tree"], [F.col("rank").asc_nulls_first(), F.col("digest").asc()], position="place")
    placed = placed.withColumn("place", F.col("place") - 1).drop("rank")
    sizes = slim.groupBy("tree").agg(F.count(F.lit(1)).alias("size")).checkpoint()

    folder = job_dir(rows.sparkSession, "merkle")
    _blocks(placed, sizes).write.parquet(f"{folder}/blocks")
    blocks = rows.sparkSession.read.parquet(f"{folder}/blocks")

    count, largest = sizes.agg(F.count(F.lit(1)), F.max("size")).first()
    pointers, roots, last = _climb(_tops(blocks), 1, -(-(largest or 0) // WIDTH))
    # The empty name of the null group comes first, "=" keeps the others' order.
    ranked = ordered_scan(reduce(DataFrame.unionByName, roots), [], [F.col("tree").asc()], position="rank").checkpoint()
    for level in range(1, last + 1):
        pointers.append(_pointers(ranked.filter(F.col("level") == level), _node("tree", level, F.lit(0)),
                                  _node(F.lit(ABOVE_GROUPS), 0, F.col("rank") - 1), F.lit(""), subroot=F.col("digest")))
    over_groups = ranked.select(F.lit(ABOVE_GROUPS).alias("tree"), (F.col("rank") - 1).alias("place"),
                                F.lit(count).alias("size"), "digest")
    more, top, top_last = _climb(over_groups, 0, count)
    end = _node(F.lit(ABOVE_GROUPS), top_last, F.lit(0))
    pointers += [*more, _pointers(reduce(DataFrame.unionByName, top), end, end, F.lit(""), root=F.col("digest"))]

    reach, distance = reduce(DataFrame.unionByName, pointers).checkpoint(), 1
    while distance < last + top_last + 1:
        further = reach.select(F.col("node").alias("above"), F.col("above").alias("next"), F.col("steps").alias("more"),
                               F.col("subroot").alias("subroot_above"), F.col("root").alias("root_above"))
        reach = reach.join(further, "above").select(
            "node", F.col("next").alias("above"), F.concat("steps", "more").alias("steps"),
            F.coalesce("subroot", "subroot_above").alias("subroot"), F.coalesce("root", "root_above").alias("root")).checkpoint()
        distance *= 2

    tops = reach.filter(F.col("node.tree") != ABOVE_GROUPS).filter("node.level = 1").select(
        F.col("node.tree").alias("tree"), F.col("node.place").alias("block"), F.col("steps").alias("rest"), "subroot", "root")
    return _members(blocks.join(tops, ["tree", "block"])).select(
        "member.item.*", "subroot", "root", F.concat("steps", "rest").alias("proof"))
