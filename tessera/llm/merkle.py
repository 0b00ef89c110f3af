"""A Merkle tree over the rows of a dataset, with a proof for every row.

The rows of a group are the leaves of a tree with up to sixteen children a node, and the groups' roots are the
leaves of one more tree, whose root stands for the whole dataset. A row's position is written in digits of base
sixteen. Within blocks of 4,096 rows the digits are grouped away one after the other, which nests every node's
children in it; the blocks' own nodes are the leaves of the next pass. On the way back each block takes in what
stands above it, and is taken apart again into rows with their proofs. No step joins tables, and none holds more
than one block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import written

#: Children of a node.
FANOUT = 16
#: Digits of a position within a block, from the highest to the lowest.
DIGITS = ["_high", "_middle", "_low"]
BLOCK = FANOUT ** len(DIGITS)
#: A row's way to the root: for every level the digests before and after it, the lowest level first.
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each with its length in front, so that no two rows are spelled alike; a null is ``-``."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests that a proof holds, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level.before, level.after)), ""), 256)


def root_from(leaf: Column, proof: Column) -> Column:
    """The dataset's root as it follows from one row's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level.before, node, level.after), 256))


def prove_rows(rows: DataFrame, group: Column, order: Column, leaf: Column, keep: list[Column]) -> DataFrame:
    """Every row's columns ``keep`` with leaf, subroot (of its group), root (of the dataset) and proof.

    Within a group the leaves stand by ``order`` and then by digest, so rows that are equal in both may change
    places without changing anything. Nulls come first, as a group and in the order. A group with one row has
    that row's digest as its root. An empty table gives an empty result.
    """
    leaves = rows.select(group.alias("group"), order.alias("place"), leaf.alias("node"), F.struct(*keep).alias("row"))
    numbered, largest = _number(written(leaves, "leaves"))
    proven = _prove(numbered, max(largest, FANOUT), _above_groups)
    return proven.select("row.*", F.col("node").alias("leaf"), "path.subroot", "path.root", "path.proof")


def _number(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Give each node its position in its group, from 0, and the group's total; also the largest total.

    Groups are cut into ranges, so that a large one is shared out. A head row in front of each range says how
    many nodes of its group come before it.
    """
    ranges = written(nodes.repartitionByRange("group", "place", "node").withColumn("range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("group", "range").agg(F.count("*").alias("rows"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    heads = sizes.select("group", "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("rows").over(whole).alias("total"))
    heads = written(heads, "heads")
    in_range = Window.partitionBy("group", "range").orderBy(F.col("total").isNull(), "place", "node")
    so_far = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ranges.unionByName(heads, allowMissingColumns=True).select(
        "group",
        "node",
        "row",
        F.col("total").isNotNull().alias("is_head"),
        F.first("total", ignorenulls=True).over(so_far).alias("total"),
        (F.first("before", ignorenulls=True).over(so_far) + F.row_number().over(in_range) - 2).alias("position"),
    )
    return numbered.where(~F.col("is_head")).drop("is_head"), heads.agg(F.max("total")).first()[0] or 0


def _above_groups(tops: DataFrame) -> DataFrame:
    """The groups' roots with their paths in the tree above them."""
    subroots = tops.select(F.lit(0).alias("group"), F.col("group").alias("place"), "node", F.struct("group").alias("row"))
    proven = _prove(*_number(subroots), lambda root: root.withColumn("path", _path(F.array().cast(PROOF), F.col("node"), F.col("node"))))
    return proven.select("row.group", "node", F.lit(0).cast("bigint").alias("position"), _path(F.col("path.proof"), F.col("node"), F.col("path.root")).alias("path"))


def _path(proof: Column, subroot: Column, root: Column) -> Column:
    return F.struct(proof.alias("proof"), subroot.alias("subroot"), root.alias("root"))


def _prove(nodes: DataFrame, largest: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add each node's path to the root. ``above`` gives the paths once every group is down to one node."""
    if largest <= 1:
        return above(nodes)
    several = lambda level: F.ceil(F.col("total") / FANOUT**level) > 1
    digits = [F.floor(F.col("position") / FANOUT**k).cast("bigint") % FANOUT for k in reversed(range(len(DIGITS)))]
    tree = nodes.select(
        "group", "total", F.floor(F.col("position") / BLOCK).cast("bigint").alias("block"), *[d.cast("int").alias(name) for d, name in zip(digits, DIGITS)], "node", F.col("row").alias("below")
    ).repartition("group", "block")
    for level in range(len(DIGITS)):
        *higher, digit = DIGITS[: len(DIGITS) - level]
        children = F.sort_array(F.collect_list(F.struct(F.col(digit).alias("digit"), "node", "below")))
        joined = F.sha2(F.array_join("below.node", ""), 256)
        tree = tree.groupBy("group", "total", "block", *higher).agg(children.alias("below"))
        tree = tree.withColumn("node", F.when(several(level), joined).otherwise(F.col("below.node")[0]))
    blocks = written(tree, "blocks")

    tops = blocks.select("group", F.ceil(F.col("total") / BLOCK).alias("total"), F.col("block").alias("position"), "node", F.lit(0).alias("row"))
    paths = _prove(tops, -(-largest // BLOCK), above).select("group", F.col("position").alias("block"), "path")
    # A block and the path above it meet as two rows of one group.
    met = blocks.drop("node").unionByName(paths, allowMissingColumns=True).groupBy("group", F.col("block").alias("position"))
    opened = met.agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("total", "below", "path")])
    for level in reversed(range(len(DIGITS))):
        digests = lambda start, length: F.array_join(F.slice("below.node", start, length), "")

        def open_child(child: Column, i: Column) -> Column:
            siblings = F.struct(digests(F.lit(1), i).alias("before"), digests(i + 2, F.lit(FANOUT)).alias("after"))
            proof = F.when(several(level), F.concat(F.array(siblings), "path.proof")).otherwise(F.col("path.proof"))
            place = F.col("position") * FANOUT + child.digit
            return F.struct(place.alias("position"), child.node.alias("node"), child.below.alias("below"), _path(proof, F.col("path.subroot"), F.col("path.root")).alias("path"))

        opened = opened.select("group", "total", F.inline(F.transform("below", open_child)))
    return opened.withColumnRenamed("below", "row")
