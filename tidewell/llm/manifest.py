"""Merkle manifest: one digest for a whole table, and a short proof for each of its rows.

Every row is a leaf. The leaves of a group (for example of a source) stand in key order;
every ``FAN`` consecutive nodes become the digest of their concatenation, until one is
left: the group's subroot. The subroots, in group order, become the root in the same way.
Whoever holds the root can check any row with its proof, without the other rows.

Method: windows over stretches of a level give each node the digests of its siblings, by
``lag`` and ``lead`` at fixed offsets. A mask of the node's slot and the length of its run
keeps neighbouring runs apart. The first child of each run hashes the parent. A group may
hold any share of the rows: rows are sorted over all tasks, and positions follow from the
row counts of the sorted pieces.

Defined results: NULL fields are told apart from empty ones; a NULL group is a group of its
own and comes first; rows with equal keys are ordered by their digests; an empty table has
no rows and no root; other columns are carried along or ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.storage import shuffled, stored

FAN = 16
STRETCH = FAN ** 3  # nodes in one window: a whole number of runs


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*fields: Column | str) -> Column:
    """Digest of a row: each field as ``-`` if NULL, else byte count, colon and value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return sha256(F.concat(*[F.coalesce(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``position`` within ``tree``, from 0, and the tree's row count ``n``."""
    ordered = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("_row", F.monotonically_increasing_id()), "ordered-leaves")
    piece = F.shiftright("_row", 33)  # the task that sorted the row
    pieces = ordered.groupBy("tree", piece.alias("_piece")).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    pieces = pieces.select(
        "tree", "_piece", F.sum("_rows").over(tree).alias("n"),
        (F.sum("_rows").over(tree.orderBy("_piece")) - F.col("_rows") - F.col("_first"))
        .alias("_shift"))
    return (ordered.withColumn("_piece", piece).join(pieces, ["tree", "_piece"])
            .withColumn("position", F.col("_row") + F.col("_shift"))
            .drop("_row", "_piece", "_shift"))


def _with_siblings(nodes: DataFrame, stretch: int) -> DataFrame:
    """``nodes`` with the digests ``left`` and ``right`` of them in their run, and their ``run``."""
    at = Window.partitionBy("tree", "_stretch").orderBy("position")
    slot = F.col("position") % FAN
    length = F.least(F.lit(FAN), F.col("n") - F.col("position") + slot)
    left = [F.when(slot >= k, F.lag("digest", k).over(at)) for k in range(FAN - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(at)) for k in range(1, FAN)]
    return (nodes.withColumn("_stretch", F.floor(F.col("position") / stretch))
            .withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)}))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every level, leaves first; a tree ends at the level where it has one node."""
    levels = [leaves]
    while True:
        nodes = levels[-1].where("n > 1").select("tree", "position", "n", "digest")
        parents = stored(
            _with_siblings(nodes, STRETCH).where(F.col("position") % FAN == 0)
            .select("tree", F.floor(F.col("position") / FAN).alias("position"),
                    F.ceil(F.col("n") / FAN).alias("n"),
                    sha256(F.concat("digest", "right")).alias("digest")), "tree-level")
        if parents.isEmpty():
            return levels
        levels.append(parents)


def _tops(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [x.where("n = 1").select("tree", "digest") for x in levels])


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their ``proof``: (left, right) siblings of every level up to the root.

    ``above`` has, per ``tree``, the ``proof`` of its top node, and columns to hand down.
    """
    handed = [c for c in above.columns if c != "tree"]
    done = None
    for level in reversed(levels):
        top = level.where("n = 1").join(above, "tree")
        if done is None:
            done = top
            continue
        # The window has the keys of the join, so the nodes are shuffled and sorted once.
        parents = shuffled(done.select("tree", F.col("position").alias("_stretch"), *handed))
        inner = (_with_siblings(level.where("n > 1"), FAN).join(parents, ["tree", "_stretch"])
                 .withColumn("proof", F.concat(F.array(F.struct("left", "right")), "proof"))
                 .drop("left", "right", "_stretch"))
        done = top.unionByName(inner)
        if level is not levels[0]:
            done = stored(done, "tree-proofs")
    return done


def manifest(leaves: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``, an array of (left, right) siblings.

    ``leaf`` names the column of row digests (see ``leaf_digest``); further columns are kept.
    """
    # A sign before each name lets NULL be a tree of its own that sorts first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = stored(leaves.withColumns({"tree": tree, "digest": F.col(leaf)}), "leaves")
    levels = _levels(stored(_numbered(rows, [*order, "digest"]), "numbered-leaves"))
    groups = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = _levels(stored(_numbered(groups, ["name"]), "subroots"))
    root = _tops(upper).first()
    none = F.array().cast("array<struct<left:string,right:string>>")
    start = leaves.sparkSession.range(1).select(F.lit("").alias("tree"), none.alias("proof"))
    above = stored(_proofs(upper, start).select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), "proof"), "group-proofs")
    return (_proofs(levels, above).withColumn("root", F.lit(root and root["digest"]).cast("string"))
            .select(*leaves.columns, "subroot", "root", "proof"))


def folded(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a row digest and a proof lead to; a row is genuine if it is the known root."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, s: sha256(F.concat(s["left"], digest, s["right"])))


def proof_digest(proof: Column | str = "proof") -> Column:
    """Digest of all siblings of a proof, level by level, left to right."""
    return sha256(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""))
