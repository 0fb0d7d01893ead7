"""Merkle manifest of a table: one digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of one group, in order, form a tree: eight
neighbouring nodes have one parent, until one node is left.  The groups' last
nodes form one more tree, whose last node is the root.

Nodes are labelled with the interval of leaf ranks that they cover.  A node's
parent is the one of the next level whose interval contains its own, found by an
equi-join on the level's bucket of ranks.  Its siblings are what the parent's
interval holds before and after its own.  Levels shrink eightfold, so only the
leaves make large joins, and no task ever holds more than one parent's children.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestkit.operators.serial import assign_serial
from ingestkit.session import materialize

FAN_OUT = 8
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def leaf(*fields: Column | str) -> Column:
    """The digest of a row: each field is written as its UTF-8 byte count, a
    colon and its value, or as ``-`` if it is null, so that no two different rows
    are written alike."""
    parts = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        size = F.octet_length(value).cast("string")
        parts.append(F.when(value.isNull(), F.lit("-")).otherwise(F.concat(size, F.lit(":"), value)))
    return digest(F.concat(*parts))


def _no_steps() -> Column:
    return F.array().cast("array<struct<before:string,after:string>>")


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The nodes one level up, each covering up to ``width`` leaf ranks, with
    their children.  Trees with one node left have no further level."""
    child = F.struct("low", "high", "hash")
    parents = nodes.where(F.col("high") - F.col("low") < F.col("leaves")).groupBy(
        "tree", "leaves", F.floor(F.col("low") / width).alias("bucket")
    ).agg(F.array_sort(F.collect_list(child)).alias("children"))
    return parents.select(
        "tree",
        "leaves",
        "bucket",
        F.col("children")[0]["low"].alias("low"),
        F.element_at("children", -1)["high"].alias("high"),
        digest(F.array_join("children.hash", "")).alias("hash"),
        "children",
    )


def _climb(rows: DataFrame, largest: int) -> list[DataFrame]:
    """All levels above the leaves, up to the single node of the largest tree."""
    levels, nodes, width = [], rows.select("tree", "leaves", "low", "high", "hash"), 1
    while width < largest:
        width *= FAN_OUT
        nodes = materialize(_parents(nodes, width), "tree-level")
        levels.append(nodes)
    return levels


def _descend(rows: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add ``steps`` to each leaf: from the leaf up, the digests of the siblings
    before and after its node.  A node's steps are its own siblings, followed by
    its parent's steps."""
    known = None
    for width, nodes in reversed([(FAN_OUT**height, nodes) for height, nodes in enumerate([rows, *levels])]):
        known = _join_parents(nodes, known, width * FAN_OUT) if known is not None else nodes.withColumn("steps", _no_steps())
    return known


def _join_parents(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """Add steps to the nodes of a level by means of their parents, which cover
    ``width`` ranks.  A tree's last node has no parent and no steps."""
    parents = parents.select(
        F.col("tree").alias("above_tree"), F.col("bucket").alias("above"), F.col("children").alias("family"), F.col("steps").alias("further")
    )
    inside = (F.col("tree") == F.col("above_tree")) & (F.floor(F.col("low") / width) == F.col("above"))
    hashes = lambda keep: F.array_join(F.transform(F.filter("family", keep), lambda c: c["hash"]), "")
    siblings = F.struct(
        hashes(lambda c: c["high"] <= F.col("low")).alias("before"), hashes(lambda c: c["low"] >= F.col("high")).alias("after")
    )
    steps = F.when(F.col("family").isNotNull(), F.concat(F.array(siblings), "further")).otherwise(_no_steps())
    return nodes.join(parents, inside, "left").withColumn("steps", steps).drop("above_tree", "above", "family", "further")


def _tree(rows: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """The rows with their steps, and the last node of each tree: the one that
    covers all of its leaves."""
    levels = _climb(rows, largest)
    nodes = reduce(DataFrame.union, [n.select("tree", "leaves", "low", "high", "hash") for n in [rows, *levels]])
    return _descend(rows, levels), nodes.where("high - low = leaves").select("tree", "hash")


def prove(leaves: DataFrame, group: str = "lang", order: str = "doc_id") -> DataFrame:
    """Add to each row ``subroot`` (the last node of its group's tree), ``root``
    and ``proof``: per level, from the leaf to the root, the digests of the
    siblings ``before`` and ``after`` its node, joined.

    ``leaves`` has ``leaf`` (see :func:`leaf`), ``group`` and ``order``; further
    columns are kept.  Groups are ordered bytewise, null first; a null group is a
    group like any other.  Rows that agree in group and order are ordered by leaf,
    and equal rows are leaves of their own.  An empty table gives no rows.
    """
    data = leaves.select(F.struct("*").alias("row"))
    ranked = assign_serial(data, [f"row.`{c}`" for c in (group, order, "leaf")], start_after=-1, id_column="rank")
    ranked = ranked.withColumn("group", F.col(f"row.`{group}`"))
    # A group's first rank names its tree, so trees are ordered as groups are.
    trees = ranked.groupBy(F.col("group").alias("of_group")).agg(F.min("rank").alias("tree"), F.count("*").alias("leaves"))
    trees = materialize(trees, "trees")
    sizes = trees.agg(F.coalesce(F.max("leaves"), F.lit(0)).alias("largest"), F.count("*").alias("trees")).first()
    low = F.col("rank") - F.col("tree")
    rows = ranked.join(trees, F.col("group").eqNullSafe(F.col("of_group"))).select(
        "row", "tree", "leaves", low.alias("low"), (low + 1).alias("high"), F.col("row.leaf").alias("hash")
    )
    rows, tops = _tree(rows, sizes["largest"])

    crown = assign_serial(tops, ["tree"], start_after=-1, id_column="low").select(
        F.lit(0).cast("long").alias("tree"),
        F.lit(sizes["trees"]).alias("leaves"),
        "low",
        (F.col("low") + 1).alias("high"),
        "hash",
        F.col("tree").alias("of_tree"),
    )
    crown, root = _tree(crown, sizes["trees"])
    root = root.first()
    crown = materialize(crown.select("of_tree", F.col("hash").alias("subroot"), F.col("steps").alias("upper_steps")), "subroots")
    return rows.join(crown, F.col("tree") == F.col("of_tree")).select(
        "row.*", "subroot", F.lit(root and root["hash"]).cast("string").alias("root"), F.concat("steps", "upper_steps").alias("proof")
    )


def proof_text(proof: Column) -> Column:
    """All digests of a proof in one text, level by level, left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to.  It equals the table's root
    only if the row is as it was when the proof was made."""
    return F.aggregate(proof, leaf, lambda node, s: digest(F.concat(s["before"], node, s["after"])))
