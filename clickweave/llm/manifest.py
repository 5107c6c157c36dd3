"""Merkle manifest of a document table: one digest that vouches for every row.

Documents are leaves, in order of their id, of one hash tree per language; the roots of these trees
are the leaves of a last tree. The digest of a node is the SHA-256 of its children's digests. A node
keeps a copy of its hash state from before each child, so folding a changed child in resumes that
state and hashes only the new digest and the siblings to its right.

Trees are cut into blocks of ``FAN_OUT ** levels`` leaves that tasks hash on their own. The roots of the blocks
form the next, much smaller table, and so on up to one root; each block then learns its way to the root.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.common import mapped, stored

FAN_OUT = 2
#: Levels of a tree that one task hashes together.
LEVELS = 12

#: Hash state before a child, digests of its siblings to the left and to the right.
Slot = tuple["sha256", str, str]


def row_digest(*values: Column) -> Column:
    """SHA-256 of ``values``, each as its length in bytes and its text, or ``-`` if it is null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def parents(nodes: list[str]) -> tuple[list[str], list[Slot]]:
    """Digests one level up, and the slot of each node in its parent."""
    above, slots = [], []
    for first in range(0, len(nodes), FAN_OUT):
        run, state = nodes[first : first + FAN_OUT], sha256()
        for i, node in enumerate(run):
            slots.append((state.copy(), "".join(run[:i]), "".join(run[i + 1 :])))
            state.update(node.encode())
        above.append(state.hexdigest())
    return above, slots


def levels_of(nodes: list[str], size: int, most: int = LEVELS) -> tuple[str, list[list[Slot]]]:
    """Root of a block and the slots of each of its levels; ``size`` is the number of nodes in the whole tree."""
    levels = []
    while size > 1 and len(levels) < most:
        nodes, slots = parents(nodes)
        levels.append(slots)
        size = -(-size // FAN_OUT)
    return nodes[0], levels


def folded(digest: str, slots: Iterable[tuple]) -> str:
    """Root that follows from ``digest`` in the place of the node whose way up is ``slots``."""
    for before, right in slots:
        state = before.copy()
        state.update((digest + right).encode())
        digest = state.hexdigest()
    return digest


def block_roots(rows: Iterable[tuple], levels: int) -> Iterator[tuple]:
    """Nodes of the next table, from nodes sorted by tree and place."""
    for (tree, block), nodes in groupby(rows, itemgetter(0, 1)):
        nodes = list(nodes)
        size = nodes[0][3]
        yield tree, block, -(-size // FAN_OUT**levels), levels_of([node[4] for node in nodes], size, levels)[0]


def ways_up(rows: Iterable[tuple], levels: int) -> Iterator[tuple]:
    """Each node with its way to the root: for every level ``left<right>``, the digests beside it.

    Before the nodes of a block comes a row with the way from the block's root on.
    """
    for _, nodes in groupby(rows, itemgetter(0, 1)):
        _, _, _, _, _, _, _, way, subroot, root = next(nodes)
        above = [part.split("<") for part in way.split(">")[:-1]]
        above = [(sha256(left.encode()), right) for left, right in above]
        nodes = list(nodes)
        _, block = levels_of([node[4] for node in nodes], nodes[0][3], levels)
        ways = [way]
        for slots in reversed(block):
            ways = [f"{left}<{right}>{ways[i // FAN_OUT]}" for i, (_, left, right) in enumerate(slots)]
        for i, (tree, _, place, size, digest, key, received, *_) in enumerate(nodes):
            own = ((slots[i // FAN_OUT**k][0], slots[i // FAN_OUT**k][2]) for k, slots in enumerate(block))
            found = None if received is None else folded(folded(received, own), above)
            yield tree, place, key, digest, ways[i], subroot, root, found


NODE = ["tree", "block", "place", "size", "digest"]


def in_blocks(nodes: DataFrame) -> DataFrame:
    """Nodes of one block together and in order."""
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def with_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FAN_OUT**levels))


def next_table(nodes: DataFrame, levels: int) -> DataFrame:
    """The roots of the blocks of ``nodes``, as nodes."""
    rows = in_blocks(with_blocks(nodes, levels).select(NODE))
    return stored(mapped(rows, partial(block_roots, levels=levels), "tree string, place long, size long, digest string"), "blocks")


def descend(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with their way to the root, from that of their blocks."""
    heads = above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "way", "subroot", "root")
    for name in ("key", "received"):
        if name not in nodes.columns:
            nodes = nodes.withColumn(name, F.lit(None).cast("string"))
    rows = with_blocks(nodes, levels).select(*NODE, "key", "received").unionByName(heads, allowMissingColumns=True)
    kept = nodes.schema["key"].dataType.simpleString()
    columns = f"tree string, place long, key {kept}, digest string, way string, subroot string, root string, folded string"
    return mapped(in_blocks(rows), partial(ways_up, levels=levels), columns)


def climb(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame], levels: int) -> DataFrame:
    """Way to the root of every node; ``finish`` gives that of the last nodes, one for each tree."""
    if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
        return finish(nodes)
    return descend(nodes, climb(next_table(nodes, levels), finish, levels), levels)


def placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree`` by ``order``, from 0, and the ``size`` of the tree.

    A tree may spread over many tasks: a place is the row's number in its task plus the rows of the tree
    in earlier tasks.
    """
    keys = ["tree", *order, F.monotonically_increasing_id()]  # the last one splits up equal rows
    sorted_nodes = nodes.repartitionByRange(*keys).sortWithinPartitions("tree", *order)
    rows = stored(sorted_nodes.withColumn("at", F.monotonically_increasing_id()), "sorted")
    rows = rows.withColumn("task", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    parts = parts.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(parts, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def merkle_manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The proof of every document, and the root that follows from the document as it was received.

    ``leaves`` has ``doc_id``, ``lang``, ``leaf`` (the document's ``row_digest``) and ``received`` (that of the
    copy to verify). Leaves are ordered by ``doc_id`` (nulls first), ties by ``leaf``; repeated rows are leaves
    of their own. A null ``lang`` is a language that comes first. A table without rows gives none.

    Returns ``doc_id``, ``leaf``, the ``subroot`` of its language, the ``root``, ``proof`` (the digests of the
    siblings on the way to the root, one after another), ``folded_root`` (what ``received`` leads to;
    null if that is null) and ``verified`` (whether this is the root).
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))  # "-" sorts before "="
    nodes = leaves.select(tree.alias("tree"), F.col("doc_id").alias("key"), F.col("leaf").alias("digest"), "received")
    nodes = placed(stored(nodes, "leaves"), "key", "digest")

    def whole(roots: DataFrame) -> DataFrame:
        return roots.select("tree", "place", F.lit("").alias("way"), F.lit("").alias("subroot"), F.col("digest").alias("root"))

    def languages(roots: DataFrame) -> DataFrame:
        last = placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), "key")
        ways = descend(last, climb(next_table(last, levels), whole, levels), levels)
        return ways.select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("place"), "way", F.col("digest").alias("subroot"), "root")

    proofs = descend(nodes, climb(next_table(nodes, levels), languages, levels), levels)
    return proofs.select(
        F.col("key").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.translate("way", "<>", "").alias("proof"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
