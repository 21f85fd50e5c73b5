"""A Merkle manifest of a dataset: any row can be proven to belong to it, unaltered, by a few digests.

Rows are the leaves of one tree per source, in the order of their keys; the trees' roots, in
the order of the sources, are the leaves of a last tree. While a level has several nodes, every
three consecutive ones (the last run may be shorter) are hashed to their parent.

Trees are built in aligned blocks of seven levels. A builder appends each node to its block's log
when it is complete, children before parents, so the log is only ever appended to. A node's
place in the log follows from the sizes of the subtrees completed before it; a proof reads its
siblings at computed places, without an index. The blocks' roots are the leaves of the next
layer of blocks, so no task sees more than one block, however large a source is.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscore.llm.common import ensure_checkpoints

ARITY = 3
ALL_TREES = ""  # the tree over the sources' roots; no source's tree is named so
SEGMENT = "tree string, place long, tree_leaves long, n_leaves long, levels long, nodes binary"
STEP = pa.struct({"before": pa.string(), "after": pa.string()})


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row in hex: of each column its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings; it equals the dataset's only for an unaltered row."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def levels_above(n_leaves: int) -> int:
    levels = 0
    while n_leaves > 1:
        n_leaves, levels = -(-n_leaves // ARITY), levels + 1
    return levels


def append_nodes(leaves: list[bytes], levels: int) -> list[bytes]:
    """All nodes over the leaves in the order in which they are complete; the root is the last."""
    log: list[bytes] = []
    waiting: list[list[bytes]] = [[] for _ in range(levels + 1)]

    def complete(level: int, node: bytes) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < levels and len(waiting[level]) == ARITY:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        complete(level + 1, sha256("".join(node.hex() for node in run).encode()).digest())

    for leaf in leaves:
        complete(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def log_place(level: int, index: int, n_leaves: int, levels: int) -> int:
    """Where a node stands in the log: after everything complete before its last leaf, that leaf, and its ancestors below the node."""
    last = min((index + 1) * ARITY**level, n_leaves) - 1
    return sum(last // ARITY**k for k in range(levels + 1)) + level


def sibling_steps(nodes: bytes, n_leaves: int, levels: int) -> list[list[tuple[str, str]]]:
    """For each leaf, from the bottom up, the digests before and after it in its run."""
    paths: list[list[tuple[str, str]]] = [[]]
    for level in reversed(range(levels)):
        width = -(-n_leaves // ARITY**level)
        places = [log_place(level, i, n_leaves, levels) * 32 for i in range(width)]
        names, below = [nodes[p : p + 32].hex() for p in places], []
        for i in range(width):
            start = i - i % ARITY
            below.append([("".join(names[start:i]), "".join(names[i + 1 : start + ARITY])), *paths[i // ARITY]])
        paths = below
    return paths


def number_leaves(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, from 0, and the tree's size ``tree_leaves``.

    Rows are sorted in ranges. A row's place is its number in its partition plus what
    earlier partitions hold of its tree, so even a tree of most rows is dealt over many tasks.
    """
    part, number = "__part", "__number"
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    fixed = ranges.withColumns({part: F.spark_partition_id(), number: row}).checkpoint()
    runs = fixed.groupBy("tree", part).agg(F.min(number).alias("first"), F.count("*").alias("n"))
    before = F.expr(f"sum(n) over (partition by tree order by {part}) - n - first")
    runs = runs.select("tree", part, before.alias("shift"), F.expr("sum(n) over (partition by tree)").alias("tree_leaves"))
    return fixed.join(runs, ["tree", part]).withColumn("place", F.col(number) + F.col("shift")).drop(part, number, "shift")


def build_block(leaves: pa.Table, block_levels: int) -> pa.Table:
    order, block = np.argsort(leaves["place"].to_numpy()), ARITY**block_levels
    total, place = leaves["tree_leaves"][0].as_py(), leaves["place"][0].as_py() // block
    levels = min(block_levels, levels_above(total))
    log = append_nodes([bytes.fromhex(leaf) for leaf in leaves["leaf"].take(order).to_pylist()], levels)
    row = {"tree": leaves["tree"][0].as_py(), "place": place, "tree_leaves": -(-total // block)}
    return pa.Table.from_pylist([row | {"n_leaves": len(order), "levels": levels, "nodes": b"".join(log)}])


def build_layers(leaves: DataFrame, block_levels: int) -> list[DataFrame]:
    """The blocks over ``leaves``, the blocks over their roots, and so on until every tree has one root."""
    layers: list[DataFrame] = []
    while True:
        needed = leaves.select("tree", "place", "tree_leaves", "leaf")
        groups = needed.groupBy("tree", F.expr(f"place div {ARITY**block_levels}"))
        blocks = groups.applyInArrow(lambda block: build_block(block, block_levels), SEGMENT)
        layers.append(blocks.withColumn("leaf", F.lower(F.hex(F.substring("nodes", -32, 32)))).checkpoint())
        leaves = layers[-1].where("tree_leaves > 1")
        if leaves.isEmpty():
            return layers


def add_proofs(leaves: DataFrame, blocks: DataFrame, block_levels: int) -> DataFrame:
    """``leaves`` with their ``proof``: the steps inside their block, then the block's own; and the block's ``roots``."""
    schema = leaves.withColumns({"proof": F.lit(None).cast("array<struct<before:string,after:string>>"), "roots": F.lit(None).cast("array<string>")}).schema

    def extend(rows: pa.Table, block: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({f.name: [] for f in schema})
        own = block.to_pylist()[0]
        upper = [(step["before"], step["after"]) for step in own["block_proof"]]
        paths = sibling_steps(own["block_nodes"], own["block_n_leaves"], own["block_levels"])
        paths = [paths[place % ARITY**block_levels] + upper for place in rows["place"].to_pylist()]
        steps = [[step[side] for path in paths for step in path] for side in (0, 1)]
        ends = np.cumsum([0, *map(len, paths)]).astype(np.int32)
        flat = pa.StructArray.from_arrays([pa.array(side, pa.string()) for side in steps], fields=list(STEP))
        proofs = pa.ListArray.from_arrays(pa.array(ends), flat)
        return rows.append_column("proof", proofs).append_column("roots", pa.array([own["block_roots"]] * len(rows), pa.list_(pa.string())))

    # New names part the two sides where both come from the same layers.
    above = blocks.select(*[F.col(c).alias(f"block_{c}") for c in ("tree", "place", "n_leaves", "levels", "nodes", "proof", "roots")])
    groups = leaves.groupBy("tree", F.expr(f"place div {ARITY**block_levels}")).cogroup(above.groupBy("block_tree", "block_place"))
    return groups.applyInArrow(extend, schema)


def climb_down(layers: list[DataFrame], tops: DataFrame, block_levels: int) -> DataFrame:
    """The lowest blocks with their proofs; ``tops`` holds the highest block of each tree, with ``layer``, its proof and roots."""
    blocks = None
    for number in reversed(range(len(layers))):
        own = tops.where(F.col("layer") == number).drop("layer")
        if blocks is not None:
            own = own.unionByName(add_proofs(layers[number].where("tree_leaves > 1"), blocks, block_levels))
        blocks = own
    return blocks


def highest_blocks(layers: list[DataFrame]) -> DataFrame:
    tops = None
    for number, layer in enumerate(layers):
        own = layer.where("tree_leaves = 1").withColumn("layer", F.lit(number))
        tops = own if tops is None else tops.unionByName(own)
    return tops


def prove_rows(rows: DataFrame, source: str = "source", order: str = "doc_id", leaf: str = "leaf", block_levels: int = 7) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, the siblings from the leaf up to the root.

    ``leaf`` names the column with a row's digest in hex. Rows of a source stand in the order
    of ``order``, null first, and then of their digests, so repeated ids have a fixed order and
    repeated rows are leaves of their own. A null source is a source, the first one. No rows
    give no rows. Other columns travel along; those named like a result are replaced.
    """
    ensure_checkpoints(rows.sparkSession)
    results = ["subroot", "root", "proof"]
    own = F.struct(*[F.col(c) for c in rows.columns if c not in results]).alias("row")
    # "-" sorts before "=", so the trees stand in the order of their sources.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("-"))
    leaves = number_leaves(rows.select(tree.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("leaf"), own), ["key", "leaf"])
    leaves = leaves.checkpoint()
    layers = build_layers(leaves, block_levels)

    roots = highest_blocks(layers).withColumns({"own_tree": F.col("tree"), "own_place": F.col("place"), "own_leaves": F.col("tree_leaves")})
    roots = number_leaves(roots.withColumn("tree", F.lit(ALL_TREES)).drop("place", "tree_leaves"), ["own_tree"]).checkpoint()
    last_layers = build_layers(roots, block_levels)
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    last = highest_blocks(last_layers).withColumns({"proof": no_steps, "roots": F.array("leaf")})
    tops = add_proofs(roots, climb_down(last_layers, last, block_levels), block_levels).withColumn("roots", F.concat(F.array("leaf"), F.col("roots")))
    tops = tops.withColumns({"tree": F.col("own_tree"), "place": F.col("own_place"), "tree_leaves": F.col("own_leaves")})
    tops = tops.drop("own_tree", "own_place", "own_leaves")

    proven = add_proofs(leaves.select("tree", "place", "row"), climb_down(layers, tops, block_levels), block_levels)
    return proven.select("row.*", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "proof")
