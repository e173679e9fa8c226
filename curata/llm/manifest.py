"""A Merkle manifest of a dataset, kept as a persistent tree that copies paths.

The leaves of each source are ordered and hashed upwards in runs of 16; the sources' roots form
the tree's upper part in the same way. The tree is built in aligned blocks of 4096 nodes, three
levels at a time: a block is one unit of work, and its root is a node of the next table.

A changed leaf makes a new version of the tree. Only the nodes above that leaf are copied, first
within its block and then along the block's own path to the root; every other node is shared
with the first version. So a version costs a handful of hashes, and any number of them can be
made side by side in the blocks that hold their leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm.common import join_groups, stored
from curata.operators.keys import row_numbers

FANOUT, BLOCK_LEVELS = 16, 3
BLOCK = FANOUT**BLOCK_LEVELS
ROWS_PER_BATCH = 2000


def digest(*parts: str) -> str:
    """Lower-case hex SHA-256 of the concatenated parts."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its UTF-8 byte count, a colon and itself; null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def block_levels(nodes: list[str], size: int, depth: int) -> list[list[str]]:
    """Up to ``depth`` levels of one block above ``nodes``; ``size`` is the number of nodes in the whole tree's level."""
    levels = [nodes]
    while size > 1 and len(levels) <= depth:
        nodes = [digest(*nodes[k : k + FANOUT]) for k in range(0, len(nodes), FANOUT)]
        levels.append(nodes)
        size = -(-size // FANOUT)
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """For each level below the block's root, what stands left and right of node ``at`` in its run."""
    path = []
    for nodes in levels[:-1]:
        start = at - at % FANOUT
        path += ["".join(nodes[start:at]), "".join(nodes[at + 1 : start + FANOUT])]
        at //= FANOUT
    return path


def copied_path(leaf: str, path: list[str]) -> list[str]:
    """The nodes that a version with ``leaf`` doesn't share, from the leaf to the root."""
    nodes = [leaf]
    for left, right in zip(path[::2], path[1::2], strict=True):
        nodes.append(digest(left, nodes[-1], right))
    return nodes


@dataclass
class Manifest:
    """The stored tables of nodes (tree, pos, size, digest), leaves first.

    ``trees`` holds those of the sources, ``trunk`` those above the sources' roots. Levels between two
    tables are recomputed from the lower one where they are needed.
    """

    leaves: DataFrame
    trees: list[DataFrame]
    trunk: list[DataFrame]

    @property
    def root(self) -> str | None:
        """The dataset's root; None without leaves."""
        top = self.trunk[-1].first()
        return top and top["digest"]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each block, from batches sorted by tree, block and position."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda r: (r["tree"], r["block"])):
        yield list(group)


def _by_block(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "pos")


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_PER_BATCH:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types, strict=True)], schema=schema)


NODE = pa.schema({"tree": pa.string(), "pos": pa.int64(), "size": pa.int64(), "digest": pa.string()})


def _tables_above(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tables of block roots above it, until each tree has one node."""

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for rows in _blocks(batches):
                head = rows[0]
                yield head["tree"], head["block"], -(-head["size"] // BLOCK), block_levels([r["digest"] for r in rows], head["size"], BLOCK_LEVELS)[-1][0]

        return _batches(found(), NODE)

    tables = [nodes.select("tree", "pos", "size", "digest")]
    while len(tables) == 1 or not tables[-1].filter("size > 1").isEmpty():
        blocks = _by_block(tables[-1].withColumn("block", F.floor(F.col("pos") / BLOCK)))
        tables.append(stored(blocks.mapInArrow(roots, "tree string, pos long, size long, digest string"), "manifest_nodes"))
    return tables


def build(rows: DataFrame, changed: str | None = None) -> Manifest:
    """The manifest of ``rows`` (source, doc_id, leaf), with a row's leaf from ``leaf_digest``.

    Within a source leaves stand by doc_id, null first, ties by digest; repeated rows are leaves of
    their own. Sources stand in the order of their UTF-8 bytes, null first. ``changed`` names a column
    with the digest that a new version of the tree puts in a leaf's place, or null for none.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = rows.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), (F.col(changed) if changed else F.lit(None)).cast("string").alias("changed"))
    order = [F.col("tree").asc(), F.col("doc_id").asc_nulls_first(), F.col("digest").asc()]
    ranked = stored(row_numbers(leaves, order), "manifest_ranks")
    begins = stored(ranked.groupBy("tree").agg(F.min("rank").alias("begin"), F.count("*").alias("size")), "manifest_trees")
    placed = stored(join_groups(ranked, begins, "tree", "size").withColumn("pos", F.col("rank") - F.col("begin")).drop("rank", "begin"), "manifest_leaves")
    trees = _tables_above(placed)
    sources = row_numbers(trees[-1].select("tree", "digest"), [F.col("tree").asc()])
    sources = stored(sources.select("tree", (F.col("rank") - 1).alias("pos"), "digest"), "manifest_sources")
    trunk = sources.select(F.lit("").alias("tree"), "pos", F.lit(sources.count()).cast("long").alias("size"), "digest", F.col("tree").alias("source_tree"))
    return Manifest(placed, trees, [trunk, *_tables_above(trunk)[1:]])


def _paths(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """For each node of the lowest table its path (tree, pos, path) to the root.

    ``above`` has the paths of the nodes of the table over them. A block gets its root's path as a row of
    its own, so that no path is copied to every node.
    """

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for head, *rows in _blocks(batches):
                levels = block_levels([r["digest"] for r in rows], rows[0]["size"], BLOCK_LEVELS)
                for at, r in enumerate(rows):
                    yield r["tree"], r["pos"], siblings(levels, at) + head["path"]

        return _batches(found(), pa.schema({"tree": pa.string(), "pos": pa.int64(), "path": pa.list_(pa.string())}))

    for nodes in reversed(tables):
        blocks = _by_block(_with_heads(nodes, above))
        above = stored(blocks.mapInArrow(paths, "tree string, pos long, path array<string>"), "manifest_paths")
    return above


def _with_heads(nodes: DataFrame, above: DataFrame) -> DataFrame:
    heads = above.select("tree", F.col("pos").alias("block"), F.lit(-1).cast("long").alias("pos"), *[c for c in above.columns if c not in ("tree", "pos")])
    return nodes.withColumn("block", F.floor(F.col("pos") / BLOCK)).unionByName(heads, allowMissingColumns=True)


def versions(manifest: Manifest) -> DataFrame:
    """Each leaf with its proof and the version of the tree that its change makes.

    Returns doc_id, leaf, subroot (its source's root), root, proof_sha256 (the digest of all siblings
    on the way to the root) and copied, the version's own nodes from the leaf to its root. A leaf
    without a change copies the first version's nodes, so its last node is the root.
    """
    root = manifest.root
    top = manifest.trunk[-1].select("tree", "pos", F.array().cast("array<string>").alias("path"))
    sources = manifest.trunk[0].select("pos", F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"))
    trunk = [t.select("tree", "pos", "size", "digest") for t in manifest.trunk[:-1]]
    above = _paths(trunk, top).drop("tree").join(sources, "pos").withColumn("pos", F.lit(0).cast("long"))
    subroots = above.select("tree", "subroot")
    above = _paths(manifest.trees[1:-1], above.drop("subroot")).join(subroots, "tree")
    columns = {"doc_id": pa.int64(), "leaf": pa.string(), "subroot": pa.string(), "root": pa.string(), "proof_sha256": pa.string(), "copied": pa.list_(pa.string())}

    def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for head, *rows in _blocks(batches):
                levels = block_levels([r["digest"] for r in rows], rows[0]["size"], BLOCK_LEVELS)
                for at, r in enumerate(rows):
                    path = siblings(levels, at) + head["path"]
                    yield r["doc_id"], r["digest"], head["subroot"], root, digest(*path), copied_path(r["changed"] or r["digest"], path)

        return _batches(found(), pa.schema(columns))

    blocks = _by_block(_with_heads(manifest.leaves, above))
    return blocks.mapInArrow(proofs, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, copied array<string>")
