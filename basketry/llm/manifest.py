"""A Merkle manifest of a dataset: one root digest that commits to every document.

Every document becomes a leaf. The leaves of a source, by document id, are joined in runs
of ``FANOUT`` until one digest is left, and the digests of all sources are joined the same
way to the root. A document is proven by the digests beside its path to the root.

Neighbouring leaves share most of their paths, so proofs are made for a block of
consecutive leaves at a time (an octopus multiproof). A block derives every digest below
its own top from its leaves; it only misses the ones beside the path from its top to the
root. These are listed as coordinates, fetched once for the block by one join, and each
leaf's own proof is then put together inside the block.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.staging import Staging

FANOUT = 16
BLOCK_LEVELS = 3  # a block is a subtree of up to FANOUT ** BLOCK_LEVELS leaves
SOURCES = "-"  # the tree above those of the sources, whose keys are empty or start with "="
STEPS_IN_SOURCE = 100  # steps of a path from this number on lie in the tree above the sources


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the ``values`` in order, as lowercase hex text.

    A null counts as ``-``, any other value as its length in bytes, ``:`` and the value, so
    no two different lists of values are written alike.
    """
    texts = [value.cast("string") for value in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def with_places(rows: DataFrame, tree: str, order: list[str], staging: Staging, name: str) -> DataFrame:
    """``rows`` with ``place``, their position from 0 within ``tree`` by ``order``, and ``size``, the tree's row count.

    Rows are dealt into ranges first. A tree of any size spreads over many ranges, and only
    the ranges' row counts are summed up in order.
    """
    ranged = rows.repartitionByRange(tree, *order).withColumn("range", F.spark_partition_id())
    ranged = staging.store(ranged, f"{name}-ranges")
    before = Window.partitionBy(tree).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(tree, "range")
        .agg(F.count("*").alias("rows"))
        .withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .withColumn("size", F.sum("rows").over(Window.partitionBy(tree)))
        .drop("rows")
    )
    within = F.row_number().over(Window.partitionBy(tree, "range").orderBy(*order))
    placed = ranged.withColumn("within", within).join(starts, [tree, "range"])
    placed = placed.withColumn("place", F.col("start") + F.col("within") - 1).drop("range", "within", "start")
    return staging.store(placed, name)


def _joined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _runs(digests: list[str]) -> list[list[str]]:
    return [digests[i : i + FANOUT] for i in range(0, len(digests), FANOUT)]


def _levels_of_block(leaves: pd.DataFrame) -> tuple[list[list[str]], int]:
    """The digests of a block's leaves and of the levels above, and how many nodes the tree has on the last one."""
    levels, size = [leaves["digest"].tolist()], int(leaves["size"].iloc[0])
    while size > 1 and len(levels) <= BLOCK_LEVELS:
        levels.append([_joined(run) for run in _runs(levels[-1])])
        size = -(-size // FANOUT)
    return levels, size


def _top_of_block(leaves: pd.DataFrame) -> pd.DataFrame:
    levels, size = _levels_of_block(leaves.sort_values("place"))
    return leaves[["tree", "block"]].head(1).assign(size=size, digest=levels[-1])


def upper_levels(nodes: DataFrame, staging: Staging, name: str) -> DataFrame:
    """The ``nodes`` (tree, place, size, digest) as level 0, and all levels above them.

    ``size`` is the number of nodes that a tree has on the level; its top has size 1.
    """
    levels = [nodes]
    while not (below := levels[-1].where(F.col("size") > 1)).isEmpty():
        run = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda node: node.digest)
        above = below.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.ceil(F.first("size") / FANOUT).alias("size"),
            F.sha2(F.array_join(run, "").cast("binary"), 256).alias("digest"),
        )
        levels.append(staging.store(above, f"{name}-{len(levels)}"))
    return reduce(DataFrame.unionByName, [nodes.withColumn("level", F.lit(i)) for i, nodes in enumerate(levels)])


@dataclass(frozen=True)
class Manifest:
    """The digests of a dataset.

    ``leaves`` has one row for each document with its ``block``; ``blocks`` the top of each
    block, ``sources`` the digest of each source, ``nodes`` all digests above the blocks.
    ``root`` is None for a dataset without documents.
    """

    leaves: DataFrame
    blocks: DataFrame
    sources: DataFrame
    nodes: DataFrame
    root: str | None


def build(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves``: one row for each document with ``doc_id``, ``source`` and ``digest``.

    Further columns stay beside the leaves. Rows that share a ``doc_id`` are ordered by digest;
    the null source is a source of its own and comes first.
    """
    staging = Staging(leaves.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = staging.store(leaves.withColumn("tree", tree).drop("source"), "digests")
    placed = with_places(rows, "tree", ["doc_id", "digest"], staging, "leaves")
    staging.drop_before(1)
    placed = placed.withColumn("block", F.floor(F.col("place") / FANOUT**BLOCK_LEVELS))
    tops = placed.groupBy("tree", "block").applyInPandas(
        _top_of_block, "tree string, block bigint, size bigint, digest string"
    )
    blocks = staging.store(tops.withColumnRenamed("block", "place"), "blocks")
    within = upper_levels(blocks, staging, "level")
    subroots = within.where(F.col("size") == 1).select(F.col("tree").alias("source"), "digest")
    sources = with_places(subroots.withColumn("tree", F.lit(SOURCES)), "tree", ["source"], staging, "sources")
    above = upper_levels(sources.select("tree", "place", "size", "digest"), staging, "top")
    root = above.where(F.col("size") == 1).first()
    return Manifest(placed, blocks, sources, within.unionByName(above), root and root.digest)


def _path(tree: Column, place: Column, size: Column, first_step: int) -> Column:
    """The steps from a node to its tree's top, each with the node ``own`` that the path has there."""

    def on_level(level: Column) -> Column:
        width = F.pow(F.lit(float(FANOUT)), level)
        return F.struct(
            (level + first_step).alias("step"),
            level.alias("level"),
            tree.alias("tree"),
            F.floor(place / width).alias("own"),
            F.ceil(size / width).alias("nodes"),
        )

    # No table fills sixteen levels. From a tree's top on, a level has one node.
    return F.filter(F.transform(F.sequence(F.lit(0), F.lit(15)), on_level), lambda at: at.nodes > 1)


def digests_beside(manifest: Manifest) -> DataFrame:
    """What each block misses for its proofs: the digests beside its path to the root.

    One row for each ``step`` of the path with those ``before`` and ``after`` the path's own
    node in its run, in order; either may be empty.
    """
    source = manifest.sources.select(
        F.col("source").alias("tree"), F.col("place").alias("among"), F.col("size").alias("sources")
    )
    path = F.concat(
        _path(F.col("tree"), F.col("place"), F.col("size"), 0),
        _path(F.lit(SOURCES), F.col("among"), F.col("sources"), STEPS_IN_SOURCE),
    )
    steps = manifest.blocks.join(source, "tree").select(
        F.col("tree").alias("of"), F.col("place").alias("block"), F.explode(path).alias("at")
    )
    first = F.floor(F.col("at.own") / FANOUT) * FANOUT
    run = F.sequence(first, F.least(first + FANOUT, F.col("at.nodes")) - 1)
    coordinates = steps.select("of", "block", "at.*", F.explode(run).alias("place")).drop("nodes")
    # The path's own node is asked for, too, so that a run without neighbours keeps its step.
    nodes = manifest.nodes.select("tree", "level", "place", "digest")
    fetched = coordinates.join(nodes, ["tree", "level", "place"]).groupBy("of", "block", "step", "own")
    ordered = F.array_sort(F.collect_list(F.struct("place", "digest")))

    def side(keep) -> Column:
        return F.array_join(F.transform(F.filter(ordered, keep), lambda node: node.digest), "")

    return fetched.agg(
        side(lambda node: node.place < F.col("own")).alias("before"),
        side(lambda node: node.place > F.col("own")).alias("after"),
    ).select(F.col("of").alias("tree"), "block", "step", "before", "after")


def _fold(digest: str, path: list[tuple[str, str]]) -> str:
    for before, after in path:
        digest = _joined([before, digest, after])
    return digest


def _proofs_of_block(leaves: pd.DataFrame, beside: pd.DataFrame) -> pd.DataFrame:
    """Prove every leaf of a block, given the digests ``beside`` the path from the block's top to the root."""
    leaves = leaves.sort_values("place")
    beside = beside.sort_values("step")
    levels, _ = _levels_of_block(leaves)
    upper = list(zip(beside["before"], beside["after"]))
    in_source = int((beside["step"] < STEPS_IN_SOURCE).sum())
    # From the block's top down: each node's path to the root.
    paths = [upper]
    for digests in reversed(levels[:-1]):
        paths = [
            [("".join(run[:i]), "".join(run[i + 1 :])), *above]
            for run, above in zip(_runs(digests), paths)
            for i in range(len(run))
        ]
    proofs = (sha256("".join(chain.from_iterable(path)).encode()).hexdigest() for path in paths)
    return pd.DataFrame(
        {
            "doc_id": leaves["doc_id"],
            "leaf": leaves["digest"],
            "subroot": _fold(levels[-1][0], upper[:in_source]),
            "proof_sha256": list(proofs),
            "folded_root": list(map(_fold, leaves["presented"], paths)),
        }
    )


def prove(manifest: Manifest) -> DataFrame:
    """Prove each document's ``presented`` digest, a column of the manifest's leaves.

    ``proof_sha256`` is the digest of the document's proof: all digests beside its path, from
    the leaf to the root. ``folded_root`` is what the presented digest and the proof lead to;
    ``verified`` tells whether that is the root, so a changed document isn't verified.
    """
    doc_id = manifest.leaves.schema["doc_id"].dataType.simpleString()
    keys = ["tree", "block"]
    proofs = (
        manifest.leaves.groupBy(*keys)
        .cogroup(digests_beside(manifest).groupBy(*keys))
        .applyInPandas(
            _proofs_of_block,
            f"doc_id {doc_id}, leaf string, subroot string, proof_sha256 string, folded_root string",
        )
    )
    root = F.lit(manifest.root).cast("string")
    return proofs.select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )
