"""Blockwise comparison within groups of any size, in bounded tasks and without listing pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmart.operators.joins import skew_safe_join


def build_block_pairs(
    members: DataFrame, group_sizes: DataFrame, block_size: int
) -> DataFrame:
    """Hash each group into blocks of about `block_size` members and return each block pair once.

    `members` has distinct (group, member) rows, and `group_sizes` has (group, size) for the groups
    to compare. The result has `group` and two member arrays, `left` and `right`. A null `right`
    means the block is paired with itself. A group's pairs are distributed across all tasks.
    """
    blocks = (
        skew_safe_join(members, group_sizes, "group")
        .withColumn("blocks", F.ceil(F.col("size") / block_size))
        .groupBy(
            "group", "blocks", F.pmod(F.xxhash64("member"), "blocks").alias("block")
        )
        .agg(F.collect_list("member").alias("members"))
    )
    block = F.col("block")
    last_block = F.col("blocks") - 1
    left = blocks.select(
        "group", block, F.explode(F.sequence(block, last_block)), "members"
    )
    right = blocks.filter(block > 0).select(
        "group", F.explode(F.sequence(F.lit(0), block - 1)), block, "members"
    )
    join_keys = ["group", "low", "high"]
    pairs = left.toDF(*join_keys, "left").join(
        right.toDF(*join_keys, "right"), join_keys, "left"
    )
    return pairs.select("group", "left", "right")


class UnionFind:
    """Union-find over `size` nodes that reduces any number of edges to one parent per node."""

    def __init__(self, size: int):
        self.parents = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's root, the smallest node in its connected component."""
        while (
            (grandparents := self.parents[self.parents[nodes]]) != self.parents[nodes]
        ).any():
            self.parents[nodes] = grandparents
        return grandparents

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        while len(src):
            src, dst = np.split(self.roots(np.concatenate((src, dst))), 2)
            roots_differ = src != dst
            src, dst = src[roots_differ], dst[roots_differ]
            np.minimum.at(self.parents, np.maximum(src, dst), np.minimum(src, dst))
