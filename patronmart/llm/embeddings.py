"""Find near-duplicate embeddings by cosine similarity within spherical k-means cells.

Based on Abbas et al., "SemDeDup" (2023), with two additions: each vector is assigned to several
cells to find pairs across cell boundaries, and identical vectors are deduplicated first.
"""

import functools
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmart.llm.blocks import UnionFind, build_block_pairs
from patronmart.llm.cells import (
    fit_centroids,
    is_valid_vector,
    to_unit_vectors,
    with_nearest_cells,
)
from patronmart.operators.components import connected_components
from patronmart.operators.joins import skew_safe_join
from patronmart.sinks.scratch import written


def semantic_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    cells: int | None = None,
    probes: int = 4,
    sample_size: int = 200_000,
    block_size: int = 1500,
) -> DataFrame:
    """Group near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two `embedding` values are linked if they share one of their `probes` nearest cells and their
    cosine similarity is at least `threshold`. More probes or fewer `cells` improve recall, and a
    single cell gives an exact search. Only centroid fitting samples, up to `sample_size` rows.

    `n_links` counts the other directly linked rows, `component_id` is the smallest id in the
    connected component, and `kept` flags its representative. Null, empty and zero vectors, and
    those with non-finite values, are never linked, nor are two vectors of different dimensions.
    Duplicate rows link to each other and get the same result. A null id is the representative
    only if its component has no other id.
    """
    vector = F.when(is_valid_vector(F.col("embedding")), F.col("embedding")).alias(
        "vector"
    )
    digest = F.struct(*(F.xxhash64(F.lit(name), "vector").alias(name) for name in "ab"))
    vectors = embeddings.select("vec_id", vector)
    distinct_vectors = written(
        vectors.filter(F.isnotnull("vector"))
        .groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumns({"digest": digest, "node": F.monotonically_increasing_id()})
    )
    indexed = with_nearest_cells(
        distinct_vectors, fit_centroids(distinct_vectors, cells, sample_size), probes
    )
    edges = written(_find_similarity_links(indexed, threshold, block_size))

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (
        distinct_vectors.join(link_counts, "node", "left")
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    min_ids = nodes.groupBy("component").agg(F.min("first_id").alias("smallest"))
    assignments = skew_safe_join(nodes, min_ids, "component").select(
        "digest", "links", "copies", "smallest"
    )
    row_digests = vectors.select(
        "vec_id", F.when(F.isnotnull("vector"), digest).alias("digest")
    )
    component_id = F.coalesce("smallest", "vec_id")
    return skew_safe_join(
        row_digests, assignments, "digest", "left", scatter_by=["vec_id"]
    ).select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.equal_null("vec_id", component_id).alias("kept"),
    )


def _find_similarity_links(
    indexed: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return each linked `node` with its `links` count and a `neighbour`, per block pair."""
    fields = ["node", "copies", "cells", "vector"]
    members = (
        written(indexed.select(*fields, F.size("vector").alias("width")))
        .withColumn("cell", F.explode("cells"))
        .select(
            F.struct("cell", "width").alias("group"), F.struct(*fields).alias("member")
        )
    )
    group_sizes = (
        members.groupBy("group")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    compare = functools.partial(_compare_blocks, threshold=threshold)
    block_pairs = build_block_pairs(members, written(group_sizes), block_size)
    return block_pairs.mapInArrow(compare, "node long, links long, neighbour long")


class _Block(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    cells: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray, dimensions: int) -> "_Block":
        nodes, copies, cells, vectors = members.flatten()
        cells = cells.flatten().to_numpy().reshape(len(members), -1).T
        return cls(
            nodes.to_numpy(),
            copies.to_numpy(),
            cells,
            to_unit_vectors(vectors, dimensions),
        )


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group, left_rows, right_rows in zip(
            batch["group"].to_pylist(), batch["left"], batch["right"]
        ):
            left = _Block.of(left_rows.values, group["width"])
            right = (
                _Block.of(right_rows.values, group["width"])
                if right_rows.is_valid
                else left
            )
            is_similar = left.units @ right.units.T >= threshold
            left_idx, right_idx = np.nonzero(
                is_similar if right_rows.is_valid else np.triu(is_similar, 1)
            )
            # Count each pair only in its lowest-numbered shared cell to avoid double counting.
            for left_cells, right_cells in itertools.product(left.cells, right.cells):
                keep_mask = (left_cells[left_idx] != right_cells[right_idx]) | (
                    left_cells[left_idx] >= group["cell"]
                )
                left_idx = left_idx[keep_mask]
                right_idx = right_idx[keep_mask]
            if len(left_idx):
                yield _summarize_links(left, right, left_idx, right_idx)


def _summarize_links(
    left: _Block, right: _Block, left_idx: np.ndarray, right_idx: np.ndarray
) -> pa.RecordBatch:
    """Aggregate linked pairs into one row per node."""
    nodes, inverse_idx = np.unique(
        np.concatenate((left.nodes, right.nodes)), return_inverse=True
    )
    src = inverse_idx[left_idx]
    dst = inverse_idx[len(left.nodes) + right_idx]
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, src, right.copies[right_idx])
    np.add.at(link_counts, dst, left.copies[left_idx])
    union_find = UnionFind(len(nodes))
    union_find.link(src, dst)
    linked_idx = np.flatnonzero(link_counts)
    roots = nodes[union_find.roots(linked_idx)]
    return pa.record_batch(
        {
            "node": nodes[linked_idx],
            "links": link_counts[linked_idx],
            "neighbour": roots,
        }
    )
