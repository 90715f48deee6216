"""Detect near-duplicate documents with SimHash and deletion-variant signatures.

Split a fingerprint into `max_distance // 2 + 1` segments. Two fingerprints within Hamming distance
`max_distance` have a segment that differs in at most one bit, and matches once that bit is masked.
An equi-join on the 64 single-wildcard segment variants therefore finds every near-duplicate pair.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmart.llm.arrays import rebatch_by_size
from patronmart.llm.blocks import UnionFind, build_block_pairs
from patronmart.llm.documents import wrap_docs, row_key, unwrap_docs, text_or_empty
from patronmart.operators.components import connected_components
from patronmart.operators.joins import skew_safe_join, split_by_bloom_filter
from patronmart.operators.ranking import first_per_key
from patronmart.sinks.scratch import written

FINGERPRINT_BITS = 64
SEED = 42
_MEMBERS_PER_BATCH = 1 << 18


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Only A-Z are lowercased, and repeated shingles count each time. A text shorter than
    `shingle_words` is a single shingle, and a text with no words hashes to zero.
    """

    def compute_simhash(content: bytes) -> int:
        words = content.lower().split()
        shifted = (
            itertools.islice(words, n, None)
            for n in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), ">u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
        )

    @F.arrow_udf("long")
    def simhash_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(content.as_py() or b"") for content in contents],
            pa.int64(),
        )

    return simhash_udf(text.cast("binary"))


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, its component's minimum id.

    Fingerprints within Hamming distance `max_distance` are connected. Null and empty texts share
    fingerprint zero. Null ids are ignored, so `component_id` is null only if all its ids are null.
    """
    labeled = _assign_components(docs, shingle_words, max_distance)
    component_ids = labeled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_safe_join(labeled, component_ids, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate each near-duplicate group, keeping one copy of the row with the smallest id.

    Duplicates are identified by row key, so only texts that may be dropped are shuffled.
    """
    labeled = _assign_components(docs, shingle_words, max_distance)
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "row_key")
    representatives = (
        labeled.groupBy("component")
        .agg(F.min(sort_key)["row_key"].alias("keeper"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    duplicate_keys = written(
        skew_safe_join(labeled, representatives, "component")
        .groupBy("row_key")
        .agg(
            F.bool_and(F.col("row_key") != F.col("keeper")).alias("loses"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("loses") | (F.col("copies") > 1))
    )
    candidates, unaffected = split_by_bloom_filter(
        wrap_docs(docs, row_key()), duplicate_keys, "row_key"
    )
    retained = skew_safe_join(
        candidates,
        duplicate_keys.filter("loses").select("row_key"),
        "row_key",
        "left_anti",
    )
    tiebreaker = F.col("doc").dropFields("text").cast("string")
    return unwrap_docs(
        unaffected.union(first_per_key(retained, ["row_key"], [tiebreaker]))
    )


def find_fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int = 4,
    large_bucket_threshold: int = 16,
    block_size: int = 8192,
) -> DataFrame:
    """Return edges (node, neighbour) connecting all `fingerprint` values within `max_distance` bits.

    Buckets of up to `large_bucket_threshold` fingerprints are self-joined. Larger ones are joined
    in blocks of `block_size` and yield a spanning forest instead of all pairs. Neither setting
    affects connectivity.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    distinct = fingerprints.select(F.col("fingerprint").alias("member")).distinct()
    # Repartition first: Spark cannot account for the 64x explode when it sizes the partitions.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    signatures = _build_variant_signatures(
        distinct.repartition(num_partitions, F.xxhash64("member")), max_distance
    )
    bucket_sizes = signatures.groupBy("group").agg(F.count("*").alias("size"))
    large_buckets = written(bucket_sizes.filter(F.col("size") > large_bucket_threshold))

    small_bucket_rows = skew_safe_join(
        signatures, large_buckets.select("group"), "group", "left_anti"
    )
    node = F.col("node")
    neighbour = F.col("neighbour")
    pairs = (
        small_bucket_rows.toDF("group", "node")
        .join(small_bucket_rows.toDF("group", "neighbour").hint("merge"), "group")
        .filter(
            (node < neighbour)
            & (F.bit_count(node.bitwiseXOR(neighbour)) <= max_distance)
        )
    )
    members = F.concat("left", F.coalesce("right", F.array())).alias("members")
    find_links = functools.partial(_find_spanning_links, max_distance=max_distance)
    block_pairs = build_block_pairs(signatures, large_buckets, block_size).select(
        members
    )
    return pairs.select(node, neighbour).union(
        block_pairs.mapInArrow(find_links, "node long, neighbour long")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, id and fingerprint with its connected `component` label."""
    fingerprint_column = fingerprint(text_or_empty(), shingle_words).alias(
        "fingerprint"
    )
    fingerprints = written(docs.select(row_key(), "doc_id", fingerprint_column))
    labels = connected_components(find_fingerprint_links(fingerprints, max_distance))
    return skew_safe_join(
        fingerprints, labels.toDF("fingerprint", "component"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))


def _build_variant_signatures(members: DataFrame, max_distance: int) -> DataFrame:
    """Build one signature per bit by hashing its position with the rest of its segment."""
    masks = [
        _mask(set(segment) - {wildcard})
        for segment in np.array_split(range(FINGERPRINT_BITS), max_distance // 2 + 1)
        for wildcard in segment
    ]
    mask_array = F.array(*(F.lit(mask).cast("long") for mask in masks))
    variants = members.select(
        "member", F.posexplode(mask_array).alias("wildcard", "mask")
    )
    signature = F.xxhash64("wildcard", F.col("member").bitwiseAND(F.col("mask")))
    return variants.select(signature.alias("group"), "member")


def _mask(bits) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return int(np.uint64(sum(1 << int(bit) for bit in bits)).view(np.int64))


def _find_spanning_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row's `members` by Hamming distance and link each to its component's root.

    Fingerprints within `max_distance` match under at least one of `max_distance + 1` interleaved
    bit masks, so only pairs that match under some mask are compared.
    """
    masks = [
        _mask(range(offset, FINGERPRINT_BITS, max_distance + 1))
        for offset in range(max_distance + 1)
    ]
    for batch in rebatch_by_size(batches, "members", _MEMBERS_PER_BATCH):
        values = batch["members"].flatten().to_numpy()
        row_indices = np.repeat(
            np.arange(len(batch)), batch["members"].value_lengths().to_numpy()
        )
        distinct, nodes = np.unique(values, return_inverse=True)
        union_find = UnionFind(len(distinct))
        for mask in masks:
            for left, right in _iter_matching_pairs(row_indices, values & mask):
                distances = np.bitwise_count(
                    (values[left] ^ values[right]).view(np.uint64)
                )
                is_match = distances <= max_distance
                union_find.link(nodes[left[is_match]], nodes[right[is_match]])
        roots = distinct[union_find.roots(np.arange(len(distinct)))]
        is_non_root = roots != distinct
        yield pa.record_batch(
            {"node": distinct[is_non_root], "neighbour": roots[is_non_root]}
        )


def _iter_matching_pairs(
    row_indices: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs of positions with the same row and key, in batches no larger than the input."""
    order = np.lexsort((keys, row_indices))
    row_indices = row_indices[order]
    keys = keys[order]
    matches_next = np.append(
        (row_indices[1:] == row_indices[:-1]) & (keys[1:] == keys[:-1]), False
    )
    positions, step = np.flatnonzero(matches_next), 1
    while len(positions):
        yield order[positions], order[positions + step]
        positions = positions[matches_next[positions + step]]
        step += 1
