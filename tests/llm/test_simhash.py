"""Tests for SimHash fingerprints and groups against a brute-force pairwise reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from patronmart.llm.blocks import UnionFind
from patronmart.llm.reports import simhash_report
from patronmart.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_links,
    simhash_groups,
)
from tests.llm.corpora import edge_case_rows, prose, min_component_ids, normalize_rows


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_simhash_groups(rows: list[tuple]) -> list[tuple]:
    doc_ids = [doc_id for doc_id, _ in rows]
    fingerprints = [simhash(text) for _, text in rows]
    group_ids = min_component_ids(
        doc_ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )
    return list(zip(doc_ids, fingerprints, group_ids))


def test_report_matches_brute_force(spark, sample, sample_texts):
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_simhash_groups([*sample_texts.items()])
    ]
    assert normalize_rows(simhash_report(spark, sample).collect()) == normalize_rows(
        expected
    )


@pytest.mark.parametrize(
    ("distance", "crowd", "block_size"),
    [(4, 10**6, 8), (4, 1, 16), (4, 16, 8192), (7, 3, 50)],
)
def test_links_yield_same_connected_components_as_brute_force(
    spark, distance, crowd, block_size
):
    rng = random.Random(distance)

    def flip_bits(value: int, bits) -> int:
        return value ^ sum(1 << bit for bit in bits)

    # Cover pairs on either side of the Hamming distance threshold, a dense cluster, and a hot
    # bucket of fingerprints that only share a segment.
    seeds = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = seeds + [
        flip_bits(v, rng.sample(range(64), distance + v % 2)) for v in seeds
    ]
    fingerprints += [flip_bits(seeds[0], rng.sample(range(64), 3)) for _ in range(100)]
    fingerprints += [rng.getrandbits(22) << 42 for _ in range(150)]
    fingerprints = sorted(set(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    link_rows = find_fingerprint_links(
        fingerprints_df.coalesce(1), distance, crowd, block_size
    ).collect()
    links = {frozenset(link) for link in link_rows}

    def is_within_distance(i: int, j: int) -> bool:
        return (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance

    component_ids = min_component_ids(
        fingerprints, lambda i, j: frozenset((signed[i], signed[j])) in links
    )
    assert component_ids == min_component_ids(fingerprints, is_within_distance)


def test_union_find_merges_long_chains_in_any_order():
    order = np.random.default_rng(0).permutation(5000)
    union_find = UnionFind(5001)
    for batch in np.array_split(np.arange(4999), 7):
        union_find.link(order[batch], order[batch + 1])
    assert union_find.roots(np.arange(5001)).tolist() == [0] * 5000 + [5000]


def test_edge_case_rows_match_brute_force(odd, nothing):
    actual = [
        (doc_id, value % 2**64, group_id)
        for doc_id, value, group_id in simhash_groups(odd).collect()
    ]
    assert normalize_rows(actual) == normalize_rows(
        reference_simhash_groups(edge_case_rows())
    )
    assert simhash_groups(nothing).isEmpty()


def test_drop_near_duplicates_keeps_one_row_per_group(corpus):
    rows = [
        *edge_case_rows(),
        (30, prose(9, 3000)),
        (31, prose(9, 3000).upper().lower() + " more"),
    ]
    docs_df = corpus(rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {
        row
        for row, (doc_id, _, group_id) in zip(rows, reference_simhash_groups(rows))
        if doc_id == group_id
    }
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert normalize_rows(
        row[:2] for row in deduplicated_df.collect()
    ) == normalize_rows(expected)
