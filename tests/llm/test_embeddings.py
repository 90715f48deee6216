"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patronmart.llm.embeddings import semantic_groups
from patronmart.llm.reports import embedding_dedup_report
from tests.llm.corpora import min_component_ids, normalize_rows

SCHEMA = "vec_id long, embedding array<double>"


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_duplicate_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = units(vectors) @ units(vectors).T >= 0.9
    min_ids = min_component_ids(list(range(len(vectors))), lambda a, b: adjacency[a, b])
    return [
        (n, int(adjacency[n].sum()) - 1, min_id, n == min_id)
        for n, min_id in enumerate(min_ids)
    ]


def table(spark, vectors: np.ndarray):
    rows = pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    return spark.createDataFrame(rows)


def test_report_matches_brute_force(spark, sample):
    embeddings = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")
    expected = reference_duplicate_groups(np.array(embeddings["embedding"].to_pylist()))
    assert normalize_rows(
        embedding_dedup_report(spark, sample).collect()
    ) == normalize_rows(expected)


@pytest.mark.parametrize(
    "layout", [{"cells": 1, "block_size": 40}, {"cells": 5, "probes": 3}]
)
def test_counts_each_pair_once_across_duplicates_clusters_and_chains(spark, layout):
    rng = np.random.default_rng(1)
    background = rng.normal(size=(150, 6))
    cluster = background[0] + rng.normal(0, 0.3, (150, 6))
    angles = np.arange(12) * 0.4
    chain = np.pad(np.column_stack((np.cos(angles), np.sin(angles))), ((0, 0), (0, 4)))
    vectors = rng.permutation(
        np.vstack((background, cluster, chain, cluster[[0] * 150], 3 * background[:9]))
    )
    actual = semantic_groups(table(spark, vectors), **layout).collect()
    assert normalize_rows(actual) == normalize_rows(reference_duplicate_groups(vectors))


def test_recall_at_threshold_reaches_90_percent_without_false_positives(spark):
    rng = np.random.default_rng(2)
    originals = units(rng.normal(size=(12_000, 64)))
    noise = rng.normal(size=(12_000, 64))
    orthogonal = units(
        noise - originals * (noise * originals).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(12_000) < 10_000, 0.900001, 0.899999)[:, None]
    near_duplicates = cosines * originals + np.sqrt(1 - cosines**2) * orthogonal
    groups = semantic_groups(table(spark, np.vstack((originals, near_duplicates))))
    dropped_rows = groups.filter("NOT kept").collect()
    assert all(row.vec_id - 12_000 == row.component_id < 10_000 for row in dropped_rows)
    assert len(dropped_rows) >= 9000


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e200, 0.0]),
        (21, [1e-200, -0.0]),
        (None, [1.0, 0.1]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (22, [1.0, 0.0, 0.0]), (None, None)]
    df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    df = df.selectExpr("*", "1 AS vector", "1 AS kept")
    expected = [(n, 0, n, True) for n in [*range(len(invalid_vectors)), None]] + [
        (22, 1, 22, True)
    ] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    assert normalize_rows(semantic_groups(df).collect()) == normalize_rows(expected)
    assert semantic_groups(df.limit(0)).isEmpty()
