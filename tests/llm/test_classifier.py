"""Test that the quality classifier trains on positive labels only, without holdout leakage."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patronmart.llm.classifier import score_quality, train_quality_model
from patronmart.llm.pu_learning import fit_pu
from patronmart.llm.reports import quality_score_report
from patronmart.sinks.scratch import written
from tests.llm.corpora import edge_case_rows, prose


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def report(spark, sample):
    return sorted(quality_score_report(spark, sample).collect())


def test_holdout_recall_is_high_for_both_classes(report, sample_texts, sample_quality):
    assert [row[:2] for row in report] == [
        (n, is_held_out(n)) for n in sorted(sample_texts)
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in report
    )
    for label in (0, 1):
        rows = [
            row
            for row in report
            if row.held_out and sample_quality.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in rows]) >= 0.9


def test_scores_ignore_holdout_labels_negative_labels_language_and_source(
    spark, report, sample_texts, sample_quality, tmp_path
):
    labels = {n: 1 - label for n, label in sample_quality.items() if is_held_out(n)}
    labels |= {
        n: 1 for n, label in sample_quality.items() if label and not is_held_out(n)
    }
    tables = [("labels", "quality", labels), ("documents", "text", sample_texts)]
    for name, column, values in tables:
        table = pa.table({"doc_id": list(values), column: list(values.values())})
        pq.write_table(table, tmp_path / f"{name}.parquet")
    scores = [
        row.score
        for row in sorted(quality_score_report(spark, str(tmp_path)).collect())
    ]
    assert scores == pytest.approx([row.score for row in report])


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_fit_pu_recovers_prior_and_classes_of_known_mixture(spark, prior):
    rng = np.random.default_rng(0)

    def sample_points(classes: np.ndarray):
        points = rng.normal(0, 0.3, (len(classes), 3)) + classes[:, None]
        table = pa.table({"features": points.tolist(), "truth": classes})
        return written(spark.createDataFrame(table).coalesce(2))

    unlabelled = sample_points(rng.random(6000) < prior)
    model = fit_pu(sample_points(np.ones(1500, bool)), unlabelled)
    assert model.prior == pytest.approx(prior, abs=0.03)
    misclassified = unlabelled.filter(
        (model.score(F.col("features")) > 0.5) != F.col("truth")
    )
    assert misclassified.count() < 120


def test_scores_edge_cases_and_defaults_to_half_without_positives(corpus, odd, nothing):
    positives = [(n, prose(n)) for n in range(60)]
    unlabelled = [
        (n, prose(n).replace(" ", " " if n % 3 else "### ")) for n in range(60, 240)
    ]
    model = train_quality_model(
        corpus(positives), corpus(unlabelled + edge_case_rows())
    )
    scores = score_quality(odd, model).collect()
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert (
        dict(scores)[0] == dict(scores)[1] and dict(scores)[6] == dict(scores)[7] > 0.5
    )
    untrained = train_quality_model(nothing, odd)
    assert {row.score for row in score_quality(odd, untrained).collect()} == {0.5}
    assert score_quality(nothing, model).isEmpty()
