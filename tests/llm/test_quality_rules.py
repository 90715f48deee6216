"""Test that text statistics match a reference and that the MCD fit is robust to outliers."""

import re
from collections import Counter

import numpy as np
import pytest

from patronmart.llm.mcd import chi_squared_quantile, fit_mcd
from patronmart.llm.quality_rules import (
    evaluate_quality,
    filter_by_quality,
    text_statistics,
)
from patronmart.llm.reports import quality_rule_report
from tests.llm.corpora import edge_case_rows, prose, normalize_rows

COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_statistics(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def test_statistics_match_reference(corpus):
    passage = " ".join("abcdefghijklmno")
    texts = ["a " * 8, "a " * 9, "a b " * 20, "x\nx\n x\n \n \nx\r\n#<|>"]
    texts += [f"{passage} {prose(7, num_words)}\n{passage}" for num_words in (69, 70)]
    rows = [*edge_case_rows(), *enumerate(texts, 100)]
    actual = text_statistics(corpus(rows), "doc_id").select(COLUMNS).collect()
    assert normalize_rows(actual) == normalize_rows(
        (n, *reference_statistics(text)) for n, text in rows
    )
    assert [reference_statistics(text)[-1] for text in texts[-2:]] == [True, False]


def test_report_keeps_clean_documents_and_rejects_low_quality(
    spark, sample, sample_texts, sample_quality
):
    rows = quality_rule_report(spark, sample).collect()
    expected = [(n, *reference_statistics(text)) for n, text in sample_texts.items()]
    assert normalize_rows(row[:7] for row in rows) == normalize_rows(expected)
    assert not any(row.kept and row.base_failed for row in rows)
    confusion = Counter(
        (sample_quality.get(r.doc_id), r.kept) for r in rows if not r.base_failed
    )
    assert confusion[1, False] == 0 and confusion[0, False] > 9 * confusion[0, True]


def test_mcd_recovers_inlier_distribution_with_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 360], [360, 400]])
    inliers = rng.multivariate_normal([50, -20], covariance, 4000)
    rows = [
        ("mixed", point) for point in [*inliers, *rng.normal([90, -60], 2, (1000, 2))]
    ]
    rows += [("constant", np.ones(2))] * 30 + [("small", np.ones(2))] * 29
    points = spark.createDataFrame(
        [(g, p.tolist()) for g, p in rows], ["group", "point"]
    )
    models = {row.group: row for row in fit_mcd(points.coalesce(2), 2).collect()}
    assert set(models) == {"mixed", "constant"}
    assert models["constant"].precision == pytest.approx([1, 0, 0, 1], abs=1e-9)
    assert models["mixed"].centre == pytest.approx([50, -20], abs=1.5)
    fitted_covariance = np.linalg.inv(np.reshape(models["mixed"].precision, (2, 2)))
    assert fitted_covariance == pytest.approx(covariance, rel=0.15)


def test_chi_squared_quantiles_match_known_values():
    assert chi_squared_quantile(0.975, 1) == pytest.approx(5.024, abs=1e-3)
    assert chi_squared_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)


def test_outlier_models_are_per_source_and_robust_to_duplicates(corpus):
    def make_table_text(seed: int) -> str:
        return prose(seed, 60 + seed % 50).replace(" ", " | ")

    groups = {
        "prose": [(prose(n, 60 + n), "en", "web") for n in range(200)],
        "tables": [(make_table_text(n), "en", "tables") for n in range(40)],
        "copied_junk": [(make_table_text(999), "en", "web")] * 400,
        "rare_prose": [(prose(998), "xx", None)],
        "rare_junk": [(make_table_text(997), None, "rare")],
    }
    labelled_rows = [(name, row) for name, rows in groups.items() for row in rows]
    results = evaluate_quality(
        corpus((n, *row) for n, (_, row) in enumerate(labelled_rows))
    ).collect()
    actual = {(labelled_rows[row.doc_id][0], row.kept) for row in results}
    assert actual == {(name, "junk" not in name) for name in groups}


def test_small_corpus_falls_back_to_fixed_rules(odd, nothing):
    expected = [row for row in odd.collect() if not reference_statistics(row.text)[-1]]
    assert normalize_rows(filter_by_quality(odd).collect()) == normalize_rows(expected)
    assert evaluate_quality(nothing).isEmpty()
