"""Test that line deduplication matches a reference regardless of batching and index runs."""

import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from patronmart.llm.line_runs import LineIndex
from patronmart.llm.lines import (
    dedup_lines,
    hash_lines,
    strip_common_lines,
    strip_new_batch,
)
from patronmart.llm.reports import LINE_DEDUP_SQL, line_dedup_report
from tests.llm.corpora import edge_case_rows, normalize_rows

FOOTER = "Évery page of this site ends in this line"


def reference_deduplicate_lines(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owners = {
        k: max(ids - {None})
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 40 and len(ids) >= 5
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if owners.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return results


def line_edge_case_rows() -> list[tuple]:
    variants = [
        FOOTER,
        FOOTER.upper(),
        f" \t{FOOTER}\r",
        f"{FOOTER}\n\n{FOOTER}",
        FOOTER.lower(),
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(variants * 2, 100),
        (None, FOOTER),
        (100, f"x\n{FOOTER}\n"),
    ]
    rows += [
        (200 + n, f"{'😀' * 39}\n{'😀' * 40}\n\u00a0{'y' * 38} ") for n in range(5)
    ]
    return rows + [
        (300 + n % 4, f"{'four documents only ' * 3}\n" * 2) for n in range(8)
    ]


def test_report_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'"
        )
        expected = connection.sql(LINE_DEDUP_SQL).fetchall()
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert normalize_rows(line_dedup_report(spark, sample).collect()) == normalize_rows(
        expected
    )


@pytest.mark.parametrize("batches", [1, 5])
def test_edge_cases_match_brute_force(corpus, batches):
    actual = dedup_lines(corpus(line_edge_case_rows()), batches=batches).collect()
    assert normalize_rows(actual) == normalize_rows(
        reference_deduplicate_lines(line_edge_case_rows())
    )


def test_strip_only_updates_documents_with_dropped_lines(corpus, nothing):
    docs = corpus([(0, None), *((n, f"é{n}\n{FOOTER}") for n in range(1, 6))])
    stripped = strip_common_lines(docs, batches=1)
    expected = [
        (None, None),
        *((f"é{n}", 2) for n in range(1, 5)),
        (f"é5\n{FOOTER}", 44),
    ]
    assert [(row.text, row.n_chars) for row in sorted(stripped.collect())] == expected
    assert stripped.dtypes == docs.dtypes and strip_common_lines(nothing).isEmpty()


def test_index_compacts_resumes_and_skips_known_common_lines(spark, corpus, tmp_path):
    index_dir = str(tmp_path)
    docs = corpus((n, f"{FOOTER}\n{str(n) * 40}") for n in range(7))
    index = LineIndex(spark, index_dir, min_docs=2, fanout=2)
    for batch in (0, 1, 1, 2, 3, 4, 5):
        index.add(hash_lines(docs.filter(F.col("doc_id") == 6 - batch)), batch)
    assert [run[:3] for run in index.runs()] == [(2, 0, 3), (1, 4, 5)]
    assert len(list(tmp_path.iterdir())) == 2
    assert spark.read.parquet(index.runs()[-1].path).count() == 2

    # An incomplete run must be ignored on resume.
    (tmp_path / "level0-batches6-6-buckets8-min2-stopped").mkdir()
    resumed = LineIndex(spark, index_dir, min_docs=2, fanout=2)
    assert (
        strip_new_batch(docs.filter("doc_id = 0"), resumed, 6).first().text == "0" * 40
    )
    assert [row.owner for row in resumed.common_lines().collect()] == [6]
    with pytest.raises(ValueError, match="min_docs=2"):
        LineIndex(spark, index_dir, min_docs=3)


def test_adding_batch_does_not_shuffle_existing_runs(spark, corpus, tmp_path, capsys):
    index = LineIndex(spark, str(tmp_path))
    lines = hash_lines(corpus([(1, FOOTER)]))
    index.add(lines, 0)
    index._write = lambda entries, *_: entries.explain()
    index.add(lines, 1)
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Python" not in plan
    run_subplan = plan.rpartition("+- Sort ")[2]
    assert "Bucketed: true" in run_subplan and "Exchange" not in run_subplan
